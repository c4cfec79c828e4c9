"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  New documents are
reduced to digests, those the index already holds are removed by a sort-merge
anti-join that shuffles only the new side, and the rest is appended.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import stored

# A text with more than one in this many rows is joined by broadcast; there are fewer of them than this.
HOT_TEXTS = 1_000


@dataclass
class DigestIndex:
    """Digests of every text kept so far: ``digest, keep_id, batch``."""

    spark: SparkSession
    name: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int | None = None) -> DigestIndex:
        """The index stored at ``path``, created if absent.

        ``buckets`` counts only for a new index (by default the session's
        shuffle partitions); an existing one keeps its own.
        """
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/buckets-*")
        found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        if found:
            buckets = int(found[0].getPath().getName().rsplit("-", 1)[1])
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"digest_index_{uuid.uuid4().hex}"
        location = f"{path}/buckets-{buckets}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return cls(spark, name, buckets)

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, texts: DataFrame, batch: str) -> None:
        """Append the texts (``digest, keep_id``) that the index lacks, one file per bucket."""
        known = self.table().select("digest")
        fresh = texts.hint("merge").join(known.hint("merge"), "digest", "left_anti")
        fresh.select("digest", "keep_id", F.lit(batch)).repartition(self.buckets, "digest").write.insertInto(self.name)


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
    """Compare documents with each other and with the index, and add what is new to it.

    Returns one row per row of ``docs``: ``id, keep_id, group_size, kept,
    text_sha256``.  Of equal texts that the index did not hold, one row with the
    largest id stays; of texts it held, none does, and ``keep_id`` names the
    document kept then.  ``group_size`` counts equal rows of ``docs``.  A null
    text equals an empty one.  A null id is the smallest; of repeated rows with
    one id a single one stays.  Running a named ``batch`` again gives the same
    answer and adds nothing.
    """
    batch = batch or uuid.uuid4().hex
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "text-digests")
    last = F.max(F.struct("id", "row")).alias("last")
    groups = stored(rows.groupBy("digest").agg(F.count("*").alias("group_size"), last), "text-groups")
    index.add(groups.select("digest", F.col("last.id").alias("keep_id")), batch)

    kept_row = F.when(F.col("batch") == batch, F.col("last.row")).alias("kept_row")
    found = groups.join(index.table(), "digest").select("digest", F.struct("keep_id", "group_size", kept_row).alias("found"))
    # Rows of very common texts get their answer by broadcast and a key of their own, so no task receives them all.
    hot = found.filter(F.col("found.group_size") > rows.count() / HOT_TEXTS).select(F.col("digest").alias("hot_digest"), F.col("found").alias("hot"))
    spread = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.concat("digest", F.encode(F.col("row").cast("string"), "utf-8")))
    rows = rows.join(F.broadcast(hot), F.col("digest") == F.col("hot_digest"), "left").withColumn("key", spread)
    joined = rows.join(found.withColumnRenamed("digest", "key"), "key", "left").withColumn("found", F.coalesce("hot", "found"))
    return joined.select(
        F.col("id").alias(id_col),
        F.col("found.keep_id").alias("keep_id"),
        F.col("found.group_size").alias("group_size"),
        F.coalesce(F.col("row") == F.col("found.kept_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
