"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts the lineage; the files survive lost executors.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``id, component``: the smallest id reachable from each id that has an edge.

    Alternates two steps until nothing changes, each a grouped minimum: every
    id links its larger neighbours to its smallest neighbour, then its smaller
    neighbours and itself to the smallest of them.  The edge count never grows
    and the number of rounds is logarithmic in the component size.  Ids must
    not be null; loops and repeated edges are harmless.
    """
    a, b = F.col("a"), F.col("b")
    now = stored(
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).filter(a != b).distinct(),
        "component-edges",
    )

    def toward_smallest(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy(F.col("a").alias("c")).agg(F.min("b").alias("low"))
        return pairs.join(lowest, a == F.col("c")).select("a", "b", F.least("low", "c").alias("low"))

    def summary(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()

    before = summary(now)
    while before[0]:
        both = now.unionByName(now.select(b.alias("a"), a.alias("b")))
        down = toward_smallest(both).filter(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct()
        small = toward_smallest(down)
        linked = small.select(b.alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b")))
        now = stored(linked.filter(a != b).distinct(), "component-edges")
        after = summary(now)
        if after == before:
            break
        before = after
    stars = now.groupBy(a.alias("id")).agg(F.min("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
