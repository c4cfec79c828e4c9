"""Prepare a document corpus for training: filter, deduplicate, redact, mix and encode.

Each stage takes a session, the documents its predecessor kept and the data
folder.  All but the last return documents with unchanged columns; extra
columns pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import jobs, mixing, near_dedup, secrets, tokens, toxicity
from eventide.llm.components import stored
from eventide.session import run_folder

NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects; null and empty texts stay."""
    model = jobs.fitted_toxicity(spark, sf_dir)
    return docs.filter(F.coalesce(toxicity.toxicity("text", model) < toxicity.THRESHOLD, F.lit(True)) | (F.coalesce(F.length("text"), F.lit(0)) == 0))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group whose shingle sets are ``NEAR_PERCENT`` alike.

    Rows are told apart by a key of their own, so repeated rows and rows
    without an id are compared like any others.
    """
    row = "_".join(["row", *docs.columns])
    rows = stored(docs.select("*", F.monotonically_increasing_id().alias(row)), "corpus-rows")
    dropped = near_dedup.near_duplicates(rows, id_col=row, percent=NEAR_PERCENT).filter("not kept").select(row)
    return rows.join(dropped, row, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark and correct ``n_chars`` of the texts it changes."""
    margin = secrets.train_margin(secrets.labelled_samples(docs))
    base, spans = ("_".join(["found", name, *docs.columns]) for name in ("base", "spans"))
    found = secrets.find_secrets(docs, margin, base=base, spans=spans)
    text = secrets.redacted("text", spans)
    changed = {"text": text, "n_chars": F.when(F.size(spans) > 0, F.char_length(text)).otherwise(F.col("n_chars"))}
    return found.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target of words."""
    copies = mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS).filter("copies != 1 and doc_id is not null")
    copies = copies.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").cast("int").alias("mixed_copies"))
    joined = docs.alias("d").join(copies.alias("m"), F.col("d.doc_id") == F.col("m.mixed_id"), "left")
    times = F.coalesce(F.col("m.mixed_copies"), F.lit(1))
    repeated = F.explode(F.when(times > 0, F.array_repeat(F.lit(True), times)).otherwise(F.array().cast("array<boolean>")))
    return joined.select("d.*", repeated.alias("_".join(["copy", *docs.columns]))).select(*(f"`{c}`" for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in the mix: ``doc_id, n_tokens, ids``."""
    done = tokens.encode_documents(docs, jobs.tokenizer_path())
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each writing what the next one reads."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
