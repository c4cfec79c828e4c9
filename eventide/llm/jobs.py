"""Corpus jobs over the stored tables: each takes a session and a data folder.

Models learn from a fixed fold of the labelled rows, so the rest can measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import exact_dedup, language, licences, mixing, near_dedup, neighbours, secrets, source_audit, tokens, toxicity, vector_dedup, warc
from eventide.session import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def tokenizer_path(folder: str | None = None) -> str:
    """The word BPE file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text."""
    return tokens.encoding_digests(read(spark, data_dir, "documents"), tokenizer_path())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document: counts of the fixed patterns and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train_margin(secrets.labelled_samples(docs)))
    number = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(number(kind) for kind, *_ in secrets.PATTERNS), F.sha2(secrets.span_text("base_spans"), 256).alias("base_sha256"), secrets.span_text("spans").alias("spans")
    )


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    path = out_dir or run_folder(spark, "page-archive")
    warc.archive_pages(read(spark, data_dir, "pages"), path)
    return warc.page_records(spark, path)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label."""
    return vector_dedup.similar_vectors(read(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document."""
    docs, held = read(spark, data_dir, "documents"), held_out("doc_id", 3, 1)
    filters = language.fit_languages(docs.filter(~held))
    found = docs.select("doc_id", held.alias("held_out"), language.language_of(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words a mix takes of each document so that sources meet their targets."""
    mix = mixing.mix_sources(read(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def fitted_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labelled documents outside the held-out fold."""
    labels = read(spark, data_dir, "labels").filter(~held_out("doc_id", 4, 2))
    return toxicity.fit_toxicity(read(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document."""
    score = toxicity.toxicity("text", fitted_toxicity(spark, data_dir))
    scored = read(spark, data_dir, "documents").select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in each document."""
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", licences.licence_scan("text", licences.build_index(docs)).alias("found"))
    return found.select("doc_id", "found.*")


def source_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source depart from those of the other sources of its language."""
    return source_audit.source_divergence(read(spark, data_dir, "documents"))


def exact_groups(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Exact copies among all documents, found through a digest index (by default a new one)."""
    index = exact_dedup.DigestIndex.open(spark, index_dir or run_folder(spark, "digest-index"))
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"), index)
