"""Ingest jobs: raw messages to logs, quarantine and the normalized event table.

Order inside a run mirrors the event handler: malformed messages are
quarantined and reach neither log; every parsed event, complete or not, is
appended to the event log and the callback log; only then are incomplete
events filtered out.  Parsed events are written once to a staging table in the
run folder, so each payload is parsed once however many sinks read it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.filters import complete_events
from eventide.operators.normalize import FEEDS, normalize_events
from eventide.session import run_folder
from eventide.sinks.writers import (
    remove_staging,
    write_events_table,
    write_logs,
    write_quarantine,
)
from eventide.sources.tables import read_raw_events, table_path

EVENT_OUTPUT = (
    "seq",
    "received_at",
    "source",
    "node_id",
    "control",
    "action",
    "value",
    "fmt_name",
    "fmt_act",
    "event_time_ms",
)


@dataclass
class IngestRun:
    """Where one ingest run put its outputs."""

    out_dir: str
    quarantine: str
    event_log: str
    callback_log: str
    events: str
    staged: str


def ingest_batch(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    feeds: Sequence[str] = FEEDS,
    mode: str = "append",
) -> IngestRun:
    """Run the handler over ``raw`` for ``feeds`` and write every output.

    Outputs under ``out_dir``: ``quarantine`` (unparseable rows),
    ``logs/log=event`` and ``logs/log=callback`` (JSON Lines of every parsed
    event, written in one job) and
    ``events`` (complete events, partitioned by arrival date).  The parsed
    events are staged once under ``_parsed`` for the three sinks and the
    staging folder is removed when they are written.
    """
    run = IngestRun(
        out_dir=out_dir,
        quarantine=f"{out_dir}/quarantine",
        event_log=f"{out_dir}/logs/log=event",
        callback_log=f"{out_dir}/logs/log=callback",
        events=f"{out_dir}/events",
        staged=f"{out_dir}/_parsed",
    )
    selected = raw.filter(F.col("feed").isin(*feeds))
    parsed, rejected = stage_parsed(spark, selected, run.staged, feeds)
    write_quarantine(rejected, run.quarantine, mode)
    write_logs(parsed, f"{out_dir}/logs", mode)
    write_events_table(complete_events(parsed).select(*EVENT_OUTPUT), run.events, mode)
    remove_staging(spark, run.staged)
    return run


def stage_parsed(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    feeds: Sequence[str] = FEEDS,
) -> tuple[DataFrame, DataFrame]:
    """Parse once into a staging table; return (parsed events, rejected raw rows).

    Malformed messages are kept in the staging table with a flag and their raw
    payload, so the quarantine needs no second parse.
    """
    normalize_events(raw, feeds, keep_malformed=True).write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    parsed = staged.filter(~F.col("malformed")).drop("malformed", "payload")
    rejected = staged.filter(F.col("malformed")).select("seq", "received_at", "feed", "payload")
    return parsed, rejected


def read_ingested_events(spark: SparkSession, run: IngestRun) -> DataFrame:
    return spark.read.parquet(run.events).select(*EVENT_OUTPUT)


def _ingest(spark: SparkSession, data_dir: str, feeds: Sequence[str], job: str, out_dir: str | None) -> DataFrame:
    out = out_dir or run_folder(spark, job)
    raw = read_raw_events(spark, table_path(data_dir, "raw_events"))
    return read_ingested_events(spark, ingest_batch(spark, raw, out, feeds))


def ingest_xml_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the XML feed; return its complete events."""
    return _ingest(spark, data_dir, ("xml",), "ingest-xml", out_dir)


def ingest_provider_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the provider feed; return its complete events."""
    return _ingest(spark, data_dir, ("provider",), "ingest-provider", out_dir)


def ingest_all_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest all four feeds in one batch; return the complete events of all of them."""
    return _ingest(spark, data_dir, FEEDS, "ingest-all", out_dir)
