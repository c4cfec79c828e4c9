"""Jobs over stored log lines and saved history responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import backfill as B
from eventide.operators.util import durable
from eventide.schemas import HISTORY_COLUMNS
from eventide.session import run_folder
from eventide.sinks.writers import write_history
from eventide.sources import logs as L
from eventide.sources.history_xml import read_history_xml
from eventide.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines").filter(F.col("log") == log)


def _quarantine_unreadable(spark: SparkSession, lines: DataFrame, job: str, out_dir: str | None) -> None:
    """Keep empty and non-object lines, with their line_id, in a quarantine folder."""
    _, unreadable = L.split_unreadable(lines)
    unreadable.write.mode("overwrite").parquet(out_dir or run_folder(spark, job))


def event_log_records(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Event-log lines read back into events, unknown keys kept in extra.

    Unreadable lines are written to a quarantine with their ``line_id``.
    """
    lines = _lines(spark, data_dir, "event")
    _quarantine_unreadable(spark, lines, "event-log-quarantine", quarantine_dir)
    return L.read_event_log(lines)


def callback_log_records(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Callback-log lines read back into typed seven-field records.

    Unreadable lines are written to a quarantine with their ``line_id``.
    """
    lines = _lines(spark, data_dir, "callback")
    _quarantine_unreadable(spark, lines, "callback-log-quarantine", quarantine_dir)
    return L.read_callback_log(lines)


def history_from_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the event log into a property history that every history job can read.

    Writes ``history``, ``definitions`` and ``quarantine`` (unreadable lines) to
    ``out_dir`` and returns the recorded rows, each with the ``line_id`` it came from.
    """
    out = out_dir or run_folder(spark, "history-from-logs")
    lines = _lines(spark, data_dir, "event")
    _quarantine_unreadable(spark, lines, "event-log-quarantine", f"{out}/quarantine")
    rows = durable(B.logged_history(lines))
    write_history(rows.select(*HISTORY_COLUMNS), f"{out}/history", "overwrite")
    B.latest_definitions(rows).write.mode("overwrite").parquet(f"{out}/definitions")
    return rows.select(F.col("seq").alias("line_id"), "event_time", "node_address", "property_id", *B.READING[3:])


def replayed_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callback records rebuilt from event-log lines."""
    return L.event_log_replay(_lines(spark, data_dir, "event"))


def history_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved history responses flattened to one row per recorded event."""
    return read_history_xml(read_table(spark, data_dir, "history_responses"))
