"""Writers for the event log, the callback log, quarantines and stored tables.

All writers are bulk writes per task; ``mode="append"`` adds files to what is
there, ``mode="overwrite"`` replaces it (the reset at startup).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import utc_day
from eventide.operators.records import callback_line, device_log_rows
from eventide.session import run_folder


def write_lines(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write the ``line`` column as text files, one JSON object per line."""
    lines.select("line").write.mode(mode).option("compression", "none").text(path)


def write_numbered_lines(lines: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Write the ``line`` column of ``seq, line`` as text files; return both columns as stored.

    The text files have no room for ``seq``, so the rows are kept in a run
    folder as well, from which the text is written and the result is read:
    every message is parsed once.
    """
    kept = run_folder(lines.sparkSession, "numbered-lines")
    lines.write.parquet(kept)
    stored = lines.sparkSession.read.schema(lines.schema).parquet(kept)
    write_lines(stored, path, mode)
    return stored


def event_log_lines(events: DataFrame) -> DataFrame:
    """``seq, line``: each normalized event as its event-log line."""
    return events.select("seq", F.col("log_line").alias("line"))


def write_event_log(events: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Write every event, complete or not, as one compact JSON line; return the lines."""
    return write_numbered_lines(event_log_lines(events), path, mode)


def write_callback_log(events: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Write each event's seven-field callback record with explicit nulls; return the lines."""
    return write_numbered_lines(callback_line(events), path, mode)


def write_logs(events: DataFrame, path: str, mode: str = "append") -> None:
    """Write the event log and the callback log of ``events`` in one job.

    The lines land in one text table partitioned by ``log`` (``log=event`` and
    ``log=callback``), the layout of the stored ``log_lines`` table.
    """
    event = event_log_lines(events).select(F.lit("event").alias("log"), "line")
    callback = callback_line(events).select(F.lit("callback").alias("log"), "line")
    (
        event.unionByName(callback)
        .write.mode(mode)
        .option("compression", "none")
        .partitionBy("log")
        .text(path)
    )


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    """Keep unparseable raw messages, unchanged, for inspection and replay."""
    rejected.write.mode(mode).parquet(path)


def append_device_logs(readings: DataFrame, path: str) -> DataFrame:
    """Append numeric readings to the ``device_logs`` table, creating it if absent.

    Existing files are never rewritten; ``id`` is the event's ``seq``.
    """
    rows = device_log_rows(readings)
    rows.write.mode("append").parquet(path)
    return rows


def write_events_table(events: DataFrame, path: str, mode: str = "append") -> None:
    """Write events partitioned by UTC date of arrival."""
    (
        events.withColumn("received_date", utc_day(F.col("received_at")))
        .write.mode(mode)
        .partitionBy("received_date")
        .parquet(path)
    )


def write_history(history: DataFrame, path: str, mode: str = "append") -> None:
    """Write property-history rows partitioned by UTC date of ``event_time``.

    Rows are range-partitioned on (date, series, time, seq): each task gets a
    contiguous, sampled key range of similar size -- a busy series is spread
    over many tasks by time, never one task per day -- and files come out
    sorted, so range and series filters skip row groups.
    """
    keyed = history.withColumn("event_date", utc_day(F.col("event_time")))
    order = ["event_date", "node_address", "property_id", "event_time", "seq"]
    (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy("event_date")
        .parquet(path)
    )


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created, once its readers are done."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
