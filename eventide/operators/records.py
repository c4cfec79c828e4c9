"""Projections of events to log records, readings and history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_integer, parse_number
from eventide.functions.times import utc_wall_text


def callback_records(events: DataFrame) -> DataFrame:
    """The seven fields of the callback log for each event.

    ``name`` is the event's ``fmtName`` and ``action`` its ``fmtAct`` -- the
    display texts, not the raw action.  ``event_time_ms`` is the event time in
    epoch milliseconds (null when the timestamp is missing or invalid).
    """
    return events.select(
        "seq",
        "source",
        "node_id",
        "control",
        "value",
        F.col("fmt_name").alias("name"),
        F.col("fmt_act").alias("action"),
        "event_time_ms",
    )


def callback_line(events: DataFrame) -> DataFrame:
    """``seq, line``: the callback record as one JSON line, nulls spelled out."""
    rec = callback_records(events)
    line = F.to_json(
        F.struct("source", "node_id", "control", "value", "name", "action", "event_time_ms"),
        {"ignoreNullFields": "false"},
    )
    return rec.select("seq", line.alias("line"))


def numeric_readings(events: DataFrame, uom: int = 2) -> DataFrame:
    """Typed readings of events whose value is numeric.

    ``value_num`` keeps NaN and infinities; non-numeric values (``on``,
    ``1d``, booleans, objects, empty text) give no row.  ``recorded_at`` is the
    arrival time.
    """
    num = parse_number(F.col("value"))
    return (
        events.select("seq", "node_id", num.alias("value_num"), F.col("received_at").alias("recorded_at"))
        .filter(F.col("value_num").isNotNull())
        .select("seq", "node_id", "value_num", F.lit(uom).alias("uom"), "recorded_at")
    )


def device_log_rows(readings: DataFrame) -> DataFrame:
    """Readings in the ``device_logs`` layout: ``id, timestamp, node_id, value, uom``.

    ``timestamp`` is the arrival time as zoneless ISO text in UTC, like the
    stored rows.
    """
    return readings.select(
        F.col("seq").alias("id"),
        utc_wall_text(F.col("recorded_at")).alias("timestamp"),
        "node_id",
        F.col("value_num").alias("value"),
        F.col("uom").cast("int").alias("uom"),
    )


def definition_events(events: DataFrame) -> DataFrame:
    """Status events as definitions of their series: named by ``fmt_name``, dated by their arrival."""
    return events.select(
        F.col("node_id").alias("node_address"),
        F.col("control").alias("property_id"),
        F.col("fmt_name").alias("property_name"),
        F.col("received_at").alias("event_time"),
        "seq",
    )


def history_rows(attribute_events: DataFrame) -> DataFrame:
    """Project attribute-form events to property-history columns.

    ``scaled_value`` is the trimmed action read as a 64-bit integer (null when
    it is not one; underscores between digits are allowed), ``precision`` defaults to 0 and ``float_value`` is
    ``scaled_value / 10^precision``.  Display texts are null.
    """
    scaled = parse_integer(F.col("action"))
    precision = F.coalesce(F.col("prec"), F.lit(0))
    return attribute_events.select(
        "seq",
        F.col("received_at").alias("event_time"),
        F.col("node_id").alias("node_address"),
        F.col("control").alias("property_id"),
        F.col("uom").cast("int").alias("uom"),
        precision.cast("int").alias("precision"),
        scaled.alias("scaled_value"),
        (scaled / F.pow(F.lit(10.0), precision)).alias("float_value"),
        F.lit(None).cast("string").alias("formatted_value"),
        F.lit(None).cast("string").alias("associated_text"),
    )
