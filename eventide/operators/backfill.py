"""Completing a stored history from saved API responses and from the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions import xml as X
from eventide.functions.numbers import strip_space
from eventide.functions.times import iso_to_timestamp
from eventide.operators.history import SERIES
from eventide.schemas import HISTORY_COLUMNS

# What two recordings of one reading agree in.
READING = ("node_address", "property_id", "event_time", "uom", "precision", "scaled_value", "float_value", "formatted_value")


def missing_readings(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct reading that no row of ``history`` equals; nulls equal nulls.

    ``readings`` should be stored: it is read twice, first for its time range,
    so that only that part of the history is compared.
    """
    low, high = readings.agg(F.min("event_time"), F.max("event_time")).first()
    near = history.filter(F.col("event_time").between(F.lit(low), F.lit(high)))
    both = readings.select(*READING, F.lit(False).alias("stored")).unionByName(near.select(*READING, F.lit(True).alias("stored")))
    return both.groupBy(*READING).agg(F.max("stored").alias("stored")).filter(~F.col("stored")).select(*READING)


def missing_definitions(readings: DataFrame, definitions: DataFrame) -> DataFrame:
    """A definition for each series of ``readings`` that has none, named as in its latest named reading."""
    named = F.when(F.col("property_name").isNotNull(), F.col("event_time"))
    latest = readings.groupBy(*SERIES).agg(F.max_by("property_name", F.struct(named, "property_name")).alias("property_name"), F.max("event_time").alias("event_time"))
    return latest.join(definitions.select(*SERIES), list(SERIES), "left_anti").withColumn("seq", F.lit(None).cast("long"))


def failed_responses(responses: DataFrame) -> DataFrame:
    """``response_id`` of responses to request again: null, broken or an error document."""
    parsed = F.from_xml(F.col("body"), "_corrupt_record STRING", {"mode": "PERMISSIVE"})
    good = X.xml_well_formed(F.col("body"), parsed["_corrupt_record"]) & X.root_name(F.col("body")).isin("nodes", "history")
    return responses.filter(~F.coalesce(good, F.lit(False))).select("response_id")


def _digits(text: Column, dtype: str) -> Column:
    """An optional sign and digits as an integer, else null."""
    plain = strip_space(text)
    return F.when(plain.rlike("^[+-]?[0-9]+$"), plain.try_cast(dtype))


def logged_history(lines: DataFrame) -> DataFrame:
    """History rows of event-log lines (``line_id, line``), with ``property_name`` from ``fmtName``.

    Equal lines are one event, logged again after a restart; ``seq`` is the
    smallest ``line_id``.  An event is recorded when it has an ISO timestamp, a
    node, and a control that is no system control (leading underscore) and not
    ``UOM``.  Only a sign and digits count as an integer here: a log holds texts
    as devices sent them, and no device writes underscores into numbers.
    """
    events = lines.groupBy("line").agg(F.min("line_id").alias("seq")).select("seq", J.json_object(F.col("line")).alias("fields"))
    key = lambda name: J.get_key("fields", name)
    rows = events.filter(F.col("fields").isNotNull()).select(
        "seq",
        iso_to_timestamp(key("timestamp")).alias("event_time"),
        key("node_id").alias("node_address"),
        key("control").alias("property_id"),
        _digits(key("uom"), "int").alias("uom"),
        F.coalesce(_digits(key("prec"), "int"), F.lit(0)).alias("precision"),
        _digits(key("value"), "long").alias("scaled_value"),
        key("fmtAct").alias("formatted_value"),
        key("fmtName").alias("property_name"),
    )
    control = F.col("property_id")
    kept = rows.filter(F.col("event_time").isNotNull() & (strip_space(F.col("node_address")) != "") & (control != "") & ~control.startswith("_") & (control != "UOM"))
    value = F.col("scaled_value") / F.pow(F.lit(10.0), F.col("precision"))
    return kept.withColumns({"float_value": value, "associated_text": F.lit(None).cast("string")}).select(*HISTORY_COLUMNS, "property_name")


def latest_definitions(rows: DataFrame) -> DataFrame:
    """A definition for every series, named by its latest row (``event_time``, then ``seq``)."""
    last = F.max_by(F.struct("property_name", "event_time", "seq"), F.struct("event_time", "seq")).alias("last")
    return rows.groupBy(*SERIES).agg(last).select(*SERIES, "last.*")
