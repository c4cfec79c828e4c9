"""Flattening saved history API responses (nested XML) to history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import xml as X
from eventide.operators.normalize import parsed_once

RESPONSE_SCHEMA = (
    "node ARRAY<STRUCT<_id: STRING, properties: STRUCT<property: ARRAY<STRUCT<"
    "_id: STRING, _name: STRING, event: ARRAY<STRUCT<_timestamp: STRING, "
    "value: STRUCT<_uom: STRING, _precision: STRING, scaled: STRING, float: STRING, "
    "formatted: STRING>>>>>>>>, _corrupt_record STRING"
)


def read_history_xml(responses: DataFrame) -> DataFrame:
    """One row per ``<event>`` of each response: node, property, name, time, value.

    Root ``nodes`` and ``history`` both work.  Null bodies, error documents,
    empty roots and bodies that are not well-formed XML give no rows.
    """
    parsed = parsed_once(
        responses,
        "response_id",
        "body",
        F.from_xml(
            F.col("body"), RESPONSE_SCHEMA, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}
        ).alias("_x"),
    )
    good = parsed.filter(X.xml_well_formed(F.col("body"), F.col("_x._corrupt_record")))
    nodes = good.select("response_id", F.explode("_x.node").alias("n"))
    props = nodes.select(
        "response_id", F.col("n._id").alias("node_address"), F.explode("n.properties.property").alias("p")
    )
    events = props.select(
        "response_id",
        "node_address",
        F.col("p._id").alias("property_id"),
        F.col("p._name").alias("property_name"),
        F.explode("p.event").alias("e"),
    )
    v = F.col("e.value")
    return events.select(
        "response_id",
        "node_address",
        "property_id",
        "property_name",
        F.col("e._timestamp").try_cast("timestamp").alias("event_time"),
        F.trim(v["_uom"]).try_cast("int").alias("uom"),
        F.trim(v["_precision"]).try_cast("int").alias("precision"),
        F.trim(v["scaled"]).try_cast("long").alias("scaled_value"),
        F.trim(v["float"]).try_cast("double").alias("float_value"),
        v["formatted"].alias("formatted_value"),
    )


def read_history_xml_files(spark, path: str) -> DataFrame:
    """Flatten a folder of saved response documents, one document per file."""
    files = spark.read.option("wholetext", "true").text(path)
    responses = files.select(
        F.xxhash64(F.input_file_name()).alias("response_id"),
        F.current_timestamp().alias("requested_at"),
        F.col("value").alias("body"),
    )
    return read_history_xml(responses)
