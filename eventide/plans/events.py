"""Jobs over landed device messages, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the stored tables (``raw_events.parquet``,
``device_logs.parquet``, ...).  Jobs that must leave files behind write them
under a fresh run folder in the session's checkpoint folder unless
``out_dir`` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions.numbers import parse_number
from eventide.functions.times import iso_to_epoch_ms, utc_iso_text
from eventide.operators import analysis as A
from eventide.operators import filters as Fi
from eventide.operators import normalize as N
from eventide.operators import outliers as O
from eventide.operators import records as R
from eventide.operators import taxonomy as T
from eventide.operators.outages import outages
from eventide.schemas import DEVICE_LOGS
from eventide.session import run_folder
from eventide.sinks import writers as W
from eventide.sources.tables import read_raw_events, read_table, table_path

# The two feeds the event handler receives directly.
HANDLER_FEEDS = ("xml", "provider")
# Subscription paths of the path-filter example: node updates, a status value, progress info.
EXAMPLE_PATHS = ("events/controls/_3/NI", "controls/ST/255", "events/controls/_7/2.1")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed messages of a data folder, read with the fixed schema."""
    return read_raw_events(spark, table_path(data_dir, "raw_events"))


def handler_events(spark: SparkSession, data_dir: str, feeds: Sequence[str] = HANDLER_FEEDS) -> DataFrame:
    """Parsed events of the given feeds after the handler rules, unfiltered."""
    return N.normalize_events(raw_events(spark, data_dir), feeds)


def complete_feed_events(spark: SparkSession, data_dir: str, feeds: Sequence[str] = HANDLER_FEEDS) -> DataFrame:
    return Fi.complete_events(handler_events(spark, data_dir, feeds))


# --- reading and parsing -----------------------------------------------------


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored message, unchanged, with the fixed schema."""
    return raw_events(spark, data_dir)


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be parsed for their feed, unchanged."""
    _, rejected = N.split_malformed(raw_events(spark, data_dir))
    return rejected


def xml_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child-form XML messages parsed into their fields, root attributes and raw text."""
    return N.parse_xml_events(raw_events(spark, data_dir)).select(
        "seq", "source", "attributes", "control", "action", "node", "address", "node_id",
        "value", "values", "fmt_name", "fmt_act", "event_info", "raw_xml",
    )


def attribute_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute-form XML messages: control, action and node, unit and precision."""
    return N.parse_attribute_events(raw_events(spark, data_dir)).select(
        "seq", "source", "control", "action", "node_id", "value", "uom", "prec"
    )


def provider_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider payloads with node and value aliases resolved, before the handler rules."""
    return N.normalize_provider_events(raw_events(spark, data_dir)).select(
        "seq", "source", "timestamp", "node_id", "value", "control", "action", "values", "payload_list"
    )


def provider_message_fields_unwrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider payloads where a nested action object gives its inner value."""
    return N.normalize_provider_events(raw_events(spark, data_dir), unwrap_action=True).select(
        "seq", "source", "node_id", "value", "control"
    )


def direct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct-feed payloads lifted to field maps with their source."""
    return N.adapt_events(raw_events(spark, data_dir)).select("seq", "source", "fields")


def direct_node_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct-feed events with node_id filled from node or address when the key is absent."""
    return N.resolve_node_id(N.adapt_events(raw_events(spark, data_dir))).select("seq", "node_id")


def direct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct-feed events with a null value filled from values (status first), then action."""
    return N.resolve_value(N.adapt_events(raw_events(spark, data_dir))).select("seq", "control", "value")


def event_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timestamp each parsed event carries: its own, or the arrival time."""
    return N.stamp_events(raw_events(spark, data_dir))


def provider_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider event timestamps as epoch milliseconds (null when not ISO text)."""
    stamped = N.normalize_provider_events(raw_events(spark, data_dir))
    return N.with_event_time_ms(stamped).select("seq", "timestamp", "event_time_ms")


def callback_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The callback record of every parsed xml and provider event."""
    return R.callback_records(handler_events(spark, data_dir))


def numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete events whose value reads as a number, as typed readings."""
    return R.numeric_readings(complete_feed_events(spark, data_dir))


def attribute_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute-form events projected to property-history columns."""
    return R.history_rows(N.parse_attribute_events(raw_events(spark, data_dir)))


def merged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """XML and provider events in one table, aligned by name, nothing merged."""
    raw = raw_events(spark, data_dir)
    xml = N.parse_xml_events(raw).withColumn("timestamp", utc_iso_text(F.col("received_at")))
    prov = N.normalize_provider_events(raw)
    cols = ["seq", "source", "timestamp", "node_id", "control", "action", "value"]
    return N.merge_feeds(xml.select(*cols), prov.select(*cols))


# --- filters and verdicts ----------------------------------------------------


def complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed xml and provider events that have both a node and a value."""
    return complete_feed_events(spark, data_dir).select("seq", "source", "node_id", "control", "value")


def recordable_attribute_events(spark: SparkSession, data_dir: str, excluded: Sequence[str] = ("UOM",)) -> DataFrame:
    """Attribute-form events the history records (no underscore or excluded controls, non-empty nodes)."""
    attr = N.parse_attribute_events(raw_events(spark, data_dir))
    return Fi.recordable_events(attr, excluded).select("seq", "control", "action", "node_id", "uom", "prec")


def anomaly_flags(spark: SparkSession, data_dir: str, threshold: float = 1000.0, score: int = 95) -> DataFrame:
    """Every complete event with its (is_anomaly, score) verdict."""
    return Fi.flag_anomalies(complete_feed_events(spark, data_dir), threshold, score).select(
        "seq", "node_id", "value", "is_anomaly", "score"
    )


def events_on_paths(spark: SparkSession, data_dir: str, paths: Sequence[str] = EXAMPLE_PATHS) -> DataFrame:
    """XML events on the given subscription paths."""
    parsed = N.parse_xml_events(raw_events(spark, data_dir))
    return Fi.filter_by_path(parsed, paths).select("seq", "control", "action", "node_id", "value")


def tracked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete events of tracked (node, control) pairs."""
    tracking = read_table(spark, data_dir, "tracked_series")
    return Fi.tracked_events(complete_feed_events(spark, data_dir), tracking).select(
        "seq", "source", "node_id", "control", "value"
    )


def out_of_range_readings(spark: SparkSession, data_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Which devices sent readings above the threshold, and when (XML feed)."""
    events = complete_feed_events(spark, data_dir, ("xml",))
    flagged = Fi.flag_anomalies(events, threshold)
    return flagged.filter("is_anomaly").select(
        "seq", "node_id", "control", "value", parse_number(F.col("value")).alias("value_num"), "received_at"
    )


# --- taxonomy ----------------------------------------------------------------


def classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """XML events labelled driver or system, with taxonomy category and meaning."""
    parsed = N.parse_xml_events(raw_events(spark, data_dir))
    taxonomy = read_table(spark, data_dir, "taxonomy")
    return T.classify_events(parsed, taxonomy).select(
        "seq", "control", "action", "node_id", "kind", "category", "meaning", "type_code"
    )


def routed_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each XML event and write the events partitioned by route."""
    out = out_dir or run_folder(spark, "routes")
    routed = T.route_events(N.parse_xml_events(raw_events(spark, data_dir))).select(
        "seq", "control", "action", "node_id", "route"
    )
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("seq", "control", "action", "node_id", F.col("route").cast("string"))


def classified_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily XML event counts by kind and taxonomy category."""
    raw = raw_events(spark, data_dir)
    taxonomy = read_table(spark, data_dir, "taxonomy")
    return A.classified_event_counts(T.classify_events(N.parse_xml_events(raw), taxonomy))


# --- logs --------------------------------------------------------------------


def event_log(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "append") -> DataFrame:
    """Write the event log of the xml and provider feeds; return ``seq, line``."""
    out = out_dir or run_folder(spark, "event-log")
    return W.write_event_log(handler_events(spark, data_dir), out, mode)


def callback_log(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "append") -> DataFrame:
    """Write the callback log of the xml and provider feeds; return ``seq, line``."""
    out = out_dir or run_folder(spark, "callback-log")
    return W.write_callback_log(handler_events(spark, data_dir), out, mode)


def device_log_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append numeric readings of complete events to a device-log table.

    The new rows go to ``out_dir`` (created when absent); the table after the
    append is the stored table plus those files, read together.
    """
    out = out_dir or run_folder(spark, "device-logs")
    W.append_device_logs(R.numeric_readings(complete_feed_events(spark, data_dir)), out)
    return spark.read.schema(DEVICE_LOGS).parquet(table_path(data_dir, "device_logs"), out)


# --- reports -----------------------------------------------------------------


def telemetry_report(spark: SparkSession, data_dir: str, window: str = "1 hour") -> DataFrame:
    """Hourly events, complete events, anomalies and distinct nodes per source."""
    return A.telemetry_report(handler_events(spark, data_dir), window)


def event_lateness(spark: SparkSession, data_dir: str, lateness_seconds: float = 60) -> DataFrame:
    """Lateness of provider events that carry their own timestamp."""
    raw = raw_events(spark, data_dir).filter(F.col("feed") == "provider")
    parsed = N.parsed_once(raw, "seq", "received_at", J.json_object(F.col("payload")).alias("_m")).filter(
        J.has_key(F.col("_m"), "timestamp")
    )
    timed = parsed.select(
        "received_at", iso_to_epoch_ms(J.get_key(F.col("_m"), "timestamp")).alias("event_time_ms")
    )
    return A.event_lateness(timed, lateness_seconds)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages landed more than once, and whether the copies agree."""
    return A.duplicate_deliveries(raw_events(spark, data_dir))


def node_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: complete events, first and last arrival, sources and controls."""
    return A.node_activity(complete_feed_events(spark, data_dir))


def approx_distinct_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events per source with an approximate count of reporting devices."""
    return A.approx_distinct_nodes(complete_feed_events(spark, data_dir))


def device_log_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and stored date: statistics of the stored numeric readings."""
    return A.device_log_daily_stats(read_table(spark, data_dir, "device_logs"))


def zscore_vs_device_logs(spark: SparkSession, data_dir: str, k: float = 3.0, min_history: int = 5) -> DataFrame:
    """Incoming numeric readings scored against each device's stored baseline."""
    readings = R.numeric_readings(complete_feed_events(spark, data_dir))
    baseline = O.device_baseline(read_table(spark, data_dir, "device_logs"))
    return O.zscore_vs_baseline(readings, baseline, k, min_history)


def outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When devices, internet access or the controller were out of order, and for how long."""
    return outages(handler_events(spark, data_dir, N.FEEDS))
