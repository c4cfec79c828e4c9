"""Jobs over the property history and its definitions, each taking ``(spark, data_dir)``.

Defaults of the time parameters describe a 30-day history window starting
2026-03-01; every parameter can be passed explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import analysis as A
from eventide.operators import backfill as B
from eventide.operators import context as C
from eventide.operators import filters as Fi
from eventide.operators import history as H
from eventide.operators import normalize as N
from eventide.operators import outliers as O
from eventide.operators import patterns as P
from eventide.operators import records as R
from eventide.operators import usage as U
from eventide.operators.demand import peak_demand as demand
from eventide.operators.forecast import usage_forecast as forecast
from eventide.operators.util import durable, numbered
from eventide.schemas import HISTORY_COLUMNS, PROPERTY_DEFINITIONS, PROPERTY_HISTORY
from eventide.session import run_folder
from eventide.sinks.writers import write_history
from eventide.sources.history_xml import read_history_xml
from eventide.sources.tables import is_directory, read_raw_events, read_table, table_path

WINDOW_START = "2026-03-01T00:00:00Z"
WINDOW_END = "2026-03-31T00:00:00Z"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_history")


def _definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_definitions")


def history_query(
    spark: SparkSession,
    data_dir: str,
    nodes: str | Sequence[str] | None = None,
    properties: str | Sequence[str] | None = None,
    start=None,
    end=None,
    one_before: bool = False,
    one_after: bool = False,
    limit: int = -1,
    sort: str = "ASC",
) -> DataFrame:
    """The history request; parameters are checked before any data is read."""
    H.validate_history_request(sort, start, end, limit)
    return H.query_history(
        _history(spark, data_dir), _definitions(spark, data_dir),
        nodes, properties, start, end, one_before, one_after, limit, sort,
    )


def history_query_xml(spark: SparkSession, data_dir: str, **request) -> DataFrame:
    """The history request answered as one ``<node>`` document per node."""
    H.validate_history_request(
        request.get("sort", "ASC"), request.get("start"), request.get("end"), request.get("limit", -1)
    )
    rows = H.query_history(
        _history(spark, data_dir), _definitions(spark, data_dir), ordered=False, **request
    )
    return H.nest_history_xml(rows)


def filtered_history(
    spark: SparkSession,
    data_dir: str,
    nodes="0E 44 B7 1",
    properties="TPW,CC",
    start="2026-03-10T00:00:00Z",
    end="2026-03-12T00:00:00Z",
) -> DataFrame:
    """History rows of the given nodes and properties within an inclusive time range."""
    return Fi.filter_history(_history(spark, data_dir), nodes, properties, start, end)


def history_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows that have a definition, with the property name."""
    return H.with_definitions(_history(spark, data_dir), _definitions(spark, data_dir))


def boundary_rows(spark: SparkSession, data_dir: str, start="2026-03-10T00:00:00Z", end="2026-03-20T00:00:00Z") -> DataFrame:
    """Per series, the last reading before start and the first after end."""
    return H.boundary_rows(_history(spark, data_dir), start, end)


def latest_readings(spark: SparkSession, data_dir: str, as_of=WINDOW_END) -> DataFrame:
    """Current state of every series as of an instant."""
    return H.latest_readings(_history(spark, data_dir), _definitions(spark, data_dir), as_of)


def paged_history(
    spark: SparkSession,
    data_dir: str,
    start=WINDOW_START,
    end=WINDOW_END,
    chunk_hours: float = 24,
    out_dir: str | None = None,
) -> DataFrame:
    """Number each row's page and write the rows partitioned by page."""
    out = out_dir or run_folder(spark, "pages")
    paged = H.page_history(_history(spark, data_dir), start, end, chunk_hours)
    paged.write.mode("overwrite").partitionBy("page").parquet(out)
    return spark.read.parquet(out).select(*HISTORY_COLUMNS, F.col("page").cast("int"))


def pruned_history(
    spark: SparkSession,
    data_dir: str,
    retention_days: float = 14,
    as_of=WINDOW_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the history without rows older than the retention period; return it.

    The pruned snapshot is a new table (partitioned by date); the source is
    never overwritten while it is being read.
    """
    out = out_dir or run_folder(spark, "pruned-history")
    write_history(H.prune_history(_history(spark, data_dir), retention_days, as_of), out, "overwrite")
    return spark.read.schema(PROPERTY_HISTORY).parquet(out).select(*HISTORY_COLUMNS)


def _status_definitions(raw: DataFrame) -> DataFrame:
    parsed = N.parse_xml_events(raw)
    kept = Fi.recordable_events(parsed, ("UOM",), node="node_id")
    return R.definition_events(kept)


def upserted_definitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge definitions from newly arrived XML status events; write the merged table."""
    out = out_dir or run_folder(spark, "definitions")
    raw = read_raw_events(spark, table_path(data_dir, "raw_events"))
    merged = H.upsert_definitions(_definitions(spark, data_dir), _status_definitions(raw))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(PROPERTY_DEFINITIONS).parquet(out)


def recorded_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record attribute-form status events as history and keep definitions current.

    Appends the new rows to a history table partitioned by event date and
    writes the upserted definitions next to it; returns the appended rows.
    """
    out = out_dir or run_folder(spark, "record-history")
    raw = read_raw_events(spark, table_path(data_dir, "raw_events"))
    attr = N.parse_attribute_events(raw)
    kept = Fi.recordable_events(attr, ("UOM",))
    rows = R.history_rows(kept)
    write_history(rows, f"{out}/history", "append")
    appended = spark.read.schema(PROPERTY_HISTORY).parquet(f"{out}/history").select(*HISTORY_COLUMNS)
    H.upsert_definitions(_definitions(spark, data_dir), R.definition_events(kept)).write.mode("overwrite").parquet(
        f"{out}/definitions"
    )
    return appended


def adaptive_history_pages(
    spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END, max_rows: int = 5000
) -> DataFrame:
    """Per node, time pages halved until each holds at most max_rows rows."""
    return H.adaptive_pages(_history(spark, data_dir), start, end, max_rows)


def history_pages_xml(
    spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END, max_rows: int = 5000
) -> DataFrame:
    """Export the history as XML documents of safe size: one per node and page of time."""
    return H.page_documents(_history(spark, data_dir), _definitions(spark, data_dir), start, end, max_rows)


def daily_usage(spark: SparkSession, data_dir: str, as_of=WINDOW_END) -> DataFrame:
    """Per series and day: time covered, mean weighted by time, consumption and closing value."""
    return U.daily_usage(_history(spark, data_dir), as_of)


def backfill_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the readings of saved API responses that the stored history lacks; return them.

    Writes to ``out_dir`` what is to be added to the stored tables: ``history``
    rows with new ``seq`` numbers, and ``definitions`` of series without one.
    ``failed_responses`` lists the responses to request again.  What an earlier
    run added there counts as stored, so running again adds nothing.
    """
    out = out_dir or run_folder(spark, "backfill")
    history, definitions = _history(spark, data_dir), _definitions(spark, data_dir)
    if is_directory(spark, f"{out}/history"):
        history = history.unionByName(spark.read.schema(PROPERTY_HISTORY).parquet(f"{out}/history").select(*HISTORY_COLUMNS))
    if is_directory(spark, f"{out}/definitions"):
        definitions = definitions.unionByName(spark.read.schema(PROPERTY_DEFINITIONS).parquet(f"{out}/definitions"))
    responses = read_table(spark, data_dir, "history_responses")
    readings = durable(read_history_xml(responses))
    last = history.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    added = numbered(B.missing_readings(readings, history), "seq", last + 1)
    write_history(added.withColumn("associated_text", F.lit(None).cast("string")).select(*HISTORY_COLUMNS), f"{out}/history")
    B.missing_definitions(readings, definitions).write.mode("append").parquet(f"{out}/definitions")
    B.failed_responses(responses).write.mode("overwrite").parquet(f"{out}/failed_responses")
    return added.select(*B.READING)


def orphan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with history but no definition."""
    return A.orphan_series(_history(spark, data_dir), _definitions(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str, start="2026-03-15T00:00:00Z") -> DataFrame:
    """Per-series diagnostics: rows, rows since start, longest texts."""
    return A.series_profile(_history(spark, data_dir), start)


def definition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: stored rows against rows the history API returns."""
    return A.definition_coverage(_history(spark, data_dir), _definitions(spark, data_dir))


def event_rates(spark: SparkSession, data_dir: str, horizon_hours: float = 24, max_rows: int = 20000) -> DataFrame:
    """Per-series update rate and projected rows against the response cap."""
    return A.event_rates(_history(spark, data_dir), horizon_hours, max_rows)


def history_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and day: row counts and min, max and mean value."""
    return A.history_daily_summary(_history(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: value count with approximate median and 95th percentile."""
    return A.approx_value_quantiles(_history(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str, k: float = 3.0, min_history: int = 5) -> DataFrame:
    """Each reading scored against the earlier readings of its series."""
    return O.zscore_outliers(_history(spark, data_dir), k, min_history)


def correlate_series(spark: SparkSession, data_dir: str, min_overlap: int = 3) -> DataFrame:
    """Pearson correlation of daily means between properties of one device."""
    return O.correlate_series(_history(spark, data_dir), min_overlap)


def correlated_series_groups(spark: SparkSession, data_dir: str, r_min: float = 0.8) -> DataFrame:
    """Groups of a device's series linked by strong daily correlation."""
    return O.correlated_groups(O.correlate_series(_history(spark, data_dir)), r_min)


def robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series baseline by repeated 3-sigma clipping."""
    return O.robust_baseline(_history(spark, data_dir))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings scored against robust profiles learned from the stored history."""
    return O.learned_anomaly_scores(_history(spark, data_dir), read_table(spark, data_dir, "device_logs"))


def history_gaps(spark: SparkSession, data_dir: str, factor: float = 5.0, min_intervals: int = 5) -> DataFrame:
    """Silences per series, for spotting sensors that stopped reporting."""
    return O.history_gaps(_history(spark, data_dir), factor, min_intervals)


def node_rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, property and UTC hour: counts and min, max and mean value, for dashboards."""
    return A.hourly_rollup(_history(spark, data_dir))


def peak_demand(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END, minutes: int = 15) -> DataFrame:
    """Highest and mean combined power draw of all meters per quarter hour, to foresee peak charges."""
    return demand(_history(spark, data_dir), start, end, minutes)


def reading_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the state of its device just before it, as input for outlier models."""
    return C.reading_context(_history(spark, data_dir))


def daily_pattern_scores(spark: SparkSession, data_dir: str, learn_until="2026-03-22T00:00:00Z", min_history: int = 5, k: float = 3.0) -> DataFrame:
    """New readings scored against the daily pattern that each series showed before a date."""
    return C.daily_pattern_scores(_history(spark, data_dir), read_table(spark, data_dir, "device_logs"), learn_until, min_history, k)


def usage_forecast(spark: SparkSession, data_dir: str, as_of=WINDOW_END) -> DataFrame:
    """Each meter's power use in the next 24 hours, by the forecast that did best on its last week."""
    return forecast(_history(spark, data_dir), as_of)


def behaviour_shift(spark: SparkSession, data_dir: str, split="2026-03-16T00:00:00Z", min_readings: int = 10) -> DataFrame:
    """Series whose values as a whole moved between two periods, such as drifting sensors."""
    return P.behaviour_shift(_history(spark, data_dir), split, min_readings)


def follow_up_patterns(spark: SparkSession, data_dir: str, minutes: float = 5) -> DataFrame:
    """Properties of a device that change soon after one another, and how much more often than by chance."""
    return P.follow_up_patterns(_history(spark, data_dir), minutes)
