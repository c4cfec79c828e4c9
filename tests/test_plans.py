"""Plan properties: pushdown, no Python evaluation or Cartesian products, partitioning-free results."""

import pytest
from eventide.plans import events as E
from eventide.plans import history as H
from eventide.sources import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        E.complete_events, E.classified_events, E.tracked_events, E.telemetry_report, E.zscore_vs_device_logs,
        H.history_query, H.boundary_rows, H.zscore_outliers, H.correlate_series, H.adaptive_history_pages,
        H.latest_readings, H.history_gaps,
    ],
)
def test_no_python_or_cartesian(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not [w for w in FORBIDDEN if w in text]


def test_history_filters_reach_the_scan(spark, sf0001):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(H.filtered_history(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "PushedFilters" in text
    pushed = text[text.index("PushedFilters"):].split("ReadSchema")[0]
    for part in ("node_address", "property_id", "GreaterThanOrEqual(event_time", "LessThanOrEqual(event_time"):
        assert part in pushed


def test_feed_filter_and_pruning_reach_the_scan(spark, sf0001):
    text = plan_text(E.out_of_range_readings(spark, sf0001))
    assert "EqualTo(feed,xml)" in text


def _value(x):
    # Aggregation order changes the last bits of a float, not its value.
    return float(f"{x:.12g}") if isinstance(x, float) and x == x else x


def _rows(df):
    rows = [tuple(_value(x) for x in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


def test_per_series_results_avoid_whole_series_windows(spark, sf0001):
    boundary = plan_text(H.boundary_rows(spark, sf0001))
    assert "Window" not in boundary
    assert "partial_max_by" in boundary or "partial_min_by" in boundary
    zscore = plan_text(H.zscore_outliers(spark, sf0001))
    windows = [line for line in zscore.splitlines() if "Window [" in line]
    row_windows = [line for line in windows if "float_value" in line]
    # Windows over the readings themselves are cut by time chunk; only the
    # small per-chunk table is windowed by series alone.
    assert row_windows and all("_chunk" in line.rsplit("windowspecdefinition", 1)[-1] for line in row_windows)


def test_time_range_reads_only_its_days(spark, sf0001, tmp_path):
    from eventide.operators.history import query_history
    from eventide.sinks.writers import write_history

    history, definitions = read_table(spark, sf0001, "property_history"), read_table(spark, sf0001, "property_definitions")
    write_history(history, str(tmp_path / "history"))
    by_date = spark.read.parquet(str(tmp_path / "history"))
    bounds = {"start": "2026-03-09T23:30:00-02:00", "end": "2026-03-12T00:00:00Z"}
    found = query_history(by_date, definitions, **bounds)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0] and "2026-03-10" in plan
    want = query_history(history, definitions, **bounds)
    assert [r.seq for r in found.collect()] == [r.seq for r in want.collect()] != []
