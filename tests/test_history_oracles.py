"""History and report jobs against their SQL statements, on sf0.01 and on the odd tables."""

import os

import pytest

from eventide.plans import events as E
from eventide.plans import history as H
from eventide.plans.oracles import oracle_queries
from tests.compare import assert_same_rows, duckdb_result

JOBS = {
    "orphan_series": H.orphan_series,
    "series_profile": H.series_profile,
    "definition_coverage": H.definition_coverage,
    "event_rates": H.event_rates,
    "history_daily_summary": H.history_daily_summary,
    "filter_history": H.filtered_history,
    "with_definitions": H.history_with_names,
    "history_query": H.history_query,
    "boundary_rows": H.boundary_rows,
    "latest_readings": H.latest_readings,
    "page_history": H.paged_history,
    "prune_history": H.pruned_history,
    "device_log_daily_stats": E.device_log_daily_stats,
    "duplicate_deliveries": E.duplicate_deliveries,
    "correlate_series": H.correlate_series,
    "zscore_outliers": H.zscore_outliers,
    "node_rollup_hourly": H.node_rollup_hourly,
}


def test_every_sql_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    sql = oracle_queries()[name]
    assert_same_rows(JOBS[name](spark, data), duckdb_result(data, sql), rel=1e-7)
