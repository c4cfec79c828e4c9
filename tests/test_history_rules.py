"""History request rules on a small literal history, and brute-force checks of planners."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import history as H
from eventide.schemas import PROPERTY_DEFINITIONS, PROPERTY_HISTORY

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def small(spark):
    # A made-up history: series A/ST at 10, 20, 30, 40 s, A/OL at 5 s, and
    # B/ST at 25 s without a definition.
    rows = [
        (1, at(10), "A", "ST"), (2, at(20), "A", "ST"), (3, at(30), "A", "ST"), (4, at(40), "A", "ST"),
        (5, at(5), "A", "OL"), (6, at(25), "B", "ST"),
    ]
    history = spark.createDataFrame(
        [(s, t, n, p, 2, 0, 1, 1.0, "x", None) for s, t, n, p in rows], PROPERTY_HISTORY
    )
    defs = spark.createDataFrame(
        [("A", "ST", "Status", at(0), None), ("A", "OL", "On level", at(0), None)], PROPERTY_DEFINITIONS
    )
    return history, defs


def seconds(df):
    return [int((r.event_time.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()) for r in df.collect()]


def test_range_inclusive(small):
    h, d = small
    assert seconds(H.query_history(h, d, start=at(20), end=at(30))) == [20, 30]


def test_boundary_rows_per_series(small):
    h, d = small
    got = H.query_history(h, d, start=at(20), end=at(30), one_before=True, one_after=True)
    assert seconds(got) == [5, 10, 20, 30, 40]


def test_single_instant_with_flags(small):
    h, d = small
    got = H.query_history(h, d, properties="ST", start=at(25), end=at(25), one_before=True, one_after=True)
    assert seconds(got) == [20, 30]


def test_desc_limit(small):
    h, d = small
    got = H.query_history(h, d, start=at(20), end=at(30), one_before=True, one_after=True, sort="DESC", limit=2)
    assert seconds(got) == [40, 30]


def test_no_arguments(small):
    h, d = small
    assert seconds(H.query_history(h, d)) == [5, 10, 20, 30, 40]


def test_bad_sort_and_time_fail_early(small):
    h, d = small
    with pytest.raises(ValueError):
        H.query_history(h, d, sort="UP")
    with pytest.raises(ValueError):
        H.query_history(h, d, start="yesterday")


def test_page_numbers_last_page_holds_end(small):
    h, _ = small
    paged = H.page_history(h, at(0), at(40), chunk_hours=10 / 3600)
    got = {int((r.event_time.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()): r.page for r in paged.collect()}
    assert got == {5: 0, 10: 1, 20: 2, 25: 2, 30: 3, 40: 3}


def test_upsert_is_idempotent(spark, small):
    _, d = small
    # Made-up status events, one of them delivered twice.
    events = spark.createDataFrame(
        [("A", "ST", "Estado", at(50), 9), ("A", "ST", "Estado", at(50), 9), ("C", "OL", None, at(60), 10)],
        PROPERTY_DEFINITIONS,
    )
    once = H.upsert_definitions(d, events)
    twice = H.upsert_definitions(once, events)
    def key(r):
        return (r.node_address, r.property_id)

    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)
    got = {key(r): r.property_name for r in once.collect()}
    assert got == {("A", "ST"): "Estado", ("A", "OL"): "On level", ("C", "OL"): None}


def brute_force_pages(times_us, start, end, max_rows):
    pages, out = [(start, end)], []
    while pages:
        s, e = pages.pop()
        last = e == end
        n = sum(1 for t in times_us if s <= t < e or (last and t == e))
        if n > max_rows and e - s >= 2_000_000:
            mid = s + (e - s) // 2
            pages += [(s, mid), (mid, e)]
        else:
            out.append((s, e, n))
    return sorted(out)


def test_adaptive_pages_match_brute_force(spark, sf0001):
    from eventide.sources import read_table
    from eventide.operators.util import epoch_micros

    history = read_table(spark, sf0001, "property_history")
    start, end = "2026-03-01T00:00:00Z", "2026-03-31T00:00:00Z"
    got = H.adaptive_pages(history, start, end, max_rows=40)
    pdf = history.select("node_address", F.unix_micros("event_time").alias("t")).toPandas()
    s, e = epoch_micros(start), epoch_micros(end)
    for node, grp in pdf.groupby("node_address"):
        times = [t for t in grp.t if s <= t <= e]
        if not times:
            continue
        want = brute_force_pages(times, s, e, 40)
        rows = got.filter(F.col("node_address") == node).select(
            F.unix_micros("page_start").alias("s"), F.unix_micros("page_end").alias("e"), "row_count"
        ).collect()
        assert sorted((r.s, r.e, r.row_count) for r in rows) == want, node


def test_adaptive_pages_do_not_copy_readings_for_each_halving(spark, sf0001, capsys):
    from eventide.sources import read_table

    history = read_table(spark, sf0001, "property_history")
    H.adaptive_pages(history, "2026-03-01T00:00:00Z", "2026-03-31T00:00:00Z", max_rows=400).explain()
    assert "Generate" not in capsys.readouterr().out


def test_adaptive_pages_deep_splits_and_empty_halves(spark):
    from eventide.operators.util import epoch_micros

    # Made-up rows: a burst of 60 readings within one second, plus a few spread out.
    start, end = "2026-03-01T00:00:00Z", "2026-03-02T00:00:00Z"
    s, e = epoch_micros(start), epoch_micros(end)
    burst = [s + 3_600_000_000 * 5 + k * 10_000 for k in range(60)]
    spread = [s + 3_600_000_000 * h for h in (1, 9, 17, 23)] + [e]
    times = burst + spread
    rows = [
        (i, BASE.replace(day=1) + dt.timedelta(microseconds=t - s), "N", "ST", None, None, None, None, None, None)
        for i, t in enumerate(times)
    ]
    history = spark.createDataFrame(rows, PROPERTY_HISTORY)
    got = H.adaptive_pages(history, start, end, max_rows=10).select(
        F.unix_micros("page_start").alias("s"), F.unix_micros("page_end").alias("e"), "row_count"
    )
    got_rows = sorted((r.s, r.e, r.row_count) for r in got.collect())
    want = brute_force_pages(times, s, e, 10)
    assert got_rows == want
    assert any(n == 0 for _, _, n in want)
    assert any(n > 10 for _, _, n in want)
