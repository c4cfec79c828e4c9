"""Shifts, follow-ups, forecasts and incidents against plain Python versions."""

import bisect
import collections
import datetime as dt
import itertools
import math
import random
import statistics

import pytest
from eventide.operators.forecast import usage_forecast
from eventide.operators.patterns import behaviour_shift, follow_up_patterns
from eventide.schemas import PROPERTY_HISTORY

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)


def table(spark, rows):
    return spark.createDataFrame([(s, t, n, p, None, None, None, v, None, None) for s, t, n, p, v in rows], PROPERTY_HISTORY).repartition(5)


@pytest.fixture
def many_partitions(spark):
    """Small shuffles stay spread, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_shift_equals_a_comparison_of_all_shares(spark, many_partitions):
    rng = random.Random(3)
    rows = []
    # Made-up series: one drifts, one has many ties, one is short, one is old only; some values are no numbers.
    for node, prop, n, shift in [("A", "ST", 900, 0.4), ("A", "CC", 300, 0.0), ("B ", "ST", 19, 1.0), ("b", "ST", 50, 2.0)]:
        for _ in range(n):
            old = rng.random() < 0.5 or node == "b"
            value = rng.choice([math.nan, math.inf, None]) if rng.random() < 0.05 else rng.gauss(0 if old else shift, 1)
            value = round(value) if prop == "CC" and value and math.isfinite(value) else value
            rows.append((len(rows), START + DAY * rng.uniform(0, 4) + (0 if old else 1) * 5 * DAY, node, prop, None if value is None else float(value)))
    rows += [(k, START + 5 * DAY, "A", "CC", zero) for k, zero in enumerate([0.0, -0.0] * 5)]
    got = {(r.node_address, r.property_id): r for r in behaviour_shift(table(spark, rows), START + 5 * DAY).collect()}
    values = collections.defaultdict(lambda: ([], []))
    for _, when, node, prop, value in rows:
        if value is not None and math.isfinite(value):
            values[node, prop][when >= START + 5 * DAY].append(value)
    want = {k: v for k, v in values.items() if min(map(len, v)) >= 10}
    assert got.keys() == want.keys() and {("A", "ST"), ("A", "CC")} <= want.keys() and ("b", "ST") not in want
    for key, (old, new) in want.items():
        r, old, new = got[key], sorted(old), sorted(new)
        distance = max(abs(bisect.bisect_right(old, x) / len(old) - bisect.bisect_right(new, x) / len(new)) for x in old + new)
        assert (r.n_old, r.n_new) == (len(old), len(new)) and r.distance == pytest.approx(distance, rel=1e-12)
        assert (r.mean_old, r.mean_new) == pytest.approx((statistics.fmean(old), statistics.fmean(new)), abs=1e-12)
        assert r.changed == (distance > 1.358 * math.sqrt((len(old) + len(new)) / (len(old) * len(new))))
    assert got["A", "ST"].changed
    assert behaviour_shift(table(spark, rows).limit(0), START).count() == 0


@pytest.mark.parametrize("moved", [0, 123_456_789])
def test_follow_ups_equal_a_search_through_all_moments(spark, moved):
    rng = random.Random(5)
    times = collections.defaultdict(set)
    for _ in range(500):
        times[rng.choice("AAB"), rng.choice(["ST", "ST", "CC", "OL"])].add(rng.choice([rng.randrange(0, 40_000), 300 * rng.randrange(100)]) * 1_000_000 + rng.choice([0, 0, 1]))
    times["C", "ST"] = {5}
    rows = [(0, START + dt.timedelta(microseconds=t + moved), n, p, None) for (n, p), ts in times.items() for t in ts]
    got = {tuple(r)[:3]: r for r in follow_up_patterns(table(spark, rows + rows[:50])).collect()}
    window, want = 300_000_000, {}
    for (node, a), (other, b) in itertools.permutations(times, 2):
        if node != other:
            continue
        followed = sum(any(t < m <= t + window for m in times[node, b]) for t in times[node, a])
        every = [t for (n, _), ts in times.items() if n == node for t in ts]
        covered, end = 0, min(every)
        for m in sorted(times[node, b]):
            covered += m - max(end, m - window)
            end = m
        if followed:
            want[node, a, b] = (len(times[node, a]), followed, followed / len(times[node, a]), covered / (max(every) - min(every)))
    assert got.keys() == want.keys() and len(want) > 8
    for key, (moments, followed, share, chance) in want.items():
        r = got[key]
        assert (r.moments, r.followed) == (moments, followed)
        assert (r.share, r.chance, r.lift) == pytest.approx((share, chance, share / chance), rel=1e-12)


def test_forecast_picks_what_did_best_on_known_days(spark):
    rng = random.Random(7)
    # Made-up meters: one repeats a daily cycle, one a weekly one, one stepped up yesterday, one is new.
    def watts(node, k):
        if node == "daily":
            return 100.0 * (k % 24) + rng.uniform(-40, 40)
        if node == "weekly":
            return 2000.0 * (k // 24 % 7 == 2) + 10 * (k % 24)
        return 50.0 if k < 29 * 24 else 900.0

    as_of = START + 30 * DAY
    hourly = {(n, k): watts(n, k) for n, since in [("daily", 0), ("weekly", 0), ("stepped", 0), ("new", 30 * 24 - 5)] for k in range(since, 30 * 24)}
    rows = [(i, START + k * HOUR, n, "TPW", v) for i, ((n, k), v) in enumerate(hourly.items())]
    rows += [(9999, as_of + MINUTE, "daily", "TPW", 1e9), (9998, as_of - MINUTE, "daily", "ST", 1e9)]
    got = collections.defaultdict(dict)
    for r in usage_forecast(table(spark, rows), as_of + 5 * MINUTE).collect():
        got[r.node_address][r.hour_start.replace(tzinfo=None)] = r
    assert got.keys() == {"daily", "weekly", "stepped", "new"}

    def guesses(node, k, day_start):
        latest = hourly.get((node, day_start - 1))
        month = [hourly[node, j] for j in range(k - 28 * 24, k, 24) if (node, j) in hourly]
        return {"latest": latest, "day_before": hourly.get((node, k - 24), latest), "week_before": hourly.get((node, k - 168), latest), "usual": statistics.fmean(month) if month else latest}

    for node, ahead in got.items():
        errors = collections.defaultdict(list)
        for k in range(23 * 24, 30 * 24):
            for name, guess in guesses(node, k, k - k % 24).items():
                if (node, k) in hourly and guess is not None:
                    errors[name].append(abs(guess - hourly[node, k]))
        best = min(errors, key=lambda name: statistics.fmean(errors[name])) if errors else "latest"
        assert len(ahead) == 24
        for k in range(24):
            r = ahead[(as_of + k * HOUR).replace(tzinfo=None)]
            assert r.method == best and r.forecast_watts == pytest.approx(guesses(node, 720 + k, 720)[best])
            assert r.expected_error == (pytest.approx(statistics.fmean(errors[best])) if errors else None)
    assert {n: next(iter(h.values())).method for n, h in got.items()} | {"stepped": ""} == {"daily": "usual", "weekly": "week_before", "stepped": "", "new": "latest"}


def plain_incidents(alerts, gap=HOUR):
    out = {}
    for node in {a[1] for a in alerts}:
        group = []
        for a in sorted((a for a in alerts if a[1] == node), key=lambda a: (a[2], a[0])) + [None]:
            if group and (a is None or a[2] - group[-1][2] > gap):
                out[group[0][0]] = (node, group[0][2], group[-1][2], len(group), max(g[3] for g in group))
                group = []
            group.append(a)
    return out


def by_seq(df):
    return {r.seq: (r.node_id, r.started_at.astimezone(dt.timezone.utc), r.ended_at.astimezone(dt.timezone.utc), r.alerts, r.peak_value) for r in df.collect()}
