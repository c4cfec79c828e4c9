"""Power peaks, readings in context and daily patterns against plain Python versions."""

import collections
import datetime as dt
import math
import random
import statistics

import pytest

from eventide.operators.context import daily_pattern_scores, reading_context
from eventide.operators.demand import peak_demand
from eventide.schemas import DEVICE_LOGS, PROPERTY_HISTORY

START = dt.datetime(2026, 3, 1)
HOURS = 80


@pytest.fixture(scope="module")
def rows():
    """Made-up readings with ties, repeats, gaps, nulls and values that are no numbers."""
    rng = random.Random(11)
    out = []
    for seq in rng.sample(range(5000), 900):
        node, prop = rng.choice(["A", "A", "A", "B 1", "C"]), rng.choice(["TPW", "TPW", "ST", "CC"])
        when = START + dt.timedelta(minutes=rng.randrange(-600, HOURS * 60), microseconds=rng.choice([0, 0, 1]))
        out.append((seq, when, node, prop, rng.choice([None, math.nan, math.inf, -2.5, 0.0, *(rng.uniform(0, 900) for _ in range(9))])))
    out += [(6000, START, "A", "TPW", 7.0), (6001, START, "A", "TPW", 7.0), (6002, START + dt.timedelta(hours=24), "A", "TPW", 8.0)]
    return out


@pytest.fixture(scope="module")
def history(spark, rows):
    utc = dt.timezone.utc
    return spark.createDataFrame([(s, t.replace(tzinfo=utc), n, p, None, None, None, v, None, None) for s, t, n, p, v in rows], PROPERTY_HISTORY).repartition(5).cache()


def finite(rows):
    return sorted((r for r in rows if r[4] is not None and math.isfinite(r[4])), key=lambda r: (r[1], r[0]))


def test_peak_demand_equals_a_walk_through_time(rows, history):
    end, step = START + dt.timedelta(hours=HOURS), dt.timedelta(minutes=15)
    power = [r for r in finite(rows) if r[3] == "TPW" and r[1] < end]
    got = {r.interval_start: r for r in peak_demand(history, START, end).collect()}
    assert len(got) == HOURS * 4
    held, k, now = {}, 0, START
    while now < end:
        while k < len(power) and power[k][1] <= now:
            held[power[k][2]] = power[k][4]
            k += 1
        levels, area, at = {}, 0.0, now
        while at < now + step:
            stop = min(now + step, power[k][1]) if k < len(power) else now + step
            levels[at] = sum(held.values())
            area += levels[at] * (stop - at).total_seconds()
            at = stop
            while k < len(power) and power[k][1] <= at and at < now + step:
                held[power[k][2]] = power[k][4]
                k += 1
        r = got[now]
        assert r.peak_watts == pytest.approx(max(levels.values()), abs=1e-6) and r.mean_watts == pytest.approx(area / step.total_seconds(), abs=1e-6)
        assert levels[r.peak_at] == pytest.approx(r.peak_watts, abs=1e-6)
        now += step
    empty = peak_demand(history.limit(0), START, START + dt.timedelta(hours=1)).collect()
    assert [(r.peak_watts, r.mean_watts) for r in empty] == [(0, 0)] * 4


def test_context_equals_a_walk_through_the_readings(rows, history):
    past, want = collections.defaultdict(list), {}
    for seq, when, node, prop, value in finite(rows):
        mine = past[node, prop]
        near = [v for t, v in mine if when - t <= dt.timedelta(hours=24)]
        state = {p: seen[-1][1] for (n, p), seen in past.items() if n == node and p != prop and seen}
        previous = (mine[-1][1], (when - mine[-1][0]).total_seconds()) if mine else (None, None)
        want[seq] = (node, prop, when, value, *previous, statistics.fmean(near) if near else None, state)
        mine.append((when, value))
    got = reading_context(history).collect()
    assert len(got) == len(want) > 700
    for r in got:
        assert tuple(r)[1:7] == want[r.seq][:6] and r.state == want[r.seq][7]
        assert r.mean_24h == (want[r.seq][6] and pytest.approx(want[r.seq][6], rel=1e-9, abs=1e-9))
    assert reading_context(history.limit(0)).count() == 0


def test_scores_equal_plain_profiles(spark, rows, history):
    logs = [(s, t.isoformat(), n, v, 2) for s, t, n, _, v in rows if v is not None]
    until = START + dt.timedelta(hours=60)
    readings = [("property_history", s, n, p, v, t) for s, t, n, p, v in finite(rows)]
    readings += [("device_logs", s, n, None, v, t) for s, t, n, _, v in finite(rows)]
    hours, series = collections.defaultdict(list), collections.defaultdict(list)
    for name, _, node, prop, value, when in readings:
        if when < until:
            hours[name, node, prop, when.hour].append(value)
            series[name, node, prop].append(value)
    got = {(r.source_table, r.reading_id): r for r in daily_pattern_scores(history, spark.createDataFrame(logs, DEVICE_LOGS), until).collect()}
    assert got.keys() == {r[:2] for r in readings if r[5] >= until}
    seen = collections.Counter()
    for name, number, node, prop, value, when in readings:
        if when < until:
            continue
        options = [("hour", hours[name, node, prop, when.hour]), ("series", series[name, node, prop])]
        profile, values = next(((p, v) for p, v in options if len(v) >= 5), (None, []))
        r = got[name, number]
        seen[profile] += 1
        assert (r.node_id, r.property_id, r.value, r.profile) == (node, prop, value, profile)
        score = abs(value - statistics.fmean(values)) / statistics.stdev(values) if len(set(values)) > 1 else None
        assert r.score == (score and pytest.approx(score, rel=1e-9)) and r.is_anomaly == (None if score is None else score > 3)
    assert seen["hour"] and seen["series"]
