"""Event reports against pandas computations over the normalized events."""

import math

import numpy as np
import pandas as pd

from eventide.operators import normalize as N
from eventide.plans import events as E
from eventide.sources import read_table


def _events(spark, data, feeds=("xml", "provider")):
    events = N.normalize_events(read_table(spark, data, "raw_events"), feeds)
    return events.select("seq", "source", "node_id", "control", "value", "received_at").toPandas()


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return math.nan


def _key(r):
    return tuple("" if x is None else str(x) for x in r)


def test_telemetry_matches_pandas(spark, sf001):
    ev = _events(spark, sf001)
    ev["window_start"] = ev.received_at.dt.floor("h")
    ev["complete"] = ev.node_id.notna() & ev.value.notna()
    ev["anomaly"] = ev.complete & (ev.value.map(_number) > 1000)
    want = (
        ev.groupby(["window_start", "source"])
        .agg(events=("seq", "size"), complete=("complete", "sum"), anomalies=("anomaly", "sum"), nodes=("node_id", "nunique"))
        .reset_index()
    )
    want_rows = [(r.window_start.to_pydatetime(), r.source, r.events, r.complete, r.anomalies, r.nodes) for r in want.itertuples()]
    got = [tuple(r) for r in E.telemetry_report(spark, sf001).collect()]
    assert sorted(got, key=_key) == sorted(want_rows, key=_key)


def test_node_activity_and_tracking_match_pandas(spark, sf001):
    ev = _events(spark, sf001)
    complete = ev[ev.node_id.notna() & ev.value.notna()]
    want = {}
    for node, grp in complete.groupby("node_id"):
        want[node] = (len(grp), grp.received_at.min().to_pydatetime(), grp.received_at.max().to_pydatetime(),
                      sorted(set(grp.source)), grp.control.dropna().nunique())
    got = {r.node_id: (r.events, r.first_seen, r.last_seen, list(r.sources), r.controls)
           for r in E.node_activity(spark, sf001).collect()}
    assert got == want

    tracking = [tuple(r) for r in read_table(spark, sf001, "tracked_series").collect()]
    pairs = {(n, c) for n, c, _ in tracking}

    def tracked(r):
        return (r.node_id, None) in pairs or (r.node_id, r.control) in pairs

    want_t = sorted(((r.seq, r.source, r.node_id, r.control, r.value) for r in complete.itertuples() if tracked(r)), key=_key)
    got_t = sorted((tuple(r) for r in E.tracked_events(spark, sf001).collect()), key=_key)
    assert got_t == want_t


def test_baseline_zscores_match_pandas(spark, sf001):
    logs = read_table(spark, sf001, "device_logs").toPandas()
    logs = logs[np.isfinite(logs.value)]
    base = logs.groupby("node_id").value.agg(["count", "mean", "std"])
    ev = _events(spark, sf001)
    complete = ev[ev.node_id.notna() & ev.value.notna()]
    want = {}
    for r in complete.itertuples():
        x = _number(r.value)
        if x is None or not math.isfinite(x):
            continue
        z = None
        if r.node_id in base.index:
            n, m, s = base.loc[r.node_id]
            if n >= 5 and s != 0:
                z = (x - m) / s
        want.setdefault(r.seq, []).append((r.node_id, x, z))
    got = {}
    for r in E.zscore_vs_device_logs(spark, sf001).collect():
        got.setdefault(r.seq, []).append((r.node_id, r.value_num, r.z))
    assert set(got) == set(want)
    for seq in want:
        for (n1, x1, z1), (n2, x2, z2) in zip(sorted(got[seq], key=str), sorted(want[seq], key=str)):
            assert (n1, x1) == (n2, x2)
            assert (z1 is None) == (z2 is None) and (z1 is None or math.isclose(z1, z2, rel_tol=1e-9, abs_tol=1e-12))
