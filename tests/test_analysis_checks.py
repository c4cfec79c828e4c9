"""Brute-force checks of clipping baselines, correlation groups and learned scores."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from eventide.operators import outliers as O
from eventide.sources import read_table


def clip(values, sigma=3.0, min_keep=5):
    kept, rounds = list(values), 0
    while len(kept) >= 2:
        m, s = np.mean(kept), np.std(kept, ddof=1)
        if s == 0:
            break
        nxt = [x for x in kept if abs(x - m) <= sigma * s]
        if len(nxt) == len(kept) or len(nxt) < min_keep:
            break
        kept, rounds = nxt, rounds + 1
    return len(kept), (np.mean(kept) if kept else None), (np.std(kept, ddof=1) if len(kept) >= 2 else None), rounds


def test_robust_baseline_matches_brute_force(spark, sf0001):
    history = read_table(spark, sf0001, "property_history")
    got = {(r.node_address, r.property_id): r for r in O.robust_baseline(history).collect()}
    pdf = history.select("node_address", "property_id", "float_value").toPandas()
    pdf = pdf[pdf.float_value.notna() & np.isfinite(pdf.float_value.astype(float))]
    assert len(got) == pdf.groupby(["node_address", "property_id"]).ngroups
    for key, grp in pdf.groupby(["node_address", "property_id"]):
        n_kept, mean, sd, rounds = clip(list(grp.float_value))
        r = got[key]
        assert (r.n_all, r.n_kept, r.rounds) == (len(grp), n_kept, rounds), key
        assert math.isclose(r.mean, mean, rel_tol=1e-9, abs_tol=1e-9)
        assert (r.stddev is None) == (sd is None)


def test_correlated_groups_are_components(spark):
    # Made-up correlations: one chain of strong links, one weak link, one null.
    corr = spark.createDataFrame(
        [("N", "A", "B", 5, 0.9), ("N", "B", "C", 5, -0.85), ("N", "C", "D", 5, 0.1), ("N", "D", "E", 5, None),
         ("N", "E", "F", 5, 0.95), ("M", "X", "Y", 4, 0.81)],
        "node_address STRING, property_a STRING, property_b STRING, n_days BIGINT, r DOUBLE",
    )
    got = {(r.node_address, r.property_id): r.group_id for r in O.correlated_groups(corr).collect()}
    assert got == {
        ("N", "A"): "A", ("N", "B"): "A", ("N", "C"): "A",
        ("N", "E"): "E", ("N", "F"): "E", ("M", "X"): "X", ("M", "Y"): "X",
    }


def test_learned_scores_flag_planted_spikes(spark):
    # Made-up readings for this test: a steady series with two planted spikes.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        t = pd.Timestamp("2026-03-01", tz="UTC") + pd.Timedelta(minutes=15 * i)
        v = 20.0 + rng.normal(0, 0.5)
        if i in (150, 300):
            v = 60.0
        rows.append((i, t.to_pydatetime(), "N1", "CLITEMP", 4, 1, None, float(v), None, None))
    history = spark.createDataFrame(
        rows,
        "seq BIGINT, event_time TIMESTAMP, node_address STRING, property_id STRING, uom INT, precision INT, "
        "scaled_value BIGINT, float_value DOUBLE, formatted_value STRING, associated_text STRING",
    )
    logs = spark.createDataFrame([], "id BIGINT, timestamp STRING, node_id STRING, value DOUBLE, uom INT")
    scored = O.learned_anomaly_scores(history, logs, min_support=5)
    flagged = sorted(r.row_id for r in scored.filter("is_anomaly").collect())
    assert flagged == [150, 300]


def test_correlation_pairs_restrict_result(spark, sf0001):
    history = read_table(spark, sf0001, "property_history")
    everything = O.correlate_series(history)
    some = everything.select("property_a", "property_b").distinct().limit(2)
    chosen = O.correlate_series(history, pairs=some.select(F.col("property_b").alias("property_a"), F.col("property_a").alias("property_b")))
    want = everything.join(some, ["property_a", "property_b"], "left_semi").select(*everything.columns)
    assert sorted(map(tuple, chosen.collect())) == sorted(map(tuple, want.collect()))


def test_nested_history_keeps_every_row(spark, sf0001):
    from eventide.operators.history import nest_history

    history = read_table(spark, sf0001, "property_history")
    nested = nest_history(history)
    flat = nested.select("node_address", F.explode("properties").alias("p")).select(
        "node_address", "p.property_id", F.explode("p.events").alias("e")
    )
    assert flat.count() == history.count()
    first = nested.first()
    ids = [p.property_id for p in first.properties]
    assert ids == sorted(ids)
    for p in first.properties:
        keys = [(e.event_time, e.seq) for e in p.events]
        assert keys == sorted(keys)


def test_history_gaps_match_brute_force(spark, sf001):
    history = read_table(spark, sf001, "property_history")
    got = sorted(
        (r.node_address, r.property_id, r.gap_end.isoformat(), round(r.gap_seconds, 6))
        for r in O.history_gaps(history).collect()
    )
    pdf = history.select("node_address", "property_id", "event_time", "seq").toPandas()
    want = []
    for (node, prop), grp in pdf.groupby(["node_address", "property_id"]):
        grp = grp.sort_values(["event_time", "seq"])
        t = grp.event_time.astype("int64").to_numpy() // 1000
        if t.dtype != np.int64 or len(t) < 2:
            continue
        intervals = np.diff(t)
        if len(intervals) < 5:
            continue
        median = np.sort(intervals)[math.ceil(0.5 * len(intervals)) - 1]
        if median <= 0:
            continue
        for k, iv in enumerate(intervals):
            if iv > 5.0 * median:
                end = grp.event_time.iloc[k + 1].to_pydatetime().replace(tzinfo=None)
                want.append((node, prop, end.isoformat(), round(iv / 1e6, 6)))
    assert got == sorted(want)


def test_history_xml_matches_element_tree(spark, sf001):
    import datetime as dt
    import xml.etree.ElementTree as ET

    from eventide.sources.history_xml import read_history_xml

    responses = read_table(spark, sf001, "history_responses")
    want = []
    for rid, _, body in (tuple(r) for r in responses.collect()):
        try:
            root = ET.fromstring(body)
        except (ET.ParseError, TypeError):
            continue
        for node in root.findall("node"):
            for prop in node.findall("properties/property"):
                for ev in prop.findall("event"):
                    v = ev.find("value")
                    ts = dt.datetime.fromisoformat(ev.get("timestamp").replace("Z", "+00:00"))
                    child = {c.tag: c.text for c in v} if v is not None else {}
                    want.append((
                        rid, node.get("id"), prop.get("id"), prop.get("name"),
                        ts.astimezone(dt.timezone.utc).replace(tzinfo=None),
                        int(v.get("uom")) if v is not None and v.get("uom") else None,
                        int(v.get("precision")) if v is not None and v.get("precision") else None,
                        int(child["scaled"]) if child.get("scaled") else None,
                        float(child["float"]) if child.get("float") else None,
                        child.get("formatted"),
                    ))
    got = [tuple(r) for r in read_history_xml(responses).collect()]
    def key(r):
        return tuple("" if x is None else str(x) for x in r)

    assert len(want) > 0
    assert sorted(got, key=key) == sorted(want, key=key)


def test_correlated_groups_match_union_find(spark, sf001):
    history = read_table(spark, sf001, "property_history")
    corr = O.correlate_series(history)
    links = [(r.node_address, r.property_a, r.property_b) for r in corr.collect() if r.r is not None and abs(r.r) >= 0.8]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for node, a, b in links:
        ra, rb = find((node, a)), find((node, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {key: find(key)[1] for key in list(parent)}
    got = {(r.node_address, r.property_id): r.group_id for r in O.correlated_groups(corr).collect()}
    assert got == want
