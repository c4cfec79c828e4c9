"""Outages, daily usage, backfilled history and paged exports against plain Python versions."""

import collections
import datetime as dt
import math
import random
import xml.etree.ElementTree as ET

import pytest

from eventide.operators import backfill as B
from eventide.operators import history as H
from eventide.operators import util
from eventide.operators.filters import filter_history
from eventide.operators.outages import OUTAGE_CODES, outages
from eventide.operators.usage import daily_usage
from eventide.plans import history as plans
from eventide.plans import logs
from eventide.schemas import PROPERTY_DEFINITIONS, PROPERTY_HISTORY
from eventide.sources import read_table
from eventide.sources.history_xml import read_history_xml

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def naive(moment):
    return moment and moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_outages_equal_a_state_machine(spark):
    rng = random.Random(1)
    controls, codes = ["_3", "_5", "_6", "ST", None], ["NE", "CE", "NE", "0", "1", "2", "3", " NE", None]
    events = [(k, at(rng.randrange(20_000) * 10), rng.choice(["A", "B", "", None]), rng.choice(controls), rng.choice(codes)) for k in range(1500)]
    open_now, want = {}, []
    for seq, when, node, control, value in sorted(events, key=lambda e: (e[1], e[0])):
        kind, opening, closing = OUTAGE_CODES.get(control, (None, (), ()))
        if kind is None or (kind == "device" and not node):
            continue
        node = node if kind == "device" else None
        if value in opening:
            open_now.setdefault((kind, node), [seq, when, 0])[2] += 1
        elif value in closing and (kind, node) in open_now:
            first, start, reports = open_now.pop((kind, node))
            want.append((first, kind, node, naive(start), naive(when), (when - start).total_seconds(), reports))
    want += [(first, kind, node, naive(start), None, None, reports) for (kind, node), (first, start, reports) in open_now.items()]
    table = spark.createDataFrame(events + events[::3], "seq long, received_at timestamp, node_id string, control string, value string")
    got = [tuple(r) for r in outages(table.repartition(6)).collect()]
    got = [(a, k, n, s, e, x, r) for a, k, n, s, e, x, r in got]
    assert len(want) > 50 and sorted(got, key=repr) == sorted(want, key=repr)
    assert outages(table.limit(0)).count() == 0


def plain_usage(rows, end):
    """Cuts the time of each series at every reading and midnight."""
    series = collections.defaultdict(list)
    for r in rows:
        if r.float_value is not None and abs(r.float_value) < float("inf") and r.event_time < end:
            series[r.node_address, r.property_id].append((r.event_time, r.seq, r.float_value))
    out = {}
    for key, readings in series.items():
        readings.sort()
        for (start, _, value), (stop, *_) in zip(readings, [*readings[1:], (end,)]):
            while start < stop:
                midnight = dt.datetime.combine(start.date() + dt.timedelta(days=1), dt.time())
                held = (min(stop, midnight) - start).total_seconds()
                covered, area, _ = out.get((*key, start.date()), (0, 0, 0))
                out[*key, start.date()] = covered + held, area + held * value, value
                start = min(stop, midnight)
    return out


@pytest.mark.parametrize("as_of", [dt.datetime(2026, 3, 31), dt.datetime(2026, 3, 17, 5, 30)])
def test_daily_usage_equals_cut_up_time(spark, sf0001, as_of):
    odd = [(k, at(s), "odd", "ST", None, None, None, v, None, None) for k, (s, v) in enumerate([(-5, 1.5), (-5, 2.5), (86_400, None), (86_400, float("nan")), (172_800, 4.0), (172_801, 4.0), (10**9, 9.0)])]
    history = read_table(spark, sf0001, "property_history").unionByName(spark.createDataFrame(odd, PROPERTY_HISTORY))
    want = plain_usage(history.collect(), as_of)
    got = {(r.node_address, r.property_id, r.day): r for r in daily_usage(history, as_of.replace(tzinfo=dt.timezone.utc)).collect()}
    assert got.keys() == want.keys()
    for key, (covered, area, closing) in want.items():
        r = got[key]
        assert r.covered_seconds == pytest.approx(covered, rel=1e-9) and r.closing_value == closing
        assert r.mean_value == pytest.approx(area / covered, rel=1e-9, abs=1e-9)
        assert r.value_hours == pytest.approx(area / 3600, rel=1e-9, abs=1e-9)


def test_backfill_adds_each_missing_reading_once(spark, sf0001, tmp_path):
    stored = read_table(spark, sf0001, "property_history")
    readings = [tuple(r[c] for c in B.READING) for r in read_history_xml(read_table(spark, sf0001, "history_responses")).collect()]
    want = set(readings) - {tuple(r[c] for c in B.READING) for r in stored.collect()}
    out = str(tmp_path)
    got = [tuple(r) for r in plans.backfill_history(spark, sf0001, out).collect()]
    assert len(readings) >= len(want) > 0 and len(got) == len(want) and set(got) == want
    added = spark.read.parquet(f"{out}/history")
    numbers = {r.seq for r in added.select("seq").collect()}
    assert len(numbers) == len(want) and min(numbers) > stored.agg({"seq": "max"}).first()[0]
    assert plans.backfill_history(spark, sf0001, out).count() == 0 and spark.read.parquet(f"{out}/history").count() == len(want)
    definitions = spark.read.schema(PROPERTY_DEFINITIONS).parquet(f"{out}/definitions")
    known = {(r[0], r[1]) for r in read_table(spark, sf0001, "property_definitions").collect()}
    found = [(r.node_address, r.property_id) for r in definitions.collect()]
    assert len(found) == len(set(found)) and set(found) == {r[:2] for r in readings} - known


def test_readings_compare_with_nulls_and_failed_responses(spark):
    row = (1, at(0), "A", "ST", None, 0, None, 1.0, None, "text")
    stored = spark.createDataFrame([row], PROPERTY_HISTORY)
    more = spark.createDataFrame([row, row, (*row[:4], 2, *row[5:]), (*row[:8], "", None)], PROPERTY_HISTORY)
    assert {(r.uom, r.formatted_value) for r in B.missing_readings(more, stored).collect()} == {(2, None), (None, "")}
    bodies = [None, "", "<history />", "<nodes></nodes>", '<RestResponse succeeded="false"><status>404</status></RestResponse>', "<nodes><node id='A'>"]
    table = spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string")
    assert sorted(r[0] for r in B.failed_responses(table).collect()) == [0, 1, 4, 5]


def test_history_from_made_up_log_lines(spark):
    def line(**fields):
        body = {"timestamp": "2026-03-01T00:00:01", "node_id": "A 1", "control": "ST", "value": "12", **fields}
        return "{" + ",".join(f'"{k}":{v if k == "raw" or not isinstance(v, str) else chr(34) + v + chr(34)}' for k, v in body.items()) + "}"

    lines = [
        line(prec="1", uom=17, fmtAct="1.2", fmtName="Old"), line(value=-7, timestamp="2026-03-01 02:00:00+01:00", fmtName="New"), line(value="1_0", uom="x"), line(value="9999999999999999999"),
        line(control="_4"), line(control="UOM"), line(control=""), line(node_id=" "), line(timestamp="17"), "", '{"cut', line(value=1.5, node_id=" B "),
    ]
    table = spark.createDataFrame([(k + 10 * copy, text) for copy in (2, 0, 1) for k, text in enumerate(lines[:10])] + [(k, text) for k, text in enumerate(lines[10:], 100)], "line_id long, line string")
    rows = B.logged_history(table)
    got = {r.seq: (r.node_address, r.uom, r.precision, r.scaled_value, r.float_value, r.formatted_value) for r in rows.collect()}
    assert got == {0: ("A 1", 17, 1, 12, 1.2, "1.2"), 1: ("A 1", None, 0, -7, -7.0, None), 2: ("A 1", None, 0, None, None, None), 3: ("A 1", None, 0, None, None, None), 101: (" B ", None, 0, None, None, None)}
    assert {(r.node_address, r.property_name, r.seq) for r in B.latest_definitions(rows).collect()} == {("A 1", "New", 1), (" B ", None, 101)}


def test_history_from_stored_log_is_queryable(spark, sf0001, tmp_path):
    rows = logs.history_from_logs(spark, sf0001, str(tmp_path))
    history = spark.read.schema(PROPERTY_HISTORY).parquet(f"{tmp_path}/history")
    definitions = spark.read.schema(PROPERTY_DEFINITIONS).parquet(f"{tmp_path}/definitions")
    assert 0 < rows.count() == history.count() == H.query_history(history, definitions).count()


def read_documents(found):
    for r in found:
        node = ET.fromstring(r.xml)
        for prop in node.find("properties"):
            for event in prop:
                value = event.find("value")
                text = {c.tag: c.text or "" for c in value}
                yield r, (node.get("id"), prop.get("id"), prop.get("name"), event.get("timestamp"), value.get("uom"), text.get("scaled"), text.get("formatted"))


def test_paged_documents_do_not_copy_readings_for_each_halving(spark, sf0001, capsys):
    history, definitions = read_table(spark, sf0001, "property_history"), read_table(spark, sf0001, "property_definitions")
    H.page_documents(history, definitions, "2026-03-01T00:00:00Z", "2026-03-31T00:00:00Z", max_rows=400).explain()
    assert "posexplode" not in capsys.readouterr().out


def test_paged_documents_spread_over_tasks_by_number_of_rows(spark, sf0001, monkeypatch):
    history, definitions = read_table(spark, sf0001, "property_history"), read_table(spark, sf0001, "property_definitions")
    bounds = {"start": "2026-03-01T00:00:00Z", "end": "2026-03-31T00:00:00Z", "max_rows": 50}
    want = H.page_documents(history, definitions, **bounds).collect()
    monkeypatch.setattr(util, "ROWS_PER_TASK", 100)
    found = H.page_documents(history, definitions, **bounds)
    stored = filter_history(history, start=bounds["start"], end=bounds["end"]).count()
    assert found.rdd.getNumPartitions() == math.ceil(stored / 100) > 8
    assert sorted(found.collect()) == sorted(want)


@pytest.mark.parametrize("max_rows", [5000, 20])
def test_paged_documents_hold_every_row_once(spark, sf0001, max_rows):
    start, end = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 28)
    history, definitions = read_table(spark, sf0001, "property_history"), read_table(spark, sf0001, "property_definitions")
    # Rows at the borders of halved ranges and at the end of the last page.
    edges = [(10**9 + k, start + (end - start) * k / 8, "0E 44 B7 1", "ST", 1, 0, k, float(k), "<&>", None) for k in range(9)]
    edges = [(s, t.replace(tzinfo=dt.timezone.utc), *r) for s, t, *r in edges]
    history = history.unionByName(spark.createDataFrame(edges, PROPERTY_HISTORY))
    bounds = {"start": start.replace(tzinfo=dt.timezone.utc), "end": end.replace(tzinfo=dt.timezone.utc)}
    text = lambda v: None if v is None else str(v)
    want = [
        (r.node_address, r.property_id, r.property_name, r.event_time.isoformat(timespec="microseconds") + "Z", text(r.uom), text(r.scaled_value), r.formatted_value)
        for r in H.query_history(history, definitions, **bounds).collect()
    ]
    found = H.page_documents(history, definitions, **bounds, max_rows=max_rows).collect()
    parsed = list(read_documents(found))
    assert sorted((e for _, e in parsed), key=repr) == sorted(want, key=repr)
    pages = {(r.node_address, r.page_start, r.page_end) for r in H.adaptive_pages(history, **bounds, max_rows=max_rows).collect()}
    assert {(r.node_address, r.page_start, r.page_end) for r in found} <= pages and max(r.row_count for r in found) <= max_rows
    assert len(found) == len({(r.node_address, r.page_start) for r in found})
    counts = collections.Counter((r.node_address, r.page_start) for r, _ in parsed)
    assert all(r.row_count == counts[r.node_address, r.page_start] for r in found)
    for r, (*_, when, _, _, _) in parsed:
        moment = dt.datetime.fromisoformat(when).replace(tzinfo=None)
        assert r.page_start <= moment and (moment < r.page_end or r.page_end == moment == end)
