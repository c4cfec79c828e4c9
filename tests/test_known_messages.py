"""Messages rendered from known answers must give those answers back."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from eventide.operators import filters as Fi
from eventide.operators import history as H
from eventide.operators import normalize as N
from eventide.operators import records as R
from eventide.operators import taxonomy as T
from eventide.sources import read_table
from tests import messages as M


def answers(df, *columns):
    return sorted(tuple(r) for r in df.select("seq", *columns).collect())


@pytest.mark.parametrize("feed", ["xml", "xml_attr", "provider", "direct"])
def test_every_feed_gives_the_known_events(spark, feed):
    want = M.known()
    events = N.normalize_events(M.landed(spark, feed, want))
    assert answers(events, "node_id", "control", "value") == [(a["seq"], a["node"], a["control"], a["value"]) for a in want]
    lines = {r.seq: json.loads(r.log_line) for r in events.select("seq", "log_line").collect()}
    assert all((lines[a["seq"]]["node_id"], lines[a["seq"]]["value"]) == (a["node"], a["value"]) for a in want)


def test_attribute_messages_become_history_rows(spark):
    want = M.known()
    rows = R.history_rows(N.parse_attribute_events(M.landed(spark, "xml_attr", want)))
    assert answers(rows, "node_address", "property_id", "uom", "scaled_value", "float_value") == [
        (a["seq"], a["node"], a["control"], 73, int(a["value"]), int(a["value"]) / 10) for a in want
    ]


def test_good_and_rejected_messages_add_up(spark, sf001):
    raw = read_table(spark, sf001, "raw_events").filter("feed in ('xml', 'provider')")
    good = N.normalize_events(raw, ("xml", "provider")).select("seq").distinct()
    bad = N.split_malformed(raw)
    bad = (bad[1] if isinstance(bad, tuple) else bad).select("seq").distinct()
    assert good.intersect(bad).count() == 0
    assert good.union(bad).distinct().count() == raw.select("seq").distinct().count()


@pytest.mark.parametrize(
    "payload, line",
    [
        ('{"node":"A","value":1,"x":1,"x":2}', {"node": "A", "x": 2, "value": 1}),
        ('{"node":"A","value":1,"o":{"k":1,"k":2}}', {"node": "A", "value": 1}),
        ('{"node":"A","values":"{\\"ST\\":5}","action":"7"}', {"node": "A", "action": "7", "value": "7"}),
    ],
)
def test_odd_objects_are_logged(spark, payload, line):
    # Deliberately odd messages, made up for the test.
    raw = spark.createDataFrame([(1, "direct", payload)], "seq long, feed string, payload string").withColumn("received_at", F.timestamp_seconds(F.lit(10**9)))
    got = json.loads(N.normalize_events(raw).first().log_line)
    assert line.items() <= got.items()


@pytest.mark.parametrize("payload", ['{"node":"A","value":1}{"node":"B","value":2}', '["A",1]["B",2]', "{'node':'A'}", '{"node":"A"', "5"])
def test_anything_but_one_json_value_is_rejected(spark, payload):
    # Deliberately corrupted messages, made up for the test.
    raw = spark.createDataFrame([(1, "provider", payload)], "seq long, feed string, payload string").withColumn("received_at", F.timestamp_seconds(F.lit(10**9)))
    assert N.normalize_events(raw).count() == 0


def test_classification_of_known_controls(spark):
    answers_ = [{"seq": k, "node": "A", "control": c, "value": v, "at": M.START} for k, (c, v) in enumerate([("ST", "5"), ("_1", "2"), ("_1", "9"), ("_0", "7")])]
    rows = [("ST", None, "driver", "Status"), ("_1", "2", "trigger", "Key changed"), ("_0", None, "heartbeat", "Alive")]
    taxonomy = spark.createDataFrame(rows, "control string, action string, category string, meaning string")
    events = T.classify_events(N.parse_xml_events(M.landed(spark, "xml", answers_)), taxonomy)
    assert answers(events, "kind", "category", "meaning") == [
        (0, "driver", "driver", "Status"), (1, "system", "trigger", "Key changed"), (2, "system", "trigger", None), (3, "system", "heartbeat", "Alive")
    ]


def test_pages_keep_all_rows_of_an_odd_range(spark):
    start = M.START
    rows = [("A", start + dt.timedelta(microseconds=3_999_999 - k)) for k in range(20)]
    history = spark.createDataFrame(rows, "node_address string, event_time timestamp").withColumns({"seq": F.lit(1), "property_id": F.lit("ST")})
    pages = H.adaptive_pages(history, start, start + dt.timedelta(microseconds=3_999_999), max_rows=10)
    assert pages.agg(F.sum("row_count")).first()[0] == 20


def test_complete_events_need_node_and_value(spark):
    rows = [(1, "A", "0"), (2, "A", ""), (3, None, "1"), (4, "A", None)]
    assert answers(Fi.complete_events(spark.createDataFrame(rows, "seq long, node_id string, value string"))) == [(1,), (2,)]
