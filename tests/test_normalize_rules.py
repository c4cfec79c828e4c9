"""Handler rules on literal messages: key presence, precedence, XML text, times, numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_number
from eventide.functions.times import iso_to_epoch_ms
from eventide.operators import filters as Fi
from eventide.operators import normalize as N

ARRIVAL = dt.datetime(2026, 3, 5, 12, 0, 0, 123456)


def raw(spark, rows):
    data = [(i + 1, ARRIVAL, feed, payload) for i, (feed, payload) in enumerate(rows)]
    return spark.createDataFrame(data, "seq BIGINT, received_at TIMESTAMP, feed STRING, payload STRING")


def events_by_seq(spark, feed, payloads):
    df = N.normalize_events(raw(spark, [(feed, p) for p in payloads]), (feed,))
    return {r.seq: r for r in df.collect()}


# The messages below are made up for these tests; several are deliberately
# broken (cut-off XML, truncated or trailing-junk JSON).
PROVIDER_CASES = [
    ('{"node":"A","address":"B","val":0}', "A", None, "0", True),
    ('{"node":null,"address":"B","value":1}', None, None, "1", False),
    ('{"name":"Lamp","new_value":2,"action":3}', "Lamp", None, "2", True),
    ('{"id":"A","value":null,"new_value":2,"action":3}', "A", None, "3", True),
    ('{"node":"A","action":{"value":5}}', "A", None, '{"value":5}', True),
    ('{"node":"A","values":{"OL":1,"ST":2}}', "A", "ST", "2", True),
    ('{"node":"A","values":{"RR":1,"OL":2}}', "A", "RR", "1", True),
    ('{"node":"A","control":"OL","values":{"OL":1,"ST":2}}', "A", "OL", "2", True),
    ('{"node":"A","values":{"ST":null,"OL":1}}', "A", "ST", None, False),
    ('{"node":"A","action":9,"values":{"ST":2}}', "A", None, "9", True),
    ('["A",7,"ignored"]', "A", None, "7", True),
    ('["only"]', None, None, None, False),
]


def test_provider_rules(spark):
    got = events_by_seq(spark, "provider", [c[0] for c in PROVIDER_CASES])
    for i, (payload, node, control, value, complete) in enumerate(PROVIDER_CASES, start=1):
        r = got[i]
        assert (r.node_id, r.control, r.value) == (node, control, value), payload
        assert (r.node_id is not None and r.value is not None) == complete, payload
        assert r.source == "nucore"


def test_provider_unwrapped_action(spark):
    df = N.normalize_provider_events(raw(spark, [("provider", '{"node":"A","action":{"value":5}}')]), unwrap_action=True)
    assert df.collect()[0].value == "5"


def test_direct_rules(spark):
    got = events_by_seq(
        spark,
        "direct",
        ['{"node":"","address":"B","value":""}', '{"node":"A","action":9,"values":{"ST":2}}', '["A",7]', '["A",7,8]'],
    )
    assert (got[1].node_id, got[1].value) == ("B", "")
    assert (got[2].control, got[2].value) == ("ST", "2")
    assert (got[3].source, got[3].node_id, got[3].value, got[3].event_time_ms) == ("iox", "A", "7", None)
    assert '"timestamp"' in got[3].log_line
    assert 4 not in got


def test_direct_node_id_key_present_wins(spark):
    df = N.resolve_node_id(N.adapt_events(raw(spark, [("direct", '{"node_id":"","node":"A"}'), ("direct", '{"node":" ","address":"B"}')])))
    got = {r.seq: r.node_id for r in df.collect()}
    assert got == {1: "", 2: " "}


XML_CASES = [
    "<E><control>ST</control><action> 0 </action><node>1D 6F 15 1</node></E>",
    "<E><action>5</action><node/><address>B</address></E>",
    "<E><control>ST</control><control/><action>1</action></E>",
    '<event control="ST" action="1" node="A"/>',
    "<E><control>ST",
    "<a/><b/>",
    '<?xml version="1.0"?><Event seqnum="7"><control>TPW</control><action uom="73" prec="0">7014</action><node>n1</node><fmtAct>7014 W</fmtAct></Event>',
]


def test_xml_rules(spark):
    got = events_by_seq(spark, "xml", XML_CASES)
    assert (got[1].node_id, got[1].value, got[1].control) == ("1D 6F 15 1", "0", "ST")
    assert '"values":{"ST":"0"}' in got[1].log_line
    assert (got[2].node_id, got[2].value) == ("B", "5")
    assert (got[3].control, got[3].node_id, got[3].value) == ("ST", None, "1")
    assert (got[4].node_id, got[4].value) == (None, None)
    assert 5 not in got and 6 not in got
    assert (got[7].value, got[7].fmt_act, got[7].event_time_ms) == ("7014", "7014 W", 1772712000123)
    assert '"attributes":{"seqnum":"7"}' in got[7].log_line


def test_attribute_form(spark):
    df = N.parse_attribute_events(
        raw(spark, [("xml_attr", '<event control="ST" action="725" node="n1"><eventInfo uom="17" prec="1"/></event>'),
                    ("xml_attr", '<event control="ST" action="1" node="A"><eventInfo uom="x"/></event>')])
    )
    got = {r.seq: r for r in df.collect()}
    assert (got[1].control, got[1].node_id, got[1].value, got[1].uom, got[1].prec) == ("ST", "n1", "725", 17, 1)
    assert (got[2].uom, got[2].prec) == (None, None)


def test_split_is_a_partition(spark):
    rows = [("xml", p) for p in XML_CASES] + [("provider", '{"a":1'), ("provider", '{"a":1} junk'), ("direct", "5"), ("direct", None), ("xml", "  ")]
    df = raw(spark, rows)
    good, bad = N.split_malformed(df)
    assert good.count() + bad.count() == df.count()
    assert sorted(r.seq for r in bad.collect()) == [5, 6, 8, 9, 10, 11, 12]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-05-29T17:48:47.990268+00:00", 1780076927990),
        ("2023-12-16T21:11:50.939221-08:00", 1702789910939),
        ("2026-05-29 17:48:47", 1780076927000),
        ("2026-05-29", 1780012800000),
        ("2026-05-29T17:48Z", 1780076880000),
        ("1969-12-31T23:59:59.9995", -1),
        ("2026", None),
        ("17:48:47", None),
        ("1780076927990", None),
        ("junk", None),
        ("2026-02-30", None),
        (None, None),
    ],
)
def test_event_time_ms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(iso_to_epoch_ms(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "value,reading,anomaly",
    [
        ("1000", 1000.0, False),
        ("1e3", 1000.0, False),
        ("1000.5", 1000.5, True),
        ("1_001", 1001.0, True),
        ("-5000", -5000.0, False),
        ("inf", float("inf"), True),
        ("nan", "nan", False),
        (" 12 ", 12.0, False),
        ("on", None, False),
        ("1d", None, False),
        ("", None, False),
        ("true", None, False),
        ("1__0", None, False),
    ],
)
def test_numbers(spark, value, reading, anomaly):
    df = spark.createDataFrame([(value,)], "value STRING")
    hit, score = Fi.anomaly_verdict(F.col("value"))
    row = df.select(parse_number(F.col("value")).alias("n"), hit.alias("a"), score.alias("s")).first()
    if reading == "nan":
        assert row.n != row.n
    else:
        assert row.n == reading
    assert row.a == anomaly and row.s == (95 if anomaly else 0)


@pytest.mark.parametrize(
    "text,expected",
    [("725", 725), (" -5 ", -5), ("+7", 7), ("1_001", 1001), ("1__0", None), ("1e3", None), ("3.3", None), ("", None), (None, None)],
)
def test_integer_reading(spark, text, expected):
    from eventide.functions.numbers import parse_integer

    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(parse_integer(F.col("t"))).first()[0] == expected
