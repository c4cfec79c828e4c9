"""XML messages that are hard to read: entities, comments, several roots.  All are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from eventide import schemas
from eventide.operators import normalize


def raw(spark, payloads, feed="xml"):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, at, feed, p) for i, p in enumerate(payloads)], schemas.RAW_EVENTS)


BODY = "<control>ST</control><action>1</action><node>A</node>"

WHOLE = [
    f"<event>{BODY}</event>",
    f'<?xml version="1.0"?><!-- a > b --><event>{BODY}</event >\n<!-- x --> <!-- y -->',
    f"<event>{BODY}<event>inner</event></event>",
    '<?xml version="1.0"?><event control="ST" action="1" node="A"/>',
    "<event/><!-- end -->",
    "<event></event>",
    f'<?xml version="1.0"?><!DOCTYPE event [<!ENTITY x "y">]><event>{BODY}</event><?done now?>\n',
    f"<!DOCTYPE event><event>{BODY}</event>",
]
BROKEN = [
    f"<event>{BODY}</event><event>{BODY}</event>",
    f"<event>{BODY}</event><event/>",
    "<event/><event/>",
    f"<event>{BODY}</event> text",
    f"<event>{BODY}",
    "<event>",
    '<event a="1" a="2"><node>A</node></event>',
    "<!-- only a comment -->",
    " ",
    None,
]


@pytest.mark.parametrize("feed", ["xml", "xml_attr"])
def test_exactly_one_root(spark, feed):
    good, rejected = normalize.split_malformed(raw(spark, WHOLE + BROKEN, feed))
    assert sorted(r["seq"] for r in good.collect()) == list(range(len(WHOLE)))
    assert rejected.count() == len(BROKEN)


def test_broken_messages_are_kept_flagged(spark):
    rows = normalize.parse_xml_events(raw(spark, WHOLE + BROKEN), keep_malformed=True).collect()
    assert [r["malformed"] for r in sorted(rows, key=lambda r: r["seq"])] == [False] * len(WHOLE) + [True] * len(BROKEN)


def test_texts_and_attributes_survive(spark):
    message = (
        """<event z="a>b" unit='&#176;F' both="&lt;&amp;&quot;" plain=" x "><control>ST</control>"""
        "<action>a &lt; b &amp; c</action><node>N&#60;1</node><eventInfo> own <b>nested</b></eventInfo></event>"
    )
    row = normalize.parse_xml_events(raw(spark, [message])).first()
    assert row["attributes"] == {"z": "a>b", "unit": "°F", "both": '<&"', "plain": " x "}
    assert (row["action"], row["node_id"], row["event_info"]) == ("a < b & c", "N<1", "own")
    assert row["raw_xml"] == message


def test_children_count_by_exact_name_with_their_own_text(spark):
    messages = [
        "<event><Node>B</Node><control>ST</control><value>1.50</value><ttl unit='s'>007</ttl></event>",
        "<event><node><![CDATA[1 < 2]]></node><value> a </value><value> </value><value>b &lt; c</value><eventInfo><x>1</x>tail</eventInfo></event>",
        "<event><control>ST</control><action>5</action><value>9</value><node>true</node><!-- x --><fmtAct>1e3</fmtAct></event>",
        "<event>\n  <node>\n N 1 <b/> rest </node>\n</event>",
        '<!DOCTYPE event [\n<!ENTITY x "y">\n]>\n<event><node> a]> b </node><control a="1>2">]</control></event>',
    ]
    rows = [r.asDict() for r in normalize.parse_xml_events(raw(spark, messages)).orderBy("seq").collect()]
    assert [r["fields"] for r in rows] == [
        {"Node": "B", "control": "ST", "value": "1.50", "ttl": "007"},
        {"node": "1 < 2", "value": "b < c"},
        {"control": "ST", "action": "5", "value": "9", "node": "true", "fmtAct": "1e3"},
        {"node": "N 1"},
        {"node": "a]> b", "control": "]"},
    ]
    assert [(r["node_id"], r["value"]) for r in rows] == [(None, None), ("1 < 2", None), ("true", "5"), ("N 1", None), ("a]> b", None)]
    events = normalize.xml_events(raw(spark, messages)).orderBy("seq").collect()
    assert [e["value"] for e in events] == ["1.50", "b < c", "5", None, None]
    lines = [json.loads(e["log_line"]) for e in events]
    assert (lines[0]["ttl"], lines[0]["Node"], lines[0]["value"], lines[0]["node_id"]) == ("007", "B", "1.50", None)


def test_root_attributes_count_by_exact_name(spark):
    messages = ['<event Control="OL" control="ST" action="1" node="A"><fmtName> Lamp </fmtName></event>', '<event Control="OL" node="A"/>']
    rows = normalize.parse_attribute_events(raw(spark, messages, "xml_attr")).orderBy("seq").collect()
    assert [(r["control"], r["value"], r["node_id"], r["fmt_name"]) for r in rows] == [("ST", "1", "A", "Lamp"), (None, None, "A", None)]


def test_json_types_and_present_nulls_of_direct_messages(spark):
    payloads = ['{"source":null,"node_id":"A","values":"{\\"ST\\":5}","action":7}', '{"node_id":"A","values":{"ST":5},"action":7}', '{"source":"","value":1}', '["A", 2]']
    events = normalize.adapt_events(raw(spark, payloads, "direct"))
    assert [r["source"] for r in events.orderBy("seq").collect()] == [None, "iox", "", "iox"]
    assert [(r["control"], r["value"]) for r in normalize.resolve_value(events).orderBy("seq").collect()] == [(None, "7"), ("ST", "5"), (None, "1"), (None, "2")]
    provider = normalize.normalize_provider_events(raw(spark, payloads[:2], "provider")).orderBy("seq").collect()
    assert [r["values"] for r in provider] == [None, {"ST": "5"}]
