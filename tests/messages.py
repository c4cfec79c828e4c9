"""Device messages built from known answers (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import functions as F

START = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
NODES = ["1A 2B 3C 1", "ZY123_1", "n004_dev1f", "Küche 7"]
CONTROLS = ["ST", "TPW", "CLITEMP"]


def known(n: int = 24) -> list[dict]:
    """What the messages say: node, control, value and arrival time."""
    return [
        {"seq": k, "node": NODES[k % 4], "control": CONTROLS[k % 3], "value": str(k * 90), "at": START + dt.timedelta(minutes=7 * k)} for k in range(n)
    ]


def xml(a: dict) -> str:
    tag = "address" if a["seq"] % 5 == 0 else "node"
    return f"<event><control>{a['control']}</control><action> {a['value']} </action><{tag}>{escape(a['node'])}</{tag}><fmtName>Name {a['seq']}</fmtName></event>"


def xml_attr(a: dict) -> str:
    return f"<event control={quoteattr(a['control'])} action={quoteattr(a['value'])} node={quoteattr(a['node'])}><eventInfo uom=\"73\" prec=\"1\"/></event>"


def provider(a: dict) -> str:
    node = ["node_id", "node", "address", "id", "name"][a["seq"] % 5]
    value = ["value", "new_value", "action", "val"][a["seq"] % 4]
    return json.dumps({node: a["node"], "control": a["control"], value: a["value"]}, ensure_ascii=a["seq"] % 2 == 0)


def direct(a: dict) -> str:
    if a["seq"] % 3 == 0:
        return json.dumps({"node": a["node"], "values": {a["control"]: a["value"]}})
    return json.dumps({"node_id": a["node"], "control": a["control"], "value": a["value"]})


RENDER = {"xml": xml, "xml_attr": xml_attr, "provider": provider, "direct": direct}


def landed(spark, feed: str, answers: list[dict]):
    """The raw message table that holds ``answers`` in the form of one feed."""
    rows = [(a["seq"], int(a["at"].timestamp() * 1_000_000), feed, RENDER[feed](a)) for a in answers]
    table = spark.createDataFrame(rows, "seq long, at long, feed string, payload string")
    return table.select("seq", F.timestamp_micros("at").alias("received_at"), "feed", "payload")
