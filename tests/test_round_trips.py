"""Round trips: written logs and response documents read back to what was written."""

import json
import math
import uuid

from pyspark.sql import functions as F

from eventide.operators import history as H
from eventide.sinks import writers as W
from eventide.sources import read_table
from eventide.sources.history_xml import read_history_xml


def test_history_document_reads_back_to_its_rows(spark, sf001):
    history = read_table(spark, sf001, "property_history")
    defs = read_table(spark, sf001, "property_definitions")
    rows = H.query_history(history, defs)
    docs = H.nest_history_xml(rows)
    responses = docs.select(
        F.monotonically_increasing_id().alias("response_id"),
        F.current_timestamp().alias("requested_at"),
        F.concat(F.lit("<nodes>"), F.col("xml"), F.lit("</nodes>")).alias("body"),
    )
    back = read_history_xml(responses).drop("response_id")
    cols = ["node_address", "property_id", "property_name", "event_time", "uom", "precision", "scaled_value", "formatted_value"]
    def key(r):
        return tuple("" if x is None else str(x) for x in r[:-1])

    want = sorted((tuple(r) for r in rows.select(*cols, "float_value").collect()), key=key)
    got = sorted((tuple(r) for r in back.select(*cols, "float_value").collect()), key=key)
    assert len(got) == len(want) == rows.count()
    for g, w in zip(got, want):
        assert g[:-1] == w[:-1]
        assert (g[-1] is None and w[-1] is None) or math.isclose(g[-1], w[-1], rel_tol=1e-12)


def test_returned_log_lines_are_the_written_ones(spark, tmp_path):
    # Made-up events whose texts differ each time they are computed.
    text = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    fields = ("source", "node_id", "control", "value", "fmt_name", "fmt_act", "log_line")
    events = spark.range(5).select(F.col("id").alias("seq"), F.lit(1).cast("long").alias("event_time_ms"), *(text().alias(c) for c in fields))
    for write in (W.write_event_log, W.write_callback_log):
        path = str(tmp_path / write.__name__)
        returned = write(events, path).collect()
        assert sorted(r.seq for r in returned) == [0, 1, 2, 3, 4]
        assert sorted(r.line for r in returned) == sorted(r.value for r in spark.read.text(path).collect())


def test_log_readers_split_readable_from_quarantine(spark, sf001, tmp_path):
    from eventide.plans import logs as PL

    lines = read_table(spark, sf001, "log_lines")
    for log, job in (("event", PL.event_log_records), ("callback", PL.callback_log_records)):
        q = str(tmp_path / f"q-{log}")
        readable = job(spark, sf001, quarantine_dir=q)
        unreadable = spark.read.parquet(q)
        total = lines.filter(F.col("log") == log).count()
        assert readable.count() + unreadable.count() == total
        assert unreadable.count() > 0
        assert not set(r.line_id for r in readable.collect()) & set(r.line_id for r in unreadable.collect())
