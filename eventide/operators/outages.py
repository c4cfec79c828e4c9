"""Outages of devices, internet access and the controller, from the system events that open and close them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Per control: the kind of outage, the codes that open one and those that close it.
OUTAGE_CODES = {
    "_3": ("device", ("NE",), ("CE",)),
    "_6": ("internet", ("2",), ("0", "1")),
    "_5": ("safe_mode", ("3",), ("0", "1", "2")),
}
CHUNK = "1 hour"


def outages(events: DataFrame) -> DataFrame:
    """One row per outage: ``seq, kind, node_id, started_at, ended_at, seconds, reports``.

    ``events`` needs ``seq, received_at, node_id, control, value``.  An outage
    runs from an opening event to the next closing one of its kind (and device)
    in ``(received_at, seq)`` order; further opening events only add to
    ``reports``.  An outage that never closed has no end.  Events of equal
    ``seq`` are redeliveries and count once.

    Events between two closings belong together, so an event's outage is the
    number of closings before it.  They are counted within chunks of time and
    the chunks' totals added up, so not even the busiest kind is ordered in one
    task.
    """
    control, value = F.col("control"), F.col("value")
    kind = opens = closes = F.lit(None)
    for code, (name, opening, closing) in OUTAGE_CODES.items():
        kind = F.when(control == code, F.lit(name)).otherwise(kind)
        opens = F.when(control == code, value.isin(*opening)).otherwise(opens)
        closes = F.when(control == code, value.isin(*closing)).otherwise(closes)
    told = events.filter(control.isin(*OUTAGE_CODES) & (opens | closes)).select(
        "seq",
        "received_at",
        kind.alias("kind"),
        F.when(kind == "device", F.col("node_id")).alias("node_id"),
        opens.alias("opens"),
        F.when(opens, 0).otherwise(1).alias("closes"),
        F.window("received_at", CHUNK)["start"].alias("chunk"),
    )
    told = told.filter((F.col("kind") != "device") | (F.col("node_id") != "")).dropDuplicates(["seq"])
    # A null node would match nothing in a join; no device has an empty one.
    told = told.withColumn("key", F.coalesce("node_id", F.lit("")))

    earlier = lambda *keys: Window.partitionBy("kind", "key", *keys).rowsBetween(Window.unboundedPreceding, -1)
    before = told.groupBy("kind", "key", "chunk").agg(F.sum("closes").alias("total"))
    before = before.select("kind", "key", "chunk", F.coalesce(F.sum("total").over(earlier().orderBy("chunk")), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("closes").over(earlier("chunk").orderBy("received_at", "seq")), F.lit(0))
    numbered = told.withColumn("within", within).join(before, ["kind", "key", "chunk"])

    found = numbered.groupBy("kind", "key", (F.col("before") + F.col("within")).alias("outage")).agg(
        F.min(F.when(F.col("opens"), F.struct("received_at", "seq"))).alias("first"),
        F.max(F.when(~F.col("opens"), F.col("received_at"))).alias("ended_at"),
        F.count_if("opens").alias("reports"),
    )
    seconds = (F.unix_micros("ended_at") - F.unix_micros(F.col("first.received_at"))) / 1e6
    return found.filter("reports > 0").select(
        "first.seq",
        "kind",
        F.when(F.col("kind") == "device", F.col("key")).alias("node_id"),
        F.col("first.received_at").alias("started_at"),
        "ended_at",
        seconds.alias("seconds"),
        "reports",
    )
