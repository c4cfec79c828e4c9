"""Combined power draw of all meters over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import is_finite
from eventide.operators.util import epoch_micros, to_instant


def peak_demand(history: DataFrame, start, end, minutes: int = 15, property_id: str = "TPW") -> DataFrame:
    """Per interval of ``minutes``: ``interval_start, peak_watts, peak_at, mean_watts``.

    A node's finite value holds from its ``event_time`` to its next one in
    ``(event_time, seq)`` order, the last one until ``end``; readings before
    ``start`` count too.  The peak is the greatest sum over all nodes that
    lasts for any time, the mean is weighted by time, and an interval without
    any reading so far has a sum of 0.

    Readings become changes of the sum.  Only those of one interval are ordered
    together; what holds at its start comes from a table with one row per node
    and interval.
    """
    first, last, length = epoch_micros(start), epoch_micros(end), minutes * 60_000_000
    n_slots = max(0, -(-(last - first) // length))
    at, node = F.unix_micros("event_time"), "node_address"
    rows = history.filter((F.col("property_id") == property_id) & is_finite(F.col("float_value")) & (F.col("event_time") < F.lit(to_instant(end))))
    slot = F.greatest(F.floor((at - F.lit(first)) / F.lit(length)), F.lit(-1)).cast("long")
    rows = rows.select(node, slot.alias("slot"), at.alias("at"), "seq", F.col("float_value").alias("value"))

    moment = F.struct("at", "seq")
    held = rows.groupBy(node, "slot").agg(F.min("at").alias("at"), F.min_by("value", moment).alias("opening"), F.max_by("value", moment).alias("closing"))
    carried = F.lag("closing", 1, 0.0).over(Window.partitionBy(node).orderBy("slot"))
    held = held.withColumn("carried", carried)

    # One row per interval; their number depends on the time range alone.
    slots = history.sparkSession.range(-1, n_slots).withColumnRenamed("id", "slot")
    slots = slots.join(held.groupBy("slot").agg(F.sum(F.col("closing") - F.col("carried")).alias("change")), "slot", "left")
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = slots.select("slot", (F.col("slot") * length + first).alias("at"), F.coalesce(F.sum("change").over(earlier), F.lit(0.0)).alias("step"))

    within = Window.partitionBy(node, "slot").orderBy("at", "seq")
    later = rows.select("slot", "at", (F.col("value") - F.lag("value").over(within)).alias("step")).filter("step is not null")
    steps = begins.unionByName(held.select("slot", "at", (F.col("opening") - F.col("carried")).alias("step"))).unionByName(later)
    steps = steps.filter("slot >= 0").groupBy("slot", "at").agg(F.sum("step").alias("step"))

    in_slot = Window.partitionBy("slot").orderBy("at")
    stop = F.coalesce(F.lead("at").over(in_slot), F.least((F.col("slot") + 1) * length + first, F.lit(last)))
    levels = steps.select("slot", "at", F.sum("step").over(in_slot).alias("watts"), (stop - F.col("at")).alias("lasts"))
    return levels.groupBy("slot").agg(
        F.max("watts").alias("peak"), F.max_by("at", "watts").alias("peak_at"), (F.sum(F.col("watts") * F.col("lasts")) / F.sum("lasts")).alias("mean_watts")
    ).select(F.timestamp_micros(F.col("slot") * length + first).alias("interval_start"), F.col("peak").alias("peak_watts"), F.timestamp_micros("peak_at").alias("peak_at"), "mean_watts")
