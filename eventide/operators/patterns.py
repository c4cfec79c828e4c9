"""How the series of a device behave as a whole: shifts between periods and changes that follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import is_finite
from eventide.operators.history import SERIES
from eventide.operators.util import slot_of, to_instant

# Factor of the two-sample Kolmogorov-Smirnov limit at a level of 5 %.
LIMIT_5_PERCENT = 1.358


def behaviour_shift(history: DataFrame, split, min_readings: int = 10) -> DataFrame:
    """Per series with enough finite readings before and from ``split`` on: how far its values moved.

    ``distance`` is the greatest difference between the shares of old and of new
    readings up to any value, and ``changed`` tells whether it exceeds what
    chance explains.

    Equal values are counted first.  The counts are then sorted over all
    partitions, so that a busy series spans several of them: each finds the
    extremes of its own stretch, and one row per stretch carries the shares on.
    """
    value, old = F.col("float_value"), F.col("event_time") < F.lit(to_instant(split))
    rows = history.filter(is_finite(value)).select(*SERIES, value.alias("value"), old.alias("is_old"))
    counts = rows.groupBy(*SERIES, "value").agg(F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new"))
    n_old, n_new = F.sum("old"), F.sum("new")
    sizes = counts.groupBy(*SERIES).agg(
        n_old.alias("n_old"), n_new.alias("n_new"), F.try_divide(F.sum(F.col("value") * F.col("old")), n_old).alias("mean_old"), F.try_divide(F.sum(F.col("value") * F.col("new")), n_new).alias("mean_new")
    ).filter(F.least("n_old", "n_new") >= max(1, min_readings))
    sizes = sizes.select(*SERIES, F.struct("n_old", "n_new", "mean_old", "mean_new").alias("size"))

    def apart(old_so_far, new_so_far):
        return old_so_far / F.col("size.n_old") - new_so_far / F.col("size.n_new")

    placed = counts.join(sizes, list(SERIES)).repartitionByRange(*SERIES, "value").withColumn("part", F.spark_partition_id())
    so_far = Window.partitionBy("part", *SERIES).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("apart", apart(F.sum("old").over(so_far), F.sum("new").over(so_far)))
    parts = placed.groupBy(*SERIES, "size", "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.min("apart").alias("low"), F.max("apart").alias("high"))
    before = Window.partitionBy(*SERIES).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("start", F.coalesce(apart(F.sum("old").over(before), F.sum("new").over(before)), F.lit(0.0)))
    farthest = F.max(F.greatest(F.abs(F.col("start") + F.col("low")), F.abs(F.col("start") + F.col("high"))))
    found = parts.groupBy(*SERIES, "size").agg(farthest.alias("distance")).select(*SERIES, "size.*", "distance")
    limit = LIMIT_5_PERCENT * F.sqrt((F.col("n_old") + F.col("n_new")) / (F.col("n_old").cast("double") * F.col("n_new")))
    return found.withColumn("changed", F.col("distance") > limit)


def follow_up_patterns(history: DataFrame, minutes: float = 5) -> DataFrame:
    """Per device and ordered pair of its properties: how often ``property_b`` changes soon after ``property_a``.

    ``followed`` of the ``moments`` of a have a later moment of b within
    ``minutes``.  ``chance`` is the part of the device's recorded time whose
    instants b follows, and ``lift`` is how much more often b follows a than that.

    Time is cut into slots as long as the window.  What follows a moment then
    shows in two numbers per property: its last moment in the same slot and its
    first in the next one.  So moments meet properties, never other moments.
    """
    window = round(minutes * 60_000_000)
    node, prop = SERIES
    moments = history.select(node, prop, F.unix_micros("event_time").alias("at")).distinct().withColumn("slot", slot_of(F.col("at"), window))
    slots = moments.groupBy(node, prop, "slot").agg(F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))

    same = slots.select(node, F.col(prop).alias("property_b"), "slot", "last", F.lit(None).cast("long").alias("next"))
    following = slots.select(node, F.col(prop).alias("property_b"), F.col("slot") - 1, F.lit(None).cast("long"), "first")
    ahead = same.union(following).groupBy(node, "property_b", "slot").agg(F.max("last").alias("last"), F.max("next").alias("next"))
    follows = F.coalesce(F.col("last") > F.col("at"), F.lit(False)) | F.coalesce(F.col("next") - F.col("at") <= window, F.lit(False))
    pairs = moments.withColumnRenamed(prop, "property_a").join(ahead, [node, "slot"]).filter((F.col("property_a") != F.col("property_b")) & follows)
    pairs = pairs.groupBy(node, "property_a", "property_b").agg(F.count("*").alias("followed"))

    # Each moment of b is awaited since the moment before it, but no longer than the window.
    gap = F.col("first") - F.lag("last").over(Window.partitionBy(node, prop).orderBy("slot"))
    series = slots.withColumn("awaited", F.col("last") - F.col("first") + F.when(gap.isNotNull(), F.least(gap, F.lit(window))).otherwise(0))
    series = series.groupBy(node, prop).agg(F.sum("n").alias("moments"), F.sum("awaited").alias("awaited"), F.min("first").alias("first"))
    nodes = slots.groupBy(node).agg(F.min("first").alias("begin"), F.max("last").alias("end"))
    awaited = F.col("awaited") + F.least(F.col("first") - F.col("begin"), F.lit(window))
    chances = series.join(nodes, node).select(node, F.col(prop).alias("property_b"), F.try_divide(awaited, F.col("end") - F.col("begin")).alias("chance"))
    found = pairs.join(series.select(node, F.col(prop).alias("property_a"), "moments"), [node, "property_a"]).join(chances, [node, "property_b"])
    found = found.withColumn("share", F.col("followed") / F.col("moments"))
    return found.select(node, "property_a", "property_b", "moments", "followed", "share", "chance", (F.col("share") / F.col("chance")).alias("lift"))
