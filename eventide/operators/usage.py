"""Consumption and true means of series that record changes only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import is_finite
from eventide.operators.history import SERIES
from eventide.operators.util import epoch_micros, slot_of

DAY = 86_400_000_000


def held_values(history: DataFrame, end: int, length: int) -> DataFrame:
    """Per series and slot of ``length`` microseconds: ``covered_seconds, mean_value, closing_value``.

    A finite value holds from its ``event_time`` to the next one of its series
    in ``(event_time, seq)`` order, the last one until ``end`` (in
    microseconds since 1970); later rows do not count.  Slots without readings continue the value held before.
    ``mean_value`` weighs values by the time they held.

    Only rows of one slot are ordered together; what a series holds at its
    border is carried on in a table with one row per series and slot.
    """
    value, at = F.col("float_value"), F.unix_micros("event_time")
    rows = history.filter((F.col("event_time") < F.timestamp_micros(F.lit(end))) & is_finite(value))
    rows = rows.select(*SERIES, at.alias("at"), "seq", value.alias("value"), slot_of(at, length).alias("slot"))
    until = lambda slot: F.least((slot + 1) * length, F.lit(end))

    in_slot = Window.partitionBy(*SERIES, "slot").orderBy("at", "seq")
    held = (F.coalesce(F.lead("at").over(in_slot), until(F.col("slot"))) - F.col("at")) / 1e6
    slots = rows.withColumn("area", F.col("value") * held).groupBy(*SERIES, "slot").agg(
        F.min("at").alias("first"), F.sum("area").alias("area"), F.max_by("value", F.struct("at", "seq")).alias("closing")
    )

    by_slot = Window.partitionBy(*SERIES).orderBy("slot")
    following = F.coalesce(F.lead("slot").over(by_slot), F.lit((end - 1) // length + 1))
    slots = slots.select("*", F.lag("closing").over(by_slot).alias("carried"), following.alias("following"))
    slots = slots.withColumn("on", F.explode(F.sequence(F.col("slot"), F.col("following") - 1)))

    start, own = F.col("on") * length, F.col("on") == F.col("slot")
    covered = (until(F.col("on")) - F.when(own & F.col("carried").isNull(), F.col("first")).otherwise(start)) / 1e6
    area = F.col("area") + F.coalesce(F.col("carried") * (F.col("first") - start) / 1e6, F.lit(0.0))
    return slots.select(*SERIES, F.col("on").alias("slot"), covered.alias("covered_seconds"), F.when(own, area / covered).otherwise(F.col("closing")).alias("mean_value"), F.col("closing").alias("closing_value"))


def daily_usage(history: DataFrame, as_of) -> DataFrame:
    """``held_values`` per UTC day, with ``value_hours``: the mean times the covered hours, so watts give watt-hours."""
    days = held_values(history, epoch_micros(as_of), DAY).withColumn("day", F.date_from_unix_date(F.col("slot").cast("int")))
    return days.select(*SERIES, "day", "covered_seconds", "mean_value", (F.col("mean_value") * F.col("covered_seconds") / 3600).alias("value_hours"), "closing_value")
