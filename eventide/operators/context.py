"""Readings seen against the past: the state of their device, and patterns of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import is_finite
from eventide.operators.history import SERIES
from eventide.operators.util import to_instant

DAY = 86_400_000_000


def _day_before(rows: DataFrame) -> DataFrame:
    """``rows`` with ``mean_24h``, the mean of the series' earlier values of the last 24 hours.

    Those values are the ones of the same day so far and the end of the day
    before.  Each row also stands in the next day, one day later, so both parts
    are running sums over one day, added up and never subtracted.
    """
    both = rows.withColumn("own", F.lit(True)).unionByName(
        rows.withColumn("own", F.lit(False)).withColumn("at", F.col("at") + DAY).withColumn("day", F.col("day") + 1)
    )
    day = Window.partitionBy(*SERIES, "day")
    so_far = day.orderBy("at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    still_near = day.orderBy(F.desc("at"), "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    today, yesterday = F.when(F.col("own"), F.col("value")), F.when(~F.col("own"), F.col("value"))
    total = F.coalesce(F.sum(today).over(so_far), F.lit(0.0)) + F.coalesce(F.sum(yesterday).over(still_near), F.lit(0.0))
    number = F.count(today).over(so_far) + F.count(yesterday).over(still_near)
    return both.select("*", total.alias("total"), number.alias("number")).filter("own").select(
        *rows.columns, F.when(F.col("number") > 0, F.col("total") / F.col("number")).alias("mean_24h")
    )


def reading_context(history: DataFrame) -> DataFrame:
    """Each finite reading with what its device showed just before it.

    Adds ``previous_value`` and ``seconds_since`` (the series' last earlier
    reading), ``mean_24h`` and ``state`` (last earlier value of every other
    property of the node).  Earlier means lower in ``(event_time, seq)``;
    ``seq`` is unique.

    Every reading asks for each property of its node, which is the size of the
    result.  Only rows of one series and day are ordered together; what a
    series holds at midnight comes from a table with one row per series and day.
    """
    at = F.unix_micros("event_time")
    rows = history.filter(is_finite(F.col("float_value"))).select(
        "seq", *SERIES, at.alias("at"), F.col("float_value").alias("value"), ((at - F.pmod(at, F.lit(DAY))) / DAY).cast("long").alias("day")
    )
    reading = F.struct("at", "value")
    closing = rows.groupBy(*SERIES, "day").agg(F.max_by(reading, F.struct("at", "seq")).alias("held"))
    node, prop = SERIES
    earlier_days = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    spine = closing.select(node, "day").distinct().join(closing.select(*SERIES).distinct(), node)
    opening = spine.join(closing, [*SERIES, "day"], "left").withColumn("held", F.last("held", ignorenulls=True).over(earlier_days))

    asked = _day_before(rows).join(closing.groupBy(node).agg(F.collect_set(prop).alias("properties")), node)
    asked = asked.select("*", F.explode("properties").alias("about")).drop("properties").withColumn("held", F.when(F.col("about") == F.col(prop), reading))
    # Midnight rows have no time or number and so come first in their day.
    timeline = asked.unionByName(opening.filter("held is not null").withColumnRenamed(prop, "about"), allowMissingColumns=True)
    before = Window.partitionBy(node, "about", "day").orderBy("at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    known = timeline.withColumn("known", F.last("held", ignorenulls=True).over(before)).filter("seq is not null")

    own = F.col("about") == F.col(prop)
    others = F.collect_list(F.when(~own & F.col("known").isNotNull(), F.struct("about", "known.value")))
    found = known.groupBy("seq").agg(F.any_value(F.when(own, F.struct(*SERIES, "at", "value", "known", "mean_24h")), ignoreNulls=True).alias("r"), F.map_from_entries(others).alias("state"))
    return found.select(
        "seq", *(f"r.{c}" for c in SERIES), F.timestamp_micros("r.at").alias("event_time"), F.col("r.value").alias("float_value"),
        F.col("r.known.value").alias("previous_value"), ((F.col("r.at") - F.col("r.known.at")) / 1e6).alias("seconds_since"), "r.mean_24h", "state",
    )


def daily_pattern_scores(history: DataFrame, device_logs: DataFrame, learn_until, min_history: int = 5, k: float = 3.0) -> DataFrame:
    """Readings from ``learn_until`` on, scored against what their series showed before.

    The profile is the mean and spread of the series' earlier readings of the
    same hour of day, or of all of them where the hour has fewer than
    ``min_history``; with fewer still there is none.  ``score`` is the distance
    from the mean in standard deviations, null without a profile or when its
    values are all equal.  ``device_logs`` times count as written; readings
    whose time cannot be read take no part.
    """
    utc = F.convert_timezone(None, F.lit("UTC"), F.col("event_time"))
    readings = history.select(
        F.lit("property_history").alias("source_table"), F.col("seq").alias("reading_id"), F.col("node_address").alias("node_id"), "property_id", F.col("float_value").alias("value"), utc.alias("at")
    ).unionByName(
        device_logs.select(
            F.lit("device_logs").alias("source_table"), F.col("id").alias("reading_id"), "node_id", F.lit(None).cast("string").alias("property_id"), "value", F.col("timestamp").try_cast("timestamp_ntz").alias("at")
        )
    )
    # As one value, so that the missing property of device logs equals itself.
    series = F.struct("source_table", "node_id", "property_id")
    readings = readings.filter(is_finite(F.col("value"))).select("*", series.alias("series"), F.hour("at").alias("hour"))
    learned = F.col("at") < F.lit(to_instant(learn_until).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")

    def profile(name: str, *by: str) -> DataFrame:
        spread = F.when(F.min("value") < F.max("value"), F.stddev_samp("value"))
        found = readings.filter(learned).groupBy(*by).agg(F.count("*").alias("n"), F.avg("value").alias("mean"), spread.alias("spread"))
        return found.filter(F.col("n") >= min_history).select(*by, F.struct(F.lit(name).alias("profile"), "mean", "spread").alias(f"{name}_level"))

    scored = readings.filter(~learned).join(profile("hour", "series", "hour"), ["series", "hour"], "left").join(profile("series", "series"), "series", "left")
    level = F.when(F.col("hour_level").isNotNull(), F.col("hour_level")).otherwise(F.col("series_level"))
    scored = scored.withColumn("level", level).withColumn("score", F.abs(F.col("value") - F.col("level.mean")) / F.col("level.spread"))
    return scored.select(
        "source_table", "reading_id", "node_id", "property_id", "value", "level.profile", "score", (F.col("score") > k).alias("is_anomaly")
    )
