"""Forecasts of power use from the recorded history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.usage import held_values
from eventide.operators.util import epoch_micros

HOUR = 3_600_000_000


def usage_forecast(history: DataFrame, as_of, property_id: str = "TPW", test_days: int = 7) -> DataFrame:
    """Per node and each of the 24 hours after ``as_of``: ``forecast_watts, method, expected_error``.

    ``as_of`` counts as the full hour before it; later readings take no part.
    Four simple forecasts compete: the latest value (``latest``), the same hour a
    day before (``day_before``) or a week before (``week_before``), and the mean
    of that hour over four weeks (``usual``).  Where the history is too short for
    one, the latest value stands in.  Each node gets the one that would have
    erred least on its last ``test_days`` days; that mean absolute error is
    ``expected_error``, null with less than a day to test on.
    """
    first = epoch_micros(as_of) // HOUR
    node = "node_address"
    begin = first - 24 * (28 + test_days)
    hours = held_values(history.filter(F.col("property_id") == property_id), first * HOUR, HOUR).filter(F.col("slot") >= begin)
    # Days are counted from as_of: -1 is the last one known, 0 the one to forecast.
    day = F.floor((F.col("slot") - first) / 24).cast("long")
    known = hours.select(node, "slot", day.alias("day"), F.pmod(F.col("slot") - first, F.lit(24)).alias("hour"), F.col("mean_value").alias("watts"), "closing_value")
    ahead = known.select(node).distinct().select(node, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour"))
    ahead = ahead.withColumn("slot", F.col("hour") + first).withColumn("day", F.lit(0).cast("long"))
    rows = known.unionByName(ahead, allowMissingColumns=True)

    same_hour = Window.partitionBy(node, "hour").orderBy("day")
    latest = F.max_by("closing_value", "slot").over(Window.partitionBy(node).orderBy("day").rangeBetween(-1, -1))
    rows = rows.withColumn("latest", latest)
    options = {
        "latest": F.col("latest"),
        "day_before": F.max("watts").over(same_hour.rangeBetween(-1, -1)),
        "week_before": F.max("watts").over(same_hour.rangeBetween(-7, -7)),
        "usual": F.avg("watts").over(same_hour.rangeBetween(-28, -1)),
    }
    tried = rows.select("*", *(F.coalesce(option, F.col("latest")).alias(f"by_{name}") for name, option in options.items()))
    # The first day known has no forecast to test, but counts in the means of later ones.
    tried = tried.filter((F.col("day") >= -test_days) & F.col("latest").isNotNull())

    def outcome(rank: int, name: str):
        guess = F.col(f"by_{name}")
        hourly = F.sort_array(F.collect_list(F.when(F.col("day") == 0, F.struct("slot", guess.alias("watts")))))
        return F.struct(F.avg(F.abs(guess - F.col("watts"))).alias("error"), F.lit(rank).alias("rank"), F.lit(name).alias("method"), hourly.alias("hourly"))

    best = tried.groupBy(node).agg(F.array_min(F.array(*(outcome(k, name) for k, name in enumerate(options)))).alias("best"))
    best = best.select(node, "best.method", "best.error", F.explode("best.hourly").alias("hour"))
    return best.select(node, F.timestamp_micros(F.col("hour.slot") * HOUR).alias("hour_start"), F.col("hour.watts").alias("forecast_watts"), "method", F.col("error").alias("expected_error"))
