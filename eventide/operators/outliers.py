"""Outlier scoring, robust baselines and correlation between series.

Scale notes.  A busy series may hold a large share of all readings, so no
operator here puts a whole series into one task:

* running statistics over a series' earlier readings are computed per
  (series, time chunk) and combined with the prefix statistics of earlier
  chunks (a parallel prefix scan, exact up to floating-point rounding);
* iterative clipping keeps a small per-series state and re-aggregates the
  readings each round with partial aggregation;
* correlations join per-day means, never raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import is_finite
from eventide.functions.times import utc_day
from eventide.operators.history import SERIES
from eventide.operators.util import broadcast_if_small, durable

_HOUR_US = 3_600_000_000


def _m2(var: Column, n: Column) -> Column:
    """Sum of squared deviations from a sample variance (0 for a single value)."""
    return F.coalesce(var * (n - F.lit(1)), F.lit(0.0))


def running_prior_stats(
    readings: DataFrame,
    keys: tuple[str, ...],
    value: str,
    order: tuple[str, ...],
    chunk_us: int = _HOUR_US,
    time_col: str = "event_time",
) -> DataFrame:
    """Add ``n_prior``, ``mean_prior``, ``sd_prior`` over each row's earlier rows.

    Earlier means before the row in ``order`` within its ``keys`` group.  The
    group is cut into time chunks: a window inside each chunk gives the
    in-chunk prefix, a small per-chunk table gives the statistics of all
    earlier chunks, and the two are merged with the parallel variance formula.
    ``sd_prior`` is exactly 0 when all earlier values are equal.
    """
    x = F.col(value)
    r = readings.withColumn("_chunk", F.floor(F.unix_micros(time_col) / F.lit(chunk_us)).cast("long"))
    part = Window.partitionBy(*keys, "_chunk")
    prior = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    r = r.select(
        "*",
        F.count(x).over(prior).alias("_rn"),
        F.avg(x).over(prior).alias("_rmean"),
        F.var_samp(x).over(prior).alias("_rvar"),
        F.min(x).over(prior).alias("_rmin"),
        F.max(x).over(prior).alias("_rmax"),
    )
    chunks = readings.groupBy(
        *keys, F.floor(F.unix_micros(time_col) / F.lit(chunk_us)).cast("long").alias("_chunk")
    ).agg(
        F.count(x).alias("_cn"),
        F.avg(x).alias("_cmean"),
        F.var_samp(x).alias("_cvar"),
        F.min(x).alias("_cmin"),
        F.max(x).alias("_cmax"),
    )
    series_w = Window.partitionBy(*keys)
    shift = F.sum(F.col("_cn") * F.col("_cmean")).over(series_w) / F.sum("_cn").over(series_w)
    chunks = chunks.withColumn("_k", shift)
    d = F.col("_cmean") - F.col("_k")
    chunks = chunks.withColumn("_s1", F.col("_cn") * d).withColumn(
        "_s2", _m2(F.col("_cvar"), F.col("_cn")) + F.col("_cn") * d * d
    )
    before = series_w.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *keys,
        "_chunk",
        "_k",
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_pn"),
        F.sum("_s1").over(before).alias("_ps1"),
        F.sum("_s2").over(before).alias("_ps2"),
        F.min("_cmin").over(before).alias("_pmin"),
        F.max("_cmax").over(before).alias("_pmax"),
    )
    pn = F.col("_pn")
    p_mean = F.col("_k") + F.col("_ps1") / pn
    p_m2 = F.greatest(F.col("_ps2") - F.col("_ps1") * F.col("_ps1") / pn, F.lit(0.0))
    j = r.join(chunks, [*keys, "_chunk"], "left")
    rn = F.col("_rn")
    n = pn + rn
    r_m2 = _m2(F.col("_rvar"), rn)
    delta = F.col("_rmean") - p_mean
    mean = (
        F.when(pn == 0, F.col("_rmean"))
        .when(rn == 0, p_mean)
        .otherwise(p_mean + delta * rn / n)
    )
    m2 = (
        F.when(pn == 0, r_m2)
        .when(rn == 0, p_m2)
        .otherwise(p_m2 + r_m2 + delta * delta * pn * rn / n)
    )
    lo = F.least(F.col("_pmin"), F.col("_rmin"))
    hi = F.greatest(F.col("_pmax"), F.col("_rmax"))
    sd = F.when(n >= 2, F.when(lo == hi, F.lit(0.0)).otherwise(F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1))))
    return j.select(
        *[c for c in readings.columns],
        n.cast("long").alias("n_prior"),
        F.when(n > 0, mean).alias("mean_prior"),
        sd.alias("sd_prior"),
    )


def zscore_outliers(history: DataFrame, k: float = 3.0, min_history: int = 5, chunk_hours: float = 1.0) -> DataFrame:
    """Score each finite reading against the earlier readings of its series.

    Readings are ordered by ``(event_time, seq)``.  ``z`` is null with fewer
    than ``min_history`` earlier readings or zero spread; ``is_outlier`` is
    ``|z| > k``.  Repeated readings count as separate earlier readings.
    """
    readings = history.filter(is_finite(F.col("float_value"))).select(
        "seq", *SERIES, "event_time", "float_value"
    )
    stats = running_prior_stats(
        readings, SERIES, "float_value", ("event_time", "seq"), int(chunk_hours * _HOUR_US)
    )
    z = F.when(
        (F.col("n_prior") >= min_history) & (F.col("sd_prior") != 0),
        (F.col("float_value") - F.col("mean_prior")) / F.col("sd_prior"),
    )
    return stats.select(
        "seq", *SERIES, "event_time", "float_value", "n_prior", z.alias("z")
    ).withColumn("is_outlier", F.abs("z") > F.lit(k))


def device_baseline(device_logs: DataFrame) -> DataFrame:
    """Per node: count, mean and sample standard deviation of finite stored values."""
    v = F.col("value")
    finite = F.when(is_finite(v), v)
    return device_logs.groupBy("node_id").agg(
        F.count(finite).alias("base_n"),
        F.avg(finite).alias("base_mean"),
        F.stddev_samp(finite).alias("base_sd"),
    )


def zscore_vs_baseline(
    readings: DataFrame,
    baseline: DataFrame,
    k: float = 3.0,
    min_history: int = 5,
) -> DataFrame:
    """Score finite readings (``value_num``) against their node's stored baseline.

    ``z`` is null without a baseline, with fewer than ``min_history`` values or
    zero spread.  The baseline has one row per node and is computed in the
    same plan, so no size check runs it twice: adaptive execution broadcasts
    it when its measured size is small and otherwise joins by shuffle,
    splitting a busy node's partition.  Works on a stream as a stream-static
    join.
    """
    r = readings.filter(is_finite(F.col("value_num")))
    j = r.join(baseline, "node_id", "left")
    z = F.when(
        (F.col("base_n") >= min_history) & (F.col("base_sd") != 0),
        (F.col("value_num") - F.col("base_mean")) / F.col("base_sd"),
    )
    return j.select("seq", "node_id", "value_num", z.alias("z")).withColumn(
        "is_outlier", F.abs("z") > F.lit(k)
    )


def robust_baseline(history: DataFrame, sigma: float = 3.0, min_keep: int = 5) -> DataFrame:
    """Per series baseline by repeated ``sigma``-clipping.

    Each round computes the mean ``m`` and sample deviation ``s`` of the kept
    values and drops those with ``|x - m| > sigma * s``.  A series stops when a
    round drops nothing, ``s`` is 0 or undefined, or fewer than ``min_keep``
    values would remain (then the previous set stays).

    The kept set of a series is always an interval of its values, so the
    per-series state is one row holding that interval.  The narrow
    ``(series, value)`` projection is cached for the loop (lost blocks are
    recomputed from a one-step lineage); each round aggregates the values of
    still-active series inside their interval, and the small state is
    checkpointed to the shared folder so lineage never grows with the rounds.
    The loop ends when every series has stopped.
    """
    vals = (
        history.filter(is_finite(F.col("float_value")))
        .select(*SERIES, F.col("float_value").alias("x"))
        .persist()
    )
    first = vals.groupBy(*SERIES).agg(
        F.count("*").alias("n"), F.avg("x").alias("m"), F.stddev_samp("x").alias("s")
    )
    state = durable(
        first.select(
            *SERIES,
            F.col("n").alias("n_all"),
            "n",
            "m",
            "s",
            F.lit(float("-inf")).alias("lo"),
            F.lit(float("inf")).alias("hi"),
            F.lit(0).alias("rounds"),
            (F.col("s").isNull() | (F.col("s") == 0)).alias("done"),
        )
    )
    while state.filter(~F.col("done")).limit(1).count() > 0:
        bounds = broadcast_if_small(
            state.filter(~F.col("done")).select(
                *SERIES,
                F.greatest("lo", F.col("m") - F.lit(sigma) * F.col("s")).alias("nlo"),
                F.least("hi", F.col("m") + F.lit(sigma) * F.col("s")).alias("nhi"),
            ),
            2_000_000,
        )
        agg = (
            vals.join(bounds, list(SERIES))
            .filter((F.col("x") >= F.col("nlo")) & (F.col("x") <= F.col("nhi")))
            .groupBy(*SERIES, "nlo", "nhi")
            .agg(F.count("*").alias("n2"), F.avg("x").alias("m2"), F.stddev_samp("x").alias("s2"))
        )
        step = state.join(agg, list(SERIES), "left")
        n2 = F.coalesce(F.col("n2"), F.lit(0))
        moving = ~F.col("done") & (n2 < F.col("n")) & (n2 >= min_keep)
        stop_here = ~F.col("done") & ~moving
        state = durable(
            step.select(
                *SERIES,
                "n_all",
                F.when(moving, n2).otherwise(F.col("n")).alias("n"),
                F.when(moving, F.col("m2")).otherwise(F.col("m")).alias("m"),
                F.when(moving, F.col("s2")).otherwise(F.col("s")).alias("s"),
                F.when(moving, F.col("nlo")).otherwise(F.col("lo")).alias("lo"),
                F.when(moving, F.col("nhi")).otherwise(F.col("hi")).alias("hi"),
                F.when(moving, F.col("rounds") + 1).otherwise(F.col("rounds")).alias("rounds"),
                (
                    F.col("done")
                    | stop_here
                    | (moving & (F.col("s2").isNull() | (F.col("s2") == 0)))
                ).alias("done"),
            )
        )
    vals.unpersist()
    return state.select(
        *SERIES,
        F.col("n_all").cast("long").alias("n_all"),
        F.col("n").cast("long").alias("n_kept"),
        F.col("m").alias("mean"),
        F.when(F.col("n") >= 2, F.col("s")).alias("stddev"),
        F.col("rounds").cast("int").alias("rounds"),
    )


def daily_means(history: DataFrame, bucket: str = "1 day") -> DataFrame:
    """Mean of non-null values per series and time bucket (empty buckets omitted).

    The default bucket is the UTC day; any window duration (``"6 hours"``)
    works, aligned to the epoch.
    """
    valued = history.filter(F.col("float_value").isNotNull())
    key = (
        utc_day(F.col("event_time"))
        if bucket == "1 day"
        else F.window("event_time", bucket).start
    )
    return valued.groupBy(*SERIES, key.alias("day")).agg(F.avg("float_value").alias("mean"))


def correlate_series(
    history: DataFrame,
    min_overlap: int = 3,
    pairs: DataFrame | None = None,
    bucket: str = "1 day",
) -> DataFrame:
    """Pearson correlation of bucketed means between properties of the same node.

    For each node and property pair ``a < b``: the buckets in which both have
    a mean; with at least ``min_overlap`` of them, ``n_days`` and ``r`` (null
    when either sequence is constant).  ``pairs`` (``property_a,
    property_b``, optionally ``node_address``) restricts the result to the
    listed pairs.  The self-join pairs properties of one node-bucket only,
    after the readings are reduced to bucket means.
    """
    daily = daily_means(history, bucket)
    a = daily.select("node_address", "day", F.col("property_id").alias("property_a"), F.col("mean").alias("ma"))
    b = daily.select("node_address", "day", F.col("property_id").alias("property_b"), F.col("mean").alias("mb"))
    joined = a.join(b, ["node_address", "day"]).filter(F.col("property_a") < F.col("property_b"))
    if pairs is not None:
        keys = [c for c in ("node_address", "property_a", "property_b") if c in pairs.columns]
        ordered = pairs.select(
            *[c for c in keys if c == "node_address"],
            F.least("property_a", "property_b").alias("property_a"),
            F.greatest("property_a", "property_b").alias("property_b"),
        ).dropDuplicates()
        joined = joined.join(broadcast_if_small(ordered, 100_000), keys, "left_semi")
    pairs = joined
    stats = pairs.groupBy("node_address", "property_a", "property_b").agg(
        F.count("*").alias("n_days"),
        F.covar_samp("ma", "mb").alias("_cov"),
        F.stddev_samp("ma").alias("_sa"),
        F.stddev_samp("mb").alias("_sb"),
        (F.min("ma") < F.max("ma")).alias("_va"),
        (F.min("mb") < F.max("mb")).alias("_vb"),
    )
    # A constant sequence is detected exactly (min = max), not by a rounded deviation.
    r = F.when(
        F.col("_va") & F.col("_vb"),
        F.try_divide(F.col("_cov"), F.col("_sa") * F.col("_sb")),
    )
    return stats.filter(F.col("n_days") >= min_overlap).select(
        "node_address",
        "property_a",
        "property_b",
        "n_days",
        # Clamp rounding overshoot to [-1, 1]; least/greatest skip nulls, so guard them.
        F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))).alias("r"),
    )


def correlated_groups(correlations: DataFrame, r_min: float = 0.8) -> DataFrame:
    """Connected groups of a node's series linked by ``|r| >= r_min``.

    ``group_id`` is the smallest property id in the series' group.  Labels are
    propagated along links until no label changes; a group never spans more
    properties than its node has, so the loop is short.  Series without links
    give no row.
    """
    links = correlations.filter(F.col("r").isNotNull() & (F.abs("r") >= F.lit(r_min))).select(
        "node_address", F.col("property_a").alias("src"), F.col("property_b").alias("dst")
    )
    edges = durable(
        links.unionByName(
            links.select("node_address", F.col("dst").alias("src"), F.col("src").alias("dst"))
        )
    )
    labels = durable(
        edges.groupBy("node_address", F.col("src").alias("property_id")).agg(
            F.least(F.min("dst"), F.first("src")).alias("group_id")
        )
    )
    while True:
        spread = edges.join(
            labels.select("node_address", F.col("property_id").alias("dst"), F.col("group_id").alias("g")),
            ["node_address", "dst"],
        ).groupBy("node_address", F.col("src").alias("property_id")).agg(F.min("g").alias("g"))
        new_labels = durable(
            labels.join(spread, ["node_address", "property_id"], "left").select(
                "node_address", "property_id", F.least("group_id", "g").alias("group_id")
            )
        )
        changed = (
            new_labels.join(
                labels.withColumnRenamed("group_id", "old"), ["node_address", "property_id"]
            )
            .filter(F.col("group_id") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels


def learned_anomaly_scores(
    history: DataFrame,
    device_logs: DataFrame,
    threshold: float = 3.5,
    min_support: int = 20,
    accuracy: int = 10000,
) -> DataFrame:
    """Score readings against robust profiles learned from the stored history.

    History readings are scored against their series' level for the same UTC
    hour of day (the whole-series level when that hour has fewer than
    ``min_support`` values) with the larger of the hour's and the series'
    spread; device-log readings against their node's profile.  A profile is the median and the median absolute deviation
    (both from quantile sketches, so no group is ever collected), and the
    score is ``|x - median| / (1.4826 * MAD)``.  ``is_anomaly`` is ``score >
    threshold``; a zero MAD gives a null score.
    """
    h = history.filter(is_finite(F.col("float_value"))).select(
        F.lit("history").alias("origin"),
        F.col("seq").alias("row_id"),
        F.col("node_address").alias("node"),
        "property_id",
        F.hour(F.convert_timezone(None, F.lit("UTC"), F.col("event_time"))).alias("hour"),
        F.col("float_value").alias("x"),
    )
    d = device_logs.filter(is_finite(F.col("value"))).select(
        F.lit("device_logs").alias("origin"),
        F.col("id").alias("row_id"),
        F.col("node_id").alias("node"),
        F.lit(None).cast("string").alias("property_id"),
        F.lit(-1).alias("hour"),
        F.col("value").alias("x"),
    )
    readings = h.unionByName(d)
    keys = ["origin", "node", "property_id"]

    def profile(df: DataFrame, by: list[str]) -> DataFrame:
        med = df.groupBy(*by).agg(
            F.count("*").alias("support"), F.percentile_approx("x", 0.5, accuracy).alias("median")
        )
        dev = df.join(med.select(*by, "median"), by)
        mad = dev.groupBy(*by).agg(
            F.percentile_approx(F.abs(F.col("x") - F.col("median")), 0.5, accuracy).alias("mad")
        )
        return med.join(mad, by)

    # Device-log rows have no property; an empty key keeps the joins plain equi-joins.
    r = readings.withColumn("property_id", F.coalesce("property_id", F.lit("")))
    series = profile(r, keys)
    hourly = profile(r, keys + ["hour"]).filter(F.col("support") >= min_support)
    scored = r.join(
        series.select(*keys, F.col("median").alias("s_med"), F.col("mad").alias("s_mad")), keys, "left"
    ).join(hourly.select(*keys, "hour", F.col("median").alias("h_med"), F.col("mad").alias("h_mad")), keys + ["hour"], "left")
    med = F.coalesce("h_med", "s_med")
    # The hour sets the expected level; its spread, from fewer values, never
    # undercuts the whole-series spread.
    mad = F.greatest(F.coalesce("h_mad", "s_mad"), F.col("s_mad"))
    spread = F.lit(1.4826) * mad
    score = F.when(spread > 0, F.abs(F.col("x") - med) / spread)
    return scored.select(
        "origin",
        "row_id",
        "node",
        F.when(F.col("property_id") != "", F.col("property_id")).alias("property_id"),
        F.col("x").alias("value"),
        med.alias("expected"),
        spread.alias("spread"),
        score.alias("score"),
        (score > F.lit(threshold)).alias("is_anomaly"),
    )


def previous_time(
    readings: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...] = ("event_time", "seq"),
    time_col: str = "event_time",
    chunk_us: int = 24 * _HOUR_US,
) -> DataFrame:
    """Add ``prev_time``: the time of the row before each row within its group.

    Computed per (group, time chunk) with a window, and for the first row of
    a chunk from the last time of the nearest earlier chunk, so a busy group
    is never ordered in one task.
    """
    chunk = F.floor(F.unix_micros(time_col) / F.lit(chunk_us)).cast("long")
    r = readings.withColumn("_chunk", chunk)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    r = r.withColumn("_lag", F.lag(time_col).over(inside))
    chunks = readings.groupBy(*keys, chunk.alias("_chunk")).agg(F.max(time_col).alias("_last"))
    chunks = chunks.withColumn(
        "_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk"))
    ).drop("_last")
    j = r.join(chunks, [*keys, "_chunk"], "left")
    return j.withColumn("prev_time", F.coalesce("_lag", "_before")).drop("_chunk", "_lag", "_before")


def history_gaps(
    history: DataFrame,
    factor: float = 5.0,
    min_intervals: int = 5,
    accuracy: int = 100_000,
) -> DataFrame:
    """Silences in each series: intervals longer than ``factor`` x its median interval.

    Intervals are the times between consecutive rows of a series in
    ``(event_time, seq)`` order.  A series needs at least ``min_intervals``
    intervals and a positive median (taken from a quantile sketch, so no
    series is collected).  One row per gap: its bounds, its length and the
    series' median interval, in seconds.
    """
    rows = previous_time(history.select(*SERIES, "event_time", "seq"), SERIES)
    gaps = rows.filter(F.col("prev_time").isNotNull()).withColumn(
        "interval_us", F.unix_micros("event_time") - F.unix_micros("prev_time")
    )
    typical = gaps.groupBy(*SERIES).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("interval_us", 0.5, accuracy).alias("median_us"),
    ).filter((F.col("_n") >= min_intervals) & (F.col("median_us") > 0))
    found = gaps.join(typical, list(SERIES)).filter(
        F.col("interval_us") > F.lit(factor) * F.col("median_us")
    )
    return found.select(
        *SERIES,
        F.col("prev_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        (F.col("interval_us") / F.lit(1e6)).alias("gap_seconds"),
        (F.col("median_us") / F.lit(1e6)).alias("median_interval_seconds"),
    )
