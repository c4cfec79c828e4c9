"""Row filters and per-row verdicts over events and history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_number
from eventide.operators.util import as_list, broadcast_if_small, to_instant


def complete_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``node_id`` and a non-null ``value``.

    ``''``, ``'0'`` and ``'false'`` are present values; system events with a
    node and a value pass; heartbeats without them drop.  Nothing is
    deduplicated.
    """
    return events.filter(F.col("node_id").isNotNull() & F.col("value").isNotNull())


def recordable_events(
    events: DataFrame,
    excluded: Sequence[str] = ("UOM",),
    control: str = "control",
    node: str = "node_id",
) -> DataFrame:
    """Drop events the history never records.

    Keeps events whose control is non-empty, does not start with ``_`` and is
    not in ``excluded`` (exact match), and whose node, trimmed, is non-empty.
    """
    c, n = F.col(control), F.col(node)
    keep = (
        c.isNotNull()
        & (c != "")
        & ~c.startswith("_")
        & n.isNotNull()
        & (F.length(F.regexp_replace(n, r"^\s+|\s+$", "")) > 0)
    )
    if excluded:
        keep = keep & ~c.isin(*excluded)
    return events.filter(keep)


def history_predicate(
    nodes: str | Sequence[str] | None = None,
    properties: str | Sequence[str] | None = None,
    start=None,
    end=None,
) -> Column:
    """Condition for optional node list, property list and inclusive time range.

    Lists may be comma-separated text; elements match exactly (inner spaces and
    case count).  The time bounds are literals so the predicate reaches the
    Parquet scan.
    """
    cond = F.lit(True)
    node_list, prop_list = as_list(nodes), as_list(properties)
    if node_list is not None:
        cond = cond & F.col("node_address").isin(*node_list)
    if prop_list is not None:
        cond = cond & F.col("property_id").isin(*prop_list)
    if start is not None:
        cond = cond & (F.col("event_time") >= F.lit(to_instant(start)))
    if end is not None:
        cond = cond & (F.col("event_time") <= F.lit(to_instant(end)))
    return cond


def filter_history(history: DataFrame, nodes=None, properties=None, start=None, end=None) -> DataFrame:
    """History rows meeting every given condition, unchanged.

    A table stored by date, with its ``event_date`` column, is read only for the
    days between ``start`` and ``end``.
    """
    found = history.filter(history_predicate(nodes, properties, start, end))
    if "event_date" in history.columns:
        if start is not None:
            found = found.filter(F.col("event_date") >= F.lit(to_instant(start).date()))
        if end is not None:
            found = found.filter(F.col("event_date") <= F.lit(to_instant(end).date()))
    return found


def anomaly_verdict(value: Column, threshold: float = 1000.0, score: int = 95) -> tuple[Column, Column]:
    """(is_anomaly, score) of a raw text value.

    True exactly when the value is numeric, not NaN and strictly above the
    threshold (``+inf`` counts, ``1000`` does not).  The value is compared as
    written, never scaled by a precision.
    """
    num = parse_number(value)
    hit = F.coalesce(num.isNotNull() & ~F.isnan(num) & (num > F.lit(threshold)), F.lit(False))
    return hit, F.when(hit, F.lit(score)).otherwise(F.lit(0))


def flag_anomalies(events: DataFrame, threshold: float = 1000.0, score: int = 95) -> DataFrame:
    """Add ``is_anomaly`` and ``score`` to every event; no row is dropped."""
    hit, points = anomaly_verdict(F.col("value"), threshold, score)
    return events.withColumn("is_anomaly", hit).withColumn("score", points)


def normalize_path(path: str) -> str:
    """A subscription path with its optional ``events/`` prefix made explicit."""
    p = path.strip()
    return p if p.startswith("events/") else "events/" + p


def filter_by_path(events: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Keep events whose path ``events/controls/{control}/{action}`` is listed.

    Matching is exact and case-sensitive; an event without control or action
    has no path.
    """
    wanted = sorted({normalize_path(p) for p in paths})
    path = F.concat(F.lit("events/controls/"), F.col("control"), F.lit("/"), F.col("action"))
    return events.filter(path.isin(*wanted))


def tracked_events(events: DataFrame, tracking: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Keep events of tracked (node, control) pairs.

    A tracked row with a null control matches every control of its node.  A
    semi join keeps each event at most as often as it occurs, however often a
    pair is listed.  The tracking table is broadcast only when it is proven
    small; otherwise the join shuffles on the node.
    """
    t = tracking.select(
        F.col("node_address").alias("_t_node"), F.col("control").alias("_t_control")
    ).dropDuplicates()
    t = broadcast_if_small(t, max_broadcast_rows)
    cond = (F.col("node_id") == F.col("_t_node")) & (
        F.col("_t_control").isNull() | (F.col("_t_control") == F.col("control"))
    )
    return events.join(t, cond, "left_semi")
