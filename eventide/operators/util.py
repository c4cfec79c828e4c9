"""Small shared helpers: parameter parsing and guarded broadcasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_list(value: str | Sequence[str] | None) -> list[str] | None:
    """A list parameter given as a list or as comma-separated text; None for absent."""
    if value is None:
        return None
    if isinstance(value, str):
        return value.split(",")
    return list(value)


def to_instant(value) -> dt.datetime:
    """An ISO 8601 instant (text or datetime) as an aware UTC datetime.

    Raises ``ValueError`` for text that is not an ISO 8601 time, so a bad
    request fails before any data is read.
    """
    if isinstance(value, dt.datetime):
        moment = value
    elif isinstance(value, dt.date):
        moment = dt.datetime(value.year, value.month, value.day)
    elif isinstance(value, str):
        text = value.strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        moment = dt.datetime.fromisoformat(text)
    else:
        raise ValueError(f"not an instant: {value!r}")
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def epoch_micros(value) -> int:
    moment = to_instant(value)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def slot_of(at: Column, length: int) -> Column:
    """The number of the stretch of ``length`` that ``at`` (a whole number) lies in, rounded down."""
    return ((at - F.pmod(at, F.lit(length))) / length).cast("long")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the frame
    is returned unhinted and the join shuffles (adaptive execution may still
    broadcast it from runtime statistics).  Meant for stored or checkpointed
    inputs; an aggregate computed in the same plan is left to adaptive
    execution, since counting it first would compute it twice.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# At most about this many rows of a large table meet in one task of a sort.
ROWS_PER_TASK = 250_000


def spread_rows(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over a number of tasks that grows with its ``row_count`` rows.

    The configured number of shuffle partitions is fixed, so the rows that one
    task sorts would grow with the table.  A table for which that number is
    enough is returned untouched, and adaptive execution sizes its tasks.
    """
    tasks = -(-row_count // ROWS_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)


def numbered(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """``df`` with consecutive numbers from ``start``, in no particular order.

    Rows are counted per partition, so none but the short list of partitions
    is ordered as a whole.  The rows are checkpointed first: their places must
    not change.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    rows = durable(df.select("*", F.spark_partition_id().alias("_part"), place.alias("_place")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").count()
    first = parts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    number = F.lit(start) + F.col("_first") + F.col("_place")
    return rows.join(first, "_part").select(*df.columns, number.alias(name))


def fenced(df: DataFrame, *cols) -> DataFrame:
    """Project ``cols`` (plus a ``_part`` column) behind an optimizer fence.

    The optimizer pushes a filter through a deterministic projection by
    substituting the projected expressions into the condition.  Over a chain
    of derived columns that repeats expensive work (a ``from_xml`` or
    ``from_json`` parse) and can grow the expression tree with every layer.  A
    non-deterministic column -- the partition id -- keeps later filters above
    this projection, so each expression is computed once per row.  The
    always-true filter on that column keeps it referenced, so column pruning
    cannot remove the fence once callers drop ``_part``.
    """
    return df.select(*cols, F.spark_partition_id().alias("_part")).filter(F.col("_part") >= 0)


def durable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    The rows are cached while the checkpoint is written (otherwise writing it
    would compute them a second time) and released afterwards; the result
    reads from the checkpoint files, so its lineage is cut and it survives
    lost executors.
    """
    from eventide.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
