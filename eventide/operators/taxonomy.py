"""Event classification by the controller's event taxonomy and handler routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.util import broadcast_if_small

# System controls whose action is a ``category.type`` code.
TYPED_CODE_CONTROLS = ("_25", "_27")
# Handler route of each system control that has one.
ROUTES = {
    "_1": "trigger",
    "_2": "device",
    "_3": "nodes",
    "_4": "config",
    "_5": "status",
    "_6": "internet",
    "_7": "progress",
    "_20": "linker",
}
# The taxonomy is a fixed code list; this bounds what may be broadcast.
TAXONOMY_MAX_ROWS = 100_000


def classify_events(events: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``kind``, ``category``, ``meaning`` and ``type_code``; one row out per row in.

    ``kind`` is ``system`` for controls starting with ``_``, ``driver`` for any
    other control, null without one.  Driver events have category ``driver``
    and the meaning of the control's null-action row.  System events take the
    category of their control and the meaning of ``(control, action)`` -- for
    ``_25``/``_27`` of ``(control, part before the first '.')`` with the rest
    as ``type_code`` -- or of the control's null-action row when that is its
    only row.  Unknown codes give nulls and keep their row.

    The taxonomy is a fixed list checked to be small, so both lookups are
    broadcast joins and the events are never shuffled.
    """
    tax = taxonomy.select("control", "action", "category", "meaning").dropDuplicates(
        ["control", "action"]
    )
    per_control = tax.groupBy("control").agg(
        F.min("category").alias("_category"),
        (F.count("*") == F.count_if(F.col("action").isNull())).alias("_null_only"),
    )
    per_control = broadcast_if_small(per_control.withColumnRenamed("control", "_c"), TAXONOMY_MAX_ROWS)
    codes = broadcast_if_small(
        tax.select(
            F.col("control").alias("_tc"), F.col("action").alias("_ta"), F.col("meaning").alias("_meaning")
        ),
        TAXONOMY_MAX_ROWS,
    )
    control, action = F.col("control"), F.col("action")
    kind = F.when(control.startswith("_"), F.lit("system")).when(control.isNotNull(), F.lit("driver"))
    typed = control.isin(*TYPED_CODE_CONTROLS)
    dot = F.instr(action, ".")
    type_code = F.when(typed & (dot > 0), F.expr("substring(action, instr(action, '.') + 1)"))
    out = events.withColumn("kind", kind).withColumn("type_code", type_code)
    out = out.join(per_control, out["control"] == per_control["_c"], "left")
    lookup_action = (
        F.when(F.col("kind") == "driver", F.lit(None).cast("string"))
        .when(typed, F.substring_index(action, ".", 1))
        .when(F.coalesce(F.col("_null_only"), F.lit(False)), F.lit(None).cast("string"))
        .otherwise(action)
    )
    out = out.withColumn("_lookup_action", lookup_action)
    cond = (out["control"] == codes["_tc"]) & out["_lookup_action"].eqNullSafe(codes["_ta"])
    out = out.join(codes, cond, "left")
    category = F.when(F.col("kind") == "driver", F.lit("driver")).when(
        F.col("kind") == "system", F.col("_category")
    )
    return out.withColumn("category", category).withColumnRenamed("_meaning", "meaning").drop(
        "_c", "_category", "_null_only", "_lookup_action", "_tc", "_ta"
    )


def route_events(events: DataFrame) -> DataFrame:
    """Add ``route``: the handler route of the event's control, null for others."""
    routes = F.create_map(*[F.lit(x) for kv in ROUTES.items() for x in kv])
    return events.withColumn("route", F.try_element_at(routes, F.col("control")))
