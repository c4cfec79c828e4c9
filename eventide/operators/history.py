"""Property history: definitions, range and boundary queries, paging, upkeep.

A *series* is one ``(node_address, property_id)`` pair.  Rows of a series
are ordered by ``(event_time, seq)``; ``seq`` breaks ties between equal times
and repeated readings are kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.times import utc_day
from eventide.functions.xml import escape_text
from eventide.operators.filters import filter_history, history_predicate
from eventide.operators.util import broadcast_if_small, durable, epoch_micros, spread_rows, to_instant
from eventide.schemas import HISTORY_COLUMNS

SERIES = ("node_address", "property_id")
SORT_ORDERS = ("ASC", "DESC")


def _order_key() -> Column:
    return F.struct("event_time", "seq")


def unique_definitions(definitions: DataFrame) -> DataFrame:
    """One definition per series (repeated copies of a row collapse)."""
    return definitions.dropDuplicates(list(SERIES))


def with_definitions(history: DataFrame, definitions: DataFrame) -> DataFrame:
    """Attach ``property_name``; history rows without a definition drop out.

    An exact-text inner equi-join on the series key.  The definitions table
    grows with the fleet, so no broadcast is forced: adaptive execution picks
    a broadcast from runtime sizes, or a shuffle join whose skewed partitions
    (a busy meter) it splits.
    """
    defs = unique_definitions(definitions).select(*SERIES, "property_name")
    return history.join(defs, list(SERIES), "inner").select(*HISTORY_COLUMNS, "property_name")


def boundary_rows(history: DataFrame, start=None, end=None) -> DataFrame:
    """Per series, the last row before ``start`` and the first row after ``end``.

    ``side`` is ``before`` or ``after``.  Equal times go to the higher ``seq``
    before the range and to the lower after it.  A missing bound gives no rows
    for its side.  Computed as a grouped ``max_by``/``min_by``: partial
    aggregation keeps one candidate per series per task before the shuffle, so
    a very busy series never lands whole in one task.
    """
    parts = []
    row = F.struct(*HISTORY_COLUMNS)
    if start is not None:
        before = history.filter(F.col("event_time") < F.lit(to_instant(start)))
        parts.append(
            before.groupBy(*SERIES)
            .agg(F.max_by(row, _order_key()).alias("r"))
            .select("r.*", F.lit("before").alias("side"))
        )
    if end is not None:
        after = history.filter(F.col("event_time") > F.lit(to_instant(end)))
        parts.append(
            after.groupBy(*SERIES)
            .agg(F.min_by(row, _order_key()).alias("r"))
            .select("r.*", F.lit("after").alias("side"))
        )
    if not parts:
        return history.limit(0).withColumn("side", F.lit(None).cast("string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_history_request(sort: str, start, end, limit: int) -> tuple[str, object, object]:
    """Check request parameters before any data is read; raise ``ValueError``."""
    order = (sort or "ASC").upper()
    if order not in SORT_ORDERS:
        raise ValueError(f"sort must be ASC or DESC, not {sort!r}")
    start_i = to_instant(start) if start is not None else None
    end_i = to_instant(end) if end is not None else None
    if not isinstance(limit, int) or limit < -1:
        raise ValueError(f"limit must be -1 or a non-negative integer, not {limit!r}")
    return order, start_i, end_i


def query_history(
    history: DataFrame,
    definitions: DataFrame,
    nodes: str | Sequence[str] | None = None,
    properties: str | Sequence[str] | None = None,
    start=None,
    end=None,
    one_before: bool = False,
    one_after: bool = False,
    limit: int = -1,
    sort: str = "ASC",
    ordered: bool = True,
) -> DataFrame:
    """The history request: range rows plus boundary rows, named, sorted, limited.

    Rows of matching nodes and properties with ``start <= event_time <= end``,
    plus, per matching series (even one with no rows in range), its last row
    before ``start`` when ``one_before`` and its first row after ``end`` when
    ``one_after``.  Only series with a definition survive, gaining
    ``property_name``.  Rows are ordered by ``(event_time, seq)`` in the sort
    direction and the first ``limit`` kept (``-1`` keeps all).  A caller that
    regroups the rows anyway passes ``ordered=False`` to skip the global sort
    when no limit is asked for.
    """
    order, start_i, end_i = validate_history_request(sort, start, end, limit)
    series_rows = history.filter(history_predicate(nodes, properties))
    rows = filter_history(series_rows, start=start_i, end=end_i)
    bounds = boundary_rows(
        series_rows,
        start_i if one_before else None,
        end_i if one_after else None,
    )
    if one_before and start_i is not None or one_after and end_i is not None:
        rows = rows.unionByName(bounds.drop("side"))
    named = with_definitions(rows, definitions)
    if not ordered and limit < 0:
        return named
    if order == "ASC":
        named = named.orderBy(F.col("event_time").asc(), F.col("seq").asc())
    else:
        named = named.orderBy(F.col("event_time").desc(), F.col("seq").desc())
    if limit >= 0:
        named = named.limit(limit)
    return named


# ---------------------------------------------------------------------------
# The response document
# ---------------------------------------------------------------------------


def _attr(name: str, value: Column) -> Column:
    return F.when(
        value.isNotNull(), F.concat(F.lit(f' {name}="'), escape_text(value.cast("string")), F.lit('"'))
    ).otherwise(F.lit(""))


def _element(name: str, value: Column) -> Column:
    return F.when(
        value.isNotNull(),
        F.concat(F.lit(f"<{name}>"), escape_text(value.cast("string")), F.lit(f"</{name}>")),
    ).otherwise(F.lit(""))


def _float_text(col: Column) -> Column:
    """Shortest text that reads back as the same double."""
    return F.when(col.isNotNull(), F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1))


def event_fragment(rows: DataFrame) -> Column:
    """``<event timestamp=...><value ...>...</value></event>`` of one history row."""
    ts = F.date_format(
        F.convert_timezone(None, F.lit("UTC"), F.col("event_time")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    )
    value = F.concat(
        F.lit("<value"),
        _attr("uom", F.col("uom")),
        _attr("precision", F.col("precision")),
        F.lit(">"),
        _element("scaled", F.col("scaled_value")),
        _element("float", _float_text(F.col("float_value"))),
        _element("formatted", F.col("formatted_value")),
        F.lit("</value>"),
    )
    return F.concat(F.lit('<event timestamp="'), ts, F.lit('">'), value, F.lit("</event>"))


def nest_history(rows: DataFrame, as_xml: bool = False) -> DataFrame:
    """Group history rows into node -> properties -> time-ordered events.

    One row per node.  Nested form: ``properties`` is an array of
    ``(property_id, property_name, events)`` in ascending property order, each
    ``events`` array in ``(event_time, seq)`` order.  With ``as_xml`` the same
    grouping is rendered as the history API's ``<node>`` document.
    """
    if as_xml:
        return nest_history_xml(rows)
    event = F.struct(
        "event_time", "seq", "uom", "precision", "scaled_value", "float_value", "formatted_value"
    )
    name = F.col("property_name") if "property_name" in rows.columns else F.lit(None).cast("string")
    per_series = rows.groupBy("node_address", "property_id").agg(
        F.max(name).alias("property_name"),
        F.array_sort(F.collect_list(event)).alias("events"),
    )
    return per_series.groupBy("node_address").agg(
        F.array_sort(F.collect_list(F.struct("property_id", "property_name", "events"))).alias(
            "properties"
        )
    )


def nest_history_xml(rows: DataFrame) -> DataFrame:
    """One ``<node>`` document per node: properties ascending, events in time order.

    Built bottom-up so no step sorts more than one series-day: events are
    rendered per row, concatenated per (series, UTC day) in ``(event_time,
    seq)`` order, then days per series and series per node.  The document of a
    node is one value, so callers bound it the way the history API does, by
    time range or limit.
    """
    frag = rows.select(
        "node_address",
        "property_id",
        "property_name",
        utc_day(F.col("event_time")).alias("_day"),
        F.struct("event_time", "seq", event_fragment(rows).alias("x")).alias("_e"),
    )
    per_day = frag.groupBy("node_address", "property_id", "_day").agg(
        F.max("property_name").alias("property_name"),
        F.array_join(F.transform(F.array_sort(F.collect_list("_e")), lambda e: e["x"]), "").alias("x"),
    )
    per_series = per_day.groupBy("node_address", "property_id").agg(
        F.max("property_name").alias("property_name"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_day", "x"))), lambda e: e["x"]), ""
        ).alias("x"),
    )
    prop = per_series.select("node_address", "property_id", _property_document().alias("x"))
    return prop.groupBy("node_address").agg(_node_document().alias("xml"))


def _property_document() -> Column:
    """A ``<property>`` element around the events ``x`` of a series."""
    attributes = (_attr("id", F.col("property_id")), _attr("name", F.col("property_name")))
    return F.concat(F.lit("<property"), *attributes, F.lit(">"), F.col("x"), F.lit("</property>"))


def _node_document() -> Column:
    """An aggregate: the ``<node>`` document of the properties ``x`` of ``node_address``, in ascending order."""
    properties = F.transform(F.array_sort(F.collect_list(F.struct("property_id", "x"))), lambda e: e["x"])
    node = F.concat(F.lit("<node"), _attr("id", F.first("node_address")), F.lit("><properties>"))
    return F.concat(node, F.array_join(properties, ""), F.lit("</properties></node>"))


def with_pages(rows: DataFrame, pages: DataFrame, row_count: int) -> DataFrame:
    """Rows with the ``page_start, page_end`` of their node's page, of whatever lengths pages are.

    Pages cover the time of all rows without overlap; a row at a border belongs
    to the later one.  Every page leaves a mark at its start and at each
    midnight it spans, and a row takes the last mark before it on its day, so
    no range join compares rows with pages and no node is ordered as a whole.
    ``row_count``, about the number of rows, sets over how many tasks they spread.
    """
    day = F.explode(F.sequence(utc_day(F.col("page_start")), utc_day(F.col("page_end")))).alias("_day")
    marks = pages.select("node_address", day, F.struct("page_start", "page_end").alias("_page"))
    midnight = F.timestamp_seconds(F.unix_date("_day").cast("long") * 86_400)
    marks = marks.withColumn("_at", F.greatest(F.col("_page.page_start"), midnight))
    own = rows.select("node_address", utc_day(F.col("event_time")).alias("_day"), F.col("event_time").alias("_at"), F.struct(*rows.columns).alias("_row"))
    so_far = Window.partitionBy("node_address", "_day").orderBy("_at", F.col("_row").isNotNull(), "_page.page_start")
    both = spread_rows(marks.unionByName(own, allowMissingColumns=True), row_count, "node_address", "_day")
    found = both.withColumn("_page", F.last("_page", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    return found.filter(F.col("_row").isNotNull()).select("_row.*", "_page.*")


def page_documents(history: DataFrame, definitions: DataFrame, start, end, max_rows: int = 5000) -> DataFrame:
    """The history of ``[start, end]`` as one ``<node>`` document per node and page of time.

    Pages are those of ``adaptive_pages``, so a document has at most
    ``max_rows`` events (more only if they fall into less than two seconds).
    Series without a definition are left out, and pages without rows give none.

    The rows are sorted by series, by day and by page.  The pages tell how many
    there are, and each time they spread over tasks in proportion.
    """
    page = ("node_address", "page_start", "page_end")
    pages = adaptive_pages(history, start, end, max_rows)
    row_count = pages.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]
    # A join takes the number of tasks of its definitions, so both sides are dealt alike.
    by_series = (spread_rows(table, row_count, *SERIES) for table in (history, definitions))
    rows = query_history(*by_series, start=start, end=end, ordered=False)
    paged = spread_rows(with_pages(rows.drop("associated_text"), pages, row_count), row_count, *page)
    series = paged.groupBy(*page, "property_id").agg(
        F.max("property_name").alias("property_name"),
        F.count("*").alias("row_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("event_time", "seq", event_fragment(paged).alias("x")))), lambda e: e["x"]), "").alias("x"),
    )
    series = series.select(*page, "property_id", "row_count", _property_document().alias("x"))
    return series.groupBy(*page).agg(F.sum("row_count").alias("row_count"), _node_document().alias("xml"))


# ---------------------------------------------------------------------------
# Paging, retention, current state, definitions upkeep
# ---------------------------------------------------------------------------


def page_history(history: DataFrame, start, end, chunk_hours: float = 24) -> DataFrame:
    """Rows with ``start <= event_time <= end`` plus their page number.

    Pages are consecutive half-open chunks ``[start + p*chunk, start +
    (p+1)*chunk)`` counted from 0; the last page also holds ``end`` itself.
    """
    s_us, e_us = epoch_micros(start), epoch_micros(end)
    chunk_us = int(round(chunk_hours * 3_600_000_000))
    if chunk_us <= 0 or e_us < s_us:
        raise ValueError("need chunk_hours > 0 and start <= end")
    last_page = max((e_us - s_us + chunk_us - 1) // chunk_us - 1, 0)
    rows = history.filter(history_predicate(start=start, end=end))
    offset = F.unix_micros(F.col("event_time")) - F.lit(s_us)
    page = F.least(F.floor(offset / F.lit(chunk_us)).cast("long"), F.lit(last_page))
    return rows.withColumn("page", page.cast("int"))


def prune_history(history: DataFrame, retention_days: float, as_of) -> DataFrame:
    """Rows with ``event_time >= as_of - retention``; rows at the cut stay."""
    return history.filter(F.col("event_time") >= F.lit(to_instant(as_of) - dt.timedelta(days=retention_days)))


def latest_readings(history: DataFrame, definitions: DataFrame, as_of) -> DataFrame:
    """Each series' last row by ``(event_time, seq)`` at or before ``as_of``.

    The chosen row's values are kept as they are (nulls stay null); the name
    comes from the definition, null without one.
    """
    cols = ["seq", "event_time", "uom", "precision", "scaled_value", "float_value", "formatted_value"]
    last = (
        history.filter(F.col("event_time") <= F.lit(to_instant(as_of)))
        .groupBy(*SERIES)
        .agg(F.max_by(F.struct(*cols), _order_key()).alias("r"))
        .select(*SERIES, "r.*")
    )
    defs = unique_definitions(definitions).select(*SERIES, "property_name")
    return last.join(defs, list(SERIES), "left")


def upsert_definitions(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Insert-or-replace definitions on the series key.

    ``events`` carries ``node_address, property_id, property_name, event_time,
    seq``.  A key with events takes the whole row of its highest-``seq`` event
    (identical redeliveries are one); other keys keep their existing row.
    Applying the same events again changes nothing.
    """
    cols = ["property_name", "event_time", "seq"]
    latest = events.groupBy(*SERIES).agg(F.max_by(F.struct(*cols), F.col("seq")).alias("n"))
    old = unique_definitions(existing).select(*SERIES, F.struct(*cols).alias("o"))
    merged = old.join(latest, list(SERIES), "full_outer")
    pick = F.when(F.col("n").isNotNull(), F.col("n")).otherwise(F.col("o"))
    return merged.select(*SERIES, pick.alias("d")).select(*SERIES, "d.*")


# ---------------------------------------------------------------------------
# Adaptive request planning
# ---------------------------------------------------------------------------

_MIN_SPLIT_US = 2_000_000
# Halvings between two looks at the rows: a page is counted in at most 2^7 parts.
_HALVINGS = 7


def adaptive_pages(history: DataFrame, start, end, max_rows: int = 5000) -> DataFrame:
    """Per node, halve ``[start, end]`` until each page holds at most ``max_rows``.

    A page holding more than ``max_rows`` of the node's rows and lasting at
    least two seconds splits at ``page_start + floor(length / 2)`` µs.  Pages
    are half-open except the one ending at ``end``.

    Most nodes fit one page, which one grouped count settles.  Only the rows
    of pages that are too large are counted again, in parts several halvings
    shorter; the page is then halved by the counts of its parts.  So what is
    grouped grows with the number of pages, not with the rows, and no page's
    rows meet in one task.
    """
    rows = history.filter(history_predicate(start=start, end=end)).select(
        "node_address",
        F.unix_micros(F.col("event_time")).alias("t"),
        F.lit(epoch_micros(start)).alias("s"),
        F.lit(epoch_micros(end)).alias("e"),
    )
    pages = durable(rows.groupBy("node_address", "s", "e").agg(F.count("*").alias("row_count")))
    too_large = _splits(F.col("row_count"), F.col("s"), F.col("e"), max_rows)
    final = pages.filter(~too_large)
    while not (large := pages.filter(too_large)).isEmpty():
        parts = _parts(rows, large)
        pages = durable(_halved_pages(parts, max_rows))
        final = final.unionByName(pages.filter(~too_large))
        rows = parts.select("node_address", "t", "part.s", "part.e")
    return final.select(
        "node_address",
        F.timestamp_micros("s").alias("page_start"),
        F.timestamp_micros("e").alias("page_end"),
        "row_count",
    )


def _splits(row_count: Column, s: Column, e: Column, max_rows: int) -> Column:
    return (row_count > max_rows) & (e - s >= _MIN_SPLIT_US)


def _middle(page: Column) -> Column:
    return page["s"] + F.shiftright(page["e"] - page["s"], 1)


def _parts(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` with their ``page`` and the ``part`` of it they fall in."""
    wanted = broadcast_if_small(pages.select(F.col("node_address").alias("_node"), F.col("s").alias("_s")), 100_000)
    inside = rows.join(wanted, F.col("node_address").eqNullSafe(F.col("_node")) & (F.col("s") == F.col("_s")))

    def half(page, _):
        left = F.struct(page["s"].alias("s"), _middle(page).alias("e"))
        right = F.struct(_middle(page).alias("s"), page["e"].alias("e"))
        return F.when(page["e"] - page["s"] < _MIN_SPLIT_US, page).when(F.col("t") < _middle(page), left).otherwise(right)

    page = F.struct("s", "e")
    part = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), page, half)
    return inside.select("node_address", "t", page.alias("page"), part.alias("part"))


def _halved_pages(parts: DataFrame, max_rows: int) -> DataFrame:
    """Pages halved while they are too large, down to their parts; empty halves included."""
    counts = parts.groupBy("node_address", "page", "part").agg(F.count("*").alias("n"))
    by_page = counts.groupBy("node_address", "page").agg(
        F.collect_list(F.struct("part.s", "n")).alias("parts"), F.sum("n").alias("row_count")
    )

    def sized(s, e):
        inside = F.filter("parts", lambda part: (part["s"] >= s) & (part["s"] < e))
        row_count = F.aggregate(inside, F.lit(0).cast("long"), lambda total, part: total + part["n"])
        return F.struct(s.alias("s"), e.alias("e"), row_count.alias("row_count"))

    def halve(page):
        halves = F.array(sized(page["s"], _middle(page)), sized(_middle(page), page["e"]))
        return F.when(_splits(page["row_count"], page["s"], page["e"], max_rows), halves).otherwise(F.array(page))

    whole = F.array(F.struct("page.s", "page.e", "row_count"))
    pages = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), whole, lambda pages, _: F.flatten(F.transform(pages, halve)))
    return by_page.select("node_address", F.inline(pages))
