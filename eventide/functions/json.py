"""JSON message helpers.

Messages are read to ``map<string,string>``: key presence survives (an explicit
JSON null is a present key with a null value), keys keep their written order,
strings come out unquoted and numbers, booleans and objects as compact JSON
text.  A parallel ``map<string,variant>`` keeps the JSON types for the event
log, where ``5`` and ``"5"`` must stay different.

A payload is read as the only element of an array, so trailing text and further
values make it malformed.  Of repeated keys, the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.numbers import strip_space

TEXT_MAP = "map<string,string>"
VARIANT_MAP = "map<string,variant>"
_STRICT = {"allowSingleQuotes": "false"}


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _only(payload: Column, opening: str, closing: str, dtype: str) -> Column:
    """The payload as one JSON value of ``dtype``, or null when it is anything else."""
    t = strip_space(payload)
    values = F.from_json(F.concat(F.lit("["), t, F.lit("]")), f"array<{dtype}>", _STRICT)
    return F.when(t.startswith(opening) & t.endswith(closing), _once(values, lambda v: F.when(F.size(v) == 1, v[0])))


def last_of_each_key(m: Column) -> Column:
    """A map without repeated keys: the last value of each stays."""

    def clean(x: Column) -> Column:
        keys = F.map_keys(x)
        back = F.reverse(keys)
        last = F.filter(F.map_entries(x), lambda e, i: i == F.size(keys) - F.array_position(back, e["key"]).cast("int"))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(x)

    return _once(m, clean)


def json_object(payload: Column) -> Column:
    """The payload's keys as a text map, or null when it is not one JSON object."""
    return last_of_each_key(_only(payload, "{", "}", TEXT_MAP))


def json_object_typed(payload: Column) -> Column:
    """The payload's keys as a variant map, or null when it is not one JSON object.

    A nested object with repeated keys has no typed form; its message keeps
    that object as text and the other values typed.
    """
    typed = _only(payload, "{", "}", VARIANT_MAP)
    text = F.transform_values(_only(payload, "{", "}", TEXT_MAP), lambda _, v: F.coalesce(F.try_parse_json(v), v.cast("variant")))
    return last_of_each_key(F.coalesce(typed, text))


def json_array(payload: Column) -> Column:
    """The payload's elements as text, or null when it is not one JSON array."""
    return _only(payload, "[", "]", "array<string>")


def json_array_typed(payload: Column) -> Column:
    return _only(payload, "[", "]", "array<variant>")


# The key helpers accept a map column or the name of one.  Given a name they
# emit a single SQL expression, which keeps plan building cheap for the wide
# normalization projections.


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _has_sql(name: str, key: str) -> str:
    return f"coalesce(map_contains_key(`{name}`, {_sql_text(key)}), false)"


def _get_sql(name: str, key: str) -> str:
    return f"try_element_at(`{name}`, {_sql_text(key)})"


def has_key(m: Column | str, key: str) -> Column:
    """True when the map holds ``key`` (even with a null value); false for a null map."""
    if isinstance(m, str):
        return F.expr(_has_sql(m, key))
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def get_key(m: Column | str, key: str) -> Column:
    """The value under ``key``, null when absent."""
    if isinstance(m, str):
        return F.expr(_get_sql(m, key))
    return F.try_element_at(m, F.lit(key))


def first_present(m: Column | str, keys: tuple[str, ...], pick=get_key) -> tuple[Column, Column]:
    """(any key present, value of the first present key) -- presence, not nullness."""
    if isinstance(m, str) and pick is get_key:
        present = " OR ".join(_has_sql(m, k) for k in keys)
        case = " ".join(f"WHEN {_has_sql(m, k)} THEN {_get_sql(m, k)}" for k in keys)
        return F.expr(f"({present})"), F.expr(f"CASE {case} END")
    present = F.lit(False)
    value = None
    for k in keys:
        present = present | has_key(m, k)
        value = F.when(has_key(m, k), pick(m, k)) if value is None else value.when(
            has_key(m, k), pick(m, k)
        )
    return present, value
