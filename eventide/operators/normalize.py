"""Parsing raw device messages and normalizing them to device events.

Four feeds land in ``raw_events``:

* ``xml`` -- child-form XML: each non-empty child element is a field;
* ``xml_attr`` -- attribute-form XML: control, action and node on the root,
  unit and precision on an ``eventInfo`` child;
* ``provider`` -- JSON from the provider callback: an object, or positional
  ``[node, value, ...]`` arguments;
* ``direct`` -- JSON handed straight to the event handler: an object or a
  ``[node, value]`` pair.

Every parser is a projection over the raw rows (no shuffle), so it runs the
same on a batch table and on a stream.  ``normalize_events`` applies the
feed-specific parsing and then the handler rules shared by all feeds, giving
one canonical event row per parseable message:

``seq, received_at, feed, source, timestamp, node_id, control, action, value,
fmt_name, fmt_act, event_time_ms, log_line``

``log_line`` is the event as the event log stores it: one compact JSON object
with every key the event carries, JSON types of provider values kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions import xml as X
from eventide.functions.numbers import parse_integer, strip_space
from eventide.functions.times import epoch_ms, iso_to_epoch_ms, utc_iso_text
from eventide.operators.util import fenced as parsed_once

FEEDS = ("xml", "xml_attr", "provider", "direct")

# Source tags that events carry when the message names none: XML events (and
# direct-feed events) are tagged "iox", provider-callback events "nucore".
XML_SOURCE = "iox"
PROVIDER_SOURCE = "nucore"

# Provider keys that name the node, in order of preference.
NODE_KEYS = ("node_id", "node", "address", "id", "name")
# Provider keys that carry the value when ``value`` itself is absent, in order.
VALUE_ALIASES = ("new_value", "action", "val")
# Keys the normalized event sets itself; the event log writes them once.
ENVELOPE_KEYS = ("source", "timestamp", "node_id", "value", "control")

ATTRIBUTE_SCHEMA = (
    "eventInfo STRUCT<_uom: STRING, _prec: STRING>, _corrupt_record STRING"
)

# Keys of an XML event's log line that are set apart from its other child elements.
XML_LINE_KEYS = ("source", "timestamp", "attributes", "raw_xml", "control", "action", "node", "address", "eventInfo", "fmtName", "fmtAct", "node_id", "value", "values")

CANONICAL = (
    "seq",
    "received_at",
    "feed",
    "source",
    "timestamp",
    "node_id",
    "control",
    "action",
    "value",
    "fmt_name",
    "fmt_act",
    "event_time_ms",
    "log_line",
)


def _null(dtype: str = "string") -> Column:
    return F.lit(None).cast(dtype)


def _variant(col: Column) -> Column:
    return col.cast("variant")


def _int_text(col: Column) -> Column:
    """Integer reading of an attribute; null when absent or not an integer."""
    return parse_integer(col, "int")


def _nonempty(col: Column) -> Column:
    return col.isNotNull() & (col != "")


# ---------------------------------------------------------------------------
# Well-formedness
# ---------------------------------------------------------------------------


def payload_parses(feed: Column, payload: Column) -> Column:
    """True when a message can be parsed for its feed.

    Null or blank payloads never parse; XML feeds need one well-formed
    document; JSON feeds need one object or array.  Other feeds are passed.
    """
    blank = payload.isNull() | (F.length(strip_space(payload)) == 0)
    xml_x = F.from_xml(payload, "_corrupt_record STRING", {"mode": "PERMISSIVE"})
    xml_ok = X.xml_well_formed(payload, xml_x["_corrupt_record"])
    json_ok = J.json_object(payload).isNotNull() | J.json_array(payload).isNotNull()
    return (
        F.when(blank, F.lit(False))
        .when(feed.isin("xml", "xml_attr"), xml_ok)
        .when(feed.isin("provider", "direct"), json_ok)
        .otherwise(F.lit(True))
    )


def split_malformed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, rejected): every raw row lands in exactly one of the two.

    A bad payload never fails the job; the rejected rows are returned
    unchanged so they can be written to a quarantine.
    """
    flagged = raw.withColumn("_parses", payload_parses(F.col("feed"), F.col("payload")))
    good = flagged.filter(F.col("_parses")).drop("_parses")
    rejected = flagged.filter(~F.col("_parses")).drop("_parses")
    return good, rejected


def _flag_or_drop(df: DataFrame, parses: Column, keep_malformed: bool) -> DataFrame:
    """Drop rows that do not parse, or keep them flagged in ``_malformed``."""
    if keep_malformed:
        return df.withColumn("_malformed", ~parses)
    return df.filter(parses)


def _malformed_cols(keep_malformed: bool, payload: str | None = None) -> list[Column]:
    if not keep_malformed:
        return []
    cols = [F.col("_malformed").alias("malformed")]
    if payload:
        cols.append(F.when(F.col("_malformed"), F.col(payload)).alias("payload"))
    return cols


def _carry_malformed(keep_malformed: bool, payload: str) -> list[Column]:
    """Pass ``malformed`` on, with the raw payload of malformed rows."""
    if not keep_malformed:
        return []
    return [F.col("malformed"), F.when(F.col("malformed"), F.col(payload)).alias("payload")]


# ---------------------------------------------------------------------------
# Child-form XML
# ---------------------------------------------------------------------------


def parse_xml_events(raw: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Parse child-form XML messages (feed ``xml``) into event fields.

    Each child element's own text, trimmed, becomes field ``tag`` when it is
    non-empty; a later non-empty duplicate overwrites an earlier one and child
    attributes are ignored.  ``node_id`` is ``node``, else ``address``.  When
    control and action are both present, ``value`` is the action and
    ``values`` is ``{control: action}``.  Root attributes are kept in
    ``attributes``, the message text in ``raw_xml`` and all fields in ``fields``.  Malformed messages
    give no row, unless ``keep_malformed`` keeps them flagged in ``malformed``.
    """
    parsed = parsed_once(
        raw.filter(F.col("feed") == "xml"),
        "seq",
        "received_at",
        "payload",
        F.from_xml(F.col("payload"), "_corrupt_record STRING", {"mode": "PERMISSIVE"}).alias("_x"),
    )
    parsed = parsed_once(parsed, "seq", "received_at", "payload", X.xml_well_formed(F.col("payload"), F.col("_x._corrupt_record")).alias("_parses"))
    good = _flag_or_drop(parsed, F.col("_parses"), keep_malformed)
    malformed = ["_malformed"] if keep_malformed else []
    good = parsed_once(good, "seq", "received_at", "payload", *malformed, X.child_texts(F.when(F.col("_parses"), F.col("payload"))).alias("_children"))
    text = lambda tag: J.get_key("_children", tag)
    control, action = text("control"), text("action")
    both = control.isNotNull() & action.isNotNull()
    return parsed_once(
        good,
        "seq",
        "received_at",
        F.lit(XML_SOURCE).alias("source"),
        X.root_attributes(F.col("payload")).alias("attributes"),
        control.alias("control"),
        action.alias("action"),
        text("node").alias("node"),
        text("address").alias("address"),
        F.coalesce(text("node"), text("address")).alias("node_id"),
        F.when(both, action).alias("value"),
        F.when(both, F.create_map(control, action)).alias("values"),
        text("fmtName").alias("fmt_name"),
        text("fmtAct").alias("fmt_act"),
        text("eventInfo").alias("event_info"),
        F.col("payload").alias("raw_xml"),
        F.col("_children").alias("fields"),
        *_malformed_cols(keep_malformed),
    ).drop("_part")


def _with_null_node(line: Column) -> Column:
    """Append ``"node_id":null`` to a JSON object line whose node_id was left out."""
    body = F.substring(line, F.lit(1), F.length(line) - 1)
    sep = F.when(line == "{}", F.lit("")).otherwise(F.lit(","))
    return F.when(
        F.col("node_id").isNull(), F.concat(body, sep, F.lit('"node_id":null}'))
    ).otherwise(line)


def _with_fields(line: Column, fields: Column) -> Column:
    """Append the entries of a map to a JSON object line that has keys."""
    more = F.to_json(fields)
    return F.when(F.size(fields) > 0, F.concat(F.left(line, F.length(line) - 1), F.lit(","), F.substring(more, F.lit(2), F.length(more)))).otherwise(line)


def xml_events(raw: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Child-form XML messages as canonical events (handler rules applied).

    XML events are stamped with their arrival time.  The value is the action
    when control and action are present, else the ``value`` child, else the
    action.  The log line has every child element.
    """
    parsed = parse_xml_events(raw, keep_malformed).withColumns(
        {
            "timestamp": utc_iso_text(F.col("received_at")),
            "value": F.coalesce(F.col("value"), J.get_key("fields", "value"), F.col("action")),
        }
    )
    others = F.map_filter("fields", lambda k, _: ~k.isin(*XML_LINE_KEYS))
    return parsed_once(
        parsed,
        "seq",
        "received_at",
        F.lit("xml").alias("feed"),
        "source",
        "timestamp",
        "node_id",
        "control",
        "action",
        "value",
        "fmt_name",
        "fmt_act",
        epoch_ms(F.col("received_at")).alias("event_time_ms"),
        _with_null_node(
            _with_fields(F.to_json(
                F.struct(
                    "source",
                    "timestamp",
                    "attributes",
                    "raw_xml",
                    "control",
                    "action",
                    "node",
                    "address",
                    F.col("event_info").alias("eventInfo"),
                    F.col("fmt_name").alias("fmtName"),
                    F.col("fmt_act").alias("fmtAct"),
                    "node_id",
                    "value",
                    "values",
                )
            ), others)
        ).alias("log_line"),
        *_carry_malformed(keep_malformed, "raw_xml"),
    ).drop("_part")


# ---------------------------------------------------------------------------
# Attribute-form XML
# ---------------------------------------------------------------------------


def parse_attribute_events(raw: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Parse attribute-form XML messages (feed ``xml_attr``).

    ``control``, ``action`` and ``node`` are the root attributes as written;
    ``uom`` and ``prec`` are the ``eventInfo`` child's attributes read as
    integers (null when absent or not an integer), ``fmt_name`` the text of the
    ``fmtName`` child.  ``node_id`` is the node and ``value`` the action.  Malformed messages give no row.
    """
    parsed = parsed_once(
        raw.filter(F.col("feed") == "xml_attr"),
        "seq",
        "received_at",
        "payload",
        F.from_xml(
            F.col("payload"),
            ATTRIBUTE_SCHEMA,
            {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"},
        ).alias("_x"),
    )
    good = _flag_or_drop(
        parsed, X.xml_well_formed(F.col("payload"), F.col("_x._corrupt_record")), keep_malformed
    )
    parses = ~F.col("_malformed") if keep_malformed else F.lit(True)
    good = good.withColumn("_attributes", X.root_attributes(F.col("payload")))
    return parsed_once(
        good,
        "seq",
        "received_at",
        F.lit(XML_SOURCE).alias("source"),
        J.get_key("_attributes", "control").alias("control"),
        J.get_key("_attributes", "action").alias("action"),
        J.get_key("_attributes", "node").alias("node_id"),
        J.get_key("_attributes", "action").alias("value"),
        _int_text(F.col("_x.eventInfo._uom")).alias("uom"),
        _int_text(F.col("_x.eventInfo._prec")).alias("prec"),
        F.when(F.col("payload").contains("<fmtName"), J.get_key(X.child_texts(F.when(parses, F.col("payload"))), "fmtName")).alias("fmt_name"),
        F.col("_attributes").alias("attributes"),
        F.col("payload").alias("raw_xml"),
        *_malformed_cols(keep_malformed),
    ).drop("_part")


def attribute_events(raw: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Attribute-form XML messages as canonical events, stamped on arrival."""
    parsed = parse_attribute_events(raw, keep_malformed).withColumn(
        "timestamp", utc_iso_text(F.col("received_at"))
    )
    return parsed_once(
        parsed,
        "seq",
        "received_at",
        F.lit("xml_attr").alias("feed"),
        "source",
        "timestamp",
        "node_id",
        "control",
        "action",
        "value",
        _null().alias("fmt_name"),
        _null().alias("fmt_act"),
        epoch_ms(F.col("received_at")).alias("event_time_ms"),
        _with_null_node(
            F.to_json(
                F.struct(
                    "source",
                    "timestamp",
                    "attributes",
                    "raw_xml",
                    "control",
                    "action",
                    "uom",
                    "prec",
                    "node_id",
                    "value",
                )
            )
        ).alias("log_line"),
        *_carry_malformed(keep_malformed, "raw_xml"),
    ).drop("_part")


# ---------------------------------------------------------------------------
# JSON feeds: parsing and the handler rules
# ---------------------------------------------------------------------------


def _nested_map(fields: str, typed_fields: str | None, key: str, dtype: str) -> Column:
    """The object under ``key`` as a map; null for anything else, also for text that looks like one."""
    text = J.get_key(fields, key)
    read = J.json_object_typed if dtype == "variant" else J.json_object
    if typed_fields is None:
        return read(text)
    kind = F.schema_of_variant(J.get_key(typed_fields, key))
    return F.when(kind.startswith("OBJECT"), read(text))


def _json_stage(raw: DataFrame, feed: str, typed: bool, keep_malformed: bool = False) -> DataFrame:
    """Messages of one JSON feed parsed once; unparseable payloads dropped.

    ``_f`` is the text field map: an object's keys, or ``{node_id, value}``
    from the first two elements of an array of two or more.  With ``typed``,
    ``_fv`` is the same map with JSON-typed values for the event log.
    ``_vm`` is the nested ``values`` object as a text map.
    """
    cols = [
        "seq",
        "received_at",
        J.json_object(F.col("payload")).alias("_m"),
        J.json_array(F.col("payload")).alias("_a"),
    ]
    if typed:
        cols += [
            J.json_object_typed(F.col("payload")).alias("_mv"),
            J.json_array_typed(F.col("payload")).alias("_av"),
        ]
    if keep_malformed:
        cols.append("payload")
    df = parsed_once(raw.filter(F.col("feed") == feed), *cols)
    df = _flag_or_drop(df, F.col("_m").isNotNull() | F.col("_a").isNotNull(), keep_malformed)
    m, a = F.col("_m"), F.col("_a")
    pair = a.isNotNull() & (F.size(a) >= 2)
    fields = {
        "_f": F.when(m.isNotNull(), m)
        .when(pair, F.create_map(F.lit("node_id"), a[0], F.lit("value"), a[1]))
        .otherwise(F.create_map().cast(J.TEXT_MAP))
    }
    if typed:
        av = F.col("_av")
        fields["_fv"] = (
            F.when(m.isNotNull(), F.col("_mv"))
            .when(pair, F.create_map(F.lit("node_id"), av[0], F.lit("value"), av[1]))
            .otherwise(F.create_map().cast(J.VARIANT_MAP))
        )
    df = df.withColumns(fields)
    typed_fields = "_fv" if typed else None
    nested = {"_vm": _nested_map("_f", typed_fields, "values", "string")}
    if typed:
        nested["_vmv"] = _nested_map("_f", typed_fields, "values", "variant")
    return df.withColumns(nested)


def _with_handler(df: DataFrame) -> DataFrame:
    """The event handler's rules over ``_f`` and the resolved ``_node0``/``_value0``.

    Expects ``_node_present``, ``_node0``, ``_value_present`` and ``_value0``.

    * ``node_id``: only when no node key was resolved, ``node`` if non-empty,
      else ``address``;
    * ``value``: when null, ``values['ST']`` if that key exists, else the first
      ``values`` entry in written order -- ``control`` defaults to that key when
      the event has no control key -- and then the action if still null.

    Adds ``node_id``, ``value``, ``control``, ``_control_set``, ``_value_key``
    and ``_value_origin`` (where the value came from, to keep its JSON type).
    """
    f, vm = "_f", F.col("_vm")
    node = J.get_key(f, "node")
    vm_ok = vm.isNotNull() & (F.size(vm) > 0)
    has_st = F.coalesce(F.map_contains_key(vm, F.lit("ST")), F.lit(False))
    first_key = F.try_element_at(F.map_keys(vm), F.lit(1))
    from_values = F.col("_value0").isNull() & vm_ok
    df = df.withColumns(
        {
            "_value_key": F.when(from_values & has_st, F.lit("ST")).when(from_values, first_key),
            "node_id": F.when(F.col("_node_present"), F.col("_node0")).otherwise(
                F.when(_nonempty(node), node).otherwise(J.get_key(f, "address"))
            ),
        }
    )
    key = F.col("_value_key")
    df = df.withColumn(
        "_value1",
        F.when(F.col("_value0").isNotNull(), F.col("_value0")).when(
            key.isNotNull(), F.try_element_at(vm, key)
        ),
    )
    action = J.get_key(f, "action")
    control_present = J.has_key(f, "control")
    return df.withColumns(
        {
            "value": F.coalesce(F.col("_value1"), action),
            "control": F.when(control_present, J.get_key(f, "control")).otherwise(key),
            "_control_set": control_present | key.isNotNull(),
            "_value_origin": F.when(F.col("_value0").isNotNull(), F.lit("own"))
            .when(F.col("_value1").isNotNull(), F.lit("values"))
            .when(action.isNotNull(), F.lit("action"))
            .when(key.isNotNull(), F.lit("values"))
            .when(F.col("_value_present"), F.lit("own"))
            .otherwise(F.lit("none")),
        }
    )


def _typed_line(
    mv: Column,
    source_v: Column,
    timestamp_v: Column,
    node_v: Column,
    value_v: Column,
    control_v: Column,
    control_set: Column,
    value_set: Column,
) -> Column:
    """Event-log JSON: message keys with their JSON types, then the envelope keys.

    ``control`` and ``value`` are written only when the event has them.
    """
    rest = F.map_filter(mv, lambda k, v: ~k.isin(*ENVELOPE_KEYS))
    envelope = F.map_filter(
        F.create_map(
            F.lit("source"), source_v,
            F.lit("timestamp"), timestamp_v,
            F.lit("node_id"), node_v,
            F.lit("value"), value_v,
            F.lit("control"), control_v,
        ),
        lambda k, v: ((k != "control") | control_set) & ((k != "value") | value_set),
    )
    return F.to_json(F.map_concat(rest, envelope))


def _resolve_aliases(df: DataFrame, m: str, value_pick=None) -> DataFrame:
    """Add ``_node_present``/``_node0`` and ``_value_present``/``_value0`` in one projection."""
    node_present, node = J.first_present(m, NODE_KEYS)
    value_present, value = J.first_present(m, ("value",) + VALUE_ALIASES, value_pick or J.get_key)
    return df.withColumns(
        {"_node_present": node_present, "_node0": node, "_value_present": value_present, "_value0": value}
    )


def _unwrap_pick(inner_col: str):
    """Value picker that takes a nested action object's inner ``value``."""

    def pick(mm: Column, k: str) -> Column:
        if k != "action":
            return J.get_key(mm, k)
        inner = F.col(inner_col)
        has_inner = F.coalesce(F.map_contains_key(inner, F.lit("value")), F.lit(False))
        return F.when(has_inner, F.try_element_at(inner, F.lit("value"))).otherwise(
            J.get_key(mm, k)
        )

    return pick


def _json_feed_events(raw: DataFrame, feed: str, unwrap_action: bool, keep_malformed: bool = False) -> DataFrame:
    """Provider or direct messages to canonical events.

    Provider: ``source`` defaults to the provider tag when its key is absent, the
    timestamp to the arrival time; node and value keys fall back through their
    aliases.  Direct: ``source`` defaults to the XML tag when absent or null, only
    the ``node_id`` and ``value`` keys count, and the event time comes from the
    message's own ``timestamp`` key only.
    """
    provider = feed == "provider"
    df = _json_stage(raw, feed, typed=True, keep_malformed=keep_malformed)
    if not provider:
        pair_or_object = F.col("_m").isNotNull() | (F.size(F.col("_a")) == 2)
        df = df.filter(pair_or_object | F.col("_malformed") if keep_malformed else pair_or_object)
    f, fv = "_f", "_fv"
    received_iso = utc_iso_text(F.col("received_at"))
    if provider:
        if unwrap_action:
            df = df.withColumns(
                {
                    "_inner": _nested_map("_f", "_fv", "action", "string"),
                    "_inner_v": _nested_map("_f", "_fv", "action", "variant"),
                }
            )
        df = _resolve_aliases(df, "_f", _unwrap_pick("_inner") if unwrap_action else None)
        source_present = J.has_key(f, "source")
        source = F.when(source_present, J.get_key(f, "source")).otherwise(F.lit(PROVIDER_SOURCE))
        source_v = F.when(source_present, J.get_key(fv, "source")).otherwise(
            _variant(F.lit(PROVIDER_SOURCE))
        )
        ts_present = J.has_key(f, "timestamp")
        timestamp = F.when(ts_present, J.get_key(f, "timestamp")).otherwise(received_iso)
        event_time_ms = F.when(
            ts_present, iso_to_epoch_ms(J.get_key(f, "timestamp"))
        ).otherwise(epoch_ms(F.col("received_at")))
        _, node_typed = J.first_present(fv, NODE_KEYS)
        _, value_typed = J.first_present(
            fv, ("value",) + VALUE_ALIASES, _unwrap_pick("_inner_v") if unwrap_action else J.get_key
        )
    else:
        df = df.withColumns(
            {
                "_node_present": J.has_key(f, "node_id"),
                "_node0": J.get_key(f, "node_id"),
                "_value_present": J.has_key(f, "value"),
                "_value0": J.get_key(f, "value"),
            }
        )
        source_present = J.has_key(f, "source")
        source = F.when(source_present, J.get_key(f, "source")).otherwise(F.lit(XML_SOURCE))
        source_v = F.when(source_present, J.get_key(fv, "source")).otherwise(
            _variant(F.lit(XML_SOURCE))
        )
        ts_present = J.has_key(f, "timestamp")
        timestamp = J.get_key(f, "timestamp")
        event_time_ms = iso_to_epoch_ms(timestamp)
        node_typed = J.get_key(fv, "node_id")
        value_typed = J.get_key(fv, "value")
    timestamp_v = F.when(ts_present, J.get_key(fv, "timestamp")).otherwise(_variant(received_iso))

    df = _with_handler(df)
    origin, key = F.col("_value_origin"), F.col("_value_key")
    node_v = F.when(F.col("_node_present"), node_typed).otherwise(
        F.when(_nonempty(J.get_key(f, "node")), J.get_key(fv, "node")).otherwise(
            J.get_key(fv, "address")
        )
    )
    value_v = (
        F.when(origin == "own", value_typed)
        .when(origin == "values", F.try_element_at(F.col("_vmv"), key))
        .when(origin == "action", J.get_key(fv, "action"))
    )
    control_v = F.when(J.has_key(f, "control"), J.get_key(fv, "control")).otherwise(_variant(key))
    log_line = _typed_line(
        fv, source_v, timestamp_v, node_v, value_v, control_v,
        F.col("_control_set"), F.col("_value_origin") != "none",
    )
    if provider:
        a = F.col("_a")
        short = a.isNotNull() & (F.size(a) < 2)
        short_line = _with_null_node(
            F.to_json(
                F.struct(
                    a.alias("payload"),
                    F.lit(PROVIDER_SOURCE).alias("source"),
                    received_iso.alias("timestamp"),
                )
            )
        )
        log_line = F.when(short, short_line).otherwise(log_line)

    return parsed_once(
        df,
        "seq",
        "received_at",
        F.lit(feed).alias("feed"),
        source.alias("source"),
        timestamp.alias("timestamp"),
        "node_id",
        "control",
        J.get_key(f, "action").alias("action"),
        "value",
        J.get_key(f, "fmtName").alias("fmt_name"),
        J.get_key(f, "fmtAct").alias("fmt_act"),
        event_time_ms.alias("event_time_ms"),
        log_line.alias("log_line"),
        *_malformed_cols(keep_malformed, "payload"),
    ).drop("_part")


def provider_events(raw: DataFrame, unwrap_action: bool = False, keep_malformed: bool = False) -> DataFrame:
    """Provider-callback messages as canonical events (handler rules applied)."""
    return _json_feed_events(raw, "provider", unwrap_action, keep_malformed)


def direct_events(raw: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Direct-feed messages as canonical events (handler rules applied)."""
    return _json_feed_events(raw, "direct", False, keep_malformed)


# ---------------------------------------------------------------------------
# Stage-level operators (before the handler)
# ---------------------------------------------------------------------------


def normalize_provider_events(raw: DataFrame, unwrap_action: bool = False) -> DataFrame:
    """Provider payloads with node and value aliases resolved, before the handler.

    An object gives its keys; an array of two or more gives ``node_id`` and
    ``value`` from its first two elements; a shorter array gives only
    ``payload_list``.  ``source`` defaults to the provider tag and ``timestamp`` to
    the arrival time.  A missing ``node_id`` key is taken from the first
    present of ``node, address, id, name``; a missing ``value`` key from the
    first present of ``new_value, action, val`` -- presence decides, not
    nullness.  A nested action object is taken whole unless ``unwrap_action``
    asks for its inner ``value``.
    """
    df = _json_stage(raw, "provider", typed=True)
    f = "_f"
    if unwrap_action:
        df = df.withColumn("_inner", _nested_map("_f", "_fv", "action", "string"))
    df = _resolve_aliases(df, "_f", _unwrap_pick("_inner") if unwrap_action else None)
    a = F.col("_a")
    ts_present = J.has_key(f, "timestamp")
    return parsed_once(
        df,
        "seq",
        "received_at",
        F.when(J.has_key(f, "source"), J.get_key(f, "source"))
        .otherwise(F.lit(PROVIDER_SOURCE))
        .alias("source"),
        F.when(ts_present, J.get_key(f, "timestamp"))
        .otherwise(utc_iso_text(F.col("received_at")))
        .alias("timestamp"),
        F.col("_node0").alias("node_id"),
        F.col("_value0").alias("value"),
        J.get_key(f, "control").alias("control"),
        J.get_key(f, "action").alias("action"),
        F.when(F.col("_m").isNotNull(), F.col("_vm")).alias("values"),
        F.when(a.isNotNull() & (F.size(a) < 2), a).alias("payload_list"),
    ).drop("_part")


def adapt_events(raw: DataFrame) -> DataFrame:
    """Lift direct-feed payloads to events: ``seq, received_at, source, fields, nested_values``.

    A JSON object gives its keys as text (JSON nulls kept as present keys); a
    two-element array gives ``{node_id, value}``.  Anything else gives no row.
    ``source`` is the message's own when the key is present, even if null, else
    the XML tag.  ``nested_values`` is the object under ``values``; null for
    anything else, also for text that looks like one.
    """
    df = _json_stage(raw, "direct", typed=True)
    df = df.filter(F.col("_m").isNotNull() | (F.size(F.col("_a")) == 2))
    return df.select(
        "seq",
        "received_at",
        F.when(J.has_key("_f", "source"), J.get_key("_f", "source")).otherwise(F.lit(XML_SOURCE)).alias("source"),
        F.col("_f").alias("fields"),
        F.col("_vm").alias("nested_values"),
    )


def resolve_node_id(events: DataFrame) -> DataFrame:
    """Fill ``node_id`` from ``node`` (if non-empty), else ``address``.

    Applies only when the ``node_id`` key is absent from ``fields``; a present
    key is kept even when null or empty.  Only null and the empty string count
    as empty, and nothing is trimmed.
    """
    f = "fields"
    node = J.get_key(f, "node")
    return events.withColumn(
        "node_id",
        F.when(J.has_key(f, "node_id"), J.get_key(f, "node_id")).otherwise(
            F.when(_nonempty(node), node).otherwise(J.get_key(f, "address"))
        ),
    )


def resolve_value(events: DataFrame) -> DataFrame:
    """Fill a null ``value`` from ``values`` (``ST`` first) and then ``action``.

    ``control`` defaults to the chosen ``values`` key only when the event has no
    control key; a present control, even null, is kept.
    """
    f = "fields"
    df = (
        events.withColumn("_f", F.col(f))
        .withColumnRenamed("nested_values", "_vm")
        .withColumn("_node_present", J.has_key(f, "node_id"))
        .withColumn("_node0", J.get_key(f, "node_id"))
        .withColumn("_value_present", J.has_key(f, "value"))
        .withColumn("_value0", J.get_key(f, "value"))
    )
    keep = [c for c in events.columns if c not in ("control", "value", "node_id", "nested_values")]
    out = _with_handler(df)
    return parsed_once(out, *keep, "control", "value").drop("_part")


# ---------------------------------------------------------------------------
# All feeds
# ---------------------------------------------------------------------------


def normalize_events(
    raw: DataFrame,
    feeds: Sequence[str] = FEEDS,
    unwrap_action: bool = False,
    keep_malformed: bool = False,
) -> DataFrame:
    """Canonical events of the chosen feeds, handler rules applied, unfiltered.

    Malformed messages give no row -- or, with ``keep_malformed``, a row
    flagged ``malformed`` that carries its raw ``payload``, so one parse
    serves both the events and the quarantine.  Nothing is deduplicated:
    redelivered messages give repeated events and both feeds' reports of one
    change stay separate rows.
    """
    k = keep_malformed
    builders = {
        "xml": lambda: xml_events(raw, k),
        "xml_attr": lambda: attribute_events(raw, k),
        "provider": lambda: provider_events(raw, unwrap_action, k),
        "direct": lambda: direct_events(raw, k),
    }
    columns = CANONICAL + (("malformed", "payload") if k else ())
    parts = [builders[f]().select(*columns) for f in feeds]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def merge_feeds(*events: DataFrame) -> DataFrame:
    """One event table from several feeds, aligned by column name, nothing merged.

    A column one side lacks is null on that side; the row count is the sum of
    the inputs.
    """
    out = events[0]
    for other in events[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def stamp_events(raw: DataFrame) -> DataFrame:
    """``seq, feed, timestamp`` for parseable xml, xml_attr and provider messages.

    XML events always get the arrival time; provider events keep the text of
    their ``timestamp`` key when present (null stays null), else get the
    arrival time.  Direct-feed events are not stamped here.
    """
    xml = parse_xml_events(raw).select(
        "seq", F.lit("xml").alias("feed"), utc_iso_text(F.col("received_at")).alias("timestamp")
    )
    attr = parse_attribute_events(raw).select(
        "seq", F.lit("xml_attr").alias("feed"), utc_iso_text(F.col("received_at")).alias("timestamp")
    )
    prov = normalize_provider_events(raw).select("seq", F.lit("provider").alias("feed"), "timestamp")
    return xml.unionByName(attr).unionByName(prov)


def with_event_time_ms(events: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add ``event_time_ms``: the ISO timestamp text as epoch milliseconds, or null."""
    return events.withColumn("event_time_ms", iso_to_epoch_ms(F.col(column)))
