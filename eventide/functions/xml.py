"""XML message helpers built on Spark's ``from_xml``.

``from_xml`` in PERMISSIVE mode reports a truncated document through
``_corrupt_record`` but accepts anything after the root element, so
``xml_well_formed`` also requires that the root is the only one.  Entities that a
document defines itself are not supported: Spark reports such a document as
corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.numbers import strip_space

# Declaration, document type and comments, then the root start tag; group 1 is its name, group 2 the rest of it.
_ROOT_START = (
    r"^(?:\s++|<\?[^>]*+>|<!--(?s:.*?)-->|<!DOCTYPE[^\[>]*+(?:\[[^\]]*+\]\s*+)?+>)*+"
    r"""<([A-Za-z_][A-Za-z0-9_.:\-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
)
_LAST_COMMENTS = r"(?:\s++|<!--(?s:.*?)-->|<\?(?s:.*?)\?>)++$"
# One attribute; group 2 is its value with the quotes.
_ATTRIBUTE = r"""([A-Za-z_][A-Za-z0-9_.:\-]*)\s*=\s*("[^"]*"|'[^']*')"""
# Marks before an element's own text and before text after a nested element; code points reserved for such use.
_OWN, _AFTER = "\ufdd0", "\ufdd1"


def xml_well_formed(payload: Column, corrupt: Column) -> Column:
    """True when the payload is one complete XML document.

    A declaration, document type, comments and instructions may surround the root.  ``corrupt`` is the
    ``_corrupt_record`` field of a PERMISSIVE ``from_xml`` over the same payload.
    """
    name = F.regexp_extract(payload, _ROOT_START, 1)

    def one_root(rest: Column) -> Column:
        last_tag = F.substring_index(rest, "</", -1)
        inner = F.substring(rest, F.lit(1), F.length(rest) - F.length(last_tag) - 2)
        # Between the tags of a single root everything is balanced; between those of two roots it is not.
        balanced = F.from_xml(F.concat(F.lit("<all>"), inner, F.lit("</all>")), "_corrupt_record STRING", {"mode": "PERMISSIVE"})
        return (
            F.when(rest == "", F.regexp_extract(payload, _ROOT_START, 2).endswith("/"))
            .when(~rest.contains("</") | (F.regexp_replace(last_tag, r"\s*>$", ">") != F.concat(name, F.lit(">"))), False)
            .when(F.regexp_extract(payload, _ROOT_START, 2).endswith("/"), False)
            .when(inner.contains(F.concat(F.lit("</"), name)), balanced["_corrupt_record"].isNull())
            .otherwise(True)
        )

    # One-element arrays, so that what follows the start tag is computed a single time.
    rest = F.transform(F.array(strip_space(F.regexp_replace(payload, _ROOT_START, ""))), lambda r: F.when(r.endswith("-->") | r.endswith("?>"), F.regexp_replace(r, _LAST_COMMENTS, "")).otherwise(r))
    return payload.isNotNull() & corrupt.isNull() & (name != "") & F.transform(rest, one_root)[0]


def root_name(payload: Column) -> Column:
    """The name of the root element; empty if the text does not start with one."""
    return F.regexp_extract(payload, _ROOT_START, 1)


def child_texts(payload: Column) -> Column:
    """``map<string,string>``: the own text of each child element of the root, by its exact name.

    An element's own text is what stands before any nested element, trimmed.
    Elements without one are left out, and the last of several counts.
    ``payload`` must be null or well-formed.
    """
    # A mark before every text keeps it a string (not a number) and tells it from text after a nested element.
    # The end of a document type's own declarations, "]>", is no text.
    marked = F.regexp_replace(payload, r">(\s*+)(?=[^<])(?!\]\s*>)", f">$1{_OWN}")
    marked = F.regexp_replace(marked, r"<!\[CDATA\[", f"<![CDATA[{_OWN}")
    marked = F.regexp_replace(marked, rf"((?:</[^<>]*>|/>)\s*+){_OWN}", f"$1{_AFTER}")
    options = {"excludeAttribute": "true", "ignoreSurroundingSpaces": "false"}
    # Inside a lambda, because Spark's generated code for XML variants does not compile.
    root = F.transform(F.array(marked), lambda text: F.from_xml(text, "variant", options))[0]

    def own_text(v: Column) -> Column:
        text = strip_space(F.coalesce(*(F.try_variant_get(v, path, "string") for path in ("$._VALUE[0]", "$._VALUE", "$"))))
        return F.when(text.startswith(_OWN), strip_space(F.replace(F.substring_index(text, _AFTER, 1), F.lit(_OWN), F.lit(""))))

    def last_text(v: Column) -> Column:
        several = F.try_variant_get(v, "$", "array<variant>")
        return F.when(several.isNull(), own_text(v)).otherwise(F.try_element_at(F.filter(F.transform(several, own_text), lambda t: t != ""), F.lit(-1)))

    children = F.transform_values(F.try_variant_get(root, "$", "map<string,variant>"), lambda _, v: last_text(v))
    return F.map_filter(children, lambda k, text: (text != "") & (k != "_VALUE"))


def _unescape(text: Column) -> Column:
    """An attribute value with its entities and character references decoded."""
    parsed = F.from_xml(F.concat(F.lit("<r><v>"), text, F.lit("</v></r>")), "v STRING", {"ignoreSurroundingSpaces": "false"})
    return F.when(text.contains("&"), parsed["v"]).otherwise(text)


def root_attributes(payload: Column) -> Column:
    """The root element's attributes as ``map<string,string>`` (entities decoded).

    Null when an attribute is repeated, which no well-formed document does.
    """
    start = F.regexp_extract(payload, _ROOT_START, 2)
    names = F.regexp_extract_all(start, F.lit(_ATTRIBUTE), 1)
    quoted = F.regexp_extract_all(start, F.lit(_ATTRIBUTE), 2)
    vals = F.transform(quoted, lambda q: _unescape(F.substring(q, F.lit(2), F.length(q) - 2)))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), F.map_from_arrays(names, vals))


def escape_text(col: Column) -> Column:
    """Escape XML special characters for element text and attribute values."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for char, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out
