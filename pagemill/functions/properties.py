"""Workspace table properties as plain text and as typed values, without leaving the JVM.

A stored property is a JSON object with its kind in ``type`` and its content
under the name of that kind.  It is parsed into a variant, from which every
field is read with the type it should have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUNS = "array<struct<plain_text:string>>"
#: Property kinds with the place and type of their content.
TYPED = {
    "title": ("$.title", RUNS), "rich_text": ("$.rich_text", RUNS), "url": ("$.url", "string"), "number": ("$.number", "double"),
    "select": ("$.select.name", "string"), "status": ("$.status.name", "string"), "date": ("$.date.start", "string"),
    "checkbox": ("$.checkbox", "boolean"), "multi_select": ("$.multi_select", "array<struct<name:string>>"),
    "people": ("$.people", "array<struct<id:string>>"),
}


_HIGH, _LOW = r"\\u[dD][89abAB][0-9a-fA-F]{2}", r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"
#: An escaped half of a surrogate pair without its other half, after any escaped backslashes.
_HALF = rf"(?<!\\)((?:\\\\)*)(?:{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW})"


def _mended(json: Column) -> Column:
    """JSON texts cut inside a character get U+FFFD there."""
    return F.regexp_replace(json, _HALF, r"$1\\ufffd")


def _parsed(json: Column) -> Column:
    return F.try_parse_json(_mended(json))


def _content(parsed: Column, kind: str) -> Column:
    return F.try_variant_get(parsed, *TYPED[kind])


def _joined(runs: Column) -> Column:
    return F.array_join(F.transform(F.coalesce(runs, F.array().cast(RUNS)), lambda r: F.coalesce(r["plain_text"], F.lit(""))), "")


def number_text(value: Column) -> Column:
    """A double as JavaScript prints it: no trailing zeros, digits in full from a millionth to a quintillion."""
    text = value.cast("string")
    digits = F.regexp_replace(value.cast("decimal(38,19)").cast("string"), r"\.?0+$", "")
    size = F.abs(value)
    return F.when(value == 0, "0").when((value == F.floor(value)) & (size < 1e18), value.cast("long").cast("string")) \
        .when((size >= 1e-3) & (size < 1e7), text).when((size >= 1e-6) & (size < 1e18), digits) \
        .otherwise(F.regexp_replace(F.regexp_replace(text, r"\.0E", "E"), r"E(-?)", F.when(size > 1, "e+").otherwise("e-")))


def property_kind(json: Column) -> Column:
    return F.try_variant_get(_parsed(json), "$.type", "string")


def property_text(json: Column) -> Column:
    """Text of one stored property.

    title and rich_text: their runs joined; url and number as JSON prints them;
    select: its name; date: its start; null if that is null.  Any other object
    is itself, as compact JSON in stored order; other JSON gives null.
    """
    parsed = _parsed(json)
    kind = property_kind(json)
    is_null = lambda name: F.is_variant_null(F.try_variant_get(parsed, "$." + name, "variant"))
    runs = lambda name: F.when(~F.coalesce(is_null(name), F.lit(False)), _joined(_content(parsed, name)))
    whole = F.get_json_object(_mended(json), "$")
    return F.when(kind == "title", runs("title")).when(kind == "rich_text", runs("rich_text")) \
        .when(kind == "url", _content(parsed, "url")).when(kind == "number", number_text(_content(parsed, "number"))) \
        .when(kind == "select", _content(parsed, "select")).when(kind == "date", _content(parsed, "date")) \
        .when(F.schema_of_variant(parsed).startswith("OBJECT"), whole)


def typed_property(json: Column, kind: str) -> Column:
    """Value of a property in a column declared as ``kind``; null if the stored property is of another kind.

    Texts, links and options are strings, numbers doubles, dates timestamps,
    checkboxes booleans; several options or people are arrays of their names or ids.
    """
    value = _content(_parsed(json), kind)
    if kind in ("title", "rich_text"):
        value = F.array_join(value["plain_text"], "")
    elif kind == "date":
        value = F.try_to_timestamp(value)
    elif kind in ("multi_select", "people"):
        value = value["name" if kind == "multi_select" else "id"]
    return F.when(property_kind(json) == kind, value)
