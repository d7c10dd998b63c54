"""Strict reading of JSON message payloads.

A payload counts as JSON only when it is exactly one JSON value (surrounding
white space allowed). ``try_parse_json`` rejects malformed text, raw control
characters, but ignores what follows a complete value, so the payload is parsed
as the only element of an array. Of repeated keys the last one counts; the session
is told to accept them. A field is read as a
number only when it holds a JSON number: quoted numbers, null, booleans,
objects and missing fields give null. Everything runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName, col

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_payload(payload: ColumnOrName) -> Column:
    """The payload as a VARIANT, or null when it is not exactly one JSON value."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = col(payload)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    # A text that closes the array itself does not fit into an object as well.
    closed = text.contains("]") & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull()
    return F.when(~closed & field(listed, "$[1]").isNull(), field(listed, "$[0]"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def number_at(v: Column, path: str) -> Column:
    """The JSON number at ``path`` as a double; null for anything else."""
    leaf = field(v, path)
    kind = F.schema_of_variant(leaf)
    numeric = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(leaf, "$", "double"))


def starts_as_object(payload: ColumnOrName) -> Column:
    """True when the text's first non-blank character opens an object; for a
    payload that parses, this says the value is an object without describing
    the whole value."""
    return F.substring(F.trim(col(payload), F.lit(" \t\r\n")), 1, 1) == "{"


def payload_reason(payload: ColumnOrName, parsed: Column | None = None) -> Column:
    """'null_payload', 'not_json', 'not_object' (not an object, or no object
    member ``d``) or 'ok'. ``parsed`` is the payload's value where it is at hand."""
    v = parse_payload(payload) if parsed is None else parsed
    d_is_object = is_object(field(v, "$.d"))
    return (F.when(col(payload).isNull(), F.lit("null_payload"))
            .when(v.isNull(), F.lit("not_json"))
            .when(~(starts_as_object(payload) & d_is_object), F.lit("not_object"))
            .otherwise(F.lit("ok")))


def number_text(x: ColumnOrName) -> Column:
    """Shortest decimal text that reads back to the same double, without an
    exponent and without a trailing '.0' (20.0 -> '20', 40.5 -> '40.5')."""
    x = col(x)
    s = x.cast("string")
    short = F.regexp_replace(s, "\\.0$", "")
    # With an exponent: all digits in a row, and the place of the point among them.
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(s, "E", 1), "[-.]", ""), "(?<=.)0+$", "")
    point = F.substring_index(s, "E", -1).try_cast("int") + 1
    size = F.length(digits)
    plain = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size)))
             .otherwise(F.concat(F.left(digits, point), F.lit("."), F.right(digits, size - point))))
    return F.when(x == 0, "0").when(s.contains("E"), F.concat(sign, plain)).otherwise(short)
