"""JSON expressions for polled responses, built on Spark's VARIANT type.

A body is parsed once into a variant; elements are then inspected by JSON
type (object, string, number), which plain ``from_json`` cannot do: it wraps
a lone object as an array, nulls a whole array for one scalar element, and
turns a JSON number into a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers only: digits with an optional sign, nothing else.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_json(body) -> Column:
    """Variant of the body, or null when it is not one complete, valid JSON value.

    The parser ignores text after a complete value. It cannot do so inside an
    array and an object, so the body is parsed as the only element of either.
    """
    body = _c(body)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.when(alone & named.isNotNull(), F.variant_get(listed, "$[0]", "variant"))


def json_array_elements(variant) -> Column:
    """``array<variant>`` of a parsed JSON array; null for any other value."""
    return F.try_variant_get(_c(variant), "$", "array<variant>")


def json_kind(variant) -> Column:
    """JSON type name of a variant: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``..."""
    return F.schema_of_variant(_c(variant))


def is_json_string(variant) -> Column:
    return F.coalesce(json_kind(variant) == F.lit("STRING"), F.lit(False))


def is_json_object(variant) -> Column:
    return F.coalesce(json_kind(variant).startswith("OBJECT"), F.lit(False))


def string_field(element, field: str) -> Column:
    """The field's value when it is a JSON string, else null."""
    v = F.variant_get(_c(element), f"$.{field}", "variant")
    return F.when(is_json_string(v), F.variant_get(_c(element), f"$.{field}", "string"))


def whole_number(text) -> Column:
    """Bigint value of a string of digits with an optional sign; null when
    the text has anything else in it or is out of range."""
    t = _c(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))
