"""JSON decoding with Spark's variant type.

Feed payloads use keys that differ only by case (``t`` is a trade id, ``T``
a time), so fields are addressed by case-sensitive variant paths rather than
through a struct schema.  ``try_parse_json`` parses a text once; every field
is then read from the parsed value without parsing again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_json_text(text: Column) -> Column:
    """Parsed JSON value of a text column; null when the text is not JSON
    (empty, cut short, a leading byte-order mark, duplicate keys)."""
    return F.try_parse_json(text)


_END_MARK = "end of text 7f3a"


def parse_complete_json(text: Column) -> Column:
    """Parsed JSON value of a text that is one complete JSON value and nothing more.

    The parser alone ignores what follows a value.  Placed in an array before
    a mark, the text is complete exactly when the mark comes second.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    whole = F.try_variant_get(pair, F.lit("$[1]"), "string") == F.lit(_END_MARK)
    return F.when(whole, F.try_variant_get(pair, F.lit("$[0]"), "variant"))


def json_member(value: Column, path: str) -> Column:
    """The member at ``path`` (e.g. ``$.data.s``) as a variant; null if missing."""
    return F.try_variant_get(value, F.lit(path), "variant")


def is_json_object(value: Column) -> Column:
    """True when a variant value is a JSON object (null when the value is null).

    Casting to a one-field struct only looks the field up, so the check does
    not walk the object the way ``schema_of_variant`` would.
    """
    return F.when(value.isNotNull(), F.try_variant_get(value, "$", "struct<_:int>").isNotNull())


def json_kind(value: Column) -> Column:
    """Kind of a variant member: 'missing', 'null', 'object', 'string',
    'integer', 'array' or 'other'."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(is_json_object(value), F.lit("object"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BIGINT", F.lit("integer"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def json_text_is_object(value: Column) -> Column:
    """True when a parsed text is a JSON object, false otherwise (never null)."""
    return F.coalesce(is_json_object(value), F.lit(False))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with every column computed exactly once per row.

    The optimizer pushes filters below projections by copying the projected
    expressions into the filter, so a filter on parsed JSON fields would parse
    the text a second time.  Producing the columns through a one-row generator
    keeps later filters above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
