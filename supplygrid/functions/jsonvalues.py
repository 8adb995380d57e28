"""Helpers for loosely typed JSON leaves.

Fields whose JSON kind matters (a flag that may be ``"false"`` text, a list that may
be the word ``none``, a model code that may be text) are parsed as ``variant`` so
their kind survives; the helpers below read them the way the job needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def json_kind(v: Column) -> Column:
    """missing, null, number, string, boolean, array or object."""
    text = F.to_json(v)
    first = F.substring(text, 1, 1)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(text == "null", F.lit("null"))
        .when(first == '"', F.lit("string"))
        .when(first == "[", F.lit("array"))
        .when(first == "{", F.lit("object"))
        .when(text.isin("true", "false"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def scalar_text(v: Column) -> Column:
    """Text of a leaf: a string's content, otherwise its JSON text; null for JSON
    null or a missing key.  So ``1`` and ``"1"`` both give ``1``."""
    text = F.to_json(v)
    return (
        F.when(v.isNull() | (text == "null"), F.lit(None).cast("string"))
        .when(F.substring(text, 1, 1) == '"', F.try_variant_get(v, "$", "string"))
        .otherwise(text)
    )


def number_text(v: Column) -> Column:
    """A string's content or a number's JSON text; null for other kinds."""
    kind = json_kind(v)
    return F.when(kind == "string", F.try_variant_get(v, "$", "string")).when(kind == "number", F.to_json(v))


def truthy(v: Column) -> Column:
    """Python-style truthiness of a JSON leaf.  Missing, null, false, zero, empty
    text, empty list and empty object are false; everything else, including the
    text ``"false"``, is true.  Never null."""
    text = F.to_json(v)
    numeric = text.rlike(r"^-?[0-9]")
    falsy = (
        v.isNull()
        | text.isin("null", "false", '""', "[]", "{}")
        | (numeric & (F.coalesce(text.try_cast("double"), F.lit(1.0)) == 0))
    )
    return ~falsy


def array_length(v: Column) -> Column:
    """Length of a JSON array leaf, or 0 when the leaf is missing or not an array."""
    items = F.try_variant_get(v, "$", "array<variant>")
    return F.when(items.isNotNull(), F.size(items)).otherwise(F.lit(0)).cast("int")
