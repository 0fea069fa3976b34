"""JSON message codecs for the request and reply envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_first_entry(body: Column | str) -> Column:
    """Parse a ``{key: value, ...}`` body into a struct of its first entry.

    The struct has ``key`` (exactly as written) and ``value`` (a variant that
    keeps the JSON type of the first value). It is null when the body is null,
    not JSON, truncated, not an object, or an empty object. Keys keep their
    text order, so "first" means first in the text.

    Spark's parser stops after the first value and ignores what follows. So the
    body must also hold exactly one value as an array's element, and one as an
    object's field: no text after the object passes both.
    """
    body = F.col(body) if isinstance(body, str) else body
    strict = {"allowSingleQuotes": "false"}
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<variant>", strict)
    field = F.from_json(F.concat(F.lit('{"b":'), body, F.lit("}")), "struct<b variant>", strict)
    whole = (F.size(element) == 1) & field["b"].isNotNull()
    parsed = F.when(whole, F.from_json(body, "map<string,variant>", strict))
    return F.try_element_at(F.map_entries(parsed), F.lit(1))


def string_elements(value: Column | str) -> Column:
    """The string elements of a variant array, in order; null when the value
    is not an array. Numbers, nulls, objects and nested arrays are dropped."""
    value = F.col(value) if isinstance(value, str) else value
    return F.transform(
        F.filter(value.try_cast("array<variant>"), lambda e: F.schema_of_variant(e) == F.lit("STRING")),
        lambda e: e.cast("string"),
    )


def to_compact_json(struct: Column) -> Column:
    """Compact JSON of a struct that keeps null fields as ``null``.

    Quote, backslash and control characters are escaped; other non-ASCII text
    is written as itself.
    """
    return F.to_json(struct, {"ignoreNullFields": "false"})
