"""Strict JSON parsing using Spark's variant type.

`from_json` alone is too permissive to validate a line: it coerces any value to a string, accepts
duplicate keys, and ignores trailing content after the first value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    lit,
    md5,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

from colophon.functions.areas import map_to_category

# Variant types for each JSON type. All other variant types are numbers.
_JSON_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "null": ["VOID"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only JSON whitespace."""
    return btrim(line, lit(" \t\r\n")) == ""


def parse_object(line: Column) -> Column:
    """The line as a variant if it is exactly one JSON object without repeated names, else null."""
    # The parser stops after one value. To detect trailing content, wrap the line in an array and
    # check that the second element is a sentinel the line cannot contain: its own hash.
    sentinel = md5(line)
    wrapped = try_parse_json(concat(lit("["), line, lit(',"'), sentinel, lit('"]')))
    value = try_variant_get(wrapped, "$[0]", "variant")
    is_fully_parsed = try_variant_get(wrapped, "$[1]", "string") == sentinel
    return when(is_fully_parsed & line.rlike(r"\A[ \t\r\n]*\{"), value)


def field(document: Column, *path: str) -> Column:
    """Return the possibly nested field at `path` as a variant, or null if it is missing."""
    return try_variant_get(
        document, "$" + "".join(f"['{name}']" for name in path), "variant"
    )


def json_type(value: Column) -> Column:
    """Return `string`, `number`, `boolean`, `null`, `array` or `object`; SQL null if missing."""
    outer_type = substring_index(schema_of_variant(value), "<", 1)
    return when(
        outer_type.isNotNull(), map_to_category(outer_type, _JSON_TYPES, "number")
    )


def is_string_array(value: Column) -> Column:
    """Check whether a value is an array containing only strings and nulls."""
    return schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")


def get_string_value(value: Column) -> Column:
    """Decode a JSON string, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def get_string_or_integer_field(document: Column, line: Column, name: str) -> Column:
    """Return a top-level string or integer field as a string, or null for any other type."""
    value = field(document, name)
    variant_type = schema_of_variant(value)
    # The variant type cannot distinguish 2003.0 from an integer over 64 bits, so check the text.
    raw_text = from_json(line, f"`{name}` STRING")[name]
    return when(variant_type.isin("STRING", "BIGINT"), value.cast("string")).when(
        variant_type.rlike("^(DECIMAL|DOUBLE)") & raw_text.rlike(r"\A-?[0-9]+\z"),
        raw_text,
    )
