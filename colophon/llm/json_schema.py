"""JSON Schema validation using Spark's variant functions."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

from colophon.llm.text import let

Schema = Mapping[str, Any]

_SUPPORTED_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# Possible first characters of a serialized JSON value, by type.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Validate a variant against `schema`, returning an array of violations like `$.limit:maximum`.

    A SQL null has no violations. Unsupported keywords raise `ValueError`, so that no constraint
    is silently ignored.
    """
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )

    def collect_violations(variant: Column) -> Column:
        violations = [
            when(failed, f"{path}:{keyword}")
            for keyword, failed in _keyword_checks(variant, schema)
        ]
        return concat(
            array(*violations).cast("array<string>"),
            *_nested_violations(variant, schema, path),
        )

    return array_compact(let(value, collect_violations))


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_json_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return substring(to_json(value), 1, 1).isin(*_FIRST_CHARS_BY_TYPE[json_type])


def _members(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _keyword_checks(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Yield `(keyword, failed)` for each non-nested constraint; `failed` is null if inapplicable."""
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~array_contains(
            array(*(_is_json_type(value, t) for t in json_types)), True
        )
    if "enum" in schema:
        allowed = [
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        ]
        yield "enum", ~to_json(value).isin(*allowed)
    text = when(_is_json_type(value, "string"), value.try_cast("string"))
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    for min_keyword, max_keyword, actual in (
        (
            "minimum",
            "maximum",
            when(_is_json_type(value, "number"), value.try_cast("double")),
        ),
        ("minLength", "maxLength", length(text)),
        ("minItems", "maxItems", array_size(value.try_cast("array<variant>"))),
    ):
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]
    for name in schema.get("required", ()):
        yield f"required:{name}", ~map_contains_key(_members(value), name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", array_size(
            _additional_property_values(value, schema)
        ) > 0


def _additional_property_values(value: Column, schema: Schema) -> Column:
    declared = list(schema.get("properties", ()))
    return map_values(map_filter(_members(value), lambda name, _: ~name.isin(declared)))


def _nested_violations(value: Column, schema: Schema, path: str) -> Iterator[Column]:
    def validate_each(values: Column, subschema: Schema, path_suffix: str) -> Column:
        violations = transform(
            values, lambda item: find_violations(item, subschema, path + path_suffix)
        )
        return coalesce(flatten(violations), array())

    for name, subschema in schema.get("properties", {}).items():
        yield find_violations(
            try_element_at(_members(value), lit(name)), subschema, f"{path}.{name}"
        )
    if "items" in schema:
        yield validate_each(value.try_cast("array<variant>"), schema["items"], "[]")
    if isinstance(schema.get("additionalProperties"), Mapping):
        yield validate_each(
            _additional_property_values(value, schema),
            schema["additionalProperties"],
            ".*",
        )
