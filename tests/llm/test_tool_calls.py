"""Test tool call linking, ordering and validation. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from colophon.llm.json_schema import find_violations
from colophon.llm.tool_calls import TOOL_CALLS_SCHEMA, link_tool_calls
from tests.compare import collect_rows
from tests.llm.corpus import table, add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = f"{TURNS_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {"f": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def _make_tool_call(call_id, *depends_on, name="f", arguments="{}") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def _make_call_turn(turn, *calls, role="assistant") -> tuple:
    return turn, role, None, list(calls)


def _make_result_turn(turn, call_id, text="ok") -> tuple:
    return turn, "tool", text, None, call_id


def _collect_linked_records(spark, conversations: list[list[tuple]], **options) -> list:
    rows = [
        (n, *message)
        for n, messages in enumerate(conversations)
        for message in messages
    ]
    linked_df = link_tool_calls(
        add_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA)), TOOLS, **options
    )
    return linked_df.orderBy("conv_id", "part").collect()


def test_serializes_record_as_canonical_json(spark):
    non_canonical_call = _make_tool_call(
        "a", arguments=' { "z": {"y": 1.50, "x": "\\u00e9"}, "n": 2 } '
    )
    turns = [
        (0, "user", 'Say "é"\n'),
        _make_call_turn(1, _make_tool_call("b", "a", "a"), None, non_canonical_call),
    ]
    turns += [
        _make_result_turn(2, "b"),
        (3, "assistant", ""),
        _make_result_turn(4, "a"),
    ]
    (record,) = _collect_linked_records(spark, [turns * 2])
    expected_calls = [
        {"id": "a", "name": "f", "arguments": '{"n":2,"z":{"x":"é","y":1.5}}'},
        {"id": "b", "name": "f", "arguments": "{}", "depends_on": ["a"]},
    ]
    expected_messages = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "tool_calls": expected_calls},
        *(
            {"role": "tool", "content": "ok", "name": "f", "tool_call_id": call_id}
            for call_id in "ab"
        ),
        {"role": "assistant", "content": ""},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert tuple(record) == (
        0,
        0,
        json.dumps({"messages": expected_messages}, **json_options),
        5,
        2,
        2,
        [],
        True,
    )


def test_reports_each_error_type_without_dropping_messages(spark, as_if_large):
    valid_turns = [_make_call_turn(1, _make_tool_call("a")), _make_result_turn(2, "a")]
    error_cases = {
        "missing_result": valid_turns[:1],
        "orphan_result": [_make_result_turn(1, "a"), _make_result_turn(2, None)],
        "early_result": [_make_result_turn(0, "a"), valid_turns[0]],
        "duplicate_result": [
            *valid_turns,
            *(_make_result_turn(n, "a") for n in range(3, 60)),
        ],
        "duplicate_call_id": [*valid_turns, _make_call_turn(3, _make_tool_call("a"))],
        "missing_call_id": [_make_call_turn(1, _make_tool_call(None))],
        "unknown_tool": [
            _make_call_turn(1, _make_tool_call("a", name=None)),
            valid_turns[1],
        ],
        "malformed_arguments": [
            _make_call_turn(1, _make_tool_call("a", arguments="{")),
            valid_turns[1],
        ],
        "f.n:type": [
            _make_call_turn(1, _make_tool_call("a", arguments='{"n": 0.5}')),
            valid_turns[1],
        ],
        "cyclic_dependency": [
            _make_call_turn(1, _make_tool_call("a", "a")),
            valid_turns[1],
        ],
        "unknown_dependency": [
            _make_call_turn(1, _make_tool_call("a", "x", None)),
            valid_turns[1],
        ],
        "later_dependency": [
            _make_call_turn(0, _make_tool_call("b", "a")),
            _make_result_turn(0, "b"),
            *valid_turns,
        ],
        "misplaced_call": [
            _make_call_turn(1, _make_tool_call("a"), role="user"),
            valid_turns[1],
        ],
        "unknown_role": [(0, None, "x" * 300_000), (0, "critic", None)],
        "missing_turn": [(None, "user", "a"), (None, "user", "b")],
    }
    for record, (error, messages) in zip(
        _collect_linked_records(spark, error_cases.values()), error_cases.items()
    ):
        assert (record.errors, record.valid) == ([error], False)
        assert len(json.loads(record.json)["messages"]) == len(messages)


def test_sorts_shuffled_calls_topologically_across_parts(spark):
    rng, turns = random.Random(0), []
    for turn in range(30):
        call_ids = [f"{turn}.{n}" for n in range(rng.randrange(1, 12))]
        calls = [
            _make_tool_call(call_id, *rng.sample(call_ids[:n], min(n, 2)))
            for n, call_id in enumerate(call_ids)
        ]
        turns += [_make_call_turn(turn, *rng.sample(calls, len(calls)))]
        turns += [
            _make_result_turn(rng.randrange(turn, 99), call_id) for call_id in call_ids
        ]
    records = _collect_linked_records(spark, [turns], turns_per_record=10)
    seen_ids = []
    assert [(row.part, row.valid) for row in records] == [
        (0, True),
        (1, True),
        (2, True),
    ]
    messages = [
        message for row in records for message in json.loads(row.json)["messages"]
    ]
    for position, message in enumerate(messages):
        for offset, call in enumerate(message.get("tool_calls", ()), start=1):
            assert set(call.get("depends_on", ())) <= set(seen_ids)
            assert messages[position + offset]["tool_call_id"] == call["id"]
            seen_ids.append(call["id"])
    assert len(messages) == len(turns) == 30 + len(seen_ids)


def test_handles_text_only_turns_ties_and_empty_input(spark):
    turns_df = table(
        spark, [(None, 0, "assistant", "b"), (None, 0, "user", "a")], TURNS_SCHEMA
    )
    expected_json = '{"messages":[{"content":"a","role":"user"},{"content":"b","role":"assistant"}]}'
    assert collect_rows(link_tool_calls(turns_df, {})) == [
        (None, 0, expected_json, 2, 0, 0, [], True)
    ]
    assert link_tool_calls(table(spark, [], MESSAGES_SCHEMA), TOOLS).isEmpty()


def test_validates_values_against_nested_schema(spark):
    point_schema = {
        "type": "object",
        "required": ["x"],
        "additionalProperties": {"type": "number"},
    }
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
            "s": {"type": "string", "maxLength": 2, "pattern": "^a"},
            "e": {"enum": ["1", 2]},
            "p": {"type": "array", "minItems": 1, "items": point_schema},
        },
    }
    expected = {
        '{"n": 5.0, "s": "a😀", "e": 2.0, "p": [{"x": -1e3}]}': [],
        '{"n": null, "s": null}': ["$.s:type"],
        '{"n": "9", "e": 1}': ["$.n:type", "$.e:enum"],
        '{"n": 0, "s": "bcd", "p": []}': [
            *("$.n:minimum", "$.s:pattern", "$.s:maxLength", "$.p:minItems")
        ],
        '{"p": [{"y": true}, 3]}': ["$.p[]:required:x", "$.p[].*:type", "$.p[]:type"],
        '{"other": 1}': ["$:additionalProperties"],
        "[]": ["$:type"],
        None: [],
    }
    values_df = table(spark, [(text,) for text in expected], "text string")
    violations_df = values_df.select(
        "text", find_violations(parse_json("text"), schema)
    )
    assert dict(collect_rows(violations_df)) == expected
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("value"), {"items": {"oneOf": []}})
