"""Convert chat logs with tool calls into validated training records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
)

from colophon.llm.json_schema import Schema, find_violations
from colophon.llm.text import let
from colophon.operators.skew import lookup_join
from colophon.sources.scratch import frees_scratch, materialize

TOOL_CALLS_SCHEMA = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)

_ROLES = ("system", "user", "assistant", "tool")


@frees_scratch
def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Schema], turns_per_record: int = 4096
) -> DataFrame:
    """Serialize each conversation as canonical JSON, with tool calls followed by their results.

    `messages` has `conv_id`, `turn`, `role` and `text`. It may also have `tool_calls` (of type
    `TOOL_CALLS_SCHEMA`) and `tool_call_id`, the call that a `tool` message responds to. `tools`
    maps each tool name to the JSON Schema of its arguments.

    A message's calls are topologically sorted by dependency and otherwise keep their input order.
    Their results are moved directly after that message, in the same order, regardless of where they
    were logged. The JSON is compact with sorted keys, including within the arguments.

    The output has one row per `conv_id` and `part`. Each part spans `turns_per_record` turn numbers
    so that no task holds an unbounded conversation. The other columns are `json`, `n_messages`,
    `n_calls`, `n_linked` (calls with a result), the sorted `errors`, and `valid` (no errors).

    Duplicate rows are removed, but no message is otherwise dropped or truncated. Null fields are
    omitted from the JSON. Rows with a null `conv_id` form one conversation, and null turns form a
    null `part` within their conversation. Messages in the same turn are ordered by role, then by
    hash. If several calls or results share an id, only the first is linked.
    """
    prepared = materialize(_prepare_messages(messages, tools))
    calls = prepared.select(
        "conv_id", "place", posexplode("calls").alias("step", "call")
    )
    is_result = col("role").eqNullSafe("tool") & col("tool_call_id").isNotNull()
    results = prepared.filter(is_result).withColumn("link", _call_key("tool_call_id"))
    links = materialize(_links(calls, results))

    is_linked = col("call").isNotNull() & (col("place") == col("result"))
    reordered_results = lookup_join(
        results, links.select("link", "call", "result"), ["link"]
    ).withColumns(
        {
            "place": when(is_linked, col("call.place")).otherwise(col("place")),
            "step": when(is_linked, col("call.step")),
            "name": when(is_linked, col("call.name")),
        }
    )
    all_messages = reordered_results.unionByName(
        prepared.filter(~is_result), allowMissingColumns=True
    )
    message = struct(
        col("text").alias("content"), "name", "role", "tool_call_id", "tool_calls"
    )
    entries = all_messages.select(
        "conv_id", "place", "step", message.alias("message"), "errors"
    )
    for errors_df in (_link_errors(links), _dependency_errors(calls, links)):
        entries = entries.unionByName(
            errors_df.filter("size(errors) > 0"), allowMissingColumns=True
        )
    return _build_records(entries, turns_per_record)


def _collect_errors(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _call_key(call_id_col: str) -> Column:
    return struct("conv_id", col(call_id_col).alias("id"))


def _prepare_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Deduplicate messages and add the sort key `place`, sorted calls and per-message `errors`."""
    optional_types = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    missing_cols = {
        name: lit(None).cast(optional_types[name])
        for name in optional_types.keys() - messages.columns
    }
    content_cols = ["role", "text", *optional_types]
    deduplicated = (
        messages.withColumns(missing_cols)
        .select("conv_id", "turn", *content_cols)
        .distinct()
    )

    role_rank = array_position(lit(list(_ROLES)), col("role"))
    tiebreaker = xxhash64(to_json(struct(*content_cols)))
    non_null_calls = array_compact(coalesce("tool_calls", array()))
    ordered = deduplicated.withColumns(
        {
            "place": struct("turn", role_rank.alias("rank"), tiebreaker.alias("tie")),
            "order": let(non_null_calls, _topological_sort_calls),
        }
    ).withColumn("calls", concat("order.done", "order.waiting"))
    message_errors = _collect_errors(
        missing_turn=isnull("turn"),
        unknown_role=zeroifnull(role_rank) == 0,
        orphan_result=(col("role") == "tool") & isnull("tool_call_id"),
        misplaced_call=(size("calls") > 0) & ~col("role").eqNullSafe("assistant"),
        cyclic_dependency=size("order.waiting") > 0,
    )
    call_errors = flatten(transform("calls", lambda call: _call_errors(call, tools)))
    return ordered.select(
        *("conv_id", "place", "role", "text", "tool_call_id"),
        when(size("calls") > 0, transform("calls", _canonicalize_call)).alias(
            "tool_calls"
        ),
        transform("calls", lambda call: call.dropFields("arguments")).alias("calls"),
        concat(message_errors, call_errors).alias("errors"),
    )


def _topological_sort_calls(calls: Column) -> Column:
    """Sort calls into `done` with Kahn's algorithm. Calls blocked by a cycle stay in `waiting`."""

    def make_state(done: Column, waiting: Column) -> Column:
        return struct(done.alias("done"), waiting.alias("waiting"))

    def process_layer(acc: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call.depends_on, acc.waiting.id).eqNullSafe(True)

        ready = F.filter(acc.waiting, lambda call: ~is_blocked(call))
        return make_state(concat(acc.done, ready), F.filter(acc.waiting, is_blocked))

    return aggregate(calls, make_state(F.slice(calls, 1, 0), calls), process_layer)


def _call_errors(call: Column, tools: Mapping[str, Schema]) -> Column:
    def validate_call(arguments: Column) -> Column:
        schema_violations = [
            when(call["name"] == name, find_violations(arguments, schema, name))
            for name, schema in tools.items()
        ]
        general_errors = _collect_errors(
            missing_call_id=call.id.isNull(),
            unknown_tool=~call["name"].isin(list(tools)).eqNullSafe(True),
            malformed_arguments=arguments.isNull(),
        )
        return concat(general_errors, coalesce(*schema_violations, array()))

    return let(try_parse_json(call.arguments), validate_call)


def _canonicalize_call(call: Column) -> Column:
    # Parsing to VARIANT sorts the keys. Arguments that are not valid JSON are left unchanged.
    arguments = coalesce(to_json(try_parse_json(call.arguments)), call.arguments)
    dependencies = sort_array(array_distinct(array_compact(call.depends_on)))
    return struct(
        arguments.alias("arguments"),
        when(size(dependencies) > 0, dependencies).alias("depends_on"),
        call.id.alias("id"),
        call["name"].alias("name"),
    )


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Join the first `call` and first `result` per call id. Both sides have one row per key."""
    first_call = F.min(struct("place", "step", "call.name")).alias("call")
    keyed_calls = calls.filter("call.id IS NOT NULL").withColumn(
        "link", _call_key("call.id")
    )
    calls_by_id = keyed_calls.groupBy("link").agg(first_call, count("*").alias("made"))
    results_by_id = results.groupBy("link").agg(
        F.min("place").alias("result"), count("*").alias("given")
    )
    return calls_by_id.join(results_by_id.hint("shuffle_hash"), "link", "full")


def _link_errors(links: DataFrame) -> DataFrame:
    errors = _collect_errors(
        missing_result=isnull("result"),
        orphan_result=isnull("call"),
        early_result=col("result") < col("call.place"),
        duplicate_call_id=col("made") > 1,
        duplicate_result=col("given") > 1,
    )
    position = coalesce("call.place", "result").alias("place")
    return links.select("link.conv_id", position, errors.alias("errors"))


def _dependency_errors(calls: DataFrame, links: DataFrame) -> DataFrame:
    dependencies = calls.select(
        "conv_id", "place", explode("call.depends_on").alias("needed")
    )
    keyed_dependencies = dependencies.filter("needed IS NOT NULL").withColumn(
        "link", _call_key("needed")
    )
    errors = _collect_errors(
        unknown_dependency=isnull("call"),
        later_dependency=col("call.place") > col("place"),
    )
    joined = lookup_join(keyed_dependencies, links, ["link"], "left")
    return joined.select("conv_id", "place", errors.alias("errors"))


def _build_records(entries: DataFrame, turns_per_record: int) -> DataFrame:
    part = floor(col("place.turn") / turns_per_record).alias("part")
    entry = when(col("message").isNotNull(), struct("place", "step", "message"))
    record = struct(sort_array(collect_list(entry)).message.alias("messages"))
    records = entries.groupBy("conv_id", part).agg(
        to_json(record, {"ignoreNullFields": "true"}).alias("json"),
        count("message").alias("n_messages"),
        zeroifnull(F.sum(array_size("message.tool_calls"))).alias("n_calls"),
        count("step").alias("n_linked"),
        sort_array(array_distinct(flatten(collect_set("errors")))).alias("errors"),
    )
    return records.withColumn("valid", size("errors") == 0)
