"""Document keys and helpers for applying per-document results to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from colophon.llm.text import let
from colophon.operators.sizing import broadcast_if_few


def document_key() -> Column:
    """Build the `doc` key from `doc_id` and a text `digest`. It is never null and sorts by id."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("digest")).alias("doc")


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the `doc` key, `text` (with nulls as empty strings) and any `extra_columns`."""
    return docs.select(
        document_key(), coalesce("text", lit("")).alias("text"), *extra_columns
    )


def pack_keyed_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack each row into a `row` struct next to its `doc` key to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"), *extra_columns)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Expand the `row` struct, with `columns` replacing same-named fields or being appended."""
    fields = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.select("row.*").columns
    }
    fields |= {name.lower(): value.alias(name) for name, value in columns.items()}
    return rows.select(*fields.values())


def select_filter_keys(materialized_df: DataFrame, key: str = "doc") -> DataFrame:
    """Select the `key` column of a materialized DataFrame for filtering texts with a join.

    If the row count is small enough, the keys are broadcast and the texts are not shuffled.
    Otherwise the join shuffles the texts once.
    """
    return broadcast_if_few(materialized_df.select(key), materialized_df.count())


def join_document_results(
    rows: DataFrame, results: DataFrame, *extra_keys: str
) -> DataFrame:
    """Left-join `results`, which has at most one small row per join key, onto `rows`."""
    # Use a shuffle hash join built on the results, so the texts are neither sorted nor spilled.
    return rows.join(results.hint("shuffle_hash"), ["doc", *extra_keys], "left")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `doc` key is not in the materialized `rejected`."""
    return unpack_rows(
        pack_keyed_rows(docs).join(select_filter_keys(rejected), "doc", "anti")
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the zero-based `line_numbers` from `text`. A null list removes nothing."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining)
    )
