"""Keyed updates, upserts and deletes for immutable tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from colophon.sources.schemas import require_columns


class DuplicateKeyError(ValueError):
    """A change set has multiple changes for one key, so the result would be nondeterministic."""


def latest_per_key(
    changelog: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, by ascending `order`.

    Map-side aggregation means a key with a long history shuffles only one row per task.
    """
    value_cols = [column for column in changelog.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order))
    return (
        changelog.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")
    )


def update_by_key(
    target: DataFrame, changes: DataFrame, key: str, matched: str | None = None
) -> DataFrame:
    """Update rows of `target` with the non-key columns of `changes`, matching on `key`.

    Null values overwrite existing values. Changes with a null or unmatched key are ignored, never
    inserted. If `matched` is given, a boolean column of that name flags the updated rows.

    Raises:
        DuplicateKeyError: if `changes` contains a duplicate key. See `latest_per_key`.
    """
    require_columns(target, changes.columns, "the table to update")
    changes = changes.filter(col(key).isNotNull())
    duplicate = changes.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{duplicate['count']} changes for {key} {duplicate[key]!r}"
        )
    return update_by_key_unchecked(target, changes, key, matched)


def update_by_key_unchecked(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    matched: str | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Run `update_by_key` without validation, for changes whose keys are known to be unique.

    If `order` is given, a change applies only if it is newer than the target row by those columns.
    """
    value_cols = [column for column in changes.columns if column != key]
    change_structs = changes.select(
        col(key).alias("_key"), struct(*value_cols).alias("_change")
    )
    join_condition = col(key).try_cast(changes.schema[key].dataType) == col("_key")
    if order:
        join_condition &= struct(*(f"_change.{column}" for column in order)) > struct(
            *order
        )
    joined = target.join(change_structs, join_condition, "left")
    change = col("_change")
    updated_cols = {
        c: when(change.isNotNull(), change[c]).otherwise(col(c)) for c in value_cols
    }
    if matched:
        updated_cols[matched] = change.isNotNull()
    return joined.withColumns(updated_cols).drop("_key", "_change")


def upsert_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], deleted_col: str
) -> DataFrame:
    """Upsert whole rows by key, and delete rows whose change has `deleted_col` set.

    `changes` must have at most one row per key. Columns it lacks are null in the upserted rows.
    """
    unchanged = target.join(changes.select(*keys), list(keys), "anti").select(
        target["*"]
    )
    upserts = changes.filter(~col(deleted_col)).drop(deleted_col)
    return unchanged.unionByName(upserts, allowMissingColumns=True)
