"""Skew-resistant joins that salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from colophon.operators.sizing import (
    broadcast_if_few,
    is_broadcastable,
    get_shuffle_partitions,
)
from colophon.sources.scratch import Checkpoint

SALT_COLUMN = "_salt"
_HASH, _PARTS = "_key_hash", "_parts"

# The number of rows with the same key that a single task is expected to handle.
ROWS_PER_KEY_SETTING = "spark.colophon.skew.rowsPerKey"
_DEFAULT_ROWS_PER_KEY = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def rows_per_key(df: DataFrame) -> int:
    """Return the session's limit on rows per key for a single task."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_KEY_SETTING, str(_DEFAULT_ROWS_PER_KEY))
    )


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of `keys` in a table, with no limit on their number.

    `parts` is a checkpointed table of each hot key's hash and number of salt buckets, or None if
    there are no hot keys. It only affects partitioning, so a missed or wrongly included key does
    not change the join result.
    """

    keys: Sequence[str]
    parts: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys of `df` from a sample of its key columns."""
        max_rows = rows_per_key(df)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / max_rows)
        num_buckets = ceil(count("*") / (fraction * max_rows))
        hot_keys = Checkpoint(
            df.select(xxhash64(*keys).alias(_HASH))
            .sample(fraction, seed=0)
            .groupBy(_HASH)
            .agg(
                least(num_buckets, lit(4 * get_shuffle_partitions(df)))
                .cast("int")
                .alias(_PARTS)
            )
            .filter(col(_PARTS) > 1)
        )
        if hot_keys.rows.isEmpty():
            hot_keys.release()
            return cls(keys)
        return cls(keys, broadcast_if_few(hot_keys.rows, hot_keys.rows.count()))

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if there are hot keys."""
        return list(self.keys) if self.parts is None else [*self.keys, SALT_COLUMN]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key a deterministic salt that is stable across task retries."""
        if self.parts is None:
            return df
        stable_cols = [
            col(f"`{field.name}`")
            for field in df.schema
            if _is_hash_stable_type(field.dataType)
        ]
        return self._salted(df, pmod(F.hash(lit(0), *stable_cols), col(_PARTS)))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt value."""
        if self.parts is None:
            return df
        return self._salted(df, explode(sequence(lit(0), col(_PARTS) - 1)))

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on `keys`, salting `facts` and replicating `lookup`."""
        return (
            self.scatter(facts)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(SALT_COLUMN)
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn(_HASH, xxhash64(*self.keys)).join(
            self.parts, _HASH, "left"
        )
        return (
            joined.fillna(1, [_PARTS]).withColumn(SALT_COLUMN, salt).drop(_HASH, _PARTS)
        )


def _is_hash_stable_type(data_type: DataType) -> bool:
    # Floating-point sums and collected lists can differ when a task is retried.
    if isinstance(data_type, StructType):
        return all(_is_hash_stable_type(field.dataType) for field in data_type)
    return isinstance(data_type, IntegralType | StringType)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `facts` table to a lookup table with few rows per key.

    If either side is within the session's broadcast threshold, this is a plain join. Otherwise
    hot keys are salted, which requires a key's rows to differ in a string or integer column.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    return _find_hot_keys(facts, lookup, keys).join(facts, lookup, how)


def lookup_join_endpoints(
    pairs: DataFrame,
    endpoint_cols: Sequence[str],
    lookup: DataFrame,
    key: str,
    shared_keys: Sequence[str] = (),
) -> DataFrame:
    """Run a `lookup_join` of `key` against each column in `endpoint_cols`.

    A lookup column `x` is added as `<endpoint>_x`. `shared_keys` are additional join keys that
    have the same name in both tables.
    """
    joined = pairs
    for endpoint in endpoint_cols:
        prefixed_names = {
            name: f"{endpoint}_{name}"
            for name in lookup.columns
            if name not in shared_keys
        }
        renamed = lookup.withColumnsRenamed(prefixed_names | {key: endpoint})
        joined = _find_hot_keys(pairs, lookup, [endpoint, *shared_keys]).join(
            joined, renamed
        )
    return joined


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window would shuffle each group to one task, so this aggregates first and joins the result
    back. `df` is read more than once, so it should be materialized or cheap to compute.
    """
    group_totals = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return lookup_join(df, group_totals, keys)


def _find_hot_keys(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> HotKeys:
    return (
        HotKeys(keys)
        if is_broadcastable(lookup) or is_broadcastable(facts)
        else HotKeys.of(facts, keys)
    )
