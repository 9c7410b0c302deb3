"""An append-only table for deduplicating a stream, however late the duplicates arrive.

Duplicates share the same `changed_at`, so a batch only needs to scan its own day partitions.
This replaces a state store, which would grow without bound in the absence of a watermark.
"""

from collections.abc import Container, Iterable
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from colophon.functions.times import utc_day
from colophon.sources.files import Files, glob_literal
from colophon.sources.versioned import COMMIT_COLUMN, VersionedTable, version_of

DAY_COLUMN = "day"


def add_day_partition(df: DataFrame) -> DataFrame:
    """Add the partition column used by `PartitionedLog`: the UTC day of `changed_at`."""
    return df.withColumn(DAY_COLUMN, utc_day(col("changed_at")))


class PartitionedLog:
    """A fixed-schema log partitioned as `rows/day=.../commit=...`. Only committed rows are read."""

    def __init__(self, table: VersionedTable, schema: StructType):
        self._table = table
        self._schema = schema
        self._root = f"{table.location}/rows"
        self._files = Files(table.spark, table.location)

    def append(self, df: DataFrame, version: int) -> None:
        """Append `df` as `version`, unless that version is already committed."""
        if self._table.versions([version]):
            return
        with self._table.new_version(version=version) as folder:
            df_with_commit = df.withColumn(
                COMMIT_COLUMN, lit(folder.rpartition("=")[2])
            )
            # Rebalance to avoid one small file per task and day, and to split skewed days.
            writer = df_with_commit.hint("rebalance", DAY_COLUMN).write
            writer.parquet(
                self._root, mode="append", partitionBy=[DAY_COLUMN, COMMIT_COLUMN]
            )

    def unseen(self, batch: DataFrame, keys: list[str], version: int) -> DataFrame:
        """Return the distinct rows of `batch` whose `keys` were not stored before `version`."""
        existing_rows = self.around(batch, version - 1).join(
            batch.select(*keys).distinct(), keys, "semi"
        )
        return batch.distinct().join(existing_rows.select(*keys), keys, "anti")

    def around(self, batch: DataFrame, version: int, margin_days: int = 0) -> DataFrame:
        """Read rows up to `version` for the days in `batch`, plus or minus `margin_days`.

        Other day partitions are pruned before their files are listed.
        """
        day = col(DAY_COLUMN)
        day_range = sequence(day - margin_days, day + margin_days).cast("array<string>")
        days = batch.select(day).distinct().select(explode(day_range)).collect()
        return self._read({row[0] for row in days}, range(version + 1))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(["*"], self._table.versions())

    def _read(self, days: Iterable[str], versions: Container[int]) -> DataFrame:
        pattern = f"{glob_literal(self._root)}/{DAY_COLUMN}={{{','.join(days)}}}/{COMMIT_COLUMN}=*"
        candidates = [
            folder
            for folder in self._files.glob(pattern)
            if version_of(folder) in versions
        ]
        committed = set(
            map(
                basename,
                self._table.versions(set(map(version_of, candidates))).values(),
            )
        )
        folders = [
            glob_literal(folder)
            for folder in candidates
            if basename(folder) in committed
        ]
        reader = self._table.spark.read.schema(self._schema)
        if folders:
            reader = reader.option("basePath", self._root)
        return reader.parquet(*folders).select(*self._schema.names)
