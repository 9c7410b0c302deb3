"""Merge-on-read tables with one row per key, where a micro-batch accesses only affected buckets.

Rows are bucketed by the hash of the first key column. A batch appends deltas to the buckets it
affects and compacts those that have accumulated too many. Each version's metadata (`notes`) lists
the versions that make up each bucket: its base snapshot, followed by its deltas.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from colophon.operators.updates import (
    latest_per_key,
    update_by_key_unchecked,
    upsert_by_key,
)
from colophon.sources.files import Files, glob_literal
from colophon.sources.versioned import VersionedTable

# Config key for the number of buckets in a new table.
BUCKETS_SETTING = "spark.colophon.stream.buckets"
_DEFAULT_BUCKETS = 16

_BUCKET = "_bucket"
_DELETED = "_deleted"
_VERSION = "_version"
_WHOLE, _CHANGES = "whole", "changes"


class KeyedTable:
    """A table whose batches upsert and delete whole rows by key."""

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], snapshot_every: int = 50
    ):
        self._table = table
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._order = [_VERSION]

    @staticmethod
    def found_in(table: VersionedTable) -> "KeyedTable | None":
        """Open `table` as a keyed table, or return None if its metadata does not describe one."""
        metadata = table.notes()
        if "buckets" not in metadata:
            return None
        if metadata["order"] == [_VERSION]:
            return KeyedTable(table, metadata["keys"])
        return PatchedTable(table, *metadata["keys"], metadata["order"])

    def start_with(self, df: DataFrame) -> Self:
        """Create the table from `df` if it does not exist."""
        if not self._table.versions([0]):
            n_buckets = int(
                self._table.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS))
            )
            metadata = {
                "keys": self._keys,
                "order": self._order,
                "buckets": [[0]] * n_buckets,
            }
            metadata[_WHOLE] = df.schema.jsonValue()
            with self._table.new_version(version=0, notes=metadata) as folder:
                self._store(df, metadata, f"{folder}/{_WHOLE}")
        return self

    def start_empty(self, schema_ddl: str) -> Self:
        """Create an empty table from a DDL schema string if it does not exist."""
        return self.start_with(self._table.spark.read.schema(schema_ddl).parquet())

    def write(self, df: DataFrame, version: int, deleted: Column | None = None) -> None:
        """Apply `df` at most once per `version`; rows where `deleted` is true are deletes."""
        if self._table.versions([version]):
            return
        is_deleted = lit(False) if deleted is None else deleted
        changes = df.withColumns({_DELETED: is_deleted, _VERSION: lit(version)})
        metadata = self._table.notes(version - 1) | {
            _CHANGES: changes.schema.jsonValue()
        }
        bucket_versions = metadata["buckets"]
        with self._table.new_version(version=version, notes=metadata) as folder:
            changed_buckets = self._store(changes, metadata, f"{folder}/{_CHANGES}")
            for bucket in changed_buckets:
                bucket_versions[bucket].append(version)
            if to_compact := [
                bucket
                for bucket in changed_buckets
                if len(bucket_versions[bucket]) > self._snapshot_every
            ]:
                snapshot = self._rows(
                    metadata, to_compact, uncommitted={version: folder}
                )
                self._store(snapshot, metadata, f"{folder}/{_WHOLE}")
                for bucket in to_compact:
                    bucket_versions[bucket] = [version]

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest.

        If `matching` is given, semi-join with it on the key columns it contains, which must include
        the first key. All other buckets are pruned without listing their files.
        """
        metadata = self._table.notes(version)
        if matching is None:
            return self._rows(metadata, range(len(metadata["buckets"])))
        matching_buckets = matching.select(self._bucket(metadata)).distinct().collect()
        return self._rows(metadata, [row[0] for row in matching_buckets], matching)

    def _bucket(self, metadata: dict) -> Column:
        return pmod(
            xxhash64(col(self._keys[0]).cast("string")), lit(len(metadata["buckets"]))
        )

    def _store(self, df: DataFrame, metadata: dict, path: str) -> list[int]:
        """Write `df` partitioned by bucket and return the IDs of the non-empty buckets."""
        bucketed = df.withColumn(_BUCKET, self._bucket(metadata)).hint(
            "rebalance", _BUCKET
        )
        bucketed.write.parquet(path, partitionBy=[_BUCKET])
        bucket_folders = Files(self._table.spark, path).glob(
            f"{glob_literal(path)}/{_BUCKET}=*"
        )
        return [int(folder.rpartition("=")[2]) for folder in bucket_folders]

    def _rows(
        self,
        metadata: dict,
        buckets: Sequence[int],
        matching: DataFrame | None = None,
        uncommitted: dict[int, str] | None = None,
    ) -> DataFrame:
        spark = self._table.spark
        bucket_versions = {bucket: metadata["buckets"][bucket] for bucket in buckets}
        folders = self._table.versions(set().union(*bucket_versions.values())) | (
            uncommitted or {}
        )
        fs = Files(spark, self._table.location)

        def read_buckets(subfolder: str, version_slice: slice) -> DataFrame:
            paths = [
                f"{folders[version]}/{subfolder}/{_BUCKET}={bucket}"
                for bucket, versions in bucket_versions.items()
                for version in versions[version_slice]
            ]
            reader = spark.read.schema(StructType.fromJson(metadata[subfolder]))
            df = reader.parquet(*map(glob_literal, filter(fs.exists, paths)))
            if matching is None:
                return df
            join_keys = [key for key in self._keys if key in matching.columns]
            return df.join(matching, join_keys, "semi").select(df["*"])

        snapshot = read_buckets(_WHOLE, slice(1))
        if all(len(versions) == 1 for versions in bucket_versions.values()):
            return snapshot
        order = self._order or [_VERSION]
        latest_changes = latest_per_key(
            read_buckets(_CHANGES, slice(1, None)), self._keys, order
        )
        return self._apply(snapshot, latest_changes.drop(_VERSION))

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return upsert_by_key(snapshot, changes, self._keys, _DELETED)


class PatchedTable(KeyedTable):
    """A keyed table whose batches partially update existing rows and never insert or delete.

    For each key, the patch that sorts last by the `order` columns wins, regardless of arrival
    order. A batch can therefore be written without reading the table, and the stream is stateless.
    If `order` is empty, the last write wins.
    """

    def __init__(
        self,
        table: VersionedTable,
        key: str,
        order: Sequence[str] = (),
        snapshot_every: int = 50,
    ):
        super().__init__(table, [key], snapshot_every)
        self._order = list(order)

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return update_by_key_unchecked(
            snapshot, changes.drop(_DELETED), *self._keys, order=self._order
        )
