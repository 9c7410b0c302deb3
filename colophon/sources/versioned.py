"""Versioned output tables with atomic commits.

Overwriting a folder in place deletes the old data and then exposes partial results. Instead, each
write goes to a staging folder and is committed with a marker file. Only then is it swapped with
the table folder, which therefore always holds one complete version that any tool can read::

    inproceedings/part-*.parquet                                    (version 1)
    _versions/inproceedings/_committed/commit=0000000000-5f1c09aa, commit=0000000001-b07e44d2
    _versions/inproceedings/commit=0000000000-5f1c09aa/part-*.parquet
    _versions/inproceedings/commit=0000000002-77d0c3e1/part-*.parquet  (uncommitted, never read)

Readers in this module resolve versions from the markers, so they also find a committed version
whose swap was interrupted. Nothing is ever deleted.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from posixpath import basename, dirname, join, relpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.sources.files import Files, glob_literal

COMMIT_COLUMN = "commit"
_HISTORY, _MARKERS = "_versions", "_committed"
_VERSION_METADATA_FILE = "_version.json"
# A marker with this suffix points to a shared marker that commits several tables atomically.
_TABLE_SET_SUFFIX = "-set"


def version_of(path: str) -> int:
    """Parse the version number from the path of a commit folder or marker."""
    return int(basename(path).removeprefix(f"{COMMIT_COLUMN}=").partition("-")[0])


class VersionedTable:
    """A table with numbered versions, the latest of which is published at `location`."""

    def __init__(self, spark: SparkSession, location: str, format: str = "parquet"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.format = format
        self._history = join(dirname(self.location), _HISTORY, basename(self.location))
        self._files = Files(spark, location)

    def versions(self, candidates: Iterable[int] | None = None) -> dict[int, str]:
        """Map committed versions to their staging folders, optionally limited to `candidates`."""
        pattern = (
            "*"
            if candidates is None
            else "{" + ",".join(f"{n:010d}" for n in candidates) + "}-*"
        )
        markers = self._files.glob(
            f"{glob_literal(self._history)}/{_MARKERS}/{COMMIT_COLUMN}={pattern}"
        )
        valid_markers = filter(self._is_valid, markers)
        return {
            version_of(marker): f"{self._history}/{basename(marker)}"
            for marker in valid_markers
        }

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def folder(self, version: int | None = None) -> str:
        """Return the current path of a version (the latest by default)."""
        versions = self.versions(None if version is None else [version])
        target_version = max(versions, default=0) if version is None else version
        if target_version not in versions:
            raise FileNotFoundError(
                f"{self.location} has no committed version {target_version}"
            )
        return (
            self.location
            if versions[target_version] == self._shown()
            else versions[target_version]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (the latest by default). Re-read it after another version is published."""
        folder = self.folder(version)
        schema = StructType.fromJson(self._description(folder)["schema"])
        return (
            self.spark.read.format(self.format)
            .schema(schema)
            .load(glob_literal(folder))
        )

    def notes(self, version: int | None = None) -> dict:
        """Return the custom metadata stored with a version (the latest by default)."""
        return self._description(self.folder(version))["notes"]

    @contextmanager
    def new_version(
        self,
        schema: StructType | None = None,
        version: int | None = None,
        notes: dict | None = None,
        seal: str = "",
    ) -> Iterator[str]:
        """Yield a new staging folder and commit it if the block exits without an error.

        `seal` is the optional path of a shared commit marker. If given, the commit takes effect
        only once that file exists. See also `show`.
        """
        version_number = self.next_version() if version is None else version
        commit_name = f"{COMMIT_COLUMN}={version_number:010d}-{uuid.uuid4().hex[:8]}{_TABLE_SET_SUFFIX if seal else ''}"
        yield f"{self._history}/{commit_name}"
        schema_json = None if schema is None else schema.jsonValue()
        metadata = json.dumps(
            {"name": commit_name, "schema": schema_json, "notes": notes or {}}
        )
        self._files.create(
            f"{self._history}/{commit_name}/{_VERSION_METADATA_FILE}", metadata
        )
        marker_content = seal and relpath(seal, self._history)
        self._files.create(f"{self._history}/{_MARKERS}/{commit_name}", marker_content)

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Commit and publish `df` as the table's next version, and return the stored rows.

        With an explicit `version` the write is idempotent, which makes restarts safe.
        """
        if version is None or not self.versions([version]):
            with self.new_version(df.schema, version, notes) as folder:
                df.write.save(folder, self.format, partitionBy=list(partition_by))
        self.show()
        return self.read(version)

    def show(self) -> None:
        """Publish the latest committed version by moving it to the table location."""
        latest_folder = self.folder()
        if latest_folder != self.location:
            self._withdraw()
            self._files.rename(latest_folder, self.location)

    @staticmethod
    @contextmanager
    def new_versions(
        tables: Sequence["VersionedTable"], schemas: Sequence[StructType]
    ) -> Iterator[list[str]]:
        """Yield a staging folder per table, commit all with one shared marker, then publish."""
        shared_marker = f"{dirname(tables[0]._history)}/_set-{uuid.uuid4().hex}"
        with ExitStack() as stack:
            contexts = (
                table.new_version(schema, seal=shared_marker)
                for table, schema in zip(tables, schemas)
            )
            yield list(map(stack.enter_context, contexts))
        tables[0]._files.create(shared_marker)
        # Unpublish all tables first, so even external readers never see old and new versions mixed.
        for table in tables:
            table._withdraw()
        for table in tables:
            table.show()

    def _withdraw(self) -> None:
        if history_folder := self._shown():
            self._files.rename(self.location, history_folder)

    def _shown(self) -> str | None:
        if not self._files.is_file(f"{self.location}/{_VERSION_METADATA_FILE}"):
            return None
        return f"{self._history}/{self._description(self.location)['name']}"

    def _is_valid(self, marker: str) -> bool:
        if not marker.endswith(_TABLE_SET_SUFFIX):
            return True
        return self._files.is_file(f"{self._history}/{self._files.read_text(marker)}")

    def _description(self, folder: str) -> dict:
        return json.loads(self._files.read_text(f"{folder}/{_VERSION_METADATA_FILE}"))
