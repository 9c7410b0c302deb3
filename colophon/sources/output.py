"""Manage a job's output folder and publish tables to it."""

import os
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from colophon.sources.catalog import Source, as_catalog
from colophon.sources.files import Files
from colophon.sources.parallel import run_concurrently
from colophon.sources.schemas import SCHEMAS
from colophon.sources.scratch import get_shared_folder
from colophon.sources.versioned import VersionedTable

Destination = str | os.PathLike | None


class OutputLocationError(ValueError):
    """Raised when a job's output folder overlaps one of its input locations."""


class Output:
    """A job's output folder. Defaults to a new folder under the shared folder."""

    def __init__(self, spark: SparkSession, folder: Destination, source: Source):
        self.spark = spark
        if folder is None:
            self.folder = (
                f"{get_shared_folder(spark)}/colophon-output-{uuid.uuid4().hex}"
            )
        else:
            self.folder = os.fspath(folder).rstrip("/")
            self._refuse_overlap(source)

    def table(self, name: str, format: str = "parquet") -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", format)

    def publish_together(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and commit them atomically."""
        tables = list(map(self.table, dfs))
        schemas = [df.schema for df in dfs.values()]
        with VersionedTable.new_versions(tables, schemas) as folders:
            writes = [
                partial(df.write.parquet, path)
                for df, path in zip(dfs.values(), folders)
            ]
            run_concurrently(self.spark, writes)
        return {name: table.read() for name, table in zip(dfs, tables)}

    def _refuse_overlap(self, source: Source) -> None:
        catalog = as_catalog(source)
        if not catalog.holds_files:
            return
        output_prefix = self._as_prefix(self.folder)
        for location in map(catalog.location, {*SCHEMAS, *catalog.locations}):
            input_prefix = self._as_prefix(location)
            overlaps = input_prefix.startswith(
                output_prefix
            ) or output_prefix.startswith(input_prefix)
            if overlaps and Files(self.spark, location).glob(location):
                raise OutputLocationError(
                    f"output {self.folder} overlaps the input {location}"
                )

    def _as_prefix(self, path: str) -> str:
        return Files(self.spark, path).qualified(path) + "/"
