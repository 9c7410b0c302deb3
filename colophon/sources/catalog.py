"""Input table locations, with batch and streaming readers."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.sources.files import Files, glob_literal
from colophon.sources.keyed import KeyedTable
from colophon.sources.schemas import SCHEMAS, check_schema
from colophon.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Catalog:
    """A job's input configuration. By default, table `NAME` is read from `folder/NAME.format`.

    Attributes:
        folder: The folder that contains the tables.
        format: Any format that Spark can read.
        options: Reader options, such as `maxFilesPerTrigger` for streams.
        locations: Per-table location overrides, such as a table published by an earlier job. If it
            includes the unified table `papers`, jobs that use both collections read that instead.
        location_option: The reader option that specifies a table's location. Database connectors
            use options such as `collection` or `dbtable` rather than `path`.
        stored_areas: Use the `area` stored with the conference papers, e.g. after corrections,
            instead of labelling them with the built-in rule.
        strict_years: Make the standard reports that parse years fail on an unparseable value
            instead of treating it as missing.
    """

    folder: str = "."
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    locations: Mapping[str, str] = field(default_factory=dict)
    location_option: str = "path"
    stored_areas: bool = False
    strict_years: bool = False

    @property
    def holds_files(self) -> bool:
        return self.location_option == "path"

    def location(self, table: str) -> str:
        return self.locations.get(
            table, f"{self.folder.rstrip('/')}/{table}.{self.format}"
        )


Source = str | os.PathLike | Catalog


def as_catalog(source: Source) -> Catalog:
    """Convert `source` to a `Catalog`, treating a plain path as a folder of Parquet tables."""
    return source if isinstance(source, Catalog) else Catalog(os.fspath(source))


def read_table(
    spark: SparkSession,
    source: Source,
    table: str,
    schemas: Mapping[str, StructType] = SCHEMAS,
) -> DataFrame:
    """Read all rows and columns of an input table and validate it against `schemas`."""
    df = _load_table(spark, as_catalog(source), table, schemas[table])
    check_schema(df, table, schemas[table])
    return df


def stream_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Stream a log table with its declared schema, from an append-only folder or a single file."""
    catalog = as_catalog(source)
    location = catalog.location(table)
    if Files(spark, location).is_file(location):
        # The streaming file source only accepts folders and glob patterns.
        location = f"{glob_literal(location[:-1])}[{location[-1]}]"
    reader = spark.readStream.format(catalog.format).options(**catalog.options)
    return reader.schema(SCHEMAS[table]).load(location)


def write_updates(updates: DataFrame, source: Source, table: str) -> None:
    """Write partial updates (key and changed fields) to the database that `table` was read from.

    The catalog's options must make the connector update by key, which also makes retries
    idempotent.
    """
    catalog = as_catalog(source)
    if catalog.holds_files:
        raise ValueError(
            "files cannot be updated in place; use the table in the output folder"
        )
    writer = updates.write.format(catalog.format).options(**catalog.options)
    writer.option(catalog.location_option, catalog.location(table)).mode(
        "append"
    ).save()


def _load_table(
    spark: SparkSession, catalog: Catalog, table: str, declared_schema: StructType
) -> DataFrame:
    location = catalog.location(table)
    if catalog.holds_files:
        versioned_table = VersionedTable(spark, location, catalog.format)
        if versioned_table.versions():
            return (KeyedTable.found_in(versioned_table) or versioned_table).read()
    reader = spark.read.format(catalog.format).options(**catalog.options)
    reader = reader.option(catalog.location_option, location)
    if catalog.format != "json":
        return reader.load()
    # Known fields use their declared types. Extra fields are inferred so a write-back keeps them.
    if "mode" not in catalog.options:
        reader = reader.option("mode", "FAILFAST")
    extra_fields = [
        f for f in reader.load().schema if f.name not in declared_schema.names
    ]
    return reader.schema(StructType([*declared_schema, *extra_fields])).load()
