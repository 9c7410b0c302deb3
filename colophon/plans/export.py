"""Load a raw JSON Lines export from a document store, quarantining invalid lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from colophon.functions.json_lines import (
    field,
    is_blank,
    is_string_array,
    json_type,
    parse_object,
    get_string_value,
    get_string_or_integer_field,
)
from colophon.functions.lists import author_list
from colophon.operators.ordering import with_ordered_ids
from colophon.operators.skew import lookup_join, with_group_totals
from colophon.plans.papers import PAPER_KEY, normalize_collection
from colophon.sources.catalog import Source, as_catalog, read_table
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS, KINDS, SCHEMAS
from colophon.sources.scratch import frees_scratch, materialize

EXPORT_TABLE = "paper_export"


def read_export(spark: SparkSession, source: Source) -> DataFrame:
    """Read the export with its declared schema: `line_id`, `kind` and `raw_line`.

    With the `text` format, the export is a directory of JSON Lines files partitioned into
    `kind=article` and `kind=inproceedings`. Lines are numbered by file path, then position.
    """
    catalog = as_catalog(source)
    if catalog.format != "text":
        return read_table(spark, catalog, EXPORT_TABLE).to(SCHEMAS[EXPORT_TABLE])
    reader = spark.read.options(**catalog.options).schema("value string, kind string")
    lines = reader.text(catalog.location(EXPORT_TABLE)).select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    numbered = with_ordered_ids(lines, "file_path", "file_block_start", "place")
    return numbered.select("id", "kind", "value").toDF(*SCHEMAS[EXPORT_TABLE].names)


def _with_parsed_json(export: DataFrame) -> DataFrame:
    return export.withColumn("document", parse_object(col("raw_line")))


def _extract_record_id(document: Column) -> Column:
    return coalesce(
        get_string_value(field(document, "_id")),
        get_string_value(field(document, "_id", "$oid")),
    )


def find_line_errors(export: DataFrame) -> DataFrame:
    """Return the `line_id` of each rejected line with the first `reason` that applies.

    If several valid lines share a record key, the last is kept and the rest are `superseded`.
    Deduplication uses only ids, so the raw text of a hot key is never shuffled to one partition.
    """
    document = col("document")
    authors = field(document, "authors")
    reason = (
        when(~col("kind").isin(*KINDS), "unknown_kind")
        .when(is_blank(col("raw_line")), "blank")
        .when(document.isNull(), "malformed")
        .when(col("_id").isNull(), "no_id")
        .when((json_type(authors) != "null") & ~is_string_array(authors), "bad_authors")
    )
    validation_results = materialize(
        _with_parsed_json(export)
        .withColumn("_id", _extract_record_id(document))
        .select("line_id", *PAPER_KEY, reason.alias("reason"))
    )
    valid_lines = validation_results.filter(col("reason").isNull())
    duplicate_keys = (
        valid_lines.groupBy(*PAPER_KEY)
        .agg(F.max("line_id").alias("last_line"), count("*").alias("n_lines"))
        .filter(col("n_lines") > 1)
    )
    superseded = (
        lookup_join(valid_lines, duplicate_keys, PAPER_KEY)
        .filter(col("line_id") < col("last_line"))
        .select("line_id", lit("superseded").alias("reason"))
    )
    return (
        validation_results.filter(col("reason").isNotNull())
        .select("line_id", "reason")
        .union(superseded)
    )


def get_rejected_lines(export: DataFrame, line_errors: DataFrame) -> DataFrame:
    """Return the lines flagged by `find_line_errors`, with their raw text for repair."""
    return export.join(line_errors, "line_id").select(
        "line_id", "kind", "reason", "raw_line"
    )


def parse_valid_records(
    export: DataFrame, line_errors: DataFrame, kind: str
) -> DataFrame:
    """Parse the valid lines of one collection into records with its declared schema."""
    document = col("document")
    schema = SCHEMAS[kind]
    columns = {
        name: get_string_or_integer_field(document, col("raw_line"), name)
        for name in schema.names
    }
    columns["_id"] = _extract_record_id(document)
    columns["authors"] = field(document, "authors").try_cast(schema["authors"].dataType)
    valid_lines = export.filter(col("kind") == kind).join(
        line_errors, "line_id", "anti"
    )
    return _with_parsed_json(valid_lines).select(
        *(column.alias(name) for name, column in columns.items())
    )


@frees_scratch
def run_load_paper_export(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Load a JSON Lines export into the two typed collections and quarantine rejected lines."""
    job_output = Output(spark, output, source)
    export = read_export(spark, source)
    line_errors = materialize(find_line_errors(export))
    tables = {kind: parse_valid_records(export, line_errors, kind) for kind in KINDS}
    published = job_output.publish_together(
        {**tables, "quarantine": get_rejected_lines(export, line_errors)}
    )
    return (
        normalize_collection(published[ARTICLE], ARTICLE)
        .unionByName(normalize_collection(published[INPROCEEDINGS], INPROCEEDINGS))
        .select(*PAPER_KEY, "year", author_list(), "venue", "title", "page_range")
    )


@frees_scratch
def run_quarantine_export_lines(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write invalid and superseded export lines to the quarantine table, with the reason."""
    table = Output(spark, output, source).table("quarantine")
    export = read_export(spark, source)
    return table.publish(get_rejected_lines(export, find_line_errors(export)))


def profile_export_fields(export: DataFrame) -> DataFrame:
    """Count well-formed lines by kind, top-level field and JSON type."""
    entries = export.sparkSession.tvf.variant_explode_outer(col("document").outer())
    # Count each line once, using its first entry or the null entry of an empty object.
    is_first_entry = col("document").isNotNull() & (coalesce("pos", lit(0)) == 0)
    field_counts = (
        _with_parsed_json(export)
        .lateralJoin(entries)
        .groupBy(
            "kind",
            col("key").alias("field"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(count("*").alias("n_lines"), count_if(is_first_entry).alias("n_first"))
    )
    with_totals = with_group_totals(
        materialize(field_counts), ["kind"], n_of_kind=F.sum("n_first")
    )
    share = (col("n_lines") / col("n_of_kind")).alias("share")
    return with_totals.filter(col("field").isNotNull()).select(
        "kind", "field", "json_type", "n_lines", share
    )


@frees_scratch
def run_export_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the fields and value types in the schemaless records of an export."""
    return profile_export_fields(read_export(spark, source))
