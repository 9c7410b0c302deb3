"""Schemas and reader for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.sources.catalog import Source, read_table

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(
    spark: SparkSession, source: Source, table: str = "documents"
) -> DataFrame:
    """Read a full table, which must contain at least the columns listed in `TABLE_SCHEMAS`."""
    return read_table(
        spark, source, table, {table: StructType.fromDDL(TABLE_SCHEMAS[table])}
    )
