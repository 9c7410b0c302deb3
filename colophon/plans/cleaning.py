"""Apply data quality fixes: deduplicate papers and map author aliases to canonical names."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform,
)

from colophon.functions.lists import author_list
from colophon.operators.skew import lookup_join
from colophon.plans.aliases import resolve_author_aliases
from colophon.plans.papers import normalize_collection, explode_authorships
from colophon.plans.quality import double_entered_papers
from colophon.sources.catalog import Source, read_table
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import KINDS
from colophon.sources.scratch import frees_scratch, materialize


def rename_authors(collection: DataFrame, renames: DataFrame) -> DataFrame:
    """Replace each `author` in `renames` with its `canonical` name, keeping list order and length."""
    affected = lookup_join(
        explode_authorships(collection).select("_id", "author"), renames, ["author"]
    )
    rename_map = map_from_entries(collect_list(struct("author", "canonical")))
    renames_by_paper = affected.groupBy("_id").agg(rename_map.alias("_renames"))
    renamed_authors = transform(
        "authors", lambda name: coalesce(col("_renames")[name], name)
    )
    joined = collection.join(renames_by_paper, "_id", "left")
    return joined.withColumn("authors", renamed_authors).drop("_renames")


def clean_collections(
    collections: Mapping[str, DataFrame], alias_claims: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the cleaned collections by kind and the duplicates from `double_entered_papers`.

    Duplicates and canonical names are both computed from the original, uncleaned collections.
    """
    papers = reduce(
        DataFrame.union,
        (normalize_collection(df, kind) for kind, df in collections.items()),
    )
    duplicates = materialize(double_entered_papers(papers))
    canonical_names = resolve_author_aliases(papers, alias_claims).select(
        "author", "canonical"
    )
    renames = materialize(canonical_names.filter(col("author") != col("canonical")))

    def clean_collection(kind: str) -> DataFrame:
        to_drop = duplicates.filter(
            (col("kind") == kind) & (col("_id") != col("kept_id"))
        )
        return rename_authors(collections[kind], renames).join(to_drop, "_id", "anti")

    return {kind: clean_collection(kind) for kind in collections}, duplicates


@frees_scratch
def run_clean_collections(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write both collections with duplicates removed and author names canonicalized.

    The record with the smallest key in each duplicate group is kept. The output collections can
    be used as input to any other job.
    """
    job_output = Output(spark, output, source)
    collections = {kind: read_table(spark, source, kind) for kind in KINDS}
    cleaned, _ = clean_collections(
        collections, read_table(spark, source, "author_aliases")
    )
    published = job_output.publish_together(cleaned)
    articles, conference_papers = (
        published[kind].select(lit(kind).alias("kind"), "_id", author_list())
        for kind in KINDS
    )
    return articles.union(conference_papers)
