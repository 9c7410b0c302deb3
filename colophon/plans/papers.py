"""Shared readers and base transformations for the bibliography jobs.

A *paper* is a record of either collection, keyed by `kind` and `_id`. A *credit* is one non-null
entry of an author list, so a name listed twice has two credits. An *authorship* is a distinct
(paper, author name) pair. Names are compared by exact match.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode_outer,
    size,
    struct,
)
from pyspark.sql.types import StructType

from colophon.functions.areas import AREA_RULE, NAMED_AREAS, UNKNOWN, AreaRule, area_of
from colophon.functions.lists import distinct_non_null
from colophon.functions.years import (
    DECADES,
    FIRST_YEAR,
    LAST_YEAR,
    decade_label,
    parse_year,
)
from colophon.operators.counting import count_where
from colophon.operators.unnest import explode_entries, explode_pairs
from colophon.sources.catalog import Source, as_catalog, read_table
from colophon.sources.parallel import run_concurrently
from colophon.sources.schemas import (
    ARTICLE,
    INPROCEEDINGS,
    VENUE_FIELD,
    require_columns,
)

PAPER_KEY = ["kind", "_id"]
AUTHOR_PAIR_KEY = ["author_a", "author_b"]

# Output placeholders for a rolled-up dimension in a subtotal and for a null in a key column.
ALL = "all"
NONE = "none"

# The table that combines both collections, partitioned by kind and decade.
UNIFIED_TABLE = "papers"
_UNIFIED_SCHEMA = (
    "kind string, _id string, year string, yr int, decade string, authors array<string>, "
    "venue string, title string, page_range string, area string"
)


class UnreadableYearError(ValueError):
    """Raised when a paper's year is neither null nor an integer. `args` is (kind, id, year)."""

    def __str__(self) -> str:
        return "year of {} {} is not an integer: {!r}".format(*self.args)


def assign_area(inproceedings: DataFrame, rule: AreaRule = AREA_RULE) -> DataFrame:
    """Derive each conference paper's `area` from `booktitle`, overwriting any existing value."""
    require_columns(inproceedings, ["_id", "booktitle"], "the conference collection")
    return inproceedings.withColumn("area", area_of(col("booktitle"), rule))


def get_paper_columns(collection: DataFrame, kind: str) -> dict[str, Column]:
    """Return the column expressions that map a collection to the unified paper schema.

    Missing optional fields are null, and `area` is always null for articles.
    """
    available_cols = set(collection.columns) - ({"area"} if kind == ARTICLE else set())

    def cast_to_string(field: str) -> Column:
        return expr(f"CAST({field if field in available_cols else 'NULL'} AS STRING)")

    yr = parse_year(col("year"))
    return {
        "kind": lit(kind),
        "_id": cast_to_string("_id"),
        "year": cast_to_string("year"),
        "yr": yr,
        "decade": decade_label(yr),
        "authors": col("authors"),
        "venue": cast_to_string(VENUE_FIELD[kind]),
        "title": cast_to_string("title"),
        "page_range": cast_to_string("page_range"),
        "area": cast_to_string("area"),
    }


def normalize_collection(collection: DataFrame, kind: str) -> DataFrame:
    """Project a collection to the unified schema, dropping extra fields to avoid name conflicts."""
    columns = get_paper_columns(collection, kind)
    return collection.select(*columns.values()).toDF(*columns)


def union_collections(articles: DataFrame, labelled: DataFrame) -> DataFrame:
    """Normalize both collections to the unified schema and union them."""
    require_columns(labelled, ["area"], "the conference collection")
    return normalize_collection(articles, ARTICLE).union(
        normalize_collection(labelled, INPROCEEDINGS)
    )


def read_labelled(
    spark: SparkSession, source: Source, areas: Sequence[str] = ()
) -> DataFrame:
    """Read labelled conference papers in their source schema, optionally filtered to `areas`."""
    collection = read_table(spark, source, INPROCEEDINGS)
    if as_catalog(source).stored_areas:
        require_columns(collection, ["area"], INPROCEEDINGS)
    elif areas and UNKNOWN not in areas:
        # A venue filter can be pushed down to the source; a filter on the derived area cannot.
        venues = [venue for area in areas for venue in AREA_RULE.get(area, ())]
        return assign_area(collection.filter(col("booktitle").isin(venues)))
    else:
        collection = assign_area(collection)
    return collection.filter(col("area").isin(*areas)) if areas else collection


def read_conference_papers(
    spark: SparkSession, source: Source, areas: Sequence[str] = ()
) -> DataFrame:
    """Return the output of `read_labelled` in the unified schema."""
    return normalize_collection(read_labelled(spark, source, areas), INPROCEEDINGS)


def read_journal_papers(spark: SparkSession, source: Source) -> DataFrame:
    """Read the journal collection in the unified schema."""
    return normalize_collection(read_table(spark, source, ARTICLE), ARTICLE)


def read_papers(spark: SparkSession, source: Source) -> DataFrame:
    """Read both collections as one labelled DataFrame in the unified schema."""
    if UNIFIED_TABLE in as_catalog(source).locations:
        schema = StructType.fromDDL(_UNIFIED_SCHEMA)
        return read_table(spark, source, UNIFIED_TABLE, {UNIFIED_TABLE: schema}).select(
            *schema.names
        )
    # Opening a table blocks on file listing and a footer read, so open both concurrently.
    readers = read_journal_papers, read_conference_papers
    journal, conference = run_concurrently(
        spark, [partial(reader, spark, source) for reader in readers]
    )
    return journal.union(conference)


def require_integer_years(papers: DataFrame) -> None:
    """Raise `UnreadableYearError` for the first paper, by kind and id, with an unparseable year."""
    invalid_papers = papers.filter(col("year").isNotNull() & col("yr").isNull())
    if first_invalid := invalid_papers.agg(F.min(struct(*PAPER_KEY, "year"))).first()[
        0
    ]:
        raise UnreadableYearError(*first_invalid)


def read_papers_with_year_check(spark: SparkSession, source: Source) -> DataFrame:
    """Read papers for a year-based report, validating years if the source sets `strict_years`."""
    papers = read_papers(spark, source)
    if as_catalog(source).strict_years:
        require_integer_years(papers)
    return papers


def filter_by_year_range(
    papers: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Filter to an inclusive year range, pruning the unified table's decade partitions."""
    decade_starts = range(FIRST_YEAR, LAST_YEAR, 10)
    decades = [
        label
        for start, label in zip(decade_starts, DECADES)
        if start_year - 10 < start <= end_year
    ]
    partition_filter = col("decade").isin(decades)
    if start_year < FIRST_YEAR or end_year > LAST_YEAR:
        partition_filter |= col("decade").isNull()
    return papers.filter(col("yr").between(start_year, end_year) & partition_filter)


def filter_in_reporting_period(papers: DataFrame) -> DataFrame:
    """Keep papers whose decade is within the reporting period."""
    return papers.filter(col("decade").isNotNull())


def filter_known_area(papers: DataFrame) -> DataFrame:
    """Keep papers in the reporting period whose area is neither null nor `Unknown`."""
    return filter_in_reporting_period(papers.filter(col("area") != UNKNOWN))


def filter_known_venue(papers: DataFrame) -> DataFrame:
    """Keep papers with a non-null venue (journal or conference)."""
    return papers.filter(col("venue").isNotNull())


def filter_coauthored(papers: DataFrame) -> DataFrame:
    """Keep papers whose author list has more than one entry."""
    return papers.filter(size("authors") > 1)


def explode_credits(papers: DataFrame) -> DataFrame:
    """Return one row per credit, with the name in `author` and the paper's other columns."""
    return explode_entries(papers, "authors", "author")


def explode_authorships(papers: DataFrame) -> DataFrame:
    """Return one row per paper and distinct author, with the name in `author`."""
    return explode_entries(papers, "authors", "author", distinct=True)


def explode_authorships_outer(papers: DataFrame) -> DataFrame:
    """Like `explode_authorships`, but keep one row with a null `author` for authorless papers.

    `stands_for_paper` is true on exactly one row per paper, so papers and authors can be counted
    in a single pass.
    """
    exploded_authors = posexplode_outer(distinct_non_null(col("authors"))).alias(
        "_place", "author"
    )
    return (
        papers.select("*", exploded_authors)
        .withColumn("stands_for_paper", coalesce("_place", lit(0)) == 0)
        .drop("authors", "_place")
    )


def get_author_teams(papers: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return the deduplicated `authors` array and `extra_cols` of each co-authored paper."""
    return filter_coauthored(papers).select(
        distinct_non_null(col("authors")).alias("authors"), *extra_cols
    )


def build_coauthor_pairs(
    papers: DataFrame, *extra_cols: str | Column, copies: str | None = None
) -> DataFrame:
    """Return each paper's co-author pairs, ordered as `author_a < author_b`, with `extra_cols`.

    One row may represent several papers. If given, `copies` names the column holding that count.
    """
    return explode_pairs(
        get_author_teams(papers, *extra_cols), "authors", *AUTHOR_PAIR_KEY, copies
    )


def pivot_area_counts(
    df: DataFrame, keys: Sequence[str], areas: Sequence[str] = NAMED_AREAS
) -> DataFrame:
    """Count rows per key, with one column for each of `areas`. Other areas are excluded."""
    area = col("area")
    return count_where(
        df.filter(area.isin(*areas)), keys, {name: area == name for name in areas}
    )


def count_nonzero_areas(areas: Sequence[str] = NAMED_AREAS) -> Column:
    """Return the number of areas with a nonzero count in a row of `pivot_area_counts`."""
    return sum((col(f"`{area}`") > 0).cast("int") for area in areas)
