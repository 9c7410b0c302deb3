"""Recurring co-author teams, found by closed frequent itemset mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from colophon.functions.lists import distinct_non_null
from colophon.operators.closed_sets import mine_closed_itemsets
from colophon.operators.counting import sum_by
from colophon.operators.ordering import with_ordered_ids
from colophon.operators.skew import lookup_join
from colophon.plans.papers import read_papers
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize


def _aggregate_author_sets(papers: DataFrame, min_members: int) -> DataFrame:
    """Return each distinct author set with an ID (`list`), paper count (`weight`) and year range."""
    year = when(col("decade").isNotNull(), col("yr"))
    return materialize(
        papers.withColumn("authors", sort_array(distinct_non_null(col("authors"))))
        .filter(size("authors") >= min_members)
        .groupBy("authors")
        .agg(
            count("*").alias("weight"),
            F.min(year).alias("low"),
            F.max(year).alias("high"),
        )
        .sortWithinPartitions("authors")
        .withColumn("list", monotonically_increasing_id())
    )


def recurring_teams(
    papers: DataFrame, min_members: int = 3, min_papers: int = 3
) -> DataFrame:
    """Find closed sets of at least `min_members` authors with at least `min_papers` joint papers.

    A set is closed if no other author appears on all of its papers, so a team of a hundred yields
    one row rather than one per subset. Teams may overlap or contain each other. Papers from any
    year are counted, but `first_year` and `last_year` only consider papers in the reporting period
    and are null if there are none.
    """
    author_sets = _aggregate_author_sets(papers, min_members)
    exploded = author_sets.withColumn("author", explode("authors")).drop("authors")
    frequent_authors = sum_by(exploded, ["author"], ["weight"]).filter(
        col("weight") >= min_papers
    )
    author_ids = with_ordered_ids(frequent_authors, "weight", "author").drop("weight")
    transaction_items = materialize(
        lookup_join(exploded, author_ids, ["author"]).drop("author")
    )
    team_members = materialize(
        mine_closed_itemsets(transaction_items, min_members, min_papers)
    )
    return (
        lookup_join(team_members, author_ids, ["id"])
        .groupBy("path", "weight", "low", "high")
        .agg(sort_array(collect_list("author")).alias("names"))
        .select(array_join("names", "|"), size("names"), "weight", "low", "high")
        .toDF("members", "n_members", "n_papers", "first_year", "last_year")
    )


@frees_scratch
def run_recurring_teams(
    spark: SparkSession, source: Source, min_members: int = 3, min_papers: int = 3
) -> DataFrame:
    """Find the groups of authors who publish together repeatedly, with their active years."""
    return recurring_teams(read_papers(spark, source), min_members, min_papers)
