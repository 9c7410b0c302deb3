"""Publication trends: yearly output, subtotals for dashboards and team sizes."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    sort_array,
    transform,
    try_divide,
    when,
)

from colophon.functions.areas import ALL_AREAS
from colophon.functions.lists import author_list, distinct_non_null
from colophon.functions.years import FIRST_YEAR, LAST_YEAR
from colophon.operators.counting import count_by, count_over_domain, build_domain_grid
from colophon.plans.papers import (
    ALL,
    NONE,
    PAPER_KEY,
    filter_coauthored,
    explode_credits,
    filter_in_reporting_period,
    filter_by_year_range,
    read_conference_papers,
    read_papers,
)
from colophon.sources.catalog import Source


def compute_area_yearly_trend(papers: DataFrame) -> DataFrame:
    """Count papers per area and year, zero-filled, with running total, five-year mean and share."""
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    area_window = Window.partitionBy("area").orderBy("yr")
    return count_over_domain(
        papers, {"area": ALL_AREAS, "yr": years}, "n_papers"
    ).withColumns(
        {
            "running_total": F.sum("n_papers").over(area_window),
            "mean_5y": avg("n_papers").over(
                area_window.rowsBetween(-4, Window.currentRow)
            ),
            "share": try_divide(
                "n_papers", F.sum("n_papers").over(Window.partitionBy("yr"))
            ),
        }
    )


def run_area_yearly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count papers per area and year, with running total, five-year mean and share of the year."""
    return compute_area_yearly_trend(read_conference_papers(spark, source))


def build_paper_count_cube(papers: DataFrame) -> DataFrame:
    """Count papers and distinct authors by kind, area and decade, with all subtotals.

    `none` marks a missing value and `all` marks a subtotal over that dimension. `DataFrame.cube`
    would shuffle every author name once per grouping set. Instead, authors with the same set of
    cube cells are pre-aggregated, and only those sets are rolled up.
    """
    dimensions = ["kind", "area", "decade"]
    paper_cells = papers.fillna(NONE, dimensions).select(
        "authors", array(*dimensions).alias("cell")
    )
    paper_counts = paper_cells.groupBy(array("cell").alias("cells")).count()
    author_counts = (
        explode_credits(paper_cells)
        .groupBy("author")
        .agg(sort_array(collect_set("cell")).alias("cells"))
        .groupBy("cells")
        .count()
    )

    def expand_grouping_sets(cell: Column) -> Column:
        choices = [(cell[i], lit(ALL)) for i in range(len(dimensions))]
        return array(*(array(*choice) for choice in product(*choices)))

    cube_cell = explode(
        array_distinct(flatten(transform("cells", expand_grouping_sets)))
    )
    counts = (
        paper_counts.toDF("cells", "n_papers")
        .unionByName(author_counts.toDF("cells", "n_authors"), allowMissingColumns=True)
        .withColumn("cell", cube_cell)
        .withColumns({name: col("cell")[i] for i, name in enumerate(dimensions)})
    )
    grand_total = build_domain_grid(
        papers.sparkSession, dict.fromkeys(dimensions, [ALL])
    )
    return (
        counts.unionByName(grand_total, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(F.sum("n_papers").alias("n_papers"), F.sum("n_authors").alias("n_authors"))
        .fillna(0)
    )


def run_paper_count_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count papers and distinct authors by kind, area and decade, with all subtotals."""
    return build_paper_count_cube(read_papers(spark, source))


def compute_team_size_by_decade(papers: DataFrame) -> DataFrame:
    """Summarise distinct authors per paper, with exact quantiles computed from a histogram."""
    group_keys = ["kind", "decade"]
    size, n = col("size"), col("n")
    team_sizes = filter_in_reporting_period(papers).withColumn(
        "size", F.size(distinct_non_null(col("authors")))
    )
    group_window = Window.partitionBy(*group_keys)
    histogram = count_by(
        team_sizes.filter(size > 0), [*group_keys, "size"], "n"
    ).withColumns(
        {
            "n_papers": F.sum(n).over(group_window),
            "up_to_size": F.sum(n).over(group_window.orderBy(size)),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(when(col("up_to_size") * 100 >= col("n_papers") * percent, size))

    return histogram.groupBy(*group_keys, "n_papers").agg(
        (F.sum(when(size == 1, n).otherwise(0)) / F.sum(n)).alias("solo_share"),
        (F.sum(size * n) / F.sum(n)).alias("mean_size"),
        quantile(50).alias("median_size"),
        quantile(90).alias("p90_size"),
        F.max(size).alias("max_size"),
    )


def run_team_size_by_decade(spark: SparkSession, source: Source) -> DataFrame:
    """Compute team size statistics per decade for journals and conferences."""
    return compute_team_size_by_decade(read_papers(spark, source))


def filter_coauthored_in_year_range(
    papers: DataFrame, first: int, last: int
) -> DataFrame:
    """Return papers from years `first` to `last` whose author list has more than one entry."""
    filtered = filter_by_year_range(filter_coauthored(papers), first, last)
    return filtered.select(*PAPER_KEY, "yr", "venue", "title", author_list())


def run_team_papers_in_year_range(
    spark: SparkSession, source: Source, first: int = 2010, last: int = 2019
) -> DataFrame:
    """Extract the co-authored papers in an inclusive year range."""
    return filter_coauthored_in_year_range(read_papers(spark, source), first, last)
