"""Journal and conference analytics: profiles, growth, similarity and spelling variants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from colophon.functions.areas import AREA_RULE, UNKNOWN, AreaRule, area_of
from colophon.functions.text import lead_word
from colophon.functions.years import LAST_YEAR, in_reporting_period
from colophon.operators.counting import count_by
from colophon.operators.ranking import top_k_per_group
from colophon.operators.sizing import partition_count_by_rows
from colophon.operators.unnest import symmetrize_pairs
from colophon.plans.papers import (
    explode_authorships_outer,
    explode_credits,
    read_conference_papers,
    read_papers,
    filter_known_venue,
)
from colophon.sources.catalog import Source, read_table
from colophon.sources.schemas import INPROCEEDINGS
from colophon.sources.scratch import frees_scratch, materialize

# Per-task targets: distinct venue pairs held in memory, and total pairs processed.
_PAIRS_PER_BAND = 500_000
_PAIRS_PER_TASK = 20_000_000


def build_venue_profiles(papers: DataFrame) -> DataFrame:
    """Compute each venue's paper count, year range, total and returning authors, and top author."""
    year = when(in_reporting_period(col("yr")), col("yr"))
    has_author = col("author").isNotNull()
    author_stats = (
        explode_authorships_outer(filter_known_venue(papers).withColumn("yr", year))
        .groupBy("kind", "venue", "author")
        .agg(
            count("*").alias("n_written"),
            count_if("stands_for_paper").alias("n_papers"),
            F.min("yr").alias("first_year"),
            F.max("yr").alias("last_year"),
        )
    )
    top_author = F.min(when(has_author, struct(-col("n_written"), "author")))
    return author_stats.groupBy("kind", "venue").agg(
        F.sum("n_papers").alias("n_papers"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        count("author").alias("n_authors"),
        count_if(has_author & (col("n_written") > 1)).alias("n_returning"),
        top_author["author"].alias("top_author"),
    )


@frees_scratch
def run_venue_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every journal and conference."""
    return build_venue_profiles(read_papers(spark, source))


def compute_venue_overlaps(papers: DataFrame) -> DataFrame:
    """Count the shared authors of each (`venue`, `related`) pair, and each side's total authors.

    An author's venue set is bounded by the number of venues, regardless of their paper count.
    Authors with the same set are pre-aggregated before it is exploded into pairs. Venues are
    hashed into *bands*, and each task counts the pairs of a single band, which is sized so that
    its distinct pairs fit in the task's memory.
    """
    venue_sets = materialize(
        explode_credits(filter_known_venue(papers))
        .groupBy("author")
        .agg(sort_array(collect_set("venue")).alias("venues"))
        .groupBy("venues")
        .agg(count("*").alias("n_authors"))
    )
    author_counts = materialize(
        venue_sets.select(explode("venues").alias("venue"), "n_authors")
        .groupBy("venue")
        .agg(F.sum("n_authors"))
    )
    set_size = size("venues")
    n_pairs = (
        venue_sets.agg(F.sum(set_size.cast("long") * (set_size - 1))).first()[0] or 0
    )
    n_bands = min(n_pairs, author_counts.count() ** 2) // (2 * _PAIRS_PER_BAND) + 1
    partitions_per_band = -(
        -partition_count_by_rows(venue_sets, n_pairs // 2, _PAIRS_PER_TASK) // n_bands
    )

    def hash_to_band(venue: Column) -> Column:
        return pmod(F.hash(venue), lit(n_bands))

    partition_id = col("band") * partitions_per_band + pmod(
        F.hash("venues"), lit(partitions_per_band)
    )
    overlaps = (
        venue_sets.withColumn(
            "band", transform(F.slice("venues", 1, set_size - 1), hash_to_band)
        )
        .withColumn("band", explode(array_distinct("band")))
        .repartitionById(n_bands * partitions_per_band, partition_id)
        .select("*", posexplode("venues").alias("place", "venue"))
        .filter(hash_to_band(col("venue")) == col("band"))
        .withColumn("related", explode(F.slice("venues", col("place") + 2, set_size)))
        .groupBy("venue", "related")
        .agg(F.sum("n_authors").alias("n_shared"))
    )
    return (
        symmetrize_pairs(overlaps, "venue", "related")
        .join(author_counts.toDF("related", "n_related"), "related")
        .join(author_counts.toDF("venue", "n_venue"), "venue")
    )


def related_venues(papers: DataFrame, k: int = 5) -> DataFrame:
    """Return each venue's top `k` related venues by Jaccard similarity of their author sets."""
    union_size = col("n_venue") + col("n_related") - col("n_shared")
    scored = compute_venue_overlaps(papers).withColumn(
        "jaccard", col("n_shared") / union_size
    )
    most_similar = top_k_per_group(scored, ["venue"], [desc("jaccard"), "related"], k)
    return most_similar.select("venue", "rank", "related", "n_shared", "jaccard")


@frees_scratch
def run_related_venues(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Find each conference's most similar conferences by author overlap."""
    return related_venues(read_conference_papers(spark, source), k)


def find_unmatched_venue_variants(
    inproceedings: DataFrame, rule: AreaRule = AREA_RULE
) -> DataFrame:
    """Find booktitles that `rule` labels Unknown but that share a leading word with its venues."""
    booktitle = col("booktitle")
    known_venues = lit([venue for venues in rule.values() for venue in venues])
    candidates = F.filter(
        known_venues, lambda venue: lead_word(venue) == lead_word(booktitle)
    )
    unlabelled = inproceedings.filter(area_of(booktitle, rule) == UNKNOWN)
    return (
        count_by(unlabelled, ["booktitle"], "n_papers")
        .withColumn("suggested_venue", explode(F.slice(candidates, 1, 1)))
        .withColumn("suggested_area", area_of(col("suggested_venue"), rule))
        .select(booktitle, "suggested_venue", "suggested_area", "n_papers")
    )


@frees_scratch
def run_missed_venue_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Find booktitles that resemble a venue in the area rule but do not match it exactly."""
    return find_unmatched_venue_variants(read_table(spark, source, INPROCEEDINGS))


def fit_venue_growth(papers: DataFrame, min_years: int = 5) -> DataFrame:
    """Estimate each venue's yearly growth factor and forecast the year after the reporting period.

    The model is a least-squares regression of log paper count on year, over active years only.
    """
    forecast_year = LAST_YEAR + 1
    yearly_counts = count_by(filter_known_venue(papers), ["kind", "venue", "yr"], "n")
    # Years are relative to the forecast year, so the intercept is the log of the forecast.
    regression_cols = log("n"), col("yr") - forecast_year
    return (
        yearly_counts.filter(in_reporting_period(col("yr")))
        .groupBy("kind", "venue")
        .agg(
            count("*").cast("int").alias("n_years"),
            exp(regr_slope(*regression_cols)).alias("growth_factor"),
            exp(regr_intercept(*regression_cols)).alias(f"forecast_{forecast_year}"),
        )
        .filter(col("n_years") >= min_years)
    )


@frees_scratch
def run_fit_venue_growth(
    spark: SparkSession, source: Source, min_years: int = 5
) -> DataFrame:
    """Fit exponential growth to each venue's yearly output and forecast the next year."""
    return fit_venue_growth(read_papers(spark, source), min_years)
