"""Data quality checks for records that would break, be excluded from or distort the reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    exists,
    explode,
    floor,
    isnull,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from colophon.functions.lists import distinct_non_null
from colophon.functions.text import has_word, name_key, title_key
from colophon.functions.years import in_reporting_period, parse_year
from colophon.operators.counting import count_by
from colophon.operators.sizing import broadcast_if_few
from colophon.operators.skew import lookup_join
from colophon.plans.papers import (
    PAPER_KEY,
    normalize_collection,
    explode_authorships,
    explode_credits,
    read_papers,
)
from colophon.sources.catalog import Source, read_table
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import ARTICLE, KINDS, VENUE_FIELD, require_columns
from colophon.sources.scratch import frees_scratch, materialize


def _fatal_defect_checks() -> dict[str, Column]:
    """Return the checks for defects that make a record invalid."""
    year, authors = col("year"), col("authors")
    return {
        "year_not_integer": year.isNotNull() & parse_year(year).isNull(),
        "authors_null": authors.isNull(),
        "author_null": exists(authors, isnull),
    }


def _minor_defect_checks() -> dict[str, Column]:
    """Return the checks for defects that silently exclude or double-count a record in a report."""
    year, authors = col("year"), col("authors")
    return {
        "year_null": year.isNull(),
        "year_out_of_range": ~in_reporting_period(parse_year(year)),
        "authors_empty": size(authors) == 0,
        "author_repeated": size(distinct_non_null(authors))
        < size(array_compact(authors)),
        "venue_null": col("venue").isNull(),
    }


def _collect_defect_names(checks: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )


def find_defects(papers: DataFrame) -> DataFrame:
    """Return one row per paper and defect, with a `fatal` flag."""
    fatal_checks = _fatal_defect_checks()
    defect = explode(
        _collect_defect_names(fatal_checks | _minor_defect_checks())
    ).alias("defect")
    return papers.select(*PAPER_KEY, defect).withColumn(
        "fatal", col("defect").isin(*fatal_checks)
    )


@frees_scratch
def run_validate_collections(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """List all defects, quarantine records with a fatal defect and write the rest unchanged."""
    job_output = Output(spark, output, source)
    has_fatal_defect = size(_collect_defect_names(_fatal_defect_checks())) > 0
    tables, defects = {}, []
    for kind in KINDS:
        collection = read_table(spark, source, kind)
        require_columns(collection, [VENUE_FIELD[kind]], kind)
        tables[kind] = collection.filter(~has_fatal_defect)
        tables[f"quarantine/{kind}"] = collection.filter(has_fatal_defect)
        defects.append(find_defects(normalize_collection(collection, kind)))
    tables["defects"] = defects[0].unionByName(defects[1])
    return job_output.publish_together(tables)["defects"]


def double_entered_papers(papers: DataFrame) -> DataFrame:
    """Find duplicate papers: records in the same collection that differ only in their key.

    Each row has `kept_id`, the smallest key in its duplicate group, and `n_copies`. Papers without
    a title or without authors are skipped because they cannot be matched reliably.
    """
    # Shuffle a SHA-256 digest of each paper instead of its full content.
    content_cols = ["kind", "year", "venue", "title", "page_range", "authors"]
    content = to_json(struct(*content_cols))
    is_comparable = (col("title") != "") & (size(distinct_non_null(col("authors"))) > 0)
    hashed = papers.filter(is_comparable).withColumn("mark", xxhash64(*content_cols))
    # Prefilter on a 64-bit hash to eliminate most papers before shuffling any keys or digests.
    duplicate_hashes = materialize(
        count_by(hashed, ["mark"], "n").filter(col("n") > 1).drop("n")
    )
    with_digest = hashed.select(
        *PAPER_KEY, "mark", unhex(sha2(content, 256)).alias("digest")
    )
    candidates = with_digest.join(
        broadcast_if_few(duplicate_hashes, duplicate_hashes.count()), "mark", "semi"
    )
    digests = materialize(candidates.drop("mark"))
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("_id").alias("kept_id"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    return lookup_join(digests, duplicate_groups, ["digest"]).drop("digest")


@frees_scratch
def run_double_entered_papers(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate papers stored under different keys."""
    return double_entered_papers(read_papers(spark, source))


def find_author_name_variants(papers: DataFrame) -> DataFrame:
    """Find author names that differ only in case, accents, punctuation or word order."""
    credit_counts = count_by(explode_credits(papers), ["author"], "n_credits")
    keyed_names = materialize(
        credit_counts.withColumn("name_key", name_key(col("author")))
    )
    keyed_names = keyed_names.filter(col("name_key") != "")
    variant_groups = count_by(keyed_names, ["name_key"], "n_spellings").filter(
        col("n_spellings") > 1
    )
    return lookup_join(keyed_names, variant_groups, ["name_key"]).select(
        "author", "name_key", "n_credits", "n_spellings"
    )


@frees_scratch
def run_author_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find spelling variants of the same name, which split an author's counts."""
    return find_author_name_variants(read_papers(spark, source))


def match_journal_versions(papers: DataFrame, max_lag: int = 5) -> DataFrame:
    """Match each conference paper to its earliest journal version.

    A match has the same title ignoring case and punctuation, shares an author, and was published
    0 to `max_lag` years later. Ties are broken by the smallest article key.
    """
    eligible = papers.filter(col("yr").isNotNull() & has_word(col("title")))
    normalized = eligible.select(
        *PAPER_KEY, "yr", "authors", title_key(col("title")).alias("title")
    )
    authorships = explode_authorships(normalized)

    def year_block(yr: Column) -> Column:
        return floor(yr / (max_lag + 1))

    # Only the smallest key per title, author and year can be the best match. Keeping just that key
    # and blocking on year bounds the join fan-out per conference paper, even for generic titles.
    article_year = col("article_yr")
    articles = (
        authorships.filter(col("kind") == ARTICLE)
        .groupBy("title", "author", col("yr").alias("article_yr"))
        .agg(F.min("_id").alias("article_id"))
        .withColumn(
            "block",
            explode(
                sequence(year_block(article_year - max_lag), year_block(article_year))
            ),
        )
    )
    conference = authorships.filter(col("kind") != ARTICLE).withColumn(
        "block", year_block(col("yr"))
    )
    lag = article_year - col("yr")
    # The best match has the smallest key for every shared author, so its author count is exact.
    candidates = (
        lookup_join(conference, articles, ["title", "author", "block"])
        .filter(lag.between(0, max_lag))
        .groupBy(
            col("_id").alias("conference_id"), lag.alias("lag_years"), "article_id"
        )
        .agg(count("*").cast("int").alias("n_shared_authors"))
    )
    return (
        candidates.groupBy("conference_id")
        .agg(F.min(struct("lag_years", "article_id", "n_shared_authors")).alias("best"))
        .select(
            "conference_id",
            "best.article_id",
            "best.lag_years",
            "best.n_shared_authors",
        )
    )


@frees_scratch
def run_journal_versions(
    spark: SparkSession, source: Source, max_lag: int = 5
) -> DataFrame:
    """Link conference papers to their later journal versions and compute the publication lag."""
    return match_journal_versions(read_papers(spark, source), max_lag)
