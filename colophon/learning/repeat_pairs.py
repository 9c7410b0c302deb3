"""Predict which co-author pairs will collaborate again."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    size,
    try_divide,
    when,
)

from colophon.learning.evaluation import LAST_TRAINING_YEAR, report_metrics
from colophon.operators.blocs import split_oversized_lists
from colophon.operators.skew import lookup_join_endpoints
from colophon.operators.unnest import explode_pairs
from colophon.plans.papers import (
    AUTHOR_PAIR_KEY,
    explode_authorships,
    read_papers,
    get_author_teams,
)
from colophon.sources.catalog import Source
from colophon.sources.output import Destination, Output
from colophon.sources.scratch import frees_scratch, materialize

_FEATURES = [
    "recent",
    "earlier",
    "idle_years",
    "smallest_team",
    "less_active",
    "more_active",
]
# Probabilities are rounded to this many decimals, which bounds the size of the AUC histogram.
_DECIMALS = 6


def _count_joint_papers(papers: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Count each author pair's joint papers (`n_papers`) per `yr` and `team_size`.

    Counts are complete at least for the pairs that collaborated from `start_year` to `end_year`.
    Very large teams from other years are not exploded: those pairs are looked up in their blocs.
    """
    teams = get_author_teams(papers, "yr").withColumn("team_size", size("authors"))
    in_range = col("yr").between(start_year, end_year)
    small_teams, blocs = split_oversized_lists(teams.filter(~in_range), "authors")
    if blocs is None:
        return explode_pairs(teams, "authors", *AUTHOR_PAIR_KEY, "n_papers")
    teams_to_explode = teams.filter(in_range).union(small_teams)
    pairs = materialize(explode_pairs(teams_to_explode, "authors", "a", "b", "copies"))
    large_team_pairs = blocs.meetings(
        materialize(pairs.filter(in_range).select("a", "b").distinct())
    )
    renames = dict(zip(["a", "b", "copies"], [*AUTHOR_PAIR_KEY, "n_papers"]))
    return pairs.union(large_team_pairs.select(*pairs.columns)).withColumnsRenamed(
        renames
    )


def build_pair_examples(papers: DataFrame, cutoffs: list[int], span: int) -> DataFrame:
    """Build one example per `cutoff` year and pair that collaborated in the `span` years up to it.

    Features use no data after the cutoff. The label `repeated` indicates whether the pair
    collaborated in the following `span` years.
    """
    age = col("cutoff") - col("yr")
    is_observed = age >= 0
    is_recent = age.between(0, span - 1)
    cutoff = explode(lit(cutoffs))
    relevant_papers = papers.filter(col("yr") <= max(cutoffs) + span)
    pairs = (
        _count_joint_papers(relevant_papers, min(cutoffs) - span + 1, max(cutoffs))
        .withColumn("cutoff", cutoff)
        .filter(age >= -span)
        .groupBy(*AUTHOR_PAIR_KEY, "cutoff")
        .agg(
            F.sum(col("n_papers") * is_recent.cast("int")).alias("recent"),
            F.sum(col("n_papers") * (age >= span).cast("int")).alias("earlier"),
            F.min(when(is_observed, age)).alias("idle_years"),
            F.min(when(is_observed, col("team_size"))).alias("smallest_team"),
            bool_or(~is_observed).alias("repeated"),
        )
        .filter(col("recent") > 0)
    )
    recent_authorships = explode_authorships(
        papers.withColumn("cutoff", cutoff).filter(is_recent)
    )
    counts = array(*(count_if(col("cutoff") == year) for year in cutoffs))
    counts_by_cutoff = map_from_arrays(lit(cutoffs), counts)
    activity = recent_authorships.groupBy("author").agg(
        counts_by_cutoff.alias("output")
    )
    author_counts = [
        col(f"{endpoint}_output")[col("cutoff")] for endpoint in AUTHOR_PAIR_KEY
    ]
    return (
        lookup_join_endpoints(materialize(pairs), AUTHOR_PAIR_KEY, activity, "author")
        .withColumns(
            {
                "less_active": least(*author_counts),
                "more_active": greatest(*author_counts),
            }
        )
        .select(*AUTHOR_PAIR_KEY, "cutoff", "repeated", *_FEATURES)
    )


def predict_repeat_collaboration(
    papers: DataFrame, cutoff: int = LAST_TRAINING_YEAR, span: int = 5
) -> DataFrame:
    """Predict the `probability` of `repeated` for pairs from the `span` years up to `cutoff`.

    A logistic regression is trained on the same task one span earlier, so no paper after the
    cutoff leaks into training or scoring.
    """
    is_training = col("cutoff") < cutoff
    examples = materialize(build_pair_examples(papers, [cutoff - span, cutoff], span))
    n_pairs, n_repeated = (
        examples.filter(is_training).agg(count("*"), count_if("repeated")).first()
    )
    if not 0 < n_repeated < n_pairs:
        # The training set is empty or has a single class, so fall back to a smoothed base rate.
        base_rate = lit((n_repeated + 1) / (n_pairs + 2)).alias("probability")
        return examples.filter(~is_training).select(
            *AUTHOR_PAIR_KEY, base_rate, "repeated"
        )

    scaled = examples.withColumns({name: log1p(name) for name in _FEATURES})
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        scaled
    )
    training = vectors.filter(is_training).withColumn(
        "label", col("repeated").cast("double")
    )
    model = LogisticRegression(regParam=0.001, maxIter=25).fit(training)
    probability = F.round(vector_to_array("probability")[1], _DECIMALS).alias(
        "probability"
    )
    return model.transform(vectors.filter(~is_training)).select(
        *AUTHOR_PAIR_KEY, probability, "repeated"
    )


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC `auc` for predicting `repeated`, counting ties as half."""
    positives = col("n_repeated")
    negatives = col("n_other")
    histogram = predictions.groupBy("probability").agg(
        count_if("repeated").alias("n_repeated"),
        count_if(~col("repeated")).alias("n_other"),
    )
    negatives_below = (
        F.sum(negatives).over(Window.orderBy("probability")) - negatives / 2
    )
    auc = try_divide(
        F.sum(positives * col("outranked")),
        F.sum(positives).cast("double") * F.sum(negatives),
    )
    return histogram.withColumn("outranked", negatives_below).agg(
        F.sum(positives).alias("n_repeated"),
        F.sum(negatives).alias("n_other"),
        auc.alias("auc"),
    )


@frees_scratch
def run_predict_repeat_collaboration(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train on earlier years to predict which co-author pairs will collaborate again."""
    job_output = Output(spark, output, source)
    scored_pairs = predict_repeat_collaboration(
        read_papers(spark, source), last_training_year
    )
    predictions = job_output.table("predictions").publish(scored_pairs)
    report_metrics(job_output, compute_auc(predictions))
    return predictions
