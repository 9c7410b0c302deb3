"""Predict an area for conference papers that the venue rule classifies as Unknown."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    transform,
)

from colophon.functions.areas import NAMED_AREAS
from colophon.functions.text import words
from colophon.learning.evaluation import LAST_TRAINING_YEAR, report_metrics
from colophon.plans.papers import read_conference_papers
from colophon.sources.catalog import Source
from colophon.sources.output import Destination, Output
from colophon.sources.scratch import frees_scratch


def _with_tokens(papers: DataFrame) -> DataFrame:
    """Add `tokens`: title words and author names. Names are prefixed to never collide with words."""
    authors = coalesce(array_compact("authors"), array())
    author_tokens = transform(authors, lambda name: concat(lit("by "), name))
    return papers.withColumn("tokens", concat(words(col("title")), author_tokens))


def fit_area_model(
    training: DataFrame, num_features: int = 2**17
) -> PipelineModel | None:
    """Fit a naive Bayes classifier of `area` on titles and authors; None if `training` is empty.

    Tokens are hashed, so the model size is fixed, and training is a single counting pass.
    """
    areas = sorted(row.area for row in training.select("area").distinct().collect())
    if not areas:
        return None
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(smoothing=0.3),
        IndexToString(inputCol="prediction", outputCol="predicted_area", labels=areas),
    ]
    label = array_position(lit(areas), col("area")) - 1
    return Pipeline(stages=stages).fit(
        _with_tokens(training).withColumn("label", label)
    )


def predict_areas(model: PipelineModel | None, papers: DataFrame) -> DataFrame:
    """Return each paper's `predicted_area` and probability (`confidence`); null without a model."""
    if model is None:
        null = lit(None)
        scored = papers.withColumns(
            {"predicted_area": null.cast("string"), "confidence": null.cast("double")}
        )
    else:
        confidence = F.round(array_max(vector_to_array("probability")), 9)
        scored = model.transform(_with_tokens(papers)).withColumn(
            "confidence", confidence
        )
    return scored.select("_id", "area", "predicted_area", "confidence")


@frees_scratch
def run_predict_paper_area(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train an area classifier on titles and authors, and predict areas for all other papers."""
    job_output = Output(spark, output, source)
    papers = read_conference_papers(spark, source).select(
        "_id", "area", "yr", "title", "authors"
    )
    is_labeled = col("area").isin(*NAMED_AREAS)
    is_training = (is_labeled & (col("yr") <= last_training_year)).eqNullSafe(True)

    model = fit_area_model(papers.filter(is_training))
    if model is not None:
        model_table = job_output.table("model")
        with model_table.new_version() as folder:
            model.save(folder)
        model_table.show()
        model = PipelineModel.load(model_table.folder())
    predictions = job_output.table("predictions").publish(
        predict_areas(model, papers.filter(~is_training))
    )

    is_correct = (col("predicted_area") == col("area")).cast("int")
    metrics = count("*").alias("n_papers"), avg(is_correct).alias("accuracy")
    report_metrics(job_output, predictions.filter(is_labeled).agg(*metrics))
    return predictions
