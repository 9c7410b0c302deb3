"""Topic modeling on paper titles, to discover research fields beyond the built-in areas."""

from itertools import combinations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    StandardScaler,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
)

from colophon.functions.text import words
from colophon.operators.counting import count_by
from colophon.operators.ranking import top_k_per_group
from colophon.operators.skew import lookup_join
from colophon.plans.papers import (
    NONE,
    read_conference_papers,
    read_papers,
    filter_known_venue,
)
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize

NO_TOPIC = -1

_VENUE_KEY = ["kind", "venue"]
# Words are hashed, so model size is independent of vocabulary size.
_NUM_VENUE_FEATURES = 2**11
_NUM_TITLE_FEATURES = 2**16
_CENTROIDS_PER_CLUSTER = 4
# With fewer titles than this, a venue's word frequencies are mostly noise.
_MIN_TITLES = 5


def _with_terms(papers: DataFrame) -> DataFrame:
    """Drop untitled papers and add `terms`: the distinct title words, excluding stop words."""
    titled = papers.filter(col("title").isNotNull())
    tokenized = titled.withColumn("words", array_distinct(words(col("title"))))
    return StopWordsRemover(
        inputCol="words", outputCol="terms", locale="en_US"
    ).transform(tokenized)


def _hash_terms(titles: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    ).transform(titles)


def _build_venue_profiles(titles: DataFrame) -> DataFrame:
    """Compute each venue's `n_papers` and `mean` term-frequency vector."""
    return materialize(
        _hash_terms(titles, _NUM_VENUE_FEATURES)
        .groupBy(*_VENUE_KEY)
        .agg(
            count("*").alias("n_papers"), Summarizer.mean(col("features")).alias("mean")
        )
        .sortWithinPartitions(*_VENUE_KEY)
    )


def _assign_nearest_centroids(profiles: DataFrame, k: int) -> DataFrame:
    """Assign each venue a centroid by spherical k-means on the mean-centered profiles."""
    scaler = StandardScaler(
        inputCol="mean", outputCol="offset", withMean=True, withStd=False
    )
    # A tiny constant feature avoids a zero vector (undefined cosine) for an exactly average venue.
    stages = [
        scaler,
        VectorAssembler(inputCols=["offset", "constant"], outputCol="features"),
        KMeans(
            k=k,
            distanceMeasure="cosine",
            weightCol="n_papers",
            predictionCol="centre",
            seed=0,
        ),
    ]
    points = profiles.withColumn("constant", lit(1e-6))
    return (
        Pipeline(stages=stages)
        .fit(points)
        .transform(points)
        .select(*profiles.columns, "centre")
    )


def _merge_centroids(assignments: DataFrame, k: int) -> dict[int, int]:
    """Merge centroids into `k` clusters by Ward's method and return the centroid-to-cluster map."""
    centroid_stats = assignments.groupBy("centre").agg(
        Summarizer.mean(col("mean"), col("n_papers").cast("double")), F.sum("n_papers")
    )
    groups = {
        (centroid,): (mean.toArray(), n)
        for centroid, mean, n in sorted(centroid_stats.collect())
    }

    def ward_distance(pair: tuple) -> float:
        (x, m), (y, n) = groups[pair[0]], groups[pair[1]]
        return m * n / (m + n) * (x - y).dot(x - y)

    while len(groups) > k:
        first, second = min(combinations(groups, 2), key=ward_distance)
        (x, m), (y, n) = groups.pop(first), groups.pop(second)
        groups[first + second] = ((m * x + n * y) / (m + n), m + n)
    return {
        centroid: cluster for cluster, group in enumerate(groups) for centroid in group
    }


def _cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Return each venue with its `n_papers` and one of `k` clusters.

    With only `k` centroids, k-means wastes some on small outlier venues and fails to separate major
    fields. It is therefore run with extra centroids, and the closest ones are merged afterwards.
    """
    if profiles.isEmpty():
        return profiles.select(*_VENUE_KEY, "n_papers", lit(0).alias("cluster"))
    assignments = materialize(
        _assign_nearest_centroids(profiles, _CENTROIDS_PER_CLUSTER * k)
    )
    cluster_map = _merge_centroids(assignments, k)
    cluster = map_from_arrays(lit(list(cluster_map)), lit(list(cluster_map.values())))[
        col("centre")
    ]
    return assignments.select(*_VENUE_KEY, "n_papers", cluster.alias("cluster"))


def cluster_venues(papers: DataFrame, k: int = 10) -> DataFrame:
    """Group conferences with at least five titles into `k` clusters, using only the titles."""
    profiles = _build_venue_profiles(_with_terms(filter_known_venue(papers)))
    clusters = _cluster_profiles(profiles.filter(col("n_papers") >= _MIN_TITLES), k)
    return clusters.select(col("venue").alias("booktitle"), "n_papers", "cluster")


@frees_scratch
def run_cluster_venues(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Cluster conferences by the words in their paper titles."""
    return cluster_venues(read_conference_papers(spark, source), k)


def _assign_initial_topics(profiles: DataFrame, k: int) -> DataFrame:
    """Assign an initial `topic` to each venue, pooling those with too few titles to cluster."""
    pool_key = when(col("n_papers") >= _MIN_TITLES, col("venue")).otherwise("")
    with_pool_key = profiles.withColumns({"own": col("venue"), "venue": pool_key})
    mean = Summarizer.mean(col("mean"), col("n_papers").cast("double")).alias("mean")
    pooled_profiles = with_pool_key.groupBy(*_VENUE_KEY).agg(
        F.sum("n_papers").alias("n_papers"), mean
    )
    clusters = _cluster_profiles(
        materialize(pooled_profiles.sortWithinPartitions(*_VENUE_KEY)), k
    )
    initial_topics = with_pool_key.join(clusters, _VENUE_KEY).select(
        "kind", "own", "cluster"
    )
    return materialize(initial_topics.toDF(*_VENUE_KEY, "topic"))


def assign_topics(papers: DataFrame, k: int = 10, refinements: int = 2) -> DataFrame:
    """Return `_id`, `kind`, `area`, `decade`, `terms` and one of `k` topics for each titled paper.

    Titles with no terms after stop word removal are assigned `NO_TOPIC`.

    A title is too short to model as a topic mixture or to cluster on its own, so titles are pooled
    by venue to initialize the topics (Mehrotra et al., 2013). A mixture of unigrams is then fitted
    by classification EM, which reassigns each title to its most likely topic.
    """
    columns = ["_id", *_VENUE_KEY, "area", "decade", "terms"]
    tokenized = materialize(_with_terms(papers.fillna("", ["venue"])).select(*columns))
    titles = tokenized.filter(size("terms") > 0)
    empty_titles = tokenized.filter(size("terms") == 0).withColumn(
        "topic", lit(NO_TOPIC)
    )
    if titles.isEmpty():
        return empty_titles

    initial_topics = _assign_initial_topics(_build_venue_profiles(titles), k)
    vectors = _hash_terms(titles, _NUM_TITLE_FEATURES)
    assignments = _hash_terms(
        lookup_join(titles, initial_topics, _VENUE_KEY), _NUM_TITLE_FEATURES
    )
    classifier = NaiveBayes(
        labelCol="topic", smoothing=0.05, probabilityCol="", rawPredictionCol=""
    )
    for _ in range(1 + refinements):
        predictions = classifier.fit(assignments.select("features", "topic")).transform(
            vectors
        )
        assignments = predictions.withColumn("topic", col("prediction").cast("int"))
    return materialize(assignments.select(*columns, "topic").union(empty_titles))


def get_top_topic_terms(assignments: DataFrame, n_terms: int = 8) -> DataFrame:
    """Return each topic's `top_terms`: words that are frequent in the topic and rare elsewhere."""
    term_counts = count_by(
        assignments.withColumn("term", explode("terms")), ["term", "topic"], "n"
    )
    exclusivity = col("n") / F.sum("n").over(Window.partitionBy("term"))
    scored = term_counts.withColumn("score", col("n") * exclusivity**2)
    ranked = sort_array(collect_list(struct("rank", "term")))
    return (
        top_k_per_group(scored, ["topic"], [desc("score"), "term"], n_terms)
        .groupBy("topic")
        .agg(array_join(ranked["term"], " ").alias("top_terms"))
    )


def compute_topic_shares(papers: DataFrame, k: int = 10) -> DataFrame:
    """Compute each topic's paper count and `share` per decade and area (`none` if missing)."""
    assignments = assign_topics(papers, k)
    group_cols = ["decade", "area"]
    counts = count_by(
        assignments.fillna(NONE, group_cols), ["topic", *group_cols], "n_papers"
    )
    share = col("n_papers") / F.sum("n_papers").over(Window.partitionBy(*group_cols))
    topic_shares = get_top_topic_terms(assignments).join(
        counts.withColumn("share", share), "topic", "right"
    )
    return topic_shares.fillna("", ["top_terms"])


@frees_scratch
def run_title_topics(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Discover research topics in all titles and compute their shares by decade and area."""
    return compute_topic_shares(read_papers(spark, source), k)
