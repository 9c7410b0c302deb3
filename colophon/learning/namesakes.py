"""Author name disambiguation: distinguish different people who publish under the same name.

A *mention* is an author name on a paper. The algorithm has two stages:

1. Mentions of a name that share a co-author are linked as one person. The connected components
   form *clusters*, which have high precision but fragment a person's publication record.
2. For each title word, venue and decade of a cluster, the largest cluster of the same name with
   that token is a merge candidate. The cluster is merged into the best-scoring candidate, unless
   the corpus-wide background distribution fits it much better.

Neither stage does an all-pairs comparison of a name's mentions or clusters.

Names are independent, so each mention is shuffled once, to its name's partition, where both stages
run locally (see `persons`). *Skewed* names, which are too frequent for one task or appear on a
very large team, go through the same stages implemented as distributed joins.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    sequence,
    stack,
    struct,
    transform,
    xxhash64,
)

from colophon.functions.lists import distinct_non_null
from colophon.functions.text import words
from colophon.learning.persons import disambiguate_mentions
from colophon.operators.blocs import is_long
from colophon.operators.components import connected_components
from colophon.operators.counting import count_by
from colophon.operators.ordering import sequence_rows, with_ordered_ids
from colophon.operators.ranking import top_k_per_group
from colophon.operators.sizing import broadcast_if_few, partition_count_by_rows
from colophon.operators.skew import lookup_join, rows_per_key, with_group_totals
from colophon.operators.unnest import explode_pairs
from colophon.plans.papers import PAPER_KEY, explode_authorships, read_papers
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize

# Per facet, the number of observations a cluster needs to outweigh the background distribution.
# Authors typically span a decade or two and a few dozen venues, but use hundreds of words.
_SMOOTHING = {"word": 400.0, "venue": 20.0, "decade": 2.0, "name": 1.0}
_MENTIONS_PER_TASK = 200_000


def _group_mentions_by_paper(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy(*PAPER_KEY).agg(
        collect_list(struct("author", "id")).alias("team")
    )


def _build_pair_edges(teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from each name pair's mentions to its first mentions, and the first mentions."""
    pair_key = ["name_a", "name_b"]
    pairs = materialize(
        explode_pairs(teams.select("team"), "team", "a", "b")
        .select("a.author", "b.author", "a.id", "b.id")
        .toDF(*pair_key, "a", "b")
    )
    first_ids = pairs.groupBy(*pair_key).agg(
        F.min("a").alias("first_a"), F.min("b").alias("first_b"), count("*").alias("n")
    )
    return (
        lookup_join(pairs, first_ids.filter("n > 1"), pair_key).select(
            _stack_pair_edges()
        ),
        first_ids,
    )


def _stack_pair_edges() -> Column:
    return stack(lit(2), "a", "first_a", "b", "first_b")


def _build_coauthor_edges(mentions: DataFrame) -> DataFrame:
    """Build edges between mentions of the same name that share a co-author."""
    teams = _group_mentions_by_paper(mentions)
    edges, first_ids = _build_pair_edges(teams.filter(~is_long(teams, "team")))
    large_teams = materialize(
        teams.filter(is_long(teams, "team")).select(*PAPER_KEY, inline("team"))
    )
    return (
        edges
        if large_teams.isEmpty()
        else edges.union(_build_large_team_edges(large_teams, materialize(first_ids)))
    )


def _build_large_team_edges(large_teams: DataFrame, first_ids: DataFrame) -> DataFrame:
    """Build edges for mentions on very large teams without exploding the teams into pairs.

    Pairs from all other teams are joined against the large teams. Names on exactly the same large
    teams form a bloc: they are each other's shared co-authors on those papers, and only one
    representative per bloc is paired with the other blocs.
    """
    a, b = (large_teams.toDF(*PAPER_KEY, f"name_{side}", side) for side in "ab")
    matched_pairs = lookup_join(first_ids, a, ["name_a"]).join(
        b, [*PAPER_KEY, "name_b"]
    )
    digest = struct(*(bit_xor(xxhash64(lit(salt), *PAPER_KEY)) for salt in (0, 1)))
    names = large_teams.groupBy("author").agg(
        digest.alias("bloc"), F.min("id").alias("first")
    )
    blocs = with_group_totals(
        materialize(names), ["bloc"], head=F.min("author"), n=count("*")
    )
    bloc_mentions = materialize(lookup_join(large_teams, blocs, ["author"]))
    inter_bloc_edges, _ = _build_pair_edges(
        _group_mentions_by_paper(bloc_mentions.filter("author = head"))
    )
    intra_bloc_edges = bloc_mentions.filter("n > 1").select("id", "first")
    return (
        matched_pairs.select(_stack_pair_edges())
        .union(inter_bloc_edges)
        .union(intra_bloc_edges)
    )


def _merged(nodes: DataFrame, key: str, edges: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col` to `nodes`, holding the smallest `key` in each node's connected component."""
    components = with_group_totals(
        connected_components(edges), ["component"], first=F.min("id")
    )
    joined = nodes.join(
        components.select("id", "first").toDF(key, output_col), key, "left"
    )
    return materialize(joined.withColumn(output_col, coalesce(output_col, key)))


def _facet_columns() -> dict[str, Column]:
    return {
        "word": array_distinct(words(col("title"))),
        "venue": array("venue"),
        "decade": array(floor(col("yr") / 10).cast("string")),
        # Carries no evidence, but ensures every cluster is scored against its name's largest one.
        "name": array(lit("")),
    }


def _hash_tokens(facet_index: int, values: Column) -> Column:
    return transform(
        array_compact(values), lambda value: xxhash64(lit(facet_index), value)
    )


def _explode_tokens(papers: DataFrame) -> DataFrame:
    """Explode to one row per title word, venue and decade, with a hashed `token` and `smoothing`."""
    facet_structs = [
        struct(lit(_SMOOTHING[facet]).alias("smoothing"), values.alias("values"))
        for facet, values in _facet_columns().items()
    ]
    return (
        papers.select("*", posexplode(array(*facet_structs)).alias("facet", "list"))
        .select("*", "list.smoothing", explode("list.values").alias("value"))
        .filter(col("value").isNotNull())
        .withColumn("token", xxhash64("facet", "value"))
    )


def _build_cluster_profiles(
    mentions: DataFrame, clusters: DataFrame, papers: DataFrame
) -> DataFrame:
    """Count the occurrences `n` of each token in each cluster."""
    with_sizes = lookup_join(mentions, clusters.drop("author"), ["cluster"])
    enriched = with_sizes.join(
        papers.select(*PAPER_KEY, "title", "venue", "yr"), PAPER_KEY
    )
    key = ["author", "cluster", "size", "facet", "smoothing", "token"]
    return materialize(count_by(_explode_tokens(enriched), key, "n"))


def _compute_token_rates(papers: DataFrame) -> DataFrame:
    """Compute each token's corpus-wide count (`uses`) and share of its facet's total (`rate`)."""
    token_counts = materialize(
        count_by(_explode_tokens(papers), ["facet", "token"], "uses")
    )
    with_totals = with_group_totals(token_counts, ["facet"], total=F.sum("uses"))
    return materialize(with_totals.selectExpr("token", "uses", "uses / total AS rate"))


def _score_merge_candidates(profiles: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each `cluster` with its candidate merge targets (`host`) and their total `gain`.

    A candidate is the largest cluster of the same name that shares a given token. The token's gain
    increases with its count in the candidate and its rarity in the corpus.
    """
    largest = F.min(struct(-col("size"), "cluster", "size", "n"))
    largest_by_token = materialize(
        profiles.groupBy("author", "token")
        .agg(largest.alias("holder"), count("*").alias("n_clusters"))
        .filter(col("n_clusters") > 1)
    )
    gain = log1p(col("holder.n") / (col("smoothing") * col("rate")))
    return materialize(
        lookup_join(
            profiles,
            lookup_join(largest_by_token, rates, ["token"]),
            ["author", "token"],
        )
        .filter(col("cluster") != col("holder.cluster"))
        .groupBy("author", "cluster", col("holder.cluster").alias("host"))
        .agg(F.max("holder.size").alias("host_size"), F.sum(gain).alias("gain"))
    )


def _select_merge_targets(
    candidates: DataFrame, profiles: DataFrame, name_sizes: DataFrame, odds: float
) -> DataFrame:
    """Select the most likely merge target (`host`) with positive log odds for each `cluster`.

    The gain is offset by a per-token cost that grows with the target's total token count. The
    difference is the log Bayes factor of the target's smoothed frequencies over the background
    frequencies. The prior odds are proportional to the target's share of the name's papers, so a
    name scattered over hundreds of small clusters is treated as many people.
    """
    sizes = profiles.groupBy("cluster", "facet", "smoothing").agg(
        count("*"), F.sum("n")
    )
    sizes = materialize(sizes.toDF("cluster", "facet", "smoothing", "tokens", "shown"))
    target_totals = sizes.select(col("cluster").alias("host"), "facet", "shown")
    costs = lookup_join(candidates, target_totals, ["host"]).join(
        sizes.drop("shown"), ["cluster", "facet"]
    )
    cost = col("tokens") * log1p(col("shown") / col("smoothing"))
    prior = log(odds * col("host_size") / col("name_size"))
    plausible = (
        lookup_join(candidates, name_sizes, ["author"])
        .select("cluster", "host", (prior + col("gain")).alias("term"))
        .union(costs.select("cluster", "host", -cost))
        .groupBy("cluster", "host")
        .agg(F.round(F.sum("term"), 6).alias("log_odds"))
        .filter(col("log_odds") > 0)
    )
    best = top_k_per_group(plausible, ["cluster"], [desc("log_odds"), "host"], 1)
    return best.select("cluster", "host")


def _assign_person_numbers(merged_clusters: DataFrame) -> DataFrame:
    """Number each name's merged clusters (`career`), largest first, and label each `cluster`."""
    sizes = merged_clusters.groupBy("author", "career").agg(
        (-F.sum("size")).alias("smallness")
    )
    ranked = sequence_rows(sizes, ["author"], ["smallness", "career"])
    persons = materialize(
        ranked.select("author", "career", col("row_no").alias("person"))
    )
    with_counts = with_group_totals(persons, ["author"], n_persons=count("*"))
    return materialize(
        lookup_join(merged_clusters, with_counts, ["career"]).drop("author")
    )


def _disambiguate_skewed_names(
    papers: DataFrame, skewed_names: DataFrame, rates: DataFrame, odds: float
) -> DataFrame:
    key = [*PAPER_KEY, "author"]
    authorships = lookup_join(
        explode_authorships(papers).select(*key), skewed_names, ["author"], "semi"
    )
    paper_keys = materialize(authorships.select(*PAPER_KEY).distinct())
    matched_papers = materialize(
        papers.join(broadcast_if_few(paper_keys, paper_keys.count()), PAPER_KEY, "semi")
    )
    with_ids = with_ordered_ids(explode_authorships(matched_papers).select(*key), *key)
    clustered = _merged(with_ids, "id", _build_coauthor_edges(with_ids), "cluster")
    mentions = materialize(lookup_join(clustered, skewed_names, ["author"], "semi"))
    clusters = materialize(count_by(mentions, ["author", "cluster"], "size"))

    profiles = _build_cluster_profiles(mentions, clusters, matched_papers)
    candidates = _score_merge_candidates(profiles, rates.drop("uses"))
    name_sizes = count_by(mentions, ["author"], "name_size")
    merged_clusters = _merged(
        clusters,
        "cluster",
        _select_merge_targets(candidates, profiles, name_sizes, odds),
        "career",
    )
    persons = lookup_join(
        mentions, _assign_person_numbers(merged_clusters), ["cluster"]
    )
    return persons.select(*key, "person", "n_persons")


def _disambiguate_in_partitions(
    mentions: DataFrame, n_tasks: int, rates: DataFrame, odds: float
) -> DataFrame:
    with_task = mentions.withColumn(
        "task", pmod(xxhash64("author"), lit(n_tasks)).cast("int")
    )

    # Replicate common tokens' rates to every task; send rare ones only to the tasks that use them.
    common_rates = materialize(rates.filter(col("uses") >= n_tasks).drop("uses"))
    replicated_rates = common_rates.withColumn(
        "task", explode(sequence(lit(0), lit(n_tasks - 1)))
    )
    common_tokens = broadcast_if_few(common_rates.select("token"), common_rates.count())
    rare_tokens = (
        _explode_tokens(with_task)
        .select("task", "token")
        .join(common_tokens, "token", "anti")
        .distinct()
    )
    rare_rates = rare_tokens.join(
        rates.filter(col("uses").between(2, n_tasks - 1)).drop("uses"), "token"
    )
    task_rates = replicated_rates.unionByName(rare_rates).repartitionById(
        n_tasks, "task"
    )

    def disambiguate_group(group_mentions: pa.Table, group_rates: pa.Table) -> pa.Table:
        return disambiguate_mentions(group_mentions, group_rates, _SMOOTHING, odds)

    # Hashed tokens are larger than their source text, so compute them after the shuffle.
    tokens = [
        _hash_tokens(i, values).alias(facet)
        for i, (facet, values) in enumerate(_facet_columns().items())
    ]
    schema = "kind string, _id string, author string, person long, n_persons long"
    return (
        with_task.repartitionById(n_tasks, "task")
        .select("task", *PAPER_KEY, "author", "coauthors", *tokens)
        .groupBy("task")
        .cogroup(task_rates.groupBy("task"))
        .applyInArrow(disambiguate_group, schema)
    )


def split_shared_names(papers: DataFrame, odds: float = 12.0) -> DataFrame:
    """Return one row per paper and author name, with a `person` from 1 to the name's `n_persons`.

    `odds` is the prior odds that an unlinked paper belongs to the most prolific person with that
    name. Higher odds split fewer names.
    """
    papers = papers.select(*PAPER_KEY, "authors", "title", "venue", "yr")
    mentions = explode_authorships(
        papers.withColumn("team", distinct_non_null(col("authors")))
    )
    is_large_team = is_long(mentions, "team")
    n_mentions = count("*")
    skew_flags = mentions.groupBy("author").agg(
        bool_or(is_large_team) | (n_mentions > rows_per_key(papers))
    )
    skewed_names = materialize(
        skew_flags.toDF("author", "heavy").filter("heavy").select("author")
    )
    rates = _compute_token_rates(papers)
    n_skewed = skewed_names.count()
    skewed_names = broadcast_if_few(skewed_names, n_skewed)

    unskewed = (
        mentions.filter(~is_large_team).join(skewed_names, "author", "anti")
        if n_skewed
        else mentions
    )
    coauthors = transform(
        array_remove("team", col("author")), lambda name: xxhash64(name)
    )
    n_tasks = partition_count_by_rows(papers, mentions.count(), _MENTIONS_PER_TASK)
    persons = _disambiguate_in_partitions(
        unskewed.withColumn("coauthors", coauthors), n_tasks, rates, odds
    )
    return (
        persons.union(_disambiguate_skewed_names(papers, skewed_names, rates, odds))
        if n_skewed
        else persons
    )


@frees_scratch
def run_split_shared_names(
    spark: SparkSession, source: Source, odds: float = 12.0
) -> DataFrame:
    """Disambiguate shared author names using co-authors, venues, years and titles."""
    return split_shared_names(read_papers(spark, source), odds)
