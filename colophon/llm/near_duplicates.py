"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Texts with identical shingle sets are collapsed into one *node*, regardless of their number.
2. Each node is indexed by every (coordinate, value) pair of its signature. Two nodes with enough
   collisions must share one of their rarest postings, their *prefix*, so longer posting lists are
   skipped.
3. The node with the most frequent postings on a prefix list is that list's *hub*. All lists of a
   hub are merged in one task, which counts collisions and verifies matches against the full shingle
   sets (`minhash.cluster_block_members`).
4. A hub with many members is split into small blocks that each include the hub. This connects near
   duplicates in linear time, without enumerating all pairs.
5. *Unmatched* members, which are not connected to their hub, may still match across blocks. Loosely
   similar texts are unmatched under many hubs at once, so hubs with largely overlapping members are
   merged into one *hub group*.
6. An unmatched member can only match through shared shingles that the group's hub lacks, which
   prunes many of them. The rest are compared with all members in tiles of bounded size.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from colophon.llm.batches import map_columns
from colophon.llm.documents import (
    pack_keyed_rows,
    select_keyed_texts,
    select_filter_keys,
    unpack_rows,
)
from colophon.llm.minhash import (
    MinHashConfig,
    compute_set_differences,
    cluster_block_members,
)
from colophon.llm.tables import read_corpus
from colophon.operators.components import connected_components
from colophon.operators.counting import count_by
from colophon.operators.sizing import partition_count_by_size
from colophon.operators.skew import HotKeys, lookup_join, with_group_totals
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize

_BLOCK_MEMBERS, _STRIP_MEMBERS = 64, 1024
# Approximate shingle budget for each side of a task. A signature counts as a fixed number of shingles.
_SHINGLES_PER_BLOCK = 500_000
_SIGNATURE_SHINGLES = 100
# A hub is merged into a larger hub only if the larger one contains at least this fraction of its members.
_POOLED_SHARE = 0.25
_POSTING_KEY = ["coordinate", "value"]


@frees_scratch
def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's `doc` key, `n_shingles` and its cluster's canonical key (`keeper`).

    A cluster is a connected component of matching documents; see `MinHashConfig`. Its canonical
    document has the smallest `doc_id`. Null ids sort last, and the text hash breaks ties. A text
    that is null or has no words has no shingles and forms a singleton cluster. Texts are never
    truncated, and each duplicate row appears in the output.
    """
    output_schema = "digest binary, n_shingles long, signature array<long>"
    sketches = materialize(
        map_columns(
            select_keyed_texts(docs), ["text"], similarity.sketches, output_schema
        )
    )
    nodes = materialize(_build_nodes(sketches))
    prefixes = materialize(_build_prefixes(nodes, similarity))
    members = materialize(_members(prefixes))
    sets = materialize(_build_shingle_sets(docs, prefixes, similarity))

    hot_hubs = HotKeys.of(members, ["hub"])
    block_clusters = materialize(
        _merged(_assign_blocks(members, hot_hubs), sets, similarity)
    )
    hub_groups = materialize(_merge_split_hubs(block_clusters, hot_hubs))
    hot_leaders = HotKeys.of(hub_groups, ["hub"])
    unresolved = materialize(
        _with_cluster_labels(hub_groups, block_clusters, hot_leaders)
    )
    tiles = materialize(
        _assign_probe_tiles(
            materialize(
                _prune_unmatchable_members(unresolved, sets, hot_leaders, similarity)
            ),
            hot_leaders,
        )
    )
    edges = block_clusters.unionByName(_merged(tiles, sets, similarity)).select(
        "node", "family"
    )

    canonical_docs = materialize(
        _select_canonical_docs(nodes, connected_components(edges))
    )
    clustered = lookup_join(
        sketches.drop("signature"), canonical_docs, ["digest"], "left"
    )
    return clustered.select(
        "doc", "n_shingles", coalesce("keeper", "doc").alias("keeper")
    )


def _earliest_doc(doc: str) -> Column:
    return min_by(doc, struct(isnull(f"{doc}.doc_id"), doc))


def _required_partitions(condition: Column, members_per_partition: int) -> Column:
    """Compute the partitions needed for members matching `condition`, by row and shingle count."""
    weight = when(condition, least(col("n_shingles"), lit(_SHINGLES_PER_BLOCK)))
    by_weight = F.sum(weight + _SIGNATURE_SHINGLES) / _SHINGLES_PER_BLOCK
    return ceil(greatest(count_if(condition) / members_per_partition, by_weight))


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a `node` id, earliest `doc` and `n_copies`."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            _earliest_doc("doc").alias("doc"),
            count("*").alias("n_copies"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_prefixes(nodes: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return the `prefix` of each node with enough shared postings.

    `typical` is the total length of the node's shared posting lists.
    """
    postings = nodes.select("node", posexplode("signature").alias(*_POSTING_KEY))
    list_lengths = materialize(
        count_by(postings, _POSTING_KEY, "length").filter("length > 1")
    )
    # Unshared postings are the rarest, so they fill the remaining prefix positions.
    prefix_length = size("shared") - similarity.min_collisions + 1
    return (
        lookup_join(postings, list_lengths, _POSTING_KEY)
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("length", *_POSTING_KEY))).alias("shared"),
            F.sum("length").alias("typical"),
        )
        .filter(prefix_length > 0)
        .select("node", "typical", F.slice("shared", 1, prefix_length).alias("prefix"))
        .join(nodes.select("node", "doc", "n_shingles", "signature"), "node")
    )


def _members(prefixes: DataFrame) -> DataFrame:
    """Pair each `hub` with every `node` on its posting lists, including the hub itself."""
    postings = prefixes.select("node", "n_shingles", "typical", inline("prefix"))
    hub = max_by("node", struct("typical", "node")).alias("hub")
    hubs = (
        postings.groupBy(*_POSTING_KEY).agg(hub, count("*").alias("n")).filter("n > 1")
    )
    hub_postings = lookup_join(postings, materialize(hubs), _POSTING_KEY)
    return hub_postings.select("hub", "node", "n_shingles").distinct()


def _build_shingle_sets(
    docs: DataFrame, prefixes: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Build each node's task input. Shingles are larger than their text, so they are recomputed."""
    texts = (
        select_keyed_texts(docs)
        .join(select_filter_keys(prefixes), "doc", "semi")
        .dropDuplicates(["doc"])
    )
    prefix = col("prefix.coordinate").alias("prefix")
    node_texts = texts.join(prefixes, "doc").select("node", "signature", prefix, "text")
    return map_columns(
        node_texts,
        ["text"],
        lambda texts: [similarity.shingle_sets(texts)],
        "shingles array<long>",
    )


def _assign_blocks(members: DataFrame, hot_hubs: HotKeys) -> DataFrame:
    """Assign each member to one `block` of its hub, and replicate the hub to all of its blocks."""
    n_blocks = _required_partitions(lit(True), _BLOCK_MEMBERS).alias("n_blocks")
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    hashed_block = array(pmod(xxhash64("node"), "n_blocks"))
    return hot_hubs.join(members, members.groupBy("hub").agg(n_blocks)).select(
        "hub",
        explode(
            when(col("node") == col("hub"), all_blocks).otherwise(hashed_block)
        ).alias("block"),
        "node",
        col("node").alias("family"),
        lit(True).alias("probes"),
    )


def _map_blocks(
    seats: DataFrame,
    sets: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Join the block assignments (`seats`) to their shingle sets and apply `func` per block."""
    return (
        lookup_join(seats, sets, ["node"])
        .repartition(partition_count_by_size(sets), "hub", "block")
        .groupBy("hub", "block")
        .applyInArrow(func, output_schema)
    )


def _merged(seats: DataFrame, sets: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Cluster each block. A node's label (`family`) is a connected node, preferably the hub."""

    def cluster_block(members: pa.Table) -> pa.Table:
        labels = cluster_block_members(members, similarity)
        hub = members["hub"][0].as_py()
        is_hub = members["node"].to_numpy() == hub
        shingles = members["shingles"].combine_chunks()
        for label in labels[is_hub]:
            labels[labels == label] = hub
        result_columns = {
            "family": labels,
            "n_shingles": shingles.value_lengths().cast(pa.int64()),
        }
        key_columns = {name: members[name] for name in ("hub", "block", "node")}
        return pa.table({**key_columns, **result_columns})

    output_schema = "hub long, block long, node long, family long, n_shingles long"
    return _map_blocks(seats, sets, cluster_block, output_schema)


def _merge_split_hubs(block_clusters: DataFrame, hot_hubs: HotKeys) -> DataFrame:
    """Group multi-block hubs with unmatched members, listing members once per leader `hub`.

    Each node votes for the largest of its hubs. A hub is reassigned, with all its members, to the
    hub with the most votes, so nodes that shared a hub still share one. Reassignments are followed
    for only one more hop, so that a long chain of hubs cannot group unrelated texts.
    """
    assignments = block_clusters.filter("node != hub OR block = 0")
    hub_stats = assignments.groupBy("hub").agg(
        count("*").alias("n_members"),
        ((F.max("block") > 0) & bool_or(col("family") != col("hub"))).alias("open"),
    )
    members = materialize(
        hot_hubs.join(assignments, hub_stats.filter("open")).drop(
            "block", "family", "open"
        )
    )
    largest_hub = max_by("hub", struct("n_members", "hub")).alias("leader")
    votes = members.join(members.groupBy("node").agg(largest_hub), "node")
    hub_leaders = materialize(
        count_by(votes, ["hub", "n_members", "leader"], "n_votes")
        .filter(col("n_votes") >= _POOLED_SHARE * col("n_members"))
        .groupBy("hub")
        .agg(max_by("leader", struct("n_votes", "leader")).alias("leader"))
    )
    two_hop_leaders = lookup_join(
        hub_leaders, hub_leaders.toDF("leader", "onward"), ["leader"], "left"
    )
    leader = coalesce("onward", "leader", "hub")
    reassigned = hot_hubs.join(members, two_hop_leaders, "left").withColumn(
        "hub", leader
    )
    # A leader stays in its own group even if its members were reassigned.
    columns = ["hub", "node", "n_shingles"]
    return (
        reassigned.select(*columns)
        .union(members.filter("node = hub").select(*columns))
        .distinct()
    )


def _with_cluster_labels(
    hub_groups: DataFrame, block_clusters: DataFrame, hot_hubs: HotKeys
) -> DataFrame:
    """Add cross-block cluster labels (`family`) and keep the groups with unmatched members."""
    edges = block_clusters.join(hub_groups.select("node"), "node", "semi").select(
        "node", "family"
    )
    components = with_group_totals(
        connected_components(edges), ["component"], first=F.min("id")
    )
    with_components = hub_groups.join(
        components.withColumnRenamed("id", "node"), "node", "left"
    )
    labelled = materialize(
        with_components.withColumn("family", coalesce("first", "node"))
    )
    hub_stats = labelled.groupBy("hub").agg(
        F.max(when(col("node") == col("hub"), col("family"))).alias("reached"),
        (F.min("family") < F.max("family")).alias("open"),
    )
    label = when(col("family") == col("reached"), col("hub")).otherwise(col("family"))
    unresolved = hot_hubs.join(labelled, hub_stats.filter("open"))
    return unresolved.select("hub", "node", label.alias("family"), "n_shingles")


def _with_novel_shingles(
    members: DataFrame, sets: DataFrame, hot_hubs: HotKeys
) -> DataFrame:
    """Add a `novel` column holding each member's shingles that are not in its hub."""

    def subtract_hub_shingles(block: pa.Table) -> pa.Table:
        hub_index = block["node"].index(block["hub"][0]).as_py()
        novel = compute_set_differences(block["shingles"].combine_chunks(), hub_index)
        return block.select(["hub", "block", "node"]).append_column("novel", novel)

    assignments = _assign_blocks(members, hot_hubs)
    output_schema = "hub long, block long, node long, novel array<long>"
    differences = _map_blocks(
        assignments,
        sets.select("node", "shingles"),
        subtract_hub_shingles,
        output_schema,
    )
    return members.join(
        differences.filter("node != hub OR block = 0").drop("block"), ["hub", "node"]
    )


def _prune_unmatchable_members(
    hub_groups: DataFrame, sets: DataFrame, hot_hubs: HotKeys, similarity: MinHashConfig
) -> DataFrame:
    """Drop unmatched members that cannot reach the similarity threshold with any other cluster."""
    members = materialize(_with_novel_shingles(hub_groups, sets, hot_hubs))
    is_unmatched = col("family") != col("hub")
    member_key = ["hub", "node"]

    def explode_novel_shingles(df: DataFrame) -> DataFrame:
        return df.hint("rebalance").select(
            *member_key, "family", explode("novel").alias("one")
        )

    unmatched_label = when(is_unmatched, col("family"))
    in_hub = col("in_hub")
    in_unmatched = col("in_strays")
    presence_aggs = bool_or(~is_unmatched).alias("in_hub"), (
        F.min(unmatched_label) < F.max(unmatched_label)
    ).alias("in_strays")
    shingle_presence = (
        explode_novel_shingles(members).groupBy("hub", "one").agg(*presence_aggs)
    )
    shared_shingles = materialize(
        shingle_presence.filter(in_unmatched.isNotNull() & (in_hub | in_unmatched))
    )
    shared_counts = (
        lookup_join(
            explode_novel_shingles(members.filter(is_unmatched)),
            shared_shingles,
            ["hub", "one"],
        )
        .groupBy(*member_key)
        .agg(
            count_if(in_hub).alias("in_hub"), count_if(in_unmatched).alias("in_strays")
        )
    )
    member_sizes = members.withColumn("n_novel", size("novel")).drop("novel")
    hub_bounds = member_sizes.groupBy("hub").agg(
        F.min("n_shingles").alias("smallest"),
        F.max(when(~is_unmatched, col("n_novel"))).alias("most_novel"),
    )
    # Beyond the hub's shingles, an unmatched member can share novel shingles with either the hub's
    # cluster (capped by the largest novel count of any member there) or another unmatched cluster.
    max_novel_overlap = greatest(least(zeroifnull(in_hub), "most_novel"), in_unmatched)
    max_overlap = col("n_shingles") - col("n_novel") + max_novel_overlap
    can_match = similarity.reached(
        max_overlap, col("n_shingles"), greatest("smallest", max_overlap)
    )
    with_bounds = hot_hubs.join(member_sizes, hub_bounds).join(
        shared_counts, member_key, "left"
    )
    return with_bounds.filter(~is_unmatched | can_match).select(
        *member_key, "family", "n_shingles"
    )


def _assign_probe_tiles(members: DataFrame, hot_hubs: HotKeys) -> DataFrame:
    """Assign members to tiles so that each unmatched member probes every member of its hub."""
    is_unmatched = col("family") != col("hub")
    grid_shapes = members.groupBy("hub").agg(
        _required_partitions(is_unmatched, _STRIP_MEMBERS).alias("n_rows"),
        _required_partitions(lit(True), _STRIP_MEMBERS).alias("n_columns"),
    )
    with_grid = hot_hubs.join(members, grid_shapes.filter("n_rows > 0"))

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, is_probe: bool
    ) -> DataFrame:
        bucketed = df.withColumn(
            hash_axis, pmod(xxhash64("node", "hub"), f"n_{hash_axis}s")
        )
        replicated = bucketed.withColumn(
            replicate_axis, explode(sequence(lit(0), col(f"n_{replicate_axis}s") - 1))
        )
        block = (col("row") * col("n_columns") + col("column")).alias("block")
        return replicated.select(
            "hub", block, "node", "family", lit(is_probe).alias("probes")
        )

    return assign_tiles(with_grid.filter(is_unmatched), "row", "column", True).union(
        assign_tiles(with_grid, "column", "row", False)
    )


def _select_canonical_docs(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each `digest` with exact or near duplicates to its canonical document (`keeper`)."""
    labelled = nodes.drop("signature").join(
        components.toDF("node", "component"), "node", "left"
    )
    duplicates = materialize(labelled.filter("n_copies > 1 OR component IS NOT NULL"))
    connected = duplicates.filter("component IS NOT NULL")
    canonical_docs = materialize(
        connected.groupBy("component").agg(_earliest_doc("doc").alias("keeper"))
    )
    isolated = duplicates.filter("component IS NULL").select("digest", "doc")
    return (
        lookup_join(connected, canonical_docs, ["component"])
        .select("digest", "keeper")
        .union(isolated)
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one unmodified row per `find_near_duplicates` cluster, even if that row is duplicated."""
    clustered = find_near_duplicates(docs, similarity)
    duplicate_keys = materialize(
        clustered.filter(col("doc") != col("keeper")).select("doc")
    )
    return unpack_rows(
        pack_keyed_rows(docs)
        .join(duplicate_keys, "doc", "anti")
        .dropDuplicates(["doc"])
    )


def run_near_duplicates(
    spark: SparkSession, source: Source, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Label each document with the smallest id in its cluster, and flag that id as `kept`."""
    clustered = find_near_duplicates(
        read_corpus(spark, source), MinHashConfig(shingle_words, percent)
    )
    component_id = col("keeper.doc_id")
    return clustered.select(
        "doc.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc.doc_id")).alias("kept"),
    )
