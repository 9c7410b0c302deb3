"""Exact co-occurrence statistics for *partners*: distinct elements that appear in the same list.

Lists must contain strings or integers, with no nulls or duplicates; see `distinct_non_null`.
Short lists are exploded into pairs. Long lists are also counted exactly, but through the
compressed representation in `colophon.operators.blocs`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    md5,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from colophon.functions.lists import set_hash_agg
from colophon.operators.blocs import Blocs, is_long, split_oversized_lists
from colophon.operators.counting import count_by, sum_by
from colophon.operators.ranking import top_k_per_group
from colophon.operators.skew import lookup_join_endpoints, lookup_join
from colophon.operators.unnest import (
    symmetrize_pairs,
    explode_pairs,
    explode_pairs_without_shuffle,
)
from colophon.sources.scratch import materialize


def _order_pair(first_col: str, second_col: str) -> list[Column]:
    return [
        least(first_col, second_col).alias("a"),
        greatest(first_col, second_col).alias("b"),
    ]


def count_partners(
    df: DataFrame, array_col: str, element_col: str, count_col: str
) -> DataFrame:
    """Count the distinct partners of each element, omitting elements that have none.

    Counts are grouped by the remaining columns, which must not be null. They use
    inclusion-exclusion: partners in short lists, plus those in long lists, minus those in both.

    This is a single lazy plan that scans `df` once and materializes nothing. Adaptive query
    execution splits skewed keys in the joins, and eliminates the joins if no list is long.
    """
    group_cols = df.drop(array_col).columns
    sorted_lists = df.filter(size(array_col) > 1).withColumn(
        array_col, sort_array(array_col)
    )
    # A filter on an aggregate is not pushed down to the scan, so all branches share this shuffle.
    deduplicated = sorted_lists.groupBy(*df.columns).agg(
        F.max(is_long(df, array_col)).alias("_long")
    )
    short_lists = deduplicated.filter("NOT _long").drop("_long")
    pairs = explode_pairs_without_shuffle(short_lists, array_col, "a", "b").distinct()

    members, links = _build_lazy_blocs(
        deduplicated.filter("_long"), array_col, group_cols
    )
    bloc_degrees = links.groupBy("own.bloc").agg(
        (F.max("own.size") - 1 + F.sum("other.size")).alias(count_col)
    )
    long_counts = members.join(bloc_degrees, "bloc").select("member.*", count_col)
    pairs_with_blocs = pairs
    for endpoint in ("a", "b"):
        member = struct(col(endpoint).alias("id"), *group_cols)
        pairs_with_blocs = pairs_with_blocs.withColumn("member", member)
        pairs_with_blocs = pairs_with_blocs.join(
            members.toDF("member", f"{endpoint}_bloc"), "member"
        )
    linked_blocs = links.select("own.bloc", "other.bloc", lit(True)).toDF(
        "a_bloc", "b_bloc", "linked"
    )
    overlap = pairs_with_blocs.join(linked_blocs, ["a_bloc", "b_bloc"], "left").filter(
        "linked OR a_bloc = b_bloc"
    )

    endpoint_cols = explode(array("a", "b")), *group_cols
    counts = long_counts.union(pairs.select(*endpoint_cols, lit(1))).union(
        overlap.select(*endpoint_cols, lit(-1))
    )
    return sum_by(counts, ["id", *group_cols], [count_col]).withColumnRenamed(
        "id", element_col
    )


def _build_lazy_blocs(
    df: DataFrame, array_col: str, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the `bloc` of each `member`, and links between blocs that share a list.

    The input lists must be distinct. A link's endpoints, `own` and `other`, are structs of `bloc`
    and `size`. Every bloc is also linked to an empty sentinel bloc, so that it has a link even if
    its lists contain no other bloc.
    """
    hashed = df.withColumn("list", unhex(md5(to_json(struct(array_col, *group_cols)))))
    exploded = hashed.withColumn("id", explode(array_col))
    memberships = exploded.select("list", struct("id", *group_cols).alias("member"))
    members = memberships.groupBy("member").agg(set_hash_agg("list").alias("bloc"))
    bloc_sizes = count_by(memberships.join(members, "member"), ["list", "bloc"], "size")
    sentinel = struct(lit(None).alias("bloc"), lit(0).alias("size"))
    blocs = concat(collect_list(struct("bloc", "size")), array(sentinel))
    blocs_per_list = bloc_sizes.groupBy("list").agg(blocs.alias("blocs")).drop("list")
    links = explode_pairs(blocs_per_list, "blocs", "own", "other").distinct()
    return members, symmetrize_pairs(links, "own", "other")


def build_pair_groups(
    df: DataFrame, array_col: str, traits: Sequence[Column] = ()
) -> DataFrame:
    """Group all partner pairs, with one row per group and value of the remaining columns.

    A group is keyed by `a`, `b` and `pooled`, and represents `n_pairs` pairs. These pairs all occur
    with the same values, and their elements have the `traits` of `a` and `b`, where `a <= b`.
    """
    context_cols = df.drop(array_col).columns
    short_lists, blocs = split_oversized_lists(df, array_col, traits=traits)
    pairs = explode_pairs(short_lists, array_col, "a", "b").distinct()
    singleton_cols = {"n_pairs": lit(1).cast("long"), "pooled": lit(False)}
    if blocs is None:
        return pairs.withColumns(singleton_cols)

    # A pair that also shares a short list can occur with different values than the rest of its
    # group, so it is subtracted from the group and emitted separately.
    pairs = materialize(pairs)
    overlap = materialize(blocs.meetings(pairs.select("a", "b").distinct()))
    corrections = overlap.select(
        *context_cols, *_order_pair("a_bloc", "b_bloc"), lit(-1).alias("n_pairs")
    )
    partial_counts = (
        _count_bloc_pairs(blocs).select(*corrections.columns).union(corrections)
    )
    pooled_groups = sum_by(
        partial_counts, [*context_cols, "a", "b"], ["n_pairs"]
    ).filter(col("n_pairs") > 0)
    singletons = (
        pairs.union(overlap.select(*pairs.columns))
        .distinct()
        .withColumns(singleton_cols)
    )
    return singletons.unionByName(pooled_groups.withColumn("pooled", lit(True)))


def _count_bloc_pairs(blocs: Blocs) -> DataFrame:
    """Count the element pairs represented by each link between blocs `a <= b`."""
    links = blocs.links.withColumnsRenamed({"a_bloc": "a", "b_bloc": "b"})
    links_with_sizes = lookup_join_endpoints(
        links.filter(col("a") <= col("b")), ["a", "b"], blocs.members, "id"
    )
    m, n = col("a_size"), col("b_size")
    n_pairs = when(col("a") == col("b"), shiftright(m * (m - 1), 1)).otherwise(m * n)
    return links_with_sizes.withColumn("n_pairs", n_pairs)


def find_top_partner_candidates(df: DataFrame, array_col: str, k: int) -> DataFrame:
    """Return candidate pairs `a < b` that include each element's `k` most frequent partners.

    The remaining columns are preserved, and `copies` sums to the number of lists a pair shares.
    Ties go to the smaller partner. A pair is pruned only if it is outside the top `k` for both
    of its elements.
    """
    short_lists, blocs = split_oversized_lists(df, array_col)
    pairs = explode_pairs(short_lists, array_col, "a", "b", "copies")
    if blocs is None:
        return pairs

    # Short lists can only increase a count, so a top partner that shares no short list with an
    # element must rank in the top k + 1 on long lists alone. The extra one allows for the element
    # itself.
    pairs = materialize(pairs)
    first_members = top_k_per_group(blocs.members, ["bloc"], ["id"], k + 1).select(
        "bloc", "id"
    )
    shared_counts = sum_by(blocs.links, ["a_bloc", "b_bloc"], ["copies"])
    bloc_partners = lookup_join(
        shared_counts, first_members.toDF("b_bloc", "rival"), ["b_bloc"]
    )
    top_partners = top_k_per_group(
        bloc_partners, ["a_bloc"], [desc("copies"), "rival"], k + 1
    )
    long_candidates = blocs.handed_out(
        top_partners.select(col("a_bloc").alias("bloc"), "rival")
    )
    long_candidates = long_candidates.filter(col("id") != col("rival")).select(
        *_order_pair("id", "rival")
    )
    candidates = materialize(pairs.select("a", "b").union(long_candidates).distinct())
    return pairs.union(blocs.meetings(candidates).select(*pairs.columns))
