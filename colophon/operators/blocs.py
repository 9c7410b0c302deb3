"""Compact representation of oversized lists that avoids exploding them into pairs.

A list of k items yields k(k-1)/2 pairs, so a few very long lists can dominate an entire table.
Items that occur in exactly the same oversized lists form an equivalence class, called a *bloc*, and
are interchangeable with respect to those lists. One list gives one bloc and two overlapping lists
give three, regardless of length. Results for item pairs can then be derived from bloc pairs.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from colophon.operators.counting import count_by, sum_by
from colophon.operators.sizing import get_shuffle_partitions
from colophon.operators.skew import (
    HotKeys,
    lookup_join_endpoints,
    lookup_join,
    with_group_totals,
)
from colophon.operators.unnest import PAIR_CHUNK_SIZE, symmetrize_pairs, explode_pairs
from colophon.sources.scratch import materialize

# Maximum number of pairs per item that a list may be exploded into.
PAIRS_PER_ENTRY_SETTING = "spark.colophon.pairs.perEntry"
_DEFAULT_PAIRS_PER_ENTRY = 256


class Blocs:
    """The blocs of the array column `items`, computed separately for each `group_cols` key.

    All columns of `lists` other than `items` are *context* columns. `traits` are expressions over
    an item `id`; items that differ in any trait never share a bloc.

    Attributes:
        members: One row per item `id` and `group_cols` key, with its `bloc` and the bloc's `size`.
            A bloc is identified by its smallest item id.
        links: One row per context and co-occurring `a_bloc` and `b_bloc`, with the number of shared
            lists as `copies`. Links are symmetric and include a self-loop for every bloc.
    """

    def __init__(
        self,
        lists: DataFrame,
        items: str,
        group_cols: Sequence[str],
        traits: Sequence[Column],
    ):
        self._within = list(group_cols)
        self._context = [column for column in lists.columns if column != items]
        distinct_lists = count_by(
            lists.withColumn(items, sort_array(items)), lists.columns, "copies"
        )
        indexed_lists = distinct_lists.sortWithinPartitions(*lists.columns).withColumn(
            "list", monotonically_increasing_id()
        )
        memberships = materialize(
            indexed_lists.withColumn("id", explode(items)).drop(items)
        )
        self.members = materialize(self._find_members(memberships, traits))
        self.links = materialize(self._find_links(memberships))

    def meetings(self, pairs: DataFrame) -> DataFrame:
        """Inner join item pairs (`a`, `b`) to the `links` between their blocs."""
        pairs_with_blocs = lookup_join_endpoints(
            pairs, ["a", "b"], self.members.drop("size"), "id", self._within
        )
        return lookup_join(
            pairs_with_blocs, self.links, [*self._within, "a_bloc", "b_bloc"]
        )

    def strangers(self, pairs: DataFrame) -> DataFrame:
        """Return the item pairs (`a`, `b`) that do not co-occur in any oversized list."""
        materialized_pairs = materialize(pairs)
        return materialized_pairs.join(
            self.meetings(materialized_pairs), [*self._within, "a", "b"], "anti"
        )

    def pooled(self, values: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        """Sum `sum_cols` per `bloc` over every `id` in `values` that shares a list with the bloc.

        The bloc's own members are included. Any other columns of `values` become grouping keys.
        Each `id` should have only a few rows.
        """
        keys = ["bloc", *values.drop("id", *sum_cols).columns]
        values_with_blocs = values.join(
            self.members.drop("size"), [*self._within, "id"]
        )
        bloc_totals = sum_by(values_with_blocs, keys, sum_cols).withColumnRenamed(
            "bloc", "b_bloc"
        )
        adjacency, hot_keys = self._adjacency
        return sum_by(hot_keys.join(adjacency, bloc_totals), keys, sum_cols)

    def handed_out(self, per_bloc: DataFrame) -> DataFrame:
        """Replicate the rows of each `bloc` for every member `id` of that bloc."""
        return self._largest.join(self.members.drop("size"), per_bloc).drop("bloc")

    def partner_counts(self, output_col: str) -> DataFrame:
        """Count the other items that share a list with each member `id`, as `output_col`."""
        ones = self.members.select("id", *self._within, lit(1).alias(output_col))
        return self.handed_out(
            self.pooled(ones, [output_col]).withColumn(output_col, col(output_col) - 1)
        )

    def expanded(
        self, links: DataFrame, allowed_ids: DataFrame | None = None
    ) -> DataFrame:
        """Expand bloc `links` into item pairs (`a`, `b`) with a != b, for jobs needing every pair.

        The join on `a_bloc` is salted with `strip`, so expanding two large blocs is spread across
        many tasks. If `allowed_ids` is given, only items in its `id` column are paired.
        """
        join_keys = [*self._within, "a_bloc", "strip"]
        n_salts = ceil(col("size") / PAIR_CHUNK_SIZE)
        members = self.members.withColumn("strip", pmod(xxhash64("id"), n_salts))
        if allowed_ids is not None:
            members = materialize(members.join(allowed_ids, "id", "semi"))
        a_members = members.withColumnsRenamed({"id": "a", "bloc": "a_bloc"})
        bloc_pairs = links.select(*self._within, "a_bloc", col("b_bloc").alias("bloc"))
        salted_links = lookup_join(
            bloc_pairs,
            a_members.select(*join_keys).distinct(),
            [*self._within, "a_bloc"],
        )
        b_members = self._largest.join(
            members.drop("size", "strip"), salted_links
        ).drop("bloc")
        repartitioned = b_members.withColumnRenamed("id", "b").repartition(
            get_shuffle_partitions(links), *join_keys
        )
        pairs = repartitioned.join(a_members, join_keys).filter(col("a") != col("b"))
        return pairs.select(*self._within, "a", "b")

    @cached_property
    def _largest(self) -> HotKeys:
        return HotKeys.of(self.members, [*self._within, "bloc"])

    @cached_property
    def _adjacency(self) -> tuple[DataFrame, HotKeys]:
        """The distinct (`bloc`, `b_bloc`) edges, and the highest-degree blocs as hot keys."""
        edges = self.links.select(*self._within, col("a_bloc").alias("bloc"), "b_bloc")
        adjacency = (
            edges if self._context == self._within else materialize(edges.distinct())
        )
        return adjacency, HotKeys.of(adjacency, [*self._within, "b_bloc"])

    def _find_members(
        self, memberships: DataFrame, traits: Sequence[Column]
    ) -> DataFrame:
        # Compare each item's set of lists by a 128-bit digest, which supports partial aggregation.
        digest = [bit_xor(xxhash64("list", lit(seed))) for seed in (0, 1)]
        signatures = memberships.groupBy(*self._within, "id").agg(
            struct(*digest, *traits).alias("kin")
        )
        aggregations = {"bloc": F.min("id"), "size": count("*")}
        return with_group_totals(materialize(signatures), ["kin"], **aggregations).drop(
            "kin"
        )

    def _find_links(self, memberships: DataFrame) -> DataFrame:
        endpoint_cols = ["a_bloc", "b_bloc"]
        representatives = self.members.filter(col("id") == col("bloc"))
        bloc_memberships = lookup_join(
            memberships, representatives, [*self._within, "id"], "semi"
        )
        blocs_per_list = bloc_memberships.groupBy("list", "copies", *self._context).agg(
            collect_list("id").alias("blocs")
        )
        inter_bloc_links = explode_pairs(
            blocs_per_list.drop("list"), "blocs", *endpoint_cols, copies="alike"
        ).select(
            *self._context,
            *endpoint_cols,
            (col("copies") * col("alike")).alias("copies")
        )
        self_loops = bloc_memberships.withColumns(
            dict.fromkeys(endpoint_cols, col("id"))
        ).select(*inter_bloc_links.columns)
        all_links = symmetrize_pairs(inter_bloc_links, *endpoint_cols).unionByName(
            self_loops
        )
        return sum_by(all_links, [*self._context, *endpoint_cols], ["copies"])


def is_long(lists: DataFrame, items: str) -> Column:
    """Check whether a row's list is too long to explode into pairs, based only on its length."""
    max_pairs_per_item = lists.sparkSession.conf.get(
        PAIRS_PER_ENTRY_SETTING, str(_DEFAULT_PAIRS_PER_ENTRY)
    )
    return array_size(items) > 2 * int(max_pairs_per_item) + 1


def split_oversized_lists(
    lists: DataFrame,
    items: str,
    group_cols: Sequence[str] = (),
    traits: Sequence[Column] = (),
) -> tuple[DataFrame, Blocs | None]:
    """Return the rows small enough to explode into pairs, and `Blocs` for the rest (or None)."""
    oversized = lists.filter(is_long(lists, items))
    if oversized.isEmpty():
        return lists, None
    return lists.filter(~is_long(lists, items)), Blocs(
        oversized, items, group_cols, traits
    )
