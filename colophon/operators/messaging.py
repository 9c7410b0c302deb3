"""Iterative message passing over a graph without reshuffling its edges."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from colophon.operators.blocs import Blocs
from colophon.operators.counting import sum_by
from colophon.operators.sizing import partition_count_by_size
from colophon.operators.skew import SALT_COLUMN, HotKeys, lookup_join
from colophon.sources.scratch import materialize


class PartitionedEdges:
    """Materialized edges from `src` to `dst`, partitioned by source and cached on the executors.

    The edges of a high-degree vertex are salted across several partitions. If an executor is
    lost, its partitions are recomputed from the materialized edges.
    """

    def __init__(self, edges: DataFrame):
        self._hubs = HotKeys.of(edges, ["src"])
        keys = self._hubs.join_keys
        partitioned = self._hubs.scatter(edges).repartition(
            partition_count_by_size(edges), *keys
        )
        self._arcs = partitioned.sortWithinPartitions(*keys).persist()

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each message along the outgoing edges of its `id`, setting `id` to the destination.

        Only `messages` is shuffled.
        """
        outgoing = self._hubs.replicate(messages.withColumnRenamed("id", "src"))
        delivered = self._arcs.join(outgoing, self._hubs.join_keys)
        return delivered.drop(SALT_COLUMN, "src").withColumnRenamed("dst", "id")

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._arcs.unpersist()


@dataclass(frozen=True)
class CompressedGraph:
    """An undirected graph whose largest cliques are stored as `blocs` instead of explicit edges.

    `routes` holds all remaining edges, in both directions.
    """

    routes: PartitionedEdges
    blocs: Blocs | None

    def send(self, messages: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        """Send each message to all neighbours and return partial sums for each receiving `id`.

        The rows are only meaningful once `sum_cols` are summed, grouped by receiver and the
        remaining columns. The totals may be 0.
        """
        direct = self.routes.send(messages)
        if self.blocs is None:
            return direct
        bloc_messages = self.blocs.handed_out(self.blocs.pooled(messages, sum_cols))
        self_messages = messages.join(self.blocs.members, "id", "semi")
        corrections = self_messages.withColumns({name: -col(name) for name in sum_cols})
        return direct.unionByName(bloc_messages).unionByName(corrections)

    def totals(self, messages: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        """Sum `sum_cols` over neighbours' messages, grouped by `id` and the remaining columns."""
        return sum_by(
            self.send(messages, sum_cols), messages.drop(*sum_cols).columns, sum_cols
        )

    def commonest(self, labels: DataFrame) -> DataFrame:
        """Return the most frequent `label` among each `id` and its neighbours, smallest on ties."""
        votes = labels.withColumn("votes", lit(1))
        if self.blocs is None:
            return _select_majority_labels(self._tally(votes, own=votes), "id").drop(
                "votes"
            )

        # A bloc member's winning label is either the top label in the bloc's neighbourhood or
        # one that it also receives over an explicit edge.
        members = self.blocs.members.select("id", "bloc")
        bloc_votes = materialize(self.blocs.pooled(votes, ["votes"]))
        direct_votes = materialize(
            self._tally(votes, own=votes.join(members, "id", "anti"))
        )
        bloc_lookup = bloc_votes.withColumnRenamed("votes", "around")
        joined = lookup_join(
            lookup_join(direct_votes, members, ["id"]), bloc_lookup, ["bloc", "label"]
        )
        combined_votes = joined.select("id", "label", col("votes") + col("around"))
        top_bloc_labels = self.blocs.handed_out(
            _select_majority_labels(bloc_votes, "bloc")
        )
        return _select_majority_labels(
            direct_votes.union(combined_votes).unionByName(top_bloc_labels), "id"
        ).drop("votes")

    def _tally(self, votes: DataFrame, own: DataFrame) -> DataFrame:
        return sum_by(
            self.routes.send(votes).unionByName(own), ["id", "label"], ["votes"]
        )


def _select_majority_labels(vote_counts: DataFrame, key: str) -> DataFrame:
    top_label = min_by("label", struct(-col("votes"), "label"))
    return vote_counts.groupBy(key).agg(
        top_label.alias("label"), F.max("votes").alias("votes")
    )
