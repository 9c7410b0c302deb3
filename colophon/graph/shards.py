"""The co-author network as co-partitioned pair RDDs, for iterative message-passing jobs.

Edges and state stay cached in their partitions. Each superstep shuffles only one packed array per
pair of shards, so a value costs a few bytes per destination shard instead of one row per edge.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colophon.graph.shard import AROUND_BLOC, BLOC, TEAM, Outbox, Shard
from colophon.operators.arrays import (
    distinct,
    find,
    ranges,
    run_of,
    starts_of,
    unnested,
)
from colophon.operators.blocs import Blocs
from colophon.operators.skew import lookup_join
from colophon.sources.scratch import Checkpoint, materialize

# Target number of edges per task. An edge is counted once for each team that produces it.
EDGES_PER_SHARD_SETTING = "spark.colophon.graph.linksPerShard"
_DEFAULT_EDGES_PER_SHARD = 4_000_000
_MIN_EDGES_PER_CORE = 500_000
_CHECKPOINT_INTERVAL = 20
_ROWS_PER_BATCH = 50_000


@dataclass(eq=False)
class ShardState:
    """One cached value per shard. `passes` is the lineage depth since its `checkpoints`."""

    parts: RDD
    passes: int
    checkpoints: frozenset[Checkpoint]
    total: Any


class ShardedGraph:
    """The edges of `teams` and `blocs`, partitioned into shards whose count scales with size."""

    def __init__(self, teams: DataFrame, blocs: Blocs | None):
        self._spark = teams.sparkSession
        self._states = set[ShardState]()
        size = F.size("members").cast("long")
        n_edges = teams.agg(F.sum(size * (size - 1))).first()[0] or 0
        n_edges += blocs.members.count() + blocs.links.count() if blocs else 0
        max_edges = int(
            self._spark.conf.get(EDGES_PER_SHARD_SETTING, str(_DEFAULT_EDGES_PER_SHARD))
        )
        n_cores = min(
            self._spark.sparkContext.defaultParallelism,
            2 + n_edges // _MIN_EDGES_PER_CORE,
        )
        self.count = n_shards = n_cores * max(
            1, math.ceil(n_edges / max_edges / n_cores)
        )
        self.links_per_shard = n_edges // n_shards + 1

        def build_shard(shard_id: int, messages: Iterable) -> Iterator:
            yield shard_id, vars(
                Shard.of(shard_id, n_shards, *_concat_messages(messages, 4))
            )

        messages = self._dealt(
            _build_member_lists(teams, blocs, n_shards),
            lambda batch: _route_lists_to_shards(batch, n_shards),
        )
        self._links = messages.mapPartitionsWithIndex(
            build_shard, preservesPartitioning=True
        )
        self._links.persist(StorageLevel.MEMORY_AND_DISK)

    def load(self, df: DataFrame, init_state: Callable[..., Any]) -> ShardState:
        """Build a state by calling `init_state(shard, rows, *columns)` on each shard.

        `df` must contain `id` followed by numeric columns, with no nulls. Ids without edges are
        dropped.
        """
        n_shards, n_columns = self.count, len(df.columns)

        def route_batch(batch: pa.RecordBatch) -> Outbox:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            for dest, indices in _group_indices_by_shard(columns[0] % n_shards):
                yield dest, [column[indices] for column in columns]

        def init_shard(shard: Shard, *messages: Sequence[np.ndarray]) -> Any:
            ids, *columns = _concat_messages(enumerate(messages), n_columns)
            matched, rows = find(shard.ids, ids)
            return init_state(shard, rows, *(column[matched] for column in columns))

        return self._kept(self._mapped(init_shard, [self._dealt(df, route_batch)]), ())

    def map(
        self, function: Callable[..., Any], *states: ShardState, measure=None
    ) -> ShardState:
        """Apply `function(shard, *values)` per shard. The result's `total` sums `measure(value)`."""
        return self._kept(
            self._mapped(function, [s.parts for s in states]), states, measure
        )

    def exchange(
        self,
        state: ShardState,
        send: Callable[..., Outbox],
        receive: Callable[..., Any],
        *side_inputs: ShardState,
        measure=None,
        keep: bool = False,
    ) -> ShardState:
        """Run one superstep. `receive(shard, inbox, value, *side_inputs)` computes the next state.

        `send(shard, value)` yields (destination shard, message) pairs. The inbox is keyed by
        sender. `state` is released unless `keep` is set.
        """
        states = (state, *side_inputs)
        n_values = 1 + len(side_inputs)

        def send_with_sender_id(shard: Shard, value: Any) -> Outbox:
            return (
                (dest, (shard.number, message)) for dest, message in send(shard, value)
            )

        def receive_messages(shard: Shard, *inputs: Any) -> Any:
            inbox = dict(sorted(inputs[n_values:], key=lambda message: message[0]))
            return receive(shard, inbox, *inputs[:n_values])

        messages = self._mapped(send_with_sender_id, [state.parts]).flatMap(
            lambda record: record[1]
        )
        rdds = [*(s.parts for s in states), messages.partitionBy(self.count)]
        next_state = self._kept(self._mapped(receive_messages, rdds), states, measure)
        rdds[-1].cleanShuffleDependencies()
        if not keep:
            self.release(state)
        return next_state

    def iterate(
        self, state: ShardState, send: Callable, receive: Callable, is_active: Callable
    ) -> ShardState:
        """Repeat `exchange` until `is_active(value)` is false for every shard."""
        while (state := self.exchange(state, send, receive, measure=is_active)).total:
            pass
        return state

    def table(
        self, schema: str, get_columns: Callable[..., Sequence], *states: ShardState
    ) -> DataFrame:
        """Materialize the arrays returned by `get_columns(shard, *values)` as a DataFrame."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def serialize(record: tuple[int, Sequence]) -> Iterator:
            for offset in range(0, len(record[1][0]), _ROWS_PER_BATCH):
                yield (
                    pickle.dumps(
                        [
                            column[offset : offset + _ROWS_PER_BATCH]
                            for column in record[1]
                        ]
                    ),
                )

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload in batch[0]:
                    yield pa.record_batch(pickle.loads(payload.as_py()), arrow_schema)

        payloads = self._mapped(get_columns, [s.parts for s in states]).flatMap(
            serialize
        )
        df = self._spark.createDataFrame(payloads, "parcel binary")
        return materialize(df.mapInArrow(deserialize, schema))

    def release(self, *states: ShardState) -> None:
        """Unpersist the given states and release checkpoints that no other state depends on."""
        self._states -= set(states)
        in_use = {
            checkpoint for other in self._states for checkpoint in other.checkpoints
        }
        for state in states:
            state.parts.unpersist()
        for checkpoint in {c for state in states for c in state.checkpoints} - in_use:
            checkpoint.release()

    def close(self) -> None:
        """Release all states and unpersist the cached edges."""
        self.release(*self._states)
        self._links.unpersist()

    def _dealt(
        self, df: DataFrame, route_batch: Callable[[pa.RecordBatch], Outbox]
    ) -> RDD:
        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if messages := [
                    {"to": dest, "parcel": pickle.dumps(payload)}
                    for dest, payload in route_batch(batch)
                ]:
                    yield pa.RecordBatch.from_pylist(messages)

        return self._delivered(df.mapInArrow(serialize, "`to` long, parcel binary"))

    def _delivered(self, messages: DataFrame) -> RDD:
        return messages.rdd.map(lambda row: (row[0], pickle.loads(row[1]))).partitionBy(
            self.count
        )

    def _mapped(self, function: Callable[..., Any], rdds: Sequence[RDD]) -> RDD:
        def process_partition(shard_id: int, records: Iterable) -> Iterator:
            shard_fields, *values = (value for _, value in records)
            yield shard_id, function(Shard(**shard_fields), *values)

        # A union of RDDs that share a partitioner concatenates matching partitions, in order.
        combined = reduce(RDD.union, rdds, self._links)
        return combined.mapPartitionsWithIndex(
            process_partition, preservesPartitioning=True
        )

    def _kept(
        self, rdd: RDD, parents: Sequence[ShardState], measure=None
    ) -> ShardState:
        lineage_depth = 1 + max((parent.passes for parent in parents), default=0)
        checkpoints = frozenset().union(*(parent.checkpoints for parent in parents))
        if lineage_depth > _CHECKPOINT_INTERVAL:
            serialized = rdd.mapValues(pickle.dumps)
            checkpoint = Checkpoint(
                self._spark.createDataFrame(serialized, "shard long, parcel binary")
            )
            rdd = self._delivered(checkpoint.rows).mapValues(lambda value: value)
            lineage_depth = 0
            checkpoints = frozenset([checkpoint])
        rdd.persist(StorageLevel.MEMORY_AND_DISK)
        total = sum(rdd.values().map(measure or (lambda _: 0)).collect())
        rdd.cleanShuffleDependencies()
        self._states.add(state := ShardState(rdd, lineage_depth, checkpoints, total))
        return state


def _build_member_lists(
    teams: DataFrame, blocs: Blocs | None, n_shards: int
) -> DataFrame:
    """Build `members` lists with a role, bloc and target `shard` (-1 for every member's shard)."""
    lists = teams.select(
        lit(-1).alias("shard"), lit(TEAM), lit(0).cast("long"), "members"
    )
    if blocs is not None:
        bloc_members = blocs.members.groupBy("bloc").agg(
            collect_list("id").alias("members")
        )
        bloc_shards = blocs.members.select(
            col("bloc").alias("a_bloc"), col("id") % n_shards
        )
        shard_edges = lookup_join(
            blocs.links, bloc_shards.toDF("a_bloc", "shard").distinct(), ["a_bloc"]
        )
        neighbors = lookup_join(
            shard_edges, bloc_members.toDF("b_bloc", "members"), ["b_bloc"]
        )
        lists = lists.union(bloc_members.select(lit(-1), lit(BLOC), "bloc", "members"))
        lists = lists.union(
            neighbors.select("shard", lit(AROUND_BLOC), "a_bloc", "members")
        )
    return lists.toDF("shard", "role", "bloc", "members")


def _route_lists_to_shards(batch: pa.RecordBatch, n_shards: int) -> Outbox:
    shards, roles, blocs = (
        batch[name].to_numpy() for name in ("shard", "role", "bloc")
    )
    sizes, members = unnested(batch["members"])
    list_ids, starts = run_of(sizes), starts_of(sizes)
    destinations = np.where(shards[list_ids] < 0, members % n_shards, shards[list_ids])
    list_ids, destinations = np.divmod(
        distinct(list_ids * n_shards + destinations), n_shards
    )
    for dest, indices in _group_indices_by_shard(destinations):
        selected = list_ids[indices]
        entries = members[ranges(starts[selected], sizes[selected])]
        yield dest, (
            roles[selected].astype(np.int8),
            blocs[selected],
            sizes[selected].astype(np.int32),
            entries,
        )


def _group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shards, kind="stable")
    shard_ids, starts = np.unique(shards[order], return_index=True)
    return zip(shard_ids.tolist(), np.split(order, starts[1:]))


def _concat_messages(
    messages: Iterable[tuple[int, Sequence]], n_columns: int
) -> list[np.ndarray]:
    empty_columns = [np.zeros(0, np.int64)] * n_columns
    return list(
        map(np.concatenate, zip(empty_columns, *(payload for _, payload in messages)))
    )
