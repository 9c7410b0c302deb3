"""Fixed-point iteration that lowers integer vertex values based on their neighbors' values."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from colophon.graph.shard import Inbox, Outbox, Shard
from colophon.graph.shards import ShardedGraph, ShardState

UpdateRule = Callable[[Shard, np.ndarray, np.ndarray], np.ndarray]


def minimize_vertex_values(
    shards: ShardedGraph, initial: ShardState, rule: UpdateRule, shortcuts: DataFrame
) -> DataFrame:
    """Return each non-isolated author's `id` and converged `value`. Only changed values are sent.

    `initial` holds the starting values. `rule(shard, values, updated_slots)` computes the next ones
    from the values indexed by shard-local slot and the slots that just changed. `shortcuts` has a
    source `id`, a target id and a length: the target's value is capped at the source's value plus
    that length, regardless of their distance in the graph.
    """
    n_shards = shards.count
    infinity = np.iinfo(np.int32).max

    def init_state(shard: Shard, values: np.ndarray, local_shortcuts: tuple) -> dict:
        neighbor_values = np.full(shard.n_places, infinity, np.int32)
        values = values.astype(np.int32)
        return {
            "values": values,
            "fell": values < infinity,
            "around": neighbor_values,
            "leaps": local_shortcuts,
        }

    def send(shard: Shard, state: dict) -> Outbox:
        messages = dict(shard.offer(state["fell"], state["values"]))
        is_active = state["fell"][state["leaps"][0]]
        rows, targets, lengths = (column[is_active] for column in state["leaps"])
        owners = targets % n_shards
        limits = state["values"][rows] + lengths
        for dest in {*messages, *np.flatnonzero(np.bincount(owners)).tolist()}:
            yield dest, (
                messages.get(dest),
                targets[owners == dest],
                limits[owners == dest],
            )

    def receive(shard: Shard, inbox: Inbox, state: dict) -> dict:
        updated_slots, received = shard.heard(
            {sender: msg[0] for sender, msg in inbox.items() if msg[0]}
        )
        neighbor_values = state["around"].copy()
        neighbor_values[updated_slots] = received
        values = np.minimum(
            state["values"], rule(shard, neighbor_values, updated_slots), dtype=np.int64
        )
        for _, targets, limits in inbox.values():
            np.minimum.at(values, np.searchsorted(shard.ids, targets), limits)
        decreased = values < state["values"]
        return state | {
            "values": values.astype(np.int32),
            "fell": decreased,
            "around": neighbor_values,
        }

    shortcut_state = shards.load(shortcuts, lambda _, *columns: columns)
    start_state = shards.map(init_state, initial, shortcut_state)
    shards.release(initial, shortcut_state)
    final_state = shards.iterate(
        start_state, send, receive, lambda state: int(state["fell"].any())
    )
    return shards.table(
        "id long, value int",
        lambda shard, state: (shard.ids, state["values"]),
        final_state,
    )
