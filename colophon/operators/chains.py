"""Pointer jumping over chains of degree-2 nodes, avoiding one search iteration per edge."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, zeroifnull

from colophon.sources.scratch import Checkpoint


def find_chain_endpoints(edges: DataFrame) -> DataFrame:
    """Follow `edges`, the outgoing (`src`, `dst`) edges of degree-2 nodes, to each chain's ends.

    Returns one row per degree-2 node `id` and direction, with the first node outside the chain as
    `end`, the path `length`, and the `last` chain node before `end`. Each iteration doubles the
    path length, so a million-node chain takes twenty iterations. On a cycle of only degree-2 nodes,
    `end` is just the node that is `length` hops away.
    """
    initial_paths = edges.select("src", "dst", "src", "dst", lit(1).cast("long"))
    paths = Checkpoint(initial_paths.toDF("id", "first", "last", "end", "length"))
    active_counts = [None]
    while True:
        next_segments = paths.rows.select(
            struct("id", "first", "last", "end", "length").alias("on")
        )
        joined = paths.rows.join(
            next_segments, expr("`on`.id = `end` AND `on`.first != last"), "left"
        )
        paths = paths.replace(
            joined.select(
                "id",
                "first",
                coalesce("on.last", "last").alias("last"),
                coalesce("on.end", "end").alias("end"),
                (col("length") + zeroifnull("on.length")).alias("length"),
                col("on").isNotNull().alias("moved"),
            )
        )
        # Every iteration completes at least one path per unfinished chain. Paths on cycles never
        # complete, so an unchanged count means only cycles remain.
        active_counts.append(paths.rows.filter("moved").count())
        if active_counts[-1] in (0, active_counts[-2]):
            return paths.rows.select("id", "last", "end", "length")
