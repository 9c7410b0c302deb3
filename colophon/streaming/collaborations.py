"""Streaming detection of first-time coauthor pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    md5,
    size,
    sort_array,
    struct,
    to_json,
)

from colophon.operators.skew import lookup_join
from colophon.operators.unnest import explode_pairs
from colophon.plans.feed import DELETE, EVENT_ORDER
from colophon.plans.papers import (
    AUTHOR_PAIR_KEY,
    build_coauthor_pairs,
    explode_credits,
    read_papers,
    get_author_teams,
)
from colophon.sources.catalog import Source, stream_table
from colophon.sources.keyed import KeyedTable
from colophon.sources.output import Destination, Output
from colophon.sources.scratch import Checkpoint, materialize
from colophon.streaming.batches import process_micro_batches

_NEW_PAIRS_SCHEMA = (
    "author_a string, author_b string, "
    "first struct<changed_at: timestamp, event_id: bigint, paper_id: string>"
)
# Existing teams above this size are stored as one row per member instead of one row per pair.
_LARGE_TEAM_THRESHOLD = 16


def _filter_pairs_in_same_team(pairs: DataFrame, team_members: KeyedTable) -> DataFrame:
    """Return the pairs whose two authors share a `team` in `team_members`."""
    authors = pairs.select(explode(array(*AUTHOR_PAIR_KEY)).alias("author")).distinct()
    memberships = materialize(
        team_members.read(matching=authors).select("author", "team")
    )
    author_a_col, author_b_col = AUTHOR_PAIR_KEY
    pairs_with_team = lookup_join(
        pairs, memberships.toDF(author_a_col, "team"), [author_a_col]
    )
    same_team_pairs = lookup_join(
        pairs_with_team,
        memberships.toDF(author_b_col, "team"),
        [author_b_col, "team"],
        "semi",
    )
    return same_team_pairs.select(*AUTHOR_PAIR_KEY).distinct()


def run_stream_first_collaborations(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Maintain a table of coauthor pairs that appear in the feed but in neither stored collection.

    Each pair is stored with its earliest event, which a late event with an earlier timestamp can
    replace. Deletes do not remove a pair.
    """
    job_output = Output(spark, output, source)
    teams = get_author_teams(read_papers(spark, source))
    is_large = size("authors") > _LARGE_TEAM_THRESHOLD
    small_team_pairs = explode_pairs(
        teams.filter(~is_large), "authors", *AUTHOR_PAIR_KEY
    ).distinct()
    large_teams = teams.filter(is_large).withColumn(
        "team", md5(to_json(sort_array("authors")))
    )
    known_pairs = KeyedTable(
        job_output.table("known_pairs"), AUTHOR_PAIR_KEY
    ).start_with(small_team_pairs)
    team_members = KeyedTable(job_output.table("large_teams"), ["author", "team"])
    team_members.start_with(explode_credits(large_teams).distinct())
    new_pairs = KeyedTable(job_output.table("new_pairs"), AUTHOR_PAIR_KEY).start_empty(
        _NEW_PAIRS_SCHEMA
    )

    def upsert_new_pairs(events: DataFrame, version: int) -> None:
        earliest_event = F.min("first").alias("first")
        batch_teams = events.groupBy("authors").agg(earliest_event)
        with Checkpoint(
            build_coauthor_pairs(batch_teams, "first")
            .groupBy(*AUTHOR_PAIR_KEY)
            .agg(earliest_event)
        ) as batch_pairs:
            pair_keys = batch_pairs.select(*AUTHOR_PAIR_KEY)
            existing_pairs = known_pairs.read(matching=pair_keys).union(
                _filter_pairs_in_same_team(pair_keys, team_members)
            )
            candidates = batch_pairs.join(existing_pairs, AUTHOR_PAIR_KEY, "anti")
            recorded_pairs = new_pairs.read(version - 1, matching=pair_keys).toDF(
                *AUTHOR_PAIR_KEY, "recorded"
            )
            is_new_or_earlier = col("recorded").isNull() | (
                col("first") < col("recorded")
            )
            upserts = (
                candidates.join(recorded_pairs, AUTHOR_PAIR_KEY, "left")
                .filter(is_new_or_earlier)
                .drop("recorded")
            )
            new_pairs.write(upserts, version)

    feed = stream_table(spark, source, "paper_feed").filter(col("op") != DELETE)
    event_struct = struct(*EVENT_ORDER, "paper_id").alias("first")
    process_micro_batches(
        feed.select("doc.authors", event_struct),
        job_output,
        "first_collaborations",
        upsert_new_pairs,
    )
    return new_pairs.read().select(
        *AUTHOR_PAIR_KEY,
        col("first.changed_at").alias("first_seen"),
        col("first.paper_id").alias("first_paper_id"),
    )
