"""Write area labels back to the source collection as keyed partial updates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from colophon.functions.areas import UNKNOWN, area_of
from colophon.plans.corrections import get_latest_areas
from colophon.sources.catalog import Source, as_catalog, read_table, write_updates
from colophon.sources.keyed import PatchedTable
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import INPROCEEDINGS
from colophon.sources.scratch import Checkpoint, frees_scratch, materialize
from colophon.sources.versioned import VersionedTable

RESET, LABEL, CORRECT = STAGES = ("reset", "label", "correct")


def _clear_areas(collection: DataFrame) -> DataFrame:
    return collection.withColumn("area", lit(None).cast("string"))


class _DatabaseTarget:
    """The conference collection, accessed through a database connector that updates by key."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark, self._source = spark, source

    def read(self) -> DataFrame:
        collection = read_table(self._spark, self._source, INPROCEEDINGS)
        return collection if "area" in collection.columns else _clear_areas(collection)

    def send(self, updates: DataFrame) -> None:
        write_updates(updates, self._source, INPROCEEDINGS)


class _WorkingCopyTarget:
    """A keyed table that is initialised once from the source files and then only updated."""

    def __init__(self, table: VersionedTable, collection: DataFrame):
        self._table = table
        self._keyed = PatchedTable(table, "_id").start_with(_clear_areas(collection))

    def read(self) -> DataFrame:
        return self._keyed.read()

    def send(self, updates: DataFrame) -> None:
        self._keyed.write(updates, self._table.next_version())


def _apply_updates_and_count(
    target: _DatabaseTarget | _WorkingCopyTarget, updates: DataFrame
) -> DataFrame:
    """Apply updates that match a paper, using its original `_id`, and return one row of counts.

    Unmatched updates are dropped so that even an upserting connector cannot insert them.
    """
    join_key = col("_id").try_cast(updates.schema["_id"].dataType).alias("key")
    papers = target.read().select(join_key, struct("_id", "area").alias("paper"))
    is_matched = col("paper").isNotNull()
    with Checkpoint(updates.toDF("key", "area").join(papers, "key", "left")) as joined:
        target.send(joined.filter(is_matched).select("paper._id", "area"))
        update_counts = joined.agg(
            count("*").alias("n_sent"),
            count_if(is_matched).alias("n_matched"),
            count_if(is_matched & ~col("area").eqNullSafe(col("paper.area"))).alias(
                "n_modified"
            ),
        )
        target_counts = target.read().agg(
            count("*").alias("n_papers"),
            count_if(col("area") == UNKNOWN).alias("n_unknown"),
        )
        counts = update_counts.unionByName(target_counts, allowMissingColumns=True)
        return materialize(
            counts.agg(*(F.sum(name).alias(name) for name in counts.columns))
        )


@frees_scratch
def run_write_back_areas(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Write areas to the conference collection as keyed updates and report counts per stage.

    `reset` sets every paper's area to `Unknown`, `label` applies the area rule, and `correct`
    applies each paper's latest correction. Any stage can be run on its own or rerun. Only `area`
    is updated, and no rows are inserted.

    A database is updated through its connector. Files cannot be updated in place, so the first run
    copies them, with null areas, to the keyed table `inproceedings` in the output folder. All runs
    with that folder then update this table.
    """
    if not stages or not set(stages) <= set(STAGES):
        raise ValueError(f"stages must be one or more of {', '.join(STAGES)}")
    job_output = Output(spark, output, source)
    changes = read_table(spark, source, "area_changes") if CORRECT in stages else None
    if as_catalog(source).holds_files:
        target = _WorkingCopyTarget(
            job_output.table(INPROCEEDINGS), read_table(spark, source, INPROCEEDINGS)
        )
    else:
        target = _DatabaseTarget(spark, source)

    def build_updates(stage: str) -> DataFrame:
        if stage == CORRECT:
            return get_latest_areas(changes)
        area = lit(UNKNOWN) if stage == RESET else area_of(col("booktitle"))
        return target.read().select("_id", area.alias("area"))

    stage_counts = [
        _apply_updates_and_count(target, build_updates(stage)).select(
            lit(stage).alias("stage"), "*"
        )
        for stage in stages
    ]
    return job_output.table("update_counts").publish(
        reduce(DataFrame.union, stage_counts)
    )
