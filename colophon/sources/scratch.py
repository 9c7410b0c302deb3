"""Intermediate tables, persisted to the cluster's shared folder to survive executor loss.

Writing a table truncates lineage, like `DataFrame.checkpoint`. It also gives the planner accurate
size statistics, so a downstream join broadcasts the table only if it really is small.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from posixpath import basename, dirname
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from colophon.sources.files import TemporaryFolder, glob_literal

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result", DataFrame, None)
_job_checkpoints: ContextVar[list["Checkpoint"]] = ContextVar(
    "checkpoints of the running job"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="colophon-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files when it ends instead of waiting for garbage collection.

    A value already configured on the session is not overridden.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


class Checkpoint:
    """A DataFrame materialized as Parquet. `rows` is readable until released or the run ends."""

    def __init__(self, frame: DataFrame):
        spark = frame.sparkSession
        self._schema = frame.schema
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))
        _job_checkpoints.get([]).append(self)
        with _eager_shuffle_cleanup(spark):
            frame.write.parquet(self._folder.path, mode="append")
        self.rows = self.rows_in(spark)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Read the checkpoint in the given session, which need not be the one that wrote it."""
        return spark.read.schema(self._schema).parquet(glob_literal(self._folder.path))

    @staticmethod
    def union(checkpoints: Sequence["Checkpoint"]) -> DataFrame:
        """Read multiple checkpoints with the same schema in a single scan."""
        reader = checkpoints[0].rows.sparkSession.read.schema(checkpoints[0]._schema)
        return reader.parquet(
            *(glob_literal(checkpoint._folder.path) for checkpoint in checkpoints)
        )

    def release(self) -> None:
        """Delete the checkpoint files. `rows` and DataFrames derived from it become unreadable."""
        self._folder.remove()

    def replace(self, frame: DataFrame) -> "Checkpoint":
        """Checkpoint the next iteration's state, then release this checkpoint."""
        next_checkpoint = Checkpoint(frame)
        self.release()
        return next_checkpoint


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to avoid recomputing it in a plan that reads it several times."""
    return Checkpoint(frame).rows


def frees_scratch(job: Callable[_Arguments, _Result]) -> Callable[_Arguments, _Result]:
    """Decorate a job to release the checkpoints it creates, except those its result reads."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        checkpoints: list[Checkpoint] = []
        referenced_folders: set[str] = set()
        token = _job_checkpoints.set(checkpoints)
        try:
            result = job(*args, **kwargs)
            if checkpoints and result is not None:
                referenced_folders = {
                    basename(dirname(file)) for file in result.inputFiles()
                }
            return result
        finally:
            _job_checkpoints.reset(token)
            for checkpoint in checkpoints:
                if basename(checkpoint._folder.path) in referenced_folders:
                    _job_checkpoints.get([]).append(checkpoint)
                else:
                    checkpoint.release()

    return wrapper
