"""Micro-batch processing with exactly-once semantics.

Version 0 of a table is its initial state and micro-batch `n` writes version `n + 1`. A batch
handler builds only on earlier versions, and each version is written at most once. Replays are
therefore idempotent: a batch that Spark retries computes the same rows and changes nothing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from colophon.sources.files import Files
from colophon.sources.output import Output
from colophon.sources.scratch import Checkpoint, frees_scratch

# Set to a trigger interval such as "1 minute" to keep a stream running instead of catching up once.
INTERVAL_SETTING = "spark.colophon.stream.interval"


class MissingCheckpointError(RuntimeError):
    """Raised when a stream's output tables exist but its checkpoint is missing."""


def process_micro_batches(
    stream: DataFrame,
    job_output: Output,
    query_name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Start or resume `query_name`, calling `handler(batch, version)` for each micro-batch.

    Each batch is materialized first, so the handler can read it repeatedly. Spark then also knows
    its size, and broadcasts a small batch instead of shuffling the table it is joined to.
    """
    fs = Files(job_output.spark, job_output.folder)
    checkpoint_dir = f"{job_output.folder}/_checkpoints/{query_name}"
    start_marker = f"{job_output.folder}/_started_{query_name}"
    if fs.is_file(start_marker) and not fs.is_file(f"{checkpoint_dir}/metadata"):
        # Batch IDs would restart at 0, so new rows would be skipped as already written.
        raise MissingCheckpointError(
            f"restore {checkpoint_dir}, or start over in a new output folder"
        )

    @frees_scratch
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not fs.is_file(start_marker):
            fs.create(start_marker)
        handler(Checkpoint(batch).rows_in(job_output.spark), batch_id + 1)

    interval = job_output.spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
