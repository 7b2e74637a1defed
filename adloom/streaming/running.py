"""Run streaming jobs on a schedule, once over available input, or as a backfill from a table.

Each job is a function that returns an unstarted `DataStreamWriter`. Jobs do not use watermarks,
because restated metrics arrive days late and must still be counted. Micro-batches are safe to retry.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adloom.scratch import StreamInputFolder, scratch_path

REFRESH_INTERVAL = "30 minutes"
NUM_REPLAY_SLICES = 3


def run_on_schedule(
    job: DataStreamWriter, checkpoint: str, interval: str = REFRESH_INTERVAL
) -> StreamingQuery:
    """Start `job` in the background with a processing-time trigger of `interval`."""
    return (
        job.option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def run_available(job: DataStreamWriter, checkpoint: str) -> None:
    """Process all input that has arrived since the checkpoint, then stop."""
    query = (
        job.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def assign_replay_slices(
    rows: DataFrame, *key_columns: str
) -> tuple[DataFrame, Column]:
    """Build a `replay` input that assigns `rows` to slices by key hash, ignoring event time."""
    return rows, F.pmod(F.xxhash64(*key_columns), F.lit(NUM_REPLAY_SLICES))


def replay(
    job: Callable[..., DataStreamWriter], *inputs: tuple[DataFrame, Column]
) -> None:
    """Backfill a streaming job from stored tables.

    Each input pairs a DataFrame with a column giving each row's slice index. The job receives
    one stream per input. It stops after every slice and restarts from its checkpoint.
    """
    spark = inputs[0][0].sparkSession
    input_folders = [StreamInputFolder(df, slice_index) for df, slice_index in inputs]
    streams = [
        spark.readStream.schema(df.schema).parquet(
            folder.path, recursiveFileLookup=True
        )
        for (df, _), folder in zip(inputs, input_folders)
    ]
    writer = job(*streams)
    checkpoint = scratch_path(spark, "checkpoint")
    for slice_index in range(NUM_REPLAY_SLICES):
        for folder in input_folders:
            folder.deliver(slice_index)
        run_available(writer, checkpoint)
