"""Write a stream to versioned tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rainshed.sources.storage import JobFolder, write_json

_PROGRESS_INTERVAL_SECONDS = 30


def consume_stream(
    stream_df: DataFrame,
    folder: JobFolder,
    process_batch: Callable[[DataFrame, int], None],
    every_seconds: float | None,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its ID, checkpointing to `progress` in the job folder.

    After a failure, Spark replays the same batch with the same ID. No rows are lost or duplicated as long
    as `process_batch` writes its tables with that ID as the version and reads no later version.
    Each batch's duration and number of groups dropped by the watermark are written to `batches`.
    """
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", folder.path("progress"))
        .trigger(**trigger)
        .start()
    )
    last_recorded_id = -1
    try:
        while not query.awaitTermination(_PROGRESS_INTERVAL_SECONDS):
            last_recorded_id = _record_batch_progress(
                query, folder, after=last_recorded_id
            )
        _record_batch_progress(query, folder, after=last_recorded_id)
    finally:
        query.stop()


def _record_batch_progress(query: StreamingQuery, folder: JobFolder, after: int) -> int:
    """Write metrics for new batches and return the last recorded batch ID. Idle triggers run no batch and are skipped."""
    batches = [
        progress
        for progress in query.recentProgress
        if progress.batchId > after and "addBatch" in progress.durationMs
    ]
    for batch in batches:
        metrics = {
            "started_at": batch.timestamp,
            "seconds": batch.batchDuration / 1000,
            "n_groups_dropped_as_late": sum(
                state.numRowsDroppedByWatermark for state in batch.stateOperators
            ),
        }
        write_json(folder.spark, folder.path(f"batches/{batch.batchId}.json"), metrics)
    return max((batch.batchId for batch in batches), default=after)
