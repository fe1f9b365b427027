"""Run streaming queries with checkpointing so that they resume after a restart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    Attributes:
        files_per_batch: Maximum number of files per table in one batch. Defaults to all new files.
        poll_every: Trigger interval, such as ``"1 minute"``, at which to poll until stopped. By
            default the stream terminates once it has processed all available data.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None


CATCH_UP = Pace()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    name: str,
    pace: Pace,
    between_polls: Callable[[], None] = lambda: None,
) -> None:
    """Call ``process_batch`` on each micro-batch with a label that is stable across replays.

    Checkpoints are stored under ``folder``. In polling mode, ``between_polls`` is called once per
    interval, whether or not new rows have arrived, and never concurrently with a batch.
    """
    batch_lock = Lock()

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batch_lock:
            process_batch(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{folder}/checkpoints/{name}")
    try:
        if pace.poll_every:
            interval_sql = f"SELECT unix_seconds(timestamp_seconds(0) + INTERVAL '{pace.poll_every}')"
            poll_seconds = max(stream_df.sparkSession.sql(interval_sql).first()[0], 1)
            while not query.awaitTermination(poll_seconds):
                with batch_lock:
                    between_polls()
        query.awaitTermination()
    finally:
        query.stop()
