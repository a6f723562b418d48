"""Helpers for streaming into stored tables with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse.sources.tables import Table

_LAST_BATCH_KEY = "last_stream_batch"


@dataclass(frozen=True)
class FileStreamSource:
    """The input directory, batch size and trigger interval of a file stream.

    `poll_every` is an interval such as `5 minutes`. If it is unset, the stream processes all
    available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    poll_every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to `files_per_batch` files per trigger, if set."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)


def start(
    stream: DataFrame,
    source: FileStreamSource,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from its checkpoint.

    The checkpoint is stored in the table's folder so that its batch IDs stay consistent with those
    recorded in the table's metadata.
    """
    trigger = (
        {"processingTime": source.poll_every}
        if source.poll_every
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(**trigger)
        .start()
    )


def append_once(
    table: Table, rows: DataFrame, batch_id: int, notes: Mapping[str, Any] | None = None
) -> None:
    """Append a micro-batch idempotently, skipping batch IDs that are already committed."""
    if batch_id > table.note(_LAST_BATCH_KEY, -1):
        table.append(rows, notes={**(notes or {}), _LAST_BATCH_KEY: batch_id})
