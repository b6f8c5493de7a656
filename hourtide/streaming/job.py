"""Base class and shared helpers for streaming jobs.

Ridership can arrive months late and must still be counted, so no watermark could safely evict a key
and a state store would grow unbounded. These jobs therefore keep no state in Spark. Each micro-batch
is aggregated, looks up only the stored rows that it affects, and upserts their new values.

Every write is tagged with its batch ID. A batch that Spark replays after a restart skips the writes
it had already committed, so each input row is counted exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourtide.session import checkpoint
from hourtide.sources.store import JobOutput, StoredTable


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and stream checkpoint together in ``output``."""

    def __init__(self, output: JobOutput) -> None:
        self.output = output

    @property
    @abstractmethod
    def table(self) -> StoredTable:
        """The job's main output table."""

    @abstractmethod
    def apply(self, batch: DataFrame, tag: str) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent for a given ``tag``."""

    def result(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute', or an available-now trigger if omitted."""
        self.output = self.output.held_open()
        writer = stream.writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(batch, f"batch-{batch_id}")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.output.path}/stream_checkpoint"
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()
        if not self.table.exists():
            self.apply(self.output.spark.createDataFrame([], stream.schema), "no-input")


def upsert_increments(
    table: StoredTable, increments: DataFrame, tag: str, *agg_exprs: Column
) -> None:
    """Add ``increments`` (one row per key) to the non-key columns of ``table``, using ``agg_exprs`` if given."""
    if table.has(tag):
        return
    if table.exists():
        increments = checkpoint(increments)
        agg_exprs = agg_exprs or [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in table.keys
        ]
        existing = table.lookup(increments.select(*table.keys))
        increments = (
            existing.unionByName(increments).groupBy(*table.keys).agg(*agg_exprs)
        )
    table.upsert(increments, tag)
