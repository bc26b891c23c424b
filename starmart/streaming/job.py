"""Helpers to start and resume streaming jobs and read their output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.session import default_settings

# RocksDB keeps state on disk instead of the heap. Changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. Each run resumes from the checkpoint under ``location``.

    ``read`` returns the output written so far. Each job must have a unique location.
    """

    spark: SparkSession
    location: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` by default."""
        writer = (
            self.writer.trigger(processingTime=every)
            if every
            else self.writer.trigger(availableNow=True)
        )
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.location}/checkpoint"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the job's output."""
        self.start().awaitTermination()
        return self.read()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        # count() materializes the cache, giving the planner accurate size statistics for the batch.
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()
