"""An append-only streaming sink that writes each batch as one Parquet partition."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import filesystem

_BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class BatchLog:
    """A log of batches at ``path``. Each commit is atomic, so any Parquet reader sees only committed rows."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit ``df`` as ``batch_id`` unless it is already committed. No other batch is modified or listed."""
        partition_path = f"{self.path}/{_BATCH_ID_COLUMN}={batch_id}"
        if not filesystem.exists(self.spark, partition_path):
            staging_dir = filesystem.TemporaryFolder(self.spark, self.path, "_pending")
            df.write.parquet(f"{staging_dir.path}/rows")
            filesystem.rename(self.spark, f"{staging_dir.path}/rows", partition_path)
            staging_dir.remove()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(_BATCH_ID_COLUMN)
