"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_location(spark: SparkSession) -> str:
    """Create an empty directory that all executors can access. It is kept until the application ends."""
    return _create_temporary_folder(spark).path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and return a DataFrame that reads it.

    This truncates lineage and survives executor loss. Unlike caching, it also gives the planner accurate
    size statistics for choosing between a broadcast join and a shuffle join.
    """
    return _stage_in(_create_temporary_folder(rows.sparkSession), rows)


class IterationCheckpoint:
    """Checkpoint for an iterative algorithm that retains only the latest iteration."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows``, then delete the previous checkpoint, making its DataFrame unreadable."""
        folder = _create_temporary_folder(rows.sparkSession)
        staged = _stage_in(folder, rows)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return staged


def _stage_in(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_shared_folder(spark), "starmart")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()
