"""Task size limits for high-cardinality aggregations.

These tasks hold about one key per input row. Spark sizes tasks by compressed bytes, and a sales row takes about
30 times its on-disk size in a hash table, so default-sized tasks exhaust their memory and spill.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from starmart.operators.skew import estimate_largest_scan_bytes
from starmart.session import get_setting_bytes, temporary_settings
from starmart.sources.scratch import stage

# Target compressed bytes per task for file scans and shuffle reads.
SCAN_BYTES = 16 * 2**20
SHUFFLE_BYTES = 8 * 2**20
# Input file bytes per initial shuffle partition. The partition count is capped to limit driver overhead.
INPUT_BYTES_PER_PARTITION = 4 * 2**20
MAX_PARTITIONS = 20_000

_TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily limit task size so that the task count scales with the input file size of ``rows``.

    Session settings that already give smaller tasks are preserved. Unlike a repartition, this keeps partial
    aggregation before each shuffle, so a hot key never overloads a single task.
    """
    spark = rows.sparkSession
    limits = {
        key: min(limit, get_setting_bytes(spark, key))
        for key, limit in _TASK_SIZE_LIMITS.items()
    }
    configured_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    required_partitions = min(
        estimate_largest_scan_bytes(rows) // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS
    )
    with temporary_settings(
        spark,
        limits
        | {
            _INITIAL_PARTITIONS_SETTING: max(configured_partitions, required_partitions)
        },
    ):
        yield


def stage_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` under ``small_tasks`` and return the staged result."""
    with small_tasks(rows):
        return stage(rows)
