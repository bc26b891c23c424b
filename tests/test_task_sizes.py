"""Test that aggregations over row-level sales use more tasks as input grows, regardless of maxPartitionBytes."""

import re

import pytest

from starmart.operators import tasks
from starmart.plans.catalog import to_catalog_schema
from starmart.plans.loading import load_star
from starmart.registry import discover_queries
from tests.datasets import make_channel_lookup, make_sale, write_inputs

N_FILES = 9
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("many_files")
    for file_index in range(N_FILES):
        write_inputs(
            input_dir,
            sales_raw=[make_sale(volume=f"{n}.{file_index}") for n in range(1, 20)],
        )
    return write_inputs(
        input_dir, channel_raw=make_channel_lookup(("SHOP", "RETAIL", "MIX"))
    )


@pytest.fixture
def large_tasks(spark):
    """Return a session that scans all files in one task by default, with each file's open cost set to SCAN_BYTES."""
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.openCostInBytes", tasks.SCAN_BYTES)
    return session


@pytest.fixture
def most_tasks(large_tasks, many_files):
    """Return a function that runs a query and reports the maximum task count across its stages."""

    def run(name):
        tracker = large_tasks.sparkContext.statusTracker()
        previous_job_ids = set(tracker.getJobIdsForGroup())
        discover_queries()[name](large_tasks, many_files).collect()
        jobs = map(
            tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids
        )
        return max(
            stage.numTasks
            for job in jobs
            for stage in map(tracker.getStageInfo, job.stageIds)
            if stage
        )

    return run


def test_shuffle_partitions_scale_with_input_size(large_tasks, many_files, monkeypatch):
    monkeypatch.setattr(tasks, "INPUT_BYTES_PER_PARTITION", 1000)
    large_tasks.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    large_tasks.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    sales_df = large_tasks.read.parquet(f"{many_files}/sales_raw.parquet")
    with tasks.small_tasks(sales_df):
        assert sales_df.distinct().rdd.getNumPartitions() >= N_FILES


def test_small_tasks_keeps_lower_size_limit_and_restores_config_on_error(large_tasks):
    large_tasks.conf.set(MAX_PARTITION_BYTES_KEY, "64KB")
    original_conf = large_tasks.conf.getAll
    with pytest.raises(InterruptedError), tasks.small_tasks(large_tasks.range(1)):
        assert large_tasks.conf.get(MAX_PARTITION_BYTES_KEY) == "65536"
        raise InterruptedError
    assert large_tasks.conf.getAll == original_conf


def test_catalog_row_numbering_scans_sales_once(large_tasks, many_files, capsys):
    large_tasks.conf.set("spark.sql.adaptive.enabled", False)
    to_catalog_schema(load_star(large_tasks, many_files)).fact_sales.explain()
    assert (
        len(re.findall(r"FileScan parquet \[sale_date", capsys.readouterr().out)) == 1
    )


def test_catalog_star_uses_small_tasks(most_tasks):
    assert most_tasks("catalog_star") >= N_FILES


def test_amount_outliers_uses_small_tasks(most_tasks):
    assert most_tasks("amount_outliers") >= N_FILES


def test_dashboard_cube_uses_small_tasks(most_tasks):
    assert most_tasks("dashboard_cube") >= N_FILES


def test_duplicate_sales_report_uses_small_tasks(most_tasks):
    assert most_tasks("repeated_sales_report") >= N_FILES


def test_forecast_distinct_count_uses_small_tasks(most_tasks):
    assert most_tasks("forecast_brand_month") >= N_FILES
