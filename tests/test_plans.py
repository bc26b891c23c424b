"""Test the physical plan properties that queries need to scale on a large cluster."""

import inspect
import re

import pytest

from starmart.operators import skew
from starmart.registry import discover_queries
from starmart.sources import scratch
from tests.compare import assert_matches_sql

QUERIES = discover_queries()

# Exclude jobs: they return a scan of their persisted output, so the plan does not show how it was computed.
REPORT_NAMES = [
    name
    for name, query in QUERIES.items()
    if "location" not in inspect.signature(query).parameters
]


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Return a session with size-based broadcast joins disabled."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan(no_broadcasts, awkward_dir, capsys):
    def explain(name):
        QUERIES[name](no_broadcasts, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def staged(monkeypatch):
    """Record the tables written to scratch storage during a test."""
    staged_dfs = []
    original_stage_in = scratch._stage_in

    def stage_and_record(folder, df):
        staged_dfs.append(staged_df := original_stage_in(folder, df))
        return staged_df

    monkeypatch.setattr(scratch, "_stage_in", stage_and_record)
    return staged_dfs


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "amount_outliers",
        "merge_restated_days",
        "stream_fact_sales",
        "stream_top_three_channels",
    ],
)
def test_results_match_sql_without_broadcasts(no_broadcasts, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](no_broadcasts, awkward_dir), awkward_dir, f"SELECT * FROM {name}"
    )


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_plan_has_no_unscalable_operators(plan, name):
    plan_text = plan(name)
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan_text
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan_text)
    assert not re.search(
        r"Filter .*(timestamp_ntz|StringDecode)", plan_text
    ), "a parser was copied into a filter"


def test_cleaning_sales_needs_no_shuffle(plan):
    assert "Exchange" not in plan("sales_bronze")


def test_fact_sales_joins_only_channel_lookup(plan):
    assert len(re.findall(r"\w+Join ", plan("fact_sales"))) == 1


def test_product_name_scan_is_pruned_to_two_columns(plan):
    assert "ReadSchema: struct<ce_brand_flvr:string,brand_nm:string>" in plan(
        "sales_by_brand_month"
    )


@pytest.mark.parametrize(
    "name",
    [
        "brand_year_to_date",
        "rolling_distributor_sales",
        "distributor_reporting_gaps",
        "amount_outliers",
    ],
)
def test_reports_prune_columns_and_push_down_not_null_filters(plan, name):
    plan_text = plan(name)
    assert "remark" not in plan_text
    assert "PushedFilters: [IsNotNull(" in plan_text


def test_routing_does_not_read_file_contents(plan):
    assert "file_bytes" not in plan("route_raw_files")


def test_name_filters_are_pushed_down_to_upload_scan(plan):
    assert "StringStartsWith(object_name,raw/)" in plan("scan_utf16_tsv")


@pytest.mark.parametrize(
    "name", ["sales_top_three_tradegroups_by_region", "lowest_brand_by_region"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit \[distributor.*Partial", plan(name))


@pytest.mark.parametrize(
    ("name", "most_rows"),
    [
        ("star_cardinalities", 0),
        ("star_key_audit", 0),
        ("stratified_audit_sample", 20_000),
        ("catalog_star", 10_000),
    ],
)
def test_full_sales_table_is_not_staged(spark, sample_dir, staged, name, most_rows):
    QUERIES[name](spark, sample_dir).collect()
    assert sum(df.count() for df in staged) <= most_rows


def test_bronze_job_does_not_stage_file_contents(spark, awkward_dir, staged):
    QUERIES["run_bronze"](spark, awkward_dir)
    expected_columns = {
        "file_id",
        "bucket_name",
        "sales_file",
        "channel_file",
        "status",
        "reason",
    }
    assert {column for df in staged for column in df.columns} == expected_columns
