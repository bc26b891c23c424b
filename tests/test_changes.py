"""Test incremental loads for idempotency, out-of-order delivery and failure recovery. All sales are synthetic."""

import pytest
from pyspark.sql import functions as F

from starmart.changes import queries
from starmart.changes.brand_months import Batch, MonthlyBrandSales
from starmart.changes.restatements import CorrectedSales, SalesHistory
from starmart.plans.bronze import parse_sales
from starmart.plans.loading import load_sales
from starmart.sources.inputs import RESTATED_ENVELOPE, SCHEMAS, read_input
from starmart.sources.tables import Table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_comparable_rows,
    run_sql,
)
from tests.datasets import NEW_YEAR, generate_edge_case_tables, make_sale, write_inputs


@pytest.fixture
def extract(spark):
    return lambda *rows: parse_sales(spark.createDataFrame(rows, SCHEMAS["sales_raw"]))


@pytest.fixture
def delivery(spark):
    def build_delivery(delivery_id, *rows):
        records = [
            row | {"delivery_id": delivery_id, "sent_at": NEW_YEAR} for row in rows
        ]
        return parse_sales(
            spark.createDataFrame(records, SCHEMAS["sales_restated"]), RESTATED_ENVELOPE
        )

    return build_delivery


def test_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    store = CorrectedSales(spark, str(tmp_path))
    store.load(load_sales(spark, awkward_dir))
    restated_df = parse_sales(
        read_input(spark, awkward_dir, "sales_restated"), RESTATED_ENVELOPE
    )
    for delivery_id in (1, 2, -1, 0):
        store.merge(restated_df.where(F.col("delivery_id") == delivery_id))
    assert store.merge(restated_df).n_rows == 0

    merged_df = queries.merge_restated_days(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, awkward_dir, "SELECT * FROM merge_restated_days")
    expected_rejected_sql = """
        SELECT delivery_id, sale_date, volume FROM parsed_lines
        WHERE origin = 'restated' AND is_sale AND (distributor = 'UNKNOWN' OR day = '2000-01-01')
    """
    rejected_df = store.rejected.read().select("delivery_id", "sale_date", "volume")
    assert_same_rows(
        rejected_df, to_comparable_rows(run_sql(awkward_dir, expected_rejected_sql))
    )


def test_merge_rewrites_only_affected_months_and_completes_partial_delivery(
    spark, extract, delivery, tmp_path
):
    store = CorrectedSales(spark, str(tmp_path))
    store.load(
        extract(make_sale("1/2/2024"), make_sale("1/3/2024"), make_sale("2/2/2024"))
    )
    assert store.merge(delivery(5, make_sale("1/2/2024", volume="1"))).n_rows == 2
    assert (
        store.merge(
            delivery(
                5, make_sale("1/2/2024", volume="1"), make_sale("1/2/2024", volume="2")
            )
        ).n_rows
        == 3
    )
    assert store.merge(delivery(4, *[make_sale("1/2/2024")] * 3)).n_rows == 0
    stored_df = store.sales.read().select("delivery_id", "usd_volume")
    assert_same_rows(stored_df, [(5, 1.0), (5, 2.0), (None, 10.0), (None, 10.0)])


def test_version_is_unchanged_by_later_corrections_and_extracts(
    spark, extract, delivery, tmp_path
):
    history = SalesHistory(spark, str(tmp_path))
    history.load(extract(make_sale("1/2/2024"), make_sale("1/3/2024")))
    first_version = history.record(delivery(1, make_sale("1/2/2024", volume="1")))
    history.load(extract(make_sale("1/4/2024", volume="100")))
    second_version = history.record(delivery(2, make_sale("1/2/2024", volume="2")))
    assert_same_rows(
        history.distributor_totals([first_version, second_version]),
        [(1, "NORTH", 2, 11.0), (2, "NORTH", 2, 102.0)],
    )


def test_upsert_dim_brand_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df, second_run_df = (
        queries.upsert_dim_brand(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert {row.change for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(
        second_run_df,
        to_comparable_rows(first_run_df.withColumn("change", F.lit("unchanged"))),
    )


def test_brand_rename_reassigns_sales_and_totals_are_not_rounded_early(
    spark, extract, tmp_path
):
    monthly_sales = MonthlyBrandSales(spark, str(tmp_path))
    first_batch = Batch(
        "first",
        extract(
            make_sale("1/2/2024", name="LIME", volume="0.004"),
            make_sale("2/2/2024", name=None),
        ),
    )
    late_batch = Batch(
        "second", extract(make_sale("1/9/2024", name="LEMON", volume="0.004"))
    )
    assert [
        monthly_sales.apply(batch) for batch in (first_batch, late_batch, late_batch)
    ] == [True, True, False]
    assert_same_rows(
        monthly_sales.read(), [("LEMON", 2024, 1, 2, 0.01), ("LEMON", 2024, 2, 1, 10.0)]
    )


def test_batch_resumes_after_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_replace = Table.replace

    def fail_on_february_batch(table, rows, label):
        if label.startswith("2025-02"):
            raise InterruptedError
        return original_replace(table, rows, label=label)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_february_batch)
        queries.incremental_brand_month(spark, awkward_dir, str(tmp_path))

    result_df = queries.incremental_brand_month(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result_df, awkward_dir, "SELECT * FROM incremental_brand_month")
    applied_batches = [
        label.partition("_")[0]
        for label in MonthlyBrandSales(spark, str(tmp_path)).table.labels()
    ]
    assert applied_batches == [
        "extract",
        "2023-03",
        "2024-12",
        "2025-01",
        "2025-02",
        "2025-03",
    ]


def test_late_arriving_records_are_counted(spark, tmp_path):
    tables = generate_edge_case_tables(seed=13)
    feed = tables.pop("sales_feed")
    data_dir = write_inputs(tmp_path, **tables)
    for offset in range(3):
        write_inputs(tmp_path, sales_feed=feed[offset::3])
        result_df = queries.incremental_brand_month(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_matches_sql(result_df, data_dir, "SELECT * FROM incremental_brand_month")
