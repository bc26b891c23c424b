"""Test that per-row optimizations are applied and do not change results. All sales data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.operators.profiling import NullCountObserver
from starmart.plans import jobs, silver
from starmart.sources.inputs import read_extract
from starmart.sources.tables import Table
from tests.compare import assert_same_rows, to_comparable_rows
from tests.datasets import make_sale, write_inputs


def test_null_count_observer_adds_no_columns_or_projection(spark, capsys):
    rows = [(1, None, {"a": None}), (2, None, None), (3, "", {}), (4, None, {})]
    observer = NullCountObserver(
        spark.createDataFrame(rows, "id int, name string, extras map<string, string>")
    )
    observer.rows.explain()
    assert "Project" not in capsys.readouterr().out
    assert observer.rows.collect() == rows
    assert observer.summary() == "4 rows, 3 columns, nulls: name 75.00%, extras 25.00%"


@pytest.mark.parametrize("looked_up", [True, False])
def test_fact_sales_looks_up_keys_in_small_dimensions_and_hashes_otherwise(
    spark, tmp_path, monkeypatch, looked_up
):
    if not looked_up:
        monkeypatch.setattr(silver, "KEY_LOOKUP_BYTES", 0)
    regions = (None, "None", "", "WEST", silver.DEFAULT_REGION)
    sales = [
        make_sale(code=code, btlr_org_lvl_a_desc=region)
        for code in (None, "792106", "14125795")
        for region in regions
    ]
    extract = read_extract(spark, write_inputs(tmp_path / "input", sales_raw=sales))
    extract = extract._replace(
        sales=extract.sales.withColumn("has_region", F.isnotnull("ce_brand_flvr"))
    )
    bronze_dfs = [
        table.read(spark) for table in jobs.run_bronze(extract, f"{tmp_path}/bronze")
    ]
    hashed_fact_df = silver.build_star(*bronze_dfs).fact_sales

    fact_dfs, build_fact = [], silver.fact_sales
    monkeypatch.setattr(
        silver,
        "fact_sales",
        lambda *args: fact_dfs.append(build_fact(*args)) or fact_dfs[-1],
    )
    stored_fact = jobs.run_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")[-1]
    assert any("/dim_brand/" in file for file in fact_dfs[-1].inputFiles()) == looked_up
    assert_same_rows(
        stored_fact.read(spark).drop("created_at"),
        to_comparable_rows(hashed_fact_df.drop("created_at")),
    )


def test_string_columns_omit_parquet_statistics_and_filter_correctly(spark, tmp_path):
    df = spark.range(50_000, numPartitions=1).withColumn(
        "name", F.when(F.col("id") > 2, F.col("id").cast("string"))
    )
    table = Table(spark, str(tmp_path), "names")
    [file] = Path(table.replace(df).path).glob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(index).is_stats_set for index in range(2)] == [True, False]
    expected = {
        "name = '30000'": 1,
        "name IS NULL": 3,
        "name IS NOT NULL": 49_997,
        "name > '9998' AND id > 9000": 1,
    }
    assert {
        condition: table.read().where(condition).count() for condition in expected
    } == expected


def test_bronze_sales_write_uses_multiple_tasks_per_core(spark, tmp_path):
    extract = read_extract(
        spark, write_inputs(tmp_path / "input", sales_raw=[make_sale()])
    )
    cores = spark.sparkContext.defaultParallelism
    multi_file_df = spark.read.parquet(*extract.sales.inputFiles() * (8 * cores))
    stored_sales, _ = jobs.run_bronze(
        extract._replace(sales=multi_file_df), f"{tmp_path}/bronze"
    )
    assert stored_sales.n_rows == 8 * cores
    assert len(stored_sales.read(spark).inputFiles()) > 2 * cores
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
