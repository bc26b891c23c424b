"""End-to-end tests for the bronze, silver and gold jobs, using synthetic sales and hand-calculated expected values."""

import logging
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart import cli
from starmart.ingest.folders import read_bucket
from starmart.plans import catalog, jobs, queries, silver
from starmart.plans.gold import ALL_KPIS
from starmart.plans.warehouse import Warehouse
from starmart.sources.inputs import Extract, read_extract
from starmart.sources.tables import Table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_comparable_rows,
    run_sql,
)
from tests.datasets import make_channel_lookup, make_sale, encode_utf16, write_inputs

SALES_CSV = """\
Date;CE Brand-Flvr;Brand Nm;Btlr Org Lvl C Desc;Trade Chnl Desc;$ Volume
1/1/2006;101; LEMON;NORTH;SUPERMARKET;$1,200.50
1/1/2006;101; LEMON;NORTH;SUPERMARKET;$1,200.50
1/15/2006;102;LEMON ICE  TEA;NORTH;DRUG STORE;300
2006-02-01;201;GRAPE;NORTH;RESTAURANT;300
13/2/2006;201;GRAPE;NORTH;SUPERETTE;300
4/3/2006;101; LEMON;SOUTH;SUPERMARKET;-$20.25
4/3/2006;201;GRAPE;SOUTH;KIOSK;80
2/30/2006;201;GRAPE;SOUTH;RESTAURANT;(5)
;;;;;
;;;;;10
""".replace(";", "\t")

CHANNEL_CSV = """\
TRADE_CHNL_DESC,TRADE_GROUP_DESC,TRADE_TYPE_DESC
SUPERMARKET,RETAIL,MIX
SUPERMARKET,RETAIL,MIX
DRUG STORE,RETAIL,MIX
RESTAURANT,DINING,ALCOHOLIC
SUPERETTE,,MIX
"""

SPEC_BY_KPI = {name: name for name in ALL_KPIS} | {
    "sales_top3_tradegroups_by_region": "sales_top_three_tradegroups_by_region"
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def bucket(tmp_path):
    raw_dir = tmp_path / "landing" / "bucket" / "raw"
    raw_dir.mkdir(parents=True)
    (raw_dir / "sales.csv").write_bytes(encode_utf16(SALES_CSV))
    (raw_dir / "channel.csv").write_text(CHANNEL_CSV)
    return raw_dir.parent


@pytest.mark.parametrize("way", ["one bucket, layer by layer", "landing area, at once"])
def test_pipeline_builds_kpis_from_raw_files(warehouse, bucket, way):
    if way.startswith("one"):
        cli.main(["bronze", warehouse.root, "--bucket", str(bucket)])
        cli.main(["silver", warehouse.root])
        cli.main(["gold", warehouse.root])
    else:
        cli.main(["refresh", warehouse.root, "--landing", str(bucket.parent)])

    assert_same_rows(
        warehouse.read("silver", "dim_region"),
        [("118458b64174", "DEFAULT_REGION", "DEFAULT")],
    )
    assert to_comparable_rows(
        warehouse.read("silver", "fact_sales").select(
            F.count("*"), F.count("channel_id")
        )
    ) == [(9, 7)]
    assert_same_rows(
        warehouse.read("gold", "sales_top3_tradegroups_by_region"),
        [
            ("NORTH", "SUPERMARKET", 2401.0),
            ("NORTH", "DRUG STORE", 300.0),
            ("NORTH", "RESTAURANT", 300.0),
            ("SOUTH", "RESTAURANT", 0.0),
            ("SOUTH", "SUPERMARKET", -20.25),
        ],
    )
    assert_same_rows(
        warehouse.read("gold", "sales_by_brand_month"),
        [
            ("GRAPE", 2000, 1, 0.0),
            ("GRAPE", 2006, 2, 600.0),
            ("GRAPE", 2006, 4, 80.0),
            ("LEMON", 2006, 1, 2701.0),
            ("LEMON", 2006, 4, -20.25),
            ("UNKNOWN", 2000, 1, 10.0),
        ],
    )
    assert_same_rows(
        warehouse.read("gold", "lowest_brand_by_region"),
        [
            ("NORTH", "GRAPE", 600.0),
            ("SOUTH", "LEMON", -20.25),
            ("UNKNOWN", "UNKNOWN", 10.0),
        ],
    )


def test_jobs_log_null_rates_row_counts_schemas_and_amounts(warehouse, bucket, caplog):
    with caplog.at_level(logging.INFO, "starmart"):
        cli.main(["refresh", warehouse.root, "--bucket", str(bucket)])
    assert (
        "sales_raw: 9 rows, 11 columns, nulls: sale_date 11.11%, ce_brand_flvr 11.11%"
        in caplog.text
    )
    assert "sales_bronze: 9 rows, 14 columns, nulls: brand_nm 11.11%" in caplog.text
    assert (
        "channel_raw: 5 rows, 6 columns, nulls: trade_group_desc 20.00%" in caplog.text
    )
    assert "Stored channel_bronze v1: 4 rows, file_id BIGINT" in caplog.text
    assert "sales files: invalid_amounts 1" in caplog.text
    assert "sales files: defaulted_dates 2" in caplog.text
    assert (
        "fact_sales: n_rows 9, min_usd -20.250000, max_usd 1200.500000" in caplog.text
    )


def test_custom_sql_and_published_views(spark, warehouse, bucket):
    cli.main(["refresh", warehouse.root, "--bucket", str(bucket)])
    statement = "SELECT brand, sum(USD_VOLUME) AS usd FROM {fact_sales} JOIN {dim_brand} USING (brand_id) GROUP BY 1"
    cli.main(["sql", warehouse.root, "brands", statement])
    assert_same_rows(
        warehouse.read("gold", "brands"),
        [("GRAPE", 680.0), ("LEMON", 2680.75), ("UNKNOWN", 10.0)],
    )

    cli.main(["publish", warehouse.root, "--database", "published"])
    assert spark.table("published.fact_sales").select("sale_id").distinct().count() == 9
    assert spark.table("published.lowest_brand_by_region").count() == 3
    for name in silver.StarSchema._fields:
        assert (
            spark.catalog.getTable(f"published.{name}").description
            == catalog.TABLE_DESCRIPTIONS[name]
        )
        assert all(
            column.description
            for column in spark.catalog.listColumns(f"published.{name}")
        )

    cli.main(["name", warehouse.root, "--database", "layers"])
    (bucket / "raw" / "sales2.csv").write_bytes(
        encode_utf16("\n".join(SALES_CSV.splitlines()[:2]))
    )
    cli.main(["refresh", warehouse.root, "--bucket", str(bucket)])
    assert_same_rows(spark.table("layers.brands"), [("LEMON", 1200.5)])
    assert [
        spark.table(name).count()
        for name in ("layers.sales_bronze", "published.fact_sales")
    ] == [1, 1]


def test_refresh_without_loadable_bucket_fails_and_leaves_tables_unchanged(
    spark, warehouse, bucket
):
    cli.main(["refresh", warehouse.root, "--bucket", str(bucket)])
    inventory_before = to_comparable_rows(warehouse.inventory())
    (bucket / "raw" / "sales2.csv").write_bytes(encode_utf16(SALES_CSV)[:-1])
    with pytest.raises(jobs.NoLoadableInput):
        warehouse.refresh(read_bucket(spark, str(bucket)), may_start_empty=True)
    assert_same_rows(warehouse.inventory(), inventory_before)
    report = jobs.bucket_report_table(spark, warehouse.location("bronze")).read()
    assert to_comparable_rows(report.select("status", "reason")) == [
        ("failed", "sales_bad_encoding")
    ]


def test_lenient_dates_and_query_command(spark, warehouse, tmp_path, capsys):
    data_dir = write_inputs(tmp_path, sales_raw=[make_sale("5 Mar 2024")])
    cli.main(["bronze", warehouse.root, "--extract", data_dir, "--lenient-dates"])
    assert warehouse.read("bronze", "sales_bronze").first().date == datetime(2024, 3, 5)

    cli.main(
        [
            "query",
            "sales_by_brand_month",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), [("LEMON", 2000, 1, 10.0)]
    )
    cli.main(["list"])
    assert "Monthly sales of each brand." in capsys.readouterr().out


def test_refresh_rebuilds_all_stored_kpis_from_star_schema(
    spark, warehouse, empty_dir, awkward_dir
):
    warehouse.refresh(read_extract(spark, empty_dir), kpis=ALL_KPIS)
    warehouse.refresh(read_extract(spark, awkward_dir))
    for name, spec in SPEC_BY_KPI.items():
        assert_matches_sql(
            warehouse.read("gold", name), awkward_dir, f"SELECT * FROM {spec}"
        )


def test_kpi_rows_are_sorted(spark, awkward_dir):
    top_rows = to_comparable_rows(
        queries.sales_top_three_tradegroups_by_region(spark, awkward_dir)
    )
    assert top_rows == sorted(top_rows, key=lambda row: (row[0], -row[2], row[1]))
    for query in (queries.sales_by_brand_month, queries.lowest_brand_by_region):
        rows = to_comparable_rows(query(spark, awkward_dir))
        assert rows == sorted(rows)


@pytest.fixture
def second_dir(data_dir, tmp_path):
    """Extract of the deduplicated sales feed and the latest channel lookup."""
    sales = run_sql(data_dir, "SELECT DISTINCT * FROM sales_feed").drop_columns(
        "sent_at"
    )
    channels = run_sql(
        data_dir,
        "SELECT * FROM channel_versions QUALIFY issued_on = max(issued_on) OVER ()",
    )
    return write_inputs(
        tmp_path, sales_raw=sales.to_pylist(), channel_raw=channels.to_pylist()
    )


def test_named_tables_contain_only_latest_run(spark, data_dir, second_dir):
    expected = """
        SELECT table_name, member, count(*) AS n_rows, sum(usd)::DOUBLE AS total_usd
        FROM (
            SELECT 'sales_bronze' AS table_name, distributor AS member, amount AS usd FROM labelled_sales
            UNION ALL SELECT 'fact_sales', md5(distributor)[:12], amount FROM labelled_sales
            UNION ALL SELECT 'sales_by_brand_month', brand_name, round(sum(amount), 2)::DECIMAL(38, 6)
                FROM labelled_sales GROUP BY brand_name, year, month
            UNION ALL SELECT 'sales_by_trade_group', trade_group, sum(amount)
                FROM labelled_sales WHERE listed GROUP BY trade_group
        )
        GROUP BY ALL
    """
    assert_matches_sql(
        queries.refresh_named_tables(spark, data_dir), second_dir, expected
    )


def test_full_refresh_overwrites_previous_run(spark, data_dir, second_dir):
    tables_by_layer = {
        "bronze": ["sales_bronze", "channel_bronze"],
        "silver": silver.StarSchema._fields,
        "gold": [
            "sales_top3_tradegroups_by_region",
            "sales_by_brand_month",
            "lowest_brand_by_region",
        ],
    }
    expected = []
    for layer, table_names in tables_by_layer.items():
        for name in table_names:
            amount_expr = (
                "total_sales_usd"
                if layer == "gold"
                else "usd_volume" if "sales" in name else "NULL::DOUBLE"
            )
            totals = run_sql(
                second_dir,
                f"SELECT count(*), sum({amount_expr}) FROM {SPEC_BY_KPI.get(name, name)}",
            )
            expected.append((layer, name, *to_comparable_rows(totals)[0]))
    assert_same_rows(queries.daily_full_refresh(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("layer", "last_table"),
    [
        ("bronze", "sales_bronze"),
        ("silver", "dim_date"),
        ("gold", "sales_by_brand_month"),
    ],
)
def test_failed_layer_is_reported_and_retried(
    spark, warehouse, awkward_dir, tmp_path, layer, last_table
):
    warehouse.refresh(
        read_extract(spark, write_inputs(tmp_path, sales_raw=[make_sale(code="gone")]))
    )
    pending_failures = [last_table]

    def fail_once(stored_table):
        if stored_table.name in pending_failures:
            raise InterruptedError(pending_failures.pop())

    attempts = warehouse.refresh(read_extract(spark, awkward_dir), on_stored=fail_once)
    assert [attempt.layer for attempt in attempts if attempt.error] == [layer]
    assert_matches_sql(
        warehouse.core_kpi_rows(), awkward_dir, "SELECT * FROM core_kpi_rows"
    )


@pytest.mark.parametrize("broken", ["dim_region", "fact_sales"])
def test_gold_uses_last_complete_star_schema_after_silver_failure(
    spark, warehouse, tmp_path, monkeypatch, broken
):
    warehouse.name_tables(f"stopped_at_{broken}")
    warehouse.refresh(
        read_extract(spark, write_inputs(tmp_path / "old", sales_raw=[make_sale()]))
    )
    build_table = getattr(silver, broken)
    monkeypatch.setattr(
        silver,
        broken,
        lambda *inputs: build_table(*inputs).where(
            F.raise_error("made-up stop").isNull()
        ),
    )
    new_data_dir = write_inputs(
        tmp_path / "new",
        sales_raw=[make_sale(code="201", name="GRAPE", distributor="SOUTH")],
    )
    with pytest.raises(PySparkException, match="made-up stop"):
        warehouse.refresh(read_extract(spark, new_data_dir), retries=0)

    assert warehouse.read("silver", "dim_brand").first().brand == "GRAPE"
    assert spark.table(f"stopped_at_{broken}.dim_brand").first().brand == "LEMON"
    assert (
        Table(spark, warehouse.location("silver"), "dim_brand").superseded_folders()
        == []
    )
    jobs.run_gold(spark, warehouse.location("silver"), warehouse.location("gold"))
    assert_same_rows(
        warehouse.read("gold", "lowest_brand_by_region"), [("NORTH", "LEMON", 10.0)]
    )


def test_persistent_layer_failure_blocks_downstream_layers(
    spark, warehouse, awkward_dir
):
    sales, channels = read_extract(spark, awkward_dir)
    with pytest.raises(ValueError, match="no date column"):
        warehouse.refresh(Extract(sales.drop("sale_date"), channels))
    assert {row.layer for row in warehouse.inventory().collect()} == {"bronze"}


def test_silver_requires_both_bronze_tables(spark, warehouse):
    Table(spark, warehouse.location("bronze"), "sales_bronze").replace(spark.range(1))
    with pytest.raises(FileNotFoundError, match="channel_bronze"):
        jobs.run_silver(
            spark, warehouse.location("bronze"), warehouse.location("silver")
        )


def test_silver_resolves_columns_by_name(spark):
    sales = spark.createDataFrame(
        [("2024-03-05", "7.5", "area", "south")],
        ["DATA_VENDA", "NET_VOLUME", "BTLR_ORG_LVL_B_DESC", "REGIAO"],
    )
    resolved_df = sales.select(
        silver.resolve_date_column(sales),
        silver.resolve_amount_column(sales),
        *silver.resolve_region_columns(sales),
    )
    assert to_comparable_rows(resolved_df) == [
        (datetime(2024, 3, 5), 7.5, "south", True)
    ]
    date_only_df = sales.select("DATA_VENDA")
    assert to_comparable_rows(
        date_only_df.select(
            silver.resolve_amount_column(date_only_df),
            *silver.resolve_region_columns(date_only_df),
        )
    ) == [(0.0, "DEFAULT_REGION", False)]


def test_duplicate_region_keys_do_not_fan_out_sales(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        sales_raw=[make_sale(btlr_org_lvl_a_desc=region) for region in (None, "None")],
    )
    assert queries.dim_region(spark, data_dir).count() == 2
    assert queries.run_silver(spark, data_dir).count() == 2
    assert to_comparable_rows(queries.run_custom_kpi(spark, data_dir)) == [
        (None, "Tuesday", 2, 20.0)
    ]


def test_product_key_collisions_preserve_totals_and_are_logged(spark, tmp_path, caplog):
    data_dir = write_inputs(
        tmp_path, sales_raw=[make_sale(code="792106"), make_sale(code="14125795")]
    )
    assert queries.dim_brand(spark, data_dir).count() == 2
    assert to_comparable_rows(
        queries.run_silver(spark, data_dir).select("usd_volume")
    ) == [(10.0,), (10.0,)]
    assert to_comparable_rows(
        queries.run_gold(spark, data_dir).select("total_sales_usd")
    ) == [(20.0,), (20.0,)]
    assert queries.catalog_star(spark, data_dir, str(tmp_path / "catalog")).count() == 2
    assert Table(spark, str(tmp_path / "catalog"), "dim_brand").read().count() == 1
    assert (
        caplog.text.count(
            "1 keys of dim_brand belong to several members, such as 1db4aacf2367"
        )
        == 3
    )


def test_catalog_star(spark, data_dir, tmp_path):
    fact = queries.catalog_star(spark, data_dir, str(tmp_path))
    expected = """
        SELECT brand_id, distributor_id, region_id, channel_id, strftime(date, '%Y%m%d')::BIGINT AS date_id,
            usd_volume, created_at AS loaded_at
        FROM fact_sales
    """
    assert_matches_sql(fact.drop("sale_id"), data_dir, expected)
    assert fact.select(F.count_distinct("sale_id")).first()[0] == fact.count()

    published_star = silver.read_star(spark, str(tmp_path))
    for dimension in published_star.dimensions().values():
        join_key = dimension.columns[0]
        assert (
            fact.join(dimension, join_key).count()
            == fact.select(F.count(join_key)).first()[0]
        )
    assert all(
        f.metadata["comment"] and f.metadata["table_comment"]
        for table in published_star
        for f in table.schema
    )
    assert Table(spark, str(tmp_path), "data_dictionary").read().count() == sum(
        len(t.columns) for t in published_star
    )


def test_sale_ids_do_not_depend_on_row_order(spark, tmp_path):
    sales = [
        make_sale(volume=str(n % 7), channel=channel)
        for n in range(30)
        for channel in ("SHOP", "BAR", "PUB")
    ]
    channels = make_channel_lookup(("SHOP", "RETAIL", "MIX"))
    forward_df, reversed_df = (
        queries.catalog_star(
            spark, write_inputs(tmp_path / name, sales_raw=rows, channel_raw=channels)
        )
        for name, rows in (("forward", sales), ("backward", sales[::-1]))
    )
    assert_same_rows(
        forward_df.drop("loaded_at"), to_comparable_rows(reversed_df.drop("loaded_at"))
    )
