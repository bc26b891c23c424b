"""Test data quality audits and repairs on synthetic sales against hand-computed results."""

from datetime import UTC, date, datetime

from starmart.plans.loading import load_sales, load_star
from starmart.plans.queries import run_custom_kpi
from starmart.quality import cleaning, queries, star
from starmart.sources.inputs import read_extract
from tests.compare import assert_same_rows, to_comparable_rows, run_sql
from tests.datasets import make_channel_lookup, make_sale, write_inputs

CHANNELS = make_channel_lookup(
    ("SHOP", "RETAIL", "MIX"), ("RESTAURANT", "DINING", "MIX")
)


def test_validation_writes_valid_and_quarantined_rows_and_counts_violations(
    spark, tmp_path
):
    sales = [
        make_sale(volume="$1,000"),
        make_sale("1/1/2000", volume="-2"),
        make_sale("2/30/2024", volume="(5)"),
        make_sale(code=None, channel="KIOSK"),
        make_sale(None, distributor=None, channel=None),
        dict.fromkeys(make_sale()),
    ]
    extract = read_extract(
        spark, write_inputs(tmp_path, sales_raw=sales, channel_raw=CHANNELS)
    )
    result = cleaning.validate_and_quarantine_sales(extract, str(tmp_path / "out"))
    expected_valid = [(datetime(2024, 1, 2), 1000.0), (datetime(2000, 1, 1), -2.0)]
    expected_reasons = [
        ("bad_date,bad_amount",),
        ("no_code,unlisted_channel",),
        ("bad_date,no_distributor,no_channel",),
    ]
    assert_same_rows(result.passed.select("date", "usd_volume"), expected_valid)
    assert_same_rows(result.quarantined.select("reasons"), expected_reasons)
    assert result.quarantined.columns == [*extract.sales.columns, "reasons"]
    assert result.passed.count() + result.quarantined.count() + 1 == len(sales)
    rules_violated_once = [
        "bad_amount",
        "no_code",
        "no_distributor",
        "no_channel",
        "unlisted_channel",
    ]
    assert result.rule_counts == {"bad_date": 2} | dict.fromkeys(rules_violated_once, 1)


def test_summarizes_misparsed_amounts(spark, tmp_path):
    sales = [
        make_sale(volume=volume)
        for volume in ("12,50", "$1.234,5", "(5.00)", "($1,000)", "1,250", "7")
    ]
    assert_same_rows(
        queries.misread_amounts(spark, write_inputs(tmp_path, sales_raw=sales)),
        [
            ("NORTH", "decimal_comma", 2, 1251.2345, 1247.0),
            ("NORTH", "brackets", 2, 0.0, -1005.0),
        ],
    )


def test_month_shift_affects_only_ambiguous_dates_of_day_first_distributors(
    spark, tmp_path
):
    sales = [
        make_sale("25/3/2024"),
        make_sale("4/3/2024", volume="7"),
        make_sale("4/3/2024", distributor="SOUTH", volume="1"),
    ]
    assert_same_rows(
        queries.day_first_month_shift(spark, write_inputs(tmp_path, sales_raw=sales)),
        [(2024, 3, 10.0, 17.0, 7.0), (2024, 4, 8.0, 1.0, -7.0)],
    )


def test_reporting_lag(spark, tmp_path):
    sent_at = datetime(2025, 1, 10, 23, tzinfo=UTC)
    days = ["1/10/2025", "1/10/2025", "1/9/2025", "12/31/2024", "never"]
    lines = [make_sale(day, line_id=n, sent_at=sent_at) for n, day in enumerate(days)]
    january = date(2025, 1, 1)
    assert_same_rows(
        queries.feed_reporting_lag(
            spark, write_inputs(tmp_path, sales_feed=lines + lines[:1])
        ),
        [
            (january, 0, 2, 20.0, 0.5),
            (january, 1, 1, 10.0, 0.75),
            (january, 10, 1, 10.0, 1.0),
        ],
    )


def test_sales_by_region_and_weekday(spark, tmp_path):
    sales = [
        make_sale("1/1/2024"),
        make_sale("1/8/2024", volume="5"),
        make_sale("1/2/2024"),
        make_sale(btlr_org_lvl_a_desc="EAST"),
    ]
    assert_same_rows(
        run_custom_kpi(spark, write_inputs(tmp_path, sales_raw=sales)),
        [
            ("ZONE", "Monday", 2, 15.0),
            ("ZONE", "Tuesday", 1, 10.0),
            ("EAST", "Tuesday", 1, 10.0),
        ],
    )


def test_each_repair_is_based_on_original_values(spark, tmp_path):
    sales = [
        make_sale("25/3/2024"),
        make_sale("4/3/2024", volume="12,50", channel="RESTAURANTS"),
        make_sale("4/3/2024", distributor="NORTHH", volume="(5.00)"),
        make_sale("5 Mar 2024", distributor=None, channel="KIOSK", volume="(0)"),
        make_sale("never", volume=None),
    ]
    assert_same_rows(
        queries.repair_sales(
            spark, write_inputs(tmp_path, sales_raw=sales, channel_raw=CHANNELS)
        ),
        [
            (datetime(2024, 3, 25), "101", "NORTH", "SHOP", 10.0, ""),
            (
                datetime(2024, 3, 4),
                "101",
                "NORTH",
                "RESTAURANT",
                12.5,
                "date,amount,channel",
            ),
            (datetime(2024, 4, 3), "101", "NORTH", "SHOP", -5.0, "amount,distributor"),
            (datetime(2024, 3, 5), "101", "UNKNOWN", "KIOSK", 0.0, "date"),
            (datetime(2000, 1, 1), "101", "NORTH", "SHOP", 0.0, ""),
        ],
    )


def test_repairs_do_not_drop_or_duplicate_rows(spark, data_dir):
    expected = run_sql(
        data_dir, "SELECT ce_brand_flvr, count(*) FROM sales_bronze GROUP BY 1"
    )
    assert_same_rows(
        queries.repair_sales(spark, data_dir).groupBy("ce_brand_flvr").count(),
        to_comparable_rows(expected),
    )


def test_key_usage_from_sales_matches_star_schema(spark, awkward_dir):
    star_schema = load_star(spark, awkward_dir)
    usage_df = star.compute_key_usage_from_sales(
        load_sales(spark, awkward_dir), star_schema.dim_channel
    )
    assert_same_rows(usage_df, to_comparable_rows(star.compute_key_usage(star_schema)))
