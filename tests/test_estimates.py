"""Test that approximate aggregates and samples are within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starmart.analytics import queries
from starmart.quality.queries import stratified_audit_sample
from tests.compare import assert_matches_sql, to_comparable_rows, run_sql


def test_approx_listing_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT period, count(*), count(DISTINCT (distributor, code))
        FROM (SELECT unnest([strftime(day, '%Y-%m'), year::VARCHAR, 'ALL']) AS period, * FROM clean_sales)
        GROUP BY period
    """
    exact_counts = sorted(to_comparable_rows(run_sql(data_dir, query)))
    expected = [
        (period, n_sales, pytest.approx(n_listings, rel=0.05, abs=2))
        for period, n_sales, n_listings in exact_counts
    ]
    assert (
        sorted(to_comparable_rows(queries.approx_listing_counts(spark, data_dir)))
        == expected
    )


def test_approx_amount_quantiles_are_within_rank_error(spark, data_dir):
    query = "SELECT distributor, list(amount::DOUBLE ORDER BY amount) FROM clean_sales GROUP BY 1"
    amounts = dict(to_comparable_rows(run_sql(data_dir, query)))
    estimates = to_comparable_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        (name, len(values)) for name, values in amounts.items()
    )
    for distributor, n_sales, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(amounts[distributor], value)
            upper_rank = bisect_right(amounts[distributor], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * n_sales + 1
                and upper_rank >= (probability - 0.005) * n_sales - 1
            )


def test_approx_frequent_products_match_exact_counts(spark, data_dir):
    expected_sql = """
        SELECT code AS ce_brand_flvr, count(*) AS approx_sales, (sum(count(*)) OVER ())::BIGINT AS n_all_sales
        FROM clean_sales GROUP BY code QUALIFY approx_sales >= 0.005 * n_all_sales
    """
    assert_matches_sql(
        queries.approx_frequent_products(spark, data_dir), data_dir, expected_sql
    )


def test_audit_sample_is_stratified_and_representative(spark, data_dir):
    sales = to_comparable_rows(
        run_sql(
            data_dir,
            "SELECT distributor, code, sale_date, volume, date, amount FROM clean_sales",
        )
    )
    sample = to_comparable_rows(stratified_audit_sample(spark, data_dir))
    stratum_sizes = Counter(row[0] for row in sales)
    assert Counter(row[0] for row in sample) == {
        name: math.ceil(n / 100) for name, n in stratum_sizes.items()
    }
    assert Counter(sample) <= Counter(sales)
    if len(sample) >= 500:
        sample_counts_by_year = Counter(row[4].year for row in sample)
        for year, n in Counter(row[4].year for row in sales).items():
            assert sample_counts_by_year[year] / len(sample) == pytest.approx(
                n / len(sales), abs=0.1
            )
