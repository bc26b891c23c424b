"""Test that models have full prediction coverage, beat a baseline on held-out sales, and have no data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.models import queries
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_comparable_rows,
    run_sql,
)
from tests.datasets import make_channel_lookup, make_sale, write_inputs

FORECAST_MONTHS_SQL = """
    SELECT brand_name, 2024::BIGINT AS year, m AS month,
        coalesce(sum(amount) FILTER (year = 2024 AND month = m), 0)::DOUBLE AS actual_usd,
        sum(amount) FILTER (day BETWEEN '2022-01-01' AND '2024-09-30') / 33 AS mean_usd
    FROM labelled_sales, range(10, 13) months(m)
    GROUP BY brand_name, m HAVING mean_usd IS NOT NULL
"""
SPLIT_SALES_SQL = """(
    SELECT *, coalesce(pkg_desc, 'UNKNOWN') AS package, day < '2024-07-01' AS is_early,
        listed AND trade_group <> 'UNKNOWN' AS has_group
    FROM labelled_sales
)"""


def query_early_and_late_periods(data_dir, query):
    return (
        to_comparable_rows(run_sql(data_dir, f"{query} AND {period_filter}"))
        for period_filter in ("is_early", "NOT is_early")
    )


def test_forecasts_cover_every_brand_with_history(spark, data_dir):
    result = queries.forecast_brand_month(spark, data_dir)
    assert_matches_sql(
        result.drop("forecast_usd"),
        data_dir,
        f"SELECT * EXCLUDE mean_usd FROM ({FORECAST_MONTHS_SQL})",
    )
    assert all(math.isfinite(row.forecast_usd) for row in result.collect())


@pytest.mark.parametrize("n_resent", [0, 30_000])
def test_forecasts_beat_mean_baseline_despite_duplicate_rows(
    spark, sample_dir, tmp_path, n_resent
):
    baseline_error = sum(
        abs(actual - mean)
        for *_, actual, mean in to_comparable_rows(
            run_sql(sample_dir, FORECAST_MONTHS_SQL)
        )
    )
    sales = run_sql(sample_dir, "SELECT * FROM sales_raw").to_pylist()
    duplicated_dir = write_inputs(
        tmp_path, sales_raw=sales + [sales[0] | {"sale_date": "3/15/2024"}] * n_resent
    )
    forecasts = queries.forecast_brand_month(spark, duplicated_dir).collect()
    assert (
        sum(abs(row.actual_usd - row.forecast_usd) for row in forecasts)
        <= 0.9 * baseline_error
    )


def test_forecasts_preserve_seasonal_peaks(spark, tmp_path):
    months = [(year, month) for year in (2022, 2023, 2024) for month in range(1, 13)]
    peak_row_counts = {10: 2000, 11: 3000, 12: 2000}
    sales = [
        make_sale(f"{month}/5/{year}", distributor=f"D{n}")
        for year, month in months
        for n in range(peak_row_counts.get(month, 250))
    ]
    forecasts = queries.forecast_brand_month(
        spark, write_inputs(tmp_path, sales_raw=sales)
    ).collect()
    assert [row.forecast_usd for row in forecasts] == pytest.approx(
        [row.actual_usd for row in forecasts], rel=0.2
    )


def evaluate_segment_fit(spark, data_dir):
    """Assert that the segments are a k-means solution and return the ratio of within-cluster to total variance."""
    sales_pdf = run_sql(
        data_dir, "SELECT distributor, trade_group FROM labelled_sales WHERE listed"
    ).to_pandas()
    crosstab = sales_pdf.value_counts().unstack(fill_value=0)
    crosstab = crosstab[crosstab.sum(axis=1) >= 20]
    rows = sorted(queries.segment_distributors(spark, data_dir).collect())
    assert [(row.distributor, row.n_sales) for row in rows] == sorted(
        crosstab.sum(axis=1).items()
    )
    if not rows:
        return 0.0
    profiles = np.array([crosstab.loc[row.distributor] / row.n_sales for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) <= set(range(6))
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    for row, profile in zip(rows, profiles):
        distances = {
            label: np.linalg.norm(profile - centroid)
            for label, centroid in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.segment], abs=0.001)
        assert row.distance <= min(distances.values()) + 0.001
    return sum(row.distance**2 for row in rows) / max(
        ((profiles - profiles.mean(axis=0)) ** 2).sum(), 1e-9
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    assert evaluate_segment_fit(spark, data_dir) <= 0.35


def test_fewer_profiles_than_segments(spark, tmp_path):
    sales = [
        make_sale(distributor=name, channel=channel)
        for name, channel in zip("ABC", ("SHOP", "SHOP", "BAR"))
    ] * 20
    channels = make_channel_lookup(("SHOP", "RETAIL", "MIX"), ("BAR", "DINING", "MIX"))
    assert (
        evaluate_segment_fit(
            spark, write_inputs(tmp_path, sales_raw=sales, channel_raw=channels)
        )
        == 0
    )


def test_trade_group_predictions_cover_all_non_training_sales(spark, data_dir):
    result = queries.predict_trade_group(spark, data_dir)
    expected = f"""
        SELECT distributor, code AS ce_brand_flvr, package AS pkg_desc, count(*) AS n_sales
        FROM {SPLIT_SALES_SQL} WHERE NOT (is_early AND has_group) GROUP BY ALL
    """
    assert_matches_sql(result.drop("predicted_group"), data_dir, expected)
    training_labels = run_sql(
        data_dir,
        f"SELECT trade_group FROM {SPLIT_SALES_SQL} WHERE is_early AND has_group",
    )
    assert set(to_comparable_rows(result.select("predicted_group"))) <= set(
        to_comparable_rows(training_labels)
    )


def test_trade_group_predictions_beat_majority_class_baseline(spark, sample_dir):
    predictions = {
        row[:3]: row[4]
        for row in to_comparable_rows(queries.predict_trade_group(spark, sample_dir))
    }
    labelled_sales_sql = f"SELECT distributor, code, package, trade_group FROM {SPLIT_SALES_SQL} WHERE has_group"
    training, held_out = query_early_and_late_periods(sample_dir, labelled_sales_sql)
    [(majority_class, _)] = Counter(row[3] for row in training).most_common(1)
    assert (
        np.mean(
            [
                (predictions[row[:3]] == row[3]) - (majority_class == row[3])
                for row in held_out
            ]
        )
        >= 0.25
    )


def test_amount_estimates_cover_all_non_training_sales(spark, data_dir):
    result = queries.estimate_missing_amounts(spark, data_dir)
    expected = f"""
        SELECT code AS ce_brand_flvr, channel AS trade_chnl_desc, package AS pkg_desc,
            count(*) - count(read_amount) AS n_missing
        FROM {SPLIT_SALES_SQL} WHERE NOT (is_early AND amount > 0) GROUP BY ALL
    """
    assert_matches_sql(result.drop("estimate_usd"), data_dir, expected)
    assert all(0 < row.estimate_usd < math.inf for row in result.collect())


def test_amount_estimates_beat_geometric_mean_baseline(spark, sample_dir):
    log_estimates = {
        row[:3]: math.log(row[4])
        for row in to_comparable_rows(
            queries.estimate_missing_amounts(spark, sample_dir)
        )
    }
    log_amounts_sql = f"SELECT code, channel, package, ln(amount) FROM {SPLIT_SALES_SQL} WHERE amount > 0"
    training, held_out = query_early_and_late_periods(sample_dir, log_amounts_sql)
    mean_log_amount = np.mean([row[3] for row in training])
    errors = np.array(
        [
            (log_estimates[row[:3]] - row[3], mean_log_amount - row[3])
            for row in held_out
        ]
    )
    model_error, baseline_error = np.linalg.norm(errors, axis=0)
    assert model_error <= 0.6 * baseline_error


def get_brand_portfolios(data_dir, period_filter):
    query = "SELECT distributor, brand_name FROM dated_sales WHERE 'UNKNOWN' NOT IN (distributor, brand_name)"
    portfolios = defaultdict(set)
    for distributor, brand in to_comparable_rows(
        run_sql(data_dir, f"{query} AND {period_filter}")
    ):
        portfolios[distributor].add(brand)
    return portfolios


def test_recommends_up_to_five_new_brands_per_distributor(spark, data_dir):
    portfolios = get_brand_portfolios(data_dir, "year < 2024")
    rows = sorted(to_comparable_rows(queries.recommend_brands(spark, data_dir)))
    assert {row[0] for row in rows} <= set(portfolios)
    for distributor, portfolio in portfolios.items():
        candidates = set().union(*portfolios.values()) - portfolio
        recommendations = [row for row in rows if row[0] == distributor]
        assert [row[1] for row in recommendations] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row[2] for row in recommendations} & candidates) == len(
            recommendations
        )


def test_recommendations_use_all_distributor_brand_pairs(spark, tmp_path):
    distributors_by_brand = {
        "COLA": range(200),
        "LIME": range(1, 101),
        "PLUM": range(101, 200),
        "KIWI": range(50, 151),
    }
    sales = [
        make_sale("1/2/2023", brand, brand, f"D{n}")
        for brand, ids in distributors_by_brand.items()
        for n in ids
    ]
    recommendations = queries.recommend_brands(
        spark, write_inputs(tmp_path, sales_raw=sales)
    ).where("distributor = 'D0'")
    assert_same_rows(
        recommendations, [("D0", 1, "KIWI"), ("D0", 2, "LIME"), ("D0", 3, "PLUM")]
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    training = get_brand_portfolios(sample_dir, "year < 2024")
    held_out = get_brand_portfolios(sample_dir, "year >= 2024")
    distributor_counts = Counter(
        brand for brands in training.values() for brand in brands
    )
    popular_brands = sorted(
        distributor_counts, key=lambda brand: (-distributor_counts[brand], brand)
    )
    baseline_hits = sum(
        len(held_out[name] & set([b for b in popular_brands if b not in portfolio][:5]))
        for name, portfolio in training.items()
    )
    hits = sum(
        brand in held_out[name]
        for name, _, brand in to_comparable_rows(
            queries.recommend_brands(spark, sample_dir)
        )
    )
    assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("forecast_brand_month", ["brand_name", "month", "forecast_usd"]),
        (
            "predict_trade_group",
            ["distributor", "ce_brand_flvr", "pkg_desc", "predicted_group"],
        ),
        (
            "estimate_missing_amounts",
            ["ce_brand_flvr", "trade_chnl_desc", "pkg_desc", "estimate_usd"],
        ),
        ("recommend_brands", ["distributor", "position", "brand_name"]),
    ],
)
def test_held_out_sales_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name, columns
):
    sales = run_sql(awkward_dir, "SELECT * FROM sales_raw").to_pylist()
    inflated_sales = [
        row | {"volume": "99999"} for row in sales if row["sale_date"] == "11/5/2024"
    ] * 30
    channels = run_sql(awkward_dir, "SELECT * FROM channel_raw").to_pylist()
    inflated_dir = write_inputs(
        tmp_path, sales_raw=sales + inflated_sales, channel_raw=channels
    )
    model = getattr(queries, name)
    assert_same_rows(
        model(spark, inflated_dir).select(columns),
        to_comparable_rows(model(spark, awkward_dir).select(columns)),
    )
