"""Data quality queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.columns import CHANNEL, CODE, DISTRIBUTOR, SALE_DATE, VOLUME
from starmart.operators.frames import cast_to_report_types
from starmart.plans import silver
from starmart.plans.bronze import parse_sales
from starmart.plans.loading import load_mart, load_sales
from starmart.plans.warehouse import Warehouse
from starmart.quality import (
    cleaning,
    identities,
    outliers,
    repairs,
    senders,
    spellings,
    star,
)
from starmart.sources.inputs import (
    FEED_ENVELOPE,
    deduplicate_feed,
    feed_as_extract,
    read_extract,
    read_input,
)
from starmart.sources.scratch import create_scratch_location
from starmart.sources.tables import Table, log_stored


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rates of both inputs before and after cleaning."""
    return cast_to_report_types(
        cleaning.compute_null_rates(read_extract(spark, data_dir))
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped, nulls filled, amounts zeroed and dates defaulted by cleaning."""
    return cleaning.audit_cleaning(read_extract(spark, data_dir))


def quarantine_bad_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write valid and invalid sales to separate tables, and return the invalid ones with the rules they violate."""
    result = cleaning.validate_and_quarantine_sales(
        read_extract(spark, data_dir), location or create_scratch_location(spark)
    )
    return result.quarantined.select(
        SALE_DATE, CODE, DISTRIBUTOR, CHANNEL, VOLUME, "reasons"
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of each distributor's sales, with raw and cleaned values for manual review."""
    return cast_to_report_types(cleaning.sample_for_audit(load_sales(spark, data_dir)))


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean amount in the bronze and fact tables, which must match."""
    sales = load_sales(spark, data_dir)
    fact = silver.fact_sales(sales, _load_channel_dimension(spark, data_dir))
    return cast_to_report_types(
        star.summarize_amounts({"sales_bronze": sales, "fact_sales": fact})
    )


def star_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table and the referenced members of each dimension."""
    return star.compute_cardinalities(
        star.compute_key_usage_from_sales(
            load_sales(spark, data_dir), _load_channel_dimension(spark, data_dir)
        )
    )


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations between refreshes, when the fact table includes the feed but the dimensions do not."""
    feed_sales = parse_sales(feed_as_extract(read_input(spark, data_dir, "sales_feed")))
    return star.count_key_violations(
        star.compute_key_usage_from_sales(
            load_sales(spark, data_dir),
            _load_channel_dimension(spark, data_dir),
            feed_sales,
        )
    )


def preview_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five products and all regions."""
    sales = load_sales(spark, data_dir)
    return star.preview_members(silver.dim_brand(sales), silver.dim_region(sales))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all layers for the extract, and reconcile monthly sales from bronze through gold."""
    warehouse = Warehouse(spark, location or create_scratch_location(spark))
    warehouse.refresh(read_extract(spark, data_dir))
    return cast_to_report_types(star.reconcile_layers(warehouse))


def dim_brand_all_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every name variant of each product code, to show which codes have conflicting names."""
    return spellings.build_product_name_variants(load_sales(spark, data_dir))


def brand_month_all_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual monthly brand sales with those inflated by a dimension that has one row per name variant."""
    return cast_to_report_types(
        spellings.inflated_brand_months(load_mart(spark, data_dir))
    )


def repeated_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each distributor's sales comes from exact duplicate rows."""
    return cast_to_report_types(
        senders.summarize_duplicate_sales(read_input(spark, data_dir, "sales_raw"))
    )


def date_spelling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which distributors use day-first dates, and how much of their sales may be booked in the wrong month."""
    return cast_to_report_types(
        senders.profile_date_formats(load_sales(spark, data_dir))
    )


def day_first_month_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in monthly totals if day-first distributors' ambiguous dates were parsed as day-first."""
    return cast_to_report_types(
        senders.day_first_month_shift(load_sales(spark, data_dir))
    )


def misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the booked and likely intended totals of each distributor's decimal-comma and parenthesized amounts."""
    return cast_to_report_types(
        senders.summarize_misparsed_amounts(load_sales(spark, data_dir, having=VOLUME))
    )


def feed_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of feed sales received by number of days since the sale."""
    deduplicated_feed = deduplicate_feed(read_input(spark, data_dir, "sales_feed"))
    return cast_to_report_types(
        senders.compute_reporting_lag(parse_sales(deduplicated_feed, FEED_ENVELOPE))
    )


def distributor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more in which a distributor reported no sales."""
    return cast_to_report_types(
        senders.find_reporting_gaps(load_sales(spark, data_dir, having=SALE_DATE))
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient parsing of each date string, to show which sales the lenient parser recovers."""
    return cleaning.compare_date_parsers(load_sales(spark, data_dir))


def unlisted_channel_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels missing from the lookup table, with their sales and closest listed match."""
    return cast_to_report_types(
        identities.match_unlisted_channels(
            load_mart(spark, data_dir), _load_channel_dimension(spark, data_dir)
        )
    )


def distributor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled distributor names under their most frequent spelling."""
    return identities.cluster_distributor_names(
        load_mart(spark, data_dir, having=DISTRIBUTOR)
    )


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that identify the same product across code and name changes."""
    return cast_to_report_types(
        identities.find_product_code_families(load_mart(spark, data_dir, having=CODE))
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose amount is an outlier for their product and package."""
    return cast_to_report_types(
        outliers.amount_outliers(load_sales(spark, data_dir, having=VOLUME))
    )


def repair_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Correct misparsed dates and amounts and misspelled names, then write and return the repaired sales."""
    table = Table(spark, location or create_scratch_location(spark), "sales_repaired")
    log_stored(
        table.replace(
            repairs.apply_sales_repairs(
                load_mart(spark, data_dir), _load_channel_dimension(spark, data_dir)
            )
        )
    )
    return cast_to_report_types(table.read())


def _load_channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.dim_channel(read_input(spark, data_dir, "channel_raw"))
