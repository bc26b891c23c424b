"""Reports on the uploaded files in a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.columns import CHANNEL_COLUMNS, SALE_DATE, VOLUME
from starmart.ingest import buckets, layouts, records, routing
from starmart.operators.frames import cast_to_report_types
from starmart.plans.bronze import parse_date_and_amount
from starmart.plans.mart import count_and_total
from starmart.plans.silver import build_region_members, resolve_region_columns
from starmart.sources.inputs import read_input
from starmart.sources.scratch import create_scratch_location
from starmart.sources.tables import Table, log_stored


def route_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bucket's selected sales and channel files, or which input is missing."""
    return routing.route_buckets(_read_uploads(spark, data_dir))


def bucket_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the contents of each bucket's selected files and report its load status and any failure reason."""
    uploads = _read_uploads(spark, data_dir)
    return buckets.check_buckets(
        uploads, records.open_files(buckets.selected_uploads(uploads))
    )


def scan_utf16_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable sales files, regardless of byte order, line endings and layout."""
    sales = records.sales_records(
        records.read_blocks(_read_uploads(spark, data_dir), routing.SALES_FILE)
    )
    return sales.select(
        "file_id", SALE_DATE, *records.REQUIRED_SALES_COLUMNS, "region", VOLUME
    )


def scan_channel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable channel files."""
    channels = records.channel_records(
        records.read_blocks(_read_uploads(spark, data_dir), routing.CHANNEL_FILE)
    )
    return channels.select("file_id", *CHANNEL_COLUMNS)


def scan_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sales file's column types to reveal schema drift."""
    return layouts.column_types(_read_uploads(spark, data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header field with its normalised name, flagging empty and duplicate names."""
    return cast_to_report_types(layouts.header_names(_read_uploads(spark, data_dir)))


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sales file's date, amount and region columns, and any missing required columns."""
    return layouts.column_roles(_read_uploads(spark, data_dir))


def file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts in use, to help detect new or rare ones."""
    return layouts.distinct_layouts(_read_uploads(spark, data_dir))


def superseded_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales in files that are skipped because their bucket has a sales file whose name sorts later."""
    superseded_blocks = records.read_blocks(
        buckets.unselected_uploads(_read_uploads(spark, data_dir)), routing.SALES_FILE
    )
    sales = parse_date_and_amount(records.sales_records(superseded_blocks))
    return cast_to_report_types(
        sales.groupBy("bucket_name", "file_id").agg(*count_and_total())
    )


def quarantine_malformed_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write unreadable files and malformed lines to a quarantine table, and return it."""
    quarantine = Table(
        spark, location or create_scratch_location(spark), "file_quarantine"
    )
    log_stored(
        quarantine.replace(layouts.find_malformed_input(_read_uploads(spark, data_dir)))
    )
    return quarantine.read()


def region_sales_across_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region across all loadable buckets, using whichever region column each has, if any."""
    sales = parse_date_and_amount(
        records.sales_records(
            buckets.read_buckets(_read_uploads(spark, data_dir)).blocks
        )
    )
    return cast_to_report_types(
        build_region_members(
            sales.groupBy(*resolve_region_columns(sales)).agg(*count_and_total())
        )
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landing_files")
