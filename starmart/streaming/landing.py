"""Streaming ingestion of uploaded sales files into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import N_SALES, TOTAL
from starmart.ingest.records import read_blocks, sales_records
from starmart.ingest.routing import SALES_FILE
from starmart.plans.bronze import BAD_DATE, clean_sales_records, parse_date_and_amount
from starmart.plans.mart import count_and_total
from starmart.sources.batch_log import BatchLog
from starmart.streaming.job import StreamJob, cached


def landing_job(uploads: DataFrame, location: str) -> StreamJob:
    """Build a job that appends readable sales files to ``sales_bronze`` and logs all sales files in ``file_ledger``.

    Sales rows have the same columns as the bronze job's output. On restart, Spark replays the unfinished batch with
    the same files, and any table that already committed it skips it, so each row is written exactly once.
    """
    spark = uploads.sparkSession
    bronze, ledger = (
        BatchLog(spark, f"{location}/{name}")
        for name in ("sales_bronze", "file_ledger")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(read_blocks(batch, SALES_FILE)) as blocks:
            bronze.append(clean_sales_records(sales_records(blocks)), batch_id)
            ledger.append(_build_ledger_entries(blocks), batch_id)

    return StreamJob(
        spark, location, uploads.writeStream.foreachBatch(process_batch), ledger.read
    )


def _build_ledger_entries(blocks: DataFrame) -> DataFrame:
    """Return the load status and metrics for each sales file."""
    status = F.when(F.isnull("problem"), "loaded").otherwise("rejected")
    files = blocks.select("file_id", status.alias("status")).distinct()
    sales = parse_date_and_amount(sales_records(blocks))
    metrics = sales.groupBy("file_id").agg(
        *count_and_total(), F.count_if(BAD_DATE).alias("n_defaulted_dates")
    )
    zero_filled = (
        F.zeroifnull(name).alias(name) for name in (N_SALES, "n_defaulted_dates", TOTAL)
    )
    return files.join(metrics, "file_id", "left").select(
        "file_id", "status", *zero_filled
    )
