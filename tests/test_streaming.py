"""Test streaming jobs with incremental, out-of-order input and mid-batch failures."""

import logging
import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmart.ingest.folders import read_landing_area
from starmart.plans.queries import dim_channel, run_bronze
from starmart.sources.batch_log import BatchLog
from starmart.sources.inputs import stream_input
from starmart.sources.tables import Table
from starmart.streaming import feed, landing, queries
from tests.brute_force import read_raw_files
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_comparable_rows,
    run_sql,
)
from tests.datasets import (
    NEW_YEAR,
    generate_edge_case_tables,
    make_channel_lookup,
    make_sale,
    encode_utf16,
    write_inputs,
)

FEED_QUERIES = (
    "stream_fact_sales",
    "stream_brand_month",
    "stream_top_three_channels",
    "stream_feed_quality",
    "stream_new_listings",
)


@pytest.fixture
def run_in_pieces(spark, tmp_path, monkeypatch):
    """Return a runner that streams a table in three batches, failing the second after its first sink write."""

    def run(name, source_table):
        tables = generate_edge_case_tables(seed=11)
        rows = tables.pop(source_table)
        data_dir = write_inputs(tmp_path / "in", **tables, **{source_table: rows[0::3]})
        location = str(tmp_path / "out")
        query = getattr(queries, name)
        query(spark, data_dir, location)

        write_inputs(tmp_path / "in", **{source_table: rows[1::3]})
        sink, method = (
            (BatchLog, "append")
            if source_table == "landing_files"
            else (Table, "upsert")
        )
        original_write = getattr(sink, method)

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("made-up crash")

        if name == "stream_fact_sales":
            # Spark's file sink has no hook to inject a failure, so finish the batch and delete its commit log entry.
            query(spark, data_dir, location)
            for commit_file in (tmp_path / "out/checkpoint/commits").glob("*1*"):
                commit_file.unlink()
        else:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(sink, method, write_then_fail)
                query(spark, data_dir, location)

        write_inputs(tmp_path / "in", **{source_table: rows[2::3]})
        return query(spark, data_dir, location), data_dir, location

    return run


@pytest.mark.parametrize("name", FEED_QUERIES)
def test_feed_jobs_resume_after_failure(run_in_pieces, name):
    result_df, data_dir, _ = run_in_pieces(name, "sales_feed")
    assert_matches_sql(result_df, data_dir, f"SELECT * FROM {name}")


def build_expected_ledger(data_dir, work_dir):
    files = [file for file in read_raw_files(data_dir) if file.is_sales]
    sales = [
        make_sale(
            record.get(date_col),
            volume=record.get(volume_col),
            remark=str(file.file_id),
        )
        for file in files
        for date_col, volume_col, _ in [file.roles()]
        for record in file.records()
    ]
    query = "SELECT remark::BIGINT, count(*), count(*) - count(read_date), sum(amount) FROM clean_sales GROUP BY 1"
    file_stats = {
        row[0]: row[1:]
        for row in to_comparable_rows(
            run_sql(write_inputs(work_dir, sales_raw=sales), query)
        )
    }
    return [
        (
            file.file_id,
            "loaded" if file.is_readable else "rejected",
            *file_stats.get(file.file_id, (0, 0, 0.0)),
        )
        for file in files
    ]


def test_landing_ledger(spark, data_dir, tmp_path):
    assert_same_rows(
        queries.stream_landing_files(spark, data_dir),
        build_expected_ledger(data_dir, tmp_path),
    )


def test_landing_job_resumes_after_failure(spark, run_in_pieces, tmp_path):
    ledger_df, data_dir, location = run_in_pieces(
        "stream_landing_files", "landing_files"
    )
    expected = build_expected_ledger(data_dir, tmp_path / "expected")
    assert_same_rows(ledger_df, expected)
    bronze_df = spark.read.parquet(f"{location}/sales_bronze").drop("batch_id")
    assert_same_rows(
        bronze_df.groupBy("file_id").count(),
        [(file_id, n) for file_id, _, n, *_ in expected if n],
    )
    run_bronze(spark, data_dir, str(tmp_path / "batch"))
    assert (
        bronze_df.dtypes
        == Table(spark, str(tmp_path / "batch/bronze"), "sales_bronze").read().dtypes
    )


@pytest.mark.parametrize(
    "name", ["stream_new_listings", "stream_top_three_channels", "stream_brand_month"]
)
def test_micro_batch_writes_only_changed_rows(spark, tmp_path, caplog, name):
    def make_feed_line(n, line_id):
        return make_sale(
            f"1/2/{1900 + n}",
            code=str(n),
            distributor=f"D{n}",
            line_id=line_id,
            sent_at=NEW_YEAR,
        )

    history = [make_feed_line(n, n) for n in range(300)]
    data_dir = write_inputs(
        tmp_path,
        sales_feed=history,
        channel_raw=make_channel_lookup(("SHOP", "G", "T")),
    )
    getattr(queries, name)(spark, data_dir, str(tmp_path / "out"))
    write_inputs(tmp_path, sales_feed=[make_feed_line(7, 300), make_feed_line(8, 301)])
    with caplog.at_level(logging.INFO, "starmart"):
        assert (
            getattr(queries, name)(spark, data_dir, str(tmp_path / "out")).count()
            == 300
        )
    assert set(re.findall(r"v2: (\d+) rows", caplog.text)) == {"2"}


def test_landing_files_load_exactly_once_regardless_of_modification_time(
    spark, tmp_path
):
    raw_dir = tmp_path / "landing" / "bucket" / "raw"
    raw_dir.mkdir(parents=True)
    uploads = read_landing_area(spark, str(tmp_path / "landing"), streaming=True)
    job = landing.landing_job(uploads, str(tmp_path / "out"))

    (raw_dir / "sales_1.csv").write_bytes(encode_utf16("Volume\n1\n2\n"))
    job.catch_up()
    (raw_dir / "sales_0.csv").write_bytes(encode_utf16("Volume\n5\n"))
    os.utime(raw_dir / "sales_0.csv", (0, 0))
    assert_same_rows(
        job.catch_up().select("n_sales", "total_sales_usd"), [(2, 3.0), (1, 5.0)]
    )


def test_channel_reenters_top_three_with_cumulative_total(spark, tmp_path):
    def run_batch(first_id, *sales):
        lines = [
            make_sale(
                channel=channel, volume=volume, line_id=first_id + n, sent_at=NEW_YEAR
            )
            for n, (channel, volume) in enumerate(sales)
        ]
        data_dir = write_inputs(
            tmp_path,
            sales_feed=lines,
            channel_raw=make_channel_lookup(*((c, "G", "T") for c in "ABCD")),
        )
        ranking_df = queries.stream_top_three_channels(
            spark, data_dir, str(tmp_path / "out")
        )
        return to_comparable_rows(
            ranking_df.orderBy("position").select("trade_group", "total_sales_usd")
        )

    assert run_batch(0, ("A", "30"), ("B", "20"), ("C", "10")) == [
        ("A", 30),
        ("B", 20),
        ("C", 10),
    ]
    assert run_batch(3, ("D", "25")) == [("A", 30), ("D", 25), ("B", 20)]
    assert run_batch(4, ("D", "-20")) == [("A", 30), ("B", 20), ("C", 10)]


def test_job_runs_small_batches_with_processing_time_trigger(spark, tmp_path):
    for line_id in (1, 2, 1):
        data_dir = write_inputs(
            tmp_path, sales_feed=[make_sale(line_id=line_id, sent_at=NEW_YEAR)]
        )
    feed_df = stream_input(spark, data_dir, "sales_feed", batch_bytes=1)
    job = feed.feed_quality_job(
        feed_df, dim_channel(spark, data_dir), str(tmp_path / "out")
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.lastProgress.batchId >= 2
    assert job.read().select(F.sum("n_lines")).first()[0] == 2
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
