"""Test file ingestion against Python's codecs and CSV reader. All file contents are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.columns import CHANNEL_COLUMNS
from starmart.functions import delimited
from starmart.ingest import buckets, folders, queries, records
from starmart.plans import jobs
from starmart.plans import queries as layers
from starmart.plans.warehouse import Warehouse
from starmart.sources.inputs import read_input
from tests.brute_force import RawFile, find_loadable_buckets, read_raw_files
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_comparable_rows,
    run_sql,
)
from tests.datasets import (
    make_channel_lookup,
    make_sale,
    uploads,
    encode_utf16,
    write_inputs,
)

NAMED_COLUMNS = ("CE_BRAND_FLVR", "BRAND_NM", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC")


def list_readable_sales_files(data_dir):
    return [
        file for file in read_raw_files(data_dir) if file.is_sales and file.is_readable
    ]


def read_sales_rows(file):
    date, volume, region = file.roles()
    return [
        tuple(map(record.get, (date, *NAMED_COLUMNS, region, volume)))
        for record in file.records()
    ]


def read_channel_rows(file):
    return [
        tuple(record.get(name.upper()) for name in CHANNEL_COLUMNS)
        for record in file.records()
    ]


@pytest.fixture(scope="module")
def loaded_dir(data_dir, tmp_path_factory):
    """Extract of the loadable buckets: remark holds the bucket, and a null area marks a missing region column."""
    buckets = find_loadable_buckets(data_dir)
    sales = [
        make_sale(
            *values,
            volume,
            btlr_org_lvl_a_desc=region,
            btlr_org_lvl_b_desc=file.roles()[2],
            remark=file.bucket,
        )
        for file, _ in buckets
        for *values, region, volume in read_sales_rows(file)
    ]
    channels = make_channel_lookup(
        *(row for _, file in buckets for row in read_channel_rows(file))
    )
    return write_inputs(
        tmp_path_factory.mktemp("loaded"), sales_raw=sales, channel_raw=channels
    )


def test_sales_records(spark, data_dir):
    expected = [
        (file.file_id, *row)
        for file in list_readable_sales_files(data_dir)
        for row in read_sales_rows(file)
    ]
    assert_same_rows(queries.scan_utf16_tsv(spark, data_dir), expected)


def test_channel_records(spark, data_dir):
    expected = [
        (file.file_id, *row)
        for file in read_raw_files(data_dir)
        if not file.is_sales
        for row in read_channel_rows(file)
    ]
    assert_same_rows(queries.scan_channel_csv(spark, data_dir), expected)


def test_header_names(spark, data_dir):
    def get_status(file, name):
        return (
            "empty_name"
            if not name
            else "duplicate_name" if file.header.count(name) > 1 else "ok"
        )

    expected = [
        (file.file_id, position, raw, name, get_status(file, name))
        for file in read_raw_files(data_dir)
        for position, (raw, name) in enumerate(zip(file.raw_header, file.header), 1)
    ]
    assert_same_rows(queries.normalize_columns(spark, data_dir), expected)


def test_column_roles(spark, data_dir):
    expected = [
        (
            file.file_id,
            *file.roles(),
            ",".join(name for name in NAMED_COLUMNS if name not in file.header),
        )
        for file in list_readable_sales_files(data_dir)
    ]
    assert_same_rows(queries.resolve_columns(spark, data_dir), expected)


def test_file_layouts(spark, data_dir):
    files_by_layout = defaultdict(list)
    for file in read_raw_files(data_dir):
        if file.is_readable:
            files_by_layout[
                "sales" if file.is_sales else "channel", ",".join(file.header)
            ].append(file)
    expected = [
        (
            *layout,
            len(files),
            len({file.bucket for file in files}),
            min(file.file_id for file in files),
        )
        for layout, files in files_by_layout.items()
    ]
    assert_same_rows(queries.file_layouts(spark, data_dir), expected)


def test_superseded_files(spark, tmp_path):
    contents = {
        "raw/a_sales.csv": "Volume\n$1.50\n(2)\n3",
        "raw/b_sales.csv": "Volume",
        "raw/c_sales.csv": "Volume\n9",
    }
    files = [("first", name, encode_utf16(text)) for name, text in contents.items()]
    data_dir = write_inputs(
        tmp_path, landing_files=uploads(*files, ("second", *files[0][1:]))
    )
    assert_same_rows(
        queries.superseded_sales_files(spark, data_dir), [("first", 1, 3, 4.5)]
    )


def test_column_types(spark, data_dir):
    def profile_column(cells):
        values = [cell.strip(" ") for cell in cells if cell is not None]
        type_matches = {
            "string": not cells,
            "bigint": len(values) == len(cells)
            and all(re.fullmatch(r"[+-]?\d{1,18}", v) for v in values),
            "double": all(
                re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v)
                for v in values
            ),
            "boolean": all(v.lower() in ("true", "false") for v in values),
        }
        return (
            next((name for name, matches in type_matches.items() if matches), "string"),
            len(values),
            len(cells) - len(values),
        )

    expected = [
        (file.file_id, name, *profile_column([record[name] for record in rows]))
        for file in list_readable_sales_files(data_dir)
        for rows in [file.records()]
        for name in file.header
    ]
    assert_same_rows(queries.scan_infer_types(spark, data_dir), expected)


def test_infers_all_supported_types(spark, tmp_path):
    text = "whole\tgappy\tlong\tflag\tvoid\tmoney\n-1\t1\t1234567890123456789\tTRUE\t\t$1\n 2 \t\t1\tfalse\tNA\t2\n"
    data_dir = write_inputs(
        tmp_path, landing_files=uploads(("b", "raw/sales.csv", encode_utf16(text)))
    )
    assert dict(
        queries.scan_infer_types(spark, data_dir)
        .select("column_name", "inferred_type")
        .collect()
    ) == {
        "WHOLE": "bigint",
        "GAPPY": "double",
        "LONG": "double",
        "FLAG": "boolean",
        "VOID": "double",
        "MONEY": "string",
    }


def test_quarantines_malformed_files_and_lines(spark, data_dir):
    expected = []
    for file in read_raw_files(data_dir):
        if not file.is_readable:
            expected.append(
                (file.file_id, 0, "bad_header" if file.lines else "bad_encoding", None)
            )
            continue
        for line_no, line in enumerate(file.lines, 1):
            field_count_diff = len(file.fields(line)) - len(file.header)
            if line and field_count_diff:
                expected.append(
                    (
                        file.file_id,
                        line_no,
                        "too_many_fields" if field_count_diff > 0 else "too_few_fields",
                        line,
                    )
                )
    assert_same_rows(queries.quarantine_malformed_files(spark, data_dir), expected)


def test_bronze_job_loads_readable_buckets(spark, data_dir, loaded_dir, tmp_path):
    expected = """
        SELECT remark AS bucket_name, date, ce_brand_flvr, brand_nm, btlr_org_lvl_c_desc, trade_chnl_desc,
            btlr_org_lvl_a_desc AS region, usd_volume, source_file, loaded_at
        FROM sales_bronze
    """
    assert_matches_sql(
        layers.run_bronze(spark, data_dir, str(tmp_path)), loaded_dir, expected
    )
    report = jobs.bucket_report_table(spark, f"{tmp_path}/bronze").read()
    expected_buckets = [(file.bucket,) for file, _ in find_loadable_buckets(data_dir)]
    assert_same_rows(
        report.where("status = 'loaded'").select("bucket_name"), expected_buckets
    )


def test_all_layers_from_files(spark, data_dir, loaded_dir):
    assert_matches_sql(
        layers.run_all_layers(spark, data_dir),
        loaded_dir,
        "SELECT * FROM core_kpi_rows",
    )


def test_regions_across_layouts(spark, data_dir, loaded_dir):
    expected = """
        SELECT
            if(btlr_org_lvl_b_desc IS NULL, md5('DEFAULT_REGION')[:12], region_id) AS region_id,
            if(btlr_org_lvl_b_desc IS NULL, 'DEFAULT_REGION', region_name) AS region_name,
            if(btlr_org_lvl_b_desc IS NULL, 'DEFAULT', region_code) AS region_code,
            count(*) AS n_sales,
            sum(amount)::DOUBLE AS total_sales_usd
        FROM clean_sales JOIN dim_region ON region_name IS NOT DISTINCT FROM btlr_org_lvl_a_desc
        GROUP BY 1, 2, 3
    """
    assert_matches_sql(
        queries.region_sales_across_layouts(spark, data_dir), loaded_dir, expected
    )


def test_failed_buckets_report_failure_reason(spark, awkward_dir):
    reasons = dict(
        queries.bucket_load_report(spark, awkward_dir)
        .select("bucket_name", "reason")
        .collect()
    )
    expected = {
        "bucket-0": None,
        "bucket-4": "sales_bad_header",
        "bucket-7": "channel_bad_encoding",
        "bucket-8": "sales_bad_encoding",
        "bucket-15": "channel_bad_header",
        "lost": "no_objects",
        "shouting": "no_sales",
        "half": "no_channel",
    }
    assert {bucket: reasons[bucket] for bucket in expected} == expected


def test_bronze_keeps_extra_columns_and_deduplicates_channels_per_bucket(
    spark, tmp_path
):
    sales = encode_utf16("Date\t2024 plan %\tPromo?\n1/2/2024\t7\tNA\n\t\tyes\n")
    channels = b"Trade Chnl Desc,Owner\nSHOP,\nSHOP,NA\nSHOP\nSHOP,UNKNOWN\n"
    files = [
        (b, name, data)
        for b in "ab"
        for name, data in (("raw/sales.csv", sales), ("raw/channel.csv", channels))
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    layers.run_bronze(
        spark, write_inputs(tmp_path, landing_files=uploads(*files)), warehouse.root
    )

    extra_columns = [
        row.extra_columns
        for row in warehouse.read("bronze", "sales_bronze").orderBy("date").collect()
    ]
    assert (
        extra_columns
        == [{"COL_2024_PLAN": None, "PROMO": "yes"}] * 2
        + [{"COL_2024_PLAN": "7", "PROMO": None}] * 2
    )
    channels_df = warehouse.read("bronze", "channel_bronze").select(
        "bucket_name", *CHANNEL_COLUMNS, "extra_columns.OWNER"
    )
    assert_same_rows(
        channels_df,
        [(bucket, "SHOP", "UNKNOWN", "UNKNOWN", "UNKNOWN") for bucket in "aabb"],
    )


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "SHARED_FILE_BYTES", 1000)
    text = "\r\n".join(["n", *map(str, range(2, 50_001))])
    files = [
        ("large", "raw/sales.csv", encode_utf16(text)),
        ("small", "raw/sales.csv", encode_utf16("n\n2")),
    ]
    data_dir = write_inputs(tmp_path, landing_files=uploads(*files))
    lines = records.file_lines(
        records.read_blocks(read_input(spark, data_dir, "landing_files"))
    )
    assert lines.where("try_cast(line AS bigint) = line_no").count() == 50_000
    partitions = lines.select("bucket_name", F.spark_partition_id()).distinct()
    assert Counter(row.bucket_name for row in partitions.collect()) == {
        "large": 4,
        "small": 1,
    }


def test_utf16_is_validated_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(delimited, "CHECKED_BYTES", 4)
    texts = [
        "\ufeff" + "".join(units)
        for length in range(6)
        for units in product("a\ud83d\ude00", repeat=length)
    ]
    files = [
        text.encode(encoding, "surrogatepass")
        for text in texts
        for encoding in ("utf-16-le", "utf-16-be")
    ]
    files += [data[:-1] for data in files] + [b"", b"a\0"]
    result = spark.createDataFrame(zip(files), "data binary").select(
        "data", delimited.is_utf16(F.col("data"))
    )
    assert_same_rows(
        result, [(data, bool(RawFile(0, "b", "sales", data).lines)) for data in files]
    )


@pytest.fixture(params=["whole", "in ranges"])
def file_reading(request, monkeypatch):
    """Read files on disk whole, or force split reads by setting the size threshold to zero."""
    if request.param == "in ranges":
        monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", 0)


def write_bucket(folder, sales, channels=b"Trade Chnl Desc\nSHOP\n", name="sales.csv"):
    (folder / "raw").mkdir(parents=True, exist_ok=True)
    (folder / "raw" / name).write_bytes(sales)
    (folder / "raw" / "channel.csv").write_bytes(channels)
    return str(folder)


@pytest.mark.parametrize("big_endian", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_sales_file_on_disk_is_read_in_splits(
    spark, tmp_path, monkeypatch, big_endian, line_end
):
    monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", 1000)
    lines = [
        '"Date"\tRegion\tNote',
        *(f'{n}\tSÜD 😀\t"a\t""b"""' for n in range(3000)),
        "",
        "NA\t back\\slash ",
    ]
    bucket = write_bucket(tmp_path, encode_utf16(line_end.join(lines), big_endian))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 20_001)

    sales = (
        buckets.read_buckets(folders.read_bucket(small_split_session, bucket))
        .records()
        .sales
    )
    rows = to_comparable_rows(
        sales.select(
            "sale_date", "region", "extra_columns.NOTE", F.spark_partition_id()
        )
    )
    assert len({row[3] for row in rows}) > 4
    expected = [
        *((str(n), "SÜD 😀", 'a\t"b"') for n in range(3000)),
        (None, " back\\slash ", None),
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)


def test_whole_file_and_split_reads_apply_same_parsing_rules(
    spark, tmp_path, file_reading
):
    sales = encode_utf16(
        "Date\tVolume\r\nfirst\t1\r\ntoo\tmany\tfields\r\n\t\r\n\ufeffshort\r\n"
    )
    write_bucket(
        tmp_path / "sound",
        sales,
        "# a,Trade Chnl Desc\n########,1\n#N/A,2\n1,2,3".encode("utf-8-sig"),
    )
    write_bucket(tmp_path / "cut off", sales[:-1])
    write_bucket(tmp_path / "no mark", b"Date\tVolume\n1\t2\n")
    write_bucket(tmp_path / "clash", encode_utf16("Date\tDATE\n"), b"name\n\xff\n")

    ingest_result = buckets.read_buckets(
        folders.read_landing_area(spark, str(tmp_path))
    )
    assert dict(ingest_result.report.select("bucket_name", "reason").collect()) == {
        "sound": None,
        "cut off": "sales_bad_encoding",
        "no mark": "sales_bad_encoding",
        "clash": "sales_bad_header",
    }
    assert_same_rows(
        ingest_result.records().sales.select("sale_date", "volume"),
        [("first", "1"), ("\ufeffshort", None)],
    )
    channels = ingest_result.records().channels.select(
        "extra_columns.A", "trade_chnl_desc"
    )
    assert_same_rows(channels, [("########", "1"), (None, "2")])
    with pytest.raises(jobs.NoLoadableInput):
        jobs.run_bronze(
            folders.read_bucket(spark, str(tmp_path / "cut off")),
            str(tmp_path / "_bronze"),
        )


def test_files_are_routed_by_bucket_relative_path(spark, tmp_path, file_reading):
    bucket = tmp_path / "all sales" / "bucket 1"
    write_bucket(bucket, encode_utf16("Date\nold\n"), name="a_sales.csv")
    write_bucket(bucket, encode_utf16("Date\nnew\n"), name="b_sales [final+].csv")
    ingest_result = buckets.read_buckets(folders.read_bucket(spark, str(bucket)))
    assert to_comparable_rows(
        ingest_result.records().sales.select("bucket_name", "sale_date")
    ) == [("bucket 1", "new")]
    object_names = folders.read_landing_area(spark, str(bucket.parent)).select(
        "bucket_name", "object_name"
    )
    assert_same_rows(
        object_names,
        [("bucket 1", f"raw/{path.name}") for path in (bucket / "raw").iterdir()],
    )


def test_empty_file_on_disk_does_not_fall_back_to_older_file(spark, tmp_path):
    bucket = tmp_path / "100% #1" / "bucket"
    write_bucket(bucket, encode_utf16("Date\nold\n"), name="sales 1.csv")
    write_bucket(bucket, b"", name="sales 2.csv")
    for files in (
        folders.read_bucket(spark, str(bucket)),
        folders.read_landing_area(spark, str(bucket.parent)),
    ):
        report = buckets.read_buckets(files).report
        assert to_comparable_rows(report) == [
            (
                "bucket",
                "raw/sales 2.csv",
                "raw/channel.csv",
                "failed",
                "sales_bad_encoding",
            )
        ]


def test_bronze_cleaning_report_reconciles_with_input(spark, data_dir, loaded_dir):
    query = """
        SELECT remark, count(*) - count(read_date),
            count_if(read_amount IS NULL AND translate(volume, '$,', '') NOT IN ('', 'nan', 'NaN', 'None', 'NULL'))
        FROM clean_sales GROUP BY 1
    """
    defaulted_counts = {
        bucket: [int(n or 0) for n in counts]
        for bucket, *counts in to_comparable_rows(run_sql(loaded_dir, query))
    }
    expected = []
    for file, _ in find_loadable_buckets(data_dir):
        lines, valid_records = [line for line in file.lines[1:] if line], file.records()
        n_overlong = sum(len(file.fields(line)) > len(file.header) for line in lines)
        null_counts = {
            name: sum(record.get(name) is None for record in valid_records)
            for name in (*file.header, *NAMED_COLUMNS)
        }
        counts = {
            "rows_in": len(lines),
            "overlong_rows_dropped": n_overlong,
            "empty_rows_dropped": len(lines) - n_overlong - len(valid_records),
            "rows_out": len(valid_records),
            **dict(
                zip(
                    ("defaulted_dates", "invalid_amounts"),
                    defaulted_counts.get(file.bucket, (0, 0)),
                )
            ),
            **{
                f"filled_{name.lower()}": null_counts[name]
                for name in NAMED_COLUMNS
                if name != "BRAND_NM"
            },
            **{f"nulls_{name}": null_counts[name] for name in file.header},
        }
        expected += [
            (file.bucket, name, n, 100 * n / len(lines) if lines else None)
            for name, n in counts.items()
        ]
    assert_same_rows(layers.bronze_cleaning_report(spark, data_dir), expected)


def test_type_casting_introduces_no_nulls(spark, data_dir):
    expected = Counter(
        (file.bucket, name)
        for file, _ in find_loadable_buckets(data_dir)
        for record in file.records()
        for name in set(file.header) - {*NAMED_COLUMNS, *file.roles()}
        if record[name] is not None
    )
    actual = (
        layers.typed_bronze(spark, data_dir)
        .groupBy("bucket_name", "column_name")
        .count()
    )
    assert_same_rows(actual, [(*key, n) for key, n in expected.items()])


def test_extra_column_types_are_inferred_across_files(spark, tmp_path):
    contents = {
        "a": "Volume\tCases\tPromo\tSource File\tNote\n1\t +7 \tTRUE \t1\t 5\n",
        "b": "Volume\tPromo\tSource File\tNote\n2\tNA\t\tfive\n",
        "c": "Volume\tUnused\n",
    }
    files = [
        (bucket, "raw/sales.csv", encode_utf16(text))
        for bucket, text in contents.items()
    ]
    files += [(bucket, "raw/channel.csv", b"name\n") for bucket in contents]
    typed_values = layers.typed_bronze(
        spark,
        write_inputs(tmp_path, landing_files=uploads(*files)),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        typed_values.drop("date", "usd_volume"),
        [
            ("a", "CASES", "bigint", 7, None, None, None),
            ("a", "PROMO", "boolean", None, None, True, None),
            ("a", "SOURCE_FILE", "double", None, 1.0, None, None),
            ("a", "NOTE", "string", None, None, None, " 5"),
            ("b", "NOTE", "string", None, None, None, "five"),
        ],
    )
    stored_dtypes = dict(
        Warehouse(spark, str(tmp_path / "out")).read("bronze", "sales_bronze").dtypes
    )
    assert [
        stored_dtypes[name]
        for name in ("cases", "source_file", "_source_file", "unused")
    ] == [
        "bigint",
        "string",
        "double",
        "string",
    ]
