"""Input tables for tests. All names, sales and corrupt files here are synthetic."""

from __future__ import annotations

import codecs
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.columns import CHANNEL_COLUMNS, SALES_COLUMNS
from starmart.sources.inputs import SCHEMAS

Row = dict[str, object]

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "binary": pa.binary(),
}


def write_inputs(data_dir: Path, **tables: Sequence[Row]) -> str:
    """Write all six input tables as Parquet; omitted tables are empty. Each call appends a part file to each."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(
            arrow_table,
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(data_dir)


def make_sale(
    sale_date: str | None = "1/2/2024",
    code: str | None = "101",
    name: str | None = "LEMON",
    distributor: str | None = "NORTH",
    channel: str | None = "SHOP",
    volume: str | None = "10",
    **overrides: object,
) -> Row:
    """Build a raw sales row, using defaults for unspecified columns."""
    values = (
        sale_date,
        code,
        name,
        "ZONE",
        "AREA",
        distributor,
        channel,
        "CAN",
        volume,
        None,
    )
    return dict(zip(SALES_COLUMNS, values)) | overrides


def make_channel_lookup(*rows: Sequence[str | None]) -> list[Row]:
    """Build channel lookup rows from (channel, trade group, trade type) tuples."""
    return [dict(zip(CHANNEL_COLUMNS, row)) for row in rows]


def encode_utf16(text: str, big_endian: bool = False) -> bytes:
    """Encode text as UTF-16 with a byte order mark, as in the sales files."""
    if big_endian:
        return codecs.BOM_UTF16_BE + text.encode("utf-16-be")
    return codecs.BOM_UTF16_LE + text.encode("utf-16-le")


def uploads(*files: tuple[str, str, bytes]) -> list[Row]:
    """Build landing table rows from (bucket, object name, content) tuples."""
    return [
        {
            "file_id": file_id,
            "bucket_name": bucket,
            "object_name": name,
            "uploaded_at": NEW_YEAR,
            "file_bytes": data,
        }
        for file_id, (bucket, name, data) in enumerate(files, 1)
    ]


_DATES = (
    None,
    "",
    "TBD",
    "1/1/2000",
    "2000-01-01 08:00:00",
    "2/30/2023",
    "1/1/1500",
    "5 Mar 2024",
    "1/1/2023",
    "01/02/2023",
    "2/1/2023",
    "13/2/2023",
    " 2/28/2023 ",
    "2023-03-12 02:30:00",
    "2023-03-12",
    "3/3/2023",
    "12/31/22",
    "20230409",
    "20230410",
    "2/29/2024",
    "3/12/2024",
    "2024-07-01",
    "11/5/2024",
    "6/1/2021",
)
_CODES = (None, "UNKNOWN", "", "101", "0101", "102", "103", "104", "9", "é", "😀", "Ａ")
_NAMES = (
    None,
    "",
    "  ",
    " nan",
    "NaN",
    "LEMON",
    "lemon",
    "\tLEMON\xa0ICE  TEA ",
    "LIME ZERO",
    "Straße",
    "ÉCLAIR ZERO",
)
_ZONES = (None, "", "UNKNOWN", "north", "Northeast", "ßüd", "sp")
_AREAS = (None, "UNKNOWN", "HILLS", "COAST")
_DISTRIBUTORS = (
    None,
    "UNKNOWN",
    "",
    "NORTH",
    "north ",
    "NORTE",
    "NOTE",
    "SOUTH",
    "SÜD",
    "SUD",
    "EAST 😀",
    "WEST",
)
_CHANNELS = (
    None,
    "",
    "SHOP",
    "shop ",
    "SHOPS",
    "BAR",
    "CAR",
    "CAFÉ",
    "CAFE",
    "KIOSK",
    "UNLISTED",
    "FAR AWAY",
)
_PACKAGES = (None, "CAN")
_REMARKS = (None, 'a "b"\\')
_VOLUMES = (
    None,
    "",
    "nan",
    "$",
    "0",
    "5",
    "$5",
    "5.00",
    "-5",
    "6",
    "7.5",
    ".005",
    "-0.005",
    "0.0000005",
    "1e3",
    " $ 1,200.50 ",
    "1.234,56",
    "(5)",
    "#VALUE!",
    "1e18",
)
_HEADERS = (
    (
        "Date",
        "CE Brand-Flvr",
        "Brand Nm",
        "Btlr Org Lvl A Desc",
        "Area",
        "Btlr Org Lvl C Desc",
        "Trade Chnl Desc",
        "Pkg",
        "$ Volume",
        "Remark",
    ),
    (
        "Data Venda",
        "ce brand flvr",
        "brand nm",
        "Btlr Org Lvl B Desc",
        "regiao",
        "btlr org lvl c desc",
        "trade chnl desc",
        "2024 plan %",
        "net volume",
        "Case Volume",
    ),
    (
        "Last Update",
        "CE_BRAND_FLVR",
        "BRAND_NM",
        "Região",
        '"a\t""b"""',
        "BTLR_ORG_LVL_C_DESC",
        "TRADE_CHNL_DESC",
    ),
    ("Sold On", "CE Brand/Flvr", "Brand Nm."),
    ("Date", "Brand Nm", "Brand-Nm", "$$"),
)


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate all six tables from small pools of edge-case values so that ties and conflicts are frequent."""
    rng = random.Random(seed)

    def random_sale(codes: Sequence[str | None] = _CODES) -> Row:
        if rng.random() < 0.03:
            return dict.fromkeys(SALES_COLUMNS)
        pools = (
            _DATES,
            codes,
            _NAMES,
            _ZONES,
            _AREAS,
            _DISTRIBUTORS,
            _CHANNELS,
            _PACKAGES,
            _VOLUMES,
            _REMARKS,
        )
        row = {column: rng.choice(pool) for column, pool in zip(SALES_COLUMNS, pools)}
        if rng.random() < 0.3:
            brand_number = rng.randrange(40)
            row |= {
                "ce_brand_flvr": f"5{brand_number}",
                "brand_nm": f"Brand{(brand_number + rng.randrange(2)) % 25} Mix",
            }
        elif rng.random() < 0.97:
            row["brand_nm"] = _NAMES[
                (codes.index(row["ce_brand_flvr"]) + rng.randrange(2)) % len(_NAMES)
            ]
        if rng.random() < 0.33:
            row |= {"btlr_org_lvl_c_desc": "NORTH", "trade_chnl_desc": "SHOP"}
        return row

    def add_duplicates(rows: list[Row]) -> list[Row]:
        rows = rows + rng.choices(rows[:20], k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def random_timestamp() -> datetime:
        return NEW_YEAR + timedelta(
            days=rng.choice((-660, 0, 31, 59, 70)), minutes=rng.choice((-1, 0, 45))
        )

    def random_channels(count: int) -> list[Row]:
        names = (None, "", "SHOP", "SHOP", "BAR", "CAR", "CAFÉ", "KIOSK ")
        groups = (None, "UNKNOWN", "RETAIL", "DINING", "UNLISTED")
        types = (None, "MIX", "SOFT")
        return make_channel_lookup(
            *(
                (rng.choice(names), rng.choice(groups), rng.choice(types))
                for _ in range(count)
            )
        )

    issue_dates = (
        date(2023, 1, 2),
        date(2023, 2, 13),
        date(2023, 3, 13),
        date(2023, 4, 10),
        date(2024, 3, 1),
    )
    return {
        "sales_raw": add_duplicates([random_sale() for _ in range(900)]),
        "sales_feed": add_duplicates(
            [
                random_sale((*_CODES, "201", "202"))
                | {"line_id": i, "sent_at": random_timestamp()}
                for i in range(-5, 300)
            ]
        ),
        "sales_restated": add_duplicates(
            [
                random_sale()
                | {"delivery_id": rng.randrange(-1, 3), "sent_at": random_timestamp()}
                for _ in range(200)
            ]
        ),
        "channel_raw": add_duplicates(random_channels(16)),
        "channel_versions": [
            row | {"issued_on": issued_on}
            for issued_on in issue_dates
            for row in random_channels(12)
        ],
        "landing_files": _generate_edge_case_uploads(
            rng,
            [[random_sale() for _ in range(25)] for _ in range(16)],
            random_channels(12),
        ),
    }


def _generate_edge_case_uploads(
    rng: random.Random, deliveries: list[list[Row]], channels: list[Row]
) -> list[Row]:
    def format_csv(header: Sequence[str], rows: Sequence[Row], separator: str) -> str:
        def format_field(value: str | None) -> str:
            value = rng.choice(("", "NA", "null", "#N/A")) if value is None else value
            needs_quotes = separator in value or '"' in value or rng.random() < 0.1
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        field_counts = [len(header)] * 8 + [0, 2, len(header) + 1]
        lines = [
            [*map(format_field, row.values()), ""][: rng.choice(field_counts)]
            for row in rows
        ]
        return "".join(
            separator.join(fields) + rng.choice(("\n", "\r\n"))
            for fields in [header, *lines]
        )

    files = []
    for i, rows in enumerate(deliveries):
        sales_bytes = encode_utf16(
            format_csv(_HEADERS[i % len(_HEADERS)], rows, "\t"), big_endian=i % 2 == 1
        )
        header = (
            "Trade Chnl Desc",
            "TRADE_GROUP_DESC",
            "Note" if i % 3 else "Trade-Type Desc",
        )
        channel_bytes = format_csv(header, rng.sample(channels, 5), ",").encode(
            "utf-8-sig" if i % 2 else "utf-8"
        )
        corrupt_sales = {
            8: sales_bytes[:-1],
            10: b"",
            11: encode_utf16(""),
            12: encode_utf16("Date\tVolume"),
            13: sales_bytes + b"\xd8\x00",
        }
        corrupt_channels = {7: b"caf\xe9", 15: b""}
        files += [
            (f"bucket-{i}", "raw/Sales/1.csv", sales_bytes),
            (
                f"bucket-{i}",
                "raw/sales_by_channel_2.csv",
                corrupt_sales.get(i, sales_bytes),
            ),
            (f"bucket-{i}", "raw/Channel.csv", corrupt_channels.get(i, channel_bytes)),
        ]
    unmatched_files = [
        ("lost", "inbox/sales.csv", b""),
        ("shouting", "raw/sales.CSV", b""),
        ("half", "raw/sales.csv", b""),
    ]
    return uploads(*files, *unmatched_files)
