"""Unit tests for the column functions. The malformed values are synthetic."""

import csv
import random
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.functions import delimited, headers, members
from starmart.functions.amounts import parse_amount
from starmart.functions.dates import parse_sale_date
from starmart.functions.free_dates import parse_free_form_date
from starmart.quality.queries import parse_free_form_dates

STANDARD_DATES = {
    "1/2/2006": datetime(2006, 1, 2),
    " 01/02/2006 ": datetime(2006, 1, 2),
    "13/2/2006": datetime(2006, 2, 13),
    "2/29/2024": datetime(2024, 2, 29),
    "2006-02-01": datetime(2006, 2, 1),
    "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    "1/2/76": datetime(2076, 1, 2),
    "1/2/77": datetime(1977, 1, 2),
    "2/29/00": datetime(2000, 2, 29),
    "20240305": datetime(2024, 3, 5),
    "1677-09-22": datetime(1677, 9, 22),
    "2262-04-11 23:59:59": datetime(2262, 4, 11, 23, 59, 59),
}
FREE_FORM_DATES = {
    "2024.03.05": datetime(2024, 3, 5),
    "2024/3/5": datetime(2024, 3, 5),
    "2024-3-5": datetime(2024, 3, 5),
    "03.05.2024": datetime(2024, 3, 5),
    "25-3-24": datetime(2024, 3, 25),
    "13/2/06": datetime(2006, 2, 13),
    "5 Mar 2024": datetime(2024, 3, 5),
    "05MAR2024": datetime(2024, 3, 5),
    "5-Sept-24": datetime(2024, 9, 5),
    "March 5, 2024": datetime(2024, 3, 5),
    "Tuesday, March 5th, 2024": datetime(2024, 3, 5),
    "1st of August 2024": datetime(2024, 8, 1),
    "Aug. 2024": datetime(2024, 8, 1),
    "2024-03-05T14:30:15Z": datetime(2024, 3, 5, 14, 30, 15),
    "3/5/2024 2:30 PM": datetime(2024, 3, 5, 14, 30),
    "3/5/2024 12:05 am": datetime(2024, 3, 5, 0, 5),
}
INVALID_DATES = (
    *(
        None,
        "",
        "UNKNOWN",
        "TBD",
        "########",
        "2024",
        "today",
        "5 Marx 2024",
        "1/2/2006\n",
        "00/00/0000",
    ),
    *(
        "2/30/2006",
        "2/29/2023",
        "13/13/2006",
        "20241301",
        "2006-02-01 24:00:00",
        "1677-09-21",
        "2262-04-12",
    ),
)


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]

    return apply_to_values


@pytest.fixture
def check(evaluate):
    def assert_cases(column_fn, cases):
        assert dict(zip(cases, evaluate(column_fn, cases))) == cases

    return assert_cases


def test_parse_amount(check):
    valid_amounts = {
        "$1,200.50": "1200.5",
        " $ -9.47 ": "-9.47",
        "1.234,56": "1.23456",
        "+.5": "0.5",
        "5.": "5",
        "9.96E+01": "99.6",
        "0.0000005": "0.000001",
        "-5e-7": "-0.000001",
        "0.00000049999999999999999999999999999999999999999": "0",
        "999999999999999999.999999": "999999999999999999.999999",
        "1e-999999999": "0",
        "0e999": "0",
    }
    invalid_amounts = [
        None,
        "",
        "$",
        "(5)",
        "R$5",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "- 5",
        "5\t",
        "٥",
    ]
    invalid_amounts += ["1e18", "1e2147483647"]
    check(
        parse_amount,
        {text: Decimal(value) for text, value in valid_amounts.items()}
        | dict.fromkeys(invalid_amounts),
    )


def test_parse_sale_date(check):
    check(
        parse_sale_date,
        STANDARD_DATES | dict.fromkeys([*FREE_FORM_DATES, *INVALID_DATES]),
    )


def test_parse_free_form_date(check):
    check(
        parse_free_form_date,
        STANDARD_DATES | FREE_FORM_DATES | dict.fromkeys(INVALID_DATES),
    )


def test_lenient_parser_recovers_dates_without_changing_strict_results(
    spark, sample_dir
):
    parsed_rows = parse_free_form_dates(spark, sample_dir).collect()
    assert all(
        row.date == row.strict_date for row in parsed_rows if row.outcome != "recovered"
    )
    recovered_rows = [row for row in parsed_rows if row.outcome == "recovered"]
    assert recovered_rows
    for row in recovered_rows:
        date = row.date
        assert row.sale_date in (
            f"{date:%Y.%m.%d}",
            f"{date.day} {date:%b %Y}",
            f"{date:%B} {date.day}, {date.year}",
        )


def test_surrogate_keys(check):
    check(
        members.surrogate_key,
        {"101": "38b3eff8baf5", "UNKNOWN": "696b031073e7", None: None},
    )
    check(
        lambda code: members.surrogate_key(code, digits=16), {"101": "38b3eff8baf56627"}
    )
    check(members.region_key, {"NORTH": "2bf8f791695c", None: "6adf97f83acf"})


def test_region_codes(check):
    check(
        members.region_code,
        {"north": "NOR", "sp": "SP", " é": " É", "ßüd": "SSÜ", "": "UNK", None: "UNK"},
    )


def test_split_brand_and_flavor(check):
    valid_names = {
        "SOLO": ["SOLO", "REGULAR"],
        "\tA\xa0B  c　": ["A", "B c"],
        "NaN": ["NaN", "REGULAR"],
    }
    missing_names = dict.fromkeys([None, "", " \xa0", " nan"], ["UNKNOWN", "UNKNOWN"])
    check(
        lambda name: F.array(*members.split_brand_and_flavor(name)),
        valid_names | missing_names,
    )


def test_name_normalisation_matches_in_spark_and_python(check):
    names = {
        "$ Volume": "VOLUME",
        "2021 total": "COL_2021_TOTAL",
        "_a__b": "A_B",
        "Região": "REGI_O",
        "$$": "",
    }
    check(headers.normalized_name, names)
    assert {name: headers.normalize_name(name) for name in names} == names


def test_role_resolution_matches_in_spark_and_python(evaluate):
    cases = {
        (
            "LAST_UPDATE",
            "DATE",
            "NET_VOLUME",
            "VOLUME",
            "BTLR_ORG_LVL_A_DESC",
            "REGIAO",
        ): [
            "DATE",
            "NET_VOLUME",
            "REGIAO",
        ],
        ("DATA_VENDA", "SALE_DATE", "REGI_O"): ["DATA_VENDA", None, None],
        ("SOLD_ON", "SUBREGION"): [None, None, None],
    }
    resolved = evaluate(
        lambda names: F.array(*headers.resolve_role_expressions(names).values()),
        cases,
        "array<string>",
    )
    assert (
        resolved
        == [list(headers.resolve_roles(names)) for names in cases]
        == list(cases.values())
    )


def test_split_fields_matches_csv_module(evaluate):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a,"\\', repeat=length)
    ]
    lines.append(",".join(['"' + 'long ""text"", ' * 5000 + '"'] * 2))
    assert evaluate(lambda line: delimited.split_fields(line, ","), lines) == [
        next(csv.reader([s])) for s in lines
    ]


def test_decoding_matches_python_strict_mode(evaluate):
    def try_decode(data, encoding):
        try:
            return data.decode(encoding)
        except UnicodeDecodeError:
            return None

    rng = random.Random(1)
    alphabet = b"A\x00\xd7\xd8\xdc\xff\xfe\xc3\xa9\xed\xa0"
    payloads = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    bom_payloads = [
        bom + data for data in payloads for bom in (b"\xff\xfe", b"\xfe\xff")
    ]
    assert evaluate(delimited.try_decode_utf16, bom_payloads, "binary") == [
        try_decode(data, "utf-16") for data in bom_payloads
    ]
    assert evaluate(delimited.try_decode_utf16, [b"", b"A\x00"], "binary") == [
        None,
        None,
    ]
    assert evaluate(delimited.try_decode_utf8, payloads, "binary") == [
        try_decode(data, "utf-8") for data in payloads
    ]
