"""Header normalisation and detection of the date, amount and region columns.

Each rule has two implementations: a Python function for a single DataFrame's column names, and a column
expression for the headers of many files stored as data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalised region column names in priority order, and keywords that identify date and amount columns.
REGION_NAMES = ("REGION", "REGIAO", "BTLR_ORG_LVL_A_DESC", "BTLR_ORG_LVL_B_DESC")
DATE_NAME = "DATE"
DATE_WORDS = "DATE|DATA"
VOLUME_WORD = "VOLUME"

_NAME_PART = "[A-Za-z0-9]+"
_DIGIT_PREFIX = "COL_"


class ColumnRoles(NamedTuple):
    """Names of a sales table's date, amount and region columns; None where no column matches."""

    date: str | None
    volume: str | None
    region: str | None


def normalize_name(name: str) -> str:
    """Return a warehouse-safe name: ``$ Volume`` becomes ``VOLUME``, ``2024 plan %`` becomes ``COL_2024_PLAN``."""
    joined = "_".join(re.findall(_NAME_PART, name))
    return re.sub(r"^(?=\d)", _DIGIT_PREFIX, joined).upper()


def normalized_name(name: Column) -> Column:
    """Apply the ``normalize_name`` rules as a column expression."""
    joined = F.array_join(F.regexp_extract_all(name, F.lit(_NAME_PART), 0), "_")
    return F.upper(F.regexp_replace(joined, r"^(?=\d)", _DIGIT_PREFIX))


def resolve_roles(columns: Sequence[str]) -> ColumnRoles:
    """Identify the date, amount and region columns from normalised names, ignoring case."""

    def find_first_match(*patterns: str) -> str | None:
        matches = (
            name
            for pattern in patterns
            for name in columns
            if re.search(pattern, name.upper())
        )
        return next(matches, None)

    return ColumnRoles(
        date=find_first_match(f"^{DATE_NAME}$", DATE_WORDS),
        volume=find_first_match(VOLUME_WORD),
        region=find_first_match(*(f"^{name}$" for name in REGION_NAMES)),
    )


def resolve_role_expressions(header: Column) -> dict[str, Column]:
    """Apply the ``resolve_roles`` rules to an array column of normalised names."""

    def find_first_present(*names: str) -> Column:
        return F.get(F.array_intersect(F.lit(list(names)), header), 0)

    def find_first_match(pattern: str) -> Column:
        return F.get(F.filter(header, lambda name: name.rlike(pattern)), 0)

    return {
        "date": F.coalesce(find_first_present(DATE_NAME), find_first_match(DATE_WORDS)),
        "volume": find_first_match(VOLUME_WORD),
        "region": find_first_present(*REGION_NAMES),
    }
