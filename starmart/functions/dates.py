"""Sale date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fallback for unparseable dates, and the inclusive bounds of the valid date range.
DEFAULT_DAY = "2000-01-01"
MIN_VALID_DATE = "1677-09-22"
MAX_VALID_DATE = "2262-04-11"

# Two-digit years up to and including this value map to the 2000s, later ones to the 1900s.
TWO_DIGIT_YEAR_CUTOFF = "76"

SLASHED_DATE = r"^\d\d?/\d\d?/\d{4}\z"
_MONTH_FIRST = r"^(?:0?[1-9]|1[0-2])/\d\d?/\d{4}\z"
_ISO = r"^\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_SHORT_YEAR = r"^\d\d?/\d\d?/\d\d\z"
_COMPACT = r"^(\d{4})(\d\d)(\d\d)\z"


def parse_sale_date(text: Column) -> Column:
    """Parse a sale date as ``timestamp_ntz``, returning null if it is invalid.

    Supported formats, in order of precedence, are ``M/d/yyyy``, ``d/M/yyyy``, ``yyyy-MM-dd`` with an optional
    ``HH:mm:ss``, ``M/d/yy`` and ``yyyyMMdd``. The format is detected by regex and the value is cast once,
    because trying each format in turn would throw and catch an exception per failed attempt per row.
    """
    text = F.trim(text)
    first, second, year = split_slashed_date(text)
    return parse_valid_timestamp(
        F.when(text.rlike(_MONTH_FIRST), F.concat_ws("-", year, first, second))
        .when(text.rlike(SLASHED_DATE), F.concat_ws("-", year, second, first))
        .when(text.rlike(_ISO), text)
        .when(
            text.rlike(_SHORT_YEAR), F.concat_ws("-", with_century(year), first, second)
        )
        .when(text.rlike(_COMPACT), F.regexp_replace(text, _COMPACT, "$1-$2-$3"))
    )


def split_slashed_date(text: Column) -> tuple[Column, Column, Column]:
    """Split an ``a/b/c`` date into its three components."""
    return (
        F.substring_index(text, "/", 1),
        F.substring_index(F.substring_index(text, "/", 2), "/", -1),
        F.substring_index(text, "/", -1),
    )


def with_century(short_year: Column) -> Column:
    """Expand a two-digit year to four digits."""
    return F.concat(
        F.when(short_year <= TWO_DIGIT_YEAR_CUTOFF, "20").otherwise("19"), short_year
    )


def parse_valid_timestamp(iso_text: Column) -> Column:
    """Parse ``y-M-d`` with an optional time as a timestamp, returning null if invalid or out of range."""
    parsed = iso_text.try_cast("timestamp_ntz")
    return F.when(
        parsed.between(
            _timestamp_literal(MIN_VALID_DATE),
            _timestamp_literal(f"{MAX_VALID_DATE} 23:59:59.999999"),
        ),
        parsed,
    )


def or_default_date(date: Column) -> Column:
    """Replace a null date with the default date."""
    return F.coalesce(date, _timestamp_literal(DEFAULT_DAY))


def is_dated(date: Column) -> Column:
    """Check whether a cleaned date falls on a day other than the default date."""
    return date.cast("date") != F.lit(DEFAULT_DAY).cast("date")


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the calendar year and month, ISO week, and English month and weekday names."""
    day = date.cast("date")
    return {
        "year": F.year(day).cast("long"),
        "month": F.month(day).cast("long"),
        "month_name": F.date_format(day, "MMMM"),
        "week": F.weekofyear(day).cast("long"),
        "weekday": F.date_format(day, "EEEE"),
    }


def month_id(date: Column) -> Column:
    """Return the month as a YYYYMM integer."""
    return F.year(date) * 100 + F.month(date)


def day_id(date: Column) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return month_id(date).cast("long") * 100 + F.dayofmonth(date)


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index that is continuous across years."""
    return year * 12 + month - 1


def month_label(year: Column, month: Column) -> Column:
    """Format the year and month as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", year, month)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")
