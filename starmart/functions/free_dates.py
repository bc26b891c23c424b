"""Lenient date parsing for sources that do not use the agreed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.dates import parse_valid_timestamp, with_century

# English month names in calendar order. Any prefix of at least three letters is accepted.
MONTH_NAMES = "january february march april may june july august september october november december".split()

_WEEKDAY = r"^(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,? +"
_ORDINAL = r"(?<=\d)(?:st|nd|rd|th)\b(?: of\b)?"
_TIME_OF_DAY = (
    r"(?:,? +(?:at +)?|(?<=\d)t)(\d\d?)(:\d\d(?::\d\d(?:\.\d+)?)?) ?([ap]m)?"
    r" ?(?:z|utc|gmt|[+-]\d\d:?\d\d)?\z"
)
_COMPACT = r"^(\d{4})(\d\d)(\d\d)\z"
_PART_BOUNDARY = r"[ ,./-]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)"


def parse_free_form_date(text: Column) -> Column:
    """Parse a date in any common format as ``timestamp_ntz``, returning null if parsing fails.

    Matches ``parse_sale_date`` on every input that function accepts. Also supports dot and dash separators
    (``2024.03.05``, ``25-3-24``), month names (``5 Mar 2024``, ``March 5th, 2024``, ``05MAR2024``), month and
    year only (``March 2024``, parsed as the 1st), a leading weekday and a 12- or 24-hour time. Ambiguous
    dates are parsed month first. Time zone suffixes are ignored because sale dates are local.
    """
    normalized = F.lower(F.trim(text))
    date_text = F.regexp_replace(
        normalized, f"{_WEEKDAY}|{_ORDINAL}|{_TIME_OF_DAY}", ""
    )
    parts = F.split(F.regexp_replace(date_text, _COMPACT, "$1-$2-$3"), _PART_BOUNDARY)
    # A one-element transform binds the parts to a lambda variable, so the split runs once rather than per use.
    iso_date = F.transform(F.array(parts), _to_iso_date)[0]
    return parse_valid_timestamp(F.concat(iso_date, _to_iso_time(normalized)))


def _to_iso_date(parts: Column) -> Column:
    """Reorder date tokens into a ``y-M-d`` string."""
    date_text = F.array_join(parts, " ")
    first, second, third = (F.get(parts, index) for index in range(3))
    trailing_year = F.when(F.length(third) == 2, with_century(third)).otherwise(third)
    year = r"(?:\d\d){1,2}"
    day = r"\d\d?"
    word = r"[a-z]{3,9}"
    ymd_by_pattern = {
        rf"\d{{4}} {day} {day}": (first, second, third),
        rf"\d{{4}} {word} {day}": (first, _month_number(second), third),
        rf"(?:0?[1-9]|1[0-2]) {day} {year}": (trailing_year, first, second),
        rf"{day} {day} {year}": (trailing_year, second, first),
        rf"{day} {word} {year}": (trailing_year, _month_number(second), first),
        rf"{word} {day} {year}": (trailing_year, _month_number(first), second),
        rf"{word} \d{{4}}": (second, _month_number(first), F.lit("1")),
        rf"\d{{4}} {day}": (first, second, F.lit("1")),
    }
    return F.coalesce(
        *(
            F.when(date_text.rlike(rf"^{pattern}\z"), F.concat_ws("-", *ymd))
            for pattern, ymd in ymd_by_pattern.items()
        )
    )


def _month_number(prefix: Column) -> Column:
    """Return the number of the month starting with ``prefix``, or 0 (an invalid month) if none matches."""
    matches = F.transform(F.lit(MONTH_NAMES), lambda name: name.startswith(prefix))
    return F.array_position(matches, True).cast("string")


def _to_iso_time(text: Column) -> Column:
    """Extract the time as 24-hour `` H:mm[:ss]``, or return an empty string if there is none."""
    hour = F.regexp_extract(text, _TIME_OF_DAY, 1).try_cast("int")
    am_pm = F.regexp_extract(text, _TIME_OF_DAY, 3)
    hour_offset = (
        F.when((am_pm == "pm") & (hour < 12), 12)
        .when((am_pm == "am") & (hour == 12), -12)
        .otherwise(0)
    )
    iso_time = F.concat(
        F.lit(" "),
        (hour + hour_offset).cast("string"),
        F.regexp_extract(text, _TIME_OF_DAY, 2),
    )
    return F.coalesce(iso_time, F.lit(""))
