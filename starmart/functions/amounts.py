"""Monetary expressions. Amounts are decimals, so totals are exact and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"^ *+{_MANTISSA} *+\z"
DECIMAL_NUMBER = rf"^ *+{_MANTISSA}(?:[eE][+-]?[0-9]++)? *+\z"

# Values treated as missing rather than invalid, after stripping dollar signs and commas.
BLANK_AMOUNTS = ("", "nan", "NaN", "None", "NULL")


def strip_currency(text: Column) -> Column:
    """Remove dollar signs and commas."""
    return F.replace(F.replace(text, F.lit("$")), F.lit(","))


def is_blank_amount(text: Column) -> Column:
    """Check whether the amount is null or a missing-value marker."""
    return text.isNull() | strip_currency(text).isin(*BLANK_AMOUNTS)


def parse_amount(text: Column) -> Column:
    """Parse text such as ``$1,200.50`` or ``1.2E+3`` to six decimal places.

    Returns null for non-numeric input or a magnitude of 1e18 or more. Commas are always thousands
    separators and parentheses do not mean negative: ``1.234,56`` parses as 1.23456 and ``(5)`` is invalid.
    """
    stripped = strip_currency(text)
    amount = stripped.try_cast(MONEY)
    # Range-check as a double first: an extreme exponent would stall or overflow the decimal cast.
    magnitude = F.abs(stripped.try_cast("double"))
    scientific_amount = F.when(magnitude < 1e-7, F.lit(0).cast(MONEY)).when(
        magnitude < 1e19, amount
    )
    return F.when(stripped.rlike(_PLAIN_NUMBER), amount).when(
        stripped.rlike(DECIMAL_NUMBER), scientific_amount
    )


def to_cents(total: Column | str) -> Column:
    """Round a decimal total to two places, with ties rounded away from zero."""
    return F.round(total, 2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth(current: Column, previous: Column) -> Column:
    """Return the change relative to the absolute previous value, so a smaller loss counts as growth."""
    return ratio(current - previous, F.abs(previous))


def sum_if(condition: Column, column_name: str) -> Column:
    """Sum ``column_name`` over rows matching ``condition``, returning 0 if none match."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(column_name))))
