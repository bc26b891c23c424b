"""Keys and attributes of dimension members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.columns import UNKNOWN

KEY_DIGITS = 12

# The hash input for a null region, and the default code for an unnamed region.
NULL_REGION_TEXT = "None"
UNNAMED_REGION_CODE = "UNK"

# The default flavor for one-word product names, and the marker that exports write for a missing name.
PLAIN_FLAVOR = "REGULAR"
MISSING_NAME = "nan"


def surrogate_key(natural_key: Column, digits: int = KEY_DIGITS) -> Column:
    """Build a surrogate key from the leading hex digits of the natural key's MD5 hash.

    Keys are deterministic across tables and runs, so facts can derive their foreign keys without a join.
    """
    return F.substring(F.md5(natural_key.cast("string")), 1, digits)


def region_key(name: Column) -> Column:
    """Return a region's surrogate key. The null region is also a dimension member and gets a key."""
    return surrogate_key(F.coalesce(name, F.lit(NULL_REGION_TEXT)))


def region_code(name: Column) -> Column:
    """Return the first three characters of the region name in upper case. Codes are not unique."""
    return F.when(name != "", F.substring(F.upper(name), 1, 3)).otherwise(
        UNNAMED_REGION_CODE
    )


def split_words(text: Column) -> Column:
    """Split text into words on Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def clean_product_name(code: Column, name: Column) -> Column:
    """Trim whitespace from a product name, returning null if it is blank or its code is unknown."""
    trimmed = F.regexp_replace(name, r"(?U)^\s++|(?<!\s)\s++\z", "")
    return F.when(code != UNKNOWN, F.nullif(trimmed, F.lit("")))


def split_brand_and_flavor(name: Column) -> tuple[Column, Column]:
    """Split a product name into ``brand`` (first word) and ``flavor`` (remaining words) columns."""
    words = split_words(name)
    n_words = F.array_size(words)
    has_name = ~F.array_join(words, " ").isin("", MISSING_NAME)
    flavor = F.when(
        n_words > 1, F.array_join(F.slice(words, 2, n_words), " ")
    ).otherwise(PLAIN_FLAVOR)
    return (
        F.when(has_name, F.get(words, 0)).otherwise(UNKNOWN).alias("brand"),
        F.when(has_name, flavor).otherwise(UNKNOWN).alias("flavor"),
    )


def normalize_for_matching(name: Column) -> Column:
    """Trim and uppercase a name for fuzzy matching."""
    return F.upper(F.trim(name))
