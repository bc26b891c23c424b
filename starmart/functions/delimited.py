"""Expressions for decoding and parsing delimited text stored in a column.

Spark's CSV reader requires the same encoding and header for all input files, and silently replaces invalid bytes.
Uploads vary from file to file, so these expressions do the parsing with each file's layout supplied as data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheet and dataframe exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

LINE_END = r"\r?\n"

# Chunk size in bytes for UTF-16 validation. Chunking avoids copying the whole file.
CHECKED_BYTES = 2**16

# Hex patterns per byte-order mark (BOM): non-surrogate code unit, high surrogate and low surrogate.
_CODE_UNITS = {
    "FEFF": ("[^D]...|D[0-7]..", "D[89AB]..", "D[C-F].."),
    "FFFE": ("..[^D].|..D[0-7]", "..D[89AB]", "..D[C-F]"),
}


def is_utf16(data: Column) -> Column:
    """Check for valid UTF-16: a BOM followed by non-surrogate code units and complete surrogate pairs."""

    def is_well_formed(content: Column) -> Column:
        bom = F.hex(F.substring(content, 1, 2))
        length = F.length(content)

        def is_valid_chunk(start: Column) -> Column:
            # Chunks overlap by one code unit, so a surrogate pair split in one is intact in the adjacent chunk.
            code_units = F.hex(F.substring(content, start, F.lit(CHECKED_BYTES + 2)))
            chunk_with_bom = F.concat(
                bom,
                code_units,
                F.when(start + CHECKED_BYTES + 2 > length, "0000").otherwise(""),
            )
            patterns = (
                f"{bom_hex}(?:{lo})?(?:{bmp}|{hi}{lo})*+(?:{hi})?"
                for bom_hex, (bmp, hi, lo) in _CODE_UNITS.items()
            )
            return chunk_with_bom.rlike(rf"^(?:{'|'.join(patterns)})\z")

        return F.when(
            length > 0,
            F.forall(
                F.sequence(F.lit(1), length, F.lit(CHECKED_BYTES)), is_valid_chunk
            ),
        )

    # A one-element transform binds the bytes to a lambda variable, so they are fetched once rather than per chunk.
    return F.coalesce(F.transform(F.array(data), is_well_formed)[0], F.lit(False))


def try_decode_utf16(data: Column) -> Column:
    """Decode UTF-16 using the BOM's byte order, returning null if the BOM is missing or the data is malformed."""
    return F.decode(F.when(is_utf16(data), data), "UTF-16")


def try_decode_utf8(data: Column) -> Column:
    """Decode UTF-8 and strip any BOM, returning null if the data is malformed."""
    return F.regexp_replace(F.try_validate_utf8(data.cast("string")), "^\ufeff", "")


def first_line(text: Column) -> Column:
    """Return the first line without its line ending."""
    return F.get(F.split(F.substring_index(text, "\n", 2), LINE_END), 0)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields. Fields may be double-quoted, with embedded quotes escaped by doubling.

    An unterminated quoted field extends to the end of the line. ``separator`` must be a tab or a comma.
    """
    quoted_pattern = r'"((?:[^"]++|"")*+)"?'
    field_pattern = rf"{separator}((?:{quoted_pattern})?[^{separator}]*+)"

    def unquote(text: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(text, f"^{quoted_pattern}", 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(text, f"^{quoted_pattern}", "")
        return F.when(text.startswith('"'), F.concat(unescaped, suffix)).otherwise(text)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, separator)
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~field.isin(*MISSING_MARKERS), field)
