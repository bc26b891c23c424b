"""Brute-force, single-machine reference implementations for logic that the SQL specs cannot express."""

from __future__ import annotations

import codecs
import csv
import re
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from itertools import combinations

from starmart.functions.delimited import MISSING_MARKERS
from tests.compare import run_sql


@dataclass
class RawFile:
    """An uploaded sales or channel file, parsed with Python's standard codecs and CSV reader."""

    file_id: int
    bucket: str
    name: str
    data: bytes

    def __post_init__(self) -> None:
        self.is_sales = "sales" in self.name.lower()
        self.lines = self._decode()
        self.raw_header = self.fields(self.lines[0]) if self.lines else []
        self.header = [self._normalised(name) for name in self.raw_header]
        self.is_readable = (
            bool(self.lines)
            and all(self.header)
            and len(set(self.header)) == len(self.header)
        )

    def fields(self, line: str) -> list[str]:
        return next(csv.reader([line], delimiter="\t" if self.is_sales else ",")) or [
            ""
        ]

    def records(self) -> list[dict[str, str | None]]:
        rows = (
            [self.fields(line) for line in self.lines[1:] if line]
            if self.is_readable
            else []
        )
        padded = [
            row + [""] * len(self.header)
            for row in rows
            if len(row) <= len(self.header)
        ]
        records = [
            {k: None if v in MISSING_MARKERS else v for k, v in zip(self.header, row)}
            for row in padded
        ]
        return [
            record for record in records if any(record.values()) or not self.is_sales
        ]

    def roles(self) -> list[str | None]:
        """Return the names of the date, volume and region columns, with ``None`` for any that is missing."""
        dates = [n for n in self.header if n == "DATE"] + [
            n for n in self.header if "DATE" in n or "DATA" in n
        ]
        regions = [
            n
            for n in ("REGION", "REGIAO", "BTLR_ORG_LVL_A_DESC", "BTLR_ORG_LVL_B_DESC")
            if n in self.header
        ]
        return [
            next(iter(names), None)
            for names in (dates, [n for n in self.header if "VOLUME" in n], regions)
        ]

    def _decode(self) -> list[str]:
        if self.is_sales and self.data[:2] not in (
            codecs.BOM_UTF16_LE,
            codecs.BOM_UTF16_BE,
        ):
            return []
        try:
            return re.split(
                "\r?\n", self.data.decode("utf-16" if self.is_sales else "utf-8-sig")
            )
        except UnicodeDecodeError:
            return []

    @staticmethod
    def _normalised(name: str) -> str:
        parts = (
            "".join(c if c.isascii() and c.isalnum() else " " for c in name)
            .upper()
            .split()
        )
        return "_".join(["COL", *parts] if parts and parts[0][0].isdigit() else parts)


def read_raw_files(data_dir: str) -> list[RawFile]:
    """Read all sales and channel files from the landing table."""
    uploads = run_sql(
        data_dir,
        "SELECT file_id, bucket_name, object_name, file_bytes FROM landing_files",
    ).to_pylist()
    files = [RawFile(*upload.values()) for upload in uploads]
    return [
        file
        for file in files
        if re.fullmatch(r"raw/.*(?i:sales|channel).*\.csv", file.name)
    ]


def find_loadable_buckets(data_dir: str) -> list[tuple[RawFile, RawFile]]:
    """Return each bucket's last sales and channel files by name, if both exist and are readable."""
    selected = {
        (file.bucket, file.is_sales): file
        for file in sorted(read_raw_files(data_dir), key=lambda f: f.name)
    }
    pairs = [
        (file, selected.get((bucket, False)))
        for (bucket, is_sales), file in selected.items()
        if is_sales
    ]
    return [pair for pair in pairs if all(file and file.is_readable for file in pair)]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by checking every pair of nodes."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(components), 2):
        if has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
