"""Versioned Parquet tables whose data is never overwritten in place.

Each write goes to a new numbered directory and commits by writing its schema file last. Readers use the latest
committed version, so a failed write leaves the table unchanged, a job can read the table it is replacing, and
earlier versions remain readable. Concurrent writers to the same table are not supported.

Versions are stored in a hidden directory, so reading a table's path as plain Parquet fails instead of mixing
versions. External readers use the views created by ``publish``, which are refreshed on every write.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import dropwhile, groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starmart.operators.frames import join_null_safe
from starmart.operators.ranking import first_per_group
from starmart.session import run_concurrently
from starmart.sources import filesystem, views
from starmart.sources.views import Publication, quoted

log = logging.getLogger(__name__)

MAX_PATCHES = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSIONS = "_versions"
_VERSION_COLUMN = "table_version"
_VERSION_FOLDER = re.compile(
    rf"{_VERSION_COLUMN}=(\d+)-(full|patch|delta(?:\.\w+)+)(?:-([\w-]+))?"
)
_SCHEMA_FILE = "_schema.json"


class TableVersion(NamedTuple):
    """A table version: a full snapshot, a patch of whole partitions, or a delta of rows upserted by ``keys``."""

    number: int
    is_full: bool
    keys: list[str]
    label: str | None
    path: str


@dataclass(frozen=True)
class Stored:
    """Metadata for a committed write."""

    name: str
    version: int
    path: str
    n_rows: int
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read only the rows from this write."""
        return spark.read.schema(self.schema).parquet(self.path)


OnStoredCallback = Callable[[Stored], None]
# Builds a derived table from the tables written earlier in the same run, keyed by name.
DerivedTableBuilder = Callable[[Mapping[str, DataFrame]], DataFrame]


def log_stored(stored: Stored) -> None:
    """Log a write with its row count and schema."""
    log.info(
        "Stored %s v%d: %d rows, %s",
        stored.name,
        stored.version,
        stored.n_rows,
        stored.schema.toDDL(),
    )


@dataclass(frozen=True)
class Table:
    """The versioned table ``name`` in the directory ``location``. Both are created on the first write."""

    spark: SparkSession
    location: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.location.rstrip('/')}/{self.name}"

    def versions(self) -> list[TableVersion]:
        """Return the committed versions, oldest first."""
        return sorted(self._newest_first())

    def exists(self) -> bool:
        return any(self._newest_first())

    def labels(self) -> list[str]:
        """Return the labels of committed versions, oldest first. A label is committed atomically with its data."""
        return [version.label for version in self.versions() if version.label]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        chain = self._chain(version)
        schema = self._schema(chain[0])

        def scan(*paths: str) -> DataFrame:
            return (
                self.spark.read.schema(schema)
                .option("basePath", f"{self.path}/{_VERSIONS}")
                .parquet(*paths)
            )

        if keys := chain[-1].keys:
            deltas = scan(*(v.path for v in chain[1:]))
            latest = first_per_group(
                deltas,
                keys,
                [F.substring_index(_VERSION_COLUMN, "-", 1).cast("long").desc()],
            )
            df = join_null_safe(
                scan(chain[0].path), deltas.select(*keys), keys, "left_anti"
            ).union(latest)
        else:
            partitions = self._live_partitions(chain) if len(chain) > 1 else {}
            partition_paths = [
                f"{path}/{name}" for path, names in partitions.items() for name in names
            ]
            df = scan(*(partition_paths or [chain[0].path]))
        return df.drop(_VERSION_COLUMN)

    def replace(
        self, df: DataFrame, partition_by: str | None = None, label: str | None = None
    ) -> Stored:
        """Replace the table's entire contents with ``df``."""
        return self._commit(df, "full", partition_by, label)

    def replace_partitions(
        self, df: DataFrame, partition_by: str, label: str | None = None
    ) -> Stored:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._commit(
            df, "patch" if self.exists() else "full", partition_by, label
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> Stored:
        """Upsert ``df`` on ``keys``. The input must have one row per key.

        Only ``df`` is written, and deltas are merged on read. Do not mix this with ``replace_partitions``.
        """
        return self._commit(
            df, ".".join(["delta", *keys]) if self.exists() else "full", None, None
        )

    def compact(
        self, partition_by: str | None = None, max_patches: int = MAX_PATCHES
    ) -> None:
        """Write a full snapshot once patches or deltas exceed ``max_patches``, to limit read amplification."""
        if len(self._chain(None)) - 1 > max_patches:
            self.replace(self.read(), partition_by)

    def renew_views(self) -> None:
        """Refresh the table's published views to point to its latest version."""
        for publication in views.load_publications(self.spark, self.location):
            views.define_view(
                self.spark,
                self.location,
                publication,
                self.name,
                self._query(self._chain(None)),
            )

    def superseded_folders(self) -> list[str]:
        """Return the version directories that current readers no longer need, for a retention job to expire.

        The library never deletes table data. Labelled versions are retained as history. A version is also retained
        while its number is the latest of another table, since ``read_consistent_snapshot`` may read them together.
        """
        chain = self._chain(None)
        live_paths = {
            chain[0].path,
            *(v.path for v in chain if v.keys),
            *self._live_partitions(chain),
        }
        in_use = {
            next(table._newest_first()).number
            for table in list_stored_tables(self.spark, self.location)
        }
        candidates = [
            v
            for v in self._attempts()
            if v.number < chain[-1].number and v.number not in in_use
        ]
        return [
            version.path
            for version in candidates
            if version.path not in live_paths and not version.label
        ]

    def _attempts(self) -> list[TableVersion]:
        """Return all versions, including uncommitted ones, oldest first."""
        folder = f"{self.path}/{_VERSIONS}"
        matches = filter(
            None,
            map(
                _VERSION_FOLDER.fullmatch,
                filesystem.list_child_names(self.spark, folder),
            ),
        )
        return sorted(
            TableVersion(
                int(m[1]), m[2] == "full", m[2].split(".")[1:], m[3], f"{folder}/{m[0]}"
            )
            for m in matches
        )

    def _next_number(self) -> int:
        return max((version.number for version in self._attempts()), default=0) + 1

    def _newest_first(self) -> Iterator[TableVersion]:
        return (
            v
            for v in reversed(self._attempts())
            if filesystem.exists(self.spark, f"{v.path}/{_SCHEMA_FILE}")
        )

    def _chain(self, version: int | None) -> list[TableVersion]:
        """Return the latest full snapshot and its subsequent patches or deltas, as of ``version``."""
        chain: list[TableVersion] = []
        for table_version in dropwhile(
            lambda v: version not in (None, v.number), self._newest_first()
        ):
            chain.insert(0, table_version)
            if table_version.is_full:
                return chain
        requested = "table" if version is None else f"version {version} of table"
        raise FileNotFoundError(
            f"There is no {requested} {self.name} in {self.location}"
        )

    def _schema(self, version: TableVersion) -> StructType:
        return StructType.fromJson(
            json.loads(
                filesystem.read_text(self.spark, f"{version.path}/{_SCHEMA_FILE}")
            )
        )

    def _live_partitions(self, chain: Sequence[TableVersion]) -> dict[str, list[str]]:
        """Map version paths to their partition directories that no later patch has replaced."""
        latest = {
            name: v.path
            for v in chain
            for name in filesystem.list_child_names(self.spark, v.path)
            if "=" in name
        }
        return {
            path: list(names)
            for path, names in groupby(sorted(latest, key=latest.get), latest.get)
        }

    def _query(self, chain: Sequence[TableVersion]) -> str:
        """Build the SQL equivalent of ``read`` for a view, which can reference only one directory per scan."""
        columns = ", ".join(map(quoted, self._schema(chain[0]).names))

        def scan(path: str, *extra_columns: str) -> str:
            return f"SELECT {', '.join([columns, *extra_columns])} FROM parquet.{quoted(path)}"

        if keys := list(map(quoted, chain[-1].keys)):
            deltas = " UNION ALL ".join(
                scan(v.path, f"{v.number} AS _delta") for v in chain[1:]
            )
            row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _delta DESC) AS _age"
            join_condition = " AND ".join(
                f"earlier.{key} <=> later.{key}" for key in keys
            )
            return (
                f"{scan(chain[0].path)} earlier ANTI JOIN ({deltas}) later ON {join_condition} "
                f"UNION ALL SELECT {columns} FROM (SELECT *, {row_number} FROM ({deltas})) WHERE _age = 1"
            )
        partitions = self._live_partitions(chain) if len(chain) > 1 else {}
        selects = [
            f"{scan(path)} WHERE {_build_partition_predicate(names)}"
            for path, names in partitions.items()
        ]
        return " UNION ALL ".join(selects) or scan(chain[0].path)

    def _commit(
        self, df: DataFrame, kind: str, partition_by: str | None, label: str | None
    ) -> Stored:
        stored = self._write(df, self._next_number(), kind, partition_by, label)
        self.renew_views()
        return stored

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        partition_by: str | None = None,
        label: str | None = None,
    ) -> Stored:
        folder = f"{_VERSION_COLUMN}={version:06d}-{kind}" + (
            f"-{label}" if label else ""
        )
        if not _VERSION_FOLDER.fullmatch(folder):
            raise ValueError(
                f"Keys and a label may hold only letters, digits, '_' and '-', not {folder!r}"
            )
        path = f"{self.path}/{_VERSIONS}/{folder}"

        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n_rows"))
        observed_df.write.options(**_parquet_options(df.schema)).parquet(
            path, partitionBy=partition_by
        )
        n_rows = observation.get["n_rows"]
        # Spark returns the partition column last on read, regardless of its original position.
        schema = StructType(
            sorted(df.schema, key=lambda field: field.name == partition_by)
        )
        if partition_by and not n_rows:
            # An empty partitioned write produces no file from which a view could infer the schema.
            df.limit(0).write.mode("append").parquet(path)
        filesystem.write_text(self.spark, f"{path}/{_SCHEMA_FILE}.new", schema.json())
        filesystem.rename(
            self.spark, f"{path}/{_SCHEMA_FILE}.new", f"{path}/{_SCHEMA_FILE}"
        )
        return Stored(self.name, version, path, n_rows, schema)


def _parquet_options(schema: StructType) -> dict[str, bool]:
    """Return options that disable statistics with a per-value write cost and little data skipping benefit.

    Names and hashed keys are unsorted, so each page spans nearly their full range. Date and numeric columns
    keep their min/max statistics.
    """
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    disabled = [
        "parquet.size.statistics.enabled",
        *(f"parquet.column.statistics.enabled#{c}" for c in string_cols),
    ]
    return dict.fromkeys(disabled, False)


def _build_partition_predicate(partition_dirs: Sequence[str]) -> str:
    """Build a SQL predicate that selects the partitions with the given directory names."""
    pairs = [unquote(name).split("=", 1) for name in partition_dirs]
    values = [
        "NULL" if value == _NULL_PARTITION else json.dumps(value) for _, value in pairs
    ]
    return " OR ".join(f"{quoted(pairs[0][0])} <=> {value}" for value in values)


def publish(spark: SparkSession, location: str, publication: Publication) -> None:
    """Expose each existing and future table at ``location`` as a view that tracks its latest version."""
    views.save_publication(spark, location, publication)
    for table in list_stored_tables(spark, location):
        table.renew_views()


def list_stored_tables(spark: SparkSession, location: str) -> list[Table]:
    """List the tables at ``location`` that have a committed version."""
    candidates = (
        Table(spark, location, name)
        for name in filesystem.list_child_names(spark, location)
    )
    return [table for table in candidates if table.exists()]


def cluster_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files while splitting skewed partitions across tasks."""
    return df.hint("rebalance", partition_by)


def prune_to_affected_partitions(
    stored: DataFrame, updates: DataFrame, partition_by: str
) -> DataFrame:
    """Prune ``stored`` to the partitions present in ``updates``. Collects one value per partition to the driver."""
    partition_values = [
        value for (value,) in updates.select(partition_by).distinct().collect()
    ]
    return stored.where(F.col(partition_by).isin(partition_values))


def replace_tables(
    location: str,
    tables: Mapping[str, DataFrame],
    on_stored: OnStoredCallback = log_stored,
    lastly: Mapping[str, DataFrame | DerivedTableBuilder] | None = None,
) -> list[Stored]:
    """Replace several tables of a layer in one run, writing ``tables`` concurrently and then ``lastly``.

    ``on_stored`` is called as each table commits. All tables share a version number, which
    ``read_consistent_snapshot`` uses to identify a complete run. Views are refreshed only after all writes succeed.
    """
    spark = next(iter(tables.values())).sparkSession
    targets = {
        name: Table(spark, location, name) for name in [*tables, *(lastly or {})]
    }
    version = max(table._next_number() for table in targets.values())

    def write_table(name: str, df: DataFrame) -> Stored:
        stored = targets[name]._write(df, version, "full")
        on_stored(stored)
        return stored

    def write_final_table(name: str, source: DataFrame | DerivedTableBuilder) -> Stored:
        return write_table(
            name,
            (
                source({w.name: w.read(spark) for w in base_writes})
                if callable(source)
                else source
            ),
        )

    base_writes = run_concurrently(
        spark, *(partial(write_table, *table) for table in tables.items())
    )
    final_writes = run_concurrently(
        spark, *(partial(write_final_table, *table) for table in (lastly or {}).items())
    )
    for table in targets.values():
        table.renew_views()
    return base_writes + final_writes


def read_consistent_snapshot(
    spark: SparkSession, location: str, names: Sequence[str]
) -> list[DataFrame]:
    """Read the tables as of the last complete ``replace_tables`` run, ignoring any later partial run."""
    tables = [Table(spark, location, name) for name in names]
    version_iters = [
        (version.number for version in table._newest_first()) for table in tables
    ]
    latest = [next(version_iter, 0) for version_iter in version_iters]
    while 0 < min(latest) < max(latest):
        max_index = latest.index(max(latest))
        latest[max_index] = next(version_iters[max_index], 0)
    if not min(latest):
        raise FileNotFoundError(
            f"There is no complete run with a table {names[latest.index(0)]} in {location}"
        )
    return [table.read(latest[0]) for table in tables]
