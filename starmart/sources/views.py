"""SQL views over the tables at a location. View metadata is saved with the tables so writes can refresh the views."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from starmart.sources import filesystem

_PUBLICATIONS_DIR = "_published"


class Publication(NamedTuple):
    """The target database for a location's views, with table and column descriptions keyed by name."""

    database: str
    table_descriptions: Mapping[str, str] = {}
    column_descriptions: Mapping[str, str] = {}


def save_publication(
    spark: SparkSession, location: str, publication: Publication
) -> None:
    """Save metadata at ``location`` recording that its tables have views in the publication's database."""
    if not publication.database.isidentifier():
        raise ValueError(
            f"A database name may hold only letters, digits and '_', not {publication.database!r}"
        )
    path = f"{location}/{_PUBLICATIONS_DIR}/{publication.database}.json"
    filesystem.write_text(spark, path, json.dumps(publication._asdict()))


def load_publications(spark: SparkSession, location: str) -> list[Publication]:
    """Load all publications saved at ``location`` by ``save_publication``."""
    folder = f"{location}/{_PUBLICATIONS_DIR}"
    names = [
        name
        for name in filesystem.list_child_names(spark, folder)
        if name.endswith(".json")
    ]
    return [
        Publication(**json.loads(filesystem.read_text(spark, f"{folder}/{name}")))
        for name in names
    ]


def define_view(
    spark: SparkSession, location: str, publication: Publication, name: str, query: str
) -> None:
    """Create or replace the view ``name`` in the publication's database, with any table and column comments."""

    def format_comment(descriptions: Mapping[str, str], key: str) -> str:
        return (
            f" COMMENT {json.dumps(descriptions[key])}" if key in descriptions else ""
        )

    columns = [
        quoted(col) + format_comment(publication.column_descriptions, col)
        for col in spark.sql(query).columns
    ]
    # Views store no data, but a database needs a location. A dedicated empty directory makes it safe to drop.
    database_dir = filesystem.qualify_path(
        spark, f"{location}/{_PUBLICATIONS_DIR}/{publication.database}.db"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(publication.database)} LOCATION {json.dumps(database_dir)}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(publication.database)}.{quoted(name)} ({', '.join(columns)})"
        f"{format_comment(publication.table_descriptions, name)} AS {query}"
    )


def quoted(identifier: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"
