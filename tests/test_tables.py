"""Test persisted tables and scratch storage."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart import cli
from starmart.sources import filesystem
from starmart.sources.batch_log import BatchLog
from starmart.sources.scratch import IterationCheckpoint, stage
from starmart.sources.tables import Table, publish
from starmart.sources.views import Publication
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "new layer"), "numbers")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, value int, part int"
    )


def test_read_raises_for_missing_table_or_version(table, rows):
    with pytest.raises(FileNotFoundError, match="no table numbers"):
        table.read()
    table.replace(rows())
    with pytest.raises(FileNotFoundError, match="no version 2"):
        table.read(2)


def test_replace_overwrites_all_rows_and_retains_previous_version(table, rows):
    first_write = table.replace(rows(("a", 1, 1), ("b", 2, 2)))
    second_write = table.replace(table.read().where("key = 'b'").drop("part"))
    assert (first_write.n_rows, second_write.n_rows) == (2, 1)
    assert_same_rows(table.read(), [("b", 2)])
    assert_same_rows(table.read(first_write.version), [("a", 1, 1), ("b", 2, 2)])


def test_failed_write_leaves_table_unchanged_and_needs_no_cleanup(table, rows):
    table.replace(rows(("a", 1, 1)), label="first")
    with pytest.raises(PySparkException):
        table.replace(
            rows(("b", 2, 1)).withColumn("value", F.raise_error("key").cast("int")),
            label="second",
        )
    assert table.labels() == ["first"]
    assert_same_rows(table.read(), [("a", 1, 1)])
    table.replace(rows(("c", 3, 1)))
    assert_same_rows(table.read(), [("c", 3, 1)])


def test_upsert_writes_only_incoming_rows_and_read_returns_latest_per_key(table, rows):
    table.upsert(rows(), ["key"])
    assert table.read().columns == ["key", "value", "part"]
    table.upsert(rows(("a", 1, 1), ("b", 2, 1), (None, 3, 2)), ["key"])
    assert (
        table.upsert(rows(("b", 20, 1), (None, 30, 2), ("d", 4, 3)), ["key"]).n_rows
        == 3
    )
    assert table.upsert(rows(), ["key"]).n_rows == 0
    latest = [("a", 1, 1), ("b", 20, 1), (None, 30, 2), ("d", 4, 3)]
    assert_same_rows(table.read(), latest)
    table.compact(max_patches=2)
    table.upsert(rows(("a", 10, 1)), ["key"])
    assert [version.is_full for version in table.versions()[-2:]] == [True, False]
    assert_same_rows(table.read(), [("a", 10, 1), *latest[1:]])


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table, rows):
    table.replace(rows(("old", 1, 1)), "part")
    table.replace(rows(("new", 2, 1)))
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_published_view_reflects_all_write_modes(spark, table, rows):
    publish(
        spark, table.location, Publication("follower", {"numbers": 'It\'s "made up".'})
    )
    table.replace(rows(("a", 1, 1), ("b", 2, 2), ("c", 3, None)), "part")
    table.replace_partitions(rows(("a", 10, 1)), "part")
    assert_same_rows(
        spark.table("follower.numbers"), [("a", 10, 1), ("b", 2, 2), ("c", 3, None)]
    )
    table.replace(rows(("d", 4, 1), ("e", 5, 1)))
    table.upsert(rows(("d", 40, 1)), ["key"])
    assert_same_rows(spark.table("follower.numbers"), [("d", 40, 1), ("e", 5, 1)])
    assert spark.catalog.getTable("follower.numbers").description == 'It\'s "made up".'


def test_batch_log_append_is_idempotent(spark, tmp_path, rows):
    batch_log = BatchLog(spark, str(tmp_path / "log"))
    batch_log.append(rows(), 0)
    with pytest.raises(PySparkException):
        batch_log.append(
            rows(("a", 1, 1)).withColumn("value", F.raise_error("key").cast("int")), 1
        )
    for _ in range(2):
        batch_log.append(rows(("a", 1, 1)), 1)
    assert_same_rows(spark.read.parquet(batch_log.path), [("a", 1, 1, 1)])


def test_compaction_merges_patches_into_full_version(table, rows):
    for part in range(4):
        table.replace_partitions(rows(("a", part, part)), "part")
        table.compact("part", max_patches=2)
    assert [version.is_full for version in table.versions()] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert_same_rows(table.read(), [("a", part, part) for part in range(4)])


def test_superseded_command_lists_only_fully_overwritten_versions(table, rows, capsys):
    old_snapshot = table.replace(rows(("old", 0, 1)), "part")
    table.replace(rows(("a", 1, 1), ("b", 2, 2)), "part")
    superseded_patch = table.replace_partitions(rows(("a", 10, 1)), "part")
    table.replace_partitions(rows(("b", 20, 2)), "part")
    table.replace_partitions(rows(("a", 100, 1)), "part")
    cli.main(["superseded", table.location])
    assert capsys.readouterr().out.splitlines() == [
        old_snapshot.path,
        superseded_patch.path,
    ]


def test_replace_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.replace(rows(), label="../elsewhere")


def test_stage_writes_to_session_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )
    assert_same_rows(staged_df, [(0,), (1,), (2,)])


def test_iteration_checkpoint_deletes_previous_files_after_next_write(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.stage(spark.range(3))
    second_df = checkpoint.stage(first_df.where("id > 0"))
    assert not any(filesystem.exists(spark, path) for path in first_df.inputFiles())
    assert_same_rows(second_df, [(1,), (2,)])
