import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mansard.sources.folders import Folder
from mansard.sources.literals import create_small_dataframe
from mansard.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    get_write_metrics,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from mansard.sources.tables import KeyedTable, PartitionedTable, Table
from tests.comparison import assert_rows_equal


def create_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def read_all_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(3))
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows_equal(Table(spark, tmp_path).read(), [(0,), (1,), (2,)])
    assert table.replace(spark.range(1)).n_rows == 1
    assert_rows_equal(table.read(), [(0,)])


def test_replace_retains_old_files_and_reports_unused_folders(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(3))
    old_folders = table.folders()
    old_files = read_all_files(tmp_path)
    old_snapshot_df = table.read()
    table.replace(spark.range(1))
    assert old_files.items() <= read_all_files(tmp_path).items()
    assert table.unused_folders() == old_folders
    assert old_snapshot_df.count() == 3


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in ["a", "b", "a"]:
        Table(spark, tmp_path).append(
            create_key_value_df(spark, (batch_id, 1)), batch_id
        )
    assert_rows_equal(Table(spark, tmp_path).read(), [("a", 1), ("b", 1)])


def test_read_loads_only_commit_markers_since_last_replace(
    spark, tmp_path, monkeypatch
):
    for i in range(6):
        Table(spark, tmp_path).replace(spark.range(i), f"batch {i}")
    Table(spark, tmp_path).append(spark.range(1))
    markers_read = []
    original_read_text = Folder.read_text

    def read_text_spy(folder: Folder, name: str) -> str:
        markers_read.append(name)
        return original_read_text(folder, name)

    monkeypatch.setattr(Folder, "read_text", read_text_spy)
    table = Table(spark, tmp_path)
    assert table.read().count() == 6 and len(markers_read) == 2
    assert table.replace(spark.range(9), "batch 2").n_rows == 2 and table.version() == 7


def test_reading_an_unwritten_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_writes=2)
    table.upsert(create_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)), "first")
    table.upsert(
        create_key_value_df(spark, (None, None)),
        deletes=create_key_value_df(spark, ("b", 0)),
    )
    assert_rows_equal(table.read(), [("a", 1), (None, None)])
    assert_rows_equal(
        table.read(wanted=create_key_value_df(spark, (None, 0), ("b", 0))),
        [(None, None)],
    )
    table.upsert(create_key_value_df(spark, ("a", 3)))
    table.upsert(create_key_value_df(spark, ("a", 1), ("b", 1)), "first")
    assert len(table.log.folders()) == 1
    assert_rows_equal(table.read(), [("a", 3), (None, None)])


def test_partitions_preserve_exact_values_and_are_replaced_independently(
    spark, tmp_path
):
    other_rows = [
        ("1", 1),
        ("001", 1),
        ("a/b", 1),
        ("__HIVE_DEFAULT_PARTITION__", 1),
        (None, 1),
    ]
    table = PartitionedTable(spark, tmp_path, "key")
    table.replace(create_key_value_df(spark, ("01", 1), (" 75 ", 1), *other_rows))
    old_files = read_all_files(tmp_path)
    table.replace_partition("01", create_key_value_df(spark, ("01", 2), ("1", 9)))
    table.replace_partition(" 75 ", create_key_value_df(spark))
    assert old_files.items() <= read_all_files(tmp_path).items()
    assert_rows_equal(table.read(), [("01", 2), *other_rows])
    assert_rows_equal(table.read_partition("01"), [("01", 2)])


def test_materialize_writes_to_checkpoint_dir_and_records_metrics(spark):
    df = create_small_dataframe(
        spark, [(1, ["x" * 1000]), (2, None)], "n int, texts array<string>"
    )
    materialized_df = materialize(df, even=F.col("n") == 2)
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
    assert (
        get_write_metrics(materialized_df).n_rows,
        get_write_metrics(materialized_df).counts,
    ) == (2, {"even": 1})
    assert 1000 < get_write_metrics(materialized_df).n_bytes < 1100
    assert materialize(materialized_df) is materialized_df


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(2)).inputFiles()
    assert scoped_files and not any(
        Path(uri.removeprefix("file://")).exists() for uri in scoped_files
    )
    assert outer_df.count() == 3 and materialize(spark.range(1)).count() == 1


def test_release_frees_only_intermediate_results(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    materialized_df = materialize(source_df)
    release(source_df, materialized_df)
    assert not any(
        Path(uri.removeprefix("file://")).exists()
        for uri in materialized_df.inputFiles()
    )
    assert source_df.count() == 1


def test_checkpoint_dir_must_be_configured_on_a_cluster():
    def make_fake_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_checkpoint_dir(make_fake_session({CHECKPOINT_DIR: "hdfs:/shared"}))
        == "hdfs:/shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(make_fake_session({}))
