"""Test output replacement, keyed tables and the scratch directory."""

import itertools
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from nichegrid import storage
from nichegrid.errors import NicheGridError
from nichegrid.session import materialize, new_scratch_path, scratch_root
from nichegrid.sinks.files import archive_files, list_files, write_files
from nichegrid.sinks.tables import KeyedTable, write_table, write_tables
from tests.builders import get_file_stats, frame, rows


def test_overwrite_archives_previous_output_and_preserves_sibling_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    write_table(spark.range(3), f"{tmp_path}/table")
    assert rows(write_table(spark.range(1), f"{tmp_path}/table")) == [(0,)]
    assert storage.list_children(spark, str(tmp_path)) == [
        "_replaced",
        "notes.txt",
        "table",
    ]
    (archived_path,) = (tmp_path / "_replaced").glob("*/table")
    assert spark.read.parquet(str(archived_path)).count() == 3


def test_no_table_is_replaced_if_any_write_fails(spark, tmp_path):
    write_tables(str(tmp_path), {"a": spark.range(3), "b": spark.range(3)})
    stats_before = get_file_stats(tmp_path)
    with pytest.raises(Exception, match="no luck"):
        failing_df = spark.range(1, numPartitions=1).selectExpr(
            "string(raise_error('no luck')) AS id"
        )
        write_tables(str(tmp_path), {"a": spark.range(1), "b": failing_df})
    assert get_file_stats(tmp_path) == stats_before


def write_three_files(spark, output_dir, content):
    with storage.replacing_in(spark, str(output_dir)) as staging_dir:
        for name in "abc":
            storage.write_json(spark, f"{staging_dir}/{name}", content)


@pytest.mark.parametrize("failing_rename", range(7))
def test_failed_swap_rolls_back_all_outputs(
    spark, tmp_path, monkeypatch, failing_rename
):
    write_three_files(spark, tmp_path, "old")
    stats_before = get_file_stats(tmp_path)
    original_rename = storage.rename
    call_counter = itertools.count()

    def flaky_rename(*args):
        if next(call_counter) == failing_rename:
            raise OSError("no luck")
        original_rename(*args)

    monkeypatch.setattr(storage, "rename", flaky_rename)
    with pytest.raises(OSError, match="no luck"):
        write_three_files(spark, tmp_path, "new")
    assert get_file_stats(tmp_path) == stats_before


@pytest.mark.parametrize("renames", range(1, 8))
def test_recovery_completes_interrupted_swap(spark, tmp_path, monkeypatch, renames):
    output_dir = tmp_path / "out"
    original_rename = storage.rename
    call_counter = itertools.count(1)
    write_three_files(spark, output_dir, "old")

    def rename_and_snapshot(*args):
        original_rename(*args)
        if next(call_counter) == renames:
            shutil.copytree(output_dir, tmp_path / "as killed")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "rename", rename_and_snapshot)
        write_three_files(spark, output_dir, "new")
    output_dir.rename(tmp_path / "as finished")
    (tmp_path / "as killed").rename(output_dir)
    storage.recover_pending_swaps(spark, str(output_dir))
    assert [storage.read_json(spark, f"{output_dir}/{name}") for name in "abc"] == [
        "new"
    ] * 3
    write_three_files(spark, output_dir, "newer")


def test_replaced_outputs_beyond_retention_limit_are_listed_as_expired(spark, tmp_path):
    for run in range(4):
        write_three_files(spark, tmp_path, run)
    assert [
        storage.read_json(spark, path)
        for path in storage.list_expired_outputs(spark, str(tmp_path), keep=2)
    ] == [0] * 3


def test_keyed_table_upserts_deletes_compacts_and_skips_duplicate_versions(
    spark, tmp_path
):
    def make_batch(*records):
        return frame(spark, "key string, total bigint, latest string", records)

    table = KeyedTable(
        spark, str(tmp_path), ["key"], merge={"total": "sum"}, compact_every=3
    )
    assert table.upsert(0, make_batch(("a", 1, "x"), ("b", 1, "x"), (None, 1, "x")))
    assert table.upsert(1, make_batch(("a", 2, None), (None, 2, "y")))
    assert not table.upsert(1, make_batch(("a", 2, None)))
    assert rows(table.read()) == [(None, 3, "y"), ("a", 3, None), ("b", 1, "x")]
    table.upsert(2, make_batch(("b", 0, "gone")), delete_where="latest = 'gone'")
    assert rows(table.read()) == [(None, 3, "y"), ("a", 3, None)]
    table.upsert(10, make_batch(("a", 4, "z"), ("b", 5, "back")))
    assert rows(table.read()) == [(None, 3, "y"), ("a", 7, "z"), ("b", 5, "back")]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "version=2",
        "version=10",
    }


@pytest.mark.parametrize("name", ["../up.json", "/root.json", "a/../../up.json", ""])
def test_shared_folder_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a file name"):
        storage.SharedFolder.at(spark, str(tmp_path)).path(name)


def test_write_and_archive_files_are_idempotent_for_task_retries(spark, tmp_path):
    files_df = frame(
        spark,
        "file_name string, body string",
        [("a.json", "é"), ("_empty", ""), ("a.json", "é")],
    )
    output_dir = tmp_path / "files"
    write_files(files_df, str(output_dir))
    assert rows(list_files(spark, str(output_dir))) == [("_empty",), ("a.json",)]
    archive_files(
        files_df.filter("file_name = 'a.json'").repartition("file_name"),
        str(output_dir),
    )
    assert rows(list_files(spark, str(output_dir))) == [("_empty",)]
    assert [
        path.read_text(encoding="utf-8")
        for path in tmp_path.glob("_replaced/*/files/*")
    ] == ["é"]


def test_checkpoint_dir_is_under_scratch_root(spark):
    materialize(spark.range(3))
    assert new_scratch_path(spark, "x").startswith(scratch_root(spark))
    assert (
        storage.qualify_path(spark, scratch_root(spark))
        in spark.sparkContext.getCheckpointDir()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf, checkpoint_dirs):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_dirs = []
    assert (
        scratch_root(
            make_cluster_session(
                {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
            )
        )
        == checkpoint_dirs[0]
        == "hdfs:///shared"
    )
    with pytest.raises(NicheGridError, match="spark.checkpoint.dir"):
        scratch_root(make_cluster_session({}, checkpoint_dirs))
