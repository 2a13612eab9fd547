"""Commits are atomic, idempotent and non-destructive; scratch data goes to the shared folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lexmill.storage import files, scratch, store
from lexmill.storage.store import EmptyStoreError, TableStore, sum_by_keys
from tests.support import collect_sorted_rows, settings


def test_new_store_is_empty(spark, tmp_path):
    assert TableStore(spark, tmp_path).is_empty
    with pytest.raises(EmptyStoreError):
        TableStore(spark, tmp_path).read("numbers")


def test_replace_supersedes_all_tables_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    TableStore(spark, tmp_path).replace(numbers=spark.range(5), extra=spark.range(1))
    old_snapshot_df = TableStore(spark, tmp_path).read("numbers")
    TableStore(spark, tmp_path).replace(numbers=spark.range(7, 9))

    assert TableStore(spark, tmp_path).tables == ["numbers"]
    assert collect_sorted_rows(TableStore(spark, tmp_path).read("numbers")) == [
        (7,),
        (8,),
    ]
    assert old_snapshot_df.count() == 5
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    with TableStore(spark, tmp_path).replacing(edition=1) as write:
        write("numbers", spark.range(1))
    second_writer = TableStore(spark, tmp_path)
    with pytest.raises(KeyboardInterrupt), second_writer.replacing(edition=2) as write:
        write("numbers", spark.range(100))
        raise KeyboardInterrupt

    reopened = TableStore(spark, tmp_path)
    assert (reopened.facts, collect_sorted_rows(reopened.read("numbers"))) == (
        {"edition": 1},
        [(0,)],
    )


def test_only_replaced_folders_are_listed_as_superseded(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    writer.replace(numbers=spark.range(1))
    reader = TableStore(spark, tmp_path)
    original_folders = writer.folders("numbers")
    with writer.replacing() as write:
        write("numbers", spark.range(2))
        assert reader.superseded_folders() == []
    assert reader.superseded_folders() == original_folders


def test_batch_appends_are_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_EVERY", 3)
    merge_functions = {"sums": sum_by_keys("key")}
    for batch_id in range(11):
        batch_df = spark.range(1, numPartitions=1).selectExpr(
            f"{batch_id % 2} AS key", "1L AS n"
        )
        for _ in range(2):
            TableStore(spark, tmp_path, merge_functions).append(
                batch_id, {"sums": batch_df, "log": batch_df}
            )

    reopened = TableStore(spark, tmp_path, merge_functions)
    assert collect_sorted_rows(reopened.read("sums")) == [(0, 6), (1, 5)]
    assert reopened.read("log").count() == 11
    assert len(reopened.folders("log")) == 3


def test_keyed_table_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_EVERY", 2)
    keyed_store = TableStore(spark, tmp_path, keys={"rows": "id"})
    for batch_id in range(3):
        keyed_store.append(batch_id, {"rows": spark.range(400)})
    bucket_rows = collect_sorted_rows(keyed_store.read_for("rows", spark.range(7, 8)))
    assert bucket_rows.count((7,)) == 3
    assert len(bucket_rows) < keyed_store.read("rows").count() / 10 == 120
    assert keyed_store.read_for("rows", spark.range(0)).collect() == []


def test_scratch_folder_deletes_only_its_own_files_on_exit(spark):
    materialized_df = scratch.materialize_as_table(spark.range(2))
    with scratch.ScratchFolder(spark) as folder:
        (path,) = folder.table(spark.range(3, numPartitions=1)).inputFiles()
    assert not files.exists(spark, path)
    assert materialized_df.count() == 2


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    scratch.get_shared_folder(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR: tmp_path}):
            assert scratch.materialize_as_table(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("*.parquet"))


def create_session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_shared_folder(create_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(
        scratch.get_shared_folder(create_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
