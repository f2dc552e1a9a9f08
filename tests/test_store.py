"""Tests for atomic multi-table commits and scratch data in the shared folder."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgermatch import TableStore
from ledgermatch.sources.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    shared_folder,
)
from tests.support import collect_tuples, count_parquet_rows


def ids(df):
    return sorted(row.id for row in df.collect())


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_writes_are_not_visible_before_commit(spark, store):
    update = store.begin()
    update.replace("a", spark.range(1))
    update.append("b", spark.range(2))
    with pytest.raises(LookupError):
        store.snapshot().read("a")

    update.commit()
    assert [ids(store.snapshot().read(name)) for name in "ab"] == [[0], [0, 1]]


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 21):
        update = store.begin()
        update.properties["count"] = update.properties.get("count", 0) + 1
        update.commit()
        assert store.snapshot().version == version

    assert store.snapshot().properties == {"count": 20}


def test_old_versions_stay_readable_and_are_listed_for_retention(spark, store):
    for size in (1, 2, 3):
        update = store.begin()
        update.replace("a", spark.range(size))
        update.append("log", spark.range(1))
        update.commit()

    assert ids(store.snapshot(1).read("a")) == [0]
    assert (
        store.superseded_folders(keep_versions=2)
        == store.snapshot(1).tables["a"]["folders"]
    )


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    update = store.begin()
    update.replace("a", spark.range(2))
    update.commit()
    shutil.copytree(tmp_path / "store", tmp_path / "copy")
    copied_df = TableStore(spark, tmp_path / "copy").snapshot().read("a")

    assert ids(copied_df) == [0, 1]
    assert all(
        file.is_relative_to(tmp_path / "copy") for file in get_input_files(copied_df)
    )


def test_commit_fails_after_concurrent_commit(spark, store):
    stale_update = store.begin()
    concurrent_update = store.begin()
    concurrent_update.replace("a", spark.range(1))
    concurrent_update.commit()

    with pytest.raises(FileExistsError):
        stale_update.commit()
    assert ids(store.snapshot().read("a")) == [0]


def test_small_appends_are_compacted_without_rewriting_history(spark, store, tmp_path):
    history_size, rows_written = 100_000, []
    with store.begin() as update:
        update.append("log", spark.range(history_size))
        update.commit()
    for row_id in range(history_size, history_size + 65):
        rows_before = count_parquet_rows(tmp_path)
        with store.begin() as update:
            assert ids(update.append("log", spark.range(row_id, row_id + 1, 1, 1))) == [
                row_id
            ]
            update.commit()
        rows_written.append(count_parquet_rows(tmp_path) - rows_before)

    assert rows_written[-1] == 1 and max(rows_written) <= 65
    assert len(store.snapshot().tables["log"]["folders"]) <= 12
    assert ids(store.snapshot().read("log")) == list(range(history_size + 65))


def test_patches_apply_in_order_and_survive_compaction(spark, store):
    def create_df(*rows):
        return spark.createDataFrame(rows, "id bigint, value string")

    with store.begin() as update:
        update.replace(
            "a", create_df((1, "old"), (2, "old"), (None, "old"), (4, "kept"))
        )
        update.commit()
    for deletes, upserts in [
        ([1, None], [(2, "x"), (3, "y")]),
        ([2, 3], [(1, "back"), (3, "x")]),
    ]:
        with store.begin() as update:
            update.patch(
                "a",
                ["id"],
                create_df(*[(key, None) for key in deletes]),
                create_df(*upserts),
            )
            update.commit()
    expected = [(1, "back"), (3, "x"), (4, "kept")]

    assert sorted(collect_tuples(store.snapshot().read("a"))) == expected
    assert sorted(collect_tuples(store.compact().read("a"))) == expected
    assert list(store.snapshot().tables) == ["a"]


def test_failed_update_rolls_back_written_data(spark, store, tmp_path):
    with pytest.raises(RuntimeError), store.begin() as update:
        update.append("log", spark.range(3))
        raise RuntimeError("stopped for the test")

    assert count_parquet_rows(tmp_path) == 0


def test_abort_removes_only_its_own_uncommitted_folders(spark, store, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    update = store.begin()
    committed_df = update.replace("a", spark.range(1))
    update.commit()
    update.adopt("b", str(tmp_path / "theirs"), committed_df.schema)
    external_df = update.read("b")
    uncommitted_df = update.replace("a", spark.range(2))
    update.abort()

    assert (ids(committed_df), ids(external_df)) == ([0], [0, 1, 2])
    assert not any(file.exists() for file in get_input_files(uncommitted_df))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = materialize_all(spark.range(2), spark.range(3))
        files = [file for df in scoped_dfs for file in get_input_files(df)]
        assert all(file.is_relative_to(shared_folder(spark)) for file in files)

    assert not any(file.exists() for file in files)
    assert ids(unscoped_df) == [0]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
