"""Tests for table store batch commits and scratch storage."""

from pathlib import Path
from shutil import copytree
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from commitlake.operators.merge import MergeRule
from commitlake.sources.scratch import new_folder, materialize, scratch_scope
from commitlake.sources.store import TableStore
from tests.support import collect_sorted_rows, settings


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(
        spark, tmp_path, {"numbers": materialize(spark.range(2)).inputFiles()}
    )


def test_failed_update_rolls_back(spark, store):
    with pytest.raises(InterruptedError), store.update() as update:
        update.append("numbers", spark.range(2, 3))
        update.jobs["job"] = 0
        assert update["numbers"].count() == 3
        raise InterruptedError
    assert collect_sorted_rows(store["numbers"]) == [(0,), (1,)]
    assert not store.has_finished("job", 0)


def test_append_preserves_reader_snapshot_and_does_not_copy_initial_data(spark, store):
    snapshot_df = store["numbers"]
    with store.update() as update:
        update.append("numbers", spark.range(2, 3))
    assert snapshot_df.count() == 2
    assert collect_sorted_rows(TableStore(spark, store.path)["numbers"]) == [
        (0,),
        (1,),
        (2,),
    ]
    assert spark.read.parquet(f"{store.path}/numbers/*").count() == 1


def test_copied_store_reads_its_own_files(spark, store, tmp_path_factory):
    with store.update() as update:
        update.replace("numbers", spark.range(3))
    copy_path = copytree(store.path, tmp_path_factory.mktemp("elsewhere") / "copy")
    numbers = TableStore(spark, copy_path)["numbers"]
    assert numbers.count() == 3 and all(
        str(copy_path) in file for file in numbers.inputFiles()
    )


def test_concurrent_update_fails_on_commit_conflict(spark, store):
    with pytest.raises(FileExistsError), store.update() as stale_update:
        stale_update.replace("numbers", spark.range(5))
        with store.update() as concurrent_update:
            concurrent_update.replace("numbers", spark.range(1))
    assert store["numbers"].count() == 1


@pytest.mark.parametrize(
    ("threshold", "touched"), [("10m", 1001), ("1k", 2), ("-1", 1001)]
)
def test_upsert_result_is_independent_of_broadcast_threshold(
    spark, store, threshold, touched
):
    def make_batch(batch_id, start, end):
        return spark.range(start, end).selectExpr(
            f"{batch_id} AS born", "id AS key", f"{batch_id} AS seen"
        )

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), store.update() as update:
        for batch in (make_batch(1, 0, 1000), make_batch(2, 999, 1001)):
            update.upsert("keys", batch, MergeRule(["key"], frozen=["born"]))
        assert update.touched["keys"].count() == touched
    assert collect_sorted_rows(store["keys"]) == [(1, key, 1) for key in range(999)] + [
        (1, 999, 2),
        (2, 1000, 2),
    ]


def test_warehouse_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(TypeError, match="sha string"), warehouse.update() as update:
        update.replace("commits", spark.range(1))


def test_scratch_scope_removes_only_files_materialized_inside_it(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    outer_file = create_scratch_file()
    with scratch_scope(spark):
        inner_file = create_scratch_file()
        assert inner_file.exists() and inner_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_folder(mock_spark, "pinned")
