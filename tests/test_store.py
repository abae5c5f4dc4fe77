"""Tests for stored tables and intermediate results materialized to the shared folder."""

import pytest
from pyspark.sql.conf import RuntimeConfig

from tabrisk import runtime
from tabrisk.operators.lookup import KeyFilter
from tabrisk.queries.common import open_workspace
from tabrisk.session import RUNTIME_SETTINGS, apply_runtime_settings
from tabrisk.sources import files, store
from tabrisk.sources.store import TransactionId, StoredTable
from tests.support import (
    Stopped,
    collect_sorted_rows,
    count_scanned_rows,
    session_settings,
)


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_replace_preserves_types_and_removes_old_rows(stored, numbered):
    stored.replace(numbered("string", ["a", "b", "c"]))
    replaced_df = stored.replace(
        numbered("string", ["007"]), partition_by=["x"], note="kept"
    )
    assert collect_sorted_rows(replaced_df) == [(0, "007")]
    assert stored.current().notes["note"] == "kept"


def test_uncommitted_version_is_not_visible(stored, numbered):
    def simulate_failed_write():
        with pytest.raises(Stopped), stored.publish() as version:
            numbered("long", [9]).write.parquet(version.path)
            raise Stopped

    simulate_failed_write()
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.replace(numbered("long", [1]))
    simulate_failed_write()
    assert collect_sorted_rows(stored.read()) == [(0, 1)]


def test_append_is_idempotent_per_transaction_id(stored, numbered):
    for source, batch_id in [("a", 0), ("a", 1), ("a", 1), ("a", 0), ("b", 0)]:
        stored.append(
            numbered("string", [f"{source}{batch_id}"]), TransactionId(source, batch_id)
        )
    assert collect_sorted_rows(stored.read().select("x")) == [("a0",), ("a1",), ("b0",)]


@pytest.mark.parametrize(("share", "n_parts"), [(0.25, 2), (100, 3)])
def test_upsert_keeps_latest_row_per_key_across_compaction(
    stored, table, monkeypatch, share, n_parts
):
    monkeypatch.setattr(store, "MAX_PENDING_SHARE", share)
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    expected = {}
    for batch_id, keys in enumerate([[1, 2, 3], [2], [2, 4], [1], [4, 5]]):
        stored.upsert(
            table("id long, x long", [(key, batch_id) for key in keys]),
            "id",
            TransactionId("source", batch_id),
        )
        expected.update(dict.fromkeys(keys, batch_id))
        assert collect_sorted_rows(stored.read()) == sorted(expected.items())
    assert len(stored.current().notes["parts"]) == n_parts
    active_files = stored.read().inputFiles()
    superseded_paths = stored.superseded()
    assert len(superseded_paths) == 6 - n_parts and not any(
        path in file for path in superseded_paths for file in active_files
    )


def test_append_compaction_limits_part_count_and_write_amplification(spark, stored):
    for batch_id in range(30):
        stored.append(
            spark.range(100 * batch_id, 100 * (batch_id + 1)),
            TransactionId("stream", batch_id),
            sort_by="id",
        )
        assert len(stored.current().notes["parts"]) <= store.MAX_APPENDED_PARTS
    assert collect_sorted_rows(stored.read()) == list(
        zip(range(3000))
    ) and stored.has_applied(TransactionId("stream", 29))
    assert spark.read.parquet(f"{stored.path}/*").count() < 4 * 3000


def test_key_filter_skips_most_files_despite_upserts_and_outlier_key(spark, stored):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "25"},
    ):
        stored.replace(
            spark.range(10_000).repartition(5).selectExpr("id", "0L AS x"), sort_by="id"
        )
        stored.upsert(
            spark.range(0, 10_000, 10).selectExpr("id", "1L AS x"),
            "id",
            TransactionId("a"),
        )
        changed_keys_df = spark.range(9000, 9020).union(spark.range(1))
        filtered_df = KeyFilter.of(changed_keys_df, "id").narrow(stored.read())
        assert (
            len(stored.read().inputFiles()) == 50
            and 0 < count_scanned_rows(filtered_df) < 1700
        )
    assert collect_sorted_rows(filtered_df) == [
        (key, int(key % 10 == 0)) for key in (0, *range(9000, 9020))
    ]


def test_reader_sees_version_committed_by_another_writer(spark, stored, numbered):
    stored.replace(numbered("long", [1]))
    StoredTable(spark, stored.path).replace(numbered("long", [2]))
    assert collect_sorted_rows(stored.read()) == [(0, 2)]


def test_upserted_table_rejects_appends(stored, numbered):
    stored.upsert(numbered("long", [1]), "id", TransactionId("a"))
    with pytest.raises(ValueError, match="takes no appends"):
        stored.append(numbered("long", [2]), TransactionId("b"))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    path, *_ = runtime.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_folder_falls_back_to_warehouse_dir(spark, monkeypatch):
    checkpoint_dirs, get_conf = [], spark.conf.get
    monkeypatch.setattr(
        RuntimeConfig,
        "get",
        lambda _, key, *args: None if "checkpoint" in key else get_conf(key, *args),
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        spark.sparkContext,
        "getCheckpointDir",
        lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ):
        patch.setattr(spark.sparkContext, "master", "yarn")
        runtime.get_shared_folder(spark)
    assert runtime.get_shared_folder(spark).startswith(
        get_conf("spark.sql.warehouse.dir")
    )


def test_workspace_defaults_to_warehouse_dir(spark):
    assert open_workspace(spark, None).root.startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    def write_scratch_file():
        return runtime.materialize(spark.range(3)).inputFiles()[0]

    unscoped_path = write_scratch_file()
    with runtime.scratch_scope():
        scoped_paths = runtime.run_concurrently(
            spark, write_scratch_file, write_scratch_file
        )
    assert [files.exists(spark, path) for path in (unscoped_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


def test_map_concurrently_maps_inputs_to_results_and_propagates_errors(spark):
    assert runtime.map_concurrently(spark, [3, 1, 3], lambda x: -x) == {3: -3, 1: -1}
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(spark, [1, 0], lambda x: 1 / x)


def test_runtime_settings_do_not_override_user_config(spark):
    key, value = next(iter(RUNTIME_SETTINGS.items()))
    session = spark.newSession()
    assert apply_runtime_settings(session).conf.get(key) == value
    session.conf.set(key, "12345")
    assert apply_runtime_settings(session).conf.get(key) == "12345"
