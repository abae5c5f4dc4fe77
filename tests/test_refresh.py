"""Check that incremental batch merges are idempotent and match a full rebuild."""

from dataclasses import dataclass

import pytest

from tabrisk.operators.rollup import Rollup
from tabrisk.plans import refresh
from tabrisk.queries.features_sql import ENRICHED_APPLICANTS
from tabrisk.sources import files
from tabrisk.sources.store import StoredTable
from tabrisk.sources.tables import ParquetInputs, read_table
from tests.support import (
    Stopped,
    assert_same_table,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
    session_settings,
)

NEW_ROW_PREDICATE = "pmod(hash(*), 20) = 0"


@dataclass(frozen=True)
class PreRefreshInputs(ParquetInputs):
    def read(self, name, *, repeatedly=False):
        df = super().read(name)
        return (
            df.filter(f"NOT {NEW_ROW_PREDICATE}")
            if name in refresh.MONTHLY_HISTORIES
            else df
        )


def test_upsert_is_atomic_and_idempotent(spark, table, tmp_path, monkeypatch):
    stored_table = StoredTable(spark, str(tmp_path))
    rollup = Rollup("id", {"x": ["mean", "count"]})
    second_batch = table("id long, x long", [(2, 4), (2, 4), (3, None), (None, 9)])
    refresh.upsert_rollup(
        stored_table, rollup, table("id long, x long", [(1, 5), (2, 1)]), "first"
    )

    def fail_write(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_json", fail_write)
        refresh.upsert_rollup(stored_table, rollup, second_batch, "second")
    assert collect_sorted_rows(refresh.read_rollup(stored_table, rollup)) == [
        (1, 5, 1, "inserted"),
        (2, 1, 1, "inserted"),
    ]

    for _ in range(2):
        refresh.upsert_rollup(stored_table, rollup, second_batch, "second")
    merged_rows = collect_sorted_rows(refresh.read_rollup(stored_table, rollup))
    assert merged_rows == [
        (1, 5, 1, "unchanged"),
        (2, 3, 3, "updated"),
        (3, None, 0, "inserted"),
    ]


def test_merging_narrow_key_range_avoids_full_table_scan(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    rollup = Rollup("id", {"x": ["sum"]})
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "25"},
    ):
        refresh.upsert_rollup(
            stored_table,
            rollup,
            spark.range(10_000).selectExpr("id", "1 AS x"),
            "first",
        )
        merged_df = refresh.compute_merged_rows(
            stored_table, rollup, spark.range(5000, 5010).selectExpr("id", "2 AS x")
        )
        assert 0 < count_scanned_rows(merged_df) < 1100
    assert collect_sorted_rows(merged_df.select("id", "x_sum")) == [
        (key, 3) for key in range(5000, 5010)
    ]


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    refresh.write_enriched(PreRefreshInputs(spark, odd_dir), stored_table)
    batch_dfs = {
        name: read_table(spark, odd_dir, name).filter(NEW_ROW_PREDICATE)
        for name in refresh.MONTHLY_HISTORIES
    }
    for _ in range(2):
        refresh.refresh_enriched(stored_table, batch_dfs, "new month")

    refreshed = refresh.read_enriched(stored_table).toArrow()
    assert_same_table(
        refreshed.drop_columns("refreshed"), run_sql(ENRICHED_APPLICANTS, odd_dir)
    )
    affected_ids = {row.sk_id_curr for df in batch_dfs.values() for row in df.collect()}
    assert refreshed["refreshed"].to_pylist() == [
        key in affected_ids for key in refreshed["sk_id_curr"].to_pylist()
    ]


def test_only_monthly_histories_can_be_refreshed(spark, tmp_path):
    with pytest.raises(ValueError, match="not of .*bureau"):
        refresh.refresh_enriched(
            StoredTable(spark, str(tmp_path)), {"bureau": spark.range(1)}, "new"
        )
