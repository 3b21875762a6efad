"""Tests for warehouse deletes and full-table overwrites."""

from commitlake import Warehouse, open_tables
from commitlake.audit.drift import summary_drift
from commitlake.plans import derived, feed, maintenance
from tests.samples import feed_row
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    collect_sorted_rows,
    get_data_folder,
    settings,
    table,
)


def requests(spark, column, *ids):
    return table(spark, "delete_requests", [{column: value} for value in ids])


def test_repository_delete_cascades_and_leaves_summary_stale(spark, warehouse):
    maintenance.delete_repositories(
        warehouse, requests(spark, "repo_id", 1, 1, 99, None)
    )
    assert collect_sorted_rows(warehouse["commits"], "sha") == [
        ("a3",),
        ("b2",),
        ("n2",),
    ]
    assert collect_sorted_rows(warehouse["languages"], "repo_id") == [(2,), (2,)]
    assert warehouse["sync_log"].isEmpty()

    def collect_drift():
        drift_df = summary_drift(
            warehouse[derived.SUMMARY], warehouse["contributors"], warehouse["commits"]
        )
        return collect_sorted_rows(
            drift_df,
            "contributor_id",
            "summary_total",
            "actual_total",
            "backfill_repairs",
        )

    assert collect_drift() == [(10, 4, 1, True), (11, 2, 1, True), (12, 1, 0, False)]
    derived.backfill_contributor_summary(warehouse)
    assert collect_drift() == [(12, 1, 0, False)]


def test_contributor_delete_is_refused_when_summary_row_exists(
    spark, warehouse, example
):
    outcomes = maintenance.delete_contributors(
        warehouse, requests(spark, "contributor_id", 10, 13, 13, 99, None)
    )
    assert collect_sorted_rows(outcomes) == [
        (10, "refused"),
        (13, "deleted"),
        (99, "unknown"),
    ]
    assert collect_sorted_rows(warehouse["contributors"], "id") == [(10,), (11,), (12,)]
    assert collect_sorted_rows(warehouse["commits"]) == collect_sorted_rows(
        example["commits"]
    )


def test_contributor_delete_sets_commit_foreign_key_to_null(spark, example, tmp_path):
    warehouse = Warehouse(
        spark,
        tmp_path,
        {name: example.folders[name] for name in ("contributors", "commits")},
    )
    maintenance.delete_contributors(warehouse, requests(spark, "contributor_id", 10))
    expected = [
        (sha, repo, None if account_id == 10 else account_id, *rest)
        for sha, repo, account_id, *rest in collect_sorted_rows(example["commits"])
    ]
    assert collect_sorted_rows(warehouse["commits"]) == expected


def test_insert_after_delete_refreshes_stale_summary_total(spark, warehouse):
    maintenance.delete_repositories(warehouse, requests(spark, "repo_id", 1))
    for feed_id, account_id in enumerate([10, 11]):
        feed.insert_commits(
            warehouse,
            table(
                spark,
                "commit_feed",
                [feed_row(feed_id, f"new{account_id}", 2, account_id)],
            ),
        )
    assert collect_sorted_rows(
        warehouse[derived.SUMMARY], "contributor_id", "total_commits"
    ) == [(10, 2), (11, 2), (12, 1)]


def test_table_overwrite_round_trips_and_is_idempotent(spark, tmp_path):
    tables = open_tables(spark, get_data_folder("0.001")).stored()
    warehouse = Warehouse(spark, tmp_path)
    with settings(spark, LARGE_TABLE_SETTINGS):
        maintenance.overwrite_tables(warehouse, tables)
        maintenance.overwrite_tables(warehouse, tables)
    for name, original in tables.items():
        assert_same_rows(warehouse[name].toArrow(), original.toArrow())
