"""Tests for the merge rules, using the example dataset."""

import pytest
from commitlake.ingest.merges import apply_column_defaults
from commitlake.plans import feed
from commitlake.schema import WAREHOUSE_TABLES
from tests.samples import RUN_1, SYNCED_AT, feed_row, run
from tests.support import collect_sorted_rows, collect_dicts, table, written_frames


def test_only_inserted_commits_update_repositories_or_summary(
    spark, warehouse, example
):
    incoming_rows = [
        feed_row(1, "n1", 2, 10),
        feed_row(2, "new", 99, 10),
        feed_row(3, "new", 3),
        feed_row(4, "new", 1, 10),
    ]
    for _ in range(2):
        feed.insert_commits(warehouse, table(spark, "commit_feed", incoming_rows * 2))
        assert collect_sorted_rows(
            warehouse["repositories"], "id", "last_synced_at"
        ) == [(1, SYNCED_AT), (2, SYNCED_AT), (3, RUN_1)]
        assert collect_sorted_rows(
            warehouse["contributor_summary"]
        ) == collect_sorted_rows(example["contributor_summary"])
        assert collect_sorted_rows(
            warehouse["quarantine/commit_feed"], "feed_id", "reason"
        ) == [(2, "unknown_repository")]
    assert collect_sorted_rows(
        warehouse["repositories"].drop("last_synced_at")
    ) == collect_sorted_rows(example["repositories"].drop("last_synced_at"))


def test_batch_scans_existing_commits_once(spark, warehouse):
    with written_frames() as written_dfs:
        feed.insert_commits(
            warehouse, table(spark, "commit_feed", [feed_row(1, "new", 1, 13)])
        )
    assert (
        sum(
            any(file.endswith("/commits.parquet") for file in df.inputFiles())
            for df in written_dfs
        )
        == 1
    )


def test_summary_refresh_includes_commits_inserted_without_a_refresh(spark, warehouse):
    feed.insert_commits(
        warehouse,
        table(spark, "commit_feed", [feed_row(1, "unseen", 1, 12)]),
        followers=(),
    )
    feed.insert_commits(
        warehouse, table(spark, "commit_feed", [feed_row(2, "seen", 1, 12)])
    )
    assert collect_sorted_rows(warehouse["contributor_summary"])[-1] == (
        12,
        "ci[bot]",
        3,
    )


@pytest.mark.parametrize(
    ("name", "defaults"),
    [
        (
            "repositories",
            {"stars": 0, "forks": 0, "open_issues": 0, "last_synced_at": RUN_1},
        ),
        ("contributors", {"type": "User"}),
        ("commits", {"inserted_at": RUN_1}),
        ("languages", {"bytes": 0}),
        (
            "sync_log",
            {"synced_at": RUN_1, "commits_fetched": 0, "contributors_fetched": 0},
        ),
        ("contributor_summary", {"total_commits": 0}),
    ],
)
def test_defaults_fill_missing_columns_and_preserve_nulls(spark, name, defaults):
    table_spec = WAREHOUSE_TABLES[name]
    null_df = table(spark, name, [{}])
    null_row = dict.fromkeys(table_spec.columns)
    assert collect_dicts(
        apply_column_defaults(null_df.select(table_spec.row_key), table_spec, RUN_1)
    ) == [null_row | defaults]
    assert collect_dicts(apply_column_defaults(null_df, table_spec, RUN_1)) == [
        null_row
    ]
