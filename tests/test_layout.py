"""Tests for the file layout of the commits table after regular loads, and for compaction."""

from itertools import count
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from commitlake import Warehouse, open_tables
from commitlake.analytics import queries as analytics
from commitlake.plain_sql import expand
from commitlake.plans import compaction, feed, queries
from tests.samples import RUN_1, feed_row
from tests.support import LARGE_TABLE_SETTINGS, collect_sorted_rows, settings, table

MONTHLY_COMMITS_SQL = """
SELECT strftime(committed_at, '%Y-%m') AS month, count(*) AS commits, count(loaded) AS loaded,
       count(DISTINCT contributor_id) AS contributors, coalesce(sum(length(message)), 0)::BIGINT AS chars
FROM (FROM commits UNION ALL BY NAME SELECT *, true AS loaded FROM ({{load_commits}}))
GROUP BY month ORDER BY month NULLS FIRST
"""


def get_input_files(df):
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def insert_commits_on_dates(warehouse, *dates):
    feed_rows = [
        feed_row(n, f"{warehouse.current().batch} {n}", when=date)
        for n, date in enumerate(dates)
    ]
    feed.insert_commits(
        warehouse,
        table(warehouse.spark, "commit_feed", [*feed_rows, feed_row(-1, None)]),
        (),
    )


def test_insert_job_idempotently_writes_all_commits_to_target_warehouse(
    spark, odd_folder, tmp_path
):
    counts = []
    for _ in range(2):
        queries.insert_commits(spark, odd_folder, str(tmp_path))
        commits_df = Warehouse(spark, tmp_path)["commits"]
        assert all(
            file.is_relative_to(tmp_path) and "year=" in file.parent.name
            for file in get_input_files(commits_df)
        )
        counts += [commits_df.count(), commits_df.select("sha").distinct().count()]
    assert (
        len(set(counts)) == 1
        and counts[0] > open_tables(spark, odd_folder)["commits"].count()
    )


def test_large_batch_splits_only_skewed_repository_across_files(spark, warehouse):
    feed_rows = [
        feed_row(n, f"new{n}", 1 if n % 10 else 2 + n // 10 % 2, when="2020-05-05")
        for n in range(2000)
    ]
    with settings(spark, LARGE_TABLE_SETTINGS):
        inserted_df = feed.insert_commits(
            warehouse, table(spark, "commit_feed", feed_rows), ()
        )
    repo_id_stats = [
        pq.read_metadata(file).row_group(0).column(1).statistics
        for file in get_input_files(inserted_df)
    ]
    files_scanned = {
        repo_id: sum(stats.min <= repo_id <= stats.max for stats in repo_id_stats)
        for repo_id in (1, 3)
    }
    assert len(repo_id_stats) == 8 and files_scanned[1] > 4 and files_scanned[3] == 1


def test_compaction_rewrites_only_fragmented_months_and_is_idempotent(
    spark, example, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark, tmp_path / "a warehouse", example.folders | {"commits": []}
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        insert_commits_on_dates(
            warehouse, "2020-01-01", "2020-02-01", "2021-01-01", None
        )
    insert_commits_on_dates(warehouse, "2020-01-02", None)
    before_df = warehouse["commits"]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "_record", lambda *_: 1 / 0)
        compaction.compact_commits(warehouse)
    assert get_input_files(warehouse["commits"]) == get_input_files(before_df)

    assert compaction.compact_commits(warehouse, target_bytes=1) == 0
    assert [compaction.compact_commits(warehouse) for _ in range(2)] == [4, 0]
    assert collect_sorted_rows(warehouse["commits"]) == collect_sorted_rows(before_df)
    assert (
        len(get_input_files(warehouse["commits"])) == 4
        and len(get_input_files(warehouse["commits"]) & get_input_files(before_df)) == 2
    )

    insert_commits_on_dates(warehouse, "2020-02-02")
    assert compaction.compact_commits(warehouse) == 2
    assert (
        analytics.commits_between(
            spark, warehouse.path, "2020-02-01", "2020-03-01"
        ).count()
        == 2
    )
    compaction.compact_logs(warehouse)
    assert len(warehouse.current().folders["quarantine/commit_feed"]) == 1
    assert warehouse["quarantine/commit_feed"].count() == 1


def test_compaction_splits_oversized_month_by_repo_id_range(spark, example, tmp_path):
    warehouse = Warehouse(spark, tmp_path, example.folders | {"commits": []})
    messages = (Random(seed).randbytes(500).hex() for seed in count())
    with settings(spark, LARGE_TABLE_SETTINGS):
        for batch in "ab":
            feed_rows = [
                feed_row(
                    n, f"{batch}{n}", 1 + n % 3, when=RUN_1, message=next(messages)
                )
                for n in range(300)
            ]
            feed.insert_commits(warehouse, table(spark, "commit_feed", feed_rows), ())
    before_df = warehouse["commits"]
    assert [
        compaction.compact_commits(warehouse, target_bytes=200_000) for _ in range(2)
    ] == [16, 0]
    repo_id_stats = [
        pq.read_metadata(file).row_group(0).column(1).statistics
        for file in get_input_files(warehouse["commits"])
    ]
    assert sorted((stats.min, stats.max) for stats in repo_id_stats) == [
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 3),
    ]
    assert collect_sorted_rows(warehouse["commits"]) == collect_sorted_rows(before_df)
