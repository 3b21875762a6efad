"""End-to-end CLI tests, from landed files to a published report."""

import json

import pyarrow.parquet as pq
import pytest

from commitlake.catalog import QUERIES
from commitlake.cli import main
from commitlake.sources.landing import land_responses
from tests.samples import RUN_1, RUN_2, commit_json, feed_row, make_response_dfs, run
from tests.support import write_table


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


def test_pipeline_from_landed_responses_to_published_report(spark, command, tmp_path):
    def land_run(run_at, *shas):
        commit_page = [commit_json(sha, "ann") for sha in shas]
        responses = make_response_dfs(
            spark,
            run(1, run_at, accounts=[{"id": 5, "login": "ann"}], commits=commit_page),
        )
        land_responses(spark, responses, f"{tmp_path}/landing")

    land_run(RUN_1, "a")
    assert command("bootstrap", tmp_path) == "1 commits loaded\n"
    land_run(RUN_2, "c", "b", "a")
    report_dir = tmp_path / "report"
    changes_dir = tmp_path / "changes"
    output_args = ("--publish", report_dir, "--changes", changes_dir)
    assert (
        command("sync", tmp_path, "--max-commits", 1, *output_args)
        == "1 commits inserted\n"
    )
    assert [
        row.row_key for row in spark.read.json(f"{changes_dir}/commits").collect()
    ] == ["c"]
    command(
        "stream-sync",
        tmp_path,
        "--checkpoint",
        tmp_path / "checkpoint",
        "--max-commits",
        "all",
    )

    assert "ann:3" in command(
        "sql", tmp_path, "SELECT login || ':' || total_commits FROM vw_top_contributors"
    )
    assert "complete" in command("query", tmp_path, "paging_outcomes")
    datasets = [
        "cards",
        "leaderboard",
        "months",
        "languages",
        "summary_feed",
        "contributors_feed",
    ]
    assert spark.read.json(f"{report_dir}/summary_feed").first().total_commits == 2
    assert command("publish", tmp_path, "--report", report_dir).split() == [
        f"{report_dir}/{name}" for name in datasets
    ]
    assert [
        row.total_commits
        for row in spark.read.json(f"{report_dir}/summary_feed").collect()
    ] == [3]


def test_maintenance_commands_on_imported_warehouse(command, example_folder, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    feed_dir = tmp_path / "feed"
    requests_path = tmp_path / "requests.parquet"
    feed_dir.mkdir()
    write_table(feed_dir / "0.parquet", "commit_feed", [feed_row(1, "new", 2, 11)])
    write_table(
        requests_path, "delete_requests", [{"repo_id": 1}, {"contributor_id": 13}]
    )

    command("import", warehouse_dir, "--tables", example_folder)
    command(
        "stream-commits",
        warehouse_dir,
        "--feed",
        feed_dir,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    assert "deleted" in command("delete", warehouse_dir, "--requests", requests_path)
    assert "files of commits merged" in command("compact", warehouse_dir)
    command("check", warehouse_dir)
    command(
        "query",
        warehouse_dir,
        "commit_counts_by_contributor",
        "n=1",
        "--output",
        tmp_path / "top",
    )
    assert pq.read_table(tmp_path / "top").to_pylist() == [
        {"contributor_id": 11, "total": 2}
    ]


def test_list_prints_every_query(command):
    assert [line.split()[0] for line in command("list").splitlines()] == list(QUERIES)
