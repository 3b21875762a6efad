"""Tests for the core views, reports and dashboard, using the example warehouse."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from commitlake.analytics import dashboard, lookups, views
from commitlake.functions.numbers import percentage, wide_percentage
from commitlake.plans import feed, publishing
from commitlake.sources.reports import export
from tests.samples import commit, contributor, feed_row
from tests.support import (
    LARGE_TABLE_SETTINGS,
    at,
    collect_sorted_rows,
    get_final_plan,
    get_executed_plan,
    rows,
    settings,
    table,
)


def test_top_contributors_percentages_exclude_unattributed_commits(example):
    assert rows(
        views.top_contributors(example["contributors"], example["commits"])
    ) == [
        ("Ann", None, 4, at("2024-01-01"), at("2024-03-15 12:00"), Decimal("57.14")),
        (
            "ann-b",
            None,
            2,
            at("2024-12-31"),
            at("2024-12-31 00:00:01"),
            Decimal("28.57"),
        ),
        ("ci[bot]", None, 1, None, None, Decimal("14.29")),
    ]


def test_monthly_commits_skip_empty_months(example):
    expected = [
        ("2024-12", 2, 1),
        ("2024-03", 2, 1),
        ("2024-02", 1, 0),
        ("2024-01", 2, 1),
    ]
    assert rows(views.monthly_commits(example["commits"])) == expected


def test_language_breakdown_rounds_half_up_and_sorts_nulls_first(example):
    assert rows(views.language_breakdown(example["languages"])) == [
        ("Other", None, None),
        ("PHP", 15000, Decimal("75.00")),
        ("PHP", 4799, Decimal("24.00")),
        ("Shell", 201, Decimal("1.01")),
    ]


def test_percentages_are_exact_for_edge_cases(spark):
    max_bigint = 2**63 - 1
    cases = {
        percentage("201", "20000"): Decimal("1.01"),
        percentage("1", "0"): None,
        wide_percentage("-201", "20000"): Decimal("-1.01"),
        wide_percentage(f"{max_bigint}", f"{max_bigint * 3}"): Decimal("33.33"),
    }
    assert list(spark.range(1).selectExpr(*cases).first()) == list(cases.values())


def test_contributor_activity_running_total_excludes_undated_commits(example):
    assert rows(
        views.contributor_activity(example["contributors"], example["commits"])
    ) == [
        ("Ann", at("2024-01-01"), 2, 2),
        ("Ann", at("2024-03-01"), 1, 3),
        ("ann-b", at("2024-12-01"), 2, 2),
    ]


def test_repo_summary_keeps_repositories_without_commits(example):
    summary_df = views.repo_summary(example["repositories"], example["commits"])
    assert collect_sorted_rows(
        summary_df,
        "full_name",
        "total_commits",
        "total_contributors",
        "first_commit_date",
    ) == [
        ("acme/core", 6, 3, at("2024-01-01")),
        ("acme/docs", 3, 2, at("2024-03-15 12:00")),
        ("acme/empty", 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("n", "logins"),
    [(2, ["Ann", "ann-b"]), (None, ["Ann", "ann-b", "ci[bot]"]), (0, [])],
)
def test_get_top_contributors_applies_limit(example, n, logins):
    top_df = views.get_top_contributors(example["contributors"], example["commits"], n)
    assert [login for (login,) in rows(top_df, "login")] == logins


def test_get_top_contributors_rejects_negative_limit(example):
    with pytest.raises(ValueError):
        views.get_top_contributors(example["contributors"], example["commits"], -1)


@pytest.mark.parametrize("query", [views.get_commits_in_range, lookups.commits_between])
def test_date_range_ends_at_start_of_end_date(example, query):
    commits_2024_df = query(example["commits"], date(2024, 1, 1), "2024-12-31")
    assert [sha for (sha,) in rows(commits_2024_df, "sha")] == [
        "b1",
        "n2",
        "a3",
        "n1",
        "a2",
        "a1",
    ]
    assert "GreaterThanOrEqual(committed_at" in get_executed_plan(commits_2024_df)
    assert query(example["commits"], "2024-12-31", "2024-01-01").isEmpty()
    assert query(example["commits"], None, "2024-12-31").isEmpty()


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("ANN%", [("Ann", 4, 2, Decimal("2.00")), ("ann-b", 2, 1, Decimal("2.00"))]),
        ("CI[BOT]", [("ci[bot]", 1, 0, None)]),
        ("idle", []),
        ("' OR ''='", []),
    ],
)
def test_contributor_report_filters_by_login_pattern(example, pattern, expected):
    report_df = views.get_contributor_report(
        example["contributors"], example["commits"], pattern
    )
    assert (
        collect_sorted_rows(
            report_df,
            "login",
            "total_commits",
            "months_active",
            "avg_commits_per_month",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("pattern", "login"), [(r"a\_b", "a_b"), (r"a\xb", "axb"), (r"a\\b", "a\\b")]
)
def test_backslash_escapes_any_pattern_character(spark, pattern, login):
    logins = ["a_b", "axb", "a\\b"]
    contributors_df = table(
        spark, "contributors", [contributor(*account) for account in enumerate(logins)]
    )
    commits_df = table(
        spark,
        "commits",
        [commit(name, 1, account_id) for account_id, name in enumerate(logins)],
    )
    assert rows(
        views.get_contributor_report(contributors_df, commits_df, pattern), "login"
    ) == [(login,)]


def test_commit_counts_rank_unattributed_commits_as_one_group(example):
    counts_df = lookups.commit_counts_by_contributor(example["commits"])
    assert rows(counts_df) == [(10, 4), (11, 2), (None, 2), (12, 1)]
    assert "TakeOrderedAndProject" in get_executed_plan(counts_df)
    assert "ReadSchema: struct<contributor_id:bigint>" in get_executed_plan(counts_df)


@pytest.mark.parametrize(
    ("repo_id", "shas"), [(None, "a1 a2 a4 b1 c1 n1"), (2, "a3 b2 n2"), (3, "")]
)
def test_commits_for_repository_defaults_to_first_repository(example, repo_id, shas):
    commits_df = lookups.commits_for_repository(
        example["repositories"], example["commits"], repo_id
    )
    assert [sha for (sha,) in collect_sorted_rows(commits_df, "sha")] == shas.split()
    assert (
        repo_id is None
        or f"PushedFilters: [IsNotNull(repo_id), EqualTo(repo_id,{repo_id})]"
        in get_executed_plan(commits_df)
    )


def test_dashboard_shows_dash_for_missing_values(example):
    cards_df = dashboard.summary_cards(
        example["repositories"], example["commits"], example["languages"]
    )
    assert rows(cards_df) == [("6", "3", "1,234,567", "1,000", "—", 4)]
    leaderboard = rows(
        dashboard.contributor_leaderboard(example["contributors"], example["commits"])
    )
    assert leaderboard[-1][:6] == (3, "ci[bot]", 1, "14.29%", "—", "—")
    assert rows(dashboard.recent_monthly_commits(example["commits"], 2)) == [
        (1, "2024-03", 2),
        (2, "2024-12", 2),
    ]


def test_publish_writes_explicit_nulls_and_overwrites_previous_feed(
    spark, example, tmp_path
):
    for _ in range(2):
        publishing.publish(example, str(tmp_path))
    counts = {
        name: spark.read.json(f"{tmp_path}/{name}").count()
        for name in publishing.DATASETS
    }
    assert (
        list(counts.values()) == [1, 3, 4, 4, 1, 3]
        and {path.name for path in tmp_path.iterdir()} == counts.keys()
    )
    (file,) = tmp_path.glob("contributors_feed/*.json")
    first, _, last = map(json.loads, file.read_text().splitlines())
    assert first["first_commit"] == "2024-01-01T00:00:00.000000Z"
    assert last == dict.fromkeys(first) | {
        "login": "ci[bot]",
        "total_commits": 1,
        "commit_percentage": 14.29,
    }


def test_smaller_export_removes_stale_rows_and_preserves_unrelated_files(
    spark, tmp_path
):
    export(spark.range(0, 30, numPartitions=3), str(tmp_path), "numbers")
    (tmp_path / "numbers" / "_notes.txt").write_text("mine")
    assert collect_sorted_rows(
        export(spark.range(7, 8, numPartitions=1), str(tmp_path), "numbers")
    ) == [(7,)]
    assert export(spark.range(0), str(tmp_path), "numbers").isEmpty()
    assert (tmp_path / "numbers" / "_notes.txt").read_text() == "mine"


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize(
    "report",
    [
        views.top_contributors,
        dashboard.contributor_leaderboard,
        dashboard.repo_leaderboards,
    ],
)
def test_percent_of_total_reports_scan_commits_once(spark, example, report, large):
    with settings(spark, LARGE_TABLE_SETTINGS if large else {}):
        plan = get_final_plan(report(example["contributors"], example["commits"]))
    assert (
        sum(
            "FileScan" in line and "contributor_id" in line
            for line in plan.splitlines()
        )
        == 1
    )


def test_contributor_report_filters_commits_before_aggregation(example):
    plan = get_final_plan(
        views.get_contributor_report(example["contributors"], example["commits"], "Ann")
    )
    assert plan.rindex("Aggregate") < plan.index("Join")


def test_large_top_n_is_limited_per_bucket_before_single_partition_ranking(
    spark, warehouse
):
    publishing.build_analytics_layer(warehouse)
    plan = get_final_plan(spark.sql("SELECT * FROM get_top_contributors(5000)"))
    assert plan.index("SinglePartition") < plan.rindex("<= 5000")


def test_sql_table_functions_handle_default_and_edge_case_arguments(spark, warehouse):
    publishing.build_analytics_layer(warehouse)
    expected_counts = {
        "get_top_contributors()": 3,
        "get_top_contributors(2)": 2,
        "get_top_contributors(0)": 0,
        "get_top_contributors(NULL)": 3,
        "get_commits_in_range('2024-03-01', DATE '2024-04-01')": 2,
        "get_contributor_report('a%')": 2,
    }
    assert {
        call: spark.sql(f"SELECT * FROM {call}").count() for call in expected_counts
    } == expected_counts
    assert "TakeOrderedAndProject" in get_executed_plan(
        spark.sql("SELECT * FROM get_top_contributors(2)")
    )
    assert "Window" not in get_executed_plan(
        spark.sql("SELECT * FROM get_top_contributors(NULL)")
    )
    with pytest.raises(SparkRuntimeException, match="must not be negative"):
        spark.sql("SELECT * FROM get_top_contributors(-1)").collect()


def test_sql_views_reflect_warehouse_updates(spark, warehouse):
    publishing.build_analytics_layer(warehouse)
    feed.insert_commits(
        warehouse,
        table(spark, "commit_feed", [feed_row(1, "new", 1, 13, "2025-05-05")]),
    )
    assert rows(spark.table("vw_monthly_commits"))[0] == ("2025-05", 1, 1)
    assert (13, "idle", 1) in rows(spark.table("contributor_summary"))
