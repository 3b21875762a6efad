"""Test trend, ranking and audit queries against hand-computed results, covering ties, nulls and boundary values.

All names and addresses are synthetic.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from commitlake.catalog import QUERIES
from tests.samples import (
    RUN_1,
    RUN_2,
    RUN_3,
    commit,
    commit_json,
    contributor,
    full_page,
    languages,
    repository,
    repository_json,
    response,
)
from tests.support import at, collect_sorted_rows, write_folder


@pytest.fixture
def on_example(spark, example_folder):
    return lambda query_name: collect_sorted_rows(
        QUERIES[query_name](spark, example_folder)
    )


@pytest.fixture
def on_tables(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted_rows(
        QUERIES[query_name](spark, write_folder(tmp_path, tables))
    )


def month(number, year=2024):
    return date(year, number, 1)


def make_commits(*specs):
    """Build commits for repository 1 from (contributor ID, timestamp) pairs."""
    return [commit(f"s{i}", 1, *spec) for i, spec in enumerate(specs)]


def make_sync_log(*runs):
    return [
        dict(zip(("id", "repo_id", "synced_at", "commits_fetched"), (run_id, *run)))
        for run_id, run in enumerate(runs, 1)
    ]


def test_activity_trend_fills_missing_months_across_year_boundary(on_tables):
    commits = make_commits(
        (1, "2023-11-30 23:59:59"),
        (None, "2024-01-01"),
        *[(1, "2024-02-29")] * 3,
        (1, None),
    )
    assert on_tables("repo_activity_trend", commits=commits) == [
        (1, month(11, 2023), 1, None, Decimal("1.00"), 1),
        (1, month(12, 2023), 0, -1, Decimal("0.50"), 1),
        (1, month(1), 1, 1, Decimal("0.67"), 2),
        (1, month(2), 3, 2, Decimal("1.33"), 5),
    ]


def test_retention_counts_each_cohort_member_once_per_month(on_tables):
    commits = make_commits(
        *((n, "2023-12-31") for n in (1, 2, 3, None)),
        (1, "2024-02-01"),
        (1, "2024-02-02"),
        (4, None),
    )
    assert on_tables("contributor_retention", commits=commits) == [
        (month(12, 2023), 0, 3, 3, Decimal("100.00")),
        (month(12, 2023), 2, 3, 1, Decimal("33.33")),
    ]


def test_contributor_flow_classifies_new_retained_returning_and_lapsed(on_tables):
    commits = make_commits(
        (1, "2024-01-31"),
        (1, "2024-02-01"),
        (2, "2024-01-01"),
        (2, "2024-05-01"),
        (None, RUN_1),
    )
    assert [row[1:] for row in on_tables("contributor_flow", commits=commits)] == [
        (month(1), 2, 0, 0, 0),
        (month(2), 0, 1, 0, 1),
        (month(3), 0, 0, 0, 1),
        (month(5), 0, 0, 1, 0),
        (month(6), 0, 0, 0, 1),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(on_tables):
    days = [
        "2023-12-31",
        "2024-01-01",
        "2024-01-02",
        "2024-05-01",
        "2024-06-30",
        "2024-08-01",
    ]
    commits = make_commits(*((1, day) for day in days), (2, "2024-03-03"), (3, None))
    expected = [(1, 5, 3, 2, month(12, 2023), 3), (2, 1, 1, 1, month(3), 0)]
    assert on_tables("contributor_streaks", commits=commits) == expected


def test_weekly_rolling_window_spans_seven_days(on_tables):
    commits = make_commits(
        *[(1, "2024-01-01")] * 2,
        (2, "2024-01-07"),
        (None, "2024-01-08"),
        (None, "2024-03-31"),
    )
    assert [
        row[2:] for row in on_tables("rolling_active_contributors", commits=commits)
    ] == [
        (2, 1, 1, 1),
        (1, 2, 2, 2),
        (1, 1, 2, 2),
        (1, 0, 0, 1),
    ]


def test_bus_factor_requires_more_than_half_of_commits(on_example):
    assert on_example("repo_bus_factor") == [
        (1, 4, 2, 1, 10, Decimal("75.00")),
        (2, 2, 2, 2, 10, Decimal("50.00")),
    ]


def test_owner_rollup_distinguishes_null_year_from_subtotal(on_example):
    assert on_example("owner_rollup") == [
        ("all", None, None, 9, 1, 2, 2, 3),
        ("owner", "acme", None, 9, 1, 2, 2, 3),
        ("owner_year", "acme", None, 2, 1, 0, 1, 2),
        ("owner_year", "acme", 2024, 7, 0, 2, 2, 2),
    ]


def test_punch_card_starts_on_monday_and_includes_every_cell(on_example):
    cells = {row[:3]: row[3:] for row in on_example("commit_punch_card")}
    assert len(cells) == 504
    assert [cells["person", 1, 0], cells["person", 2, 0], cells["person", 7, 23]] == [
        (1, 20),
        (2, 40),
        (0, 0),
    ]
    assert [cells["unattributed", 4, 4], cells["bot", 1, 0]] == [(1, 50), (0, None)]


def test_work_type_requires_well_formed_message_prefix(on_tables):
    messages = [
        "fix: a",
        "FIX(a b)!: c",
        "Merge(): d",
        "MERGE it",
        "fix:a",
        " fix: a",
        "fix(a\nb): c",
        "é: a",
        None,
    ]
    commits = [
        commit(f"s{i}", 1, i % 2 or None, message=message)
        for i, message in enumerate(messages)
    ]
    assert on_tables("commit_work_mix", commits=commits) == [
        (1, None, "fix", 2, 1, Decimal("22.22")),
        (1, None, "merge", 2, 1, Decimal("22.22")),
        (1, None, "other", 5, 1, Decimal("55.56")),
    ]


def test_primary_language_breaks_ties_by_code_point(on_tables):
    sizes = languages((1, "c", 3), (1, "C", 3), (2, "C", 0), (2, "Go", None))
    expected = [
        ("C", 2, 3, Decimal("50.00"), 1),
        ("Go", 1, None, None, 0),
        ("c", 1, 3, Decimal("50.00"), 0),
    ]
    assert on_tables("language_totals", languages=sizes) == expected


def test_language_activity_weights_commits_by_repository_language_share(on_tables):
    commits = [
        *make_commits((1, "2024-01-01"), (None, "2024-01-31"), (2, None)),
        commit("bare", 2, 3, "2024-01-01"),
    ]
    sizes = languages((1, "C", 3), (1, "Go", 1), (1, "R", 0), (2, "C", None))
    expected = [("C", month(1), 1.5, 1, 1), ("Go", month(1), 0.5, 1, 1)]
    assert on_tables("language_activity", commits=commits, languages=sizes) == expected


def test_summary_cards_show_dash_for_null_and_zero_counters(on_example):
    assert [row[2:] for row in on_example("repo_summary_cards")] == [
        ("6", "3", "1,234,567", "1,000", "—", 2),
        ("3", "2", "5", "—", "—", 2),
        ("0", "0", "—", "—", "—", 0),
    ]


def test_leaderboard_breaks_ties_by_login_and_includes_unlisted_contributors_in_total(
    on_tables,
):
    contributors = [
        contributor(contributor_id, login)
        for contributor_id, login in enumerate("ponmlkjihgfedcbA")
    ]
    commits = make_commits(
        *((contributor_id, None) for contributor_id in [*range(16), 99, None])
    )
    expected = [
        (1, rank, login, 1, "6.25%", "—", "—")
        for rank, login in enumerate("Abcdefghijklmno", 1)
    ]
    assert (
        on_tables("repo_leaderboards", commits=commits, contributors=contributors)
        == expected
    )


def test_recent_months_returns_last_eighteen_active_months(on_tables):
    commits = make_commits(*((None, f"{year}-03-01") for year in range(2020, 2039)))
    assert on_tables("repo_recent_months", commits=commits) == [
        (1, f"{2020 + n}-03", n, 1, 0) for n in range(1, 19)
    ]


def test_language_shares_rank_null_sizes_first(on_example):
    assert on_example("repo_language_shares") == [
        (1, "PHP", Decimal("98.68"), 1),
        (1, "Shell", Decimal("1.32"), 2),
        (2, "Other", None, 1),
        (2, "PHP", Decimal("100.00"), 2),
    ]
    expected = [
        (1, "Other", None),
        (2, "PHP", 75),
        (3, "PHP", 24),
        (4, "Shell", Decimal("1.01")),
    ]
    assert on_example("language_shares") == expected


def test_limit_losses_exclude_commits_stored_or_within_limit_in_any_run(on_tables):
    pages = [
        response(full_page(page, 100 if page < 11 else 3), page)
        for page in range(1, 12)
    ]
    pages.append(response([commit_json("11-1")], run_at=RUN_2))
    actual = on_tables(
        "commit_limit_losses", commit_pages=pages, commits=[commit("11-2", 1, None)]
    )
    assert actual == [("11-0", 1, at("2025-07-01"), 1001)]


def test_clock_anomalies_tolerate_one_day_after_load_and_one_year_before_creation(
    on_tables,
):
    limits = [RUN_1 + timedelta(days=1), RUN_1 - timedelta(days=365)]
    epsilon = timedelta(microseconds=1)
    too_late = limits[0] + epsilon
    too_early = limits[1] - epsilon
    commits = [
        commit(f"s{i}", 1, None, ts, inserted_at=RUN_1)
        for i, ts in enumerate([*limits, too_late, too_early, None])
    ]
    actual = on_tables(
        "clock_anomalies",
        commits=commits,
        repositories=[repository(1, "a/b", created_at=RUN_1)],
    )
    assert actual == [
        (1, "after_load", 1, too_late, too_late),
        (1, "before_creation", 1, too_early, too_early),
    ]


def test_sync_at_deadline_is_not_overdue(on_tables):
    deadline = at("2025-06-01")
    runs = make_sync_log(
        (1, deadline - timedelta(seconds=1.9), 1000),
        (1, deadline, 0),
        (1, None, None),
        (2, None, 999),
    )
    repositories = [repository(repo_id, f"a/{repo_id}") for repo_id in (1, 2, 3)]
    assert on_tables("sync_freshness", sync_log=runs, repositories=repositories) == [
        (1, 3, 1, 1, deadline, 1, False),
        (2, 1, 0, 0, None, None, True),
        (3, 0, 0, 0, None, None, True),
    ]


def test_sync_yield_attributes_commit_to_first_run_ending_at_or_after_load(on_tables):
    runs = make_sync_log((1, RUN_1, 5), (1, RUN_1, 5), (1, RUN_2, 1), (1, None, None))
    load_times = [RUN_1, RUN_1 + timedelta(microseconds=1), RUN_2, RUN_3, None]
    commits = [
        commit(f"s{i}", 1, None, inserted_at=ts) for i, ts in enumerate(load_times)
    ]
    actual = on_tables("sync_yield", sync_log=runs, commits=commits)
    assert [row[4:] for row in actual] == [(1, 4), (0, 5), (2, 0), (0, None)]


def test_metadata_drift_uses_latest_valid_record(on_tables):
    stored_repo = repository(
        1,
        "acme/name",
        description="",
        url="https://code.example/acme/name",
        default_branch="Main",
    )
    responses = [
        response(repository_json()),
        response(repository_json(1, "acme/name"), run_at=RUN_2),
    ]
    responses.append(response({"id": 1}, run_at=RUN_3))
    assert on_tables(
        "repo_metadata_drift", repositories=[stored_repo], repo_responses=responses
    ) == [
        (1, "default_branch", "Main", "main", RUN_2),
        (1, "description", "", None, RUN_2),
    ]


def test_language_is_stale_when_missing_from_latest_valid_response(on_tables):
    responses = [
        response({"C": 1, "Go": 1}),
        response({"c": 1, "Go": 0}, run_at=RUN_2),
        response("{", run_at=RUN_3),
    ]
    sizes = languages((1, "C", 7), (1, "Go", 7), (2, "C", 7))
    assert on_tables(
        "stale_languages", languages=sizes, language_responses=responses
    ) == [(1, "C", 7, RUN_2)]


def test_metric_history_starts_new_period_when_value_reverts(on_tables):
    days = [RUN_1 + timedelta(days=offset) for offset in range(6)]
    responses = [
        response(repository_json(stars=stars), run_at=day)
        for stars, day in zip([5, 5, 3, 5, None, None], days)
    ]
    assert on_tables("repo_metric_history", repo_responses=responses * 2) == [
        (1, days[0], days[2], 5, 2, 3, 2, None),
        (1, days[2], days[3], 3, 2, 3, 1, -2),
        (1, days[3], days[4], 5, 2, 3, 1, 2),
        (1, days[4], None, None, 2, 3, 2, None),
    ]


def test_login_history_treats_case_change_as_rename(on_tables):
    pages = [response([{"id": 7, "login": login} for login in ("ann", "Ann", "ann")])]
    pages.append(
        response(
            [{"id": 7, "login": "ann"}, {"id": 7}, {"type": "Anonymous"}], run_at=RUN_2
        )
    )
    assert on_tables("login_history", contributor_pages=pages) == [
        (7, 1, "ann", RUN_1, RUN_1, 1, False),
        (7, 2, "Ann", RUN_1, RUN_1, 1, False),
        (7, 3, "ann", RUN_1, RUN_2, 2, True),
    ]
