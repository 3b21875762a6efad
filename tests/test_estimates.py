"""Tests that sketches stay within their stated error bounds, even on inputs too large for exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from commitlake import open_tables
from commitlake.analytics import estimates, queries
from tests.support import collect_dicts, rows


@pytest.fixture(scope="module", params=["odd", "many"])
def commits(request, spark, odd_folder):
    if request.param == "odd":
        return open_tables(spark, odd_folder)["commits"]
    return spark.range(200_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS repo_id",
        "nullif(pmod(xxhash64(id), 90000), 0) AS contributor_id",
        "concat(if(id % 2 = 0, id, 100000 div (id div 2 + 1)), '@Mail.example ') AS author_email",
        "timestamp_seconds(1600000000 + id * 300) AS committed_at",
        "timestamp_seconds(1600000000 + id * 300 + pmod(hash(id), 1000000) - 5000.5) AS inserted_at",
    )


def test_distinct_contributor_estimates_are_within_five_percent(commits):
    contributors_by_period = defaultdict(list)
    for row in collect_dicts(commits.filter("committed_at IS NOT NULL")):
        month = f"{row['committed_at']:%Y-%m}"
        for period in (("month", month), ("year", month[:4]), ("all", "all")):
            contributors_by_period[period].append(row["contributor_id"])
    estimated = rows(estimates.active_contributors(estimates.monthly_sketches(commits)))
    assert sorted(row[:2] for row in estimated) == sorted(contributors_by_period)
    for level, period, commit_count, estimate in estimated:
        exact = len(set(contributors_by_period[level, period]) - {None})
        assert commit_count == len(contributors_by_period[level, period])
        assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_lag_quantile_rank_error_is_within_half_a_percent(commits):
    lags = defaultdict(list)
    for row in collect_dicts(commits.dropna(subset=["committed_at", "inserted_at"])):
        for group_key in (row["repo_id"], None):
            lags[group_key].append(
                (row["inserted_at"] - row["committed_at"]) // timedelta(seconds=1)
            )
    estimated = collect_dicts(estimates.ingest_lag(commits))
    assert len(estimated) == len(lags)
    for row in estimated:
        sorted_lags = sorted(lags[row["repo_id"]])
        assert row["commit_count"] == len(sorted_lags)
        for name, quantile in estimates.LAG_QUANTILES.items():
            min_rank = bisect_left(sorted_lags, row[name]) + 1
            max_rank = bisect_right(sorted_lags, row[name])
            tolerance = 0.005 * len(sorted_lags) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_lags)
                <= max_rank + tolerance
            )


def test_frequent_authors_include_all_heavy_hitters(commits):
    exact_counts = Counter(
        (email or "").strip(" ").lower()
        for (email,) in rows(commits.select("author_email"))
    )
    del exact_counts[""]
    total = exact_counts.total()
    estimated = rows(estimates.frequent_authors(commits))
    assert {
        email for email, count in exact_counts.items() if count >= total / 1000
    } <= {row[0] for row in estimated}
    for email, estimate, total_commits in estimated:
        assert total_commits == total
        assert (
            exact_counts[email] >= total / 2000 >= abs(estimate - exact_counts[email])
        )


def test_estimates_handle_empty_warehouse(spark, empty_folder):
    assert rows(queries.approx_active_contributors(spark, empty_folder)) == [
        ("all", "all", 0, 0)
    ]
    assert rows(queries.approx_ingest_lag(spark, empty_folder)) == []
    assert rows(queries.approx_heavy_authors(spark, empty_folder)) == []
