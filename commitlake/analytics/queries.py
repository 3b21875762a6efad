"""Entry points that run the analytics queries against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from commitlake.analytics import (
    dashboard,
    estimates,
    languages,
    lookups,
    trends,
    views,
    workforce,
)
from commitlake.functions.dates import TimestampLike
from commitlake.sources.scratch import new_output_folder
from commitlake.sources.store import TableStore
from commitlake.sources.tables import open_tables


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's commit count, first and latest commit, and share of all attributed commits."""
    tables = open_tables(spark, data_dir)
    return views.top_contributors(tables["contributors"], tables["commits"])


def monthly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits and active contributors per calendar month."""
    return views.monthly_commits(open_tables(spark, data_dir)["commits"])


def language_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language row's share of total code bytes."""
    return views.language_breakdown(open_tables(spark, data_dir)["languages"])


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's monthly commit counts with a running total."""
    tables = open_tables(spark, data_dir)
    return views.contributor_activity(tables["contributors"], tables["commits"])


def repo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's attributes with its commit and contributor totals."""
    tables = open_tables(spark, data_dir)
    return views.repo_summary(tables["repositories"], tables["commits"])


def get_top_contributors(
    spark: SparkSession, data_dir: str, n: int | None = 10
) -> DataFrame:
    """Return the top `n` contributors by commit count."""
    tables = open_tables(spark, data_dir)
    return views.get_top_contributors(tables["contributors"], tables["commits"], n)


def get_commits_in_range(
    spark: SparkSession,
    data_dir: str,
    start_date: TimestampLike = "2024-01-01",
    end_date: TimestampLike = "2024-12-31",
) -> DataFrame:
    """Return the author and message of each commit between two dates, newest first."""
    commits = open_tables(spark, data_dir).commits_around(start_date, end_date)
    return views.get_commits_in_range(commits, start_date, end_date)


def get_contributor_report(
    spark: SparkSession, data_dir: str, pattern: str = "%A_O%"
) -> DataFrame:
    """Return totals and average commits per active month for each login matching a pattern."""
    tables = open_tables(spark, data_dir)
    return views.get_contributor_report(
        tables["contributors"], tables["commits"], pattern
    )


def commit_counts_by_contributor(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top `n` contributor ids by commit count, treating unattributed commits as one group."""
    return lookups.commit_counts_by_contributor(
        open_tables(spark, data_dir)["commits"], n
    )


def commits_between(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-01-01",
    end: TimestampLike = "2024-12-31",
) -> DataFrame:
    """Return full commit rows in an inclusive time range, newest first."""
    return lookups.commits_between(
        open_tables(spark, data_dir).commits_around(start, end), start, end
    )


def commits_for_repository(
    spark: SparkSession, data_dir: str, repo_id: int | None = None
) -> DataFrame:
    """Return all commits for a repository, defaulting to the one with the lowest id."""
    tables = open_tables(spark, data_dir)
    return lookups.commits_for_repository(
        tables["repositories"], tables["commits"], repo_id
    )


def summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's six summary card metrics as one row."""
    tables = open_tables(spark, data_dir)
    return dashboard.summary_cards(
        tables["repositories"], tables["commits"], tables["languages"]
    )


def contributor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's leaderboard of the top 15 contributors by commit count."""
    tables = open_tables(spark, data_dir)
    return dashboard.contributor_leaderboard(tables["contributors"], tables["commits"])


def recent_monthly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's chart data for the latest 18 active months."""
    return dashboard.recent_monthly_commits(open_tables(spark, data_dir)["commits"])


def language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's chart data for language shares."""
    return dashboard.language_shares(open_tables(spark, data_dir)["languages"])


def repo_summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six summary card metrics for each repository."""
    tables = open_tables(spark, data_dir)
    return dashboard.repo_summary_cards(
        tables["repositories"], tables["commits"], tables["languages"]
    )


def repo_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top 15 contributors by commit count."""
    tables = open_tables(spark, data_dir)
    return dashboard.repo_leaderboards(tables["contributors"], tables["commits"])


def repo_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's latest 18 active months."""
    return dashboard.repo_recent_months(open_tables(spark, data_dir)["commits"])


def repo_language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language shares within each repository."""
    return dashboard.repo_language_shares(open_tables(spark, data_dir)["languages"])


def repo_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly commits per repository, with monthly change, moving average and running total."""
    return trends.repo_activity_trend(open_tables(spark, data_dir)["commits"])


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of first-time contributors."""
    return trends.contributor_retention(open_tables(spark, data_dir)["commits"])


def contributor_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's new, retained, returning and lapsed contributors per month."""
    return trends.contributor_flow(open_tables(spark, data_dir)["commits"])


def contributor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's longest streak of active months and longest gap between streaks."""
    return trends.contributor_streaks(open_tables(spark, data_dir)["commits"])


def rolling_active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's distinct contributors over the trailing 7, 30 and 90 days."""
    return trends.rolling_active_contributors(open_tables(spark, data_dir)["commits"])


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of contributors who account for over half of each repository's human commits."""
    tables = open_tables(spark, data_dir)
    return workforce.repo_bus_factor(tables["commits"], tables["contributors"])


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commit activity by repository owner and year, with subtotals."""
    tables = open_tables(spark, data_dir)
    return workforce.owner_rollup(
        tables["repositories"], tables["commits"], tables["contributors"]
    )


def commit_punch_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits by weekday and hour for humans, bots and unattributed authors."""
    tables = open_tables(spark, data_dir)
    return workforce.commit_punch_card(tables["commits"], tables["contributors"])


def commit_work_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each repository's commits by year and commit type, such as fix, feature or merge."""
    return workforce.commit_work_mix(open_tables(spark, data_dir)["commits"])


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by code size, with repository counts (total and as primary language)."""
    return languages.language_totals(open_tables(spark, data_dir)["languages"])


def language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly commits per language, weighted by each repository's language shares."""
    tables = open_tables(spark, data_dir)
    return languages.language_activity(tables["commits"], tables["languages"])


def approx_active_contributors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct contributors by month, year and overall."""
    store = TableStore(spark, target or new_output_folder(spark, "sketches"))
    with store.update() as update:
        update.replace(
            "monthly_sketches",
            estimates.monthly_sketches(open_tables(spark, data_dir)["commits"]),
        )
    return estimates.active_contributors(store["monthly_sketches"])


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 commit-to-ingestion lag."""
    return estimates.ingest_lag(open_tables(spark, data_dir)["commits"])


def approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which author emails account for at least 0.1% of the commits with an email."""
    return estimates.frequent_authors(open_tables(spark, data_dir)["commits"])
