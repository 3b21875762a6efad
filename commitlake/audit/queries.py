"""Audit queries that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from commitlake.audit import drift, loading
from commitlake.functions.dates import TimestampLike
from commitlake.ingest.paging import MAX_COMMITS
from commitlake.operators.joins import union_all
from commitlake.schema import PAGED_KINDS
from commitlake.sources.tables import open_tables


def paging_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why pagination stopped in each run."""
    return loading.paging_outcomes(
        open_tables(spark, data_dir).responses("repositories", *PAGED_KINDS)
    )


def commit_limit_losses(
    spark: SparkSession, data_dir: str, max_commits: int = MAX_COMMITS
) -> DataFrame:
    """Return landed commits that no sync will load under the given commit limit."""
    tables = open_tables(spark, data_dir)
    return loading.commit_limit_losses(
        tables["commit_pages"], tables["commits"], max_commits
    )


def clock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's commits dated after their load time or long before its creation."""
    tables = open_tables(spark, data_dir)
    return loading.clock_anomalies(tables["repositories"], tables["commits"])


def sync_freshness(
    spark: SparkSession, data_dir: str, due: TimestampLike = "2025-06-01"
) -> DataFrame:
    """Report which repositories are overdue for a sync or keep hitting the commit limit."""
    tables = open_tables(spark, data_dir)
    return loading.sync_freshness(tables["repositories"], tables["sync_log"], due)


def sync_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of commits fetched and inserted by each logged run."""
    tables = open_tables(spark, data_dir)
    return loading.sync_yield(tables["sync_log"], tables["commits"])


def repo_metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored repository names, descriptions, URLs and branches that no longer match the source."""
    tables = open_tables(spark, data_dir)
    return drift.repo_metadata_drift(tables["repositories"], tables["repo_responses"])


def stale_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored languages that the source no longer lists for their repository."""
    tables = open_tables(spark, data_dir)
    return drift.stale_languages(tables["languages"], tables["language_responses"])


def repo_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of stars, forks and open issues."""
    return drift.repo_metric_history(open_tables(spark, data_dir)["repo_responses"])


def login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each contributor's login history."""
    return drift.login_history(open_tables(spark, data_dir)["contributor_pages"])
