"""Commit lookups by contributor, time and repository. Filters are pushed down to the Parquet scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from commitlake.functions.dates import TimestampLike, timestamp_literal


def first_repository_id(repositories: DataFrame) -> Column:
    """Return the lowest repository id as a scalar subquery."""
    return repositories.selectExpr("min(id)").scalar()


def commit_counts_by_contributor(commits: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` contributor ids by commit count. Unattributed commits are ranked under a null id."""
    counts = commits.groupBy("contributor_id").agg(count("*").alias("total"))
    return counts.orderBy(desc("total"), asc_nulls_last("contributor_id")).limit(n)


def commits_between(
    commits: DataFrame, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    """Return full commit rows from `start` to `end` inclusive, newest first."""
    in_range = commits.filter(
        f"committed_at BETWEEN {timestamp_literal(start)} AND {timestamp_literal(end)}"
    )
    return in_range.orderBy(desc("committed_at"), "sha")


def commits_for_repository(
    repositories: DataFrame, commits: DataFrame, repo_id: int | None = None
) -> DataFrame:
    """Return all commits for a repository, defaulting to the one with the lowest id."""
    return commits.filter(
        col("repo_id")
        == (first_repository_id(repositories) if repo_id is None else repo_id)
    )
