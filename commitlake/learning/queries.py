"""Entry points that run the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from commitlake.learning import (
    bots,
    matching,
    outlook,
    recommendations,
    similarity,
    stacks,
)
from commitlake.sources.tables import open_tables

CUTOFF = "2025-01-01"


def predict_contributor_churn(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict which recently active contributors will make no commits in the six months after the cutoff."""
    return outlook.contributor_churn(
        open_tables(spark, data_dir)["commits"], date.fromisoformat(cutoff)
    )


def forecast_repo_commits(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Forecast each repository's commit count for the six months after the cutoff."""
    return outlook.repository_forecast(
        open_tables(spark, data_dir)["commits"], date.fromisoformat(cutoff)
    )


def classify_bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for bot-like commit behaviour, regardless of its declared type."""
    tables = open_tables(spark, data_dir)
    return bots.classify_bot_accounts(tables["commits"], tables["contributors"])


def cluster_repos_by_language(
    spark: SparkSession, data_dir: str, k: int = 8
) -> DataFrame:
    """Cluster repositories into technology stacks by language mix."""
    return stacks.cluster_repositories(open_tables(spark, data_dir)["languages"], k)


def approx_similar_repositories(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Find each repository's approximate nearest neighbours by language mix."""
    return similarity.similar_repositories(open_tables(spark, data_dir)["languages"], n)


def recommend_repositories(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, n: int = 5
) -> DataFrame:
    """Recommend the repositories that each contributor is likely to join after the cutoff."""
    tables = open_tables(spark, data_dir)
    return recommendations.recommend_repositories(
        tables["commits"], tables["contributors"], cutoff, n
    )


def match_unattributed_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely contributor for unattributed commits whose email matches no account."""
    tables = open_tables(spark, data_dir)
    return matching.match_unattributed_authors(
        tables["commits"], tables["contributors"]
    )
