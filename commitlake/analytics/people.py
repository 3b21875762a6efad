"""Bot filtering. Any attributed author whose account is not of type 'Bot' is treated as human."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def bot_accounts(contributors: DataFrame) -> DataFrame:
    """Return the `contributor_id` of each account of type 'Bot', with an `is_bot` flag for outer joins."""
    return contributors.filter("type = 'Bot'").selectExpr(
        "id AS contributor_id", "true AS is_bot"
    )


def exclude_bots(df: DataFrame, contributors: DataFrame) -> DataFrame:
    """Drop bot and unattributed rows. Accounts with a null type or missing from `contributors` count as human."""
    attributed = df.filter("contributor_id IS NOT NULL")
    return attributed.join(bot_accounts(contributors), "contributor_id", "left_anti")


def contributions(commits: DataFrame, contributors: DataFrame) -> DataFrame:
    """Return the `commit_count` of each human contributor in each repository they committed to."""
    counts = commits.groupBy("contributor_id", "repo_id").agg(
        count("*").alias("commit_count")
    )
    return exclude_bots(counts, contributors)
