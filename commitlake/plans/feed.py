"""Merge a batch of the commit feed into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from commitlake.ingest.feed import validate_feed, feed_commits, feed_outcomes
from commitlake.plans.derived import COMMIT_HOOKS, CommitHook, add_commits
from commitlake.plans.quarantine import quarantine_feed_rows
from commitlake.session import run_concurrently
from commitlake.sources.scratch import materialize
from commitlake.sources.store import Update
from commitlake.sources.warehouse import Warehouse


def merge_feed(
    update: Update,
    feed: DataFrame,
    followers: Sequence[CommitHook],
    account: bool = False,
) -> DataFrame:
    """Insert new commits from the feed, quarantine invalid rows, and return the inserted commits.

    If `account` is true, overwrite the `feed_outcomes` table with the outcome of each row.
    """
    existing_df = update["commits"]
    validated_df = materialize(
        validate_feed(feed, update["repositories"], update["contributors"])
    )
    actions = [
        lambda: add_commits(update, feed_commits(validated_df, existing_df), followers),
        lambda: quarantine_feed_rows(update, validated_df),
    ]
    if account:
        actions.append(
            lambda: update.replace(
                "feed_outcomes", feed_outcomes(validated_df, existing_df)
            )
        )
    return run_concurrently(update.spark, *actions)[0]


def insert_commits(
    warehouse: Warehouse,
    feed: DataFrame,
    followers: Sequence[CommitHook] = COMMIT_HOOKS,
    account: bool = False,
) -> DataFrame:
    """Run `merge_feed` as one atomic update. The first row written for a SHA is never overwritten."""
    with warehouse.update() as update:
        return merge_feed(update, feed, followers, account)
