"""Streaming commit ingestion and incremental updates of derived tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from commitlake.functions.dates import month_label, month_number
from commitlake.operators.joins import filter_new_rows, union_all
from commitlake.plans.derived import COMMIT_HOOKS, CommitHook
from commitlake.plans.feed import merge_feed
from commitlake.sources.store import Update
from commitlake.sources.warehouse import Warehouse
from commitlake.streaming.sink import into_store

MONTHLY_COMMITS = "monthly_commits"
# Tracks the (month, contributor) pairs already counted as active.
MONTHLY_CONTRIBUTORS = "monthly_contributors"


def stream_commits(
    feed: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    followers: Sequence[CommitHook] = COMMIT_HOOKS,
) -> DataStreamWriter:
    """Insert the feed's new commits, quarantine invalid rows, and run the `followers` hooks to update derived tables.

    Commits are deduplicated by SHA against the commits table itself, so the stream is stateless.
    """
    return into_store(
        feed, warehouse, checkpoint, partial(merge_feed, followers=followers)
    )


def update_monthly_commits(update: Update, inserted: DataFrame) -> None:
    """Maintain exact monthly commit and contributor counts, however late the data arrives.

    This is a commit hook. The first batch counts all stored commits; later batches add only their inserted rows.
    """
    is_incremental = MONTHLY_COMMITS in update
    commit_months_df = _extract_commit_months(
        inserted if is_incremental else update["commits"]
    )
    active_df = commit_months_df.filter("contributor_id IS NOT NULL").distinct()
    if is_incremental:
        active_df = filter_new_rows(
            active_df, update[MONTHLY_CONTRIBUTORS], active_df.columns
        )
    increments = {
        "commit_count": commit_months_df,
        "streamed_commits": _extract_commit_months(inserted),
        "active_contributors": update.append(MONTHLY_CONTRIBUTORS, active_df),
    }
    sum_exprs = [expr(f"nvl(sum({measure}), 0) AS {measure}") for measure in increments]
    monthly_df = (
        union_all(
            df.selectExpr("month", f"1L AS {measure}")
            for measure, df in increments.items()
        )
        .groupBy("month")
        .agg(*sum_exprs)
        .withColumn("month", expr(month_label("month")))
    )
    update.replace(
        MONTHLY_COMMITS,
        (
            monthly_df.union(update[MONTHLY_COMMITS]).groupBy("month").agg(*sum_exprs)
            if is_incremental
            else monthly_df
        ),
    )


def _extract_commit_months(commits_df: DataFrame) -> DataFrame:
    dated_df = commits_df.filter("committed_at IS NOT NULL")
    return dated_df.selectExpr(
        f"{month_number('committed_at')} AS month", "contributor_id"
    )
