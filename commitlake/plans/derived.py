"""Insert commits and maintain their derived data: the contributor summary and last sync timestamps."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.ingest.merges import (
    SUMMARY_RULE,
    TOUCH_RULE,
    commit_counts,
    summary_rows,
    touch_rows,
)
from commitlake.schema import COMMIT_COUNTS, CONTRIBUTOR_SUMMARY
from commitlake.session import run_concurrently
from commitlake.sources.store import Update
from commitlake.sources.warehouse import Warehouse

SUMMARY = CONTRIBUTOR_SUMMARY.name
# Exact commit count per contributor id. Any job that would leave this table stale drops it instead.
COUNTS = COMMIT_COUNTS.name

# A post-insert hook that updates one derived table from the newly inserted commits.
CommitHook = Callable[[Update, DataFrame], None]


def touch_last_synced(update: Update, inserted: DataFrame) -> None:
    """Update last_synced_at only for repositories with a commit in `inserted`."""
    update.upsert("repositories", touch_rows(inserted), TOUCH_RULE)


def refresh_summary(update: Update, inserted: DataFrame | None) -> None:
    """Refresh the totals of the contributors in `inserted`. Those commits must already be in the update.

    This also corrects totals left stale by a deletion. The running counts are updated incrementally;
    the commits table is recounted only if they are missing. All contributors are refreshed if
    `inserted` is None or the warehouse has no summary yet.
    """
    incremental_df = inserted if SUMMARY in update else None

    def upsert_summary(counts_df: DataFrame) -> None:
        update.upsert(
            SUMMARY,
            summary_rows(update["contributors"], counts_df, incremental_df),
            SUMMARY_RULE,
        )

    if inserted is None or COUNTS not in update:
        update.replace(COUNTS, commit_counts(update["commits"]))
        upsert_summary(update[COUNTS])
    else:
        count_deltas_df = inserted.filter("contributor_id IS NOT NULL").selectExpr(
            "contributor_id", "1L"
        )
        counts_df = (
            update[COUNTS]
            .union(count_deltas_df)
            .groupBy("contributor_id")
            .agg(F.sum("commits").alias("commits"))
        )
        run_concurrently(
            update.spark,
            partial(upsert_summary, counts_df),
            partial(update.replace, COUNTS, counts_df),
        )


COMMIT_HOOKS = (touch_last_synced, refresh_summary)


def add_commits(
    update: Update, new_commits_df: DataFrame, followers: Sequence[CommitHook]
) -> DataFrame:
    """Append commits, whose SHAs must be new, run the `followers` hooks, and return the written commits."""
    inserted = update.append("commits", new_commits_df)
    if refresh_summary not in followers:
        invalidate_commit_counts(update)
    run_concurrently(
        update.spark, *(partial(hook, update, inserted) for hook in followers)
    )
    return inserted


def invalidate_commit_counts(update: Update) -> None:
    """Drop the running counts so that the next summary refresh recounts the commits table."""
    update.folders.pop(COUNTS, None)


def backfill_contributor_summary(warehouse: Warehouse) -> None:
    """Backfill the summary from all stored commits. Existing rows keep their login and are never deleted."""
    with warehouse.update() as update:
        refresh_summary(update, None)
