"""Streaming upserts of repository counters that tolerate out-of-order responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from commitlake.ingest.merges import REPOSITORY_COUNTERS, repository_rows
from commitlake.ingest.records import parse_repositories, filter_valid
from commitlake.operators.joins import union_all
from commitlake.operators.merge import MergeRule
from commitlake.plans.quarantine import quarantine_records
from commitlake.session import run_concurrently
from commitlake.sources.scratch import materialize
from commitlake.sources.store import Update
from commitlake.sources.warehouse import Warehouse
from commitlake.streaming.sink import into_store

COUNTERS = "repository_counters"

# The table stores run_at, so a late-arriving record cannot overwrite a newer one.
_LATEST_RECORD_RULE = MergeRule(["repo_id"], ["run_at"])


def stream_repository_upserts(
    responses: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Upsert each repository's latest record by `run_at` into the `repository_counters` table.

    The table is seeded from the stored repositories. Each row's `run_at` comes from its source
    record, and is null for seeded rows that have not been updated yet.
    """
    return into_store(responses, warehouse, checkpoint, _merge_responses)


def _merge_responses(update: Update, responses: DataFrame) -> None:
    records_df = materialize(parse_repositories(responses))
    counters_df = repository_rows(filter_valid(records_df)).select(
        "repo_id", *REPOSITORY_COUNTERS, "run_at"
    )
    if COUNTERS not in update:
        counters_df = union_all(
            [
                counters_df,
                update["repositories"].selectExpr(
                    "id AS repo_id", *REPOSITORY_COUNTERS
                ),
            ]
        )
    run_concurrently(
        update.spark,
        lambda: update.upsert(COUNTERS, counters_df, _LATEST_RECORD_RULE),
        lambda: quarantine_records(update, "repositories", records_df),
    )
