"""Hourly failure and lateness metrics for incoming responses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from commitlake.operators.merge import MergeRule
from commitlake.schema import Responses
from commitlake.sources.landing import union_responses
from commitlake.sources.scratch import materialize
from commitlake.sources.store import TableStore, Update
from commitlake.streaming.sink import into_store

FETCH_HEALTH = "fetch_health"
LATENESS_THRESHOLD = timedelta(minutes=10)


def aggregate_fetch_health(
    responses: Responses, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Count total, failed and late responses, and repositories with failures, per kind and hour of `run_at`.

    Streaming aggregations do not support exact distinct counts. Each failed response therefore emits a
    second row, with null `run_at` and `page`, to represent its repository, so that a single
    deduplication serves both the response and repository counts.
    """
    return (
        union_responses(responses)
        .withColumn(
            "is_late", col("landed_at") > col("run_at") + lit(lateness_threshold)
        )
        .selectExpr(
            "kind",
            "date_trunc('hour', run_at) AS hour_start",
            "repo_id",
            "status != 200 AS is_failed",
            "is_late",
            "stack(2, true, run_at, page, false, NULL, NULL) AS (is_response, run_at, page)",
        )
        .filter("is_response OR is_failed")
        .dropDuplicates(["kind", "hour_start", "repo_id", "run_at", "page"])
        .groupBy("kind", "hour_start")
        .agg(
            expr("count_if(is_response) AS responses"),
            expr("count_if(is_response AND is_failed) AS failed"),
            expr("count_if(is_response AND is_late) AS late"),
            expr("count_if(NOT is_response) AS failed_repos"),
        )
    )


def stream_fetch_health(
    responses: Responses, store: TableStore, checkpoint: str
) -> DataStreamWriter:
    """Upsert hourly metrics for the response streams into the `fetch_health` table."""
    return into_store(
        aggregate_fetch_health(responses), store, checkpoint, _upsert_hourly_health
    ).outputMode("update")


def _upsert_hourly_health(update: Update, hours: DataFrame) -> None:
    # Materialize the batch, because each read would otherwise rerun the stateful operators.
    update.upsert(FETCH_HEALTH, materialize(hours), MergeRule(["kind", "hour_start"]))
