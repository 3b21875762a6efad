"""Ingestion audits: pagination outcomes, sync freshness and redundant fetching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from commitlake.functions.dates import TimestampLike, timestamp_literal, seconds_between
from commitlake.ingest.merges import deduplicate_new_commits
from commitlake.ingest.paging import MAX_COMMITS, page_sizes, summarize_pagination
from commitlake.ingest.records import parse_commits, filter_valid
from commitlake.operators.joins import union_all
from commitlake.operators.ordered import (
    following,
    previous,
    with_running_columns,
    slice_hot_keys,
)
from commitlake.schema import PAGED_KINDS, RUN_KEY, Responses
from commitlake.sources.landing import union_responses
from commitlake.sources.scratch import materialize


def paging_outcomes(responses: Responses) -> DataFrame:
    """Report where and why pagination stopped, for both paginated kinds in every run with any response."""
    keys = [*RUN_KEY, "kind"]
    sizes = page_sizes(
        union_responses({kind: responses[kind] for kind in PAGED_KINDS}), keys
    )
    runs = union_all(df.select(RUN_KEY) for df in responses.values()).distinct()
    return (
        runs.withColumn("kind", explode(lit(list(PAGED_KINDS))))
        .join(summarize_pagination(sizes, keys), keys, "left")
        .fillna(
            {
                "accepted_pages": 0,
                "records": 0,
                "unused_pages": 0,
                "stop_reason": "missing_page",
            }
        )
    )


def commit_limit_losses(
    commit_pages: DataFrame, commits: DataFrame, max_commits: int = MAX_COMMITS
) -> DataFrame:
    """Return landed commits that are not stored and can only be loaded by raising the commit limit.

    Every run restarts from the newest commit, so later runs will not reach them either.
    `lowest_seq` is the smallest limit at which at least one run would include the commit.
    """
    records = materialize(
        filter_valid(parse_commits(commit_pages)).select(
            "sha", "committed_at", "seq", *RUN_KEY
        )
    )
    new_commits = deduplicate_new_commits(
        commits, records, ["seq", "run_at", "repo_id"]
    )
    return new_commits.filter(f"seq > {max_commits:d}").selectExpr(
        "sha", "repo_id", "committed_at", "seq AS lowest_seq"
    )


def clock_anomalies(repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """Count commits with suspected clock skew per repository, as they add spurious months to its charts.

    The `anomaly` is `after_load` for a commit dated more than a day after it was loaded, and
    `before_creation` for one dated more than a year before the repository was created.
    """
    anomaly_expr = """
        CASE WHEN committed_at > inserted_at + INTERVAL 1 DAY THEN 'after_load'
             WHEN committed_at < created_at - INTERVAL 365 DAYS THEN 'before_creation'
        END AS anomaly
    """
    return (
        commits.join(repositories.selectExpr("id AS repo_id", "created_at"), "repo_id")
        .selectExpr("repo_id", anomaly_expr, "committed_at")
        .filter("anomaly IS NOT NULL")
        .groupBy("repo_id", "anomaly")
        .agg(
            expr("count(*) AS commit_count"),
            expr("min(committed_at) AS earliest"),
            expr("max(committed_at) AS latest"),
        )
    )


def sync_freshness(
    repositories: DataFrame,
    sync_log: DataFrame,
    due: TimestampLike,
    max_commits: int = MAX_COMMITS,
) -> DataFrame:
    """Summarize each repository's runs and commit limit hits, flagging it as overdue if not synced since `due`."""
    order_by = ["synced_at", "id"]
    runs = slice_hot_keys(sync_log.drop("contributors_fetched"), ["repo_id"], order_by)
    run_stats = (
        with_running_columns(
            runs, ["repo_id"], order_by, run_before=previous("synced_at")
        )
        .groupBy("repo_id")
        .agg(
            expr("count(*) AS runs"),
            expr(f"count_if(commits_fetched >= {max_commits:d}) AS limited_runs"),
            expr("count_if(commits_fetched = 0) AS empty_runs"),
            expr("max(synced_at) AS last_run"),
            expr(
                f"max({seconds_between('run_before', 'synced_at')}) AS longest_gap_seconds"
            ),
        )
    )
    return (
        repositories.selectExpr("id AS repo_id")
        .join(run_stats, "repo_id", "left")
        .fillna(0, ["runs", "limited_runs", "empty_runs"])
        .selectExpr("*", f"nvl(last_run < {timestamp_literal(due)}, true) AS overdue")
    )


def sync_yield(sync_log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compare the number of commits fetched and inserted by each logged run.

    A run is logged when it ends, so a commit belongs to its repository's next log row. This forward
    as-of join unions runs and load times into one timeline and looks up each load's next run, which
    avoids a range join against every later run.
    """
    loads = (
        commits.filter("inserted_at IS NOT NULL")
        .groupBy("repo_id", col("inserted_at").alias("moment"))
        .agg(count("*").alias("commits"))
    )
    run_ends = sync_log.filter("synced_at IS NOT NULL").selectExpr(
        "repo_id", "synced_at AS moment", "id AS run"
    )
    # Load rows have a null `run`, so they sort before runs that end at the same timestamp.
    order_by = ["moment", "run"]
    timeline = slice_hot_keys(
        materialize(union_all([loads, run_ends])), ["repo_id"], order_by
    )
    inserted_counts = (
        with_running_columns(timeline, ["repo_id"], order_by, id=following("run"))
        .groupBy("id")
        .agg(F.sum("commits").alias("inserted"))
    )
    return sync_log.join(inserted_counts, "id", "left").selectExpr(
        "id",
        "repo_id",
        "synced_at",
        "commits_fetched",
        "nvl(inserted, 0) AS commits_inserted",
        "commits_fetched - least(commits_fetched, nvl(inserted, 0)) AS commits_refetched",
    )
