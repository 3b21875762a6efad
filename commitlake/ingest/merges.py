"""Merge rules and batch builders for the upserts and inserts into each warehouse table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from commitlake.functions.dates import TimestampLike, timestamp_literal
from commitlake.ingest.records import language_sizes
from commitlake.operators.joins import (
    prefilter_by_keys,
    filter_new_rows,
    semi_join_batch,
    union_all,
)
from commitlake.operators.merge import MergeRule, first_per_key, assign_surrogate_ids
from commitlake.schema import (
    COMMITS,
    NOW,
    REPOSITORIES,
    RUN_KEY,
    SOURCE_ORDER,
    SYNC_LOG,
    Field,
    Table,
)

# The only repository columns that a later response may update.
REPOSITORY_COUNTERS = ("stars", "forks", "open_issues", "updated_at", "last_synced_at")

# A repository keeps the name and description that it was first seen with, even when it is renamed.
REPOSITORY_RULE = MergeRule(
    ["id"], ["run_at"], frozen=REPOSITORIES.columns_except("id", *REPOSITORY_COUNTERS)
)
# Update an account's login and URLs to the latest values, but never its type.
CONTRIBUTOR_RULE = MergeRule(["id"], SOURCE_ORDER, frozen=["type"])
# Keep the latest byte count. Languages missing from a later response are not deleted.
LANGUAGE_RULE = MergeRule(["repo_id", "language"], ["run_at"], frozen=["id"])
# A new commit updates only its repository's `last_synced_at`.
TOUCH_RULE = MergeRule(
    ["id"], ["inserted_at"], frozen=REPOSITORIES.columns_except("id", "last_synced_at")
)
# Refreshing a summary row updates its commit total but not its login.
SUMMARY_RULE = MergeRule(["contributor_id"], frozen=["login"])


def apply_column_defaults(
    batch: DataFrame, table: Table, now: TimestampLike
) -> DataFrame:
    """Conform a batch to the table schema, filling missing columns with defaults. Explicit nulls are preserved."""

    def resolve_column(field: Field) -> Column:
        if field.name in batch.columns:
            return col(field.name)
        return (
            expr(timestamp_literal(now)) if field.default is NOW else lit(field.default)
        )

    return batch.select(
        [
            resolve_column(field).cast(field.type).alias(field.name)
            for field in table.fields
        ]
    )


def repository_rows(records: DataFrame) -> DataFrame:
    """Build the `REPOSITORY_RULE` batch from valid repository records, using the run time as `last_synced_at`."""
    return records.selectExpr("*", "run_at AS last_synced_at")


def language_rows(records: DataFrame, languages: DataFrame) -> DataFrame:
    """Build the `LANGUAGE_RULE` batch from valid language records. Each row gets a surrogate id, used on insert."""
    return assign_surrogate_ids(
        language_sizes(records), languages, [*RUN_KEY, "language"]
    )


def touch_rows(inserted: DataFrame) -> DataFrame:
    """Build the `TOUCH_RULE` batch from inserted commits, whose repositories must already exist."""
    return inserted.selectExpr(
        "repo_id AS id", "inserted_at AS last_synced_at", "inserted_at"
    )


def commit_counts(commits: DataFrame) -> DataFrame:
    """Count `commits` per non-null contributor id."""
    return (
        commits.filter("contributor_id IS NOT NULL")
        .groupBy("contributor_id")
        .agg(count("*").alias("commits"))
    )


def summary_rows(
    contributors: DataFrame, counts: DataFrame, inserted: DataFrame | None = None
) -> DataFrame:
    """Build the `SUMMARY_RULE` batch from `commit_counts`, limited to the contributors in `inserted` if given."""
    logins = contributors.selectExpr("id AS contributor_id", "login")
    if inserted is not None:
        counts = semi_join_batch(counts, inserted, SUMMARY_RULE.key)
        logins = prefilter_by_keys(logins, inserted, SUMMARY_RULE.key)
    return counts.join(logins, "contributor_id").selectExpr(
        "contributor_id", "login", "int(commits) AS total_commits"
    )


def deduplicate_new_commits(
    commits: DataFrame, incoming: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each sha not already in `commits`, deduplicating across repositories."""
    return first_per_key(filter_new_rows(incoming, commits, ["sha"]), ["sha"], order_by)


def resolve_contributors(records: DataFrame, contributors: DataFrame) -> DataFrame:
    """Add `contributor_id` to each commit by exact login match; null if the login is empty or unknown."""
    accounts = contributors.filter("login != ''").selectExpr(
        "login", "id AS contributor_id"
    )
    return records.join(accounts, "login", "left")


def new_commits(
    commits: DataFrame, contributors: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the commits to insert, with contributors resolved by login and the run time as `inserted_at`."""
    new_rows = resolve_contributors(
        deduplicate_new_commits(commits, records, SOURCE_ORDER), contributors
    )
    return new_rows.withColumnRenamed("run_at", "inserted_at").select(COMMITS.columns)


def new_log_rows(
    sync_log: DataFrame,
    runs: DataFrame,
    fetch_counts: DataFrame,
    max_commits: int | None,
) -> DataFrame:
    """Build a sync log row for each of the `runs` that is not logged yet.

    `fetch_counts` may have any number of rows per run and `kind`; their `records` are summed.
    """
    commit_count_expr = "sum(if(kind = 'commits', records, 0))"
    if max_commits is not None:
        commit_count_expr = f"least({commit_count_expr}, {max_commits:d})"
    logged_runs = prefilter_by_keys(
        sync_log.selectExpr("repo_id", "synced_at AS run_at", "false AS is_due"),
        runs,
        RUN_KEY,
    )
    new_rows = (
        union_all(
            [runs.selectExpr(*RUN_KEY, "true AS is_due"), logged_runs, fetch_counts]
        )
        .groupBy("repo_id", expr("run_at AS synced_at"))
        .agg(
            expr("bool_and(is_due) AS is_due"),
            expr(f"int({commit_count_expr}) AS commits_fetched"),
            expr(
                "int(sum(if(kind = 'contributors', records, 0))) AS contributors_fetched"
            ),
        )
        .filter("is_due")
    )
    return assign_surrogate_ids(new_rows, sync_log, ["repo_id", "synced_at"]).select(
        SYNC_LOG.columns
    )
