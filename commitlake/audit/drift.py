"""Detect stored values that the merge rules leave stale, and rebuild the history of overwritten values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from commitlake.ingest.records import (
    parse_contributors,
    parse_languages,
    parse_repositories,
    filter_valid,
)
from commitlake.operators.merge import last_per_key
from commitlake.operators.ordered import number_consecutive_runs
from commitlake.schema import RUN_KEY, SOURCE_ORDER
from commitlake.sources.scratch import materialize

DESCRIPTIVE_COLUMNS = ("name", "full_name", "description", "url", "default_branch")
METRICS = ("stars", "forks", "open_issues")


def summary_drift(
    summary: DataFrame, contributors: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return summary rows with a stale login or commit total.

    A backfill repairs only some of them, because it neither updates logins nor resets totals to zero.
    """
    actual_counts = commits.groupBy("contributor_id").agg(count("*").alias("actual"))
    return (
        summary.join(
            contributors.selectExpr("id AS contributor_id", "login AS current_login"),
            "contributor_id",
        )
        .join(actual_counts, "contributor_id", "left")
        .selectExpr(
            "contributor_id",
            "login AS summary_login",
            "current_login",
            "total_commits AS summary_total",
            "int(nvl(actual, 0)) AS actual_total",
        )
        .filter(
            "NOT (summary_login <=> current_login AND summary_total <=> actual_total)"
        )
        .selectExpr(
            "*",
            "summary_login <=> current_login AND actual_total > 0 AS backfill_repairs",
        )
    )


def repo_metadata_drift(
    repositories: DataFrame, repo_responses: DataFrame
) -> DataFrame:
    """Return each stored name, description, URL or branch that differs from the repository's latest record."""
    records = filter_valid(parse_repositories(repo_responses)).selectExpr(
        "id", "run_at", f"struct({', '.join(DESCRIPTIVE_COLUMNS)}) AS source"
    )
    stack_args = ", ".join(
        f"'{column}', {column}, source.{column}" for column in DESCRIPTIVE_COLUMNS
    )
    return (
        repositories.join(last_per_key(records, ["id"], ["run_at"]), "id")
        .selectExpr(
            "id AS repo_id",
            f"stack({len(DESCRIPTIVE_COLUMNS)}, {stack_args}) AS (column_name, stored_value, source_value)",
            "run_at AS seen_at",
        )
        .filter("stored_value IS DISTINCT FROM source_value")
    )


def stale_languages(languages: DataFrame, language_responses: DataFrame) -> DataFrame:
    """Return stored languages that are missing from their repository's latest valid record.

    The upsert never deletes a language, so these rows still count towards every language share.
    """
    records = filter_valid(parse_languages(language_responses)).selectExpr(
        *RUN_KEY, "sizes.language AS listed"
    )
    return (
        languages.join(last_per_key(records, ["repo_id"], ["run_at"]), "repo_id")
        .filter("NOT array_contains(listed, language)")
        .selectExpr("repo_id", "language", "bytes", "run_at AS checked_at")
    )


def repo_metric_history(repo_responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each repository's stars, forks and open issues, without gaps or overlaps."""
    records = materialize(
        filter_valid(parse_repositories(repo_responses)).select(*RUN_KEY, *METRICS)
    )
    return (
        number_consecutive_runs(records, ["repo_id"], ["run_at"], METRICS)
        .groupBy("repo_id", "spell", *METRICS)
        .agg(
            expr("min(run_at) AS valid_from"),
            expr("max_by(following.run_at, run_at) AS valid_to"),
            expr("count(*) AS runs"),
            expr("min_by(bigint(stars) - previous.stars, run_at) AS star_change"),
        )
        .select("repo_id", "valid_from", "valid_to", *METRICS, "runs", "star_change")
    )


def login_history(contributor_pages: DataFrame) -> DataFrame:
    """Build each contributor's login history, with a new version for every change in source order."""
    records = materialize(
        filter_valid(parse_contributors(contributor_pages)).select(
            "id", "login", *SOURCE_ORDER
        )
    )
    return (
        number_consecutive_runs(records, ["id"], SOURCE_ORDER, ["login"])
        .groupBy(expr("id AS contributor_id"), expr("int(spell) AS version"), "login")
        .agg(
            expr("min(run_at) AS first_seen"),
            expr("max(run_at) AS last_seen"),
            expr("count(*) AS sightings"),
            expr("bool_or(following IS NULL) AS is_current"),
        )
    )
