"""Validation and deduplication of the commit feed: flat commit rows sequenced by `feed_id`."""

from pyspark.sql import DataFrame

from commitlake.ingest.merges import deduplicate_new_commits
from commitlake.operators.joins import join_aggregate, semi_join_batch, union_all
from commitlake.operators.merge import first_per_key
from commitlake.schema import COMMIT_FEED, COMMITS


def validate_feed(
    feed: DataFrame, repositories: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Add a rejection `reason` to each feed row, null if the row is valid. Duplicates are retained."""
    fields = COMMIT_FEED.fields
    is_missing = " OR ".join(
        f"{field.name} IS NULL" for field in fields if field.required
    )
    is_too_long = " OR ".join(
        f"length({field.name}) > {field.max_length}"
        for field in fields
        if field.max_length
    )
    reason_expr = f"""
        CASE WHEN {is_missing} THEN 'missing'
             WHEN {is_too_long} THEN 'too_long'
             WHEN has_repository IS NULL THEN 'unknown_repository'
             WHEN has_contributor IS NULL AND contributor_id IS NOT NULL THEN 'unknown_contributor'
        END AS reason
    """
    known_repositories = repositories.selectExpr(
        "id AS repo_id", "true AS has_repository"
    )
    known_contributors = contributors.selectExpr(
        "id AS contributor_id", "true AS has_contributor"
    )
    return (
        feed.join(known_repositories, "repo_id", "left")
        .join(known_contributors, "contributor_id", "left")
        .selectExpr(*COMMIT_FEED.columns, reason_expr)
    )


def feed_commits(validated_feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the commits to insert: the first valid feed row for each sha not already in `commits`."""
    new_rows = deduplicate_new_commits(
        commits, validated_feed.filter("reason IS NULL").drop("reason"), ["feed_id"]
    )
    return new_rows.withColumnRenamed("received_at", "inserted_at").select(
        COMMITS.columns
    )


def feed_outcomes(validated_feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the load outcome of each distinct feed row, given the previously stored commits.

    The outcome is `rejected`, `stored`, `duplicate` or `inserted`. `kept_repo_id` and
    `kept_contributor_id` come from the commit retained for that sha after the load.
    """
    commit_columns = ["sha", "repo_id", "contributor_id"]
    valid_rows = validated_feed.filter("reason IS NULL").select(
        *commit_columns, "feed_id"
    )
    # Stored commits take precedence because their feed_id is null and nulls sort first.
    retained_commits = first_per_key(
        union_all(
            [
                valid_rows,
                semi_join_batch(commits.select(commit_columns), valid_rows, ["sha"]),
            ]
        ),
        ["sha"],
        ["feed_id"],
    )
    retained_commits = retained_commits.selectExpr(
        "sha", "struct(repo_id, contributor_id, feed_id) AS holder"
    )
    return join_aggregate(
        validated_feed.select("feed_id", "sha", "reason").distinct(),
        retained_commits,
        "sha",
        "left",
    ).selectExpr(
        "feed_id",
        "sha",
        """CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN holder.feed_id IS NULL THEN 'stored'
                WHEN holder.feed_id < feed_id THEN 'duplicate'
                ELSE 'inserted'
           END AS outcome""",
        "if(reason IS NULL, holder.repo_id, NULL) AS kept_repo_id",
        "if(reason IS NULL, holder.contributor_id, NULL) AS kept_contributor_id",
    )
