"""Language analytics across repositories. Language names are matched exactly and are case-sensitive.

A repository has one row per language, a few hundred at most, so windows partitioned by repository are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from commitlake.functions.dates import month_number, month_start
from commitlake.functions.numbers import wide_percentage, wide_sum
from commitlake.operators.joins import join_aggregate


def language_mix(languages: DataFrame) -> DataFrame:
    """Return each language's `share` of its repository's bytes, using only rows with a positive byte count."""
    return languages.filter("bytes > 0").selectExpr(
        "repo_id",
        "language",
        f"bytes / double({wide_sum('bytes')} OVER (PARTITION BY repo_id)) AS share",
    )


def language_totals(languages: DataFrame) -> DataFrame:
    """Return each language's total bytes, share of all bytes, and repository counts (total and as primary language)."""
    is_primary_expr = "bytes > 0 AND row_number() OVER (PARTITION BY repo_id ORDER BY bytes DESC, language) = 1 AS leads"
    return (
        languages.selectExpr("language", "bytes", is_primary_expr)
        .groupBy("language")
        .agg(
            expr("count(*) AS repo_count"),
            expr(f"{wide_sum('bytes')} AS total_bytes"),
            expr("count_if(leads) AS primary_repo_count"),
        )
        .withColumn("all_bytes", languages.selectExpr(wide_sum("bytes")).scalar())
        .selectExpr(
            "language",
            "repo_count",
            "bigint(total_bytes) AS total_bytes",
            f"{wide_percentage('total_bytes', 'all_bytes')} AS percentage",
            "primary_repo_count",
        )
        .orderBy(desc("total_bytes"), "language")
    )


def language_activity(commits: DataFrame, languages: DataFrame) -> DataFrame:
    """Return monthly commits per language, weighting each commit by its repository's language shares."""
    # Grouping sets let one join serve two grains: (repository, month) and (repository, month, contributor).
    group_keys = ["repo_id", "month"]
    activity = (
        commits.filter("committed_at IS NOT NULL")
        .groupBy(
            "repo_id",
            expr(f"{month_number('committed_at')} AS month"),
            "contributor_id",
        )
        .agg(count("*").alias("commits"))
        .groupingSets(
            [group_keys, [*group_keys, "contributor_id"]], *group_keys, "contributor_id"
        )
        .agg(
            expr("if(grouping(contributor_id) = 1, sum(commits), NULL) AS repo_commits")
        )
    )
    return (
        join_aggregate(activity, language_mix(languages), "repo_id")
        .groupBy("language", "month")
        .agg(
            expr("sum(repo_commits * share) AS weighted_commits"),
            expr("count(repo_commits) AS repo_count"),
            expr("count(DISTINCT contributor_id) AS contributor_count"),
        )
        .withColumn("month", expr(month_start("month")))
    )
