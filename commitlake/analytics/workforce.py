"""Contribution analytics: bus factor, and commit activity by repository owner, hour of the week and commit type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, year

from commitlake.analytics.people import bot_accounts, contributions
from commitlake.functions.numbers import percentage
from commitlake.operators.joins import fits_broadcast, join_aggregate, union_all
from commitlake.sources.scratch import materialize


def repo_bus_factor(commits: DataFrame, contributors: DataFrame) -> DataFrame:
    """Return the minimum number of contributors who account for over half of each repository's human commits.

    Contributors with equal commit counts are interchangeable, so the window runs over distinct
    commit counts. A repository with n commits has fewer than sqrt(2n) distinct counts.
    """
    histogram = (
        contributions(commits, contributors)
        .groupBy("repo_id", col("commit_count").alias("each"))
        .agg(count("*").alias("people"), F.min("contributor_id").alias("lowest_id"))
        .selectExpr(
            "*",
            "sum(each * people) OVER (PARTITION BY repo_id) AS total",
            "sum(each * people) OVER (PARTITION BY repo_id ORDER BY each DESC) - each * people AS by_busier",
        )
    )
    required_count_expr = "if(by_busier > total div 2, 0, least(people, (total div 2 - by_busier) div each + 1))"
    return histogram.groupBy("repo_id").agg(
        expr("max(total) AS commit_count"),
        expr("sum(people) AS contributor_count"),
        expr(f"int(sum({required_count_expr})) AS bus_factor"),
        expr("max_by(lowest_id, each) AS top_contributor_id"),
        expr(f"{percentage('max(each)', 'max(total)')} AS top_percentage"),
    )


def owner_rollup(
    repositories: DataFrame, commits: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Aggregate commit activity per repository owner and year, per owner, and overall."""
    owners = repositories.selectExpr(
        "id AS repo_id", "substring_index(full_name, '/', 1) AS owner"
    )
    activity = (
        commits.groupBy("repo_id", "contributor_id", year("committed_at").alias("year"))
        .agg(count("*").alias("commits"))
        .join(owners, "repo_id")
        .join(bot_accounts(contributors), "contributor_id", "left")
    )
    measures = [
        expr("nvl(sum(commits), 0) AS commit_count"),
        expr("nvl(sum(if(is_bot, commits, 0)), 0) AS bot_commits"),
        expr(
            "nvl(sum(if(contributor_id IS NULL, commits, 0)), 0) AS unattributed_commits"
        ),
        expr("count(DISTINCT repo_id) AS repo_count"),
        expr("count(DISTINCT contributor_id) AS contributor_count"),
    ]
    level = expr("if(grouping(year) = 0, 'owner_year', 'owner') AS level")
    per_owner = activity.groupingSets(
        [["owner", "year"], ["owner"]], "owner", "year"
    ).agg(level, *measures)
    # Aggregate the grand total separately, because a grouping set would return no row for an empty warehouse.
    overall = activity.agg(expr("'all' AS level"), *measures)
    return union_all([per_owner, overall]).selectExpr("level", "* EXCEPT (level)")


def commit_punch_card(commits: DataFrame, contributors: DataFrame) -> DataFrame:
    """Count commits by weekday (Monday = 1) and hour for humans, bots and unattributed authors."""
    kind_expr = "CASE WHEN contributor_id IS NULL THEN 'unattributed' WHEN is_bot THEN 'bot' ELSE 'person' END"
    bots = bot_accounts(contributors)
    activity = commits.filter("committed_at IS NOT NULL").selectExpr(
        "contributor_id",
        "weekday(committed_at) * 24 + hour(committed_at) AS cell",
        "1L AS commits",
    )
    if not fits_broadcast(bots):
        activity = activity.groupBy("contributor_id", "cell").agg(
            F.sum("commits").alias("commits")
        )
    classified = activity.join(bots, "contributor_id", "left").selectExpr(
        f"{kind_expr} AS author_kind", "cell", "commits"
    )
    hour_spine = commits.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "explode(array('person', 'bot', 'unattributed')) AS author_kind",
        "int(id) AS cell",
        "0L AS commits",
    )
    return (
        classified.unionByName(hour_spine)
        .groupBy("author_kind", "cell")
        .agg(F.sum("commits").alias("commit_count"))
        .selectExpr(
            "*", "sum(commit_count) OVER (PARTITION BY author_kind) AS kind_commits"
        )
        .selectExpr(
            "author_kind",
            "int(cell div 24) + 1 AS weekday",
            "cell % 24 AS hour",
            "commit_count",
            f"{percentage('commit_count', 'kind_commits')} AS percentage",
        )
    )


def commit_work_mix(commits: DataFrame) -> DataFrame:
    """Return commit count, contributor count and share of yearly commits per repository, year and commit type.

    `kind` is the Conventional Commits type of a message such as "fix(parser)!: ...", or else `merge` or `other`.
    """
    prefix_expr = r"regexp_extract(message, r'^([A-Za-z]++)(?:\([^()\n]*+\))?!?: ', 1)"
    kind_expr = f"nvl(nullif(lower({prefix_expr}), ''), if(left(message, 6) RLIKE '(?i)merge ', 'merge', 'other'))"
    counts = materialize(
        commits.groupBy(
            "repo_id", year("committed_at").alias("year"), expr(f"{kind_expr} AS kind")
        ).agg(
            count("*").alias("commit_count"),
            count_distinct("contributor_id").alias("contributor_count"),
        )
    )
    # Commit types are free-form and have unbounded cardinality, so join the yearly totals instead of using a window.
    keyed = counts.withColumn("repo_year", struct("repo_id", "year"))
    totals = keyed.groupBy("repo_year").agg(F.sum("commit_count").alias("total"))
    share_expr = percentage("commit_count", "total")
    return join_aggregate(keyed, totals, "repo_year").selectExpr(
        *counts.columns, f"{share_expr} AS percentage"
    )
