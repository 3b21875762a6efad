"""Warehouse-wide and per-repository dashboard datasets, formatted for display."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from commitlake.analytics import views
from commitlake.analytics.lookups import commits_for_repository, first_repository_id
from commitlake.functions.dates import month_label, month_number
from commitlake.functions.numbers import percentage, wide_percentage, wide_sum
from commitlake.functions.text import PLACEHOLDER, display_count, display_date
from commitlake.operators.ordered import with_global_row_number, top_per_group

LEADERBOARD_SIZE = 15
LEADERBOARD_SALT_BUCKETS = 1024
CHART_MONTHS = 18
FEED_SIZE = 20
REPOSITORY_CARDS = (
    "total_commits",
    "total_contributors",
    "stars",
    "forks",
    "open_issues",
)


def repo_summary_cards(
    repositories: DataFrame, commits: DataFrame, languages: DataFrame
) -> DataFrame:
    """Return the six summary card metrics for each repository."""
    totals = commits.groupBy("repo_id").agg(
        count("*").alias("commit_count"),
        count_distinct("contributor_id").alias("contributor_count"),
    )
    language_counts = languages.groupBy("repo_id").agg(count("*").alias("lang_count"))
    return (
        repositories.withColumnRenamed("id", "repo_id")
        .join(totals, "repo_id", "left")
        .join(language_counts, "repo_id", "left")
        .selectExpr(
            "repo_id",
            "full_name",
            "string(nvl(commit_count, 0)) AS total_commits",
            "string(nvl(contributor_count, 0)) AS total_contributors",
            *(
                f"{display_count(column)} AS {column}"
                for column in ("stars", "forks", "open_issues")
            ),
            "nvl(lang_count, 0) AS lang_count",
        )
    )


def repo_leaderboards(
    contributors: DataFrame, commits: DataFrame, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each repository's top `n` contributors by commit count, with their share of its attributed commits."""
    counts = (
        commits.groupBy("repo_id", "contributor_id")
        .agg(
            count("*").alias("total_commits"),
            F.min("committed_at").alias("first_commit"),
            F.max("committed_at").alias("latest_commit"),
        )
        .join(
            contributors.selectExpr("id AS contributor_id", "login"), "contributor_id"
        )
    )
    # Contributors per repository are unbounded, so salt the window. Each bucket emits only its subtotal and top n.
    order_by = "total_commits DESC, login"
    salted = counts.selectExpr(
        "*", f"pmod(hash(contributor_id), {LEADERBOARD_SALT_BUCKETS}) AS lane"
    )
    with_subtotals = salted.selectExpr(
        "*", "sum(total_commits) OVER (PARTITION BY repo_id, lane) AS lane_commits"
    )
    candidates = top_per_group(
        with_subtotals, ["repo_id", "lane"], order_by, n
    ).selectExpr(
        *counts.columns,
        "sum(if(rank = 1, lane_commits, 0)) OVER (PARTITION BY repo_id) AS repo_commits",
    )
    top_contributors = top_per_group(candidates, ["repo_id"], order_by, n)
    share_expr = percentage("total_commits", "repo_commits")
    return top_contributors.selectExpr(
        "repo_id", "rank", *_format_leaderboard_columns(share_expr)
    )


def repo_recent_months(commits: DataFrame, n: int = CHART_MONTHS) -> DataFrame:
    """Return each repository's latest `n` months with commits; `position` 1 is the oldest."""
    monthly_counts = (
        commits.filter("committed_at IS NOT NULL")
        .groupBy("repo_id", expr(f"{month_number('committed_at')} AS number"))
        .agg(
            count("*").alias("commit_count"),
            count_distinct("contributor_id").alias("active_contributors"),
        )
    )
    return top_per_group(monthly_counts, ["repo_id"], "number DESC", n).selectExpr(
        "repo_id",
        f"{month_label('number')} AS month",
        "row_number() OVER (PARTITION BY repo_id ORDER BY number) AS position",
        "commit_count",
        "active_contributors",
    )


def repo_language_shares(languages: DataFrame) -> DataFrame:
    """Return each language's share of its repository's bytes. A repository has one row per language."""
    repo_bytes_expr = f"{wide_sum('bytes')} OVER (PARTITION BY repo_id) AS repo_bytes"
    return languages.selectExpr("*", repo_bytes_expr).selectExpr(
        "repo_id",
        "language",
        f"{wide_percentage('bytes', 'repo_bytes')} AS percentage",
        "row_number() OVER (PARTITION BY repo_id ORDER BY bytes DESC NULLS FIRST, language) AS position",
    )


def summary_cards(
    repositories: DataFrame, commits: DataFrame, languages: DataFrame
) -> DataFrame:
    """Return one row with the first repository's summary cards and the total number of language rows."""
    cards = repo_summary_cards(
        *_get_first_repository_and_commits(repositories, commits), languages
    )
    filled = cards.selectExpr(
        *(f"nvl(max({card}), '{PLACEHOLDER}') AS {card}" for card in REPOSITORY_CARDS)
    )
    return filled.withColumn("lang_count", languages.selectExpr("count(*)").scalar())


def contributor_leaderboard(
    contributors: DataFrame, commits: DataFrame, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top `n` contributors by commit count across all repositories."""
    top_contributors = views.top_contributors(contributors, commits).limit(n)
    return top_contributors.selectExpr(
        "row_number() OVER (ORDER BY total_commits DESC, login) AS rank",
        *_format_leaderboard_columns("commit_percentage"),
        "commit_percentage",
    )


def recent_monthly_commits(commits: DataFrame, n: int = CHART_MONTHS) -> DataFrame:
    """Return commit counts for the latest `n` months with commits, oldest first."""
    latest_months = views.monthly_commits(commits).limit(n)
    return latest_months.selectExpr(
        "row_number() OVER (ORDER BY month) AS position", "month", "commit_count"
    )


def language_shares(languages: DataFrame) -> DataFrame:
    """Return each language row's share of total bytes, ranked by size descending with nulls first."""
    # Bitwise NOT reverses the sort order of every bigint, whereas negation overflows on the minimum value.
    ranked = with_global_row_number(
        languages.drop("id"), ["~bytes", "language", "repo_id"], "position"
    )
    return ranked.withColumn(
        "all_bytes", languages.selectExpr(wide_sum("bytes")).scalar()
    ).selectExpr(
        "int(position) AS position",
        "language",
        f"{wide_percentage('bytes', 'all_bytes')} AS percentage",
    )


def summary_feed(repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the first repository's summary, or an empty DataFrame if there are no repositories."""
    return views.repo_summary(*_get_first_repository_and_commits(repositories, commits))


def contributors_feed(
    contributors: DataFrame, commits: DataFrame, n: int = FEED_SIZE
) -> DataFrame:
    """Return the top `n` contributors ordered by commit count, with their share of all attributed commits."""
    return views.top_contributors(contributors, commits).limit(n)


def _get_first_repository_and_commits(
    repositories: DataFrame, commits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    first_repository = repositories.filter(
        col("id") == first_repository_id(repositories)
    )
    return first_repository, commits_for_repository(repositories, commits)


def _format_leaderboard_columns(share_expr: str) -> list[str]:
    return [
        "login",
        "total_commits",
        f"concat({share_expr}, '%') AS share",
        f"{display_date('first_commit')} AS first_commit",
        f"{display_date('latest_commit')} AS latest_commit",
    ]
