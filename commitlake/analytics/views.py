"""The five core views and three parameterised reports.

Each is defined once, as a SQL template with `{table}` placeholders. The functions here run that SQL on
DataFrames, and `register_sql` registers it by name. Commits are pre-aggregated to one row per
group to avoid skewed join keys, except where the join itself filters the commits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from commitlake.functions.dates import (
    TimestampLike,
    timestamp_literal,
    month_label,
    month_number,
    month_start,
)
from commitlake.functions.numbers import percentage, ratio, wide_percentage, wide_sum
from commitlake.functions.text import matches_pattern

_MONTH = month_number("committed_at")

_CONTRIBUTOR_TOTALS = """
    SELECT login, profile_url, total_commits, first_commit, latest_commit
    FROM (
        SELECT contributor_id AS id, count(*) AS total_commits,
               min(committed_at) AS first_commit, max(committed_at) AS latest_commit
        FROM {commits} GROUP BY contributor_id
    ) JOIN {contributors} USING (id)
"""

# The generator blocks column pruning in the grand total subquery, so both branches reuse one scan and shuffle.
TOP_CONTRIBUTORS = f"""
    WITH totals AS (SELECT inline(array(struct(*))) FROM ({_CONTRIBUTOR_TOTALS}))
    SELECT * EXCEPT (all_commits), {percentage("total_commits", "all_commits")} AS commit_percentage
    FROM (SELECT *, (SELECT sum(total_commits) FROM totals) AS all_commits FROM totals)
    ORDER BY total_commits DESC, login
"""

MONTHLY_COMMITS = f"""
    SELECT {month_label("number")} AS month, count(*) AS commit_count,
           count(DISTINCT contributor_id) AS active_contributors
    FROM (SELECT {_MONTH} AS number, contributor_id FROM {{commits}} WHERE committed_at IS NOT NULL)
    GROUP BY number
    ORDER BY number DESC
"""

LANGUAGE_BREAKDOWN = f"""
    SELECT language, bytes, {wide_percentage("bytes", "all_bytes")} AS percentage
    FROM (SELECT *, (SELECT {wide_sum("bytes")} FROM {{languages}}) AS all_bytes FROM {{languages}})
    ORDER BY bytes DESC NULLS FIRST, language
"""

# Range partitioning by login lets the running total and the final sort share one shuffle.
CONTRIBUTOR_ACTIVITY = f"""
    WITH counts AS (
        SELECT contributor_id AS id, {_MONTH} AS number, count(*) AS monthly_commits
        FROM {{commits}} WHERE committed_at IS NOT NULL GROUP BY ALL
    ), months AS (
        SELECT /*+ REPARTITION_BY_RANGE(login) */ login, timestamp({month_start("number")}) AS month, monthly_commits
        FROM counts JOIN {{contributors}} USING (id)
    )
    SELECT *, sum(monthly_commits) OVER (PARTITION BY login ORDER BY month ROWS UNBOUNDED PRECEDING) AS running_total
    FROM months
    ORDER BY login, month
"""

REPO_SUMMARY = """
    SELECT full_name, description, stars, forks, open_issues, default_branch,
           nvl(commit_count, 0) AS total_commits, nvl(contributor_count, 0) AS total_contributors,
           first_commit_date, latest_commit_date, last_synced_at
    FROM {repositories} LEFT JOIN (
        SELECT repo_id AS id, count(*) AS commit_count, count(DISTINCT contributor_id) AS contributor_count,
               min(committed_at) AS first_commit_date, max(committed_at) AS latest_commit_date
        FROM {commits} GROUP BY repo_id
    ) USING (id)
"""

VIEWS = {
    "vw_top_contributors": TOP_CONTRIBUTORS,
    "vw_monthly_commits": MONTHLY_COMMITS,
    "vw_language_breakdown": LANGUAGE_BREAKDOWN,
    "vw_contributor_activity": CONTRIBUTOR_ACTIVITY,
    "vw_repo_summary": REPO_SUMMARY,
}


def _commits_in_range(start_date: str, end_date: str) -> str:
    return f"""
        SELECT sha, author_name, message, committed_at FROM {{commits}}
        WHERE committed_at BETWEEN timestamp({start_date}) AND timestamp({end_date})
        ORDER BY committed_at DESC, sha
    """


def _contributor_report(pattern: str) -> str:
    contributors_query = f"SELECT id, login FROM {{contributors}} WHERE {matches_pattern('login', pattern)}"
    return f"""
        SELECT login, total_commits, months_active, first_commit, latest_commit,
               {ratio("total_commits", "months_active")} AS avg_commits_per_month
        FROM (
            SELECT login, count(*) AS total_commits, count(DISTINCT {_MONTH}) AS months_active,
                   min(committed_at) AS first_commit, max(committed_at) AS latest_commit
            FROM {{commits}} JOIN ({contributors_query}) ON contributor_id = id
            GROUP BY id, login
        )
    """


# LIMIT cannot take a function parameter, and Spark optimizes a row number filter into a top-k only up to
# 1000 rows. Take the top n within each of 64 salt buckets first to bound the input to the single ranking task.
_TOP_N_PREDICATE = (
    "n IS NULL OR place <= if(n < 0, raise_error('n must not be negative'), n)"
)
_TOP_N_CONTRIBUTORS = f"""
    WITH lanes AS (
        SELECT *, row_number() OVER (PARTITION BY pmod(hash(login), 64) ORDER BY total_commits DESC, login) AS place
        FROM ({_CONTRIBUTOR_TOTALS})
    ), ranked AS (
        SELECT * EXCEPT (place), row_number() OVER (ORDER BY total_commits DESC, login) AS place
        FROM lanes WHERE {_TOP_N_PREDICATE}
    )
    SELECT login, total_commits, first_commit, latest_commit FROM ranked WHERE {_TOP_N_PREDICATE}
    ORDER BY total_commits DESC, login
"""

REPORTS = {
    "get_top_contributors(n INT DEFAULT 10)": _TOP_N_CONTRIBUTORS,
    "get_commits_in_range(start_date DATE, end_date DATE)": _commits_in_range(
        "start_date", "end_date"
    ),
    "get_contributor_report(p_login STRING)": _contributor_report("p_login"),
}


def register_sql(spark: SparkSession) -> None:
    """Register the views and reports as temporary views and table functions over the session's named tables.

    They are not materialized and resolve their tables on every use. Calling this again replaces them.
    """
    table_names = {
        name: name for name in ("repositories", "contributors", "commits", "languages")
    }
    for view, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query.format(**table_names)}"
        )
    for report, query in REPORTS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {report} RETURNS TABLE RETURN {query.format(**table_names)}"
        )


def top_contributors(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each contributor's commit count, first and latest commit, and share of all attributed commits."""
    return commits.sparkSession.sql(
        TOP_CONTRIBUTORS, contributors=contributors, commits=commits
    )


def monthly_commits(commits: DataFrame) -> DataFrame:
    """Count commits and distinct contributors for each month with commits, latest first."""
    return commits.sparkSession.sql(MONTHLY_COMMITS, commits=commits)


def language_breakdown(languages: DataFrame) -> DataFrame:
    """Return each language row's share of total bytes. A language appears once per repository that uses it."""
    return languages.sparkSession.sql(LANGUAGE_BREAKDOWN, languages=languages)


def contributor_activity(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each contributor's monthly commit counts with a running total, excluding undated commits."""
    return commits.sparkSession.sql(
        CONTRIBUTOR_ACTIVITY, contributors=contributors, commits=commits
    )


def repo_summary(repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each repository's attributes, commit and contributor totals, and first and latest commit."""
    return commits.sparkSession.sql(
        REPO_SUMMARY, repositories=repositories, commits=commits
    )


def get_top_contributors(
    contributors: DataFrame, commits: DataFrame, n: int | None = 10
) -> DataFrame:
    """Return the top `n` contributors by commit count, breaking ties by login. Return all if `n` is None."""
    if n is not None and n < 0:
        raise ValueError("n must not be negative")
    totals = commits.sparkSession.sql(
        _CONTRIBUTOR_TOTALS, contributors=contributors, commits=commits
    )
    ranked = totals.drop("profile_url").orderBy(desc("total_commits"), "login")
    return ranked if n is None else ranked.limit(n)


def get_commits_in_range(
    commits: DataFrame, start_date: TimestampLike | None, end_date: TimestampLike | None
) -> DataFrame:
    """Return the author and message of each commit between two dates, newest first.

    Both bounds are truncated to midnight, so commits after 00:00:00 on `end_date` are excluded.
    """
    query = _commits_in_range(
        f"date({timestamp_literal(start_date)})", f"date({timestamp_literal(end_date)})"
    )
    return commits.sparkSession.sql(query, commits=commits)


def get_contributor_report(
    contributors: DataFrame, commits: DataFrame, pattern: str
) -> DataFrame:
    """Return totals, active months and average commits per active month for each login matching a LIKE pattern."""
    return commits.sparkSession.sql(
        _contributor_report(":pattern"),
        {"pattern": pattern},
        contributors=contributors,
        commits=commits,
    )
