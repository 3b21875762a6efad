"""Time-series analytics on commit activity.

Commits are pre-aggregated to one row per key and day or month. The size of each window partition
is therefore bounded by the date range, regardless of how many commits its key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_from_unix_date, expr

from commitlake.functions.dates import month_number, month_start
from commitlake.functions.numbers import percentage, ratio

_MONTH = f"{month_number('committed_at')} AS month"


def repo_activity_trend(commits: DataFrame) -> DataFrame:
    """Return gap-filled monthly commits per repository, with monthly change, 3-month moving average and running total.

    Most months are empty, so the window runs over active months only. Each row carries its trailing
    three monthly counts and is then exploded into that month and the empty months that follow it.
    """
    window = "OVER (PARTITION BY repo_id ORDER BY month)"

    def build_lag_expr(month: str) -> str:
        terms = (
            f"if(lag(month, {offset}) {window} = {month}, lag(commits, {offset}) {window}, 0)"
            for offset in (1, 2)
        )
        return " + ".join(terms)

    return (
        commits.filter("committed_at IS NOT NULL")
        .groupBy("repo_id", expr(_MONTH))
        .agg(count("*").alias("commits"))
        .selectExpr(
            "repo_id",
            "month",
            f"array({build_lag_expr('month - 2')}, {build_lag_expr('month - 1')}, commits) AS recent",
            f"month - min(month) {window} AS age",
            f"nvl(lead(month) {window} - month - 1, 0) AS empty_months",
            f"sum(commits) {window} AS running_total",
        )
        .selectExpr("*", "explode(sequence(0, empty_months)) AS step")
        .selectExpr(
            "*",
            *(
                f"nvl(get(recent, step + {2 - offset}), 0) AS ago_{offset}"
                for offset in range(3)
            ),
        )
        .selectExpr(
            "repo_id",
            f"{month_start('month + step')} AS month",
            "ago_0 AS commit_count",
            "if(age + step = 0, NULL, ago_0 - ago_1) AS month_change",
            f"{ratio('ago_0 + ago_1 + ago_2', 'least(age + step + 1, 3)')} AS moving_average",
            "running_total",
        )
    )


def contributor_retention(commits: DataFrame) -> DataFrame:
    """Return monthly retention for each cohort of contributors, grouped by first active month."""
    return (
        _active_months(commits, "contributor_id")
        .selectExpr("month", "min(month) OVER (PARTITION BY contributor_id) AS cohort")
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_contributors"))
        # All members are active in the cohort's first month, so the maximum count is the cohort size.
        .selectExpr(
            "*", "max(active_contributors) OVER (PARTITION BY cohort) AS cohort_size"
        )
        .selectExpr(
            f"{month_start('cohort')} AS cohort_month",
            "month - cohort AS months_since",
            "cohort_size",
            "active_contributors",
            f"{percentage('active_contributors', 'cohort_size')} AS retention_percentage",
        )
    )


def contributor_flow(commits: DataFrame) -> DataFrame:
    """Count each repository's new, retained, returning and lapsed contributors per month."""
    window = "PARTITION BY repo_id, contributor_id ORDER BY month"
    status_expr = "CASE WHEN before IS NULL THEN 'new' WHEN before = month - 1 THEN 'retained' ELSE 'returning' END"
    lapsed_expr = "if(after = month + 1, NULL, 'lapsed')"
    statuses = ("new", "retained", "returning", "lapsed")
    return (
        _active_months(commits, "repo_id", "contributor_id")
        .selectExpr(
            "*",
            f"lag(month) OVER ({window}) AS before",
            f"lead(month) OVER ({window}) AS after",
        )
        .selectExpr(
            "repo_id",
            f"stack(2, month, {status_expr}, month + 1, {lapsed_expr}) AS (month, move)",
        )
        .filter("move IS NOT NULL")
        .groupBy("repo_id", "month")
        .agg(
            *(
                expr(f"count_if(move = '{status}') AS {status}_count")
                for status in statuses
            )
        )
        .withColumn("month", expr(month_start("month")))
    )


def contributor_streaks(commits: DataFrame) -> DataFrame:
    """Return each contributor's longest streak of consecutive active months and longest gap between streaks."""
    window = "PARTITION BY contributor_id ORDER BY month"
    streaks = (
        _active_months(commits, "contributor_id")
        # Gaps and islands: month minus row number is constant within a streak.
        .selectExpr(
            "*",
            f"month - row_number() OVER ({window}) AS streak",
            f"nvl(month - lag(month) OVER ({window}) - 1, 0) AS pause",
        )
        .groupBy("contributor_id", "streak")
        .agg(
            count("*").alias("months"),
            F.min("month").alias("start"),
            F.max("pause").alias("pause"),
        )
    )
    return streaks.groupBy("contributor_id").agg(
        expr("int(sum(months)) AS months_active"),
        expr("int(count(*)) AS streaks"),
        expr("int(max(months)) AS longest_streak"),
        expr(
            f"{month_start('max_by(start, struct(months, -start))')} AS longest_start"
        ),
        expr("max(pause) AS longest_pause"),
    )


def rolling_active_contributors(
    commits: DataFrame, window_sizes: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Count distinct contributors over the trailing `window_sizes` days, per repository and day with commits.

    Contributor sets are never materialized. For each window size, a contributor emits +1 on their
    first commit after that many days of inactivity, and -1 once they have been inactive that long
    again. The exact distinct count is the running sum of these deltas.
    """
    window = "PARTITION BY repo_id, contributor_id ORDER BY day"
    daily_activity = (
        commits.filter("committed_at IS NOT NULL")
        .groupBy(
            "repo_id", "contributor_id", expr("unix_date(date(committed_at)) AS day")
        )
        .agg(count("*").alias("commit_count"))
        .selectExpr(
            "*",
            f"day - lag(day) OVER ({window}) AS silence_before",
            f"lead(day) OVER ({window}) - day AS silence_after",
        )
    )
    # Each active day emits one row with its commit count and +1 deltas, plus a later-dated row for each -1 delta.
    delta_columns = [f"change_{size}" for size in window_sizes]
    entry_deltas = (
        f"if(contributor_id IS NULL OR silence_before <= {size}, 0, 1)"
        for size in window_sizes
    )
    events = [f"day, commit_count, {', '.join(entry_deltas)}"]
    for size in window_sizes:
        exit_day = (
            f"if(contributor_id IS NULL OR silence_after <= {size}, NULL, day + {size})"
        )
        events.append(
            f"{exit_day}, 0L, {', '.join('-1' if other_size == size else '0' for other_size in window_sizes)}"
        )
    running_window = "OVER (PARTITION BY repo_id ORDER BY day ROWS UNBOUNDED PRECEDING)"
    stack_expr = f"stack({len(events)}, {', '.join(events)}) AS (day, commit_count, {', '.join(delta_columns)})"
    return (
        daily_activity.selectExpr("repo_id", stack_expr)
        .filter("day IS NOT NULL")
        .groupBy("repo_id", "day")
        .agg(
            *(
                expr(f"sum({column}) AS {column}")
                for column in ("commit_count", *delta_columns)
            )
        )
        .selectExpr(
            "repo_id",
            "day",
            "commit_count",
            *(f"sum(change_{n}) {running_window} AS active_{n}d" for n in window_sizes),
        )
        .filter("commit_count > 0")
        .withColumn("day", date_from_unix_date("day"))
    )


def _active_months(commits: DataFrame, *key_columns: str) -> DataFrame:
    dated_commits = commits.filter(
        "contributor_id IS NOT NULL AND committed_at IS NOT NULL"
    )
    return dated_commits.selectExpr(*key_columns, _MONTH).distinct()
