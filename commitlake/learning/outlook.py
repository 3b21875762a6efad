"""Churn prediction and commit forecasts for the six months after a cutoff, trained on earlier periods.

The same features are computed at the cutoff and at earlier snapshots whose labels are known
by the cutoff. Commits after the cutoff only populate the ground-truth columns used for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from commitlake.functions.dates import timestamp_literal, month_number
from commitlake.learning.models import with_prediction, with_probability
from commitlake.sources.scratch import materialize

HORIZON_MONTHS = 6
# Offsets of the training snapshots, in months before the cutoff.
SNAPSHOT_OFFSET_MONTHS = (6, 12, 18)
# Lookback windows for the commit count features, in months.
LOOKBACK_MONTHS = (1, 3, 6, 12, 24)


def contributor_churn(commits: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of no commits in the next six months for contributors active in the year before the cutoff."""
    snapshots = _build_feature_snapshots(commits, "contributor_id", cutoff).filter(
        "active_last_year"
    )
    labelled = snapshots.selectExpr("*", "double(next_commits = 0) AS label")
    scored = with_probability(
        labelled.filter("vantage = 0"),
        labelled.filter("vantage > 0"),
        "churn_score",
        0.01,
    )
    return scored.selectExpr(
        "contributor_id", "churn_score", "next_commits = 0 AS churned"
    )


def repository_forecast(commits: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each repository's commit count for the six months after the cutoff, fitting on a log scale.

    Falls back to the previous six months' count if there is no training data.
    """
    labelled = _build_feature_snapshots(commits, "repo_id", cutoff).selectExpr(
        "*", "log1p(next_commits) AS label"
    )
    scored = with_prediction(
        labelled.filter("vantage = 0"),
        labelled.filter("vantage > 0"),
        "estimate",
        0.001,
    )
    return scored.selectExpr(
        "repo_id",
        "previous_commits",
        "next_commits AS actual_commits",
        "greatest(nvl(expm1(estimate), previous_commits), 0D) AS forecast_commits",
    )


def _build_feature_snapshots(commits: DataFrame, key: str, cutoff: date) -> DataFrame:
    """Compute features and outcomes for keys with prior commits, at the cutoff (`vantage` 0) and each snapshot offset."""
    if cutoff.day != 1:
        raise ValueError("the cutoff must be the first day of a month")
    age_expr = f"{month_number(timestamp_literal(cutoff))} - {month_number('committed_at')} AS age"

    def sum_commits_between(min_age: int, max_age: int) -> str:
        return f"sum(if(age BETWEEN {min_age} AND {max_age}, commits, 0))"

    features = [
        *(f"log1p({sum_commits_between(1, months)})" for months in LOOKBACK_MONTHS),
        *(f"count_if(age BETWEEN 1 AND {months})" for months in (6, 12)),
        "log1p(sum(if(age >= 1, commits, 0)))",
        "ln(min(if(age >= 1, age, NULL)))",
        "ln(max(age))",
    ]
    return materialize(
        commits.filter(f"{key} IS NOT NULL AND committed_at IS NOT NULL")
        .groupBy(key, expr(age_expr))
        .agg(count("*").alias("commits"))
        .withColumn("vantage", explode(lit([0, *SNAPSHOT_OFFSET_MONTHS])))
        .withColumn("age", expr("age - vantage"))
        .groupBy(key, "vantage")
        .agg(
            expr(f"array({', '.join(features)}) AS features"),
            expr(f"{sum_commits_between(1, HORIZON_MONTHS)} AS previous_commits"),
            expr(f"{sum_commits_between(1 - HORIZON_MONTHS, 0)} AS next_commits"),
            expr(f"{sum_commits_between(1, 12)} > 0 AS active_last_year"),
            expr("max(age) >= 1 AS has_past"),
        )
        .filter("has_past")
        .sortWithinPartitions(key, "vantage")
    )
