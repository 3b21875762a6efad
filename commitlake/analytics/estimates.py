"""Approximate aggregations using mergeable, bounded-size sketches, where exact results would need a full shuffle.

Each scan task produces one sketch per group. Sketches are merged in two stages, first within
salt buckets and then across them, so that no single task has to read every partial sketch.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_agg, hll_union_agg

from commitlake.functions.dates import month_number, month_start, seconds_between
from commitlake.functions.text import normalize_email
from commitlake.operators.joins import union_all

_SALT_EXPR = "spark_partition_id() % 256 AS lane"

# HyperLogLog with 2^14 buckets has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size is exact up to that many values, with a rank error of about 0.1% beyond that.
QUANTILE_SKETCH_SIZE = 4096
LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def monthly_sketches(commits: DataFrame) -> DataFrame:
    """Return the commit count and a HyperLogLog sketch of contributors per month, excluding undated commits."""
    return (
        commits.filter("committed_at IS NOT NULL")
        .selectExpr(
            f"{month_number('committed_at')} AS month", "contributor_id", _SALT_EXPR
        )
        .groupBy("month", "lane")
        .agg(
            count("*").alias("commit_count"),
            hll_sketch_agg("contributor_id", DISTINCT_SKETCH_BITS).alias(
                "contributors"
            ),
        )
        .groupBy(expr(f"{month_start('month')} AS month"))
        .agg(
            F.sum("commit_count").alias("commit_count"),
            hll_union_agg("contributors").alias("contributors"),
        )
    )


def active_contributors(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into commit counts and estimated distinct contributors by month, year and overall."""
    measures = [
        expr("nvl(sum(commit_count), 0) AS commit_count"),
        expr(
            "hll_sketch_estimate(hll_union_agg(contributors)) AS contributors_estimate"
        ),
    ]
    periods_expr = "stack(2, 'month', date_format(month, 'yyyy-MM'), 'year', date_format(month, 'yyyy'))"
    per_period = sketches.selectExpr("*", f"{periods_expr} AS (level, period)").groupBy(
        "level", "period"
    )
    overall = sketches.agg(expr("'all' AS level"), expr("'all' AS period"), *measures)
    return union_all([per_period.agg(*measures), overall])


def ingest_lag(
    commits: DataFrame, quantiles: Mapping[str, float] = LAG_QUANTILES
) -> DataFrame:
    """Estimate quantiles of commit-to-ingestion lag in seconds, per repository and overall (null repo_id)."""
    return (
        commits.filter("committed_at IS NOT NULL AND inserted_at IS NOT NULL")
        .selectExpr(
            "repo_id",
            f"{seconds_between('committed_at', 'inserted_at')} AS lag",
            _SALT_EXPR,
        )
        .groupingSets([["repo_id", "lane"], ["lane"]], "repo_id", "lane")
        .agg(expr(f"kll_sketch_agg_bigint(lag, {QUANTILE_SKETCH_SIZE}) AS lags"))
        .groupBy("repo_id")
        .agg(expr(f"kll_merge_agg_bigint(lags, {QUANTILE_SKETCH_SIZE}) AS lags"))
        .selectExpr(
            "repo_id",
            "kll_sketch_get_n_bigint(lags) AS commit_count",
            *(
                f"kll_sketch_get_quantile_bigint(lags, {q}D) AS {name}"
                for name, q in quantiles.items()
            ),
        )
    )


def frequent_authors(commits: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Return the author emails that account for at least 1 / `threshold_divisor` of the commits with an email.

    The frequent-items sketch tracks 16 * `threshold_divisor` emails. It never undercounts, and
    overcounts by at most a quarter of the threshold, so no heavy hitter is missed.
    """
    max_items = 16 * threshold_divisor
    return (
        commits.selectExpr(f"{normalize_email('author_email')} AS address", _SALT_EXPR)
        .filter("address IS NOT NULL")
        .groupBy("lane")
        .agg(
            expr("count(*) AS commits"),
            expr(f"approx_top_k_accumulate(address, {max_items}) AS sketch"),
        )
        .groupBy(expr("true AS all_lanes"))
        .agg(
            expr("sum(commits) AS total_commits"),
            expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * threshold_divisor})) AS (address, commits_estimate)",
            "total_commits",
        )
        .filter(f"commits_estimate * {threshold_divisor} >= total_commits")
    )
