"""Join and union helpers. A side is broadcast only if Spark's size estimate or a row count shows it is small."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from commitlake.session import get_shuffle_partitions
from commitlake.sources.scratch import materialize, materialize_with_metric

# A million rows of one or two numeric columns produce a hash table of a few tens of MB.
BROADCAST_ROWS = 1_000_000


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its key and would be joined in place, with the whole hot
    key in one task. Rewriting the key as `greatest(key, key)` hides that partitioning from the planner.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    return df.join(
        agg_df.withColumns(
            {name: expr(f"greatest({name}, {name})") for name in key_cols}
        ),
        key_cols,
        how,
    )


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Inner join on `key_cols`. Keys with more than `rows_per_salt` rows in `right_df` may be salted across tasks.

    Spark sizes join tasks by their input, so it misses skew where few input rows produce many output rows.
    Left rows are replicated per salt, so a key is split only as far as its output exceeds one task's share.
    """
    n_partitions = get_shuffle_partitions(left_df.sparkSession)
    salted_key = [*key_cols, "part"]
    hot_keys = (
        right_df.groupBy(*key_cols)
        .agg(expr("count(*) AS members"))
        .filter(f"members > {rows_per_salt:d}")
    )
    left_counts = left_df.groupBy(*key_cols).agg(expr("double(count(*)) AS askers"))
    key_counts, total_pairs = materialize_with_metric(
        hot_keys.join(left_counts, list(key_cols)), "sum(askers * members)"
    )
    salt_count_expr = f"least(ceil(members / {rows_per_salt:d}), ceil(askers * members / {total_pairs or 1}D * {n_partitions})) AS parts"
    salt_counts = materialize(
        key_counts.selectExpr(*key_cols, salt_count_expr).filter("parts > 1")
    )
    left_df, right_with_counts = (
        join_aggregate(side, salt_counts, key_cols, "left")
        for side in (left_df, right_df)
    )
    replicated_left = left_df.withColumn(
        "part", expr("explode(sequence(0, nvl(parts, 1) - 1))")
    )
    salted_right = right_with_counts.withColumn(
        "part", pmod(xxhash64(*right_df.columns), expr("nvl(parts, 1)"))
    )
    left, right = (
        side.drop("parts").repartition(n_partitions, *salted_key)
        for side in (replicated_left, salted_right)
    )
    return left.join(right, salted_key).drop("part")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise a DataFrame of a few fixed-width columns and add a broadcast hint if it has at most `max_rows` rows.

    Joins fall back to a shuffle if it is larger or if broadcast joins are disabled in the session.
    """
    materialized = materialize(df)
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        materialized
        if broadcast_disabled or materialized.count() > max_rows
        else broadcast(materialized)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df`, based on file sizes, is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def semi_join_batch(
    table: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key occurs in `batch`. Either side may be skewed.

    The keys of a small batch are broadcast, so the table is scanned but not shuffled.
    """
    batch_keys = batch.selectExpr(*key_cols)
    if fits_broadcast(batch_keys):
        return table.join(batch_keys, list(key_cols), "left_semi")
    return join_aggregate(table, batch_keys.distinct(), key_cols, "left_semi")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, *keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the `table` rows that match `batch` on any of `keys`, each at most once per key.

    If the batch is small and the table is large, the batch's key hashes are broadcast to filter the
    scan, which reduces the size of the next shuffle. Otherwise the table is returned unfiltered.
    """
    hash_exprs = [f"xxhash64({', '.join(key_cols)})" for key_cols in keys]
    if fits_broadcast(table) or not fits_broadcast(batch.selectExpr(hash_exprs[0])):
        return table
    return union_all(
        table.join(
            batch.selectExpr(f"{hash_expr} AS key_hash"),
            expr(f"{hash_expr} = key_hash"),
            "left_semi",
        )
        for hash_expr in hash_exprs
    )


def filter_new_rows(
    batch: DataFrame, table: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `table`, which is assumed to be unique on that key.

    An anti join cannot broadcast its left side, so without prefiltering even a tiny batch would
    shuffle all of the table's keys.
    """
    return batch.join(
        prefilter_by_keys(table.selectExpr(*key_cols), batch, key_cols),
        list(key_cols),
        "left_anti",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
