"""Keyed merges implemented as aggregations, equivalent to applying rows sequentially.

Partial aggregation combines rows before the shuffle, so each task emits only one row per key,
even for heavily skewed keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from commitlake.operators.joins import fits_broadcast, semi_join_batch, union_all
from commitlake.sources.scratch import materialize

# Number of hash buckets used to generate surrogate ids, each with an independent sequence.
ID_BUCKETS = 4096


@dataclass(frozen=True)
class MergeRule:
    """Rule for merging rows that share the same `key`.

    Rows are applied in ascending `order`. The `frozen` columns keep the first row's values, and all
    other columns take the last row's values, including nulls. The existing row sorts first, unless
    the target table also has the `order` columns.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    frozen: Sequence[str] = ()


def upsert(target_df: DataFrame, batch_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Upsert a batch into the target table in a single shuffle and return the merged table."""
    order = [*rule.order, "is_incoming"]
    update_columns = [
        column
        for column in target_df.columns
        if column not in (*rule.key, *rule.frozen)
    ]
    aggregates = {"latest": _aggregate_by_order("max_by", update_columns, order)}
    if rule.frozen:
        aggregates["earliest"] = _aggregate_by_order("min_by", rule.frozen, order)
    return (
        union_all(
            [
                target_df.selectExpr("*", "false AS is_incoming"),
                batch_df.selectExpr("*", "true AS is_incoming"),
            ]
        )
        .groupBy(*rule.key)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .selectExpr(*rule.key, *(f"{name}.*" for name in aggregates))
        .selectExpr(*target_df.columns)
    )


def upsert_with_changes(
    target_df: DataFrame, batch_df: DataFrame, rule: MergeRule
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `upsert` result and the rows affected by the batch (None if any row may be affected).

    When a small batch is merged into a large table, the unaffected rows are not shuffled.
    """
    if fits_broadcast(target_df) or not fits_broadcast(batch_df.selectExpr(*rule.key)):
        return upsert(target_df, batch_df, rule), None
    upserted_df = materialize(
        upsert(semi_join_batch(target_df, batch_df, rule.key), batch_df, rule)
    )
    return (
        target_df.join(upserted_df, list(rule.key), "left_anti")
        .unionByName(upserted_df)
        .select(target_df.columns),
        upserted_df,
    )


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key, ordered by the `order` expressions with nulls first."""
    return _one_per_key(df, key, order, "min_by")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, ordered by the `order` expressions with nulls first."""
    return _one_per_key(df, key, order, "max_by")


def assign_surrogate_ids(
    df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Assign each row an `id` greater than every id in `target_df`. Rows must be unique by `key`.

    Rows are hashed into buckets whose sequences increment by `ID_BUCKETS`. Unlike plain hashes, the
    ids cannot collide. They are also deterministic across task retries.
    """
    key_sql = ", ".join(key)
    bucket = f"pmod(xxhash64({key_sql}), {ID_BUCKETS})"
    offset = f"(row_number() OVER (PARTITION BY {bucket} ORDER BY {key_sql}) - 1L) * {ID_BUCKETS} + {bucket}"
    next_id = target_df.selectExpr("nvl(max(id), 0) + 1").scalar()
    return df.withColumn("id", next_id + expr(offset))


def _one_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    return (
        df.groupBy(*key)
        .agg(_aggregate_by_order(agg_func, value_columns, order).alias("picked"))
        .selectExpr(*key, "picked.*")
    )


def _aggregate_by_order(
    agg_func: str, columns: Sequence[str], order: Sequence[str]
) -> Column:
    return expr(f"{agg_func}(struct({', '.join(columns)}), struct({', '.join(order)}))")
