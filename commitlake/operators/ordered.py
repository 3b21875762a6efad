"""Order-dependent calculations over groups of any size.

A window function sorts each group in a single task. That works for bounded groups, such as the
months of a repository. These operators handle unbounded or skewed groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from commitlake.sources.scratch import materialize

# Maximum group size to process in a single window partition.
ROWS_PER_WINDOW = 50_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def top_per_group(rows: DataFrame, key: Sequence[str], order: str, n: int) -> DataFrame:
    """Return the top `n` rows per group by an ORDER BY clause, with a 1-based `rank` column.

    For n up to 1000, each task shuffles only its local top n rows per group.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order}) AS rank"
    )
    return rows.selectExpr("*", rank_expr).filter(f"rank <= {n:d}")


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number by the ascending `order` expressions, computed in parallel.

    Each task sorts and numbers one range partition. Only the partition row counts are collected.
    """
    sort_keys = [expr(expression) for expression in order]
    # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
    position_exprs = (
        "spark_partition_id() AS slice",
        f"monotonically_increasing_id() % {2**33} AS place_in_slice",
    )
    indexed_df = materialize(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("*", *position_exprs)
    )
    row_counts = dict(indexed_df.groupBy("slice").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    offsets_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    return indexed_df.selectExpr(
        *rows.columns, f"{offsets_sql}[slice] + place_in_slice AS {name}"
    )


def slice_hot_keys(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a range partition id, `slice`, for `with_running_columns` if any key is too large for one window.

    Range boundaries are sampled, so the result is materialized to give every consumer the same slices.
    """
    if rows.groupBy(*key).count().filter(f"count > {ROWS_PER_WINDOW}").isEmpty():
        return rows
    return materialize(
        rows.repartitionByRange(*key, *order).selectExpr(
            "*", "spark_partition_id() AS slice"
        )
    )


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates for a column computed by `with_running_columns`.

    `within` is the window expression within one slice, `carried` is the value carried over from
    other slices, and `combined` merges the two.
    """

    within: str
    carried: str
    combined: str


def sum_before(value: str) -> RunningAggregate:
    """Build a running sum over the key's preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        f"nvl(sum({value}) OVER ({{rows}} {_PRECEDING_ROWS_FRAME}), 0)",
        f"sum(sum({value})) OVER ({{slices}} {_PRECEDING_ROWS_FRAME})",
        "{within} + nvl({carried}, 0)",
    )


def max_so_far(value: str) -> RunningAggregate:
    """Build a running maximum per key, including the current row."""
    return RunningAggregate(
        f"max({value}) OVER ({{rows}})",
        f"max(max({value})) OVER ({{slices}} {_PRECEDING_ROWS_FRAME})",
        "greatest({within}, {carried})",
    )


def previous(value: str) -> RunningAggregate:
    """Build a lag that returns the key's previous non-null value."""
    return _nearest_non_null(value, "lag", "max_by")


def following(value: str) -> RunningAggregate:
    """Build a lead that returns the key's next non-null value."""
    return _nearest_non_null(value, "lead", "min_by")


def _nearest_non_null(value: str, offset_func: str, agg_func: str) -> RunningAggregate:
    boundary_expr = (
        f"{agg_func}({value}, if(({value}) IS NULL, NULL, struct({{order}})))"
    )
    return RunningAggregate(
        f"{offset_func}({value}) IGNORE NULLS OVER ({{rows}})",
        f"{offset_func}({boundary_expr}) IGNORE NULLS OVER ({{slices}})",
        "nvl({within}, {carried})",
    )


def with_running_columns(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running `columns` per non-null key. Rows must be unique by `key` and the `order` columns.

    If the input has a `slice` column, which must be non-decreasing in that order, no task has to
    process an entire key. One window runs within each slice. A second runs over one aggregated row
    per slice to carry values across slice boundaries.
    """
    is_sliced = "slice" in rows.columns
    window_key = [*key, "slice"] if is_sliced else key
    window_specs = {
        "order": ", ".join(order),
        "rows": f"PARTITION BY {', '.join(window_key)} ORDER BY {', '.join(order)}",
        "slices": f"PARTITION BY {', '.join(key)} ORDER BY slice",
    }
    within_exprs = []
    carried_exprs = []
    combined_exprs = []
    for name, aggregate in columns.items():
        within_exprs.append(f"{aggregate.within.format(**window_specs)} AS {name}")
        carried_exprs.append(
            f"{aggregate.carried.format(**window_specs)} AS {name}_carried"
        )
        combined_exprs.append(
            f"{aggregate.combined.format(within=name, carried=f'{name}_carried')} AS {name}"
        )

    windowed_df = rows.selectExpr("*", *within_exprs)
    if not is_sliced:
        return windowed_df
    carried_df = rows.groupBy(window_key).agg(*map(expr, carried_exprs))
    non_null_carried_df = carried_df.filter(
        " OR ".join(f"{name}_carried IS NOT NULL" for name in columns)
    )
    return windowed_df.join(non_null_carried_df, window_key, "left").selectExpr(
        *rows.columns, *combined_exprs
    )


def number_consecutive_runs(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add `spell`, a 1-based number per key for each run of consecutive equal `values` (gaps and islands).

    Also adds `previous`, a struct of the previous row's `values`, and `following`, a struct of the
    next row's `order` columns. Comparisons are null-safe.
    """
    values_struct = f"struct({', '.join(values)})"
    flagged_df = with_running_columns(
        slice_hot_keys(rows, key, order),
        key,
        order,
        previous=previous(values_struct),
        following=following(f"struct({', '.join(order)})"),
    ).selectExpr("*", f"int(NOT (previous <=> {values_struct})) AS starts")
    run_counts_df = with_running_columns(
        flagged_df, key, order, earlier_starts=sum_before("starts")
    )
    return run_counts_df.selectExpr(
        *rows.columns, "previous", "following", "earlier_starts + starts AS spell"
    )
