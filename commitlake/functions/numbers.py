"""Exact ratios for reports, as decimal(20,2) rounded half up; null if the denominator is 0.

These use integer division because floating-point and limited-scale decimal division both round
some ties incorrectly: 201 of 20000 is 1.01 percent, not 1.00.
"""


def ratio(count: str, total: str, times: int = 1) -> str:
    """Compute `times * count / total` for row counts."""
    hundredths = (
        f"(({count}) * {times * 200}L + ({total})) div nullif(2 * ({total}), 0)"
    )
    return f"cast(cast({hundredths} AS decimal(18,0)) * 0.01 AS decimal(20,2))"


def percentage(count: str, total: str) -> str:
    """Express a row count as a percentage of `total`."""
    return ratio(count, total, times=100)


def wide_percentage(amount: str, total: str) -> str:
    """Compute a percentage for amounts such as bytes, which may be negative or span the full bigint range."""
    thousandths = f"cast({amount} AS decimal(30,0)) * 100000 div nullif({total}, 0)"
    return f"cast(round(({thousandths}) * 0.001, 2) AS decimal(20,2))"


def wide_sum(amount: str) -> str:
    """Sum a bigint column as a decimal to avoid overflow."""
    return f"sum(cast({amount} AS decimal(20,0)))"
