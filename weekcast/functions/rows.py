"""Expressions across the columns of one row: row statistics and pairwise products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_stats(cols: Sequence[str]) -> dict[str, Column]:
    """Count, mean and sample deviation of the non-NULL values among ``cols``."""
    arr = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)
    mean = F.when(n > 0, total / n)
    ss = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    std = F.when(n > 1, F.sqrt(ss / (n - 1)))
    return {"n": n, "mean": mean, "std": std}


def cross_products(a_cols: Sequence[str], b_cols: Sequence[str], prefix: str = "interact_") -> dict[str, Column]:
    """Product of every column of ``a_cols`` with every column of ``b_cols``."""
    return {f"{prefix}{a}_{b}": F.col(a) * F.col(b) for a in a_cols for b in b_cols}
