"""Gap filling within each series.

Fills never cross series: every window is partitioned by the series keys and ordered
by time. Backward fill runs as a forward fill over the reversed order, a running frame,
instead of a frame from the current row to the end, which Spark evaluates in quadratic
time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.numeric import finite_or_zero
from weekcast.spec import DEFAULT_SPEC, PanelSpec


def _past(spec: PanelSpec, descending: bool = False):
    order = F.col(spec.time).desc() if descending else F.col(spec.time)
    return Window.partitionBy(*spec.keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def ffill_expr(c: str, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """The value if present, else the latest earlier non-NULL value of the series."""
    return F.last(F.col(c), ignorenulls=True).over(_past(spec))


def bfill_expr(c: str, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """The value if present, else the earliest later non-NULL value of the series."""
    return F.last(F.col(c), ignorenulls=True).over(_past(spec, descending=True))


def forward_fill(df: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Carry the last known value forward; leading gaps stay NULL."""
    return df.withColumns({c: ffill_expr(c, spec) for c in cols})


def fill_both_ways(
    df: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT_SPEC, final: float | None = 0.0
) -> DataFrame:
    """Forward fill, then backward fill, then (optionally) a constant."""
    exprs = {}
    for c in cols:
        parts = [ffill_expr(c, spec), bfill_expr(c, spec)]
        if final is not None:
            parts.append(F.lit(float(final)))
        exprs[c] = F.coalesce(*parts)
    return df.withColumns(exprs)


def training_medians(
    df: DataFrame, cols: Sequence[str], train: Column, spec: PanelSpec = DEFAULT_SPEC, suffix: str = "_median"
) -> DataFrame:
    """Exact median (mean of the two middle values) of each column over training rows."""
    return df.where(train).groupBy(*spec.keys).agg(*[F.median(c).alias(c + suffix) for c in cols])


def impute_median(
    df: DataFrame,
    cols: Sequence[str],
    train: Column,
    spec: PanelSpec = DEFAULT_SPEC,
    final: float | None = 0.0,
    keep_stats: bool = False,
) -> DataFrame:
    """Fill remaining NULLs with the series' training median, then ``final``.

    The statistics come only from rows where ``train`` holds and are joined back on the
    series key, so later rows never influence them.
    """
    stats = training_medians(df, cols, train, spec)
    out = df.join(stats, list(spec.keys), "left")
    exprs = {}
    for c in cols:
        parts = [F.col(c), F.col(c + "_median")]
        if final is not None:
            parts.append(F.lit(float(final)))
        exprs[c] = F.coalesce(*parts)
    out = out.withColumns(exprs)
    return out if keep_stats else out.drop(*[c + "_median" for c in cols])


def replace_non_finite(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """NULL, NaN and infinities become a constant."""
    return df.withColumns({c: finite_or_zero(c, value) for c in cols})


def fill_warmup(df: DataFrame, col: str, keys: Sequence[str], order: str, flag: str | None = None) -> DataFrame:
    """Missing values take the series' first available value (in ``order``)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first(F.col(col), ignorenulls=True).over(w)
    out = df.withColumn("_first", first)
    if flag:
        out = out.withColumn(flag, F.col(col).isNull() & F.col("_first").isNotNull())
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_first"))).drop("_first")
