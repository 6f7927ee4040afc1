"""Row-based window features per series: lags, differences, rolling statistics, smoothing.

Frames count rows, not elapsed weeks, so a missing week shifts them. All expressions of
one stage should be added in a single ``select``/``withColumns`` so Spark plans one
exchange, one sort and one window node for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.numeric import clip
from weekcast.spec import DEFAULT_SPEC, PanelSpec


def series_window(spec: PanelSpec = DEFAULT_SPEC):
    return Window.partitionBy(*spec.keys).orderBy(spec.time)


def trail(n: int, spec: PanelSpec = DEFAULT_SPEC):
    """The current row and up to ``n - 1`` earlier rows."""
    return series_window(spec).rowsBetween(1 - n, 0)


def lag_expr(c: str, k: int, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    return F.lag(F.col(c), k).over(series_window(spec))


def lag_features(df: DataFrame, cols: Sequence[str], lags: Sequence[int], spec: PanelSpec = DEFAULT_SPEC,
                 fill: float | None = None) -> DataFrame:
    """``{c}_lag_{k}`` = value k rows earlier in the same series."""
    exprs = {}
    for c in cols:
        for k in lags:
            e = lag_expr(c, int(k), spec)
            exprs[f"{c}_lag_{k}"] = F.coalesce(e, F.lit(float(fill))) if fill is not None else e
    return df.withColumns(exprs)


def lag_diff_expr(c: str, k: int, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """Older minus newer: x[t-k] - x[t-k+1]."""
    newer = F.col(c) if k == 1 else lag_expr(c, k - 1, spec)
    return lag_expr(c, k, spec) - newer


def pct_change_expr(x: Column | str, k: int, spec: PanelSpec = DEFAULT_SPEC, bound: float = 10.0) -> Column:
    """x[t]/x[t-k] - 1 clipped to +-bound; a zero base gives +-bound by sign, 0/0 is NULL."""
    x = F.col(x) if isinstance(x, str) else x
    b = F.lag(x, k).over(series_window(spec))
    return (
        F.when(b.isNull() | x.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.when(x > 0, F.lit(bound)).when(x < 0, F.lit(-bound)).otherwise(F.lit(None).cast("double")))
        .otherwise(clip(x / b - 1, -bound, bound))
    )


def rolling_exprs(c: str, n: int, stats: Sequence[str] = ("mean", "std"), spec: PanelSpec = DEFAULT_SPEC) -> dict:
    """Trailing statistics over the current row and up to n-1 earlier rows.

    ``skew`` is the adjusted Fisher-Pearson skewness (needs 3 values) and ``kurt`` the
    bias-corrected excess kurtosis (needs 4), both NULL on a constant frame.
    """
    w = trail(n, spec)
    x = F.col(c)
    m = F.count(x).over(w).cast("double")
    out = {}
    for s in stats:
        if s == "mean":
            out[f"{c}_mean_{n}"] = F.avg(x).over(w)
        elif s == "std":
            out[f"{c}_std_{n}"] = F.stddev_samp(x).over(w)
        elif s == "min":
            out[f"{c}_min_{n}"] = F.min(x).over(w)
        elif s == "max":
            out[f"{c}_max_{n}"] = F.max(x).over(w)
        elif s == "skew":
            g1 = F.skewness(x).over(w)
            out[f"{c}_skew_{n}"] = F.when(m >= 3, g1 * F.sqrt(m * (m - 1)) / (m - 2))
        elif s == "kurt":
            g2 = F.kurtosis(x).over(w)
            out[f"{c}_kurt_{n}"] = F.when(m >= 4, ((m + 1) * g2 + 6) * (m - 1) / ((m - 2) * (m - 3)))
        else:
            raise ValueError(f"unknown statistic {s!r}")
    return out


def lead_target(df: DataFrame, target: str, h: int = 1, spec: PanelSpec = DEFAULT_SPEC,
                name: str = "next", time_name: str | None = None) -> DataFrame:
    """Next row's target becomes the label; each series' last ``h`` rows are dropped."""
    w = series_window(spec)
    out = df.withColumn(name, F.lead(F.col(target), h).over(w)).withColumn(
        "_has_next", F.lead(F.lit(1), h).over(w).isNotNull()
    )
    if time_name:
        out = out.withColumn(time_name, F.lead(F.col(spec.time), h).over(w))
    return out.where("_has_next").drop("_has_next")


def ewma_series(df: DataFrame, c: str, alphas: dict, spec: PanelSpec = DEFAULT_SPEC,
                exclude_current: bool = False) -> DataFrame:
    """Exact adjusted exponentially weighted means of ``c`` per series, one column per alpha.

    ``alphas`` maps an output name to a fixed alpha or to the name of a column that holds
    the series' alpha (constant within a series, such as a cohort setting). Output at row t
    is sum (1-a)^i y[t-i] / sum (1-a)^i over the non-NULL values of rows <= t (rows < t with
    ``exclude_current``, the one-step-ahead forecast), NULL when there is none; a NULL keeps
    its position. The recurrence runs once over each series in a grouped pandas pass after
    the one shuffle on the series key, so the work is linear in the rows. A group is one
    series, at most one row per time step.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    out_schema = StructType([*df.schema.fields, *[StructField(n, DoubleType()) for n in alphas]])
    time, keys = spec.time, list(spec.keys)
    fixed = {n: a for n, a in alphas.items() if not isinstance(a, str)}
    by_col = {n: a for n, a in alphas.items() if isinstance(a, str)}
    names = [f.name for f in out_schema.fields]

    def run(pdf):
        import numpy as np

        pdf = pdf.sort_values(time, kind="mergesort").reset_index(drop=True)
        y = pdf[c].astype("float64")
        for name, a in list(fixed.items()) + [(n, pdf[col].iloc[0]) for n, col in by_col.items()]:
            if a is None or (isinstance(a, float) and np.isnan(a)):
                pdf[name] = np.nan
                continue
            m = y.ewm(alpha=float(a), adjust=True, ignore_na=False).mean()
            pdf[name] = m.shift(1) if exclude_current else m
        return pdf[names]

    return df.groupBy(*keys).applyInPandas(run, out_schema)
