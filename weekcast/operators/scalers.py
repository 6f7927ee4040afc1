"""Fitted encoders and scalers as statistics tables.

Fitting aggregates the training rows into one row per series (or one row overall); the
transform joins those statistics back on the series key. Statistics are plain
DataFrames, so they can be stored, inspected and reused for any later rows. MLlib's
scalers fit one global model and differ in detail (sample deviation, constant columns
mapped to 0.5), which is why these are written out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.numeric import safe_asinh


def fit_standard(df: DataFrame, keys: Sequence[str], col: str, train: Column | None = None) -> DataFrame:
    """Mean and population deviation per series over training rows."""
    src = df.where(train) if train is not None else df
    return src.groupBy(*keys).agg(F.avg(col).alias("mu"), F.stddev_pop(col).alias("sigma")).where(F.col("mu").isNotNull())


def standard(x: Column, mu: Column, sigma: Column) -> Column:
    """z-score; a constant column (sigma = 0) is only centred."""
    return F.when(sigma > 0, (x - mu) / sigma).otherwise(x - mu)


def inverse_standard(z: Column, mu: Column, sigma: Column) -> Column:
    return F.when(sigma > 0, z * sigma + mu).otherwise(z + mu)


def fit_minmax(df: DataFrame, keys: Sequence[str], col: str, train: Column | None = None) -> DataFrame:
    src = df.where(train) if train is not None else df
    return src.groupBy(*keys).agg(F.min(col).alias("lo"), F.max(col).alias("hi")).where(F.col("lo").isNotNull())


def minmax(x: Column, lo: Column, hi: Column, clip: bool = False) -> Column:
    """(x - lo) / (hi - lo), 0 for a constant range; optionally limited to [0, 1]."""
    s = F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(F.when(x.isNotNull(), F.lit(0.0)))
    if clip:
        s = F.when(s < 0, F.lit(0.0)).when(s > 1, F.lit(1.0)).otherwise(s)
    return s


def inverse_minmax(s: Column, lo: Column, hi: Column) -> Column:
    return s * (hi - lo) + lo


def fit_robust(df: DataFrame, keys: Sequence[str], col: str, train: Column | None = None,
               transform_asinh: bool = True) -> DataFrame:
    """Median and interquartile range (exact, linear interpolation) per series; IQR 0 becomes 1."""
    src = df.where(train) if train is not None else df
    v = safe_asinh(col) if transform_asinh else F.col(col)
    q = F.percentile(v, [0.25, 0.5, 0.75])
    g = src.where(F.col(col).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    return g.select(*keys, F.col("_q")[1].alias("med"), F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"))


def robust(x: Column, med: Column, iqr: Column, transform_asinh: bool = True) -> Column:
    v = safe_asinh(x) if transform_asinh else x
    return (v - med) / iqr


def sorted_codes(values: DataFrame, col: str, name: str = "code") -> DataFrame:
    """0-based rank of each distinct value in ascending byte order (a dimension-sized table)."""
    d = values.select(col).distinct()
    return d.withColumn(name, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int"))


def mapped_code(col: Column, mapping: dict, default: int) -> Column:
    """Code from a fixed map; values outside it get ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, col), F.lit(default)).cast("int")
