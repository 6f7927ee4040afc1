"""Column expressions for numeric cleaning, bounding and count conversion.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Spark's own defaults differ from NumPy and pandas in a few places (ANSI
casts, ``round`` going half-up, ``greatest`` skipping NULL); these helpers pin the
semantics the forecasting jobs need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_non_finite(c) -> Column:
    """True for NaN, +infinity and -infinity; NULL stays NULL."""
    c = _c(c)
    return F.isnan(c) | (F.abs(c) == F.lit(INF))


def finite_or_null(c) -> Column:
    """NaN and infinities become NULL; every other value is kept."""
    c = _c(c)
    return F.when(is_non_finite(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_zero(c, value: float = 0.0) -> Column:
    """NULL, NaN and infinities become ``value`` (0 by default)."""
    c = _c(c)
    return F.when(c.isNull() | is_non_finite(c), F.lit(value)).otherwise(c)


def clip(c, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value on one or both sides; NULL stays NULL."""
    c = _c(c)
    out = c
    if lo is not None and hi is not None:
        return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c)
    if lo is not None:
        out = F.when(c < lo, F.lit(float(lo))).otherwise(c)
    if hi is not None:
        out = F.when(c > hi, F.lit(float(hi))).otherwise(c)
    return out


def to_counts(c, method: str = "round", floor_zero: bool = True) -> Column:
    """Whole-number forecasts: half-to-even rounding or truncation toward zero."""
    c = _c(c)
    if method == "round":
        v = F.bround(c, 0)
    elif method == "truncate":
        v = F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
    else:
        raise ValueError(f"unknown method {method!r}")
    v = v.cast("long")
    return F.when(v < 0, F.lit(0).cast("long")).otherwise(v) if floor_zero else v


def log_target(c) -> Column:
    """ln(1 + y), the space the count models are fitted in."""
    return F.log1p(_c(c).cast("double"))


def from_log(c) -> Column:
    """exp(p) - 1, back to counts."""
    return F.expm1(_c(c))


def offset_ratio(num, den, offset: float = 1.0) -> Column:
    """num / (den + offset), NULL when the denominator is 0 or an input is NULL."""
    return F.try_divide(_c(num), _c(den) + F.lit(offset))


def safe_asinh(c) -> Column:
    """asinh that stays finite for large negative inputs."""
    c = _c(c)
    return F.signum(c) * F.asinh(F.abs(c))
