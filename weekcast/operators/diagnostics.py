"""Time-series diagnostics and simple forecasts computed for every series at once.

Autocorrelations come from lagged products summed per series in one aggregation; the
partial autocorrelations follow by the Durbin-Levinson recursion written as column
expressions over the per-series table; AR(1) fits use the built-in regression
aggregates and forecast with an ``aggregate`` over the step sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.spec import DEFAULT_SPEC, PanelSpec


def autocorrelation(df: DataFrame, value: str, max_lag: int, spec: PanelSpec = DEFAULT_SPEC,
                    min_rows: int | None = None) -> DataFrame:
    """Wide table per series: N, the lag-0 sum and r_1..r_K (mean-centred, lag-0 normalised).

    Series with N <= ``min_rows`` (default K) or zero variance are left out.
    """
    keys = list(spec.keys)
    whole = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy(spec.time)
    y = F.col(value).cast("double")
    d = df.select(*keys, spec.time, (y - F.avg(y).over(whole)).alias("_d"))
    d = d.select(*keys, "_d", *[F.lag("_d", k).over(ordered).alias(f"_l{k}") for k in range(1, max_lag + 1)])
    g = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("N"),
        F.sum(F.col("_d") * F.col("_d")).alias("_s0"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, max_lag + 1)],
    )
    g = g.where((F.col("N") > (min_rows if min_rows is not None else max_lag)) & (F.col("_s0") > 0))
    return g.select(*keys, "N", *[(F.col(f"_s{k}") / F.col("_s0")).alias(f"r{k}") for k in range(1, max_lag + 1)])


def acf_long(wide: DataFrame, keys: Sequence[str], max_lag: int, z: float = 1.96) -> DataFrame:
    """(keys, lag, acf, band) with Bartlett bands z * sqrt((1 + 2 sum_{j<k} r_j^2) / N)."""
    cols = []
    cum = F.lit(0.0)
    for k in range(1, max_lag + 1):
        r = F.col(f"r{k}")
        cols.append(F.struct(F.lit(k).alias("lag"), r.alias("acf"),
                             (F.lit(z) * F.sqrt((1 + 2 * cum) / F.col("N"))).alias("band")))
        cum = cum + r * r
    return wide.select(*keys, F.inline(F.array(*cols)))


def pacf_columns(wide: DataFrame, max_lag: int) -> DataFrame:
    """Add pacf1..pacfK by the Durbin-Levinson recursion on r1..rK (one stage per order)."""
    out = wide.withColumn("_p1_1", F.col("r1"))
    for k in range(2, max_lag + 1):
        prev = {j: F.col(f"_p{k - 1}_{j}") for j in range(1, k)}
        num = F.col(f"r{k}") - sum((prev[j] * F.col(f"r{k - j}") for j in range(1, k)), F.lit(0.0))
        den = F.lit(1.0) - sum((prev[j] * F.col(f"r{j}") for j in range(1, k)), F.lit(0.0))
        out = out.withColumn(f"_p{k}_{k}", F.try_divide(num, den))
        out = out.withColumns({f"_p{k}_{j}": prev[j] - F.col(f"_p{k}_{k}") * prev[k - j] for j in range(1, k)})
    out = out.withColumns({f"pacf{k}": F.col(f"_p{k}_{k}") for k in range(1, max_lag + 1)})
    return out.drop(*[c for c in out.columns if c.startswith("_p")])


def ar1_fit(df: DataFrame, value: str, spec: PanelSpec = DEFAULT_SPEC, min_rows: int = 3) -> DataFrame:
    """Conditional least squares of y_t = c + a y_(t-1) per series, with the last value y_N."""
    keys = list(spec.keys)
    w = Window.partitionBy(*keys).orderBy(spec.time)
    x = df.select(*keys, spec.time, F.col(value).cast("double").alias("_y"))
    x = x.withColumn("_ylag", F.lag("_y").over(w))
    g = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope("_y", "_ylag").alias("a"),
        F.regr_intercept("_y", "_ylag").alias("c"),
        F.regr_sxx("_y", "_ylag").alias("_sxx"),
        F.max_by("_y", spec.time).alias("y_last"),
    )
    return g.where((F.col("_n") >= min_rows) & (F.col("_sxx") > 0)).drop("_n", "_sxx")


def iterate_forecast(start: Column, c: Column, a: Column, steps: int) -> Column:
    """[f_1..f_h] with f_1 = c + a * start and f_h = c + a * f_(h-1)."""
    init = F.struct(start.alias("last"), F.array().cast("array<double>").alias("out"))

    def step(acc, _):
        f = c + a * acc["last"]
        return F.struct(f.alias("last"), F.concat(acc["out"], F.array(f)).alias("out"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["out"]


def last_values(df: DataFrame, value: str, n: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The n most recent values of each series as columns y1 (newest) .. yn, with the count."""
    keys = list(spec.keys)
    w = Window.partitionBy(*keys).orderBy(F.col(spec.time).desc())
    r = df.select(*keys, F.col(value).cast("double").alias("_v"), F.row_number().over(w).alias("_rn"))
    return r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_values"),
        *[F.max(F.when(F.col("_rn") == i, F.col("_v"))).alias(f"y{i}") for i in range(1, n + 1)],
    )


def recursive_forecast(last: DataFrame, keys: Sequence[str], coefs: Sequence[float], intercept: float,
                       steps: int) -> DataFrame:
    """Feed each forecast back as the newest value of a fixed linear autoregressive rule.

    ``last`` has y1 (newest) .. yp; f = intercept + sum_i coefs[i] * y_(i+1), and the
    window rolls forward one step each time. Output (keys, step, forecast).
    """
    p = len(coefs)
    init = F.struct(F.array(*[F.col(f"y{i}") for i in range(1, p + 1)]).alias("w"),
                    F.array().cast("array<double>").alias("out"))

    def step(acc, _):
        w = acc["w"]
        f = F.lit(float(intercept))
        for i, b in enumerate(coefs):
            f = f + F.lit(float(b)) * F.element_at(w, i + 1)
        new_w = F.concat(F.array(f), F.slice(w, 1, p - 1)) if p > 1 else F.array(f)
        return F.struct(new_w.alias("w"), F.concat(acc["out"], F.array(f)).alias("out"))

    fc = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["out"]
    return last.select(*keys, F.posexplode(fc).alias("step", "forecast")).withColumn(
        "step", (F.col("step") + 1).cast("int")
    )
