"""Profiling aggregates: missing values, moments, histograms, densities, correlations.

Each is a single grouped aggregation (partial aggregation runs map-side, so a hot group
costs one partial row per task), followed when needed by an unpivot of the wide result.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.numeric import is_non_finite


def null_profile(df: DataFrame, group: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group and column: rows, NULLs, NaNs, infinities and whether any value is missing."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__nulls"),
            F.count_if(F.isnan(x)).alias(f"{c}__nans"),
            F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"{c}__infs"),
        ]
    wide = df.groupBy(*group).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__nans").alias("nans"),
                F.col(f"{c}__infs").alias("infinities"),
            )
            for c in cols
        ]
    )
    long = wide.select(*group, "rows", F.inline(entries))
    return long.withColumn("any_missing", (F.col("nulls") + F.col("nans")) > 0)


def safe_corr(a: Column | str, b: Column | str) -> Column:
    """Pearson r over rows where both are present; NULL for fewer than 2 rows or a constant side."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    r = F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))
    return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)


def _cross_sums(group: Sequence[str], k: int):
    """Per Arrow batch and group: masked cross-product sums of k centred columns ``_x0..``.

    With M the presence mask and Z the values with NULL as 0, the sums over rows where both
    columns a and b are present are n = M'M, sum x_a = (Z'M)[a, b], sum x_a^2 = (Z*Z)'M[a, b]
    and sum x_a x_b = (Z'Z)[a, b]. They are emitted flattened, one row per group in the batch.
    """
    xs = [f"_x{i}" for i in range(k)]

    def run(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            for key, g in pdf.groupby(list(group), dropna=False, sort=False):
                x = g[xs].to_numpy(dtype="float64", na_value=np.nan)
                m = (~np.isnan(x)).astype("float64")
                z = np.where(m > 0, x, 0.0)
                stats = np.concatenate([(m.T @ m).ravel(), (z.T @ m).ravel(), ((z * z).T @ m).ravel(), (z.T @ z).ravel()])
                key = key if isinstance(key, tuple) else (key,)
                row = {c: [v] for c, v in zip(group, key)}
                row["_stats"] = [stats]
                yield pd.DataFrame(row)

    return run


def correlation_matrix(df: DataFrame, group: Sequence[str], cols: Sequence[str], zero_tol: float = 1e-12) -> DataFrame:
    """Long table (group, col_a, col_b, n, r) over every ordered pair of distinct columns.

    r is Pearson's over rows where both columns are present; NULL when n < 2 or a side is
    constant there (its centred sum of squares is within ``zero_tol`` of its raw one).
    Columns are first centred on their group mean (one small aggregate, broadcast once its
    size is checked). Each Arrow batch then reduces its rows to 4 k x k sums per group, and
    only those partial sums are shuffled and added, so no group is ever gathered whole.
    """
    from weekcast.operators.joins import bounded_broadcast

    k = len(cols)
    means = df.groupBy(*group).agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)])
    centred = df.select(*group, *cols).join(bounded_broadcast(means), list(group)).select(
        *group, *[(F.col(c).cast("double") - F.col(f"_m{i}")).alias(f"_x{i}") for i, c in enumerate(cols)])
    key_fields = [f for f in df.schema.fields if f.name in set(group)]
    from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

    schema = StructType([*key_fields, StructField("_stats", ArrayType(DoubleType()))])
    parts = centred.mapInPandas(_cross_sums(group, k), schema)
    summed = parts.select(*group, F.posexplode("_stats").alias("_i", "_v")).groupBy(*group, "_i").agg(
        F.sum("_v").alias("_v"))
    out_schema = StructType([*key_fields, StructField("col_a", StringType()), StructField("col_b", StringType()),
                             StructField("n", LongType()), StructField("r", DoubleType())])
    names = list(cols)

    def finish(pdf):
        import numpy as np
        import pandas as pd

        vals = np.zeros(4 * k * k)
        vals[pdf["_i"].to_numpy()] = pdf["_v"].to_numpy()
        n, sx, sxx_raw, sxy_raw = vals.reshape(4, k, k)
        with np.errstate(divide="ignore", invalid="ignore"):
            sxx = sxx_raw - sx * sx / n
            syy = sxx.T
            sxy = sxy_raw - sx * sx.T / n
            ok = (n >= 2) & (sxx > zero_tol * sxx_raw) & (syy > zero_tol * sxx_raw.T)
            r = np.clip(sxy / np.sqrt(sxx * syy), -1.0, 1.0)
        a_idx, b_idx = np.where(~np.eye(k, dtype=bool))
        out = pd.DataFrame({
            "col_a": [names[i] for i in a_idx], "col_b": [names[j] for j in b_idx],
            "n": np.rint(n[a_idx, b_idx]).astype("int64"),
            "r": np.where(ok[a_idx, b_idx], r[a_idx, b_idx], np.nan),
        })
        for c in group:
            out.insert(0, c, pdf[c].iloc[0])
        out["r"] = out["r"].astype(object).where(out["r"].notna(), None)
        return out[[f.name for f in out_schema.fields]]

    # One group holds 4 k x k sums, whatever the number of rows behind them.
    return summed.groupBy(*group).applyInPandas(finish, out_schema)


def target_correlation(df: DataFrame, group: Sequence[str], cols: Sequence[str], target: str) -> DataFrame:
    """Long table (group, column_name, r) of each column's correlation with the target."""
    y = F.col(target).cast("double")
    wide = df.groupBy(*group).agg(*[safe_corr(c, y).alias(c) for c in cols])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("r")) for c in cols])
    return wide.select(*group, F.inline(entries))


def rank_by(df: DataFrame, group: Sequence[str], score: str, name_col: str, rank: str = "rank") -> DataFrame:
    """Rank within group by score descending (NULLs last), ties by name ascending."""
    w = Window.partitionBy(*group).orderBy(F.col(score).desc_nulls_last(), F.col(name_col))
    return df.withColumn(rank, F.row_number().over(w))


def moments(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample variance and dispersion (variance / mean) per group."""
    x = F.col(value).cast("double")
    g = df.groupBy(*group).agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_samp(x).alias("variance"))
    return g.withColumn("dispersion", F.try_divide(F.col("variance"), F.col("mean")))


def histogram(df: DataFrame, group: Sequence[str], value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the group's min and max; the last bin holds the maximum."""
    x = F.col(value).cast("double")
    stats = df.groupBy(*group).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((x - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    )
    counts = df.join(stats, list(group)).groupBy(*group, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = stats.select(*group, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*group, "bin"], "left")
    return out.select(
        *group, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


def kernel_density(df: DataFrame, group: Sequence[str], value: str, grid_points: int = 101,
                   step: float = 0.1) -> DataFrame:
    """Gaussian kernel density on a fixed grid, bandwidth s * N^(-1/5) (s the sample deviation).

    Identical values are counted once per group before the grid is expanded, so the work
    is (distinct values x grid points) rather than (rows x grid points).
    """
    x = F.col(value).cast("double")
    stats = df.groupBy(*group).agg(F.count(x).alias("_n"), F.stddev_samp(x).alias("_s"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    )
    distinct = df.where(x.isNotNull()).groupBy(*group, x.alias("_x")).agg(F.count(F.lit(1)).alias("_m"))
    j = distinct.join(stats, list(group))
    j = j.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))))
    g = F.col("_i") / F.lit(1.0 / step)
    z = (g - F.col("_x")) / F.col("_h")
    phi = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    agg = j.groupBy(*group, "_i").agg(
        F.sum(F.col("_m") * phi).alias("_k"), F.first("_n").alias("_n"), F.first("_h").alias("_h")
    )
    return agg.select(*group, (F.col("_i") / F.lit(1.0 / step)).alias("grid"),
                      (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"))


def error_metrics(df: DataFrame, group: Sequence[str], y: str, p: str) -> DataFrame:
    """MAE, MSE, RMSE and log-space R squared of forecasts p against actuals y."""
    yy, pp = F.col(y).cast("double"), F.col(p).cast("double")
    ly, lp = F.log1p(yy), F.log1p(pp)
    g = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(yy - pp)).alias("mae"),
        F.avg((yy - pp) * (yy - pp)).alias("mse"),
        F.avg((ly - lp) * (ly - lp)).alias("_sse"),
        F.var_pop(ly).alias("_vy"),
    )
    return g.select(
        *group, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_vy") > 0, 1 - F.col("_sse") / F.col("_vy")).alias("r2_log"),
    )


def fold_summary(df: DataFrame, group: Sequence[str], metric: str) -> DataFrame:
    """Mean of per-fold errors and two population standard deviations, per group."""
    return df.groupBy(*group).agg(
        F.count(metric).cast("int").alias("folds"),
        F.avg(metric).alias("mean_mae"),
        (2 * F.stddev_pop(metric)).alias("two_sd"),
    )
