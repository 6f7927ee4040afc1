"""Per-series least squares and negative binomial regression as Spark aggregations.

Least squares with two regressors is solved in closed form from centred second moments
(``var_pop``/``covar_pop``, which Spark accumulates with numerically stable updates), one
grouped aggregation for all series at once. The negative binomial model is fitted by
iteratively reweighted least squares: each iteration is one grouped aggregation of the
weighted cross products per cohort, for all its dispersions side by side, and the small per-key
systems are solved on the driver, where the coefficient table (keys x parameters) is
bounded by the number of cohorts and candidate dispersions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative size of the determinant below which a two-regressor system is singular
# (it equals 1 - corr(x1, x2)^2, so it does not depend on the units).
SINGULAR_TOL = 1e-10


def ols2_fit(df: DataFrame, keys: Sequence[str], y: str, x1: str, x2: str, min_rows: int = 3) -> DataFrame:
    """Per key: b0, b1, b2 of y = b0 + b1 x1 + b2 x2; keys with too few rows or a singular system are dropped."""
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(y).alias("_my"), F.avg(x1).alias("_m1"), F.avg(x2).alias("_m2"),
        F.var_pop(x1).alias("_s11"), F.var_pop(x2).alias("_s22"), F.covar_pop(x1, x2).alias("_s12"),
        F.covar_pop(x1, y).alias("_s1y"), F.covar_pop(x2, y).alias("_s2y"),
    )
    det = F.col("_s11") * F.col("_s22") - F.col("_s12") * F.col("_s12")
    g = g.where((F.col("_n") >= min_rows) & (det > F.lit(SINGULAR_TOL) * F.col("_s11") * F.col("_s22")))
    b1 = (F.col("_s1y") * F.col("_s22") - F.col("_s2y") * F.col("_s12")) / det
    b2 = (F.col("_s2y") * F.col("_s11") - F.col("_s1y") * F.col("_s12")) / det
    g = g.withColumns({"b1": b1, "b2": b2})
    g = g.withColumn("b0", F.col("_my") - F.col("b1") * F.col("_m1") - F.col("b2") * F.col("_m2"))
    return g.select(*keys, "b0", "b1", "b2")


def ols2_sql(keys: str, y: str, x1: str, x2: str, source: str, where: str = "TRUE") -> str:
    """The same fit as a DuckDB statement (used by the reference queries)."""
    det = f"(var_pop({x1}) * var_pop({x2}) - covar_pop({x1}, {x2}) * covar_pop({x1}, {x2}))"
    b1 = f"(covar_pop({x1}, {y}) * var_pop({x2}) - covar_pop({x2}, {y}) * covar_pop({x1}, {x2})) / {det}"
    b2 = f"(covar_pop({x2}, {y}) * var_pop({x1}) - covar_pop({x1}, {y}) * covar_pop({x1}, {x2})) / {det}"
    return (
        f"SELECT {keys}, avg({y}) - ({b1}) * avg({x1}) - ({b2}) * avg({x2}) AS b0, {b1} AS b1, {b2} AS b2 "
        f"FROM {source} WHERE {where} GROUP BY {keys} "
        f"HAVING count(*) >= 3 AND {det} > {SINGULAR_TOL} * var_pop({x1}) * var_pop({x2})"
    )


def predict_ols2(df: DataFrame, coefs: DataFrame, keys: Sequence[str], x1: str, x2: str, name: str = "fitted") -> DataFrame:
    """Send each row to its own key's model."""
    j = df.join(coefs, list(keys), "inner")
    return j.withColumn(name, F.col("b0") + F.col("b1") * F.col(x1) + F.col("b2") * F.col(x2))


# ---------------------------------------------------------------- negative binomial (NB2)

def nb_fits(
    data: DataFrame,
    keys: Sequence[str],
    y: str,
    xs: Sequence[str],
    alphas: Sequence[float] | dict[tuple, float],
    max_iter: int = 100,
    tol: float = 1e-8,
) -> DataFrame:
    """Maximum-likelihood NB2 fits (mean exp(b.x), variance mu + alpha mu^2) per key and dispersion.

    ``alphas`` lists the dispersions to fit for every key, or names one for each key; other keys are left out.
    All dispersions are fitted side by side in one pass over the rows per iteration, and keys take part until
    all their fits have settled. Returns (keys, alpha, b0, b_<x>..., converged); ``converged`` is false for fits
    that still moved after ``max_iter`` iterations or ran out of range. ``data`` is read once per iteration, so
    cache it. The table of coefficients has one row per key.
    """
    keys, p, spark = list(keys), len(xs) + 1, data.sparkSession
    found = data.groupBy(*keys).agg(F.avg(y).alias("_y"), *[F.avg(x).alias(f"_{x}") for x in xs]).collect()
    means = {tuple(r[k] for k in keys): np.array([r["_y"], *[r[f"_{x}"] for x in xs]], float) for r in found}
    if isinstance(alphas, dict):
        means = {k: v for k, v in means.items() if k in alphas}
    tried = {k: [float(alphas[k])] if isinstance(alphas, dict) else [float(a) for a in alphas] for k in means}
    coefs = {k: np.tile([np.log(max(m[0], 1e-8)), *[0.0] * len(xs)], (len(tried[k]), 1)) for k, m in means.items()}
    settled = {k: np.zeros(len(tried[k]), bool) for k in means}
    failed = {k: np.zeros(len(tried[k]), bool) for k in means}
    key_types = [f"`{k}` {data.schema[k].dataType.simpleString()}" for k in keys]

    # Regressors are taken as differences from their mean, which keeps the systems well conditioned.
    x = [F.lit(1.0), *[F.col(c) - F.col("_m")[i + 1] for i, c in enumerate(xs)]]
    models = range(max((len(a) for a in tried.values()), default=0))
    for _ in range(max_iter):
        live = [k for k in means if not (settled[k] | failed[k]).all()]
        if not live:
            break
        table = spark.createDataFrame([(*k, means[k].tolist(), tried[k], coefs[k].tolist()) for k in live],
                                      ", ".join([*key_types, "_m array<double>", "_alpha array<double>", "_b array<array<double>>"]))
        rows = data.join(F.broadcast(table), keys)
        rows = rows.select(*keys, F.col(y).cast("double").alias("_y"), "_alpha", *[v.alias(f"_x{a}") for a, v in enumerate(x)],
                           *[sum((F.col("_b")[i][a] * x[a] for a in range(1, p)), F.col("_b")[i][0]).alias(f"_eta{i}") for i in models])
        sums = []
        for i in models:
            mu = F.exp(f"_eta{i}")
            weight, working = mu / (1 + F.col("_alpha")[i] * mu), F.col(f"_eta{i}") + (F.col("_y") - mu) / mu
            sums += [F.sum(weight * F.col(f"_x{a}") * F.col(f"_x{b}")) for a in range(p) for b in range(a, p)]
            sums += [F.sum(weight * F.col(f"_x{a}") * working) for a in range(p)]
        upper = np.triu_indices(p)
        for r in rows.groupBy(*keys).agg(F.array(*sums).alias("_sums")).collect():
            k = tuple(r[c] for c in keys)
            for i, own in enumerate(np.array(r["_sums"], float).reshape(len(models), -1)):
                if settled[k][i] or failed[k][i]:
                    continue
                system = np.zeros((p, p))
                system[upper] = system.T[upper] = own[:-p]
                new = np.linalg.lstsq(system, own[-p:], rcond=None)[0] if np.isfinite(own).all() else np.full(p, np.nan)
                failed[k][i] = not np.isfinite(new).all()
                if not failed[k][i]:
                    settled[k][i] = np.abs(new - coefs[k][i]).max() < tol
                    coefs[k][i] = new
    out = [(*k, alpha, float(b[0] - b[1:] @ means[k][1:]), *b[1:].tolist(), bool(done))
           for k in means for alpha, b, done in zip(tried[k], coefs[k], settled[k])]
    return spark.createDataFrame(out, ", ".join([*key_types, "alpha double", "b0 double", *[f"`b_{c}` double" for c in xs], "converged boolean"]))


def nb_predict(df: DataFrame, coefs: DataFrame, keys: Sequence[str], xs: Sequence[str], name: str = "mu") -> DataFrame:
    j = df.join(coefs, list(keys))
    eta = F.col("b0") + sum((F.col(f"b_{x}") * F.col(x) for x in xs), F.lit(0.0))
    return j.withColumn(name, F.exp(eta))
