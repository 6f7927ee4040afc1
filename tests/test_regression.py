"""Negative binomial fits: likelihood equations, convergence flags and the job's choice of dispersion."""

import numpy as np
import pytest

from weekcast.models import linear
from weekcast.plans import regression


def test_fits_solve_the_likelihood_equations(spark):
    """Counts drawn for two keys, and a fit that is stopped too early."""
    rng = np.random.default_rng(3)
    x = rng.normal(50, 2, size=(300, 2))
    rows = [(k, int(rng.poisson(np.exp(1 + b * (a - 50) - 0.1 * (c - 50)))), float(a), float(c)) for k, b in (("a", 0.2), ("b", -0.3)) for a, c in x]
    data = spark.createDataFrame(rows, "key string, y int, u double, v double")
    fits = linear.nb_fits(data, ["key"], "y", ["u", "v"], [1e-8, 0.1, 2.0]).collect()
    assert len(fits) == 6 and all(f.converged for f in fits)
    for f in fits:
        y, u, v = np.array([r[1:] for r in rows if r[0] == f.key], float).T
        mu = np.exp(f.b0 + f.b_u * u + f.b_v * v)
        slope = [(c * (y - mu) / (1 + f.alpha * mu)).sum() for c in (np.ones(300), u - 50, v - 50)]
        assert slope == pytest.approx([0, 0, 0], abs=1e-4)
    assert not any(f.converged for f in linear.nb_fits(data, ["key"], "y", ["u", "v"], [0.1], max_iter=2).collect())
    one = linear.nb_fits(data, ["key"], "y", ["u", "v"], {("a",): 2.0}).collect()
    assert [(f.key, f.alpha) for f in one] == [("a", 2.0)]


def test_job_returns_converged_fits_per_city(spark, sf_mid):
    found = regression.negative_binomial(spark, sf_mid).toPandas()
    assert found.city.is_unique and len(found) > 5 and found.alpha.isin(regression.NB_ALPHAS).all()
    assert np.isfinite(found.drop(columns="city").to_numpy(float)).all() and (found.score >= 0).all()
