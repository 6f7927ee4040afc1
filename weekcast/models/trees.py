"""Tree models per cohort with MLlib.

A cohort is a small named group of series (here a city) that shares one preset and one
model. Each cohort is one distributed MLlib fit over all of its rows; cohorts are
submitted from a thread pool so their small jobs interleave on the cluster. A boosted
model takes up to its preset's number of rounds and ends sooner only once its error on
held-out rows has stopped falling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Boosting ends after this many rounds without a new least error on held-out rows.
PATIENCE = 10
SEED = 42


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def gbt_for(preset: dict, label: str, max_rounds: int | None = None, **override) -> GBTRegressor:
    """Squared-error boosting with a preset's settings mapped onto MLlib parameters."""
    rounds = int(preset.get("n_estimators") or 100)
    if max_rounds:
        rounds = min(rounds, max_rounds)
    params = dict(
        maxIter=max(1, rounds),
        maxDepth=int(min(30, max(1, preset.get("max_depth") or 5))),
        stepSize=float(min(1.0, max(1e-6, preset.get("learning_rate") or 0.1))),
        subsamplingRate=float(min(1.0, max(1e-3, preset.get("subsample") or 1.0))),
        featureSubsetStrategy=str(float(min(1.0, max(1e-3, preset.get("colsample") or 1.0)))),
        minInstancesPerNode=int(max(1, preset.get("min_child_weight") or 1)),
        seed=SEED,
        lossType="squared",
    )
    params.update(override)
    return GBTRegressor(featuresCol="features", labelCol=label, **params)


def forest(label: str, trees: int = 100, seed: int = SEED, **kw) -> RandomForestRegressor:
    """Bagged trees that consider every feature at each split."""
    return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                 featureSubsetStrategy="all", seed=seed, **kw)


def run_parallel(fn: Callable, items: Sequence, threads: int = 8) -> list:
    """Apply ``fn`` to every item, submitting the Spark jobs from a pool of driver threads."""
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(items)))) as ex:
        return list(ex.map(fn, items))


def error_curve(model, df: DataFrame) -> list[float]:
    """Mean absolute error on ``df`` of the model cut after its first, second, ... last round."""
    return list(model.evaluateEachIteration(df, "absolute"))


def stopping_round(curve: Sequence[float], patience: int = PATIENCE) -> int | None:
    """First round that ends ``patience`` rounds without a new minimum; None while the error still falls."""
    best, best_round = float("inf"), 0
    for i, error in enumerate(curve, start=1):
        if error < best:
            best, best_round = error, i
        elif i - best_round >= patience:
            return i
    return None


def validated_curve(preset: dict, label: str, train: DataFrame, held_out: DataFrame,
                    patience: int = PATIENCE, first_limit: int = 32) -> list[float]:
    """Held-out error after each round, up to the stopping round or the preset's ``n_estimators``.

    A fixed seed grows the same first trees whatever the limit, so the limit is doubled and the
    model grown anew until the curve holds its stopping round.
    """
    most, limit = int(preset.get("n_estimators") or 100), first_limit
    while True:
        rounds = min(most, limit)
        curve = error_curve(gbt_for({**preset, "n_estimators": rounds}, label).fit(train), held_out)
        stop = stopping_round(curve, patience)
        if stop or rounds == most:
            return curve[:stop]
        limit *= 2


def best_round(curve: Sequence[float]) -> int:
    """The first round with the least error."""
    return min(range(len(curve)), key=lambda i: (curve[i], i)) + 1


def fit_boosted(preset: dict, label: str, train: DataFrame):
    """A boosted model on all of ``train`` with as many rounds as its ``held_out`` rows favour.

    The preset's ``n_estimators`` is the most rounds it may take. Without held-out rows to judge
    by, one round is fitted.
    """
    kept, held_out = train.where("not held_out"), train.where("held_out")
    judged = not held_out.isEmpty() and not kept.isEmpty()
    rounds = best_round(validated_curve(preset, label, kept, held_out)) if judged else 1
    return gbt_for({**preset, "n_estimators": rounds}, label).fit(train)


def importance_rows(model, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, impurity importance) for every feature given to the model."""
    imp = model.featureImportances.toArray()
    return [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(features)]
