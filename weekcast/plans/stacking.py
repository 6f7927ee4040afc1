"""Boosted and stacked forecasts per city cohort, and their backtest.

Every job prepares one row per district week with all its inputs in an array, deals each cohort into Spark
groups of bounded size, and fits and forecasts a group in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.models.cohorts import TASKS, Cohort, deal_cohorts, district_levels, preset_settings
from weekcast.operators.panel import with_preset
from weekcast.operators.splits import expanding_folds, number_rows, shuffled_folds
from weekcast.plans.pipelines import cohort_features, feature_frame
from weekcast.session import work_path
from weekcast.sources.tables import Tables
from weekcast.spec import KEY, TRAIN_CUTOFF

TREE_SETTINGS = ["model_family", "n_estimators", "max_depth", "learning_rate", "subsample", "colsample", "min_child_weight", "l2_reg"]
FORECAST = "district_id long, week_start_date date, actual int, prediction double"
FOLDS = 5


def cohort_rows(t: Tables, template: DataFrame | None = None, past_only: bool = False) -> tuple[DataFrame, list[str]]:
    """Rows of every city with their label, inputs ``x``, preset and ``part``, and the names of the inputs.

    ``x`` holds the features of all presets; :func:`own_columns` finds those of a row's own.
    """
    wide, lags, windows = feature_frame(t, with_labels=True, template=template, past_only=past_only)
    names = cohort_features(lags, windows)
    rows = with_preset(wide.where("city is not null"), t.model_presets, [*TREE_SETTINGS, "folds", "fold_weeks"])
    x = F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in names])
    rows = rows.select(*KEY, "city", "total_cases", "lags", "windows", *TREE_SETTINGS, "folds", "fold_weeks", x.alias("x"))
    return deal_cohorts(rows, t.weekly_features), names


def own_columns(row: pd.Series, names: list[str]) -> np.ndarray:
    """Places of the features that a row's preset names."""
    own = set(cohort_features(row["lags"] if row["lags"] is not None else [], row["windows"] if row["windows"] is not None else []))
    return np.array([k for k, n in enumerate(names) if n in own])


def fitted(rows: pd.DataFrame, keep: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
    """Forecasts in cases beside the reported counts, for the rows marked in ``keep``."""
    own = rows[keep]
    return pd.DataFrame({"district_id": own["district_id"], "week_start_date": own["week_start_date"], "actual": own["total_cases"].astype("Int32"),
                         "prediction": np.maximum(0.0, np.expm1(scores[keep]))})


def boosted_trees(spark: SparkSession, data_dir: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Boosted trees per boosted-trees cohort with its preset; forecasts of the validation weeks.

    Trees learn log counts from each district's training level on. The preset's number of trees is the most a
    model takes; it takes as many as the last fifth of the training weeks favour, which may be none.
    """
    rows, names = cohort_rows(Tables(spark, data_dir))
    rows = rows.where("model_family = 'boosted_trees' and total_cases is not null").withColumn("is_train", F.col("week_start_date") < F.lit(cutoff).cast("date"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group, cohort = Cohort.read(group, own_columns(group.iloc[0], names))
        train = group["is_train"].to_numpy(bool)
        if not train.any() or train.all():
            return fitted(group, np.zeros(len(group), bool), cohort.target)
        return fitted(group, ~train, cohort.boost(train, preset_settings(group.iloc[0])))

    return rows.repartition(TASKS, "city", "part").groupBy("city", "part").applyInPandas(fit, FORECAST)


def stacked_ensemble(spark: SparkSession, data_dir: str, cutoff: str = TRAIN_CUTOFF, folds: int = FOLDS, seed: int = 42, base: str | None = None) -> DataFrame:
    """Validation forecasts of four stacked boosted learners per boosted-trees cohort.

    All forecasts are written to ``base``, those of the four base learners in ``bases``: for training rows they
    come from the folds that a learner did not see (``is_train=true``).
    """
    base = base or work_path(spark, "stacked_ensemble", unique=True)
    rows, names = cohort_rows(Tables(spark, data_dir))
    rows = rows.where("model_family = 'boosted_trees' and total_cases is not null").withColumns(
        {"is_train": F.col("week_start_date") < F.lit(cutoff).cast("date"), "fold": shuffled_folds(folds, seed, KEY)})

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group, cohort = Cohort.read(group, own_columns(group.iloc[0], names))
        train = group["is_train"].to_numpy(bool)
        if not train.any():
            return fitted(group, train, cohort.target).assign(bases=None, city=None, fold=None, is_train=None)
        scores, full, unseen = cohort.stack(train, group["fold"].to_numpy(), preset_settings(group.iloc[0]))
        return fitted(group, np.ones(len(group), bool), scores).assign(
            bases=list(np.expm1(np.where(train, unseen, full)).T), city=group["city"], fold=group["fold"], is_train=train)

    found = rows.repartition(TASKS, "city", "part").groupBy("city", "part").applyInPandas(fit, FORECAST + ", bases array<double>, city string, fold int, is_train boolean")
    found.write.partitionBy("is_train").parquet(base)
    stored = spark.read.schema(found.schema).parquet(base)
    return stored.where("not is_train").select(*KEY, "actual", "prediction")


def stack_groups(rows: DataFrame, keys: list[str], names: list[str], seed: int = 42) -> DataFrame:
    """Fit the whole stack anew in every group of ``rows`` and forecast its rows that do not train.

    Feature choice by vote, the parts that values are cut into, the number of trees and all learners see the
    rows with ``is_train`` only. ``features`` repeats the chosen names on every row. Groups without training
    rows have no forecasts.
    """
    rows = rows.withColumn("shuffled", shuffled_folds(FOLDS, seed, KEY))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        columns = own_columns(group.iloc[0], names)
        group, cohort = Cohort.read(group, columns)
        train, settings = group["is_train"].to_numpy(bool), preset_settings(group.iloc[0])
        if not train.any():
            return fitted(group, train, cohort.target).assign(features=None, **{k: None for k in keys})
        chosen = cohort.vote(train, settings)
        scores, _, _ = Cohort(cohort.values[:, chosen], cohort.target, cohort.district).stack(train, group["shuffled"].to_numpy(), settings)
        out = fitted(group, ~train, scores).assign(**{k: group[k] for k in keys})
        return out.assign(features=[[names[columns[c]] for c in chosen]] * len(out))

    types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.repartition(TASKS, *keys, "part").groupBy(*keys, "part").applyInPandas(fit, f"{FORECAST}, features array<string>, {types}")


def fold_tables(scored: DataFrame, write: Callable[[DataFrame, str], object]) -> None:
    """Write what fold forecasts are worth: MAE per city and fold, their mean and spread, and R squared in log space."""
    y, p = F.log1p(F.col("actual").cast("double")), F.log1p("prediction")
    folds = scored.groupBy("city", "fold").agg(F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"))
    write(folds, "folds")
    write(folds.groupBy("city").agg(F.avg("mae").alias("mean_mae"), (2 * F.stddev_pop("mae")).alias("two_deviations")), "summary")
    write(scored.groupBy("city").agg((1 - F.try_divide(F.avg((y - p) ** 2), F.var_pop(y))).alias("r2")), "fit")


def fold_rows(rows: DataFrame) -> DataFrame:
    """Labelled rows once per expanding fold of their district's preset that they train (``is_train``) or validate."""
    numbered = number_rows(rows.where("total_cases is not null"))
    return expanding_folds(numbered, F.col("folds"), F.col("fold_weeks")).withColumn("is_train", F.col("role") == "train")


def backtest_stacked_model(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Forecasts of each expanding fold's validation weeks by a stack fitted on the weeks before them.

    Readings are filled from earlier weeks only. Tables of errors per city and fold, their summary and R squared
    are written under ``base``.
    """
    base = base or work_path(spark, "stacked_backtest", unique=True)
    rows, names = cohort_rows(Tables(spark, data_dir), past_only=True)
    stack_groups(fold_rows(rows), ["city", "fold"], names).write.parquet(f"{base}/forecasts")
    scored = spark.read.parquet(f"{base}/forecasts")
    fold_tables(scored, lambda table, name: table.write.parquet(f"{base}/{name}"))
    return scored.select(*KEY, "city", "fold", "actual", "prediction")


# Model families in the order that decides between equally good ones.
FAMILIES = {
    "least_squares": lambda cohort, train, first: cohort.linear(train),
    "negative_binomial": lambda cohort, train, first: cohort.linear(train, alpha=1.0),
    "boosted_trees": lambda cohort, train, first: cohort.boost(train, preset_settings(first)),
    "random_forest": lambda cohort, train, first: cohort.forest(train, int(first["n_estimators"]) if first["model_family"] == "random_forest" else 50),
}


def family_errors(rows: DataFrame, names: list[str]) -> DataFrame:
    """(city, fold, part, model_family, errors, baseline_errors, n): summed absolute errors of every family on the same rows.

    The baseline forecasts each district's mean training count.
    """
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        group, cohort = Cohort.read(group, own_columns(first, names))
        train, actual = group["is_train"].to_numpy(bool), group["total_cases"].to_numpy(float)
        if not train.any():
            return pd.DataFrame(columns=["city", "fold", "part", "model_family", "errors", "baseline_errors", "n"])
        plain = district_levels(actual, cohort.district, train[None])[0]
        off = lambda forecast: float(np.abs(actual - forecast)[~train].sum())
        return pd.DataFrame([(first["city"], first["fold"], first["part"], name, off(np.maximum(0, np.expm1(model(cohort, train, first)))), off(plain), int((~train).sum()))
                             for name, model in FAMILIES.items()], columns=["city", "fold", "part", "model_family", "errors", "baseline_errors", "n"])

    return rows.repartition(TASKS, "city", "fold", "part").groupBy("city", "fold", "part").applyInPandas(
        fit, "city string, fold int, part int, model_family string, errors double, baseline_errors double, n long")


def backtest_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each model family on the same expanding folds per city, and the family that is best on average."""
    rows, names = cohort_rows(Tables(spark, data_dir), past_only=True)
    folds = family_errors(fold_rows(rows), names).groupBy("city", "model_family", "fold").agg(
        F.sum("n").alias("validation_rows"), (F.sum("errors") / F.sum("n")).alias("mae"), (F.sum("baseline_errors") / F.sum("n")).alias("baseline_mae"))
    order = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("model_family"))
    mean = F.avg("mae").over(Window.partitionBy("city", "model_family"))
    best = F.min(F.struct("_mean", order.alias("place"), "model_family")).over(Window.partitionBy("city"))
    return folds.withColumn("_mean", mean).withColumn("chosen", best["model_family"] == F.col("model_family")).drop("_mean")
