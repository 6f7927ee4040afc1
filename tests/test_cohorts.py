"""Boosted models of Spark groups, and the jobs built on them, against plain versions and their promises."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.models import cohorts, trees
from weekcast.operators.panel import latest_labels
from weekcast.plans import stacking

WEEK = dt.date(2015, 1, 5)


def test_levels_are_means_of_training_rows():
    target, district = np.array([1.0, 3.0, 10.0, np.nan]), np.array([0, 0, 1, 2])
    got = cohorts.district_levels(target, district, np.array([[True, True, False, False], [True, False, True, False]]))
    assert got.tolist() == [[2, 2, 2, 2], [1, 1, 10, 5.5]]


def made_up_rows(spark, later_cases):
    """Two districts whose cases follow one input; the weeks from the 80th on validate."""
    rng = np.random.default_rng(4)
    rows = []
    for district in (1, 2):
        x = rng.normal(size=(100, 4))
        cases = np.exp(1 + district + 0.8 * x[:, 0]).round()
        for k in range(100):
            count = int(cases[k]) if k < 80 else later_cases(int(cases[k]))
            rows.append((district, WEEK + dt.timedelta(weeks=k), "abc", count, k < 80, 0, x[k].tolist(), [1, 2], [], "boosted_trees", 60, 3, 0.1))
    return spark.createDataFrame(rows, "district_id long, week_start_date date, city string, total_cases int, is_train boolean, part int, x array<double>, "
                                       "lags array<int>, windows array<int>, model_family string, n_estimators int, max_depth int, learning_rate double")


def test_stack_learns_and_never_sees_later_labels(spark):
    names = ["x_lag_1", "x_lag_2", "week_sin", "week_cos"]
    true, changed = (stacking.stack_groups(made_up_rows(spark, f), ["city"], names).toPandas() for f in (lambda n: n, lambda n: 9999))
    assert len(true) == 40 and true.prediction.tolist() == changed.prediction.tolist()
    level = true.groupby("district_id").actual.transform("mean")
    assert (true.actual - true.prediction).abs().mean() < 0.5 * (true.actual - level).abs().mean()
    assert "x_lag_1" in true.features[0]


def test_small_groups_do_not_share_a_task(spark):
    rows = made_up_rows(spark, lambda n: n).withColumn("part", F.col("district_id").cast("int"))
    found = stacking.stack_groups(rows, ["city"], ["x_lag_1", "x_lag_2", "week_sin", "week_cos"])
    assert found.select(F.spark_partition_id()).distinct().count() == 2


def test_boosted_forecasts_beat_the_district_mean(spark, sf_mid):
    got = stacking.boosted_trees(spark, sf_mid).toPandas()
    labels = latest_labels(spark.read.parquet(f"{sf_mid}/weekly_cases.parquet"), drop_null=True)
    means = labels.where("week_start_date < '2020-01-01'").groupBy("district_id").agg(F.avg("total_cases").alias("level")).toPandas()
    both = got.merge(means, on="district_id", how="left").fillna({"level": 0})
    assert len(got) == len(got.drop_duplicates(["district_id", "week_start_date"])) > 1000 and np.isfinite(got.prediction).all()
    assert (both.actual - both.prediction).abs().mean() < (both.actual - both.level).abs().mean()


def test_families_share_folds_and_the_best_is_chosen(spark, sf_mid):
    found = stacking.backtest_by_model(spark, sf_mid).toPandas()
    assert (found.groupby(["city", "fold"]).validation_rows.agg(["nunique", "size"]) == [1, len(stacking.FAMILIES)]).all(axis=None)
    for _, own in found.groupby("city"):
        assert own[own.chosen].model_family.unique().tolist() == [own.groupby("model_family").mae.mean().idxmin()]
    best = found[found.chosen]
    assert (best.mae * best.validation_rows).sum() < (best.baseline_mae * best.validation_rows).sum()


def test_coverage_counts_follow_from_the_held_out_weeks(spark, sf_mid):
    from weekcast.plans.diagnostics import forecast_interval_coverage

    found = forecast_interval_coverage(spark, sf_mid).toPandas()
    own, city = found[found.level == "district"], found[found.level == "city"].set_index("city")
    assert own.district_id.is_unique and (own.scored.isin([0]) | (own.scored == own.held_out)).all() and (own.covered <= own.scored).all()
    assert (own[own.train_weeks >= 169].scored > 0).all() and (own[own.train_weeks <= 101].scored == 0).all() and own.scored.sum() > 0
    for column in ("train_weeks", "held_out", "scored", "covered"):
        assert own.groupby("city")[column].sum().to_dict() == city[column].to_dict()
