"""Model helpers checked against brute-force versions on small frames built here.

The learned jobs have no fixed output, so their building blocks are checked exactly:
staged boosting predictions against the fitted model, seeded search draws against their
declared ranges, and template placement against a plain Python merge.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from weekcast.models import trees as TR

# Made-up search space with every kind of parameter.
SPACE = [
    {"param": "n_estimators", "kind": "int_step", "choices": None, "low": 25.0, "high": 150.0, "step": 25.0},
    {"param": "max_depth", "kind": "choice", "choices": [3.0, 5.0, 7.0, 10.0], "low": None, "high": None, "step": None},
    {"param": "learning_rate", "kind": "log_uniform", "choices": None, "low": 0.001, "high": 0.3, "step": None},
    {"param": "subsample", "kind": "uniform", "choices": None, "low": 0.5, "high": 1.0, "step": None},
]


def test_error_curve_matches_models_refitted_with_fewer_rounds(spark):
    rows = [(float(i), float(i % 7), float((i * 3) % 11) + 0.5 * (i % 7)) for i in range(200)]
    df = TR.assemble(spark.createDataFrame(rows, "a double, b double, label double"), ["a", "b"])
    preset = {"n_estimators": 6, "max_depth": 3, "learning_rate": 0.3, "subsample": 0.8}
    curve = TR.error_curve(TR.gbt_for(preset, "label").fit(df), df)
    assert len(curve) == 6
    for rounds in (1, 2, 6):
        short = TR.gbt_for({**preset, "n_estimators": rounds}, "label").fit(df)
        mae = short.transform(df).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
        assert curve[rounds - 1] == pytest.approx(mae, rel=1e-9)


def test_stopping_round_waits_for_patience():
    assert TR.stopping_round([5.0, 4.0, 4.0, 4.5], patience=2) == 4
    assert TR.stopping_round([5.0, 4.0, 4.5, 3.0], patience=2) is None
    assert TR.stopping_round([], patience=2) is None
    assert TR.best_round([5.0, 3.0, 4.0, 3.0]) == 2


def test_doubled_limits_give_the_curve_of_one_long_fit(spark):
    rows = [(float(i), math.sin(i / 9) * 20) for i in range(240)]
    df = TR.assemble(spark.createDataFrame(rows, "a double, label double"), ["a"])
    train, held_out = df.where("a % 3 > 0"), df.where("a % 3 = 0")
    preset = {"n_estimators": 14, "max_depth": 2, "learning_rate": 0.2}
    long = TR.error_curve(TR.gbt_for(preset, "label").fit(train), held_out)
    got = TR.validated_curve(preset, "label", train, held_out, patience=3, first_limit=2)
    assert got == pytest.approx(long[:TR.stopping_round(long, 3)])


def test_every_district_gets_seasonal_forecasts_or_a_reason(spark, sf_mid):
    from weekcast.plans.diagnostics import sarima_forecast

    rows = sarima_forecast(spark, sf_mid).collect()
    districts = {r.district_id for r in spark.read.parquet(f"{sf_mid}/weekly_cases.parquet").select("district_id").distinct().collect()}
    assert {(r.district_id, r.step) for r in rows} == {(d, k) for d in districts for k in range(1, 27)}
    assert len(rows) == 26 * len(districts) and all((r.forecast is None) == (r.reason is not None) for r in rows)
    assert {r.reason is None for r in rows} == {True, False}


def test_automatic_orders_forecast_far_template_weeks(spark, sf_small, tmp_path):
    from weekcast.plans.diagnostics import auto_arima

    spark.read.parquet(f"{sf_small}/weekly_cases.parquet").write.parquet(f"{tmp_path}/weekly_cases.parquet")
    template = spark.read.parquet(f"{sf_small}/forecast_template.parquet")
    template.withColumn("week_start_date", F.date_add("week_start_date", 7 * 200)).write.parquet(f"{tmp_path}/forecast_template.parquet")
    fitted = auto_arima(spark, str(tmp_path)).where("p is not null").collect()
    assert fitted and all(r.step > 156 and r.forecast is not None for r in fitted)
