"""Diagnostics and simple forecasts of weekly cases per district."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import diagnostics as D
from weekcast.operators.panel import latest_labels, with_preset
from weekcast.plans.sql import labels_cte
from weekcast.plans.surveillance import clean_labels
from weekcast.sources.tables import Tables
from weekcast.spec import PanelSpec

SPEC = PanelSpec()


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_labels(Tables(spark, data_dir).weekly_cases, drop_null=True)


def autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 10) -> DataFrame:
    """Autocorrelation of weekly cases for lags 1..10 with 95 percent Bartlett bands."""
    wide = D.autocorrelation(_series(spark, data_dir), "total_cases", max_lag, SPEC)
    out = D.acf_long(wide, ["district_id"], max_lag)
    return out.select("district_id", F.col("lag").cast("int"), "acf", "band")


_ACF_CTE = f"""{labels_cte(drop_null=True)},
c AS (SELECT district_id, week_start_date, total_cases - avg(total_cases) OVER (PARTITION BY district_id) AS d,
             count(*) OVER (PARTITION BY district_id) AS n FROM labels),
l AS (SELECT c.*, {", ".join(f"lag(d, {k}) OVER (PARTITION BY district_id ORDER BY week_start_date) AS l{k}" for k in range(1, 11))} FROM c),
s AS (SELECT district_id, any_value(n) AS n, sum(d * d) AS s0, {", ".join(f"sum(d * l{k}) AS s{k}" for k in range(1, 11))}
      FROM l GROUP BY district_id HAVING any_value(n) > 10 AND sum(d * d) > 0),
r AS ({" UNION ALL ".join(f"SELECT district_id, n, {k} AS lag, s{k} / s0 AS acf FROM s" for k in range(1, 11))})"""

AUTOCORRELATION_SQL = f"""
WITH {_ACF_CTE}
SELECT district_id, lag::INTEGER AS lag, acf,
  1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) OVER (PARTITION BY district_id ORDER BY lag
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) AS band
FROM r
"""


def partial_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 5) -> DataFrame:
    """Partial autocorrelation of weekly cases for lags 1..5 (Durbin-Levinson on the ACF)."""
    wide = D.autocorrelation(_series(spark, data_dir), "total_cases", max_lag, SPEC, min_rows=10)
    p = D.pacf_columns(wide, max_lag)
    entries = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"pacf{k}").alias("pacf")) for k in range(1, max_lag + 1)])
    out = p.select("district_id", "N", F.inline(entries))
    return out.select("district_id", F.col("lag").cast("int"), "pacf", (F.lit(1.96) / F.sqrt("N")).alias("band"))


def _pacf_sql(max_lag: int = 5) -> str:
    stages = ["p1 AS (SELECT *, r1 AS p1_1 FROM w)"]
    for k in range(2, max_lag + 1):
        num = f"r{k} - (" + " + ".join(f"p{k - 1}_{j} * r{k - j}" for j in range(1, k)) + ")"
        den = "1 - (" + " + ".join(f"p{k - 1}_{j} * r{j}" for j in range(1, k)) + ")"
        stages.append(f"q{k} AS (SELECT *, ({num}) / nullif({den}, 0) AS p{k}_{k} FROM p{k - 1})")
        upd = ", ".join(f"p{k - 1}_{j} - p{k}_{k} * p{k - 1}_{k - j} AS p{k}_{j}" for j in range(1, k))
        stages.append(f"p{k} AS (SELECT *, {upd} FROM q{k})")
    return ",\n".join(stages)


PARTIAL_AUTOCORRELATION_SQL = f"""
WITH {_ACF_CTE},
w AS (SELECT district_id, any_value(n) AS n, {", ".join(f"max(acf) FILTER (WHERE lag = {k}) AS r{k}" for k in range(1, 6))}
      FROM r GROUP BY district_id),
{_pacf_sql(5)}
""" + " UNION ALL ".join(
    f"SELECT district_id, {k}::INTEGER AS lag, p{k}_{k} AS pacf, 1.96 / sqrt(n) AS band FROM p5" for k in range(1, 6)
)


def arima_forecast(spark: SparkSession, data_dir: str, steps: int = 26) -> DataFrame:
    """AR(1) with a constant on ln(1 + cases) per district, forecast 26 steps and back-transformed."""
    s = _series(spark, data_dir).withColumn("y", F.log1p(F.col("total_cases").cast("double")))
    fit = D.ar1_fit(s, "y", SPEC)
    fc = D.iterate_forecast(F.col("y_last"), F.col("c"), F.col("a"), steps)
    out = fit.select("district_id", "c", "a", F.posexplode(fc).alias("step", "f"))
    return out.select("district_id", (F.col("step") + 1).cast("int").alias("step"), F.expm1("f").alias("forecast"), "c", "a")


ARIMA_FORECAST_SQL = f"""
WITH RECURSIVE {labels_cte(drop_null=True)},
y AS (SELECT district_id, week_start_date, ln(1 + total_cases) AS y,
        lag(ln(1 + total_cases)) OVER (PARTITION BY district_id ORDER BY week_start_date) AS ylag FROM labels),
fit AS (SELECT district_id, regr_slope(y, ylag) AS a, regr_intercept(y, ylag) AS c, arg_max(y, week_start_date) AS y_last
        FROM y GROUP BY district_id HAVING count(*) >= 3 AND regr_sxx(y, ylag) > 0),
f(district_id, step, v, c, a) AS (
  SELECT district_id, 0, y_last, c, a FROM fit
  UNION ALL SELECT district_id, step + 1, c + a * v, c, a FROM f WHERE step < 26)
SELECT district_id, step::INTEGER AS step, exp(v) - 1 AS forecast, c, a FROM f WHERE step >= 1
"""

# Stand-in autoregressive rule: intercept and weights of the three most recent values, newest first.
RULE_INTERCEPT = 1.0
RULE_WEIGHTS = (0.5, 0.3, 0.1)


def recursive_forecast(spark: SparkSession, data_dir: str, steps: int = 26,
                       intercept: float = RULE_INTERCEPT, weights=RULE_WEIGHTS) -> DataFrame:
    """26 weekly forecasts per district by feeding each forecast into a fixed AR rule."""
    last = D.last_values(_series(spark, data_dir), "total_cases", len(weights), SPEC)
    last = last.where(F.col("n_values") >= len(weights))
    return D.recursive_forecast(last, ["district_id"], weights, intercept, steps)


RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE {labels_cte(drop_null=True)},
r AS (SELECT district_id, total_cases::DOUBLE AS v,
        row_number() OVER (PARTITION BY district_id ORDER BY week_start_date DESC) AS rn,
        count(*) OVER (PARTITION BY district_id) AS n FROM labels),
l AS (SELECT district_id, max(v) FILTER (WHERE rn = 1) AS y1, max(v) FILTER (WHERE rn = 2) AS y2,
             max(v) FILTER (WHERE rn = 3) AS y3 FROM r WHERE n >= 3 GROUP BY district_id),
f(district_id, step, y1, y2, y3) AS (
  SELECT district_id, 0, y1, y2, y3 FROM l
  UNION ALL SELECT district_id, step + 1, 1 + 0.5 * y1 + 0.3 * y2 + 0.1 * y3, y1, y2 FROM f WHERE step < 26)
SELECT district_id, step::INTEGER AS step, y1 AS forecast FROM f WHERE step >= 1
"""


def _by_district(series: DataFrame, fn, schema: str, *extra: str) -> DataFrame:
    """Run a per-series NumPy routine on each district's (date, value) rows."""
    return series.select("district_id", "week_start_date", F.col("total_cases").cast("double").alias("y"), *extra).groupBy(
        "district_id").applyInPandas(fn, schema)


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of weekly cases per district (lag by AIC, MacKinnon p-value)."""
    from weekcast.models import arima

    schema = "district_id bigint, stat double, lag int, n_obs bigint, p_value double, stationary boolean"
    return _by_district(_series(spark, data_dir), lambda pdf: arima.stationarity_frame(pdf, "district_id", "y"), schema)


def auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, ARIMA orders chosen by a stepwise AIC search, forecasting every template week.

    Weeks are counted from the district's last reported week to its last template week. Template weeks
    before that, and districts that cannot be fitted, get NULL forecasts.
    """
    from weekcast.models import arima

    schema = ("district_id bigint, last_week date, p int, d int, q int, aic double, forecasts array<double>")
    tpl = Tables(spark, data_dir).forecast_template.select("slot_id", "district_id", "week_start_date")
    last = tpl.groupBy("district_id").agg(F.max("week_start_date").alias("until"))
    series = _series(spark, data_dir).join(last, "district_id")
    fits = _by_district(series, lambda pdf: arima.auto_arima_frame(pdf, "district_id", "y", "until"), schema, "until")
    j = tpl.join(fits, "district_id", "left")
    h = (F.datediff("week_start_date", "last_week") / 7).cast("int")
    fc = F.when(h >= 1, F.get("forecasts", h - 1))
    return j.select("slot_id", "district_id", "week_start_date", "p", "d", "q", h.alias("step"), fc.alias("forecast"))


# Orders of the seasonal model: (p, d, q), (P, D, Q) and the seasonal period in weeks.
SARIMA_ORDER = (4, 1, 12)
SARIMA_SEASONAL = (1, 1, 0)
SARIMA_PERIOD = 100


def sarima_forecast(spark: SparkSession, data_dir: str, steps: int = 26, order=SARIMA_ORDER,
                    seasonal=SARIMA_SEASONAL, period: int = SARIMA_PERIOD) -> DataFrame:
    """Seasonal ARIMA forecasts of weekly cases with 95 percent bounds per district.

    Districts that cannot be fitted, such as those with a short history, get NULL forecasts and a ``reason``.
    """
    from weekcast.models import arima

    schema = "district_id bigint, step int, forecast double, lower double, upper double, reason string"
    return _by_district(latest_labels(Tables(spark, data_dir).weekly_cases),
                        lambda pdf: arima.sarima_frame(pdf, "district_id", "y", order, seasonal, period, steps), schema)


def forecast_interval_coverage(spark: SparkSession, data_dir: str, order=SARIMA_ORDER, seasonal=SARIMA_SEASONAL, period: int = SARIMA_PERIOD) -> DataFrame:
    """Share of held-out weeks whose cases lie within the seasonal model's 95 percent bounds, per district and city.

    Each district holds out as many last weeks as its city's preset forecasts, or all if it has fewer, and the
    model is fitted on the weeks before them. Districts that cannot be fitted have no scored weeks.
    """
    from weekcast.models import arima

    t = Tables(spark, data_dir)
    labels = with_preset(clean_labels(t).select("district_id", "city", "week_start_date", F.col("total_cases").cast("double").alias("y")), t.model_presets, ["horizon"])

    def cover(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_start_date", ignore_index=True)
        held = min(len(rows), int(rows["horizon"].iloc[0]))
        train, later = rows[: len(rows) - held], rows["y"].to_numpy()[len(rows) - held :]
        found = {"city": rows["city"].iloc[0], "district_id": rows["district_id"].iloc[0], "train_weeks": len(train), "held_out": held, "scored": 0, "covered": 0}
        if len(train) and held:
            bounds = arima.sarima_frame(train, "district_id", "y", order, seasonal, period, held)
            if bounds["reason"].isna().all():
                inside = (bounds["lower"].to_numpy(float) <= later) & (later <= bounds["upper"].to_numpy(float))
                found |= {"scored": held, "covered": int(inside.sum())}
        return pd.DataFrame([found])

    counts = ["train_weeks", "held_out", "scored", "covered"]
    each = labels.groupBy("district_id").applyInPandas(cover, "city string, district_id long, " + ", ".join(f"{c} long" for c in counts))
    both = each.groupingSets([("city", "district_id"), ("city",)], "city", "district_id").agg(
        *[F.sum(c).alias(c) for c in counts], F.grouping("district_id").alias("whole"))
    level = F.when(F.col("whole") == 1, "city").otherwise("district")
    return both.select(level.alias("level"), "city", "district_id", *counts, F.try_divide("covered", "scored").alias("coverage"))
