"""Per-series regression jobs: least squares per district, expanding-fold backtest and
negative binomial regression per city."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.models import linear as L
from weekcast.operators import profile as P
from weekcast.operators import splits as S
from weekcast.operators.panel import latest_labels, latest_readings, with_preset
from weekcast.plans.pipelines import COMPACT, compact_panel
from weekcast.plans.sql import labels_cte, panel_cte, preset_cte
from weekcast.session import work_path
from weekcast.sources.store import materialize, write_versioned
from weekcast.sources.tables import Tables
from weekcast.spec import KEY, TRAIN_CUTOFF, PanelSpec

SPEC = PanelSpec()
H, T = "reanalysis_specific_humidity_g_per_kg", "reanalysis_air_temp_k"


def _complete_rows(t: Tables, extra=()) -> DataFrame:
    panel = latest_readings(t.weekly_features, [H, T], extra=list(extra))
    labels = latest_labels(t.weekly_cases, drop_null=True).select(*KEY, "total_cases")
    j = panel.join(labels, KEY, "inner").where(F.col(H).isNotNull() & F.col(T).isNotNull())
    return j.withColumn("ly", F.log1p(F.col("total_cases").cast("double")))


def fit_per_series(spark: SparkSession, data_dir: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Least squares of ln(1 + cases) on humidity and temperature per district, applied to its rows."""
    rows = _complete_rows(Tables(spark, data_dir))
    train = rows.where(F.col("week_start_date") < F.lit(cutoff).cast("date"))
    coefs = L.ols2_fit(train, ["district_id"], "ly", H, T)
    out = L.predict_ols2(rows, coefs, ["district_id"], H, T)
    return out.select(*KEY, "fitted", "b0", "b1", "b2")


_ROWS_CTE = f"""{panel_cte([H, T], extra=["city"])}, {labels_cte(drop_null=True)},
rows AS (SELECT p.district_id, p.week_start_date, p.city, p.{H} AS h, p.{T} AS t, l.total_cases AS y,
           ln(1 + l.total_cases) AS ly
         FROM panel p JOIN labels l USING (district_id, week_start_date) WHERE p.{H} IS NOT NULL AND p.{T} IS NOT NULL)"""

FIT_PER_SERIES_SQL = f"""
WITH {_ROWS_CTE},
c AS ({L.ols2_sql("district_id", "ly", "h", "t", "rows", f"week_start_date < DATE '{TRAIN_CUTOFF}'")})
SELECT r.district_id, r.week_start_date, c.b0 + c.b1 * r.h + c.b2 * r.t AS fitted, c.b0, c.b1, c.b2
FROM rows r JOIN c USING (district_id)
"""


def backtest_folds(t: Tables) -> DataFrame:
    """Expanding-fold rows (district, fold, role) over complete labelled rows, with the city's preset."""
    rows = _complete_rows(t, extra=["city"])
    rows = S.number_rows(with_preset(rows.where("city is not null"), t.model_presets, ["folds", "fold_weeks"]), SPEC)
    return S.expanding_folds(rows, F.col("folds"), F.col("fold_weeks"))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-fold backtest: per fold and district, scale, fit least squares, forecast, score.

    Standard scaling of the regressors with the fold's training mean and population
    deviation does not change least-squares fitted values, so the fit uses the raw
    regressors; a constant regressor makes the system singular and skips the fold.
    The fold scores and their summary per city are written under the shared checkpoint folder.
    """
    t = Tables(spark, data_dir)
    folds = backtest_folds(t)
    keys = ["district_id", "fold"]
    coefs = L.ols2_fit(folds.where(F.col("role") == "train"), keys, "ly", H, T)
    val = L.predict_ols2(folds.where(F.col("role") == "validation"), coefs, keys, H, T)
    y = F.col("total_cases").cast("double")
    g = val.groupBy(*keys).agg(
        F.avg(F.abs(y - F.expm1("fitted"))).alias("mae"),
        F.avg((F.col("ly") - F.col("fitted")) * (F.col("ly") - F.col("fitted"))).alias("_sse"),
        F.var_pop("ly").alias("_v"),
    )
    base = work_path(spark, "backtest", unique=True)
    scores = materialize(g.select("district_id", F.col("fold").cast("int"), "mae",
                                  F.when(F.col("_v") > 0, 1 - F.col("_sse") / F.col("_v")).alias("r2")), f"{base}/folds")
    write_versioned(backtest_summary(scores, t.districts), f"{base}/cities")
    return scores


def backtest_summary(result: DataFrame, districts: DataFrame) -> DataFrame:
    """Per city: fold MAE mean and two population deviations over (district, fold) scores."""
    j = result.join(districts.select("district_id", "city"), "district_id")
    return P.fold_summary(j.withColumnRenamed("mae", "fold_mae"), ["city"], "fold_mae")


BACKTEST_SQL = f"""
WITH {_ROWS_CTE}, {preset_cte(cohorts="SELECT DISTINCT city FROM rows")},
r AS (SELECT rows.*, p.folds AS k, p.fold_weeks AS hw,
        row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn,
        count(*) OVER (PARTITION BY district_id) AS n
      FROM rows JOIN preset_row p USING (city)),
f AS (SELECT r.*, i.fold FROM r, (SELECT UNNEST(range(1, 21)) AS fold) i
      WHERE i.fold <= r.k AND r.n > r.k * r.hw AND r.rn <= r.n - (r.k - i.fold) * r.hw),
tr AS (SELECT * FROM f WHERE rn <= n - (k - fold + 1) * hw),
va AS (SELECT * FROM f WHERE rn > n - (k - fold + 1) * hw),
c AS ({L.ols2_sql("district_id, fold", "ly", "h", "t", "tr")}),
p AS (SELECT va.*, c.b0 + c.b1 * va.h + c.b2 * va.t AS fit FROM va JOIN c USING (district_id, fold))
SELECT district_id, fold::INTEGER AS fold, avg(abs(y - (exp(fit) - 1))) AS mae,
       CASE WHEN var_pop(ly) > 0 THEN 1 - avg((ly - fit) * (ly - fit)) / var_pop(ly) END AS r2
FROM p GROUP BY district_id, fold
"""

# Candidate dispersions of the negative binomial model, smallest first.
NB_ALPHAS = (1e-8, 1e-7, 1e-6, 1e-5, 1e-4)
NB_NAMES = {
    "reanalysis_specific_humidity_g_per_kg": "b_humidity",
    "reanalysis_dew_point_temp_k": "b_dew_point",
    "station_avg_temp_c": "b_station_avg",
    "station_min_temp_c": "b_station_min",
}


def negative_binomial(spark: SparkSession, data_dir: str, alphas=NB_ALPHAS, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Per city: NB2 regression on the compact readings, dispersion chosen by hold-out MAE, refitted on all rows.

    The score is the hold-out MAE of truncated forecasts, the least score wins (ties to the smaller alpha). Only
    fits that converged are compared and returned: where the final one did not, the coefficients are null, and
    where none did, alpha and score are too.
    """
    t = Tables(spark, data_dir)
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in ["total_cases", *COMPACT]])
    panel = compact_panel(t).where(complete).withColumn("_train", F.col("week_start_date") < F.lit(cutoff).cast("date"))
    both = panel.groupBy("city").agg(F.bool_or("_train").alias("_some"), F.bool_and("_train").alias("_all")).where("_some and not _all")
    panel = panel.join(both.select("city"), "city", "left_semi").select("city", "total_cases", *COMPACT, "_train").cache()
    fits = L.nb_fits(panel.where("_train"), ["city"], "total_cases", COMPACT, alphas).where("converged")
    hold = L.nb_predict(panel.where(~F.col("_train")), fits, ["city"], COMPACT)
    y = F.col("total_cases").cast("double")
    # From 2^53 on a double is a whole number, and may be too large for floor's bigint.
    whole = F.when(F.col("mu") < 2.0**53, F.floor("mu").cast("double")).otherwise(F.col("mu"))
    scores = hold.groupBy("city", "alpha").agg(F.avg(F.abs(y - whole)).alias("score"))
    best = scores.groupBy("city").agg(F.min(F.struct("score", "alpha")).alias("_b")).select("city", "_b.alpha", "_b.score")
    # One row per city, so that neither the scores nor the cities are worked out again for the result.
    chosen = panel.select("city").distinct().join(best, "city", "left").collect()
    refit = L.nb_fits(panel, ["city"], "total_cases", COMPACT, {(r.city,): r.alpha for r in chosen if r.alpha is not None}).where("converged")
    panel.unpersist()
    out = spark.createDataFrame(chosen, "city string, alpha double, score double").join(refit.drop("alpha"), "city", "left")
    return out.select("city", "alpha", "score", "b0", *[F.col(f"b_{c}").alias(n) for c, n in NB_NAMES.items()])
