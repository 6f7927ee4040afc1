"""Profiling and scoring jobs over the surveillance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.operators import profile as P
from weekcast.operators.joins import latest_per_key
from weekcast.operators.panel import latest_labels, latest_readings, with_preset
from weekcast.plans.sql import finite_sql, labels_cte, panel_cte, preset_cte
from weekcast.sources.tables import Tables
from weekcast.spec import KEY, READINGS


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and reading: rows, NULL, NaN and infinite values over all deliveries."""
    f = Tables(spark, data_dir).weekly_features
    out = P.null_profile(f, ["city"], READINGS)
    return out.select("city", "column_name", "rows", "nulls", "nans", "infinities", "any_missing")


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT city, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan({c})) AS nans, count(*) FILTER (WHERE isinf({c})) AS infinities,
  (count(*) FILTER (WHERE {c} IS NULL) + count(*) FILTER (WHERE isnan({c}))) > 0 AS any_missing
FROM weekly_features GROUP BY city"""
    for c in READINGS
)


def _labels_with_city(t: Tables, drop_null: bool = True) -> DataFrame:
    return latest_labels(t.weekly_cases, extra=["city"], drop_null=drop_null)


def target_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance and dispersion of weekly cases per district."""
    labels = latest_labels(Tables(spark, data_dir).weekly_cases, drop_null=True)
    return P.moments(labels, ["district_id"], "total_cases").select("district_id", "n", "mean", "variance", "dispersion")


TARGET_MOMENTS_SQL = f"""
WITH {labels_cte(drop_null=True)}
SELECT district_id, count(*) AS n, avg(total_cases) AS mean, var_samp(total_cases) AS variance,
       CASE WHEN avg(total_cases) = 0 THEN NULL ELSE var_samp(total_cases) / avg(total_cases) END AS dispersion
FROM labels GROUP BY district_id
"""


def target_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of weekly case counts per city."""
    labels = _labels_with_city(Tables(spark, data_dir))
    return P.histogram(labels, ["city"], "total_cases", bins).select("city", F.col("bin").cast("int"), "lower", "upper", "count")


TARGET_HISTOGRAM_SQL = f"""
WITH {labels_cte(drop_null=True, extra=["city"])},
s AS (SELECT city, min(total_cases)::DOUBLE AS lo, max(total_cases)::DOUBLE AS hi,
             (max(total_cases) - min(total_cases)) / 10.0 AS w FROM labels GROUP BY city),
b AS (SELECT l.city, CASE WHEN s.w = 0 THEN 1 ELSE least(floor((l.total_cases - s.lo) / s.w)::INTEGER + 1, 10) END AS bin
      FROM labels l JOIN s USING (city)),
c AS (SELECT city, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT s.*, UNNEST(range(1, 11)) AS bin FROM s)
SELECT g.city, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (city, bin)
"""


def target_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of ln(1 + weekly cases) per city on the grid 0, 0.1, ..., 10."""
    labels = _labels_with_city(Tables(spark, data_dir)).withColumn("x", F.log1p(F.col("total_cases").cast("double")))
    return P.kernel_density(labels, ["city"], "x").select("city", "grid", "density")


TARGET_KERNEL_DENSITY_SQL = f"""
WITH {labels_cte(drop_null=True, extra=["city"])},
x AS (SELECT city, ln(1 + total_cases) AS x FROM labels),
s AS (SELECT city, count(*) AS n, stddev_samp(x) AS sd FROM x GROUP BY city HAVING count(*) >= 2 AND stddev_samp(x) > 0),
h AS (SELECT city, n, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT UNNEST(range(0, 101)) AS i)
SELECT h.city, g.i / 10.0 AS grid,
       sum(exp(-0.5 * pow((g.i / 10.0 - x.x) / h.h, 2)) / sqrt(2 * pi())) / (h.n * h.h) AS density
FROM h JOIN x USING (city) CROSS JOIN g GROUP BY h.city, g.i, h.n, h.h
"""


def _finite_panel(t: Tables) -> DataFrame:
    return latest_readings(t.weekly_features, READINGS, extra=["city"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of readings per city over rows where both are present."""
    panel = _finite_panel(Tables(spark, data_dir))
    return P.correlation_matrix(panel, ["city"], READINGS).select("city", "col_a", "col_b", "n", "r")


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN "
            f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END")


CORRELATION_MATRIX_SQL = f"""
WITH {panel_cte(READINGS, extra=["city"])}
""" + " UNION ALL ".join(
    f"SELECT city, '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n, {_corr_sql(a, b)} AS r FROM panel GROUP BY city"
    for a in READINGS for b in READINGS if a != b
)


def _reading_target_r(t: Tables) -> DataFrame:
    panel = _finite_panel(t)
    labels = latest_labels(t.weekly_cases).select(*KEY, "total_cases")
    joined = panel.join(labels, KEY, "inner")
    return P.target_correlation(joined, ["city"], READINGS, "total_cases")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings ranked by signed correlation with weekly cases, per city."""
    r = _reading_target_r(Tables(spark, data_dir))
    return P.rank_by(r, ["city"], "r", "column_name").select("city", "column_name", "r", F.col("rank").cast("int"))


_TARGET_R_CTE = f"""{panel_cte(READINGS, extra=["city"])}, {labels_cte()},
j AS (SELECT p.*, l.total_cases::DOUBLE AS y FROM panel p JOIN labels l USING (district_id, week_start_date)),
r AS ({" UNION ALL ".join(f"SELECT city, '{c}' AS column_name, {_corr_sql(c, 'y')} AS r FROM j GROUP BY city" for c in READINGS)})"""

TARGET_CORRELATION_SQL = f"""
WITH {_TARGET_R_CTE}
SELECT city, column_name, r,
       row_number() OVER (PARTITION BY city ORDER BY r DESC NULLS LAST, column_name)::INTEGER AS rank
FROM r
"""


def top_k_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k readings most positively correlated with cases, per city."""
    r = _reading_target_r(Tables(spark, data_dir)).where(F.col("r").isNotNull())
    ranked = P.rank_by(r, ["city"], "r", "column_name")
    return ranked.where(F.col("rank") <= k).select("city", F.col("rank").cast("int"), "column_name", "r")


TOP_K_FEATURES_SQL = f"""
WITH {_TARGET_R_CTE},
k AS (SELECT city, row_number() OVER (PARTITION BY city ORDER BY r DESC, column_name)::INTEGER AS rank, column_name, r
      FROM r WHERE r IS NOT NULL)
SELECT * FROM k WHERE rank <= 10
"""


def select_by_correlation(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """Readings whose absolute correlation with cases exceeds the threshold, per city."""
    r = _reading_target_r(Tables(spark, data_dir))
    return r.where(F.abs("r") > threshold).select("city", "column_name", "r")


SELECT_BY_CORRELATION_SQL = f"""
WITH {_TARGET_R_CTE}
SELECT city, column_name, r FROM r WHERE abs(r) > 0.15
"""


def approx_case_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of weekly cases per city (rank error 1/accuracy)."""
    labels = _labels_with_city(Tables(spark, data_dir))
    q = F.percentile_approx("total_cases", [0.25, 0.5, 0.75, 0.95], accuracy)
    g = labels.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("city", "n", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])])


def _pairs(t: Tables) -> DataFrame:
    stored = t.stored_forecasts.where(F.col("total_cases").isNotNull()).select(*KEY, F.col("total_cases").alias("p"))
    labels = latest_labels(t.weekly_cases, drop_null=True).select(*KEY, F.col("total_cases").alias("y"))
    return stored.join(labels, KEY, "inner")


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and log-space R squared of stored forecasts against reported cases."""
    return P.error_metrics(_pairs(Tables(spark, data_dir)), ["district_id"], "y", "p")


_PAIRS_CTE = f"""{labels_cte(drop_null=True)},
pairs AS (SELECT s.district_id, s.week_start_date, s.total_cases::DOUBLE AS p, l.total_cases::DOUBLE AS y
          FROM stored_forecasts s JOIN labels l USING (district_id, week_start_date) WHERE s.total_cases IS NOT NULL)"""

FORECAST_ERRORS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT district_id, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN var_pop(ln(1 + y)) > 0 THEN 1 - avg(pow(ln(1 + y) - ln(1 + p), 2)) / var_pop(ln(1 + y)) END AS r2_log
FROM pairs GROUP BY district_id
"""


def macro_average_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over cities of each city's forecast MAE."""
    t = Tables(spark, data_dir)
    pairs = _pairs(t).join(t.districts.select("district_id", "city"), "district_id", "left")
    per_city = pairs.groupBy("city").agg(F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"), F.count(F.lit(1)).alias("n"))
    return per_city.agg(
        F.avg("mae").alias("macro_mae"), F.count("mae").alias("cities"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("pairs")
    )


MACRO_AVERAGE_MAE_SQL = f"""
WITH {_PAIRS_CTE},
c AS (SELECT d.city, avg(abs(y - p)) AS mae, count(*) AS n FROM pairs LEFT JOIN districts d USING (district_id) GROUP BY d.city)
SELECT avg(mae) AS macro_mae, count(mae) AS cities, coalesce(sum(n), 0)::BIGINT AS pairs FROM c
"""


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold MAE of a naive last-value forecast, summarised per city.

    Fold i of k validates rows N-(k-i+1)h+1 .. N-(k-i)h of each district and forecasts
    them with the count of row N-(k-i+1)h; fold errors are pooled over the city.
    """
    t = Tables(spark, data_dir)
    labels = _labels_with_city(t)
    w = Window.partitionBy("district_id").orderBy("week_start_date")
    rows = labels.withColumn("rn", F.row_number().over(w)).withColumn(
        "N", F.count(F.lit(1)).over(Window.partitionBy("district_id"))
    )
    rows = with_preset(rows.where("city is not null"), t.model_presets, ["folds", "fold_weeks"])
    rows = rows.where(F.col("N") > F.col("folds") * F.col("fold_weeks"))
    back = F.col("N") - F.col("rn")
    m = F.floor(back / F.col("fold_weeks")).cast("int")
    val = rows.where(m < F.col("folds")).withColumn("fold", F.col("folds") - m)
    anchors = rows.where(
        (back % F.col("fold_weeks") == 0) & (back >= F.col("fold_weeks")) & (back <= F.col("folds") * F.col("fold_weeks"))
    ).select("district_id", (F.col("folds") - (back / F.col("fold_weeks")).cast("int") + 1).alias("fold"),
             F.col("total_cases").alias("forecast"))
    j = val.join(anchors, ["district_id", "fold"])
    fold_mae = j.groupBy("city", "fold").agg(F.avg(F.abs(F.col("total_cases") - F.col("forecast"))).alias("fold_mae"))
    return P.fold_summary(fold_mae, ["city"], "fold_mae").select("city", "folds", "mean_mae", "two_sd")


FOLD_SUMMARY_SQL = f"""
WITH {labels_cte(drop_null=True, extra=["city"])},
{preset_cte(cohorts="SELECT DISTINCT city FROM labels")},
r AS (SELECT l.*, p.folds AS k, p.fold_weeks AS h,
        row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn,
        count(*) OVER (PARTITION BY district_id) AS n
      FROM labels l JOIN preset_row p USING (city)),
f AS (SELECT r.*, i.fold FROM r, (SELECT UNNEST(range(1, 11)) AS fold) i WHERE i.fold <= r.k AND r.n > r.k * r.h),
v AS (SELECT * FROM f WHERE rn > n - (k - fold + 1) * h AND rn <= n - (k - fold) * h),
a AS (SELECT district_id, fold, total_cases AS forecast FROM f WHERE rn = n - (k - fold + 1) * h),
e AS (SELECT v.city, v.fold, avg(abs(v.total_cases - a.forecast)) AS fold_mae FROM v JOIN a USING (district_id, fold) GROUP BY ALL)
SELECT city, count(*)::INTEGER AS folds, avg(fold_mae) AS mean_mae, 2 * stddev_pop(fold_mae) AS two_sd FROM e GROUP BY city
"""
