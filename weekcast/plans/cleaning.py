"""Cleaning jobs: duplicate reports, coercion, gap fills and eligibility of series.

Each job takes ``(spark, data_dir)``, reads the surveillance tables under ``data_dir`` and
returns a DataFrame; the constant beside a job is a DuckDB query over the same tables
(registered as views under their names) that states the same result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.numeric import finite_or_zero, is_non_finite
from weekcast.operators import fill as fill_ops
from weekcast.operators.panel import latest_labels, latest_readings
from weekcast.plans.sql import finite_sql, labels_cte, panel_cte
from weekcast.sources.tables import SCHEMAS, Tables
from weekcast.spec import KEY, READINGS, TRAIN_CUTOFF, PanelSpec

log = logging.getLogger(__name__)
SPEC = PanelSpec()


def before_cutoff(cutoff: str = TRAIN_CUTOFF):
    return F.col("week_start_date") < F.lit(cutoff).cast("date")


# ---------------------------------------------------------------- duplicate keys

def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """District weeks delivered more than once, with how many distinct versions exist.

    Full rows are compared as one struct: Spark's grouping treats NULL as equal to NULL
    and normalises NaN, so exact repeats collapse to one version.
    """
    f = Tables(spark, data_dir).weekly_features
    return (
        f.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*f.columns)).alias("distinct_versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where("copies > 1")
    )


DUPLICATE_KEY_REPORT_SQL = """
SELECT district_id, week_start_date, count(*) AS copies,
       count(DISTINCT (city, year, weekofyear, ndvi_ne, ndvi_nw, ndvi_se, ndvi_sw, precipitation_amt_mm,
         reanalysis_air_temp_k, reanalysis_avg_temp_k, reanalysis_dew_point_temp_k, reanalysis_max_air_temp_k,
         reanalysis_min_air_temp_k, reanalysis_precip_amt_kg_per_m2, reanalysis_relative_humidity_percent,
         reanalysis_sat_precip_amt_mm, reanalysis_specific_humidity_g_per_kg, reanalysis_tdtr_k, station_avg_temp_c,
         station_diur_temp_rng_c, station_max_temp_c, station_min_temp_c, station_precip_mm, received_at))
         AS distinct_versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM weekly_features GROUP BY district_id, week_start_date HAVING count(*) > 1
"""


# ---------------------------------------------------------------- coercion

def coerce_numeric(panel: DataFrame, readings=READINGS) -> DataFrame:
    """Row-wise sum of readings with NULL/NaN/infinity as 0, and how many were replaced."""
    total = sum((finite_or_zero(c) for c in readings), F.lit(0.0))
    zeroed = sum(((F.col(c).isNull() | is_non_finite(c)).cast("int") for c in readings), F.lit(0))
    return panel.withColumns({"value_sum": total, "zeroed": zeroed})


def coerce_numeric_values(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Model-input coercion: readings to finite numbers, label to double.

    Rows whose label is missing are rejected; their number is logged when ``report``.
    """
    t = Tables(spark, data_dir)
    panel = latest_readings(t.weekly_features, READINGS, finite=False)
    labels = latest_labels(t.weekly_cases).select(*KEY, "total_cases")
    joined = panel.join(labels, KEY, "inner")
    if report:
        rejected = joined.where(F.col("total_cases").isNull()).count()
        log.warning("coerce_numeric_values: %d rows rejected for a missing label", rejected)
    out = coerce_numeric(joined.where(F.col("total_cases").isNotNull()))
    return out.select(*KEY, "value_sum", "zeroed", F.col("total_cases").cast("double").alias("total_cases"))


COERCE_NUMERIC_VALUES_SQL = f"""
WITH {panel_cte(READINGS, finite=False)}, {labels_cte()}
SELECT p.district_id, p.week_start_date,
  {" + ".join(f"coalesce({finite_sql('p.' + c)}, 0)" for c in READINGS)} AS value_sum,
  ({" + ".join(f"CAST(p.{c} IS NULL OR isnan(p.{c}) OR isinf(p.{c}) AS INTEGER)" for c in READINGS)}) AS zeroed,
  CAST(l.total_cases AS DOUBLE) AS total_cases
FROM panel p JOIN labels l USING (district_id, week_start_date)
WHERE l.total_cases IS NOT NULL
"""


# ---------------------------------------------------------------- eligibility

def eligible_series(spark: SparkSession, data_dir: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Districts with both training and validation rows under a date cutoff."""
    t = Tables(spark, data_dir)
    weeks = t.weekly_features.select(*KEY).distinct()
    labels = latest_labels(t.weekly_cases, drop_null=True).select(*KEY)
    rows = weeks.join(labels, KEY, "inner")
    train = before_cutoff(cutoff)
    return rows.groupBy("district_id").agg(
        F.count_if(train).alias("train_rows"),
        F.count_if(~train).alias("validation_rows"),
    ).withColumn("eligible", (F.col("train_rows") > 0) & (F.col("validation_rows") > 0))


ELIGIBLE_SERIES_SQL = f"""
WITH {labels_cte(drop_null=True)},
rows AS (SELECT DISTINCT f.district_id, f.week_start_date FROM weekly_features f
         JOIN labels l USING (district_id, week_start_date))
SELECT district_id,
  count(*) FILTER (WHERE week_start_date < DATE '{TRAIN_CUTOFF}') AS train_rows,
  count(*) FILTER (WHERE week_start_date >= DATE '{TRAIN_CUTOFF}') AS validation_rows,
  (count(*) FILTER (WHERE week_start_date < DATE '{TRAIN_CUTOFF}') > 0
   AND count(*) FILTER (WHERE week_start_date >= DATE '{TRAIN_CUTOFF}') > 0) AS eligible
FROM rows GROUP BY district_id
"""


# ---------------------------------------------------------------- fills

FFILL_COLS = ["reanalysis_specific_humidity_g_per_kg", "station_avg_temp_c"]


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry each district's last known humidity and station temperature forward."""
    panel = latest_readings(Tables(spark, data_dir).weekly_features, FFILL_COLS)
    return fill_ops.forward_fill(panel, FFILL_COLS, SPEC).select(*KEY, *FFILL_COLS)


FORWARD_FILL_SQL = f"""
WITH {panel_cte(FFILL_COLS)}
SELECT district_id, week_start_date,
  {", ".join(f"last_value({c} IGNORE NULLS) OVER (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in FFILL_COLS)}
FROM panel
"""

BOTH_WAYS_COLS = ["ndvi_ne", "station_precip_mm"]


def fill_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill vegetation and station rainfall forward, then backward, then with zero."""
    panel = latest_readings(Tables(spark, data_dir).weekly_features, BOTH_WAYS_COLS)
    return fill_ops.fill_both_ways(panel, BOTH_WAYS_COLS, SPEC, final=0.0).select(*KEY, *BOTH_WAYS_COLS)


FILL_BOTH_WAYS_SQL = f"""
WITH {panel_cte(BOTH_WAYS_COLS)}
SELECT district_id, week_start_date,
  {", ".join(f'''coalesce(
     last_value({c} IGNORE NULLS) OVER (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
     first_value({c} IGNORE NULLS) OVER (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
     0.0) AS {c}''' for c in BOTH_WAYS_COLS)}
FROM panel
"""


def impute_training_median(spark: SparkSession, data_dir: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Missing station temperature takes the district's training median, then 0."""
    c = "station_avg_temp_c"
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [c])
    out = fill_ops.impute_median(panel, [c], before_cutoff(cutoff), SPEC, final=0.0, keep_stats=True)
    return out.select(*KEY, c, F.col(c + "_median").alias("train_median"))


IMPUTE_TRAINING_MEDIAN_SQL = f"""
WITH {panel_cte(["station_avg_temp_c"])},
med AS (SELECT district_id, median(station_avg_temp_c) AS m FROM panel
        WHERE week_start_date < DATE '{TRAIN_CUTOFF}' GROUP BY district_id)
SELECT p.district_id, p.week_start_date, coalesce(p.station_avg_temp_c, med.m, 0.0) AS station_avg_temp_c,
       med.m AS train_median
FROM panel p LEFT JOIN med USING (district_id)
"""

NON_FINITE_COLS = ["precipitation_amt_mm", "station_precip_mm"]


def replace_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero missing and non-finite rainfall on every delivery; repeats are counted."""
    f = Tables(spark, data_dir).weekly_features
    key = [*KEY, "received_at"]
    g = f.groupBy(*key).agg(F.max(F.struct(*NON_FINITE_COLS)).alias("_v"), F.count(F.lit(1)).alias("n"))
    return g.select(*key, *[finite_or_zero(F.col(f"_v.{c}")).alias(c) for c in NON_FINITE_COLS], "n")


REPLACE_NON_FINITE_SQL = f"""
SELECT district_id, week_start_date, received_at,
  {", ".join(f"CASE WHEN arg_max({c}, ({', '.join(NON_FINITE_COLS)})) IS NULL OR isnan(arg_max({c}, ({', '.join(NON_FINITE_COLS)}))) OR isinf(arg_max({c}, ({', '.join(NON_FINITE_COLS)}))) THEN 0.0 ELSE arg_max({c}, ({', '.join(NON_FINITE_COLS)})) END AS {c}" for c in NON_FINITE_COLS)},
  count(*) AS n
FROM weekly_features GROUP BY district_id, week_start_date, received_at
"""


def fill_warmup_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template slots without a forecast take the district's earliest available one."""
    t = Tables(spark, data_dir)
    stored = t.stored_forecasts.select("slot_id", "total_cases")
    slots = t.forecast_template.select("slot_id", "district_id").join(stored, "slot_id", "left")
    out = fill_ops.fill_warmup(slots, "total_cases", ["district_id"], "slot_id", flag="filled")
    return out.select("slot_id", "district_id", "total_cases", "filled")


FILL_WARMUP_FORECASTS_SQL = """
WITH s AS (SELECT t.slot_id, t.district_id, f.total_cases FROM forecast_template t
           LEFT JOIN stored_forecasts f USING (slot_id)),
firsts AS (SELECT district_id, arg_min(total_cases, slot_id) AS first_value FROM s
           WHERE total_cases IS NOT NULL GROUP BY district_id)
SELECT s.slot_id, s.district_id, coalesce(s.total_cases, firsts.first_value) AS total_cases,
       (s.total_cases IS NULL AND firsts.first_value IS NOT NULL) AS filled
FROM s LEFT JOIN firsts USING (district_id)
"""


# ---------------------------------------------------------------- series inventory

def series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct weeks, labelled weeks, date span and column count per district."""
    t = Tables(spark, data_dir)
    f = t.weekly_features
    per_week = f.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    labelled = t.weekly_cases.where(F.col("total_cases").isNotNull()).select(*KEY).distinct().withColumn("_l", F.lit(1))
    j = per_week.join(labelled, KEY, "left")
    ncols = len(SCHEMAS["weekly_features"].fields)
    return j.groupBy("district_id").agg(
        F.sum("_n").alias("raw_rows"),
        F.count(F.lit(1)).alias("weeks"),
        F.count("_l").alias("labelled_weeks"),
        F.min("week_start_date").alias("first_week"),
        F.max("week_start_date").alias("last_week"),
    ).withColumn("columns", F.lit(ncols))


SERIES_COUNTS_SQL = """
WITH w AS (SELECT district_id, week_start_date, count(*) AS n FROM weekly_features GROUP BY ALL),
l AS (SELECT DISTINCT district_id, week_start_date FROM weekly_cases WHERE total_cases IS NOT NULL)
SELECT w.district_id, sum(n)::BIGINT AS raw_rows, count(*) AS weeks, count(l.district_id) AS labelled_weeks,
       min(w.week_start_date) AS first_week, max(w.week_start_date) AS last_week, 26 AS columns
FROM w LEFT JOIN l USING (district_id, week_start_date) GROUP BY w.district_id
"""


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series keys present in the readings with their registered city."""
    t = Tables(spark, data_dir)
    ids = t.weekly_features.select("district_id").distinct()
    d = t.districts.select("district_id", "city").withColumn("registered", F.lit(True))
    return ids.join(d, "district_id", "left").select(
        "district_id", "city", F.coalesce("registered", F.lit(False)).alias("registered")
    )


DISTINCT_SERIES_SQL = """
SELECT f.district_id, d.city, d.district_id IS NOT NULL AS registered
FROM (SELECT DISTINCT district_id FROM weekly_features) f LEFT JOIN districts d USING (district_id)
"""
