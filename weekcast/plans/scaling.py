"""Encoding and scaling jobs with statistics fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.calendar import one_hot
from weekcast.operators import scalers as X
from weekcast.operators.panel import latest_readings
from weekcast.plans.sql import panel_cte
from weekcast.sources.tables import Tables
from weekcast.spec import KEY, TRAIN_CUTOFF
from weekcast.operators.joins import bounded_broadcast

# Fixed code map of the large city for label_encode; every other city is 1.
CITY_MAP = {"vrn": 0}
# Declared climate zones of the one-hot encoding, in column order.
CLIMATE_ZONES = ["tropical_wet", "tropical_dry", "highland", "coastal_arid"]


def _train(cutoff: str = TRAIN_CUTOFF):
    return F.col("week_start_date") < F.lit(cutoff).cast("date")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """City codes of every district: rank in sorted order, and from the fixed map."""
    t = Tables(spark, data_dir)
    codes = X.sorted_codes(t.cities, "city", "sorted_code")
    d = t.districts.select("district_id", "city").join(bounded_broadcast(codes), "city", "left")
    return d.select("district_id", "city", "sorted_code", X.mapped_code(F.col("city"), CITY_MAP, 1).alias("mapped_code"))


LABEL_ENCODE_SQL = """
WITH c AS (SELECT city, (dense_rank() OVER (ORDER BY city COLLATE "binary") - 1)::INTEGER AS sorted_code
           FROM (SELECT DISTINCT city FROM cities))
SELECT d.district_id, d.city, c.sorted_code, CASE WHEN d.city = 'vrn' THEN 0 ELSE 1 END AS mapped_code
FROM districts d LEFT JOIN c USING (city)
"""


def one_hot_climate_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per declared climate zone for each district, none dropped."""
    t = Tables(spark, data_dir)
    d = t.districts.select("district_id", "city").join(bounded_broadcast(t.cities.select("city", "climate_zone")), "city", "left")
    ind = one_hot(F.col("climate_zone"), CLIMATE_ZONES, "zone_")
    return d.select("district_id", *[v.alias(k) for k, v in ind.items()])


ONE_HOT_CLIMATE_ZONE_SQL = "SELECT d.district_id, " + ", ".join(
    f"coalesce((c.climate_zone = '{z}')::INTEGER, 0) AS zone_{z}" for z in CLIMATE_ZONES
) + " FROM districts d LEFT JOIN cities c USING (city)"


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air temperature z-scored with each district's training mean and population deviation."""
    x = "reanalysis_air_temp_k"
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [x])
    stats = X.fit_standard(panel, ["district_id"], x, _train())
    j = panel.join(stats, "district_id")
    z = X.standard(F.col(x), F.col("mu"), F.col("sigma"))
    return j.select(*KEY, z.alias("z"), X.inverse_standard(z, F.col("mu"), F.col("sigma")).alias("back"), "mu", "sigma")


STANDARD_SCALE_SQL = f"""
WITH {panel_cte(["reanalysis_air_temp_k"])},
s AS (SELECT district_id, avg(reanalysis_air_temp_k) AS mu, stddev_pop(reanalysis_air_temp_k) AS sigma FROM panel
      WHERE week_start_date < DATE '{TRAIN_CUTOFF}' AND reanalysis_air_temp_k IS NOT NULL GROUP BY district_id),
z AS (SELECT p.district_id, p.week_start_date, s.mu, s.sigma,
        CASE WHEN s.sigma > 0 THEN (p.reanalysis_air_temp_k - s.mu) / s.sigma ELSE p.reanalysis_air_temp_k - s.mu END AS z
      FROM panel p JOIN s USING (district_id))
SELECT district_id, week_start_date, z, CASE WHEN sigma > 0 THEN z * sigma + mu ELSE z + mu END AS back, mu, sigma FROM z
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station temperature scaled to the district's training range, and clipped to 0-1."""
    x = "station_avg_temp_c"
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [x])
    stats = X.fit_minmax(panel, ["district_id"], x, _train())
    j = panel.join(stats, "district_id")
    return j.select(*KEY, X.minmax(F.col(x), F.col("lo"), F.col("hi")).alias("scaled"),
                    X.minmax(F.col(x), F.col("lo"), F.col("hi"), clip=True).alias("clipped"))


MINMAX_SCALE_SQL = f"""
WITH {panel_cte(["station_avg_temp_c"])},
s AS (SELECT district_id, min(station_avg_temp_c) AS lo, max(station_avg_temp_c) AS hi FROM panel
      WHERE week_start_date < DATE '{TRAIN_CUTOFF}' AND station_avg_temp_c IS NOT NULL GROUP BY district_id),
z AS (SELECT p.district_id, p.week_start_date,
        CASE WHEN p.station_avg_temp_c IS NULL THEN NULL WHEN s.hi > s.lo THEN (p.station_avg_temp_c - s.lo) / (s.hi - s.lo)
             ELSE 0.0 END AS scaled
      FROM panel p JOIN s USING (district_id))
SELECT district_id, week_start_date, scaled,
       CASE WHEN scaled IS NOT NULL THEN greatest(0.0, least(1.0, scaled)) END AS clipped FROM z
"""


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """asinh rainfall minus the district's training median, over its training interquartile range."""
    x = "precipitation_amt_mm"
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [x])
    stats = X.fit_robust(panel, ["district_id"], x, _train())
    j = panel.join(stats, "district_id")
    return j.select(*KEY, X.robust(F.col(x), F.col("med"), F.col("iqr")).alias("scaled"), "med", "iqr")


ROBUST_SCALE_SQL = f"""
WITH {panel_cte(["precipitation_amt_mm"])},
s AS (SELECT district_id, quantile_cont(asinh(precipitation_amt_mm), 0.5) AS med,
        quantile_cont(asinh(precipitation_amt_mm), 0.75) - quantile_cont(asinh(precipitation_amt_mm), 0.25) AS q
      FROM panel WHERE week_start_date < DATE '{TRAIN_CUTOFF}' AND precipitation_amt_mm IS NOT NULL GROUP BY district_id)
SELECT p.district_id, p.week_start_date, (asinh(p.precipitation_amt_mm) - s.med) / CASE WHEN s.q = 0 THEN 1.0 ELSE s.q END AS scaled,
       s.med, CASE WHEN s.q = 0 THEN 1.0 ELSE s.q END AS iqr
FROM panel p JOIN s USING (district_id)
"""
