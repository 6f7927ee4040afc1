"""The full model table: lags and rolling statistics of all readings, with calendar, product and vegetation columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.calendar import season
from weekcast.operators.panel import by_district, with_preset
from weekcast.plans.surveillance import clean_panel
from weekcast.sources.ingest import INGEST_WEEKLY_FEATURES_SQL
from weekcast.sources.tables import Tables
from weekcast.spec import KEY, READINGS

ORDERED = sorted(READINGS)
VEGETATION = [r for r in ORDERED if r.startswith("ndvi_")]
PRODUCTS = [("reanalysis_air_temp_k", "reanalysis_relative_humidity_percent"), ("reanalysis_air_temp_k", "reanalysis_specific_humidity_g_per_kg"),
            ("reanalysis_avg_temp_k", "reanalysis_relative_humidity_percent"), ("reanalysis_avg_temp_k", "reanalysis_specific_humidity_g_per_kg")]
SEASONS = ("spring", "summer", "autumn", "winter")


def lagged(values: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    """Rows x columns x lags: each value so many rows earlier, 0 before the first row."""
    n = len(values)
    return np.stack([np.vstack([np.zeros((min(k, n), values.shape[1])), values[: max(0, n - k)]]) for k in lags], 2) if len(lags) else np.zeros((*values.shape, 0))


def rolling(values: np.ndarray, windows: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows x columns x windows: mean and sample deviation of the current and earlier rows, as many as there are."""
    means, deviations = np.zeros((*values.shape, len(windows))), np.zeros((*values.shape, len(windows)))
    for w, size in enumerate(windows):
        front = np.full((size - 1, values.shape[1]), np.nan)
        frames = np.lib.stride_tricks.sliding_window_view(np.vstack([front, values]), size, axis=0)
        count = np.minimum(np.arange(1, len(values) + 1), size)[:, None]
        means[:, :, w] = np.nansum(frames, 2) / count
        squares = np.nansum((frames - means[:, :, w, None]) ** 2, 2)
        deviations[:, :, w] = np.sqrt(squares / np.maximum(1, count - 1))
    return means, deviations


def district_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Filled readings, lags and rolling statistics of one district, with its preset's lags and windows."""
    rows = rows.sort_values("week_start_date", ignore_index=True)
    filled = rows[ORDERED].astype(float).ffill().bfill().fillna(0.0).to_numpy()
    lags, windows = (list(rows[c].iloc[0]) if rows[c].iloc[0] is not None else [] for c in ("lags", "windows"))
    tables = [lagged(filled, lags), *rolling(filled, windows)]
    flat = [list(np.nan_to_num(x, nan=0.0, posinf=0.0, neginf=0.0).reshape(len(rows), -1)) for x in tables]
    return pd.DataFrame({**{c: rows[c] for c in [*KEY, "city", "weekofyear"]}, "filled": list(filled),
                         **dict(zip(("lag_values", "rolling_means", "rolling_stds"), flat))})


def build_full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean district week with the features of all 20 readings that its city's preset names.

    One shuffle by district serves every gap fill, lag and rolling statistic; a district's history is one group.
    """
    t = Tables(spark, data_dir)
    t.weekly_features = by_district(t.weekly_features)
    rows = with_preset(clean_panel(t).select(*KEY, "city", "weekofyear", *ORDERED), t.model_presets, ["lags", "windows"])
    wide = rows.groupBy("district_id").applyInPandas(
        district_windows, "district_id long, week_start_date date, city string, weekofyear int, filled array<double>, "
                          "lag_values array<double>, rolling_means array<double>, rolling_stds array<double>")
    value = {r: F.get("filled", F.lit(k)) for k, r in enumerate(ORDERED)}
    turn = lambda part, period: 2 * F.pi() * part / period
    month, week = turn(F.month("week_start_date"), 12), turn(F.col("weekofyear"), 52)
    finite = lambda c: F.when(F.abs(c) < float("inf"), c).otherwise(0.0)
    mean = sum(value[r] for r in VEGETATION) / len(VEGETATION)
    spread = F.sqrt(sum((value[r] - mean) * (value[r] - mean) for r in VEGETATION) / (len(VEGETATION) - 1))
    named = season(F.month("week_start_date"))
    return wide.select(
        *KEY, "city", "lag_values", "rolling_means", "rolling_stds", F.sin(month).alias("month_sin"), F.cos(month).alias("month_cos"),
        F.sin(week).alias("week_sin"), F.cos(week).alias("week_cos"), *[(named == s).cast("int").alias(f"is_{s}") for s in SEASONS],
        F.array(*[finite(value[a] * value[b]) for a, b in PRODUCTS]).alias("products"), finite(mean).alias("ndvi_mean"), finite(spread).alias("ndvi_std"))


def _filled(c: str) -> str:
    return (f"coalesce(last_value({c} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"first_value({c} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0.0) AS {c}")


BUILD_FULL_FEATURE_TABLE_SQL = f"""
WITH panel AS ({INGEST_WEEKLY_FEATURES_SQL}),
preset AS (SELECT c.city, coalesce(o.lags, d.lags) AS lags, coalesce(o.windows, d.windows) AS windows FROM (SELECT DISTINCT city FROM panel) c
           LEFT JOIN model_presets o USING (city) LEFT JOIN (SELECT * FROM model_presets WHERE city IS NULL) d ON TRUE),
f AS (SELECT district_id, week_start_date, city, weekofyear, row_number() OVER w AS rn, {", ".join(map(_filled, ORDERED))}
      FROM panel WINDOW w AS (PARTITION BY district_id ORDER BY week_start_date)),
v AS (SELECT district_id, rn, UNNEST(range({len(ORDERED)})) AS i, UNNEST([{", ".join(ORDERED)}]) AS x FROM f),
l AS (SELECT q.district_id, q.rn, list(coalesce(v.x, 0.0) ORDER BY i.i, k.j) AS lag_values
      FROM f q JOIN preset p USING (city), (SELECT UNNEST(range({len(ORDERED)})) AS i) i, LATERAL (SELECT UNNEST(p.lags) AS k, UNNEST(range(len(p.lags))) AS j) k
      LEFT JOIN v ON v.district_id = q.district_id AND v.rn = q.rn - k.k AND v.i = i.i GROUP BY ALL),
s AS (SELECT q.district_id, q.rn, v.i, k.j, avg(v.x) AS m, coalesce(stddev_samp(v.x), 0.0) AS s
      FROM f q JOIN preset p USING (city), LATERAL (SELECT UNNEST(p.windows) AS n, UNNEST(range(len(p.windows))) AS j) k
      JOIN v ON v.district_id = q.district_id AND v.rn BETWEEN q.rn - k.n + 1 AND q.rn GROUP BY ALL),
r AS (SELECT district_id, rn, list(m ORDER BY i, j) AS rolling_means, list(s ORDER BY i, j) AS rolling_stds FROM s GROUP BY ALL)
SELECT district_id, week_start_date, city, lag_values, rolling_means, rolling_stds,
       sin(2 * pi() * month(week_start_date) / 12) AS month_sin, cos(2 * pi() * month(week_start_date) / 12) AS month_cos,
       sin(2 * pi() * weekofyear / 52) AS week_sin, cos(2 * pi() * weekofyear / 52) AS week_cos,
       {", ".join(f"((month(week_start_date) - 1) // 3 = {k})::INTEGER AS is_{s}" for k, s in enumerate(SEASONS))},
       [{", ".join(f"{a} * {b}" for a, b in PRODUCTS)}] AS products,
       list_avg([{", ".join(VEGETATION)}]) AS ndvi_mean, list_stddev_samp([{", ".join(VEGETATION)}]) AS ndvi_std
FROM f JOIN l USING (district_id, rn) JOIN r USING (district_id, rn)
"""
