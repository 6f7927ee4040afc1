"""Sequence-sample and signal-feature jobs over trailing windows of each district."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.numeric import finite_or_zero
from weekcast.operators import sequences as Q
from weekcast.operators.panel import latest_labels, latest_readings
from weekcast.plans.sql import labels_cte, panel_cte
from weekcast.sources.tables import Tables
from weekcast.spec import KEY, PanelSpec

SPEC = PanelSpec()

PAST_FEATURES = [
    "ndvi_ne", "ndvi_nw", "ndvi_se", "ndvi_sw", "precipitation_amt_mm", "reanalysis_air_temp_k",
    "reanalysis_specific_humidity_g_per_kg", "station_avg_temp_c", "station_precip_mm",
]
PADDED_FEATURES = ["reanalysis_air_temp_k", "reanalysis_specific_humidity_g_per_kg", "precipitation_amt_mm"]


def _zeroed_panel(t: Tables, cols) -> DataFrame:
    panel = latest_readings(t.weekly_features, cols, finite=False)
    return panel.withColumns({c: finite_or_zero(c) for c in cols})


def past_windows(spark: SparkSession, data_dir: str, length: int = 10, extra: Sequence[str] = ()) -> DataFrame:
    """For each labelled row, the previous ten rows of nine readings (oldest first), and the ``extra`` columns of its report."""
    t = Tables(spark, data_dir)
    panel = _zeroed_panel(t, PAST_FEATURES)
    labels = latest_labels(t.weekly_cases, extra=extra).select(*KEY, "total_cases", *extra)
    j = panel.join(labels, KEY, "inner")
    out = j.withColumn("window", Q.past_window(Q.vector(PAST_FEATURES), length, SPEC))
    out = out.where((F.size("window") == length) & F.col("total_cases").isNotNull())
    return out.select(*KEY, "window", F.col("total_cases").alias("label"), *extra)


def _zero_sql(cols):
    return ", ".join(f"coalesce(CASE WHEN isnan({c}) OR isinf({c}) THEN 0.0 ELSE {c} END, 0.0) AS {c}" for c in cols)


PAST_WINDOWS_SQL = f"""
WITH {panel_cte(PAST_FEATURES, finite=False)}, {labels_cte()},
z AS (SELECT district_id, week_start_date, {_zero_sql(PAST_FEATURES)} FROM panel),
j AS (SELECT z.*, l.total_cases FROM z JOIN labels l USING (district_id, week_start_date)),
w AS (SELECT district_id, week_start_date, total_cases,
        list([{", ".join(PAST_FEATURES)}]) OVER (PARTITION BY district_id ORDER BY week_start_date
          ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "window" FROM j)
SELECT district_id, week_start_date, "window", total_cases AS label FROM w
WHERE len("window") = 10 AND total_cases IS NOT NULL
"""


def padded_windows(spark: SparkSession, data_dir: str, length: int = 52) -> DataFrame:
    """For every row, the last 52 rows including itself, zero-padded at the front, with its label."""
    t = Tables(spark, data_dir)
    panel = _zeroed_panel(t, PADDED_FEATURES)
    labels = latest_labels(t.weekly_cases).select(*KEY, "total_cases")
    j = panel.join(labels, KEY, "left")
    out = Q.windows_frame(j, PADDED_FEATURES, length, SPEC, name="window", steps="steps")
    return out.select(*KEY, "window", "steps", F.col("total_cases").alias("label"))


PADDED_WINDOWS_SQL = f"""
WITH {panel_cte(PADDED_FEATURES, finite=False)}, {labels_cte()},
z AS (SELECT district_id, week_start_date, {_zero_sql(PADDED_FEATURES)} FROM panel),
j AS (SELECT z.*, l.total_cases FROM z LEFT JOIN labels l USING (district_id, week_start_date)),
w AS (SELECT district_id, week_start_date, total_cases,
        list([{", ".join(PADDED_FEATURES)}]) OVER (PARTITION BY district_id ORDER BY week_start_date
          ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS arr FROM j)
SELECT district_id, week_start_date,
       list_concat(list_transform(range(52 - len(arr)), lambda i: [0.0, 0.0, 0.0]), arr) AS window,
       len(arr)::INTEGER AS steps, total_cases AS label
FROM w
"""


def _scalar_windows(t: Tables, col: str, length: int) -> DataFrame:
    panel = _zeroed_panel(t, [col])
    return Q.scalar_window(panel, col, length, SPEC, name="x")


def _scalar_window_sql(col: str) -> str:
    return f"""{panel_cte([col], finite=False)},
z AS (SELECT district_id, week_start_date, {_zero_sql([col])} FROM panel),
a AS (SELECT district_id, week_start_date, list({col}) OVER (PARTITION BY district_id ORDER BY week_start_date
        ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS arr FROM z),
w AS (SELECT district_id, week_start_date,
        list_concat(list_transform(range(52 - len(arr)), lambda i: 0.0), arr) AS x FROM a)"""


def wavelet_features(spark: SparkSession, data_dir: str, length: int = 52) -> DataFrame:
    """One-level 5/3 wavelet approximation and detail of each 52-week window of air temperature."""
    w = _scalar_windows(Tables(spark, data_dir), "reanalysis_air_temp_k", length)
    approx, detail = Q.wavelet(F.col("x"), length)
    return w.select(*KEY, approx.alias("approx"), detail.alias("detail"))


def _mirror(idx: str) -> str:
    return f"(CASE WHEN {idx} < 0 THEN -1 - ({idx}) WHEN {idx} > 51 THEN 103 - ({idx}) ELSE {idx} END)"


def _taps_sql(taps) -> str:
    return " + ".join(
        f"{t * Q.SQRT2!r} * x[{_mirror(f'2 * i + 1 - {j}')} + 1]" for j, t in enumerate(taps) if t != 0.0
    )


WAVELET_FEATURES_SQL = f"""
WITH {_scalar_window_sql("reanalysis_air_temp_k")}
SELECT district_id, week_start_date,
       list_transform(range(28), lambda i: {_taps_sql(Q.LOW_TAPS)}) AS approx,
       list_transform(range(28), lambda i: {_taps_sql(Q.HIGH_TAPS)}) AS detail
FROM w
"""


def resample_windows(spark: SparkSession, data_dir: str, length: int = 52, size: int = 28) -> DataFrame:
    """Each 52-week window of humidity linearly resampled to 28 points."""
    w = _scalar_windows(Tables(spark, data_dir), "reanalysis_specific_humidity_g_per_kg", length)
    return w.select(*KEY, Q.resample(F.col("x"), length, size).alias("resampled"))


RESAMPLE_WINDOWS_SQL = f"""
WITH {_scalar_window_sql("reanalysis_specific_humidity_g_per_kg")}
SELECT district_id, week_start_date,
  list_transform(range(28), lambda i:
    x[floor(greatest(0.0, least(51.0, (i + 0.5) * 52 / 28 - 0.5)))::INTEGER + 1]
      * (1 - (greatest(0.0, least(51.0, (i + 0.5) * 52 / 28 - 0.5)) - floor(greatest(0.0, least(51.0, (i + 0.5) * 52 / 28 - 0.5)))))
    + x[least(floor(greatest(0.0, least(51.0, (i + 0.5) * 52 / 28 - 0.5)))::INTEGER + 1, 51) + 1]
      * (greatest(0.0, least(51.0, (i + 0.5) * 52 / 28 - 0.5)) - floor(greatest(0.0, least(51.0, (i + 0.5) * 52 / 28 - 0.5))))
  ) AS resampled
FROM w
"""


def fourier_features(spark: SparkSession, data_dir: str, length: int = 52) -> DataFrame:
    """Orthonormal DFT coefficients (real and imaginary) of each 52-week window of rainfall."""
    w = _scalar_windows(Tables(spark, data_dir), "precipitation_amt_mm", length)
    re, im = Q.fourier(F.col("x"), length)
    return w.select(*KEY, re.alias("re"), im.alias("im"))


FOURIER_FEATURES_SQL = f"""
WITH {_scalar_window_sql("precipitation_amt_mm")}
SELECT district_id, week_start_date,
  list_transform(range(27), lambda k: list_sum(list_transform(range(52), lambda n: x[n + 1] * cos(2 * pi() * k * n / 52))) / sqrt(52)) AS re,
  list_transform(range(27), lambda k: -list_sum(list_transform(range(52), lambda n: x[n + 1] * sin(2 * pi() * k * n / 52))) / sqrt(52)) AS im
FROM w
"""
