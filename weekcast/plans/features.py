"""Feature jobs: lags, differences, rolling statistics, smoothing, calendar and row features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions import calendar as C
from weekcast.functions import numeric as N
from weekcast.functions.rows import cross_products as cross_exprs
from weekcast.functions.rows import row_stats
from weekcast.operators import fill as fill_ops
from weekcast.operators import windows as W
from weekcast.operators.panel import latest_labels, latest_readings, with_preset
from weekcast.plans.sql import labels_cte, panel_cte, preset_cte
from weekcast.sources.tables import Tables
from weekcast.spec import KEY, PanelSpec

SPEC = PanelSpec()


def preset_values(presets: DataFrame, column: str) -> list:
    """Distinct values of an array setting across the (fixed-size) presets table."""
    rows = presets.select(F.explode(column).alias("v")).distinct().collect()
    return sorted(int(r.v) for r in rows if r.v is not None)


# ---------------------------------------------------------------- lags

def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air temperature of earlier rows of the same district, for the lags of its city's preset."""
    t = Tables(spark, data_dir)
    x = "reanalysis_air_temp_k"
    lags = preset_values(t.model_presets, "lags")
    panel = latest_readings(t.weekly_features, [x], extra=["city"])
    panel = with_preset(panel, t.model_presets, ["lags"])
    wide = W.lag_features(panel, [x], lags, SPEC)
    entries = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"{x}_lag_{k}").alias("value")) for k in lags])
    long = wide.select(*KEY, "lags", F.inline(entries))
    return long.where(F.array_contains("lags", F.col("lag"))).select(*KEY, "lag", "value")


LAG_FEATURES_SQL = f"""
WITH {panel_cte(["reanalysis_air_temp_k"], extra=["city"])}, {preset_cte(cohorts="SELECT DISTINCT city FROM panel")},
r AS (SELECT p.*, row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn FROM panel p),
k AS (SELECT r.*, UNNEST(pr.lags) AS lag FROM r JOIN preset_row pr USING (city))
SELECT k.district_id, k.week_start_date, k.lag, e.reanalysis_air_temp_k AS value
FROM k LEFT JOIN r e ON e.district_id = k.district_id AND e.rn = k.rn - k.lag
"""

DIFF_X = "reanalysis_specific_humidity_g_per_kg"


def lag_differences(spark: SparkSession, data_dir: str, lags=(2, 4, 8)) -> DataFrame:
    """Older minus newer difference of consecutive humidity lags."""
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [DIFF_X])
    return panel.select(*KEY, *[W.lag_diff_expr(DIFF_X, k, SPEC).alias(f"diff_{k}") for k in lags])


LAG_DIFFERENCES_SQL = f"""
WITH {panel_cte([DIFF_X])}
SELECT district_id, week_start_date,
  {", ".join(f"lag({DIFF_X}, {k}) OVER w - lag({DIFF_X}, {k - 1}) OVER w AS diff_{k}" for k in (2, 4, 8))}
FROM panel WINDOW w AS (PARTITION BY district_id ORDER BY week_start_date)
"""

PCT_X = "station_precip_mm"


def pct_change(spark: SparkSession, data_dir: str, lags=(2, 4)) -> DataFrame:
    """Relative change of forward-filled station rainfall over k rows, clipped to +-10."""
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [PCT_X])
    filled = fill_ops.forward_fill(panel, [PCT_X], SPEC)
    return filled.select(*KEY, *[W.pct_change_expr(PCT_X, k, SPEC).alias(f"pct_{k}") for k in lags])


PCT_CHANGE_SQL = f"""
WITH {panel_cte([PCT_X])},
f AS (SELECT district_id, week_start_date,
        last_value({PCT_X} IGNORE NULLS) OVER (PARTITION BY district_id ORDER BY week_start_date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x FROM panel),
b AS (SELECT *, {", ".join(f"lag(x, {k}) OVER (PARTITION BY district_id ORDER BY week_start_date) AS b{k}" for k in (2, 4))} FROM f)
SELECT district_id, week_start_date,
  {", ".join(f'''CASE WHEN x IS NULL OR b{k} IS NULL THEN NULL
       WHEN b{k} = 0 THEN CASE WHEN x > 0 THEN 10.0 WHEN x < 0 THEN -10.0 ELSE NULL END
       ELSE greatest(-10.0, least(10.0, x / b{k} - 1)) END AS pct_{k}''' for k in (2, 4))}
FROM b
"""


def next_week_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next row's case count as the label of each row; each district's last row is dropped."""
    labels = latest_labels(Tables(spark, data_dir).weekly_cases)
    out = W.lead_target(labels, "total_cases", 1, SPEC, name="next_cases", time_name="next_week")
    return out.select(*KEY, "total_cases", "next_week", "next_cases")


NEXT_WEEK_TARGET_SQL = f"""
WITH {labels_cte()},
n AS (SELECT district_id, week_start_date, total_cases,
        lead(week_start_date) OVER w AS next_week, lead(total_cases) OVER w AS next_cases
      FROM labels WINDOW w AS (PARTITION BY district_id ORDER BY week_start_date))
SELECT * FROM n WHERE next_week IS NOT NULL
"""


# ---------------------------------------------------------------- rolling statistics

def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean and sample deviation of air temperature over the preset's windows."""
    t = Tables(spark, data_dir)
    x = "reanalysis_air_temp_k"
    windows = preset_values(t.model_presets, "windows")
    panel = with_preset(latest_readings(t.weekly_features, [x], extra=["city"]), t.model_presets, ["windows"])
    exprs = {}
    for n in windows:
        exprs.update(W.rolling_exprs(x, n, ("mean", "std"), SPEC))
    wide = panel.withColumns(exprs)
    entries = F.array(
        *[F.struct(F.lit(n).alias("window"), F.col(f"{x}_mean_{n}").alias("mean"), F.col(f"{x}_std_{n}").alias("std"))
          for n in windows]
    )
    long = wide.select(*KEY, "windows", F.inline(entries))
    return long.where(F.array_contains("windows", F.col("window"))).select(*KEY, "window", "mean", "std")


ROLLING_MEAN_STD_SQL = f"""
WITH {panel_cte(["reanalysis_air_temp_k"], extra=["city"])}, {preset_cte(cohorts="SELECT DISTINCT city FROM panel")},
r AS (SELECT p.*, row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn FROM panel p),
k AS (SELECT r.district_id, r.week_start_date, r.rn, UNNEST(pr.windows) AS window FROM r JOIN preset_row pr USING (city))
SELECT k.district_id, k.week_start_date, k.window, avg(e.reanalysis_air_temp_k) AS mean,
       stddev_samp(e.reanalysis_air_temp_k) AS std
FROM k JOIN r e ON e.district_id = k.district_id AND e.rn BETWEEN k.rn - k.window + 1 AND k.rn
GROUP BY k.district_id, k.week_start_date, k.window
"""


def rolling_min_max(spark: SparkSession, data_dir: str, windows=(4, 12)) -> DataFrame:
    """Trailing minimum of station minimum and maximum of station maximum temperature."""
    lo, hi = "station_min_temp_c", "station_max_temp_c"
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [hi, lo])
    cols = []
    for n in windows:
        w = W.trail(n, SPEC)
        cols += [F.min(lo).over(w).alias(f"min_{n}"), F.max(hi).over(w).alias(f"max_{n}")]
    return panel.select(*KEY, *cols)


ROLLING_MIN_MAX_SQL = f"""
WITH {panel_cte(["station_max_temp_c", "station_min_temp_c"])}
SELECT district_id, week_start_date,
  min(station_min_temp_c) OVER w4 AS min_4, max(station_max_temp_c) OVER w4 AS max_4,
  min(station_min_temp_c) OVER w12 AS min_12, max(station_max_temp_c) OVER w12 AS max_12
FROM panel
WINDOW w4 AS (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""


def rolling_skew_kurtosis(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Trailing bias-corrected skewness and excess kurtosis of rainfall over 12 rows."""
    x = "precipitation_amt_mm"
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [x])
    e = W.rolling_exprs(x, n, ("skew", "kurt"), SPEC)
    return panel.select(*KEY, e[f"{x}_skew_{n}"].alias("skew"), e[f"{x}_kurt_{n}"].alias("kurt"))


ROLLING_SKEW_KURTOSIS_SQL = f"""
WITH {panel_cte(["precipitation_amt_mm"])},
r AS (SELECT p.*, row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn FROM panel p),
f AS (SELECT k.district_id, k.week_start_date, e.precipitation_amt_mm AS x
      FROM r k JOIN r e ON e.district_id = k.district_id AND e.rn BETWEEN k.rn - 11 AND k.rn),
m AS (SELECT district_id, week_start_date, count(x)::DOUBLE AS m, avg(x) AS mu FROM f GROUP BY ALL),
c AS (SELECT f.district_id, f.week_start_date, m.m, avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3,
             avg(pow(x - mu, 4)) AS m4
      FROM f JOIN m USING (district_id, week_start_date) WHERE x IS NOT NULL GROUP BY ALL)
SELECT r.district_id, r.week_start_date,
  CASE WHEN c.m >= 3 AND c.m2 > 0 THEN c.m3 / pow(c.m2, 1.5) * sqrt(c.m * (c.m - 1)) / (c.m - 2) END AS skew,
  CASE WHEN c.m >= 4 AND c.m2 > 0 THEN ((c.m + 1) * (c.m4 / (c.m2 * c.m2) - 3) + 6) * (c.m - 1) / ((c.m - 2) * (c.m - 3)) END AS kurt
FROM r LEFT JOIN c USING (district_id, week_start_date)
"""


# ---------------------------------------------------------------- smoothing

def ewma_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted exponentially weighted mean of weekly cases with the city's preset alpha."""
    t = Tables(spark, data_dir)
    labels = latest_labels(t.weekly_cases, extra=["city"])
    labels = with_preset(labels, t.model_presets, ["ewma_alpha"])
    rows = labels.select(*KEY, F.col("total_cases").cast("int").alias("total_cases"), "ewma_alpha")
    out = W.ewma_series(rows, "total_cases", {"smoothed": "ewma_alpha"}, SPEC)
    return out.select(*KEY, "total_cases", "smoothed")


EWMA_SMOOTHING_SQL = f"""
WITH {labels_cte(extra=["city"])}, {preset_cte(cohorts="SELECT DISTINCT city FROM labels")},
r AS (SELECT l.*, p.ewma_alpha AS a, row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn
      FROM labels l JOIN preset_row p USING (city))
SELECT k.district_id, k.week_start_date, k.total_cases,
  sum(pow(1 - k.a, k.rn - e.rn) * e.total_cases) FILTER (WHERE e.total_cases IS NOT NULL)
    / sum(pow(1 - k.a, k.rn - e.rn)) FILTER (WHERE e.total_cases IS NOT NULL) AS smoothed
FROM r k JOIN r e ON e.district_id = k.district_id AND e.rn <= k.rn
GROUP BY k.district_id, k.week_start_date, k.total_cases
"""

CANDIDATE_ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)


def best_candidate(spark: SparkSession, data_dir: str, alphas=CANDIDATE_ALPHAS) -> DataFrame:
    """Per city, the smoothing alpha with the least one-step-ahead error (first listed wins ties).

    Every candidate's forecast comes from one grouped pass per district after one shuffle;
    the errors are then pooled per city with partial aggregation.
    """
    labels = latest_labels(Tables(spark, data_dir).weekly_cases, extra=["city"], drop_null=True)
    names = {f"_f{i}": float(a) for i, a in enumerate(alphas)}
    rows = labels.select(*KEY, "city", F.col("total_cases").cast("double").alias("y"))
    df = W.ewma_series(rows, "y", names, SPEC, exclude_current=True).where(F.col("_f0").isNotNull())
    entries = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(a).alias("alpha"), F.col(f"_f{i}").alias("f"))
                        for i, a in enumerate(alphas)])
    long = df.select("city", "y", F.inline(entries))
    scores = long.groupBy("city", "ordinal", "alpha").agg(F.avg(F.abs(F.col("y") - F.col("f"))).alias("mae"))
    best = scores.groupBy("city").agg(F.min_by(F.struct("alpha", "mae"), F.struct("mae", "ordinal")).alias("_b"))
    return best.select("city", "_b.alpha", "_b.mae")


BEST_CANDIDATE_SQL = f"""
WITH {labels_cte(drop_null=True, extra=["city"])},
r AS (SELECT l.*, row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn FROM labels l),
a AS (SELECT UNNEST([0.1, 0.3, 0.5, 0.7, 0.9]) AS alpha, UNNEST([0, 1, 2, 3, 4]) AS ordinal),
f AS (SELECT k.city, k.district_id, k.rn, k.total_cases AS y, a.alpha, a.ordinal,
        sum(pow(1 - a.alpha, k.rn - e.rn - 1) * e.total_cases) / sum(pow(1 - a.alpha, k.rn - e.rn - 1)) AS f
      FROM r k JOIN r e ON e.district_id = k.district_id AND e.rn < k.rn CROSS JOIN a
      GROUP BY ALL),
s AS (SELECT city, alpha, ordinal, avg(abs(y - f)) AS mae FROM f GROUP BY ALL)
SELECT city, arg_min(alpha, (mae, ordinal)) AS alpha, min(mae) AS mae FROM s GROUP BY city
"""


def years_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years elapsed since the first calendar year anywhere in the readings table."""
    f = Tables(spark, data_dir).weekly_features
    y0 = f.select(F.min("year")).scalar()
    weeks = f.groupBy(*KEY).agg(F.max("year").alias("year"))
    return weeks.select(*KEY, "year", (F.col("year") - y0).cast("int").alias("years_from_start"))


YEARS_FROM_START_SQL = """
SELECT district_id, week_start_date, max(year) AS year,
       (max(year) - (SELECT min(year) FROM weekly_features))::INTEGER AS years_from_start
FROM weekly_features GROUP BY district_id, week_start_date
"""


def last_weeks_per_series(spark: SparkSession, data_dir: str, n: int = 26) -> DataFrame:
    """The most recent n labelled weeks of each district (a per-series top-n report)."""
    labels = latest_labels(Tables(spark, data_dir).weekly_cases)
    w = Window.partitionBy("district_id").orderBy(F.col("week_start_date").desc())
    out = labels.withColumn("rank_from_end", F.row_number().over(w)).where(F.col("rank_from_end") <= n)
    return out.select(*KEY, "total_cases", F.col("rank_from_end").cast("int"))


LAST_WEEKS_PER_SERIES_SQL = f"""
WITH {labels_cte()},
r AS (SELECT district_id, week_start_date, total_cases,
        row_number() OVER (PARTITION BY district_id ORDER BY week_start_date DESC)::INTEGER AS rank_from_end FROM labels)
SELECT * FROM r WHERE rank_from_end <= 26
"""


# ---------------------------------------------------------------- calendar

def _weeks(t: Tables) -> DataFrame:
    return t.weekly_features.groupBy(*KEY).agg(F.max("year").alias("year"), F.max("weekofyear").alias("weekofyear"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday (Monday = 0), quarter and ISO week of every district week."""
    weeks = _weeks(Tables(spark, data_dir))
    parts = C.calendar_parts("week_start_date")
    out = weeks.select(*KEY, "weekofyear", *[v.alias(k) for k, v in parts.items()])
    return out.select(*KEY, "year", "month", "day", "weekday", "quarter", "iso_week",
                      (F.col("iso_week") != F.col("weekofyear")).alias("mismatch"))


CALENDAR_PARTS_SQL = """
SELECT district_id, week_start_date, year(week_start_date)::INTEGER AS year, month(week_start_date)::INTEGER AS month,
       day(week_start_date)::INTEGER AS day, isodow(week_start_date)::INTEGER - 1 AS weekday,
       quarter(week_start_date)::INTEGER AS quarter, weekofyear(week_start_date)::INTEGER AS iso_week,
       weekofyear(week_start_date) <> max(weekofyear) AS mismatch
FROM weekly_features GROUP BY district_id, week_start_date
"""


def year_week_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each template date from year and week as the Monday of a Sunday-based week."""
    tpl = Tables(spark, data_dir).forecast_template
    rebuilt = C.year_week_to_date("year", "weekofyear")
    return tpl.select(
        "slot_id", C.year_week_text("year", "weekofyear").alias("key_text"), rebuilt.alias("rebuilt"),
        (rebuilt != F.col("week_start_date")).alias("differs"),
    )


YEAR_WEEK_TO_DATE_SQL = """
WITH t AS (SELECT slot_id, year, weekofyear, week_start_date,
             make_date(year, 1, 1) + ((7 - isodow(make_date(year, 1, 1))) % 7)::INTEGER AS first_sunday
           FROM forecast_template)
SELECT slot_id, year::VARCHAR || '-' || lpad(weekofyear::VARCHAR, 2, '0') AS key_text,
       CAST(first_sunday + (7 * (weekofyear - 1) + 1)::INTEGER AS DATE) AS rebuilt,
       CAST(first_sunday + (7 * (weekofyear - 1) + 1)::INTEGER AS DATE) <> week_start_date AS differs
FROM t
"""


def fractional_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """year + week / 52 for each template row, from the stored pair."""
    tpl = Tables(spark, data_dir).forecast_template
    return tpl.select("slot_id", C.fractional_year("year", "weekofyear").alias("t"))


FRACTIONAL_YEAR_SQL = "SELECT slot_id, year + weekofyear / 52.0 AS t FROM forecast_template"


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine/cosine encodings of week, month, day and quarter, plus week over its observed maximum."""
    f = Tables(spark, data_dir).weekly_features
    wmax = f.select(F.max("weekofyear").cast("double")).scalar()
    weeks = f.select(*KEY).distinct()
    d = F.col("week_start_date")
    ws, wc = C.cyclical(F.weekofyear(d), C.PERIODS["week"])
    ms, mc = C.cyclical(F.month(d), C.PERIODS["month"])
    ds, _ = C.cyclical(F.dayofmonth(d), C.PERIODS["day"])
    qs, _ = C.cyclical(F.quarter(d), C.PERIODS["quarter"])
    wo, _ = C.cyclical(F.weekofyear(d), wmax)
    return weeks.select(*KEY, ws.alias("week_sin"), wc.alias("week_cos"), ms.alias("month_sin"), mc.alias("month_cos"),
                        ds.alias("day_sin"), qs.alias("quarter_sin"), wo.alias("week_sin_obs"))


CYCLICAL_ENCODING_SQL = """
WITH w AS (SELECT DISTINCT district_id, week_start_date FROM weekly_features),
m AS (SELECT max(weekofyear)::DOUBLE AS wmax FROM weekly_features)
SELECT district_id, week_start_date,
  sin(2 * pi() * weekofyear(week_start_date) / 52.0) AS week_sin, cos(2 * pi() * weekofyear(week_start_date) / 52.0) AS week_cos,
  sin(2 * pi() * month(week_start_date) / 12.0) AS month_sin, cos(2 * pi() * month(week_start_date) / 12.0) AS month_cos,
  sin(2 * pi() * day(week_start_date) / 31.0) AS day_sin, sin(2 * pi() * quarter(week_start_date) / 4.0) AS quarter_sin,
  sin(2 * pi() * weekofyear(week_start_date) / m.wmax) AS week_sin_obs
FROM w, m
"""


def season_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season of the month (right-closed three-month bins) with one indicator per season."""
    weeks = _weeks(Tables(spark, data_dir))
    s = C.season(F.month("week_start_date"))
    ind = C.one_hot(F.col("season"), C.SEASONS, "is_")
    out = weeks.withColumn("season", s).withColumns(ind)
    return out.select(*KEY, "season", *ind.keys(), C.quarter_from_week("weekofyear").alias("quarter_alt"))


SEASON_BUCKET_SQL = """
WITH w AS (SELECT district_id, week_start_date, max(weekofyear) AS weekofyear FROM weekly_features GROUP BY ALL),
s AS (SELECT *, CASE WHEN month(week_start_date) <= 3 THEN 'spring' WHEN month(week_start_date) <= 6 THEN 'summer'
                     WHEN month(week_start_date) <= 9 THEN 'autumn' ELSE 'winter' END AS season FROM w)
SELECT district_id, week_start_date, season,
  (season = 'spring')::INTEGER AS is_spring, (season = 'summer')::INTEGER AS is_summer,
  (season = 'autumn')::INTEGER AS is_autumn, (season = 'winter')::INTEGER AS is_winter,
  (floor((weekofyear % 52) / 13) + 1)::INTEGER AS quarter_alt
FROM s
"""


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + cases) and its inverse, which returns the count within rounding."""
    labels = latest_labels(Tables(spark, data_dir).weekly_cases)
    lc = N.log_target("total_cases")
    return labels.select(*KEY, lc.alias("log_cases"), N.from_log(lc).alias("back"))


LOG_TARGET_SQL = f"""
WITH {labels_cte()}
SELECT district_id, week_start_date, ln(1 + total_cases) AS log_cases, exp(ln(1 + total_cases)) - 1 AS back FROM labels
"""


# ---------------------------------------------------------------- row features

NDVI = ["ndvi_ne", "ndvi_nw", "ndvi_se", "ndvi_sw"]


def row_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample deviation across the four vegetation readings of each week."""
    panel = latest_readings(Tables(spark, data_dir).weekly_features, NDVI)
    s = row_stats(NDVI)
    return panel.select(*KEY, s["n"].alias("n"), s["mean"].alias("ndvi_mean"), s["std"].alias("ndvi_std"))


ROW_MEAN_STD_SQL = f"""
WITH {panel_cte(NDVI)},
u AS (SELECT district_id, week_start_date, UNNEST([{", ".join(NDVI)}]) AS v FROM panel)
SELECT district_id, week_start_date, count(v)::INTEGER AS n, avg(v) AS ndvi_mean, stddev_samp(v) AS ndvi_std
FROM u GROUP BY ALL
"""

TEMPS = ["reanalysis_air_temp_k", "station_avg_temp_c"]
HUMID = ["reanalysis_relative_humidity_percent", "reanalysis_specific_humidity_g_per_kg"]


def cross_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of every temperature reading with every humidity reading, one row per pair."""
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [*TEMPS, *HUMID])
    e = cross_exprs(TEMPS, HUMID)
    entries = F.array(*[F.struct(F.lit(k).alias("name"), v.alias("value")) for k, v in e.items()])
    return panel.select(*KEY, F.inline(entries))


CROSS_PRODUCTS_SQL = f"""
WITH {panel_cte([*TEMPS, *HUMID])}
""" + " UNION ALL ".join(
    f"SELECT district_id, week_start_date, 'interact_{a}_{b}' AS name, {a} * {b} AS value FROM panel"
    for a in TEMPS for b in HUMID
)

SCALED = {"T": "reanalysis_air_temp_k", "H": "reanalysis_specific_humidity_g_per_kg", "P": "precipitation_amt_mm"}


def scaled_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise products of three pooled z-scores, plus the z-scored temperature range."""
    hi, lo = "reanalysis_max_air_temp_k", "reanalysis_min_air_temp_k"
    panel = latest_readings(Tables(spark, data_dir).weekly_features, [*SCALED.values(), hi, lo])
    panel = panel.withColumn("_range", F.col(hi) - F.col(lo))
    cols = {**SCALED, "R": "_range"}
    stats = panel.select(F.struct(*[
        x for k, c in cols.items() for x in (F.avg(c).alias(f"m{k}"), F.stddev_pop(c).alias(f"s{k}"))
    ]).alias("s"))
    st = stats.scalar()
    z = {}
    for k, c in cols.items():
        m, s = st[f"m{k}"], st[f"s{k}"]
        z[k] = F.when(s > 0, (F.col(c) - m) / s).otherwise(F.col(c) - m)
    return panel.select(
        *KEY, (z["T"] * z["H"]).alias("t_h"), (z["T"] * z["P"]).alias("t_p"), (z["H"] * z["P"]).alias("h_p"),
        z["R"].alias("range_z"), (z["R"] * z["H"]).alias("range_h"),
    )


SCALED_INTERACTIONS_SQL = f"""
WITH {panel_cte([*SCALED.values(), "reanalysis_max_air_temp_k", "reanalysis_min_air_temp_k"])},
p AS (SELECT *, reanalysis_max_air_temp_k - reanalysis_min_air_temp_k AS rng FROM panel),
s AS (SELECT avg(reanalysis_air_temp_k) AS mt, stddev_pop(reanalysis_air_temp_k) AS st,
             avg(reanalysis_specific_humidity_g_per_kg) AS mh, stddev_pop(reanalysis_specific_humidity_g_per_kg) AS sh,
             avg(precipitation_amt_mm) AS mp, stddev_pop(precipitation_amt_mm) AS sp,
             avg(rng) AS mr, stddev_pop(rng) AS sr FROM p),
z AS (SELECT district_id, week_start_date,
        CASE WHEN st > 0 THEN (reanalysis_air_temp_k - mt) / st ELSE reanalysis_air_temp_k - mt END AS t,
        CASE WHEN sh > 0 THEN (reanalysis_specific_humidity_g_per_kg - mh) / sh ELSE reanalysis_specific_humidity_g_per_kg - mh END AS h,
        CASE WHEN sp > 0 THEN (precipitation_amt_mm - mp) / sp ELSE precipitation_amt_mm - mp END AS pz,
        CASE WHEN sr > 0 THEN (rng - mr) / sr ELSE rng - mr END AS r
      FROM p, s)
SELECT district_id, week_start_date, t * h AS t_h, t * pz AS t_p, h * pz AS h_p, r AS range_z, r * h AS range_h FROM z
"""


def offset_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rainfall over satellite rainfall plus one."""
    panel = latest_readings(Tables(spark, data_dir).weekly_features, ["precipitation_amt_mm", "station_precip_mm"])
    return panel.select(*KEY, N.offset_ratio("station_precip_mm", "precipitation_amt_mm", 1.0).alias("ratio"))


OFFSET_RATIO_SQL = f"""
WITH {panel_cte(["precipitation_amt_mm", "station_precip_mm"])}
SELECT district_id, week_start_date, station_precip_mm / nullif(precipitation_amt_mm + 1, 0) AS ratio FROM panel
"""
