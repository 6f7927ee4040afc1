"""Composed table builders: the compact model panel, the wide feature table and the
sequence dataset, plus scoring with fixed weights.

Each builder is a chain of DataFrame transforms. Window features of a stage are added in
one ``withColumns`` so Spark plans one exchange on the district and one sort for all of
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.numeric import finite_or_zero, safe_asinh
from weekcast.operators import fill as fill_ops
from weekcast.operators import sequences as Q
from weekcast.operators import windows as W
from weekcast.operators.panel import by_district, latest_labels, latest_readings, with_preset
from weekcast.operators.scalers import sorted_codes
from weekcast.plans.features import preset_values
from weekcast.plans.sql import labels_cte, panel_cte, preset_cte
from weekcast.sources.tables import Tables
from weekcast.spec import KEY, READINGS, TRAIN_CUTOFF, PanelSpec
from weekcast.operators.joins import bounded_broadcast

SPEC = PanelSpec()

# Readings of the compact model table.
COMPACT = [
    "reanalysis_specific_humidity_g_per_kg",
    "reanalysis_dew_point_temp_k",
    "station_avg_temp_c",
    "station_min_temp_c",
]


def compact_panel(t: Tables) -> DataFrame:
    """Latest readings, forward-filled per district, with labels, city code and calendar parts."""
    panel = latest_readings(t.weekly_features, COMPACT, extra=["year", "weekofyear"])
    labels = latest_labels(t.weekly_cases).select(*KEY, "total_cases")
    filled = fill_ops.forward_fill(panel, COMPACT, SPEC)
    codes = sorted_codes(t.cities, "city", "city_code")
    d = t.districts.select("district_id", "city").join(bounded_broadcast(codes), "city", "left")
    out = filled.join(labels, KEY, "left").join(d, "district_id", "left")
    return out.select(
        *KEY, "city", "city_code", "year", "weekofyear",
        F.month("week_start_date").alias("month"), F.dayofmonth("week_start_date").alias("day"),
        *COMPACT, "total_cases",
    )


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact model table: clean readings forward-filled, labels, city code, month and day."""
    return compact_panel(Tables(spark, data_dir)).drop("city")


PREPARE_PANEL_SQL = f"""
WITH {panel_cte(COMPACT, extra=["year", "weekofyear"])}, {labels_cte()},
codes AS (SELECT city, (dense_rank() OVER (ORDER BY city COLLATE "binary") - 1)::INTEGER AS city_code
          FROM (SELECT DISTINCT city FROM cities))
SELECT p.district_id, p.week_start_date, codes.city_code, p.year, p.weekofyear,
       month(p.week_start_date)::INTEGER AS month, day(p.week_start_date)::INTEGER AS day,
       {", ".join(f"last_value(p.{c} IGNORE NULLS) OVER (PARTITION BY p.district_id ORDER BY p.week_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in COMPACT)},
       l.total_cases
FROM panel p LEFT JOIN labels l USING (district_id, week_start_date)
LEFT JOIN districts d USING (district_id) LEFT JOIN codes ON codes.city = d.city
"""

FEATURE_X = "reanalysis_specific_humidity_g_per_kg"


def with_template_weeks(panel: DataFrame, template: DataFrame) -> DataFrame:
    """Add a row without readings for every template week that a district of the panel lacks."""
    city = panel.groupBy("district_id").agg(F.max_by("city", "week_start_date").alias("city"))
    weeks = template.select(*KEY, "weekofyear").dropDuplicates(KEY).join(panel.select(*KEY), KEY, "left_anti")
    return panel.unionByName(weeks.join(city, "district_id"), allowMissingColumns=True)


def feature_frame(t: Tables, x: str = FEATURE_X, with_labels: bool = False,
                  template: DataFrame | None = None, past_only: bool = False) -> tuple[DataFrame, list[int], list[int]]:
    """Wide feature table for every preset's lags and windows, with the row's preset arrays.

    x is filled forward, backward, then with 0 per district; ``x_lag_k`` is x k rows
    earlier (0 when absent); ``x_mean_n``/``x_std_n`` are trailing statistics over n rows
    (a deviation of one value is 0); ``week_sin``/``week_cos`` encode the stored week.
    With a ``template`` to forecast, its weeks are added. Then, or with ``past_only``, x is never filled from
    later weeks.
    """
    presets = t.model_presets
    lags = preset_values(presets, "lags")
    windows = preset_values(presets, "windows")
    panel = latest_readings(t.weekly_features, [x], extra=["city", "weekofyear"])
    if template is not None:
        panel = with_template_weeks(panel, template)
    panel = with_preset(panel, presets, ["lags", "windows"])
    if template is None and not past_only:
        filled = fill_ops.fill_both_ways(panel, [x], SPEC, final=0.0)
    else:
        filled = fill_ops.forward_fill(panel, [x], SPEC).fillna(0.0, [x])
    exprs = {}
    for k in lags:
        exprs[f"x_lag_{k}"] = F.coalesce(W.lag_expr(x, k, SPEC), F.lit(0.0))
    for n in windows:
        r = W.rolling_exprs(x, n, ("mean", "std"), SPEC)
        exprs[f"x_mean_{n}"] = F.coalesce(r[f"{x}_mean_{n}"], F.lit(0.0))
        exprs[f"x_std_{n}"] = F.coalesce(r[f"{x}_std_{n}"], F.lit(0.0))
    angle = F.lit(2 * 3.141592653589793) * F.col("weekofyear").cast("double") / 52
    exprs["week_sin"] = F.sin(angle)
    exprs["week_cos"] = F.cos(angle)
    wide = filled.withColumns(exprs)
    if with_labels:
        labels = latest_labels(t.weekly_cases).select(*KEY, "total_cases")
        wide = wide.join(labels, KEY, "left")
    return wide, lags, windows


def cohort_features(lags: Sequence[int], windows: Sequence[int]) -> list[str]:
    """Feature names of a preset, in table order."""
    return ([f"x_lag_{k}" for k in lags] + [c for n in windows for c in (f"x_mean_{n}", f"x_std_{n}")]
            + ["week_sin", "week_cos"])


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long feature table: one row per panel row and feature of its city's preset."""
    return long_features(Tables(spark, data_dir))


def long_features(t: Tables) -> DataFrame:
    """The long feature table of the given readings and presets."""
    wide, lags, windows = feature_frame(t)
    entries = []
    for k in lags:
        entries.append(F.when(F.array_contains("lags", F.lit(k)),
                              F.struct(F.lit(f"x_lag_{k}").alias("feature"), F.col(f"x_lag_{k}").alias("value"))))
    for n in windows:
        for stat in ("mean", "std"):
            entries.append(F.when(F.array_contains("windows", F.lit(n)),
                                  F.struct(F.lit(f"x_{stat}_{n}").alias("feature"), F.col(f"x_{stat}_{n}").alias("value"))))
    entries.append(F.struct(F.lit("week_sin").alias("feature"), F.col("week_sin").alias("value")))
    entries.append(F.struct(F.lit("week_cos").alias("feature"), F.col("week_cos").alias("value")))
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return wide.select(*KEY, F.inline(arr))


BUILD_FEATURE_TABLE_SQL = f"""
WITH {panel_cte([FEATURE_X], extra=["city", "weekofyear"])}, {preset_cte(cohorts="SELECT DISTINCT city FROM panel")},
f AS (SELECT district_id, week_start_date, city, weekofyear,
        coalesce(last_value({FEATURE_X} IGNORE NULLS) OVER (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 first_value({FEATURE_X} IGNORE NULLS) OVER (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                 0.0) AS x,
        row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn FROM panel),
lk AS (SELECT f.*, UNNEST(p.lags) AS k FROM f JOIN preset_row p USING (city)),
lagk AS (SELECT q.district_id, q.week_start_date, 'x_lag_' || q.k AS feature, coalesce(e.x, 0.0) AS value
         FROM lk q LEFT JOIN f e ON e.district_id = q.district_id AND e.rn = q.rn - q.k),
wn AS (SELECT f.*, UNNEST(p.windows) AS n FROM f JOIN preset_row p USING (city)),
win AS (SELECT q.district_id, q.week_start_date, q.n, avg(e.x) AS m, coalesce(stddev_samp(e.x), 0.0) AS s
        FROM wn q JOIN f e ON e.district_id = q.district_id AND e.rn BETWEEN q.rn - q.n + 1 AND q.rn
        GROUP BY q.district_id, q.week_start_date, q.n)
SELECT * FROM lagk
UNION ALL SELECT district_id, week_start_date, 'x_mean_' || n, m FROM win
UNION ALL SELECT district_id, week_start_date, 'x_std_' || n, s FROM win
UNION ALL SELECT district_id, week_start_date, 'week_sin', sin(2 * pi() * weekofyear / 52.0) FROM f
UNION ALL SELECT district_id, week_start_date, 'week_cos', cos(2 * pi() * weekofyear / 52.0) FROM f
"""


def scaled_readings(t: Tables, cutoff: str = TRAIN_CUTOFF, readings: Sequence[str] = READINGS) -> DataFrame:
    """Imputed, robust-scaled readings of every district week and its label, with training statistics only.

    Per district and reading: fill forward then backward; remaining NULLs take the training
    median, then 0; then z = (asinh(v) - m) / q with m the training median and q the
    training interquartile range of asinh(v) (1 when 0 or undefined). Districts without
    training rows are left out.
    """
    panel = latest_readings(by_district(t.weekly_features), readings)
    labels = latest_labels(by_district(t.weekly_cases)).select(*KEY, "total_cases")
    j = panel.join(labels, KEY, "left")
    train = F.col("week_start_date") < F.lit(cutoff).cast("date")
    filled = fill_ops.fill_both_ways(j, readings, SPEC, final=None)
    stats = filled.where(train).groupBy("district_id").agg(
        *[F.percentile(safe_asinh(c), [0.25, 0.5, 0.75]).alias(f"_q_{i}") for i, c in enumerate(readings)],
        *[F.median(c).alias(f"_m_{i}") for i, c in enumerate(readings)],
    )
    x = filled.join(stats, "district_id", "inner")
    z = {}
    for i, c in enumerate(readings):
        v = F.coalesce(F.col(c), F.col(f"_m_{i}"), F.lit(0.0))
        q = F.col(f"_q_{i}")
        iqr = q[2] - q[0]
        iqr = F.when(iqr.isNull() | (iqr == 0), F.lit(1.0)).otherwise(iqr)
        z[c] = (safe_asinh(v) - F.coalesce(q[1], F.lit(0.0))) / iqr
    return x.withColumns(z)


def sequence_frame(t: Tables, length: int = 52, cutoff: str = TRAIN_CUTOFF,
                   readings: Sequence[str] = READINGS) -> DataFrame:
    """52-week windows of :func:`scaled_readings`."""
    return Q.windows_frame(scaled_readings(t, cutoff, readings), readings, length, SPEC, name="window", steps=None)


def build_sequence_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district week as a 52-week window of robust-scaled readings with its label."""
    out = sequence_frame(Tables(spark, data_dir))
    return out.select(*KEY, "window", "total_cases")


def _seq_sql() -> str:
    cols = READINGS
    filled = ", ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER w1, first_value({c} IGNORE NULLS) OVER w2) AS {c}" for c in cols
    )
    stats = ", ".join(
        f"median({c}) AS m_{i}, quantile_cont(asinh({c}), 0.5) AS q2_{i}, "
        f"quantile_cont(asinh({c}), 0.75) - quantile_cont(asinh({c}), 0.25) AS iqr_{i}"
        for i, c in enumerate(cols)
    )
    zs = ", ".join(
        f"(asinh(coalesce(f.{c}, s.m_{i}, 0.0)) - coalesce(s.q2_{i}, 0.0)) / "
        f"CASE WHEN s.iqr_{i} IS NULL OR s.iqr_{i} = 0 THEN 1.0 ELSE s.iqr_{i} END"
        for i, c in enumerate(cols)
    )
    return f"""
WITH {panel_cte(cols)}, {labels_cte()},
j AS (SELECT p.*, l.total_cases FROM panel p LEFT JOIN labels l USING (district_id, week_start_date)),
f AS (SELECT district_id, week_start_date, total_cases, {filled} FROM j
      WINDOW w1 AS (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
s AS (SELECT district_id, {stats} FROM f WHERE week_start_date < DATE '{TRAIN_CUTOFF}' GROUP BY district_id),
z AS (SELECT f.district_id, f.week_start_date, f.total_cases, [{zs}] AS v FROM f JOIN s USING (district_id)),
a AS (SELECT district_id, week_start_date, total_cases,
        list(v) OVER (PARTITION BY district_id ORDER BY week_start_date ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS arr FROM z)
SELECT district_id, week_start_date,
       list_concat(list_transform(range(52 - len(arr)), lambda i: [{", ".join("0.0" for _ in cols)}]), arr) AS "window",
       total_cases
FROM a
"""


BUILD_SEQUENCE_DATASET_SQL = _seq_sql()

# Stand-in scoring model given as fixed weights: per reading (weight, centre), and the intercept.
SCORE_WEIGHTS = {
    "reanalysis_specific_humidity_g_per_kg": (0.8, 0.0),
    "reanalysis_air_temp_k": (-0.05, 298.0),
    "precipitation_amt_mm": (0.01, 0.0),
}
SCORE_INTERCEPT = 2.0


def linear_score(weights: dict, intercept: float) -> Column:
    """intercept + sum w * (x - centre), with missing and non-finite inputs counted as 0."""
    out = F.lit(float(intercept))
    for c, (w, centre) in weights.items():
        out = out + F.lit(float(w)) * (finite_or_zero(c) - F.lit(float(centre)))
    return out


def batch_score(spark: SparkSession, data_dir: str, weights: dict | None = None,
                intercept: float = SCORE_INTERCEPT) -> DataFrame:
    """Score every panel row with a model trained elsewhere, given as fixed weights.

    The score is a per-row expression, so it is independent of batch size and order.
    """
    weights = SCORE_WEIGHTS if weights is None else weights
    panel = latest_readings(Tables(spark, data_dir).weekly_features, list(weights), finite=False)
    return panel.select(*KEY, linear_score(weights, intercept).alias("score"))


BATCH_SCORE_SQL = f"""
WITH {panel_cte(list(SCORE_WEIGHTS), finite=False)}
SELECT district_id, week_start_date,
  2.0 + {" + ".join(f"{w} * (coalesce(CASE WHEN isnan({c}) OR isinf({c}) THEN 0.0 ELSE {c} END, 0.0) - {ctr})" for c, (w, ctr) in SCORE_WEIGHTS.items())} AS score
FROM panel
"""
