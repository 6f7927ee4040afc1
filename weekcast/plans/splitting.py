"""Jobs that split each district's weeks into training and validation rows or folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import splits as S
from weekcast.operators.panel import latest_labels, with_preset
from weekcast.plans.sql import labels_cte, preset_cte
from weekcast.sources.tables import Tables
from weekcast.spec import KEY, TRAIN_CUTOFF, PanelSpec

SPEC = PanelSpec()

# Training rows per district for split_by_count: the large city has a longer history.
TRAIN_COUNTS = {"vrn": 600}
DEFAULT_TRAIN_COUNT = 400


def split_by_count(spark: SparkSession, data_dir: str, counts: dict | None = None,
                   default: int = DEFAULT_TRAIN_COUNT) -> DataFrame:
    """The first n rows of each district train (n set per city), the rest validate."""
    counts = TRAIN_COUNTS if counts is None else counts
    labels = S.number_rows(latest_labels(Tables(spark, data_dir).weekly_cases, extra=["city"]), SPEC)
    n = F.lit(default)
    for city, v in counts.items():
        n = F.when(F.col("city") == city, F.lit(v)).otherwise(n)
    return labels.select(*KEY, F.col("rn").cast("long").alias("row_number"), S.split_by_count(F.col("rn"), n).alias("split"))


SPLIT_BY_COUNT_SQL = f"""
WITH {labels_cte(extra=["city"])},
r AS (SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn FROM labels)
SELECT district_id, week_start_date, rn AS row_number,
       CASE WHEN rn <= CASE WHEN city = 'vrn' THEN 600 ELSE 400 END THEN 'train' ELSE 'validation' END AS split
FROM r
"""


def split_by_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """The first 80 percent of each district's rows in time order train."""
    labels = S.number_rows(latest_labels(Tables(spark, data_dir).weekly_cases), SPEC)
    return labels.select(*KEY, S.split_by_fraction(F.col("rn"), F.col("N"), fraction).alias("is_train"))


SPLIT_BY_FRACTION_SQL = f"""
WITH {labels_cte()},
r AS (SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY week_start_date) AS rn,
             count(*) OVER (PARTITION BY district_id) AS n FROM labels)
SELECT district_id, week_start_date, rn <= floor(0.8 * n) AS is_train FROM r
"""


def split_by_time(spark: SparkSession, data_dir: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Training and validation row counts and case sums per city under a date cutoff."""
    labels = latest_labels(Tables(spark, data_dir).weekly_cases, extra=["city"], drop_null=True)
    split = F.when(F.col("week_start_date") < F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("validation"))
    return labels.groupBy("city", split.alias("split")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_cases").cast("long").alias("cases")
    )


SPLIT_BY_TIME_SQL = f"""
WITH {labels_cte(drop_null=True, extra=["city"])}
SELECT city, CASE WHEN week_start_date < DATE '{TRAIN_CUTOFF}' THEN 'train' ELSE 'validation' END AS split,
       count(*) AS rows, sum(total_cases)::BIGINT AS cases
FROM labels GROUP BY ALL
"""


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window backtest folds per district with the city's folds and fold length."""
    t = Tables(spark, data_dir)
    labels = latest_labels(t.weekly_cases, extra=["city"])
    rows = S.number_rows(with_preset(labels.where("city is not null"), t.model_presets, ["folds", "fold_weeks"]), SPEC)
    out = S.expanding_folds(rows, F.col("folds"), F.col("fold_weeks"))
    return out.select(*KEY, F.col("fold").cast("int"), "role")


EXPANDING_FOLDS_SQL = f"""
WITH {labels_cte(extra=["city"])}, {preset_cte(cohorts="SELECT DISTINCT city FROM labels")},
r AS (SELECT l.district_id, l.week_start_date, p.folds AS k, p.fold_weeks AS h,
        row_number() OVER (PARTITION BY l.district_id ORDER BY l.week_start_date) AS rn,
        count(*) OVER (PARTITION BY l.district_id) AS n
      FROM labels l JOIN preset_row p USING (city)),
f AS (SELECT r.*, i.fold FROM r, (SELECT UNNEST(range(1, 21)) AS fold) i WHERE i.fold <= r.k AND r.n > r.k * r.h)
SELECT district_id, week_start_date, fold::INTEGER AS fold,
       CASE WHEN rn <= n - (k - fold + 1) * h THEN 'train' ELSE 'validation' END AS role
FROM f WHERE rn <= n - (k - fold) * h
"""


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous balanced folds per district in time order (fold 1 earliest)."""
    labels = latest_labels(Tables(spark, data_dir).weekly_cases)
    return labels.select(*KEY, S.contiguous_folds(k, SPEC).cast("int").alias("fold"))


KFOLD_ASSIGN_SQL = f"""
WITH {labels_cte()}
SELECT district_id, week_start_date, ntile(5) OVER (PARTITION BY district_id ORDER BY week_start_date)::INTEGER AS fold
FROM labels
"""
