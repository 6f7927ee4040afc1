"""Clean panel and label tables from raw deliveries.

The raw feeds hold several deliveries per district week: corrections arrive later with
a later timestamp, and some rows are exact repeats. Every downstream job works on one
row per ``(district_id, week_start_date)``: the latest delivery, with NaN and infinities
turned into NULL. The reduction is a ``groupBy`` with ``max`` over a struct that starts
with the timestamp, so Spark combines repeats map-side before the shuffle (a key with a
very large number of repeats costs one partial aggregate per task, not one hot task) and
the choice among tied deliveries is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.numeric import finite_or_null
from weekcast.spec import KEY, READINGS
from weekcast.operators.joins import bounded_broadcast


def by_district(deliveries: DataFrame) -> DataFrame:
    """The rows dealt by district, so that one shuffle serves the choice of deliveries and all steps per district after it."""
    return deliveries.repartition("district_id")


def latest_readings(
    features: DataFrame,
    readings: Sequence[str] = READINGS,
    extra: Sequence[str] = (),
    finite: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """One row per district week: the delivery with the greatest ``received_at``.

    Only ``readings`` and ``extra`` columns are carried, so the scan reads just those.
    Readings have NaN and infinities replaced by NULL when ``finite`` is set.
    ``count_col`` names an optional column counting all deliveries of the key.
    """
    carried = [c for c in [*readings, *extra] if c not in KEY and c != "received_at"]
    aggs = [F.max(F.struct("received_at", *carried)).alias("_d")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    g = features.groupBy(*KEY).agg(*aggs)
    cols: list[Column] = [F.col(k) for k in KEY]
    for c in carried:
        v = F.col(f"_d.{c}")
        cols.append((finite_or_null(v) if finite and c in readings else v).alias(c))
    cols.append(F.col("_d.received_at").alias("received_at"))
    if count_col:
        cols.append(F.col(count_col))
    return g.select(*cols)


def latest_labels(
    cases: DataFrame,
    extra: Sequence[str] = (),
    drop_null: bool = False,
    count_col: str | None = None,
) -> DataFrame:
    """One row per district week: the report with the greatest ``reported_at``.

    Among reports tied on ``reported_at`` a non-NULL count beats NULL and the larger
    count wins. ``drop_null`` removes weeks whose winning count is NULL.
    """
    carried = [c for c in extra if c not in KEY and c not in ("reported_at", "total_cases")]
    aggs = [
        F.max(
            F.struct(
                "reported_at",
                F.col("total_cases").isNotNull().alias("_has"),
                "total_cases",
                *carried,
            )
        ).alias("_r")
    ]
    if count_col:
        aggs.append(F.count_distinct("reported_at", F.coalesce(F.col("total_cases"), F.lit(-1))).alias(count_col))
    g = cases.groupBy(*KEY).agg(*aggs)
    out = g.select(
        *KEY,
        F.col("_r.total_cases").alias("total_cases"),
        F.col("_r.reported_at").alias("reported_at"),
        *[F.col(f"_r.{c}").alias(c) for c in carried],
        *([F.col(count_col)] if count_col else []),
    )
    return out.where(F.col("total_cases").isNotNull()) if drop_null else out


def labelled_panel(
    features: DataFrame,
    cases: DataFrame,
    readings: Sequence[str] = READINGS,
    extra: Sequence[str] = (),
    how: str = "left",
    drop_null_label: bool = False,
) -> DataFrame:
    """Latest readings joined on the district week to the latest labels."""
    panel = latest_readings(features, readings, extra)
    labels = latest_labels(cases, drop_null=drop_null_label).select(*KEY, "total_cases")
    return panel.join(labels, KEY, how)


def resolve_presets(cohorts: DataFrame, presets: DataFrame, cohort_col: str = "city") -> DataFrame:
    """Settings per cohort: its own preset row, else the row whose cohort is NULL.

    ``cohorts`` holds one row per cohort value (a dimension-sized table). The presets
    table is a fixed-size settings table, so it is broadcast; the result has one row per
    cohort and is itself dimension-sized.
    """
    p = presets.withColumnRenamed(cohort_col, "_pcity")
    c = cohorts.select(cohort_col).distinct()
    j = c.join(
        bounded_broadcast(p),
        (F.col(cohort_col) == F.col("_pcity")) | F.col("_pcity").isNull(),
        "left",
    )
    fields = [f for f in p.columns if f != "_pcity"]
    best = j.groupBy(cohort_col).agg(
        F.max_by(F.struct(*fields), F.col("_pcity").isNotNull().cast("int")).alias("_p")
    )
    return best.select(cohort_col, *[F.col(f"_p.{f}").alias(f) for f in fields])


def with_preset(rows: DataFrame, presets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a city's settings to each of its rows: from its own preset, else from the one without a city.

    The stored presets table is joined as it is, so Spark knows its size without a pass over ``rows``. Rows
    without a city get NULL settings.
    """
    settings = F.max(F.struct(*columns))
    own = presets.where(F.col("city").isNotNull()).groupBy("city").agg(settings.alias("_own"))
    general = presets.where(F.col("city").isNull()).agg(settings).scalar()
    chosen = F.when(F.col("city").isNotNull(), F.coalesce(F.col("_own"), general))
    joined = rows.join(own, "city", "left").withColumn("_preset", chosen)
    return joined.select(*rows.columns, *[F.col(f"_preset.{c}").alias(c) for c in columns])


def row_positions(df: DataFrame, keys: Sequence[str] = ("district_id",), time: str = "week_start_date",
                  name: str = "rn", count_name: str | None = None) -> DataFrame:
    """Number rows 1..N by time within each series (and optionally attach N)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(time)
    out = df.withColumn(name, F.row_number().over(w))
    if count_name:
        out = out.withColumn(count_name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return out
