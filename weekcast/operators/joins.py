"""Joins between panels, labels, templates and forecasts.

All joins are equi-joins on the series key and time (never on year and week number,
which repeat around New Year). Spark chooses broadcast or sort-merge from the sizes;
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Largest dimension side the jobs hand to a broadcast join, in rows.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a small settings or dimension side for broadcast once its size is proven.

    The row count is taken with ``limit(max_rows + 1)``, so the check reads at most that
    many rows. A side that turns out larger is returned unmarked and Spark plans a
    shuffle join instead, so a table that grows with the data is never shipped whole.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_labels(panel: DataFrame, labels: DataFrame, keys: Sequence[str], target: str = "total_cases",
                flag: str | None = "has_label") -> DataFrame:
    """Left join of labels onto panel rows; ``flag`` says whether a report exists."""
    lab = labels.select(*keys, target)
    if flag:
        lab = lab.withColumn(flag, F.lit(True))
    out = panel.join(lab, list(keys), "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))) if flag else out


def shared_columns(a: DataFrame, b: DataFrame) -> list[str]:
    return [c for c in a.columns if c in set(b.columns)]


def join_natural(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two sides share (NULL never matches)."""
    return a.join(b, shared_columns(a, b), how)


def attach_columns(a: DataFrame, b: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Add b's columns to a, aligned on the key (``full`` keeps rows of both)."""
    return a.join(b, list(keys), how)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates; absent columns become NULL."""
    return a.unionByName(b, allowMissingColumns=True)


def latest_per_key(df: DataFrame, keys: Sequence[str], value: str, order: str) -> DataFrame:
    """One row per key: the value of the row with the greatest ``order`` (ties: larger value)."""
    g = df.groupBy(*keys).agg(
        F.max(F.struct(F.col(order), F.col(value).isNotNull().alias("_h"), F.col(value))).alias("_w")
    )
    return g.select(*keys, F.col(f"_w.{value}").alias(value))


def align_to_template(template: DataFrame, forecasts: DataFrame, keys: Sequence[str], value: str,
                      fill: float | int | None = 0) -> DataFrame:
    """One row per template row; keys or whole series without a forecast get ``fill``."""
    out = template.join(forecasts.select(*keys, F.col(value).alias("_f")), list(keys), "left")
    v = F.coalesce(F.col("_f"), F.lit(fill)) if fill is not None else F.col("_f")
    return out.withColumn(value, v.cast(forecasts.schema[value].dataType)).drop("_f")


def global_positions(df: DataFrame, order: str, name: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based rank of the number ``order`` over the whole table without a single-partition window.

    The table is cut into ranges at fixed values, so every pass sees the same ranges. Rows are numbered
    within their range, and a table of counts (one row per range) gives each range its offset. NULLs come first.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(df.approxQuantile(order, [k / n for k in range(1, n)], 0.1 / n))) if n > 1 else []
    below = F.array(*[F.lit(c) for c in cuts]).cast("array<double>")
    part = F.when(F.col(order).isNull(), -1).otherwise(F.size(F.filter(below, lambda c: c <= F.col(order).cast("double"))))
    ranged = df.withColumn("_range", part)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.withColumn("_row", F.row_number().over(Window.partitionBy("_range").orderBy(order)))
    return numbered.join(F.broadcast(offsets), "_range").withColumn(name, (F.col("_off") + F.col("_row")).cast("long")).drop("_range", "_off", "_row")


def join_by_position(template: DataFrame, forecasts: DataFrame, series: Sequence[str], order: str,
                     value: str) -> DataFrame:
    """Pair a series' forecast list with its template rows by position.

    With P forecasts and T template rows, row i gets forecast i - max(T - P, 0) when that
    lies in 1..P: too few forecasts leave the first rows empty, extra ones are unused.
    """
    ws = Window.partitionBy(*series).orderBy(order)
    t = template.withColumn("_i", F.row_number().over(ws)).withColumn(
        "_T", F.count(F.lit(1)).over(Window.partitionBy(*series))
    )
    f = forecasts.select(*series, order, value).where(F.col(value).isNotNull())
    f = f.withColumn("_j", F.row_number().over(ws)).withColumn(
        "_P", F.count(F.lit(1)).over(Window.partitionBy(*series))
    )
    sizes = f.groupBy(*series).agg(F.max("_P").alias("_P"))
    t = t.join(sizes, list(series), "left").withColumn("_P", F.coalesce("_P", F.lit(0)))
    t = t.withColumn("_j", F.col("_i") - F.greatest(F.col("_T") - F.col("_P"), F.lit(0)))
    picked = f.select(*series, "_j", F.col(value).alias("_v"))
    out = t.join(picked, [*series, "_j"], "left")
    return out.withColumn(value, F.col("_v")).drop("_i", "_T", "_P", "_j", "_v")


def update_values(base: DataFrame, new: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Replace ``value`` where ``new`` has a row for the key; keep every other value."""
    n = new.select(*key, F.col(value).alias("_new"))
    out = base.join(n, list(key), "left")
    return out.withColumn(value, F.coalesce(F.col("_new"), F.col(value))).drop("_new")
