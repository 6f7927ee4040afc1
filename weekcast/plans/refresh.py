"""Keep a stored feature table up to date without building it anew.

The table is a folder of batches: the first holds the table as it was built, each later one the rows that a
refresh changed. The latest batch that has a row decides its value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.joins import bounded_broadcast
from weekcast.plans.pipelines import long_features
from weekcast.sources.tables import Tables
from weekcast.spec import KEY
from weekcast.streaming.upserts import write_batch

FEATURE_KEY = ["district_id", "day", "feature"]
# The day of a missing week; no date has it.
NO_DAY = -(2**31)
STORED = "district_id long, week_start_date date, feature string, old_value double, value double, batch int"
# Smaller differences are rounding, not changes.
ROUNDING = 1e-9


def features_of(t: Tables, deliveries: DataFrame) -> DataFrame:
    """Feature table of the given deliveries, with every district in its registered city; unknown districts are left out."""
    own = Tables(t.spark, t.data_dir)
    own.weekly_features = deliveries.drop("city").join(t.districts.select("district_id", "city"), "district_id")
    return long_features(own)


def by_day(rows: DataFrame) -> DataFrame:
    """The rows with their week's day number in place of its date, so that those without a week can be joined too."""
    return rows.withColumn("day", F.coalesce(F.unix_date("week_start_date"), F.lit(NO_DAY))).drop("week_start_date")


def by_date(rows: DataFrame) -> DataFrame:
    """The rows of ``by_day`` with the date besides the day number."""
    return rows.withColumn("week_start_date", F.date_from_unix_date(F.nullif(F.col("day"), F.lit(NO_DAY))))


def stored_features(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """Current rows of the table, or those that it had before the batch of number ``before``."""
    rows = spark.read.schema(STORED).parquet(table_dir)
    rows = rows if before is None else rows.where(F.col("batch") < before)
    # Shuffled first: combined where it is read, a whole file's features would be held in memory.
    # Spark sorts rows to find the greatest struct, and a join by the same key needs no further sort.
    latest = by_day(rows).repartition(*FEATURE_KEY).groupBy(*FEATURE_KEY).agg(F.max(F.struct("batch", "value")).alias("_latest"))
    return by_date(latest.select(*FEATURE_KEY, F.col("_latest.value").alias("value")))


def refresh_features(t: Tables, table_dir: str, new: DataFrame, number: int) -> DataFrame:
    """Add the changes that ``new`` deliveries bring to the table as batch ``number``, and return them.

    ``t.weekly_features`` holds all deliveries, the new ones included. Only districts with new deliveries are
    rebuilt, as a whole, because a late reading changes gap fills before it and windows after it. A refresh reads
    earlier batches only and replaces its own, so running it again after a stop gives the same table.
    """
    touched = bounded_broadcast(new.select("district_id").distinct())
    rebuilt = features_of(t, t.weekly_features.join(touched, "district_id", "left_semi"))
    stored = stored_features(t.spark, table_dir, number).join(touched, "district_id", "left_semi")
    # As a join, rebuilt features go straight to the shuffle; a grouping would first hold all of a task's features in memory.
    # The stored ones are already dealt by its key.
    compared = by_day(rebuilt).join(stored.select(*FEATURE_KEY, F.col("value").alias("old_value")), FEATURE_KEY, "left")
    changed = by_date(compared).select(*KEY, "feature", "old_value", "value").where("value is not null").where(F.col("old_value").isNull() | (F.abs(F.col("value") - F.col("old_value")) > ROUNDING))
    write_batch(table_dir, changed, number)
    return t.spark.read.schema(STORED).parquet(table_dir).where(F.col("batch") == number).drop("batch")
