"""Streaming ingestion: keep the latest delivery of every district week as data arrives.

The stream is a stateful aggregation keyed by (district_id, week_start_date) with no
watermark, so a delivery is applied however late it arrives. In update mode each
micro-batch emits the full current aggregate of the keys it touched, which goes to a
folder named by the batch; readers take each key's row of the latest batch. Because the
emitted rows carry the whole state of a key (not a delta), a batch that is repeated after
a restart replaces its own folder with the same values, and the checkpoint makes the source
and the state resume where they stopped: nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekcast.functions.numeric import finite_or_null
from weekcast.spec import KEY


def write_batch(table_dir: str, batch: DataFrame, number: int) -> None:
    """Write a micro-batch to its own folder of the table; a repeated batch replaces what it wrote before."""
    batch.write.mode("overwrite").parquet(f"{table_dir}/batch={number}")


def latest_rows(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for every key of the table."""
    rows = spark.read.parquet(table_dir)
    others = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_row"))
    return latest.select(*keys, "_row.*")


def latest_delivery_stream(stream: DataFrame, readings: Sequence[str]) -> DataFrame:
    """Running latest delivery and delivery count per district week of a readings stream."""
    g = stream.groupBy(*KEY).agg(
        F.max(F.struct("received_at", *readings)).alias("_d"), F.count(F.lit(1)).alias("versions")
    )
    return g.select(*KEY, *[finite_or_null(F.col(f"_d.{c}")).alias(c) for c in readings],
                    F.col("_d.received_at").alias("received_at"), "versions")


def run_feature_upserts(spark: SparkSession, source_dir: str, schema: StructType, readings: Sequence[str],
                        table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream every file under ``source_dir`` into the keyed table; return the final table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    agg = latest_delivery_stream(stream, readings)
    q = (agg.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda df, number: write_batch(table_dir, df, number))
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return latest_rows(spark, table_dir, KEY)


def latest_report_stream(stream: DataFrame) -> DataFrame:
    """Running latest revision per district week (ties: non-NULL, then larger count)."""
    g = stream.groupBy(*KEY).agg(
        F.max(F.struct("reported_at", F.col("total_cases").isNotNull().alias("_h"), "total_cases",
                       "city", "year", "weekofyear")).alias("_r")
    )
    return g.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in ("city", "year", "weekofyear", "total_cases", "reported_at")])


def case_totals(latest: DataFrame) -> DataFrame:
    """Per city and ISO year-week: sum of the latest counts and the number of district weeks."""
    return latest.groupBy("city", "year", "weekofyear").agg(
        F.coalesce(F.sum("total_cases"), F.lit(0)).cast("long").alias("total_cases"),
        F.count(F.lit(1)).alias("districts"),
    )


def run_case_totals(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str,
                    checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream case reports into the keyed latest-revision table and return the city-week totals.

    The totals are recomputed from the keyed table, so a revision replaces its earlier
    count rather than adding to it.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    q = (latest_report_stream(stream).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda df, number: write_batch(table_dir, df, number))
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return case_totals(latest_rows(spark, table_dir, KEY))
