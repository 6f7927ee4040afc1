"""Streams survive a stop, and positions hold on tables of many ranges."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekcast.models import arima
from weekcast.operators.joins import global_positions
from weekcast.streaming import upserts


def test_stream_survives_a_stop_and_rewrites_no_batch(spark, tmp_path):
    """Made-up deliveries: later ones correct earlier weeks, and the stream stops after the first files."""
    schema = "district_id long, week_start_date date, x double, received_at timestamp"
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    (tmp_path / "source").mkdir()

    def deliver(day, weeks, value):
        rows = [(1, dt.date(2020, 1, 6) + dt.timedelta(weeks=k), float(value), dt.datetime(2021, 1, day)) for k in weeks]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)

    run = lambda: upserts.run_feature_upserts(spark, source, StructType.fromDDL(schema), ["x"], table, checkpoint)
    deliver(1, range(5), 1)
    deliver(2, range(3, 7), 2)
    run()
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "table").rglob("*.parquet")}
    deliver(3, range(6, 9), 3)
    found = {r.week_start_date: (r.x, r.versions) for r in run().collect()}
    assert [found[d] for d in sorted(found)] == [(1, 1)] * 3 + [(2, 2)] * 2 + [(2, 1), (3, 2), (3, 1), (3, 1)]
    assert before and before == {p: p.stat().st_mtime_ns for p in before}
    # A batch that is repeated after a stop replaces its own rows only.
    again = spark.read.parquet(f"{table}/batch=0")
    upserts.write_batch(table, spark.createDataFrame(again.collect(), again.schema), 0)
    assert {r.week_start_date: (r.x, r.versions) for r in upserts.latest_rows(spark, table, ["district_id", "week_start_date"]).collect()} == found


def test_positions_over_many_ranges(spark):
    ids = spark.range(0, 300_000, numPartitions=16).select((F.col("id") * 7 + 3).alias("slot")).orderBy(F.xxhash64("slot"))
    got = global_positions(ids, "slot", partitions=13)
    assert got.count() == 300_000 and got.where(F.col("slot") != (F.col("position") - 1) * 7 + 3).count() == 0


def test_stationarity_of_a_short_series_searches_all_lags():
    y = np.random.default_rng(1).normal(size=21).cumsum()
    assert arima.adf_test(y) is not None
