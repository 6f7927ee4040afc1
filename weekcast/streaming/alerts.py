"""Alerts from a stream of case reports, each judged by what was known of its district when it arrived.

The stream keeps every district's reports as state. A report is compared with the past year's reports that came
before it, so neither the bounds of micro-batches nor later revisions change an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from weekcast.streaming.upserts import write_batch

PAST_DAYS = 364
FEWEST_WEEKS = 26
ALERT = "district_id long, week_start_date date, alerted_at timestamp_ntz, total_cases int, baseline double, deviation double"


def judge(known: np.ndarray, week: int, arrived: int, cases: int) -> tuple[float, float] | None:
    """Mean and deviation of the past year as known at ``arrived``, if ``cases`` lie more than two deviations above the mean.

    ``known`` holds sorted (week, arrival, cases) rows. Of each week the latest report counts, of several at once
    the largest. With fewer than 26 weeks there is no alert.
    """
    past = known[slice(*np.searchsorted(known[:, 0], [week - PAST_DAYS, week]))]
    past = past[past[:, 1] < arrived]
    latest = past[np.append(past[1:, 0] != past[:-1, 0], True)[: len(past)], 2]
    if len(latest) < FEWEST_WEEKS or cases <= latest.mean() + 2 * latest.std():
        return None
    return float(latest.mean()), float(latest.std())


def district_alerts(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """First alert of every week of one district among newly arrived reports."""
    known, alerted = [np.frombuffer(b, np.int64) for b in (state.get if state.exists else (b"", b""))]
    sent = pd.concat(parts)
    days = pd.to_datetime(sent["week_start_date"]).to_numpy().astype("datetime64[D]").astype(np.int64)
    arrivals = sent["reported_at"].to_numpy().astype("datetime64[us]").astype(np.int64)
    new = np.unique(np.column_stack([days, arrivals, sent["total_cases"].to_numpy(np.int64)]), axis=0)
    known, alerted = np.unique(np.vstack([known.reshape(-1, 3), new]), axis=0), set(alerted.tolist())
    found = []
    for week, arrived, cases in new[np.lexsort((-new[:, 2], new[:, 1]))].tolist():
        usual = None if week in alerted else judge(known, week, arrived, cases)
        if usual:
            alerted.add(week)
            found.append((key[0], np.datetime64(week, "D").item(), pd.Timestamp(arrived, unit="us"), cases, *usual))
    state.update((known.tobytes(), np.array(sorted(alerted), np.int64).tobytes()))
    if found:
        yield pd.DataFrame(found, columns=["district_id", "week_start_date", "alerted_at", "total_cases", "baseline", "deviation"])


def run_outbreak_alerts(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Stream the report files under ``source_dir``, append alerts to the table and return it.

    Rows without a count, week, district or time, and negative counts, are ignored. Every micro-batch writes its own
    folder, which a repeated batch replaces, so a restart neither loses nor repeats alerts.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    reports = stream.where("total_cases >= 0 and week_start_date is not null and district_id is not null and reported_at is not null").select(
        "district_id", "week_start_date", "reported_at", "total_cases")
    alerts = reports.groupBy("district_id").applyInPandasWithState(
        district_alerts, ALERT, "known binary, alerted binary", "append", GroupStateTimeout.NoTimeout)
    query = (alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(lambda batch, number: write_batch(table_dir, batch, number)).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(ALERT).parquet(table_dir).drop("batch")
