"""Neighbours, delays, outbreak chances and alerts against brute-force versions, on small rows made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from weekcast.plans import outbreaks
from weekcast.plans.pipelines import COMPACT
from weekcast.streaming import alerts

MONDAY = dt.date(2020, 1, 6)


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_signals_ignore_the_last_four_weeks(spark):
    days = [MONDAY + dt.timedelta(weeks=k) for k in range(60)]

    def signals(late):
        labels = spark.createDataFrame([(1, d, "abc", late if k > 46 else k) for k, d in enumerate(days)], "district_id long, week_start_date date, city string, total_cases int")
        panel = spark.createDataFrame([(1, d, *[float(late if k > 46 else k)] * len(COMPACT)) for k, d in enumerate(days)],
                                      "district_id long, week_start_date date, " + ", ".join(f"{c} double" for c in COMPACT))
        return {r.week_start_date: r.signals for r in outbreaks.known_signals(labels, labels, panel).collect()}

    one, other = signals(5), signals(900)
    assert all(one[d] == other[d] for d in days[:51]) and one[days[51]] != other[days[51]] and len(one) == 60


def test_chances_without_outbreaks_or_training_rows():
    values, none, day = np.zeros((6, 2)), np.zeros(6), np.arange(6)
    for train in (np.ones(6, bool), np.zeros(6, bool)):
        assert outbreaks.outbreak_chance(values, none, np.zeros(6, int), train, day).tolist() == [0] * 6


def test_alerts_survive_a_stop_and_match_brute_force(spark, tmp_path):
    """Reports with revisions, repeats, ties and invalid counts, sent in three parts with a stop after the second."""
    schema = "district_id long, week_start_date date, total_cases int, reported_at timestamp_ntz"
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    rng, rows = random.Random(5), []
    for district in (1, 2):
        for k in range(90):
            week = MONDAY + dt.timedelta(weeks=k)
            for late in [7] if rng.random() < 0.8 else [7, 35]:
                rows.append((district, week, rng.choice([None, -1, 3, 4, 5, 6, 30]), dt.datetime.combine(week, dt.time()) + dt.timedelta(days=late)))
    rows = sorted([*rows, *rows[::9], (None, MONDAY, 500, rows[0][3])], key=lambda r: r[3])
    run = lambda: {(r.district_id, r.week_start_date): tuple(r)[2:] for r in alerts.run_outbreak_alerts(spark, source, StructType.fromDDL(schema), table, checkpoint).collect()}
    cuts = [0, 110, 150, len(rows)]
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.mode("append").parquet(source)
        if n == 1:
            early = run()
    found = run()

    want, valid = {}, [r for r in rows if r[0] and r[2] is not None and r[2] >= 0]
    for district, week, cases, arrived in sorted(valid, key=lambda r: (r[3], -r[2])):
        known = {}
        for d, w, c, t in sorted(valid, key=lambda r: (r[3], r[2])):
            if d == district and t < arrived and 1 <= (week - w).days <= 364:
                known[w] = c
        past = np.array(list(known.values()), float)
        if len(past) >= 26 and cases > past.mean() + 2 * past.std():
            want.setdefault((district, week), (arrived, cases, pytest.approx(past.mean()), pytest.approx(past.std())))
    assert found == want and len(want) > 3 and early.items() <= found.items()
