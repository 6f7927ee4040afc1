"""Chance of an outbreak week per district, four weeks ahead."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.calendar import season
from weekcast.models.boosting import Boosting, Settings, bin_edges, to_bins
from weekcast.models.cohorts import HELD_OUT_SHARE, MOST_ROWS, TASKS, district_levels
from weekcast.plans.pipelines import COMPACT
from weekcast.plans.surveillance import clean_labels, clean_panel
from weekcast.sources.tables import Tables
from weekcast.spec import KEY

FIRST_FORECAST = "2024-01-01"
AHEAD_DAYS = 28
TREES = Settings(rounds=150, depth=3, rate=0.05, row_share=0.7, column_share=0.7, min_weight=3.0, l2=5.0)


def outbreak_thresholds(labels: DataFrame, name: str = "threshold") -> DataFrame:
    """Per district and season: mean plus two deviations of the reported cases."""
    cases = F.col("total_cases")
    return labels.groupBy("district_id", season(F.month("week_start_date")).alias("season")).agg((F.avg(cases) + 2 * F.stddev_pop(cases)).alias(name))


def known_signals(weeks: DataFrame, labels: DataFrame, panel: DataFrame, ahead: int = AHEAD_DAYS) -> DataFrame:
    """Add ``signals`` to ``weeks``: what was reported and read at least ``ahead`` days before each of them.

    Log cases of the district and of its whole city lately, a year and two years earlier, and recent readings.
    """
    day, log_cases = F.unix_date("week_start_date").alias("day"), F.log1p(F.col("total_cases").cast("double"))
    span = lambda by, latest, days: Window.partitionBy(by).orderBy("day").rangeBetween(-latest - days + 1, -latest)
    spans = [(ahead, 7), (ahead, 28), (ahead, 84), (ahead, 364), (364 - 28, 56), (728 - 28, 56)]

    facts = labels.select("district_id", day, log_cases.alias("cases")).unionByName(panel.select("district_id", day, *COMPACT), allowMissingColumns=True)
    own = weeks.select(*KEY, day).unionByName(facts, allowMissingColumns=True).select(
        *KEY, *[F.avg("cases").over(span("district_id", *s)).alias(f"own{k}") for k, s in enumerate(spans)],
        *[F.avg(c).over(span("district_id", ahead, n)).alias(f"{c}_{n}") for c in COMPACT for n in (28, 84)]).where("week_start_date is not null")

    # A city's days are summed up first, so its window holds one row a day however many districts it has.
    daily = labels.groupBy("city", day).agg(F.sum(log_cases).alias("total"), F.count(F.lit(1)).alias("n"))
    asked = weeks.select("city", day).distinct().withColumn("asked", F.lit(True))
    city = daily.unionByName(asked, allowMissingColumns=True).select(
        "city", "day", "asked", *[F.try_divide(F.sum("total").over(span("city", *s)), F.sum("n").over(span("city", *s))).alias(f"city{k}") for k, s in enumerate(spans)]).where("asked").drop("asked")
    names = [c for c in [*own.columns, *city.columns] if c not in (*KEY, "city", "day")]
    turn = 2 * np.pi * F.dayofyear("week_start_date") / 365.25
    signals = F.array(F.sin(turn), F.cos(turn), *[F.coalesce(F.col(c), F.lit(0.0)) for c in names])
    return weeks.join(own, KEY).withColumn("day", day).join(city, ["city", "day"]).select(*weeks.columns, signals.alias("signals"))


def outbreak_chance(values: np.ndarray, outbreak: np.ndarray, city: np.ndarray, train: np.ndarray, day: np.ndarray, settings: Settings = TREES) -> np.ndarray:
    """Chance of an outbreak in every row, learned from the rows in ``train``.

    Trees start from each city's share of outbreaks. Their number is the one whose squared error is least on the
    latest training weeks, when learned from the earlier ones. It may be 0, which leaves the shares.
    """
    if not outbreak[train].any():
        return np.zeros(len(values))
    bins = to_bins(values, bin_edges(values[train]))
    chance = lambda model: 1 / (1 + np.exp(-model.score[0]))

    def begin(rows: np.ndarray) -> Boosting:
        share = np.clip(district_levels(outbreak, city, rows[None]), 0.01, 0.99)
        return Boosting(bins, outbreak, rows[None], [settings], loss="logistic", start=np.log(share / (1 - share)), keep_trees=False)

    late = train & (day > np.quantile(day[train], 1 - HELD_OUT_SHARE))
    trial, model, errors = begin(train & ~late), begin(train), []
    for _ in range(settings.rounds + 1):
        errors.append(((chance(trial) - outbreak)[late] ** 2).sum())
        trial.step()
    for _ in range(int(np.argmin(errors))):
        model.step()
    return chance(model)


def outbreak_risk_forecast(spark: SparkSession, data_dir: str, first: str = FIRST_FORECAST) -> DataFrame:
    """Chance that a week's cases exceed its district's threshold, for reported weeks from ``first`` on and the next four.

    A chance depends on nothing of the 28 days before its week. So the model learns only from weeks at least 28
    days before ``first``, with thresholds of these weeks, while the thresholds returned use all weeks before ``first``.
    """
    t = Tables(spark, data_dir)
    labels, first_day = clean_labels(t).select(*KEY, "city", "total_cases"), F.lit(first).cast("date")
    learned = labels.where(F.col("week_start_date") <= F.date_sub(first_day, AHEAD_DAYS))
    last = labels.groupBy("district_id").agg(F.max("week_start_date").alias("last"), F.max("city").alias("city"))
    coming = t.forecast_template.select(*KEY).distinct().join(last, "district_id").where(F.datediff("week_start_date", "last").between(1, AHEAD_DAYS))
    weeks = labels.unionByName(coming.drop("last"), allowMissingColumns=True)
    named = known_signals(weeks, labels, clean_panel(t)).withColumn("season", season(F.month("week_start_date")))
    by = ["district_id", "season"]
    rows = named.join(outbreak_thresholds(labels.where(F.col("week_start_date") < first_day)), by, "left").join(outbreak_thresholds(learned, "usual"), by, "left")
    level = F.log1p(F.coalesce("usual", F.lit(0.0)))
    signals = F.concat("signals", F.array(level), F.transform(F.slice("signals", 3, 6), lambda s: s - level))
    rows = rows.select(*KEY, "city", "total_cases", "threshold", signals.alias("signals"), (F.col("total_cases") > F.col("usual")).alias("exceeds"),
                       (F.col("week_start_date") <= F.date_sub(first_day, AHEAD_DAYS)).alias("learns"), F.unix_date("week_start_date").alias("day"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        # The order decides which rows a tree draws, so it must not depend on the shuffle.
        group = group.sort_values(["learns", *KEY], ascending=[False, True, True], ignore_index=True)
        train = group["learns"].to_numpy(bool) & group["exceeds"].notna().to_numpy()
        exceeds = group["exceeds"].eq(True).to_numpy(float)
        group["probability"] = outbreak_chance(np.stack(group["signals"]), exceeds, pd.factorize(group["city"])[0], train, group["day"].to_numpy())
        return group.loc[~group["learns"].astype(bool), [*KEY, "city", "threshold", "total_cases", "probability"]].astype({"total_cases": "Int32"})

    # Districts are dealt regardless of their city: most cities alone have too few outbreaks to learn from.
    parts = labels.agg(F.greatest(F.ceil(F.count(F.lit(1)) / MOST_ROWS), F.lit(1))).scalar()
    scored = rows.withColumn("part", F.pmod(F.xxhash64("district_id"), parts)).repartition(TASKS, "part").groupBy("part").applyInPandas(
        fit, "district_id long, week_start_date date, city string, threshold double, total_cases int, probability double")
    due = (F.col("week_start_date") >= first_day) | F.col("total_cases").isNull()
    return scored.where(due & F.col("threshold").isNotNull()).select(*KEY, "city", "threshold", (F.col("total_cases") > F.col("threshold")).alias("outbreak"), "probability")
