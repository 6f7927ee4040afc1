"""Tree models of city cohorts, fitted in Spark groups of bounded size.

Rows are dealt by district, so a group holds whole histories. A cohort of ordinary size is one group; a very
large one becomes several, each with its own model, which forecasts that group's districts. All learners
start from each district's own training level, so one model serves districts of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.models.boosting import Boosting, Settings, bin_edges, error_curves, grow, to_bins

MOST_ROWS = 50_000
# Groups are spread over so many tasks. A fit takes far longer than the size of its rows suggests, so left to
# itself Spark would put many groups into one task.
TASKS = 1000
HELD_OUT_SHARE = 0.2
PATIENCE = 10
# What a preset of another family lacks.
DEFAULT_PRESET = {"n_estimators": 500, "max_depth": 5, "learning_rate": 0.05, "subsample": 0.8, "colsample": 0.8, "min_child_weight": 2.0, "l2_reg": 1.0}


def deal_cohorts(rows: DataFrame, source: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """Add ``part``: rows of a city with more than ``most`` rows in ``source`` are dealt by district."""
    parts = source.groupBy("city").agg(F.ceil(F.count(F.lit(1)) / most).alias("_parts"))
    dealt = F.pmod(F.xxhash64("district_id"), F.coalesce("_parts", F.lit(1))).cast("int")
    return rows.join(parts, "city", "left").withColumn("part", dealt).drop("_parts")


def preset_settings(row: pd.Series) -> Settings:
    """Boosting settings of a cohort: its preset if that is one of boosted trees, else the defaults."""
    own = row.to_dict() if row.get("model_family") == "boosted_trees" else {}
    return Settings.from_preset({k: own[k] if own.get(k) is not None and own[k] == own[k] else v for k, v in DEFAULT_PRESET.items()})


@dataclass
class Cohort:
    """Rows of one group, by district and week: inputs, log counts (NaN where unknown) and district numbers."""

    values: np.ndarray
    target: np.ndarray
    district: np.ndarray

    @classmethod
    def read(cls, rows: pd.DataFrame, columns: np.ndarray | None = None, label: str = "total_cases") -> tuple[pd.DataFrame, Cohort]:
        """The sorted rows and their arrays; ``columns`` picks from the inputs in ``x``."""
        rows = rows.sort_values(["district_id", "week_start_date"], ignore_index=True)
        values = np.stack(rows["x"].to_numpy()).astype(float)
        return rows, cls(values if columns is None else values[:, columns], np.log1p(rows[label].to_numpy(float)), pd.factorize(rows["district_id"])[0])

    def levels(self, train: np.ndarray) -> np.ndarray:
        """Mean target of each row's district over each model's training rows, or of all of them."""
        return district_levels(self.target, self.district, train)

    def late(self, train: np.ndarray, share: float = HELD_OUT_SHARE) -> np.ndarray:
        """The last ``share`` of every district's training rows."""
        per = np.bincount(self.district, train)
        place = np.cumsum(train) - (np.cumsum(per) - per)[self.district]
        return train & (place > np.ceil((1 - share) * per)[self.district])

    def rounds(self, bins: np.ndarray, train: np.ndarray, settings: Sequence[Settings], start: np.ndarray | None = None) -> list[Settings]:
        """The settings, with as many rounds as the last training weeks favour when learned from the earlier ones.

        That may be none, if no tree beats the start.
        """
        late = self.late(train)
        masks = np.repeat((train & ~late)[None], len(settings), 0)
        start = self.levels(masks) if start is None else np.repeat(start[None], len(settings), 0)
        model = Boosting(bins, self.target, masks, settings, start=start, keep_trees=False)
        curves = error_curves(model, np.repeat(late[None], len(settings), 0), PATIENCE, np.expm1)
        return [replace(s, rounds=int(np.argmin(c))) for s, c in zip(settings, curves)]

    def window_bins(self, train: np.ndarray, length: int, maps: Sequence[np.ndarray]) -> np.ndarray:
        """The parts of every value in each row's trailing window, oldest first, and of ``maps`` of the window's mean values.

        Windows are zero-padded at the front. They are cut into parts one week at a time, so they never exist as numbers.
        """
        n, columns = self.values.shape
        place = np.arange(n) - np.searchsorted(self.district, self.district)
        bins, signal = np.empty((n, length * columns + sum(m.shape[1] for m in maps)), np.uint8), np.zeros((n, length))
        for week in range(length):
            back = length - 1 - week
            values = np.where((place >= back)[:, None], np.roll(self.values, back, 0), 0.0)
            bins[:, week * columns : (week + 1) * columns] = to_bins(values, bin_edges(values[train]))
            signal[:, week] = values.mean(1)
        mapped = signal @ np.hstack(maps)
        bins[:, length * columns :] = to_bins(mapped, bin_edges(mapped[train]))
        return bins

    def boost(self, train: np.ndarray, settings: Settings, bins: np.ndarray | None = None) -> np.ndarray:
        """Log-count forecast of every row by boosted trees over ``bins``, or the parts of its values."""
        bins = to_bins(self.values, bin_edges(self.values[train])) if bins is None else bins
        return grow(bins, self.target, train[None], self.rounds(bins, train, [settings]), self.levels(train[None])).score[0]

    def forest(self, train: np.ndarray, trees: int = 50) -> np.ndarray:
        """Log-count forecast of every row by the mean of deep trees that do not learn from each other."""
        bins = to_bins(self.values, bin_edges(self.values[train]))
        spec, total = Settings(rounds=1, depth=10, rate=1.0, row_share=0.63, column_share=0.5, min_weight=3.0, l2=0.0), np.zeros(len(self.target))
        at_once = max(1, 40_000 // max(1, len(train)))
        for at in range(0, trees, at_once):
            masks = np.repeat(train[None], min(at_once, trees - at), 0)
            model = Boosting(bins, self.target, masks, [spec] * len(masks), start=self.levels(masks), seed=at, keep_trees=False)
            model.step()
            total += model.score.sum(0)
        return total / trees

    def linear(self, train: np.ndarray, alpha: float | None = None, rounds: int = 30) -> np.ndarray:
        """Log-count forecast of every row by a linear model of the scaled inputs and the district's level.

        Least squares on log counts, or with ``alpha`` a negative binomial regression of that dispersion.
        """
        mean, spread = self.values[train].mean(0), self.values[train].std(0)
        inputs = np.clip((self.values - mean) / np.where(spread > 0, spread, 1.0), -5, 5)
        level = self.levels(train[None])[0]
        x = np.column_stack([np.ones(len(inputs)), level, inputs])
        own, y, ridge = x[train], self.target[train], np.eye(x.shape[1])
        weights = np.linalg.solve(own.T @ own + ridge, own.T @ y)
        if alpha is not None:
            counts = np.expm1(y)
            for _ in range(rounds):
                log_mean = np.clip(own @ weights, -10, 15)
                expected = np.exp(log_mean)
                weigh = expected / (1 + alpha * expected)
                new = np.linalg.solve(own.T @ (own * weigh[:, None]) + ridge, own.T @ (weigh * (log_mean + (counts - expected) / expected)))
                done, weights = np.abs(new - weights).max() < 1e-6, new
                if done:
                    break
            return np.log1p(np.exp(np.clip(x @ weights, -10, 15)))
        return np.clip(x @ weights, 0, 15)

    def sweep(self, train: np.ndarray, judged: np.ndarray, settings: Settings, counts: Sequence[int]) -> list[float]:
        """Summed absolute errors, in cases, on the rows ``judged`` after each of ``counts`` trees (ascending)."""
        bins = to_bins(self.values, bin_edges(self.values[train]))
        model = Boosting(bins, self.target, train[None], [replace(settings, rounds=max(counts))], start=self.levels(train[None]), keep_trees=False)
        truth, errors = np.expm1(self.target[judged]), []
        for count in counts:
            while model.rounds < count:
                model.step()
            errors.append(float(np.abs(np.maximum(0.0, np.expm1(model.score[0, judged])) - truth).sum()))
        return errors

    def importance(self, train: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
        """What splits on each column gain in boosted trees, at least one, and these trees' log-count forecast of every row."""
        bins = to_bins(self.values, bin_edges(self.values[train]))
        own = [replace(s, rounds=max(1, s.rounds)) for s in self.rounds(bins, train, [settings])]
        model = grow(bins, self.target, train[None], own, self.levels(train[None]))
        return model.gains[0], model.score[0]

    def voters(self, train: np.ndarray, settings: Settings, forest_trees: int = 50) -> np.ndarray:
        """Gains of every column in the preset's model, a shallower one and a forest: trees that do not learn from each other."""
        bins = to_bins(self.values, bin_edges(self.values[train]))
        boosted = [settings, replace(settings, depth=max(1, settings.depth // 2))]
        voters = [replace(s, rounds=max(1, s.rounds)) for s in self.rounds(bins, train, boosted)]
        voters.append(replace(settings, rounds=forest_trees, rate=0.0, row_share=0.63, column_share=1.0))
        masks = np.repeat(train[None], len(voters), 0)
        return grow(bins, self.target, masks, voters, self.levels(masks)).gains

    def vote(self, train: np.ndarray, settings: Settings, forest_trees: int = 50) -> np.ndarray:
        """Columns that at least two of the three :meth:`voters` give at least mean importance; all, if there is none."""
        gains = self.voters(train, settings, forest_trees)
        votes = (gains >= gains.mean(1, keepdims=True)).sum(0)
        return np.flatnonzero(votes >= 2) if (votes >= 2).any() else np.arange(len(votes))

    def stack(self, train: np.ndarray, fold: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-count forecasts of a stacked ensemble, of its base learners, and of these for folds they did not see.

        The second learner sees the inputs and the base learners' out-of-fold forecasts, and corrects their mean.
        Base learners refitted on all training rows feed it on the others.
        """
        bins = to_bins(self.values, bin_edges(self.values[train]))
        shallow = max(1, settings.depth // 2)
        bases = [settings, replace(settings, depth=shallow), replace(settings, rate=min(1.0, 2 * settings.rate)),
                 replace(settings, depth=shallow, rate=min(1.0, 4 * settings.rate), rounds=max(1, settings.rounds // 2))]
        bases = self.rounds(bins, train, bases)
        folds = np.unique(fold[train])
        masks = [train, *[train & (fold != k) for k in folds]]
        masks = np.array([m if m.any() else train for m in masks] * len(bases))
        specs = [s for s in bases for _ in range(len(folds) + 1)]
        scores = grow(bins, self.target, masks, specs, self.levels(masks)).score.reshape(len(bases), len(folds) + 1, -1)
        full, place = scores[:, 0], np.searchsorted(folds, fold)
        unseen = scores[:, np.where(train, 1 + np.minimum(place, len(folds) - 1), 0), np.arange(len(fold))]
        inputs = unseen.T
        second = np.hstack([bins, to_bins(inputs, bin_edges(inputs[train]))])
        start = inputs.mean(1)
        top = self.rounds(second, train, [replace(settings, depth=min(4, settings.depth))], start)
        return grow(second, self.target, train[None], top, start[None]).score[0], full, unseen


def district_levels(target: np.ndarray, district: np.ndarray, train: np.ndarray) -> np.ndarray:
    """For each model (row of ``train``) and row: the mean target of the row's district over the training rows.

    Districts without training rows take the mean of all; without any, the level is 0.
    """
    n = int(district.max()) + 1 if len(district) else 0
    cell = (np.arange(len(train))[:, None] * n + district).ravel()
    known = np.where(train, target, 0.0)
    total = np.bincount(cell, known.ravel(), len(train) * n).reshape(len(train), n)
    count = np.bincount(cell, train.ravel(), len(train) * n).reshape(len(train), n)
    general = known.sum(1, keepdims=True) / np.maximum(1, train.sum(1, keepdims=True))
    return np.where(count > 0, total / np.maximum(1, count), general)[:, district]
