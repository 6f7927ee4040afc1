"""Byte-level convolutional network that scores text quality, trained and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_CHUNK = 64
STRIDE = 2
SLICE = 1 << 20


@dataclass
class ByteNetwork:
    """Filters over overlapping chunks of bytes, pooled over each chunk and combined into one logit.

    ``filters[k, byte, f]`` is what a byte at place k of the window adds to filter f. Each chunk of
    ``2 * HALF_CHUNK`` bytes, half of it shared with the next, keeps each filter's greatest response. The
    text's features are the greatest and the mean response over all its chunks.
    """

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def start(cls, rng: np.random.Generator, width: int = 6, count: int = 12) -> ByteNetwork:
        return cls(rng.normal(0, 0.3, (width, 256, count)).astype(np.float32), np.zeros(count, np.float32),
                   rng.normal(0, 0.3, 2 * count).astype(np.float32), 0.0)

    def chunks(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest response of each filter in each chunk of a whole text, and the place it comes from.

        Long texts are read in slices that overlap by half a chunk, so memory stays bounded.
        """
        starts = range(0, max(1, len(data) - HALF_CHUNK), SLICE)
        found = [self._slice(data[at : at + SLICE + HALF_CHUNK]) for at in starts]
        return np.concatenate([best for best, _ in found]), np.concatenate([place + at for (_, place), at in zip(found, starts)])

    def _slice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width, halves = len(self.filters), max(2, -(-len(data) // HALF_CHUNK))
        padded = np.full(halves * HALF_CHUNK + width, 32, np.uint8)
        padded[: len(data)] = data
        n = halves * HALF_CHUNK // STRIDE
        response = np.take(self.filters[0], padded[: n * STRIDE : STRIDE], axis=0)
        for k in range(1, width):
            response += np.take(self.filters[k], padded[k : k + n * STRIDE : STRIDE], axis=0)
        # Windows that start behind the text's last byte see padding only.
        response[max(1, -(-len(data) // STRIDE)) :] = -100.0
        blocks = response.reshape(halves, HALF_CHUNK // STRIDE, -1)
        place = blocks.argmax(1)
        best = np.take_along_axis(blocks, place[:, None, :], 1)[:, 0]
        place = (place + np.arange(halves)[:, None] * (HALF_CHUNK // STRIDE)) * STRIDE
        second = best[1:] > best[:-1]
        return np.where(second, best[1:], best[:-1]), np.where(second, place[1:], place[:-1])

    def pooled(self, data: bytes) -> np.ndarray:
        """Features of a whole text."""
        active = np.tanh(self.chunks(np.frombuffer(data, np.uint8))[0] + self.bias)
        return np.concatenate([active.max(0), active.mean(0, dtype=float)])

    def score(self, text: str) -> float:
        """Probability of good quality."""
        return float(1 / (1 + np.exp(-(self.pooled(text.encode()) @ self.weights + self.offset))))


def train(texts: list[str], labels: list[int], epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit the network by Adam on the log loss; both classes weigh the same. Without both, the score is the share of ones."""
    rng = np.random.default_rng(seed)
    net, y = ByteNetwork.start(rng), np.array(labels, np.float32)
    if len(set(labels)) < 2:
        share = min(max(float(y.mean()) if len(y) else 0.5, 0.01), 0.99)
        net.weights[:], net.offset = 0, float(np.log(share / (1 - share)))
        return net
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    weigh = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    count, width = len(net.bias), len(net.filters)
    values = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            grads = [np.zeros_like(v) for v in values]
            for r in rows:
                text = data[r]
                if y[r] == 1 and rng.random() < 0.3:  # good texts are good when short, too
                    at = int(rng.integers(0, max(1, len(text) - 8)))
                    text = text[at : at + int(rng.integers(4, 200))]
                best, place = net.chunks(text)
                active = np.tanh(best + net.bias)
                top = active.argmax(0)
                features = np.concatenate([active[top, np.arange(count)], active.mean(0)])
                error = weigh[r] * (1 / (1 + np.exp(-(features @ net.weights + values[3][0]))) - y[r]) / len(rows)
                grads[2] += error * features
                grads[3] += error
                back = np.broadcast_to(error * net.weights[count:] / len(active), active.shape).copy()
                back[top, np.arange(count)] += error * net.weights[:count]
                back *= 1 - active**2
                grads[1] += back.sum(0)
                padded = np.concatenate([text, np.full(2 * HALF_CHUNK + width, 32, np.uint8)])
                for k in range(width):
                    np.add.at(grads[0][k], (padded[place + k], np.arange(count)), back)
            step += 1
            for v, g, m, s in zip(values, grads, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    net.offset = float(values[3][0])
    return net


def in_fold(id_: Column, fold: int, folds: int = 3) -> Column:
    """Whether the CRC-32 of the id written as text falls into ``fold``; null ids fall into none."""
    return F.coalesce(F.pmod(F.crc32(id_.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, fold: int, most: int) -> tuple[list[str], list[int]]:
    """Whole texts and labels outside the held-out fold: at most ``most`` of either label, chosen by a hash of the id."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~in_fold(F.col(id_col), fold)).groupBy(F.col(id_col)).agg(
        F.max(label_col).alias("label"))
    order = F.xxhash64(id_col)
    chosen = known.where("label = 0").orderBy(order).limit(most).union(known.where("label = 1").orderBy(order).limit(most))
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), id_col).orderBy(order, "text")
    found = rows.select("text", "label").limit(4 * most).collect()
    return [r["text"] for r in found], [int(r["label"]) for r in found]


def quality_scorer(docs: DataFrame, labels: DataFrame, label_col: str = "quality", fold: int = 1, most: int = 700,
                   id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Fit the network and return the score of ``text_col`` as a column.

    The network is fitted on whole labelled documents outside the held-out fold, at most ``most`` per label. Labels
    other than 0 and 1 are ignored; without labels every score is 0.5.
    """
    net = train(*training_rows(docs, labels, label_col, id_col, text_col, fold, most))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(F.col(text_col), F.lit("")))


def score_quality(docs: DataFrame, labels: DataFrame, fold: int = 1, id_col: str = "doc_id", text_col: str = "text", **fit) -> DataFrame:
    """Quality of every document: id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    Every whole text is read, and only its bytes enter a score. Null texts score as empty ones; a null id
    is never held out; repeated rows are scored each; other columns are dropped. ``fit`` goes to
    :func:`quality_scorer`.
    """
    score = quality_scorer(docs, labels, fold=fold, id_col=id_col, text_col=text_col, **fit)
    scored = docs.select(F.col(id_col), in_fold(F.col(id_col), fold).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score 0.5 or more."""
    return docs.where(quality_scorer(docs, labels, **fit) >= 0.5)
