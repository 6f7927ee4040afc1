"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers' tokens end at byte offsets of the same text. The offsets they share, found by a galloping
search of the shorter list in the longer one, cut both token lists into groups. Texts are encoded where they
are read, in portions; how many documents link two ids is counted once per portion, so even pairs that
occur in every document add only one row per portion to the shuffle.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.bpe import in_portions
from weekcast.session import work_path

# The split pattern of byte-level vocabularies, as their rank files need it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Groups with more links than this are summed per distinct id before their links are listed.
WIDE = 1 << 16


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place in ``long`` of the first value that is not below each value of ``short``; both ascend.

    From ``start`` the steps double until the value is enclosed, then the enclosed stretch is halved.
    """
    n = len(long)
    below = lambda at, k: np.where(at < 0, True, np.where(at >= n, False, long[np.clip(at, 0, n - 1)] < short[k]))
    low, high = start.copy(), start.copy()
    open_, step = np.arange(len(short)), 1
    up = below(start, open_)
    while len(open_):
        side = up[open_]
        right, left = open_[side], open_[~side]
        high[right], low[left] = low[right] + step, high[left] - step
        done_right, done_left = ~below(high[right], right), below(low[left], left)
        low[right[~done_right]], high[left[~done_left]] = high[right[~done_right]], low[left[~done_left]]
        open_, step = np.concatenate([right[~done_right], left[~done_left]]), step * 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = below(middle, open_)
        low[open_[less]], high[open_[~less]] = middle[less], middle[~less]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


class Vocabulary:
    """A tokenizer's ids for texts that start with a space, and the bytes of every id."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
            self.pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
            self.encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            with open(path, "rb") as f:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
            coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            self.pieces = [b""] * (max(ranks.values()) + 1)
            for token, rank in ranks.items():
                self.pieces[rank] = token
            self.encode = lambda texts: [coder.encode_ordinary(" " + t) for t in texts]
        self.sizes = np.array([len(p) for p in self.pieces], np.int64)

    def covers(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == text


class Aligner:
    """Token groups and links of many texts at a time."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = Vocabulary(path_a), Vocabulary(path_b)
        self.width = len(self.b.pieces)
        # Every id with what may follow it in the written groups.
        self._a_text = [f"{i}{end}" for i in range(len(self.a.pieces)) for end in ",|"]
        self._b_text = [f"{i}{end}" for i in range(self.width) for end in ",;"]
        self._text = self._a_text + self._b_text

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Per text the counts and the written groups; per text and linked id pair how often they are linked."""
        ids_a, ids_b = self.a.encode(texts), self.b.encode(texts)
        fits = [k for k, t in enumerate(texts) if t and self.a.covers(ids_a[k], raw := b" " + t.encode()) and self.b.covers(ids_b[k], raw)]
        counts = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        digests, empty = [""] * len(texts), np.zeros(0, np.int64)
        if not fits:
            return counts | {"groups_sha256": digests, "use_text": empty, "use_pair": empty, "use_times": empty}
        n_a, n_b = (np.array([len(ids[k]) for k in fits]) for ids in (ids_a, ids_b))
        a, b = (np.concatenate([np.array(ids[k], np.int64) for k in fits]) for ids in (ids_a, ids_b))
        first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        at_a, at_b = self._shared_ends(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]), n_a, n_b, first_a, first_b)
        # A text's last tokens end together, so no group reaches into the next text.
        size_a, size_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        owner = np.searchsorted(first_a, at_a, "right") - 1
        groups = np.bincount(owner, minlength=len(fits))
        for name, values in (("n_a", n_a), ("n_b", n_b), ("n_groups", groups), ("n_links", np.bincount(owner, size_a * size_b, len(fits)))):
            counts[name][fits] = values
        for k, text in zip(fits, self._written(a, b, at_a, at_b, size_a, size_b, n_a + n_b)):
            digests[k] = hashlib.sha256(text.encode()).hexdigest()
        key, times = self._links(a, b, at_a, at_b, size_a, size_b, owner)
        pairs = len(self.a.pieces) * self.width
        return counts | {"groups_sha256": digests, "use_text": np.array(fits)[key // pairs], "use_pair": key % pairs, "use_times": times}

    @staticmethod
    def _shared_ends(ends_a, ends_b, n_a, n_b, first_a, first_b) -> tuple[np.ndarray, np.ndarray]:
        """Places, in both lists, of the offsets where both end a token."""
        if len(ends_a) > len(ends_b):
            return Aligner._shared_ends(ends_b, ends_a, n_b, n_a, first_b, first_a)[::-1]
        text = np.repeat(np.arange(len(n_a)), n_a)
        start = first_b[text] + (np.arange(len(ends_a)) - first_a[text]) * n_b[text] // n_a[text]
        found = gallop(ends_a, ends_b, start)
        same = ends_b[np.minimum(found, len(ends_b) - 1)] == ends_a
        return np.flatnonzero(same), found[same]

    def _written(self, a, b, at_a, at_b, size_a, size_b, tokens) -> Iterator[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2``."""
        code_a, code_b = 2 * a, 2 * b + len(self._a_text)
        code_a[at_a] += 1
        code_b[at_b] += 1
        both = np.empty(len(a) + len(b), np.int64)
        both[np.arange(len(a)) + np.repeat(at_b + 1 - size_b, size_a)] = code_a
        both[np.arange(len(b)) + np.repeat(at_a + 1, size_b)] = code_b
        at = 0
        for n in tokens.tolist():
            yield "".join(map(self._text.__getitem__, both[at : at + n].tolist()))[:-1]
            at += n

    def _links(self, a, b, at_a, at_b, size_a, size_b, owner) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, id, id) of all links as one number each, and how many links each stands for."""
        links, base = size_a * size_b, owner * len(self.a.pieces)
        some = np.flatnonzero(links <= WIDE)
        group = np.repeat(some, links[some])
        inner = np.arange(len(group)) - np.repeat(np.cumsum(links[some]) - links[some], links[some])
        from_a = at_a[group] + 1 - size_a[group] + inner // size_b[group]
        from_b = at_b[group] + 1 - size_b[group] + inner % size_b[group]
        keys, times = np.unique((base[group] + a[from_a]) * self.width + b[from_b], return_counts=True)
        if len(some) == len(links):
            return keys, times
        keys, times = [keys], [times]
        for g in np.flatnonzero(links > WIDE):
            own_a, times_a = np.unique(a[at_a[g] + 1 - size_a[g] : at_a[g] + 1], return_counts=True)
            own_b, times_b = np.unique(b[at_b[g] + 1 - size_b[g] : at_b[g] + 1], return_counts=True)
            keys.append(((base[g] + own_a[:, None]) * self.width + own_b).ravel())
            times.append(np.outer(times_a, times_b).ravel())
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        return keys, np.bincount(place, np.concatenate(times)).astype(np.int64)


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


TEXT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
# Parquet is read thousands of rows at a time, so no row may hold much.
PAIRS_A_ROW = 1024


def align_portions(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What :meth:`Aligner.align` finds, a row per document, and rows with the distinct id pairs of each portion of documents.

    Documents name their pairs by ``use_place``, the place in the portion's list. A row of pairs, which has no
    document, holds those from place ``first`` on and in how many of the portion's documents each is linked.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = aligner(path_a, path_b), 0
        cut = lambda ends, values, name: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, types[name].value_type))
        rows = lambda n, **given: pa.RecordBatch.from_arrays([given[c] if c in given else pa.nulls(n, t) for c, t in types.items()], names=list(types))
        for batch in batches:
            at = 0
            for texts in in_portions(batch.column(1).to_pylist()):
                found = own.align(texts)
                pairs, place, held = np.unique(found["use_pair"], return_inverse=True, return_counts=True)
                portion, ends = (batch.column(2)[0].as_py() << 32) + number, np.searchsorted(found["use_text"], np.arange(len(texts) + 1))
                yield rows(len(texts), portion=pa.array([portion] * len(texts), pa.int64()), id=batch.column(0).slice(at, len(texts)),
                           **{c: pa.array(found[c], pa.int64()) for c in TEXT_COLUMNS}, groups_sha256=pa.array(found["groups_sha256"], pa.string()),
                           use_place=cut(ends, place, "use_place"), use_times=cut(ends, found["use_times"], "use_times"))
                first = np.arange(0, len(pairs), PAIRS_A_ROW)
                ends = np.append(first, len(pairs))
                yield rows(len(first), portion=pa.array([portion] * len(first), pa.int64()), first=pa.array(first, pa.int64()),
                           pairs=cut(ends, pairs, "pairs"), held=cut(ends, held, "held"))
                at, number = at + len(texts), number + 1

    kind = docs.schema[id_col].dataType.simpleString()
    types = {"portion": pa.int64(), "id": docs.select(id_col).limit(0).toArrow().schema.field(0).type, **{c: pa.int64() for c in TEXT_COLUMNS},
             "groups_sha256": pa.string(), "use_place": pa.list_(pa.int32()), "use_times": pa.list_(pa.int64()),
             "first": pa.int64(), "pairs": pa.list_(pa.int64()), "held": pa.list_(pa.int64())}
    schema = ", ".join(["portion long", f"id {kind}", *[f"{c} long" for c in TEXT_COLUMNS],
                        "groups_sha256 string, use_place array<int>, use_times array<long>, first long, pairs array<long>, held array<long>"])
    rows_in = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.spark_partition_id().cast("long").alias("part"))
    return rows_in.mapInArrow(run, schema)


def linked_pairs(portions: DataFrame, width: int) -> DataFrame:
    """(pair, documents, best): in how many documents two ids are linked, and whether no other id is linked to the first in more."""
    each = portions.select(F.explode(F.arrays_zip("pairs", "held")).alias("p")).select(F.col("p.pairs").alias("pair"), F.col("p.held").alias("held"))
    pairs = each.groupBy("pair").agg(F.sum("held").alias("documents"))
    first = Window.partitionBy(F.floor(F.col("pair") / width))
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(first))


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_a and n_b (tokens), n_groups, n_links, n_best, count_sum and groups_sha256.

    A link joins two tokens of one group. ``n_best`` counts the links whose id pair is linked in at least as
    many documents as any other pair with the same first id; ``count_sum`` adds up those numbers of documents
    over all links. Texts that are null, empty or not covered byte for byte by both tokenizers have no tokens:
    zeros and an empty string. Null ids pass through, repeated rows count as documents of their own, an empty
    table gives no rows, and other columns are dropped. Paths are read on every executor; a ``.model`` file is
    taken for a piece vocabulary, others for a list of ranks.
    """
    spark = docs.sparkSession
    path = work_path(spark, "alignment", unique=True)
    align_portions(docs, path_a, path_b, id_col, text_col).write.parquet(path)
    portions = spark.read.parquet(path)
    width = aligner(path_a, path_b).width
    listed = portions.where("first is not null")
    each = listed.select("portion", "first", F.posexplode("pairs").alias("place", "pair"))
    found = each.join(linked_pairs(listed, width), "pair").select("portion", (F.col("first") + F.col("place")).alias("place"), "documents", F.col("best").cast("long").alias("best"))

    def finish(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs.column("place").to_numpy())
        documents, best = (pairs.column(n).to_numpy()[order] for n in ("documents", "best"))
        place, times = (texts.column(n).combine_chunks().flatten().to_numpy() for n in ("use_place", "use_times"))
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(texts.column("use_place")).to_numpy())
        add = lambda values: pa.array(np.bincount(text, times * values[place], len(texts)).astype(np.int64))
        return pa.table([texts.column("id"), *[texts.column(n) for n in TEXT_COLUMNS], add(best), add(documents), texts.column("groups_sha256")],
                        names=[id_col, *TEXT_COLUMNS, "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, " + ", ".join(f"{n} long" for n in [*TEXT_COLUMNS, "n_best", "count_sum"]) + ", groups_sha256 string"
    texts = spark.read.parquet(path).where("first is null").select("portion", "id", *TEXT_COLUMNS, "groups_sha256", "use_place", "use_times")
    return texts.groupBy("portion").cogroup(found.groupBy("portion")).applyInArrow(finish, schema)
