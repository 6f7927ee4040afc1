"""Packing of tokenised documents into training sequences of fixed length.

Texts are tokenised where they are read. Only piece lengths travel to the packing step, which deals the
pieces into many independent lots; within a lot each piece goes where the sum of squared counts of open
sequences per remaining gap becomes smallest, which keeps gaps varied, so later pieces find a close fit.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekcast.llm.bpe import MAX_CACHED_WORDS, byte_alphabet, in_portions, packed

SEPARATOR_ID = 0


class WordEncoder:
    """Ids that the ``tokenizers`` library gives for texts, from a cache of white-space separated chunks.

    New words of small letters go straight to the vocabulary's model. Other chunks are encoded by the library in one
    call, with a special token between them: the library reads what stands between special tokens on its own, and its
    id shows where each chunk's ids end.
    """

    def __init__(self, path: str, max_cached: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._border_id, border = max(self._tokenizer.get_added_tokens_decoder().items())
        self._border = border.content
        # Python splits at these control characters; the tokenizer does not take them for white space.
        self._not_space = re.compile("[\x1c-\x1f]").search
        # Up to here letters are their own normal form, so lower case is all that the library changes.
        self._hard = re.compile("[^\x00-\u02ff]|<\\|").search
        # Small letters, and the marks behind them, which the tokenizer reads apart from each other.
        self._word = re.compile("([a-z\u00df-\u00f6\u00f8-\u00ff]+)([!-/:-@\\[-`{-~]*)").fullmatch
        shown = {byte: letter for letter, byte in byte_alphabet().items()}
        self._spelt = {c: "".join(shown[b] for b in chr(c).encode()) for c in range(0xDF, 0x100)}
        self._max, self._cache = max_cached, {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, chunks: set[str]) -> None:
        new = chunks.difference(self._cache)
        if len(self._cache) + len(new) > self._max:
            self._cache.clear()
            new = chunks
        words = [m.groups() for m in map(self._word, new) if m]
        tokenize = self._tokenizer.model.tokenize
        for word in {word for word, _ in words}.difference(self._cache):
            self._cache[word] = packed([t.id for t in tokenize(word if word.isascii() else word.translate(self._spelt))])
        other = new.difference(self._cache, map("".join, words)).union({marks for _, marks in words if marks}).difference(self._cache)
        # Chunks that may hold a special token themselves are encoded one by one.
        plain = [c for c in other if "<|" not in c]
        ids = self._ids("".join([c + self._border for c in plain]))
        ends, raw, start = (4 * np.flatnonzero(ids == self._border_id)).tolist(), ids.tobytes(), 0
        for chunk, end in zip(plain, ends, strict=True):
            self._cache[chunk], start = raw[start:end], end + 4
        for chunk in other.difference(plain):
            self._cache[chunk] = self._ids(chunk).tobytes()
        for word, marks in words:
            if marks:
                self._cache[word + marks] = self._cache[word] + self._cache[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text."""
        chunks = [None if self._not_space(t) else (t if self._hard(t) else t.lower()).split() for t in texts]
        self._learn(set().union(*filter(None, chunks)))
        ids = self._cache.__getitem__
        return [self._ids(t).tobytes() if cs is None else b"".join(map(ids, cs)) for t, cs in zip(texts, chunks)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder, and so one word cache, per Python process and vocabulary."""
    return WordEncoder(path)


class SumOfSquares:
    """Places pieces one by one into open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece. Of equally good gaps the smallest is taken, then a new sequence."""
        n, cap = self._counts, self.capacity
        cost = 2 * (n[: cap + 1 - length] - n[length:]) + 2
        cost[0] = 1 - 2 * n[length]
        cost[n[length:] == 0] = np.iinfo(np.int64).max
        cost[cap - length] = 2 * n[cap - length] + 1 if length < cap else 0
        left = int(cost.argmin())
        gap = left + length
        if gap == cap:
            sequence = self.sequences
            self.sequences += 1
        else:
            sequence = self._open[gap].pop()
            n[gap] -= 1
        if left:
            self._open[left].append(sequence)
            n[left] += 1
        return sequence, cap - gap


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's token ids and a closing separator, cut into pieces of at most ``capacity`` tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            at = 0
            for texts in in_portions(batch.column(1).to_pylist()):
                rows = []
                for k, ids in enumerate(encoder.encode(texts)):
                    ids += packed([SEPARATOR_ID])
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        part = ids[4 * start : 4 * (start + capacity)]
                        rows.append((at + k, piece, start, len(part) // 4, zlib.crc32(part)))
                at += len(texts)
                row, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in (start, length, crc)]],
                    names=[id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that carry a length from 1 to ``capacity``.

    Rows are dealt evenly by a hash of all their columns and sorted within a lot, longest first, so a
    repeated task places them alike. Spark sizes the lots; each ends with a few partly filled sequences.
    """
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, lot = SumOfSquares(capacity), None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lot = batch.column(len(names))[0].as_py() if lot is None else lot
            placed = [packer.place(n) for n in batch.column(names.index(length_col)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(names)], pa.array([(lot << 36) + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_deal", F.xxhash64(*names)).repartition("_deal")
    dealt = dealt.sortWithinPartitions(F.desc(length_col), "_deal").drop("_deal").withColumn("_lot", F.spark_partition_id().cast("long"))
    return dealt.mapInArrow(run, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens; one row per piece.

    Returns id, piece (from 0), start (tokens of the document before it), length, ids_crc32, sequence_id
    and offset. A document is its token ids and one separator; only longer ones are cut. A null text counts
    as empty and still gives its separator; a null id passes through; repeated rows are packed each; an
    empty table gives no rows; other columns are dropped. ``vocabulary`` is a path every executor can read.
    """
    return pack_pieces(document_pieces(docs, vocabulary, capacity, id_col, text_col), capacity)
