"""Byte-pair encoding and decoding that matches the ``tokenizers`` library, by speculate and verify.

Greedy longest match proposes the tokens of every new word. A word's proposal is its exact encoding if
and only if no merge could ever cross a border between two neighbouring tokens, which is tested for all
borders of a batch at once with numpy. Only words that fail the test are merged rule by rule. A cache of
words makes repeated words free; it is emptied when full, so a worker's memory stays bounded.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for the end-of-word mark behind a word's bytes; 0xFF never occurs in UTF-8.
WORD_END = b"\xff"
NEVER = np.int64(2**31)
MAX_CACHED_WORDS = 1_000_000

# The split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte value."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """Vocabulary and merge rules of one tokenizer file, with the exact encoding of single words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, alphabet = spec["model"], byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks_end = bool(suffix)

        def raw(token: str) -> bytes:
            ends = self.marks_end and token.endswith(suffix) and token != suffix
            return bytes(alphabet[c] for c in (token[: -len(suffix)] if ends else token)) + WORD_END * ends

        ids = {t: i for t, i in model["vocab"].items() if t not in self.special}
        # No text holds the byte of the end mark itself, so its own tokens are left out.
        self.ids = {raw(t): i for t, i in ids.items()}
        if self.marks_end:
            self.ids = {w: i for w, i in self.ids.items() if WORD_END not in w[:-1] and w != WORD_END}
        # The longest token behind each start of three bytes; other starts have at most two.
        self._reach: dict[bytes, int] = {}
        for token in sorted(self.ids, key=len):
            self._reach[token[:3]] = len(token)
        size = max([*ids.values(), *self.special.values()]) + 1
        self.pieces: list[bytes] = [b""] * size
        for token, i in self.ids.items():
            self.pieces[i] = token.removesuffix(WORD_END) if self.marks_end else token
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        parts = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            whole = ids[a + b] if not (self.marks_end and a.endswith(suffix)) else ids[a[: -len(suffix)] + b]
            self.rules.setdefault((ids[a], ids[b]), (rank, whole))
            parts.setdefault(whole, (rank, ids[a], ids[b]))
        keys = np.array([a * size + b for a, b in self.rules], np.int64)
        order = np.argsort(keys)
        self._size, self._keys = size, keys[order]
        self._ranks = np.array([r for r, _ in self.rules.values()], np.int64)[order]
        self._made = np.zeros(len(model["merges"]), np.int64)
        for rank, whole in self.rules.values():
            self._made[rank] = whole
        self._right, self._right_until = self._edges(parts, size, 2)
        self._left, self._left_until = self._edges(parts, size, 1)
        # Some vocabularies hold tokens that their own rules never build; they are no proposals.
        listed = list(self.ids.items())
        self.proposals = {w: i for (w, i), ids in zip(listed, self._merged([w for w, _ in listed])) if ids == [i]}

    @staticmethod
    def _edges(parts: dict, size: int, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that stand at one edge of each token while it is built, and the rank that ends each."""
        chains = []
        for token in range(size):
            chain = [(token, NEVER)]
            while (made := parts.get(chain[-1][0])) is not None:
                chain.append((made[side], made[0]))
            chains.append(chain[::-1])
        deep = max(map(len, chains))
        piece, until = np.zeros((size, deep), np.int32), np.full((size, deep), NEVER, np.int64)
        for token, chain in enumerate(chains):
            piece[token, : len(chain)] = [p for p, _ in chain]
            until[token, : len(chain)] = [r for _, r in chain]
        return piece, until

    def _rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        key = x.astype(np.int64) * self._size + y
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border between neighbouring tokens a and b.

        Merges happen in rank order, so the two pieces at the border grow step by step. A rule for the
        pair is applied if it comes before either piece is used up on its own side; of equal ranks the
        leftmost goes first.
        """
        ok = np.ones(len(a), bool)
        i, j, open_ = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), np.arange(len(a))
        while len(open_):
            ta, tb, ia, jb = a[open_], b[open_], i[open_], j[open_]
            ends_a, ends_b = self._right_until[ta, ia], self._left_until[tb, jb]
            rank = self._rank(self._right[ta, ia], self._left[tb, jb])
            crossed = (rank < ends_a) & (rank <= ends_b)
            ok[open_[crossed]] = False
            first = ends_a <= ends_b
            i[open_[first]] += 1
            j[open_[~first]] += 1
            open_ = open_[~crossed & ((ends_a < NEVER) | (ends_b < NEVER))]
        return ok

    def propose(self, word: bytes) -> list[int] | None:
        """Tokens by greedy longest match; None where no token fits."""
        found, at, end, ids, reach = [], 0, len(word), self.proposals, self._reach.get
        while at < end:
            for stop in range(min(end, at + reach(word[at : at + 3], 2)), at, -1):
                if (token := ids.get(word[at:stop])) is not None:
                    break
            else:
                return None
            found.append(token)
            at = stop
        return found

    def _letters(self, word: bytes) -> list[int]:
        """The smallest tokens of a word: its bytes, the last one with the end mark if there is one."""
        ends = self.marks_end and word.endswith(WORD_END)
        body = word[:-1] if ends else word
        parts = [body[k : k + 1] for k in range(len(body))]
        if ends:
            parts[-1] += WORD_END
        return [self.ids[p] for p in parts]

    def merge(self, word: bytes) -> list[int]:
        """Tokens of one word, of any length, by the merge rules in order of rank, leftmost first."""
        tokens: list[int | None] = self._letters(word)
        n, rules = len(tokens), self.rules
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(rules[pair][0], k, pair) for k, pair in enumerate(zip(tokens, tokens[1:])) if pair in rules]
        heapq.heapify(queue)
        while queue:
            _, k, pair = heapq.heappop(queue)
            right = after[k]
            if right >= n or (tokens[k], tokens[right]) != pair:
                continue
            whole = rules[pair][1]
            tokens[k], tokens[right], after[k] = whole, None, after[right]
            if after[right] < n:
                before[after[right]] = k
                if (pair := (whole, tokens[after[right]])) in rules:
                    heapq.heappush(queue, (rules[pair][0], k, pair))
            if before[k] >= 0 and (pair := (tokens[before[k]], whole)) in rules:
                heapq.heappush(queue, (rules[pair][0], before[k], pair))
        return [t for t in tokens if t is not None]

    def merge_short(self, words: list[bytes]) -> list[list[int]]:
        """As :meth:`merge` for many short words: every round applies each word's next rule."""
        rows = [self._letters(w) for w in words]
        done: list[list[int]] = [[]] * len(rows)
        wide = max(map(len, rows), default=0)
        tokens = np.full((len(rows), wide + 1), -1, np.int64)
        for row, letters in zip(tokens, rows):
            row[: len(letters)] = letters
        at = np.arange(len(rows))
        while len(at):
            ranks = self._rank(tokens[:, :-1], tokens[:, 1:])
            ranks[tokens[:, 1:] < 0] = NEVER
            k = ranks.argmin(1)
            best = ranks[np.arange(len(at)), k]
            for r in np.flatnonzero(best == NEVER):
                done[at[r]] = tokens[r][tokens[r] >= 0].tolist()
            go = best < NEVER
            at, tokens, k, best = at[go], tokens[go], k[go], best[go]
            tokens[np.arange(len(at)), k] = self._made[best]
            source = np.arange(tokens.shape[1])[None, :] + (np.arange(tokens.shape[1])[None, :] > k[:, None])
            tokens = np.concatenate([tokens, np.full((len(at), 1), -1)], 1)[np.arange(len(at))[:, None], source]
        return done

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Exact token ids of each word (bytes of one pre-token, without an end mark)."""
        if self.marks_end:
            words = [w + WORD_END for w in words]
        found = [self.propose(w) for w in words]
        sizes = np.fromiter((len(t) if t else 0 for t in found), np.int64, len(found))
        flat = np.fromiter((x for t in found if t for x in t), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = set(owner[inner[~self.compatible(flat[inner], flat[inner + 1])]].tolist())
        wrong.update(k for k, t in enumerate(found) if t is None)
        for k, tokens in zip(wrong, self._merged([words[k] for k in wrong])):
            found[k] = tokens
        return found

    def _merged(self, words: list[bytes], wide: int = 24, at_once: int = 20_000) -> list[list[int]]:
        """Exact merging, vectorised for all words up to ``wide`` bytes."""
        short = [k for k, w in enumerate(words) if len(w) <= wide]
        found = [None if len(w) <= wide else self.merge(w) for w in words]
        for k in range(0, len(short), at_once):
            for j, tokens in zip(short[k : k + at_once], self.merge_short([words[j] for j in short[k : k + at_once]])):
                found[j] = tokens
        return found


@lru_cache(maxsize=4)
def load_merges(path: str) -> Merges:
    """The tokenizer file at ``path``, read once per Python process."""
    return Merges(path)


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteLevelEncoder:
    """Encodes and decodes whole texts with a byte-level vocabulary."""

    def __init__(self, path: str, max_cached: int = MAX_CACHED_WORDS):
        self.merges = load_merges(path)
        self._split = regex.compile(BYTE_LEVEL_SPLIT).findall
        self._special = re.compile("(" + "|".join(map(re.escape, self.merges.special)) + ")") if self.merges.special else None
        # Only in longer runs of white space does a split depend on more than one space-led chunk.
        self._long_gap = re.compile(r"\s\s\s|\s\s\Z").search
        self._max, self._cache, self._words = max_cached, {}, {}

    def _learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self._cache]
        if len(self._cache) + len(new) > self._max:
            self._cache.clear()
            self._words.clear()
            new = list(chunks)
        split = [self._split(c) for c in new]
        known = self._words
        words = list({w for ws in split for w in ws if w not in known})
        for word, ids in zip(words, self.merges.encode_words([w.encode() for w in words])):
            known[word] = packed(ids)
        for chunk, ws in zip(new, split):
            self._cache[chunk] = known[ws[0]] if len(ws) == 1 else b"".join([known[w] for w in ws])

    def _chunks(self, text: str) -> list[str]:
        """Parts that split the same way alone as in the text: space-led chunks, or else single words."""
        if self._long_gap(text):
            return self._split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + c for c in rest]]

    def encode(self, text: str) -> bytes:
        """Packed ids of the whole text; special tokens in the text get their own id."""
        if self._special is None or not self._special.search(text):
            parts = [text]
        else:
            parts = self._special.split(text)
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(packed([self.merges.special[part]]))
                continue
            chunks = self._chunks(part)
            try:
                out.append(b"".join(map(self._cache.__getitem__, chunks)))
            except KeyError:
                self._learn(set(chunks))
                out.append(b"".join(map(self._cache.__getitem__, chunks)))
        return b"".join(out)

    def prepare(self, texts: list[str]) -> None:
        """Learn the new words of many texts together, which keeps the border test vectorised."""
        new: set[str] = set()
        for text in texts:
            if self._special is None or not self._special.search(text):
                new.update(self._chunks(text))
        self._learn(new)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.merges.pieces.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def in_portions(texts: list[str], max_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of bounded total length (a longer text stands alone)."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > max_chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text read back from them, as (id, ids, decoded).

    ``ids`` is binary (little-endian unsigned 32-bit integers). ``vocabulary`` is a file path that every
    executor can read. A null text counts as empty and gives no ids; a null id passes through; repeated
    rows each give a row; other columns are dropped.
    """
    return _encoded(docs, vocabulary, id_col, text_col, digest=False)


def encoding_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_documents`, but with the count and SHA-256 digests of ids and decoded text."""
    return _encoded(docs, vocabulary, id_col, text_col, digest=True)


def _encoded(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, digest: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary)
        for batch in batches:
            keys, at = batch.column(0), 0
            for texts in in_portions(batch.column(1).to_pylist()):
                encoder.prepare(texts)
                ids = [encoder.encode(t) for t in texts]
                back = [encoder.decode(x) for x in ids]
                rows = [keys.slice(at, len(texts))]
                if digest:
                    rows += [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in back])]
                else:
                    rows += [pa.array(ids, pa.binary()), pa.array(back, pa.string())]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(rows, names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    made = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digest else "ids binary, decoded string"
    names = [id_col, *[c.split()[0] for c in made.split(", ")]]
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, {made}")


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder, and so one word cache, per Python process and vocabulary."""
    return ByteLevelEncoder(path)
