"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; a Viterbi pass carries the best score and
the number of pieces on that path. Words repeat, so each is solved once per worker until the cache is full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from weekcast.llm.bpe import MAX_CACHED_WORDS, in_portions

SPACE = "▁"
# An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the pieces of the best segmentation, by the tie rules of the ``tokenizers`` unigram model.

    Of equally good paths to a place the one whose last piece starts first wins. Neighbouring unknown
    characters form one piece; with ``byte_fallback`` they count one for each UTF-8 byte.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]], byte_fallback: bool = False, max_cached: int = MAX_CACHED_WORDS):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece and piece not in self._automaton:
                self._automaton.add_word(piece, (len(piece), float(score)))
        self._automaton.make_automaton()
        self._unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self._bytes, self._max, self._cache = byte_fallback, max_cached, {}
        # A text can be cut before a space only if no piece holds a space behind another character.
        self._cuts = not any(SPACE in p.lstrip(SPACE) for p, _ in pieces)

    def solve(self, word: str) -> int:
        """Number of pieces of one string, spaces already written as ``SPACE``."""
        n = len(word)
        best: list[float | None] = [0.0, *[None] * n]
        count, open_ = [0] * (n + 1), [False] * (n + 1)
        matches = self._automaton.iter(word)
        found = next(matches, None)
        for end in range(1, n + 1):
            single = False
            while found is not None and found[0] == end - 1:
                length, score = found[1]
                total = best[end - length] + score
                single = single or length == 1
                if best[end] is None or total > best[end]:
                    best[end], count[end], open_[end] = total, count[end - length] + 1, False
                found = next(matches, None)
            if not single and (best[end] is None or best[end - 1] + self._unknown > best[end]):
                best[end] = best[end - 1] + self._unknown
                more = len(word[end - 1].encode()) if self._bytes else int(not open_[end - 1])
                count[end], open_[end] = count[end - 1] + more, True
        return count[n]

    def _words(self, text: str) -> list[str]:
        if not self._cuts:
            return [SPACE + text.replace(" ", SPACE)]
        if "  " in text or text[-1:] == " " or text[:1] == " ":
            return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        return [SPACE + w for w in text.split(" ")]

    def count(self, text: str) -> int:
        """Tokens of a whole text; an empty text has none."""
        if not text:
            return 0
        words, cache = self._words(text), self._cache
        try:
            return sum(map(cache.__getitem__, words))
        except KeyError:
            new = {w for w in words if w not in cache}
            if len(cache) + len(new) > self._max:
                cache.clear()
                new = set(words)
            cache.update((w, self.solve(w)) for w in new)
            return sum(map(cache.__getitem__, words))


@lru_cache(maxsize=2)
def counter_from_model(path: str) -> UnigramCounter:
    """Counter over the pieces and scores of a SentencePiece file, with bytes for unknown characters."""
    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return UnigramCounter([(model.id_to_piece(i), model.get_score(i)) for i in usable], byte_fallback=True)


def count_tokens(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) of every whole text; null and empty texts have 0 tokens.

    ``model`` is a file path every executor can read. A null id passes through; repeated rows are counted
    each; other columns are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_from_model(model)
        for batch in batches:
            counts = [counter.count(t) for texts in in_portions(batch.column(1).to_pylist()) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=[id_col, "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, n_tokens long")
