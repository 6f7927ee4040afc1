"""Line-first text cleaning: judge every line, drop the ones that fail, reject texts that lose too much."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the verdict on the whole text.

    A line fails if more than ``max_marks`` of its non-space characters are punctuation or symbols (one mark is free), if it has
    more than ``max_separators`` menu separators for each space, or if ``boilerplate`` phrases make up more than
    ``max_boilerplate`` of its characters, so a long line may mention one. A text stays if its kept lines hold more than ``min_left`` of its characters.
    """

    punctuation: str = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’…–—•¡¿"
    max_marks: float = 0.2
    separators: str = "|»›•→"
    max_separators: float = 0.2
    boilerplate: tuple[str, ...] = (
        "enable javascript", "accept cookies", "accept all cookies", "cookie policy", "privacy policy", "terms of use",
        "terms of service", "skip to content", "skip to main content", "click here to", "subscribe to our", "lorem ipsum")
    max_boilerplate: float = 0.1
    min_left: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _names(text: Column, phrases: tuple[str, ...]) -> Column:
    return reduce(Column.__or__, [F.contains(text, F.lit(p)) for p in phrases])


def _phrase_chars(text: Column, phrases: tuple[str, ...]) -> Column:
    return F.length(text) - F.length(reduce(lambda left, p: F.replace(left, F.lit(p), F.lit("")), phrases, text))


def _fails(line: Column, rules: LineRules, phrase_in_text: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule; blank lines pass."""
    length = F.length(line)
    count = lambda characters: length - F.length(_without(line, characters))
    return (count(rules.punctuation) - 1 > rules.max_marks * (length - count(SPACES))) | (
        count(rules.separators) > rules.max_separators * count(" ")) | (
            phrase_in_text & _names(F.lower(line), rules.boilerplate) & (_phrase_chars(F.lower(line), rules.boilerplate) > rules.max_boilerplate * length))


def _judged(base: DataFrame, rules: LineRules) -> DataFrame:
    """Measures, verdict and cleaned text of rows with a key of any type and ``_text``."""
    split = base.select(
        "_key", "_text", F.split("_text", "\n", -1).alias("_lines"), _names(F.lower("_text"), rules.boilerplate).alias("_phrase"),
        F.array_remove(F.split(F.translate("_text", SPACES, " " * len(SPACES)), " ", -1), "").alias("_words"))
    count = F.size("_words")
    after = lambda i, k: F.get(F.col("_words"), i + k)
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, after(i, 1), after(i, 2)))
    solid_lines = F.filter("_lines", lambda x: _without(x, SPACES) != "")
    measured = split.select(
        "_key", "_text", "_lines", count.cast("long").alias("n_words"),
        F.slice(windows, F.lit(1), F.greatest(count - 2, F.lit(0))).alias("_windows"),
        solid_lines.alias("_solid"), F.filter("_lines", lambda x: ~_fails(x, rules, F.col("_phrase"))).alias("_left"))
    sorted_windows = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = measured.withColumn("_sorted", sorted_windows)
    same = lambda i, k: F.coalesce(F.get(F.col("_sorted"), i + k)["h"] == F.get(F.col("_sorted"), i)["h"], F.lit(False))
    places = F.array_sort(F.transform(F.filter("_sorted", lambda _, i: same(i, 1) | ((i > 0) & same(i, F.when(i > 0, -1).otherwise(0)))), lambda s: s["i"]))
    counted = ordered.withColumn("_places", places)
    covered = F.aggregate("_places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, p: F.struct(
        (a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n"), (p + 3).alias("end")), lambda a: a["n"])
    length, clean = F.length("_text"), F.array_join("_left", "\n")
    result = counted.select(
        "_key", "n_words", F.length(_without(F.col("_text"), SPACES)).cast("long").alias("word_chars"),
        (length - F.length(_without(F.col("_text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_solid") - F.size(F.array_distinct("_solid"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        length.alias("_length"), clean.alias("clean_text"))
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    judged = result.withColumn("base_failed", failed).withColumn("lost_chars", (F.col("_length") - F.length("clean_text")).cast("long"))
    kept = ~F.col("base_failed") & (F.length("clean_text") > rules.min_left * F.col("_length"))
    return judged.select("_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         kept.alias("kept"), "lost_chars", "clean_text")


def score_texts(docs: DataFrame, rules: LineRules = LineRules(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts, verdict and cleaned text of every row.

    Returns id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, lost_chars
    and clean_text. A text fails at once with fewer than ``min_words`` words or too many repeated words;
    otherwise it stays if enough of it is left after line cleaning. ``n_repeat_words`` counts the words inside
    3-word windows that occur twice or more; windows are compared by 64-bit hash, and texts whose windows all
    differ skip the sort that brings equal ones together. Null and empty texts have no words and
    fail; a null id passes through; repeated rows are judged each; other columns are dropped. Work is per
    row, without a shuffle.
    """
    rows = docs.select(F.col(id_col).alias("_key"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return _judged(rows, rules).withColumnRenamed("_key", id_col)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The documents that stay, with all their columns and without the lines that fail.

    ``length_col``, where there is one, follows the new text. Nulls and empty texts as in :func:`score_texts`.
    """
    rows = docs.select(F.struct(*docs.columns).alias("_key"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    new = {text_col: F.col("clean_text"), length_col: F.length("clean_text").cast("long")}
    row = F.struct(*[new.get(c, F.col("_key")[c]).alias(c) for c in docs.columns])
    # As a filter the verdict would be worked out again for every column that it rests on.
    return _judged(rows, rules).select(F.inline(F.when(F.col("kept"), F.array(row))))
