"""URL block and allow lists: a blocked Bloom filter finds possible hits, an exact join decides."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has one 64-bit word for about four listed URLs. It is broadcast, so it stops growing at 2^22 words (some
# 100 MB with their numbers), which suits 16 million URLs; longer lists let more URLs through to the exact join.
MAX_BLOCKS = 1 << 22
BITS_PER_KEY = 4


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``.

    The host runs to the first ``/``, ``?`` or ``#``, the path from there to ``?`` or ``#``.
    """
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """A 64-bit word with up to four bits set by the key."""
    spread = F.xxhash64(key, F.lit("bits"))
    places = [F.pmod(F.shiftright(spread, 8 * k), F.lit(64)).cast("int") for k in range(BITS_PER_KEY)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])


def bloom_words(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter's words by block: every key sets its bits in the one word that its hash selects."""
    return keys.where(F.col(key).isNotNull()).groupBy(_block(F.col(key), blocks).alias("block")).agg(F.bit_or(_bits(F.col(key))).alias("word"))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    ``rules`` has ``rule`` (host, then path from its first ``/``) and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's path; the longest fitting rule wins, then the
    greater text. A URL without a fitting rule gets ``default`` and a null rule. The keys under which a URL
    could be listed are its host's suffixes with the path prefixes that occur in the list; only those that
    pass the Bloom filter are joined with the list, which removes false positives. Null URLs have an empty
    host and path; repeated rows are judged each; rules with a null are ignored; other columns are dropped.
    """
    listed = rules.where(F.col("rule").isNotNull() & F.col("verdict").isNotNull()).groupBy("rule").agg(F.min("verdict").alias("verdict"))
    path_length = F.length("rule") - F.length(F.substring_index("rule", "/", 1))
    shape = listed.agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set(path_length)).alias("lengths")).first()
    blocks = min(MAX_BLOCKS, max(1, 1 << (int(shape["n"]) // 4).bit_length()))
    host, path = split_url(F.col(url_col))
    named = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.lit(int(n)) for n in shape["lengths"]]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    asked = named.select("host", "path", F.explode(keys).alias("rule")).withColumn("block", _block(F.col("rule"), blocks))
    bits = _bits(F.col("rule"))
    possible = asked.join(F.broadcast(bloom_words(listed, "rule", blocks)), "block").where(F.col("word").bitwiseAND(bits) == bits)
    # The verdict follows from host and path, so only URLs that may be listed are shuffled.
    found = possible.join(listed, "rule").groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    return named.join(found, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
