"""Near-duplicate texts by SimHash: fingerprints, pigeonring candidate filter, Hamming links, components."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.bpe import in_portions
from weekcast.llm.components import connected_components
from weekcast.session import work_path

SEED = 42


def fingerprint(text: str, shingle: int = 3, at_once: int = 65_536) -> int:
    """64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A-Z count as lower case and words end at ASCII white space. With fewer words than a shingle takes, the
    whole sequence is the shingle; without words the fingerprint is 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, at_once):
        part = words[start : start + at_once + shingle - 1]
        grams = zip(*[part[k:] for k in range(shingle)]) if len(words) >= shingle else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) of every row, with the fingerprint as a signed 64-bit integer; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for texts in in_portions(batch.column(1).to_pylist()) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[id_col, "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, fp long")


def ring_keys(fp: Column, max_distance: int, segments: int) -> Column:
    """Keys of which two fingerprints within ``max_distance`` bits share at least one.

    Put the segments of the differing bits on a ring. If they sum to at most d over m segments, some start
    has every chain of k consecutive segments within k * d / m. So a chain of k segments holds at least
    k - floor(k * d / m) equal ones, the first among them. The keys name the start and those equal segments
    of the longest chain that still demands two or more.
    """
    width = 64 // segments
    part = lambda k: F.shiftrightunsigned(fp, width * k).bitwiseAND(F.lit((1 << width) - 1))
    equal = lambda k: k - k * max_distance // segments
    # The shortest chain with the greatest number of equal segments gives the fewest, most selective keys.
    chain = min(range(1, segments), key=lambda k: (-equal(k), k))
    chosen = {tuple(sorted({start, *((start + x) % segments for x in more)}))
              for start in range(segments) for more in combinations(range(1, chain), equal(chain) - 1)}
    return F.array(*[F.struct(F.lit(n).alias("place"), *[part(k).alias(f"s{j}") for j, k in enumerate(places)]) for n, places in enumerate(sorted(chosen))])


def within_budgets(a: Column, b: Column, max_distance: int, segments: int) -> Column:
    """True if some chain of segments on the ring stays within its share of ``max_distance`` at every length.

    Of two fingerprints within ``max_distance`` bits, one start always has its first k segments differ in at
    most ``k * max_distance / segments`` bits, for every k. Pairs without such a start are no candidates.
    """
    width = 64 // segments
    differing = a.bitwiseXOR(b)

    def chain(start: int, k: int) -> Column:
        mask = sum(((1 << width) - 1) << width * ((start + j) % segments) for j in range(k))
        return F.bit_count(differing.bitwiseAND(F.lit(_signed(mask)).cast("long"))) <= k * max_distance // segments

    starts = [reduce(Column.__and__, [chain(start, k) for k in range(1, segments)]) for start in range(segments)]
    return reduce(Column.__or__, starts)


def _signed(word: int) -> int:
    return word - (1 << 64) if word >> 63 else word


def near_pairs(prints: DataFrame, max_distance: int = 2, segments: int | None = None, bucket: int = 8) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints of ``prints`` within ``max_distance`` bits.

    Fingerprints that share a ring key meet in its bucket. Pairs of a bucket pass the chain budgets and then
    the full Hamming check. Buckets of more than ``bucket`` fingerprints would give too many pairs. Theirs
    meet at middle words instead: two fingerprints within d bits have a word in common that differs from one
    in at most d // 2 bits and from the other in at most d - d // 2. Each links to the smallest one there that
    is within d // 2, which joins the same fingerprints without listing all pairs. A middle word has at most
    65 fingerprints for distances 1 and 2, and 2,081 for 3 and 4. Greater distances raise an error.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    segments = segments or (4 if max_distance <= 2 else 8)
    near = within_budgets(F.col("a"), F.col("b"), max_distance, segments) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    keyed = prints.select("fp", F.explode(ring_keys(F.col("fp"), max_distance, segments)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    written = work_path(prints.sparkSession, "buckets", unique=True)
    keyed.join(sizes, "key").write.parquet(written)
    met = prints.sparkSession.read.parquet(written)

    few = met.where(F.col("n") <= bucket)
    paired = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key").where("a < b").where(near)

    half = max_distance // 2
    flips = [(_signed(sum(1 << k for k in bits)), n <= half) for n in range(max_distance - half + 1) for bits in combinations(range(64), n)]
    changes = F.from_json(F.lit(json.dumps([{"flip": flip, "close": close} for flip, close in flips])), "array<struct<flip:long,close:boolean>>")
    many = met.where(F.col("n") > bucket).select("fp").distinct().select("fp", F.explode(changes).alias("c"))
    words = many.select("fp", F.col("fp").bitwiseXOR(F.col("c.flip")).alias("word"), "c.close")
    centres = words.groupBy("word").agg(F.min(F.when(F.col("close"), F.col("fp"))).alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1 and centre is not null")
    starred = words.join(centres, "word").where("fp != centre").select(F.least("fp", "centre").alias("a"), F.greatest("fp", "centre").alias("b")).where(near)
    return paired.select("a", "b").union(starred).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    Fingerprints link at ``max_distance`` or fewer differing bits; ``component_id`` is the smallest id that
    links reach, the document's own included. Null and empty texts have fingerprint 0 and link like others.
    Null ids never name a component unless all its ids are null; repeated rows each give a row; other
    columns are dropped. Fingerprints are written once to the shared checkpoint folder and read from there.
    """
    spark = docs.sparkSession
    written = work_path(spark, "fingerprints", unique=True)
    fingerprints(docs, shingle, id_col, text_col).write.parquet(written)
    prints = spark.read.parquet(written)
    distinct = prints.groupBy("fp").agg(F.min(id_col).alias("low"))
    member = connected_components(near_pairs(distinct.select("fp"), max_distance), "a", "b")
    named = distinct.join(member, F.col("fp") == F.col("node"), "left").select("fp", "low", F.coalesce("component", "fp").alias("component"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = named.join(lowest, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select(id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest id.

    Rows are told apart by id and text, so ids may be null or repeated. Rows without an id come last; of equal
    ids the text with the smallest digest stays, and of rows with the same id and text any one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.md5(text.cast("binary")).alias("digest"))
    keyed = docs.withColumn("_key", key)
    found = near_duplicates(keyed, shingle, max_distance, "_key", text_col)
    # Rows that simply stay are not listed, so documents need no shuffle for them.
    written = work_path(docs.sparkSession, "near_copies", unique=True)
    found.groupBy("_key").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("kept")).select(
        "_key", (F.col("_key") == F.col("kept")).alias("stays"), "n").where("n > 1 or not stays").write.parquet(written)
    listed = docs.sparkSession.read.parquet(written)
    repeated = keyed.join(listed.where("stays").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(listed.select("_key"), "_key", "left_anti").unionByName(repeated).select(*docs.columns)
