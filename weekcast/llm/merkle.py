"""Merkle manifest of a dataset: one root digest for all documents, and the proof of every single one.

Every document is a leaf. Within a group (a source) the leaves are ordered by id, and runs of ``RUN``
neighbouring nodes are hashed together until one node is left; the groups' roots form a last tree. Nodes
are worked on in aligned blocks that hold each level as one string of digests: fixed-width substrings give
the runs to hash, and what stands beside a node in its run is its proof there. The blocks' roots are nodes
again, until every group fits into one block, so no task ever sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import work_path

RUN = 3
LEVELS = 6
BLOCK = RUN**LEVELS
HEX = 64
PATH = "array<struct<before:binary,after:binary>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` where it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """Root that follows from a leaf and the nodes beside its way up."""
    return F.aggregate(path, leaf, lambda node, p: F.sha2(F.concat(p["before"], node.cast("binary"), p["after"]), 256))


def proof_text(path: Column) -> Column:
    """All digests of a proof, from the leaf up and from left to right."""
    return F.aggregate(path, F.lit("").cast("binary"), lambda text, p: F.concat(text, p["before"], p["after"]))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_path(rows.sparkSession, "manifest", name, unique=True)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``pos``, each row's place in its group from 0, and ``size``, the group's rows.

    Rows are sorted into ranges of group and order; only one count per group and range meets in one place.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
    ranged = _stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumns({"_start": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), "size": F.sum("_n").over(Window.partitionBy(group))})
    return ranged.join(starts, [group, "_part"]).withColumn("pos", F.col("_at") - F.col("_first") + F.col("_start")).drop("_at", "_part", "_first", "_start", "_n")


def _level_strings(leaves: Column, size: Column) -> Column:
    """The block's levels from the leaves up, each one string of digests, until its group has one node left."""
    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * HEX)).cast("int"))
        return F.array_join(F.transform(runs, lambda k: F.sha2(F.substring(level, k * (RUN * HEX) + 1, F.lit(RUN * HEX)), 256)), "").cast("binary")

    widths = F.array(*[F.lit(RUN**k).cast("long") for k in range(LEVELS)])
    return F.aggregate(F.filter(widths, lambda w: w < size), F.array(leaves.cast("binary")), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))


def _beside(levels: Column, place: Column) -> Column:
    """What stands before and after the node at ``place`` of a block in its run of every level."""
    def at(level: Column, k: Column) -> Column:
        here = F.floor(place / F.pow(F.lit(RUN), k)).cast("int")
        inner = F.pmod(here, F.lit(RUN))
        return F.struct(F.substring(level, (here - inner) * HEX + 1, inner * HEX).alias("before"),
                        F.substring(level, (here + 1) * HEX + 1, (F.lit(RUN - 1) - inner) * HEX).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), at)


def climb(nodes: DataFrame) -> DataFrame:
    """Root and path of every node: columns ``grp``, ``item``, ``digest``, ``root`` and ``path``.

    ``nodes`` has ``grp`` (never null), ``pos`` and ``size`` (see :func:`numbered`), ``digest`` and an ``item``.
    """
    block = F.floor(F.col("pos") / BLOCK)
    held = nodes.groupBy("grp", "size", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("pos", "digest", "item"))).alias("held"))
    text = F.array_join(F.transform("held", lambda h: h["digest"]), "")
    blocks = _stored(held.withColumn("levels", _level_strings(text, F.col("size"))), "blocks")
    top = F.element_at("levels", -1).cast("string")
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        found = blocks.select("*", top.alias("root"), F.array().cast(PATH).alias("up"))
    else:
        above = climb(blocks.select("grp", F.col("block").alias("pos"), F.ceil(F.col("size") / BLOCK).alias("size"), top.alias("digest"), F.col("block").alias("item")))
        found = blocks.join(above.select("grp", F.col("item").alias("block"), "root", F.col("path").alias("up")), ["grp", "block"])
    each = found.select("grp", "levels", "root", "up", F.explode("held").alias("h"))
    return each.select("grp", "h.item", "h.digest", "root", F.concat(_beside(F.col("levels"), F.pmod(F.col("h.pos"), F.lit(BLOCK)).cast("int")), "up").alias("path"))


def build_manifest(docs: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id", keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: id, leaf, subroot (of its group), root and path, plus the columns in ``keep``.

    ``path`` holds the digests before and after the document's node in each run on its way to the root; see
    :func:`fold`. Groups are ordered bytewise, null first; documents without an id come first in their group,
    and equal ids are ordered by leaf. Repeated rows are a leaf each. An empty table has no rows and no root.
    Other columns count only as far as ``leaf`` reads them.
    """
    kept = keep or {}
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(group.alias("grp"), F.col(id_col).alias("id"), leaf.alias("digest"), F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in kept.items()]).alias("kept"))
    nodes = numbered(rows, "grp", "id", "digest").withColumn("item", F.struct("id", "kept"))
    own = _stored(climb(nodes.select("grp", "pos", "size", "digest", "item")), "paths")
    groups = own.groupBy("grp").agg(F.first("root").alias("digest")).withColumnsRenamed({"grp": "item"}).withColumn("grp", F.lit("all"))
    top = climb(numbered(groups, "grp", "item")).select(F.col("item").alias("grp"), F.col("root").alias("top"), F.col("path").alias("up"))
    return own.join(top, "grp").select(F.col("item.id").alias(id_col), F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
                                       F.concat("path", "up").alias("path"), *[F.col(f"item.kept.{n}").alias(n) for n in kept])


def check_copies(docs: DataFrame, copy_col: str, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars"),
                 text_col: str = "text", group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Check received copies of the documents' texts against the manifest of the documents.

    Per document: id, leaf, subroot, root, proof_sha256 (digest of the proof), folded_root (what the copy in
    ``copy_col`` leads to with the document's own proof) and verified, which tells whether that is the root.
    """
    own, copy = (leaf_digest(*[F.col(f) for f in fields], F.col(t)) for t in (text_col, copy_col))
    same = F.col(text_col).eqNullSafe(F.col(copy_col))
    found = build_manifest(docs, own, group_col, id_col, {"copy": F.when(~same, copy)})
    found = found.withColumn("folded_root", fold(F.coalesce("copy", "leaf"), F.col("path")))
    return found.select(id_col, "leaf", "subroot", "root", F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
