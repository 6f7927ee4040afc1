"""Assignment of documents to shards of near equal size that keeps linked documents together.

Balanced label propagation: in every round joins send linked documents towards the shards that hold most of their
neighbours, and as many move as these have room for. Unlinked documents fill the rest, and a last step evens out.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import work_path

ROW_BYTES = 8


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_path(rows.sparkSession, "shards", name, unique=True)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def running_total(rows: DataFrame, within: str, order: str, value: Column, name: str, lots: int) -> DataFrame:
    """Add the total of ``value`` over the rows of ``within`` that come before each row.

    Rows are dealt to ``lots`` by the whole number in ``order``, which must be evenly spread from 0 to 2^62.
    Each lot is summed on its own; only one total per lot meets in one place.
    """
    lot = F.floor(F.col(order) / F.lit((1 << 62) // lots + 1)).cast("int")
    dealt = rows.withColumn("_value", value.cast("long")).withColumn("_lot", lot)
    lots_before = Window.partitionBy(within).orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    start = dealt.groupBy(within, "_lot").agg(F.sum("_value").alias("_total")).select(
        within, "_lot", F.coalesce(F.sum("_total").over(lots_before), F.lit(0)).alias("_start"))
    before = Window.partitionBy(within, "_lot").orderBy(order, "row").rowsBetween(Window.unboundedPreceding, -1)
    inner = dealt.withColumn("_inner", F.coalesce(F.sum("_value").over(before), F.lit(0)))
    return inner.join(start, [within, "_lot"]).withColumn(name, F.col("_inner") + F.col("_start")).drop("_value", "_lot", "_inner", "_start")


def _loads(rows: DataFrame, shards: int) -> list[int]:
    loads = [0] * shards
    for r in rows.groupBy("shard").agg(F.sum("size").alias("n")).collect():
        loads[r["shard"]] = int(r["n"])
    return loads


def _lookup(values: list, index: Column, kind: str) -> Column:
    return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), index)


def _ends(parts: list) -> list[float]:
    """Where each part ends if all lie on a line from 0 to 1."""
    total = sum(parts) or 1
    return [end / total for end in accumulate(parts)]


def _part(ends: Column) -> Column:
    """The part on the line of :func:`_ends` that a row falls on, drawn by its hash."""
    draw = F.shiftrightunsigned(F.xxhash64("row", F.lit(1)), 11) / F.lit(1 << 53)
    return F.least(F.size(F.filter(ends, lambda e: e <= draw)), F.size(ends) - 1)


def propagate(cells: DataFrame, shards: int, quota: int, rounds: int, lots: int) -> DataFrame:
    """Gather linked documents in as few shards as have room.

    ``cells`` says how many documents (``n``, each of ``size`` bytes) of a group lie in a shard. In every round the
    group's smallest parts ask for the shards of its largest ones that are not full, the smallest for the largest
    and so on, so the number of parts about halves. A shard takes what fits into its ``quota`` of linked bytes
    beside what will not leave it; parts of small groups only move whole.
    """
    for _ in range(rounds):
        ranked = Window.partitionBy("text_id").orderBy(F.desc("n"), F.xxhash64("text_id", "shard"))
        group = Window.partitionBy("text_id")
        rows = cells.withColumns({"rank": F.row_number().over(ranked), "parts": F.count(F.lit(1)).over(group), "whole": F.sum(F.col("n") * F.col("size")).over(group)})
        # Only parts of small groups are sure to find room elsewhere.
        leaves = F.when((F.col("rank") > (F.col("parts") + 1) / 2) & (F.col("whole") < quota / 8), F.col("n") * F.col("size")).otherwise(0)
        room = [0] * shards
        for r in rows.groupBy("shard").agg(F.sum(F.col("n") * F.col("size") - leaves).alias("stays")).collect():
            room[r["shard"]] = int(r["stays"])
        rows = rows.where("parts > 1").withColumn("free", _lookup([max(0, quota - n) for n in room], F.col("shard"), "long"))
        rows = rows.withColumn("open", (F.col("free") >= F.col("size")).cast("int"))
        rows = rows.withColumn("place", F.sum("open").over(ranked.rowsBetween(Window.unboundedPreceding, 0)))
        takes = rows.where("open = 1").select("text_id", "place", F.col("shard").alias("to"), F.col("rank").alias("above"), "free")
        asks = rows.select("text_id", "shard", "n", "size", "rank", "whole", (F.col("parts") + 1 - F.col("rank")).alias("place"))
        asks = asks.join(takes, ["text_id", "place"]).where("rank > above").withColumns({"order": F.shiftrightunsigned(F.xxhash64("text_id"), 2), "row": F.col("text_id")})
        asked = running_total(asks, "to", "order", F.col("n") * F.col("size"), "before", lots)
        fits = F.least("n", F.floor((F.col("free") - F.col("before")) / F.col("size")))
        fits = F.when((fits == F.col("n")) | (F.col("whole") >= quota / 8), fits)
        moves = _stored(asked.withColumn("moved", fits).where("moved > 0").select("text_id", "size", "shard", "to", "moved"), "moves")
        if moves.isEmpty():
            break
        change = cells.select("text_id", "size", "shard", "n").union(moves.select("text_id", "size", "to", "moved")).union(moves.select("text_id", "size", "shard", -F.col("moved")))
        cells = _stored(change.groupBy("text_id", "size", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "cells")
    return cells


def even_out(rows: DataFrame, shards: int, lots: int) -> DataFrame:
    """Move rows from too full to too empty shards until sizes differ by about one row.

    Rows without links come last in a shard's order, so they move first. Before them lie small groups, each in
    one piece, so they move as a whole but for those at a border.
    """
    loads = _loads(rows, shards)
    total = sum(loads)
    target = [total * (s + 1) // shards - total * s // shards for s in range(shards)]
    placed = running_total(rows, "shard", "order", F.col("size"), "_before", lots)
    leaves = F.col("_before") + F.col("size") / 2 > _lookup(target, F.col("shard"), "long")
    placed = _stored(placed.withColumn("_pool", leaves.cast("int")).drop("_before"), "pool")
    held = _loads(placed.where("_pool = 0"), shards)
    ends, end = [], 0
    for s in range(shards):
        end += max(0, target[s] - held[s])
        ends.append(end)
    # Rows to move lie on one line, and so do the gaps: each row goes to the gap at its middle.
    pool = running_total(placed.where("_pool = 1"), "_pool", "order", F.col("size"), "_before", lots)
    middle = F.col("_before") + F.col("size") / 2
    gap = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= middle))
    moved = pool.withColumn("shard", F.least(gap, F.lit(shards - 1)).cast("int"))
    return placed.where("_pool = 0").select(*rows.columns).unionByName(moved.select(*rows.columns))


def assign_shards(docs: DataFrame, shards: int = 24, rounds: int = 12, slack: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, law (``bytes``), shard, slot and grown_shard (null).

    Size is the text's UTF-8 bytes plus 8. Documents with equal texts are linked and share a shard as far
    as shard sizes stay near equal. ``slot`` numbers a shard's documents from 0 without gaps. Null texts
    have no bytes and link like empty ones, null ids are placed like others, repeated rows each get a slot, an empty
    table gives no rows, and other columns are dropped. Linked documents leave the share ``slack`` of a shard to
    others, as far as there are any. Steps are written to the shared checkpoint folder.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    base = docs.select(F.col(id_col).alias("id"), (F.octet_length(raw) + ROW_BYTES).cast("long").alias("size"), F.crc32(raw).alias("crc"),
                       F.md5(raw).alias("text_id"), F.monotonically_increasing_id().alias("row"))
    base = _stored(base, "documents")
    count, total = base.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    lots = max(1, min(1 << 20, count // 50_000))
    # Documents start anywhere; those with equal texts then gather.
    start = F.pmod(F.xxhash64("row", F.lit(2)), F.lit(shards)).cast("int")
    cells = base.groupBy("text_id", "size", start.alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    cells = _stored(cells.withColumn("_all", F.sum("n").over(Window.partitionBy("text_id"))).where("_all > 1").drop("_all"), "cells")
    together = cells.agg(F.coalesce(F.sum(F.col("n") * F.col("size")), F.lit(0))).first()[0]
    cells = propagate(cells, shards, int(max(total * (1 - slack), together * (1 + slack)) // shards + 1), rounds, lots)
    small = _loads(cells.select("shard", (F.col("n") * F.col("size")).alias("size")), shards)
    free = [max(0, total // shards - n) for n in small]
    # A group's documents are shared out between its shards by their numbers there.
    held = F.sort_array(F.collect_list(F.struct("shard", "n")))
    groups = cells.groupBy("text_id").agg(held.alias("held"), F.sum("n").alias("all"), F.sum(F.col("n") * F.col("size")).alias("bytes"))
    upto = F.transform("held", lambda h, k: F.aggregate(F.slice("held", F.lit(1), k + 1), F.lit(0).cast("long"), lambda a, x: a + x["n"]) / F.col("all"))
    groups = _stored(groups.select("text_id", "all", "bytes", F.transform("held", lambda h: h["shard"]).alias("homes"), upto.alias("ends")), "groups")
    # Fewer than 8 * shards groups can hold more than this share each; they are broadcast, so none of them meets in
    # one task. Texts that are no key of the second join get one of their own, which spreads them.
    is_large = F.col("all") > count / (8 * shards)
    rows = base.join(F.broadcast(groups.where(is_large).select("text_id", "homes", "ends")), "text_id", "left")
    rows = rows.withColumn("text_id", F.when(F.col("homes").isNull(), F.col("text_id")).otherwise(F.hex("row")))
    rows = rows.join(groups.where(~is_large).select("text_id", "bytes", F.col("homes").alias("home"), F.col("ends").alias("parts")), "text_id", "left")
    # Large groups come first in a shard, then small ones, each on a stretch as long as its share of all bytes.
    spread = F.shiftrightunsigned(F.xxhash64("row"), 4)
    stretch = F.shiftrightunsigned(F.xxhash64("text_id"), 5) + (F.col("bytes") / F.lit(max(1, total)) * F.shiftrightunsigned(F.xxhash64("row"), 5)).cast("long")
    order = F.when(F.col("homes").isNotNull(), spread).when(F.col("home").isNotNull(), stretch + F.lit(1 << 60)).otherwise(
        F.shiftrightunsigned(F.xxhash64("row"), 3) + F.lit(1 << 61))
    unlinked = _part(F.array(*[F.lit(e) for e in _ends(free if any(free) else [1] * shards)]))
    shard = F.coalesce(F.get("homes", _part(F.col("ends"))), F.get("home", _part(F.col("parts"))), unlinked)
    rows = rows.select("id", "size", "crc", "row", order.alias("order"), shard.cast("int").alias("shard"))
    placed = even_out(_stored(rows, "start"), shards, lots)
    slots = running_total(_stored(placed, "placed"), "shard", "order", F.lit(1), "slot", lots)
    return slots.select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
