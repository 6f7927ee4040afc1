"""Exact deduplication that no group of copies can overload.

Copies are first combined where they are read, then per digest and salt, then across salts. Each of these
steps groups by the digest and the whole normalised text, so texts with equal digests stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import work_path

SPACES = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32,
                digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without white space; null counts as empty. Of equal texts the
    row with the most characters stays, then the one with the smallest id. Of fully repeated rows one is
    kept. A null id ranks last and is kept only in a group without any id. Other columns are dropped.

    Groups of copies go to a table in the shared checkpoint folder, without their text; documents find
    their group there by digest, and by digest and text in case a digest belongs to several texts.
    """
    plain = F.translate(F.coalesce(F.col(text_col), F.lit("")), SPACES, "")
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.length(text_col), F.lit(0)).alias("_n"), plain.alias("_plain"))
    rows = rows.withColumn("_digest", digest(F.col("_plain"))).withColumn("_sha", text_digest(F.col("_plain")))
    # The greatest struct is the longest text with the smallest id; the complement turns the order round.
    rank = F.struct(F.col("_n"), F.bitwise_not("_id").alias("_turned"))
    salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(salts))).groupBy("_digest", "_salt", "_plain").agg(
        F.max(rank).alias("_best"), F.count(F.lit(1)).alias("_size"))
    groups = salted.groupBy("_digest", "_plain").agg(F.max("_best").alias("_best"), F.sum("_size").alias("group_size"))
    written = work_path(docs.sparkSession, "copies", unique=True)
    groups.drop("_plain").write.parquet(written)
    stored = docs.sparkSession.read.parquet(written)
    if stored.groupBy("_digest").count().where("count > 1").isEmpty():
        found = rows.drop("_plain").join(stored, "_digest")
    else:
        found = rows.join(groups, ["_digest", "_plain"])
    # Spread by id as well: a large group of copies would otherwise be ranked in the one task that joined it.
    found = found.select("_id", "_n", "_digest", "_sha", "_best", "group_size").repartition("_digest", "_id")
    keep = F.bitwise_not(F.col("_best._turned"))
    repeat = F.row_number().over(Window.partitionBy("_digest", "_id").orderBy(F.desc("_n")))
    return found.select(
        F.col("_id").alias(id_col), keep.alias("keep_id"), "group_size",
        (F.col("_id").eqNullSafe(keep) & (F.col("_n") == F.col("_best._n")) & (repeat == 1)).alias("kept"), F.col("_sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`find_copies` keeps."""
    key = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias("_id")
    kept = find_copies(docs, id_col, text_col, **options).where("kept").select(key(id_col), F.col("text_sha256").alias("_sha"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), key(id_col), text_digest(F.translate(text, SPACES, "")).alias("_sha"), F.length(text).alias("_n"))
    first = F.row_number().over(Window.partitionBy("_id", "_sha").orderBy(F.desc("_n")))
    return rows.join(kept, ["_id", "_sha"], "left_semi").withColumn("_first", first).where("_first = 1").select("_row.*")
