"""Connected components of links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.session import work_path


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node in ``links``; the component is its smallest node.

    Alternates two steps until nothing changes: each node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. Every component ends as a star around its smallest node. Each
    round is written to the shared checkpoint folder, so lineage stays short and lost executors cost one round.
    """
    spark, base = links.sparkSession, work_path(links.sparkSession, "components", unique=True)
    low, high = F.least(a, b), F.greatest(a, b)
    stars = links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct()
    before, step = None, 0
    while True:
        stars.write.parquet(f"{base}/{step}")
        stars = spark.read.parquet(f"{base}/{step}")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before, step = now, step + 1
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = small.select("e.u", "e.v").where("u != v").distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
