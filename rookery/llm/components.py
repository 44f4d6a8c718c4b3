"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import written


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node, those above it or those below it, to its least one."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    near = both if larger else both.where("other < node")
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    tied = near.join(least, "node")
    if larger:
        tied = tied.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        tied = tied.select(F.col("least").alias("a"), F.col("other").alias("b")).union(
            least.select("least", "node")
        )
    return tied.where("a < b").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is its least node.

    Each round ties nodes to the least node near them, so that a chain's length
    halves; it ends when nothing changes.  Rounds are written to the shared folder.
    """
    links = written(spark, links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                links.select("a", "a").distinct()
            )
        state = now
        links = written(spark, _towards_least(_towards_least(links, True), False), "links")
