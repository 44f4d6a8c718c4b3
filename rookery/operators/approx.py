"""Sketch-based statistics: one pass, bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions import games as G

# HyperLogLog++ relative standard deviation for player counts.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_players(games: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of different players per month (White and Black)."""
    names = games.select("Month", F.explode(F.array("White", "Black")).alias("player"))
    return names.groupBy("Month").agg(F.approx_count_distinct("player", rsd).alias("players"))


def approx_rating_quantiles(games: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and upper deciles of ratings per speed class, from a quantile
    sketch merged across tasks; ``n`` is exact."""
    values = games.select(
        G.speed_class(F.col("Event")).alias("Event"),
        F.explode(F.array(
            G.rating(F.col("WhiteElo").cast("string")),
            G.rating(F.col("BlackElo").cast("string")),
        )).alias("rating"),
    ).where(F.col("rating").isNotNull())
    agg = values.groupBy("Event").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", QUANTILES, accuracy).alias("q"),
    )
    return agg.select(
        "Event", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_openings(games: DataFrame, share: float = 0.01) -> DataFrame:
    """Openings played in at least ``share`` of all games, with their counts.

    One scan: the counts come from a partial aggregation, and the total is a
    scalar over the (small) aggregated table, so no row is joined to it.
    """
    counts = games.groupBy("Opening").agg(F.count(F.lit(1)).alias("game_count"))
    total = counts.agg(F.sum("game_count")).scalar()
    return counts.where(F.col("game_count") >= F.lit(share) * total)
