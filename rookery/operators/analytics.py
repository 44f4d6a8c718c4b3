"""Reports over silver and curated games.

Every report is a grouped aggregation with a map-side partial step, so a hot
key (one player in a tenth of all games, one opening everywhere) is combined
inside each task before anything is shuffled.  Top-k reports sort only the
small aggregated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import games as G


def _ranked(counts: DataFrame, by: str, label: str, k: int | None) -> DataFrame:
    """Rank rows by ``by`` descending, then ``label`` ascending with NULL last."""
    order = [F.col(by).desc(), F.col(label).asc_nulls_last()]
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def opening_counts(games: DataFrame) -> DataFrame:
    """Games per opening name; NULL is a group of its own."""
    return games.groupBy("Opening").agg(F.count(F.lit(1)).alias("game_count"))


def top_openings(games: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played openings, most games first, ties by name.

    The aggregated table has one row per opening; only its ``k`` best rows are
    kept per task before the single final sort (Spark plans this limit under a
    window as a per-partition group limit).
    """
    counts = opening_counts(games)
    return _ranked(counts, "game_count", "Opening", k).select("rank", "Opening", "game_count")


def white_win_rate(games: DataFrame) -> DataFrame:
    """Share of all games won by White; draws, ``*`` and NULL count as not won."""
    won = F.when(F.col("Result") == "1-0", F.lit(1.0)).otherwise(F.lit(0.0))
    return games.agg(F.avg(won).alias("white_win_rate"))


def termination_counts(games: DataFrame) -> DataFrame:
    """Games per termination reason; NULL is a group of its own."""
    return games.groupBy("Termination").agg(F.count(F.lit(1)).alias("count"))


def rank_terminations(games: DataFrame) -> DataFrame:
    """Every termination reason, most frequent first."""
    counts = termination_counts(games)
    return _ranked(counts, "count", "Termination", None).select("rank", "Termination", "count")


def opening_counts_by_month(games: DataFrame) -> DataFrame:
    """Games per month and opening name."""
    return games.groupBy("Month", "Opening").agg(F.count(F.lit(1)).alias("game_count"))


def opening_white_score(games: DataFrame) -> DataFrame:
    """Per opening: White's wins, draws and losses and White's points share."""
    result = F.col("Result")
    counts = games.groupBy("Opening").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(result == "1-0").alias("white_wins"),
        F.count_if(result == "1/2-1/2").alias("draws"),
        F.count_if(result == "0-1").alias("black_wins"),
    )
    return counts.withColumn(
        "white_score", (F.col("white_wins") + F.col("draws") / 2) / F.col("games")
    )


def win_rate_by_elo_range(curated: DataFrame) -> DataFrame:
    """White's win rate per rating band of curated games."""
    return curated.groupBy("EloRange").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.when(F.col("Result") == "1-0", 1.0).otherwise(0.0)).alias("white_win_rate"),
    )


def termination_by_event(games: DataFrame) -> DataFrame:
    """Games per speed class and termination reason."""
    return (
        games.select(G.speed_class(F.col("Event")).alias("Event"), "Termination")
        .groupBy("Event", "Termination").agg(F.count(F.lit(1)).alias("count"))
    )


def result_comment_counts(curated: DataFrame) -> DataFrame:
    """Curated games per outcome label."""
    return curated.groupBy("ResultComment").agg(F.count(F.lit(1)).alias("count"))


def top_players(games: DataFrame, k: int = 20) -> DataFrame:
    """Players with the most games, as White and as Black together.

    Each game row becomes two (player, side) rows; the aggregation combines a
    prolific player's rows inside every task before the shuffle.
    """
    sides = games.select(
        F.explode(F.array(
            F.struct(F.col("White").alias("player"), F.lit(1).alias("w"), F.lit(0).alias("b")),
            F.struct(F.col("Black").alias("player"), F.lit(0).alias("w"), F.lit(1).alias("b")),
        )).alias("s")
    ).select("s.*").where(F.col("player").isNotNull())
    counts = sides.groupBy("player").agg(
        F.sum("w").cast("long").alias("as_white"),
        F.sum("b").cast("long").alias("as_black"),
    ).withColumn("games", F.col("as_white") + F.col("as_black"))
    return _ranked(counts, "games", "player", k).select("rank", "player", "games", "as_white", "as_black")


def eval_share_by_month(games: DataFrame) -> DataFrame:
    """Per month, how many games carry engine evaluations, and their share."""
    counts = games.groupBy("Month").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(G.has_eval(F.col("Moves"))).alias("with_eval"),
    )
    return counts.withColumn("eval_share", F.col("with_eval") / F.col("games"))


def moves_by_elo_range(curated: DataFrame) -> DataFrame:
    """Game length per rating band of curated games."""
    return curated.groupBy("EloRange").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("NumberOfMoves").alias("avg_moves"),
        F.min("NumberOfMoves").alias("min_moves"),
        F.max("NumberOfMoves").alias("max_moves"),
    )


def rating_gap_histogram(games: DataFrame, width: int = 50) -> DataFrame:
    """Games per ``width``-point bucket of the rating gap, both ratings known."""
    diff = G.elo_diff(G.rating(F.col("WhiteElo").cast("string")), G.rating(F.col("BlackElo").cast("string")))
    bucket = (F.floor(diff / F.lit(width)) * width).cast("int")
    return (
        games.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull())
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("games"))
    )


def games_per_day(games: DataFrame) -> DataFrame:
    """Games per month and date tag, the tag taken as stored."""
    return games.groupBy("Month", "UTCDate").agg(F.count(F.lit(1)).alias("games"))


def title_game_counts(games: DataFrame) -> DataFrame:
    """Games per player title: on either side (once per game), as White, as Black."""
    w, b = F.col("WhiteTitle"), F.col("BlackTitle")
    titles = games.select(
        F.explode(F.array(
            F.struct(w.alias("title"), F.lit(1).alias("w"), F.lit(0).alias("b"), F.lit(1).alias("g")),
            F.struct(b.alias("title"), F.lit(0).alias("w"), F.lit(1).alias("b"),
                     F.when(b.eqNullSafe(w), 0).otherwise(1).alias("g")),
        )).alias("t")
    ).select("t.*").where(F.col("title").isNotNull())
    return titles.groupBy("title").agg(
        F.sum("g").cast("long").alias("games"),
        F.sum("w").cast("long").alias("as_white"),
        F.sum("b").cast("long").alias("as_black"),
    )


def month_event_counts(games: DataFrame) -> DataFrame:
    """Games per month and speed class."""
    return (
        games.select("Month", G.speed_class(F.col("Event")).alias("Event"))
        .groupBy("Month", "Event").agg(F.count(F.lit(1)).alias("games"))
    )


def curated_month_summary(curated: DataFrame) -> DataFrame:
    """Per month of curated games: size, distinct events and bands, mates and
    games whose movetext is NULL."""
    return curated.groupBy("Month").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_distinct("Event").alias("events"),
        F.count_distinct("EloRange").alias("bands"),
        F.count_if(F.col("ResultComment").endswith("by checkmate")).alias("mates"),
        F.count_if(F.col("Moves").isNull()).alias("null_moves"),
    )


def result_share_by_event(games: DataFrame) -> DataFrame:
    """Per speed class: games, and the shares won by White, drawn and won by
    Black (other results count in games only)."""
    result = F.col("Result")
    counts = games.select(G.speed_class(F.col("Event")).alias("Event"), "Result").groupBy("Event").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(result == "1-0").alias("_w"),
        F.count_if(result == "1/2-1/2").alias("_d"),
        F.count_if(result == "0-1").alias("_b"),
    )
    return counts.select(
        "Event", "games",
        (F.col("_w") / F.col("games")).alias("white_share"),
        (F.col("_d") / F.col("games")).alias("draw_share"),
        (F.col("_b") / F.col("games")).alias("black_share"),
    )


def eco_family_counts(games: DataFrame) -> DataFrame:
    """Games per month and ECO family (the code's first letter, A to E);
    codes that do not start with one of those letters form the family ``?``,
    and a missing code stays NULL."""
    first = F.substring(F.col("ECO"), 1, 1)
    family = F.when(F.col("ECO").isNull(), F.lit(None)).when(first.isin("A", "B", "C", "D", "E"), first) \
        .otherwise(F.lit("?"))
    return games.select("Month", family.alias("family")).groupBy("Month", "family").agg(
        F.count(F.lit(1)).alias("games"))


def top_openings_by_band(curated: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played openings in each rating band of curated games,
    most games first, ties by name (NULL last).  The per-band limit is a
    literal, so Spark keeps at most ``k`` rows per band in each task before
    the final ranking."""
    counts = curated.groupBy("EloRange", "Opening").agg(F.count(F.lit(1)).alias("game_count"))
    order = Window.partitionBy("EloRange").orderBy(F.col("game_count").desc(), F.col("Opening").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("EloRange", "rank", "Opening", "game_count")


def player_rating_history(games: DataFrame) -> DataFrame:
    """Games played and least and greatest rating, per player and month.

    Each side of a game is one appearance.  Ratings that are no integers are left out.
    """
    sides = F.array(*[
        F.struct(F.col(side).alias("player"), G.rating(F.col(f"{side}Elo").cast("string")).alias("rating"))
        for side in ("White", "Black")
    ])
    seen = games.select("Month", F.inline(sides)).where(F.col("player").isNotNull())
    return seen.groupBy("player", "Month").agg(
        F.count(F.lit(1)).alias("games"), F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def performance_ratings(games: DataFrame) -> DataFrame:
    """How strongly each player played in a month: the rating at which the points they
    should expect against their opponents equal those they won.

    Both sides of a decided or drawn game count, if the opponent has a rating.  A player
    who won or lost every game has no such rating (NULL).  Opponents are counted by
    rating first, so a player of very many games stays a short list.
    """
    won = {"White": "1-0", "Black": "0-1"}
    sides = F.array(*[
        F.struct(
            F.col(side).alias("player"), G.rating(F.col(f"{other}Elo").cast("string")).alias("rating"),
            F.when(F.col("Result") == won[side], 1.0).when(F.col("Result") == "1/2-1/2", 0.5).otherwise(0.0).alias("points"))
        for side, other in (("White", "Black"), ("Black", "White"))
    ])
    played = games.where(F.col("Result").isin("1-0", "0-1", "1/2-1/2")).select("Month", F.inline(sides))
    met = played.where("player IS NOT NULL AND rating IS NOT NULL").groupBy("player", "Month", "rating").agg(
        F.count(F.lit(1)).alias("n"), F.sum("points").alias("points"))
    totals = met.groupBy("player", "Month").agg(
        F.sum("n").alias("games"), F.sum("points").alias("points"), F.min("rating").alias("weakest"),
        F.max("rating").alias("strongest"), F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("met"))

    def expected(own: Column) -> Column:
        share = lambda x: x["n"] / (1 + F.pow(F.lit(10.0), (x["rating"] - own) / 400))
        return F.aggregate("met", F.lit(0.0), lambda total, x: total + share(x))

    def halved(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        above = expected(middle) > F.col("points")
        return F.struct(
            F.when(above, span["low"]).otherwise(middle).alias("low"), F.when(above, middle).otherwise(span["high"]).alias("high"))

    # Against equal opponents the rating is known; unequal ones lie between the weakest and strongest.
    edge = 400 * F.log10(F.col("points") / (F.col("games") - F.col("points")))
    span = F.struct((F.col("weakest") + edge).alias("low"), (F.col("strongest") + edge).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(50)), span, halved, lambda x: (x["low"] + x["high"]) / 2)
    fits = (F.col("points") > 0) & (F.col("points") < F.col("games"))
    return totals.select("player", "Month", "games", "points", F.when(fits, found).alias("performance"))
