"""Silver games written back as PGN text, for chess programs and for rebuilding archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions import pgn
from rookery.sources import storage

# The Event line opens a game, so it comes first.
TAG_ORDER = ["Event"] + [tag for tag in schemas.TAG_FIELDS if tag != "Event"]


def has_text() -> Column:
    """True for a game that reads back from PGN text as it is.

    No field may hold a line feed, movetext starts with ``1.``, the Event line is what
    opens a game, and the month names the folder of its file.
    """
    one_line = [F.coalesce(~F.contains(F.col(name), F.lit("\n")), F.lit(True)) for name in schemas.GAME_FIELDS]
    known = F.col("Event").isNotNull() & F.coalesce(F.col("Month").rlike(r"^[\w-]+\z"), F.lit(False))
    rule = known & F.coalesce(pgn.is_movetext(F.col("Moves")), F.lit(True))
    for field in one_line:
        rule = rule & field
    return rule


def game_text() -> Column:
    """A game's tag lines, an empty line, its movetext, a result if that has none, an empty line."""
    tags = [F.concat(F.lit(f'[{tag} "'), F.col(tag), F.lit('"]\n')) for tag in TAG_ORDER]
    moves = F.concat("Moves", F.lit("\n"))
    result = F.when(F.col("Result").isin(pgn.RESULT_TOKENS), F.col("Result")).otherwise(F.lit("*"))
    ended = F.coalesce(pgn.ends_in_result(F.col("Moves")), F.lit(False))
    ending = F.when(~ended, F.concat(result, F.lit("\n")))
    return F.concat_ws("", *tags, F.lit("\n"), moves, ending, F.lit("\n"))  # leaves out nulls


def write_game_texts(games: DataFrame, out: str, rejects: str) -> DataFrame:
    """Write games as PGN text files under ``out/<month>/`` and return ``GameID, Month, pgn``.

    A month's folder replaces an earlier one.  Games without a text (see :func:`has_text`)
    go unchanged to the Parquet table ``rejects``.  Games are written where they are read,
    without a shuffle: stored by month, they fill few files.
    """
    spark = games.sparkSession
    texts = games.where(has_text()).select("GameID", "Month", game_text().alias("pgn"))
    staged = f"{storage.incoming(out)}/months"
    # The writer ends every row with a line feed of its own.
    lines = texts.select("Month", F.regexp_replace("pgn", r"\n\z", "").alias("value"))
    lines.write.partitionBy("Month").text(staged)
    for folder in storage.folders(spark, staged):  # as many as months
        storage.switch_in(spark, f"{staged}/{folder}", f"{out}/{folder.removeprefix('Month=')}")
    games.where(~has_text()).write.parquet(rejects)
    return texts
