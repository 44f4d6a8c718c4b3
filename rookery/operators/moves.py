"""Single moves of games: the movetext split into moves with evaluation and clock.

A comment runs from ``{`` to the next ``}`` or the end of the text.  What lies
outside comments is split at spaces; each piece loses a leading move number, and
what is left, unless it is a result token, is a move.  The comments between a move
and the next belong to the move.  All of it is array functions on the game's own
row, so moves are made where the game is read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions import games as G
from rookery.functions.pgn import RESULT_TOKENS
from rookery.operators import curate

COMMENT_OR_PIECE = r"\{[^}]*\}?|[^ {]+"
MOVE_NUMBER = r"^[0-9]+\.+"
DEPTH = 10


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often lambdas use it."""
    return F.transform(F.array(value), result)[0]


def _pieces(text: Column) -> Column:
    """Comments as they are, and other pieces without their move number or result."""
    found = F.regexp_extract_all(text, F.lit(COMMENT_OR_PIECE), F.lit(0))
    bare = F.transform(found, lambda p: F.when(p.startswith("{"), p).otherwise(F.regexp_replace(p, MOVE_NUMBER, "")))
    return F.filter(bare, lambda p: (p != "") & ~p.isin(RESULT_TOKENS))


def sans(text: Column) -> Column:
    """The moves of a movetext as written, in order; NULL for NULL."""
    return F.filter(_pieces(text), lambda p: ~p.startswith("{"))


def _clock(comments: Column) -> Column:
    """Seconds of the first ``[%clk H:MM:SS]``, NULL without one."""
    pattern = r"\[%clk ([0-9]+):([0-9]{2}):([0-9]{2})\]"
    hours, minutes, seconds = (F.regexp_extract(comments, pattern, i).try_cast("int").cast("bigint") for i in (1, 2, 3))
    return (hours * 3600 + minutes * 60 + seconds).try_cast("int")


def move_list(text: Column) -> Column:
    """An array of ``ply, san, eval, clock_seconds``, one element per move."""

    def moves(pieces: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.size(pieces)), lambda i: ~F.get(pieces, i - 1).startswith("{"))
        return F.when(F.size(pieces) > 0, _with(places, lambda own: F.transform(own, lambda at, k: move(pieces, own, at, k))))

    def move(pieces: Column, places: Column, at: Column, k: Column) -> Column:
        until = F.coalesce(F.get(places, k + 1), F.size(pieces) + 1)
        comments = F.array_join(F.slice(pieces, at + 1, until - at - 1), "")
        return F.struct(
            (k + 1).cast("int").alias("ply"),
            F.get(pieces, at - 1).alias("san"),
            F.get(F.regexp_extract_all(comments, F.lit(r"\[%eval ([^\]]*)\]"), F.lit(1)), F.lit(0)).alias("eval"),
            _clock(comments).alias("clock_seconds"),
        )

    return _with(_pieces(text), moves)


def moves_table(games: DataFrame) -> DataFrame:
    """One row per move of every game; a game without movetext gives none."""
    return games.select("GameID", "Month", "Site", F.inline(move_list(F.col("Moves"))))


def opening_explorer(games: DataFrame, depth: int = DEPTH) -> DataFrame:
    """How often each sequence of 1 to ``depth`` first moves was played, and the results.

    A game gives one small row per length; they are counted inside each task first, so
    the first moves that most games share never meet in one task.
    """
    first = games.select("Result", F.slice(sans(F.col("Moves")), 1, depth).alias("sans"))
    # Whole sequences are counted first: their prefixes are then made once for all equal games.
    results = [F.count_if(F.col("Result") == r).alias(name)
               for r, name in (("1-0", "white_wins"), ("1/2-1/2", "draws"), ("0-1", "black_wins"))]
    whole = first.where(F.size("sans") > 0).groupBy("sans").agg(F.count(F.lit(1)).alias("games"), *results)
    counts = ["games", "white_wins", "draws", "black_wins"]
    lengths = F.explode(F.sequence(F.lit(1), F.size("sans"))).alias("ply")
    lines = whole.select("sans", lengths, *counts).withColumn("line", F.array_join(F.slice("sans", F.lit(1), F.col("ply")), " "))
    return lines.groupBy("line", "ply").agg(*[F.sum(c).alias(c) for c in counts])


def eval_loss_by_elo_range(games: DataFrame) -> DataFrame:
    """Mean evaluation that quiz players of each rating band give away per move.

    Evaluations are from White's side.  A move counts if it and the move before it
    have decimal evaluations (no mate scores); a gain counts as a loss of 0.
    """
    kept = curate.quiz_filter(games)
    band = G.elo_range(G.rating(F.col("WhiteElo")), G.rating(F.col("BlackElo")))

    def number(text: Column) -> Column:
        return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))

    def losses(evals: Column) -> Column:
        def loss(now: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(evals, i - 1))
            lost = F.when(i % 2 == 0, before - now).otherwise(now - before)
            return F.when(lost.isNotNull(), F.greatest(lost, F.lit(0.0)))
        return F.array_compact(F.transform(evals, loss))

    evals = F.transform(move_list(F.col("Moves")), lambda m: number(m["eval"]))
    lost = kept.select(band.alias("EloRange"), F.explode(_with(evals, losses)).alias("loss"))
    return lost.groupBy("EloRange").agg(F.count(F.lit(1)).alias("moves"), F.avg("loss").alias("mean_loss"))
