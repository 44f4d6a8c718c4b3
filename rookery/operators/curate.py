"""Curation for the rating quiz: filters, typing and enrichment of games.

Each filter keeps rows unchanged (repeats stay repeated) and every rule is a
parameter defaulting to the quiz's value.  All of it is narrow: no shuffle,
one whole-stage-codegen span over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions import games as G

# Terminations a quiz game may have.
ALLOWED_TERMINATIONS = ("Normal", "Time forfeit")
# Events excluded from the quiz: the exact name and a substring.
EXCLUDED_EVENT = "Rated Correspondence game"
EXCLUDED_EVENT_PART = "UltraBullet"
BOT_TITLE = "BOT"

MAX_GAP = 100
MAX_SWING = 20
MIN_MOVES = 20


def _keep(df: DataFrame, predicate: F.Column) -> DataFrame:
    """Rows where the predicate is true; a NULL predicate drops the row.

    The predicate is passed as it is so that simple ones (equality, ``IN``,
    substring tests) reach the Parquet scan as pushed filters."""
    return df.where(predicate)


def _typed(col: str) -> F.Column:
    """An int rating column from either a text or an already typed column."""
    return G.rating(F.col(col).cast("string"))


def eval_rule() -> F.Column:
    return G.has_eval(F.col("Moves"))


def event_type_rule() -> F.Column:
    ev = F.col("Event")
    return (ev != EXCLUDED_EVENT) & ~ev.contains(EXCLUDED_EVENT_PART)


def termination_rule(allowed: tuple[str, ...] = ALLOWED_TERMINATIONS) -> F.Column:
    return F.col("Termination").isin(*allowed)


def bots_rule() -> F.Column:
    return ~F.col("WhiteTitle").eqNullSafe(BOT_TITLE) & ~F.col("BlackTitle").eqNullSafe(BOT_TITLE)


def rating_gap_rule(max_gap: int = MAX_GAP) -> F.Column:
    return G.elo_diff(_typed("WhiteElo"), _typed("BlackElo")) <= max_gap


def rating_swing_rule(max_swing: int = MAX_SWING) -> F.Column:
    w, b = _typed("WhiteRatingDiff"), _typed("BlackRatingDiff")
    return (F.abs(w.cast("long")) <= max_swing) & (F.abs(b.cast("long")) <= max_swing)


def min_moves_rule(min_moves: int = MIN_MOVES) -> F.Column:
    return G.number_of_moves(F.col("Moves")) >= min_moves


def has_eval(df: DataFrame) -> DataFrame:
    """Games whose movetext contains ``eval``."""
    return _keep(df, eval_rule())


def event_type(df: DataFrame) -> DataFrame:
    """Drop correspondence games (exact name) and any UltraBullet event."""
    return _keep(df, event_type_rule())


def termination(df: DataFrame, allowed: tuple[str, ...] = ALLOWED_TERMINATIONS) -> DataFrame:
    """Games that ended in one of the allowed ways."""
    return _keep(df, termination_rule(allowed))


def no_bots(df: DataFrame) -> DataFrame:
    """Drop games with a bot on either side; a NULL title passes."""
    return _keep(df, bots_rule())


def rating_gap(df: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Games whose two ratings are known and differ by at most ``max_gap``."""
    return _keep(df, rating_gap_rule(max_gap))


def rating_swing(df: DataFrame, max_swing: int = MAX_SWING) -> DataFrame:
    """Games whose two rating changes are known and at most ``max_swing``."""
    return _keep(df, rating_swing_rule(max_swing))


def min_moves(df: DataFrame, min_moves: int = MIN_MOVES) -> DataFrame:
    """Games whose last move number is at least ``min_moves``."""
    return _keep(df, min_moves_rule(min_moves))


def cast_ratings(df: DataFrame) -> DataFrame:
    """Ratings and rating changes as ints; bad text becomes NULL."""
    return df.withColumns({c: _typed(c) for c in schemas.RATING_FIELDS})


def add_elo_diff(df: DataFrame) -> DataFrame:
    """``EloDiff``: absolute difference of the two ratings."""
    return df.withColumn("EloDiff", G.elo_diff(_typed("WhiteElo"), _typed("BlackElo")))


def add_number_of_moves(df: DataFrame) -> DataFrame:
    """``NumberOfMoves``: the last move number written in the movetext."""
    return df.withColumn("NumberOfMoves", G.number_of_moves(F.col("Moves")))


def add_elo_range(df: DataFrame) -> DataFrame:
    """``EloRange``: the rating band of the mean rating."""
    return df.withColumn("EloRange", G.elo_range(_typed("WhiteElo"), _typed("BlackElo")))


def prepend_opening_comment(df: DataFrame) -> DataFrame:
    """Movetext preceded by ``{ <ECO> <Opening> }``; NULL parts make it NULL."""
    return df.withColumn("Moves", G.opening_comment(F.col("ECO"), F.col("Opening"), F.col("Moves")))


def add_result_comment(df: DataFrame) -> DataFrame:
    """``ResultComment`` from the movetext as it is, then appended to it."""
    labelled = df.withColumn(
        "ResultComment", G.result_comment(F.col("Result"), F.col("Termination"), F.col("Moves"))
    )
    return labelled.withColumn("Moves", G.append_comment(F.col("Moves"), F.col("ResultComment")))


def normalize_event(df: DataFrame) -> DataFrame:
    """Event reduced to its speed class."""
    return df.withColumn("Event", G.speed_class(F.col("Event")))


# Successive quiz rules, in the order they apply, by stage name.
FUNNEL = (
    ("eval", eval_rule),
    ("event_type", event_type_rule),
    ("termination", termination_rule),
    ("bots", bots_rule),
    ("rating_gap", rating_gap_rule),
    ("rating_swing", rating_swing_rule),
    ("min_moves", min_moves_rule),
)


def quiz_filter(games: DataFrame, max_gap: int = MAX_GAP, max_swing: int = MAX_SWING,
                min_moves_: int = MIN_MOVES) -> DataFrame:
    """Games passing every quiz rule, columns unchanged."""
    out = rating_swing(rating_gap(no_bots(termination(event_type(has_eval(games)))), max_gap), max_swing)
    return min_moves(out, min_moves_)


def curate_games(games: DataFrame, max_gap: int = MAX_GAP, max_swing: int = MAX_SWING,
                 min_moves_: int = MIN_MOVES) -> DataFrame:
    """Quiz-eligible games, typed and enriched, in the curated column order.

    The move number is taken from the original movetext; the opening comment
    is then put in front and the outcome label, computed on that text, behind.
    A NULL ``ECO`` or ``Opening`` leaves NULL movetext and so ``End of Game``.
    """
    kept = quiz_filter(games, max_gap, max_swing, min_moves_)
    enriched = add_elo_range(add_number_of_moves(add_elo_diff(cast_ratings(kept))))
    enriched = normalize_event(add_result_comment(prepend_opening_comment(enriched)))
    return enriched.select(*schemas.CURATED_COLUMNS)


def curation_funnel(games: DataFrame) -> DataFrame:
    """Rows left per month after each successive quiz rule.

    One pass and one aggregation: a row reaches stage k when it passes rules
    1..k, and each stage's count is a conditional count over the month.
    """
    reached = []
    ok = F.lit(True)
    for _, rule in FUNNEL:
        ok = ok & F.coalesce(rule(), F.lit(False))
        reached.append(ok)
    counts = games.groupBy("Month").agg(
        F.count(F.lit(1)).alias("s0"),
        *[F.count_if(r).alias(f"s{i + 1}") for i, r in enumerate(reached)],
    )
    names = ["all"] + [name for name, _ in FUNNEL]
    stack = ", ".join(f"{i}, '{n}', s{i}" for i, n in enumerate(names))
    return counts.selectExpr("Month", f"stack({len(names)}, {stack}) as (step, stage, games)").select(
        "Month", F.col("step").cast("int"), "stage", F.col("games").cast("long")
    )
