"""Column expressions over parsed games: ratings, move numbers, rating bands,
outcome labels and event names.

These replace the row-at-a-time Python move counter with one regular
expression, so curation stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of a rating band, and the two clamps applied to a band.
BAND_WIDTH = 300
BAND_FLOOR_AT = 300     # a band at or below this becomes 0
BAND_CEILING = 3000     # a band above this becomes 3000

# Substrings removed from an Event name to leave its speed class.
EVENT_NOISE = r"http\S+|game|tournament|Rated|swiss"


def rating(text: Column) -> Column:
    """A rating or rating change as an int: an optional sign and digits with
    surrounding spaces allowed, within int range; anything else is NULL."""
    return F.regexp_extract(text, r"^ *([+-]?[0-9]+) *$", 1).try_cast("int")


def elo_diff(white: Column, black: Column) -> Column:
    """Absolute difference of two int ratings, in long arithmetic so extreme
    values cannot overflow."""
    return F.abs(white.cast("long") - black.cast("long")).try_cast("int")


def number_of_moves(moves: Column) -> Column:
    """The number of the last move written in the movetext.

    The digits of the last match of ``<digits>.`` or ``<digits>...`` followed by
    a space; 0 with no match or NULL movetext.  The greedy prefix finds the
    last match from the end of the text in one pass.
    """
    last = F.regexp_extract(moves, r"(?s)^.*(?<![0-9])([0-9]+)\.(?:\.\.)? ", 1)
    return F.coalesce(last.try_cast("int"), F.lit(0))


def elo_range(white: Column, black: Column) -> Column:
    """Rating band of the mean rating: floor(mean / 300) * 300, then 0 at or
    below 300 and 3000 above 3000; NULL if a rating is NULL."""
    band = F.floor((white.cast("long") + black.cast("long")) / F.lit(2 * BAND_WIDTH)) * BAND_WIDTH
    return (
        F.when(band <= BAND_FLOOR_AT, F.lit(0))
        .when(band > BAND_CEILING, F.lit(BAND_CEILING))
        .otherwise(band)
        .cast("int")
    )


def opening_comment(eco: Column, opening: Column, moves: Column) -> Column:
    """``{ <ECO> <Opening> } <Moves>``; NULL if any part is NULL."""
    return F.concat(F.lit("{ "), eco, F.lit(" "), opening, F.lit(" } "), moves)


def has_mate(moves: Column) -> Column:
    """A ``#`` followed by white space: a mating move, not an eval like ``#3``."""
    return moves.rlike(r"#\s")


def result_comment(result: Column, termination: Column, moves: Column) -> Column:
    """One of eight outcome labels; the first matching rule wins."""
    side = F.when(result == "1-0", F.lit("White")).when(result == "0-1", F.lit("Black"))
    decisive = side.isNotNull()
    normal = termination == "Normal"
    return (
        F.when(result == "1/2-1/2", F.lit("Draw"))
        .when(decisive & (termination == "Time forfeit"), F.concat(side, F.lit(" wins on time")))
        .when(decisive & normal & moves.isNotNull() & has_mate(moves),
              F.concat(side, F.lit(" wins by checkmate")))
        .when(decisive & normal & moves.isNotNull(), F.concat(side, F.lit(" wins by resignation")))
        .otherwise(F.lit("End of Game"))
    )


def append_comment(moves: Column, comment: Column) -> Column:
    """``<Moves> { <comment> }``; NULL movetext stays NULL."""
    return F.concat(moves, F.lit(" { "), comment, F.lit(" }"))


def speed_class(event: Column) -> Column:
    """Reduce a raw Event name to its speed class; ``Standard`` becomes ``Rapid``."""
    cleaned = F.trim(F.regexp_replace(event, EVENT_NOISE, ""))
    return F.when(cleaned == "Standard", F.lit("Rapid")).otherwise(cleaned)


def has_eval(moves: Column) -> Column:
    """Movetext that carries engine evaluations; NULL for NULL movetext, which
    a filter drops and a conditional count skips."""
    return moves.contains("eval")
