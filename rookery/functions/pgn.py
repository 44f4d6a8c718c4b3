"""Column expressions over raw PGN text lines and archive file paths.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen next to the scan.  Regular expressions are Java regexes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that end a game's movetext.
RESULT_TOKENS = ["1-0", "0-1", "1/2-1/2", "*"]

# A shard file of a monthly archive: games-<yyyy-MM>-p<NNN>-<KK>.pgn, possibly
# compressed (.pgn.zst).  Shards with the same month and part number form one
# archive, read in KK order, whether they are compressed or not.
SHARD_NAME = r"^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn(?:\.zst)?((?:\.[A-Za-z0-9]+)?)$"

# Bits reserved for the byte offset when a line's place in its archive is
# packed into one long: (shard << POS_BITS) | pos.  Files up to 1 TiB.
POS_BITS = 40


def archive_of(path: Column) -> Column:
    """The archive a file belongs to: a shard's path without ``-KK``, else the path."""
    return F.when(path.rlike(SHARD_NAME), F.regexp_replace(path, SHARD_NAME, "$1.pgn$3")).otherwise(path)


def shard_of(path: Column) -> Column:
    """The shard number KK of a shard file, 0 for a file that is a whole archive."""
    return F.when(
        path.rlike(SHARD_NAME),
        F.regexp_extract(path, SHARD_NAME, 2).try_cast("int"),
    ).otherwise(F.lit(0))


def month_of(path: Column) -> Column:
    """The archive month, the name of the folder holding the file."""
    return F.regexp_extract(path, r"([^/]+)/[^/]*$", 1)


def sequence_of(shard: Column, pos: Column) -> Column:
    """A line's place within its archive as one sortable long."""
    return F.shiftleft(shard.cast("long"), POS_BITS) + pos


def is_event_line(line: Column) -> Column:
    """True for a line that opens a game record: it starts with ``[Event ``."""
    return line.startswith("[Event ")


def is_movetext(line: Column) -> Column:
    """True for the movetext line, which starts with ``1.``."""
    return line.startswith("1.")


def is_tag_line(line: Column) -> Column:
    """True for a PGN tag pair line, ``[Name "value"...``.

    Wrapped movetext can start with a comment such as ``[%clk 0:01:09] } 0-1``;
    that is not a tag, because a tag name is made of word characters.
    """
    return line.rlike(r'^\[\w+ "')


def ends_in_result(line: Column) -> Column:
    """True if the line ends in a result token, also right after a comment (``{...}1-0``)."""
    return reduce(or_, [line.endswith(token) for token in RESULT_TOKENS])


def is_result_line(line: Column) -> Column:
    """A non-tag line ending in a result token: what makes a game complete."""
    return ~is_tag_line(line) & ends_in_result(line)


def tag_key(line: Column) -> Column:
    """``Moves`` for movetext, else the text from the first ``[`` that has white
    space after it up to that white space; ``''`` when there is none."""
    return F.when(is_movetext(line), F.lit("Moves")).otherwise(
        F.regexp_extract(line, r"\[(\S*)\s", 1)
    )


def field_key(line: Column) -> Column:
    """The game field that a line states: ``Moves`` for movetext, the name of a tag
    line, ``''`` for any other line, such as a comment that quotes a tag.  Movetext
    is never a tag, so a tag named ``Moves`` states nothing."""
    return F.when(is_movetext(line), F.lit("Moves")).otherwise(
        F.regexp_extract(line, r'^\[(?!Moves )(\w+) "', 1)
    )


def tag_name(line: Column) -> Column:
    """The name of a tag line, NULL for any other line."""
    return F.when(is_tag_line(line), F.regexp_extract(line, r"^\[(\w+)", 1))


def tag_value(line: Column) -> Column:
    """The whole line for movetext, else the text between the first and the
    last double quote (escapes kept); ``''`` when there is none."""
    return F.when(is_movetext(line), line).otherwise(F.regexp_extract(line, r'(?s)"(.*)"', 1))
