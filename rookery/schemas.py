"""Declared schemas of every table the jobs read or write.

Parquet and partition discovery are never trusted to infer types: a partition
value such as ``2024.06.01`` or ``''`` changes type or becomes NULL when
inferred, so every read passes one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()

# The 17 fields a game keeps, in the order of the silver table.
GAME_FIELDS = [
    "UTCDate", "Event", "TimeControl", "Opening", "ECO", "Site", "Termination",
    "Moves", "Result", "White", "WhiteTitle", "WhiteElo", "WhiteRatingDiff",
    "Black", "BlackTitle", "BlackElo", "BlackRatingDiff",
]
TAG_FIELDS = [f for f in GAME_FIELDS if f != "Moves"]
RATING_FIELDS = ["WhiteElo", "WhiteRatingDiff", "BlackElo", "BlackRatingDiff"]

PGN_LINES = T.StructType([
    T.StructField("path", S),
    T.StructField("modified", T.TimestampType()),
    T.StructField("pos", L),
    T.StructField("line", S),
])

# Silver games as stored: a per-chunk counter, the archive month, 17 strings.
GAMES = T.StructType(
    [T.StructField("GameID", L), T.StructField("Month", S)]
    + [T.StructField(f, S) for f in GAME_FIELDS]
)

# Parsed games located by the Event line that opens them.
PARSED_COLUMNS = ["path", "pos", "Month", "GameID"] + GAME_FIELDS

# The silver table as this library writes it: the games columns plus the
# file and byte offset of each game's opening line (NULL for rows written
# without them).  Laid out as root/Month=<M>/UTCDate=<d>/.
SILVER = T.StructType(
    [T.StructField("path", S), T.StructField("pos", L)] + list(GAMES.fields)
)


def _curated_type(name: str) -> T.DataType:
    return I if name in RATING_FIELDS else S


CURATED_COLUMNS = (
    ["GameID"] + GAME_FIELDS
    + ["EloDiff", "NumberOfMoves", "EloRange", "ResultComment", "Month"]
)

CURATED = T.StructType(
    [T.StructField("GameID", L)]
    + [T.StructField(f, _curated_type(f)) for f in GAME_FIELDS]
    + [T.StructField("EloDiff", I), T.StructField("NumberOfMoves", I),
       T.StructField("EloRange", I), T.StructField("ResultComment", S),
       T.StructField("Month", S)]
)

SAMPLE_COLUMNS = (
    GAME_FIELDS
    + ["EloDiff", "NumberOfMoves", "EloRange", "ResultComment", "GameID",
       "NumericGameID", "ID"]
)

MONTH_KEYS = T.StructType([
    T.StructField("Event", S),
    T.StructField("MinGameID", I),
    T.StructField("MaxGameID", I),
    T.StructField("Month", S),
    T.StructField("KeyID", S),
])

RANGE = T.StructType([T.StructField("Min", I), T.StructField("Max", I)])
INDEX_ENTRY = T.StructType([T.StructField("Month", S), T.StructField("Range", RANGE)])
KEY_INDEX = T.StructType([
    T.StructField("Event", S),
    T.StructField("GameIDs", T.ArrayType(INDEX_ENTRY)),
    T.StructField("ID", S),
])

DOCUMENT_COLUMNS = [
    "_id", "GameID", "NumericGameID", "UTCDate", "Event", "TimeControl", "Opening",
    "ECO", "Site", "Termination", "Moves", "Result", "White", "WhiteTitle",
    "WhiteElo", "WhiteRatingDiff", "Black", "BlackTitle", "BlackElo",
    "BlackRatingDiff", "EloDiff", "NumberOfMoves", "EloRange", "ResultComment",
    "Updated",
]
_DOC_INTS = {"NumericGameID", "WhiteElo", "WhiteRatingDiff", "BlackElo",
             "BlackRatingDiff", "EloDiff", "NumberOfMoves"}
DOCUMENTS = T.StructType(
    [T.StructField(c, I if c in _DOC_INTS else S) for c in DOCUMENT_COLUMNS]
)

INGESTED_FILES = T.StructType([
    T.StructField("path", S),
    T.StructField("ingested_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "pgn_lines": PGN_LINES,
    "games": GAMES,
    "month_keys": MONTH_KEYS,
    "game_docs": DOCUMENTS,
    "doc_updates": DOCUMENTS,
    "ingested_files": INGESTED_FILES,
}
