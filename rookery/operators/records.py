"""From framed lines to games: parse, completeness, records, quarantine.

Every function here starts from :func:`rookery.operators.framing.frame_lines`
output, so one shuffle of the raw text serves parsing, quarantine and the
archive inventory alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions import pgn
from rookery.operators.framing import DEFAULT_BLOCK_BYTES, frame_lines


def _first_value(field: str) -> F.Column:
    """Value of the record's first line whose key is ``field`` (by archive order)."""
    picked = F.col("Key") == F.lit(field)
    return F.min_by(F.when(picked, F.col("Value")), F.when(picked, F.col("seq"))).alias(field)


def _relevant(key: F.Column, line: F.Column) -> F.Column:
    """Lines that can contribute to a game row: movetext, lines ending in a
    result token, and lines whose key is one of the 17 tags.  Everything else
    (clock comments, extra tags, blank lines) is dropped before the aggregation."""
    return key.isin(*schemas.GAME_FIELDS) | pgn.ends_in_result(line)


def games_from_frames(framed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per record with its 17 fields and a completeness flag.

    Returns ``path, pos`` (the opening line), ``Month``, ``GameID`` (the
    record's number across the whole input), the 17 fields, ``complete``,
    ``archive`` and the ``carry`` columns as they are on the opening line.

    Framing routes every line of a record to the block its record opens in,
    so this aggregation groups within the existing partitioning: no shuffle.
    Only when some record spans whole blocks are its per-block pieces merged
    by a second, small aggregation.  Each line's key and value are extracted
    once, and lines that cannot contribute are dropped first.
    """
    keyed = framed.where(F.col("rec_path").isNotNull()).select(
        "dest_path", "dest_blk", "rec_path", "rec_pos", "rec_no", "archive", "seq", *carry,
        pgn.field_key(F.col("line")).alias("Key"),
        pgn.tag_value(F.col("line")).alias("Value"),
        pgn.is_result_line(F.col("line")).alias("_ends"),
        F.col("line"),
    )
    recs = keyed.where(_relevant(F.col("Key"), F.col("line"))).drop("line")
    if "far_tail" not in framed.columns:
        agg = recs.groupBy("dest_path", "dest_blk", "rec_path", "rec_pos").agg(
            F.min("rec_no").alias("GameID"),
            F.first("archive").alias("archive"),
            *[F.min_by(c, "seq").alias(c) for c in carry],
            *[_first_value(f) for f in schemas.GAME_FIELDS],
            F.max("_ends").alias("complete"),
        )
    else:
        # Some record spans whole blocks: reduce each block's piece where it
        # is, keeping each field's first position, then merge the (small)
        # pieces of every record.
        def first_seq(field: str) -> F.Column:
            return F.min(F.when(F.col("Key") == F.lit(field), F.col("seq"))).alias(f"_{field}_seq")

        pieces = recs.groupBy("dest_path", "dest_blk", "rec_path", "rec_pos").agg(
            F.min("rec_no").alias("GameID"),
            F.first("archive").alias("archive"),
            F.min("seq").alias("_first_seq"),
            *[F.min_by(c, "seq").alias(c) for c in carry],
            *[_first_value(f) for f in schemas.GAME_FIELDS],
            *[first_seq(f) for f in schemas.GAME_FIELDS],
            F.max("_ends").alias("complete"),
        )
        agg = pieces.groupBy("rec_path", "rec_pos").agg(
            F.min("GameID").alias("GameID"),
            F.first("archive").alias("archive"),
            *[F.min_by(c, "_first_seq").alias(c) for c in carry],
            *[F.min_by(f, f"_{f}_seq").alias(f) for f in schemas.GAME_FIELDS],
            F.max("complete").alias("complete"),
        )
    return agg.select(
        F.col("rec_path").alias("path"),
        F.col("rec_pos").alias("pos"),
        pgn.month_of(F.col("rec_path")).alias("Month"),
        "GameID",
        *schemas.GAME_FIELDS,
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
        "archive", *carry,
    )


def parse_games(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Raw archive lines to one row per complete game.

    Each field is the value of the game's first tag line of that name (escapes
    kept, nothing trimmed), ``Moves`` the first line starting ``1.``.  A game is
    complete if one of its non-tag lines ends in a result token; incomplete
    records (cut-off transfers, text at shard edges that never got its other
    half) are dropped.  Games repeated in other files are kept.
    """
    games = games_from_frames(frame_lines(lines, block_bytes))
    return games.where("complete").select(*schemas.PARSED_COLUMNS)


def drop_incomplete_games(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """The complete games of the raw text: the opening line of each and its month."""
    games = games_from_frames(frame_lines(lines, block_bytes))
    return games.where("complete").select("path", "pos", "Month")


def count_games(parsed: DataFrame) -> DataFrame:
    """Parsed games per archive month, plus a total row with NULL Month."""
    return parsed.rollup("Month").agg(F.count(F.lit(1)).alias("games"))


def tag_inventory(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """How many complete games of each month carry each tag, and whether parsing keeps it.

    Only names of tags and signs of an end are gathered per game, never movetext.
    """
    framed = frame_lines(lines, block_bytes).where("rec_path IS NOT NULL")
    keys = ["rec_path", "rec_pos"] if "far_tail" in framed.columns else ["dest_path", "dest_blk", "rec_path", "rec_pos"]
    games = framed.select(
        *keys, pgn.tag_name(F.col("line")).alias("tag"), pgn.is_result_line(F.col("line")).alias("ends")
    ).where("tag IS NOT NULL OR ends").groupBy(*keys).agg(F.collect_set("tag").alias("tags"), F.max("ends").alias("complete"))
    tags = games.where("complete").select(pgn.month_of(F.col("rec_path")).alias("Month"), F.explode("tags").alias("tag"))
    kept = F.col("tag").isin(*[x for x in schemas.GAME_FIELDS if x != "Moves"])
    return tags.groupBy("Month", "tag").agg(F.count(F.lit(1)).alias("games")).withColumn("kept", kept)


def quarantine_lines(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Raw lines that belong to no complete game, with the reason.

    ``lead``: before the archive's first record; ``incomplete``: inside a record
    that never completes.  Completeness is a window over each record's lines;
    records lie whole in one framing block, so that window needs no shuffle
    (unless some record spans whole blocks, when it is partitioned by record).
    """
    framed = frame_lines(lines, block_bytes)
    if "far_tail" in framed.columns:
        # Lines outside any record keep their block as key, so text before
        # the first record is never gathered into one partition.
        no_record = F.col("rec_path").isNull()
        record = Window.partitionBy(
            "rec_path", "rec_pos", F.when(no_record, F.col("dest_path")), F.when(no_record, F.col("dest_blk")))
    else:
        record = Window.partitionBy("dest_path", "dest_blk", "rec_path", "rec_pos")
    ends = F.max(pgn.is_result_line(F.col("line"))).over(record)
    checked = framed.select("path", "pos", "line", "rec_path", ends.alias("_complete"))
    outside = checked.where(F.col("rec_path").isNull() | ~F.col("_complete"))
    reason = F.when(F.col("rec_path").isNull(), F.lit("lead")).otherwise(F.lit("incomplete"))
    return outside.select("path", "pos", "line", reason.alias("reason"))


def archive_inventory(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """One row per arrived raw file: month, arrival, line and game counts.

    ``n_games`` counts lines opening a record, ``n_complete`` the complete
    games opened in the file (a game's tail may lie in the next shard), and
    ``lead_lines`` the lines before the file's first record.

    The framed lines have a single consumer: one partial aggregation to a row
    per (file, record piece), a window over each record's pieces and one
    aggregation per file, so the raw text is shuffled once.
    """
    framed = frame_lines(lines, block_bytes, carry=("modified",))
    pieces = framed.groupBy("path", "rec_path", "rec_pos").agg(
        F.max("modified").alias("modified"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("opens")).alias("opens"),
        F.max(pgn.is_result_line(F.col("line"))).alias("ends"),
    )
    # Completeness is a property of the whole record; a window over its few
    # pieces (one per file it touches) spreads it to each piece.
    record = Window.partitionBy("rec_path", "rec_pos")
    pieces = pieces.withColumn("complete", F.max("ends").over(record))
    lead = F.col("rec_path").isNull() | (F.col("rec_path") != F.col("path"))
    opened_here = (F.col("rec_path") == F.col("path")) & F.col("complete")
    per_file = pieces.groupBy("path").agg(
        F.max("modified").alias("modified"),
        F.sum("n").cast("long").alias("n_lines"),
        F.sum("opens").cast("long").alias("n_games"),
        F.sum(F.when(lead, F.col("n")).otherwise(F.lit(0))).cast("long").alias("lead_lines"),
        F.count_if(opened_here).alias("n_complete"),
    )
    return per_file.select(
        "path",
        pgn.month_of(F.col("path")).alias("Month"),
        "modified", "n_lines", "n_games", "n_complete", "lead_lines",
    )


def records(lines: DataFrame, max_records: int = 100000,
            block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Whole game records of each archive, numbered into bounded shards.

    One row per record: ``archive`` (the first file's path without ``-KK``),
    ``shard`` (records ``1..max_records`` of the archive go to shard 0, and so
    on), ``path``/``pos`` of the opening line, and ``record``, its lines joined
    by newlines with trailing empty lines removed.  Complete and incomplete
    records are both kept; text before an archive's first record is not.
    """
    framed = frame_lines(lines, block_bytes)
    keys = ["rec_path", "rec_pos"] if "far_tail" in framed.columns else ["dest_path", "dest_blk", "rec_path", "rec_pos"]
    framed = framed.where(F.col("rec_path").isNotNull())
    grouped = framed.groupBy(*keys).agg(
        F.min("rec_no").alias("rec_no"),
        F.min("rec_base").alias("rec_base"),
        F.first("archive").alias("archive"),
        F.array_sort(F.collect_list(F.struct("seq", "line"))).alias("_lines"),
    )
    text = F.regexp_replace(F.array_join(F.col("_lines.line"), "\n"), r"\n+\z", "")
    index_in_archive = F.col("rec_no") - F.col("rec_base")
    return grouped.select(
        F.col("archive"),
        F.floor((index_in_archive - 1) / F.lit(int(max_records))).cast("int").alias("shard"),
        F.col("rec_path").alias("path"),
        F.col("rec_pos").alias("pos"),
        text.alias("record"),
    )


def assign_game_ids(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Every distinct line with the running count of game starts up to it.

    A game start is a line whose key is exactly ``Event``.  Counting runs over
    the whole input in archive order; lines before the first start get 0.
    """
    framed = frame_lines(lines, block_bytes, opens_record=lambda line: pgn.tag_key(line) == "Event")
    return framed.select("path", "pos", "line", F.col("rec_no").alias("GameID"))


def pivot_games(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """One row per running game number (0 included) with the first value of
    each of the 17 keys among that number's lines, in archive order."""
    framed = frame_lines(lines, block_bytes, opens_record=lambda line: pgn.tag_key(line) == "Event")
    # A running number can span archives (text before an archive's first
    # game continues the previous archive's last number), so lines are
    # ordered by archive first, then by place in the archive.
    keyed = framed.select(
        F.col("rec_no").alias("GameID"),
        F.struct("archive_no", "seq").alias("order"),
        pgn.tag_key(F.col("line")).alias("Key"),
        pgn.tag_value(F.col("line")).alias("Value"),
    )

    def first(field: str) -> F.Column:
        picked = F.col("Key") == F.lit(field)
        return F.min_by(F.when(picked, F.col("Value")), F.when(picked, F.col("order"))).alias(field)

    return keyed.groupBy("GameID").agg(*[first(f) for f in schemas.GAME_FIELDS])


def line_keys(lines: DataFrame) -> DataFrame:
    """Distinct lines with their tag key and value (``Moves`` for movetext)."""
    distinct = lines.select("path", "pos", "line").dropDuplicates(["path", "pos"])
    return distinct.select(
        "path", "pos", "line",
        pgn.tag_key(F.col("line")).alias("Key"),
        pgn.tag_value(F.col("line")).alias("Value"),
    )


def filter_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that are neither empty nor the ``UTCTime`` tag.

    Only a line starting ``[UTCTime `` is dropped; a player whose name contains
    ``UTCTime`` keeps their line.  A line of spaces is not empty.
    """
    kept = lines.where((F.col("line") != "") & ~F.col("line").startswith("[UTCTime "))
    return kept.select("path", "pos", "line").dropDuplicates(["path", "pos"])


def mark_game_start(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``StartOfGame`` 1 where the line's key is exactly ``Event``."""
    distinct = lines.select("path", "pos", "line").dropDuplicates(["path", "pos"])
    return distinct.select(
        "path", "pos", "line",
        (pgn.tag_key(F.col("line")) == "Event").cast("int").alias("StartOfGame"),
    )


def games_with_arrival(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Complete games with the arrival time of the file their record opens in."""
    framed = frame_lines(lines, block_bytes, carry=("modified",))
    games = games_from_frames(framed, carry=("modified",)).where("complete")
    return games.select(*schemas.PARSED_COLUMNS, "modified")


__all__ = [
    "archive_inventory", "assign_game_ids", "count_games", "drop_incomplete_games",
    "filter_lines", "games_from_frames", "games_with_arrival", "line_keys",
    "mark_game_start", "parse_games", "pivot_games", "quarantine_lines", "records",
]
