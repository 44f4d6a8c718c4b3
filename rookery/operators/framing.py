"""Framing: which game record does each raw line belong to?

A record runs from a line that opens a game to the next such line or the end
of its archive.  An archive is a file, or the shard files
``games-<M>-pNNN-KK.pgn`` of one month and part, read in KK order.

The obvious plan, one window over each archive ordered by position, puts a
whole archive in one task; a single archive can hold a third of all lines.
Instead every file is cut into byte ranges ("blocks", ``pos div block_bytes``):

1. A summary row per block, aggregated map-side from one scan (only one small
   row per block and task is shuffled), gives where its first and last
   record open and how many distinct records open in it.  A window over
   this small table (one row per block, per archive) gives each block its
   carry-in: the record still open when the block starts, and how many
   records opened before it in the whole input.  The table is written once
   to the shared checkpoint folder.
   The same pass measures copies: when they add a quarter to the volume, or
   flood one block beyond four times the largest block's lines, lines are
   de-duplicated (combined map-side) before step 3, so a heavily copied file
   cannot flood one task.
2. Each line looks up its block's row (a broadcast join when the written
   table's size is under Spark's broadcast threshold; a block row is a few
   dozen bytes, so 128 MiB blocks of 100 TB fit in a few MB) and is routed to
   the block where its record opens:
   lines before a block's first opening line continue the carried-in record.
3. One shuffle by that destination block and one sort in archive order.
   Copies of a line are dropped with ``lag``, and a running window gives
   each line its record and the running record count.

Every record then lies whole in one partition, so aggregating records needs
no further shuffle, and no task holds more than one block plus the tail of
its last record, whatever the skew across files, archives or months.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.session import run_dir

# Bytes of one file handled by one window partition.
DEFAULT_BLOCK_BYTES = 128 * 1024 * 1024
# Lines are de-duplicated before routing when copies add at least a quarter
# to the bytes shuffled, or when one block's bytes (copies included) reach
# four times the widest block's span.
COPY_VOLUME = 1.25
COPY_SKEW = 4.0


def _opening_line(line: Column) -> Column:
    return pgn.is_event_line(line)


def frame_lines(
    lines: DataFrame,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    opens_record: Callable[[Column], Column] = _opening_line,
    carry: tuple[str, ...] = (),
    archive_key: Column | None = None,
) -> DataFrame:
    """Assign every distinct raw line to its record.

    ``lines`` has ``path``, ``pos`` and ``line`` (plus any ``carry`` columns,
    which must be the same on copies of a line).  ``archive_key`` overrides
    which files form one archive (it must be the same on all lines of a file);
    by default shards of a month and part form one.  Returns one row per distinct
    ``(path, pos)`` with:

    - ``archive``, ``shard``, ``seq``: the archive, the shard number and the
      line's place in the archive as a sortable long;
    - ``opens``: whether the line opens a record;
    - ``rec_path``, ``rec_pos``: the opening line of the line's record, NULL for
      text before the archive's first record;
    - ``rec_no``: how many opening lines come before or at this line across the
      whole input, archives ordered by the path of their first file;
    - ``rec_base``: how many opening lines come before the line's archive;
    - ``archive_no``: the archive's place (from 1) among all archives, so
      ``(archive_no, seq)`` orders lines across the whole input;
    - ``dest_path``, ``dest_blk``: the block the line was routed to.  The
      result is partitioned by them, and every record lies whole in one such
      block, so grouping by keys that include them needs no shuffle;
    - ``far_tail``, present only when some record spans a whole block: true
      for lines of such blocks, which stay in their own block, so that record
      is spread over several blocks and its pieces must be merged.
    """
    archive = archive_key if archive_key is not None else pgn.archive_of(F.col("path"))
    # A source that already cut files into byte ranges (see
    # rookery.sources.archives) passes them as ``blk``; they must grow with pos.
    blk = F.col("blk") if "blk" in lines.columns else F.expr(f"pos div {int(block_bytes)}")
    base = (
        lines.select("path", "pos", "line", *carry, archive.alias("archive"), blk.alias("blk"))
        .withColumn("opens", opens_record(F.col("line")))
        .withColumn("shard", pgn.shard_of(F.col("path")))
    )
    opening_pos = F.when(F.col("opens"), F.col("pos"))
    blocks = base.groupBy("path", "blk", "archive").agg(
        F.count_distinct(opening_pos).cast("long").alias("n_open"),
        F.min(opening_pos).alias("first_open"),
        F.max(opening_pos).alias("last_open"),
        # Bytes held and bytes spanned: lines sit at distinct byte offsets,
        # so bytes beyond the span can only be copies.
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
        (F.max(F.col("pos") + F.octet_length("line") + 1) - F.min("pos")).alias("span"),
    )
    spark = lines.sparkSession
    # Read twice while building the carry-in; a written table lies in few partitions.
    summary = run_dir(spark, "blocks")
    blocks.write.parquet(summary)
    table = run_dir(spark, "block-carry")
    block_carry(spark.read.schema(blocks.schema).parquet(summary)).write.parquet(table)
    # Spark broadcasts the table when its size on disk is under
    # spark.sql.autoBroadcastJoinThreshold and joins it by shuffle otherwise.
    carry_in = spark.read.parquet(table)
    # Where some block holds many copies of its lines (a file listed several
    # times), drop them before routing: the aggregation combines copies in
    # each map task, so they are never shuffled to one block's task.
    inside_one_record = F.col("first_open").isNull() & F.col("carry_path").isNotNull()
    stats = carry_in.agg(
        F.sum("n_bytes").alias("held"), F.sum("span").alias("spanned"),
        F.max("n_bytes").alias("most_held"), F.max("span").alias("widest"),
        F.count_if(inside_one_record).alias("interior"),
    ).first()
    if stats["held"] and (
        stats["held"] >= COPY_VOLUME * stats["spanned"] or stats["most_held"] >= COPY_SKEW * stats["widest"]
    ):
        base = base.dropDuplicates(["path", "pos"])
    carry_in = carry_in.drop("n_bytes", "span")

    long_records = bool(stats["interior"])
    routed = base.join(carry_in.drop("archive"), ["path", "blk"], "left")
    # Lines before the block's first opening line continue the record carried
    # in from an earlier block, and go to that record's block.  A block with
    # no opening line at all lies inside one long record: its lines stay
    # where they are and take that record from the block table, so a huge
    # record is spread over as many tasks as it has blocks.
    interior = F.col("first_open").isNull() & F.col("carry_path").isNotNull()
    tail = (F.col("pos") < F.col("first_open")) & F.col("carry_path").isNotNull()
    routed = routed.select(
        "path", "pos", "line", *carry, "opens", "shard",
        pgn.sequence_of(F.col("shard"), F.col("pos")).alias("seq"),
        F.when(tail, F.col("carry_path")).otherwise(F.col("path")).alias("dest_path"),
        F.when(tail, F.col("carry_blk")).otherwise(F.col("blk")).alias("dest_blk"),
        F.coalesce(tail, F.lit(False)).alias("_tail"),
        F.coalesce(interior, F.lit(False)).alias("_interior"),
        "carry_path", "carry_pos",
        "opens_before", "archive_base", "archive_no", "dest_archive",
    )
    in_block = Window.partitionBy("dest_path", "dest_blk").orderBy("seq")
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct_lines = (
        routed.withColumn("_prev", F.lag("seq").over(in_block))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("seq")))
        .drop("_prev")
    )
    local = (
        distinct_lines
        .withColumn("_rec_pos", F.max(F.when(F.col("opens"), F.col("pos"))).over(running))
        .withColumn("_count", F.sum(F.col("opens").cast("long")).over(running))
    )
    out = [
        "path", "pos", "line", *carry,
        F.col("dest_archive").alias("archive"), "shard", "seq", "opens",
        F.when(F.col("_rec_pos").isNotNull(), F.col("dest_path"))
        .when(F.col("_interior"), F.col("carry_path")).alias("rec_path"),
        F.coalesce(F.col("_rec_pos"), F.when(F.col("_interior"), F.col("carry_pos"))).alias("rec_pos"),
        F.when(F.col("_tail") | F.col("_interior"), F.col("opens_before"))
        .otherwise(F.col("opens_before") + F.col("_count")).alias("rec_no"),
        F.col("archive_base").alias("rec_base"),
        "archive_no",
        "dest_path", "dest_blk",
    ]
    if long_records:
        out.append(F.col("_interior").alias("far_tail"))
    return local.select(*out)


def block_carry(blocks: DataFrame) -> DataFrame:
    """Per block, what flows in from earlier blocks.

    ``blocks`` has one row per ``(path, blk)`` with ``archive``, ``n_open``,
    ``first_open``, ``last_open``, ``n_bytes`` and ``span``.  Returns ``path, blk, archive,
    dest_archive, first_open, carry_path, carry_pos, carry_blk, opens_before,
    archive_base, archive_no``; the carry is the record still open when the
    block starts.
    """
    b = blocks.select(
        "path", "blk", "n_open", "first_open", "last_open", "archive", "n_bytes", "span",
        pgn.shard_of(F.col("path")).alias("shard"),
    )
    in_archive = Window.partitionBy("archive").orderBy("shard", "path", "blk")
    earlier = in_archive.rowsBetween(Window.unboundedPreceding, -1)
    b = b.select(
        "*",
        F.last(F.when(F.col("n_open") > 0, F.struct(
            F.col("path").alias("p"), F.col("last_open").alias("o"), F.col("blk").alias("b"))),
               ignorenulls=True).over(earlier).alias("_carry"),
        F.coalesce(F.sum("n_open").over(earlier), F.lit(0)).alias("before_in_archive"),
        F.min(F.struct("shard", "path")).over(Window.partitionBy("archive")).getField("path").alias("first_path"),
    )
    # One row per archive: a window over it orders archives by their first
    # file and gives each the number of records opened in earlier archives.
    archives = b.groupBy("archive", "first_path").agg(F.sum("n_open").alias("archive_opens"))
    in_order = Window.orderBy("first_path", "archive")
    archives = archives.select(
        "archive",
        F.coalesce(
            F.sum("archive_opens").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("archive_base"),
        F.row_number().over(in_order).cast("long").alias("archive_no"),
    )
    return b.join(archives, "archive").select(
        "path", "blk", "archive", F.col("archive").alias("dest_archive"), "first_open", "n_bytes", "span",
        F.col("_carry.p").alias("carry_path"),
        F.col("_carry.o").alias("carry_pos"),
        F.col("_carry.b").alias("carry_blk"),
        (F.col("archive_base") + F.col("before_in_archive")).alias("opens_before"),
        "archive_base", "archive_no",
    )
