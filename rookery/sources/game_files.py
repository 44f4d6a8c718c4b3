"""PGN text files read game by game, so that parsing them shuffles no movetext.

Spark's text source cuts a file at its ``[Event `` lines instead of at line feeds, so a
game arrives as one row in whatever split of the file it starts.  Only text at the edge
of a file can belong to a game in another one: a shard's last game may go on in the next
shard.  Those few pieces are shuffled and put together; all other games stay where they
were read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions import pgn
from rookery.session import run_dir
from rookery.sources.archives import file_path

OPENING = "[Event "
SEPARATOR = "\n" + OPENING
PIECES = "file string, modified timestamp, split bigint, at bigint, no bigint, opens boolean, record string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each record its byte offset and number in its split, and its opening back.

    The source takes the separator off every record but the first of a file.
    """
    own, at, no = None, 0, 0
    for batch in batches:
        files, splits = batch.column("file"), batch.column("split")
        # Rows of a split come together and in file order.
        marks = list(zip(pc.run_end_encode(files).run_ends.to_pylist(), range(batch.num_rows)))
        cuts = sorted({end for end, _ in marks} | set(pc.run_end_encode(splits).run_ends.to_pylist()))
        for low, high in zip([0, *cuts], cuts):
            part = batch.slice(low, high - low)
            name = (files[low].as_py(), splits[low].as_py())
            if name != own:
                own, at, no = name, 0, 0
            first = no == 0 and name[1] == 0
            values = part.column("record")
            bare = np.full(len(values), True)
            bare[0] = not first
            opens = bare.copy()
            opens[0] |= first and values[0].as_py().startswith(OPENING)
            # A record's bytes with the line feed before the next one.
            sizes = pc.binary_length(values).to_numpy(zero_copy_only=False) + 1 + len(OPENING) * bare
            ends = at + np.cumsum(sizes, dtype=np.int64)
            texts = pc.if_else(pa.array(bare), pc.binary_join_element_wise(OPENING, values, ""), values)
            yield pa.record_batch(
                [part.column("file"), part.column("modified"), part.column("split"), pa.array(ends - sizes),
                 pa.array(no + np.arange(len(values))), pa.array(opens), texts],
                names=[field.split()[0] for field in PIECES.split(", ")],
            )
            at, no = int(ends[-1]), no + len(values)


def _joined(edges: DataFrame) -> DataFrame:
    """Whole games from the pieces at the edges of an archive's files, in the order of its shards."""
    order = Window.partitionBy("archive").orderBy("shard", "pos")
    game = F.sum(F.col("opens").cast("int")).over(order)
    parts = F.array_sort(F.collect_list(F.struct("shard", "pos", "record", "path", "modified", "GameID")))
    games = edges.withColumn("game", game).where("game > 0").groupBy("archive", "game").agg(parts.alias("parts"))
    # A file that ends in the middle of a line still ends that line.
    text = F.array_join(F.transform("parts", lambda p: F.regexp_replace(p["record"], r"\n\z", "")), "\n")
    return games.select("parts.path", "parts.modified", "parts.pos", "parts.GameID", text.alias("record")).select(
        *(F.element_at(x, 1).alias(x) for x in ("path", "modified", "pos", "GameID")), "record")


def read_game_records(spark: SparkSession, paths: str | list[str], relative_to: str | None = None) -> DataFrame:
    """The games of PGN text files, plain or zstd: ``path, modified, pos, GameID, record``.

    ``record`` is the game's text from its Event line to the next one, ``pos`` its byte
    offset in the file and ``GameID`` its number over all files.  Shards of an archive
    are read as one text.  Text before an archive's first game is left out.

    Files are read twice: first for the size of each split, which gives the offset and
    number that its first game has, then for the games.  That table has one small row
    per split, so Spark normally broadcasts it.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", SEPARATOR)
    source = reader.text(paths).select(
        file_path(F.col("_metadata.file_path"), relative_to).alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("record"),
    )
    # The size of a split is told by its records; only the first of a file has its opening still.
    own = F.octet_length("record") + len(SEPARATOR)
    sizes = source.groupBy("file", "split").agg(F.sum(own).alias("bytes"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file").orderBy(F.desc("split")).rowsBetween(Window.unboundedPreceding, -1)
    in_files = sizes.select(
        "file", "split", "n", (F.coalesce(F.sum("bytes").over(before), F.lit(0)) - F.when(F.col("split") > 0, len(OPENING)).otherwise(0)).alias("base"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"), F.count(F.lit(1)).over(earlier).alias("n_after"),
    )
    table = run_dir(spark, "file-splits")
    in_files.write.parquet(table)
    splits = spark.read.schema(in_files.schema).parquet(table)
    files = splits.groupBy("file").agg(F.sum("n").alias("n_file"))
    numbers = files.select("file", (F.sum("n_file").over(Window.orderBy("file")) - F.col("n_file")).alias("n_files_before"))
    splits = splits.join(numbers, "file").select(
        "file", "split", "base", (F.col("n_files_before") + F.col("n_before") + 1).alias("first_id"),
        F.when(F.col("n_after") == 0, F.col("n") - 1).alias("last_no"),
    )
    pieces = source.mapInArrow(_pieces, PIECES).join(splits, ["file", "split"])
    placed = pieces.select(
        F.col("file").alias("path"), "modified", (F.col("base") + F.col("at")).alias("pos"),
        (F.col("first_id") + F.col("no")).alias("GameID"), "record", "opens",
        (F.coalesce(F.col("no") == F.col("last_no"), F.lit(False)) | ~F.col("opens")).alias("edge"),
    )
    columns = ["path", "modified", "pos", "GameID", "record"]
    shard = F.col("path").rlike(pgn.SHARD_NAME)
    edges = placed.where(F.col("edge") & shard).select(
        pgn.archive_of(F.col("path")).alias("archive"), pgn.shard_of(F.col("path")).alias("shard"), "opens", *columns)
    whole = placed.where(F.col("opens") & ~(F.col("edge") & shard))
    return whole.select(*columns).unionByName(_joined(edges).select(*columns))


def games_from_records(records: DataFrame) -> DataFrame:
    """Parse each record where it is: one row per complete game, as from single lines."""
    cut = records.select("path", "pos", "GameID", F.split("record", "\n").alias("lines"))
    complete = cut.where(F.exists("lines", pgn.is_result_line)).withColumn("keys", F.transform("lines", pgn.field_key))

    def field(name: str) -> Column:
        return pgn.tag_value(F.get("lines", (F.array_position("keys", name) - 1).cast("int")))

    return complete.select(
        "path", "pos", pgn.month_of(F.col("path")).alias("Month"), "GameID", *(field(x).alias(x) for x in schemas.GAME_FIELDS))


def parse_game_files(spark: SparkSession, paths: str | list[str], relative_to: str | None = None) -> DataFrame:
    """Complete games straight from PGN text files."""
    return games_from_records(read_game_records(spark, paths, relative_to)).select(*schemas.PARSED_COLUMNS)
