"""Raw PGN text files (plain or zstd-compressed) as a table of lines.

Spark's text source reads each file split by split; a compressed ``.zst``
file cannot be split, so it is read by one task.  Each line gets its byte
offset from a running sum of line lengths inside its split (one window per
split, bounded by the split size), and the split's start offset is kept as
``blk``, the block the framing step works on.  Parsing such lines therefore
needs no further shuffle of the text.

Reading a large compressed archive once and writing it with
:func:`write_line_table` gives splittable Parquet, so later parses of the
same month spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery import schemas
from rookery.functions import pgn

# Bytes of a file's text cut into lines at once.
PIECE_BYTES = 4 << 20
# A record longer than this is reported as long.
LONG_RECORD_BYTES = 64 << 10
# The line table and each line's length in its file.
FILE_LINES = T.StructType([*schemas.PGN_LINES.fields, T.StructField("n_bytes", T.LongType())])


def read_pgn_text(spark: SparkSession, paths: str | list[str], relative_to: str | None = None,
                  recursive: bool = True) -> DataFrame:
    """Lines of PGN text files: ``path, modified, pos, line, blk``.

    ``path`` is the file's URI, or its part below ``relative_to`` when given
    (so ``<root>/raw/2024-07/x.pgn`` becomes ``raw/2024-07/x.pgn``).
    ``modified`` is the file's modification time, its arrival.
    """
    if isinstance(paths, str):
        paths = [paths]
    # Only a line feed ends a line, so that offsets stay true in texts with carriage returns.
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    return lines_from_text(reader.text(paths).select("value", "_metadata"), relative_to)


def file_path(uri: Column, relative_to: str | None = None) -> Column:
    """A file's decoded path from its URI (a space is %20 there), or its part below a folder."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    if relative_to is None:
        return path
    prefix = relative_to.rstrip("/") + "/"
    return F.when(path.contains(prefix), F.substring_index(path, prefix, -1)).otherwise(path)


def lines_from_text(text: DataFrame, relative_to: str | None = None) -> DataFrame:
    """Turn text-source rows (``value`` and the ``_metadata`` column) into
    lines with file, arrival, byte offset and split."""
    raw = text.select(
        file_path(F.col("_metadata.file_path"), relative_to).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("blk"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    # Within one split, lines come in file order and their ids increase.
    in_split = Window.partitionBy("path", "blk").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.octet_length("line") + 1).over(in_split), F.lit(0))
    return raw.select("path", "modified", (F.col("blk") + before).alias("pos"), "line", "blk")


def _whole_lines(content: pa.NativeFile) -> Iterator[list[bytes]]:
    """The lines of a text, each with its line feed, many at a time."""
    begun = []
    while piece := content.read(PIECE_BYTES):
        end = piece.rfind(b"\n") + 1
        if end:
            yield [line + b"\n" for line in b"".join([*begun, piece[: end - 1]]).split(b"\n")]
            begun = []
        begun.append(piece[end:])
    if last := b"".join(begun):
        yield [last]


def _file_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of whole files; a compressed file is decompressed piece by piece."""
    for batch in batches:
        for row in range(batch.num_rows):
            path, modified = (batch.column(name).slice(row, 1) for name in ("path", "modified"))
            packed = "zstd" if path[0].as_py().endswith(".zst") else None
            start = 0
            for lines in _whole_lines(pa.input_stream(batch.column("content")[row].as_buffer(), compression=packed)):
                sizes = np.array([len(line) for line in lines], np.int64)
                ends = start + np.cumsum(sizes)
                same = pa.array(np.zeros(len(lines), np.int32))
                texts = pa.array([line.removesuffix(b"\n").decode("utf-8", "replace") for line in lines], pa.string())
                yield pa.record_batch(
                    [path.take(same), modified.take(same), pa.array(ends - sizes), texts, pa.array(sizes)],
                    names=FILE_LINES.fieldNames(),
                )
                start = int(ends[-1])


def lines_of_files(files: DataFrame) -> DataFrame:
    """The lines of whole PGN files: ``path, modified, pos, line, n_bytes``.

    ``files`` has ``path``, ``modified`` and ``content`` (the file's bytes, compressed
    with zstd if the path ends in ``.zst``), such as Spark's ``binaryFile`` source gives.
    ``pos`` is the line's byte offset in the uncompressed text, and ``n_bytes`` its
    length there with its line feed.  A damaged compressed
    file fails the job.  Files of 2 GB or more need :func:`read_pgn_text`.
    """
    return files.select("path", "modified", "content").mapInArrow(_file_lines, FILE_LINES)


def long_records(lines: DataFrame, block_bytes: int = LONG_RECORD_BYTES) -> DataFrame:
    """Game records longer than ``block_bytes`` in their file: ``path, pos, bytes``.

    A record that long is the last to open in its block of the file, and ends where
    the next block with an opening line has its first, or with the file.  So only one
    small row per block is shuffled.  Shards are not joined.
    """
    opens = F.when(pgn.is_event_line(F.col("line")), F.col("pos"))
    blocks = lines.groupBy("path", F.expr(f"pos div {int(block_bytes)}").alias("blk")).agg(
        F.min(opens).alias("first"), F.max(opens).alias("last"), F.max(F.col("pos") + F.col("n_bytes")).alias("end"))
    later = Window.partitionBy("path").orderBy(F.desc("blk")).rowsBetween(Window.unboundedPreceding, -1)
    file_end = F.max("end").over(later.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until = F.coalesce(F.min("first").over(later), file_end)
    return blocks.select("path", F.col("last").alias("pos"), (until - F.col("last")).alias("bytes")).where(
        F.col("bytes") > block_bytes)


def write_line_table(lines: DataFrame, out: str, max_records_per_file: int = 5_000_000) -> str:
    """Write lines as the Parquet line table (``pgn_lines`` schema), sorted by
    file and offset inside each output file."""
    table = lines.select(*schemas.PGN_LINES.fieldNames())
    (table.sortWithinPartitions("path", "pos").write.mode("errorifexists")
     .option("maxRecordsPerFile", max_records_per_file).parquet(out))
    return out


def write_shards(records: DataFrame, out: str) -> str:
    """Write whole game records (archive, shard, path, pos, record) as PGN text, one
    file per shard under ``archive=<archive path>/shard=<n>``, in archive order.

    Folders carry the archive's whole path, so equal file names in two months stay
    apart.  Rows are sorted by the folder columns first: Spark then writes them as
    they come, and would otherwise sort them anew by folder alone.
    """
    named = records.withColumn("archive", F.coalesce("archive", F.lit("")))  # a column that can be null is sorted anew
    ordered = named.repartition("archive", "shard").sortWithinPartitions("archive", "shard", "path", "pos")
    ordered.select(F.concat("record", F.lit("\n")).alias("value"), "archive", "shard").write.partitionBy(
        "archive", "shard"
    ).text(out)
    return out
