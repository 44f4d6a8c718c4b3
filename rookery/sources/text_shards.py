"""Archives unpacked into text files of bounded size, cut only between games.

A compressed archive can be read by one task only.  Cut into plain text files it can be
parsed by many, each game whole in one file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 960 << 20
# Bytes of text that a task holds at once, beside the archive as delivered.
PIECE_BYTES = 4 << 20
OPENING = b"[Event "
SHARDS = "path string, shard int, pos bigint, bytes bigint, games bigint"


def _texts(path: str, content: pa.Buffer) -> Iterator[bytes]:
    """An archive's text in pieces that end with a line, but for a last line without an end."""
    text = pa.input_stream(content, compression="zstd" if path.endswith(".zst") else None)
    begun = []
    while piece := text.read(PIECE_BYTES):
        end = piece.rfind(b"\n") + 1
        if end:
            yield b"".join([*begun, piece[:end]])
            begun = []
        begun.append(piece[end:])
    if last := b"".join(begun):
        yield last


def _openings(text: bytes) -> Iterator[int]:
    """Where the lines that open a game start."""
    at = 0 if text.startswith(OPENING) else text.find(b"\n" + OPENING) + 1
    while at or text.startswith(OPENING, at):
        yield at
        at = text.find(b"\n" + OPENING, at) + 1
        if not at:
            return


def shard_cuts(path: str, content: pa.Buffer, max_bytes: int) -> list[tuple[int, int, int]]:
    """(first byte, bytes, games) of each shard of an archive, in file order.

    A shard takes the next record as long as it holds at most ``max_bytes`` then; a longer
    record is a shard by itself.  Text before the first game is a record too.
    """
    starts, size = [], 0
    for text in _texts(path, content):
        starts += [size + at for at in _openings(text)]
        size += len(text)
    if not size:
        return []
    games = np.array(starts, np.int64)
    records = np.concatenate([[0], games[games > 0], [size]])
    cuts, at = [], 0
    while at < len(records) - 1:
        following = max(int(np.searchsorted(records, records[at] + max_bytes, side="right")) - 1, at + 1)
        low, high = int(records[at]), int(records[following])
        cuts.append((low, high - low, int(np.searchsorted(games, high) - np.searchsorted(games, low))))
        at = following
    return cuts


def _each_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        for row in range(batch.num_rows):
            content = batch.column("content")[row]
            if content.is_valid:
                yield batch.column("path")[row].as_py(), content.as_buffer()


def _measured(max_bytes: int) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in _each_file(batches):
            rows = [(path, shard, *cut) for shard, cut in enumerate(shard_cuts(path, content, max_bytes))]
            if rows:
                kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                      names=[field.split()[0] for field in SHARDS.split(", ")])

    return measure


def _cut_texts(max_bytes: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in _each_file(batches):
            ends = [low + size for low, size, _ in shard_cuts(path, content, max_bytes)]
            at = shard = 0
            for text in _texts(path, content):
                done = 0
                while done < len(text):
                    high = min(ends[shard] - at, len(text))
                    part = text[done:high]
                    yield pa.record_batch(
                        [pa.array([path]), pa.array([shard], pa.int32()), pa.array([at + done]), pa.array([part])],
                        names=["path", "shard", "pos", "text"])
                    done = high
                    shard += at + high == ends[shard]
                at += len(text)

    return cut


def archive_shards(files: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """The shards that archive files (``path, content``) are cut into, one row each.

    ``pos`` is the offset of the shard's first byte in the file's text, ``games`` its
    number of opening lines.  An empty file has no shards.
    """
    return files.select("path", "content").mapInArrow(_measured(max_bytes), SHARDS)


def write_text_shards(files: DataFrame, out: str, max_bytes: int = MAX_BYTES) -> str:
    """Write each shard as one text file under ``path=<archive's path>/shard=<n>``.

    One task unpacks an archive, and the pieces of its shards are written by many.  A
    shard's bytes are those of the archive; only a last line without a line feed gets one.
    """
    pieces = files.select("path", "content").mapInArrow(
        _cut_texts(max_bytes), "path string, shard int, pos bigint, text binary")
    named = pieces.withColumn("path", F.coalesce("path", F.lit("")))  # columns that can be null are sorted anew
    named = named.withColumn("shard", F.coalesce("shard", F.lit(0)))
    ordered = named.repartition("path", "shard").sortWithinPartitions("path", "shard", "pos")
    # The writer ends every row with a line feed, so the piece's own last one is left out.
    whole = F.when(F.endswith("text", F.lit(b"\n")), F.substring("text", F.lit(1), F.octet_length("text") - 1)).otherwise(F.col("text"))
    ordered.select(whole.cast("string").alias("value"), "path", "shard").write.partitionBy("path", "shard").text(out)
    return out
