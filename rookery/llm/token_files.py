"""Token ids in raw binary files, with an index that finds a document in constant time.

Each shard is two files.  ``<name>.ids`` holds the ids of its documents one after
another, as little-endian unsigned integers of 16 bits, or of 32 if the vocabulary
needs them.  ``<name>.index`` holds a minimal perfect hash of the document keys: a key leads to a slot of its own, and
the slot stores the key's fingerprint and where its ids start and end.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.bpe import encoder, tokenizer_file
from rookery.llm.common import read_table, text_slices, written
from rookery.session import run_dir

END_ID = 1


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of 64-bit keys, another one for each seed."""
    h = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Sends n distinct keys to the slots 0 to n - 1.

    Each level is a row of bits, twice as many as keys are left.  A key that is
    alone at its bit sets it; the others go on to the next level.  A key's slot is
    the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits, dtype=np.int64) for bits in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, rest = [], keys
        while len(rest):
            at = mixed(rest, len(levels)) % np.uint64(2 * len(rest))
            bits = np.bincount(at.astype(np.int64), minlength=2 * len(rest)) == 1
            levels.append(bits)
            rest = rest[~bits[at.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some of the keys that are not in the set."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = (mixed(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            out[left[hit]] = self.before[level] + self.ranks[level][at[hit]] - 1
            left = left[~hit]
        return out


def _files(folder: str):
    """The file system of a folder's URI, and the folder's path in it."""
    from pyarrow.fs import FileSystem

    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return FileSystem.from_uri(folder)


def save_index(keys: np.ndarray, ends: np.ndarray, nulls: int, width: int) -> bytes:
    """The index of a shard whose rows have these keys, null keys first, and end at ``ends``.

    ``width`` is the size of an id in bytes.  Rows with an equal key lie side by side; the key's slot covers all of them.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.uint64) if len(ends) else ends.astype(np.uint64)
    own, first, n = np.unique(keys[nulls:], return_index=True, return_counts=True)
    own = own.astype(np.int64).view(np.uint64)
    hashed = PerfectHash.of(own)
    slots = hashed.slots(own)
    table = np.zeros(len(own), [("print", "<u4"), ("row", "<u4"), ("rows", "<u4")])
    table["print"][slots] = mixed(own, 99) >> np.uint64(32)
    table["row"][slots], table["rows"][slots] = first + nulls, n
    out = io.BytesIO()
    bits = {f"level{i}": np.packbits(x) for i, x in enumerate(hashed.levels)}
    np.savez(
        out, keys=keys, nulls=nulls, width=width, starts=starts, ends=ends.astype(np.uint64), table=table,
        sizes=np.array([len(x) for x in hashed.levels], np.int64), **bits,
    )
    return out.getvalue()


class Shard:
    """Reads the ids of documents from one shard by key."""

    def __init__(self, folder: str, name: str):
        files, path = _files(folder)
        with files.open_input_stream(f"{path}/{name}.index") as f:
            index = np.load(io.BytesIO(f.read()))
        self.keys, self.nulls, self.table = index["keys"], int(index["nulls"]), index["table"]
        self.starts, self.ends = index["starts"].astype(np.int64), index["ends"].astype(np.int64)
        self.hash = PerfectHash(
            [np.unpackbits(index[f"level{i}"], count=n).astype(bool) for i, n in enumerate(index["sizes"])]
        )
        self.type = np.dtype(f"<u{int(index['width'])}")
        self.payload = files.open_input_file(f"{path}/{name}.ids")

    def find(self, keys: np.ndarray) -> list[range]:
        """The rows of each key; none for a key that the shard does not hold."""
        own = keys.astype(np.int64).view(np.uint64)
        slots = self.hash.slots(own)
        held = slots >= 0
        held[held] = self.table["print"][slots[held]] == mixed(own[held], 99) >> np.uint64(32)
        entries = self.table[slots] if len(self.table) else self.table
        return [
            range(int(entries["row"][i]), int(entries["row"][i]) + int(entries["rows"][i])) if ok else range(0)
            for i, ok in enumerate(held)
        ]

    def ids(self, row: int) -> np.ndarray:
        """The ids of one row."""
        start, end = int(self.starts[row]), int(self.ends[row])
        raw = self.payload.read_at((end - start) * self.type.itemsize, start * self.type.itemsize)
        return np.frombuffer(raw, self.type)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards in ascending order of doc_id.

    Returns the catalogue, one row per shard, which has to be stored: it names the
    files of the tasks that counted, and those of repeated tasks stay unnamed.
    Null keys come first, repeated keys side by side, and a null text is empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        width = 2 if max(len(own.tokens) - 1, end_id) < 2**16 else 4
        files, path = _files(folder)
        files.create_dir(path, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        keys, lengths, nulls = [], [], 0
        with files.open_output_stream(f"{path}/{name}.ids") as out:
            for part in text_slices(batches, "text"):
                ids = [own.encode(x or b"") + end for x in part.column("text").to_pylist()]
                out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
                nulls += part.column("doc_id").null_count
                keys.append(part.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
                lengths += [len(x) // 4 for x in ids]
        ends = np.cumsum(lengths, dtype=np.int64)
        all_keys = np.concatenate(keys) if keys else np.array([], np.int64)
        with files.open_output_stream(f"{path}/{name}.index") as out:
            out.write(save_index(all_keys, ends, nulls, width))
        yield pa.RecordBatch.from_pydict(
            {"shard": [name], "part": [int(name[:6])], "n_docs": [len(all_keys)], "n_tokens": [sum(lengths)]}
        )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "shard string, part bigint, n_docs bigint, n_tokens bigint")


def read_token_files(catalogue: DataFrame, folder: str) -> DataFrame:
    """Every document of the shards: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it.  Each key is looked up
    through its shard's index, and its ids are read from the file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column("shard").to_pylist(), batch.column("before").to_pylist()):
                shard = Shard(folder, name)
                rows = list(range(shard.nulls))
                for found in shard.find(np.unique(shard.keys[shard.nulls :])):
                    rows += found
                at = np.array(rows, np.int64)
                keys = pa.array(shard.keys[at], pa.int64(), mask=at < shard.nulls)
                sums = [zlib.crc32(shard.ids(row).astype("<u4").tobytes()) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(shard.starts[at] + before), pa.array(shard.ends[at] - shard.starts[at]),
                     pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    before = F.expr("sum(n_tokens) OVER (ORDER BY part) - n_tokens").alias("before")
    shards = catalogue.select("shard", before)  # a few numbers for each file
    return shards.repartition(max(1, catalogue.count()), "shard").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token id files, and read each of them back by its key."""
    folder = run_dir(spark, "token-files")
    docs = read_table(spark, sf_dir, "documents")
    catalogue = written(spark, write_token_files(docs, folder, tokenizer_file()), "token-catalogue")
    return read_token_files(catalogue, folder)
