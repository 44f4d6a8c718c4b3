"""Removes every string of 50 bytes that an earlier document holds, by prefix-free parsing.

A rolling hash over short grams names a trigger in every window of 50 bytes: its least
gram.  Neighbouring windows with the same trigger form a phrase.  Trigger and phrase
depend on the text alone, so equal windows have equal triggers wherever they occur.

The parse tells the first document of every distinct phrase.  All windows of a phrase
repeat in its later documents.  In the first one they can repeat only if another phrase
has the same trigger, so just these phrases make up the dictionary whose suffixes are
sorted: equal windows then lie next to each other, and each run of them has a first
document too.  Slices of the corpus parse and sort alone and exchange one record per
distinct phrase or window, so no passage, however often copied, burdens one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import read_table, text_slices, written
from rookery.llm.shingle_arrays import BYTE_VALUES, POWERS, mix

LENGTH = 50  # bytes of a string that may not repeat
GRAM = 24  # bytes of a trigger
SLICE = 4 << 20  # bytes of text in one slice of the corpus, a single document at least
PIECE = 1 << 16  # window starts hashed at once, so that their hashes stay in the processor's cache
BUCKET = 16 << 20  # bytes of text per bucket of the exchanged records
SUFFIXES = 1 << 20  # suffixes sorted at once, those of a single trigger at least
NO_ID = np.iinfo(np.int64).min  # documents without an id come first

LEVEL = 6  # of compression, as texts are stored once and shuffled twice

SLICES = "slice bigint, ids array<bigint>, ends array<bigint>, packed binary"
# The parse of a slice: phrases that repeat as a whole, those to look into, and rows that
# ask, one per bucket, for the first document of their windows.
PARSED = "slice bigint, bucket bigint, keys binary, docs binary, whole binary, open binary"
KEPT = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of many documents as one compressed row."""
    own = TaskContext.get().partitionId() << 32
    for part in text_slices(batches, "text", SLICE):
        texts = part.column("text").to_pylist()
        ends = np.cumsum([len(text) for text in texts])
        yield pa.record_batch(
            [pa.array([own]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([ends.tolist()]),
             pa.array([pa.Codec("zstd", LEVEL).compress(b"".join(texts), asbytes=True)])],
            names=["slice", "ids", "ends", "packed"],
        )
        own += 1


def _pack(values: np.ndarray) -> bytes:
    """An array of numbers as compressed bytes, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


@dataclass
class Phrases:
    """Phrases of a text: their first window, number of windows, trigger and digest."""

    start: np.ndarray
    size: np.ndarray
    trigger: np.ndarray
    digest: np.ndarray

    def where(self, chosen: np.ndarray) -> Phrases:
        return Phrases(self.start[chosen], self.size[chosen], self.trigger[chosen], self.digest[chosen])


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - width + step], values[width - step :])


def _piece_phrases(raw: np.ndarray, inside: np.ndarray) -> Phrases:
    up, down = POWERS(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    values = BYTE_VALUES[raw]
    values *= up[: len(raw)]
    np.cumsum(values, out=sums[1:])
    grams = sums[GRAM:] - sums[:-GRAM]
    grams *= down[: len(grams)]
    trigger = _least_of(grams, LENGTH - GRAM + 1)
    same = np.concatenate([[False], (trigger[1:] == trigger[:-1]) & inside[1:] & inside[:-1], [False]])
    start = np.flatnonzero(inside & ~same[:-1])
    size = np.flatnonzero(inside & ~same[1:]) - start + 1
    text = mix((sums[start + size + LENGTH - 1] - sums[start]) * down[start])
    return Phrases(start, size, trigger[start], mix(text + size.astype(np.uint64)))


def phrases(raw: np.ndarray, ends: np.ndarray) -> Phrases:
    """The phrases of all windows that lie in one document each."""
    found = []
    for begin in range(0, max(len(raw) - LENGTH + 1, 1), PIECE):
        piece = raw[begin : begin + PIECE + LENGTH - 1]
        n = len(piece) - LENGTH + 1
        if n < 1:
            continue
        # Windows that start less than 50 bytes before a document's end run into the next one.
        crossed = np.zeros(n + 1, np.int64)
        near = ends[(ends > begin) & (ends < begin + n + LENGTH - 1)] - begin
        np.add.at(crossed, np.clip(near - LENGTH + 1, 0, n), 1)
        np.add.at(crossed, np.clip(near, 0, n), -1)
        part = _piece_phrases(piece, np.cumsum(crossed[:-1]) == 0)
        part.start += begin
        found.append(part)
    if not found:
        return Phrases(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64)))
    return Phrases(*(np.concatenate([getattr(p, name) for p in found]) for name in ("start", "size", "trigger", "digest")))


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places from each ``start`` on, ``size`` of them."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Slice:
    """One slice of the corpus: its texts and their documents."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.order = np.array([NO_ID if x is None else x for x in self.ids], np.int64)
        self.ends = np.array(row["ends"], np.int64)
        self.raw = np.frombuffer(pa.decompress(row["packed"], int(self.ends[-1]), "zstd"), np.uint8)

    def documents_of(self, start: np.ndarray) -> np.ndarray:
        return self.order[np.searchsorted(self.ends, start, side="right")]


class Parse:
    """The phrases of a slice, and its distinct ones by bucket with their first documents."""

    def __init__(self, own: Slice, buckets: int):
        self.phrases = phrases(own.raw, own.ends)
        self.doc = own.documents_of(self.phrases.start)
        named = mix(self.phrases.trigger)
        # A key tells trigger and phrase by 32 bits each; its bucket knows more bits of the trigger.
        keys = named & np.uint64(0xFFFFFFFF00000000) | self.phrases.digest >> np.uint64(32)
        bucket = _bucket(named, buckets)
        order = np.argsort(keys, kind="stable")
        order = order[np.argsort(bucket[order], kind="stable")]
        new = _changes(keys[order], bucket[order])
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        begins = np.flatnonzero(new)
        self.keys, self.bucket = keys[order][begins], bucket[order][begins]
        self.first = np.minimum.reduceat(self.doc[order], begins) if len(begins) else self.doc

    def asked(self) -> Iterator[tuple[int, slice]]:
        """Each bucket with its part of the distinct phrases."""
        cuts = [*np.flatnonzero(_changes(self.bucket)).tolist(), len(self.bucket)]
        for low, high in zip(cuts, cuts[1:]):
            yield int(self.bucket[low]), slice(low, high)

    def settled(self, answers: list[dict]) -> tuple[Phrases, Phrases]:
        """The phrases that repeat as a whole, and those whose windows may repeat alone."""
        codes = {x["bucket"]: x["codes"] for x in answers}
        known = np.concatenate([np.zeros(0, np.uint8), *(_unpack(codes[bucket], np.uint8) for bucket, _ in self.asked())])
        whole = (known[self.entry] == EARLIER) | (self.doc > self.first[self.entry])
        return self.phrases.where(whole), self.phrases.where(~whole & (known[self.entry] == RIVALS))


# What the corpus says of a slice's phrase: an earlier document has it, or others share its trigger.
EARLIER, RIVALS = 2, 1


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.uint32)


def _changes(*sorted_: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(sorted_[0]), bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in sorted_])
    return new


def sorted_windows(own: Slice, words: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct windows of the dictionary in the order of its sorted suffixes.

    Returns their digests, their first documents and the number of every window of
    ``words``, which are sorted by trigger: suffixes are sorted for some triggers at a time.
    """
    begins = np.concatenate([[0], np.cumsum(words.size)])
    doc = own.documents_of(words.start)
    number = np.empty(begins[-1], np.int64)
    keys, docs, known = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for low, high in _trigger_ranges(words.trigger, begins):
        windows = np.lib.stride_tricks.sliding_window_view(own.raw, LENGTH)
        suffixes = np.zeros((begins[high] - begins[low], -(-LENGTH // 8) * 8), np.uint8)
        suffixes[:, :LENGTH] = windows[_spread(words.start[low:high], words.size[low:high])]
        order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
        text = suffixes.view(np.uint64)[order]
        new = _changes(*text.T)
        number[begins[low] + order] = known + np.cumsum(new) - 1
        docs.append(np.minimum.reduceat(np.repeat(doc[low:high], words.size[low:high])[order], np.flatnonzero(new)))
        key = np.zeros(int(new.sum()), np.uint64)
        for column in text[new].T:
            key = mix(key * np.uint64(3) + column + np.uint64(1))
        keys.append(key)
        known += len(key)
    return np.concatenate(keys), np.concatenate(docs), number


def _trigger_ranges(trigger: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut phrases between triggers into parts of about ``SUFFIXES`` windows."""
    cuts = [*np.flatnonzero(_changes(trigger)).tolist(), len(trigger)]
    low = 0
    for cut, following in zip(cuts[1:], [*cuts[2:], None]):
        if following is None or begins[following] - begins[low] > SUFFIXES:
            yield low, cut
            low = cut


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys of each bucket, in the order of the keys."""
    order = np.argsort(keys, kind="stable")
    bucket = _bucket(keys[order], buckets)
    by_bucket = np.argsort(bucket, kind="stable")
    order, bucket = order[by_bucket], bucket[by_bucket]
    cuts = [*np.flatnonzero(_changes(bucket)).tolist(), len(bucket)]
    for low, high in zip(cuts, cuts[1:]):
        yield int(bucket[low]), order[low:high]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def _asked_phrases(buckets: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = Parse(Slice(row), buckets)
            rows = [(b, row["slice"], _pack(own.keys[at]), _pack(own.first[at])) for b, at in own.asked()]
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=["bucket", "slice", "keys", "docs"])

    return ask


def _first_of(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The keys of a bucket's rows, their documents, the first document of each key, and where rows end."""
    keys = [_unpack(x, np.uint64) for x in asked.column("keys").to_pylist()]
    docs = np.concatenate([_unpack(x, np.int64) for x in asked.column("docs").to_pylist()])
    ends = np.cumsum([len(x) for x in keys]).tolist()
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    new = _changes(keys[order])
    first = np.empty(len(docs), np.int64)
    first[order] = np.minimum.reduceat(docs[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return keys, docs, first, ends


def _phrase_answers(asked: pa.Table) -> pa.Table:
    """What the corpus says of each phrase that the slices ask for in one bucket."""
    keys, docs, first, ends = _first_of(asked)
    distinct = np.unique(keys) >> np.uint64(32)
    names, counts = np.unique(distinct, return_counts=True)
    rivals = counts[np.searchsorted(names, keys >> np.uint64(32))] > 1
    codes = np.where(first < docs, EARLIER, np.where(rivals, RIVALS, 0)).astype(np.uint8)
    packed = [_pack(codes[low:high]) for low, high in zip([0, *ends], ends)]
    return pa.table({"slice": asked.column("slice"), "bucket": asked.column("bucket"), "codes": packed})


def _parsed(buckets: int) -> Callable:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = Slice(row)
            whole, words = Parse(own, buckets).settled(row["answers"] or [])
            words = words.where(np.argsort(words.trigger, kind="stable"))
            keys, docs, _ = sorted_windows(own, words)
            runs = np.concatenate([whole.start, whole.size])
            opened = np.concatenate([words.start, words.size, words.trigger.view(np.int64)])
            rows = [(row["slice"], None, None, None, _pack(runs), _pack(opened))]
            rows += [(row["slice"], b, _pack(keys[at]), _pack(docs[at]), None, None) for b, at in _dealt(keys, buckets)]
            kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
            yield pa.record_batch(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                names=["slice", "bucket", "keys", "docs", "whole", "open"])

    return parse


def _window_answers(asked: pa.Table) -> pa.Table:
    """For the windows of each slice that an earlier document of another one has: which."""
    _, docs, first, ends = _first_of(asked)
    out = []
    for name, bucket, low, high in zip(asked.column("slice").to_pylist(), asked.column("bucket").to_pylist(), [0, *ends], ends):
        earlier = np.flatnonzero(first[low:high] < docs[low:high])
        if len(earlier):
            out.append((name, bucket, _pack(earlier), _pack(first[low:high][earlier])))
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out) if out else [[]] * 4, kinds)],
                    names=["slice", "bucket", "at", "docs"])


def covered_bytes(own: Slice, whole: np.ndarray, opened: np.ndarray, answers: list[dict], buckets: int) -> np.ndarray:
    """Which bytes of a slice lie in a window that a document before their own has."""
    start, size = whole.reshape(2, -1)
    words = Phrases(*opened.reshape(3, -1), np.zeros(0, np.uint64))
    keys, first, number = sorted_windows(own, words)
    known = {x["bucket"]: x for x in answers}
    for bucket, at in _dealt(keys, buckets) if known else ():
        if bucket in known:
            first[at[_unpack(known[bucket]["at"], np.int64)]] = _unpack(known[bucket]["docs"], np.int64)
    repeats = first[number] < np.repeat(own.documents_of(words.start), words.size)
    alone = _spread(words.start, words.size)[repeats]
    change = np.zeros(len(own.raw) + 1, np.int32)
    np.add.at(change, np.concatenate([start, alone]), 1)
    np.add.at(change, np.concatenate([start + size - 1, alone]) + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def _without_repeats(buckets: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = Slice(row)
            whole, opened = (_unpack(row[name], np.int64) for name in ("whole", "open"))
            yield _kept_texts(own, covered_bytes(own, whole, opened, row["windows"] or [], buckets))

    return remove


def _kept_texts(own: Slice, covered: np.ndarray) -> pa.RecordBatch:
    begins = np.concatenate([[0], own.ends[:-1]])
    left = np.concatenate([[0], np.cumsum(~covered)])
    kept = own.raw[~covered]
    # A removed run ends where its document does, even if the next one starts with another.
    edge = np.zeros(len(covered) + 1, bool)
    edge[begins] = edge[-1] = True
    change = np.concatenate([[True], covered[1:] != covered[:-1], [True]])[: len(edge)] | edge
    cuts = np.flatnonzero(change)
    runs = np.flatnonzero(covered[cuts[:-1]])
    starts, ends = cuts[runs], cuts[runs + 1]
    of = np.searchsorted(own.ends, starts, side="right")
    offsets = np.searchsorted(of, np.arange(len(own.ids) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(starts - begins[of]), pa.array(ends - begins[of])], ["start", "end"])
    texts = [kept[left[a] : left[b]].tobytes() for a, b in zip(begins, own.ends)]
    return pa.record_batch(
        [pa.array(own.ids, pa.int64()), pa.array(own.ends - begins), pa.array(texts, pa.binary()),
         pa.ListArray.from_arrays(pa.array(offsets), spans)],
        names=["doc_id", "n_bytes", "kept", "removed"],
    )


def without_repeated_strings(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document without the bytes of any 50-byte string that an earlier one holds.

    Earlier means a smaller ``doc_id``; documents without one come first.  Strings are
    judged on the texts as given and never cross documents, so rows that share an id
    take nothing from each other.  Returns ``doc_id``, ``n_bytes`` of the whole text,
    the bytes ``kept`` (UTF-8, but a cut can fall inside a character) and the spans
    ``removed``.  A null text counts as empty; every row gives one.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    slices = written(spark, rows.mapInArrow(_packed, SLICES), "text-slices")
    size = slices.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    buckets = 8 + size // BUCKET

    asked = slices.mapInArrow(_asked_phrases(buckets), "bucket bigint, slice bigint, keys binary, docs binary")
    told = asked.groupBy("bucket").applyInArrow(_phrase_answers, "slice bigint, bucket bigint, codes binary")
    answers = told.groupBy("slice").agg(F.collect_list(F.struct("bucket", "codes")).alias("answers"))
    parsed = written(spark, slices.join(answers, "slice", "left").mapInArrow(_parsed(buckets), PARSED), "parsed-slices")

    asked = parsed.where("bucket IS NOT NULL").select("bucket", "slice", "keys", "docs")
    told = asked.groupBy("bucket").applyInArrow(_window_answers, "slice bigint, bucket bigint, at binary, docs binary")
    windows = told.groupBy("slice").agg(F.collect_list(F.struct("bucket", "at", "docs")).alias("windows"))
    found = parsed.where("bucket IS NULL").select("slice", "whole", "open").join(windows, "slice", "left")
    return slices.join(found, "slice").mapInArrow(_without_repeats(buckets), KEPT)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all documents, as sizes and digests."""
    found = without_repeated_strings(spark, read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
