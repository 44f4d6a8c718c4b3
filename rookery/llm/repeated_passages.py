"""Passages that documents share, word for word or nearly, by collinear chaining.

Runs of words that both documents sample (seeds) are matched, each with the first
document that has it.  If that one has other words after the seed, the seed is also
matched with the first document that goes on the same way.  Matches that follow one another in both documents form a
chain; gaps cost, so a chain ends where the documents part.  The words of a chain
are then aligned, and the stretches that agree well enough are the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import key_groups, read_table, text_slices, written
from rookery.llm.shingle_arrays import POWERS, mix, shingles, word_hashes

# Words of a seed.  Of every WINDOW runs in a row at least one is a seed, the one
# with the least hash, so equal passages of SEED + WINDOW - 1 words share one.
SEED, WINDOW = 8, 12
# Words between two matches of a chain, at most, and the cost of each.
LARGEST_GAP, GAP_COST = 60, 0.05
# Words of a passage, and per cent of them that must agree.
LEAST_WORDS, LEAST_IDENTITY = 50, 80
# Words from a seed's start on that tell how a text goes on.  An equal passage of
# LEAST_WORDS holds a seed with so many words.
LONG_RUN = LEAST_WORDS - WINDOW + 1
# Bytes of text that are searched for seeds together.
TOGETHER = 1 << 18
# Bytes on either side of a chain within which a passage may end.
MARGIN = 400
# Beyond a chain, the search for more equal words ends this far below the best score.
DROP = 10


def window_minima(values: np.ndarray) -> np.ndarray:
    """The place of the least value of every WINDOW values in a row, the first of equal ones."""
    places, covered = np.arange(len(values)), 1
    while covered < WINDOW:
        step = min(covered, WINDOW - covered)
        later = values[step:]
        less = later < values[: len(later)]
        places = np.where(less, places[step:], places[: len(later)])
        values = np.where(less, later, values[: len(later)])
        covered += step
    return places


def seeds(*texts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash, word number, first byte and long run of each seed, and the number of its text; A-Z count as a-z.

    Texts are hashed together, as most are too short to be worth an array each.
    """
    begins = np.cumsum([0] + [len(text) + 1 for text in texts])[:-1]
    words, starts, _ = word_hashes(b"\n".join(texts).lower())
    if len(words) < SEED:
        return words[:0], starts[:0], starts[:0], starts[:0], starts[:0]
    first = np.searchsorted(starts, begins)
    last = np.append(first[1:], len(words))
    runs = shingles(words, SEED)
    owner = np.repeat(np.arange(len(texts)), last - first)
    # Windows lie within one text; a text with fewer runs is a window of its own.
    minima = window_minima(runs)
    at = minima[np.arange(len(minima)) + SEED + WINDOW - 1 <= last[owner[: len(minima)]]]
    short = np.flatnonzero((last - first >= SEED) & (last - first < SEED + WINDOW - 1))
    alone = [first[i] + runs[first[i] : last[i] - SEED + 1].argmin() for i in short]
    at = np.sort(np.concatenate([at[np.diff(at, prepend=-1) > 0], np.array(alone, at.dtype)]))
    own = owner[at]
    return runs[at], at - first[own], starts[at] - begins[own], long_runs(words, at, last[own]), own


def long_runs(words: np.ndarray, at: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the LONG_RUN words from each place on; 0 where the text ends before."""
    up, down = POWERS(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    ends = np.minimum(at + LONG_RUN, len(words))
    hashes = mix((sums[ends] - sums[at]) * down[at]) >> np.uint64(33)
    return np.where(at + LONG_RUN <= last, hashes + np.uint64(1), np.uint64(0)).astype(np.int64)


class Prefixes:
    """A Fenwick tree: the best (score, match) among all places up to one."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(-1e18, -1)] * (size + 1)

    def put(self, place: int, entry: tuple[float, int]) -> None:
        while place < len(self.best):
            if entry > self.best[place]:
                self.best[place] = entry
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = (-1e18, -1)
        while place:
            found = max(found, self.best[place])
            place &= place - 1
        return found


def chains(matches: list[tuple[int, int]]) -> list[list[int]]:
    """Chains of matches (word here, word there), as lists of their numbers.

    A match continues the chain before it in both texts that is worth most after
    the cost of the gap; every match belongs to one chain.
    """
    order = sorted(range(len(matches)), key=lambda i: (matches[i][0], -matches[i][1]))
    rank = {y: r for r, y in enumerate(sorted({y for _, y in matches}), 1)}
    tree, before, score = Prefixes(len(rank)), {}, {}
    for i in order:
        x, y = matches[i]
        value, j = tree.up_to(rank[y] - 1)
        value -= GAP_COST * (x + y)
        near = j >= 0 and x - matches[j][0] <= LARGEST_GAP and y - matches[j][1] <= LARGEST_GAP
        before[i] = j if near and value > 0 else -1
        score[i] = SEED + (value if before[i] >= 0 else 0)
        tree.put(rank[y], (score[i] + GAP_COST * (x + y), i))
    used, out = set(), []
    for i in sorted(order, key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def common_words(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """The places of a longest common subsequence of two short lists of words."""
    rows = [[0] * (len(b) + 1)]
    for word in a:
        above, row = rows[-1], [0]
        for k, other in enumerate(b):
            row.append(above[k] + 1 if word == other else max(above[k + 1], row[k]))
        rows.append(row)
    i, j, out = len(a), len(b), []
    while i and j:
        if a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            out.append((i, j))
        elif rows[i - 1][j] >= rows[i][j - 1]:
            i -= 1
        else:
            j -= 1
    return out[::-1]


def extend(a: list[bytes], b: list[bytes]) -> list[tuple[int, int, int]]:
    """The runs of equal words at the beginnings of two texts, until the texts part.

    An equal word is worth 1; one that is replaced, added or left out costs 1.  The
    runs end where they are worth most.
    """
    equal = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    # More equal words than others after a difference include two in a row.
    if set(zip(a[equal:], a[equal + 1 :])).isdisjoint(zip(b[equal:], b[equal + 1 :])):
        return [(0, 0, equal)] if equal else []
    best, found, cost = 0, None, 0
    reached: dict = {0: (0, 0, None)}  # by words ahead of b: equal words, words of a, last run
    while reached:
        further: dict = {}
        for ahead, (same, i, run) in reached.items():
            start = i
            while i < len(a) and i - ahead < len(b) and a[i] == b[i - ahead]:
                i += 1
            if i > start:
                same, run = same + i - start, (start, start - ahead, i - start, run)
            if same - cost > best:
                best, found = same - cost, run
            if same - cost <= best - DROP:
                continue
            for k, place in ((ahead, i + 1), (ahead + 1, i + 1), (ahead - 1, i)):
                if place <= len(a) and place - k <= len(b) and (same, place) > further.get(k, (-1,))[:2]:
                    further[k] = (same, place, run)
        reached, cost = further, cost + 1
    runs = []
    while found:
        *run, found = found
        runs.append(tuple(run))
    return runs[::-1]


def align(a: list[bytes], b: list[bytes], anchors: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Align two texts along a chain's matches: the runs of equal words (word here, word there, length).

    The alignment goes on beyond the first and last match, also across differing words.
    """
    i, j = anchors[0]
    runs = [(i - x - n, j - y - n, n) for x, y, n in reversed(extend(a[:i][::-1], b[:j][::-1]))]
    for x, y in anchors:
        if x > i and y > j:
            while x > i and y > j and a[x - 1] == b[y - 1]:
                x, y = x - 1, y - 1
            runs += [(i + k, j + m, 1) for k, m in common_words(a[i:x], b[j:y])]
            i, j = x, y
        start = i
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        if i > start:
            runs.append((start, j - i + start, i - start))
    return runs + [(i + x, j + y, n) for x, y, n in extend(a[i:], b[j:])]


def passages(runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """The best stretches of an alignment that are passages: start and end here, start there, equal words.

    A stretch is worth its equal words less the others.  What lies on either side of
    the best one is searched again.
    """
    if sum(n for _, _, n in runs) * 100 < LEAST_WORDS * LEAST_IDENTITY:
        return
    x, y, n = np.array(runs).T
    before, after = np.cumsum(n) - n, np.cumsum(n)
    parts = [(0, len(runs))]
    while parts:
        first, last = parts.pop()
        best = (0, 0, 0)
        for i in range(first, last):
            if after[last - 1] - before[i] <= best[0]:
                break
            here = (x + n)[i:last] - x[i]
            words = np.maximum(here, (y + n)[i:last] - y[i])
            same = after[i:last] - before[i]
            fits = (here >= LEAST_WORDS) & (100 * same >= LEAST_IDENTITY * words)
            worth = np.where(fits, 2 * same - words, 0)
            k = int(worth.argmax())
            best = max(best, (int(worth[k]), -i, i + k))
        if best[0]:
            i, k = -best[1], best[2]
            yield int(x[i]), int(x[k] + n[k]), int(y[i]), int(after[k] - before[i])
            parts += [(first, i), (k + 1, last)]


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", TOGETHER):
        hashes, words, starts, runs, rows = seeds(*(text or b"" for text in part.column("text").to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), part.column("doc_id").take(pa.array(rows)),
             pa.array(words.astype(np.int64) << 32 | starts.astype(np.int64)), pa.array(runs)],
            names=["seed", "doc_id", "place", "run"],
        )


SPAN = "array<struct<x: bigint, y: bigint>>"


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    low = 2**32 - 1
    for (doc, source), rows in key_groups(batches, 2):
        found = list(zip(rows["place"], rows["source_place"]))
        out = []
        for chain in chains([(x >> 32, y >> 32) for x, y in found]):
            own = [found[i] for i in chain]
            out.append({
                "doc_id": doc, "source_id": source,
                "from": own[0][0] & low, "to": own[-1][0] & low,
                "source_from": own[0][1] & low, "source_to": own[-1][1] & low,
                "word": own[0][0] >> 32, "source_word": own[0][1] >> 32,
                "anchors": [{"x": (x >> 32) - (own[0][0] >> 32), "y": (y >> 32) - (own[0][1] >> 32)} for x, y in own],
            })
        yield pa.RecordBatch.from_pylist(out, schema=CHAIN_TYPE)


CHAIN_TYPE = pa.schema(
    [(name, pa.int64()) for name in
     ("doc_id", "source_id", "from", "to", "source_from", "source_to", "word", "source_word")]
    + [("anchors", pa.list_(pa.struct([("x", pa.int64()), ("y", pa.int64())])))]
)
CHAIN = ", ".join(f"`{name}` bigint" for name in CHAIN_TYPE.names[:-1]) + f", anchors {SPAN}"


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "source_id", "start_word", "end_word", "source_start_word", "n_words", "n_same"]
    for batch in text_slices(batches, "body", 4 << 20):
        out = []
        for r in batch.to_pylist():
            a, b = (r[k].lower().split() for k in ("head", "source_head"))
            heads = len(a), len(b)
            a += r["body"].lower().split()
            b += r["source_body"].lower().split()
            anchors = [(p["x"] + heads[0], p["y"] + heads[1]) for p in r["anchors"]]
            first, source = r["word"] - heads[0], r["source_word"] - heads[1]
            for start, end, source_start, same in passages(align(a, b, anchors)):
                out.append((r["doc_id"], r["source_id"], first + start, first + end, source + source_start, end - start, same))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*out)) or [()] * 7], names=names)


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The passages of 50 words or more that a document shares with an earlier one.

    One row per passage: the document, the first document with these words, where
    the passage starts in each (in words), its length and its agreeing words.  If
    a later document shares more words in a row than the first, it has a row as well.
    Copies of a document share all of it with the first.  Texts that are null or
    shorter have no passages; rows without an id are left out, as nothing could
    name them, and rows that share an id count as one document.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    found = texts.mapInArrow(_seed_rows, "seed bigint, doc_id bigint, place bigint, run bigint")

    def with_first(rows: DataFrame, *keys: str) -> DataFrame:
        # Each row beside the first one with the same keys, if that is in an earlier document.
        # Rows are dealt by key before both uses, so that they are shuffled once.  Saying
        # what is never null keeps both uses the same to Spark.
        rows = rows.where(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, "doc_id"))).repartition(*keys)
        firsts = (
            rows.groupBy(*keys)
            .agg(F.min(F.struct("doc_id", "place", "run")).alias("first"), F.max("doc_id").alias("last"))
            .where("last > first.doc_id")
        )
        return rows.join(firsts, list(keys)).where("doc_id > first.doc_id")

    pair = ["doc_id", F.col("first.doc_id").alias("source_id"), "place", F.col("first.place").alias("source_place")]
    seeded = written(
        spark, with_first(found, "seed").select("seed", "run", F.col("first.run").alias("source_run"), *pair), "matches"
    )
    going_on = seeded.where("run > 0 AND run <> source_run").select("seed", "run", "doc_id", "place")
    columns = ["doc_id", "source_id", "place", "source_place"]
    matches = seeded.select(*columns).union(with_first(going_on, "seed", "run").select(*pair))
    chained = written(
        spark,
        matches.repartition("doc_id", "source_id").sortWithinPartitions("doc_id", "source_id", "place")
        .mapInArrow(_chain_rows, CHAIN),
        "chains",
    )

    def cut(start: str, end: str, prefix: str) -> list[F.Column]:
        # The text before a chain's first match, from a word's start on, and after it.
        head = F.greatest(F.col(start) - MARGIN, F.lit(0)).cast("int")
        text = F.col("text")
        before = F.substring(text, head + 1, (F.col(start) - head).cast("int"))
        after = F.substring(text, (F.col(start) + 1).cast("int"), (F.col(end) - F.col(start) + MARGIN).cast("int"))
        return [before.alias(f"{prefix}head"), after.alias(f"{prefix}body")]

    own = chained.join(texts, "doc_id").select(*chained.columns, *cut("from", "to", ""))
    both = own.join(texts.withColumnRenamed("doc_id", "source_id"), "source_id").select(
        *own.columns, *cut("source_from", "source_to", "source_")
    )
    columns = "doc_id source_id start_word end_word source_start_word n_words n_same".split()
    return both.select(
        "doc_id", "source_id", "word", "source_word", "anchors", "head", "body", "source_head", "source_body"
    ).mapInArrow(_aligned, ", ".join(f"{name} bigint" for name in columns)).distinct()


def repeated_passages_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All passages that documents repeat from earlier ones."""
    return repeated_passages(spark, read_table(spark, sf_dir, "documents"))
