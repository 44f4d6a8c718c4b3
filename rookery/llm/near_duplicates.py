"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's sketch is the smallest hashes of its shingles.  Documents
that retain the same two values in a row meet in an inverted list.  In a list, the
sketch of the union of two documents estimates their similarity, and each document
joins the leaders it resembles.  Similar documents have a leader in common, since
one minus the similarity is a distance.  Among documents that leaders connect, the
full sets of shingles decide which are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import key_groups, read_table, text_slices, written
from rookery.llm.components import components
from rookery.llm.shingle_arrays import mix, shingles, word_hashes

# Values of a sketch, and how many of them open inverted lists from a threshold (in
# per cent) on.  Documents at the threshold fail to meet in a list about three times
# in a million.
SKETCH = 64
LISTED = {85: 16, 80: 20}
# A document becomes a leader unless one resembles it by LEADER; it joins every
# leader that it resembles by the threshold less SLACK.  At a threshold of 0.85,
# documents have a distance of 0.15 at most, so a common leader lies within
# 0.3 + 0.15 of both; the rest of SLACK is left to the estimate's error.
LEADER, SLACK = 0.7, 0.45
# Documents of a connected group that are compared in one task; larger groups are
# dealt out as pairs of parts.
BLOCK = 8192


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a whole text; A-Z count as a-z."""
    return np.unique(shingles(word_hashes((text or "").encode("utf-8", "surrogatepass").lower())[0], size))


def _digest(values: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mix(values + np.uint64(7))) if len(values) else 0) - 2**63


def resemblance(sketches: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The estimated similarity of a sketch to each of several, from what their union retains.

    A sketch is padded with the largest value if its set has fewer values.
    """
    reach = np.minimum(sketches[:, -1], own[-1])
    at = np.minimum(np.searchsorted(own, sketches), len(own) - 1)
    kept = (sketches <= reach[:, None]) & (sketches < 2**32 - 1)
    both = (kept & (own[at] == sketches)).sum(1)
    mine = np.minimum(np.searchsorted(own, reach, "right"), (own < 2**32 - 1).sum())
    return both / np.maximum(kept.sum(1) + mine - both, 1)


class Union:
    """Sets of numbers that links have joined."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)

    def links(self, names: Sequence[int]) -> list[tuple[int, int]]:
        """Each number's name with that of the first it is joined to."""
        return [(names[r], names[i]) for i in range(len(names)) if (r := self.root(i)) != i]


def _join_leaders(least: float) -> Callable:
    """Links that connect the sets of each inverted list with the leaders they resemble by ``least``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int]] = []
        for _, rows in key_groups(batches, 1):
            sketches = np.frombuffer(b"".join(rows["sketch"]), "<u4").reshape(-1, SKETCH)
            leaders, joined = [0], Union(len(sketches))
            for i in range(1, len(sketches)):
                near = resemblance(sketches[leaders], sketches[i])
                for k in np.flatnonzero(near >= least):
                    joined.join(leaders[k], i)
                if near.max() < LEADER:
                    leaders.append(i)
            out += joined.links(rows["set"])
            if len(out) > 50_000:
                yield _pairs(out)
                out = []
        yield _pairs(out)

    return join


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def linked(sets: Sequence[np.ndarray], per_cent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches ``per_cent``, directly or not.

    Sets linked with the first need no search of their own: whoever is similar to
    one of them finds it.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    out, done = [], np.zeros(len(sets), bool)
    for i, own in enumerate(sets):
        if done[i]:
            continue
        first, last = np.searchsorted(values, own), np.searchsorted(values, own, "right")
        n = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        both = np.bincount(owners[at], minlength=len(sets))
        hits = np.flatnonzero(100 * both >= per_cent * (sizes + sizes[i] - both))
        out += [(i, int(k)) for k in hits if k != i]
        if i == 0:
            done[hits] = True
    return out


def _confirm(per_cent: int, size: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in key_groups(batches, 3):
            found = [(name, shingle_set(text, size)) for name, text in zip(rows["set"], rows["text"])]
            # Rows that share an id can bring texts of other sets.
            found = [(name, own) for name, own in found if _digest(own) == name]
            names, sets = zip(*found) if found else ((), ())
            joined = Union(len(sets))
            for a, b in linked(sets, per_cent):
                joined.join(a, b)
            yield _pairs(joined.links(names))

    return confirm


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, per_cent: int = 85, size: int = 3
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs``.

    Documents are linked if their shingle sets have a similarity of ``per_cent``
    per cent or more, and a component is all that links reach.  A text with fewer
    words than a shingle is one shingle; a null text or one without words is linked
    with nothing.  Of rows without an id, none is a component's name if another
    has one; repeated rows share a component and its ``kept``.
    """
    if per_cent < min(LISTED):
        raise ValueError(f"candidates are complete only from a similarity of {min(LISTED)} per cent on")
    listed_values = LISTED[max(x for x in LISTED if x <= per_cent)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            counts, digests, sketches, lists = [], [], [], []
            for text in part.column("text").to_pylist():
                own = shingle_set(text, size)
                low = np.full(SKETCH, 2**32 - 1, np.uint32)
                least = np.unique(own[:SKETCH] >> np.uint64(32)).astype(np.uint32)
                low[: len(least)] = least
                counts.append(len(own))
                digests.append(_digest(own))
                sketches.append(low.tobytes())
                # A set of one value still needs a list; it repeats that value.
                pairs = own[: listed_values + 1] if len(own) != 1 else own.repeat(2)
                lists.append(shingles(pairs, 2).view(np.int64) if len(own) else [])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(sketches, pa.binary()), pa.array(lists, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set", "sketch", "lists"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = written(spark, texts.mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set bigint, sketch binary, lists array<bigint>"
    ), "sketches")
    sets = rows.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("first"))
    members = rows.where("n_shingles > 0").select("set", F.explode("lists").alias("list")).distinct()
    shared = members.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("list")
    sketches = rows.groupBy("set").agg(F.first("sketch").alias("sketch"))
    listed = members.join(shared, "list").join(sketches, "set").select("list", "set", "sketch")
    near = listed.repartition("list").sortWithinPartitions("list", "set").mapInArrow(
        _join_leaders(per_cent / 100 - SLACK), "a bigint, b bigint"
    )
    cells = components(spark, near).select(F.col("component").alias("leader"), F.col("node").alias("set"))
    blocks = cells.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / (BLOCK // 2)).cast("int").alias("n"))
    # A part alone in its group is dealt once; of several, each meets every other.
    own, other = F.pmod("set", "n").cast("int"), F.col("other")
    dealt = cells.join(blocks, "leader").select(
        "leader", "set", own.alias("own"), F.explode(F.expr("sequence(0, n - 1)")).alias("other")
    ).select("leader", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), "set")
    named = dealt.join(sets, "set")
    compared = named.join(texts, named["first"].eqNullSafe(texts["doc_id"])).select("leader", "i", "j", "set", "text")
    links = (
        compared.repartition("leader", "i", "j")
        .sortWithinPartitions("leader", "i", "j", F.col("set") != F.col("leader"), "set")
        .mapInArrow(_confirm(per_cent, size), "a bigint, b bigint")
    )
    grouped = components(spark, links)
    names = grouped.join(sets, grouped["node"] == sets["set"]).groupBy("component").agg(F.min("first").alias("name"))
    named_sets = (
        sets.join(grouped.withColumnRenamed("node", "set"), "set", "left")
        .join(names, "component", "left")
        .select("set", F.coalesce("name", "first").alias("name"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("doc_id"))
    return (
        rows.select("doc_id", "n_shingles", "set")
        .join(named_sets, "set", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose three-word shingles agree by 85 per cent or more."""
    return near_duplicate_groups(spark, read_table(spark, sf_dir, "documents"))
