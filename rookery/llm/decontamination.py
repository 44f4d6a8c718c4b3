"""Documents that contain test items, found by a containment search with MinHash.

An item counts as contained if a document holds 80 % of its five-word shingles; an
item of fewer words is one shingle as a whole.
Items are partitioned by size.  Each keeps the smallest hashes of its shingles as
a sketch, so many that a document with 80 % of the largest set of the partition
can't miss them all: one shared value makes a candidate, whatever the document's
length, and no match is lost.  The shingles themselves then confirm it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import read_table, written
from rookery.llm.words import let, shingle_hashes, shingle_texts, word_list

SHINGLE = 5
# Per cent of an item's shingles that a document must hold.
CONTAINED = 80


def _of_length(words: Column, length: Column, of: Callable[[Column, int], Column]) -> Column:
    """``of`` the words for the shingle length (up to SHINGLE) that an item has."""
    return F.coalesce(*(F.when(length == n, of(words, n)) for n in range(1, SHINGLE + 1)))


def item_sketches(items: DataFrame, min_words: int = 1) -> DataFrame:
    """Each item's sketch: item_id, length and texts of its shingles, and sketch (hashes, smallest first)."""
    words, length = F.col("words"), F.col("length")
    worded = items.select("item_id", word_list("text").alias("words")).where(F.size("words") >= max(min_words, 1))
    words = worded.withColumn("length", F.least(F.size("words"), F.lit(SHINGLE))).select(
        "item_id", "length",
        _of_length(words, length, shingle_texts).alias("shingles"),
        F.array_sort(F.array_distinct(_of_length(words, length, shingle_hashes))).alias("hashes"),
    )
    # Partitions double in size: 1, 2-3, 4-7, ... shingles.
    largest = 2 * F.pow(F.lit(2), F.floor(F.log2(F.size("hashes")))) - 1
    missing = F.floor(largest * (100 - CONTAINED) / 100).cast("int")
    return words.select(
        "item_id", "length", "shingles", F.slice("hashes", 1, missing + 1).alias("sketch")
    )


def contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, min_words: int = 1) -> DataFrame:
    """The (doc_id, item_id) pairs of documents that contain an item.

    Also returns n_shingles of the item and n_found of them in the document.  Texts
    that are null or have no words contain nothing and are in nothing.  Items of fewer than
    ``min_words`` words are not looked for: where documents are removed for what they
    hold, a phrase of a word or two would take clean ones along.  Documents or items that share an id (or have none) are reported once for it.
    """
    sketches = written(spark, item_sketches(items, min_words), "item-sketches")
    # Shingles of documents are only as long as those of items: one length, unless items are short.
    lengths = [n for (n,) in sketches.select("length").distinct().orderBy("length").collect()] or [SHINGLE]

    def all_lengths(of: Callable[[Column, int], Column]) -> Column:
        return let(word_list("text"), lambda words: F.concat(*(of(words, n) for n in lengths)))

    wanted = written(
        spark, sketches.select("item_id", F.explode("sketch").alias("hash")).distinct(), "item-hashes"
    )
    texts = docs.select("doc_id", "text")
    hashes = texts.select("doc_id", F.explode(all_lengths(shingle_hashes)).alias("hash"))
    candidates = written(
        spark, hashes.join(wanted, "hash").select("doc_id", "item_id").distinct(), "candidates"
    )
    suspects = candidates.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("item_id")).alias("items")  # in a struct, as lists leave out nulls
    )
    held = texts.join(suspects, F.col("doc_id").eqNullSafe(F.col("_id"))).select(
        "doc_id", all_lengths(shingle_texts).alias("own"), F.explode("items.item_id").alias("_item")
    )
    found = held.join(sketches, F.col("_item").eqNullSafe(F.col("item_id"))).select(
        "doc_id", "item_id", F.size("shingles").cast("bigint").alias("n_shingles"),
        F.size(F.array_intersect("shingles", "own")).cast("bigint").alias("n_found"),
    )
    return (
        found.where(100 * F.col("n_found") >= CONTAINED * F.col("n_shingles"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_found", "n_shingles")).alias("best"))
        .select("doc_id", "item_id", "best.n_shingles", "best.n_found")
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark, with the item."""
    return contaminated(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
