"""Lines that repeat an earlier line nearly, found by an exact set-similarity join.

A line is the set of its words.  Words are ordered by rarity, so two lines whose
sets agree by 80 % must share one of their first words; only lines that do are
compared.  Their lengths, the places of the shared word and a bitmap of their words
rule out most of them, and the sets themselves decide.  Both joins ask whether an
earlier line exists, so a large group of similar lines never becomes pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import read_table, shuffles_freed, written

SIMILAR = 80  # per cent of the union of two lines' words
# Word counts are kept for this many groups of words, so their table has a fixed size.
COUNTED = 1 << 16


def worded_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0) and said of every line that has words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "said"))
    return lines.where(F.col("said").rlike(r"\S"))


def line_words(lines: DataFrame) -> DataFrame:
    """The place of each line, and its distinct lower-case words as 32-bit hashes in ascending order.

    The hashes are enough to tell the words of two lines apart.
    """
    words = F.array_remove(F.split(F.lower("said"), r"\s+"), "")
    hashes = F.array_distinct(F.sort_array(F.transform(words, lambda word: F.hash(word))))
    return lines.select(F.struct("doc_id", "line").alias("place"), hashes.alias("words"))


def _group(word: Column) -> Column:
    return word.bitwiseAND(COUNTED - 1)


def rarity(docs: DataFrame) -> list[int]:
    """The place of each group of words, from the one that occurs least."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    counts = dict(words.groupBy(_group(F.hash("word"))).count().collect())  # COUNTED rows at most
    places = [0] * COUNTED
    for place, group in enumerate(sorted(range(COUNTED), key=lambda group: counts.get(group, 0))):
        places[group] = place
    return places


def rarest_first(words: Column, places: list[int]) -> Column:
    """The words in the order of their groups, each as its group's place above the other half of its hash."""
    above = ",".join(str((place - COUNTED // 2) << 16) for place in places)
    table = F.split(F.lit(above), ",").cast("array<int>")

    def number(word: Column) -> Column:
        return F.coalesce(F.get(table, _group(word)).bitwiseOR(F.shiftrightunsigned(word, 16)), F.lit(0))

    return F.sort_array(F.transform(words, number))


def _bitmap(words: Column) -> Column:
    """64 bits, each telling whether the number of words that hash to it is odd."""
    one = F.lit(1).cast("bigint")
    # A shift by a word takes the last six bits of its hash.
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, word: bits.bitwiseXOR(F.call_function("shiftleft", one, word)))


#: Whether two lines can be similar, from the first word that both have: by length, by
#: the words left after it, by the words before it (which only one has), and by the
#: bits that differ, as each takes a word that only one has.  The bits rule out most
#: pairs, so they are asked first.
LENGTHS = "100 * least(a.n, b.n) >= {0} * greatest(a.n, b.n)".format(SIMILAR)
PLACES = (
    "{1} * least(a.n - a.at, b.n - b.at) >= {0} * (a.n + b.n) AND {1} * (a.at + b.at) <= {2} * (a.n + b.n)"
).format(SIMILAR, 100 + SIMILAR, 100 - SIMILAR)
BITMAPS = "{1} * bit_count(a.bits ^ b.bits) <= {0} * (a.n + b.n)".format(100 - SIMILAR, 100 + SIMILAR)
SETS = "{1} * size(array_intersect(a.words, b.words)) >= {0} * (a.n + b.n)".format(SIMILAR, 100 + SIMILAR)


def _line_sets(lines: DataFrame, places: list[int]) -> DataFrame:
    """Each distinct set of words once, with its prefix and the first line that has it.

    Sets of n words that agree by SIMILAR per cent miss so few of each other's that
    the first n * (100 - SIMILAR) / 100 + 1 hold a shared one.
    """
    prefix = F.floor(F.size("words") * (100 - SIMILAR) / 100).cast("int") + 1
    return lines.select(
        "place", F.xxhash64("words").alias("set"), F.size("words").alias("n"),
        _bitmap(F.col("words")).alias("bits"), F.slice(rarest_first(F.col("words"), places), 1, prefix).alias("prefix"),
    ).groupBy("set", "n", "bits", "prefix").agg(F.min("place").alias("first"))


def first_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, line) of each line with words that agree by 80 % with those of no earlier line.

    Earlier means a smaller doc_id (none comes first), or the same and a smaller
    line number.  Of documents that share an id and a line number, equal lines count
    once, so repeated rows keep the same.
    """
    lines = worded_lines(docs)
    # Equal sets of words are one set, so copies are counted before anything is joined.
    sets = written(spark, _line_sets(line_words(lines), rarity(docs)), "line-sets")
    firsts = sets.select("set", "n", "bits", F.posexplode("prefix").alias("at", "word"))
    near = firsts.alias("a").join(
        firsts.alias("b"), F.expr(f"a.word = b.word AND {BITMAPS} AND {LENGTHS} AND {PLACES} AND a.set <> b.set"), "left_semi"
    )
    shared = written(spark, near, "shared-words")
    # Only the lines that may be similar to another bring all their words.
    suspects = written(
        spark,
        sets.join(shared.select("set").distinct(), "set", "left_semi").select("first.*").toDF("_doc", "_line"),
        "suspects",
    )
    suspected = lines.join(
        suspects, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("line") == F.col("_line")), "left_semi"
    )
    # Documents can share an id, which brings lines of other sets too.  The first line of a set that is
    # needed is always among them, and a filter by set would have the words of each line made twice.
    words = (
        line_words(suspected).select(F.xxhash64("words").alias("set"), "place", "words")
        .groupBy("set", "words").agg(F.min("place").alias("first"))
    )
    own = written(spark, words, "suspect-words")
    compared = shared.join(own, "set")
    # Both sides use the same columns, so that Spark shuffles them once.
    later = compared.alias("a").join(
        compared.alias("b"),
        F.expr(
            f"a.word = b.word AND {BITMAPS} AND {LENGTHS} AND {PLACES} AND a.set <> b.set AND b.first < a.first AND {SETS}"
        ),
        "left_semi",
    )
    repeats = written(spark, later.select("set").distinct(), "repeats")
    return sets.join(repeats, "set", "left_anti").select("first.doc_id", "first.line")


def without_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines in ``text``, and their number as ``n_removed``.

    All rows and columns stay, but for an earlier ``n_removed``, which is replaced; a
    document may end up without text.  A null text stays null, and the other lines, with
    or without words, keep their order.
    """
    of, kept, left = (
        next(x for x in (f"{name}{n}" for n in range(len(docs.columns) + 1)) if x not in docs.columns)
        for name in ("of_", "kept_", "left_")
    )
    with shuffles_freed(spark):
        firsts = written(
            spark, first_lines(spark, docs).groupBy(F.col("doc_id").alias(of)).agg(F.collect_list("line").alias(kept)),
            "first-lines",
        )
    stays = lambda said, i: F.coalesce(F.array_contains(kept, i), F.lit(False)) | ~said.rlike(r"\S")
    lines = F.split("text", "\n")
    return (
        docs.drop("n_removed").join(firsts, F.col("doc_id").eqNullSafe(F.col(of)), "left")
        .withColumn(left, F.filter(lines, stays))
        .withColumn("n_removed", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size(left)))
        .withColumn("text", F.array_join(left, "\n"))
        .drop(of, kept, left)
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that an earlier line holds already."""
    return without_repeated_lines(spark, read_table(spark, sf_dir, "documents")).select("doc_id", "text", "n_removed")
