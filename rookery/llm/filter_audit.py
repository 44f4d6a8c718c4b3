"""What each filter removes in every order of application, from relations of failing rows.

Every filter has one stored table of the rows that fail it.  Left-anti joins with
those tables give the survivors of a prefix of filters, left-semi joins what the next
filter then removes.  A prefix leaves the same rows in whatever order its filters
ran, so survivors are joined once per set of filters and looked up for every order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.common import read_table, text_slices, written
from rookery.llm.shingle_arrays import word_hashes

SYMBOLS = "#$%&*|"
#: Conditions of failure over the measurements of a text, or over its earlier copies.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
MEASURES = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def measure_text(text: bytes) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``."""
    raw = np.frombuffer(text, np.uint8)
    words, _, _ = word_hashes(text)
    return (
        len(words),
        len(np.unique(words)),
        int(np.count_nonzero((raw >= ord("A")) & (raw <= ord("Z")))),
        int(np.count_nonzero((raw & 0xC0) != 0x80)),
        int(np.count_nonzero(_IS_SYMBOL[raw])),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        rows = [measure_text(text) for text in part.column("text").to_pylist()]
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        yield pa.RecordBatch.from_arrays(part.columns[:-1] + columns, names=part.schema.names[:-1] + list(MEASURES))


def measured_rows(spark: SparkSession, docs: DataFrame, part: str = "lang") -> DataFrame:
    """Each row's key (``row``), ``doc_id``, ``part``, text digest and measurements, stored.

    A null text or part counts as empty.  Repeated rows have keys of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.md5(text).alias("digest"),
        text.cast("binary").alias("text"),
    )
    columns = ", ".join(f"{name} bigint" for name in MEASURES)
    schema = f"row bigint, doc_id bigint, part string, digest string, {columns}"
    return written(spark, rows.mapInArrow(_measure, schema), "measured-rows")


def failing_rows(spark: SparkSession, measured: DataFrame, filters: dict[str, str] = FILTERS) -> dict[str, DataFrame]:
    """One stored table of failing rows (``row``) per filter.

    A row is a copy if a row with a smaller ``doc_id`` has the same text.  A row
    without an id is no copy, and none is a copy of it.
    """
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = measured.where("doc_id IS NOT NULL").join(first, ["digest", "doc_id"], "left_anti")
    return {
        name: written(spark, (copies if rule == "is_copy" else measured.where(rule)).select("row"), f"failing-{name}")
        for name, rule in filters.items()
    }


def _survivors(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """The rows left by every set of filters; bit i of ``done`` stands for the i-th filter."""
    alive = rows.withColumn("done", F.lit(0))
    for place, failed in enumerate(failing.values()):
        both = alive.withColumn("runs", F.explode(F.array(F.lit(False), F.lit(True)))).alias("a")
        left = both.join(failed.alias("f"), F.expr("a.row = f.row AND a.runs"), "left_anti")
        alive = left.withColumn("done", F.col("done") + F.when(F.col("runs"), 1 << place).otherwise(0)).drop("runs")
    return alive


def filter_interactions(spark: SparkSession, rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each step of every order of the filters keeps and removes, per part.

    ``rows`` has ``row`` (unique), ``part``, ``good`` and ``toxic``; ``failing`` the
    failing rows of each filter, whose names make up ``filter_order``.  Every part has
    a row for each order and step, zeros included; no rows give no result.  There are
    n! orders of n filters, so this is for a handful of them.
    """
    names = list(failing)
    full = (1 << len(names)) - 1
    any_failed = reduce(DataFrame.union, failing.values()).distinct()
    # Rows that pass every filter survive every prefix, so they are counted once.
    passing = rows.join(any_failed, "row", "left_anti").groupBy("part").agg(F.count(F.lit(1)).alias("passing"))
    alive = written(spark, _survivors(rows.join(any_failed, "row", "left_semi"), failing), "survivors")
    left = alive.groupBy("part", "done").agg(F.count(F.lit(1)).alias("alive"))
    removals = [
        alive.where(F.col("done").bitwiseAND(1 << place) == 0).join(failed, "row", "left_semi")
        .groupBy("part", "done").agg(
            F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"),
        ).withColumns({"filter": F.lit(name), "bit": F.lit(1 << place)})
        for place, (name, failed) in enumerate(failing.items())
    ]
    removed = written(spark, reduce(DataFrame.unionByName, removals), "removals")
    steps = [
        {"filter_order": "".join(order), "step": step + 1, "filter": name,
         "done": sum(1 << names.index(x) for x in order[:step]), "after": sum(1 << names.index(x) for x in order[: step + 1])}
        for order in permutations(names)
        for step, name in enumerate(order)
    ]
    listed = F.from_json(
        F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: string, done: int, after: int>>"
    )
    parts = rows.select("part").distinct().join(passing, "part", "left")
    failed = removed.where("done = 0").select("part", "filter", F.col("removed").alias("failed"))
    alone = removed.where(F.col("done") + F.col("bit") == full).select("part", "filter", F.col("removed").alias("unique_fails"))
    found = (
        parts.select("part", "passing", F.inline(listed))
        .join(removed.drop("bit"), ["part", "filter", "done"], "left")
        .join(left.withColumnRenamed("done", "after"), ["part", "after"], "left")
        .join(failed, ["part", "filter"], "left")
        .join(alone, ["part", "filter"], "left")
        .na.fill(0, ["passing", "alive", "removed", "good_lost", "toxic_lost", "failed", "unique_fails"])
    )
    return found.select(
        "part", "filter_order", "step",
        (F.col("passing") + F.col("alive")).alias("kept"), "removed",
        (F.col("failed") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def audit_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """:func:`filter_interactions` of the standard filters over documents and their labels.

    A document is good or toxic if any of its labels says so; one without is neither.
    """
    measured = measured_rows(spark, docs, part)
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = measured.select("row", "doc_id", "part").join(marks, "doc_id", "left").select(
        "row", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")
    )
    return filter_interactions(spark, written(spark, rows, "labelled-rows"), failing_rows(spark, measured))


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the standard filters interact over all documents, per language."""
    return audit_documents(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
