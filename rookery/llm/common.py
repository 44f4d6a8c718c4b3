"""Helpers shared by the corpus operators: written tables and bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rookery.session import run_dir

# Bytes of text that a Python worker holds at once, beside the batch itself.
SLICE_BYTES = 16 << 20
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside free their shuffle files when they end.

    Spark otherwise keeps them until its driver happens to collect garbage.  It is for
    queries that run once, as another run would have to shuffle again.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder.

    It cuts the lineage, survives the loss of any executor, and gives Spark the
    table's true size when it chooses a join.
    """
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose ``column`` holds about ``limit`` bytes, one row at least."""
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_binary())
        start = size = 0
        for row, value in enumerate(_value_lengths(lengths)):
            if row > start and size + value > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += value
        if start < batch.num_rows:
            yield batch.slice(start)


def _value_lengths(values: pa.Array) -> list[int]:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(values), 0).to_pylist()


def key_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, dict[str, list]]]:
    """The rows of each key, from batches in which rows with equal first columns lie together."""
    own, rows = None, None
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
        marks = list(zip(*list(columns.values())[:keys]))
        start = 0
        for end in range(1, len(marks) + 1):
            if end < len(marks) and marks[end] == marks[start]:
                continue
            part = {name: column[start:end] for name, column in columns.items()}
            if marks[start] == own:
                for name in part:
                    rows[name] += part[name]
            else:
                if rows:
                    yield own, rows
                own, rows = marks[start], part
            start = end
    if rows:
        yield own, rows
