"""Balanced sampling across rating bands, and contiguous game numbering.

Cells are ``(Event, EloRange)`` pairs.  Cells below ``min_count`` are removed;
an event's target is the least remaining cell size, capped at ``cap``; a
cell's fraction is ``target / count``.  Both sampling modes use a seeded hash
of each row's content, never a random number stream, so the same seed and
input give the same sample under any partitioning, retry or executor loss.

The cell table has one row per (event, band), a handful per month; Spark
broadcasts it when its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery import schemas
from rookery.session import run_dir

MIN_COUNT = 100
CAP = 2000
SEED = 10
CELL = ["Event", "EloRange"]
# Ranges of hashes that rows of a cell are counted by.
RANGES = 4096

# Columns that, together, order rows totally; rows equal in all of them are
# identical and interchangeable.
_TIEBREAK = ["Site", "GameID", "Month"] + [f for f in schemas.GAME_FIELDS if f != "Site"]


def stratum_counts(curated: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Size of each (Event, EloRange) cell with at least ``min_count`` rows."""
    counts = curated.groupBy(*CELL).agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= min_count)


def distinct_events(strata: DataFrame) -> DataFrame:
    """Events that keep at least one cell."""
    return strata.select("Event").distinct()


def sample_fractions(strata: DataFrame, cap: int | None = CAP) -> DataFrame:
    """Per kept cell: its count, its event's target and ``target / count``."""
    smallest = F.min("count").over(Window.partitionBy("Event"))
    target = F.least(smallest, F.lit(cap)) if cap is not None else smallest
    cells = strata.withColumn("target", target.cast("long"))
    return cells.withColumn("sample_fraction", F.col("target") / F.col("count"))


def _unit_hash(seed: int, *more: str) -> F.Column:
    """A number in [0, 1) from the row's content (and columns ``more``) and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in (*_TIEBREAK, *more)])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def sample_stratified_bernoulli(curated: DataFrame, min_count: int = MIN_COUNT,
                                cap: int | None = CAP, seed: int = SEED) -> DataFrame:
    """Keep each row of a kept cell with its cell's fraction.

    Cell sizes only approximate the target (binomial spread).  Rows of removed
    cells are never kept.  Exact copies of a row are counted and numbered, so
    each of them is drawn on its own.  Drawing works on hashes of rows, so only
    drawn rows are shuffled whole.
    """
    cells = sample_fractions(stratum_counts(curated, min_count), cap).select(*CELL, "sample_fraction")
    row = F.struct(*(F.xxhash64(F.lit(n), *CELL, *_TIEBREAK) for n in (seed, seed + 1)))
    hashed = curated.withColumn("_row", row)
    copies = hashed.select(*CELL, "_row").join(cells, CELL).groupBy("_row").agg(
        F.count(F.lit(1)).alias("_n"), F.first("sample_fraction").alias("sample_fraction"))
    numbers = F.sequence(F.lit(1).cast("long"), F.col("_n"))
    unit = lambda copy: F.shiftrightunsigned(F.xxhash64("_row", copy), 11).cast("double") / float(1 << 53)
    drawn = copies.select("_row", F.filter(numbers, lambda copy: unit(copy) < F.col("sample_fraction")).alias("_drawn"))
    found = hashed.join(drawn.where(F.size("_drawn") > 0), "_row").dropDuplicates(["_row"])
    return found.withColumn("_copy", F.explode("_drawn")).select(*curated.columns)


def _lowest(rows: DataFrame, wanted: DataFrame, seed: int) -> DataFrame:
    """The ``wanted`` rows of each cell with the least seeded hash, ties broken by content.

    A count of rows per cell and range of hashes tells up to which range a cell's rows
    are needed.  So only about as many rows as are returned are shuffled and ranked,
    however large a cell is.  Adds ``_rank`` and the columns of ``wanted``.
    """
    hashed = rows.withColumn("_u", _unit_hash(seed)).withColumn("_range", F.floor(F.col("_u") * RANGES).cast("int"))
    counts = hashed.groupBy(*CELL, "_range").agg(F.count(F.lit(1)).alias("_n")).join(wanted, CELL)
    so_far = F.sum("_n").over(Window.partitionBy(*CELL).orderBy("_range")) - F.col("_n")
    last = counts.withColumn("_before", so_far).where(F.col("_before") < F.col("wanted")).groupBy(*CELL).agg(
        F.max("_range").alias("_last"))
    order = Window.partitionBy(*CELL).orderBy(F.col("_u"), *[F.col(c).asc_nulls_first() for c in _TIEBREAK])
    near = hashed.join(last.join(wanted, CELL), CELL).where(F.col("_range") <= F.col("_last"))
    return near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.col("wanted"))


def sample_stratified_exact(curated: DataFrame, min_count: int = MIN_COUNT,
                            cap: int = CAP, seed: int = SEED) -> DataFrame:
    """Exactly ``target`` rows from every kept cell, the ones with the smallest
    seeded hash (ties broken by content)."""
    cells = sample_fractions(stratum_counts(curated, min_count), cap)
    return _lowest(curated, cells.select(*CELL, F.col("target").alias("wanted")), seed).select(*curated.columns)


def merge_samples(samples: DataFrame, cap: int = CAP, seed: int = SEED) -> DataFrame:
    """One sample from the rows of several that can be merged, to be merged or balanced later.

    A mergeable sample holds each cell's ``cap`` rows with the least seeded hash.  Its
    column ``CellRows`` adds up to the number of rows that the cell was drawn from: one
    row of a cell carries it, the others carry 0.  Merging in any order or grouping
    gives the same rows, as if all had been drawn at once.
    """
    totals = samples.groupBy(*CELL).agg(F.sum("CellRows").alias("_total")).withColumn("wanted", F.lit(cap))
    carried = F.when(F.col("_rank") == 1, F.col("_total")).otherwise(0)
    return _lowest(samples, totals, seed).withColumn("CellRows", carried).select(*samples.columns)


def mergeable_sample(curated: DataFrame, cap: int = CAP, seed: int = SEED) -> DataFrame:
    """A sample of curated games that can be merged with those of other months."""
    return merge_samples(curated.withColumn("CellRows", F.lit(1).cast("bigint")), cap, seed)


def balanced_sample(sample: DataFrame, min_count: int = MIN_COUNT, cap: int = CAP, seed: int = SEED) -> DataFrame:
    """The games that :func:`sample_stratified_exact` would draw from all rows behind a
    mergeable sample; ``cap`` may not exceed the sample's own."""
    sizes = sample.groupBy(*CELL).agg(F.sum("CellRows").alias("count")).where(F.col("count") >= min_count)
    wanted = sample_fractions(sizes, cap).select(*CELL, F.col("target").alias("wanted"))
    return _lowest(sample, wanted, seed).select(*[c for c in sample.columns if c != "CellRows"])


def number_games(sample: DataFrame, month: str) -> DataFrame:
    """Number rows 1..N by Event, then Site (NULL last), and key them.

    Each event owns one contiguous block.  There is no global window: rows are
    range-partitioned on the sort key, sorted within each partition and written
    once to the shared folder with their place in the partition.  A running sum
    over the partitions' counts (one row each, broadcast) turns that place into
    the global number.  Range bounds are sampled anew whenever a plan runs, so
    counts and places must come from the same written rows.
    """
    order = [F.col("Event").asc(), F.col("Site").asc_nulls_last()]
    tiebreak = [F.col(c).asc_nulls_first() for c in _TIEBREAK if c != "Site"]
    n_parts = max(int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (
        sample.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order, *tiebreak)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    path = run_dir(sample.sparkSession, "numbered")
    ordered.write.parquet(path)
    ordered = sample.sparkSession.read.schema(ordered.schema).parquet(path)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        "NumericGameID", (F.col("_offset") + F.col("_idx") + 1).cast("int")
    )
    key = F.concat(F.lit(f"{month}-"), F.col("NumericGameID").cast("string"))
    return numbered.withColumn("GameID", key).withColumn("ID", key).select(*schemas.SAMPLE_COLUMNS)
