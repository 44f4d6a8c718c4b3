"""Strata, fractions, both sampling modes and numbering."""

import pytest
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import sampling


def cells_df(spark, sizes):
    """Made-up curated rows: ``sizes`` maps (event, band) to a row count."""
    rows = []
    n = 0
    for (event, band), count in sizes.items():
        for _ in range(count):
            n += 1
            rows.append((n, event, band, f"https://example.org/g/{n}", "2024-06"))
    df = spark.createDataFrame(rows, "GameID long, Event string, EloRange int, Site string, Month string")
    for c in schemas.GAME_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ("EloDiff", "NumberOfMoves"):
        df = df.withColumn(c, F.lit(0))
    return df.withColumn("ResultComment", F.lit("Draw")).select(*schemas.CURATED_COLUMNS)


SIZES = {("A", 600): 99, ("A", 900): 100, ("A", 1200): 400, ("B", 600): 2500, ("B", 900): 4000}


def test_fractions(spark):
    strata = sampling.stratum_counts(cells_df(spark, SIZES), 100)
    got = {(r.Event, r.EloRange): (r["count"], r.sample_fraction) for r in sampling.sample_fractions(strata, 2000).collect()}
    assert got == {("A", 900): (100, 1.0), ("A", 1200): (400, 0.25), ("B", 600): (2500, 0.8), ("B", 900): (4000, 0.5)}
    assert {r.Event for r in sampling.distinct_events(strata).collect()} == {"A", "B"}


def test_exact_sample_sizes_and_partitioning(spark):
    df = cells_df(spark, SIZES)
    one = sampling.sample_stratified_exact(df, 100, 2000, seed=10)
    counts = {(r.Event, r.EloRange): r["count"] for r in one.groupBy("Event", "EloRange").count().collect()}
    assert counts == {("A", 900): 100, ("A", 1200): 100, ("B", 600): 2000, ("B", 900): 2000}
    other = sampling.sample_stratified_exact(df.repartition(13, "Site"), 100, 2000, seed=10)
    assert sorted(one.select("GameID").collect()) == sorted(other.select("GameID").collect())
    reseeded = sampling.sample_stratified_exact(df, 100, 2000, seed=11)
    assert sorted(one.select("GameID").collect()) != sorted(reseeded.select("GameID").collect())


def test_bernoulli_within_tolerance(spark):
    df = cells_df(spark, SIZES)
    got = sampling.sample_stratified_bernoulli(df, 100, 2000, seed=10)
    counts = {(r.Event, r.EloRange): r["count"] for r in got.groupBy("Event", "EloRange").count().collect()}
    targets = {("A", 900): 100, ("A", 1200): 100, ("B", 600): 2000, ("B", 900): 2000}
    for cell, target in targets.items():
        assert abs(counts.get(cell, 0) - target) <= 4 * target ** 0.5
    assert ("A", 600) not in counts
    again = sampling.sample_stratified_bernoulli(df.repartition(5), 100, 2000, seed=10)
    assert sorted(got.select("GameID").collect()) == sorted(again.select("GameID").collect())


def test_number_games_contiguous_by_event(spark):
    df = cells_df(spark, {("A", 900): 200, ("B", 600): 4000, ("C", 600): 3})
    numbered = sampling.number_games(sampling.sample_stratified_exact(df, 100, 2000), "2024-06")
    ranges = {r.Event: (r.lo, r.hi, r.n) for r in numbered.groupBy("Event").agg(
        F.min("NumericGameID").alias("lo"), F.max("NumericGameID").alias("hi"), F.count("*").alias("n")).collect()}
    assert ranges == {"A": (1, 200, 200), "B": (201, 2200, 2000)}
    ids = numbered.select("GameID", "ID", "NumericGameID").collect()
    assert all(r.GameID == r.ID == f"2024-06-{r.NumericGameID}" for r in ids)
    assert len({r.NumericGameID for r in ids}) == len(ids)


def test_number_games_orders_sites_nulls_last(spark):
    df = cells_df(spark, {("A", 900): 3}).withColumn(
        "Site", F.when(F.col("GameID") == 2, F.lit(None)).otherwise(F.col("Site")))
    got = {r.NumericGameID: r.Site for r in sampling.number_games(df, "2024-06").collect()}
    assert got[3] is None and got[1] < got[2]


def test_numbers_are_unique_when_range_bounds_are_sampled(spark):
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        df = cells_df(spark, {("Blitz", 1200): 9000, ("Rapid", 900): 6000, ("Bullet", 600): 5000})
        rows = sampling.number_games(df.repartition(7), "2024-06").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.NumericGameID for r in rows) == list(range(1, 20001))
    events = [r.Event for r in sorted(rows, key=lambda r: r.NumericGameID)]
    assert sum(a != b for a, b in zip(events, events[1:])) == 2


def test_copies_of_a_row_are_drawn_on_their_own(spark):
    one = cells_df(spark, {("Blitz", 1200): 1})
    copies = one.crossJoin(spark.range(4000)).drop("id").unionByName(cells_df(spark, {("Blitz", 900): 1000}))
    drawn = sampling.sample_stratified_bernoulli(copies, 100, 2000, seed=10)
    assert 850 < drawn.where("EloRange = 1200").count() < 1150


def test_merged_samples_equal_one_drawn_at_once(spark):
    """Made-up months; a cell too small in each month is large enough over all of them."""
    sizes = {("A", 600): 90, ("A", 900): 700, ("B", 600): 260, ("B", 900): 60}
    whole = cells_df(spark, sizes).withColumn("Month", F.format_string("2024-%02d", F.col("GameID") % 5 + 1))
    whole = whole.unionByName(whole.where("GameID % 9 = 0"))  # repeated rows
    at_once = sorted(sampling.sample_stratified_exact(whole, 80, 150, seed=3).select("GameID").collect())
    stored = lambda df: spark.createDataFrame(df.toArrow())
    months = [stored(sampling.mergeable_sample(whole.where(F.col("Month") == f"2024-0{m}"), 150, 3)) for m in range(1, 6)]
    steps = stored(sampling.merge_samples(months[3].unionByName(months[1]), 150, 3))
    steps = stored(sampling.merge_samples(months[0].unionByName(steps).unionByName(months[4]), 150, 3)).unionByName(months[2])
    flat = months[0]
    for month in months[1:]:
        flat = flat.unionByName(month)
    for merged in (steps, flat):
        drawn = sampling.balanced_sample(merged, 80, 150, seed=3)
        assert drawn.columns == whole.columns
        assert sorted(drawn.select("GameID").collect()) == at_once


def test_no_stored_samples_give_an_empty_table(spark):
    from rookery.plans import jobs
    from rookery.session import run_dir

    none = sampling.balanced_sample(jobs.read_month_samples(spark, run_dir(spark, "no-samples")))
    assert none.count() == 0 and none.columns == schemas.CURATED_COLUMNS
