"""Games cut across shards that reach the streaming ingest out of order."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from rookery import schemas
from rookery.session import shared_dir
from rookery.sources import storage
from rookery.streaming.ingest import ArchiveIngest

# Made-up games: the first one runs through all three shards.
SHARDS = [
    ['[Event "Rated Blitz game"]', '[White "ann"]'],
    ['[Black "bob"]'],
    ['[Result "1-0"]', "1. e4 e5 1-0", '[Event "Rated Rapid game"]', '[White "cat"]', "1. d4 0-1"],
]


def shard(spark, number):
    path, when = f"raw/2024-06/games-2024-06-p000-0{number}.pgn", dt.datetime(2024, 7, 1)
    lines = SHARDS[number]
    starts = [sum(len(x) + 1 for x in lines[:n]) for n in range(len(lines))]
    return spark.createDataFrame(
        [(path, when, pos, line) for pos, line in zip(starts, lines)], "path string, modified timestamp, pos long, line string"
    ).select(*schemas.PGN_LINES.fieldNames())


@pytest.mark.parametrize("order", [(1, 2, 0), (0, 2, 1)])
def test_a_game_over_three_shards_appears_once_all_have_arrived(spark, order):
    root = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    job = ArchiveIngest(spark, f"{root}/out", f"{root}/state")
    for batch, number in enumerate(order):
        job.process(shard(spark, number), batch)
    got = sorted((r.White, r.Black, r.Result, r.Moves) for r in job.games().collect())
    assert got == [("ann", "bob", "1-0", "1. e4 e5 1-0"), ("cat", None, None, "1. d4 0-1")]


def test_a_batch_of_many_files_keeps_its_state_in_few_parts(spark):
    root = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    job = ArchiveIngest(spark, f"{root}/out", f"{root}/state")
    # Made-up archives of one game each.
    copies = spark.range(40).withColumnRenamed("id", "part")
    files = shard(spark, 2).crossJoin(copies).withColumn("path", F.expr("replace(path, 'p000', format_string('p%03d', part))"))
    job.process(files.drop("part"), 0)
    assert job.games().count() == 40
    assert len([name for name in storage.files(spark, f"{root}/state/files/batch=0") if name.endswith(".parquet")]) <= 2
