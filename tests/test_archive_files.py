"""Whole archive files, plain and zstd, to lines, silver games, long records and quiz months."""

import datetime as dt
from collections import defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import curate, sampling
from rookery.plans import jobs
from rookery.plans import table_queries as q
from rookery.sources import archives, storage
from rookery.sources.tables import read_games, read_pgn_lines, read_table
from tests.frames import same_rows, spark_rows

NOW = dt.datetime(2024, 7, 1)


def files(spark, texts):
    """A table of files; those named .zst are compressed, in two frames."""
    pack = lambda t: b"".join(zstandard.ZstdCompressor().compress(part) for part in (t[:7], t[7:]))
    rows = [(path, NOW, bytearray(pack(t) if path.endswith(".zst") else t)) for path, t in texts.items()]
    return spark.createDataFrame(rows, "path string, modified timestamp, content binary")


def test_lines_keep_offsets_and_all_but_line_feeds(spark, monkeypatch):
    texts = {"a.pgn": b"one\r\n\n\xc3\xa9 two\x0bx\nlast", "b.pgn.zst": b"one\r\n\n\xc3\xa9 two\x0bx\nlast", "c.pgn": b"", "d.pgn": b"\n"}
    got = archives.lines_of_files(files(spark, texts)).select("path", "pos", "line").collect()
    own = [(0, "one\r"), (5, ""), (6, "é two\x0bx"), (15, "last")]
    assert sorted(map(tuple, got)) == [*(("a.pgn", *r) for r in own), *(("b.pgn.zst", *r) for r in own), ("d.pgn", 0, "")]


def test_truncated_file_fails(spark):
    whole = zstandard.ZstdCompressor().compress(bytes(range(256)) * 50)
    damaged = spark.createDataFrame([("x.pgn.zst", NOW, bytearray(whole[:-9]))], "path string, modified timestamp, content binary")
    with pytest.raises(Exception, match="(?i)truncated"):
        archives.lines_of_files(damaged).collect()


def test_files_hold_the_lines_of_the_line_table(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = q.scan_pgn_text(spark, tables).withColumn("path", F.regexp_replace("path", r"\.zst$", ""))
    paths = got.select("path").distinct()
    want = read_pgn_lines(spark, tables).dropDuplicates(["path", "pos"]).join(paths, "path", "left_semi")
    assert want.count() > 0
    assert set(want.select(*got.columns).collect()) <= set(got.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_long_records(spark, data_dir, scale):
    texts = defaultdict(list)
    for r in archives.lines_of_files(read_table(spark, f"{data_dir}/{scale}", "pgn_files")).orderBy("path", "pos").collect():
        texts[r.path].append(r)
    want = []
    for path, lines in texts.items():
        starts = [r.pos for r in lines if r.line.startswith("[Event ")]
        ends = [*starts[1:], lines[-1].pos + lines[-1].n_bytes]
        want += [(path, s, e - s) for s, e in zip(starts, ends) if e - s > 2000]
    assert want and same_rows(spark_rows(q.long_record_report(spark, f"{data_dir}/{scale}", 2000))[1], want)


def test_month_of_files_to_silver(spark, tmp_path):
    """A game cut between a plain and a compressed shard, and dates that are empty or missing."""
    texts = {
        "raw/2024-07/games-2024-07-p000-00.pgn": b'[Event "a"]\n[UTCDate ""]\n\n1. e4 1-0\n\n[Event "b"]\n',
        "raw/2024-07/games-2024-07-p000-01.pgn.zst": b'[UTCDate "~"]\n\n1. d4 0-1\n\n[Event "c"]\n\n1. c4 *\n',
        "raw/2024-06/games-2024-06-p000-00.pgn": b'[Event "other"]\n\n1. c4 *\n',
    }
    for _ in range(2):  # a second run leaves the same games
        got = jobs.files_to_silver_job(spark, files(spark, texts), f"{tmp_path}/silver", "2024-07")
        assert sorted((r.Event, r.UTCDate, r.pos) for r in got.collect()) == [("a", "", 0), ("b", "~", 37), ("c", None, 26)]


def test_quiz_of_all_months(spark, data_dir, tmp_path):
    games = read_games(spark, f"{data_dir}/sf0.01")
    old = spark.createDataFrame(
        [("Blitz", 1, 7, "2023-01", "2023-01-Blitz"), ("Gone", 1, 9, "2024-06", "2024-06-Gone")], schemas.MONTH_KEYS)
    index = {r.Event: {e.Month: tuple(e.Range) for e in r.GameIDs}
             for r in jobs.quiz_all_months_job(spark, games, old, str(tmp_path), min_count=2, cap=10).collect()}
    assert index["Blitz"]["2023-01"] == (1, 7) and "Gone" not in index
    curated = curate.curate_games(games)
    for month in ("2024-01", "2024-06"):
        strata = sampling.stratum_counts(curated.where(F.col("Month") == month), 2)
        cells = strata.groupBy("Event").agg(F.collect_list("count")).orderBy("Event").collect()
        want, first = {}, 1
        for event, counts in cells:  # every band of an event gives as many games as its smallest
            last = first + len(counts) * min(*counts, 10) - 1
            want[event], first = (first, last), last + 1
        assert want and want == {event: r[month] for event, r in index.items() if month in r}


def test_empty_texts_survive_folders(spark, tmp_path):
    rows = [("", 1), (None, 2), ("~", 3), ("~~", 4), ("2024.07.01", 5)]
    storage.write_replacing(spark.createDataFrame(rows, "day string, n int"), f"{tmp_path}/t", ("day",))
    back = storage.from_folders(spark.read.schema("n int, day string").parquet(f"{tmp_path}/t"), "day")
    assert sorted(map(tuple, back.select("n", "day").collect())) == sorted((n, d) for d, n in rows)
