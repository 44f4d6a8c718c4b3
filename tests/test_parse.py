"""The parser against a plain reading of the rules, on made-up archives with
odd rows and on the small tables."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import records
from rookery.sources.tables import read_pgn_lines
from tests import pgn_rules
from tests.frames import diff, same_rows, spark_rows

# Made-up games for the test; players, sites and moves are invented.
GAME_A = [
    '[Event "Rated Blitz game"]', '[Site "https://example.org/g/a"]', '[White "UTCTimeFan"]',
    '[Black "q1"]', '[Result "1-0"]', '[UTCDate "2024.06.01"]', '[UTCTime "00:00:00"]',
    '[WhiteElo "1510"]', '[BlackElo "1540"]', '[Opening "A \\"B\\" C"]', "",
    "1. e4 { [%eval 0.17] } 1... e5 2. Qh5 Nc6 3. Qxf7# 1-0", "",
]
GAME_B = [
    '[Event "Rated Bullet game"]', '[Site "https://example.org/g/b"]', '[Result "0-1"]',
    '[Round "-"]', "", "1. d4 { [%clk 0:00:59] } 1... d5 { [%clk", "0:00:58] } 2. c4 0-1", "",
]
GAME_C_NO_MOVES = ['[Event "Casual Rapid game"]', '[Site "https://example.org/g/c"]', '[Result "*"]', "", "*", ""]
GAME_D_WRAPPED = [
    '[Event "Rated Blitz game"]', '[Site "https://example.org/g/d"]', "",
    "1. e4 e5 2. Nf3 { [%clk 0:02:57]", "[%clk 0:01:09] } 0-1", "",
]
GAME_E_CUT = ['[Event "Rated Blitz game"]', '[Site "https://example.org/g/e"]', '[White "x"]']


def to_rows(path, lines, modified, start=0):
    rows, pos = [], start
    for line in lines:
        rows.append((path, modified, pos, line))
        pos += len(line.encode()) + 1
    return rows


def made_up_lines():
    t1 = dt.datetime(2024, 8, 1, 10, 0)
    t2 = dt.datetime(2024, 8, 2, 10, 0)
    a = "raw/2024-07/games-2024-07-p000-00.pgn"
    b = "raw/2024-07/games-2024-07-p000-01.pgn"
    whole = ["% export"] + GAME_A + GAME_B + GAME_C_NO_MOVES + GAME_D_WRAPPED
    cut = len(["% export"] + GAME_A) + 3          # shard 00 ends inside game B
    rows = to_rows(a, whole[:cut], t2) + to_rows(b, whole[cut:], t1)
    rows += rows[:4]                               # exact copies of some lines
    single = "raw/2024-07/games-2024-07-p000-partial.pgn"
    rows += to_rows(single, GAME_B[4:] + GAME_A + GAME_E_CUT, t1)   # starts and ends inside games
    return rows


@pytest.fixture(scope="module")
def lines_df(spark):
    return spark.createDataFrame(made_up_lines(), schemas.PGN_LINES)


def expected(lines_pdf):
    want = pgn_rules.parse(lines_pdf)
    return [tuple(r) for r in want[["path", "pos"] + schemas.GAME_FIELDS].itertuples(index=False, name=None)]


@pytest.mark.parametrize("block_bytes", [1 << 26, 256, 40])
def test_made_up_archives(spark, lines_df, block_bytes):
    got = records.parse_games(lines_df, block_bytes).select("path", "pos", *schemas.GAME_FIELDS)
    _, got_rows = spark_rows(got)
    want = expected(pd.DataFrame(made_up_lines(), columns=["path", "modified", "pos", "line"]))
    assert same_rows(got_rows, [tuple(None if pd.isna(v) else v for v in r) for r in want]), diff(got_rows, want)
    # A, B (across the shard cut), C (no moves), D (wrapped, ends in a clock
    # comment line) and the partial file's whole game A; not the cut-off E.
    assert len(got_rows) == 5


def test_game_ids_unique_and_split_independent(spark, lines_df):
    big = records.parse_games(lines_df, 1 << 26).select("path", "pos", "GameID").collect()
    small = records.parse_games(lines_df.repartition(7), 40).select("path", "pos", "GameID").collect()
    assert sorted(big) == sorted(small)
    assert len({r.GameID for r in big}) == len(big)


def test_fields_of_made_up_games(spark, lines_df):
    rows = {r.Site: r for r in records.parse_games(lines_df).collect()}
    a = rows["https://example.org/g/a"]
    assert a.White == "UTCTimeFan" and a.Opening == 'A \\"B\\" C' and a.WhiteTitle is None
    assert rows["https://example.org/g/c"].Moves is None
    assert rows["https://example.org/g/b"].Moves == "1. d4 { [%clk 0:00:59] } 1... d5 { [%clk"
    assert rows["https://example.org/g/b"].Month == "2024-07"


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tables_against_rules(spark, data_dir, scale):
    lines = spark.read.schema(schemas.PGN_LINES).parquet(f"{data_dir}/{scale}/pgn_lines.parquet")
    want = expected(lines.toPandas())
    for block_bytes in (1 << 26, 2048):
        _, got = spark_rows(records.parse_games(lines, block_bytes).select("path", "pos", *schemas.GAME_FIELDS))
        want_rows = [tuple(None if pd.isna(v) else v for v in r) for r in want]
        assert same_rows(got, want_rows), diff(got, want_rows)


def test_assign_game_ids_and_pivot(spark, data_dir):
    lines = spark.read.schema(schemas.PGN_LINES).parquet(f"{data_dir}/odd/pgn_lines.parquet")
    ids = pgn_rules.running_ids(lines.toPandas())
    got = {(r.path, r.pos): r.GameID for r in records.assign_game_ids(lines, 4096).collect()}
    assert got == ids
    pivot = records.pivot_games(lines, 4096)
    assert pivot.count() == len(set(ids.values()))


def test_records_and_quarantine_cover_every_line(spark, lines_df):
    distinct = lines_df.select("path", "pos").distinct().count()
    recs = records.records(lines_df, max_records=2, block_bytes=64)
    in_records = recs.select(F.size(F.split("record", "\n")).alias("n")).agg(F.sum("n")).first()[0]
    quarantined = records.quarantine_lines(lines_df, 64)
    lead = quarantined.where("reason = 'lead'").count()
    # Every distinct line is in exactly one record or is lead text (trailing
    # empty lines of a record are trimmed from its text).
    trimmed = lines_df.where("line = ''").select("path", "pos").distinct().count()
    assert in_records + lead <= distinct and in_records + lead >= distinct - trimmed
    shards = {(r.archive, r.shard) for r in recs.collect()}
    assert ("raw/2024-07/games-2024-07-p000.pgn", 1) in shards
    reasons = {r.reason for r in quarantined.collect()}
    assert reasons == {"lead", "incomplete"}


def test_archive_inventory(spark, lines_df):
    inv = {r.path: r for r in records.archive_inventory(lines_df, 128).collect()}
    first = inv["raw/2024-07/games-2024-07-p000-00.pgn"]
    assert first.lead_lines == 1 and first.n_games == 2 and first.n_complete == 2
    second = inv["raw/2024-07/games-2024-07-p000-01.pgn"]
    assert second.n_games == 2 and second.lead_lines == len(GAME_B) - 3
    partial = inv["raw/2024-07/games-2024-07-p000-partial.pgn"]
    assert partial.n_games == 2 and partial.n_complete == 1


def test_heavily_copied_file_is_deduplicated_before_routing(spark):
    rows = made_up_lines()
    copied = rows + [r for r in rows if r[0].endswith("-00.pgn")] * 9
    once = spark.createDataFrame(rows, schemas.PGN_LINES)
    many = spark.createDataFrame(copied, schemas.PGN_LINES)
    got = records.parse_games(many, 128)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, records.parse_games(once, 128).collect()))
    got.collect()
    final = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Exchange hashpartitioning(path" in final


def test_long_record_is_spread_over_blocks(spark):
    from rookery.operators.framing import frame_lines

    t = dt.datetime(2024, 8, 1)
    # A made-up game whose record carries a long stretch of clock comments
    # between its tags and its movetext.
    long_game = GAME_A[:6] + [f"[%clk 0:00:{i % 60:02d}] }} filler {i}" for i in range(400)] + GAME_A[6:]
    rows = to_rows("raw/2024-07/games-2024-07-p001-00.pgn", long_game + GAME_B, t)
    df = spark.createDataFrame(rows, schemas.PGN_LINES)
    framed = frame_lines(df, 512)
    assert "far_tail" in framed.columns
    blocks = framed.where(F.col("rec_pos") == 0).select("dest_blk").distinct().count()
    assert blocks > 5
    got = records.parse_games(df, 512).select("path", "pos", *schemas.GAME_FIELDS)
    _, got_rows = spark_rows(got)
    want = expected(pd.DataFrame(rows, columns=["path", "modified", "pos", "line"]))
    want_rows = [tuple(None if pd.isna(v) else v for v in r) for r in want]
    assert same_rows(got_rows, want_rows), diff(got_rows, want_rows)
    assert len(got_rows) == 2


def test_only_tag_lines_and_movetext_give_fields(spark):
    # Made up: a comment that quotes a tag, and a tag named like the movetext.
    text = ['[Event "x"]', '% note [White "ghost"] here', '[Moves "none"]', '[White "ann"]', "", "1. e4 e5 1-0", ""]
    rows = to_rows("raw/2024-07/games-2024-07-p001-01.pgn", text, made_up_lines()[0][1])
    game = records.parse_games(spark.createDataFrame(rows, schemas.PGN_LINES)).first()
    assert (game.White, game.Moves) == ("ann", "1. e4 e5 1-0")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_inventory(spark, data_dir, scale):
    table = read_pgn_lines(spark, f"{data_dir}/{scale}")
    want = {}
    for record in pgn_rules.records(table.toPandas()):
        if any(not pgn_rules.TAG.match(x) and x.endswith(pgn_rules.RESULTS) for x in record["lines"]):
            month = record["path"].split("/")[-2]
            for tag in {x[1:].split(" ")[0] for x in record["lines"] if pgn_rules.TAG.match(x)}:
                want[month, tag] = want.get((month, tag), 0) + 1
    got = {(r.Month, r.tag): (r.games, r.kept) for r in records.tag_inventory(table, 4096).collect()}
    assert got == {key: (n, key[1] in pgn_rules.FIELDS and key[1] != "Moves") for key, n in want.items()}
