"""Column functions on hand-made values, including the odd ones."""

import pytest
from pyspark.sql import functions as F

from rookery.functions import games as G
from rookery.functions import pgn


def one(spark, expr, *values, schema="a string, b string, c string"):
    cols = [c.strip().split()[0] for c in schema.split(",")]
    row = list(values) + [None] * (len(cols) - len(values))
    return spark.createDataFrame([tuple(row)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("text,want", [("+6", 6), ("-6", -6), ("?", None), ("", None), (None, None),
                                        (" 1500 ", 1500), ("99999999999", None), ("1e3", None)])
def test_rating(spark, text, want):
    assert one(spark, G.rating(F.col("a")), text) == want


@pytest.mark.parametrize("moves,want", [
    ("1. e4 e5 2. Nf3 1-0", 2),
    ("1. e4 { [%eval 0.17] } 1... e5 0-1", 1),
    ("1-0", 0),
    (None, 0),
    ("1. e4 { see 77. here } *", 77),
    ("1. e4 e5 2. Nf3 Nc6 12... Qh4# 0-1", 12),
    ("1. e4 { [%eval 0.17] } *", 1),
])
def test_number_of_moves(spark, moves, want):
    assert one(spark, G.number_of_moves(F.col("a")), moves) == want


@pytest.mark.parametrize("w,b,want", [(599, 600, 0), (600, 600, 600), (1499, 1500, 1200),
                                      (3300, 3300, 3000), (None, 1500, None), (900, 901, 900)])
def test_elo_range(spark, w, b, want):
    got = one(spark, G.elo_range(F.col("a"), F.col("b")), w, b, schema="a int, b int")
    assert got == want


@pytest.mark.parametrize("result,term,moves,want", [
    ("1-0", "Normal", "1. e4 Qh7# 1-0", "White wins by checkmate"),
    ("0-1", "Normal", "1. e4 { [%eval #-2] } 0-1", "Black wins by resignation"),
    ("1/2-1/2", "Time forfeit", "1. e4 1/2-1/2", "Draw"),
    ("1-0", "Normal", None, "End of Game"),
    ("0-1", "Time forfeit", None, "Black wins on time"),
    ("*", "Normal", "1. e4 *", "End of Game"),
    (None, None, None, "End of Game"),
])
def test_result_comment(spark, result, term, moves, want):
    assert one(spark, G.result_comment(F.col("a"), F.col("b"), F.col("c")), result, term, moves) == want


@pytest.mark.parametrize("event,want", [
    ("Rated Bullet swiss https://example.org/s/1", "Bullet"),
    ("Rated Standard game", "Rapid"),
    ("Casual Blitz game", "Casual Blitz"),
    ("rated blitz game", "rated blitz"),
    ("Rated Blitz game ", "Blitz"),
    ("Rated Blitz tournament https://example.org/t/1", "Blitz"),
])
def test_speed_class(spark, event, want):
    assert one(spark, G.speed_class(F.col("a")), event) == want


def test_opening_comment_null_parts(spark):
    assert one(spark, G.opening_comment(F.col("a"), F.col("b"), F.col("c")), None, "X", "1. e4") is None
    assert one(spark, G.opening_comment(F.col("a"), F.col("b"), F.col("c")), "B10", "X", "1. e4") == "{ B10 X } 1. e4"


@pytest.mark.parametrize("line,key,value", [
    ('[Opening "A \\"B\\" C"]', "Opening", 'A \\"B\\" C'),
    ("0-1", "", ""),
    ("12. Nf3 { [%eval 0.2] }", "%eval", ""),
    ("1. e4 e5 1-0", "Moves", "1. e4 e5 1-0"),
    ('[Round "-"]', "Round", "-"),
    ('[White "UTCTimeFan"]', "White", "UTCTimeFan"),
])
def test_tag_key_value(spark, line, key, value):
    assert one(spark, pgn.tag_key(F.col("a")), line) == key
    assert one(spark, pgn.tag_value(F.col("a")), line) == value


@pytest.mark.parametrize("path,archive,shard,month", [
    ("raw/2024-07/games-2024-07-p000-03.pgn", "raw/2024-07/games-2024-07-p000.pgn", 3, "2024-07"),
    ("raw/2024-06/games-2024-06-p000-resend (1).pgn", "raw/2024-06/games-2024-06-p000-resend (1).pgn", 0, "2024-06"),
    ("raw/2024-08/games-2024-08-full.pgn", "raw/2024-08/games-2024-08-full.pgn", 0, "2024-08"),
    ("raw/2024-07/games-2024-07-p000-11.pgn.zst", "raw/2024-07/games-2024-07-p000.pgn", 11, "2024-07"),
])
def test_archive_naming(spark, path, archive, shard, month):
    assert one(spark, pgn.archive_of(F.col("a")), path) == archive
    assert one(spark, pgn.shard_of(F.col("a")), path) == shard
    assert one(spark, pgn.month_of(F.col("a")), path) == month


@pytest.mark.parametrize("line,want", [
    ("1. e4 e5 0-1", True), ("0-1", True), ("*", True), ("[%clk 0:01:09] } 0-1", True),
    ('[Result "1-0"]', False), ("1. e4 e5 {fine}1-0", True), ("1. e4 e5 2-0", False), ("1. e4 e5", False),
    ('[Result  "1-0', True),
])
def test_result_line(spark, line, want):
    assert one(spark, pgn.is_result_line(F.col("a")), line) is want
