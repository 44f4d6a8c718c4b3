"""Moves, openings, evaluation losses and players against plain Python on small and given games."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rookery.operators import curate, moves
from rookery.plans import table_queries as q
from rookery.sources.tables import read_games
from tests.frames import same_rows, spark_rows


def split_moves(text):
    """[san, eval, clock] of each move, read character by character."""
    found, at = [], 0
    while at < len(text):
        if text[at] == "{":
            end = text.find("}", at)
            end = len(text) if end < 0 else end
            note = text[at:end]
            if found:
                if found[-1][1] is None and (e := re.search(r"\[%eval ([^\]]*)\]", note)):
                    found[-1][1] = e[1]
                if found[-1][2] is None and (c := re.search(r"\[%clk (\d+):(\d\d):(\d\d)\]", note)):
                    found[-1][2] = int(c[1]) * 3600 + int(c[2]) * 60 + int(c[3])
            at = end + 1
        elif text[at] == " ":
            at += 1
        else:
            end = at
            while end < len(text) and text[end] not in " {":
                end += 1
            piece = re.sub(r"^\d+\.+", "", text[at:end])
            if piece and piece not in ("1-0", "0-1", "1/2-1/2", "*"):
                found.append([piece, None, None])
            at = end
    return found


@pytest.mark.parametrize("text, want", [
    ("1. e4 { [%eval 0.17] [%clk 0:03:00] } 1... c5 1-0", [(1, "e4", "0.17", 180), (2, "c5", None, None)]),
    ("1.e4{a}{[%eval #-3]}e5 {open [%clk 1:00:01]", [(1, "e4", "#-3", None), (2, "e5", None, 3601)]),
    ("{ only } 1. *", None), ("", None), (None, None),
])
def test_move_list(spark, text, want):
    row = spark.createDataFrame([(text,)], "m string").select(moves.move_list(F.col("m"))).first()[0]
    assert [tuple(m) for m in row or []] == (want or [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_moves_and_reports_match_plain_python(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    games = read_games(spark, tables).collect()
    want, lines = [], defaultdict(Counter)
    for g in games:
        own = split_moves(g.Moves or "")
        want += [(g.GameID, g.Month, g.Site, i + 1, *m) for i, m in enumerate(own)]
        for n in range(1, min(10, len(own)) + 1):
            lines[" ".join(m[0] for m in own[:n]), n].update(["games", g.Result])
    assert same_rows(spark_rows(q.moves_table_job(spark, tables))[1], want)
    explorer = [(*k, c["games"], c["1-0"], c["1/2-1/2"], c["0-1"]) for k, c in lines.items()]
    got = q.opening_explorer(spark, tables).select("line", "ply", "games", "white_wins", "draws", "black_wins")
    assert same_rows(spark_rows(got)[1], explorer)

    losses = defaultdict(list)
    for g in curate.add_elo_range(curate.cast_ratings(curate.quiz_filter(read_games(spark, tables)))).collect():
        evals = [float(e) if e and re.fullmatch(r"[+-]?\d+(\.\d+)?", e) else None for _, e, _ in split_moves(g.Moves)]
        for i in range(1, len(evals)):
            if evals[i] is not None and evals[i - 1] is not None:
                losses[g.EloRange].append(max(0.0, (evals[i - 1] - evals[i]) * (1 if i % 2 == 0 else -1)))
    got = {r.EloRange: (r.moves, r.mean_loss) for r in q.eval_loss_by_elo_range(spark, tables).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in losses.items()}

    players = defaultdict(list)
    for g in games:
        for name, elo in ((g.White, g.WhiteElo), (g.Black, g.BlackElo)):
            if name is not None:
                players[name, g.Month].append(int(elo) if re.fullmatch(r" *[+-]?\d+ *", elo or "") else None)
    rated = {k: [r for r in v if r is not None] for k, v in players.items()}
    assert same_rows(
        spark_rows(q.player_rating_history(spark, tables))[1],
        [(*k, len(v), min(rated[k], default=None), max(rated[k], default=None)) for k, v in players.items()],
    )
