"""Performance ratings against a plain search per player."""

import re

import pytest

from rookery.operators.analytics import performance_ratings
from rookery.sources.tables import read_games


def plain(games):
    met = {}
    for g in games:
        for own, other, won in (("White", "Black", "1-0"), ("Black", "White", "0-1")):
            rating = re.fullmatch(r" *([+-]?[0-9]+) *", g[f"{other}Elo"] or "")
            if g.Result in ("1-0", "0-1", "1/2-1/2") and g[own] is not None and rating:
                points = 0.5 if g.Result == "1/2-1/2" else float(g.Result == won)
                met.setdefault((g[own], g.Month), []).append((int(rating[1]), points))
    out = {}
    for player, rows in met.items():
        points = sum(p for _, p in rows)
        low, high = -20000.0, 20000.0
        for _ in range(80):
            middle = (low + high) / 2
            if sum(1 / (1 + 10 ** ((r - middle) / 400)) for r, _ in rows) > points:
                high = middle
            else:
                low = middle
        out[player] = (len(rows), points, low if 0 < points < len(rows) else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_performance_of_every_player(spark, data_dir, scale):
    games = read_games(spark, f"{data_dir}/{scale}")
    want = plain(games.collect())
    got = {(r.player, r.Month): r for r in performance_ratings(games).collect()}
    assert got.keys() == want.keys()
    for player, (n, points, performance) in want.items():
        assert (got[player].games, got[player].points) == (n, points)
        assert got[player].performance == (performance if performance is None else pytest.approx(performance, abs=1e-6))
