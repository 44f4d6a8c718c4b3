"""The rating-band guesser: features, a stable holdout and held-out accuracy."""

import random

from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import guesser


def made_up_curated(spark, n=1500, seed=3):
    """Made-up curated games in which the band shows in the play: stronger
    bands blunder less (smaller evaluation swings) and use more clock."""
    rnd = random.Random(seed)
    bands = [900, 1500, 2100]
    rows = []
    for i in range(n):
        band = bands[i % 3]
        skill = bands.index(band)
        moves, ev, clk = [], 0.0, 300
        for m in range(1, 31):
            ev += rnd.gauss(0, 3.0 - skill)
            clk -= rnd.randint(1, 3 + 4 * skill)
            moves.append(f"{m}. e4 {{ [%eval {ev:.2f}] [%clk 0:{max(clk, 0) // 60:02d}:{max(clk, 0) % 60:02d}] }}")
        text = " ".join(moves) + " 1-0 { White wins by resignation }"
        rows.append((i, "2024.06.01", "Blitz", "300+0", "X", "A00", f"https://example.org/g/{i}", "Normal",
                     text, "1-0", "w", None, 1500, 5, "b", None, 1500, -5, 0, 30, band,
                     "White wins by resignation", "2024-06"))
    return spark.createDataFrame(rows, schemas.CURATED)


def test_features_from_movetext(spark):
    df = made_up_curated(spark, n=3)
    row = guesser.game_features(df).where("Site = 'https://example.org/g/0'").first()
    assert row.n_evals == 30 and row.n_clocks == 30 and row.moves == 30
    assert row.base_secs == 300 and row.increment_secs == 0
    assert row.label == 3.0


def test_holdout_is_stable(spark):
    feats = guesser.game_features(made_up_curated(spark, n=200))
    _, a = guesser.split_holdout(feats)
    _, b = guesser.split_holdout(feats.repartition(7))
    assert sorted(r.Site for r in a.collect()) == sorted(r.Site for r in b.collect())
    assert 0 < a.count() < 200


def test_learns_bands_better_than_majority(spark):
    model = guesser.train_band_guesser(made_up_curated(spark), num_trees=30, max_depth=6)
    preds = model.predictions()
    accuracy = preds.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    majority = preds.groupBy("EloRange").count().agg(F.max("count")).first()[0] / preds.count()
    assert accuracy > majority + 0.25
