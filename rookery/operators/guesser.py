"""Guessing a game's rating band from what a quiz player sees.

The quiz shows the moves with their clock and evaluation comments, the speed
class and the outcome, never the ratings.  Features are computed per game
with built-in array functions over the movetext (no Python per row); a random
forest from Spark ML learns the band.  Games are split into training and
held-out sets by a hash of their URL, so the split is stable across runs and
partitionings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.curate import MIN_MOVES

BAND_WIDTH = 300
HOLDOUT_BUCKETS = 5          # one bucket in five is held out
MATE_EVAL = 20.0             # a mate score counts as this many pawns
BLUNDER_SWING = 2.0          # an evaluation swing this large counts as a blunder

NUMERIC_FEATURES = [
    "moves", "base_secs", "increment_secs", "n_clocks", "first_clock", "last_clock", "min_clock",
    "mean_spent", "max_spent", "n_evals", "mean_abs_eval", "max_swing", "blunder_rate",
    "capture_rate", "check_rate", "castles", "promotions", "last_eval",
]
CATEGORICAL_FEATURES = ["Event", "ResultComment", "Termination"]


def _clocks(moves: Column) -> Column:
    """Clock readings in seconds, in move order."""
    texts = F.regexp_extract_all(moves, F.lit(r"\[%clk ([0-9]+:[0-9]{2}:[0-9]{2})\]"), F.lit(1))
    return F.transform(texts, lambda t: (
        F.split(t, ":")[0].cast("int") * 3600 + F.split(t, ":")[1].cast("int") * 60 + F.split(t, ":")[2].cast("int")
    ).cast("double"))


def _evals(moves: Column) -> Column:
    """Engine evaluations in pawns, mate scores as +/- MATE_EVAL."""
    texts = F.regexp_extract_all(moves, F.lit(r"\[%eval (#?-?[0-9.]+)\]"), F.lit(1))
    return F.transform(texts, lambda t: F.when(
        t.startswith("#"),
        F.when(t.startswith("#-"), F.lit(-MATE_EVAL)).otherwise(F.lit(MATE_EVAL)),
    ).otherwise(F.greatest(F.least(t.try_cast("double"), F.lit(MATE_EVAL)), F.lit(-MATE_EVAL))))


def _steps(values: Column, fn) -> Column:
    """fn(previous, current) for every pair of consecutive elements."""
    pairs = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(values), F.lit(2))),
        lambda i: fn(F.try_element_at(values, i - 1), F.try_element_at(values, i)),
    )
    return F.filter(pairs, lambda x: x.isNotNull())


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return F.when(F.size(values) > 0, total / F.size(values)).otherwise(F.lit(0.0))


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))).cast("double")


def game_features(curated: DataFrame) -> DataFrame:
    """Per curated game: the features a quiz player could see, and ``label``
    (the band number, ``EloRange / 300``)."""
    moves = F.coalesce(F.col("Moves"), F.lit(""))
    n_moves = F.greatest(F.col("NumberOfMoves").cast("double"), F.lit(1.0))
    base = F.split(F.col("TimeControl"), r"\+")
    with_arrays = curated.select(
        "Site", "Month", "EloRange", "Event", "ResultComment", "Termination",
        F.col("NumberOfMoves").cast("double").alias("moves"),
        F.coalesce(F.try_element_at(base, F.lit(1)).try_cast("double"), F.lit(0.0)).alias("base_secs"),
        F.coalesce(F.try_element_at(base, F.lit(2)).try_cast("double"), F.lit(0.0)).alias("increment_secs"),
        _clocks(moves).alias("_clk"),
        _evals(moves).alias("_ev"),
        moves.alias("_text"),
        n_moves.alias("_n"),
    )
    clk, ev = F.col("_clk"), F.col("_ev")
    # A player's clock is every other reading; time spent is the drop from
    # their previous reading (negative drops are increments, counted as 0).
    white = F.filter(clk, lambda _, i: i % 2 == 0)
    black = F.filter(clk, lambda _, i: i % 2 == 1)
    spent = F.concat(
        _steps(white, lambda a, b: F.greatest(a - b, F.lit(0.0))),
        _steps(black, lambda a, b: F.greatest(a - b, F.lit(0.0))),
    )
    swings = _steps(ev, lambda a, b: F.abs(b - a))
    feats = with_arrays.select(
        "Site", "Month", "EloRange", "Event", "ResultComment", "Termination",
        "moves", "base_secs", "increment_secs",
        F.size(clk).cast("double").alias("n_clocks"),
        F.coalesce(F.try_element_at(clk, F.lit(1)), F.lit(0.0)).alias("first_clock"),
        F.coalesce(F.try_element_at(clk, F.lit(-1)), F.lit(0.0)).alias("last_clock"),
        F.coalesce(F.array_min(clk), F.lit(0.0)).alias("min_clock"),
        _mean(spent).alias("mean_spent"),
        F.coalesce(F.array_max(spent), F.lit(0.0)).alias("max_spent"),
        F.size(ev).cast("double").alias("n_evals"),
        _mean(F.transform(ev, lambda x: F.abs(x))).alias("mean_abs_eval"),
        F.coalesce(F.array_max(swings), F.lit(0.0)).alias("max_swing"),
        (F.size(F.filter(swings, lambda s: s >= BLUNDER_SWING)) / F.col("_n")).alias("blunder_rate"),
        (_count(F.col("_text"), "x") / F.col("_n")).alias("capture_rate"),
        (_count(F.col("_text"), r"\+") / F.col("_n")).alias("check_rate"),
        _count(F.col("_text"), "O-O").alias("castles"),
        _count(F.col("_text"), "=").alias("promotions"),
        F.coalesce(F.try_element_at(ev, F.lit(-1)), F.lit(0.0)).alias("last_eval"),
    )
    return feats.withColumn("label", (F.col("EloRange") / BAND_WIDTH).cast("double"))


def split_holdout(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and held-out games, by a hash of the game URL."""
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("Site"), F.lit(""))), F.lit(HOLDOUT_BUCKETS))
    return features.where(bucket != 0), features.where(bucket == 0)


def build_pipeline(num_trees: int = 60, max_depth: int = 8, seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features",
        handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, forest])


@dataclass
class BandGuesser:
    model: PipelineModel
    holdout: DataFrame

    def predictions(self) -> DataFrame:
        """Held-out games with their true and guessed bands."""
        scored = self.model.transform(self.holdout)
        guessed = (F.col("prediction") * BAND_WIDTH).cast("int")
        return scored.select(
            "Site", "Month", "Event", "EloRange", guessed.alias("guessed_band"),
            (guessed == F.col("EloRange")).alias("correct"),
            (F.abs(guessed - F.col("EloRange")) <= BAND_WIDTH).alias("within_one_band"),
        )


def train_band_guesser(curated: DataFrame, num_trees: int = 60, max_depth: int = 8,
                       seed: int = 7) -> BandGuesser:
    """Fit the guesser on the training games of ``curated``."""
    features = game_features(curated.where(F.col("NumberOfMoves") >= MIN_MOVES))
    train, holdout = split_holdout(features)
    model = build_pipeline(num_trees, max_depth, seed).fit(train)
    return BandGuesser(model, holdout)
