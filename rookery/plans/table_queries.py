"""Every query as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the archive tables as ``<name>.parquet``: raw lines
(``pgn_lines``), silver games (``games``), month keys, the document collection
and its pending batch, and the ingest ledger.  Queries that write take the
folder to write under from the session's shared checkpoint folder, so every
run writes somewhere new and never into ``tables_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import (
    analytics, approx, curate, documents, keys, moves, quality, records, sampling,
)
from rookery.plans import jobs
from rookery.session import run_dir
from rookery.sources import archives
from rookery.sources.tables import read_table

DEFAULT_NOW = dt.datetime(2024, 7, 1, 3, 0, 0, tzinfo=dt.timezone.utc)


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "pgn_lines")


def _games(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "games")


def _month(spark: SparkSession, d: str, month: str) -> DataFrame:
    return _games(spark, d).where(F.col("Month") == month)


def _docs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "game_docs")


# Raw text to games -----------------------------------------------------------

def parse_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_games(_lines(spark, tables_dir))


def reshard_archive(spark: SparkSession, tables_dir: str, max_records: int = 100000) -> DataFrame:
    """Cut every archive into shards of whole records and write each shard as
    its own PGN text file; returns the records with their shard numbers."""
    table = run_dir(spark, "records")
    records.records(_lines(spark, tables_dir), max_records).write.parquet(table)
    recs = spark.read.parquet(table)
    archives.write_shards(recs, run_dir(spark, "reshard"))
    return recs


def filter_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.filter_lines(_lines(spark, tables_dir))


def extract_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.line_keys(_lines(spark, tables_dir))


def mark_game_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.mark_game_start(_lines(spark, tables_dir))


def assign_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.assign_game_ids(_lines(spark, tables_dir))


def pivot_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.pivot_games(_lines(spark, tables_dir))


def drop_incomplete_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.drop_incomplete_games(_lines(spark, tables_dir))


def count_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.count_games(records.parse_games(_lines(spark, tables_dir)))


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.archive_inventory(_lines(spark, tables_dir))


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines outside every complete game, written to a quarantine table."""
    out = run_dir(spark, "quarantine")
    records.quarantine_lines(_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def redelivered_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.redelivered_games(records.games_with_arrival(_lines(spark, tables_dir)))


def late_archives(spark: SparkSession, tables_dir: str, grace_days: int = 7) -> DataFrame:
    return quality.late_archives(_lines(spark, tables_dir), grace_days)


# Monthly jobs ------------------------------------------------------------------

def silver_month_job(spark: SparkSession, tables_dir: str, month: str = "2024-07") -> DataFrame:
    root = run_dir(spark, "silver")
    return jobs.silver_month_job(spark, _lines(spark, tables_dir), root, month)


def analyze_month_job(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    run = jobs.analyze_month_job(spark, _month(spark, tables_dir, month), run_dir(spark, "analysis"), month)
    return run.games_with_eval.select(*schemas.GAMES.fieldNames())


def curate_month_job(spark: SparkSession, tables_dir: str, month: str = "2024-07") -> DataFrame:
    return jobs.curate_month_job(spark, _lines(spark, tables_dir), run_dir(spark, "curated"), month)


def sample_month_job(spark: SparkSession, tables_dir: str, month: str = "2024-06",
                     min_count: int = sampling.MIN_COUNT, cap: int = sampling.CAP,
                     seed: int = sampling.SEED) -> DataFrame:
    return jobs.sample_month_job(spark, _month(spark, tables_dir, month), run_dir(spark, "gold"),
                                 month, min_count, cap, seed)


def key_index_job(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    return jobs.key_index_job(spark, _docs(spark, tables_dir), read_table(spark, tables_dir, "month_keys"),
                              run_dir(spark, "keys"), month)


def backfill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.backfill_months(spark, _docs(spark, tables_dir), read_table(spark, tables_dir, "month_keys"),
                                run_dir(spark, "backfill"))


def publish_documents_job(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return jobs.publish_documents_job(
        spark, read_table(spark, tables_dir, "doc_updates"), _docs(spark, tables_dir),
        run_dir(spark, "documents"), now,
    )


def run_month_default(spark: SparkSession, tables_dir: str, month: str = "2024-07") -> DataFrame:
    return jobs.run_month_default(spark, _lines(spark, tables_dir), run_dir(spark, "default"), month).games_with_eval


def run_month_quiz(spark: SparkSession, tables_dir: str, month: str = "2024-07",
                   now: dt.datetime = DEFAULT_NOW, min_count: int = 1) -> DataFrame:
    """Publish one month's games; every cell counts, so that small archives have a quiz."""
    return jobs.run_month_quiz(
        spark, _lines(spark, tables_dir), read_table(spark, tables_dir, "month_keys"),
        _docs(spark, tables_dir), run_dir(spark, "quiz"), month, now, min_count,
    )


def restart_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.resume_ingest(spark, _lines(spark, tables_dir), read_table(spark, tables_dir, "ingested_files"),
                              run_dir(spark, "ingest"))


def read_silver_month(spark: SparkSession, tables_dir: str, month: str = "2024-03") -> DataFrame:
    """One month read back from the store that all silver games are first put in."""
    root = jobs.store_silver(_games(spark, tables_dir), f"{run_dir(spark, 'silver')}/games")
    return jobs.read_silver(spark, root, month).select(*schemas.GAMES.fieldNames())


# Curation ------------------------------------------------------------------------

def games_with_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.has_eval(_games(spark, tables_dir))


def filter_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.event_type(_games(spark, tables_dir))


def filter_termination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.termination(_games(spark, tables_dir))


def filter_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.no_bots(_games(spark, tables_dir))


def filter_rating_gap(spark: SparkSession, tables_dir: str, max_gap: int = curate.MAX_GAP) -> DataFrame:
    return curate.rating_gap(_games(spark, tables_dir), max_gap)


def filter_rating_swing(spark: SparkSession, tables_dir: str, max_swing: int = curate.MAX_SWING) -> DataFrame:
    return curate.rating_swing(_games(spark, tables_dir), max_swing)


def filter_min_moves(spark: SparkSession, tables_dir: str, min_moves: int = curate.MIN_MOVES) -> DataFrame:
    return curate.min_moves(_games(spark, tables_dir), min_moves)


def cast_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.cast_ratings(_games(spark, tables_dir))


def elo_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.add_elo_diff(_games(spark, tables_dir))


def count_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.add_number_of_moves(_games(spark, tables_dir))


def elo_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.add_elo_range(_games(spark, tables_dir))


def prepend_opening_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.prepend_opening_comment(_games(spark, tables_dir))


def result_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.add_result_comment(_games(spark, tables_dir))


def normalize_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.normalize_event(_games(spark, tables_dir))


def curate_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.curate_games(_games(spark, tables_dir))


def curation_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.curation_funnel(_games(spark, tables_dir))


# Sampling and keys ---------------------------------------------------------------

def _curated_month(spark: SparkSession, d: str, month: str) -> DataFrame:
    return curate.curate_games(_month(spark, d, month))


def stratum_counts(spark: SparkSession, tables_dir: str, month: str = "2024-06",
                   min_count: int = sampling.MIN_COUNT) -> DataFrame:
    return sampling.stratum_counts(_curated_month(spark, tables_dir, month), min_count)


def distinct_events(spark: SparkSession, tables_dir: str, month: str = "2024-06",
                    min_count: int = sampling.MIN_COUNT) -> DataFrame:
    return sampling.distinct_events(sampling.stratum_counts(_curated_month(spark, tables_dir, month), min_count))


def sample_fractions(spark: SparkSession, tables_dir: str, month: str = "2024-06",
                     min_count: int = sampling.MIN_COUNT, cap: int = sampling.CAP) -> DataFrame:
    strata = sampling.stratum_counts(_curated_month(spark, tables_dir, month), min_count)
    return sampling.sample_fractions(strata, cap).select("Event", "EloRange", "count", "sample_fraction")


def sample_stratified_exact(spark: SparkSession, tables_dir: str, month: str = "2024-06",
                            min_count: int = sampling.MIN_COUNT, cap: int = sampling.CAP,
                            seed: int = sampling.SEED) -> DataFrame:
    return sampling.sample_stratified_exact(_curated_month(spark, tables_dir, month), min_count, cap, seed)


def sample_stratified_bernoulli(spark: SparkSession, tables_dir: str, month: str = "2024-06",
                                min_count: int = sampling.MIN_COUNT, cap: int = sampling.CAP,
                                seed: int = sampling.SEED) -> DataFrame:
    return sampling.sample_stratified_bernoulli(_curated_month(spark, tables_dir, month), min_count, cap, seed)


def union_samples(spark: SparkSession, tables_dir: str, min_count: int = sampling.MIN_COUNT,
                  cap: int = sampling.CAP, seed: int = sampling.SEED) -> DataFrame:
    """One balanced sample over all months, merged from the stored samples of each."""
    samples = jobs.month_samples_job(spark, _games(spark, tables_dir), f"{run_dir(spark, 'samples')}/months", cap, seed)
    return sampling.balanced_sample(samples, min_count, cap, seed)


def number_games(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    return sampling.number_games(_curated_month(spark, tables_dir, month), month)


def game_keys(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    return keys.game_keys(_docs(spark, tables_dir), month)


def event_id_ranges(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    return keys.event_id_ranges(_docs(spark, tables_dir), month)


def range_keys(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    return keys.range_keys(keys.event_id_ranges(_docs(spark, tables_dir), month), month)


def nest_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.nest_range(read_table(spark, tables_dir, "month_keys"))


def union_months(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    new = keys.range_keys(keys.event_id_ranges(_docs(spark, tables_dir), month), month)
    return keys.union_months(read_table(spark, tables_dir, "month_keys"), new, month)


def consolidate_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of every month's ranges, written as JSON lines."""
    out = run_dir(spark, "index")
    keys.consolidate_ranges(read_table(spark, tables_dir, "month_keys")).write.json(out)
    return spark.read.schema(schemas.KEY_INDEX).json(out)


def range_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.range_consistency(read_table(spark, tables_dir, "month_keys"))


def sample_audit(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    return keys.documents_of_month(_docs(spark, tables_dir), month).groupBy("Event", "EloRange").agg(
        F.count(F.lit(1)).alias("count"))


# Documents -----------------------------------------------------------------------

def stamp_updated(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return documents.stamp_updated(_docs(spark, tables_dir), now).select("_id", "Updated")


def to_documents(spark: SparkSession, tables_dir: str, month: str = "2024-06",
                 now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """A month's curated games, numbered, as documents written keyed by _id."""
    docs = documents.to_documents(sampling.number_games(_curated_month(spark, tables_dir, month), month), now)
    out = run_dir(spark, "documents")
    docs.write.parquet(out)
    return spark.read.schema(schemas.DOCUMENTS).parquet(out)


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection, stored by month, after the batch was merged into it."""
    return jobs.upsert_documents_job(
        spark, read_table(spark, tables_dir, "doc_updates"), _docs(spark, tables_dir),
        f"{run_dir(spark, 'collection')}/documents")


def stale_documents(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    return documents.stale_documents(_docs(spark, tables_dir), read_table(spark, tables_dir, "doc_updates"), month)


def documents_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as JSON objects, also written as JSON lines for a store."""
    out = run_dir(spark, "documents-json")
    docs = documents.documents_as_json(_docs(spark, tables_dir))
    docs.select("doc").write.text(out)
    return docs


# Reports -------------------------------------------------------------------------

def opening_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.opening_counts(_games(spark, tables_dir))


def top_openings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_openings(_games(spark, tables_dir), k)


def white_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.white_win_rate(_games(spark, tables_dir))


def termination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.termination_counts(_games(spark, tables_dir))


def rank_terminations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rank_terminations(_games(spark, tables_dir))


def opening_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.opening_counts_by_month(_games(spark, tables_dir))


def opening_white_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.opening_white_score(_games(spark, tables_dir))


def win_rate_by_elo_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.win_rate_by_elo_range(curate.curate_games(_games(spark, tables_dir)))


def termination_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.termination_by_event(_games(spark, tables_dir))


def result_comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.result_comment_counts(curate.curate_games(_games(spark, tables_dir)))


def top_players(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return analytics.top_players(_games(spark, tables_dir), k)


def eval_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.eval_share_by_month(_games(spark, tables_dir))


def moves_by_elo_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.moves_by_elo_range(curate.curate_games(_games(spark, tables_dir)))


def rating_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rating_gap_histogram(_games(spark, tables_dir))


def games_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.games_per_day(_games(spark, tables_dir))


def title_game_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.title_game_counts(_games(spark, tables_dir))


def month_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.month_event_counts(_games(spark, tables_dir))


def curated_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.curated_month_summary(curate.curate_games(_games(spark, tables_dir)))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_players(_games(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_rating_quantiles(_games(spark, tables_dir))


def approx_top_openings(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return approx.approx_top_openings(_games(spark, tables_dir), share)


# Quality ---------------------------------------------------------------------------

def validate_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games with their problem codes, written in one pass to two tables:
    ``route=silver`` for clean games and ``route=quarantine`` for the rest."""
    checked = quality.validate_games(_games(spark, tables_dir))
    out = run_dir(spark, "validated")
    route = F.when(F.size("problems") == 0, F.lit("silver")).otherwise(F.lit("quarantine"))
    checked.withColumn("route", route).write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).drop("route")


def dedupe_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_games(_games(spark, tables_dir))


# Learning ------------------------------------------------------------------------

def elo_band_guesser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the rating-band guesser on curated games and return its guesses
    for the held-out games (true band, guessed band, exact and within-one-band
    hits)."""
    from rookery.operators import guesser

    return guesser.train_band_guesser(curate.curate_games(_games(spark, tables_dir))).predictions()


def result_share_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.result_share_by_event(_games(spark, tables_dir))


def eco_family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.eco_family_counts(_games(spark, tables_dir))


def top_openings_by_band(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return analytics.top_openings_by_band(curate.curate_games(_games(spark, tables_dir)), k)


# Archive files ---------------------------------------------------------------------

def scan_pgn_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the archive files, plain or zstd, with its file and offset."""
    lines = archives.lines_of_files(read_table(spark, tables_dir, "pgn_files"))
    return lines.select(*schemas.PGN_LINES.fieldNames())


def long_record_report(spark: SparkSession, tables_dir: str,
                       block_bytes: int = archives.LONG_RECORD_BYTES) -> DataFrame:
    """Records longer than a block, a sign of corrupt or truncated archives."""
    return archives.long_records(archives.lines_of_files(read_table(spark, tables_dir, "pgn_files")), block_bytes)


def files_to_silver_job(spark: SparkSession, tables_dir: str, month: str = "2024-07") -> DataFrame:
    files = read_table(spark, tables_dir, "pgn_files")
    return jobs.files_to_silver_job(spark, files, run_dir(spark, "silver"), month)


def decompress_archives_job(spark: SparkSession, tables_dir: str, max_bytes: int = 128 << 10) -> DataFrame:
    """Every delivered archive as small text files; the tables' archives are small themselves."""
    files = read_table(spark, tables_dir, "pgn_files")
    return jobs.decompress_archives_job(spark, files, f"{run_dir(spark, 'unpacked')}/text", max_bytes)


def export_pgn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The PGN text of every silver game, also written as files by month."""
    return jobs.export_pgn_job(spark, _games(spark, tables_dir), run_dir(spark, "export"))


# Moves and players -----------------------------------------------------------------

def moves_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.moves_table_job(spark, _games(spark, tables_dir), f"{run_dir(spark, 'moves')}/moves")


def opening_explorer(spark: SparkSession, tables_dir: str, depth: int = moves.DEPTH) -> DataFrame:
    return moves.opening_explorer(_games(spark, tables_dir), depth)


def eval_loss_by_elo_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves.eval_loss_by_elo_range(_games(spark, tables_dir))


def player_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.player_rating_history(_games(spark, tables_dir))


def quiz_all_months_job(spark: SparkSession, tables_dir: str, min_count: int = sampling.MIN_COUNT,
                        cap: int = sampling.CAP, seed: int = sampling.SEED) -> DataFrame:
    """The index of game numbers after a quiz run over every silver month."""
    return jobs.quiz_all_months_job(spark, _games(spark, tables_dir), read_table(spark, tables_dir, "month_keys"),
                                    run_dir(spark, "quiz-months"), min_count, cap, seed)


def performance_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.performance_ratings(_games(spark, tables_dir))


def tag_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.tag_inventory(_lines(spark, tables_dir))


def document_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.document_changes(_docs(spark, tables_dir), read_table(spark, tables_dir, "doc_updates"))


def index_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.index_coverage(read_table(spark, tables_dir, "month_keys"), _docs(spark, tables_dir))
