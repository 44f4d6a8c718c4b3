"""Monthly jobs: raw archive to silver, curated, sample, keys and documents.

Each job takes DataFrames and the roots it writes under, writes its tables
(new data goes to a new folder and is switched in), and returns what it wrote
read back from storage, so callers see exactly the persisted rows and the
lineage is cut at every table boundary.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions import pgn
from rookery.operators import analytics, curate, documents, keys, moves, records, sampling
from rookery.operators.framing import DEFAULT_BLOCK_BYTES
from rookery.session import run_dir
from rookery.sources import compaction, game_texts, storage, text_shards
from rookery.sources.archives import lines_of_files, write_line_table


def lines_of_month(lines: DataFrame, month: str) -> DataFrame:
    """Raw lines of one archive month.  All shards of an archive share its
    month folder, so no game is cut by this filter; the ``contains`` test is
    pushed to the Parquet scan."""
    path = F.col("path")
    return lines.where(path.contains(f"/{month}/") & (pgn.month_of(path) == month))


def read_silver(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """A silver table written by these jobs (``root/Month=<M>/UTCDate=<d>/``).

    The declared schema fixes the partition columns' types, so a date such as
    ``2024.06.01`` stays text."""
    where = storage.month_folder(root, month) if month else f"{root.rstrip('/')}/Month=*"
    return storage.from_folders(spark.read.schema(schemas.SILVER).option("basePath", root).parquet(where), "UTCDate")


def store_silver(games: DataFrame, root: str) -> str:
    """Store silver games of any months as ``root/Month=<M>/UTCDate=<d>/``, in place of what is there."""
    return storage.write_replacing(games, root, partition_by=("Month", "UTCDate"))


def compact_silver_job(spark: SparkSession, silver_root: str, max_games: int = compaction.MAX_ROWS) -> DataFrame:
    """Merge the small files of a silver table and return each date's games and files.

    A date then has as many files as its games need at ``max_games`` each.  After a stop,
    run it again before reading the table: one date may still be on its way.
    """
    compaction.compact(spark, silver_root, schemas.SILVER, max_games)
    return compaction.files_per_date(spark, silver_root, schemas.SILVER)


def export_pgn_job(spark: SparkSession, games: DataFrame, out_root: str) -> DataFrame:
    """Write silver games as PGN text files, ``out_root/pgn/<month>/``, and those that no text
    can hold as the table ``out_root/rejects/<run>``; returns the texts."""
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return game_texts.write_game_texts(games, f"{out_root}/pgn", f"{out_root}/rejects/{run}")


def read_month_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every month's keys under ``root/Month=<M>/``; the index folder is skipped."""
    return spark.read.schema(schemas.MONTH_KEYS).option("basePath", root).parquet(f"{root.rstrip('/')}/Month=*")


def silver_month_job(spark: SparkSession, lines: DataFrame, silver_root: str, month: str,
                     append: bool = False, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Parse one month's archives into the silver table, by UTCDate.

    The month is replaced as a whole (a rerun leaves the same rows); with
    ``append`` the new games are added to what the month holds.
    """
    parsed = records.parse_games(lines_of_month(lines, month), block_bytes)
    if append:
        storage.append_month(parsed, silver_root, month)
    else:
        storage.replace_month(parsed, silver_root, month)
    return read_silver(spark, silver_root, month).select(*schemas.PARSED_COLUMNS)


@dataclass
class AnalysisRun:
    games_with_eval: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def analyze_month_job(spark: SparkSession, month_games: DataFrame, out_root: str, month: str,
                      k: int = 10,
                      extra_reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> AnalysisRun:
    """Save the month's games with engine evaluations and its three reports.

    ``month_games`` are the silver rows of the month.  The evaluated games
    replace ``out_root/games_with_eval/Month=<M>``; each report replaces
    ``out_root/reports/<name>/Month=<M>``.  ``extra_reports`` adds reports of
    your own: each is a function from the month's games to a DataFrame.
    """
    with_eval = curate.has_eval(month_games)
    storage.replace_month(with_eval.withColumn("Month", F.lit(month)), f"{out_root}/games_with_eval", month,
                          partition_by=())
    reports = {
        "top_openings": analytics.top_openings(month_games, k),
        "white_win_rate": analytics.white_win_rate(month_games),
        "rank_terminations": analytics.rank_terminations(month_games),
    }
    for name, report in (extra_reports or {}).items():
        reports[name] = report(month_games)
    written = {}
    for name, df in reports.items():
        storage.replace_month(df.coalesce(1), f"{out_root}/reports/{name}", month, partition_by=())
        written[name] = spark.read.parquet(storage.month_folder(f"{out_root}/reports/{name}", month))
    saved = spark.read.parquet(storage.month_folder(f"{out_root}/games_with_eval", month))
    return AnalysisRun(saved.withColumn("Month", F.lit(month)), written)


def curate_month_job(spark: SparkSession, lines: DataFrame, curated_root: str, month: str,
                     block_bytes: int = DEFAULT_BLOCK_BYTES, append: bool = False) -> DataFrame:
    """Parse one month's archives, keep quiz games, enrich them and replace the month in
    the curated table (by UTCDate) or, with ``append``, add them to it, as for a late archive."""
    parsed = records.parse_games(lines_of_month(lines, month), block_bytes)
    curated = curate.curate_games(parsed)
    return store_curated(spark, curated, curated_root, month, append)


def store_curated(spark: SparkSession, curated: DataFrame, curated_root: str, month: str,
                  append: bool = False) -> DataFrame:
    """Make curated games the month's content in the curated table (by UTCDate), or,
    with ``append``, add them to it; returns the stored month."""
    (storage.append_month if append else storage.replace_month)(curated, curated_root, month)
    return read_curated(spark, curated_root, month)


def read_curated(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """A curated table written by these jobs, whole or one month of it."""
    where = storage.month_folder(root, month) if month else f"{root.rstrip('/')}/Month=*"
    stored = spark.read.schema(schemas.CURATED).option("basePath", root).parquet(where)
    return storage.from_folders(stored, "UTCDate").select(*schemas.CURATED_COLUMNS)


def month_samples_job(spark: SparkSession, games: DataFrame, samples_root: str,
                      cap: int = sampling.CAP, seed: int = sampling.SEED) -> DataFrame:
    """Draw a sample of each month's curated games that can be merged with those of other
    months, and put it in the place of the month's earlier one under ``samples_root``."""
    for (month,) in games.select("Month").distinct().orderBy("Month").collect():  # as many rows as months
        curated = curate.curate_games(games.where(F.col("Month") == month))
        storage.replace_month(sampling.mergeable_sample(curated, cap, seed), samples_root, month, partition_by=())
    return read_month_samples(spark, samples_root)


def read_month_samples(spark: SparkSession, samples_root: str) -> DataFrame:
    """The rows of all stored monthly samples; none if no sample is stored."""
    schema = schemas.T.StructType([*schemas.CURATED.fields, schemas.T.StructField("CellRows", schemas.T.LongType())])
    if not storage.exists(spark, samples_root):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("basePath", samples_root).parquet(f"{samples_root}/Month=*")
    return stored.select(*schema.fieldNames())


def sample_month_job(spark: SparkSession, month_games: DataFrame, gold_root: str, month: str,
                     min_count: int = sampling.MIN_COUNT, cap: int = sampling.CAP,
                     seed: int = sampling.SEED, exact: bool = False) -> DataFrame:
    """Curate the month's silver games, sample each event evenly across rating
    bands, number the sample and replace ``gold_root/sample/Month=<M>``,
    partitioned by Event and EloRange."""
    return sample_curated(spark, curate.curate_games(month_games), gold_root, month, min_count, cap, seed, exact)


def sample_curated(spark: SparkSession, curated: DataFrame, gold_root: str, month: str,
                   min_count: int = sampling.MIN_COUNT, cap: int = sampling.CAP,
                   seed: int = sampling.SEED, exact: bool = False) -> DataFrame:
    """:func:`sample_month_job` for games that are curated already."""
    if exact:
        sample = sampling.sample_stratified_exact(curated, min_count, cap, seed)
    else:
        sample = sampling.sample_stratified_bernoulli(curated, min_count, cap, seed)
    numbered = sampling.number_games(sample, month)
    target = f"{gold_root}/sample"
    storage.replace_month(numbered.withColumn("Month", F.lit(month)), target, month,
                          partition_by=("Event", "EloRange"))
    return read_sample(spark, target, month)


def read_sample(spark: SparkSession, sample_root: str, month: str) -> DataFrame:
    cols = schemas.SAMPLE_COLUMNS
    schema = schemas.T.StructType(
        [schemas.T.StructField(c, schemas.T.IntegerType() if c in (
            "WhiteElo", "WhiteRatingDiff", "BlackElo", "BlackRatingDiff", "EloDiff",
            "NumberOfMoves", "EloRange", "NumericGameID") else schemas.T.StringType()) for c in cols]
    )
    data = spark.read.schema(schema).parquet(storage.month_folder(sample_root, month))
    return storage.from_folders(data, "Event").select(*cols)


def key_index_job(spark: SparkSession, docs: DataFrame, existing_keys: DataFrame, keys_root: str,
                  month: str) -> DataFrame:
    """Record the month's event ranges and rebuild the consolidated index.

    The month's keys replace ``keys_root/Month=<M>``; the index is rebuilt from
    all months stored there, and from ``existing_keys`` for the other months, and
    written as JSON lines to ``keys_root/_index`` (a folder the key reader skips).
    """
    new = keys.range_keys(keys.event_id_ranges(docs, month), month)
    storage.replace_month(new.withColumn("Month", F.lit(month)), keys_root, month, partition_by=())
    stored = read_month_keys(spark, keys_root)
    others = stored.where(F.col("Month") != month)
    given = existing_keys.join(others.select("Month").distinct(), "Month", "left_anti")
    combined = keys.union_months(given.unionByName(others), stored.where(F.col("Month") == month), month)
    index = keys.consolidate_ranges(combined)
    storage.write_replacing(index, f"{keys_root}/_index", fmt="json")
    return spark.read.schema(schemas.KEY_INDEX).json(f"{keys_root}/_index")


def backfill_months(spark: SparkSession, docs: DataFrame, start_keys: DataFrame, keys_root: str,
                    months: list[str] | None = None) -> DataFrame:
    """Run :func:`key_index_job` month after month in month order.

    The starting keys are written once under ``keys_root``; from then on each
    month reads the keys as stored, so no lineage builds up across months.
    Months default to the distinct ``_id`` prefixes of ``docs`` (a list as
    long as the number of months).
    """
    for month, group in _by_month(start_keys):
        storage.replace_month(group, keys_root, month, partition_by=())
    if months is None:
        months = [r[0] for r in docs.select(F.substring("_id", 1, 7).alias("m")).distinct().orderBy("m").collect()]
    index = None
    for month in months:
        index = key_index_job(spark, docs, read_month_keys(spark, keys_root), keys_root, month)
    if index is None:
        index = keys.consolidate_ranges(read_month_keys(spark, keys_root))
    return index


def _by_month(keys_df: DataFrame):
    """Split a month-keys table by month (one folder per month)."""
    months = [r[0] for r in keys_df.select("Month").distinct().orderBy("Month").collect()]
    for month in months:
        yield month, keys_df.where(F.col("Month") == month)


def publish_documents_job(spark: SparkSession, batch: DataFrame, collection: DataFrame,
                          collection_root: str, now: dt.datetime | str) -> DataFrame:
    """Stamp the batch with ``now`` and upsert it into the collection by _id."""
    return upsert_documents_job(spark, documents.stamp_updated(batch, now), collection, collection_root)


def upsert_documents_job(spark: SparkSession, batch: DataFrame, collection: DataFrame, collection_root: str) -> DataFrame:
    """Merge a batch into the collection stored at ``collection_root`` and return all of it.

    Documents are stored by the month in their ``_id``, and only the months of the batch
    are written anew; nothing is deleted.  ``collection`` is what a new store starts with.
    """
    month = F.coalesce(F.nullif(F.regexp_extract("_id", r"^(.*)-", 1), F.lit("")), F.lit("none"))
    columns = schemas.DOCUMENT_COLUMNS
    if not storage.exists(spark, collection_root):
        start = collection.select(*columns).withColumn("Month", month)
        storage.write_replacing(start, collection_root, partition_by=("Month",))
    changed = batch.select(*columns).withColumn("Month", month)
    for (name,) in changed.select("Month").distinct().orderBy("Month").collect():  # as many rows as months
        folder = storage.month_folder(collection_root, name)
        merged = changed.where(F.col("Month") == name).select(*columns)
        if storage.exists(spark, folder):
            merged = documents.upsert_documents(spark.read.schema(schemas.DOCUMENTS).parquet(folder), merged)
        else:
            merged = merged.dropDuplicates(["_id"])
        storage.replace_month(merged, collection_root, name, partition_by=())
    return spark.read.schema(schemas.DOCUMENTS).parquet(f"{collection_root}/Month=*")


def run_month_default(spark: SparkSession, lines: DataFrame, root: str, month: str,
                      block_bytes: int = DEFAULT_BLOCK_BYTES,
                      extra_reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> AnalysisRun:
    """The default month: raw archives to silver, then the analyses (plus any
    ``extra_reports`` of your own)."""
    silver = silver_month_job(spark, lines, f"{root}/silver", month, block_bytes=block_bytes)
    run = analyze_month_job(spark, silver, f"{root}/analysis", month, extra_reports=extra_reports)
    saved = run.games_with_eval.select(*schemas.PARSED_COLUMNS)
    return AnalysisRun(saved, run.reports)


def run_month_quiz(spark: SparkSession, lines: DataFrame, existing_keys: DataFrame,
                   collection: DataFrame, root: str, month: str, now: dt.datetime | str,
                   min_count: int = sampling.MIN_COUNT, cap: int = sampling.CAP,
                   seed: int = sampling.SEED, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """The quiz month: parse, curate, sample, number, index and publish.

    Silver and curated games, the sample and the month's keys are stored under
    ``root``; the index covers the keys that earlier months left there.  Returns the
    collection after publishing.
    """
    silver = silver_month_job(spark, lines, f"{root}/silver", month, block_bytes=block_bytes)
    curated = store_curated(spark, curate.curate_games(silver), f"{root}/curated", month)
    sample = sample_curated(spark, curated, f"{root}/gold", month, min_count, cap, seed)
    docs = documents.to_documents(sample, now)
    key_index_job(spark, docs, existing_keys, f"{root}/gold/keys", month)
    return publish_documents_job(spark, docs, collection, f"{root}/documents", now)


def quiz_all_months_job(spark: SparkSession, games: DataFrame, existing_keys: DataFrame, root: str,
                        min_count: int = sampling.MIN_COUNT, cap: int = sampling.CAP,
                        seed: int = sampling.SEED, append: bool = False) -> DataFrame:
    """Curate, sample and number every month of ``games`` and index all months' ranges.

    Each month's curated games go to ``root/curated`` (``append`` adds to what is
    there), its sample to ``root/gold/sample`` and its event ranges to
    ``root/gold/keys``, where they replace the month's earlier ones, even by none.
    Keys of other months stay.  Returns the index, written as JSON lines.
    """
    keys_root = f"{root}/gold/keys"
    for month, group in _by_month(existing_keys):
        storage.replace_month(group, keys_root, month, partition_by=())
    for (month,) in games.select("Month").distinct().orderBy("Month").collect():  # as many rows as months
        month_games = curate.curate_games(games.where(F.col("Month") == month))
        curated = store_curated(spark, month_games, f"{root}/curated", month, append)
        sample = sample_curated(spark, curated, f"{root}/gold", month, min_count, cap, seed, exact=True)
        ranges = sample.groupBy("Event").agg(
            F.min("NumericGameID").alias("MinGameID"), F.max("NumericGameID").alias("MaxGameID"))
        storage.replace_month(keys.range_keys(ranges, month), keys_root, month, partition_by=())
    index = keys.consolidate_ranges(read_month_keys(spark, keys_root))
    storage.write_replacing(index, f"{keys_root}/_index", fmt="json")
    return spark.read.schema(schemas.KEY_INDEX).json(f"{keys_root}/_index")


def moves_table_job(spark: SparkSession, games: DataFrame, out: str) -> DataFrame:
    """Write the table of single moves at ``out``, by Month, and return it."""
    table = moves.moves_table(games)
    storage.write_replacing(table, out, partition_by=("Month",))
    return storage.from_folders(spark.read.schema(table.schema).parquet(out), "Month").select(*table.columns)


def files_to_silver_job(spark: SparkSession, files: DataFrame, silver_root: str, month: str,
                        append: bool = False, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Take one month's archive files (``path, modified, content``), plain or zstd, to
    silver games.  The lines are stored once, so each file is decompressed once."""
    lines = write_line_table(lines_of_files(lines_of_month(files, month)), run_dir(spark, "month-lines"))
    table = spark.read.schema(schemas.PGN_LINES).parquet(lines)
    return silver_month_job(spark, table, silver_root, month, append, block_bytes)


def decompress_archives_job(spark: SparkSession, files: DataFrame, out: str,
                            max_bytes: int = text_shards.MAX_BYTES) -> DataFrame:
    """Unpack archive files (``path, content``), plain or zstd, into text files of at most
    ``max_bytes`` under ``out``, cut only between games, and return what each holds."""
    table = run_dir(spark, "archive-shards")
    text_shards.archive_shards(files, max_bytes).write.parquet(table)
    text_shards.write_text_shards(files, out, max_bytes)
    return spark.read.schema(text_shards.SHARDS).parquet(table)


def rebuild_month(spark: SparkSession, lines: DataFrame, silver_root: str, month: str,
                  append: bool = False, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Rebuild (or, with ``append``, add to) one month of a silver table and
    return the whole table afterwards."""
    silver_month_job(spark, lines, silver_root, month, append=append, block_bytes=block_bytes)
    return read_silver(spark, silver_root).select(*schemas.GAMES.fieldNames())


def merge_new_games_job(spark: SparkSession, lines: DataFrame, silver_root: str,
                        block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Add to the silver table every game URL it does not hold yet, from its
    earliest delivery.  The merged table is written to a new folder and
    switched in; a rerun adds nothing."""
    from rookery.operators import quality

    current = read_silver(spark, silver_root)
    parsed = records.games_with_arrival(lines, block_bytes)
    merged = quality.merge_new_games(current.select(*schemas.GAMES.fieldNames()), parsed)
    store_silver(merged, silver_root)
    return read_silver(spark, silver_root).select(*schemas.GAMES.fieldNames())


def resume_ingest(spark: SparkSession, lines: DataFrame, done_files: DataFrame, out_root: str,
                  block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Parse the raw files an earlier run did not finish, and record them.

    ``done_files`` lists finished paths (exact match); files recorded by earlier
    resumes count as done too, so a second resume adds nothing.  A run's games and the
    list of its files are switched in together, so a stop at any time neither loses nor
    doubles games.  Shards are still joined across finished and new
    files, so a game whose opening line is in a new file is complete.
    Returns the games added by this run.
    """
    done = done_files.select("path")
    runs = f"{out_root}/runs"
    if storage.exists(spark, runs):
        done = done.unionByName(spark.read.schema(schemas.INGESTED_FILES).parquet(f"{runs}/*/files").select("path"))
    done = done.distinct()
    new_files = lines.select("path").distinct().join(done, "path", "left_anti")
    # Only archives with an unfinished file are parsed again (whole, so games
    # cut across a finished and an unfinished shard are still joined).
    todo = new_files.select(pgn.archive_of(F.col("path")).alias("_archive")).distinct()
    pending = lines.withColumn("_archive", pgn.archive_of(F.col("path"))).join(todo, "_archive", "left_semi")
    parsed = records.parse_games(pending.drop("_archive"), block_bytes)
    new_games = parsed.join(done, "path", "left_anti")
    name = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    staged = f"{out_root}/_incoming/{name}"
    new_games.write.parquet(f"{staged}/games")
    new_files.withColumn("ingested_at", F.current_timestamp()).write.parquet(f"{staged}/files")
    storage.switch_in(spark, staged, f"{runs}/{name}")
    return spark.read.parquet(f"{runs}/{name}/games").select(*schemas.PARSED_COLUMNS)
