"""Incremental ingest of raw archive files as they land.

Files are read with Structured Streaming's file source (declared schema,
progress in the checkpoint, oldest files first).  Each micro-batch goes
through :meth:`ArchiveIngest.process` in ``foreachBatch``:

- The new lines are framed together with the lines still waiting from
  earlier batches: the tail of a game whose next shard had not arrived, and
  text at the start of a shard whose previous shard had not arrived.
- Shards of an archive that have arrived are framed as runs of consecutive
  shard numbers, so a missing shard always breaks a record.
- A complete game is emitted once.  An incomplete game is kept waiting while
  a not-yet-arrived shard could still extend it, and dropped once its record
  is closed (a later record opens after it).
- Everything a batch writes goes to folders named by the batch id, written
  whole and read back only once complete, so replaying a batch after a
  failure rewrites the same folders: restarts neither lose nor double rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery import schemas
from rookery.functions import pgn
from rookery.operators import curate
from rookery.operators.framing import DEFAULT_BLOCK_BYTES, frame_lines
from rookery.operators.records import games_from_frames
from rookery.sources import storage
from rookery.sources.archives import lines_from_text

# Games numbered within a batch get the batch id in the bits above these.
_BATCH_SHIFT = 40

FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("archive", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("sharded", T.BooleanType()),
    T.StructField("has_open", T.BooleanType()),
    T.StructField("modified", T.TimestampType()),
])
WAITING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("pos", T.LongType()),
    T.StructField("line", T.StringType()),
])
COUNTS = T.StructType([
    T.StructField("Month", T.StringType()),
    T.StructField("Opening", T.StringType()),
    T.StructField("game_count", T.LongType()),
])

# How old a landed file may look and still be read (the file source's default
# of 7 days would skip archives whose timestamps were kept when copied).
MAX_FILE_AGE = "36500d"

# What an ingest can write besides the parsed games.
OUTPUTS = ("games", "curated", "opening_counts")


def _batch_dirs(spark: SparkSession, root: str) -> list[int]:
    """Ids of the complete ``batch=<id>`` folders under ``root``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return []
    ids = []
    for status in fs.listStatus(fs_path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _shard_runs(arrived: DataFrame) -> DataFrame:
    """The arrived files with their run of consecutive shards: its key, its first
    shard, and the first and last of its shards in which a record opens."""
    # shard - dense_rank is constant along a run.  One row per file, so these
    # windows are small.
    by_archive = Window.partitionBy("archive").orderBy("shard")
    run = Window.partitionBy("archive", "_run")
    opening_shard = F.when(F.col("has_open"), F.col("shard"))
    return arrived.withColumn("_run", F.col("shard") - F.dense_rank().over(by_archive)).select(
        "path", "shard", "sharded",
        F.concat_ws("#", F.col("archive"), F.col("_run").cast("string")).alias("run_key"),
        F.min("shard").over(run).alias("run_first"),
        F.min(opening_shard).over(run).alias("min_open"),
        F.max(opening_shard).over(run).alias("max_open"),
    )


def _edge_lines(current: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """The distinct lines at the edges of each run that a shard still to come may
    complete: its last record (``tail``) and the text before its first one.

    Only the last record of a run can be open, so one row per file decides which
    lines these are, and no record is looked up."""
    run = Window.partitionBy("run_key")

    def place(pos: str) -> F.Column:
        return F.when(F.col(pos).isNotNull(), F.struct("shard", "path", F.col(pos).alias("pos")))

    here = files.join(runs, "path").select(
        "path", "shard", "sharded", "run_first", "min_open", "max_open",
        F.min(place("first_open")).over(run).alias("first"),
        F.max(place("last_open")).over(run).alias("last"),
        F.max("shard").over(run).alias("last_shard"),
    )
    # A record is closed by an arrived shard that opens one after its last line.
    closed = (F.col("max_open") > F.col("last_shard")) | (
        (F.col("max_open") == F.col("last_shard")) & (F.col("last.shard") < F.col("last_shard")))
    # Leading text belongs to a shard before the run unless a record opened since.
    leads = (F.col("run_first") > 0) & (F.col("shard") <= F.coalesce("min_open", "shard"))
    here = here.where("sharded").select(
        "path", "shard", "first", "last", (F.col("last").isNotNull() & ~closed).alias("open"), leads.alias("leads"),
    ).where((F.col("open") & (F.col("shard") >= F.col("last.shard"))) | F.col("leads"))
    at = F.struct("shard", "path", "pos")
    tail = F.col("open") & (at >= F.col("last"))
    head = F.col("leads") & (F.col("first").isNull() | (at < F.col("first")))
    lines = current.join(here, "path").withColumn("tail", F.coalesce(tail, F.lit(False)))
    return lines.where(F.col("tail") | head).select("run_key", "tail", *WAITING.fieldNames()).dropDuplicates(["path", "pos"])


@dataclass
class ArchiveIngest:
    """Parses newly landed raw files into games, once each.

    ``out_root`` receives ``games/batch=<id>/`` (parsed games), and on request
    ``curated/batch=<id>/UTCDate=<d>/`` and ``opening_counts/batch=<id>/``
    (running totals per month and opening).  ``state_root`` holds the waiting
    lines and the ledger of arrived files; put it inside the stream's
    checkpoint folder.
    """

    spark: SparkSession
    out_root: str
    state_root: str
    outputs: tuple[str, ...] = ("games",)
    block_bytes: int = DEFAULT_BLOCK_BYTES
    relative_to: str | None = None

    def __post_init__(self) -> None:
        unknown = set(self.outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {OUTPUTS}")

    # state --------------------------------------------------------------------
    def _latest(self, kind: str, below: int) -> int | None:
        ids = [i for i in _batch_dirs(self.spark, f"{self.state_root}/{kind}") if i < below]
        return ids[-1] if ids else None

    def _read_state(self, kind: str, schema: T.StructType, below: int) -> DataFrame:
        latest = self._latest(kind, below)
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.state_root}/{kind}/batch={latest}")

    def _write(self, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
        writer = storage.gathered(df, partition_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def _stored(self, df: DataFrame, kind: str, batch_id: int) -> DataFrame:
        """``df`` written under the state folder and read back: small tables then lie in
        few partitions, and Spark knows their size when it joins the text to them."""
        path = f"{self.state_root}/{kind}/batch={batch_id}"
        self._write(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    # one micro-batch ---------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if "_metadata" in batch.columns:
            # Landed PGN text: give each line its file, arrival and byte offset.
            batch = lines_from_text(batch, self.relative_to).drop("blk")
        new = batch.select("path", "modified", "pos", "line")
        arrived_before = self._read_state("files", FILES, batch_id)
        current = new.unionByName(self._read_state("waiting", WAITING, batch_id))

        # One row per file with lines in this batch, and where its records open.
        path = F.col("path")
        opening_pos = F.when(pgn.is_event_line(F.col("line")), F.col("pos"))
        files = self._stored(current.groupBy("path").agg(
            F.max("modified").alias("modified"),
            F.min(opening_pos).alias("first_open"), F.max(opening_pos).alias("last_open"),
        ), "openings", batch_id)
        new_files = files.join(arrived_before, "path", "left_anti").select(
            "path", pgn.archive_of(path).alias("archive"), pgn.shard_of(path).alias("shard"),
            path.rlike(pgn.SHARD_NAME).alias("sharded"), F.col("last_open").isNotNull().alias("has_open"), "modified",
        )
        ledger = self._stored(arrived_before.unionByName(new_files), "files", batch_id)
        # Only the runs of this batch's files are looked up.
        runs = self._stored(_shard_runs(ledger).join(files.select("path"), "path", "left_semi"), "runs", batch_id)

        current = current.join(runs.select("path", "run_key"), "path")
        games = games_from_frames(frame_lines(current, self.block_bytes, archive_key=F.col("run_key")))
        gid = F.shiftleft(F.lit(batch_id).cast("long"), _BATCH_SHIFT) + F.col("GameID")
        emitted = games.where("complete").withColumn("GameID", gid).select(*schemas.PARSED_COLUMNS)

        self._write(emitted, f"{self.out_root}/games/batch={batch_id}")
        written = spark.read.schema(_parsed_schema()).parquet(f"{self.out_root}/games/batch={batch_id}")
        if "curated" in self.outputs:
            self._write(curate.curate_games(written), f"{self.out_root}/curated/batch={batch_id}",
                        partition_by=("UTCDate",))
        if "opening_counts" in self.outputs:
            before = self._read_state("opening_counts", COUNTS, batch_id)
            delta = written.groupBy("Month", "Opening").agg(F.count(F.lit(1)).alias("game_count"))
            totals = before.unionByName(delta).groupBy("Month", "Opening").agg(
                F.sum("game_count").cast("long").alias("game_count"))
            self._write(totals, f"{self.state_root}/opening_counts/batch={batch_id}")
        edges = self._stored(_edge_lines(current, files, runs), "edges", batch_id)
        ended = edges.where(F.col("tail") & pgn.is_result_line(F.col("line"))).select("run_key", "tail").distinct()
        still_waiting = edges.join(ended, ["run_key", "tail"], "left_anti").select(*WAITING.fieldNames())
        self._write(still_waiting, f"{self.state_root}/waiting/batch={batch_id}")

    # whole stream --------------------------------------------------------------
    def run(self, landing_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
            text: bool = False) -> None:
        """Process every file that has landed, then stop (``availableNow``).

        Landed files are line tables (Parquet with the raw-lines schema), or,
        with ``text``, PGN text files (plain or zstd-compressed)."""
        # Files keep their own modification times (an archive copied with its
        # timestamps can look weeks old), so no file is too old to ingest.
        reader = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if text:
            stream = reader.option("recursiveFileLookup", "true").text(landing_dir).select("value", "_metadata")
        else:
            stream = reader.schema(schemas.PGN_LINES).parquet(landing_dir)
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .queryName(f"rookery_ingest_{uuid.uuid4().hex[:8]}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # results ---------------------------------------------------------------------
    def games(self) -> DataFrame:
        """Every game emitted so far."""
        return _read_batches(self.spark, f"{self.out_root}/games", _parsed_schema()).select(
            *schemas.PARSED_COLUMNS)

    def curated(self) -> DataFrame:
        """Every curated game emitted so far."""
        stored = _read_batches(self.spark, f"{self.out_root}/curated", schemas.CURATED)
        return storage.from_folders(stored, "UTCDate").select(*schemas.CURATED_COLUMNS)

    def opening_counts(self) -> DataFrame:
        """The running game counts per month and opening."""
        latest = self._latest("opening_counts", 1 << 62)
        if latest is None:
            return self.spark.createDataFrame([], COUNTS)
        return self.spark.read.schema(COUNTS).parquet(f"{self.state_root}/opening_counts/batch={latest}")


def _parsed_schema() -> T.StructType:
    types = {"path": T.StringType(), "pos": T.LongType(), "GameID": T.LongType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in schemas.PARSED_COLUMNS])


def _read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    ids = _batch_dirs(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/batch={i}" for i in ids]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def ingest(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str,
           outputs: tuple[str, ...] = ("games",), max_files_per_trigger: int | None = None,
           block_bytes: int = DEFAULT_BLOCK_BYTES, text: bool = False,
           relative_to: str | None = None) -> ArchiveIngest:
    """Run the ingest over everything landed so far and return it for reading.

    With ``text`` the landed files are PGN text; ``relative_to`` then trims
    their paths as :func:`rookery.sources.archives.read_pgn_text` does."""
    job = ArchiveIngest(spark, out_root, f"{checkpoint}/rookery-state", outputs, block_bytes, relative_to)
    job.run(landing_dir, f"{checkpoint}/stream", max_files_per_trigger, text)
    return job


__all__ = ["ArchiveIngest", "OUTPUTS", "ingest"]
