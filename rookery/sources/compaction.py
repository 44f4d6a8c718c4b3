"""Merging the small files that repeated appends leave in a table stored by month and date.

Merged files are written beside the table, under ``_compacting/new``.  Then each date's
folder is moved to ``_compacting/old`` and its merged files take its place.  Whatever is
left under ``_compacting`` tells how far a stopped run came, so the next one ends its work
first: every game is in the table once, however often a run stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookery.session import run_dir
from rookery.sources import storage

MAX_ROWS = 1_000_000
KEYS = ["Month", "UTCDate"]


def _stored(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    rows = spark.read.schema(schema).option("basePath", root).parquet(f"{root}/Month=*")
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _file_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS, "_file").agg(F.count(F.lit(1)).alias("n"))


def files_per_date(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Month, UTCDate, games and files of every date in the table."""
    sizes = _file_sizes(_stored(spark, root, schema))
    days = sizes.groupBy(*KEYS).agg(F.sum("n").alias("games"), F.count(F.lit(1)).alias("files"))
    return storage.from_folders(days, *KEYS)


def _put_in_place(spark: SparkSession, root: str, date: str) -> None:
    """Move a date's merged files to the table, whose own folder for it was moved away."""
    merged, target = f"{root}/_compacting/new/{date}", f"{root}/{date}"
    if not storage.exists(spark, target):
        storage.move(spark, merged, target)
        return
    # Games were appended after a stop: the merged files join them.
    for name in storage.files(spark, merged):
        storage.move(spark, f"{merged}/{name}", f"{target}/{name}")


def finish(spark: SparkSession, root: str) -> None:
    """End what a stopped run began.  Dates that it had not reached keep their files."""
    work = f"{root}/_compacting"
    if not storage.exists(spark, work):
        return
    for month in storage.folders(spark, f"{work}/old"):
        for day in storage.folders(spark, f"{work}/old/{month}"):
            if storage.exists(spark, f"{work}/new/{month}/{day}"):
                _put_in_place(spark, root, f"{month}/{day}")
    storage.move(spark, work, f"{root}/_replaced/{uuid.uuid4().hex[:12]}")


def compact(spark: SparkSession, root: str, schema: StructType, max_rows: int = MAX_ROWS) -> None:
    """Store each date's rows in as few files as hold ``max_rows`` each; all rows stay as they are.

    Only dates with another number of files are written anew.  Their rows are numbered by
    file and place in the file, and every run of ``max_rows`` of them goes to one task, so a
    date of any size is spread.  The old files stay under ``_replaced``.  One run at a time
    may work on a table, and nothing may be appended meanwhile.
    """
    finish(spark, root)
    if not any(name.startswith("Month=") for name in storage.folders(spark, root)):
        return
    rows = _stored(spark, root, schema)
    date = Window.partitionBy(*KEYS)
    earlier = date.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = _file_sizes(rows).select(
        "_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"),
        F.count(F.lit(1)).over(date).alias("files"), F.ceil(F.sum("n").over(date) / max_rows).alias("needed"),
    )
    table = run_dir(spark, "file-sizes")
    sizes.where("files <> needed").select("_file", "_before").write.parquet(table)
    changed = spark.read.schema("_file string, _before bigint").parquet(table)  # a row for each file
    if changed.isEmpty():
        return
    part = F.floor((F.col("_before") + F.col("_row")) / max_rows).alias("_part")
    merged = rows.join(changed, "_file").select(*schema.fieldNames(), part).repartition(*KEYS, "_part")
    # Parts of a date that meet in one task are cut again; only its last part isn't full.
    merged.drop("_part").write.option("maxRecordsPerFile", max_rows).partitionBy(*KEYS).parquet(f"{root}/_compacting/new")
    for month in storage.folders(spark, f"{root}/_compacting/new"):
        for day in storage.folders(spark, f"{root}/_compacting/new/{month}"):
            storage.move(spark, f"{root}/{month}/{day}", f"{root}/_compacting/old/{month}/{day}")
            _put_in_place(spark, root, f"{month}/{day}")
    storage.move(spark, f"{root}/_compacting", f"{root}/_replaced/{uuid.uuid4().hex[:12]}")
