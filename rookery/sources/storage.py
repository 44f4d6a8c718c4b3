"""Writing tables so that readers never see half a result.

New data is written to a fresh folder next to the table (a name starting with
``_``, which Spark's file listing skips), and then renamed into place.  A
folder being replaced is moved aside under ``_replaced/`` rather than deleted,
so a failed switch loses nothing and the previous version stays available.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    fs, p = _fs(spark, path)
    found = fs.listStatus(p) if fs.exists(p) else []
    return sorted(x.getPath().getName() for x in found if x.isDirectory() == folders)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    return _names(spark, path, True)


def files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if it does not exist."""
    return _names(spark, path, False)


def incoming(target: str) -> str:
    """A new folder beside ``target`` for data that will be switched in there."""
    return f"{target.rstrip('/').rsplit('/', 1)[0]}/_incoming/{uuid.uuid4().hex[:12]}"


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder, making the folder that it goes to."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def switch_in(spark: SparkSession, staged: str, target: str) -> None:
    """Put the fully written folder ``staged`` at ``target``; an existing
    ``target`` is moved to ``<parent>/_replaced/<id>/`` first."""
    if exists(spark, target):
        parent, name = target.rstrip("/").rsplit("/", 1)
        move(spark, target, f"{parent}/_replaced/{uuid.uuid4().hex[:12]}/{name}")
    move(spark, staged, target)


def _for_text(df: DataFrame, columns: tuple[str, ...], pattern: str, value: str) -> DataFrame:
    texts = [c for c in columns if df.schema[c].dataType == StringType()]
    return df.withColumns({c: F.regexp_replace(c, pattern, value) for c in texts})


def from_folders(df: DataFrame, *columns: str) -> DataFrame:
    """The values that partition columns had before they were written.

    A folder name cannot hold an empty text: Spark would read it back as NULL.  It is
    stored as ``~``, and a value of tildes alone as one tilde more.  Filters on the
    result still skip whole folders.
    """
    return _for_text(df, columns, r"^~(~*)\z", "$1")


def to_folders(df: DataFrame, *columns: str) -> DataFrame:
    """The values to name folders by; :func:`from_folders` takes them back."""
    return _for_text(df, columns, r"^(~*)\z", "$1~")


def gathered(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows of one partition folder together, so that not every task writes a file
    into every folder; Spark splits the large ones again."""
    df = to_folders(df, *partition_by)
    return df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df


def write_replacing(df: DataFrame, target: str, partition_by: tuple[str, ...] = (),
                    fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder, then switch it in at ``target``."""
    spark = df.sparkSession
    staged = incoming(target)
    writer = gathered(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(staged)
    switch_in(spark, staged, target)
    return target


def month_folder(root: str, month: str) -> str:
    return f"{root.rstrip('/')}/Month={month}"


def replace_month(df: DataFrame, root: str, month: str, partition_by: tuple[str, ...] = ("UTCDate",)) -> str:
    """Make ``df`` the whole content of ``root/Month=<month>``; other months are
    not touched.  Rerunning with the same input leaves the same rows."""
    return write_replacing(df.drop("Month"), month_folder(root, month), partition_by)


def append_month(df: DataFrame, root: str, month: str, partition_by: tuple[str, ...] = ("UTCDate",)) -> str:
    """Add ``df`` to ``root/Month=<month>``, keeping what is there."""
    target = month_folder(root, month)
    gathered(df.drop("Month"), partition_by).write.mode("append").partitionBy(*partition_by).parquet(target)
    return target
