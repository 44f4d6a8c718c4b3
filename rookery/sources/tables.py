"""Reading the archive tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, never an inferred one."""
    reader = spark.read
    if name in schemas.TABLE_SCHEMAS:
        reader = reader.schema(schemas.TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_pgn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw archive text: one row per line with its file, byte offset and the
    file's arrival time."""
    return read_table(spark, tables_dir, "pgn_lines")


def read_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver games table."""
    return read_table(spark, tables_dir, "games")
