"""Files that table writes leave behind."""

from pyspark.sql import functions as F

from rookery.sources import storage


def test_a_month_has_few_files_per_date(spark, tmp_path):
    games = spark.range(0, 4000, 1, 40).select(
        F.col("id"), F.concat(F.lit("2024.07.0"), F.col("id") % 5 + 1).alias("UTCDate"), F.lit("2024-07").alias("Month")
    )
    root = str(tmp_path / "silver")
    storage.replace_month(games, root, "2024-07")
    assert len(list(tmp_path.glob("silver/Month=2024-07/*/*.parquet"))) == 5
    storage.append_month(games, root, "2024-07")
    assert len(list(tmp_path.glob("silver/Month=2024-07/*/*.parquet"))) == 10
    assert spark.read.parquet(root).count() == 8000
