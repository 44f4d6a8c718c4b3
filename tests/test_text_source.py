"""Raw PGN text files, plain and zstd, read back as lines and parsed."""

import os
import random
import tempfile

import zstandard
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import records
from rookery.sources.archives import read_pgn_text, write_line_table, write_shards
from rookery.sources.tables import read_pgn_lines


def render(spark, tables_dir, root, compress=()):
    """Write each raw file of the line table as a text file under root."""
    by_path = {}
    for r in read_pgn_lines(spark, tables_dir).dropDuplicates(["path", "pos"]).orderBy("path", "pos").collect():
        by_path.setdefault(r.path, []).append(r.line)
    for path, lines in by_path.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        data = ("\n".join(lines) + "\n").encode()
        if path in compress:
            with open(target + ".zst", "wb") as fh:
                fh.write(zstandard.ZstdCompressor().compress(data))
        else:
            with open(target, "wb") as fh:
                fh.write(data)
    return by_path


def fields(df):
    return sorted(tuple(r) for r in df.select("path", *schemas.GAME_FIELDS).collect())


def test_text_round_trip(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    root = tempfile.mkdtemp(prefix="rookery-text-")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        render(spark, tables, root)
        lines = read_pgn_text(spark, root, relative_to=root)
        got = records.parse_games(lines)
        want = records.parse_games(read_pgn_lines(spark, tables))
        assert fields(got) == fields(want)
        positions = lines.groupBy("path").agg({"pos": "max", "line": "count"}).collect()
        assert all(r["count(line)"] > 0 for r in positions)
        out = write_line_table(lines, f"{root}/table")
        again = records.parse_games(spark.read.schema(schemas.PGN_LINES).parquet(out))
        assert fields(again) == fields(want)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_zstd_archive(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="rookery-zst-")
    # The hot single-file archive and every shard of one multi-file archive
    # arrive compressed; the shards are still joined into one archive.
    paths = {r.path for r in read_pgn_lines(spark, tables).select("path").distinct().collect()}
    compressed = {"raw/2024-08/games-2024-08-full.pgn"} | {p for p in paths if "games-2024-07-p000-" in p}
    render(spark, tables, root, compress=tuple(compressed))
    lines = read_pgn_text(spark, root, relative_to=root)
    lines = lines.withColumn("path", F.regexp_replace("path", r"\.zst$", ""))
    got = records.parse_games(lines)
    want = records.parse_games(read_pgn_lines(spark, tables))
    assert fields(got) == fields(want)


def test_shards_hold_their_records_in_archive_order(spark, tmp_path):
    names = ["2024-06/games.pgn", "2024-07/games.pgn", "2024-07/games.pgn.zst"]
    rows = [(name, i // 150, name, 10 * i, f'[Event "{name} {i}"]') for i in range(400) for name in names]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "archive string, shard int, path string, pos bigint, record string")
    write_shards(table.repartition(7), f"{tmp_path}/shards")
    for name in names:
        folder = tmp_path / "shards" / f"archive={name.replace('/', '%2F')}"
        text = ""
        for shard in range(3):
            (file,) = (folder / f"shard={shard}").glob("part-*")
            text += file.read_text()
        assert text == "".join(f'[Event "{name} {i}"]\n\n' for i in range(400))
