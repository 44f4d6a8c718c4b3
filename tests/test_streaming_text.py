"""The streaming ingest over landed PGN text files, in two arrivals."""

import os
import tempfile

from rookery import schemas
from rookery.operators import records
from rookery.sources.tables import read_pgn_lines
from rookery.streaming.ingest import ingest


def write_files(spark, tables_dir, root, paths):
    rows = read_pgn_lines(spark, tables_dir).dropDuplicates(["path", "pos"]).orderBy("path", "pos").collect()
    by_path = {}
    for r in rows:
        by_path.setdefault(r.path, (r.modified, []))[1].append(r.line)
    for path in paths:
        modified, lines = by_path[path]
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(target, (modified.timestamp(), modified.timestamp()))


def fields(df):
    return sorted(tuple(r) for r in df.select("path", *schemas.GAME_FIELDS).collect())


def test_text_files_stream_in_two_arrivals(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    base = tempfile.mkdtemp(prefix="rookery-stream-text-")
    landing = f"{base}/landing"
    paths = sorted({r.path for r in read_pgn_lines(spark, tables).select("path").distinct().collect()})
    first, rest = paths[::2], paths[1::2]
    write_files(spark, tables, landing, first)
    ingest(spark, landing, f"{base}/out", f"{base}/ckpt", text=True, relative_to=landing, max_files_per_trigger=5)
    write_files(spark, tables, landing, rest)
    run = ingest(spark, landing, f"{base}/out", f"{base}/ckpt", text=True, relative_to=landing,
                 max_files_per_trigger=5)
    assert fields(run.games()) == fields(records.parse_games(read_pgn_lines(spark, tables)))
