"""Games read straight from text files, against the parser of single lines."""

import contextlib
import io
import os
import re
import tempfile

from pyspark.sql import functions as F

from rookery.operators import records
from rookery.schemas import GAME_FIELDS
from rookery.sources.game_files import parse_game_files, read_game_records
from rookery.sources.tables import read_pgn_lines
from tests.test_text_source import render


def fields(df):
    return sorted(map(tuple, df.select("path", *GAME_FIELDS).collect()), key=repr)


@contextlib.contextmanager
def splits_of(spark, n_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(n_bytes))
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_same_games_as_from_lines(spark, data_dir):
    tables, root = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="rookery-games-")
    texts = render(spark, tables, root)
    with splits_of(spark, 50_000):
        got = parse_game_files(spark, root, relative_to=root)
        assert fields(got) == fields(records.parse_games(read_pgn_lines(spark, tables)))
        assert got.count() == got.select("GameID").distinct().count()
        # Offsets are those of the files' own bytes.
        whole = {path: ("\n".join(lines) + "\n").encode() for path, lines in texts.items()}
        for row in got.select("path", "pos", "Event").collect():
            assert whole[row.path][row.pos :].startswith(f'[Event "{row.Event}"'.encode())


def test_only_pieces_at_file_edges_are_shuffled(spark, data_dir):
    root = tempfile.mkdtemp(prefix="rookery-games-")
    render(spark, f"{data_dir}/sf0.001", root)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        parse_game_files(spark, root, relative_to=root).explain("formatted")
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    with_text = [columns for columns in shuffled if "record#" in columns or "parts#" in columns]
    # Only pieces at the edge of a shard carry their archive's name.
    assert with_text and all("archive#" in columns for columns in with_text)


def test_edges_of_made_up_shards(spark):
    root = tempfile.mkdtemp(prefix="rookery-games-")
    game = '[Event "{0}"]\n[White "w{0}"]\n\n1. e4 {{fine}}1-0\n\n'.format
    b = game("b").splitlines(keepends=True)
    shards = {
        "games-2024-07-p001-00.pgn": "% lead\n" + game("a") + b[0],
        "games-2024-07-p001-01.pgn": b[1],
        "games-2024-07-p001-02.pgn": "".join(b[2:]) + game("c"),
        "games-2024-07-p002-00.pgn": game("d") + '[Event "cut"]\n[White  "two"]',
        "single.pgn": "",
        "other.pgn": "1. lost 1-0\n" + game("e"),
    }
    os.makedirs(f"{root}/raw/2024-07")
    for name, text in shards.items():
        with open(f"{root}/raw/2024-07/{name}", "w") as file:
            file.write(text)
    found = {r.Event: (r.White, r.Moves) for r in parse_game_files(spark, root, relative_to=root).collect()}
    assert found == {x: (f"w{x}", "1. e4 {fine}1-0") for x in "abcde"}
    cut = read_game_records(spark, root, relative_to=root).where(F.col("record").contains("cut")).collect()
    assert [r.record for r in cut] == ['[Event "cut"]\n[White  "two"]']
