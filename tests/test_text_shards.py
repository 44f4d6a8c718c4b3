"""Archives cut into text files: sizes, borders and bytes."""

import glob
import os
import urllib.parse

import pyarrow as pa
import pytest
import zstandard

from rookery.plans import jobs
from rookery.session import run_dir
from rookery.sources import text_shards
from rookery.sources.game_files import parse_game_files
from rookery.sources.tables import read_table


def plain(text, max_bytes):
    """(pos, bytes, games) of each shard, record by record."""
    starts = [0] + [i for i in range(1, len(text)) if text[i - 1 : i] == b"\n" and text.startswith(b"[Event ", i)] + [len(text)]
    shards = []
    for low, high in zip(starts, starts[1:]):
        game = int(text.startswith(b"[Event ", low))
        if shards and shards[-1][1] + high - low <= max_bytes:
            shards[-1] = (shards[-1][0], shards[-1][1] + high - low, shards[-1][2] + game)
        elif high > low:
            shards.append((low, high - low, game))
    return shards


@pytest.mark.parametrize("text", [
    b"", b"\n", b"% lead\n[Event \"a\"]\n\n1. e4 *\n\n" * 3, b'[Event "a"]\n' + b"x" * 90 + b"\n" + b'[Event "b"]\n[Event "c"] no end',
    b' [Event "no start"]\n[Event "a"]\n',
])
def test_cuts_of_made_up_texts(monkeypatch, text):
    for piece in (16, 1 << 20):
        monkeypatch.setattr(text_shards, "PIECE_BYTES", piece)
        for max_bytes in (1, 30, 64, 1000):
            assert text_shards.shard_cuts("a.pgn", pa.py_buffer(text), max_bytes) == plain(text, max_bytes)


def test_written_files_hold_the_archives(spark, data_dir):
    files = read_table(spark, f"{data_dir}/sf0.01", "pgn_files")
    out = f"{run_dir(spark, 'unpacked')}/text"
    shards = {}
    for row in jobs.decompress_archives_job(spark, files, out, 20_000).orderBy("path", "shard").collect():
        shards.setdefault(row.path, []).append(row)
    local = out.removeprefix("file:")
    for row in files.collect():
        text = bytes(row.content)
        if row.path.endswith(".zst"):
            text = zstandard.ZstdDecompressor().decompressobj().decompress(text)
        assert [(s.pos, s.bytes, s.games) for s in shards[row.path]] == plain(text, 20_000)
        folder = f"{local}/path={urllib.parse.quote(row.path, safe=' ()')}"
        parts = [glob.glob(f"{glob.escape(folder)}/shard={s.shard}/*.txt") for s in shards[row.path]]
        assert all(len(part) == 1 for part in parts)
        written = b"".join(open(part[0], "rb").read() for part in parts)
        assert written == text + (b"" if text.endswith(b"\n") else b"\n")
    assert os.path.isdir(local) and parse_game_files(spark, out).count() > 0
