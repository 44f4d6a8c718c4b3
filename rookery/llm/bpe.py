"""BPE encoding and decoding that equals the tokenizers library's, for texts of any length.

White space always parts tokens of a word-level vocabulary, so a text's ids are
those of its words in a row, and words met before come from a cache.  A long run
without a split would cost the library more than its length: such a run is cut
in halves again and again, the pieces are encoded side by side, and each join is
repaired by encoding a growing window around it until the ids on both sides
agree with those already there.
"""

from __future__ import annotations

import itertools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import read_table, text_slices

WORD_FILE = "word_bpe_49k.json"
# Characters of an unsplit run that are encoded as one piece.
PIECE = 4096
# Bytes that a Python worker spends on words it remembers.  A full cache is emptied.
CACHE_BYTES = 128 << 20
# What a remembered word takes beside its characters and ids.
ENTRY_BYTES = 170


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = itertools.count(256)
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Encoder:
    """Encodes texts with one vocabulary file; kept by a Python worker between batches."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.words: dict[bytes, bytes] = {}
        self.held = 0
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(size)], pa.large_string())

    def encode(self, text: bytes) -> bytes:
        """The ids of a text in UTF-8, as little-endian unsigned 32-bit integers."""
        words = text.split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            pass
        if self.held > CACHE_BYTES:
            self.words.clear()
            self.held = 0
        known = self.words
        for word in words:
            if word not in known:
                self._cached(word)
        return b"".join(map(known.__getitem__, words))

    def _word(self, raw: bytes) -> bytes:
        if raw[-1:] in (b".", b",") and raw[-2:-1].isalpha():
            # A letter parts from the punctuation after it, so both have ids of their own.
            return self._cached(raw[:-1]) + self._cached(raw[-1:])
        if len(raw) > PIECE and len(raw.decode()) > PIECE:
            return np.array(self._long(raw.decode()), "<u4").tobytes()
        if raw.isalpha():
            return self._ids(self.model.tokenize(raw.lower().decode()))
        word = raw.decode()
        if word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            return self._ids(self.model.tokenize("".join(self.characters[b] for b in raw)))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _cached(self, raw: bytes) -> bytes:
        ids = self.words.get(raw)
        if ids is None:
            ids = self.words[raw] = self._word(raw)
            self.held += len(raw) + len(ids) + ENTRY_BYTES
        return ids

    @staticmethod
    def _ids(tokens: list) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in tokens])

    def _long(self, word: str) -> list[int]:
        """Ids of a run of many characters: its splits, each encoded by ``encode_run``."""
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        ids: list[int] = []
        for part in _parted(word, list(special)):
            if part in special:
                ids.append(special[part])
                continue
            clean = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean):
                ids += encode_run(self.model, run)
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that the library's ``decode`` gives, special tokens included."""
        if self.tokenizer.decoder is not None:
            return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        lists = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.tokens.take(ids.values))
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _parted(text: str, marks: list[str]) -> list[str]:
    """``text`` cut around each of the marks, which stay as parts of their own."""
    import re

    return [x for x in re.split("(" + "|".join(map(re.escape, marks)) + ")", text) if x] if marks else [text]


def encode_run(model, run: str, piece: int = PIECE) -> list[int]:
    """The model's ids of one unsplit run, by encoding pieces and joining them as a tree.

    ``run`` is in the vocabulary's byte characters.  A row of tokens is what the
    model gives for their text exactly if that holds for every two neighbours, so
    a join is right once the window's first token is the left side's own and some
    later token is the right side's own.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(run) <= piece:
        return [token.id for token in model.tokenize(run)]
    with ThreadPoolExecutor() as pool:
        parts = list(pool.map(lambda at: _tokens(model, run, at, min(at + piece, len(run))), range(0, len(run), piece)))
    while len(parts) > 1:
        pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
        parts = [_joined(model, run, *pair) if len(pair) == 2 else pair[0] for pair in pairs]
    return [token for _, token in parts[0]]


def _tokens(model, run: str, start: int, end: int) -> list[tuple[int, int]]:
    """(start, id) of each token of a part of the run."""
    out, at = [], start
    tokens = model.tokenize(run[start:end])
    suffix = len("".join(token.value for token in tokens)) - (end - start)
    for token in tokens:
        out.append((at, token.id))
        at += len(token.value)
    assert at == end + suffix
    return out


def _joined(model, run: str, left: list[tuple[int, int]], right: list[tuple[int, int]]) -> list[tuple[int, int]]:
    reach = 8
    while True:
        i, j = max(0, len(left) - reach), min(len(right), reach)
        whole = j == len(right)
        end = right[j][0] if not whole else _end(model, run, right)
        window = _tokens(model, run, left[i][0], end)
        if i == 0 or window[0] == left[i]:
            if whole:
                return left[:i] + window
            # The window's last tokens carry the mark of a word's end, so they don't count.
            own = {token: at for at, token in enumerate(right[:j])}
            for at in range(len(window) - 2, -1, -1):
                if window[at] in own:
                    return left[:i] + window[: at + 1] + right[own[window[at]] + 1 :]
        reach *= 2


def _end(model, run: str, tokens: list[tuple[int, int]]) -> int:
    start, last = tokens[-1]
    value = model.id_to_token(last)
    suffix = model.end_of_word_suffix or ""
    return start + len(value) - (len(suffix) if suffix and value.endswith(suffix) else 0)


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def encode_texts(docs: DataFrame, path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, the ids of every whole text (``ids``) and their text (``decoded``).

    A null or empty text has no ids and decodes to an empty text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for part in text_slices(batches, "_text", 4 << 20):
            raw = [own.encode(x or b"") for x in part.column("_text").to_pylist()]
            offsets = np.cumsum([0] + [len(x) // 4 for x in raw], dtype=np.int32)
            ids = pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(np.frombuffer(b"".join(raw), "<i4"))
            )
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], ids, own.decode(ids)], names=[*part.schema.names[:-1], "ids", "decoded"]
            )

    rows = docs.select(*keep, F.col(text).cast("binary").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(encode, f"{schema}, ids array<int>, decoded string")


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
