"""Encoding equals the tokenizers library, also through files and for long runs."""

import random
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from rookery.llm import bpe, token_files
from rookery.session import run_dir
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


def test_encoding_and_decoding_equal_the_library(spark, library):
    rows = {
        r.doc_id: r for r in bpe.encode_texts(documents(spark, ODD_TEXTS), bpe.tokenizer_file()).collect()
    }
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids, repr(text)[:80]
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("alphabet", ["ab", "etaoinshr", "the", "!-.", "x"])
def test_tree_of_pieces_equals_one_encoding(library, alphabet):
    made = random.Random(7)
    for piece in (3, 16, 50):
        for n in (1, 60, 500, 1300):
            run = "".join(made.choice(alphabet) for _ in range(n))
            assert bpe.encode_run(library.model, run, piece) == [t.id for t in library.model.tokenize(run)]


def test_files_give_back_every_document_in_order(spark, library):
    ids = [7, 3, None, 12, 5, 3, -4, 99, 100, 101, 102, None, 1000, 1001, 1002, 2**40]
    docs = documents(spark, ODD_TEXTS, ids)
    folder = run_dir(spark, "token-files-test")
    catalogue = token_files.write_token_files(docs, folder, bpe.tokenizer_file()).checkpoint()
    found = token_files.read_token_files(catalogue, folder).orderBy("start").collect()
    order = sorted(zip(ids, ODD_TEXTS), key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, (x[1] or "").encode()))
    start = 0
    assert len(found) == len(order)
    for row, (doc_id, text) in zip(found, order):
        own = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(own))
        assert row.ids_crc32 == zlib.crc32(array("I", own).tobytes())
        start += len(own)


def test_files_of_an_empty_table(spark):
    folder = run_dir(spark, "token-files-test")
    catalogue = token_files.write_token_files(documents(spark, []), folder, bpe.tokenizer_file()).checkpoint()
    assert token_files.read_token_files(catalogue, folder).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    keys = np.unique(keys)
    slots = token_files.PerfectHash.of(keys).slots(keys)
    assert sorted(slots) == list(range(len(keys)))
