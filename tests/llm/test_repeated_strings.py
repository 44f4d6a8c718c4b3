"""Repeated strings against a plain search for every 50 bytes; all texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm import repeated_strings as module
from tests.llm.rows import ODD_TEXTS, documents

N = module.LENGTH


def plain(docs):
    """(doc_id, bytes, kept bytes, removed spans) of each document, by comparing all windows."""
    texts = [(module.NO_ID if i is None else i, (text or "").encode()) for i, text in docs]
    first = {}
    for order, text in texts:
        for at in range(len(text) - N + 1):
            first[text[at : at + N]] = min(order, first.get(text[at : at + N], order))
    out = []
    for (order, text), (doc_id, _) in zip(texts, docs):
        gone = set()
        for at in range(len(text) - N + 1):
            if first[text[at : at + N]] < order:
                gone.update(range(at, at + N))
        edges = [i for i in range(len(text) + 1) if (i in gone) != (i - 1 in gone)]
        kept = bytes(x for i, x in enumerate(text) if i not in gone)
        out.append((doc_id, len(text), kept, list(zip(edges[::2], edges[1::2]))))
    return sorted(out, key=repr)


def found(spark, docs):
    rows = module.without_repeated_strings(spark, documents(spark, [t for _, t in docs], [i for i, _ in docs])).collect()
    return sorted([(r.doc_id, r.n_bytes, bytes(r.kept), [tuple(x) for x in r.removed]) for r in rows], key=repr)


def made_up(seed):
    draw = random.Random(seed)
    prose = lambda n: " ".join(draw.choice("the a river stone über walked 漢字 slowly home 12".split()) for _ in range(n))
    shared = [prose(n) for n in (8, 12, 30, 200)] + ["=" * 49, "=" * 50, "ab" * 60]
    texts = [draw.choice(["", " ", "x"]).join(draw.choice([prose(draw.randrange(25)), draw.choice(shared)]) for _ in range(draw.randrange(1, 6)))
             for _ in range(60)]
    return texts


def test_removes_what_earlier_documents_hold(spark):
    texts = [*made_up(1), *ODD_TEXTS, "-" * 300, "-" * 120]
    ids = random.Random(2).sample(range(1000), len(texts))
    docs = list(zip(ids, texts))
    docs += [docs[3], (ids[5], texts[7]), (None, texts[9]), (None, texts[10] + "!" * 60)]  # repeated rows, ids and none
    assert found(spark, docs) == plain(docs)
    assert found(spark, []) == []


def cut_alone(docs, buckets):
    """What is left of the documents of a single slice."""
    texts = [(text or "").encode() for _, text in docs]
    row = {"slice": 1, "ids": [i for i, _ in docs], "ends": np.cumsum([len(t) for t in texts]).tolist(),
           "packed": pa.compress(b"".join(texts), "zstd", asbytes=True)}
    batches = lambda *rows: [pa.RecordBatch.from_pylist(list(rows))]
    asked = [x for batch in module._asked_phrases(buckets)(batches(row)) for x in batch.to_pylist()]
    tables = [pa.Table.from_pylist([x]) for x in asked]
    row["answers"] = [x for table in tables for x in module._phrase_answers(table).to_pylist()]
    parsed = next(module._parsed(buckets)(batches(row))).to_pylist()[0]
    row |= {"whole": parsed["whole"], "open": parsed["open"], "windows": []}
    rows = next(module._without_repeats(buckets)(batches(row))).to_pylist()
    return sorted([(r["doc_id"], r["n_bytes"], r["kept"], [(x["start"], x["end"]) for x in r["removed"]]) for r in rows], key=repr)


@pytest.mark.parametrize("piece, suffixes", [(64, 32), (1000, 5), (1 << 20, 1 << 20)])
def test_one_slice_in_pieces_of_any_size(monkeypatch, piece, suffixes):
    monkeypatch.setattr(module, "PIECE", piece)
    monkeypatch.setattr(module, "SUFFIXES", suffixes)
    docs = list(enumerate(made_up(3)))
    assert cut_alone(docs, 5) == plain(docs)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(alphabet="ab", max_size=140), min_size=1, max_size=5))
def test_texts_of_two_letters(texts):
    docs = list(enumerate(texts))
    assert cut_alone(docs, 1) == plain(docs)
