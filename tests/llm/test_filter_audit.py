"""The audit of filters against a plain count over every order; all texts are made up."""

import re
from itertools import permutations

from rookery.llm.filter_audit import audit_documents
from tests.llm.rows import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    marks = {}
    for doc_id, quality, toxic in [x for x in labels if x[0] is not None]:
        own = marks.setdefault(doc_id, [False, False])
        own[0] |= quality == 1
        own[1] |= toxic == 1
    parts = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        parts.setdefault(lang or "", []).append(({k for k, v in fails.items() if v}, *marks.get(doc_id, (False, False))))
    out = []
    for part, rows in parts.items():
        steps = []
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                steps.append((
                    name, part, "".join(order), step + 1, len(left), len(gone), sum(name in r[0] for r in rows) - len(gone),
                    sum(r[0] == {name} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone),
                ))
        for row in steps:
            out.append((*row[1:], sum(r[5] for r in steps if r[0] == row[0])))
    return sorted(out)


def frame(spark, docs):
    return spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, lang string, row int")


def test_every_order_of_the_filters(spark):
    long = " ".join(f"word{i}" for i in range(230))
    texts = [*ODD_TEXTS, long, long, long + " #", long.upper(), "so so " * 150, "so so " * 150 + "$", long + " A"]
    docs = [(i, text, ["en", "fr", None, ""][i % 4]) for i, text in enumerate(texts)]
    docs += [docs[-1], (None, long, "en"), (None, None, None), (3, "one", "fr")]  # repeated rows and missing ids
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 40, 2)] + [(2, 1, 1), (17, 1, None), (None, 1, 1)]
    labelled = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = audit_documents(spark, frame(spark, docs), labelled)
    assert got.columns == [
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, got.collect())) == plain(docs, labels)


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_documents(spark, frame(spark, []), labels).count() == 0
