"""Small tables for the corpus tests; all texts are made up."""

from __future__ import annotations


def documents(spark, texts, ids=None):
    """A documents table; ids count from 0 unless given."""
    rows = [
        (i, text, "en", "made-up", None if text is None else len(text))
        for i, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


ODD_TEXTS = [
    None, "", " \n\t", "one", "don't stop, they're 1234!!", "<|endoftext|> a<|startoftext|>b", "İstanbul ΑΣ ΌΣΟΣ",
    "éa b ​ 漢字 \U0001f600", "a.b,c.,", "x" * 9000 + " " + "the" * 5000, "!?" * 6000 + "'s", "a\x00b",
    "Ünïcode, wörds. " * 3, "H̱ ẖ", "'S 'll. 're,", "one",
]
