"""Measurements against a plain count, and policies over the ledger."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm import quality_rules as rules
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(covered), len(lines),
    )


@settings(deadline=None)
@given(st.text(alphabet="ab #\n\t\r\x0b\x1c\x85 é", max_size=60))
def test_measurements(text):
    assert rules.measure_text(text) == plain(text)


def test_ledger_policies_and_ablation(spark):
    fine = " ".join(f"word{i}" for i in range(60))
    texts = [*ODD_TEXTS, fine, fine + " #" * 40, "same words here " * 30, fine]
    docs = documents(spark, texts).withColumnRenamed("n_chars", "n_words")  # a name that clashes
    rows = rules.rule_ledger(docs, keep=("doc_id", "n_words"))
    kept = {r.doc_id for r in rows.where(rules.passes(rules.STANDARD)).collect()}
    assert kept == {len(ODD_TEXTS), len(texts) - 1}
    ledger = rules.rule_ledger(documents(spark, texts))
    effect = {r.rule: r for r in rules.ablations(ledger).collect()}
    assert effect["repetitive"].n_failed_alone == 1
    assert effect["symbol_heavy"].n_failed >= effect["symbol_heavy"].n_failed_alone >= 1
    assert rules.rule_ledger(documents(spark, [])).count() == 0
