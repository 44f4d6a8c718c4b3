"""Line dedup, near duplicates and shared passages against brute force, on made-up texts."""

import random
import re
from collections import defaultdict

import pytest

from rookery.llm import line_dedup
from rookery.llm import repeated_passages as repeats
from rookery.llm.components import components
from rookery.llm.line_dedup import without_repeated_lines
from rookery.llm.near_duplicates import near_duplicate_groups
from rookery.llm.repeated_passages import align, chains, passages, repeated_passages, seeds
from tests.llm.rows import ODD_TEXTS, documents

MADE = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]


def changed(text, n):
    words = text.split(" ")
    for _ in range(n):
        words[MADE.randrange(len(words))] = MADE.choice(WORDS)
    return " ".join(words)


def base(n):
    return " ".join(MADE.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    long = [base(n) for n in (60, 90, 150, 300)]
    copies = [changed(text, n) for text in long for n in (0, 0, 1, 2, 4, 8, 30)]
    return [*ODD_TEXTS, *long, *copies, *(text.upper() for text in long[:2])]


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = components(spark, spark.createDataFrame(links, "a bigint, b bigint"))
    want = {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
    assert {r.node: r.component for r in found.collect()} == want


@pytest.mark.parametrize("per_cent, size", [(85, 3), (80, 5)])
def test_near_duplicate_groups(spark, texts, per_cent, size):
    texts = [*texts, *(" ".join(f"{name}{i}" for i in range(n)) for name in "xy" for n in (100, 119, 124))]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                if a and 100 * len(a & b) >= per_cent * len(a | b):
                    least[i] = min(least[i], least[k])
    docs = documents(spark, texts).withColumnRenamed("lang", "set")  # a name that clashes
    found = {r.doc_id: r for r in near_duplicate_groups(spark, docs, per_cent, size).collect()}
    assert [found[i].component_id for i in range(len(texts))] == least
    assert [found[i].n_shingles for i in range(len(texts))] == [len(x) for x in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert near_duplicate_groups(spark, docs.limit(0)).count() == 0


def test_lines_that_repeat_earlier_ones(spark):
    lines = [base(n) for n in (1, 2, 4, 5, 9, 20, 45)]
    texts = ["\n".join(changed(line, MADE.choice([0, 1, 2, 5])) for line in MADE.sample(lines, 4)) for _ in range(25)]
    texts += [None, "", "\n\n", lines[0] + "\n\n" + lines[0], "İx é\n" * 3]
    seen, want = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split())
            if words and any(100 * len(words & x) >= 80 * len(words | x) for x in seen):
                seen.append(words)
                continue
            seen.append(words)
            kept.append(line)
        want.append(None if text is None else "\n".join(kept))
    found = {r.doc_id: r.text for r in without_repeated_lines(spark, documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == want
    assert without_repeated_lines(spark, documents(spark, [])).count() == 0


def test_only_suspected_lines_have_their_words_ordered(spark, capsys, monkeypatch):
    plans, write = {}, line_dedup.written
    monkeypatch.setattr(line_dedup, "written", lambda spark, df, label: (plans.update({label: df}), write(spark, df, label))[1])
    said = "a made-up line that two documents say"
    without_repeated_lines(spark, documents(spark, [said, said + " again"])).collect()
    plans["suspect-words"].explain()
    joins = [line for line in capsys.readouterr().out.split("\n") if "Join" in line]
    assert joins and not any("xxhash64" in line.split("Inner")[0] for line in joins)


def test_suspected_lines_have_their_words_made_once(spark, capsys, monkeypatch):
    plans, write = {}, line_dedup.written
    monkeypatch.setattr(line_dedup, "written", lambda spark, df, label: (plans.update({label: df}), write(spark, df, label))[1])
    said = "a made-up line that two documents say"
    without_repeated_lines(spark, documents(spark, [said, said + " again"])).collect()
    capsys.readouterr()
    plans["suspect-words"].explain()
    assert capsys.readouterr().out.count("lower(") == 1


def test_shared_passages(spark):
    passage = [f"p{i}" for i in range(70)]
    # 24 equal words between changes: a stretch of 19 always holds a seed.
    fuzzy = [x if i % 25 else "other" for i, x in enumerate(passage)]
    texts = [
        *ODD_TEXTS, base(80), base(30) + " " + " ".join(passage) + " " + base(40), base(200),
        base(60) + "\n" + " ".join(passage).upper() + "  " + base(10), " ".join(fuzzy), " ".join(passage[:40]), base(500),
    ]
    n = len(ODD_TEXTS)
    found = defaultdict(list)
    for r in repeated_passages(spark, documents(spark, texts)).collect():
        if r.doc_id >= n:
            found[r.doc_id].append(r)
    assert set(found) == {n + 3, n + 4}
    exact = found[n + 3][0]
    assert (exact.source_id, exact.start_word, exact.source_start_word, exact.n_words) == (n + 1, 60, 30, 70)
    assert repeated_passages(spark, documents(spark, [])).count() == 0


def passages_of_two(a, b):
    """(start, end, equal words) of the passages that two lists of words share."""
    own, other = ([x.encode() for x in words] for words in (a, b))
    places = [{int(h): int(w) for h, w in zip(*seeds(b" ".join(words))[:2])} for words in (own, other)]
    matches = sorted((w, places[1][h]) for h, w in places[0].items() if h in places[1])
    found = [p for c in chains(matches) for p in passages(align(own, other, [matches[i] for i in c]))]
    return sorted((start, end, same) for start, end, _, same in found)


def words(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_texts_searched_together_have_the_seeds_they_have_alone():
    texts = [b"", b"a b", *(" ".join(words("w", n)).encode() for n in (8, 18, 19, 20, 60)), b"x " * 40, b" \n"]
    alone = [[(*map(int, row), i) for row in zip(*seeds(text)[:4])] for i, text in enumerate(texts)]
    assert [tuple(map(int, row)) for row in zip(*seeds(*texts))] == [row for rows in alone for row in rows]


def test_seeds_are_shuffled_once(spark, capsys):
    texts = [" ".join(words("p", 60)), " ".join(words("q", 9) + words("p", 60))]
    plans = []
    write = repeats.written
    repeats.written = lambda spark, df, label: (plans.append((label, df)), write(spark, df, label))[1]
    try:
        repeats.repeated_passages(spark, documents(spark, texts))
    finally:
        repeats.written = write
    assert "seeds" not in dict(plans)  # they lie in their shuffle already
    matches = dict(plans)["matches"]
    matches.collect()
    matches.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_a_passage_stays_if_another_short_run_follows():
    a, b = ([*words("p", 55), *words(name, 30), *words("q", 19), *words(name * 2, 9)] for name in "ab")
    assert passages_of_two(a, b) == [(0, 55, 55)]
    a, b = ([*words("p", 55), *words(name, 40), *words("q", 60)] for name in "ab")
    assert passages_of_two(a, b) == [(0, 55, 55), (95, 155, 60)]


def test_a_passage_keeps_its_ends_across_changed_words():
    passage = words("p", 60)
    copy = [x if i not in (5, 54) else "other" for i, x in enumerate(passage)]
    assert passages_of_two(words("a", 30) + passage + words("b", 30), words("c", 20) + copy) == [(30, 90, 58)]
    left_out = passage[:5] + passage[6:54] + ["one", "more"] + passage[54:]
    assert passages_of_two(passage + words("b", 30), left_out + words("c", 20)) == [(0, 60, 59)]


def test_fragments_in_earlier_documents_do_not_hide_a_passage(spark):
    passage = words("p", 60)
    parts = [passage[:35], passage[27:], passage, passage]
    texts = [" ".join(words(f"a{i}x", 20) + part + words(f"b{i}x", 20)) for i, part in enumerate(parts)]
    found = [(r.doc_id, r.source_id, r.start_word, r.n_words) for r in repeated_passages(spark, documents(spark, texts)).collect()]
    assert found == [(3, 2, 20, 60)]


def test_line_dedup_keeps_columns_of_any_name(spark):
    said = "one line that two made-up documents say word for word"
    docs = documents(spark, [said, said]).selectExpr("*", "'x' AS _id", "1 AS of_0", "2 AS gone_0", "9 AS n_removed")
    rows = without_repeated_lines(spark, docs).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed, r._id, r.of_0, r.gone_0) for r in rows] == [(said, 0, "x", 1, 2), ("", 1, "x", 1, 2)]
