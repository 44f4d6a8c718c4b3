"""Containment of made-up test items against a brute-force search."""

import random
import re

from rookery.llm.decontamination import contaminated
from tests.llm.rows import ODD_TEXTS, documents


def word_list(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, size=5):
    words = word_list(text)
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_equals_brute_force(spark):
    made = random.Random(3)
    words = [f"w{i}" for i in range(90)]
    items = [" ".join(made.choices(words, k=n)) for n in (1, 2, 4, 5, 6, 9, 15, 30, 31, 32, 70)] + [None, ""]
    texts = [*ODD_TEXTS]
    for item in filter(None, items):
        for changed in range(4):
            own = item.split()
            for _ in range(changed):
                own[made.randrange(len(own))] = "other"
            texts.append(" ".join(made.choices(words, k=40)) + ", " + " ".join(own).upper() + ". " + texts[-1][:500] if texts[-1] else "x")
    ids = [*range(len(texts) - 1), None]
    docs = documents(spark, texts, [i if i else 0 for i in ids[:-1]] + [None])
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (r.n_shingles, r.n_found) for r in contaminated(spark, docs, table).collect()}
    longer = {(r.doc_id, r.item_id): (r.n_shingles, r.n_found) for r in contaminated(spark, docs, table, 5).collect()}
    want = {}
    for doc_id, text in zip(ids, texts):
        for item_id, item in enumerate(items):
            size = min(5, len(word_list(item)))
            own = shingles(item, size) if size else set()
            both = own & shingles(text, size)
            if own and 100 * len(both) >= 80 * len(own):
                want[doc_id, item_id] = (len(own), len(both))
    assert found == want and len(want) > 12
    assert longer == {pair: n for pair, n in want.items() if len(word_list(items[pair[1]])) >= 5} != want
    assert contaminated(spark, docs.limit(0), table).count() == 0
    assert contaminated(spark, docs, table.limit(0)).count() == 0
