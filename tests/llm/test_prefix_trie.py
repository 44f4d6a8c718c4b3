"""The prefix trie against a dictionary of all prefixes; turns are made up."""

import hashlib
import random

from rookery.llm import prefix_trie


def plain(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)

    def below(prefix):
        todo = [prefix]
        while todo:
            at = todo.pop()
            yield at
            todo += children.get(at, [])

    rows = []
    for prefix, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        rows.append((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else -1, len(convs), len(children.get(prefix, [])),
            sum(p not in children for p in below(prefix)),
            sum((len(members[p]) - 1) * len((p[-1][1] or "").encode()) for p in below(prefix) if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows)


def turns_frame(spark, conversations):
    rows = [(conv, i if i else None, *turn, "x") for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, key string")


def nodes(spark, conversations):
    lists = prefix_trie.turn_lists(turns_frame(spark, conversations))
    empty = [(conv, []) for conv, turns in conversations.items() if not turns]
    if empty:
        lists = lists.union(spark.createDataFrame(empty, lists.schema))
    found = prefix_trie.prefix_nodes(spark, lists).na.fill(-1, ["parent_conv_id"])
    return sorted(map(tuple, found.collect()))


def made_up(seed, n, texts, length):
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(texts))
    out = {draw.randrange(10**6): [turn() for _ in range(draw.randrange(length))] for _ in range(n)}
    out |= {10**7 + i: list(turns) for i, turns in enumerate(list(out.values())[: n // 3])}  # copies
    return out


def test_trie_of_small_blocks(spark, monkeypatch):
    # Workers import the module anew, so small blocks are made by many small partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for seed, texts, length in ((1, ["a", "é"], 7), (2, ["", "yes", "no" * 50], 4)):
            made = made_up(seed, 120, texts, length)
            assert nodes(spark, made) == plain(made)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_blocks_cut_anywhere():
    import pyarrow as pa

    kind = pa.list_(pa.struct([("key", pa.binary()), ("n_bytes", pa.int64())]))
    rows = [[{"key": bytes([i]) * 16, "n_bytes": 1}] * (i % 3 + 1) for i in range(5)]
    batch = pa.record_batch([pa.array(range(5)), pa.array([1] * 5), pa.array(["x"] * 5), pa.array(rows, kind)],
                            names=["conv_id", "n", "ends", "turns"])
    found = prefix_trie._block_rows(batch.slice(1, 3), 7)
    assert found.column("depth").to_pylist() == [0, 1, 2, 1, 2, 3, 1]
    assert found.column("n_children").to_pylist() == [3, 1, 0, 1, 1, 0, 0]


def test_one_long_conversation_and_none(spark):
    made = {5: [("user", str(i)) for i in range(3000)], 6: [("user", str(i)) for i in range(2999)], 7: []}
    got = nodes(spark, made)
    assert len(got) == 3001 and got[0][:7] == (5, 0, -1, 3, 1, 1, sum(len(str(i)) for i in range(2999)))
    assert nodes(spark, {}) == []
    lost = turns_frame(spark, {}).union(spark.sql("SELECT null, 1, 'user', 'no conversation', 'x'"))
    assert prefix_trie.turn_lists(lost).count() == 0
