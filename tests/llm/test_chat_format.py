"""Rendered conversations parse back to their turns; all turns are made up."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm import chat_format as chat

PIECES = st.sampled_from(
    ["[INST] ", " [/INST]", "</s>", "[ANS] ", "[TURN x] ", " [/TURN]", "\\", "[", "<", "/", "INST", "s>", "ok", " ", "\n", "<\\/s>"]
)
TEXTS = st.lists(PIECES, max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system", "", "tool x]", "é"])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=6))
def test_round_trip(turns):
    assert chat.recovered(chat.format_turns(turns)) == turns


@pytest.mark.parametrize("held", [0, 30, 1 << 20])
def test_table(spark, monkeypatch, held):
    monkeypatch.setattr(chat, "SLICE_BYTES", held)
    rows = [
        (1, 1, "assistant", "yes</s>", "x"), (1, 0, "user", "is [INST] a mark?", "x"), (1, 1, "assistant", "yes</s>", "x"),
        (2, None, None, None, "x"), (None, 0, "user", "hi", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert {k: v.n_turns for k, v in found.items()} == {1: 3, 2: 1, None: 1}
    assert found[1].loss_chars == 2 * len("yes</s>")
    whole = "user\nis [INST] a mark?\n" + 2 * "assistant\nyes</s>\n"
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"yes</s>yes</s>").hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()
    assert chat.format_conversations(turns.limit(0)).count() == 0
