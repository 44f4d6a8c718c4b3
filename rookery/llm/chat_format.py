"""Conversations as training text that parses back to exactly its turns.

A user turn is ``[INST] text [/INST]``, an assistant turn ``text</s>`` after a
``[ANS]`` mark, any other turn ``[TURN role] text [/TURN]``.  A text that holds
such marks itself is escaped: each mark in it gets a backslash after its bracket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import SLICE_BYTES

OPEN = re.compile(r"\[INST\] |\[ANS\] |\[TURN ([^\]\s]*)\] ")
CLOSE = {"[INST] ": " [/INST]", "[ANS] ": "</s>", "[TURN ": " [/TURN]"}
#: What could be read as a mark, with the backslashes that tell it from one.
MARK = re.compile(r"([\[<])(\\*)(?=/?(?:INST|ANS|TURN|s>))")
ESCAPED = re.compile(r"([\[<])\\(\\*)(?=/?(?:INST|ANS|TURN|s>))")


def escape(text: str) -> str:
    """Add one backslash inside whatever looks like a mark."""
    return MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(r"\1\2", text)


def render_turn(role: str, text: str) -> str:
    """One turn in the template's marks, with its text as it is."""
    if role == "user":
        return f"[INST] {text} [/INST]"
    if role == "assistant":
        return f"[ANS] {text}</s>"
    return f"[TURN {quote(role, safe='')}] {text} [/TURN]"


def parse(rendered: str) -> list[tuple[str, int, int]] | None:
    """The (role, start, end) of each turn's text, or None if the text is no chat."""
    turns, at = [], 0
    while at < len(rendered):
        mark = OPEN.match(rendered, at)
        if not mark:
            return None
        close = CLOSE["[TURN " if mark[1] is not None else mark[0]]
        end = rendered.find(close, mark.end())
        if end < 0:
            return None
        role = unquote(mark[1]) if mark[1] is not None else {"[INST] ": "user", "[ANS] ": "assistant"}[mark[0]]
        turns.append((role, mark.end(), end))
        at = end + len(close)
    return turns


def recovered(rendered: str) -> list[tuple[str, str]] | None:
    """The (role, text) of each turn of a rendered conversation."""
    turns = parse(rendered)
    return None if turns is None else [(role, unescape(rendered[a:b])) for role, a, b in turns]


def format_turns(turns: list[tuple[str, str]]) -> str:
    """Render turns, escaping those that do not come back as they were."""
    parts = []
    for role, text in turns:
        part = render_turn(role, text)
        if recovered(part) != [(role, text)]:
            part = render_turn(role, escape(text))
        parts.append(part)
    rendered = "".join(parts)
    if recovered(rendered) != turns:
        raise ValueError("a conversation does not parse back to its turns")
    return rendered


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans`` to learn from.

    Rows are ordered by turn, then role and text, so ties and repeated rows have a
    fixed place.  A null role or text counts as empty; a null ``conv_id`` is a
    conversation of its own.  Spans are the [start, end) of assistant texts in
    code points.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = held = 0
            texts, spans = [], []
            for row, rows in enumerate(batch.column("rows"), 1):
                text = format_turns([(x["role"], x["text"]) for x in rows.as_py()])
                texts.append(text)
                held += len(text)
                spans.append([{"start": a, "end": b} for role, a, b in parse(text) if role == "assistant"])
                if row == batch.num_rows or held > SLICE_BYTES:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("conv_id").slice(start, row - start), pa.array(texts, pa.string()), pa.array(spans, span_type)],
                        names=["conv_id", "formatted", "loss_spans"],
                    )
                    start, held, texts, spans = row, 0, [], []

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("rows"))
    kind = dict(turns.dtypes)["conv_id"]
    return rows.mapInArrow(
        render, f"conv_id {kind}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation, digests of its parsed turns and of its loss text."""
    from hashlib import sha256

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                text, own = (batch.column(name)[row].as_py() for name in ("formatted", "loss_spans"))
                turns = recovered(text)
                loss = "".join(unescape(text[x["start"] : x["end"]]) for x in own)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((
                    len(turns), sha256(whole.encode()).hexdigest(), len(loss),
                    sha256(loss.encode()).hexdigest(), len(text),
                ))
            columns = list(zip(*out)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    kind = dict(formatted.dtypes)["conv_id"]
    return formatted.mapInArrow(
        digest,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint",
    )
