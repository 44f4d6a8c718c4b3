"""Quality rules kept as a ledger of failure bits, and policies applied to it.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy (a named, versioned set of rules) is a
bitwise test, and the effect of each rule is a count over the bits; neither
reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import read_table, text_slices

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: A rule's place in this list is its bit.  Each is the condition of failure.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > 3 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "repeated_lines": "10 * n_dup_lines > 7 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("too_short", "repetitive"))
STANDARD = Policy("standard-1", tuple(RULES))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def measure_text(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``.

    Words are runs without ASCII white space.  A word counts as repeated when a
    window of three words that covers it is found twice or more in the text.
    """
    # bytes.split() parts at exactly the six ASCII white space characters.
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    seen, repeats, n_lines = set(), 0, 0
    for line in raw.split(b"\n"):
        if line and not line.isspace():
            n_lines += 1
            repeats += line in seen
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeats,
        _repeated_words(words),
        n_lines,
    )


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict = {}
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        earlier = first.setdefault(window, at)
        if earlier != at:
            covered[at : at + 3] = covered[earlier : earlier + 3] = b"\1\1\1"
    return sum(covered)


def rule_ledger(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, the measurements and ``failed_bits`` of every document.

    A null text counts as empty and fails the rule on short texts.  Repeated rows
    each get their own ledger row.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text"):
            rows = [measure_text(x or "") for x in part.column("_text").to_pylist()]
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                part.columns[:-1] + columns, names=part.schema.names[:-1] + measured
            )

    taken = {name.lower() for name in keep}
    measured = [f"_{name}" if name.lower() in taken else name for name in MEASURES]
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
        + [f"{name} bigint" for name in measured]
    )
    ledger = rows.mapInArrow(measure, schema)
    bits = F.lit(0).cast("bigint")
    for place, rule in enumerate(RULES.values()):
        for name, own in zip(MEASURES, measured):
            rule = rule.replace(name, own) if name != own else rule
        bits = bits.bitwiseOR(F.when(F.expr(rule), 1 << place).otherwise(0).cast("bigint"))
    return ledger.withColumn("failed_bits", bits)


def passes(policy: Policy) -> F.Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask).cast("bigint")) == 0


def ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many fail it alone.

    The second figure is what dropping the rule from the policy would bring back.
    """
    mask = F.lit(policy.mask).cast("bigint")
    sets = ledger.groupBy(F.col("failed_bits").bitwiseAND(mask).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = [
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("bigint").alias("bit"))
        for rule in policy.rules
    ]
    hit = F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)
    alone = F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)
    return (
        sets.select("*", F.inline(F.array(*rules)))  # few rows: one per set of failed rules
        .groupBy("rule")
        .agg(F.sum(hit).alias("n_failed"), F.sum(alone).alias("n_failed_alone"))
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document, and keep those that pass the standard policy."""
    return rule_ledger(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *MEASURES[:5], (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"),
        "failed_bits",
    )
