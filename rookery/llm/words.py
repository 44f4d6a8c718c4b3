"""Words and word shingles of texts as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, also if lambdas inside use it."""
    return F.transform(F.array(value), result)[0]


def word_list(text: Column | str) -> Column:
    """The lower-case runs of letters and digits of a text; none for a null text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _runs(words: Column, size: int, of: Callable[[list[Column]], Column], kind: str) -> Column:
    def runs(own: Column) -> Column:
        last = F.size(own) - size
        found = F.transform(F.sequence(F.lit(0), last), lambda i: of([F.get(own, i + k) for k in range(size)]))
        return F.when(last >= 0, found).otherwise(F.array().cast(kind))

    return let(words, runs)


def shingle_texts(words: Column, size: int) -> Column:
    """The distinct runs of ``size`` words, each as one text; none for fewer words."""
    return F.array_distinct(_runs(words, size, lambda run: F.concat_ws(" ", *run), "array<string>"))


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, repeats included; none for fewer words."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _runs(hashes, size, lambda run: F.xxhash64(*run), "array<bigint>")
