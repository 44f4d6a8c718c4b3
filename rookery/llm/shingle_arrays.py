"""Word hashes and shingle hashes of a text as numpy arrays, without a loop over words."""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
#: The white space that parts words; all else belongs to them.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


class Powers:
    """Powers of an odd factor and of its inverse modulo 2 ** 64, as many as asked for so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = 1 << size.bit_length()
            self.up, self.down = (np.full(size, f, np.uint64) for f in (FACTOR, pow(FACTOR, -1, 2**64)))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up[:size], self.down[:size]


POWERS = Powers()


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end of each word of a UTF-8 text.

    Sums of byte values times powers of a factor give any word's hash as the
    difference of two sums, moved back to the power of its start.
    """
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~IS_SPACE[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = POWERS(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; of all words as one run if there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mix(out + words[k : len(words) - size + 1 + k] * np.uint64(2 * k + 1))
    return out
