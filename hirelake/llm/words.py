"""Words of whole texts as 64-bit hashes, computed on UTF-8 bytes with numpy.

A word is a maximal run of word bytes; which bytes belong to words is a table
of 256 entries, so one helper serves every definition of a word whose
separators are ASCII characters.  A-Z hash like a-z; other letters keep their
case.  A word's hash depends on its bytes only, not on its place, process or
machine.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Separators of words between white space: tab to carriage return, and space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20]
#: Separators of words made of ASCII letters, digits and all other characters from U+0080 on.
ASCII_PUNCTUATION = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18
_U = np.uint64


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null stays null.

    Texts of ASCII characters only take Spark's quick ``lower``; in others it
    would also change letters such as U+00DC, so they are translated.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class WordHasher:
    """Hashes of the words of a text, in order.

    Every byte has a random value and every position a power of an odd base; a
    word's hash is the sum over its bytes, moved to position 0 and scrambled.
    Sums of all words come from one running total.  Long texts are read in
    blocks that end between words, so working memory stays bounded unless one
    word alone is longer than a block.
    """

    def __init__(self, separators: list[int]):
        values = mix(np.arange(1, 257, dtype=_U) * _U(_BASE)) | _U(1)
        values[65:91] = values[97:123]
        values[separators] = 0
        self.values = values
        self.breaks = np.zeros(256, bool)
        self.breaks[separators] = True
        self._grow(_BLOCK)

    def _grow(self, size: int) -> None:
        up = np.full(size + 1, _BASE, _U)
        down = np.full(size + 1, pow(_BASE, -1, 1 << 64), _U)
        up[0] = down[0] = 1
        self.up = np.multiply.accumulate(up)
        self.down = np.multiply.accumulate(down)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("up", "down")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._grow(_BLOCK)

    def __call__(self, text: str | None) -> np.ndarray:
        """uint64 hashes of the words of ``text``; none for null."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        found, start = [], 0
        while start < len(data):
            end = start + _BLOCK
            if end < len(data):
                gaps = np.flatnonzero(self.breaks[data[start:end]])
                if len(gaps):
                    end = start + int(gaps[-1]) + 1
                else:  # one word longer than a block
                    after = np.flatnonzero(self.breaks[data[end:]])
                    end = end + int(after[0]) if len(after) else len(data)
            found.append(self._block(data[start:end]))
            start = end
        return np.concatenate(found) if found else np.zeros(0, _U)

    def _block(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self._grow(len(data))
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~self.breaks[data]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        total = np.zeros(len(data) + 1, _U)
        np.cumsum(self.values[data] * self.up[:len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.down[starts] + (ends - starts).astype(_U))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; none for shorter texts."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, _U)
    total = np.full(count, length, _U)
    for i in range(length):
        total = total * _U(_BASE) + words[i:i + count]
        total ^= total >> _U(29)
    return mix(total)
