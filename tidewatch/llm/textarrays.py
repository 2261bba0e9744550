"""Texts as NumPy arrays: code points, words and hashes of runs of words.

Many texts are handled in one array pass, a bounded number of characters at a time.
Hashes are 64-bit polynomials modulo 2**64; the hash of any run comes from two entries
of a running sum, so a window costs the same at every length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BLOCK_CHARS = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@lru_cache(maxsize=4)
def char_table(kind: str) -> np.ndarray:
    """For every code point, whether ``str.isalpha`` or ``str.isalnum`` holds, or
    whether it is not ASCII white space (``kind`` is ``alpha``, ``alnum``, ``word``)."""
    if kind == "word":
        table = np.ones(0x110000, bool)
        table[[0x20, *range(0x09, 0x0E)]] = False
        return table
    test = str.isalpha if kind == "alpha" else str.isalnum
    return np.fromiter(map(test, map(chr, range(0x110000))), bool, 0x110000)


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``limit`` characters, one text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each followed by a line feed, and each text's start."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return codes, starts


def word_bounds(codes: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``kind`` characters. The last code point
    must be none of them, as the line feed that ``code_points`` adds."""
    edge = np.flatnonzero(np.diff(char_table(kind)[codes].view(np.int8), prepend=np.int8(0)))
    return edge[0::2], edge[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_CHARS + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row)
    return _powers[0][:n], _powers[1][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair; equal runs hash alike anywhere."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def words_of(texts: list[str], kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: 64-bit hash, text number, start and end as code points of the
    own text, and the position of each text's first word (one entry more than texts)."""
    codes, at = code_points(texts)
    starts, ends = word_bounds(codes, kind)
    hashes = run_hashes(codes, starts, ends)
    first = np.searchsorted(starts, at)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    return hashes, owner, starts - at[owner], ends - at[owner], first


def window_hashes(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the windows of ``width`` words within one text, and their hashes."""
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(owner[: len(owner) - width + 1] == owner[width - 1 :])
    return at, run_hashes(hashes, at, at + width)
