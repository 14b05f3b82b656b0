"""Word boundaries and 64-bit word hashes of many texts at once, with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. A word's hash depends on its bytes alone,
so the same word has the same hash in every text, task and run.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of some texts: hashes in order, byte positions, and each text's first word (with the total last)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SEGMENT + 4096)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers


def _segment_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _is_space(data)
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def split_words(texts: list[bytes]) -> Words:
    """The words of each text. Long input is worked through in segments that end between words."""
    data = b"\n".join(texts)
    whole = np.frombuffer(data, np.uint8)
    parts, at = [], 0
    while at < len(whole):
        end = min(at + SEGMENT, len(whole))
        while end < len(whole) and not _is_space(whole[end - 1 : end])[0]:
            space = np.flatnonzero(_is_space(whole[end : end + SEGMENT]))
            end = end + int(space[0]) + 1 if len(space) else min(end + SEGMENT, len(whole))
        hashes, starts, ends = _segment_words(whole[at:end])
        parts.append((hashes, starts + at, ends + at))
        at = end
    if not parts:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(hashes, starts, ends, np.searchsorted(starts, firsts), data)


def blocks(texts: list[bytes], limit: int = 1 << 20) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` bytes in all; a longer text is a slice of its own."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(at, i)
            at, size = i, 0
        size += len(text)
    if at < len(texts):
        yield slice(at, len(texts))


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, from the words' hashes."""
    count = max(0, len(hashes) - n + 1)
    up, down = _power_tables(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[:count]) if count else hashes[:0]
