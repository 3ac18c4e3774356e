"""Words and word windows of many texts at once, as numpy arrays.

Spark hands a task its texts in Arrow batches.  Hashing their words one by one in Python
would dominate every job on word windows, so a batch is cut into blocks of about 256,000
characters and each block is scanned with a fixed number of array operations.

A word is a run of letters and digits, compared without regard to case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1 << 18
#: Code points from here on (rare ideographs, private use) count as letters without case.
LAST = 0x1FFFF
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def characters() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: is it in a word, is it a digit, has it a lower-case form, random code of that form."""
    chars = [chr(c) for c in range(LAST + 1)]
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in chars], np.int64)
    in_word = np.array([c.isalnum() for c in chars])
    in_word[LAST] = True
    codes = mix(np.arange(1, LAST + 2, dtype=np.uint64) * np.uint64(_BASE))
    return in_word, np.array([c.isdigit() for c in chars]), lower != np.arange(LAST + 1), codes[lower]


_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_CHARS * 2)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"]


@dataclass
class Words:
    """Words of one block: ``bounds[i]`` to ``bounds[i + 1]`` are those of text i of the block."""

    first: int  # number of the block's first text in the batch
    points: np.ndarray  # code points of all texts, each followed by a line feed
    starts: np.ndarray  # positions in points
    ends: np.ndarray
    hashes: np.ndarray  # 64 bits, equal for words that differ only in case
    bounds: np.ndarray
    text_starts: np.ndarray  # position of each text in points, and the end of the last

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1


def short_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts at a time become Python strings."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def scan(texts: list[str | None], block_chars: int = BLOCK_CHARS) -> Iterator[Words]:
    """Blocks of whole texts in order; a text longer than a block has one to itself.  Null counts as empty."""
    texts = [t or "" for t in texts]
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < block_chars):
            size += len(texts[last]) + 1
            last += 1
        yield _scan_block(first, texts[first:last])
        first = last


def _scan_block(first: int, texts: list[str]) -> Words:
    in_word, _, _, codes = characters()
    points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.minimum(points, LAST)
    inside = np.zeros(len(points) + 1, bool)
    inside[1:] = in_word[at]
    edges = np.flatnonzero(inside[1:] != inside[:-1])  # the closing line feed ends the last word
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(points))
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(codes[at] * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(first, points, starts, ends, hashes, np.searchsorted(starts, text_starts), text_starts)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of every window of ``size`` words inside one text.

    A text with fewer words has one window of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += hashes[j : j + n] * np.uint64(pow(_BASE, j + 1, 1 << 64))
    whole = np.flatnonzero(text[:n] == text[size - 1 : size - 1 + n])
    found, owner, start = mix(total[whole]), text[whole], whole
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.array([_short_window(hashes[bounds[i] : bounds[i + 1]]) for i in short], np.uint64)
        order = np.argsort(np.concatenate((owner, short)), kind="stable")
        found, owner, start = (np.concatenate(x)[order] for x in ((found, extra), (owner, short), (start, bounds[short])))
    return found, owner, start


def _short_window(hashes: np.ndarray) -> int:
    total = sum(int(h) * pow(_BASE, j + 1, 1 << 64) for j, h in enumerate(hashes)) & ((1 << 64) - 1)
    return int(mix(np.array([total], np.uint64))[0])
