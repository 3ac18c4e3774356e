"""Words of many texts at once, as numbers.

Texts lie one after the other in an Arrow buffer.  Word borders are found on its bytes, and Arrow
numbers the distinct words, so no text is ever split into Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A block ends with the text that brings it to so many bytes.
BLOCK_BYTES = 1 << 21
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class WordBlock:
    """All words of some texts, in order."""

    data: np.ndarray  #: bytes of the texts, A-Z in lower case
    starts: np.ndarray  #: first byte of each word
    lengths: np.ndarray  #: bytes of each word
    text: np.ndarray  #: number of the text that each word stands in
    codes: np.ndarray  #: number of each word in ``words``
    words: pa.Array  #: distinct words, as bytes


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about BLOCK_BYTES of text each; a longer text has a slice of its own."""
    size = np.cumsum(np.array(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64))
    first = 0
    while first < len(batch):
        done = size[first - 1] if first else 0
        last = max(int(np.searchsorted(size, done + BLOCK_BYTES, "right")), first + 1)
        yield batch.slice(first, last - first)
        first = last


def find_words(texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray]) -> WordBlock:
    """Words of lower-cased texts: the longest runs of bytes that ``in_word`` marks (null: no words).

    It takes all bytes and returns one boolean for each.  Words never reach over the end of a text.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.binary())])  # no slice, no nulls
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    word = np.concatenate(([False], in_word(data), [False]))
    change = word[1:] != word[:-1]
    inner = bounds[1:-1]
    between = np.unique(inner[word[inner] & word[inner + 1]])  # a word ends and another begins here
    edges = np.flatnonzero(change)
    edges = np.sort(np.concatenate((edges, between, between)), kind="stable").astype(np.int32)
    starts, ends = edges[::2], edges[1::2]
    # Words and the gaps between them in turn; every other one is a word.
    parts = pa.Array.from_buffers(pa.binary(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    coded = parts.take(pa.array(np.arange(0, max(len(edges) - 1, 0), 2))).dictionary_encode()
    text = np.searchsorted(bounds, starts, "right") - 1
    return WordBlock(data, starts, ends - starts, text, coded.indices.to_numpy(), coded.dictionary)
