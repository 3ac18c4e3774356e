"""Token ids of whole texts by a byte-level BPE tokenizer.

The tokenizers library encodes about a megabyte a second.  Byte-level BPE never joins characters
across a single space between two words, so the ids of a text are those of its space-separated
pieces in order.  Pieces repeat, and a cache of them makes encoding several times faster.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words kept per Python worker: at most about 150 MB.
CACHED_PIECES = 700_000
LETTERS = re.compile(r"[^\W\d_]*")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names, as JSON."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that words learnt in one serve the next."""
    return Encoder(definition)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    ``definition`` is the tokenizer's JSON, so that executors need no file of their own.  Its
    pre-tokenizer must be byte-level without a prefix space.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        #: The same vocabulary for runs of letters, which need not be split.
        self.letters = Tokenizer.from_str(definition)
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        #: Ids of a word after a space.  Only words without white space at their ends get in, so
        #: a text whose words are all known has no two white-space characters in a row.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self.words) > CACHED_PIECES // 2:  # frequent words come back from the older half
            self.older, self.words, self.tails = self.words, {}, {}
        first, *words = text.split(" ")
        if not first or first[-1:].isspace():
            return self._by_pieces(text)
        ids = list(map(self.words.get, words))
        if None in ids:
            missing = {w for w, known in zip(words, ids, strict=True) if known is None}
            if not all(w and not w[0].isspace() and not w[-1].isspace() for w in missing):
                return self._by_pieces(text)
            self._learn(missing)
            ids = [self.words[w] if known is None else known for w, known in zip(words, ids, strict=True)]
        return _ids(self.tokenizer, [first])[0] + b"".join(ids)

    def _learn(self, words: set[str]) -> None:
        """Encode new words: the letters that a word begins with and the rest are always apart."""
        known, older, tails = self.words, self.older, self.tails
        cut = []
        for w in words:
            if w in older:
                known[w] = older[w]
            elif w.isalpha():
                cut.append((w, w, ""))
            else:
                stem = LETTERS.match(w)[0]
                cut.append((w, stem, w[len(stem) :]) if stem.isalpha() else (w, "", " " + w))
        stems = list({stem for _, stem, _ in cut if stem and stem not in known})
        known.update(zip(stems, _ids(self.letters, [" " + x for x in stems]), strict=True))
        new = list({tail for *_, tail in cut if tail and tail not in tails})
        tails.update(zip(new, _ids(self.tokenizer, new), strict=True))
        for w, stem, tail in cut:
            if tail:
                known[w] = known[stem] + tails[tail] if stem else tails[tail]

    def _by_pieces(self, text: str) -> bytes:
        """For texts with white space in a row or at an end: only single spaces between words part them."""
        first, *rest = SINGLE_SPACE.split(text)
        distinct = list(set(rest))
        ids = dict(zip(distinct, _ids(self.tokenizer, [" " + p for p in distinct]), strict=True))
        return _ids(self.tokenizer, [first])[0] + b"".join([ids[p] for p in rest])


def _ids(tokenizer: Tokenizer, pieces: list[str]) -> list[bytes]:
    ids = [array("I", x.ids) for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]  # numpy arrays take longer for a few ids
    if sys.byteorder == "big":
        for x in ids:
            x.byteswap()
    return [x.tobytes() for x in ids]
