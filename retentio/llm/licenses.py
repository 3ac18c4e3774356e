"""License notices in documents, found by conditional compression.

Around every word that speaks of licensing, a block of text is compressed alone and once with each
license passage as a dictionary.  The bytes that a passage saves, against its own compressed size,
tell how much of it the block holds.  Exact differences in wording then confirm or reject every
passage with a real saving: only filler words, years and names of holders may differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short notices, standard file headers and the telling passages of license texts.  ``___`` stands
#: for up to ``SLOT_WORDS`` words of any kind, such as a holder's name or the number of a condition.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        """under the terms of the GNU General Public License as published by the Free Software Foundation, either version
        3 of the License""",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        """under the terms of the GNU General Public License as published by the Free Software Foundation; either version
        2 of the License""",
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        """under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either
        version 3 of the License""",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        """under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either
        version 2.1 of the License""",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        """under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either
        version 3 of the License""",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-2-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: ___ Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. ___ Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: ___ Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. ___ Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. ___ Neither the name of ___ nor the names of ___ contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Every passage holds one of these, so a notice is always met at such a word.
SIGNAL = r"(?i)licen[sc]e|public domain|copyright|CC[ -]?BY|CC0"
#: Least share of a passage's own compressed size that it must save in a block.
LEAST_SAVING = 0.25
SLOT, SLOT_WORDS = "___", 12
#: Words that may be missing or added in a quoted notice: filler before and between the names.
FREE_WORDS = {"this", "work", "is", "the", "a", "an", "under", "released", "licensed", "available", "version", "v", "terms", "of", "to", "subject", "distributed", "code", "software", "file", "document", "text", "by", "and"}
WORD = re.compile(r"[\w]+(?:[.-][\w]+)*")


class Notice(NamedTuple):
    license: str
    saving: float
    changed_words: list[str]
    start: int
    end: int


def _normal(word: str) -> str:
    return word.lower().replace("licence", "license")


def _follow(have: list[str], want: list[str]) -> tuple[int, list[str], list[str]]:
    """Number of words of ``have`` that follow ``want`` from the start, words of it they lack, and words between.

    The walk ends where anything but free words differs and no slot allows it.
    """
    used = at = 0
    missing, added = [], []
    for part in SequenceMatcher(None, have, want, autojunk=False).get_matching_blocks():
        more, less = have[used : part.a], want[at : part.b]
        allowed = set(more) <= FREE_WORDS or (SLOT in less and len(more) <= SLOT_WORDS * less.count(SLOT))
        if not part.size or not allowed or set(less) - FREE_WORDS - {SLOT}:
            break
        missing, added = missing + less, added + more
        used, at = part.a + part.size, part.b + part.size
    return used, missing + want[at:], added


class LicenseMatcher:
    def __init__(self, templates: dict[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.passages = []
        for name, texts in templates.items():
            for text in (" ".join(t.split()) for t in texts):
                if not re.search(SIGNAL, text):
                    raise ValueError(f"a passage of {name} holds no word that speaks of licensing")
                primed = zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                # Blocks reach twice a passage's length to both sides; powers of two let passages share them.
                self.passages.append((2 << len(text).bit_length(), name, [_normal(w) for w in WORD.findall(text)], len(self.plain.compress(text.encode())), primed))

    def savings(self, text: str, at: int) -> list[tuple[float, int, str, list[str]]]:
        """(saving, reach, license, words) of all passages with a real saving around a place, best first."""
        blocks = {reach: text[max(0, at - reach) : at + reach].encode("utf-8", "replace") for reach, *_ in self.passages}
        alone = {reach: len(self.plain.compress(block)) for reach, block in blocks.items()}
        found = [((alone[reach] - len(primed.compress(blocks[reach]))) / own, reach, name, words) for reach, name, words, own, primed in self.passages]
        return sorted((f for f in found if f[0] >= LEAST_SAVING), key=lambda f: f[0], reverse=True)

    def match(self, text: str, at: int = 0) -> Notice | None:
        """The longest passage whose wording agrees with the text around a signal word at ``at``."""
        best, blocks = None, {}
        for saving, reach, name, want in self.savings(text, at):
            first = max(0, at - reach)
            if reach not in blocks:
                blocks[reach] = list(WORD.finditer(text, first, at + reach))
            spans = blocks[reach]
            here = next((i for i, w in enumerate(spans) if w.end() > at), None)
            if here is None:
                continue
            have = [_normal(w.group()) for w in spans]
            for j in (j for j, w in enumerate(want) if w == have[here]):
                before, lacks, extra = _follow(have[:here][::-1], want[:j][::-1])
                after, lacks_after, extra_after = _follow(have[here + 1 :], want[j + 1 :])
                missing, added = lacks[::-1] + lacks_after, extra[::-1] + extra_after
                if set(missing) - FREE_WORDS - {SLOT}:
                    continue
                changed = [w for w in missing if w != SLOT] + added
                rank = (len(want) - len(missing), -len(changed), saving)
                if best is None or rank > best[0]:
                    best = rank, Notice(name, saving, changed, spans[here - before].start(), spans[here + after].end())
        return best and best[1]

    def notices(self, text: str) -> Iterator[Notice]:
        """All notices of a text in order; each signal word belongs to one at most."""
        done = 0
        for signal in re.finditer(SIGNAL, text):
            if signal.start() >= done and (found := self.match(text, signal.start())):
                done = found.end
                yield found


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """(doc_id, line, license, saving, changed_words, notice) for every license notice, also across lines and inside prose.

    ``line`` is the one on which the notice begins, counted from 0.  Null and empty texts hold none;
    repeated rows are listed each.  Texts are searched whole; only blocks around signal words are compressed.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for n in matcher.notices(text):
                    rows.append((doc_id, text.count("\n", 0, n.start), n.license, n.saving, n.changed_words, text[n.start : n.end]))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "line", "license", "saving", "changed_words", "notice"])

    schema = "doc_id long, line int, license string, saving double, changed_words array<string>, notice string"
    return docs.where(F.col("text").rlike(SIGNAL)).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(match, schema)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of all documents."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
