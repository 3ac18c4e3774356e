"""Collocations: phrases of two to four words that occur together more often than apart.

Phrases grow by one word per pass over the texts.  In each block of texts, words are numbered by
frequency, and the pairs of neighbours fall into square tiles of the table of all pairs.  Tiles with
many pairs are counted by direct address, all others by sorting.  Frequent pairs are then numbered
like words and paired again, which gives phrases of three words, and so on.

A longer phrase is never more frequent than its parts, so a pass only looks where both parts of a
phrase may be frequent.  A bitmap of fixed size tells it; two phrases that share a bit cost time but
change no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.llm.byte_words import find_words, text_blocks
from retentio.llm.stored import stored

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
#: A phrase goes when a longer one that holds it is at least so frequent, in percent.
COVERED = 80
NO_LANGUAGE = "und"
#: Bits of the map of frequent phrases (8 MB).
MAP_BITS = 1 << 26
#: Carries the place of a phrase in the map on to the phrase with one word more.
STEP = 1_000_003
#: A tile is so many numbers wide and high, and dense from so many pairs on.
TILE = 1 << 10
DENSE = 1 << 16

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SPACES = np.isin(np.arange(256), list(b" \t"))


def count_pairs(left: np.ndarray, right: np.ndarray, numbered: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(left, right, count) of the distinct pairs and, if ``numbered``, the number of each given pair among them.

    Frequent items should have low numbers, so that few tiles hold most pairs.
    """
    across = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * across + right // TILE
    sizes = np.bincount(tile)
    number = np.empty(len(left), np.int32)
    parts, done = [], 0
    for t in np.flatnonzero(sizes >= DENSE):
        inside = np.flatnonzero(tile == t)
        cell = left[inside] % TILE * TILE + right[inside] % TILE
        counts = np.bincount(cell, minlength=TILE * TILE)
        used = np.flatnonzero(counts)
        place = np.zeros(TILE * TILE, np.int32)
        place[used] = np.arange(done, done + len(used))
        number[inside] = place[cell]
        parts.append((used // TILE + t // across * TILE, used % TILE + t % across * TILE, counts[used]))
        done += len(used)
    rest = np.flatnonzero(sizes[tile] < DENSE)
    pairs, *place, counts = np.unique(left[rest].astype(np.int64) << 32 | right[rest], return_inverse=numbered, return_counts=True)
    if numbered:
        number[rest] = place[0] + done
    parts.append((pairs >> 32, pairs & 0xFFFFFFFF, counts))
    return *(np.concatenate(p) for p in zip(*parts)), number


def _by_frequency(codes: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New numbers for ``codes``, the most frequent first, -1 for those not kept; and the old number of each."""
    counts = np.bincount(codes[codes >= 0], minlength=len(kept)) * kept
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.full(len(kept) + 1, -1, np.int32)  # the last place serves code -1
    rank[order] = np.arange(len(order))
    return rank[codes], order


def _count_phrases(maps: list):
    """Counts of the phrases of one word more than there are ``maps`` of frequent shorter ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [np.frombuffer(m.value, np.uint8) for m in maps]
        for batch in batches:
            for rows in text_blocks(batch):
                yield count_block(rows, bitmaps)

    def count_block(rows: pa.RecordBatch, bitmaps: list[np.ndarray]) -> pa.RecordBatch:
        block = find_words(rows["text"], lambda data: ~(BREAKS[data] | SPACES[data]))
        langs = pc.cast(rows["lang"], pa.binary()).dictionary_encode()
        piece = np.searchsorted(np.flatnonzero(BREAKS[block.data]), block.starts)
        joined = (piece[1:] == piece[:-1]) & (block.text[1:] == block.text[:-1])
        # A word of each language is an item of its own.
        keys, codes, counts = np.unique(langs.indices.to_numpy()[block.text].astype(np.int64) << 32 | block.codes, return_inverse=True, return_counts=True)
        lang, items = (keys >> 32).astype(np.int32), (keys & 0xFFFFFFFF).astype(np.int32)[:, None]
        if bitmaps:
            checks = np.array([crc32(w) for w in block.words.to_pylist()], np.int64)
            bit = np.array([crc32(name) for name in langs.dictionary.to_pylist()], np.int64)[lang]
            bit = (bit * STEP + checks[items[:, 0]]) % MAP_BITS
        for level, bits in enumerate(bitmaps, 1):
            codes, order = _by_frequency(codes, bits[bit >> 3] >> (bit & 7) & 1)
            lang, items, bit = lang[order], items[order], bit[order]
            joined = joined[: max(len(codes) - 1, 0)]
            both = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0) & joined)
            left, right, counts, number = count_pairs(codes[both], codes[both + 1], numbered=level < len(bitmaps))
            codes = np.full(len(joined), -1, np.int32)
            codes[both] = number
            lang, items = lang[left], np.column_stack((items[left], items[right, -1]))
            bit = (bit[left] * STEP + checks[items[:, -1]]) % MAP_BITS
        phrases = pc.binary_join_element_wise(*(block.words.take(pa.array(column)) for column in items.T), b" ")
        return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)).cast(pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

    return count


def _bitmap(phrases: DataFrame) -> bytes:
    """One bit for every phrase, at a place that follows from the checksums of its language and words."""
    at = F.aggregate(F.split("phrase", " "), F.crc32("lang"), lambda bit, word: (bit * STEP + F.crc32(word)) % MAP_BITS) + 1
    parts = phrases.select(F.bitmap_bucket_number(at).alias("part"), F.bitmap_bit_position(at).alias("bit"))
    size = 4096
    bits = bytearray(MAP_BITS // 8)
    for part, found in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():  # at most the map's 8 MB
        bits[(part - 1) * size : part * size] = found
    return bytes(bits)


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n_words, f) of all phrases found ``min_count`` times, and (lang, n) with all words.

    Words are runs without spaces and tabs, A-Z in lower case; phrases never cross ``.,;:!?`` or a
    line end.  Overlapping occurrences all count.  A null text has no words, a null language is
    ``und``.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    maps, levels, totals = [], [], None
    for n_words in range(1, max_words + 1):
        found = texts.mapInArrow(_count_phrases(list(maps)), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
        if n_words == 1:
            found = stored(found, "words")
            totals = found.groupBy("lang").agg(F.sum("f").alias("n"))
        level = stored(found.where(F.col("f") >= min_count).withColumn("n_words", F.lit(n_words)), f"phrases-{n_words}")
        levels.append(level)
        if n_words < max_words:
            maps.append(sc.broadcast(_bitmap(level)))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, totals


def _part(first: str, length: str) -> str:
    return f"array_join(slice(words, {first}, {length}), ' ')"


def rank_collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase is as strong as its weakest cut: 2,000,000 times its count, over the sum of the counts
    of both parts.  Phrases that mostly occur inside one longer phrase are left out.  Ties in score
    go by count, then by the phrase's bytes.
    """
    phrases, totals = frequent_phrases(docs)
    candidates = phrases.where("n_words > 1").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    inner = f"""flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> {_part("i", "k")})))"""
    longer = candidates.where("size(words) > 2").select("lang", "a", F.explode(F.expr(inner)).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    big = lambda c: F.col(c).cast("decimal(38,0)")
    covered = F.coalesce(100 * big("longest") >= COVERED * big("a"), F.lit(False))
    kept = stored(candidates.join(longer, ["lang", "phrase"], "left").where(~covered).drop("longest"), "candidates")
    cuts = kept.select("lang", "phrase", "a", F.expr(f"inline(transform(sequence(1, size(words) - 1), k -> named_struct('k', k, 'head', {_part('1', 'k')}, 'tail', {_part('k + 1', 'size(words) - k')})))"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    score = F.expr("(2000000BD * a) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return rank_collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
