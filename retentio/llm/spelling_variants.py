"""Spelling variants: frequent words with the rarer words that differ from them by one letter.

Words form a trie, and reversed words another.  With the nodes of both numbered, a word with one
letter skipped is a pair of integers: the node before the gap and the node behind it.  Two words
share such a pair exactly if they differ in that letter alone.  A word without a gap, cut at the
same place, has the same pair exactly if it lacks the letter.  A pair is shared by at most one word
for each letter and one without, so its words always fit a task, and joining on pairs finds all
neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.byte_words import find_words, text_blocks
from retentio.llm.stored import stored

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a variant of a near word that is at least so many times as frequent.
RATIO = 5


def is_letter(data: np.ndarray) -> np.ndarray:
    """a-z and U+00C0 to U+00FF, which in UTF-8 are the byte C3 and the one behind it."""
    lead = data == 0xC3
    return ((data >= 97) & (data <= 122)) | lead | np.concatenate(([False], lead[:-1]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_blocks(batch):
            block = find_words(rows["text"], is_letter)
            words = block.words.cast(pa.string())
            found = pa.RecordBatch.from_arrays([words, pa.array(np.bincount(block.codes, minlength=len(words)))], ["word", "n"])
            yield found.filter(pc.greater_equal(pc.utf8_length(words), MIN_LETTERS))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): all words of at least MIN_LETTERS letters that occur at least MIN_COUNT times.

    A word is a run of a-z, A-Z and U+00C0 to U+00FF in ``text``, with A-Z in lower case.
    """
    found = docs.select("text").mapInArrow(_count_words, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes on the path of each word, from the root on; words come sorted.

    The first nodes are numbered by their letters, alike in all tasks.  The others belong to this
    task alone, which counts them: a word keeps the nodes that it shares with the word before.
    """
    fresh = (TaskContext.get().partitionId() + 1) << 40
    last, path = b"", [0]
    for batch in batches:
        paths = []
        for word in batch["spelled"].to_pylist():
            word = word.encode("latin-1")
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            path = path[: shared + 1]
            for depth in range(shared + 1, len(word) + 1):
                if depth < MIN_LETTERS:
                    path.append(int.from_bytes(word[:depth], "big"))
                else:
                    fresh += 1
                    path.append(fresh)
            last = word
            paths.append(path)
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(paths, pa.list_(pa.int64()))], ["word", "n", "nodes"])


def _trie(words: DataFrame, spelled, name: str) -> DataFrame:
    """(word, n, nodes) of the trie of the words as ``spelled``; words with the same start share a task."""
    rows = words.select("word", "n", spelled.alias("spelled"))
    rows = rows.repartition(F.left("spelled", F.lit(MIN_LETTERS))).sortWithinPartitions("spelled")
    return stored(rows.mapInArrow(_number_nodes, "word string, n long, nodes array<long>"), name)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for each of ``words(word, n)`` with a neighbour.

    Neighbours differ by one inserted, deleted or replaced letter.  ``near`` is the most frequent
    one, of equals the first in code-point order.  Words must be distinct, have MIN_LETTERS letters
    or more, and no code point above U+00FF.
    """
    before = _trie(words, F.col("word"), "prefixes").withColumnRenamed("nodes", "before")
    behind = _trie(words, F.reverse("word"), "suffixes").select("word", F.col("nodes").alias("behind"))
    # Taking out either of two equal letters in a row gives the same word, so only the first counts.
    pairs = """inline(concat(
        transform(sequence(1, length(word)), i -> named_struct('p', before[i - 1], 's', behind[length(word) - i], 'gap', true,
            'first', i = 1 or substr(word, i, 1) <> substr(word, i - 1, 1))),
        transform(sequence(0, length(word)), i -> named_struct('p', before[i], 's', behind[length(word) - i], 'gap', false, 'first', false))))"""
    rows = before.join(behind, "word").select("word", "n", F.expr(pairs))
    groups = rows.groupBy("p", "s").agg(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "word", "gap", "first")).alias("all")).where("size(all) > 1")
    # Two words with a gap differ in its letter; one with and one without count at the first of equal letters.
    near = "filter(all, y -> y.word <> x.word and if(x.gap and y.gap, true, x.first or y.first))"
    found = groups.select(F.expr(f"inline(transform(all, x -> named_struct('word', x.word, 'near', transform({near}, y -> named_struct('minus_n', y.minus_n, 'word', y.word)))))"))
    found = found.where("size(near) > 0").groupBy("word").agg(F.sum(F.size("near").cast("long")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    return found.select("word", "n_near", (-F.col("best.minus_n")).alias("near_n"), F.col("best.word").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms(word, form)`` ends up.

    Each form is RATIO times as frequent as its word, so chains are short; every round doubles the
    steps taken.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words(word, n)``.

    ``form`` is the most frequent near word if that is RATIO times as frequent as the word, else
    null.  ``root`` follows forms to the last, and is the word itself without one.
    """
    words = stored(words.select("word", "n"), "words")
    is_form = F.col("near_n") >= RATIO * F.col("n")
    found = words.join(near_words(words), "word", "left")
    found = found.select("word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"))
    found = stored(found, "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
