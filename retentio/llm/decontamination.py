"""Benchmark items that leaked into documents, found also when their numbers and names were changed.

Each text becomes a template: numbers, names and units of measure are replaced by placeholders.
Windows of eight template words of the benchmark are joined with those of the documents.  Where
a document lines up with an item, the changed values must map consistently: a name that the item
uses twice has to be replaced by one other name twice.  Windows made mostly of such values, as in
sums and tables, say little without them and must agree in the values too.

A capitalised word that opens a sentence may be a name or not, so windows are cut for both readings.

Items of five to seven words are sought with windows of their own length, which must agree in the
values.  Still shorter ones say too little to be sought inside a text.

A bitmap of fixed size holds the benchmark's windows and spares the join nearly all windows of
the documents; the join itself stays exact, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.stored import stored
from retentio.llm.wordscan import LAST, Words, characters, mix, scan, windows

WINDOW = 8
#: An item of fewer words counts only where it is the whole text.
SHORTEST = 5
BITMAP_SLOTS = 1 << 22
#: So many words of an item in a document count as a leak, or this share of a shorter item.
LEAK_WORDS, LEAK_SHARE = 13, 0.8
#: Share of the changed values that must follow one mapping.
CONSISTENT = 0.75
UNITS = """
    mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons tonnes ounce ounces pound pounds
    ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks
    month months year years cent cents dollar dollars euro euros percent degrees mph kmh watts volts
""".split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def template(block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template code, slot value (0: an ordinary word) and value as a possible name of each word, and each text's first word.

    A number with a decimal point or thousands separators is one word.  A name is a word with a
    capital letter that doesn't begin a sentence; one that does is a possible name.  All other words
    count without case.
    """
    _, digit, upper, _ = characters()
    at = np.minimum(block.points, LAST)
    number = digit[at[block.starts]] & digit[at[block.ends - 1]]
    before = np.maximum(block.starts - 1, 0)
    joined = np.zeros(len(number), bool)
    joined[1:] = number[1:] & number[:-1] & (block.starts[1:] - block.ends[:-1] == 1) & np.isin(block.points[before[1:]], [ord("."), ord(",")])
    after_space = np.where(block.points[before] == ord(" "), np.maximum(before - 1, 0), before)
    opens = np.isin(block.points[after_space], [ord(c) for c in '.!?:\n"'])
    opens |= np.isin(np.arange(len(number)), block.bounds[:-1])
    second = np.minimum(block.starts + 1, block.ends - 1)
    capital = upper[at[block.starts]] & ~upper[at[second]]
    name = capital & ~opens
    unit = np.zeros(len(number), bool)
    unit[1:] = number[:-1] & np.isin(block.hashes[1:], _unit_hashes())
    codes = np.select([number, name, unit], [NUMBER, NAME, UNIT], block.hashes)
    whole = np.where(joined, mix(block.hashes), block.hashes)
    whole[~joined] = np.add.reduceat(whole, np.flatnonzero(~joined))
    values = np.where(number | name | unit, whole | np.uint64(1), np.uint64(0))
    kept = np.concatenate(([0], np.cumsum(~joined)))
    possible = np.where(capital & opens, whole | np.uint64(1), np.uint64(0))
    return codes[~joined], values[~joined], possible[~joined], kept[block.bounds]


def _readings(codes: np.ndarray, values: np.ndarray, possible: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Number, slot values and windows (hash, text, first word) of each reading of the possible names.

    Every other possible name is read alike, so a window with two of them is cut in all four ways.
    A window is left out where it equals that of an earlier reading.
    """
    turn = np.where(possible != 0, 1 + np.cumsum(possible != 0) % 2, 0)
    count = lambda chosen, start, end: (total := np.concatenate(([0], np.cumsum(chosen))))[end] - total[start]
    for reading in range(4):
        named = turn & reading != 0
        if reading and not named.any():
            continue
        own_codes, own_values = np.where(named, NAME, codes), np.where(named, possible, values)
        found, owner, start = windows(mix(own_codes), bounds, WINDOW)
        end = np.minimum(start + WINDOW, bounds[owner + 1])
        crowded = count(own_values != 0, start, end) > WINDOW // 2
        found = np.where(crowded, windows(mix(own_codes + mix(own_values)), bounds, WINDOW)[0], found)
        new = np.ones(len(found), bool)
        for kind in (1, 2):
            if reading & kind:
                new &= count(turn == kind, start, end) > 0
        yield reading, own_values, found[new], owner[new], start[new]


def _short_windows(codes: np.ndarray, values: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of fewer words than usual (hash, text, first word) with their values, of texts that have so many words."""
    found, owner, start = windows(mix(codes + mix(values)), bounds, size)
    long_enough = np.diff(bounds)[owner] >= size
    return found[long_enough], owner[long_enough], start[long_enough]


def _unit_hashes() -> np.ndarray:
    return next(scan([" ".join(UNITS)])).hashes


def _template_windows(texts: DataFrame, key: str, bitmap: np.ndarray | None = None, short: list[int] | None = None) -> DataFrame:
    """(key, window, at, slots, n_words, opened): every window, or those that a bitmap lets through.

    ``opened``: a word that opens a sentence is read as a name.  ``short``: lengths of further windows
    below the usual one; by default each short text adds one of its own length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for block in scan(batch.column(1).to_pylist()):
                codes, plain_values, possible, bounds = template(block)
                cuts = [(*r, WINDOW) for r in _readings(codes, plain_values, possible, bounds)]
                for size in range(SHORTEST, WINDOW) if short is None else short:
                    found, owner, start = _short_windows(codes, plain_values, bounds, size)
                    own = np.diff(bounds)[owner] == size if short is None else slice(None)
                    cuts.append((0, plain_values, found[own], owner[own], start[own], size))
                for reading, values, found, owner, start, size in cuts:
                    if bitmap is not None:
                        slot = found % np.uint64(BITMAP_SLOTS)
                        passed = (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        found, owner, start = found[passed], owner[passed], start[passed]
                    if not len(found):
                        continue
                    slots = np.concatenate((values, np.zeros(WINDOW, np.uint64)))[start[:, None] + np.arange(WINDOW)]
                    slots[start[:, None] + np.arange(WINDOW) >= bounds[owner + 1][:, None]] = 0
                    slots[:, size:] = 0
                    yield pa.RecordBatch.from_arrays(
                        [
                            keys.take(pa.array(owner + block.first)),
                            pa.array(found.view(np.int64)),
                            pa.array(start - bounds[owner]),
                            pa.ListArray.from_arrays(np.arange(0, len(found) * WINDOW + 1, WINDOW, dtype=np.int32), slots.ravel().view(np.int64)),
                            pa.array(np.diff(bounds)[owner]),
                            pa.array(np.full(len(found), reading > 0)),
                        ],
                        ["key", "window", "at", "slots", "n_words", "opened"],
                    )

    return texts.select(key, "text").where("text is not null").mapInArrow(cut, f"{key} long, window long, at long, slots array<long>, n_words long, opened boolean")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row_key, item_id, words, item_words, changed): items of which a document holds a large part.

    ``words`` counts the item's words found, ``changed`` the values that differ from the item's.
    ``row_key`` is a hash of doc_id and text, for documents whose doc_id is null or repeated.  Null
    texts match nothing.  An item of fewer than five words only matches a text of just its words.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = stored(_template_windows(items, "item_id"), "item-windows")
    used = items.select(F.pmod("window", F.lit(BITMAP_SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    bits = np.zeros(BITMAP_SLOTS, np.uint8)
    bits[used] = 1
    bitmap = np.packbits(bits, bitorder="little")
    short = [r["n_words"] for r in items.where(f"n_words >= {SHORTEST} and n_words < {WINDOW}").select("n_words").distinct().collect()]
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    found = _template_windows(rows, "row_key", bitmap, short).select("row_key", "window", F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots"), F.col("opened").alias("doc_opened"))
    found = found.distinct().join(items, "window")  # repeated rows hold the same windows
    # A passage keeps its distance from the item's words, so each occurrence is judged by itself.
    # It is judged without the words that may be names and once more with them, so they can only add leaks.
    judged = F.explode(F.when(F.col("opened") | F.col("doc_opened"), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("wide")
    occurrence = ["row_key", "item_id", (F.col("doc_at") - F.col("at")).alias("shift")]
    pairs = F.expr("filter(arrays_zip(slots, doc_slots), x -> x.slots <> 0)")
    found = found.select(*occurrence, judged, "at", "n_words", pairs.alias("pairs"))
    occurrence = ["row_key", "item_id", "shift", "wide"]
    # Of several readings that match in one place, that with the fewest names counts.
    found = found.groupBy(*occurrence, "at", "n_words").agg(F.min(F.struct(F.size("pairs").alias("n"), "pairs")).alias("best"))
    found = stored(found.select(*occurrence, "at", "n_words", "best.pairs"), "matches")
    mapped = found.select(*occurrence, F.explode("pairs").alias("pair")).groupBy(*occurrence, "pair").count()
    mapped = mapped.groupBy(*occurrence, "pair.slots").agg(F.max("count").alias("main"), F.sum("count").alias("n"), F.max(F.expr("int(pair.slots <> pair.doc_slots)")).alias("changed"))
    mapped = mapped.groupBy(*occurrence).agg((F.sum("main") / F.sum("n")).alias("consistent"), F.sum("changed").alias("changed"))
    places = found.groupBy(*occurrence).agg(F.collect_set("at").alias("places"), F.max("n_words").alias("item_words"))
    places = places.join(mapped, occurrence, "left").where(f"coalesce(consistent, 1) >= {CONSISTENT}")
    whole = F.flatten(F.collect_list("places"))
    leaks = places.groupBy("row_key", "item_id").agg(whole.alias("places"), F.max("item_words").alias("item_words"), F.max(F.coalesce("changed", F.lit(0))).alias("changed"))
    words = F.expr(f"size(array_distinct(flatten(transform(places, p -> sequence(p, least(p + {WINDOW}, item_words) - 1)))))")
    leaks = leaks.select("row_key", "item_id", words.cast("long").alias("words"), "item_words", "changed")
    return stored(leaks.where(f"words >= least({LEAK_WORDS}, {LEAK_SHARE} * item_words)"), "leaks")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark items, with all columns."""
    leaked = benchmark_leaks(docs, benchmark).select("row_key").distinct()
    return docs.join(leaked, F.xxhash64(docs["doc_id"], docs["text"]) == leaked["row_key"], "left_anti")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key")).distinct()
    return rows.join(leaks, "row_key").select("doc_id", "item_id", "words", "item_words", "changed")
