"""Near-duplicate documents by consistent weighted sampling.

A text is a weighted set of five-word windows: ``(1 + ln tf) * idf``.  Improved consistent
weighted sampling draws windows so that two texts agree in one draw with a probability equal
to their weighted Jaccard similarity.  Five draws make a band; texts that agree in one of 14
bands are compared exactly, unless other near copies link them already.  A pair at the threshold
of 0.8 meets with a probability of 0.996, one at 0.9 always.

The idf factor stays within 1 and 1.1.  With a wider range, the text that thousands of near
copies share would weigh little against the few words in which they differ, and large groups
of copies would fall apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.components import connected_components
from retentio.llm.stored import stored
from retentio.llm.wordscan import Words, mix, scan, short_batches, windows

WINDOW_WORDS = 5
BANDS, DRAWS = 14, 5
#: Windows share this many counters of document frequency, so the table of weights never grows.
FREQUENCY_SLOTS = 1 << 16
IDF_SHARE = 0.1
#: In the first round so many members of a bucket are compared with all others.
LEADERS = 8
#: A window that so many texts have, or fewer, is rare.
RARE = 8
#: Places in each of the two maps of rare windows (together 16 MB).
MAP_BITS = 1 << 26
#: Texts are looked up by weight in steps of so many percent.
WEIGHT_STEP = 3
#: Covers rounding in sums of weights.
SLACK = 1e-3


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id, class_size): documents linked by near copies share a class, named by its smallest doc_id.

    Equal texts are always in one class, the empty text included.  A null text, or a text that
    resembles no other, forms a class of its own.  Of rows with a repeated doc_id, each is
    classed by its own text.  Texts are told apart by a 64-bit hash.
    """
    rows, classes = _classes(docs, threshold)
    return rows.join(classes, ["has_text", "label"]).select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of every class, with all its columns: that with the smallest doc_id (null last)."""
    _, classes = _classes(docs, threshold)
    kept = classes.select(F.col("first.row_key").alias("row_key"))
    # Rows that repeat both doc_id and text share a key; the grouping reuses the join's partitions.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row"))
    return keyed.join(kept, "row_key", "left_semi").groupBy("row_key").agg(F.first("row").alias("row")).select("row.*")


def _classes(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Rows with the label of their class, and a row per class with its first document and its size."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    present = texts.where("text is not null").select("text_key", "text")
    weights = window_weights(present)
    labels = _linked(present, weights, threshold)
    rows = texts.select("doc_id", "text_key", F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").isNotNull().alias("has_text"))
    label = F.when(F.col("has_text"), F.coalesce("component", "text_key")).otherwise(F.xxhash64("doc_id"))
    rows = stored(rows.join(labels, "text_key", "left").select("doc_id", "row_key", "has_text", label.alias("label")), "labelled")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    return rows, stored(rows.groupBy("has_text", "label").agg(first, F.count("*").alias("class_size")), "class-sizes")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def window_weights(texts: DataFrame) -> np.ndarray:
    """Weight factor of each frequency slot, from the document frequencies of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_SLOTS + 1, np.int64)
        for batch in short_batches(batches):
            for block in scan(batch.column(0).to_pylist()):
                hashes, owner, _ = windows(block.hashes, block.bounds, WINDOW_WORDS)
                slots = np.unique(owner * FREQUENCY_SLOTS + _slot(hashes)) % FREQUENCY_SLOTS
                total[:-1] += np.bincount(slots, minlength=FREQUENCY_SLOTS)
                total[-1] += block.n_texts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FREQUENCY_SLOTS + 1)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    n = counts[-1]
    idf = np.log((n + 1) / (counts[:-1] + 1)) / np.log(n + 2)
    return (1 + IDF_SHARE * idf).astype(np.float32)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _weighted_windows(block: Words, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows of each text of a block, sorted within it: owner, hash (its upper 44 bits), weight."""
    hashes, owner, _ = windows(block.hashes, block.bounds, WINDOW_WORDS)
    if block.n_texts >= 1 << 20:
        raise ValueError("a block holds at most a million texts")
    keys = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    times = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    hashes = keys << np.uint64(20)
    return (keys >> np.uint64(44)).astype(np.int64), hashes, (1 + np.log(times)).astype(np.float32) * factors[_slot(hashes)]


@cache
def _gamma_quantiles() -> tuple[np.ndarray, np.ndarray]:
    """65,536 quantiles of the gamma distribution with shape 2, and their logarithms."""
    values, wanted = np.zeros(65536, np.float32), (np.arange(65536) + 0.5) / 65536
    for first in range(0, 2_000_000, 50_000):  # every task process does this, so it takes little memory
        at = 1e-6 + np.arange(first, first + 50_001) * ((20 - 1e-6) / 2_000_000)
        share = 1 - np.exp(-at) * (1 + at)
        inside = (wanted >= share[0]) & (wanted < share[-1])
        values[inside] = np.interp(wanted[inside], share, at)
    return values, np.log(values)


def _band_keys(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have windows, and a row of band keys for each."""
    gamma, log_gamma = _gamma_quantiles()
    texts, first = np.unique(owner, return_index=True)
    log_weight = np.log(weights)
    keys = np.zeros((len(texts), BANDS), np.uint64)
    for draw in range(BANDS * DRAWS):
        bits = mix(hashes ^ np.uint64((draw + 1) * 0x9E3779B97F4A7C15 % 2**64))
        r = gamma[bits & np.uint64(0xFFFF)]
        shift = ((bits >> np.uint64(32)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24)
        level = np.floor(log_weight / r + shift)
        rank = log_gamma[(bits >> np.uint64(16)) & np.uint64(0xFFFF)] - r * (level - shift) - r
        # Positive floats sort like their bits, so one minimum finds the lowest rank and what was drawn.
        drawn = ((bits >> np.uint64(32)) + level.astype(np.int64).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
        lowest = np.minimum.reduceat(((rank + np.float32(64)).view(np.uint32).astype(np.uint64) << np.uint64(32)) | drawn, first)
        band = draw // DRAWS
        keys[:, band] = mix(keys[:, band] + (lowest & np.uint64(0xFFFFFFFF)) + np.uint64(draw + 1))
    return texts, keys


def _members(texts: DataFrame, factors: np.ndarray) -> DataFrame:
    """(bucket, text_key, size, central): the texts of every bucket that holds more than one."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            text_keys = batch.column(0).to_numpy()
            for block in scan(batch.column(1).to_pylist()):
                owner, hashes, weights = _weighted_windows(block, factors)
                if len(owner):
                    found, keys = _band_keys(owner, hashes, weights)
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(text_keys[block.first + found], BANDS)), pa.array(keys.ravel().view(np.int64))], ["text_key", "bucket"])

    buckets = stored(texts.mapInArrow(sample, "text_key long, bucket long").distinct(), "buckets")
    sizes = stored(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    members = stored(buckets.join(sizes, "bucket"), "members")
    # The text in the fullest buckets is closest to what a group of copies has in common.
    central = stored(members.groupBy("text_key").agg(F.sum("size").alias("central")), "central")
    return members.join(central, "text_key").select("bucket", "text_key", "size", "central")


def _linked(texts: DataFrame, factors: np.ndarray, threshold: float) -> DataFrame:
    """(text_key, component) of all texts that near copies link.

    First some members of each bucket, its leaders, are compared with all members.  A large group of
    copies becomes one component by this and is never compared pair by pair.  In buckets that still
    hold several components, all pairs that may reach the threshold are compared then.
    """
    members = stored(_members(texts, factors), "members")
    part = F.when(F.col("size") <= LEADERS, F.col("text_key")).otherwise(F.pmod(F.xxhash64("text_key", "bucket"), F.lit(LEADERS)))
    leaders = members.groupBy("bucket", part.alias("part")).agg(F.max(F.struct("central", "text_key")).alias("best"))
    pairs = members.join(stored(leaders.select("bucket", F.col("best.text_key").alias("leader")), "leaders"), "bucket").where("text_key <> leader")
    pairs = stored(pairs.select(F.least("text_key", "leader").alias("a"), F.greatest("text_key", "leader").alias("b")).distinct(), "pairs")
    links = stored(_verified(texts, pairs, factors, threshold), "near-copies")
    labels = stored(connected_components(links).select(F.col("node").alias("text_key"), "component"), "components")

    members = members.where(F.col("size") > LEADERS).select("bucket", "text_key", "central").join(labels, "text_key", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "text_key")), "members")
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = stored(members.join(stored(mixed.select("bucket"), "mixed-buckets"), "bucket"), "members")
    if members.isEmpty():
        return labels
    rest = stored(_similar_weights(members, texts, factors, threshold).join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = links.union(stored(_verified(texts, rest, factors, threshold), "near-copies"))
    return stored(connected_components(links).select(F.col("node").alias("text_key"), "component"), "components")


def _similar_weights(members: DataFrame, texts: DataFrame, factors: np.ndarray, threshold: float) -> DataFrame:
    """(a, b): pairs of ``members`` in a bucket, but not in a component, that may reach the threshold.

    Texts that share a window which few others have are paired by that window.  Any other two differ at
    least by their rare windows and, by the triangle inequality, by as much as their distances from a
    third text differ: the bucket's centre.  So members of a large family of edited copies are only
    paired if they may be closer to each other than to its centre.
    """
    centres = members.groupBy("bucket").agg(F.max(F.struct("central", "text_key")).alias("best")).select("bucket", F.col("best.text_key").alias("centre"))
    members = stored(members.join(stored(centres, "centres"), "bucket").select("bucket", "text_key", "component", "centre"), "members")
    texts = stored(texts.join(stored(members.select("text_key").distinct(), "wanted"), "text_key", "left_semi").dropDuplicates(["text_key"]), "compared")
    least = threshold - SLACK
    # Near copies differ at most by this share of their summed weight.
    apart = (1 - least) / (1 + least)
    rows = _from_centres(members.select("text_key", "component", "centre").distinct(), texts, factors).where("whole > 0")
    rows = rows.withColumns({"far": F.col("rare") + F.col("off") - apart * F.col("whole"), "near": F.col("rare") - F.col("off") - apart * F.col("whole")})
    rows = stored(rows, "distances")

    # The map of rare windows bounds the length of these lists.
    sharing = rows.select(F.explode("few").alias("window"), F.struct("text_key", "component", "whole").alias("x")).groupBy("window").agg(F.collect_set("x").alias("y"))
    both = sharing.where("size(y) > 1").select(F.explode("y").alias("x"), "y").select("x", F.explode("y").alias("y"))
    both = both.where((F.col("x.text_key") < F.col("y.text_key")) & (F.col("x.component") != F.col("y.component")))
    both = both.where(F.least("x.whole", "y.whole") >= least * F.greatest("x.whole", "y.whole")).select(F.col("x.text_key").alias("a"), F.col("y.text_key").alias("b"))

    rows = stored(_with_partners(members.join(rows.drop("few", "component"), ["text_key", "centre"])), "weighted-members")
    step = lambda w: F.floor(F.log(w) / np.log(1 + WEIGHT_STEP / 100)).cast("int")
    # The heavier text of a pair looks for the lighter one.
    shared = F.col("whole") - F.col("rare")
    low, high = least * F.col("whole"), F.least("whole", (1 + least) / least * shared - F.col("whole"))
    seeking = rows.where(low <= high).select("bucket", F.struct("component", "text_key", "whole", "far", "near", low.alias("low"), high.alias("high")).alias("x"), F.explode(F.sequence(step(low), step(high))).alias("step"))
    found = rows.select("bucket", F.struct("component", "text_key", "whole", "far", "near", shared.alias("shared")).alias("y"), step(F.col("whole")).alias("step"))
    enough = (1 + least) / least * F.col("y.shared") >= F.col("x.whole") + F.col("y.whole")
    close = (F.col("x.far") + F.col("y.near") <= 0) & (F.col("x.near") + F.col("y.far") <= 0)
    fits = (F.col("x.component") != F.col("y.component")) & F.col("y.whole").between(F.col("x.low"), F.col("x.high")) & enough & close
    pairs = seeking.join(found, (seeking["bucket"] == found["bucket"]) & (seeking["step"] == found["step"]) & fits)
    return pairs.select(F.least("x.text_key", "y.text_key").alias("a"), F.greatest("x.text_key", "y.text_key").alias("b")).union(both).distinct()


def _with_partners(rows: DataFrame) -> DataFrame:
    """The rows for which ``far`` and ``near`` allow a partner in another component of their bucket."""
    ends = ("far", "near")
    lowest = stored(rows.groupBy("bucket", "component").agg(*[F.min(c).alias(c) for c in ends]), "lowest")
    first = stored(lowest.groupBy("bucket").agg(*[F.min(F.struct(c, "component")).alias(f"first_{c}") for c in ends]), "lowest")
    second = [F.min(F.when(F.col("component") != F.col(f"first_{c}.component"), F.col(c))).alias(f"second_{c}") for c in ends]
    first = stored(lowest.join(first, "bucket").groupBy("bucket", "first_far", "first_near").agg(*second), "lowest")
    other = lambda c: F.when(F.col("component") == F.col(f"first_{c}.component"), F.col(f"second_{c}")).otherwise(F.col(f"first_{c}.{c}"))
    return rows.join(first, "bucket").where((F.col("far") + other("near") <= 0) & (F.col("near") + other("far") <= 0)).select(rows.columns)


def _from_centres(pairs: DataFrame, texts: DataFrame, factors: np.ndarray) -> DataFrame:
    """``pairs(text_key, component, centre)`` with the weight of all windows of the text, that of its rare ones,
    the distance from the centre by all other windows, and the rare windows that it may share.

    A map of fixed size tells the windows that at most RARE texts have, and those that one has alone.
    Windows that fall on the same place count together, which can only add pairs to compare.
    """
    place = lambda hashes: (hashes >> np.uint64(64 - MAP_BITS.bit_length() + 1)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            for block in scan(batch.column(0).to_pylist()):
                at, n = np.unique(place(_weighted_windows(block, factors)[1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n)], ["at", "n"])

    rare = texts.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).where(F.col("n") <= RARE)
    at = F.col("at") + F.when(F.col("n") > 1, MAP_BITS).otherwise(0) + 1
    bits = np.zeros((2 * MAP_BITS // 32768, 4096), np.uint8)
    rare = rare.select(F.bitmap_bucket_number(at).alias("part"), F.bitmap_bit_position(at).alias("bit"))
    for part, found in rare.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():  # at most the map's 16 MB
        bits[part - 1] = np.frombuffer(found, np.uint8)
    known = texts.sparkSession.sparkContext.broadcast(bits.ravel())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            columns = [[], [], [], []]
            centre = None
            for block in scan([t for pair in zip(batch.column(4).to_pylist(), batch.column(3).to_pylist(), strict=True) for t in pair]):
                owner, hashes, weights = _weighted_windows(block, factors)
                at = place(hashes)
                alone, few = (known.value[(at + start) >> 3] >> (at & 7) & 1 == 1 for start in (0, MAP_BITS))
                cuts = np.searchsorted(owner, np.arange(block.n_texts + 1))
                for i in range(block.n_texts):
                    own = slice(cuts[i], cuts[i + 1])
                    common = ~(alone[own] | few[own])
                    rest = hashes[own][common], weights[own][common]
                    if (block.first + i) % 2:
                        whole, left = float(weights[own].sum()), float(rest[1].sum())
                        off = left + float(centre[1].sum()) - 2 * common_weight(*rest, *centre)
                        for column, value in zip(columns, (whole, whole - left, off, hashes[own][few[own]].view(np.int64))):
                            column.append(value)
                    else:
                        centre = rest
            found = [pa.array(c, pa.float64()) for c in columns[:3]] + [pa.array(columns[3], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *found], ["text_key", "component", "centre", "whole", "rare", "off", "few"])

    pairs = stored(pairs, "from-centres").join(texts.select("text_key", "text"), "text_key")
    pairs = pairs.join(texts.select(F.col("text_key").alias("centre"), F.col("text").alias("centre_text")), "centre")
    pairs = pairs.select("text_key", "component", "centre", "text", "centre_text")
    return pairs.mapInArrow(measure, "text_key long, component long, centre long, whole double, rare double, off double, few array<long>")


def _verified(texts: DataFrame, pairs: DataFrame, factors: np.ndarray, threshold: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity reaches the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            alike = np.zeros(batch.num_rows, bool)
            texts = [t for pair in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True) for t in pair]
            left = None
            for block in scan(texts):
                owner, hashes, weights = _weighted_windows(block, factors)
                cuts = np.searchsorted(owner, np.arange(block.n_texts + 1))
                for i in range(block.n_texts):
                    own = hashes[cuts[i] : cuts[i + 1]], weights[cuts[i] : cuts[i + 1]]
                    if (block.first + i) % 2:
                        alike[(block.first + i) // 2] = weighted_jaccard(*left, *own) >= threshold
                    else:
                        left = own
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(alike)) for c in batch.columns[:2]], ["a", "b"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    found = texts.join(stored(wanted, "wanted"), "text_key", "left_semi").dropDuplicates(["text_key"])
    found = stored(found, "compared")
    for end in ("a", "b"):
        pairs = pairs.join(found.select(F.col("text_key").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def common_weight(keys_a: np.ndarray, weights_a: np.ndarray, keys_b: np.ndarray, weights_b: np.ndarray) -> float:
    """Sum of the smaller weights; keys are distinct within each side."""
    _, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    return float(np.minimum(weights_a[at_a], weights_b[at_b]).sum())


def weighted_jaccard(keys_a: np.ndarray, weights_a: np.ndarray, keys_b: np.ndarray, weights_b: np.ndarray) -> float:
    """Sum of the smaller weights over the sum of the larger ones; keys are distinct within each side."""
    common = common_weight(keys_a, weights_a, keys_b, weights_b)
    total = float(weights_a.sum() + weights_b.sum()) - common
    return common / total if total else 0.0
