"""Shards of equal row counts along a Hilbert curve through document metadata.

Language, source and length are cut into 32 steps of about equal row counts.  Sorting by the place
of these cells on a Hilbert curve keeps documents together that are close in all dimensions, so
each shard covers a narrow range of every one of them and readers can skip files by any filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.llm.stored import stored
from retentio.operators.ranking import running_sum

BITS = 5
SHARDS = 24
#: Rows of one cell are spread over so many slices of a hash, each counted by itself.
SLICES = 1024


def hilbert_index(cell: str, dimensions: int, bits: int = BITS) -> str:
    """SQL for the place of a cell (an array of ints below ``2**bits``) on the Hilbert curve.

    From the highest bit down, the curve's sub-cubes are turned back into standard position; a
    Gray code then orders the corners, and the bits of all dimensions are interleaved.
    """
    if dimensions == 1:
        return f"cast({cell}[0] as bigint)"
    last = dimensions - 1
    turns = ", ".join(f"named_struct('q', {1 << b}, 'd', {d})" for b in range(bits - 1, 0, -1) for d in range(dimensions))
    # Either the first axis is inverted below the bit, or it swaps its lower bits with axis d.
    swap = "((x[0] ^ x[s.d]) & (s.q - 1))"
    first = f"if(x[s.d] & s.q != 0, x[0] ^ (s.q - 1), x[0] ^ {swap})"
    other = f"if(x[s.d] & s.q != 0, x[s.d], x[s.d] ^ {swap})"
    turned = f"aggregate(array({turns}), {cell}, (x, s) -> transform(x, (v, k) -> case when k = 0 then {first} when k = s.d then {other} else v end))"
    gray = f"aggregate(sequence(1, {last}), {turned}, (x, d) -> transform(x, (v, k) -> if(k = d, v ^ x[d - 1], v)))"
    flips = ", ".join(str(1 << b) for b in range(bits - 1, 0, -1))
    flip = f"aggregate(array({flips}), 0, (t, q) -> if(x[{last}] & q != 0, t ^ (q - 1), t))"
    places = ", ".join(f"named_struct('b', {b}, 'd', {d})" for b in range(bits - 1, -1, -1) for d in range(dimensions))
    woven = f"aggregate(array({places}), 0L, (n, p) -> n * 2 + (shiftright(y[p.d], p.b) & 1))"
    return f"element_at(transform(transform(array({gray}), x -> transform(x, v -> v ^ {flip})), y -> {woven}), 1)"


def _text_cuts(values: DataFrame, shares: list[float]) -> DataFrame:
    """One row with an array of the texts that stand at these shares of all rows in text order.

    Rows are counted per distinct value first, so a frequent value costs no more than a rare one.
    """
    counts = values.where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    counts = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "values")
    through = running_sum(counts, [], ["value"], {"through": "n"}, bucket=F.col("part"))
    total = counts.agg(F.sum("n").alias("total"))
    places = F.filter(F.array(*[F.lit(s) for s in shares]), lambda s: (s * F.col("total") > F.col("through") - F.col("n")) & (s * F.col("total") <= F.col("through")))
    cuts = through.crossJoin(F.broadcast(total)).select("value", F.explode(places).alias("share"))
    return cuts.agg(F.sort_array(F.collect_list("value")).alias("cuts"))


def shard_documents(docs: DataFrame, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"), shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, curve_index): every row in a shard, counts at most one apart.

    Null metadata comes first on its axis.  Rows of one cell are ordered by a hash of doc_id and
    text, so a cell of any size is spread over tasks; rows that repeat both follow each other.
    ``size`` is the text's UTF-8 length plus 8, where a null text counts as empty.
    """
    kinds = dict(docs.dtypes)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
        *[(F.col(d) if kinds[d] == "string" else F.col(d).cast("double")).alias(f"axis_{i}") for i, d in enumerate(dimensions)],
    )
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    numbers = [i for i, d in enumerate(dimensions) if kinds[d] != "string"]
    bounds = rows.agg(F.count("*").alias("n"), *[F.percentile_approx(f"axis_{i}", shares, 1000).alias(f"cuts_{i}") for i in numbers])
    for i in set(range(len(dimensions))) - set(numbers):
        bounds = bounds.crossJoin(_text_cuts(rows.select(F.col(f"axis_{i}").alias("value")), shares).withColumnRenamed("cuts", f"cuts_{i}"))
    step = lambda i: F.coalesce(F.size(F.filter(f"cuts_{i}", lambda c: c <= F.col(f"axis_{i}"))), F.lit(0))
    cell = F.array(*[F.when(F.col(f"axis_{i}").isNull(), 0).otherwise(step(i)) for i in range(len(dimensions))])
    placed = rows.crossJoin(F.broadcast(bounds)).withColumn("cell", cell).withColumn("curve_index", F.expr(hilbert_index("cell", len(dimensions))))
    slice_ = F.shiftrightunsigned("row_hash", 54).cast("int")
    placed = stored(placed.select("doc_id", "size", "text_crc32", "row_hash", "curve_index", slice_.alias("slice")), "placed")
    return _cut(placed, shards)


def _cut(placed: DataFrame, shards: int) -> DataFrame:
    """Number all rows along the curve from counts per slice, and cut the numbers into equal runs."""
    slices = stored(placed.groupBy("curve_index", "slice").agg(F.count("*").alias("n")), "slices")
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # At most 2 ** (BITS * dimensions) cells, whatever the number of rows.
    cells = slices.groupBy("curve_index").agg(F.sum("n").alias("n")).select("curve_index", earlier(Window.orderBy("curve_index")).alias("cells_before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    slices = slices.withColumn("slices_before", earlier(Window.partitionBy("curve_index").orderBy("slice"))).drop("n")
    before = stored(slices.join(cells, "curve_index").select("curve_index", "slice", (F.col("cells_before") + F.col("slices_before")).alias("before"), "total"), "offsets")
    own = F.row_number().over(Window.partitionBy("curve_index", "slice").orderBy("row_hash", "doc_id"))
    ranked = placed.withColumn("own", own).join(before, ["curve_index", "slice"])
    rank = F.col("before") + F.col("own") - 1
    ranked = ranked.withColumn("rank", rank).withColumn("shard", F.expr(f"int((rank * {shards}) div total)"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")  # the smallest rank of the shard
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - first).alias("slot"), "curve_index")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    found = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_index")
