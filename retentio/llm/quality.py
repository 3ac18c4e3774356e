"""Quality rules whose limits follow the corpus instead of fixed numbers.

Mergeable quantile sketches hold the distribution of each measure per language and source.  A
document fails when a measure lies far beyond the tail of its own group.  The fewer documents a
group has, the more its quantiles lean towards those of its language, and these towards the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.stored import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Quantiles of a group's lower tail, middle and upper tail.
TAILS = (0.15, 0.5, 0.85)
#: A measure may lie so many widths of the tail (from the middle to its quantile) beyond that quantile.
REACH = 8.0
#: Least width of a tail, for groups in which a measure hardly varies.
LEAST_WIDTH = 0.02
#: Documents at which a group's own quantiles weigh as much as those of its language.
HALF_WEIGHT = 400
#: Measure: whether low values fail too.
MEASURES = {"word_length": True, "symbol_share": False, "dup_line_share": False, "repeat_share": False, "capital_share": False}


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it in ``body`` under a name."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def repeated_words(words: str) -> str:
    """SQL: words of an array that lie in three-word windows found twice or more in it.

    The windows' hashes are sorted with their places, so equal ones become neighbours; the places
    of those are then walked through in order, and each adds the words not counted before.
    """
    hashes = f"transform({words}, w -> xxhash64(w))"
    windows = _let(hashes, "h", "if(size(h) < 3, array(), transform(sequence(0, size(h) - 3), i -> xxhash64(h[i], h[i + 1], h[i + 2])))")
    twice = "(j > 0 and s[greatest(j - 1, 0)].x = e.x) or (j < size(s) - 1 and s[least(j + 1, size(s) - 1)].x = e.x)"
    repeated = _let("sort_array(transform(t, (x, i) -> named_struct('x', x, 'i', i)))", "s", f"sort_array(transform(filter(s, (e, j) -> {twice}), e -> e.i))")
    covered = f"aggregate({repeated}, named_struct('n', 0, 'last', -3), (a, p) -> named_struct('n', a.n + least(3, p - a.last), 'last', p), a -> a.n)"
    return _let(windows, "t", f"if(size(array_distinct(t)) = size(t), 0, {covered})")


def text_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals) of whole texts.

    A null text has no words and no lines.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # One array holds the words, so that no later expression splits the text again.
    both = _let("words", "w", f"named_struct('n_words', size(w), 'n_repeat_words', {repeated_words('w')})")
    found = docs.select(
        "doc_id",
        "lang",
        "source",
        F.length(F.regexp_replace(text, SPACE, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
        words.alias("words"),
    )
    found = found.withColumn("counts", F.expr(both))
    longs = [F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines", "n_capitals")]
    return found.select("doc_id", "lang", "source", F.col("counts.n_words").cast("long").alias("n_words"), F.col("counts.n_repeat_words").cast("long").alias("n_repeat_words"), *longs)


def _shares() -> dict[str, Column]:
    """The measures as square roots, which spreads the small shares that most documents have."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    per_char = lambda c: F.col(c) / F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.sqrt(per_word("word_chars")),
        "symbol_share": F.sqrt(per_char("n_symbols")),
        "dup_line_share": F.sqrt(per_word("n_dup_lines")),
        "repeat_share": F.sqrt(per_word("n_repeat_words")),
        "capital_share": F.sqrt(per_char("n_capitals")),
    }


def group_limits(measured: DataFrame) -> DataFrame:
    """(lang, source, low_*, high_*): limits of every measure for each language and source."""
    sketches = [F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    groups = stored(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches), "sketches")
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    by_lang = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged).select(F.col("lang").alias("of_lang"), F.struct("n", *MEASURES).alias("by_lang"))
    overall = groups.agg(F.sum("n").alias("n"), *merged).select(F.struct("n", *MEASURES).alias("overall"))
    found = groups.withColumn("own", F.struct("n", *MEASURES)).join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(overall))
    limits = []
    for measure, both_ways in MEASURES.items():
        low, middle, high = (_leaning(measure, q) for q in TAILS)
        limits.append((high + REACH * F.greatest(high - middle, F.lit(LEAST_WIDTH))).alias(f"high_{measure}"))
        limits.append((low - REACH * F.greatest(middle - low, F.lit(LEAST_WIDTH)) if both_ways else F.lit(float("-inf"))).alias(f"low_{measure}"))
    return found.select("lang", "source", *limits)


def _leaning(measure: str, q: float) -> Column:
    """A quantile of a group, drawn towards its language's and that towards the corpus's by their sizes."""
    quantile = lambda level: F.kll_sketch_get_quantile_double(F.col(level)[measure], F.lit(q))
    weight = lambda level: F.col(level)["n"] / (F.col(level)["n"] + HALF_WEIGHT)
    language = weight("by_lang") * quantile("by_lang") + (1 - weight("by_lang")) * quantile("overall")
    return weight("own") * quantile("own") + (1 - weight("own")) * language


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed``: under 50 words, or over half of them in repeated three-word windows.  These
    documents take no part in the sketches.  ``kept``: not so, and no measure beyond its group's
    limits.  Null languages and sources form groups like any other value.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(text_measures(docs).withColumn("base_failed", failed).withColumns(_shares()), "measures")
    limits = stored(group_limits(measured.where("not base_failed")), "limits").withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    within = F.lit(True)
    for measure in MEASURES:
        within &= F.col(measure).between(F.col(f"low_{measure}"), F.col(f"high_{measure}"))
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return measured.join(limits, same_group, "left").select(*columns, kept.alias("kept"), *MEASURES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
