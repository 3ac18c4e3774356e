"""Language identification by sparse multinomial logistic regression on character n-grams.

Letters are compared without case and everything between two words counts as one space.  The
one- to three-character grams of a text are hashed to 32,768 features weighted by tf-idf, with
tf as a share of all grams.  The weights are learnt by follow-the-regularised-leader with an
elastic-net penalty, which leaves most of them at zero, and a temperature fitted on rows set
aside turns the scores into probabilities.

As tf is a plain share, a score is the mean over a text's grams of one number per gram.  So whole
texts of any length are scored in one pass without counting their grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.wordscan import LAST, characters, scan

FEATURES = 1 << 15
GRAM_SIZES = (1, 2, 3)
UNKNOWN = "und"
#: Shares of grams are small numbers; this scale suits the learning rate.
SCALE = 100.0


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature x language, idf and scale included
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely language and its probability; ``und`` and 0 for texts without letters."""
        names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if not self.languages:
            return list(names), best
        for first, cuts, grams in _grams(texts):
            found = np.flatnonzero(np.diff(cuts))
            if not len(found):
                continue
            scores = np.zeros((len(found), len(self.languages)))
            for features in grams:
                for i in range(len(self.languages)):
                    scores[:, i] += np.add.reduceat(self.weights[:, i][features], cuts[found])
            scores /= np.diff(cuts)[found, None] * len(GRAM_SIZES)
            p = softmax(scores / self.temperature)
            names[first + found] = np.array(self.languages, object)[p.argmax(1)]
            best[first + found] = p.max(1)
        return list(names), best


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _grams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Per block: its first text, where each text's grams start, and for each size a feature per position."""
    *_, codes = characters()
    for block in scan(texts):
        at = np.minimum(block.points, LAST)
        letter = _letters()[at]
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # one space after every run of letters
        points = np.where(letter[keep], codes[at[keep]], np.uint64(1))
        cuts = np.concatenate(([0], np.cumsum(keep)))[block.text_starts]
        total = np.zeros(len(points) + max(GRAM_SIZES), np.uint64)
        padded = np.concatenate((points, np.ones(max(GRAM_SIZES), np.uint64)))
        grams = []
        for size in GRAM_SIZES:
            total[: len(points)] = (total[: len(points)] + padded[size - 1 : size - 1 + len(points)]) * np.uint64(0x9E3779B97F4A7C15)
            grams.append((total[: len(points)] >> np.uint64(49)).astype(np.int32))
        yield block.first, cuts, grams


def _letters() -> np.ndarray:
    if not hasattr(_letters, "table"):
        _letters.table = np.array([chr(c).isalpha() for c in range(LAST + 1)])
        _letters.table[LAST] = True
    return _letters.table


def fit_language_model(labelled: DataFrame, max_rows: int = 2000, seed: int = 7) -> LanguageModel:
    """Learn from ``labelled(text, lang)``; rows without text or lang are ignored.

    Document frequencies come from all rows.  The regression is fitted on about ``max_rows``
    whole texts, spread evenly over the languages and chosen by a hash of the text.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), 1.0)
    languages = sorted(sizes)
    idf = _inverse_document_frequencies(labelled)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_rows / len(sizes) / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    rows = chosen.mapInArrow(_sparse_rows, "lang string, feature array<int>, share array<float>").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["lang"], len(r["feature"]), r["feature"][:8]))  # tasks may end in any order
    order = np.random.default_rng(seed).permutation(len(rows))
    examples = [(np.array(r["feature"]), np.array(r["share"]) * idf[r["feature"]] * SCALE, languages.index(r["lang"])) for r in (rows[i] for i in order)]
    aside = examples[::5] if len(examples) >= 50 else examples
    weights = follow_the_leader([x for i, x in enumerate(examples) if i % 5 or len(examples) < 50], len(languages))
    temperature = _temperature(np.array([x @ weights[f] for f, x, _ in aside]), np.array([y for *_, y in aside])) if aside else 1.0
    return LanguageModel(languages, (weights * idf[:, None] * SCALE).astype(np.float32), temperature)


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for _, cuts, grams in _grams(batch.column(0).to_pylist()):
                owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
                seen = np.zeros((len(cuts) - 1, FEATURES), bool)
                for features in grams:
                    seen[owner, features] = True
                total[:-1] += seen.sum(0)
                total[-1] += len(seen)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["feature", "n"])

    found = labelled.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FEATURES + 1)
    counts[found["feature"].to_numpy()] = found["n"].to_numpy()
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, rows = batch.column(1).to_pylist(), []
        for first, cuts, grams in _grams(batch.column(0).to_pylist()):
            for i in np.flatnonzero(np.diff(cuts)):
                own = np.concatenate([g[cuts[i] : cuts[i + 1]] for g in grams])
                features, times = np.unique(own, return_counts=True)
                rows.append((langs[first + i], features, (times / len(own)).astype(np.float32)))
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        kinds = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], ["lang", "feature", "share"])


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, rounds: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01
) -> np.ndarray:
    """Weights (feature x class) learnt one example at a time with a rate of its own for every weight."""
    z, n = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(rounds):
        for features, values, label in examples:
            w = weights(z[features], n[features])
            p = softmax(values @ w)
            p[label] -= 1
            gradient = np.outer(values, p)
            more = n[features] + gradient**2
            z[features] += gradient - (np.sqrt(more) - np.sqrt(n[features])) / rate * w
            n[features] = more
    return weights(z, n)


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true labels are most likely."""
    grid = np.geomspace(0.1, 10, 81)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def language_of(model: LanguageModel, text: str = "text") -> Column:
    """A struct column (lang, score) for a text column."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = model.predict(texts.tolist())
        return pd.DataFrame({"lang": lang, "score": score})

    return predict(F.col(text))


def keep_known_languages(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """Documents in one of the model's languages, with all columns.

    Texts that are null, hold no letters or reach no probability of ``least`` go.  A model that
    has learnt nothing rejects nothing.
    """
    if not model.languages:
        return docs
    found = language_of(model)
    return docs.where(found["score"] >= least)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
