"""Leaked credentials in documents: a random forest removes the false positives of a broad search.

The search takes every value after a credential's name and ``=`` or ``:``, whatever its length and
characters, and every run of at least 12 letters, digits and ``+ / _ -`` that holds a digit.  Most of
what it finds is harmless: account numbers, file names, ordinary words.  The forest learns from
labelled findings to tell them apart by length, character transitions, dictionary coverage, path and
neighbouring words.  Labels come from a table of reviewed findings; without one, rules label the
findings whose form settles the matter.

Everything runs as DataFrame functions and MLlib, inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.stored import stored

CONTEXT_CHARS = 40
MASK = "[secret removed]"

#: Issuers' key formats and assignments to a credential's name: certainly secret.
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{20,}|sk_live_[0-9A-Za-z]{24,}|glpat-[0-9A-Za-z_-]{20})$"
CREDENTIAL = r"(?i)(password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|private[_-]?key)"
NAMED = CREDENTIAL + r"[A-Za-z_-]{0,12}[\"']?\s{0,3}[:=]{1,2}\s{0,3}"
ASSIGNED = NAMED + r"[\"']?$"
#: The short look back comes first and spares most places the long one.
VALUE = rf"(?<=[:=]\s{{0,3}}[\"'])(?<={NAMED}[\"'])[^\"'\r\n]+(?=[\"'])|(?<=[:=]\s{{0,3}})(?<={NAMED})[^\s\"',;:=]+"
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}"
CANDIDATE = f"{VALUE}|{RUN}"
#: Plain numbers, dates, telephone numbers, paths of words and repeated characters: certainly harmless.
HARMLESS = r"^([0-9+/_-]+|(.)\2{11,}|[a-z]+([/_-][a-z]+)*[/_-]?[0-9]{1,4})$"
PLACEHOLDER = r"(?i)(example|sample|dummy|placeholder|changeme|your[_-]|xxxx|12345678)"

#: A piece of a finding is a word if it stands alone in at least one of so many texts.
WORD_TEXTS = 10_000
PIECE = "[a-z]{3,}"

FEATURES = ["length", "letters", "digits", "capitals", "transitions", "letter_transitions", "distinct", "coverage", "test_path", "credential_near", "quoted", "words_near"]


def candidate_findings(docs: DataFrame, path: str = "source") -> DataFrame:
    """(row_key, doc_id, number, finding, label, features...): every candidate of every text, counted from 0.

    ``row_key`` is a hash of doc_id and text.  Null and empty texts have no candidates; a null
    path counts as an ordinary one.
    """
    around = F.transform(F.split("text", CANDIDATE, -1), lambda x: F.struct(F.right(x, F.lit(CONTEXT_CHARS)).alias("before"), F.left(x, F.lit(CONTEXT_CHARS)).alias("after")))
    found = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.col(path).cast("string").alias("path"), "text")
    found = found.where(F.col("text").rlike(CANDIDATE)).select("doc_id", "row_key", "path", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("findings"), around.alias("around"))
    found = found.select("doc_id", "row_key", "path", "around", F.posexplode("findings").alias("number", "finding"))
    before, after = F.col("around")[F.col("number")]["before"], F.col("around")[F.col("number") + 1]["after"]
    found = found.select("doc_id", "row_key", "path", "number", "finding", before.alias("before"), after.alias("after"))
    found = found.select("doc_id", "row_key", "number", "finding", _label().alias("label"), *[c.cast("double").alias(n) for n, c in _features().items()])
    return _with_coverage(stored(found, "candidates"), docs)


def _with_coverage(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``coverage``: the share of a finding's characters in pieces that occur as words in the documents."""
    pieces = found.select("finding").distinct().select("finding", F.explode(F.regexp_extract_all(F.lower("finding"), F.lit(PIECE), F.lit(0))).alias("word"))
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), "[^a-z0-9_]+"))).alias("word")).where(F.length("word") >= 3)
    # Texts count once per word and are added up before the shuffle, so frequent words cost no more than rare ones.
    known = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") * WORD_TEXTS >= docs.count()).select("word")
    covered = pieces.join(known, "word").groupBy("finding").agg(F.sum(F.length("word")).alias("covered"))
    share = F.coalesce(F.col("covered") / F.length("finding"), F.lit(0.0))
    return found.join(covered, "finding", "left").withColumn("coverage", share).drop("covered")


def _label() -> Column:
    """1: certainly a secret, 0: certainly not, null: for the forest to decide.

    A bare word after ``password:`` may be prose, so only quoted values and those with a digit are certain.
    """
    finding, before = F.col("finding"), F.col("before")
    certain = before.rlike(ASSIGNED) & (before.rlike("[\"']$") | finding.rlike("[0-9]"))
    return F.when(finding.rlike(PLACEHOLDER), 0.0).when(finding.rlike(ISSUED), 1.0).when(finding.rlike(HARMLESS), 0.0).when(certain, 1.0)


def _features() -> dict[str, Column]:
    finding, before, after = F.col("finding"), F.col("before"), F.col("after")
    length = F.length(finding)
    share = lambda kinds: F.length(F.regexp_replace(finding, f"[^{kinds}]", "")) / length
    # One sign per kind of character; a run of equal signs then shrinks to one.
    kinds = finding
    for kind, sign in (("[0-9]", "#"), ("[AEIOU]", "^"), ("[A-Z]", "%"), ("[aeiou]", "a"), ("[b-z]", "b")):
        kinds = F.regexp_replace(kinds, kind, sign)
    runs = lambda x: F.length(F.regexp_replace(x, r"(.)\1+", "$1")) / length
    return {
        "length": length,
        "letters": share("A-Za-z"),
        "digits": share("0-9"),
        "capitals": share("A-Z"),
        "transitions": runs(F.regexp_replace(kinds, r"[\^%ab]", "x")),
        "letter_transitions": runs(kinds),
        "distinct": F.size(F.array_distinct(F.split(finding, ""))) / length,
        "test_path": F.coalesce(F.col("path").rlike(r"(?i)(test|example|sample|fixture|mock|docs?/)"), F.lit(False)).cast("int"),
        "credential_near": before.rlike(CREDENTIAL).cast("int"),
        "quoted": (before.rlike("[\"']$") & after.rlike("^[\"']")).cast("int"),
        "words_near": F.size(F.regexp_extract_all(F.concat_ws(" ", before, after), F.lit(r"\b[a-z]{2,}\b"), F.lit(0))),
    }


def judge_findings(findings: DataFrame, labelled: DataFrame | None = None, max_rows: int = 20_000, least: float = 0.5) -> DataFrame:
    """(doc_id, row_key, number, finding, probability, is_secret) for every finding.

    The forest is fitted on about ``max_rows`` rows of ``labelled`` (by default the findings that
    rules have labelled), evenly over both labels and chosen by a hash of the finding.  Without
    rows of both labels nothing can be learnt: labelled findings keep their label, others count as harmless.
    """
    labelled = (findings if labelled is None else labelled).where("label is not null")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    columns = ["doc_id", "row_key", "number", "finding"]
    if len(sizes) < 2:
        known = F.coalesce("label", F.lit(0.0))
        return findings.select(*columns, known.alias("probability"), (known >= least).alias("is_secret"))
    part = F.when(F.col("label") == 1, min(1.0, max_rows / 2 / sizes[1.0])).otherwise(min(1.0, max_rows / 2 / sizes[0.0]))
    sample = labelled.where(F.pmod(F.xxhash64("finding", "row_key", "number"), F.lit(1_000_000)) < part * 1_000_000)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="vector")
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=30, maxDepth=6, minInstancesPerNode=5, seed=11)
    model = forest.fit(assembler.transform(sample).select("vector", "label"))
    probability = vector_to_array("probability")[1]
    return model.transform(assembler.transform(findings)).select(*columns, probability.alias("probability"), (probability >= least).alias("is_secret"))


def scan_secrets(docs: DataFrame, path: str = "source", reviewed: DataFrame | None = None) -> DataFrame:
    """Every candidate of the documents with the forest's verdict.

    ``reviewed`` (doc_id, finding, label) holds findings that people have judged, 1 for a secret; the
    forest then learns from these alone.
    """
    findings = stored(candidate_findings(docs, path), "findings")
    labelled = None
    if reviewed is not None:
        judged = reviewed.groupBy("doc_id", "finding").agg(F.max(F.col("label").cast("double")).alias("label"))
        labelled = stored(findings.drop("label").join(judged, ["doc_id", "finding"]), "reviewed")
    return judge_findings(findings, labelled)


def remove_secrets(docs: DataFrame, path: str = "source", reviewed: DataFrame | None = None) -> DataFrame:
    """All documents with all columns; secrets in their texts are replaced by a fixed mark."""
    secrets = scan_secrets(docs, path, reviewed).where("is_secret").groupBy("row_key").agg(F.collect_set("finding").alias("secrets"))
    secrets = stored(secrets, "secrets")
    longest_first = F.transform(F.sort_array(F.transform("secrets", lambda x: F.struct(F.length(x).alias("n"), x.alias("x"))), asc=False), lambda s: s["x"])
    cleaned = F.aggregate(longest_first, F.col("row.text"), lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row"))
    joined = keyed.join(secrets, "row_key", "left")
    return joined.select(F.col("row").withField("text", F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(cleaned)).alias("row")).select("row.*")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credential-like string of the documents, with its probability of being a secret."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("row_key")
