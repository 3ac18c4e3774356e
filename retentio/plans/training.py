"""Churn model training, validation and scoring with MLlib.

Splits and folds are seeded by an md5 hash of the customer key, so they are the same
on any cluster layout.  Encoders are fitted on training rows only and applied as column
expressions; learners are MLlib estimators (distributed fits), and only fitted state and
small per-fold results ever reach the driver.  Fitted models are saved with their feature
list, encoder state and threshold so scoring can refuse a mismatched feature list.
"""

from __future__ import annotations

import json
import random
from dataclasses import dataclass, field
from fractions import Fraction
from hashlib import sha256
from uuid import NAMESPACE_URL, uuid5

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..functions.columns import hash_unit
from ..operators.ranking import hash_bucket, row_rank
from ..session import work_dir
from ..operators.latest import attach_scalars
from ..sources.tables import Tables
from ..sources.versioned import is_directory, write_next
from .evaluation import auc_table
from .features import EncoderState, encode_wide, feature_base, fit_encoder
from .subscribers import CURRENT_SQL

SEED = 42
TEST_SHARE = 0.2
N_FOLDS = 5
ROWS_PER_FIT_PARTITION = 50_000
MOST_DRAWS = 30
#: Lets a forest grow many nodes per pass over the data.
FOREST_MEMORY_MB = 1024


# ---------------------------------------------------------------------------------------
# Splits, folds and weights


def class_quotas(counts: dict[int, int], share: float) -> dict[int, int]:
    """Test rows per class: ceil(share n) in total, shared in proportion, largest remainders first."""
    frac = Fraction(str(share))
    n = sum(counts.values())
    total = -(-(frac * n).numerator // (frac * n).denominator)
    exact = {c: frac * n * k / n for c, k in counts.items()} if n else {}
    base = {c: int(v) for c, v in exact.items()}
    left = total - sum(base.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - base[c]), -c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split_table(base: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """(customerID, churn, split) with split 'test' for the first quota rows per class by hash."""
    counts = {int(r["churn"]): int(r["count"]) for r in base.groupBy("churn").count().collect()}
    quotas = class_quotas(counts, test_share)
    keyed = base.select("customerID", "churn", hash_unit(f"{seed}:", "customerID").alias("_h"))
    ranked = row_rank(keyed, ["churn"], ["_h", "customerID"], name="_pos", bucket=hash_bucket("_h"))
    quota = F.create_map(*[e for c, q in quotas.items() for e in (F.lit(c), F.lit(q))]) if quotas else F.create_map()
    return ranked.select("customerID", "churn", F.when(F.col("_pos") <= F.element_at(quota, F.col("churn")), "test").otherwise("train").alias("split"))


def fold_table(train: DataFrame, seed: int = SEED, k: int = N_FOLDS) -> DataFrame:
    keyed = train.select("customerID", "churn", hash_unit(f"{seed}:fold:", "customerID").alias("_h"))
    ranked = row_rank(keyed, ["churn"], ["_h", "customerID"], name="_pos", bucket=hash_bucket("_h"))
    return ranked.select("customerID", "churn", ((F.col("_pos") - 1) % k).cast("int").alias("fold"))


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_base(Tables(spark, tables_dir).extracts).persist(StorageLevel.MEMORY_AND_DISK)


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Seeded 80/20 split of current subscribers that keeps the churn share in both parts."""
    return stratified_split_table(_base(spark, tables_dir), seed, test_share)


def stratified_fold_ids(spark: SparkSession, tables_dir: str, seed: int = SEED, k: int = N_FOLDS) -> DataFrame:
    """Class-balanced fold ids 0..k-1 for the training subscribers."""
    split = stratified_split_table(_base(spark, tables_dir), seed)
    return fold_table(split.where(F.col("split") == "train"), seed, k)


def class_weight_table(train: DataFrame) -> DataFrame:
    counts = train.groupBy("churn").agg(F.count("*").alias("n_class"))
    tot = counts.agg(F.sum("n_class").alias("_n"), F.sum(F.when(F.col("churn") == 0, F.col("n_class"))).alias("_n0"),
                     F.sum(F.when(F.col("churn") == 1, F.col("n_class"))).alias("_n1"))
    j = attach_scalars(counts, tot)
    return j.select(F.col("churn").cast("int").alias("churn"), "n_class", (F.col("_n") / (2.0 * F.col("n_class"))).alias("balanced_weight"),
                    F.when(F.col("_n1") > 0, F.col("_n0") / F.col("_n1")).alias("positive_weight"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts of the training rows with balanced and positive-class weights."""
    split = stratified_split_table(_base(spark, tables_dir))
    return class_weight_table(split.where(F.col("split") == "train"))


def dummy_scores(split: DataFrame, seed: int = SEED) -> DataFrame:
    prior = split.where(F.col("split") == "train").agg(F.avg("churn").alias("prior"))
    test = attach_scalars(split.where(F.col("split") == "test"), prior)
    u = hash_unit(f"{seed}:dummy:", "customerID").cast("double") / 4294967296.0
    pred = F.when(u < F.col("prior"), 1).otherwise(0)
    return test.select("customerID", "churn", pred.cast("int").alias("y_pred"), pred.cast("double").alias("churn_probability"))


def dummy_stratified_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random predictions at the training churn rate for the test subscribers (the baseline)."""
    return dummy_scores(stratified_split_table(_base(spark, tables_dir)))


# ---------------------------------------------------------------------------------------
# Models


def feature_list_hash(features: list[str]) -> str:
    return sha256(json.dumps(features).encode()).hexdigest()


@dataclass
class FittedChurnModel:
    """A fitted learner with everything needed to score new subscribers the same way."""

    kind: str
    model: object
    encoder: EncoderState
    features: list[str]
    threshold: float | None = None
    params: dict = field(default_factory=dict)

    def score(self, base: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep or ["customerID"]
        return score_with(self.model, self.encoder, self.features, base, keep)

    def save(self, spark: SparkSession, path: str) -> None:
        path = path.rstrip("/")
        self.model.write().overwrite().save(f"{path}/model")
        self.encoder.save(spark, f"{path}/encoder")
        meta = {"kind": self.kind, "features": self.features, "threshold": self.threshold, "params": self.params}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")
        spark.createDataFrame([(feature_list_hash(self.features),)], "hash string").coalesce(1).write.mode("overwrite").text(f"{path}/model_features")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FittedChurnModel:
        """Raises ``ValueError`` when the saved feature list is not the one, in the order, that the model was fitted on."""
        path = path.rstrip("/")
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        if spark.read.text(f"{path}/model_features").first()[0] != feature_list_hash(meta["features"]):
            raise ValueError("the saved feature list does not match the model")
        loader = {"random_forest": RandomForestClassificationModel, "gradient_boosting": GBTClassificationModel,
                  "mlp": MultilayerPerceptronClassificationModel, "logistic": LogisticRegressionModel}[meta["kind"]]
        model = loader.load(f"{path}/model")
        return FittedChurnModel(meta["kind"], model, EncoderState.load(spark, f"{path}/encoder"), meta["features"], meta["threshold"], meta.get("params", {}))


def _vector(wide: DataFrame, positions: list[int], keep: list[str]) -> DataFrame:
    va = VectorAssembler(inputCols=[f"f{i}" for i in positions], outputCol="features", handleInvalid="error")
    return va.transform(wide).select(*keep, "features")


def _positions(encoder: EncoderState, features: list[str]) -> list[int]:
    names = encoder.feature_names()
    index = {n: i for i, n in enumerate(names)}
    missing = [f for f in features if f not in index]
    if missing:
        raise ValueError(f"feature list does not match the encoder: {missing[:5]}")
    return [index[f] for f in features]


def score_with(model, encoder: EncoderState, features: list[str], base: DataFrame, keep: list[str]) -> DataFrame:
    """Churn-class probability of every row of ``base`` (feature list checked against the model)."""
    n_model = getattr(model, "numFeatures", None)
    if n_model is not None and n_model != len(features):
        raise ValueError(f"model expects {n_model} features, feature list has {len(features)}")
    wide = encode_wide(base, encoder, keep=keep)
    vec = _vector(wide, _positions(encoder, features), keep)
    out = model.transform(vec)
    return out.select(*keep, vector_to_array("probability")[1].alias("churn_probability"))


DEFAULT_PARAMS = {
    "random_forest": {"numTrees": 100, "maxDepth": 8, "minInstancesPerNode": 1},
    "gradient_boosting": {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 1.0},
    "mlp": {"hidden": [32, 16], "maxIter": 25},
    "logistic": {"regParam": 0.0},
}


def _estimator(kind: str, params: dict, n_features: int, seed: int):
    p = dict(DEFAULT_PARAMS[kind])
    p.update(params or {})
    if kind == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="churn", weightCol="_w", seed=seed, numTrees=int(p["numTrees"]),
                                      maxDepth=int(p["maxDepth"]), minInstancesPerNode=int(p["minInstancesPerNode"]), maxMemoryInMB=FOREST_MEMORY_MB,
                                      cacheNodeIds=True), p  # spares sending all trees to the tasks at each level
    if kind == "gradient_boosting":
        return GBTClassifier(featuresCol="features", labelCol="churn", weightCol="_w", seed=seed, maxIter=int(p["maxIter"]),
                             maxDepth=int(p["maxDepth"]), stepSize=float(p["stepSize"]), subsamplingRate=float(p["subsamplingRate"])), p
    if kind == "mlp":
        layers = [n_features] + [int(h) for h in p["hidden"]] + [2]
        return MultilayerPerceptronClassifier(featuresCol="features", labelCol="churn", seed=seed, layers=layers, maxIter=int(p["maxIter"])), p
    if kind == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="churn", regParam=float(p["regParam"])), p
    raise ValueError(f"unknown model kind {kind}")


def _weights(train: DataFrame, kind: str) -> tuple[DataFrame, int]:
    """Balanced class weights for forests, positive-class weight for boosting, 1 otherwise; and the row count."""
    c = {int(r["churn"]): int(r["count"]) for r in train.groupBy("churn").count().collect()}
    n, n0, n1 = sum(c.values()), c.get(0, 0), c.get(1, 0)
    if kind == "random_forest" and n0 and n1:
        w = F.when(F.col("churn") == 1, n / (2.0 * n1)).otherwise(n / (2.0 * n0))
    elif kind == "gradient_boosting" and n1:
        w = F.when(F.col("churn") == 1, n0 / float(n1)).otherwise(1.0)
    else:
        w = F.lit(1.0)
    return train.withColumn("_w", w), n


def training_vectors(train_base: DataFrame, kind: str, encoder: EncoderState, features: list[str]) -> DataFrame:
    """Weighted vectors, dealt out and sorted by customer.

    The number of partitions follows from the row count alone.  MLlib draws its samples per
    partition, so a seed gives the same model on any cluster.
    """
    weighted, n = _weights(train_base, kind)
    wide = encode_wide(weighted, encoder, keep=["customerID", "churn", "_w"])
    vec = _vector(wide, _positions(encoder, features), ["customerID", "churn", "_w"]).withColumn("churn", F.col("churn").cast("double"))
    return vec.repartition(max(1, -(-n // ROWS_PER_FIT_PARTITION)), "customerID").sortWithinPartitions("customerID")


def fit_model(train_base: DataFrame, kind: str, params: dict | None = None, seed: int = SEED, features: list[str] | None = None,
              encoder: EncoderState | None = None) -> FittedChurnModel:
    """Fit the encoder (unless given) and a learner on training rows."""
    encoder = encoder or fit_encoder(train_base)
    features = features or encoder.feature_names()
    est, used = _estimator(kind, params or {}, len(features), seed)
    model = est.fit(training_vectors(train_base, kind, encoder, features))
    return FittedChurnModel(kind, model, encoder, list(features), None, used)


def _split_bases(spark: SparkSession, tables_dir: str, seed: int = SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    base = _base(spark, tables_dir)
    split = stratified_split_table(base, seed).select("customerID", "split")
    j = base.join(split, "customerID").persist(StorageLevel.MEMORY_AND_DISK)
    return base, j.where(F.col("split") == "train"), j.where(F.col("split") == "test")


def _model_dir(spark: SparkSession, name: str) -> str:
    return work_dir(spark, "models", name)


def _train_and_score(spark: SparkSession, tables_dir: str, kind: str, params: dict | None, model_path: str | None, seed: int = SEED) -> DataFrame:
    _, train, test = _split_bases(spark, tables_dir, seed)
    fitted = fit_model(train, kind, params, seed)
    path = model_path or _model_dir(spark, f"{kind}_seed{seed}")
    fitted.save(spark, path)
    return fitted.score(test, keep=["customerID", "churn"]).select("customerID", F.col("churn").cast("int").alias("churn"), "churn_probability")


def random_forest_training(spark: SparkSession, tables_dir: str, params: dict | None = None, model_path: str | None = None) -> DataFrame:
    """Class-weighted random forest fitted on training subscribers, scoring the test subscribers."""
    return _train_and_score(spark, tables_dir, "random_forest", params, model_path)


def gradient_boosting_training(spark: SparkSession, tables_dir: str, params: dict | None = None, model_path: str | None = None) -> DataFrame:
    """Positive-weighted gradient-boosted trees fitted on training subscribers, scoring the test subscribers."""
    return _train_and_score(spark, tables_dir, "gradient_boosting", params, model_path)


def out_of_fold(train: DataFrame, kind: str, params: dict | None = None, seed: int = SEED, k: int = N_FOLDS, parallelism: int = 5,
                features: list[str] | None = None) -> DataFrame:
    """Score each training row with a model (and encoder) fitted on the other folds."""
    from concurrent.futures import ThreadPoolExecutor

    folds = fold_table(train, seed, k).select("customerID", "fold")
    rows = train.join(folds, "customerID").persist(StorageLevel.MEMORY_AND_DISK)

    def one(f: int) -> DataFrame:
        fitted = fit_model(rows.where(F.col("fold") != f), kind, params, seed, features=features)
        return fitted.score(rows.where(F.col("fold") == f), keep=["customerID", "fold", "churn"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(one, range(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("customerID", F.col("fold").cast("int").alias("fold"), F.col("churn").cast("int").alias("churn"), "churn_probability")


def out_of_fold_scores(spark: SparkSession, tables_dir: str, kind: str = "random_forest", params: dict | None = None) -> DataFrame:
    """Every training subscriber scored by a model that did not see its fold."""
    _, train, _ = _split_bases(spark, tables_dir)
    return out_of_fold(train, kind, params)


def seed_averaged_scores(spark: SparkSession, tables_dir: str, kind: str = "gradient_boosting", seeds: tuple[int, ...] = (0, 1, 2, 3, 4),
                         params: dict | None = None) -> DataFrame:
    """Mean test probability of one model kind fitted with five seeds."""
    _, train, test = _split_bases(spark, tables_dir)
    encoder = fit_encoder(train)
    parts = [fit_model(train, kind, params, s, encoder=encoder).score(test, keep=["customerID", "churn"]).withColumn("_s", F.lit(s)) for s in seeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("customerID", "churn").agg(F.avg("churn_probability").alias("churn_probability")).select(
        "customerID", F.col("churn").cast("int").alias("churn"), "churn_probability")


def balanced_forest_training(spark: SparkSession, tables_dir: str, n_bags: int = 5, total_trees: int = 500, seed: int = SEED) -> DataFrame:
    """Forests on bags that keep every churner and as many hash-drawn non-churners; mean probability."""
    _, train, test = _split_bases(spark, tables_dir)
    encoder = fit_encoder(train)
    n1 = train.where(F.col("churn") == 1).count()
    parts = []
    for b in range(n_bags):
        h = hash_unit(f"{seed}:bag{b}:", "customerID")
        neg = train.where(F.col("churn") == 0).withColumn("_h", h)
        ranked = row_rank(neg, [], ["_h", "customerID"], name="_pos", bucket=hash_bucket("_h"))
        bag = train.where(F.col("churn") == 1).unionByName(ranked.where(F.col("_pos") <= n1).drop("_h", "_pos"))
        fitted = fit_model(bag, "random_forest", {"numTrees": total_trees // n_bags}, seed + b, encoder=encoder)
        parts.append(fitted.score(test, keep=["customerID", "churn"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("customerID", "churn").agg(F.avg("churn_probability").alias("churn_probability")).select(
        "customerID", F.col("churn").cast("int").alias("churn"), "churn_probability")


def importance_rows(fitted: FittedChurnModel, top_n: int = 15) -> list[tuple[int, str, float]]:
    m = fitted.model
    if hasattr(m, "featureImportances"):
        vals = list(m.featureImportances.toArray())
    elif hasattr(m, "coefficients"):
        vals = [abs(v) for v in m.coefficients.toArray()]
    else:
        return []
    pairs = sorted(zip(fitted.features, vals), key=lambda x: (-x[1], x[0]))[:top_n]
    return [(i + 1, f, float(v)) for i, (f, v) in enumerate(pairs)]


def feature_importance_table(spark: SparkSession, tables_dir: str, kind: str = "random_forest", top_n: int = 15) -> DataFrame:
    """Top fifteen importances of a fitted churn model (tree importances or |coefficients|)."""
    _, train, _ = _split_bases(spark, tables_dir)
    rows = importance_rows(fit_model(train, kind), top_n)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def model_persistence_roundtrip(spark: SparkSession, tables_dir: str, model_path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Save encoder, model, feature list and threshold; reload them; compare the test scores."""
    _, train, test = _split_bases(spark, tables_dir)
    fitted = fit_model(train, "random_forest")
    fitted.threshold = threshold
    path = model_path or _model_dir(spark, "roundtrip_random_forest")
    if path is None:
        raise RuntimeError("give model_path or set spark.checkpoint.dir")
    fitted.save(spark, path)
    loaded = FittedChurnModel.load(spark.newSession(), path)
    if loaded.features != fitted.features or loaded.threshold != fitted.threshold:
        raise AssertionError("reloaded feature list or threshold differs")
    before = fitted.score(test).withColumnRenamed("churn_probability", "p_before")
    after = loaded.score(test).withColumnRenamed("churn_probability", "p_after")
    return before.join(after, "customerID").select("customerID", "p_before", "p_after", (F.col("p_before") == F.col("p_after")).alias("same"))


def saved_forest(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> FittedChurnModel:
    """The saved churn model; where none was ever saved, a forest of the training split is fitted and saved first.

    A saved model that can't be loaded, or whose feature list doesn't match it, is an error.
    """
    path = model_path or _model_dir(spark, f"batch_random_forest_{uuid5(NAMESPACE_URL, tables_dir).hex}")
    if not is_directory(spark, path):
        _, train, _ = _split_bases(spark, tables_dir)
        fitted = fit_model(train, "random_forest")
        fitted.threshold = 0.5
        fitted.save(spark, path)
    return FittedChurnModel.load(spark, path)


def batch_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Score every current subscriber with a saved model, its feature list and threshold."""
    base = _base(spark, tables_dir)
    fitted = saved_forest(spark, tables_dir, model_path)
    threshold = fitted.threshold if fitted.threshold is not None else 0.5
    scored = fitted.score(base).withColumn("predicted", F.when(F.col("churn_probability") >= threshold, 1).otherwise(0).cast("int"))
    return write_next(scored, output_path or work_dir(spark, "batch_scores"))


# ---------------------------------------------------------------------------------------
# Hyperparameter search


SEARCH_SPACES = {
    "random_forest": {"numTrees": ("int", 100, 500), "maxDepth": ("choice", [5, 8, 10, 15, 20]), "minInstancesPerNode": ("int", 1, 4)},
    "gradient_boosting": {"maxIter": ("int", 100, 500), "maxDepth": ("int", 3, 10), "stepSize": ("loguniform", 0.01, 0.2),
                          "subsamplingRate": ("uniform", 0.6, 1.0)},
    "mlp": {"hidden": ("choice", [[16], [32], [32, 16], [64, 32], [32, 16, 8]]), "maxIter": ("int", 100, 300)},
}


def draw_params(kind: str, n_iter: int, seed: int, spaces: dict | None = None) -> list[dict]:
    """Seeded draws from lists and uniform / log-uniform ranges of a model's space."""
    import math

    rng = random.Random(seed)
    out = []
    if n_iter > MOST_DRAWS:
        raise ValueError(f"at most {MOST_DRAWS} draws")
    for _ in range(n_iter):
        p = {}
        for name, spec in (spaces or SEARCH_SPACES)[kind].items():
            if spec[0] == "int":
                p[name] = rng.randint(spec[1], spec[2])
            elif spec[0] == "choice":
                p[name] = spec[1][rng.randrange(len(spec[1]))]
            elif spec[0] == "uniform":
                p[name] = rng.uniform(spec[1], spec[2])
            else:
                p[name] = math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))
        out.append(p)
    return out


def search(train: DataFrame, kind: str, n_iter: int = 20, seed: int = SEED, k: int = N_FOLDS, parallelism: int = 8,
           features: list[str] | None = None) -> tuple[list[tuple], dict]:
    """Mean and sample std of fold ROC-AUC for each drawn parameter set; returns trials and best.

    Each fold's rows are encoded and cached once as vectors.  The (trial, fold) fits are
    independent Spark jobs submitted from a thread pool, so they share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    folds = fold_table(train, seed, k).select("customerID", "fold")
    rows = train.join(folds, "customerID").persist(StorageLevel.MEMORY_AND_DISK)
    parts = {}
    for f in range(k):
        fit_rows, val_rows = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
        encoder = fit_encoder(fit_rows)
        names = features or encoder.feature_names()
        parts[f] = [training_vectors(x, kind, encoder, names).persist(StorageLevel.MEMORY_AND_DISK) for x in (fit_rows, val_rows)] + [len(names)]
    draws = draw_params(kind, n_iter, seed)

    def one(job: tuple[int, int]) -> float:
        t, f = job
        fit_rows, val_rows, n_features = parts[f]
        model = _estimator(kind, draws[t], n_features, seed)[0].fit(fit_rows)
        scored = model.transform(val_rows).select("churn", vector_to_array("probability")[1].alias("score"))
        return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="churn", numBins=0).evaluate(scored)

    jobs = [(t, f) for t in range(len(draws)) for f in range(k)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        aucs = dict(zip(jobs, pool.map(one, jobs)))
    for cached in (rows, *(x for part in parts.values() for x in part[:2])):
        cached.unpersist()
    trials = []
    for t, params in enumerate(draws):
        vals = [aucs[(t, f)] for f in range(k)]
        mean = sum(vals) / len(vals)
        std = (sum((a - mean) ** 2 for a in vals) / (len(vals) - 1)) ** 0.5 if len(vals) > 1 else None
        trials.append((t + 1, json.dumps(params, sort_keys=True), mean, std))
    best = max(trials, key=lambda r: (r[2], -r[0]))
    return trials, json.loads(best[1])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_SPLIT_SQL = (
    CURRENT_SQL + ", cls AS (SELECT churn, count(*) AS nc FROM cur GROUP BY churn), tot AS (SELECT sum(nc) AS n FROM cls), "
    "q0 AS (SELECT churn, nc, nc // 5 AS base, nc % 5 AS rem FROM cls), "
    "q1 AS (SELECT q0.*, (SELECT (n + 4) // 5 FROM tot) - sum(base) OVER () AS leftover, "
    "row_number() OVER (ORDER BY rem DESC, churn DESC) AS rk FROM q0), "
    "quota AS (SELECT churn, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS q FROM q1), "
    "hashed AS (SELECT customerID, churn, row_number() OVER (PARTITION BY churn ORDER BY CAST('0x' || substr(md5('42:' || customerID), 1, 8) AS BIGINT), customerID) AS pos FROM cur), "
    "split AS (SELECT h.customerID, CAST(h.churn AS INTEGER) AS churn, CASE WHEN pos <= q THEN 'test' ELSE 'train' END AS split FROM hashed h JOIN quota USING (churn))"
)

STRATIFIED_SPLIT_SQL = "WITH " + _SPLIT_SQL + " SELECT * FROM split"

STRATIFIED_FOLD_IDS_SQL = (
    "WITH " + _SPLIT_SQL + " SELECT customerID, churn, CAST((row_number() OVER (PARTITION BY churn ORDER BY "
    "CAST('0x' || substr(md5('42:fold:' || customerID), 1, 8) AS BIGINT), customerID) - 1) % 5 AS INTEGER) AS fold FROM split WHERE split = 'train'"
)

CLASS_WEIGHTS_SQL = (
    "WITH " + _SPLIT_SQL + ", c AS (SELECT churn, count(*) AS n_class FROM split WHERE split = 'train' GROUP BY churn) "
    "SELECT churn, n_class, (SELECT sum(n_class) FROM c) / (2.0 * n_class) AS balanced_weight, "
    "(SELECT sum(n_class) FILTER (churn = 0) FROM c) / (SELECT sum(n_class) FILTER (churn = 1) FROM c)::DOUBLE AS positive_weight FROM c"
)

DUMMY_STRATIFIED_SCORES_SQL = (
    "WITH " + _SPLIT_SQL + ", pr AS (SELECT avg(churn) AS prior FROM split WHERE split = 'train') "
    "SELECT customerID, churn, CAST(CASE WHEN CAST('0x' || substr(md5('42:dummy:' || customerID), 1, 8) AS BIGINT) / 4294967296.0 < prior THEN 1 ELSE 0 END AS INTEGER) AS y_pred, "
    "CAST(CASE WHEN CAST('0x' || substr(md5('42:dummy:' || customerID), 1, 8) AS BIGINT) / 4294967296.0 < prior THEN 1 ELSE 0 END AS DOUBLE) AS churn_probability "
    "FROM split, pr WHERE split = 'test'"
)
