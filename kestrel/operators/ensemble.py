"""Bagged binary classification: class balancing, seeded bootstrap
resampling, member training with ``pyspark.ml``, majority vote and
evaluation.

Everything stays distributed: balancing picks negatives by a row-id
threshold found with aggregates, resampling draws each row's copy count from
a hash of (seed, member, row id) so it does not depend on partitioning, and
each member is one distributed ``fit``.  Only counts, thresholds and models
reach the driver.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel,
    RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import fs
from kestrel.operators.ordering import first_n

FOREST = "forest"
BOOSTED = "boosted"
LOGISTIC = "logistic"

VECTOR_COL = "feature_vector"


def binary_rows(vectors: DataFrame) -> DataFrame:
    """Rows whose label is 0 or 1."""
    return vectors.where(F.col("label").isin(0.0, 1.0))


def class_counts(vectors: DataFrame) -> DataFrame:
    """``(label, n)`` for labels 0 and 1; other labels are ignored."""
    return binary_rows(vectors).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def balance_classes(vectors: DataFrame) -> DataFrame:
    """All positive rows plus as many negatives, those with the smallest
    ``row_id`` (all negatives if there are not more).  Positives are never
    trimmed."""
    rows = binary_rows(vectors)
    positives = rows.where(F.col("label") == 1.0)
    n_pos = positives.count()
    negatives = first_n(rows.where(F.col("label") == 0.0), n_pos, key="row_id")
    return positives.unionByName(negatives)


def _poisson_thresholds(mean: float, tail: float = 1e-17) -> list[float]:
    """Cumulative Poisson probabilities P(X <= k) for k = 0, 1, ... until the
    remaining mass is below ``tail``."""
    if not 0 < mean <= 50:
        raise ValueError("a bootstrap fraction lies above 0 and is at most 50")
    cdf, term, k, out = 0.0, math.exp(-mean), 0, []
    while 1.0 - cdf > tail and (k <= mean or term > tail):
        cdf += term
        out.append(cdf)
        k += 1
        term *= mean / k
    return out


def _uniform(seed: int, member: Column, row_id: Column) -> Column:
    """A uniform number in [0, 1) from the top 53 bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), member, row_id)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def bootstrap(rows: DataFrame, members: int = 5, fraction: float = 0.5,
              seed: int = 42) -> DataFrame:
    """``(member, row_id, copies, features, label)`` for each member and row
    drawn at least once; copies follow a Poisson distribution with mean
    ``fraction``, so each member holds about ``fraction`` times the rows.

    The draw is the inverse Poisson CDF of a hash-derived uniform number, so
    the same seed gives the same samples however the rows are partitioned.
    """
    u = _uniform(seed, F.col("member"), F.col("row_id"))
    copies = sum((F.when(u >= F.lit(c), 1).otherwise(0) for c in _poisson_thresholds(fraction)),
                 F.lit(0))
    drawn = rows.select(F.explode(F.sequence(F.lit(0), F.lit(members - 1))).alias("member"),
                        "row_id", "features", "label")
    return (drawn.select("member", "row_id", copies.cast("int").alias("copies"),
                         "features", "label")
            .where(F.col("copies") >= 1))


def with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(VECTOR_COL, array_to_vector("features"))


def estimator(learner: str, seed: int = 42):
    """The member learners with their fixed settings.

    ``forest``: 10 trees, depth 5, 100 bins, Gini, automatic feature subsets.
    ``boosted``: 3 iterations, depth 4.  ``logistic``: no intercept, no
    regularisation, threshold 0.5.  All features are continuous.
    """
    common = dict(featuresCol=VECTOR_COL, labelCol="label")
    if learner == FOREST:
        return RandomForestClassifier(numTrees=10, maxDepth=5, maxBins=100, impurity="gini",
                                      featureSubsetStrategy="auto", seed=seed, **common)
    if learner == BOOSTED:
        return GBTClassifier(maxIter=3, maxDepth=4, seed=seed, **common)
    if learner == LOGISTIC:
        return LogisticRegression(fitIntercept=False, regParam=0.0, threshold=0.5,
                                  maxIter=100, **common)
    raise ValueError(f"unknown learner {learner!r}")


MODEL_CLASSES = {FOREST: RandomForestClassificationModel, BOOSTED: GBTClassificationModel,
                 LOGISTIC: LogisticRegressionModel}


#: Rows in one partition of a training set.
FIT_ROWS = 500_000


def fit(rows: DataFrame, learner: str = FOREST, seed: int = 42, **settings):
    """One model trained on ``(row_id, features, label)`` rows; a column
    ``copies`` counts a row as often as it says.  ``settings`` replace the
    learner's fixed ones.

    Tree learners draw per partition, so rows are dealt out and ordered by
    their content: the same rows and seed give the same model however the
    input was laid out.
    """
    parts = max(8, -(-rows.count() // FIT_ROWS))
    dealt = rows.repartition(parts, "row_id").sortWithinPartitions("row_id", "features", "label")
    learns = estimator(learner, seed).setParams(**settings)
    if "copies" in rows.columns:
        dealt = dealt.withColumn("copies", F.col("copies").cast("double"))
        learns = learns.setWeightCol("copies")
    return learns.fit(with_vector(dealt))


def cross_validate(rows: DataFrame, grid: list[dict], state_dir: str, folds: int = 5,
                   learner: str = FOREST, seed: int = 42) -> DataFrame:
    """Each setting of ``grid`` with ``n_test`` and ``accuracy`` over all folds.

    Rows belong to the fold ``row_id`` modulo ``folds`` and are predicted by a
    model trained on the other folds.  The settings share their parameters'
    names, which become columns.
    """
    fold = F.pmod("row_id", F.lit(folds))

    def one(i: int, k: int) -> None:
        model = fit(rows.where(fold != k), learner, seed, **grid[i])
        (model.transform(with_vector(rows.where(fold == k)))
         .agg(F.count(F.lit(1)).alias("n_test"),
              F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
         .select(*[F.lit(v).alias(name) for name, v in grid[i].items()], "n_test", "correct")
         .write.mode("overwrite").parquet(f"{state_dir}/setting={i}/fold={k}"))

    with ThreadPoolExecutor(max_workers=folds) as pool:
        list(pool.map(one, *zip(*((i, k) for i in range(len(grid)) for k in range(folds)))))
    return (rows.sparkSession.read.parquet(state_dir).groupBy(*grid[0])
            .agg(F.sum("n_test").alias("n_test"),
                 F.try_divide(F.sum("correct").cast("double"), F.sum("n_test").cast("double"))
                 .alias("accuracy")))


def label_agreement(rows: DataFrame, state_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """``(row_id, label, agreement)``: how probable a forest finds each row's label
    that was trained on the other folds only.

    Rows belong to the fold ``row_id`` modulo ``folds``.  Where the other folds are
    empty, nothing speaks for or against a label, and the agreement is 0.5.
    """
    fold = F.pmod("row_id", F.lit(folds))

    def one(k: int) -> None:
        others, judged = rows.where(fold != k), rows.where(fold == k)
        agreement = F.lit(0.5)
        if not others.isEmpty():
            judged = fit(others, FOREST, seed).transform(with_vector(judged))
            # A label that the other folds lack has no place in the probabilities.
            agreement = F.coalesce(F.get(vector_to_array("probability"), F.col("label").cast("int")), F.lit(0.0))
        (judged.select("row_id", F.col("label").cast("int").alias("label"), agreement.alias("agreement"))
         .write.mode("overwrite").parquet(f"{state_dir}/fold={k}"))

    with ThreadPoolExecutor(max_workers=folds) as pool:
        list(pool.map(one, range(folds)))
    return (rows.sparkSession.read.schema("row_id long, label int, agreement double, fold int")
            .parquet(state_dir).drop("fold"))


def train_members(samples: DataFrame, learner: str = FOREST, members: int = 5,
                  seed: int = 42) -> list:
    """Fit one model per member on its resample.  The fits are submitted
    together so their many small jobs share the cluster."""
    def one(m: int):
        return fit(samples.where(F.col("member") == m), learner, seed + m)

    with ThreadPoolExecutor(max_workers=members) as pool:
        return list(pool.map(one, range(members)))


def member_votes(df: DataFrame, models: list) -> DataFrame:
    """``df`` plus ``votes``: member m's 0/1 prediction at index m.

    Models are applied one after another; each writes its own output
    columns, which are dropped once the vote is taken.
    """
    scored = with_vector(df)
    vote_cols = []
    for m, model in enumerate(models):
        member = model.copy()
        member.setPredictionCol(f"_vote{m}")
        if hasattr(member, "setRawPredictionCol"):
            member.setRawPredictionCol(f"_raw{m}")
        if hasattr(member, "setProbabilityCol"):
            member.setProbabilityCol(f"_prob{m}")
        scored = member.transform(scored)
        scored = scored.drop(*[c for c in (f"_raw{m}", f"_prob{m}") if c in scored.columns])
        vote_cols.append(F.col(f"_vote{m}").cast("int"))
    return (scored.withColumn("votes", F.array(*vote_cols))
            .drop(VECTOR_COL, *[f"_vote{m}" for m in range(len(models))]))


def majority(votes: Column) -> Column:
    """1 when at least half of the votes are 1 (three of five), else 0."""
    total = F.aggregate(votes, F.lit(0), lambda acc, v: acc + v)
    return F.when(F.lit(2) * total >= F.size(votes), 1).otherwise(0)


def evaluate(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: counts per class, correct counts and their ratios; a ratio is
    null when its class is absent.  Labels other than 0 and 1 are ignored."""
    p = F.col(prediction).try_cast("double")
    y = F.col(label).try_cast("double")
    counts = df.where(y.isin(0.0, 1.0)).agg(
        F.count_if(y == 1.0).alias("n_pos"), F.count_if(y == 0.0).alias("n_neg"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"))
    return ratios(counts)


def align_labels(predicted: DataFrame, truth: DataFrame, key: str = "line_no") -> DataFrame:
    """Pairs of ``(key, prediction, label)`` for keys present in both;
    unpaired rows on either side are left out."""
    return (predicted.select(key, F.col("label").alias("prediction"))
            .join(truth.select(key, "label"), key)
            .select(key, "prediction", "label"))


def ratios(counts: DataFrame) -> DataFrame:
    def share(a, b):
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return counts.select(
        "n_pos", "n_neg", "tp", "tn", share("tp", "n_pos").alias("recall_pos"),
        share("tn", "n_neg").alias("recall_neg"),
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                     (F.col("n_pos") + F.col("n_neg")).cast("double")).alias("accuracy"))


def feature_importances(spark: SparkSession, models: list) -> DataFrame:
    """``(feature, importance, rank)``: each feature's tree importance
    averaged over the members (features count from 1; rank 1 is the most
    important).  Only tree members carry importances."""
    vectors = [m.featureImportances.toArray() for m in models
               if hasattr(m, "featureImportances")]
    if not vectors:
        raise ValueError("no member has feature importances")
    width = len(vectors[0])
    average = [float(sum(v[i] for v in vectors) / len(vectors)) for i in range(width)]
    order = sorted(range(width), key=lambda i: (-average[i], i))
    rows = [(i + 1, average[i], order.index(i) + 1) for i in range(width)]
    return spark.createDataFrame(rows, "feature int, importance double, rank int")


def save_ensemble(spark: SparkSession, models: list, path: str, learner: str,
                  n_features: int, seed: int) -> None:
    """Each member in ``path/member-<m>`` and a ``manifest.json`` naming the
    learner, the members and the feature width."""
    for m, model in enumerate(models):
        model.write().overwrite().save(f"{path}/member-{m}")
    manifest = {"learner": learner, "members": len(models), "n_features": n_features,
                "seed": seed}
    fs.write_text_file(spark, f"{path}/manifest.json", json.dumps(manifest))


def load_ensemble(spark: SparkSession, path: str) -> tuple[list, dict]:
    """The members saved at ``path`` and the manifest.  A missing or extra
    member directory is an error."""
    manifest = json.loads(fs.read_text_file(spark, f"{path}/manifest.json"))
    expected = {f"member-{m}" for m in range(manifest["members"])}
    found = {d for d in fs.list_dirs(spark, path) if d.startswith("member-")}
    if found != expected:
        raise ValueError(f"ensemble at {path} has members {sorted(found)}, "
                         f"expected {sorted(expected)}")
    cls = MODEL_CLASSES[manifest["learner"]]
    return [cls.load(f"{path}/member-{m}") for m in range(manifest["members"])], manifest
