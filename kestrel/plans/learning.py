"""Classification jobs over ``train_rows``, ``unlabeled_rows`` and
``submitted_predictions``: parsing, balancing, resampling, single models,
bagged ensembles, prediction and scoring.

Trained ensembles are kept in the shared folder under a name derived from
the training input and the learner, so the prediction jobs find the models
the training job saved for the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel import fs
from kestrel.operators import ensemble as en
from kestrel.operators import ordering
from kestrel.operators import vectors as vec
from kestrel.plans.common import job_dir, materialize
from kestrel.session import shared_dir
from kestrel.sources import sinks
from kestrel.sources.tables import (
    read_submitted_predictions, read_train_rows, read_unlabeled_rows, table_path)

SEED = 42
MEMBERS = 5
FRACTION = 0.5


def _labeled(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    valid, quarantined = vec.parse_labeled(read_train_rows(spark, folder))
    if out is not None:
        quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return valid


def _unlabeled(spark: SparkSession, folder: str, out: str | None = None,
               width: int | None = None) -> DataFrame:
    valid, quarantined = vec.parse_unlabeled(read_unlabeled_rows(spark, folder), width)
    if out is not None:
        quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return valid


def labeled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed training rows; unparseable lines are written to a quarantine table."""
    out = job_dir(spark, "labeled_vectors")
    return materialize(_labeled(spark, folder, out), f"{out}/vectors")


def unlabeled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows to predict; unparseable lines are written to a quarantine table."""
    out = job_dir(spark, "unlabeled_vectors")
    return materialize(_unlabeled(spark, folder, out), f"{out}/vectors")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return en.class_counts(_labeled(spark, folder))


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    return en.balance_classes(_labeled(spark, folder))


def bootstrap_samples(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    return en.bootstrap(en.balance_classes(_labeled(spark, folder)), MEMBERS, FRACTION, seed)


def align_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted predictions paired with the truth label of the same line."""
    truth = vec.truth_labels(read_train_rows(spark, folder))
    return en.align_labels(read_submitted_predictions(spark, folder), truth)


def evaluate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and overall correctness of the submitted predictions;
    both labels are compared without surrounding blanks."""
    from kestrel.functions import strip_blanks
    pairs = align_labels(spark, folder).select(
        strip_blanks(F.col("prediction")).alias("p"), strip_blanks(F.col("label")).alias("y"))
    counts = pairs.where(F.col("y").isin("0", "1")).agg(
        F.count_if(F.col("y") == "1").alias("n_pos"), F.count_if(F.col("y") == "0").alias("n_neg"),
        F.count_if((F.col("y") == "1") & (F.col("p") == "1")).alias("tp"),
        F.count_if((F.col("y") == "0") & (F.col("p") == "0")).alias("tn"))
    return en.ratios(counts)


def score(pairs: DataFrame, ignore_label: str | None = "0") -> DataFrame:
    """Share of exact string matches among pairs whose truth is not
    ``ignore_label`` (every pair when it is None)."""
    if ignore_label is not None:
        pairs = pairs.where(F.col("label") != F.lit(ignore_label))
    return (pairs.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
            .select("n", "correct",
                    F.try_divide(F.col("correct").cast("double"),
                                 F.col("n").cast("double")).alias("score")))


def score_predictions(spark: SparkSession, folder: str, ignore_label: str | None = "0") -> DataFrame:
    """Whole scoring job over the submitted labels and the training lines."""
    return score(align_labels(spark, folder), ignore_label)


# ------------------------------------------------------------ single models

def _holdout_job(spark: SparkSession, folder: str, learner: str, job: str) -> DataFrame:
    """Train on rows with ``row_id % 5 != 0``, test on the rest, save the model."""
    out = job_dir(spark, job)
    rows = materialize(en.binary_rows(_labeled(spark, folder, out)), f"{out}/rows")
    held = (F.col("row_id") % 5) == 0
    train, test = rows.where(~held), rows.where(held)
    model = en.fit(train, learner, SEED)
    model.write().overwrite().save(f"{out}/model")
    scored = model.transform(en.with_vector(test))
    correct = F.count_if(F.col("prediction") == F.col("label"))
    metrics = scored.agg(F.count(F.lit(1)).alias("n_test"), correct.alias("correct"))
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return (metrics
            .select(n_train.alias("n_train"), "n_test",
                    F.try_divide(F.col("correct").cast("double"),
                                 F.col("n_test").cast("double")).alias("accuracy")))


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_job(spark, folder, en.FOREST, "train_forest")


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_job(spark, folder, en.BOOSTED, "train_boosted_trees")


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_job(spark, folder, en.LOGISTIC, "train_logistic")


def forest_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forest settings by five-fold cross-validation, then train a
    forest with the best one on all rows and save it."""
    out = job_dir(spark, "forest_tuning")
    rows = materialize(en.binary_rows(_labeled(spark, folder, out)), f"{out}/rows")
    grid = [{"numTrees": trees, "maxDepth": depth} for trees in (10, 20) for depth in (5, 8)]
    scores = en.cross_validate(rows, grid, f"{out}/folds", seed=SEED)
    # One row per setting.
    place = F.row_number().over(Window.orderBy(F.desc("accuracy"), "numTrees", "maxDepth"))
    scores = materialize(scores.select(
        F.col("numTrees").alias("n_trees"), F.col("maxDepth").alias("max_depth"), "n_test",
        "accuracy", (place == 1).alias("best")), f"{out}/scores")
    best = scores.where("best").first()
    model = en.fit(rows, en.FOREST, SEED, numTrees=best.n_trees, maxDepth=best.max_depth)
    model.write().overwrite().save(f"{out}/model")
    return scores


def suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write all training rows, those first whose label is most at odds with what
    forests trained on other rows say, so that people can check them."""
    out = job_dir(spark, "suspect_labels")
    rows = materialize(en.binary_rows(_labeled(spark, folder, out)), f"{out}/rows")
    judged = en.label_agreement(rows, f"{out}/folds").withColumnRenamed("row_id", "line_no")
    placed = ordering.positions(judged, ["agreement", "line_no"], f"{out}/ordered")
    return materialize(placed.repartitionByRange("pos").sortWithinPartitions("pos"), f"{out}/suspects")


def feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the rows to predict has moved from the training rows."""
    out = job_dir(spark, "feature_shift")
    return vec.feature_distances(_labeled(spark, folder), _unlabeled(spark, folder), f"{out}/counts")


# ---------------------------------------------------------------- ensembles

def ensemble_home(spark: SparkSession, folder: str, learner: str = en.FOREST) -> str:
    """Where the ensemble trained on ``folder``'s training rows is kept."""
    key = fs.fingerprint(spark, [table_path(folder, "train_rows")])
    settings = f"{learner}-m{MEMBERS}-f{FRACTION}-s{SEED}"
    return f"{shared_dir(spark)}/kestrel/ensembles/{settings}-{key}"


def train_ensemble(spark: SparkSession, folder: str, learner: str = en.FOREST,
                   models_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Whole training job: quarantine bad lines, balance, draw the five
    resamples, fit and save one model per resample with a manifest, and
    return validation metrics over every labeled 0/1 row."""
    out = job_dir(spark, f"ensemble_training_{learner}")
    models_dir = models_dir or ensemble_home(spark, folder, learner)
    rows = materialize(_labeled(spark, folder, out), f"{out}/vectors")
    samples = materialize(en.bootstrap(en.balance_classes(rows), MEMBERS, FRACTION, seed),
                          f"{out}/samples", by=("member",))
    models = en.train_members(samples, learner, MEMBERS, seed)
    width = models[0].numFeatures + 1
    en.save_ensemble(spark, models, models_dir, learner, width, seed)
    votes = en.member_votes(en.binary_rows(rows), models)
    predicted = votes.select("label", en.majority(F.col("votes")).alias("prediction"))
    return materialize(en.evaluate(predicted), f"{out}/metrics")


def ensemble_training(spark: SparkSession, folder: str) -> DataFrame:
    return train_ensemble(spark, folder, en.FOREST)


def ensemble_boosted_members(spark: SparkSession, folder: str) -> DataFrame:
    return train_ensemble(spark, folder, en.BOOSTED)


def ensemble_logistic_members(spark: SparkSession, folder: str) -> DataFrame:
    return train_ensemble(spark, folder, en.LOGISTIC)


def saved_ensemble(spark: SparkSession, folder: str, learner: str = en.FOREST,
                   models_dir: str | None = None):
    """The ensemble saved at ``models_dir``, which must exist.  Without one,
    the ensemble kept for the folder's training rows; it is trained if none
    is kept yet."""
    home = models_dir or ensemble_home(spark, folder, learner)
    if not fs.exists(spark, f"{home}/manifest.json"):
        if models_dir:
            raise FileNotFoundError(f"no saved ensemble at {models_dir}")
        train_ensemble(spark, folder, learner, home).collect()
    return en.load_ensemble(spark, home)


def ensemble_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Which inputs drive the saved forest ensemble: each feature's importance
    averaged over the five members."""
    models, _ = saved_ensemble(spark, folder)
    return en.feature_importances(spark, models)


def member_predictions(spark: SparkSession, folder: str,
                       models_dir: str | None = None) -> DataFrame:
    """Every member's 0/1 prediction for each valid unlabeled row."""
    models, manifest = saved_ensemble(spark, folder, models_dir=models_dir)
    rows = _unlabeled(spark, folder, width=manifest["n_features"])
    return en.member_votes(rows, models).select(F.col("row_id").alias("line_no"), "votes")


def predict(rows: DataFrame, models: list) -> DataFrame:
    """``(line_no, prediction)`` by majority vote of the members."""
    return en.member_votes(rows, models).select(
        F.col("row_id").alias("line_no"), en.majority(F.col("votes")).alias("prediction"))


def ensemble_prediction(spark: SparkSession, folder: str,
                        models_dir: str | None = None) -> DataFrame:
    """Whole prediction job: load the saved ensemble, quarantine bad lines,
    predict every valid row and write one ``0``/``1`` line per row in line
    order to a single file."""
    out = job_dir(spark, "ensemble_prediction")
    models, manifest = saved_ensemble(spark, folder, models_dir=models_dir)
    rows = _unlabeled(spark, folder, out, width=manifest["n_features"])
    predictions = materialize(predict(rows, models), f"{out}/predictions")
    sinks.write_predictions(predictions, f"{out}/predictions_text", single_file=True)
    return predictions


def ensemble_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Train, predict, save every member, load them back and predict again."""
    out = job_dir(spark, "ensemble_save_load")
    rows = materialize(_labeled(spark, folder, out), f"{out}/vectors")
    samples = materialize(en.bootstrap(en.balance_classes(rows), MEMBERS, FRACTION, SEED),
                          f"{out}/samples", by=("member",))
    models = en.train_members(samples, en.FOREST, MEMBERS, SEED)
    width = models[0].numFeatures + 1
    unlabeled = materialize(_unlabeled(spark, folder, out, width=width), f"{out}/unlabeled")
    before = materialize(predict(unlabeled, models), f"{out}/before")
    en.save_ensemble(spark, models, f"{out}/models", en.FOREST, width, SEED)
    loaded, _ = en.load_ensemble(spark, f"{out}/models")
    after = predict(unlabeled, loaded).withColumnRenamed("prediction", "after")
    return (before.withColumnRenamed("prediction", "before").join(after, "line_no")
            .select("line_no", "before", "after"))


# Reference SQL (DuckDB dialect) for the jobs that are plain relational work.

_TRUTH = "regexp_extract(line, '[^,]*$')"

ALIGN_LABELS_SQL = f"""
SELECT p.line_no, p.label AS prediction, {_TRUTH} AS label
FROM submitted_predictions p JOIN train_rows t ON p.line_no = t.line_no
"""

_BLANKS = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"

EVALUATE_PREDICTIONS_SQL = f"""
WITH pairs AS (
  SELECT regexp_replace(prediction, {_BLANKS}, '', 'g') AS p,
         regexp_replace(label, {_BLANKS}, '', 'g') AS y
  FROM ({ALIGN_LABELS_SQL}) a),
c AS (
  SELECT count(*) FILTER (WHERE y = '1')::BIGINT AS n_pos,
         count(*) FILTER (WHERE y = '0')::BIGINT AS n_neg,
         count(*) FILTER (WHERE y = '1' AND p = '1')::BIGINT AS tp,
         count(*) FILTER (WHERE y = '0' AND p = '0')::BIGINT AS tn
  FROM pairs WHERE y IN ('0', '1'))
SELECT n_pos, n_neg, tp, tn,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS recall_pos,
       CASE WHEN n_neg > 0 THEN tn / n_neg END AS recall_neg,
       CASE WHEN n_pos + n_neg > 0 THEN (tp + tn) / (n_pos + n_neg) END AS accuracy
FROM c
"""

SCORE_PREDICTIONS_SQL = f"""
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE prediction = label)::BIGINT AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS score
FROM ({ALIGN_LABELS_SQL}) a
WHERE label <> '0'
"""

_ASCII_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _vectors_sql(table: str, labeled: bool) -> str:
    checked = "f" if labeled else "f[1:w.width - 1]"
    label = (f", CAST(trim(f[w.width], {_ASCII_BLANKS}) AS DOUBLE) AS label" if labeled else "")
    return f"""
WITH lines AS (
  SELECT line_no, line, regexp_replace(line, ',+$', '') AS s FROM {table}),
fields AS (
  SELECT line_no, CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS f,
         trim(line, {_ASCII_BLANKS}) <> '' AS non_blank
  FROM lines),
w AS (
  SELECT width FROM (SELECT len(f) AS width, count(*) AS n FROM fields WHERE non_blank GROUP BY 1)
  ORDER BY n DESC, width DESC LIMIT 1)
SELECT line_no AS row_id,
       list_transform(f[1:w.width - 1], lambda x: CAST(trim(x, {_ASCII_BLANKS}) AS DOUBLE)) AS features
       {label}
FROM fields, w
WHERE len(f) = w.width
  AND len(list_filter({checked}, lambda x: NOT regexp_full_match(trim(x, {_ASCII_BLANKS}), {_DECIMAL}))) = 0
"""


LABELED_VECTORS_SQL = _vectors_sql("train_rows", True)
UNLABELED_VECTORS_SQL = _vectors_sql("unlabeled_rows", False)

CLASS_COUNTS_SQL = f"""
SELECT label, count(*)::BIGINT AS n FROM ({LABELED_VECTORS_SQL}) v
WHERE label IN (0, 1) GROUP BY label
"""

BALANCE_CLASSES_SQL = f"""
WITH v AS (SELECT * FROM ({LABELED_VECTORS_SQL}) x WHERE label IN (0, 1)),
neg AS (SELECT *, row_number() OVER (ORDER BY row_id) AS k FROM v WHERE label = 0)
SELECT row_id, features, label FROM v WHERE label = 1
UNION ALL
SELECT row_id, features, label FROM neg WHERE k <= (SELECT count(*) FROM v WHERE label = 1)
"""
