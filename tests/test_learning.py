import math
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import ensemble as en
from kestrel.operators import vectors as vec
from kestrel.plans import learning as plan
from kestrel.session import shared_dir

from tests.compare import assert_same_rows


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def test_labeled_parsing_rules(spark):
    lines = ["1.5,2,1", "1.5,2,1,", "  ", "", "3,NA,4,0", "0, 4 ,0", "1,2", "7,8,2", ",,,",
             "1e3,-2.5E-1,+1"]
    valid, bad = vec.parse_labeled(lines_df(spark, lines))
    got = {r.row_id: (r.features, r.label) for r in valid.collect()}
    assert got == {0: ([1.5, 2.0], 1.0), 1: ([1.5, 2.0], 1.0), 5: ([0.0, 4.0], 0.0),
                   7: ([7.0, 8.0], 2.0), 9: ([1000.0, -0.25], 1.0)}
    assert {r.line_no for r in bad.collect()} == {2, 3, 4, 6, 8}


def test_unlabeled_parsing_drops_placeholder(spark):
    valid, bad = vec.parse_unlabeled(lines_df(spark, ["1.5,2,?", "x,2,?", "1,2,3,?", "1,2,?"]))
    assert {r.row_id: r.features for r in valid.collect()} == {0: [1.5, 2.0], 3: [1.0, 2.0]}
    assert {r.line_no for r in bad.collect()} == {1, 2}


def test_width_ties_go_to_the_larger_count(spark):
    valid, _ = vec.parse_labeled(lines_df(spark, ["1,2", "1,2,3"]))
    assert [r.row_id for r in valid.collect()] == [1]


def test_balance_takes_first_negatives(spark):
    rows = spark.createDataFrame(
        [(i, [float(i)], y) for i, y in enumerate([0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 2.0])],
        "row_id long, features array<double>, label double")
    assert sorted(r.row_id for r in en.balance_classes(rows).collect()) == [0, 1, 2, 4]
    more_pos = spark.createDataFrame(
        [(i, [0.0], y) for i, y in enumerate([1.0, 1.0, 0.0])],
        "row_id long, features array<double>, label double")
    assert sorted(r.row_id for r in en.balance_classes(more_pos).collect()) == [0, 1, 2]
    counts = {r.label: r.n for r in en.class_counts(rows).collect()}
    assert counts == {0.0: 4, 1.0: 2}


def test_balance_at_large_offsets(spark):
    # row ids far apart exercise the threshold search over several ranges
    rows = spark.createDataFrame(
        [(i * 1_000_003 + 7, [0.0], 1.0 if i % 3 == 0 else 0.0) for i in range(20_000)],
        "row_id long, features array<double>, label double")
    got = en.balance_classes(rows)
    n_pos = rows.where("label = 1").count()
    negatives = sorted(r.row_id for r in got.where("label = 0").collect())
    expected = sorted(r.row_id for r in rows.where("label = 0").collect())[:n_pos]
    assert negatives == expected


def test_bootstrap_laws_and_partition_independence(spark):
    b = 4000
    rows = spark.createDataFrame([(i, [float(i)], float(i % 2)) for i in range(b)],
                                 "row_id long, features array<double>, label double")
    a = en.bootstrap(rows, 5, 0.5, seed=7)
    stats = {r.member: (r.total, r.drawn) for r in a.groupBy("member").agg(
        F.sum("copies").alias("total"), F.count(F.lit(1)).alias("drawn")).collect()}
    assert set(stats) == set(range(5))
    for total, drawn in stats.values():
        assert abs(total - 0.5 * b) <= 4 * math.sqrt(0.5 * b) + 1
        assert abs(drawn / b - 0.3935) <= 4 / math.sqrt(b) + 0.01
    again = en.bootstrap(rows.repartition(13), 5, 0.5, seed=7)
    assert sorted(a.select("member", "row_id", "copies").collect()) == \
        sorted(again.select("member", "row_id", "copies").collect())
    other = en.bootstrap(rows, 5, 0.5, seed=8)
    assert sorted(a.select("member", "row_id").collect()) != \
        sorted(other.select("member", "row_id").collect())


def test_majority_vote(spark):
    df = spark.createDataFrame([([1, 1, 1, 0, 0],), ([1, 1, 0, 0, 0],), ([1, 0],)], "votes array<int>")
    assert [r.p for r in df.select(en.majority(F.col("votes")).alias("p")).collect()] == [1, 0, 1]


SAMPLE_TRUTH = ["1", "1", "0", "1", "0", "1"]
SAMPLE_PREDICTIONS = ["1", "0", "0", "1", "1", "1"]


def pairs_df(spark, pred, truth):
    return spark.createDataFrame(list(zip(range(len(pred)), pred, truth)),
                                 "line_no long, prediction string, label string")


def test_evaluation_and_scoring(spark):
    m = en.evaluate(pairs_df(spark, SAMPLE_PREDICTIONS, SAMPLE_TRUTH)).first()
    assert (m.n_pos, m.n_neg, m.tp, m.tn) == (4, 2, 3, 1)
    assert m.accuracy == pytest.approx(4 / 6)
    s = plan.score(pairs_df(spark, SAMPLE_PREDICTIONS, SAMPLE_TRUTH)).first()
    assert (s.n, s.correct, s.score) == (4, 3, 0.75)
    every = plan.score(pairs_df(spark, SAMPLE_PREDICTIONS, SAMPLE_TRUTH), None).first()
    assert every.score == pytest.approx(4 / 6)
    first_two = plan.score(pairs_df(spark, SAMPLE_PREDICTIONS[:2], SAMPLE_TRUTH[:2])).first()
    assert first_two.score == 0.5
    none = plan.score(pairs_df(spark, ["1", "0"], ["0", "0"])).first()
    assert (none.n, none.score) == (0, None)
    empty = en.evaluate(pairs_df(spark, ["1"], ["1"])).first()
    assert empty.recall_neg is None and empty.recall_pos == 1.0


def test_truth_labels_as_written(spark):
    got = {r.line_no: r.label for r in vec.truth_labels(
        lines_df(spark, ["1,2, 1", "1,2,", "", "7"])).collect()}
    assert got == {0: " 1", 1: "", 2: "", 3: "7"}


def separable(spark):
    rows = []
    for i in range(400):
        y = i % 2
        rows.append((i, [(2 * y - 1) * (1 + (i % 7) / 10), float((i % 3) - 1)], float(y)))
    return spark.createDataFrame(rows, "row_id long, features array<double>, label double")


@pytest.mark.parametrize("learner", [en.FOREST, en.BOOSTED, en.LOGISTIC])
def test_learners_separate_simple_classes(spark, learner):
    rows = separable(spark)
    held = (F.col("row_id") % 5) == 0
    model = en.fit(rows.where(~held), learner)
    scored = model.transform(en.with_vector(rows.where(held)))
    acc = scored.where(F.col("prediction") == F.col("label")).count() / scored.count()
    assert acc >= 0.95


def test_ensemble_save_and_load_keeps_predictions(spark):
    rows = separable(spark)
    samples = en.bootstrap(rows, 5, 0.5, seed=3)
    models = en.train_members(samples, en.FOREST, 5, 3)
    path = f"{shared_dir(spark)}/kestrel-tests/{uuid.uuid4().hex}"
    en.save_ensemble(spark, models, path, en.FOREST, 3, 3)
    loaded, manifest = en.load_ensemble(spark, path)
    assert manifest["members"] == 5 and manifest["n_features"] == 3
    before = sorted(plan.predict(rows, models).collect())
    after = sorted(plan.predict(rows, loaded).collect())
    assert before == after
    votes = en.member_votes(rows, models).collect()
    assert all(len(r.votes) == 5 and set(r.votes) <= {0, 1} for r in votes)


def test_loading_rejects_missing_member(spark):
    rows = separable(spark)
    models = en.train_members(en.bootstrap(rows, 2, 0.5, seed=1), en.LOGISTIC, 2, 1)
    path = f"{shared_dir(spark)}/kestrel-tests/{uuid.uuid4().hex}"
    en.save_ensemble(spark, models, path, en.LOGISTIC, 3, 1)
    import json
    from kestrel import fs
    fs.write_text_file(spark, f"{path}/manifest.json",
                       json.dumps({"learner": en.LOGISTIC, "members": 3, "n_features": 3, "seed": 1}))
    with pytest.raises(ValueError):
        en.load_ensemble(spark, path)


@pytest.mark.parametrize("name,sql", [
    ("labeled_vectors", plan.LABELED_VECTORS_SQL), ("unlabeled_vectors", plan.UNLABELED_VECTORS_SQL),
    ("class_counts", plan.CLASS_COUNTS_SQL), ("balance_classes", plan.BALANCE_CLASSES_SQL),
    ("align_labels", plan.ALIGN_LABELS_SQL), ("evaluate_predictions", plan.EVALUATE_PREDICTIONS_SQL),
    ("score_predictions", plan.SCORE_PREDICTIONS_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_learning_queries_match_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(getattr(plan, name)(spark, folder), folder, sql) > 0


def test_whole_jobs_meet_accuracy_floors(spark, sf001):
    metrics = plan.ensemble_training(spark, sf001).first()
    assert metrics.accuracy >= 0.75 and metrics.recall_pos >= 0.70 and metrics.recall_neg >= 0.70
    assert plan.train_forest(spark, sf001).first().accuracy >= 0.75
    assert plan.train_logistic(spark, sf001).first().accuracy >= 0.70
    predictions = plan.ensemble_prediction(spark, sf001)
    votes = plan.member_predictions(spark, sf001)
    joined = predictions.join(votes, "line_no").select(
        "prediction", en.majority(F.col("votes")).alias("again"))
    assert joined.where("prediction <> again").count() == 0
    assert joined.count() == predictions.count()
    same = plan.ensemble_save_load(spark, sf001)
    assert same.where("before <> after").count() == 0


def test_bootstrap_job_laws(spark, sf001):
    balanced = {r.row_id: (r.features, r.label) for r in plan.balance_classes(spark, sf001).collect()}
    b = len(balanced)
    samples = plan.bootstrap_samples(spark, sf001).collect()
    totals, drawn = {}, {}
    for r in samples:
        assert balanced[r.row_id] == (r.features, r.label) and r.copies >= 1
        totals[r.member] = totals.get(r.member, 0) + r.copies
        drawn[r.member] = drawn.get(r.member, 0) + 1
    assert set(totals) == set(range(5))
    for m in range(5):
        assert abs(totals[m] - 0.5 * b) <= 4 * math.sqrt(0.5 * b) + 1
        assert abs(drawn[m] / b - 0.3935) <= 4 / math.sqrt(b) + 0.01


def test_feature_importances(spark, sf001):
    rows = plan.ensemble_feature_importance(spark, sf001).collect()
    assert [r.feature for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.importance >= 0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    best = min(rows, key=lambda r: r.rank)
    assert best.importance == max(r.importance for r in rows)


def test_same_rows_in_another_layout_give_the_same_forest(spark):
    rows = spark.range(600).selectExpr(
        "id as row_id", "array(sin(id * 7.1), cos(id * 3.3), id % 5 * 1.0) as features",
        "cast(sin(id * 7.1) + id % 3 > 1 as double) as label", "1 + id % 2 as copies")
    first, second = (en.fit(r, en.FOREST, 9) for r in
                     (rows.repartition(3), rows.repartition(17).orderBy(F.desc("row_id"))))
    trees = [m.toDebugString.split("\n", 1)[1] for m in (first, second)]  # without their ids
    assert trees[0] == trees[1]


def test_prediction_with_a_saved_model(spark, sf001, scratch):
    import shutil

    models = f"{scratch}/models"
    plan.train_ensemble(spark, sf001, en.FOREST, models).collect()
    source = f"{sf001}/unlabeled_rows.parquet"
    (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, f"{scratch}/unlabeled_rows.parquet")
    assert plan.ensemble_prediction(spark, scratch, models).count() > 0
    with pytest.raises(FileNotFoundError):
        plan.member_predictions(spark, scratch, f"{scratch}/none")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_shift_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    old, new = (np.array([r.features for r in rows(spark, folder).collect()]).T
                for rows in (plan.labeled_vectors, plan.unlabeled_vectors))
    want = {}
    for i, (a, b) in enumerate(zip(old, new), start=1):
        at = np.union1d(a, b)
        shares = (np.searchsorted(np.sort(x), at, side="right") / len(x) for x in (a, b))
        want[i] = (len(a), len(b), pytest.approx(np.abs(np.subtract(*shares)).max(), abs=1e-12))
    got = {r.feature: (r.n_train, r.n_new, r.distance)
           for r in plan.feature_shift(spark, folder).collect()}
    assert got == want


def test_forest_tuning_predicts_each_row_once(spark, sf001):
    rows = plan.forest_tuning(spark, sf001).collect()
    n = en.binary_rows(plan.labeled_vectors(spark, sf001)).count()
    assert {(r.n_trees, r.max_depth, r.n_test) for r in rows} == {
        (t, d, n) for t in (10, 20) for d in (5, 8)}
    assert min(r.accuracy for r in rows) >= 0.7
    assert [r for r in rows if r.best] == [
        min(rows, key=lambda r: (-r.accuracy, r.n_trees, r.max_depth))]


def test_swapped_labels_are_doubted(spark, sf001, scratch):
    # Made up: one label in twenty is swapped.
    swapped = F.crc32(F.concat(F.lit("s"), F.col("row_id").cast("string"))) % 20 == 0
    rows = en.binary_rows(plan.labeled_vectors(spark, sf001)).withColumn(
        "label", F.when(swapped, 1 - F.col("label")).otherwise(F.col("label")))
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    found = en.label_agreement(rows, f"{scratch}/a")
    means = {r.swapped: r.mean for r in found.groupBy(swapped.alias("swapped")).agg(F.avg("agreement").alias("mean")).collect()}
    assert means[True] < means[False] - 0.15
    assert sorted(r.row_id for r in found.collect()) == sorted(r.row_id for r in rows.collect())
    one_fold = rows.where("row_id % 5 = 0")
    assert {r.agreement for r in en.label_agreement(one_fold, f"{scratch}/b").collect()} == {0.5}


def test_suspect_labels_come_in_order_of_doubt(spark, sf001):
    rows = plan.suspect_labels(spark, sf001).collect()
    assert rows and [(r.line_no, r.pos) for r in sorted(rows, key=lambda r: r.pos)] == [
        (r.line_no, i + 1) for i, r in enumerate(sorted(rows, key=lambda r: (r.agreement, r.line_no)))]
    assert {tuple(r) for r in plan.suspect_labels(spark, sf001).collect()} == {tuple(r) for r in rows}
