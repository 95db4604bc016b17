"""Model jobs: the logistic fit equals an independent Newton solve; folds hold rows out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_dir
from hirelake.operators import exports, models
from hirelake.operators.features import FEATURE_COLUMNS
from hirelake.operators.leave_one_out import leave_one_out
from hirelake.plans import models as model_jobs
from hirelake.sources.tables import Tables


def newton_logistic(x, y, s, c=1.0, iters=100):
    """Minimise 0.5|w|^2 + C sum(s log(1 + exp(-y(w.x + b)))) exactly (intercept unpenalised)."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        m = y * (xa @ theta)
        p = 1.0 / (1.0 + np.exp(m))
        grad = reg @ theta - c * xa.T @ (s * y * p)
        hess = reg + c * (xa.T * (s * p * (1 - p))) @ xa
        step = np.linalg.solve(hess + 1e-12 * np.eye(d + 1), grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_logistic_matches_exact_minimiser(spark, scale):
    rows = model_jobs.model_rows(spark, data_dir(scale))
    got = {r.term: r.coefficient for r in models.logistic_coefficients(rows).collect()}
    data = rows.select("features", "target", "class_weight").collect()
    x = np.array([r.features.toArray() for r in data])
    y = np.array([1.0 if r.target == 1 else -1.0 for r in data])
    s = np.array([r.class_weight for r in data])
    theta = newton_logistic(x, y, s)
    for i, name in enumerate(FEATURE_COLUMNS + ["(intercept)"]):
        assert abs(got[name] - theta[i]) <= max(1e-3, 0.01 * abs(theta[i])), name


def test_cross_val_predict_holds_rows_out(spark):
    rows = model_jobs.model_rows(spark, data_dir("sf0.01"))
    pred = models.cross_val_predict(rows, folds=3, trees=20)
    n = rows.count()
    assert pred.count() == 2 * n
    assert pred.groupBy("model", "url").count().filter("count > 1").count() == 0
    assert pred.select("fold").distinct().count() == 3


def test_planted_signal_ranks_first(spark):
    # Made-up model rows: the target copies skill_python, other features are noise.
    rng = np.random.default_rng(7)
    n = 200
    rows = []
    for i in range(n):
        flags = rng.integers(0, 2, size=10).tolist()
        rows.append((f"u{i}", int(rng.integers(0, 9)), int(rng.integers(0, 5)),
                     int(rng.integers(0, 6)), int(rng.integers(0, 11)), *flags, flags[0]))
    cols = ["url", *FEATURE_COLUMNS, "target"]
    df = spark.createDataFrame(rows, cols)
    imp = models.feature_importance(models.model_rows(df), trees=50).collect()
    assert imp[0].feature == "skill_python"
    assert len(imp) == 12
    full = models.forest_estimator(50).fit(models.model_rows(df)).featureImportances.toArray()
    assert abs(full.sum() - 1.0) < 1e-9


def test_single_class_fails_clearly(spark):
    rows = [(f"u{i}", 1, 1, 0, 0, *([0] * 10), 1) for i in range(5)]
    df = spark.createDataFrame(rows, ["url", *FEATURE_COLUMNS, "target"])
    with pytest.raises(ValueError, match="both target classes"):
        models.logistic_coefficients(models.model_rows(df))


def test_leave_one_out_predicts_each_row_once(spark):
    # Made-up model rows: two separable classes, eight rows.
    rows = [(f"u{i}", i % 2 * 5, 1, 0, 0, *([i % 2] + [0] * 9), i % 2) for i in range(8)]
    df = spark.createDataFrame(rows, ["url", *FEATURE_COLUMNS, "target"])
    pred = models.cross_val_predict(models.model_rows(df), models=("logistic",),
                                    leave_one_out=True)
    got = pred.collect()
    assert sorted(r.url for r in got) == sorted(f"u{i}" for i in range(8))
    assert len({r.fold for r in got}) == 8
    assert all(r.prediction == r.label for r in got)


def test_forest_does_not_depend_on_partitioning(spark):
    # Made-up model rows: the target is 1 for postings with five skills.
    rows = [(f"u{i}", i % 2 * 5, i % 3, i % 4, i % 5, *([i % 2] + [0] * 9), i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, ["url", *FEATURE_COLUMNS, "target"])
    one, four = ({r.url: r for r in models.random_forest(models.model_rows(df.repartition(n))).collect()}
                 for n in (1, 4))
    assert one == four and len(one) == 60
    assert all(r.prediction == r.label == (r.probability > 0.5) for r in one.values())


def test_study_reports_its_own_predictions(spark, tmp_path):
    study = model_jobs.employment_classifier_study(spark, data_dir("sf0.01"), folds=2, out_dir=str(tmp_path))
    values = {(r.section, r.model, r.item, r.metric): r.value for r in study.collect()}
    predictions = spark.read.parquet(f"{tmp_path}/predictions").collect()
    for model in ("logistic", "random_forest"):
        pairs = [(r.label, r.prediction) for r in predictions if r.model == model]
        for label in (0, 1):
            for guess in (0, 1):
                assert values["confusion_matrix", model, f"{label}->{guess}", "rows"] == pairs.count((label, guess))
        right, guessed = pairs.count((1, 1)), sum(guess for _, guess in pairs)
        assert values["classification_report", model, "1", "precision"] == pytest.approx(right / max(guessed, 1))
        assert values["cv_score", model, model, "folds"] == 2
    ranks = sorted(v for k, v in values.items() if k[3] == "importance_rank")
    assert ranks == list(range(1, 13))


def test_unlabelled_postings_are_scored_by_the_saved_forest(spark, tmp_path):
    root = data_dir("sf0.01")
    latest = exports.latest_posting_values(exports.clean_exports(Tables(spark, root).posting_export))
    models.save_forest(latest, f"{tmp_path}/a")
    models.save_forest(latest.repartition(3), f"{tmp_path}/b")
    unlabelled = latest.filter("employment_type IS NULL").withColumn("city", F.lit("made-up city"))
    a, b = (sorted(map(tuple, models.score_with_forest(unlabelled, f"{tmp_path}/{x}").collect())) for x in "ab")
    assert a == b and len(a) == unlabelled.count() > 0
    assert all(0 <= p <= 1 and label == (p > 0.5) for _, p, label in a)


def held_out_probabilities(rows):
    """Each row's probability from an exact fit to all other rows."""
    x = np.array([r[1:-1] for r in rows], float)
    y = np.array([1.0 if r[-1] else -1.0 for r in rows])
    found = {}
    for i, row in enumerate(rows):
        rest = np.arange(len(rows)) != i
        size = {c: (y[rest] == c).sum() for c in (-1.0, 1.0)}
        weights = np.array([rest.sum() / (2 * size[c]) for c in y[rest]])
        theta = newton_logistic(x[rest], y[rest], weights)
        found[row[0]] = 1 / (1 + np.exp(-(x[i] @ theta[:-1] + theta[-1])))
    return found


@pytest.mark.parametrize("count", [7, 60, 400])
def test_leave_one_out_equals_a_fit_for_every_row(spark, count):
    # Made-up model rows: few kinds of postings, of which one in nine has the other target.
    rng = np.random.default_rng(count)
    kinds = [(int(rng.integers(0, 9)), int(rng.integers(0, 5)), int(rng.integers(0, 3)), int(rng.integers(0, 4)),
              *rng.integers(0, 2, size=10).tolist()) for _ in range(40)]
    rows = [(f"u{i}", *kinds[i % 40], int((kinds[i % 40][0] > 4) ^ (i % 9 == 0))) for i in range(count)]
    rows += [("v0", *kinds[0], 0), ("v1", *kinds[0], 0), ("v2", *kinds[1], 1), ("v3", *kinds[1], 1)]
    expected = held_out_probabilities(rows)
    table = spark.createDataFrame(rows, ["url", *FEATURE_COLUMNS, "target"]).withColumn("target", F.col("target").cast("int"))
    for block in (5, 500):
        got = leave_one_out(table, block=block).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r.probability == pytest.approx(expected[r.url], rel=0.005)
            assert r.prediction == (r.probability > 0.5)


def test_leave_one_out_needs_two_rows_of_each_class(spark):
    rows = [(f"u{i}", 1, 1, 0, 0, *([0] * 10), int(i == 0)) for i in range(5)]
    with pytest.raises(ValueError, match="two rows of each"):
        leave_one_out(spark.createDataFrame(rows, ["url", *FEATURE_COLUMNS, "target"]))


def test_leave_one_out_job_scores_its_predictions(spark, tmp_path):
    rows = model_jobs.leave_one_out_baseline(spark, data_dir("sf0.01"), str(tmp_path)).collect()
    right = [r.prediction == r.target for r in rows]
    score = spark.read.parquet(f"{tmp_path}/scores").first()
    assert score.folds == len(rows) and score.mean_macro_f1 == pytest.approx(np.mean(right))
    assert score.std_macro_f1 == pytest.approx(np.std(right))
