"""Evaluation tables for binary predictions: confusion matrix, report, CV score.

All three take any predictions table with integer ``label`` and
``prediction`` columns (and a ``fold`` column for cross-validation), so the
same code scores MLlib models and simple rule predictors alike.  Every metric
is an aggregate over the predictions; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLASSES = (0, 1)


def _grid(spark: SparkSession, classes) -> DataFrame:
    rows = [(a, p) for a in classes for p in classes]
    return spark.createDataFrame(rows, "label int, prediction int")


def confusion_matrix(pred: DataFrame, classes=CLASSES) -> DataFrame:
    """Actual-by-predicted counts, zero cells included."""
    g = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    grid = F.broadcast(_grid(pred.sparkSession, classes))
    return (grid.join(g, ["label", "prediction"], "left")
                .select("label", "prediction", F.coalesce("rows", F.lit(0)).alias("rows"))
                .orderBy("label", "prediction"))


def _safe_div(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def classification_report(pred: DataFrame, classes=CLASSES) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and averages.

    Undefined ratios are 0.  One global aggregation feeds all rows.
    """
    label, prediction = F.col("label"), F.col("prediction")
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(label == prediction).alias("correct")]
    for c in classes:
        aggs += [F.count_if((label == c) & (prediction == c)).alias(f"tp{c}"),
                 F.count_if(prediction == c).alias(f"pp{c}"),
                 F.count_if(label == c).alias(f"ap{c}")]
    a = pred.agg(*aggs)
    per_class = []
    for c in classes:
        p = _safe_div(F.col(f"tp{c}"), F.col(f"pp{c}"))
        r = _safe_div(F.col(f"tp{c}"), F.col(f"ap{c}"))
        f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        per_class.append((str(c), p, r, f1, F.col(f"ap{c}")))
    rows = [F.struct(F.lit(name).alias("report_row"), p.alias("precision"), r.alias("recall"),
                     f.alias("f1"), s.cast("long").alias("support"))
            for name, p, r, f, s in per_class]
    n = F.col("n")
    rows.append(F.struct(F.lit("accuracy").alias("report_row"),
                         F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         _safe_div(F.col("correct"), n).alias("f1"),
                         n.cast("long").alias("support")))
    k = float(len(per_class))
    for name, weight in (("macro avg", None), ("weighted avg", True)):
        def avg(i):
            if weight is None:
                return sum(x[i] for x in per_class) / k
            return _safe_div(sum(x[i] * x[4] for x in per_class), n)
        rows.append(F.struct(F.lit(name).alias("report_row"), avg(1).alias("precision"),
                             avg(2).alias("recall"), avg(3).alias("f1"),
                             n.cast("long").alias("support")))
    return a.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fold_macro_f1(pred: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Macro-F1 per fold over the classes occurring in its labels or predictions.

    Each prediction adds a true positive to its class when right, and a false
    negative to the actual class plus a false positive to the predicted class
    when wrong; class F1 is ``2tp / (2tp + fp + fn)``.
    """
    keys = [*by, "fold"]

    def part(cls, tp, fp, fn):
        return F.struct(cls.alias("cls"), F.lit(tp).alias("tp"), F.lit(fp).alias("fp"),
                        F.lit(fn).alias("fn"))

    label, prediction = F.col("label"), F.col("prediction")
    contrib = F.when(label == prediction, F.array(part(label, 1, 0, 0))).otherwise(
        F.array(part(label, 0, 0, 1), part(prediction, 0, 1, 0)))
    parts = pred.select(*keys, F.explode(contrib).alias("c")).select(*keys, "c.*")
    per_class = parts.groupBy(*keys, "cls").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
                                                F.sum("fn").alias("fn"))
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.when(den > 0, 2 * F.col("tp") / den).otherwise(F.lit(0.0))
    return per_class.groupBy(*keys).agg(F.avg(f1).alias("macro_f1"))


def cv_score(pred: DataFrame, model: str | None = None) -> DataFrame:
    """Per model: number of folds, mean and population standard deviation of macro-F1.

    ``pred`` either has a ``model`` column or is scored under the given name.
    """
    if "model" not in pred.columns:
        pred = pred.withColumn("model", F.lit(model))
    scores = fold_macro_f1(pred, by=("model",))
    return (scores.groupBy("model").agg(F.count(F.lit(1)).alias("folds"),
                                        F.avg("macro_f1").alias("mean_macro_f1"),
                                        F.stddev_pop("macro_f1").alias("std_macro_f1"))
                  .orderBy("model"))
