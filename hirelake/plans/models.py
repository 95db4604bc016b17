"""The employment-type model study as Spark jobs over the export table.

Model rows are the latest exported state of each posting with a known
employment type; the target is 0 for interns and new graduates, 1 otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import evaluation, exports, features, models
from hirelake.operators.leave_one_out import leave_one_out
from hirelake.sources.storage import new_work_dir
from hirelake.sources.tables import Tables


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    cleaned = exports.clean_exports(Tables(spark, root).posting_export)
    return features.feature_matrix(exports.latest_posting_values(cleaned, features.SOURCE_COLUMNS))


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    return models.model_rows(feature_matrix(spark, root))


def logistic_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression fitted on all model rows."""
    return models.logistic_coefficients(model_rows(spark, root))


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """The balanced 100-tree, depth-3 forest (seed 42): prediction per model row."""
    return models.random_forest(model_rows(spark, root))


def score_unlabelled_postings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the forest, then score every posting that states no employment type."""
    cleaned = exports.clean_exports(Tables(spark, root).posting_export)
    latest = exports.latest_posting_values(cleaned, features.SOURCE_COLUMNS)
    out_dir = out_dir or new_work_dir(spark, "score_unlabelled_postings")
    models.save_forest(latest, out_dir)
    return models.score_with_forest(latest.filter(F.col("employment_type").isNull()), out_dir)


def cross_val_predict(spark: SparkSession, root: str, folds: int = 5,
                      leave_one_out: bool = False) -> DataFrame:
    """Held-out predictions of both models, k folds assigned by a hash of the url."""
    return models.cross_val_predict(model_rows(spark, root), folds=folds,
                                    leave_one_out=leave_one_out)


def leave_one_out_baseline(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The logistic regression's prediction of every model row from a fit to all others.

    Every row is a fold of its own.  The number of folds and the mean and standard
    deviation of their scores are written to ``<out_dir>/scores``.
    """
    out_dir = out_dir or new_work_dir(spark, "leave_one_out_baseline")
    rows = feature_matrix(spark, root).checkpoint(eager=True)
    leave_one_out(rows).write.parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    folds = predictions.select(F.col("url").alias("fold"), F.col("target").alias("label"), "prediction")
    evaluation.cv_score(folds, "logistic").write.parquet(f"{out_dir}/scores")
    return predictions


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Twelve most important features of a 200-tree balanced forest."""
    return models.feature_importance(model_rows(spark, root))


def employment_classifier_study(spark: SparkSession, root: str, folds: int = 5,
                                out_dir: str | None = None,
                                leave_one_out: bool = False) -> DataFrame:
    """Cross-validated scores, reports, confusion matrices and importances in one table.

    Held-out predictions are written once and every report is derived from
    that table.  Output rows: ``section, model, item, metric, value``.
    """
    rows = model_rows(spark, root)
    out_dir = out_dir or new_work_dir(spark, "employment_classifier_study")
    models.cross_val_predict(rows, folds=folds, leave_one_out=leave_one_out) \
        .write.parquet(f"{out_dir}/predictions")
    pred = spark.read.parquet(f"{out_dir}/predictions")

    def long(df: DataFrame, section: str, model: str, item: str, metrics: list[str]):
        return df.select(F.lit(section).alias("section"), F.lit(model).alias("model"),
                         F.col(item).cast("string").alias("item"),
                         F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                      F.col(m).cast("double").alias("value"))
                                             for m in metrics])).alias("mv")) \
                 .select("section", "model", "item", "mv.metric", "mv.value")

    parts = [long(evaluation.cv_score(pred), "cv_score", "all", "model",
                  ["folds", "mean_macro_f1", "std_macro_f1"])
             .withColumn("model", F.col("item"))]
    for name in ("logistic", "random_forest"):
        p = pred.filter(F.col("model") == name)
        parts.append(long(evaluation.classification_report(p), "classification_report", name,
                          "report_row", ["precision", "recall", "f1", "support"]))
        cm = evaluation.confusion_matrix(p).withColumn(
            "cell", F.concat_ws("->", F.col("label").cast("string"), F.col("prediction").cast("string")))
        parts.append(long(cm, "confusion_matrix", name, "cell", ["rows"]))
    parts.append(long(models.feature_importance(rows), "feature_importance", "random_forest",
                      "feature", ["importance_rank", "importance"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
