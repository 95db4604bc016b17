"""Employment-type classifiers on MLlib: fits, held-out predictions, importances.

Every fit is a distributed MLlib job over the feature table; only the fitted
model (a handful of coefficients or trees) returns to the driver.  The
feature table is checkpointed once so repeated fits do not re-run the
cleaning and feature plan.

Class weights are balanced, ``n / (classes * class_rows)``, and are refitted
on each training fold, so a held-out row never influences its own model.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import (LogisticRegression, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.features import (FEATURE_COLUMNS, binary_target, code_tables, coded_features,
                                         feature_matrix, with_class_weights)
from hirelake.operators.load import number_rows
from hirelake.sources.storage import shared_root

# Display names of the features in importance reports.
FEATURE_DISPLAY_NAMES = {
    "skill_count": "요구 스킬 수", "size_ord": "기업 규모", "category_code": "직무 카테고리",
    "city_code": "근무 지역", "skill_python": "Python", "skill_sql": "SQL",
    "skill_data_analysis": "데이터 분석", "skill_statistics": "통계", "skill_deep_learning": "딥러닝",
    "skill_r": "R", "skill_ml": "ML", "skill_machine_learning": "머신러닝", "skill_excel": "Excel",
    "skill_tableau": "Tableau",
}
LABEL = "target"
WEIGHT = "class_weight"
#: Model rows in one partition.  The number of partitions follows from that of the rows alone.
PARTITION_ROWS = 20_000


def model_rows(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Feature vector, label and balanced weight per row, checkpointed for repeated fits.

    Rows are dealt by url over as many partitions as their number calls for, and sorted
    there: a forest draws its samples by partition, so a seed then gives the same trees
    however the input was partitioned.
    """
    cols = cols or FEATURE_COLUMNS
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(
        features.select("url", *[F.col(c).cast("double").alias(c) for c in cols], LABEL))
    shared_root(features.sparkSession)
    rows = with_class_weights(assembled, LABEL, WEIGHT).checkpoint(eager=True)
    partitions = max(1, -(-rows.count() // PARTITION_ROWS))
    return rows.repartition(partitions, "url").sortWithinPartitions("url").checkpoint(eager=True)


def require_two_classes(rows: DataFrame) -> int:
    """Row count of a training set; raises when it has fewer than two classes."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.count_distinct(LABEL).alias("k")).first()
    if stats["k"] < 2:
        raise ValueError(f"need both target classes to fit a classifier; found {stats['k']}")
    return stats["n"]


def logistic_estimator(n_rows: int, max_iter: int = 1000, tol: float = 1e-12) -> LogisticRegression:
    """L2 logistic regression equal to minimising 0.5|w|^2 + C sum(s * loss) with C = 1.

    MLlib minimises mean weighted loss + regParam/2 |w|^2; balanced weights
    sum to n, so regParam = 1 / n gives the same minimiser.  Features stay
    unscaled and the intercept is not penalised.
    """
    return LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                              regParam=1.0 / n_rows, elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=max_iter,
                              tol=tol, family="binomial")


def forest_estimator(trees: int = 100, depth: int = 3, seed: int = 42,
                     n_features: int = len(FEATURE_COLUMNS)) -> RandomForestClassifier:
    """Balanced random forest; each split considers floor(sqrt(features)) candidates."""
    per_split = max(1, int(n_features ** 0.5))
    return RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                                  numTrees=trees, maxDepth=depth, seed=seed,
                                  featureSubsetStrategy=str(per_split), bootstrap=True)


def logistic_coefficients(rows: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Fit the balanced logistic regression on all rows; one row per term."""
    cols = cols or FEATURE_COLUMNS
    n = require_two_classes(rows)
    model = logistic_estimator(n).fit(rows)
    terms = list(zip(cols, model.coefficients.toArray().tolist()))
    terms.append(("(intercept)", float(model.intercept)))
    return rows.sparkSession.createDataFrame(terms, "term string, coefficient double")


def _predict(model, rows: DataFrame, name: str) -> DataFrame:
    out = model.transform(rows)
    return out.select("url", F.lit(name).alias("model"), F.col(LABEL).cast("int").alias("label"),
                      F.col("prediction").cast("int").alias("prediction"),
                      vector_to_array("probability")[1].alias("probability"))


def random_forest(rows: DataFrame, trees: int = 100, depth: int = 3, seed: int = 42) -> DataFrame:
    """Fit the balanced forest on all rows; its prediction and class-1 probability per row."""
    require_two_classes(rows)
    model = forest_estimator(trees, depth, seed).fit(rows)
    return _predict(model, rows, "random_forest")


def save_forest(latest: DataFrame, path: str) -> None:
    """Fit the balanced forest on the labelled postings; save it with its category and city codes."""
    rows = model_rows(feature_matrix(latest))
    require_two_classes(rows)
    forest_estimator().fit(rows).write().save(f"{path}/model")
    for name, codes in zip(("categories", "cities"), code_tables(binary_target(latest))):
        codes.write.parquet(f"{path}/{name}")


def score_with_forest(postings: DataFrame, path: str) -> DataFrame:
    """url, probability of target 1 and prediction of every posting, by the forest saved in ``path``."""
    spark = postings.sparkSession
    model = RandomForestClassificationModel.load(f"{path}/model")
    codes = (spark.read.parquet(f"{path}/categories"), spark.read.parquet(f"{path}/cities"))
    rows = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(coded_features(postings, codes))
    scored = model.transform(rows).select("url", vector_to_array("probability")[1].alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def fold_of(url_col: str, folds: int):
    """Stable fold number from the row key, independent of partitioning and order."""
    return F.pmod(F.xxhash64(url_col), F.lit(folds)).cast("int")


def leave_one_out_folds(rows: DataFrame) -> tuple[DataFrame, int]:
    """Each row its own fold, numbered 0.. in url order; returns the rows and the fold count."""
    numbered = number_rows(rows, ["url"], F.lit(-1).cast("long"), "fold")
    numbered = numbered.withColumn("fold", F.col("fold").cast("int"))
    return numbered, numbered.count()


def cross_val_predict(rows: DataFrame, folds: int = 5, models=("logistic", "random_forest"),
                      trees: int = 100, parallelism: int = 4,
                      leave_one_out: bool = False) -> DataFrame:
    """One held-out prediction per row and model, each from a fit that never saw the row.

    Folds are assigned by a hash of the url; ``leave_one_out`` makes every
    row its own fold instead (one fit per row and model, for small studies).
    The fold-by-model fits are independent Spark jobs; up to ``parallelism``
    of them are submitted at once from a thread pool, as MLlib's own
    cross-validator does, so small fits share the cluster instead of queuing.
    """
    if leave_one_out:
        rows, folds = leave_one_out_folds(rows)
    else:
        rows = rows.withColumn("fold", fold_of("url", folds))

    # Rows by fold and class, counted once: what a training set holds is all less its fold.
    sizes = {(r["fold"], r[LABEL]): r["count"] for r in rows.groupBy("fold", LABEL).count().collect()}
    whole = Counter()
    for (_, label), size in sizes.items():
        whole[label] += size

    def fit_one(task):
        k, name = task
        test = rows.filter(F.col("fold") == k)
        held = {label: size - sizes.get((k, label), 0) for label, size in whole.items()}
        held = {label: size for label, size in held.items() if size}
        if len(held) < 2:
            raise ValueError(f"need both target classes to fit a classifier; found {len(held)}")
        n = sum(held.values())
        weight = F.element_at(F.create_map(*[F.lit(x) for label, size in held.items()
                                             for x in (label, n / (len(held) * size))]), F.col(LABEL))
        train = rows.filter(F.col("fold") != k).withColumn(WEIGHT, weight)
        est = (logistic_estimator(n, max_iter=200, tol=1e-8) if name == "logistic"
               else forest_estimator(trees))
        return _predict(est.fit(train), test, name).withColumn("fold", F.lit(k))

    tasks = [(k, name) for k in range(folds) for name in models]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(fit_one, tasks))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("url", "model", "fold", "label", "prediction", "probability")


def feature_importance(rows: DataFrame, trees: int = 200, k: int = 12,
                       cols: list[str] | None = None) -> DataFrame:
    """Top-k Gini importances of a balanced forest fitted on all rows.

    ``above_median`` flags features whose importance exceeds the median of
    the k shown.
    """
    cols = cols or FEATURE_COLUMNS
    require_two_classes(rows)
    model = forest_estimator(trees).fit(rows)
    imp = model.featureImportances.toArray().tolist()
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(c, FEATURE_DISPLAY_NAMES.get(c, c), float(v)) for c, v in zip(cols, imp)],
        "feature string, display_name string, importance double")
    order = Window.orderBy(F.desc("importance"), "feature")
    top = table.withColumn("importance_rank", F.row_number().over(order)) \
               .filter(F.col("importance_rank") <= k)
    median = F.percentile("importance", 0.5).over(Window.partitionBy())
    return (top.withColumn("above_median", F.col("importance") > median)
               .select("importance_rank", "feature", "display_name", "importance", "above_median")
               .orderBy("importance_rank"))
