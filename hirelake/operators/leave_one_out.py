"""Leave-one-out predictions of the balanced logistic regression, without a fit for every row.

Rows with the same features and target have the same held-out probability, so they
are grouped first.  Leaving out one row changes the fit in two ways:

* The weights of its class change.  One fit for each class takes care of that.
* Its own loss is missing.  One Newton step from the fit of its class removes it.

How far such a step can be from the exact minimiser follows from its length: no
curvature of the loss changes by more than a factor e^t if no row's log-odds move by
more than t.  Where this bound is too large, as with few rows or unusual ones, Newton
steps over all groups go on until the minimiser is reached, for a block of left-out
rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.features import FEATURE_COLUMNS

#: Largest relative error of a probability that one Newton step may leave.
TOLERANCE = 0.002
#: Left-out rows whose exact fits share a pass over the groups.
BLOCK = 500


class Fits:
    """Logistic fits that share their rows, each with its own class weights and perhaps a row left out.

    All minimise 0.5 |w|^2 + sum(weight * loss); the last coefficient is the intercept.
    """

    def __init__(self, weights: np.ndarray, start: np.ndarray, left_out: np.ndarray | None = None,
                 targets: np.ndarray | None = None):
        self.weights, self.theta, self.left_out, self.targets = weights, start.copy(), left_out, targets

    def newton_steps(self, groups: DataFrame, largest: np.ndarray, steps: int = 100) -> np.ndarray:
        """Newton steps until no log-odds move any more; returns the last curvatures.

        ``largest`` holds the largest absolute value of each feature.  Steps are shortened
        by as much as curvature can change on their way, so every one brings the fit closer.
        """
        for _ in range(steps):
            slope, curvature = self._derivatives(groups)
            step = -np.linalg.solve(curvature, slope[:, :, None])[:, :, 0]
            move = np.abs(step) @ largest
            self.theta += step * (np.log1p(move) / np.maximum(move, 1e-300))[:, None]
            if move.max() < 1e-7:
                return curvature
        raise ArithmeticError("the logistic regression did not converge")

    def _derivatives(self, groups: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        theta, weights = self.theta, self.weights
        size = theta.shape[1]
        upper = np.triu_indices(size)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(theta), size + len(upper[0])))
            for batch in batches:
                x, y, n = columns(batch)
                chance = 1 / (1 + np.exp(-(x @ theta.T)))
                weight = n[:, None] * weights[:, y].T
                total[:, :size] += (weight * (chance - y[:, None])).T @ x
                total[:, size:] += (weight * chance * (1 - chance)).T @ (x[:, upper[0]] * x[:, upper[1]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(theta)), pa.int32()), pa.array(list(total))],
                                             ["fit", "parts"])

        sums = (groups.mapInArrow(add, "fit int, parts array<double>")
                .select("fit", F.posexplode("parts").alias("i", "part"))
                .groupBy("fit", "i").agg(F.sum("part").alias("part")).toPandas())
        total = np.zeros((len(theta), size + len(upper[0])))
        total[sums["fit"], sums["i"]] = sums["part"]
        penalty = np.append(np.ones(size - 1), 0.0)
        slope, curvature = total[:, :size] + penalty * theta, np.zeros((len(theta), size, size))
        curvature[:, upper[0], upper[1]] = curvature[:, upper[1], upper[0]] = total[:, size:]
        curvature += np.diag(penalty)
        if self.left_out is not None:
            x, y = self.left_out, self.targets
            chance = 1 / (1 + np.exp(-(x * theta).sum(1)))
            weight = weights[np.arange(len(y)), y]
            slope -= (weight * (chance - y))[:, None] * x
            curvature -= (weight * chance * (1 - chance))[:, None, None] * x[:, :, None] * x[:, None, :]
        return slope, curvature


def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with a 1 for the intercept, targets and numbers of rows of a batch of groups."""
    y, n = batch.column(1).to_numpy(), batch.column(2).to_numpy()
    x = batch.column(0).flatten().to_numpy().reshape(len(y), -1)
    return np.hstack([x, np.ones((len(y), 1))]), y, n


def one_step(x: np.ndarray, y: np.ndarray, weights: np.ndarray, theta: np.ndarray, curvature: np.ndarray,
             largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Held-out log-odds after one Newton step from the fit of each row's class, and their largest error."""
    odds, error = np.zeros(len(y)), np.zeros(len(y))
    for target in (0, 1):
        own = np.flatnonzero(y == target)
        rows, weight = x[own], weights[target, target]
        before = rows @ theta[target]
        chance = 1 / (1 + np.exp(-before))
        toward = np.linalg.solve(curvature[target], rows.T).T
        reach = (toward * rows).sum(1)
        # The row's own curvature leaves with it; this is the inverse without it (Sherman and Morrison).
        left = 1 - weight * chance * (1 - chance) * reach
        length = weight * (chance - target) / left
        move = np.abs(length) * (np.abs(toward) @ largest)
        odds[own] = before + length * reach
        grown = np.expm1(np.minimum(move, 50))
        error[own] = np.where(grown < 0.5, np.abs(length * reach) * grown / np.maximum(1 - grown, 0.5), np.inf)
    return odds, error


def leave_one_out(features: DataFrame, tolerance: float = TOLERANCE, block: int = BLOCK) -> DataFrame:
    """url, target, probability and prediction of every row of a feature matrix.

    ``probability`` is that of target 1 by the balanced logistic regression fitted to all
    other rows, with a relative error of ``tolerance`` at most.
    """
    spark = features.sparkSession
    keyed = features.select("url", "target", F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("x"))
    groups = keyed.groupBy("x", "target").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    sizes = {r["target"]: r["n"] for r in groups.groupBy("target").agg(F.sum("n").alias("n")).collect()}
    counts = np.array([sizes.get(0, 0), sizes.get(1, 0)], float)
    if counts.min() < 2:
        raise ValueError(f"leave-one-out needs two rows of each target class; found {counts.astype(int).tolist()}")
    largest = groups.agg(*[F.max(F.abs(F.col("x")[i])) for i in range(len(FEATURE_COLUMNS))]).first()
    largest = np.array([*largest, 1.0])

    rest = counts - np.eye(2)  # class sizes without a row of class 0, and without one of class 1
    weights = rest.sum(1, keepdims=True) / (2 * rest)
    base = Fits(weights, np.zeros((2, len(largest))))
    curvature = base.newton_steps(groups, largest)
    theta = base.theta

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, _ = columns(batch)
            odds, error = one_step(x, y, weights, theta, curvature, largest)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(odds), pa.array(error)],
                                             ["x", "target", "odds", "error"])

    found = groups.mapInArrow(approximate, "x array<double>, target int, odds double, error double").checkpoint(eager=True)
    # Dealt into blocks by hash, so that each one is collected alone.
    unsure = found.filter(F.col("error") > tolerance)
    blocks = -(-unsure.count() // block)
    result = found.filter(F.col("error") <= tolerance).select("x", "target", "odds")
    for number in range(blocks):
        rows = unsure.filter(F.pmod(F.xxhash64("x", "target"), F.lit(blocks)) == number).select("x", "target").toPandas()
        if not len(rows):
            continue
        x, y = np.hstack([np.stack(rows["x"]), np.ones((len(rows), 1))]), rows["target"].to_numpy()
        fits = Fits(weights[y], theta[y], x, y)
        fits.newton_steps(groups, largest)
        exact = spark.createDataFrame(rows.assign(odds=(x * fits.theta).sum(1)), "x array<double>, target int, odds double")
        result = result.unionByName(exact)
    probability = 1 / (1 + F.exp(-F.col("odds")))
    return (keyed.join(result, ["x", "target"]).select("url", "target", probability.alias("probability"))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))
