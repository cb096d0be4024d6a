"""Linear response models: least squares with a penalty on the weights, from one matrix of products."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortshift.operators.moments import centered, cross_products, gene_means, matrix_of, slices, vectors


@dataclass
class ResponseModel:
    """label = intercept + weights · features, missing features taking the means."""

    task: str
    penalty: float
    n: int
    intercept: float
    weights: np.ndarray
    means: np.ndarray


def solved(task: str, products: np.ndarray, means: np.ndarray, penalty: float) -> ResponseModel:
    """The model of one cohort for a single penalty from its products (see ``cross_products``)."""
    n, total, mean_label = products[-1, -1], products[:-2, -1], products[-2, -1] / products[-1, -1]
    spread = products[:-2, :-2] - np.outer(total, total) / n + penalty * np.eye(len(total))
    weights = np.linalg.solve(spread, products[:-2, -2] - total * mean_label)
    return ResponseModel(task, penalty, round(n), mean_label - weights @ (means + total / n), weights, means)


class PenaltyPath:
    """The models of one cohort for any penalty, from a single decomposition of its products."""

    def __init__(self, task: str, products: np.ndarray, means: np.ndarray) -> None:
        self.task = task
        self.n = round(products[-1, -1])
        total = products[:-2, -1]
        self.means = means
        self.center = means + total / self.n
        self.mean_label = products[-2, -1] / self.n
        spread = products[:-2, :-2] - np.outer(total, total) / self.n
        values, axes = np.linalg.eigh(spread)
        real = values > max(values[-1], 0) * 1e-13
        self.values, self.axes = values[real], axes[:, real]
        self.along = self.axes.T @ (products[:-2, -2] - total * self.mean_label)

    def model(self, penalty: float) -> ResponseModel:
        weights = self.axes @ (self.along / (self.values + penalty))
        return ResponseModel(self.task, penalty, self.n, self.mean_label - weights @ self.center, weights, self.means)

    def left_out_error(self, cohort: DataFrame, penalties: list[float]) -> list[float]:
        """Per penalty the mean squared error of every sample under the model of all others.

        Leaving a sample out changes its error by a factor that follows from how far it
        lies from the others along the axes, so no model is fitted again.
        """
        shared = cohort.sparkSession.sparkContext.broadcast(
            (self.axes, self.values, self.along, self.center, self.means, self.mean_label, self.n))

        def errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            axes, values, along, center, means, mean_label, n = shared.value
            total = np.zeros(len(penalties))
            for batch in slices(batches):
                x = centered(matrix_of(batch.column(0)), means)
                x = (x + (means - center)) @ axes
                for k, penalty in enumerate(penalties):
                    scale = values + penalty
                    error = batch.column(1).to_numpy() - mean_label - x @ (along / scale)
                    own = 1 / n + (x**2 / scale).sum(1)
                    total[k] += ((error / (1 - own)) ** 2).sum()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(penalties)), pa.int32()), pa.array(total)], names=["k", "error"])

        found = cohort.select("features", F.col("label").cast("double")).mapInArrow(errors, "k int, error double")
        by_penalty = {r["k"]: r["error"] for r in found.groupBy("k").agg(F.sum("error").alias("error")).collect()}
        return [by_penalty[k] / self.n for k in range(len(penalties))]


def fit_cohorts(cohorts: DataFrame) -> list[PenaltyPath]:
    """Models of each task of (task, label, features); tasks whose cohort lacks a class are left out."""
    classes = cohorts.groupBy("task").agg(F.count_distinct("label").alias("n")).where("n = 2").select("task").collect()
    fit = sorted(r["task"] for r in classes)
    if not fit:
        return []
    own = cohorts.where(F.col("task").isin(fit))
    means = gene_means(own, "task")
    products = cross_products(own, "task", means, label="label")
    return [PenaltyPath(task, products.pop(task), means[task]) for task in fit]


def score_all(samples: DataFrame, models: list[ResponseModel]) -> DataFrame:
    """Replace ``features`` by ``scores``, one for each of the models in their order."""
    shared = samples.sparkSession.sparkContext.broadcast(models)
    others = [c for c in samples.columns if c != "features"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = matrix_of(batch.column("features"))
            found = np.zeros((len(x), len(shared.value)))
            for k, m in enumerate(shared.value):
                # row by row, so that a sample's score doesn't depend on the batch it is in
                found[:, k] = (np.where(np.isnan(x), m.means, x) * m.weights).sum(1) + m.intercept
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + [vectors(found)], names=[*others, "scores"])

    return samples.mapInArrow(score, samples.drop("features").withColumn("scores", F.array(F.lit(0.0))).schema)
