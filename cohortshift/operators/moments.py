"""Sums of gene-by-gene matrices over all samples, for methods of linear algebra.

Every task multiplies its samples' vectors with NumPy and hands on one matrix for each
group, whose rows Spark then adds up.  What reaches the driver is as large as the
gene index squared, however many samples there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Samples whose vectors are held as numbers at a time; a batch that Spark hands over has up to 10,000.
SLICE = 1024


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``rows`` rows, so that work on their vectors needs the same memory for any input."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def matrix_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles; missing elements are NaN."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def vectors(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists of doubles."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def centered(values: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Differences from the means; missing elements take the mean."""
    out = values - means
    out[np.isnan(out)] = 0.0
    return out


def matrix_sums(df: DataFrame, key: str, of: Callable[[pa.Table], np.ndarray]) -> dict[str, np.ndarray]:
    """For each value of ``key`` the sum of the matrices that ``of`` makes of its rows, which come in batches."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            table = pa.Table.from_batches([batch])
            for k in pc.unique(table[key]).to_pylist():
                found = of(table.filter(pc.equal(table[key], k)))
                if k in totals:
                    totals[k] += found
                else:
                    totals[k] = found
        for k, total in totals.items():
            for low in range(0, len(total), 256):
                rows = total[low:low + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k] * len(rows), pa.string()), pa.array(np.arange(low, low + len(rows)), pa.int32()), vectors(rows)],
                    names=["key", "i", "row"])

    parts = df.mapInArrow(partial, "key string, i int, row array<double>")
    summed = parts.groupBy("key", "i").agg(Summarizer.sum(array_to_vector("row")).alias("row"))
    rows = summed.select("key", "i", vector_to_array("row").alias("row")).toArrow()
    out = {}
    for k in pc.unique(rows["key"]).to_pylist():
        own = rows.filter(pc.equal(rows["key"], k)).sort_by("i")
        out[k] = matrix_of(own["row"])
    return out


def value_counts(df: DataFrame, key: str, vector: str = "features") -> dict[str, np.ndarray]:
    """Per value of ``key`` how many samples have a value of each gene."""
    found = matrix_sums(df.select(key, vector), key, lambda table: (~np.isnan(matrix_of(table[vector]))).sum(0, np.float64)[None])
    return {k: total[0] for k, total in found.items()}


def gene_means(df: DataFrame, key: str, vector: str = "features") -> dict[str, np.ndarray]:
    """Per value of ``key`` the genes' means over the samples that have a value, 0 if none has."""

    def sums(table: pa.Table) -> np.ndarray:
        values = matrix_of(table[vector])
        return np.stack((np.nansum(values, 0), (~np.isnan(values)).sum(0)))

    return {k: total / np.maximum(count, 1) for k, (total, count) in matrix_sums(df.select(key, vector), key, sums).items()}


def cross_products(df: DataFrame, key: str, means: dict[str, np.ndarray], vector: str = "features", label: str | None = None) -> dict[str, np.ndarray]:
    """Per value of ``key`` the products, summed over its samples, of all columns with each other.

    The columns are the centered genes, then the label (0 without one), then 1.
    """

    def products(table: pa.Table) -> np.ndarray:
        values = centered(matrix_of(table[vector]), means[table[key][0].as_py()])
        other = np.ones((len(values), 2))
        other[:, 0] = table[label].to_numpy() if label else 0
        values = np.hstack((values, other))
        return values.T @ values

    return matrix_sums(df.select(key, vector, *([label] if label else [])), key, products)


def covariance(products: np.ndarray) -> np.ndarray:
    """Population covariance of the genes from their cross products."""
    n, total = products[-1, -1], products[:-2, -1]
    return products[:-2, :-2] / n - np.outer(total, total) / n**2


def scores(df: DataFrame, weights: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]], key: str = "task", vector: str = "features") -> DataFrame:
    """Add ``scores``: intercepts + weights · vector, one for each of the key's models, missing elements taking given means.

    weights[key] is (intercepts, weights with a row per model, means); rows of other keys are left out.
    """
    names = [c for c in df.columns if c != vector]
    shared = df.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = pa.Table.from_batches([batch])
            for k in pc.unique(table[key]).to_pylist():
                if k in shared.value:
                    intercepts, rows, means = shared.value[k]
                    own = table.filter(pc.equal(table[key], k))
                    found = centered(matrix_of(own[vector]), means) @ rows.T + (intercepts + rows @ means)
                    yield from own.select(names).append_column("scores", vectors(found)).combine_chunks().to_batches()

    schema = df.drop(vector).withColumn("scores", F.array(F.lit(0.0))).schema
    return df.select(*names, vector).mapInArrow(score, schema)
