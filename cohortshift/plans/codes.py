"""Short codes of expression profiles, profiles rebuilt or completed from other genes, and networks with given weights."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.operators import metrics, profiles
from cohortshift.operators.moments import centered, covariance, cross_products, gene_means, matrix_of, slices, vectors
from cohortshift.plans.response_models import target_cohorts
from cohortshift.plans.screening import STUDY_TASKS
from cohortshift.plans.tables import StudyTables
from cohortshift.session import work_path
from cohortshift.sources.sinks import write_table

DOMAINS = ("source", "target")


def _saved_samples(t: StudyTables, path: str) -> DataFrame:
    write_table(profiles.clean_samples(t.profiles, t.n_features).select("sample_id", "domain", "features"), path)
    return t.spark.read.parquet(path)


def leading_axes(matrix: np.ndarray, n: int, without: np.ndarray | None = None) -> np.ndarray:
    """The n orthogonal directions, as rows, in which a symmetric matrix is largest, all orthogonal to the rows of ``without``."""
    if without is not None:
        rest = np.eye(len(matrix)) - without.T @ without
        # directions outside the rest get a value below all others
        matrix = rest @ matrix @ rest - (1 + 2 * np.abs(matrix).sum(0).max()) * (without.T @ without)
    return np.linalg.eigh(matrix)[1][:, ::-1][:, :n].T


def expression_axes(spark: SparkSession, tables_dir: str, n: int = 32, out: str | None = None) -> DataFrame:
    """Directions in which expression varies in both domains, or in one more than in the other.

    Every sample's code on the shared axes, its private one on its own domain's axes and the profile that both
    codes rebuild are written to ``out``/codes.
    """
    t = StudyTables(spark, tables_dir)
    path = out or work_path(spark, "axes")
    samples = _saved_samples(t, f"{path}/samples")
    none = np.zeros(t.n_features)
    means = dict.fromkeys(DOMAINS, none) | gene_means(samples, "domain")
    products = cross_products(samples, "domain", means)
    spread = {d: covariance(products[d]) if d in products else np.diag(none) for d in DOMAINS}
    axes = {"shared": leading_axes(spread["source"] + spread["target"], n)}
    for own, other in (DOMAINS, DOMAINS[::-1]):
        axes[own] = leading_axes(spread[own] - spread[other], n, axes["shared"])
    shared = spark.sparkContext.broadcast((axes, means))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, means = shared.value
        for batch in slices(batches):
            domain = batch.column(1).to_numpy(zero_copy_only=False)
            for d in DOMAINS:
                own = batch.filter(pa.array(domain == d))
                if own.num_rows:
                    x = centered(matrix_of(own.column(2)), means[d])
                    common, private = x @ axes["shared"].T, x @ axes[d].T
                    rebuilt = means[d] + common @ axes["shared"] + private @ axes[d]
                    yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), vectors(common), vectors(private), vectors(rebuilt)],
                                                     names=["sample_id", "domain", "shared_code", "private_code", "rebuilt"])

    codes = "sample_id string, domain string, shared_code array<double>, private_code array<double>, rebuilt array<double>"
    write_table(samples.mapInArrow(encode, codes), f"{path}/codes")
    rows = [(kind, k + 1, axis.tolist(), *(float(axis @ spread[d] @ axis) for d in DOMAINS)) for kind, found in axes.items() for k, axis in enumerate(found)]
    return spark.createDataFrame(rows, "kind string, axis int, loadings array<double>, source_variance double, target_variance double")


def complete_profiles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every clean profile with its missing genes filled by what the measured ones predict, written to ``out``.

    The prediction is that of a normal distribution with the genes' covariance, each gene with a variance of
    1 of its own.  It takes equations in as many unknowns as genes are missing, or as are measured
    if these are fewer.
    """
    t = StudyTables(spark, tables_dir)
    path = out or work_path(spark, "complete")
    samples = _saved_samples(t, f"{path}/samples")
    means = dict.fromkeys(DOMAINS, np.zeros(t.n_features)) | gene_means(samples, "domain")
    products = sum(cross_products(samples, "domain", means).values())
    same = np.eye(t.n_features)
    joint = same if np.isscalar(products) else products[:-2, :-2] / products[-1, -1] + same
    shared = spark.sparkContext.broadcast((joint, np.linalg.inv(joint), means))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint, inverse, means = shared.value
        for batch in slices(batches):
            x = matrix_of(batch.column(2))
            gaps = np.isnan(x)
            for row in np.flatnonzero(gaps.any(1)).tolist():
                gone, there = np.flatnonzero(gaps[row]), np.flatnonzero(~gaps[row])
                mean = means[batch.column(1)[row].as_py()]
                known = x[row, there] - mean[there]
                if len(gone) < len(there):
                    more = -np.linalg.solve(inverse[np.ix_(gone, gone)], inverse[np.ix_(gone, there)] @ known)
                else:
                    more = joint[np.ix_(gone, there)] @ np.linalg.solve(joint[np.ix_(there, there)], known)
                x[row, gone] = mean[gone] + more
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), vectors(x), pa.array(gaps.sum(1), pa.int32())],
                                             names=["sample_id", "domain", "features", "filled"])

    write_table(samples.mapInArrow(fill, "sample_id string, domain string, features array<double>, filled int"), f"{path}/profiles")
    return spark.read.parquet(f"{path}/profiles")


def formula_weights(widths: list[int]) -> list[np.ndarray]:
    """Weights of a network's layers by a fixed rule, so that others can reproduce its outputs exactly."""
    return [(((np.arange(m)[:, None] + 3 * np.arange(n) + 100) ** 3 % 2459) - 1229) / (710 * np.sqrt(m)) for m, n in zip(widths, widths[1:], strict=False)]


def _selu(x: np.ndarray) -> np.ndarray:
    return 1.0507009873554805 * np.where(x > 0, x, 1.6732632423543772 * np.expm1(np.minimum(x, 0)))


def encode_shared(samples: DataFrame, layers: list[np.ndarray]) -> DataFrame:
    """Replace ``features`` by ``code``, the outputs of a network with these weights; missing features count as 0.

    Each layer but the last is followed by the SELU function.
    """
    weights = samples.sparkSession.sparkContext.broadcast(layers)
    others = [c for c in samples.columns if c != "features"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = np.nan_to_num(matrix_of(batch.column("features")))
            for k, layer in enumerate(weights.value):
                x = x @ layer if k == len(weights.value) - 1 else _selu(x @ layer)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + [vectors(x)], names=[*others, "code"])

    return samples.mapInArrow(encode, samples.drop("features").withColumn("code", F.array(F.lit(0.0))).schema)


def encode_shared_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all clean samples from an encoder whose weights follow a formula."""
    t = StudyTables(spark, tables_dir)
    samples = profiles.clean_samples(t.profiles, t.n_features).select("sample_id", "domain", "features")
    return encode_shared(samples, formula_weights([t.n_features, 256, 128, 32]))


def evaluate_model_fixed_weights(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Loss, AUROC and AUPRC of a classifier whose weights follow a formula; each patient's logit is written below ``out``."""
    t = StudyTables(spark, tables_dir)
    path = out or work_path(spark, "fixed-classifier")
    tasks = sorted(STUDY_TASKS)
    layers = formula_weights([t.n_features, 256, 128, 32, 32, len(tasks)])
    # no function stands between layers 3 and 4, so they are one
    coded = encode_shared(target_cohorts(t, tasks, f"{path}/patients"), [*layers[:2], layers[2] @ layers[3]])
    hidden = F.transform("code", lambda x: F.greatest(x / np.sqrt(1.00001), F.lit(0.0)))
    logits = [F.aggregate(F.zip_with(hidden, F.array(*map(F.lit, column)), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
              for column in layers[4].T.tolist()]
    own = F.element_at(F.array(*logits), F.array_position(F.array(*map(F.lit, tasks)), F.col("task")).cast("int"))
    write_table(coded.select("task", "entity_id", "label", own.alias("score")), f"{path}/logits")
    result = metrics.evaluate_scores(spark.read.parquet(f"{path}/logits"))
    return spark.createDataFrame([(k,) for k in tasks], "task string").join(result, "task", "left").select(
        "task", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"), "loss", "auroc", "auprc")
