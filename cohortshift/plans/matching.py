"""Samples compared with each other: similar xenografts for every patient, and effects of measuring platforms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortshift.functions.columns import normalize_cohort
from cohortshift.operators import labels, profiles
from cohortshift.operators.moments import centered, gene_means, matrix_of, matrix_sums, slices, vectors
from cohortshift.plans.tables import StudyTables
from cohortshift.session import work_path
from cohortshift.sources.sinks import write_table

#: Xenografts, and patient samples, that one task compares at a time.
BLOCK = 2048


def _blocks(df: DataFrame, name: str) -> DataFrame:
    """Number each cohort's samples in blocks of about BLOCK."""
    sizes = df.groupBy("cohort").agg(F.ceil(F.count("*") / BLOCK).alias(f"{name}s"))
    return df.join(sizes, "cohort").withColumn(name, F.pmod(F.xxhash64("sample_id"), F.col(f"{name}s")).cast("int"))


def matched_xenografts(spark: SparkSession, tables_dir: str, n: int = 10, out: str | None = None) -> DataFrame:
    """The n most similar xenografts of the same cancer type for every patient sample, with what they responded to.

    Samples are compared by the cosine of their differences from their domain's gene means.  A cancer type's
    samples are divided into blocks; each pair of blocks is one matrix product that
    keeps n xenografts for each patient sample, so a large cancer type is many small tasks.
    """
    t = StudyTables(spark, tables_dir)
    path = out or work_path(spark, "matches")
    clean = profiles.clean_samples(t.profiles, t.n_features).select("sample_id", "domain", normalize_cohort("cohort").alias("cohort"), "features")
    write_table(clean, f"{path}/samples")
    samples = spark.read.parquet(f"{path}/samples")
    means = spark.sparkContext.broadcast(gene_means(samples, "domain"))

    def unit(features: pa.ChunkedArray, domain: str) -> np.ndarray:
        x = centered(matrix_of(features), means.value[domain])
        length = np.linalg.norm(x, axis=1, keepdims=True)
        return x / np.where(length > 0, length, 1)

    def compare(key: tuple, patients: pa.Table, models: pa.Table) -> pa.Table:
        ids, rows, found = [], [], []
        if patients.num_rows and models.num_rows:
            models = models.sort_by("model")
            near = np.round(unit(patients["features"], "target") @ unit(models["values"], "source").T, 6) + 0.0
            first = np.argsort(-near, axis=1, kind="stable")[:, :n]
            rows, ids = np.repeat(np.arange(len(near)), first.shape[1]), first.ravel()
            found = near[rows, ids]
        return pa.table({"sample_id": patients["sample_id"].take(pa.array(rows, pa.int64())).cast("string"),
                         "model": models["model"].take(pa.array(ids, pa.int64())).cast("string"), "similarity": pa.array(found, pa.float64())})

    patients = _blocks(samples.where("domain = 'target' and cohort is not null"), "part")
    models = _blocks(samples.where("domain = 'source' and cohort is not null"), "block")
    sizes = patients.select("cohort", "parts").distinct().join(models.select("cohort", "blocks").distinct(), "cohort")
    write_table(sizes, f"{path}/blocks")
    both = spark.read.parquet(f"{path}/blocks")
    left = patients.join(both.select("cohort", "blocks"), "cohort").select(
        "cohort", "part", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("block"), "sample_id", "features")
    right = models.join(both.select("cohort", "parts"), "cohort").select(
        F.col("cohort").alias("c"), F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))).alias("p"), F.col("block").alias("b"),
        F.col("sample_id").alias("model"), F.col("features").alias("values"))
    near = left.groupBy("cohort", "part", "block").cogroup(right.groupBy("c", "p", "b")).applyInArrow(
        compare, "sample_id string, model string, similarity double")
    order = Window.partitionBy("sample_id").orderBy(F.desc("similarity"), "model")
    best = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    responders = (labels.source_labels(t.sheet).where("label = 1").groupBy("entity_id")
                  .agg(F.sort_array(F.collect_set("task")).alias("responded_to")).withColumnRenamed("entity_id", "model"))
    return best.join(responders, "model", "left").select(
        "sample_id", "rank", "model", "similarity", F.coalesce("responded_to", F.array().cast("array<string>")).alias("responded_to"))


def platform_effects(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Per platform and gene what least squares attributes to the platform.

    counts and sums: values of each (group, platform, gene).  Values are explained as one number for their group and one
    for their platform; of equally good choices the one with the smallest squares of the platforms' numbers is taken.
    """
    per_group = np.maximum(counts.sum(1, keepdims=True), 1)
    share = counts / per_group
    # what is left of the equations once each group's own number is solved for
    left = np.einsum("gpn,pq->npq", counts, np.eye(counts.shape[1])) - np.einsum("gpn,gqn->npq", counts, share)
    right = (sums - counts * (sums.sum(1, keepdims=True) / per_group)).sum(0)
    return np.einsum("npq,qn->pn", np.linalg.pinv(left, rcond=1e-10, hermitian=True), right)


def correct_platform_effects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean profiles without what differs only between measuring platforms, written to ``out``.

    What differs between domains and cancer types stays, also where these use different platforms.
    """
    t = StudyTables(spark, tables_dir)
    path = out or work_path(spark, "platforms")
    clean = profiles.clean_samples(t.profiles, t.n_features).select(
        "sample_id", "domain", "platform", F.to_json(F.struct("domain", normalize_cohort("cohort").alias("cohort"))).alias("group"), "features")
    write_table(clean.withColumn("cell", F.concat_ws("\n", "group", "platform")), f"{path}/samples")
    samples = spark.read.parquet(f"{path}/samples")

    def totals(table: pa.Table) -> np.ndarray:
        x = matrix_of(table["features"])
        return np.stack(((~np.isnan(x)).sum(0), np.nansum(x, 0)))

    cells = {tuple(k.split("\n")): v for k, v in matrix_sums(samples.select("cell", "features"), "cell", totals).items()}
    groups, platforms = (sorted({k[i] for k in cells}) for i in (0, 1))
    table = np.zeros((2, len(groups), len(platforms), t.n_features))
    for (group, platform), found in cells.items():
        table[:, groups.index(group), platforms.index(platform)] = found
    effects = spark.sparkContext.broadcast(dict(zip(platforms, platform_effects(*table), strict=True)) if cells else {})

    def correct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = matrix_of(batch.column(3)) - np.stack([effects.value[p] for p in batch.column(2).to_pylist()])
            rows = vectors(x)
            values = pc.if_else(pc.is_nan(rows.values), pa.scalar(None, pa.float64()), rows.values)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.ListArray.from_arrays(rows.offsets, values)],
                                             names=["sample_id", "domain", "platform", "features"])

    schema = "sample_id string, domain string, platform string, features array<double>"
    write_table(samples.select("sample_id", "domain", "platform", "features").mapInArrow(correct, schema), f"{path}/profiles")
    return spark.read.parquet(f"{path}/profiles")
