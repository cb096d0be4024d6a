"""Storage of fitted response models, with the genes they were fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortshift.operators.response_models import ResponseModel

SCHEMA = ("task string, penalty double, n bigint, intercept double, genes array<string>, weights array<double>, means array<double>, "
          "cohort_fingerprint bigint")


def gene_order(genes: DataFrame) -> list[str]:
    return [r["gene_symbol"] for r in genes.select("gene_pos", "gene_symbol").sort("gene_pos").collect()]


def save_models(spark: SparkSession, models: list[ResponseModel], genes: DataFrame, path: str, fingerprints: dict[str, int] | None = None) -> None:
    """Write one row per model to the new folder ``path``; an existing one is an error.

    fingerprints: per task a hash of the cohort the model learned from, to tell later which data that was.
    """
    order = gene_order(genes)
    rows = [(m.task, float(m.penalty), m.n, float(m.intercept), order, m.weights.tolist(), m.means.tolist(), (fingerprints or {}).get(m.task))
            for m in models]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)


def load_models(spark: SparkSession, path: str, genes: DataFrame, tasks: list[str] | None = None) -> dict[str, ResponseModel]:
    """The stored models by task.

    It is an error if there are none at ``path``, if one of ``tasks`` has none, or if a model was
    fitted on other genes or another order than those of ``genes``.
    """
    try:
        rows = spark.read.schema(SCHEMA).parquet(path).collect()  # one row per model
    except AnalysisException as error:
        raise FileNotFoundError(f"no models at {path}") from error
    missing = set(tasks or []) - {r["task"] for r in rows}
    if missing:
        raise KeyError(f"no model for {sorted(missing)} at {path}")
    order = gene_order(genes)
    for r in rows:
        if r["genes"] != order:
            raise ValueError(f"the model for {r['task']} at {path} was fitted on another gene order")
    return {r["task"]: ResponseModel(r["task"], r["penalty"], r["n"], r["intercept"], np.array(r["weights"]), np.array(r["means"])) for r in rows}
