"""Sinks.  Partitioned writes overwrite only the partitions present in the data
(dynamic partition overwrite), so a rerun replaces its own results and nothing
else; ``mode='append'`` adds instead.

Without clustering, every task writes one file per partition value it holds.
That is right for partition columns of few values (domain, validation reason),
where clustering would cost a shuffle of the whole output.  For many values
(task and settings keys) ``cluster=True`` first clusters rows by
the partition columns with the ``rebalance`` hint, so each value is written by
few tasks; adaptive execution splits a value that holds a large share of the
rows over several tasks and merges small ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", fmt: str = "parquet", cluster: bool = False) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        if partition_by and cluster:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode(mode).format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return path


def publish_run(df: DataFrame, path: str) -> str:
    """Write a run's whole result to a folder of its own below ``path``, then name that run the current one.

    Readers see the result before or the one after, never a mixture: a stopped run is not named, and
    a run with fewer partitions leaves none of the last one's to be read.  Earlier runs stay.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/runs/{run}")
    named = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("published_at"))
    named.write.mode("append").parquet(f"{path}/published")
    return run


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The result of the run that was published last."""
    last = spark.read.parquet(f"{path}/published").agg(F.max_by("run", F.struct("published_at", "run"))).first()[0]
    return spark.read.parquet(f"{path}/runs/{last}")
