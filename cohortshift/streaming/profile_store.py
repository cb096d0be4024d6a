"""A persistent sample table that received profiles are merged into.

Every batch appends to the store and changes none of its files:

- ``versions/``: one small row per distinct valid row of the batch (its time,
  cohort, platform and a 128-bit fingerprint of its vector), which gives each
  sample's version count without keeping old vectors,
- ``latest/``: per sample the valid row at the batch's latest ``received_at``,
  with ``alone`` telling whether that time has no other version,
- ``quarantine/``: invalid rows with their reason, filed by batch.

So a merge costs what its batch costs, however large the store is.  Readers
reduce the batches' rows to one per sample.  Both parts are sets of which only
distinct rows and maxima count, so applying a batch twice, or the same rows in
any batch split or order, gives the same table; a late row never replaces a
version with a later ``received_at``.  ``compact_store`` copies a store that
many batches went into to a new folder, one row per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.functions.columns import domain_of, entity_of
from cohortshift.operators.profiles import PROFILE_COLUMNS, features_fingerprint, quarantined, valid_rows
from cohortshift.sources.sinks import write_table

VERSION = ["cohort", "platform", "_h1", "_h2"]


def latest_versions(rows: DataFrame, carried: str = "features") -> DataFrame:
    """Per sample the largest version at its latest time; ``alone`` if there is no other at that time.

    ``carried`` is a column that follows from the version.
    """
    t = F.col("received_at")
    ends = rows.where(t.isNotNull()).groupBy("sample_id").agg(
        F.max(F.struct(t.alias("t"), *VERSION, carried)).alias("hi"),
        F.min(F.struct((-F.unix_micros(t)).alias("t"), "alone", *VERSION)).alias("lo"))
    alone = F.col("lo.alone")
    for c in VERSION:
        alone = alone & F.col(f"hi.{c}").eqNullSafe(F.col(f"lo.{c}"))
    return ends.select("sample_id", F.col("hi.t").alias("received_at"), *[f"hi.{c}" for c in VERSION],
                       f"hi.{carried}", alone.alias("alone"))


def merge_batch(batch: DataFrame, store: str, n_features: int, batch_id: int) -> None:
    """Merge one batch of received rows into the store at ``store``."""
    write_table(quarantined(batch, n_features).withColumn("batch_id", F.lit(batch_id)),
                f"{store}/quarantine", partition_by=["batch_id"])
    fresh = valid_rows(batch.select(*PROFILE_COLUMNS), n_features).select("*", *features_fingerprint())
    write_table(fresh.select("sample_id", "received_at", *VERSION).distinct(), f"{store}/versions", mode="append")
    write_table(latest_versions(fresh.withColumn("alone", F.lit(True))), f"{store}/latest", mode="append")


def current_table(store: str, spark: SparkSession) -> DataFrame:
    """Per sample the latest valid row, unless its latest time holds two different rows."""
    return latest_versions(spark.read.parquet(f"{store}/latest")).where("alone").select(*PROFILE_COLUMNS)


def version_counts(store: str, spark: SparkSession) -> DataFrame:
    """How many distinct valid rows each sample ever had."""
    return (spark.read.parquet(f"{store}/versions").distinct()
            .groupBy("sample_id").agg(F.count(F.lit(1)).alias("versions")))


def compact_store(spark: SparkSession, store: str, into: str) -> None:
    """Copy the store's samples to the new folder ``into``, which later batches can go to.

    The old store stays as it is, with its quarantine; its owner decides when to remove it.
    """
    write_table(spark.read.parquet(f"{store}/versions").distinct(), f"{into}/versions", mode="errorifexists")
    write_table(latest_versions(spark.read.parquet(f"{store}/latest")), f"{into}/latest", mode="errorifexists")


def with_domains(current: DataFrame) -> DataFrame:
    """Rows of either domain with ``domain`` and ``entity_id``."""
    return (current.withColumn("domain", domain_of("sample_id")).where(F.col("domain").isNotNull())
            .withColumn("entity_id", entity_of("sample_id", "domain")))
