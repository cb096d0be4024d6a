"""Labeled cohorts from delimited sheets, as laboratories and clinics hand them over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.operators import labels, profiles
from cohortshift.operators.broadcasts import broadcast_if_small
from cohortshift.plans.screening import STUDY_TASKS
from cohortshift.sources.tables import read_feature_sheet, read_label_matrix


def cohorts_from_sheets(spark: SparkSession, features: str, source_labels: str, target_labels: str,
                        tasks: list[str] | None = None) -> DataFrame:
    """Entities of both domains with their features and an observed label, one row per task.

    features: path of a sheet with a row per sample and a column per gene; source_labels, target_labels:
    sheets with a row per entity and a column per task.  All are tab-separated with a header, ids
    first, missing cells 'NA'.  A patient's samples are averaged.  A task without a column is an error.
    """
    tasks = tasks or STUDY_TASKS
    source = labels.source_cells(read_label_matrix(spark, source_labels), tasks)
    target = labels.source_cells(read_label_matrix(spark, target_labels), tasks, str.lower)
    observed = (source.withColumn("domain", F.lit("source")).unionByName(target.withColumn("domain", F.lit("target")))
                .where(F.col("label").isNotNull()))
    entities = broadcast_if_small(observed.select("domain", "entity_id").distinct())

    def labeled(lines: DataFrame) -> DataFrame:
        return profiles.with_entity(profiles.tag_domain(lines)).join(entities, ["domain", "entity_id"], "left_semi")

    return (profiles.collapse_replicates(read_feature_sheet(spark, features, keep=labeled)).withColumn("domain", profiles.domain_of("entity_id"))
            .join(observed, ["domain", "entity_id"]).select("task", "entity_id", "domain", "label", "features"))
