"""Labeled cohorts: profiled entities joined to their labels.

The source cohort is xenograft models (one sample each) with a label; the target
cohort is patients, whose replicate samples are averaged, with a label.  A semi-join with
the (small) label table comes before cleaning, so the wide rows of unlabeled
entities never reach a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortshift.operators.labels import patient_labels, source_labels
from cohortshift.operators.profiles import clean_ids, clean_samples, collapse_replicates


def source_cohort(profiles: DataFrame, sheet: DataFrame, n_features: int, task: str) -> DataFrame:
    """Models with a clean profile and a label for ``task``: entity_id, task, label, features."""
    labels = source_labels(sheet, [task])
    samples = clean_samples(profiles, n_features, ("source",), entities=labels)
    return (samples.join(labels, "entity_id")
            .select("entity_id", "task", F.col("label").cast("int").alias("label"), "features"))


def target_cohort(profiles: DataFrame, responses: DataFrame, n_features: int, task: str) -> DataFrame:
    """Patients with averaged profiles and a label for ``task``.

    Returns entity_id, task, label, n_samples, features (double).
    """
    labels = (patient_labels(responses).where((F.col("task") == task.lower()) & F.col("label").isNotNull())
              .select("entity_id", "task", "label"))
    collapsed = collapse_replicates(clean_samples(profiles, n_features, ("target",), entities=labels))
    return (collapsed.join(labels, "entity_id")
            .select("entity_id", "task", "label", "n_samples", "features"))


def labeled_cohort(profiles: DataFrame, sheet: DataFrame, responses: DataFrame,
                   n_features: int) -> DataFrame:
    """(entity, task) pairs of both domains with a profile and an observed label."""
    entities = clean_ids(profiles, n_features).select("entity_id", "domain").distinct()
    src = source_labels(sheet).select("entity_id", "task", "label")
    tgt = (patient_labels(responses).where(F.col("label").isNotNull())
           .select("entity_id", "task", "label"))
    return (entities.join(src.unionByName(tgt), "entity_id")
            .select("entity_id", "task", "domain", F.col("label").cast("int").alias("label")))


def common_entities(profiles: DataFrame, sheet: DataFrame, responses: DataFrame,
                    n_features: int) -> DataFrame:
    """Entities with a clean profile and at least one observed label of any task."""
    entities = clean_ids(profiles, n_features).select("entity_id", "domain").distinct()
    cells = [F.col("`" + c.replace("`", "``") + "`").isNotNull() for c in sheet.columns if c != "model"]
    any_cell = cells[0]
    for c in cells[1:]:
        any_cell = any_cell | c
    src = sheet.where(any_cell).select(F.col("model").alias("entity_id"))
    tgt = patient_labels(responses).select("entity_id")
    return entities.join(src.unionByName(tgt), "entity_id", "left_semi")
