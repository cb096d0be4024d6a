"""Split jobs: holdouts, folds, fold layouts, batches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.operators import labels, profiles, splits
from cohortshift.plans.tables import StudyTables

STUDY_TASKS = ["cetuximab", "paclitaxel", "gemcitabine"]


def _clean(t: StudyTables, domains=("source", "target")) -> DataFrame:
    # splits need only which samples are kept, not their vectors
    return profiles.clean_ids(t.profiles, t.n_features, domains)


def holdout_split(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 2025) -> DataFrame:
    """Exactly ceil(fraction n) clean source samples held out for pretraining validation."""
    t = StudyTables(spark, tables_dir)
    s = _clean(t, ("source",)).select("sample_id")
    return splits.holdout_split(s, "sample_id", fraction, seed).select("sample_id", "split")


def matched_holdout_split(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                          seed: int = 2025) -> DataFrame:
    """Holdouts of both domains, the target at the fraction realized on the source."""
    t = StudyTables(spark, tables_dir)
    s = _clean(t).select("sample_id", "domain")
    return splits.matched_holdout_split(s, "sample_id", "domain", fraction, seed).select(
        "sample_id", "domain", "split")


def source_models(t: StudyTables, task: str | list[str]) -> DataFrame:
    """Labeled source cohort without the vectors: entity_id, label (and task for several)."""
    tasks = [task] if isinstance(task, str) else task
    ids = _clean(t, ("source",)).select("entity_id")
    out = ids.join(labels.source_labels(t.sheet, tasks), "entity_id")
    return out.select("entity_id", "label") if isinstance(task, str) else out.select("task", "entity_id", "label")


def target_patients(t: StudyTables, task: str | list[str]) -> DataFrame:
    """Labeled target cohort without the vectors: entity_id, label (and task for several)."""
    tasks = [task] if isinstance(task, str) else task
    ids = _clean(t, ("target",)).select("entity_id").distinct()
    lab = (labels.patient_labels(t.responses)
           .where(F.col("task").isin(*tasks) & F.col("label").isNotNull()).select("task", "entity_id", "label"))
    out = ids.join(lab, "entity_id")
    return out.select("entity_id", "label") if isinstance(task, str) else out.select("task", "entity_id", "label")


def stratified_kfold(spark: SparkSession, tables_dir: str, task: str = "cetuximab", k: int = 5,
                     seed: int = 2025) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return splits.stratified_kfold(source_models(t, task), "entity_id", "label", k, seed).select(
        "entity_id", "label", "fold")


def expand_folds(spark: SparkSession, tables_dir: str, task: str = "cetuximab", k: int = 5,
                 seed: int = 2025) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    folds = splits.stratified_kfold(source_models(t, task), "entity_id", "label", k, seed)
    return splits.expand_folds(folds, target_patients(t, task), k)


def cohort_counts(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None, k: int = 5,
                  seed: int = 2025) -> DataFrame:
    """Train, validation and test sizes and positives per task and fold, all tasks in one plan.

    Tasks of which no class has k xenografts are left out.
    """
    t = StudyTables(spark, tables_dir)
    tasks = tasks or STUDY_TASKS
    models = splits.large_enough(source_models(t, tasks), ["task"], k=k)
    folds = splits.stratified_kfold(models, "entity_id", "label", k, seed, group_cols=["task"])
    patients = target_patients(t, tasks).join(folds.select("task").distinct(), "task", "left_semi")
    layout = splits.expand_folds(folds, patients, k, group_cols=["task"])
    return (layout.groupBy("task", "fold", "split")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives")))


def assign_batches(spark: SparkSession, tables_dir: str, size: int = 32, epochs: int = 3, seed: int = 2025,
                   drop_last: bool = True) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    s = _clean(t, ("source",)).select("sample_id")
    return splits.assign_batches(s, "sample_id", size, epochs, seed, drop_last).select(
        F.col("epoch").cast("int"), "sample_id", "batch_id")


def pair_domain_batches(spark: SparkSession, tables_dir: str, size: int = 32, epochs: int = 2,
                        seed: int = 2025) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    src = _clean(t, ("source",)).select("sample_id")
    tgt = _clean(t, ("target",)).select("sample_id")
    return splits.pair_domain_batches(src, tgt, "sample_id", size, epochs, seed).select(
        F.col("epoch").cast("int"), F.col("step").cast("bigint"), "domain", "sample_id")


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 2025,
                domain: str = "target") -> DataFrame:
    t = StudyTables(spark, tables_dir)
    s = _clean(t, (domain,)).select("sample_id")
    return splits.sample_rows(s, n, "sample_id", seed).select("sample_id")

