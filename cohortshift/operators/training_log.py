"""Reports over the training log: deduplication, epoch selection and run comparison.

Reruns append every line a second time, so each report first keeps one copy
of each distinct line (NaN equal to NaN, NULL equal to NULL, as in grouping).
Epoch selection is a ``max`` over ``struct(metric, -epoch)``: the highest metric,
earliest epoch on ties, computed with partial aggregation instead of a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortshift.sources.tables import TRAINING_LOG_SCHEMA

LOG_COLUMNS = [f.name for f in TRAINING_LOG_SCHEMA.fields]


def dedupe(log: DataFrame) -> DataFrame:
    """One row per distinct line."""
    return log.select(*LOG_COLUMNS).dropDuplicates()


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def best_epoch_by_loss(log: DataFrame) -> DataFrame:
    """Per pretraining run: the epoch of lowest holdout loss (earliest on ties) and its loss."""
    lines = dedupe(log.where(F.col("phase") == "pretrain"))
    best = (lines.groupBy("run_id")
            .agg(F.min(F.when(_finite("loss"), F.struct("loss", "epoch", "run_key", "task"))).alias("_b"),
                 F.countDistinct("epoch").alias("epochs")))
    return best.where(F.col("_b").isNotNull()).select(
        "run_id", F.col("_b.run_key").alias("run_key"), F.col("_b.task").alias("task"),
        F.col("_b.epoch").alias("best_epoch"), F.col("_b.loss").alias("loss"), "epochs")


def best_epoch_by_auroc(log: DataFrame) -> DataFrame:
    """Per adaptation run and fold: the epoch of highest validation AUROC (earliest on ties),
    with validation and test AUROC and AUPRC from that epoch."""
    lines = dedupe(log.where(F.col("phase") == "adapt"))
    val = lines.where((F.col("split") == "val") & _finite("auroc"))
    best = (val.groupBy("run_id", "fold")
            .agg(F.max(F.struct("auroc", (-F.col("epoch")).alias("neg_epoch"), "auprc", "run_key", "task"))
                 .alias("_b"))
            .select("run_id", "fold", F.col("_b.run_key").alias("run_key"), F.col("_b.task").alias("task"),
                    (-F.col("_b.neg_epoch")).alias("best_epoch"), F.col("_b.auroc").alias("val_auroc"),
                    F.col("_b.auprc").alias("val_auprc")))
    test = (lines.where(F.col("split") == "test")
            .select("run_id", "fold", F.col("epoch").alias("best_epoch"),
                    F.col("auroc").alias("test_auroc"), F.col("auprc").alias("test_auprc")))
    return best.join(test, ["run_id", "fold", "best_epoch"], "left").select(
        "run_id", "fold", "run_key", "task", F.col("best_epoch").cast("int"), "val_auroc", "val_auprc",
        "test_auroc", "test_auprc")


def compare_run_settings(log: DataFrame) -> DataFrame:
    """Settings per task ranked by mean best-epoch validation AUROC over runs and folds."""
    best = best_epoch_by_auroc(log)
    per = best.groupBy("task", "run_key").agg(
        F.countDistinct("run_id").alias("runs"), F.avg("val_auroc").alias("mean_val_auroc"),
        F.avg("test_auroc").alias("mean_test_auroc"))
    # one window per task over its settings: as many rows as settings tried
    w = Window.partitionBy("task").orderBy(F.desc("mean_val_auroc"))
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def latest_runs(log: DataFrame) -> DataFrame:
    """Per (task, run_key) the run whose last line is latest, the larger run_id on ties."""
    runs = (dedupe(log.where(F.col("phase") == "adapt")).groupBy("task", "run_key", "run_id")
            .agg(F.max("logged_at").alias("last_logged_at")))
    return (runs.groupBy("task", "run_key")
            .agg(F.max(F.struct("last_logged_at", "run_id")).alias("_l"))
            .select("task", "run_key", F.col("_l.run_id").alias("run_id")))


def fold_metrics(log: DataFrame) -> DataFrame:
    """Per (task, run_key, fold): best-epoch metrics of the latest run of those settings."""
    best = best_epoch_by_auroc(log)
    keep = latest_runs(log)
    return best.join(keep, ["task", "run_key", "run_id"]).select(
        "task", "run_key", "fold", "run_id", "best_epoch", "val_auroc", "val_auprc", "test_auroc",
        "test_auprc")
