"""Streaming and incremental jobs over the study tables.

Streams read a table, a file or a folder of part files, with ``readStream``, keep their progress in a checkpoint folder and can be stopped
and restarted: a restart resumes after the last committed micro-batch.
Nothing is dropped for lateness, so no watermark bounds the state; the state
kept is per key (a line key, or a sample of the store), not per raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.functions.columns import TARGET_PREFIX, entity_key
from cohortshift.operators.profiles import PROFILE_COLUMNS, feature_count, features_fingerprint, valid_rows
from cohortshift.operators.response_models import score_all
from cohortshift.plans.response_models import fit_response_models
from cohortshift.plans.tables import CLEAN_SAMPLES_CTE
from cohortshift.session import work_path
from cohortshift.sources.models import load_models
from cohortshift.sources.sinks import write_table
from cohortshift.sources.tables import (
    EXPRESSION_PROFILES_SCHEMA, TRAINING_LOG_SCHEMA, read_genes,
)
from cohortshift.streaming.profile_store import current_table, latest_versions, merge_batch, version_counts, with_domains

LINE_KEY = ["run_id", "fold", "phase", "epoch", "split"]


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(f"{tables_dir}/{name}*.parquet")


def training_monitor(log: DataFrame) -> DataFrame:
    """Per (run, fold) of adaptation lines: distinct lines, last log time, best validation
    AUROC so far and the earliest epoch reaching it."""
    lines = log.where(F.col("phase") == "adapt").dropDuplicates(LINE_KEY)
    val_ok = (F.col("split") == "val") & F.col("auroc").isNotNull() & ~F.isnan("auroc")
    agg = lines.groupBy("run_id", "fold").agg(
        F.max("task").alias("task"), F.count(F.lit(1)).alias("lines"),
        F.max("logged_at").alias("last_logged_at"),
        F.max(F.when(val_ok, F.struct("auroc", (-F.col("epoch")).alias("neg")))).alias("_b"))
    return agg.select("run_id", "fold", "task", "lines", "last_logged_at",
                      F.col("_b.auroc").alias("best_val_auroc"), (-F.col("_b.neg")).cast("int").alias("best_epoch"))


def run_training_monitor(spark: SparkSession, source_dir: str, checkpoint: str, out: str) -> DataFrame:
    """Process every available log file (resuming from ``checkpoint``) and return the monitor table."""
    stream = training_monitor(table_stream(spark, source_dir, "training_log", TRAINING_LOG_SCHEMA))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out)

    q = (stream.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_training_monitor(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                            out: str | None = None) -> DataFrame:
    base = work_path(spark, "training_monitor")
    return run_training_monitor(spark, tables_dir, checkpoint or f"{base}/checkpoint", out or f"{base}/table")


def run_profile_stream(spark: SparkSession, source_dir: str, n_features: int, checkpoint: str, store: str) -> None:
    """Merge every available profile file into the store, resuming from ``checkpoint``."""
    stream = table_stream(spark, source_dir, "expression_profiles", EXPRESSION_PROFILES_SCHEMA)
    q = (stream.writeStream.foreachBatch(lambda b, i: merge_batch(b, store, n_features, i))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_sample_profiles(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                           store: str | None = None) -> DataFrame:
    """Clean sample table maintained from the profile stream, with the version count per sample."""
    base = work_path(spark, "profile_stream")
    store = store or f"{base}/store"
    run_profile_stream(spark, tables_dir, feature_count(read_genes(spark, tables_dir)),
                       checkpoint or f"{base}/checkpoint", store)
    return with_domains(current_table(store, spark)).join(version_counts(store, spark), "sample_id").select(
        "sample_id", "domain", "entity_id", "received_at", "features", "versions")


def upsert_sample_profiles(spark: SparkSession, tables_dir: str, store: str | None = None,
                           progress: str | None = None) -> DataFrame:
    """The sample table after merging every received profile (any id prefix).

    What is new since the last run are files that ``progress`` (default: ``<store>/_progress``) doesn't
    list, so a later delivery counts whatever times its rows bear, and a stopped run resumes with the
    files it missed.  A compacted store goes on with the progress folder of the old one.
    """
    store = store or f"{work_path(spark, 'sample_store')}"
    run_profile_stream(spark, tables_dir, feature_count(read_genes(spark, tables_dir)),
                       progress or f"{store}/_progress", store)
    return current_table(store, spark).select("sample_id", "cohort", "platform", "received_at", "features")


def run_score_stream(spark: SparkSession, source_dir: str, genes: DataFrame, models: str, checkpoint: str, out: str,
                     tasks: list[str] | None = None) -> DataFrame:
    """Score every available patient sample with the models stored at ``models``, resuming from ``checkpoint``.

    Each batch appends the scores of the latest version of its samples to ``out``, so a repeated batch changes nothing.
    Returns the scores of each sample's latest version: task, sample_id, entity_id, received_at, score.
    """
    stored = load_models(spark, models, genes, tasks)
    names = F.array(*map(F.lit, stored)).cast("array<string>")
    n_features = feature_count(genes)

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = valid_rows(batch.select(*PROFILE_COLUMNS).where(F.col("sample_id").startswith(TARGET_PREFIX)), n_features)
        latest = latest_versions(fresh.select("*", *features_fingerprint()).withColumn("alone", F.lit(True)))
        write_table(score_all(latest, list(stored.values())), out, mode="append")

    stream = table_stream(spark, source_dir, "expression_profiles", EXPRESSION_PROFILES_SCHEMA)
    q = (stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    current = latest_versions(spark.read.parquet(out), "scores").where("alone")
    return (current.select("sample_id", "received_at", F.explode(F.arrays_zip(names.alias("task"), F.col("scores").alias("score"))).alias("x"))
            .select("x.task", "sample_id", entity_key("sample_id").alias("entity_id"), "received_at", "x.score"))


def stream_patient_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fit and store response models, then score all patient samples as a stream with the stored models alone."""
    base = out or work_path(spark, "patient_scores")
    fit_response_models(spark, tables_dir, base)
    return run_score_stream(spark, tables_dir, read_genes(spark, tables_dir), f"{base}/models", f"{base}/checkpoint", f"{base}/scores")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, study tables as views under their names) for the final
# state of each job once every file has been processed.

TRAINING_MONITOR_SQL = """
WITH l AS (SELECT DISTINCT * FROM training_log WHERE phase = 'adapt'),
v AS (SELECT run_id, fold, max(auroc) AS b FROM l
      WHERE split = 'val' AND auroc IS NOT NULL AND NOT isnan(auroc) GROUP BY ALL)
SELECT l.run_id, l.fold, max(l.task) AS task, count(*) AS lines, max(l.logged_at) AS last_logged_at,
       any_value(v.b) AS best_val_auroc,
       min(CASE WHEN l.split = 'val' AND l.auroc = v.b THEN l.epoch END)::INT AS best_epoch
FROM l LEFT JOIN v ON l.run_id = v.run_id AND l.fold IS NOT DISTINCT FROM v.fold
GROUP BY l.run_id, l.fold"""

STREAMED_SAMPLES_SQL = f"""WITH {CLEAN_SAMPLES_CTE},
versions AS (SELECT sample_id, count(*) AS versions FROM (SELECT DISTINCT * FROM valid) GROUP BY sample_id)
SELECT c.sample_id, c.domain, c.entity_id, c.received_at, c.features, v.versions
FROM clean c JOIN versions v ON c.sample_id = v.sample_id"""

UPSERTED_SAMPLES_SQL = f"""WITH {CLEAN_SAMPLES_CTE}
SELECT sample_id, cohort, platform, received_at, features FROM clean_all"""
