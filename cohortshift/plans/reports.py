"""Training-log report jobs and settings lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.functions.columns import run_key
from cohortshift.operators import labels, training_log
from cohortshift.operators.broadcasts import broadcast_if_small
from cohortshift.plans.tables import StudyTables
from cohortshift.session import work_path
from cohortshift.sources.sinks import write_table

RUN_KEY_PARAMS = ["pretrain_num_epochs", "latent_dim", "trade_off"]


def dedupe_training_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_log.dedupe(StudyTables(spark, tables_dir).training_log)


def best_epoch_by_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_log.best_epoch_by_loss(StudyTables(spark, tables_dir).training_log)


def best_epoch_by_auroc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_log.best_epoch_by_auroc(StudyTables(spark, tables_dir).training_log)


def compare_run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_log.compare_run_settings(StudyTables(spark, tables_dir).training_log)


def write_fold_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       mode: str = "overwrite") -> DataFrame:
    """Publish per-fold best-epoch metrics filed by task and run_key.

    A rerun overwrites only the (task, run_key) partitions it produces;
    ``mode='append'`` adds to them instead.
    """
    t = StudyTables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "fold_metrics")
    write_table(training_log.fold_metrics(t.training_log), out_dir, partition_by=["task", "run_key"],
                mode=mode, cluster=True)
    return spark.read.parquet(out_dir).select(
        "task", "run_key", "fold", "run_id", "best_epoch", "val_auroc", "val_auprc", "test_auroc",
        "test_auprc")


def task_params(settings: DataFrame, tasks: DataFrame) -> DataFrame:
    """Parameters of each task, from its own settings row or else the 'default' row."""
    own = settings.where(F.col("task") != "default")
    default = settings.where(F.col("task") == "default")
    joined = tasks.join(broadcast_if_small(own), "task", "left")
    return joined.select("task", *[F.coalesce(F.col(c), default.select(c).scalar()).alias(c)
                                   for c in RUN_KEY_PARAMS])


def attach_task_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training parameters of every lab-sheet task, falling back to the default row."""
    t = StudyTables(spark, tables_dir)
    names = sorted(set(labels.source_task_names(t.sheet).values()))
    tasks = spark.createDataFrame([(n,) for n in names], "task string")
    return task_params(t.task_settings, tasks)


def run_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings key of every task_settings row."""
    t = StudyTables(spark, tables_dir)
    return t.task_settings.select("task", run_key(RUN_KEY_PARAMS).alias("run_key"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, study tables as views under their names).

_DEDUPED = "(SELECT DISTINCT * FROM training_log)"

DISTINCT_LINES_SQL = f"SELECT * FROM {_DEDUPED}"

LOWEST_LOSS_EPOCH_SQL = f"""
WITH l AS (SELECT * FROM {_DEDUPED} WHERE phase = 'pretrain'),
f AS (SELECT * FROM l WHERE NOT isnan(loss)),
b AS (SELECT run_id, arg_min(struct_pack(loss := loss, epoch := epoch, run_key := run_key, task := task),
                              struct_pack(loss := loss, epoch := epoch)) AS s FROM f GROUP BY run_id),
e AS (SELECT run_id, count(DISTINCT epoch) AS epochs FROM l GROUP BY run_id)
SELECT b.run_id, b.s.run_key AS run_key, b.s.task AS task, b.s.epoch AS best_epoch, b.s.loss AS loss, e.epochs
FROM b JOIN e ON b.run_id = e.run_id"""

_BEST_AUROC_CTE = f"""
a AS (SELECT * FROM {_DEDUPED} WHERE phase = 'adapt'),
v AS (SELECT *, row_number() OVER (PARTITION BY run_id, fold ORDER BY auroc DESC, epoch) AS r
      FROM a WHERE split = 'val' AND auroc IS NOT NULL AND NOT isnan(auroc)),
best AS (
  SELECT v.run_id, v.fold, v.run_key, v.task, v.epoch AS best_epoch, v.auroc AS val_auroc, v.auprc AS val_auprc,
         t.auroc AS test_auroc, t.auprc AS test_auprc
  FROM v LEFT JOIN a t ON t.split = 'test' AND t.run_id = v.run_id AND t.fold = v.fold AND t.epoch = v.epoch
  WHERE v.r = 1
)"""

BEST_VALIDATION_EPOCH_SQL = f"WITH {_BEST_AUROC_CTE} SELECT * FROM best"

SETTINGS_RANKING_SQL = f"""WITH {_BEST_AUROC_CTE},
per AS (SELECT task, run_key, count(DISTINCT run_id) AS runs, avg(val_auroc) AS mean_val_auroc,
               avg(test_auroc) AS mean_test_auroc FROM best GROUP BY task, run_key)
SELECT *, (rank() OVER (PARTITION BY task ORDER BY mean_val_auroc DESC))::INT AS rank FROM per"""

LATEST_RUN_FOLD_METRICS_SQL = f"""WITH {_BEST_AUROC_CTE},
runs AS (SELECT task, run_key, run_id, max(logged_at) AS last FROM a GROUP BY ALL),
latest AS (SELECT task, run_key, arg_max(run_id, struct_pack(last := last, run_id := run_id)) AS run_id
           FROM runs GROUP BY task, run_key)
SELECT b.task, b.run_key, b.fold, b.run_id, b.best_epoch, b.val_auroc, b.val_auprc, b.test_auroc, b.test_auprc
FROM best b JOIN latest l ON b.task = l.task AND b.run_key = l.run_key AND b.run_id = l.run_id"""

SETTINGS_KEYS_SQL = """
SELECT task, 'pretrain_num_epochs_' || pretrain_num_epochs || '_latent_dim_' || latent_dim || '_trade_off_' ||
       CASE WHEN trade_off = floor(trade_off) THEN printf('%.1f', trade_off) ELSE trade_off::VARCHAR END AS run_key
FROM task_settings"""

TASK_PARAMETERS_SQL = """
WITH t AS (SELECT DISTINCT CASE WHEN lower(raw_name) = 'gemcitabine_50mpk' THEN 'gemcitabine' ELSE lower(raw_name) END
                  AS task
           FROM pdx_response UNPIVOT INCLUDE NULLS (label FOR raw_name IN (COLUMNS(* EXCLUDE (model))))),
d AS (SELECT * FROM task_settings WHERE task = 'default')
SELECT t.task, coalesce(s.pretrain_num_epochs, d.pretrain_num_epochs) AS pretrain_num_epochs,
       coalesce(s.latent_dim, d.latent_dim) AS latent_dim, coalesce(s.trade_off, d.trade_off) AS trade_off
FROM t LEFT JOIN task_settings s ON t.task = s.task AND s.task <> 'default' CROSS JOIN d"""
