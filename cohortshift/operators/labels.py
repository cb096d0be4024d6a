"""Response labels of both domains, in long form.

Source labels come from the wide xenograft sheet (one column per treatment).
The sheet is turned long with ``unpivot`` after picking the treatment columns,
so column pruning reaches the scan.  A cell on which a model's rows disagree
becomes NULL.

Target labels come from clinical assessments: the latest evaluable assessment of
a (patient, task) pair wins.  "Latest" and "do the latest ones agree" are both
read off ``max(struct(time, label))`` and ``max(struct(time, -label))``, which
aggregate partially on the map side, so one patient with many assessments never
meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortshift.functions.columns import (
    canonical_source_task, canonical_target_task, response_label,
)
from cohortshift.sources.tables import LABEL_SHEET_ID


def _quoted(name: str) -> str:
    """A column reference that takes the name literally (dots, quotes and all)."""
    return "`" + name.replace("`", "``") + "`"


def treatment_columns(sheet: DataFrame) -> list[str]:
    return [c for c in sheet.columns if c != LABEL_SHEET_ID]


def source_task_names(sheet: DataFrame, task_of: Callable[[str], str] = canonical_source_task) -> dict[str, str]:
    """Task name of every treatment column of the sheet (header metadata, not data)."""
    return {c: task_of(c) for c in treatment_columns(sheet)}


def _columns_for(names: dict[str, str], tasks: list[str] | None) -> list[str]:
    if tasks is None:
        return list(names)
    wanted = [t.lower() for t in tasks]
    known = set(names.values())
    unknown = [t for t in wanted if t not in known]
    if unknown:
        raise ValueError(f"unknown tasks {unknown}; the sheet has {sorted(known)}")
    return [c for c, t in names.items() if t in wanted]


def source_cells(sheet: DataFrame, tasks: list[str] | None = None,
                 task_of: Callable[[str], str] = canonical_source_task) -> DataFrame:
    """One row per (model, task) of the sheet; ``label`` NULL when missing or disagreeing.

    ``task_of`` turns a column's name into its task's.
    """
    names = source_task_names(sheet, task_of)
    cols = _columns_for(names, tasks)
    long = (sheet.select(F.col(LABEL_SHEET_ID).alias("entity_id"),
                         *[F.col(_quoted(c)).cast("int").alias(names[c]) for c in cols])
            .unpivot(["entity_id"], [F.col(_quoted(names[c])) for c in cols], "task", "label"))
    return (long.groupBy("entity_id", "task")
            .agg(F.min("label").alias("_lo"), F.max("label").alias("_hi"))
            .select("entity_id", "task",
                    F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("label")))


def source_labels(sheet: DataFrame, tasks: list[str] | None = None) -> DataFrame:
    """The long source label table: observed, agreeing cells only."""
    return source_cells(sheet, tasks).where(F.col("label").isNotNull())


def select_tasks(sheet: DataFrame, tasks: list[str]) -> DataFrame:
    """Every model of the sheet with each requested task; an unknown task is an error."""
    return source_cells(sheet, tasks)


def drop_unlabeled(sheet: DataFrame, tasks: list[str]) -> DataFrame:
    """Models with at least one observed label among ``tasks``, with how many they have."""
    return (source_cells(sheet, tasks).groupBy("entity_id")
            .agg(F.count("label").cast("int").alias("observed"))
            .where(F.col("observed") > 0))


def _kept_cells(sheet: DataFrame, tasks: list[str]) -> DataFrame:
    cells = source_cells(sheet, tasks)
    keep = drop_unlabeled(sheet, tasks).select("entity_id")
    return cells.join(keep, "entity_id", "left_semi")


def label_mask(sheet: DataFrame, tasks: list[str]) -> DataFrame:
    """1 where a kept model's label is observed, else 0."""
    return _kept_cells(sheet, tasks).select(
        "entity_id", "task", F.col("label").isNotNull().cast("int").alias("mask"))


def fill_missing_labels(sheet: DataFrame, tasks: list[str], value: int = -1,
                        keep_missing: bool = False) -> DataFrame:
    """Kept models' labels with missing cells set to ``value`` (or left NULL)."""
    label = F.col("label") if keep_missing else F.coalesce("label", F.lit(value))
    return _kept_cells(sheet, tasks).select("entity_id", "task", label.cast("int").alias("label"))


def evaluable_tasks(sheet: DataFrame) -> DataFrame:
    """Responders and non-responders per task; a task is scored only with both."""
    return (source_cells(sheet).groupBy("task")
            .agg(F.count_if(F.col("label") == 1).alias("positives"),
                 F.count_if(F.col("label") == 0).alias("negatives"))
            .withColumn("evaluable", (F.col("positives") > 0) & (F.col("negatives") > 0)))


def patient_labels(responses: DataFrame, scheme: str = "RECIST") -> DataFrame:
    """One label per (patient, task) from the latest evaluable assessment.

    Exact repeated rows count once.  If the latest assessments disagree the
    label is NULL (the pair is still reported).
    """
    rows = (responses.dropDuplicates()
            .select(F.col("patient_id").alias("entity_id"),
                    canonical_target_task("drug_name").alias("task"),
                    "assessed_at", response_label("response", scheme).alias("label"))
            .where(F.col("label").isNotNull()))
    agg = (rows.groupBy("entity_id", "task")
           .agg(F.max(F.struct("assessed_at", "label")).alias("_hi"),
                F.max(F.struct("assessed_at", (-F.col("label")).alias("neg"))).alias("_lo"),
                F.count(F.lit(1)).alias("assessments")))
    agree = F.col("_hi.label") == -F.col("_lo.neg")
    return agg.select("entity_id", "task",
                      F.when(agree, F.col("_hi.label")).cast("int").alias("label"),
                      F.col("_hi.assessed_at").alias("assessed_at"), "assessments")


def binarize_response(responses: DataFrame, scheme: str = "RECIST") -> DataFrame:
    """Label of every distinct stored response value under ``scheme``."""
    return (responses.where(F.col("response").isNotNull()).select("response").distinct()
            .withColumn("label", response_label("response", scheme)))


def canonical_tasks(sheet: DataFrame, responses: DataFrame) -> DataFrame:
    """Raw treatment names of both domains and the task each one means."""
    spark = sheet.sparkSession
    src = spark.createDataFrame([(c, t) for c, t in source_task_names(sheet).items()],
                                "raw_name string, task string")
    tgt = (responses.select(F.col("drug_name").alias("raw_name")).distinct()
           .withColumn("task", canonical_target_task("raw_name")))
    return (src.select(F.lit("source").alias("domain"), "raw_name", "task")
            .unionByName(tgt.select(F.lit("target").alias("domain"), "raw_name", "task")))


def label_agreement(sheet: DataFrame, responses: DataFrame) -> DataFrame:
    """Responder rate per task in each domain."""
    src = source_labels(sheet).groupBy("task").agg(
        F.count(F.lit(1)).alias("source_n"), F.avg("label").alias("source_rate"))
    tgt = (patient_labels(responses).where(F.col("label").isNotNull()).groupBy("task")
           .agg(F.count(F.lit(1)).alias("target_n"), F.avg("label").alias("target_rate")))
    out = src.join(tgt, "task", "full")
    return out.select("task", F.coalesce("source_n", F.lit(0)).cast("bigint").alias("source_n"),
                      "source_rate", F.coalesce("target_n", F.lit(0)).cast("bigint").alias("target_n"),
                      "target_rate")

