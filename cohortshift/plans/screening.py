"""Screening jobs: single-gene response markers and per-task ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.operators import labels, metrics, profiles
from cohortshift.operators.broadcasts import broadcast_if_small
from cohortshift.operators.gene_ranks import gene_rank_sums
from cohortshift.plans.tables import CLEAN_SAMPLES_CTE, PATIENT_LABELS_CTE, SOURCE_CELLS_CTE, StudyTables

STUDY_TASKS = ["cetuximab", "paclitaxel", "gemcitabine"]


def gene_ranks(t: StudyTables, tasks: list[str]) -> DataFrame:
    """Rank sums of every gene's value as a score of response, per domain and task (see ``metrics.rank_sums``).

    Replicate samples of a patient are averaged; a source entity is one sample.  Missing values are left out.
    """
    lab = (labels.source_labels(t.sheet, tasks).select(F.lit("source").alias("domain"), "entity_id", "task", "label")
           .unionByName(labels.patient_labels(t.responses)
                        .where(F.col("task").isin(*tasks) & F.col("label").isNotNull())
                        .select(F.lit("target").alias("domain"), "entity_id", "task", "label")))
    own = lab.groupBy("domain", "entity_id").agg(F.collect_list(F.struct("task", "label")).alias("labels"))
    n = own.count()

    def vectors(domain: str) -> DataFrame:
        known = own.where(F.col("domain") == domain)
        samples = profiles.clean_samples(t.profiles, t.n_features, (domain,), entities=known).select("entity_id", "features")
        each = profiles.collapse_replicates(samples) if domain == "target" else samples
        return each.join(broadcast_if_small(known, rows=n), "entity_id").select(
            "domain", "entity_id", "labels", F.col("features").cast("array<double>").alias("features"))

    return gene_rank_sums(vectors("source").unionByName(vectors("target")), n)


def gene_response_auroc(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None) -> DataFrame:
    """Exact AUROC of every gene as a single-marker response predictor, per domain and task."""
    pairs = F.col("P") * F.col("N")
    return gene_ranks(StudyTables(spark, tables_dir), tasks or STUDY_TASKS).select(
        "domain", "task", "gene_pos", F.when(pairs > 0, F.col("ranked") / pairs).alias("auroc"), (F.col("P") + F.col("N")).cast("bigint").alias("n"))


def transferable_markers(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None) -> DataFrame:
    """Genes whose link to response in xenografts holds up in patients.

    Each gene is tested alone in both domains.  Its joint p-value is the larger one, or 1 if the
    domains disagree on the direction; q controls false discoveries over the genes of a task.
    """
    t = StudyTables(spark, tables_dir)
    tasks = tasks or STUDY_TASKS
    tests = metrics.tested(gene_ranks(t, tasks), ["domain", "task", "gene_pos"])
    own = {d: F.col("domain") == d for d in ("source", "target")}
    wide = tests.groupBy("task", "gene_pos").agg(
        *[F.max(F.when(is_d, F.col(c))).alias(f"{d}_{c}") for d, is_d in own.items() for c in ("auroc", "p")])
    every = t.genes.select("gene_pos", "gene_symbol", F.explode(F.array(*map(F.lit, tasks))).alias("task"))
    agree = (F.col("source_auroc") - 0.5) * (F.col("target_auroc") - 0.5) > 0
    both = F.when(F.col("source_p").isNotNull() & F.col("target_p").isNotNull(),
                  F.when(agree, F.greatest("source_p", "target_p")).otherwise(1.0))
    joint = every.join(wide, ["task", "gene_pos"], "left").withColumn("both_p", both)
    return metrics.adjusted_p(joint, ["task"], "both_p").select(
        "task", "gene_pos", "gene_symbol", "source_auroc", "source_p", "target_auroc", "target_p", "both_p",
        F.col("q").alias("both_q"))


def macro_auroc(spark: SparkSession, tables_dir: str, gene_pos: int = 0) -> DataFrame:
    """Mean AUROC over scorable tasks of one gene's value as the score, on the source cohorts."""
    t = StudyTables(spark, tables_dir)
    lab = labels.source_labels(t.sheet)
    src = (profiles.clean_samples(t.profiles, t.n_features, ("source",), gene_pos=gene_pos, entities=lab)
           .join(lab, "entity_id").select("task", "label", F.col("value").alias("score")))
    per_task = metrics.auroc(src.where(F.col("score").isNotNull()), ["task"], "score", "label")
    return metrics.macro_auroc(per_task).select("macro_auroc", "tasks")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, study tables as views under their names).

_AUROC_PAIRS = """
SELECT p.{g}, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auroc
FROM x p JOIN x n ON {join} AND p.label = 1 AND n.label = 0 GROUP BY ALL"""

GENE_MARKER_AUROC_SQL = f"""WITH {CLEAN_SAMPLES_CTE}, {SOURCE_CELLS_CTE}, {PATIENT_LABELS_CTE},
src AS (SELECT 'source' AS domain, s.task, c.entity_id, s.label, c.features FROM clean c
        JOIN source_cells s ON c.entity_id = s.entity_id
        WHERE c.domain = 'source' AND s.label IS NOT NULL AND s.task IN ('cetuximab', 'paclitaxel', 'gemcitabine')),
tl AS (SELECT * FROM patient_labels WHERE label IS NOT NULL AND task IN ('cetuximab', 'paclitaxel', 'gemcitabine')),
tc AS (SELECT entity_id, unnest(range(len(features))) AS pos, unnest(features)::DOUBLE AS v
       FROM clean WHERE domain = 'target' AND entity_id IN (SELECT entity_id FROM tl)),
tm AS (SELECT entity_id, pos, avg(v) AS v FROM tc GROUP BY ALL),
x AS (SELECT domain, task, pos AS gene_pos, label, v AS score FROM (
        SELECT domain, task, label, unnest(range(len(features))) AS pos, unnest(features)::DOUBLE AS v FROM src)
      WHERE v IS NOT NULL
      UNION ALL
      SELECT 'target', tl.task, tm.pos, tl.label, tm.v FROM tm JOIN tl ON tm.entity_id = tl.entity_id
      WHERE tm.v IS NOT NULL),
pairs AS ({_AUROC_PAIRS.format(g="domain, p.task, p.gene_pos",
                               join="p.domain = n.domain AND p.task = n.task AND p.gene_pos = n.gene_pos")}),
cnt AS (SELECT domain, task, gene_pos, count(*) AS n FROM x GROUP BY ALL)
SELECT cnt.domain, cnt.task, cnt.gene_pos, pairs.auroc, cnt.n FROM cnt
LEFT JOIN pairs ON cnt.domain = pairs.domain AND cnt.task = pairs.task AND cnt.gene_pos = pairs.gene_pos"""

FIRST_GENE_MACRO_AUROC_SQL = f"""WITH {CLEAN_SAMPLES_CTE}, {SOURCE_CELLS_CTE},
x AS (SELECT s.task, s.label, c.features[1]::DOUBLE AS score FROM clean c JOIN source_cells s
      ON c.entity_id = s.entity_id WHERE c.domain = 'source' AND s.label IS NOT NULL AND c.features[1] IS NOT NULL),
pairs AS ({_AUROC_PAIRS.format(g="task", join="p.task = n.task")})
SELECT avg(auroc) AS macro_auroc, count(*) AS tasks FROM pairs"""
