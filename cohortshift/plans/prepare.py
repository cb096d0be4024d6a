"""Cohort preparation jobs: cleaning, labels and labeled cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.functions.columns import entity_key
from cohortshift.operators import cohorts, labels, profiles
from cohortshift.plans.tables import (
    CLEAN_SAMPLES_CTE, PATIENT_LABELS_CTE, SOURCE_CELLS_CTE, StudyTables,
)
from cohortshift.session import work_path
from cohortshift.sources.sinks import write_table

STUDY_TASKS = ["cetuximab", "paclitaxel", "gemcitabine"]


def ingest_expression_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate received profiles, quarantine the unusable rows with a reason, and
    write the clean sample table (latest valid version per sample)."""
    t = StudyTables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "clean_samples")
    write_table(profiles.quarantined(t.profiles, t.n_features), f"{out_dir}/quarantine",
                partition_by=["reason"])
    write_table(profiles.ingest_profiles(t.profiles, t.n_features), f"{out_dir}/samples",
                partition_by=["domain"])
    return spark.read.parquet(f"{out_dir}/samples").select(
        "sample_id", "domain", "entity_id", "cohort", "platform", "received_at", "features")


def validate_expression_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count received rows by validation outcome; the quarantined rows are written with their reason."""
    t = StudyTables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "quarantine")
    write_table(profiles.quarantined(t.profiles, t.n_features), out_dir, partition_by=["reason"])
    return profiles.validation_summary(t.profiles, t.n_features)


def tag_domain(spark: SparkSession, tables_dir: str, source_prefix: str = "X-",
               target_prefix: str = "TCGA-") -> DataFrame:
    """Every received row of either domain, repeats kept, with its domain."""
    t = StudyTables(spark, tables_dir)
    return profiles.tag_domain(t.profiles.select("sample_id", "received_at"),
                               source_prefix, target_prefix).select("sample_id", "received_at", "domain")


def entity_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient id of every distinct patient sample id."""
    t = StudyTables(spark, tables_dir)
    return (t.profiles.where(F.col("sample_id").startswith("TCGA-")).select("sample_id").distinct()
            .withColumn("entity_id", entity_key("sample_id")))


def cohort_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size a study before training: samples, entities and replicated entities per domain and cohort."""
    t = StudyTables(spark, tables_dir)
    return profiles.cohort_census(profiles.clean_ids(t.profiles, t.n_features))


def collapse_replicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One averaged profile per patient."""
    t = StudyTables(spark, tables_dir)
    return profiles.collapse_replicates(profiles.clean_samples(t.profiles, t.n_features, ("target",)))


def stack_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean samples of both domains with the adversary's domain label."""
    t = StudyTables(spark, tables_dir)
    return profiles.stack_domains(profiles.clean_ids(t.profiles, t.n_features))


def approx_patients_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients per cohort over all received rows."""
    t = StudyTables(spark, tables_dir)
    return profiles.approx_patients_by_cohort(t.profiles)


def ingest_source_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the wide xenograft sheet into the long label table and write it."""
    t = StudyTables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "source_labels")
    write_table(labels.source_labels(t.sheet), out_dir)
    return spark.read.parquet(out_dir).select("entity_id", "task", "label")


def ingest_patient_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One label per patient and drug from the latest evaluable assessment, written as a table."""
    t = StudyTables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "patient_labels")
    write_table(labels.patient_labels(t.responses), out_dir)
    return spark.read.parquet(out_dir).select("entity_id", "task", "label", "assessed_at", "assessments")


def binarize_response(spark: SparkSession, tables_dir: str, scheme: str = "RECIST") -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return labels.binarize_response(t.responses, scheme)


def canonical_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return labels.canonical_tasks(t.sheet, t.responses)


def select_tasks(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return labels.select_tasks(t.sheet, tasks or STUDY_TASKS)


def drop_unlabeled(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return labels.drop_unlabeled(t.sheet, tasks or STUDY_TASKS)


def label_mask(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return labels.label_mask(t.sheet, tasks or STUDY_TASKS)


def fill_missing_labels(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None,
                        value: int = -1, keep_missing: bool = False) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return labels.fill_missing_labels(t.sheet, tasks or STUDY_TASKS, value, keep_missing)


def evaluable_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return labels.evaluable_tasks(t.sheet)


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return labels.label_agreement(t.sheet, t.responses)


def build_source_cohort(spark: SparkSession, tables_dir: str, task: str = "cetuximab") -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return cohorts.source_cohort(t.profiles, t.sheet, t.n_features, task)


def build_target_cohort(spark: SparkSession, tables_dir: str, task: str = "cetuximab") -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return cohorts.target_cohort(t.profiles, t.responses, t.n_features, task)


def labeled_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return cohorts.labeled_cohort(t.profiles, t.sheet, t.responses, t.n_features)


def common_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return cohorts.common_entities(t.profiles, t.sheet, t.responses, t.n_features)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, study tables as views under their names) stating what
# each job returns; the tests compare the jobs with it.

_COHORT_SQL = r"CASE WHEN upper(regexp_replace(cohort, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = '' THEN NULL " \
              r"ELSE upper(regexp_replace(cohort, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) END"

CLEAN_SAMPLE_TABLE_SQL = f"""WITH {CLEAN_SAMPLES_CTE}
SELECT sample_id, domain, entity_id, {_COHORT_SQL} AS cohort, platform, received_at, features FROM clean"""

VALIDATION_COUNTS_SQL = """
SELECT reason, platform, count(*) AS rows, count(DISTINCT sample_id) AS distinct_ids FROM (
  SELECT *, CASE
    WHEN NOT (starts_with(sample_id, 'X-') OR starts_with(sample_id, 'TCGA-')) THEN 'unknown_prefix'
    WHEN features IS NULL THEN 'null_features'
    WHEN len(features) <> (SELECT count(*) FROM genes) THEN 'wrong_length'
    WHEN list_bool_or(list_transform(features, lambda x: isnan(x))) THEN 'has_nan'
    ELSE 'ok' END AS reason
  FROM expression_profiles)
GROUP BY reason, platform"""

TAGGED_ROWS_SQL = """
SELECT sample_id, received_at, CASE WHEN starts_with(sample_id, 'X-') THEN 'source' ELSE 'target' END AS domain
FROM expression_profiles WHERE starts_with(sample_id, 'X-') OR starts_with(sample_id, 'TCGA-')"""

PATIENT_IDS_SQL = """
SELECT DISTINCT sample_id, substr(sample_id, 1, 12) AS entity_id
FROM expression_profiles WHERE starts_with(sample_id, 'TCGA-')"""

COHORT_CENSUS_SQL = f"""WITH {CLEAN_SAMPLES_CTE},
e AS (SELECT domain, {_COHORT_SQL} AS cohort, entity_id, count(*) AS n FROM clean GROUP BY ALL)
SELECT domain, cohort, sum(n)::BIGINT AS samples, count(*) AS entities,
       count(*) FILTER (WHERE n > 1) AS replicated
FROM e GROUP BY domain, cohort"""

_COLLAPSE_CTE = """
tcells AS (
  SELECT entity_id, unnest(range(len(features))) AS pos, unnest(features) AS v FROM clean WHERE domain = 'target'
),
collapsed AS (
  SELECT entity_id, max(n) AS n_samples, list(m ORDER BY pos) AS features
  FROM (SELECT entity_id, pos, avg(v) AS m, count(*) AS n FROM tcells GROUP BY entity_id, pos)
  GROUP BY entity_id
)"""

PATIENT_PROFILES_SQL = f"""WITH {CLEAN_SAMPLES_CTE}, {_COLLAPSE_CTE}
SELECT entity_id, n_samples, features FROM collapsed"""

DOMAIN_LABELS_SQL = f"""WITH {CLEAN_SAMPLES_CTE}
SELECT sample_id, CASE WHEN domain = 'source' THEN 1 ELSE 0 END AS domain_label, 1.0 AS weight FROM clean"""

PATIENTS_BY_COHORT_SQL = r"""
SELECT upper(regexp_replace(cohort, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS cohort,
       count(DISTINCT substr(sample_id, 1, 12)) AS patients
FROM expression_profiles WHERE starts_with(sample_id, 'TCGA-') GROUP BY 1"""

SOURCE_LABEL_TABLE_SQL = f"""WITH {SOURCE_CELLS_CTE}
SELECT entity_id, task, label FROM source_cells WHERE label IS NOT NULL"""

PATIENT_LABEL_TABLE_SQL = f"""WITH {PATIENT_LABELS_CTE}
SELECT entity_id, task, label, assessed_at, assessments FROM patient_labels"""

RESPONSE_LABELS_SQL = r"""
SELECT DISTINCT response,
  CASE WHEN upper(regexp_replace(response, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
            IN ('CR', 'PR', 'COMPLETE RESPONSE', 'PARTIAL RESPONSE') THEN 1
       WHEN upper(regexp_replace(response, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
            IN ('SD', 'PD', 'STABLE DISEASE', 'PROGRESSIVE DISEASE') THEN 0 END AS label
FROM patient_response WHERE response IS NOT NULL"""

TASK_NAMES_SQL = r"""
SELECT DISTINCT 'source' AS domain, raw_name,
       CASE WHEN lower(raw_name) = 'gemcitabine_50mpk' THEN 'gemcitabine' ELSE lower(raw_name) END AS task
FROM pdx_response UNPIVOT INCLUDE NULLS (label FOR raw_name IN (COLUMNS(* EXCLUDE (model))))
UNION ALL
SELECT DISTINCT 'target', drug_name,
  CASE WHEN lower(regexp_replace(drug_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = '5-fu' THEN '5-fluorouracil'
       ELSE lower(regexp_replace(drug_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) END
FROM patient_response"""

_STUDY = "('cetuximab', 'paclitaxel', 'gemcitabine')"

STUDY_TASK_LABELS_SQL = f"""WITH {SOURCE_CELLS_CTE}
SELECT entity_id, task, label FROM source_cells WHERE task IN {_STUDY}"""

LABELED_MODELS_SQL = f"""WITH {SOURCE_CELLS_CTE}
SELECT entity_id, count(label)::INT AS observed FROM source_cells WHERE task IN {_STUDY}
GROUP BY entity_id HAVING count(label) > 0"""

_KEPT_CELLS_CTE = f"""{SOURCE_CELLS_CTE},
kept AS (SELECT * FROM source_cells WHERE task IN {_STUDY} AND entity_id IN (
  SELECT entity_id FROM source_cells WHERE task IN {_STUDY} GROUP BY entity_id HAVING count(label) > 0))"""

LABEL_MASK_SQL = f"""WITH {_KEPT_CELLS_CTE}
SELECT entity_id, task, (label IS NOT NULL)::INT AS mask FROM kept"""

FILLED_LABELS_SQL = f"""WITH {_KEPT_CELLS_CTE}
SELECT entity_id, task, coalesce(label, -1)::INT AS label FROM kept"""

TASK_CLASS_COUNTS_SQL = f"""WITH {SOURCE_CELLS_CTE}
SELECT task, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       (count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0) AS evaluable
FROM source_cells GROUP BY task"""

RESPONDER_RATES_SQL = f"""WITH {SOURCE_CELLS_CTE}, {PATIENT_LABELS_CTE},
s AS (SELECT task, count(*) AS n, avg(label) AS r FROM source_cells WHERE label IS NOT NULL GROUP BY task),
t AS (SELECT task, count(*) AS n, avg(label) AS r FROM patient_labels WHERE label IS NOT NULL GROUP BY task)
SELECT coalesce(s.task, t.task) AS task, coalesce(s.n, 0) AS source_n, s.r AS source_rate,
       coalesce(t.n, 0) AS target_n, t.r AS target_rate
FROM s FULL JOIN t ON s.task = t.task"""

SOURCE_COHORT_SQL = f"""WITH {CLEAN_SAMPLES_CTE}, {SOURCE_CELLS_CTE}
SELECT c.entity_id, s.task, s.label, c.features
FROM clean c JOIN source_cells s ON c.entity_id = s.entity_id
WHERE c.domain = 'source' AND s.task = 'cetuximab' AND s.label IS NOT NULL"""

TARGET_COHORT_SQL = f"""WITH {CLEAN_SAMPLES_CTE}, {_COLLAPSE_CTE}, {PATIENT_LABELS_CTE}
SELECT c.entity_id, p.task, p.label, c.n_samples, c.features
FROM collapsed c JOIN patient_labels p ON c.entity_id = p.entity_id
WHERE p.task = 'cetuximab' AND p.label IS NOT NULL"""

LABELED_PAIRS_SQL = f"""WITH {CLEAN_SAMPLES_CTE}, {SOURCE_CELLS_CTE}, {PATIENT_LABELS_CTE},
ents AS (SELECT DISTINCT entity_id, domain FROM clean),
labs AS (SELECT entity_id, task, label FROM source_cells WHERE label IS NOT NULL
         UNION ALL SELECT entity_id, task, label FROM patient_labels WHERE label IS NOT NULL)
SELECT e.entity_id, l.task, e.domain, l.label FROM ents e JOIN labs l ON e.entity_id = l.entity_id"""

PROFILED_LABELED_SQL = f"""WITH {CLEAN_SAMPLES_CTE}, {SOURCE_CELLS_CTE}, {PATIENT_LABELS_CTE}
SELECT DISTINCT entity_id, domain FROM clean
WHERE entity_id IN (SELECT entity_id FROM source_cells_raw WHERE label IS NOT NULL)
   OR entity_id IN (SELECT entity_id FROM patient_labels)"""
