"""Lazy access to the study tables of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortshift.operators.profiles import feature_count
from cohortshift.sources import tables as src


class StudyTables:
    """The tables of one study folder, read on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    @cached_property
    def genes(self) -> DataFrame:
        return src.read_genes(self.spark, self.dir)

    @cached_property
    def task_settings(self) -> DataFrame:
        return src.read_task_settings(self.spark, self.dir)

    @cached_property
    def profiles(self) -> DataFrame:
        return src.read_expression_profiles(self.spark, self.dir)

    @cached_property
    def sheet(self) -> DataFrame:
        return src.read_pdx_response(self.spark, self.dir)

    @cached_property
    def responses(self) -> DataFrame:
        return src.read_patient_response(self.spark, self.dir)

    @cached_property
    def raw(self) -> DataFrame:
        return src.read_raw_expression(self.spark, self.dir)

    @cached_property
    def training_log(self) -> DataFrame:
        return src.read_training_log(self.spark, self.dir)

    @cached_property
    def n_features(self) -> int:
        return feature_count(self.genes)


# Reference SQL (DuckDB, tables as views under their names) for the clean
# sample table shared by many jobs: latest valid version per sample, exact
# copies once, samples with two different rows at their latest time dropped.
CLEAN_SAMPLES_CTE = """
valid AS (
  SELECT sample_id, cohort, platform, received_at,
         list_transform(features, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS features
  FROM expression_profiles
  WHERE features IS NOT NULL AND len(features) = (SELECT count(*) FROM genes)
),
latest AS (
  SELECT v.* FROM valid v
  JOIN (SELECT sample_id, max(received_at) AS t FROM valid GROUP BY sample_id) m
    ON v.sample_id = m.sample_id AND v.received_at = m.t
),
alike AS (
  SELECT sample_id FROM (SELECT DISTINCT sample_id, cohort, platform, features FROM latest)
  GROUP BY sample_id HAVING count(*) = 1
),
clean_all AS (
  SELECT DISTINCT * FROM latest WHERE sample_id IN (SELECT sample_id FROM alike)
),
clean AS (
  SELECT *, CASE WHEN starts_with(sample_id, 'X-') THEN 'source' ELSE 'target' END AS domain,
         CASE WHEN starts_with(sample_id, 'X-') THEN sample_id ELSE substr(sample_id, 1, 12) END AS entity_id
  FROM clean_all
  WHERE starts_with(sample_id, 'X-') OR starts_with(sample_id, 'TCGA-')
)"""

# Reference SQL: the wide sheet unpivoted, every cell kept, task names canonical.
SOURCE_CELLS_RAW_CTE = """
source_cells_raw AS (
  SELECT model AS entity_id,
         CASE WHEN lower(raw_name) = 'gemcitabine_50mpk' THEN 'gemcitabine' ELSE lower(raw_name) END AS task,
         label
  FROM pdx_response UNPIVOT INCLUDE NULLS (label FOR raw_name IN (COLUMNS(* EXCLUDE (model))))
)"""


# Reference SQL: long source labels, NULL where a model's rows disagree.
SOURCE_CELLS_CTE = SOURCE_CELLS_RAW_CTE + """,
source_cells AS (
  SELECT entity_id, task, CASE WHEN min(label) = max(label) THEN min(label) END AS label
  FROM source_cells_raw GROUP BY entity_id, task
)"""

# Reference SQL: latest evaluable assessment per (patient, task).
PATIENT_LABELS_CTE = r"""
resp AS (
  SELECT DISTINCT patient_id AS entity_id,
         CASE WHEN lower(regexp_replace(drug_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = '5-fu' THEN '5-fluorouracil' ELSE lower(regexp_replace(drug_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) END AS task,
         assessed_at,
         CASE WHEN upper(regexp_replace(response, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('CR', 'PR', 'COMPLETE RESPONSE', 'PARTIAL RESPONSE') THEN 1
              WHEN upper(regexp_replace(response, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('SD', 'PD', 'STABLE DISEASE', 'PROGRESSIVE DISEASE') THEN 0 END AS label,
         response, drug_name, note
  FROM patient_response
),
ev AS (SELECT * FROM resp WHERE label IS NOT NULL),
patient_labels AS (
  SELECT e.entity_id, e.task,
         CASE WHEN min(e.label) FILTER (WHERE e.assessed_at = m.t) = max(e.label) FILTER (WHERE e.assessed_at = m.t)
              THEN max(e.label) FILTER (WHERE e.assessed_at = m.t) END AS label,
         m.t AS assessed_at, count(*) AS assessments
  FROM ev e JOIN (SELECT entity_id, task, max(assessed_at) AS t FROM ev GROUP BY entity_id, task) m
    ON e.entity_id = m.entity_id AND e.task = m.task
  GROUP BY e.entity_id, e.task, m.t
)"""
