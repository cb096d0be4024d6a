"""Preparation jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from cohortshift.plans import prepare as P
from tests.oracle import assert_matches, duck

CASES = [
    (P.ingest_expression_profiles, P.CLEAN_SAMPLE_TABLE_SQL, ["sample_id"]),
    (P.validate_expression_profiles, P.VALIDATION_COUNTS_SQL, ["reason", "platform"]),
    (P.tag_domain, P.TAGGED_ROWS_SQL, ["sample_id", "received_at"]),
    (P.entity_key_job, P.PATIENT_IDS_SQL, ["sample_id"]),
    (P.cohort_census, P.COHORT_CENSUS_SQL, ["domain", "cohort"]),
    (P.collapse_replicates, P.PATIENT_PROFILES_SQL, ["entity_id"]),
    (P.stack_domains, P.DOMAIN_LABELS_SQL, ["sample_id"]),
    (P.ingest_source_labels, P.SOURCE_LABEL_TABLE_SQL, ["entity_id", "task"]),
    (P.ingest_patient_responses, P.PATIENT_LABEL_TABLE_SQL, ["entity_id", "task"]),
    (P.binarize_response, P.RESPONSE_LABELS_SQL, ["response"]),
    (P.canonical_task, P.TASK_NAMES_SQL, ["domain", "raw_name"]),
    (P.select_tasks, P.STUDY_TASK_LABELS_SQL, ["entity_id", "task"]),
    (P.drop_unlabeled, P.LABELED_MODELS_SQL, ["entity_id"]),
    (P.label_mask, P.LABEL_MASK_SQL, ["entity_id", "task"]),
    (P.fill_missing_labels, P.FILLED_LABELS_SQL, ["entity_id", "task"]),
    (P.evaluable_tasks, P.TASK_CLASS_COUNTS_SQL, ["task"]),
    (P.label_agreement, P.RESPONDER_RATES_SQL, ["task"]),
    (P.build_source_cohort, P.SOURCE_COHORT_SQL, ["entity_id"]),
    (P.build_target_cohort, P.TARGET_COHORT_SQL, ["entity_id"]),
    (P.labeled_cohort, P.LABELED_PAIRS_SQL, ["entity_id", "task"]),
    (P.common_entities, P.PROFILED_LABELED_SQL, ["entity_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, key):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), duck(tables), sql, key, rel=1e-6, abs_=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patient_counts_are_close(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r["cohort"]: r["patients"] for r in P.approx_patients_by_cohort(spark, tables).collect()}
    want = dict(duck(tables).sql(P.PATIENTS_BY_COHORT_SQL).fetchall())
    assert set(got) == set(want)
    for c, n in want.items():
        if n < 100:
            assert got[c] == n
        else:
            assert abs(got[c] - n) <= 0.05 * n
