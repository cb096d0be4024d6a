"""Feature jobs and training-log reports against their reference SQL."""

import pytest

from cohortshift.plans import features as FE
from cohortshift.plans import reports as R
from tests.oracle import assert_matches, duck

CASES = [
    (FE.log_transform, FE.LOG_VALUES_SQL, ["sample_id"]),
    (FE.standardize_features, FE.GENE_SCALING_SQL, ["gene_pos"]),
    (FE.prepare_feature_matrix, FE.NORMALIZED_MATRIX_SQL, ["sample_id"]),
    (FE.top_variable_features, FE.VARIABLE_GENES_SQL, ["gene_pos"]),
    (FE.feature_panel, FE.GENE_PANEL_SQL, ["gene_pos"]),
    (FE.gene_domain_shift, FE.DOMAIN_SHIFT_SQL, ["gene_pos"]),
    (R.dedupe_training_log, R.DISTINCT_LINES_SQL, ["run_id", "phase", "fold", "epoch", "split"]),
    (R.best_epoch_by_loss, R.LOWEST_LOSS_EPOCH_SQL, ["run_id"]),
    (R.best_epoch_by_auroc, R.BEST_VALIDATION_EPOCH_SQL, ["run_id", "fold"]),
    (R.compare_run_settings, R.SETTINGS_RANKING_SQL, ["task", "run_key"]),
    (R.write_fold_metrics, R.LATEST_RUN_FOLD_METRICS_SQL, ["task", "run_key", "fold"]),
    (R.run_key_job, R.SETTINGS_KEYS_SQL, ["task"]),
    (R.attach_task_params, R.TASK_PARAMETERS_SQL, ["task"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, key):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), duck(tables), sql, key, rel=1e-5, abs_=1e-6)


def test_fold_metrics_rerun_replaces_own_partitions(spark, sf001, tmp_path):
    out = str(tmp_path / "metrics")
    first = R.write_fold_metrics(spark, sf001, out).count()
    again = R.write_fold_metrics(spark, sf001, out).count()
    assert first == again
    appended = R.write_fold_metrics(spark, sf001, out, mode="append").count()
    assert appended == 2 * first


def test_dedupe_is_idempotent(spark, sf001):
    from cohortshift.operators import training_log
    once = training_log.dedupe(R.dedupe_training_log(spark, sf001))
    assert once.count() == R.dedupe_training_log(spark, sf001).count()
