"""Fold and batch jobs on the study tables: sizes, balance and coverage."""

from pyspark.sql import functions as F

from cohortshift.plans import splits as SP
from cohortshift.plans.tables import CLEAN_SAMPLES_CTE, PATIENT_LABELS_CTE, SOURCE_CELLS_CTE
from tests.oracle import duck

COHORT_SIZES_SQL = f"""WITH {CLEAN_SAMPLES_CTE}, {SOURCE_CELLS_CTE}, {PATIENT_LABELS_CTE},
src AS (SELECT s.task, count(*) AS n FROM clean c JOIN source_cells s ON c.entity_id = s.entity_id
        WHERE c.domain = 'source' AND s.label IS NOT NULL GROUP BY s.task),
tgt AS (SELECT p.task, count(*) AS n FROM (SELECT DISTINCT entity_id FROM clean WHERE domain = 'target') c
        JOIN patient_labels p ON c.entity_id = p.entity_id WHERE p.label IS NOT NULL GROUP BY p.task)
SELECT src.task, src.n AS source_n, tgt.n AS target_n FROM src JOIN tgt ON src.task = tgt.task
WHERE src.task IN ('cetuximab', 'paclitaxel', 'gemcitabine')"""


def test_cohort_counts_cover_the_cohorts(spark, sf001):
    counts = SP.cohort_counts(spark, sf001).collect()
    sizes = {r[0]: (r[1], r[2]) for r in duck(sf001).sql(COHORT_SIZES_SQL).fetchall()}
    for task, (n_src, n_tgt) in sizes.items():
        rows = [r for r in counts if r["task"] == task]
        val = [r["n"] for r in rows if r["split"] == "val"]
        assert sum(val) == n_src and max(val) - min(val) <= 1
        assert all(r["n"] == n_tgt for r in rows if r["split"] == "test")
        for f in range(5):
            tr = [r["n"] for r in rows if r["split"] == "train" and r["fold"] == f][0]
            va = [r["n"] for r in rows if r["split"] == "val" and r["fold"] == f][0]
            assert tr + va == n_src


def test_expand_folds_each_source_entity_is_val_once(spark, sf001):
    layout = SP.expand_folds(spark, sf001)
    src = layout.where("domain = 'source'")
    per = src.groupBy("entity_id").agg(F.count_if(F.col("split") == "val").alias("v"), F.count("*").alias("n"))
    assert per.where("v != 1 OR n != 5").count() == 0
    tgt = layout.where("domain = 'target'").groupBy("entity_id").agg(F.countDistinct("fold").alias("f"))
    assert tgt.where("f != 5").count() == 0


def test_holdouts_on_study_tables(spark, sf001):
    h = SP.matched_holdout_split(spark, sf001)
    n = {r["domain"]: r["count"] for r in h.groupBy("domain").count().collect()}
    held = {r["domain"]: r["count"] for r in h.where("split = 'holdout'").groupBy("domain").count().collect()}
    hs = -(-n["source"] // 10)
    assert held["source"] == hs
    assert held["target"] == -(-hs * n["target"] // n["source"])
