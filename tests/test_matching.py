"""Similar xenografts and platform effects against NumPy; published predictions; studies with a planted signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortshift.plans import matching as M, prepare, response_models as R, splits
from cohortshift.plans.tables import StudyTables
from cohortshift.sources.models import load_models
from cohortshift.sources.sinks import publish_run, read_published
from tests.test_response_models import matrix, ridge


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def samples(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    return tables, prepare.ingest_expression_profiles(spark, tables).collect()


def test_matches_are_the_nearest_of_the_same_cancer_type(spark, samples, tmp_path, monkeypatch):
    tables, rows = samples
    monkeypatch.setattr(M, "BLOCK", 7)
    x, domain = matrix(rows), np.array([r["domain"] for r in rows])
    for d in ("source", "target"):
        x[domain == d] -= np.nan_to_num(np.nanmean(x[domain == d], 0))
    x = np.nan_to_num(x)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    drugs = {}
    for r in prepare.ingest_source_labels(spark, tables).where("label = 1").collect():
        drugs.setdefault(r["entity_id"], set()).add(r["task"])
    want = set()
    for i in np.flatnonzero(domain == "target"):
        near = sorted((-round(float(x[i] @ x[j]), 6), rows[j]["sample_id"]) for j in np.flatnonzero(domain == "source")
                      if rows[j]["cohort"] is not None and rows[j]["cohort"] == rows[i]["cohort"])
        want |= {(rows[i]["sample_id"], k + 1, m, round(-s, 6) + 0.0, tuple(sorted(drugs.get(m, ())))) for k, (s, m) in enumerate(near[:10])}
    got = {(r["sample_id"], r["rank"], r["model"], round(r["similarity"], 6), tuple(r["responded_to"]))
           for r in M.matched_xenografts(spark, tables, out=str(tmp_path / "near")).collect()}
    assert got == want


def test_platform_effects_are_least_squares(spark, samples, tmp_path):
    tables, rows = samples
    got = {r["sample_id"]: r["features"] for r in M.correct_platform_effects(spark, tables, str(tmp_path / "platforms")).collect()}
    x = matrix(rows)
    groups = [(r["domain"], r["cohort"]) for r in rows]
    kinds, platforms = sorted(set(groups), key=str), sorted({r["platform"] for r in rows})
    design = np.array([[g == k for k in kinds] + [r["platform"] == p for p in platforms] for g, r in zip(groups, rows, strict=True)], float)
    assert set(got) == {r["sample_id"] for r in rows}
    for gene in range(0, x.shape[1], 211):
        there = ~np.isnan(x[:, gene])
        own = design[there]
        # project the groups out, so that the smallest solution is smallest in the platforms alone
        g = own[:, :len(kinds)]
        rest = np.eye(len(own)) - g @ np.linalg.pinv(g)
        c = np.linalg.pinv(rest @ own[:, len(kinds):], rcond=1e-9) @ (rest @ x[there, gene])
        for k, r in enumerate(rows):
            value = got[r["sample_id"]][gene]
            assert (value is None) if not there[k] else value == pytest.approx(x[k, gene] - c[platforms.index(r["platform"])], abs=1e-8)


def test_predictions_are_those_of_each_folds_model(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.01", str(tmp_path / "predictions")
    R.write_predictions(spark, tables, out=out)
    got = R.write_predictions(spark, tables, k=4, out=out)
    assert {r["fold"] for r in got.select("fold").distinct().collect()} == {0, 1, 2, 3}  # nothing of the run with five
    assert got.groupBy("task", "fold", "entity_id").count().where("count > 1").isEmpty()
    task = "cetuximab"
    source = prepare.build_source_cohort(spark, tables, task).collect()
    fold = {r["entity_id"]: r["fold"] for r in splits.stratified_kfold(spark, tables, task, 4).collect()}
    x, y = matrix(source), np.array([r["label"] for r in source], float)
    means = np.nan_to_num(np.nanmean(x, 0))
    rest = np.array([fold[r["entity_id"]] != 1 for r in source])
    w, b = ridge(np.where(np.isnan(x), means, x)[rest], y[rest], 1000)
    scores = {r["entity_id"]: r for r in got.where((F.col("task") == task) & (F.col("fold") == 1)).collect()}
    for r in prepare.build_target_cohort(spark, tables, task).collect():
        z = np.array([np.nan if v is None else v for v in r["features"]])
        assert scores[r["entity_id"]]["score"] == pytest.approx(np.where(np.isnan(z), means, z) @ w + b)
        assert (scores[r["entity_id"]]["label"], scores[r["entity_id"]]["mask"]) == (r["label"], 1)


def test_a_stopped_run_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "runs")
    publish_run(spark.range(3), path)
    with pytest.raises(Exception, match="made up"):
        publish_run(spark.range(5).select(F.raise_error(F.lit("made up")).cast("bigint").alias("id")), path)
    assert read_published(spark, path).count() == 3


def write_study(spark, path, rng, per_class):
    """A made-up study of six genes, of which the first drives response in both domains."""
    genes = [(k, f"G{k}", True, "1") for k in range(6)]
    spark.createDataFrame(genes, "gene_pos int, gene_symbol string, curated boolean, chromosome string").write.parquet(f"{path}/genes.parquet")
    profiles, sheet, answers = [], [], []
    for k in range(240):
        x = rng.normal(size=6)
        responds = bool(x[0] + 0.3 * rng.normal() > 0)
        xenograft = k < 120
        sample = f"X-{k}" if xenograft else f"TCGA-AA-{k:04d}-01A"
        profiles.append((sample, "BRCA", "rnaseq_v2", [float(v) for v in x + (0 if xenograft else 1)]))
        if xenograft:
            sheet.append((sample, int(responds) if per_class is None else 1 if k < per_class else None, int(responds), int(responds) if k < 3 else None))
        else:
            answers += [(sample[:12], drug, "PR" if responds else "PD") for drug in ("cetuximab", "paclitaxel", "gemcitabine")]
    at = "timestamp'2024-01-01' as {}"
    (spark.createDataFrame(profiles, "sample_id string, cohort string, platform string, features array<float>")
     .selectExpr("*", at.format("received_at")).write.parquet(f"{path}/expression_profiles.parquet"))
    spark.createDataFrame(sheet, "model string, cetuximab int, paclitaxel int, gemcitabine_50mpk int").write.parquet(f"{path}/pdx_response.parquet")
    (spark.createDataFrame(answers, "patient_id string, drug_name string, response string")
     .selectExpr("*", at.format("assessed_at"), "'' as note").write.parquet(f"{path}/patient_response.parquet"))
    return path


def test_stored_models_score_every_sample(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    R.fit_response_models(spark, tables, str(tmp_path / "fit"))
    path = str(tmp_path / "fit/models")
    got = R.predict_response(spark, tables, path).collect()
    model = load_models(spark, path, StudyTables(spark, tables).genes)["cetuximab"]
    rows = {r["sample_id"]: r["features"] for r in prepare.ingest_expression_profiles(spark, tables).collect()}
    own = {r["sample_id"]: r["score"] for r in got if r["task"] == "cetuximab"}
    assert set(own) == set(rows)
    for k in list(rows)[::20]:
        x = np.array([m if v is None else v for v, m in zip(rows[k], model.means, strict=True)])
        assert own[k] == pytest.approx(x @ model.weights + model.intercept)
