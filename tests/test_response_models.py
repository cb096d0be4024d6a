"""Response models against fits with NumPy, sample by sample."""

import numpy as np
import pytest

from cohortshift.operators.response_models import ResponseModel
from cohortshift.plans import prepare, response_models as R
from cohortshift.plans.tables import StudyTables
from cohortshift.sources.models import load_models, save_models

TASKS = ["cetuximab", "paclitaxel", "gemcitabine"]


def matrix(rows):
    return np.array([[np.nan if v is None else v for v in r["features"]] for r in rows], float)


def ridge(x, y, penalty):
    """Weights and intercept; few samples, so solved in as many unknowns."""
    center = x.mean(0)
    d = x - center
    w = d.T @ np.linalg.solve(d @ d.T + penalty * np.eye(len(x)), y - y.mean())
    return w, y.mean() - w @ center


def ranked(score, label):
    pos, neg = score[label == 1], score[label == 0]
    if not len(pos) or not len(neg):
        return None
    return np.mean((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def study(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    cohorts = {}
    for task in TASKS:
        source, target = prepare.build_source_cohort(spark, tables, task).collect(), prepare.build_target_cohort(spark, tables, task).collect()
        y = np.array([r["label"] for r in source], float)
        if len(set(y)) < 2:
            continue
        x = matrix(source)
        means = np.nan_to_num(np.nanmean(x, 0))
        z = matrix(target)
        cohorts[task] = (np.where(np.isnan(x), means, x), y, np.where(np.isnan(z), means, z), np.array([r["label"] for r in target]),
                         means, [r["entity_id"] for r in target], x, z)
    return tables, cohorts


def test_tuning_leaves_out_every_xenograft_once(spark, study, tmp_path):
    tables, cohorts = study
    got = R.tune_response_models(spark, tables, out=str(tmp_path / "tuned")).collect()
    assert {r["task"] for r in got} == set(cohorts) and len(got) == 5 * len(cohorts)
    for r in got:
        x, y, z, label, *_ = cohorts[r["task"]]
        left_out = [ridge(np.delete(x, k, 0), np.delete(y, k), r["penalty"]) for k in range(len(y))]
        error = np.mean([(y[k] - b - w @ x[k]) ** 2 for k, (w, b) in enumerate(left_out)])
        w, b = ridge(x, y, r["penalty"])
        assert (r["n"], r["loo_error"]) == (len(y), pytest.approx(error, rel=1e-8))
        assert r["test_auroc"] == pytest.approx(ranked(z @ w + b, label), abs=1e-9)
    for task in cohorts:
        own = [r for r in got if r["task"] == task]
        assert [r["loo_error"] for r in own if r["chosen"]] == [pytest.approx(min(r["loo_error"] for r in own))]
    stored = load_models(spark, str(tmp_path / "tuned/models"), StudyTables(spark, tables).genes, list(cohorts))
    for task, model in stored.items():
        w, b = ridge(*cohorts[task][:2], model.penalty)
        assert np.allclose(model.weights, w, atol=1e-10) and model.intercept == pytest.approx(b)


def test_cancer_types(spark, study, tmp_path):
    tables, cohorts = study
    got = R.response_by_cancer_type(spark, tables, out=str(tmp_path / "types")).collect()
    samples = prepare.ingest_expression_profiles(spark, tables).where("domain = 'target'").select("entity_id", "cohort").distinct().collect()
    expected = {}
    for task, (x, y, z, label, _, ids, *_) in cohorts.items():
        w, b = ridge(x, y, 1000)
        score = dict(zip(ids, z @ w + b, strict=True))
        of = dict(zip(ids, label, strict=True))
        for cohort in {s["cohort"] for s in samples}:
            own = [s["entity_id"] for s in samples if s["cohort"] == cohort and s["entity_id"] in score]
            if own:
                s, t = np.array([score[k] for k in own]), np.array([of[k] for k in own])
                pos, neg = s[t == 1], s[t == 0]
                se = None
                if min(len(pos), len(neg)) > 1:
                    above = (pos[:, None] > neg) + 0.5 * (pos[:, None] == neg)
                    se = np.sqrt(above.mean(1).var(ddof=1) / len(pos) + (1 - above).mean(0).var(ddof=1) / len(neg))
                expected[task, cohort] = len(own), len(pos), ranked(s, t), se, ranked(z @ w + b, label)
    assert len(got) == len(expected)
    for r in got:
        assert tuple(r)[2:] == pytest.approx(expected[r["task"], r["cohort"]], abs=1e-9)


def test_alignments(spark, study, tmp_path):
    tables, cohorts = study
    got = {(r["task"], r["alignment"]): r for r in R.alignment_study(spark, tables, out=str(tmp_path / "alignment")).collect()}
    assert set(got) == {(t, a) for t in cohorts for a in ("none", "gene", "covariance")}
    samples = prepare.ingest_expression_profiles(spark, tables)
    x, z = (matrix(samples.where(f"domain = '{d}'").collect()) for d in ("source", "target"))
    mx, mz = np.nan_to_num(np.nanmean(x, 0)), np.nan_to_num(np.nanmean(z, 0))
    cx, cz = (np.cov(np.where(np.isnan(v), m, v), rowvar=False, ddof=0) for v, m in ((x, mx), (z, mz)))

    def root(c, power):
        values, axes = np.linalg.eigh(c + np.eye(len(c)))
        return (axes * values**power) @ axes.T

    sx, sz = np.nanstd(x, 0), np.nanstd(z, 0)
    turns = {"none": None, "gene": np.diag(np.where(sx == 0, 0, sz / np.where(sx == 0, 1, sx))), "covariance": root(cz, 0.5) @ root(cx, -0.5)}
    for (task, name), r in got.items():
        _, y, _, label, _, _, own, patients = cohorts[task]

        def moved(v, turn=turns[name]):
            d = np.where(np.isnan(v), 0, v - mx)
            return mx + d if turn is None else mz + d @ turn.T

        assert r["gap"] == pytest.approx(np.linalg.norm(np.cov(moved(x), rowvar=False, ddof=0) - cz) / np.linalg.norm(cz), rel=1e-6)
        w, _ = ridge(moved(own), y, 1000)
        assert r["test_auroc"] == pytest.approx(ranked(np.where(np.isnan(patients), mz, patients) @ w, label), abs=1e-9)
        assert (r["source_n"], r["target_n"]) == (len(y), len(label))


def test_stored_models_are_checked(spark, tmp_path):
    genes = spark.createDataFrame([(0, "A"), (1, "B")], "gene_pos int, gene_symbol string")
    path = str(tmp_path / "models")
    with pytest.raises(FileNotFoundError):
        load_models(spark, path, genes)
    save_models(spark, [ResponseModel("x", 10.0, 3, 0.5, np.array([1.0, 2.0]), np.zeros(2))], genes, path)
    assert load_models(spark, path, genes)["x"].weights.tolist() == [1, 2]
    with pytest.raises(KeyError):
        load_models(spark, path, genes, ["y"])
    with pytest.raises(ValueError):
        load_models(spark, path, spark.createDataFrame([(1, "A"), (0, "B")], "gene_pos int, gene_symbol string"))
