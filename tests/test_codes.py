"""Axes, completed profiles and networks with given weights, against NumPy; scored streams against one pass."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortshift.plans import codes as C, prepare
from cohortshift.plans.tables import StudyTables
from cohortshift.sources.models import load_models
from cohortshift.streaming import jobs
from tests.test_response_models import matrix


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def samples(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    rows = prepare.ingest_expression_profiles(spark, tables).collect()
    x = matrix(rows)
    domain = np.array([r["domain"] for r in rows])
    means = {d: np.nan_to_num(np.nanmean(x[domain == d], 0)) for d in ("source", "target")}
    d = np.where(np.isnan(x), 0, x - np.stack([means[k] for k in domain]))
    return tables, [r["sample_id"] for r in rows], domain, x, means, d


def test_axes_vary_most(spark, samples, tmp_path):
    tables, ids, domain, _, means, d = samples
    rows = C.expression_axes(spark, tables, out=str(tmp_path / "axes")).collect()
    axes = {k: np.array([r["loadings"] for r in rows if r["kind"] == k]) for k in ("shared", "source", "target")}
    cov = {k: np.cov(d[domain == k], rowvar=False, ddof=0) for k in means}
    for kind, own in axes.items():
        assert own.shape == (32, d.shape[1]) and np.allclose(own @ own.T, np.eye(32), atol=1e-8)
        assert kind == "shared" or np.abs(own @ axes["shared"].T).max() < 1e-8
    for r in rows:
        v = np.array(r["loadings"])
        assert (r["source_variance"], r["target_variance"]) == pytest.approx((v @ cov["source"] @ v, v @ cov["target"] @ v), abs=1e-9)
    best = np.linalg.eigvalsh(cov["source"] + cov["target"])[-32:].sum()
    assert sum(r["source_variance"] + r["target_variance"] for r in rows if r["kind"] == "shared") == pytest.approx(best)
    rest = np.linalg.svd(axes["shared"])[2][32:]  # a basis of what is orthogonal to the shared axes
    best = np.linalg.eigvalsh(rest @ (cov["target"] - cov["source"]) @ rest.T)[-32:].sum()
    assert sum(r["target_variance"] - r["source_variance"] for r in rows if r["kind"] == "target") == pytest.approx(best)
    codes = {r["sample_id"]: r for r in spark.read.parquet(str(tmp_path / "axes/codes")).collect()}
    assert set(codes) == set(ids)
    for k in range(0, len(ids), 17):
        r = codes[ids[k]]
        assert np.allclose(r["rebuilt"], means[domain[k]] + np.array(r["shared_code"]) @ axes["shared"] + np.array(r["private_code"]) @ axes[domain[k]])
        assert np.allclose(r["shared_code"], axes["shared"] @ d[k])


def test_missing_genes_follow_the_measured_ones(spark, samples, tmp_path):
    tables, ids, domain, x, means, d = samples
    got = {r["sample_id"]: r for r in C.complete_profiles(spark, tables, str(tmp_path / "full")).collect()}
    joint = d.T @ d / len(d) + np.eye(d.shape[1])
    assert set(got) == set(ids)
    for k, sample in enumerate(ids):
        gone = np.isnan(x[k])
        want = x[k].copy()
        if gone.any():
            want[gone] = means[domain[k]][gone] + joint[np.ix_(gone, ~gone)] @ np.linalg.solve(joint[np.ix_(~gone, ~gone)], d[k][~gone])
        assert got[sample]["filled"] == gone.sum()
        assert np.allclose(got[sample]["features"], want, atol=1e-9)


def network(x, widths, plain=()):
    """Outputs of the network whose weights follow the formula, layer by layer."""
    for k, (m, n) in enumerate(zip(widths, widths[1:])):
        w = np.array([[((i + 3 * j + 100) ** 3 % 2459 - 1229) / (710 * m**0.5) for j in range(n)] for i in range(m)])
        x = x @ w
        if k not in plain:
            x = 1.0507009873554805 * np.where(x > 0, x, 1.6732632423543772 * (np.exp(np.minimum(x, 0)) - 1))
    return x


def test_streamed_scores_are_those_of_the_latest_versions(spark, samples, tmp_path):
    tables, *_ = samples
    # the rows arrive in two deliveries, the second of which also repeats some
    rows = spark.read.parquet(f"{tables}/expression_profiles.parquet")
    parts = tmp_path / "parts"
    jobs.fit_response_models(spark, tables, str(tmp_path / "fit"))
    t = StudyTables(spark, tables)
    args = (t.genes, str(tmp_path / "fit/models"), str(tmp_path / "progress"), str(tmp_path / "scores"))
    rows.where(F.hash("sample_id", "received_at") % 3 != 0).write.parquet(f"{parts}/expression_profiles_1.parquet")
    jobs.run_score_stream(spark, str(parts), *args)
    rows.where(F.hash("sample_id", "received_at") % 3 <= 0).write.parquet(f"{parts}/expression_profiles_2.parquet")
    got = {(r["task"], r["sample_id"]): (r["entity_id"], r["received_at"], r["score"]) for r in jobs.run_score_stream(spark, str(parts), *args).collect()}
    models = load_models(spark, args[1], t.genes)
    kept = prepare.ingest_expression_profiles(spark, tables).where("domain = 'target'").collect()
    assert len(got) == len(kept) * len(models)
    for task, m in models.items():
        for r, x in zip(kept, matrix(kept), strict=True):
            score = m.intercept + np.where(np.isnan(x), m.means, x) @ m.weights
            assert got[task, r["sample_id"]] == (r["entity_id"], r["received_at"], pytest.approx(score, abs=1e-12))
