"""Response models: tuning, storage, and how well they rank patients."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.functions.columns import normalize_cohort
from cohortshift.operators import labels, metrics, profiles, splits
from cohortshift.operators.moments import covariance, cross_products, gene_means, scores, value_counts
from cohortshift.operators.response_models import PenaltyPath, fit_cohorts, score_all, solved
from cohortshift.plans.screening import STUDY_TASKS
from cohortshift.plans.tables import StudyTables
from cohortshift.session import work_path
from cohortshift.sources.models import load_models, save_models
from cohortshift.sources.sinks import publish_run, read_published, write_table

PENALTIES = (10.0, 100.0, 1000.0, 10000.0, 100000.0)


def source_cohorts(t: StudyTables, tasks: list[str], path: str) -> DataFrame:
    """Labeled xenografts of all tasks, written to ``path``: task, entity_id, label, features."""
    own = labels.source_labels(t.sheet, tasks)
    samples = profiles.clean_samples(t.profiles, t.n_features, ("source",), entities=own)
    write_table(samples.select("entity_id", "features").join(own, "entity_id").select("task", "entity_id", F.col("label").cast("int"), "features"), path)
    return t.spark.read.parquet(path)


def target_cohorts(t: StudyTables, tasks: list[str], path: str) -> DataFrame:
    """Labeled patients of all tasks, their samples averaged, written to ``path``: task, entity_id, label, features."""
    own = labels.patient_labels(t.responses).where(F.col("task").isin(tasks) & F.col("label").isNotNull()).select("task", "entity_id", "label")
    samples = profiles.clean_samples(t.profiles, t.n_features, ("target",), entities=own)
    write_table(profiles.collapse_replicates(samples).join(own, "entity_id").select("task", "entity_id", "label", "features"), path)
    return t.spark.read.parquet(path)


def fit_response_models(spark: SparkSession, tables_dir: str, path: str, tasks: list[str] | None = None, penalty: float = 1000.0) -> None:
    """Fit a model per task on all its xenografts and store those of tasks with both classes at ``path``/models."""
    t = StudyTables(spark, tables_dir)
    cohorts = source_cohorts(t, tasks or STUDY_TASKS, f"{path}/cohorts")
    save_models(spark, [fit.model(penalty) for fit in fit_cohorts(cohorts)], t.genes, f"{path}/models", fingerprints(cohorts))


def fingerprints(cohorts: DataFrame) -> dict[str, int]:
    """A hash of each task's cohort that doesn't depend on the order of rows."""
    found = cohorts.groupBy("task").agg(F.bit_xor(F.xxhash64("entity_id", "label", "features")).alias("h")).collect()
    return {r["task"]: r["h"] for r in found}


def tune_response_models(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None,
                         penalties: tuple[float, ...] = PENALTIES, out: str | None = None) -> DataFrame:
    """Choose each task's penalty by leaving out every xenograft once, and store the chosen models below ``out``.

    The data are read as often for one penalty as for many: all models of a task, and what
    leaving a xenograft out does to them, follow from one matrix of products.
    Tasks without responders or without non-responders are left out.  Patients only give test_auroc.
    """
    t = StudyTables(spark, tables_dir)
    path = out or work_path(spark, "response-models")
    penalties = sorted(penalties)
    cohorts = source_cohorts(t, tasks or STUDY_TASKS, f"{path}/cohorts")
    rows, weights, chosen = [], {}, []
    for fit in fit_cohorts(cohorts):
        errors = fit.left_out_error(cohorts.where(F.col("task") == fit.task), penalties)
        best = max(k for k, e in enumerate(errors) if e <= min(errors) * (1 + 1e-9))
        models = [fit.model(p) for p in penalties]
        chosen.append(models[best])
        weights[fit.task] = np.array([m.intercept for m in models]), np.stack([m.weights for m in models]), fit.means
        rows += [(fit.task, p, k, fit.n, errors[k], k == best) for k, p in enumerate(penalties)]
    save_models(spark, chosen, t.genes, f"{path}/models", fingerprints(cohorts))
    tuned = spark.createDataFrame(rows, "task string, penalty double, k int, n bigint, loo_error double, chosen boolean")
    patients = target_cohorts(t, tasks or STUDY_TASKS, f"{path}/patients")
    scored = scores(patients, weights).select("task", "label", F.posexplode("scores").alias("k", "score"))
    test = metrics.auroc(scored, ["task", "k"]).select("task", "k", F.col("auroc").alias("test_auroc"))
    return tuned.join(test, ["task", "k"], "left").select("task", "penalty", "n", "loo_error", "chosen", "test_auroc")


def response_by_cancer_type(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None, penalty: float = 1000.0,
                            out: str | None = None) -> DataFrame:
    """How well xenografts' response models rank the patients of each cancer type, with a standard error.

    A patient belongs to the cancer type of each of their samples.  The error follows from how
    the share of correctly ranked pairs varies between responders, and between non-responders.
    """
    t = StudyTables(spark, tables_dir)
    path = out or work_path(spark, "cancer-types")
    cohorts = source_cohorts(t, tasks or STUDY_TASKS, f"{path}/cohorts")
    models = {fit.task: fit.model(penalty) for fit in fit_cohorts(cohorts)}
    weights = {k: (np.array([m.intercept]), m.weights[None], m.means) for k, m in models.items()}
    patients = scores(target_cohorts(t, tasks or STUDY_TASKS, f"{path}/patients"), weights)
    write_table(patients.select("task", "entity_id", "label", F.col("scores")[0].alias("score")), f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")
    types = profiles.clean_ids(t.profiles, t.n_features, ("target",)).select("entity_id", normalize_cohort("cohort").alias("cohort")).distinct()
    by = ["task", "cohort"]
    counts = metrics.cumulative_counts(scored.join(types, "entity_id"), by)
    above = F.try_divide(F.col("N") - F.col("fp") + F.col("neg") / 2, "N")  # share of non-responders that a responder outranks
    below = F.try_divide(F.col("P") - F.col("tp") + F.col("pos") / 2, "P")
    sums = [F.sum(F.col(w) * share**k).alias(f"{w}{k}") for w, share in (("pos", above), ("neg", below)) for k in (1, 2)]
    area = counts.groupBy(*by).agg(F.max("P").alias("P"), F.max("N").alias("N"), *sums)

    def squared_error(count: str, total: str):
        n = F.col(count)
        return F.try_divide(F.greatest(F.col(f"{total}2") - F.try_divide(F.col(f"{total}1") ** 2, n), F.lit(0.0)), (n - 1) * n)

    both = (F.col("P") > 0) & (F.col("N") > 0)
    enough = (F.col("P") > 1) & (F.col("N") > 1)
    overall = metrics.auroc(scored, ["task"]).select("task", F.col("auroc").alias("all_auroc"))
    return area.join(overall, "task").select(
        *by, (F.col("P") + F.col("N")).alias("n"), F.col("P").alias("positives"), F.when(both, F.try_divide("pos1", "P")).alias("auroc"),
        F.when(enough, F.sqrt(squared_error("P", "pos") + squared_error("N", "neg"))).alias("se"), "all_auroc")


def write_predictions(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None, k: int = 5, seed: int = 2025,
                      penalty: float = 1000.0, out: str | None = None) -> DataFrame:
    """Publish every patient's score from each fold's model: task, fold, entity_id, label, mask, score.

    A fold's model learns from the other folds of the task's xenografts.  The products of each fold
    are taken in one pass, and a model's are those of all folds less its own, so the
    data are read as often for many folds as for few.  All patients are scored; mask tells who has a label.
    Tasks of which no class has k xenografts and folds without both classes to learn from have no rows.
    A rerun replaces the published predictions as a whole (``read_published``).
    """
    t = StudyTables(spark, tables_dir)
    path = out or work_path(spark, "predictions")
    tasks = tasks or STUDY_TASKS
    work = work_path(spark, "folds")
    cohorts = source_cohorts(t, tasks, f"{work}/cohorts")
    own = splits.large_enough(cohorts.select("task", "entity_id", "label"), ["task"], k=k)
    folds = splits.stratified_kfold(own, "entity_id", "label", k, seed, group_cols=["task"]).select("task", "entity_id", "fold")
    dealt = cohorts.join(folds, ["task", "entity_id"]).withColumn("part", F.concat_ws("/", "task", "fold"))
    means = gene_means(dealt, "task")
    # samples of a fold meet before they are multiplied: otherwise every task would hand on a matrix for each fold
    blocks = -(-dealt.count() // (8192 * k * max(len(means), 1)))
    together = dealt.repartition("part", F.pmod(F.xxhash64("entity_id"), F.lit(max(blocks, 1))))
    products = cross_products(together, "part", {f"{task}/{fold}": m for task, m in means.items() for fold in range(k)}, label="label")
    weights, rows = {}, []
    for task, mean in means.items():
        own = {fold: products[f"{task}/{fold}"] for fold in range(k) if f"{task}/{fold}" in products}
        total = sum(own.values())
        models = []
        for fold in range(k):
            rest = total - own.get(fold, 0)
            if 0.5 < rest[-2, -1] < rest[-1, -1] - 0.5:  # responders among all others
                rows.append((task, len(models), fold))
                models.append(solved(task, rest, mean, penalty))
        if models:
            weights[task] = np.array([m.intercept for m in models]), np.stack([m.weights for m in models]), mean
    write_table(profiles.collapse_replicates(profiles.clean_samples(t.profiles, t.n_features, ("target",))).select("entity_id", "features"), f"{work}/patients")
    patients = spark.read.parquet(f"{work}/patients").withColumn("task", F.explode(F.array(*map(F.lit, tasks))))
    found = scores(patients, weights).select("task", "entity_id", F.posexplode("scores").alias("k", "score"))
    known = labels.patient_labels(t.responses).select("task", "entity_id", "label")
    published = (found.join(F.broadcast(spark.createDataFrame(rows, "task string, k int, fold int")), ["task", "k"])  # a row per fold
                 .join(known, ["task", "entity_id"], "left")
                 .select("task", "fold", "entity_id", "label", F.col("label").isNotNull().cast("int").alias("mask"), "score"))
    publish_run(published, path)
    return read_published(spark, path)


def predict_response(spark: SparkSession, tables_dir: str, models: str | None = None, tasks: list[str] | None = None) -> DataFrame:
    """Score every clean sample of both domains with stored models: task, sample_id, domain, score.

    ``models`` is where ``tune_response_models`` or ``fit_response_models`` stored them; without it they are
    fitted and stored first.  Missing models and other genes are errors.
    """
    t = StudyTables(spark, tables_dir)
    if models is None:
        path = work_path(spark, "response-models")
        fit_response_models(spark, tables_dir, path, tasks)
        models = f"{path}/models"
    stored = load_models(spark, models, t.genes)
    names = F.array(*map(F.lit, stored)).cast("array<string>")
    samples = profiles.clean_samples(t.profiles, t.n_features).select("sample_id", "domain", "features")
    scored = score_all(samples, list(stored.values())).select(
        "sample_id", "domain", F.explode(F.arrays_zip(names.alias("task"), F.col("scores").alias("score"))).alias("x"))
    return scored.select("x.task", "sample_id", "domain", "x.score")


def _root(matrix: np.ndarray, power: float) -> np.ndarray:
    """The symmetric root of a positive definite matrix."""
    values, axes = np.linalg.eigh(matrix)
    return (axes * values**power) @ axes.T


def alignment_study(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None, penalty: float = 1000.0,
                    out: str | None = None) -> DataFrame:
    """What it does for each task's response model to give xenografts the patients' gene means, spreads or correlations.

    All three alignments are linear, so the products of the xenografts' genes are taken once, and
    the aligned cohorts' products and covariances follow from them.
    """
    t = StudyTables(spark, tables_dir)
    path = out or work_path(spark, "alignment")
    write_table(profiles.clean_samples(t.profiles, t.n_features).select("domain", "entity_id", "features"), f"{path}/samples")
    samples = spark.read.parquet(f"{path}/samples")
    means = {d: np.zeros(t.n_features) for d in ("source", "target")} | gene_means(samples, "domain")
    products = cross_products(samples, "domain", means)
    empty = np.zeros((t.n_features, t.n_features))
    source, target = (covariance(products[d]) if d in products else empty for d in ("source", "target"))
    # spreads over the samples that have a value
    counts = value_counts(samples, "domain")
    spread = {d: np.sqrt(np.diag(products[d])[:-2] / np.maximum(counts[d], 1)) if d in products else np.zeros(t.n_features) for d in means}
    constant = spread["source"] <= 1e-12
    by_gene = np.where(constant, 0.0, spread["target"] / np.where(constant, 1.0, spread["source"]))
    same = np.eye(t.n_features)
    turns = {"none": None, "gene": np.diag(by_gene), "covariance": _root(target + same, 0.5) @ _root(source + same, -0.5)}

    own = labels.source_labels(t.sheet, tasks or STUDY_TASKS)
    cohorts = samples.where("domain = 'source'").join(own, "entity_id").select("task", "entity_id", F.col("label").cast("int"), "features")
    sizes = {(r["task"], r["label"]): r["count"] for r in cohorts.groupBy("task", "label").count().collect()}
    usable = [k for k in tasks or STUDY_TASKS if (k, 0) in sizes and (k, 1) in sizes]
    cohorts = cohorts.where(F.col("task").isin(usable))
    own_products = cross_products(cohorts, "task", {k: means["source"] for k in usable}, label="label") if usable else {}
    norm = np.linalg.norm(target)
    gaps = {name: float(np.linalg.norm((source if turn is None else turn @ source @ turn.T) - target) / norm) if norm else None
            for name, turn in turns.items()}
    rows, weights = [], {}
    for task in usable:
        models = []
        for k, (name, turn) in enumerate(turns.items()):
            moved = own_products[task].copy()
            if turn is not None:
                moved[:-2] = turn @ moved[:-2]
                moved[:, :-2] = moved[:, :-2] @ turn.T
            center = means["source"] if turn is None else means["target"]
            models.append(PenaltyPath(task, moved, center).model(penalty))
            rows.append((task, name, k, sizes[task, 0] + sizes[task, 1], gaps[name]))
        weights[task] = np.array([m.intercept for m in models]), np.stack([m.weights for m in models]), means["target"]
    studied = spark.createDataFrame(rows, "task string, alignment string, k int, source_n bigint, gap double")
    patients = target_cohorts(t, tasks or STUDY_TASKS, f"{path}/patients")
    test = metrics.auroc(scores(patients, weights).select("task", "label", F.posexplode("scores").alias("k", "score")), ["task", "k"])
    return studied.join(test, ["task", "k"], "left").select(
        "task", "alignment", "source_n", F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).cast("bigint").alias("target_n"),
        F.col("auroc").alias("test_auroc"), "gap")
