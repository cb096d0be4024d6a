"""Training objectives as grouped aggregates, so one pass covers every group.

All inputs are vectors or scalars of a row; ``by`` names the grouping columns
(domain, platform, batch, epoch...).  Products that span rows, such as the
orthogonality matrix, are summed cell by cell with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortshift.functions.columns import cosine_similarity, focal_terms
from cohortshift.operators.ranking import quantile_buckets, row_numbers


def focal_loss(df: DataFrame, by: list[str], logit: str = "logit", label: str = "label",
               alpha: float = 0.25, gamma: float = 2.0, eps: float = 1e-9) -> DataFrame:
    """Mean focal loss and row count per group."""
    return df.groupBy(*by).agg(F.avg(focal_terms(logit, label, alpha, gamma, eps)).alias("loss"),
                               F.count(F.lit(1)).alias("rows"))


def masked_eval_loss(df: DataFrame, by: list[str], batch: str = "batch_id", logit: str = "logit",
                     label: str = "label", mask: str = "mask") -> DataFrame:
    """Mean over batches of the batch's mean focal loss on observed (mask 1) cells.

    Batches with no observed cell are skipped.
    """
    per_batch = (df.where(F.col(mask) > 0).groupBy(*by, batch)
                 .agg(F.avg(focal_terms(logit, label)).alias("_l")))
    return per_batch.groupBy(*by).agg(F.avg("_l").alias("loss"), F.count(F.lit(1)).alias("batches"))


def _row_sq_error(x: str, x_hat: str):
    d = F.zip_with(x, x_hat, lambda a, b: F.pow(a.cast("double") - b.cast("double"), 2))
    return F.aggregate(d, F.lit(0.0), lambda acc, v: acc + v)


def reconstruction_loss(df: DataFrame, by: list[str], x: str = "x", x_hat: str = "x_hat") -> DataFrame:
    """Mean squared error over all rows and cells of each group, and the row count."""
    return df.groupBy(*by).agg((F.sum(_row_sq_error(x, x_hat)) / F.sum(F.size(x))).alias("mse"),
                               F.count(F.lit(1)).alias("rows"))


def _unit(v: str, eps: float):
    return F.aggregate(F.col(v), F.lit(0.0), lambda acc, e: acc + e.cast("double") * e.cast("double"),
                       lambda acc: F.transform(v, lambda e: e.cast("double") / (F.sqrt(acc) + F.lit(eps))))


def orthogonality_loss(df: DataFrame, by: list[str], shared: str = "shared", private: str = "private",
                       eps: float = 1e-6) -> DataFrame:
    """Mean squared entry of ``M = sum_rows s p^T`` with rows scaled by ``1 / (norm + eps)``.

    Not a per-row quantity: it grows with the number of rows in the group.
    """
    s, p = _unit(shared, eps), _unit(private, eps)
    outer = F.flatten(F.transform(s, lambda a: F.transform(p, lambda b: a * b)))
    cells = df.select(*by, F.posexplode(outer).alias("_k", "_v"))
    m = cells.groupBy(*by, "_k").agg(F.sum("_v").alias("_m"))
    return m.groupBy(*by).agg(F.avg(F.col("_m") * F.col("_m")).alias("loss"))


def _separation_parts(df: DataFrame, keys: list[str], x: str, x_hat: str, shared: str, private: str,
                      eps: float = 1e-6) -> DataFrame:
    """Per group, from one pass: ``recon`` (mean squared error over cells), ``ortho``
    (mean squared entry of the summed outer products) and ``rows``.

    Each row is exploded into its outer-product entries; the row's squared
    error, cell count and the row itself are counted on its first entry (or its
    single NULL entry when it has no codes), so one aggregation by (group,
    entry) and one by group give all three.
    """
    s, p = _unit(shared, eps), _unit(private, eps)
    outer = F.flatten(F.transform(s, lambda a: F.transform(p, lambda b: a * b)))
    cells = df.select(*keys, _row_sq_error(x, x_hat).alias("_se"), F.size(x).alias("_c"),
                      F.posexplode_outer(outer).alias("_k", "_v"))
    first = F.col("_k").isNull() | (F.col("_k") == 0)
    m = cells.groupBy(*keys, "_k").agg(F.sum("_v").alias("_m"), F.sum(F.when(first, F.col("_se"))).alias("_se"),
                                       F.sum(F.when(first, F.col("_c"))).alias("_c"),
                                       F.count_if(first).alias("_n"))
    return m.groupBy(*keys).agg((F.sum("_se") / F.sum("_c")).alias("recon"),
                                F.avg(F.when(F.col("_k").isNotNull(), F.col("_m") * F.col("_m"))).alias("ortho"),
                                F.sum("_n").alias("rows"))


def separation_loss(df: DataFrame, by: list[str], x: str = "x", x_hat: str = "x_hat",
                    shared: str = "shared", private: str = "private", alpha: float = 1.0) -> DataFrame:
    """Reconstruction error plus ``alpha`` times orthogonality, per group."""
    keys = list(by) or ["_all"]
    if not by:
        df = df.withColumn("_all", F.lit(0))
    parts = _separation_parts(df, keys, x, x_hat, shared, private)
    return parts.select(*by, "recon", "ortho", (F.col("recon") + F.lit(alpha) * F.col("ortho")).alias("loss"))


def sequential_batches(df: DataFrame, by: list[str], order: list[str], size: int = 32) -> DataFrame:
    """Cut rows into consecutive batches of ``size`` along ``order`` (first column numeric or
    timestamp) within each group; the short last batch is kept.  Adds ``batch_id``."""
    first = order[0]
    key = F.col(first).cast("long") if dict(df.dtypes)[first] == "timestamp" else F.col(first)
    keyed = df.withColumn("_key", key)
    b = quantile_buckets(keyed, by, "_key", out="_ob", row_cols=order[1:])
    r = row_numbers(b, list(by), "_ob", [F.col(c) for c in order])
    return r.withColumn("batch_id", F.floor((F.col("rn") - 1) / size).cast("bigint")).drop(
        "rn", "rn_group", "_key", "_ob")


def holdout_loss(batched: DataFrame, by: list[str], batch: str = "batch_id", x: str = "x",
                 x_hat: str = "x_hat", shared: str = "shared", private: str = "private",
                 alpha: float = 1.0) -> DataFrame:
    """Sum over batches of (batch separation loss / batch rows), summed over ``by`` groups too.

    A short last batch weighs the most, as the division by rows is applied
    on top of a loss that is already a mean.
    """
    parts = _separation_parts(batched, [*by, batch], x, x_hat, shared, private)
    terms = parts.withColumn("_t", (F.col("recon") + F.lit(alpha) * F.col("ortho")) / F.col("rows"))
    return terms.agg(F.sum("_t").alias("loss"), F.count(F.lit(1)).alias("batches"))


def domain_bce(df: DataFrame, prob: str = "prob", domain: str = "domain", weight: str | None = None,
               reduction: str = "mean", by: list[str] = ()) -> DataFrame:
    """``0.5 (R_source(-w ln d) + R_target(-w ln(1 - d)))`` with logs floored at -100.

    ``R`` is the mean over the domain's rows (dividing by rows, not weights) or
    the sum.  Each domain counts equally whatever its size.  ``reduction='none'``
    returns the rows with their own term in ``loss``.
    """
    if reduction not in ("mean", "sum", "none"):
        raise ValueError(f"reduction must be 'mean', 'sum' or 'none', got {reduction!r}")
    d = F.col(prob).cast("double")
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    src = F.col(domain) == "source"
    term = -w * F.when(src, F.greatest(F.log(d), F.lit(-100.0))).otherwise(
        F.greatest(F.log(1 - d), F.lit(-100.0)))
    if reduction == "none":
        # each row's own term, halved as in the domain-balanced sum
        return df.withColumn("loss", F.lit(0.5) * term)
    red = F.avg if reduction == "mean" else F.sum
    per = df.groupBy(*by, domain).agg(red(term).alias("_r"))
    return per.groupBy(*by).agg((F.lit(0.5) * F.sum("_r")).alias("loss")).select(
        *by, F.lit(reduction).alias("reduction"), "loss")


def domain_cross_entropy(df: DataFrame, logit0: str = "l0", logit1: str = "l1", domain: str = "domain",
                         weight: str | None = None, reduction: str = "mean", by: list[str] = ()) -> DataFrame:
    """Two-logit softmax loss, class 1 for the source, pooled over all rows.

    ``reduction`` 'mean' (of the weighted terms over the rows) or 'sum';
    anything else is an error.
    """
    if reduction not in ("mean", "sum"):
        raise ValueError(f"reduction must be 'mean' or 'sum', got {reduction!r}")
    a, b = F.col(logit0).cast("double"), F.col(logit1).cast("double")
    m = F.greatest(a, b)
    lse = m + F.log(F.exp(a - m) + F.exp(b - m))
    own = F.when(F.col(domain) == "source", b).otherwise(a)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    term = w * (lse - own)
    agg = F.avg(term) if reduction == "mean" else F.sum(term)
    return df.groupBy(*by).agg(agg.alias("loss")).select(*by, F.lit(reduction).alias("reduction"), "loss")


def heuristic_loss(df: DataFrame, by: list[str], hidden: str = "hidden", focal: str = "focal") -> DataFrame:
    """Mean |focal| over all cells plus the mean over rows of ``(cos(hidden, focal) + 1)^2``."""
    abs_sum = F.aggregate(focal, F.lit(0.0), lambda acc, v: acc + F.abs(v.cast("double")))
    cos = cosine_similarity(hidden, focal)
    return df.groupBy(*by).agg(
        (F.sum(abs_sum) / F.sum(F.size(focal)) + F.avg(F.pow(cos + 1, 2))).alias("loss"))
