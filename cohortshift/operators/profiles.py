"""Expression profiles: validation, the clean sample table, domains and replicates.

A received row is *valid* when its feature vector is present and has exactly one
element per gene.  The clean sample table keeps, per ``sample_id``, the valid row
with the latest ``received_at``; exact copies count once, and a sample whose
latest time holds two different valid rows is dropped as ambiguous.

The cleaning is one aggregation by ``sample_id`` with partial (map-side)
aggregation, so exact copies and very large samples are folded before the
single exchange.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortshift.functions.columns import (
    SOURCE_PREFIX, TARGET_PREFIX, domain_of, entity_key, entity_of, has_nan, nan_to_null,
    normalize_cohort, strip_text,
)
from cohortshift.operators.moments import slices

PROFILE_COLUMNS = ["sample_id", "cohort", "platform", "received_at", "features"]


def feature_count(genes: DataFrame) -> int:
    """Vector width every profile must have: the number of genes in the index."""
    return genes.select("gene_pos").count()


def validation_reason(n_features: int, source_prefix: str = SOURCE_PREFIX,
                      target_prefix: str = TARGET_PREFIX):
    """First failing check of a received row, or 'ok' ('has_nan' rows stay usable)."""
    sid, feats = F.col("sample_id"), F.col("features")
    return (F.when(~(sid.startswith(source_prefix) | sid.startswith(target_prefix)), "unknown_prefix")
            .when(feats.isNull(), "null_features")
            .when(F.size(feats) != n_features, "wrong_length")
            .when(has_nan(feats), "has_nan")
            .otherwise("ok"))


def with_validation(profiles: DataFrame, n_features: int, source_prefix: str = SOURCE_PREFIX,
                    target_prefix: str = TARGET_PREFIX) -> DataFrame:
    return profiles.withColumn("reason", validation_reason(n_features, source_prefix, target_prefix))


def validation_summary(profiles: DataFrame, n_features: int) -> DataFrame:
    """Rows and distinct ids per (reason, platform), repeats included."""
    return (with_validation(profiles, n_features)
            .groupBy("reason", "platform")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("sample_id").alias("distinct_ids")))


def quarantined(profiles: DataFrame, n_features: int) -> DataFrame:
    """Rows ingestion does not use, with the reason (NaN-bearing rows are usable)."""
    return with_validation(profiles, n_features).where(~F.col("reason").isin("ok", "has_nan"))


def valid_rows(profiles: DataFrame, n_features: int) -> DataFrame:
    """Rows with a full-width vector, NaN elements turned into NULL."""
    return (profiles.where(F.col("features").isNotNull() & (F.size("features") == n_features))
            .withColumn("features", nan_to_null("features")))


def features_fingerprint(features: str = "features") -> list[Column]:
    """Two 64-bit hashes of a cleaned vector, position-sensitive for NULL elements.

    Spark's array hash skips NULL elements, so ``[NULL, 1]`` and ``[1, NULL]``
    would collide; NULL is first mapped to NaN, which a cleaned vector no
    longer holds.  The pair stands in for the vector where rows are only
    compared (a false match needs a 128-bit collision).
    """
    fx = F.transform(features, lambda x: F.coalesce(x, F.lit(float("nan")).cast("float")))
    return [F.xxhash64(F.lit(1), fx).alias("_h1"), F.xxhash64(F.lit(2), fx).alias("_h2")]


def latest_valid(profiles: DataFrame, n_features: int, prefixes: tuple[str, ...] | None = None,
                 with_features: bool = True, gene_pos: int | None = None) -> DataFrame:
    """The clean sample table: the latest valid version of every sample.

    One aggregation by ``sample_id``: ``max(struct(time, version))`` gives the
    latest time and the largest version at that time, ``min(struct(-time,
    version))`` the same time and the smallest version.  They agree exactly
    when the latest time holds a single distinct version, however many exact
    copies of it arrived.  Both are partial aggregates, so copies and hot
    samples fold map-side before the single exchange.  Vectors are compared by
    ``features_fingerprint``, and only the maximum carries one along.

    ``prefixes`` keeps only ids starting with one of them (pushed to the scan).
    Without ``with_features`` the result has no vector.  With ``gene_pos`` it has the
    ``value`` of that gene instead, and the exchange carries one number per sample.
    """
    df = profiles.select(*PROFILE_COLUMNS)
    if prefixes:
        cond = None
        for p in prefixes:
            c = F.col("sample_id").startswith(p)
            cond = c if cond is None else (cond | c)
        df = df.where(cond)
    version = ["cohort", "platform", "_h1", "_h2"]
    carried = ["value"] if gene_pos is not None else ["features"] if with_features else []
    df = valid_rows(df, n_features).select("*", *features_fingerprint())
    if gene_pos is not None:
        df = df.withColumn("value", F.get("features", F.lit(gene_pos)).cast("double"))
    t = F.col("received_at")
    g = df.groupBy("sample_id").agg(F.max(F.struct(t.alias("t"), *version, *carried)).alias("_hi"),
                                    F.min(F.struct((-F.unix_micros(t)).alias("t"), *version)).alias("_lo"))
    same = F.unix_micros(F.col("_hi.t")) == -F.col("_lo.t")
    for c in version:
        same = same & F.col(f"_hi.{c}").eqNullSafe(F.col(f"_lo.{c}"))
    return g.where(same).select("sample_id", "_hi.cohort", "_hi.platform", F.col("_hi.t").alias("received_at"),
                                *[f"_hi.{c}" for c in carried])


def tag_domain(df: DataFrame, source_prefix: str = SOURCE_PREFIX,
               target_prefix: str = TARGET_PREFIX) -> DataFrame:
    """Add ``domain`` from the id prefix and drop rows of neither domain."""
    return (df.withColumn("domain", domain_of("sample_id", source_prefix, target_prefix))
            .where(F.col("domain").isNotNull()))


def with_entity(df: DataFrame) -> DataFrame:
    return df.withColumn("entity_id", entity_of("sample_id", "domain"))


def clean_samples(profiles: DataFrame, n_features: int, domains: tuple[str, ...] = ("source", "target"),
                  with_features: bool = True, gene_pos: int | None = None, entities: DataFrame | None = None) -> DataFrame:
    """Clean samples of the requested domains with ``domain`` and ``entity_id``.

    With ``entities`` only samples of these ``entity_id`` are cleaned: the entity follows from the
    sample's id, so rows of others are dropped before the exchange.
    """
    prefixes = tuple({"source": SOURCE_PREFIX, "target": TARGET_PREFIX}[d] for d in domains)
    if entities is not None:
        profiles = with_entity(tag_domain(profiles)).join(entities.select("entity_id"), "entity_id", "left_semi")
    return with_entity(tag_domain(latest_valid(profiles, n_features, prefixes, with_features, gene_pos)))


def clean_ids(profiles: DataFrame, n_features: int, domains: tuple[str, ...] = ("source", "target")) -> DataFrame:
    """The clean sample table without vectors: which samples are kept, their domain,
    entity, cohort, platform and time."""
    return clean_samples(profiles, n_features, domains, with_features=False)


def ingest_profiles(profiles: DataFrame, n_features: int) -> DataFrame:
    """The clean sample table in its published shape."""
    return (clean_samples(profiles, n_features)
            .select("sample_id", "domain", "entity_id", normalize_cohort("cohort").alias("cohort"),
                    "platform", "received_at", "features"))


def collapse_replicates(samples: DataFrame, key: str = "entity_id") -> DataFrame:
    """Per-position mean of a patient's samples, missing values skipped.

    The vectors are shuffled once, as they are, and sorted by patient.  Each task then adds them up as they
    pass, holding the sums of one patient beside a slice of samples, however many samples a patient has.
    """

    def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches):
            ids = batch.column(0).dictionary_encode()
            first = np.flatnonzero(np.diff(ids.indices.to_numpy(), prepend=-1))
            names = batch.column(0).take(pa.array(first))
            sums = _sums(batch.column(1), first)
            if held and held[0] == names[0]:
                sums = _joined(held[1], sums)
            elif held:
                yield _means(pa.array([held[0].as_py()], names.type), held[1])
            yield _means(names[:-1], tuple(x[:-1] for x in sums))
            held = names[-1], tuple(x[-1:] for x in sums)
        if held:
            yield _means(pa.array([held[0].as_py()], held[0].type), held[1])

    own = samples.where(F.col(key).isNotNull() & F.col("features").isNotNull()).select(F.col(key).cast("string").alias(key), "features")
    return own.repartition(key).sortWithinPartitions(key).mapInArrow(average, f"`{key}` string, n_samples bigint, features array<double>")


Sums = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _sums(column: pa.Array, first: np.ndarray) -> Sums:
    """Samples, longest vector, and sums and counts of each position's values, for runs of vectors that begin at ``first``."""
    lengths = pc.list_value_length(column).to_numpy()
    cells = column.flatten()
    there = np.arange(lengths.max(initial=0)) < lengths[:, None]
    values, counts = np.zeros(there.shape), np.zeros(there.shape, np.int64)
    values[there] = pc.fill_null(cells, 0).to_numpy()
    counts[there] = cells.is_valid().to_numpy(zero_copy_only=False)
    return (np.diff(first, append=len(column)), np.maximum.reduceat(lengths, first),
            np.add.reduceat(values, first), np.add.reduceat(counts, first))


def _joined(held: Sums, sums: Sums) -> Sums:
    """Add the sums of a patient whose samples began earlier to the first row."""
    width = max(held[2].shape[1], sums[2].shape[1])
    old, new = ([np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in both[2:]] for both in (held, sums))
    n, longest = sums[0].copy(), sums[1].copy()
    n[0] += held[0][0]
    longest[0] = max(longest[0], held[1][0])
    for x, more in zip(new, old, strict=True):
        x[0] += more[0]
    return n, longest, *new


def _means(names: pa.Array, sums: Sums) -> pa.RecordBatch:
    n, longest, values, counts = sums
    there = np.arange(values.shape[1]) < longest[:, None]
    means = pa.array(values[there] / np.maximum(counts[there], 1), mask=counts[there] == 0)
    features = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(longest)), pa.int32()), means)
    return pa.RecordBatch.from_arrays([names, pa.array(n, pa.int64()), features], names=["entity_id", "n_samples", "features"])


def cohort_census(samples: DataFrame) -> DataFrame:
    """Kept samples, distinct entities and replicated entities per (domain, cohort)."""
    per_entity = (samples.withColumn("cohort", normalize_cohort("cohort"))
                  .groupBy("domain", "cohort", "entity_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_entity.groupBy("domain", "cohort")
            .agg(F.sum("n").cast("bigint").alias("samples"),
                 F.count(F.lit(1)).alias("entities"),
                 F.count_if(F.col("n") > 1).alias("replicated")))


def stack_domains(samples: DataFrame) -> DataFrame:
    """Domain label the adversary learns (source 1, target 0) and a unit weight."""
    return samples.select("sample_id",
                          F.when(F.col("domain") == "source", 1).otherwise(0).alias("domain_label"),
                          F.lit(1.0).alias("weight"))


def approx_patients_by_cohort(profiles: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct patients per cohort over every received patient row, valid or not.

    Large cohorts use a HyperLogLog++ sketch (relative error ``rsd``); cohorts
    whose estimate is under ``exact_below`` are counted exactly, which costs
    only a distinct over their own few rows.
    """
    rows = (profiles.where(F.col("sample_id").startswith(TARGET_PREFIX))
            .select(F.upper(strip_text("cohort")).alias("cohort"), entity_key("sample_id").alias("patient")))
    approx = rows.groupBy("cohort").agg(F.approx_count_distinct("patient", rsd).alias("approx"))
    small = approx.where(F.col("approx") < exact_below).select("cohort")
    exact = (rows.join(small, rows["cohort"].eqNullSafe(small["cohort"]), "left_semi")
             .groupBy("cohort").agg(F.countDistinct("patient").alias("exact")))
    out = approx.join(exact, approx["cohort"].eqNullSafe(exact["cohort"]), "left")
    return out.select(approx["cohort"], F.coalesce(exact["exact"], approx["approx"]).cast("bigint").alias("patients"))
