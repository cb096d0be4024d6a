"""Operators on small rows built here, against hand-worked values and brute force."""

import itertools
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortshift.functions import columns as C
from cohortshift.operators import losses, profiles
from cohortshift.operators.ranking import hash_bucket, quantile_buckets, row_numbers


def _ids(spark, n, prefix="X-"):
    return spark.createDataFrame([(f"{prefix}{i}",) for i in range(n)], "sample_id string")


def test_bucketed_row_numbers_equal_a_plain_window(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3).alias("g"))
    h = df.withColumn("h", C.seeded_key(9, "id")).withColumn("b", hash_bucket("h", 1))
    ours = row_numbers(h, ["g"], "b", [F.col("h"), F.col("id")])
    plain = h.withColumn("rn2", F.row_number().over(Window.partitionBy("g").orderBy("h", "id")))
    assert ours.join(plain, ["id"]).where("rn != rn2").count() == 0


CURVES = [
    ([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1], 0.75, 0.791667),
    ([0.9, 0.9, 0.7, 0.4, 0.4, 0.1], [1, 0, 1, 0, 1, 0], 0.666667, 0.655556),
    ([0.5, 0.5, 0.5, 0.5], [1, 0, 0, 0], 0.5, 0.625),
    ([0.9, 0.1], [0, 1], 0.0, 0.25),
]


def test_domain_losses_small_cases(spark):
    df = spark.createDataFrame([("source", 0.8), ("source", 0.6), ("target", 0.3)], "domain string, prob double")
    assert losses.domain_bce(df).first()["loss"] == pytest.approx(0.361830, abs=1e-6)
    logit = lambda p: math.log(p / (1 - p))
    ce = spark.createDataFrame([("source", 0.0, logit(0.8)), ("source", 0.0, logit(0.6)), ("target", 0.0, logit(0.3))],
                               "domain string, l0 double, l1 double")
    assert losses.domain_cross_entropy(ce).first()["loss"] == pytest.approx(0.363548, abs=1e-6)
    with pytest.raises(ValueError):
        losses.domain_cross_entropy(ce, reduction="none")


def test_orthogonality_and_heuristic_small_cases(spark):
    df = spark.createDataFrame([("g", [3.0, 4.0], [0.0, 2.0]), ("g", [1.0, 0.0], [1.0, 1.0])],
                               "g string, shared array<double>, private array<double>")
    assert losses.orthogonality_loss(df, ["g"]).first()["loss"] == pytest.approx(0.712130, abs=1e-6)
    h = df.withColumnRenamed("shared", "hidden").withColumnRenamed("private", "focal")
    assert losses.heuristic_loss(h, ["g"]).first()["loss"] == pytest.approx(4.077107, abs=1e-6)


def test_replicates_average_skips_missing(spark):
    df = spark.createDataFrame([("TCGA-AA-0001", [1.0, None]), ("TCGA-AA-0001", [3.0, 4.0])],
                               "entity_id string, features array<double>")
    r = profiles.collapse_replicates(df).first()
    assert r["features"] == [2.0, 4.0] and r["n_samples"] == 2


def test_noise_is_reproducible_and_per_stream(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"), F.array_repeat(F.lit(0.0), 4).alias("v"))
    a = df.select(C.add_noise("v", "k", 0.1, 5, "shared").alias("n"))
    b = df.repartition(3).select(C.add_noise("v", "k", 0.1, 5, "shared").alias("n"))
    c = df.select(C.add_noise("v", "k", 0.1, 5, "private").alias("n"))
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert sorted(map(str, a.collect())) != sorted(map(str, c.collect()))
    stats = a.select(F.explode("n").alias("x")).agg(F.avg("x"), F.stddev("x")).first()
    assert abs(stats[0]) < 0.01 and stats[1] == pytest.approx(0.1, rel=0.05)


def test_run_key_format(spark):
    df = spark.createDataFrame([(200, 32, 2.0), (1000, 8, 0.5), (5, 4, 0.0001)],
                               "pretrain_num_epochs int, latent_dim int, trade_off double")
    keys = [r[0] for r in df.select(C.run_key(["pretrain_num_epochs", "latent_dim", "trade_off"])).collect()]
    assert keys == ["pretrain_num_epochs_200_latent_dim_32_trade_off_2.0",
                    "pretrain_num_epochs_1000_latent_dim_8_trade_off_0.5",
                    "pretrain_num_epochs_5_latent_dim_4_trade_off_0.0001"]


def test_response_schemes(spark):
    # made-up response categories, with padding and case variants
    df = spark.createDataFrame([(" sd ",), ("mSD",), ("Complete Response",), ("NE",)], "response string")
    rec = {r[0]: r[1] for r in df.select("response", C.response_label("response")).collect()}
    mrec = {r[0]: r[1] for r in df.select("response", C.response_label("response", "mRECIST")).collect()}
    assert rec == {" sd ": 0, "mSD": None, "Complete Response": 1, "NE": None}
    assert mrec["mSD"] == 1 and mrec[" sd "] is None


def test_quantile_buckets_give_plain_window_running_sums(spark):
    from cohortshift.operators.ranking import quantile_buckets, running_sums

    df = spark.range(3000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7919 % 1000).cast("double").alias("s"),
                                  F.lit(1).alias("one"))
    b = quantile_buckets(df, ["g"], "s", n_buckets=16, rows_per_bucket=10)
    assert b.select("_bucket").distinct().count() > 8
    ours = running_sums(b.withColumn("id", F.monotonically_increasing_id()), ["g"], "_bucket",
                        [F.desc("s"), F.col("id")], {"c": F.col("one")}, bucket_descending=True)
    w = Window.partitionBy("g").orderBy(F.desc("s"), F.col("id")).rowsBetween(Window.unboundedPreceding, 0)
    plain = ours.withColumn("c2", F.sum("one").over(w))
    assert plain.where("c != c2").count() == 0


def test_domain_bce_per_row_terms(spark):
    df = spark.createDataFrame([("source", 0.8), ("target", 0.3), ("source", 0.0)], "domain string, prob double")
    rows = {(r["domain"], r["prob"]): r["loss"] for r in losses.domain_bce(df, reduction="none").collect()}
    assert rows[("source", 0.8)] == pytest.approx(-0.5 * math.log(0.8))
    assert rows[("target", 0.3)] == pytest.approx(-0.5 * math.log(0.7))
    assert rows[("source", 0.0)] == pytest.approx(50.0)


def test_clean_ids_keep_the_same_samples_as_full_rows(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("X-copies", "c", "p", t1, [1.0, 2.0, None]),
        ("X-copies", "c", "p", t1, [1.0, 2.0, None]),
        ("X-copies", "c", "p", t0, [9.0, 9.0, 9.0]),
        ("X-nullpos", "c", "p", t1, [None, 1.0, 2.0]),
        ("X-nullpos", "c", "p", t1, [1.0, None, 2.0]),
        ("X-negzero", "c", "p", t1, [-0.0, 1.0, 2.0]),
        ("X-negzero", "c", "p", t1, [0.0, 1.0, 2.0]),
        ("X-cohort", "a", "p", t1, [1.0, 1.0, 1.0]),
        ("X-cohort", "b", "p", t1, [1.0, 1.0, 1.0]),
        ("X-nan", "c", "p", t1, [float("nan"), 1.0, 1.0]),
        ("X-nan", "c", "p", t1, [None, 1.0, 1.0]),
        ("X-later", "c", "p", t0, [1.0, 1.0, 1.0]),
        ("X-later", "c", "p", t0, [2.0, 1.0, 1.0]),
        ("X-later", "c", "p", t1, [3.0, 1.0, 1.0]),
        ("TCGA-AB-0001-01", "c", "p", t1, [1.0, 2.0, 3.0]),
        ("X-short", "c", "p", t1, [1.0, 2.0]),
    ]
    df = spark.createDataFrame(rows, "sample_id string, cohort string, platform string, received_at timestamp, "
                                     "features array<float>")
    full = profiles.clean_samples(df, 3).drop("features")
    ids = profiles.clean_ids(df, 3)
    assert sorted(full.collect()) == sorted(ids.select(*full.columns).collect())
    kept = {r["sample_id"] for r in ids.collect()}
    # NaN is cleaned to NULL, and -0.0 equals 0.0, so those rows are copies
    assert kept == {"X-copies", "X-negzero", "X-nan", "X-later", "TCGA-AB-0001-01"}


def test_large_groups_are_cut_into_even_buckets(spark):
    """Also a group whose key is null; buckets follow the order of the key."""
    rows = spark.range(40_000).select(F.when(F.col("id") % 4 == 0, "small").alias("g"), (F.col("id") * F.col("id")).alias("x"))
    got = (quantile_buckets(rows, ["g"], "x", n_buckets=32, rows_per_bucket=10_000).groupBy("g", "_bucket")
           .agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("low").collect())
    large = [r for r in got if r["g"] is None]
    assert [r["n"] for r in got if r["g"] == "small"] == [10_000]
    assert len(large) == 32 and sum(r["n"] for r in large) == 30_000 and max(r["n"] for r in large) < 3_000
    assert [r["_bucket"] for r in large] == list(range(32))
    assert all(a["high"] < b["low"] for a, b in zip(large, large[1:], strict=False))


def test_large_groups_with_few_keys_are_cut_at_each_key(spark):
    rows = spark.range(40_000).select("id", (F.col("id") % 20).alias("x"))
    got = quantile_buckets(rows, [], "x", n_buckets=64, rows_per_bucket=10_000, row_cols=["id"]).groupBy("_bucket").count().collect()
    assert [r["count"] for r in got] == [2000] * 20
