"""Exact row numbers and running totals without putting a whole group in one task.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task.  Here the order is first cut into *buckets* that respect it (a prefix of
a uniform hash, or quantile ranges of a numeric key).  A small table of
per-bucket totals gets its running sums by a window over buckets, and each
row then only needs a window within its own (group, bucket).  The result is
the exact row number or running sum of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_bucket(hex_key: str, hex_digits: int = 3) -> Column:
    """Bucket from the leading hex digits of an md5 key: ``16**hex_digits`` even buckets."""
    return F.conv(F.substring(F.col(hex_key), 1, hex_digits), 16, 10).cast("int")


def quantile_buckets(df: DataFrame, group_cols: list[str], key: str, n_buckets: int = 1024,
                     out: str = "_bucket", rows_per_bucket: int = 4096, row_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: a bucket number non-decreasing in ``key`` within each group.

    Groups of at most ``rows_per_bucket`` rows are one bucket.  Larger groups
    are cut at ``n_buckets - 1`` quantiles of some of their keys (the bucket is
    the number of cut points below the row's key).  A hash picks about 16 keys for
    each bucket, so a group's sample is small however large the group is, and a
    repeated task finds the same cut points.  Where many rows share a key, ``row_cols``
    must tell them apart, so that rows are picked and not all or none of a key.  They only decide how rows are
    divided; every row is in a bucket.
    """
    keys = list(group_cols) or ["_all"]
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
    k = F.col(key).cast("double")
    big = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_bucket)
    picked = F.pmod(F.xxhash64(k, *row_cols), F.lit(1 << 40)) < F.lit(16.0 * n_buckets * (1 << 40)) / F.col("_n")
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = _join_groups(df, big, keys).where(picked).groupBy(*keys).agg(F.percentile(k, probs).alias("_bounds"))
    out_df = (_join_groups(df, bounds, keys, "left")
              .withColumn(out, F.coalesce(F.size(F.filter("_bounds", lambda b: b < k)), F.lit(0)))
              .drop("_bounds"))
    return out_df.drop("_all") if not group_cols else out_df


def _join_groups(df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on group columns that may be null, which equality would drop."""
    renamed = other.withColumnsRenamed({c: f"_{c}_key" for c in keys})
    return df.join(renamed, [F.col(c).eqNullSafe(F.col(f"_{c}_key")) for c in keys], how).drop(*[f"_{c}_key" for c in keys])


def running_sums(df: DataFrame, group_cols: list[str], bucket: str, order: list[Column],
                 values: dict[str, Column], bucket_descending: bool = False) -> DataFrame:
    """Inclusive running sums of ``values`` along ``order`` within each group.

    ``bucket`` must be monotone in ``order`` (ascending, or descending with
    ``bucket_descending``).  Adds one column per value name, plus
    ``<name>_group`` with the group total.
    """
    totals = df.groupBy(*group_cols, bucket).agg(*[F.sum(v).alias(n) for n, v in values.items()])
    bo = F.desc(bucket) if bucket_descending else F.asc(bucket)
    before = Window.partitionBy(*group_cols).orderBy(bo).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols, bucket,
        *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_{n}_before") for n in values],
        *[F.sum(n).over(whole).alias(f"{n}_group") for n in values])
    within = Window.partitionBy(*group_cols, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = _join_groups(df, offsets, [*group_cols, bucket])
    for n, v in values.items():
        out = out.withColumn(n, F.col(f"_{n}_before") + F.sum(v).over(within)).drop(f"_{n}_before")
    return out


def row_numbers(df: DataFrame, group_cols: list[str], bucket: str, order: list[Column],
                out: str = "rn") -> DataFrame:
    """Exact 1-based row number along ``order`` within each group, plus ``<out>_group`` (group size).

    ``order`` must be a total order (end it with a unique key).
    """
    ranked = running_sums(df.withColumn("_one", F.lit(1)), group_cols, bucket, order,
                          {out: F.col("_one")})
    return ranked.drop("_one")
