"""Near-duplicate vectors: random-hyperplane signs, exact cosines, connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortshift.llm.batches import whole_groups
from cohortshift.llm.graph import connected_components
from cohortshift.llm.scratch import Scratch

SKETCH = "id bigint, label string, vec_a bigint, vec_b bigint, unit binary, signs array<bigint>"


def sign_tables(rows: int, cosine: float, miss: float) -> tuple[int, int]:
    """Bits in a table's key and how many tables.

    Keys get longer with the number of rows, so that buckets of unrelated vectors stay
    small; the number of tables then follows from ``miss``, the probability that a pair
    at the threshold shares no bucket.
    """
    bits = min(24, max(8, ceil(log2(max(rows, 1) / 64))))
    share = (1 - acos(cosine) / pi) ** bits
    return bits, ceil(log(miss) / log(1 - share))


def _sketches(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    planes: dict[int, np.ndarray] = {}

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, (label, vector) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                if label is None or not vector or None in vector:
                    continue
                values = np.array(vector, float)
                top = np.abs(values).max()
                if np.isfinite(top) and top > 0:
                    values /= top  # neither very large nor very small components are lost in squares
                    found.append((row, label, values / np.sqrt(values @ values)))
            for size in {len(u) for _, _, u in found}:
                own = [f for f in found if len(f[2]) == size]
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, bits * tables))
                units = np.stack([u for _, _, u in own])
                signs = (units @ planes[size] > 0).reshape(len(own), tables, bits)
                keys = (signs * (1 << np.arange(bits, dtype=np.int64))).sum(2)
                label = [f"{size}:{x}" for _, x, _ in own]
                names = np.frombuffer(b"".join(xxhash.xxh3_128_digest(name.encode() + u.tobytes())
                                               for name, u in zip(label, units, strict=True)), np.int64).reshape(-1, 2)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r for r, _, _ in own])), pa.array(label), pa.array(names[:, 0]), pa.array(names[:, 1]),
                     pa.array([u.tobytes() for u in units]), lists], names=["id", "label", "vec_a", "vec_b", "unit", "signs"])

    return vectors.mapInArrow(sketch, SKETCH)


def _components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is connected with."""
    first = np.arange(len(linked))
    while True:
        new = np.minimum(first, np.where(linked, first, len(first)).min(axis=1))
        new = np.minimum(new, new[new])
        if (new == first).all():
            return first
        first = new


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   cosine: float = 0.93, miss: float = 1e-4, block: int = 1024) -> DataFrame:
    """Link rows of equal label whose cosine, in double precision, is ``cosine`` or more.

    Returns a row for every row: the id, n_links (other vectors linked with it), component_id
    (smallest id that links reach) and kept (the row has that id).

    - Vectors that are null, empty, zero or hold null or non-finite components, and those without
      label, are linked with nothing; so are pairs of unequal length.
    - Rows without id are linked with nothing, have no component and are kept.
    - Equal vectors are one node that counts as many; repeats of an id count once.

    Vectors that agree in all signs of some table are compared exactly.  A pair counts in the
    first table that brings it together, and each task returns sums and a spanning forest,
    not pairs.  A bucket of more than ``block`` vectors is compared in pairs of blocks by many tasks.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("vector"))
    bits, tables = sign_tables(rows.count(), cosine, miss)
    drawn = scratch.save(_sketches(rows.where("id is not null"), bits, tables))
    classes = scratch.save(drawn.groupBy("vec_a", "vec_b").agg(F.min("id").alias("node"), F.count_distinct("id").alias("size")))
    nodes = scratch.save(drawn.join(classes.withColumnRenamed("node", "id"), ["id", "vec_a", "vec_b"])
                         .dropDuplicates(["id", "vec_a", "vec_b"]).select("id", "label", "size", "unit", "signs"))
    keys = nodes.select("id", "label", F.posexplode("signs").alias("table", "key")).select(
        "id", "table", F.xxhash64("label", "table", "key").alias("bucket"))
    parts = (keys.groupBy("bucket").count().where("count > 1")
             .select("bucket", F.ceil(F.col("count") / block).alias("parts")))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    members = (keys.join(parts, "bucket").withColumn("own", own)
               .select("id", "table", "bucket", "own", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
               .select("id", "table", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
               .join(nodes, "id").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, ["bucket", "low", "high"]):
            ids, size, part = (table[c].to_numpy() for c in ("id", "size", "own"))
            turn = table["table"].to_numpy()
            across = table["low"].to_numpy() != table["high"].to_numpy()
            label = table["label"].to_pylist()
            units = table["unit"].to_pylist()
            signs = table["signs"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            out = []
            for begin, end in zip(first.tolist(), [*first[1:].tolist(), len(ids)], strict=True):
                if end - begin < 2 or len(set(label[begin:end])) > 1:
                    continue
                unit = np.frombuffer(b"".join(units[begin:end])).reshape(end - begin, -1)
                linked = unit @ unit.T >= cosine
                np.fill_diagonal(linked, False)
                if across[begin]:
                    own = part[begin:end]
                    linked &= own[:, None] != own[None, :]
                a, b = np.nonzero(linked)
                if not len(a):
                    continue
                here = signs[begin:end, :turn[begin]]
                counted = np.concatenate([~(here[a[k:k + 65536]] == here[b[k:k + 65536]]).any(axis=1) for k in range(0, len(a), 65536)])
                links = np.bincount(a[counted], size[begin:end][b[counted]], end - begin).astype(np.int64)
                out.append((ids[begin:end], ids[begin:end][_components(linked)], links))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["a", "b", "links"])

    found = scratch.save(members.mapInArrow(compare, "a bigint, b bigint, links bigint"))
    joined = drawn.join(classes, ["vec_a", "vec_b"])
    same = joined.where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    components = connected_components(found.select("a", "b").union(same), scratch)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    counts = (joined.select("id", "node", "size").distinct().join(links, "node", "left")
              .groupBy("id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    return (rows.select("id").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
