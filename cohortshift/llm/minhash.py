"""Near-duplicate texts: MinHash bands, sequential Bayesian pruning, exact confirmation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortshift.llm.batches import whole_groups
from cohortshift.llm.graph import connected_components
from cohortshift.llm.scratch import Scratch
from cohortshift.llm.words import WordHashes, lower_words_of, shingle_set

#: Signature positions; one byte of each is kept for comparing.
HASHES = 128
#: Positions compared at a time before the posterior is looked at again.
BATCH = 16


@dataclass(frozen=True)
class Similarity:
    """When two texts count as near-duplicates, and how much may be missed.

    shingle_words: words in a shingle.
    percent: texts are linked if 100 * |A and B| >= percent * |A or B| on their
        whole shingle sets.
    miss: probability that a pair at the threshold shares no band, and that the
        posterior wrongly prunes it at one of the comparisons.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-4
    bands: int = field(init=False)
    rows: int = field(init=False)

    def __post_init__(self) -> None:
        share = self.percent / 100
        fits = [(rows, bands) for rows in range(1, 17)
                if (bands := ceil(log(self.miss) / log(1 - min(share**rows, 1 - 1e-9)))) * rows <= HASHES]
        rows, bands = max(fits)
        object.__setattr__(self, "rows", rows)
        object.__setattr__(self, "bands", bands)

    def least_matches(self) -> np.ndarray:
        """Fewest equal positions after each batch at which a pair is still in the running.

        With a uniform prior, the posterior probability that the true agreement is
        at least t, after m of n positions were equal, is P(Binomial(n + 1, t) <= m).
        Kept bytes also agree by chance, one time in 256.
        """
        t = self.percent / 100
        t += (1 - t) / 256
        out = []
        for n in range(BATCH, HASHES + 1, BATCH):
            total, m = 0.0, -1
            while total < self.miss:
                m += 1
                total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            out.append(m)
        return np.array(out)


_RANDOM = np.random.default_rng(20240229)
_FACTORS = (_RANDOM.integers(0, 2**32, (HASHES, 1), np.uint32) | np.uint32(1))
_SHIFTS = _RANDOM.integers(0, 2**32, (HASHES, 1), np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a set that isn't empty."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 2048):
        values = _FACTORS * short[None, k:k + 2048]
        values += _SHIFTS
        np.minimum(low, values.min(axis=1), out=low)
    return low


def _kept_bytes(low: np.ndarray) -> np.ndarray:
    """A byte for each position, from bits that the minimum leaves random."""
    return ((low * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


SKETCH = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bytes binary, bands array<bigint>"


def sketches(docs: DataFrame, like: Similarity) -> DataFrame:
    """For every row of (id, text): set size, a 128-bit name of the set, signature bytes, band keys."""
    size, bands, rows = like.shingle_words, like.bands, like.rows

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, names, kept, keys = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(hashes.array(lower_words_of(text)), size)
                counts.append(len(shingles))
                name = xxhash.xxh3_128_digest(shingles.tobytes())
                names.append(name)
                if not len(shingles):
                    kept.append(None)
                    keys.append(None)
                    continue
                low = signature(shingles)
                kept.append(_kept_bytes(low).tobytes())
                part = low[:bands * rows].tobytes()
                step = 4 * rows
                keys.append([xxhash.xxh64_intdigest(part[k:k + step], k) >> 1 for k in range(0, len(part), step)])
            halves = np.frombuffer(b"".join(names), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.array(kept, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_a", "set_b", "bytes", "bands"])

    return docs.mapInArrow(sketch, SKETCH)


Confirm = Callable[[np.ndarray, np.ndarray], np.ndarray]


def forest(first: np.ndarray, kept: np.ndarray, least: np.ndarray,
           confirm: Confirm | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the similar rows of each group, one fewer than the rows they join.

    first: number of each group's first row; kept: signature bytes by row.  In
    every turn each group compares one row with those not yet joined to any,
    batch by batch of the signature, and drops pairs whose posterior is too low;
    ``confirm`` then decides on the survivors.  Joined rows get their turn, too, so
    the result connects exactly what all pairs would connect.
    """
    n = len(kept)
    state = np.zeros(n, np.int8)  # 0: not joined, 1: joined and waiting for its turn
    group = np.zeros(n, np.int64)
    group[first[1:]] = 1
    group = np.cumsum(group)
    rows = np.arange(n)
    out_a, out_b = [], []
    while len(rows):
        begins = np.flatnonzero(np.r_[True, group[rows[1:]] != group[rows[:-1]]])
        place = np.cumsum(np.bincount(begins, minlength=len(rows))) - 1
        order = state[rows].astype(np.int64) * n + (n - 1 - np.arange(len(rows)))
        top = np.maximum.reduceat(order, begins)
        turn = n - 1 - top % n  # position in rows of each group's row whose turn it is
        is_turn = np.zeros(len(rows), bool)
        is_turn[turn] = True
        waiting = ~is_turn & (state[rows] == 0)
        other = rows[waiting]
        pivot = rows[turn][place[waiting]]
        a, b = survivors(pivot, other, kept, least)
        if confirm is not None and len(a):
            good = confirm(a, b)
            a, b = a[good], b[good]
        out_a.append(a)
        out_b.append(b)
        state[b] = 1
        rest = rows[~is_turn]
        open_groups = np.zeros(group[-1] + 1, bool)
        open_groups[group[rest[state[rest] == 0]]] = True
        rows = rest[open_groups[group[rest]]]
    return np.concatenate(out_a or [rows]), np.concatenate(out_b or [rows])


def survivors(a: np.ndarray, b: np.ndarray, kept: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that no batch of signature positions rules out."""
    equal = np.zeros(len(a), np.int64)
    for k, enough in enumerate(least):
        if not len(a):
            break
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal += (kept[a, part] == kept[b, part]).sum(axis=1)
        good = equal >= enough
        a, b, equal = a[good], b[good], equal[good]
    return a, b


def _kept_rows(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def candidate_links(sets: DataFrame, like: Similarity, scratch: Scratch, most_rows: int) -> DataFrame:
    """Links (a, b) whose components hold together all pairs that share a band and survive pruning.

    sets: one row (id, bytes, bands) for each distinct shingle set.  Larger buckets
    are compared in parts of about ``most_rows``; what their parts leave apart is
    linked without comparing, for the exact confirmation to decide.
    """
    least = like.least_matches()
    keys = sets.select("id", F.posexplode("bands").alias("band", "key")).select(
        "id", F.xxhash64("band", "key").alias("bucket"))
    shared = (keys.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("least_id")).where("n > 1")
              .select("bucket", F.ceil(F.col("n") / most_rows).alias("parts"), "least_id"))
    members = (keys.join(shared, "bucket")
               .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
               .join(sets.select("id", "bytes"), "id")
               .select("bucket", "part", "id", "bytes", F.when(F.col("parts") > 1, F.col("least_id")).alias("least_id"))
               .repartition("bucket", "part").sortWithinPartitions("bucket", "part"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, ["bucket", "part"]):
            ids = table["id"].to_numpy()
            a, b = forest(first, _kept_rows(table["bytes"]), least)
            pairs = [(ids[a], ids[b])]
            if table["least_id"].null_count < table.num_rows:
                joined = np.zeros(len(ids), bool)
                joined[b] = True
                hub = table["least_id"].to_pandas().to_numpy()
                apart = np.flatnonzero(~joined & ~np.isnan(hub.astype(float)))
                pairs.append((ids[apart], np.array(table["least_id"].take(pa.array(apart)).to_pylist(), np.int64)))
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return scratch.save(members.mapInArrow(link, "a bigint, b bigint"))


def _confirmer(sets: list[np.ndarray], percent: int) -> Confirm:
    """Exact check on whole shingle sets."""

    def linked(x: np.ndarray, y: np.ndarray) -> bool:
        if not len(x) or percent * max(len(x), len(y)) > 100 * min(len(x), len(y)):
            return False
        both = np.concatenate((x, y))
        both.sort(kind="stable")
        same = int((both[1:] == both[:-1]).sum())
        return 100 * same >= percent * (len(both) - same)

    return lambda a, b: np.fromiter((linked(sets[i], sets[j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)),
                                    bool, len(a))


def confirmed_links(members: DataFrame, like: Similarity, scratch: Scratch) -> DataFrame:
    """Exact links within each group of rows (group, part, id, seek, text), enough to connect what is similar.

    Where ``seek`` is null, all rows of a part are compared.  Else only rows that seek are compared
    with all others, those of equal ``joined`` values left out.
    """
    least, size, percent = like.least_matches(), like.shingle_words, like.percent

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table, first in whole_groups(batches, ["group", "part"]):
            ids = table["id"].to_numpy()
            sets = [shingle_set(hashes.array(lower_words_of(t)), size) for t in table["text"].to_pylist()]
            kept = np.stack([_kept_bytes(signature(s)) for s in sets])
            confirm = _confirmer(sets, percent)
            if table["joined"].null_count:
                a, b = forest(first, kept, least, confirm)
            else:
                a, b = _links_of_seekers(first, kept, least, confirm, table["seek"].to_numpy(zero_copy_only=False),
                                         table["joined"].to_numpy().copy())
            yield pa.RecordBatch.from_arrays([pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64())],
                                             names=["a", "b"])

    members = members.repartition("group", "part").sortWithinPartitions("group", "part")
    return scratch.save(members.mapInArrow(link, "a bigint, b bigint"))


def _links_of_seekers(first: np.ndarray, kept: np.ndarray, least: np.ndarray, confirm: Confirm,
                      seek: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    out_a, out_b = [], []
    for begin, end in zip(first, np.r_[first[1:], len(kept)], strict=True):
        for row in begin + np.flatnonzero(seek[begin:end]):
            others = begin + np.flatnonzero(joined[begin:end] != joined[row])
            a, b = survivors(np.full(len(others), row), others, kept, least)
            while len(b):  # one link is enough for each component
                good = confirm(a[:64], b[:64])
                for x in b[:64][good]:
                    if joined[x] != joined[row]:
                        out_a.append(row)
                        out_b.append(x)
                        part = joined[begin:end]
                        part[part == joined[x]] = joined[row]
                a, b = a[64:], b[64:]
                open_ = joined[b] != joined[row]
                a, b = a[open_], b[open_]
    return np.array(out_a, np.int64), np.array(out_b, np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    like: Similarity | None = None, most_rows: int = 4096,
                    most_shingles: int = 4_000_000) -> DataFrame:
    """Group texts whose shingle sets are similar, directly or through others.

    Words are runs without ASCII white space, with A to Z in lower case.  Returns a row
    for every row of ``docs``: the id, n_shingles, component_id (smallest id of the
    group) and kept (the row has that id).

    - Equal shingle sets are one node, however many rows have them.
    - A text without words, or null, is linked with nothing.
    - A row without id is linked with nothing, has no component and is kept.
    - Rows that share an id are one node, linked with what any of them resembles.

    Banded signatures give candidates; in each bucket a few comparisons of
    signature batches prune pairs that are unlikely to reach the threshold.  The
    survivors' components are then compared on whole shingle sets, each text going
    to one task.  Components of more than ``most_rows`` texts or ``most_shingles``
    shingles are divided; a second pass compares what is left over with every part.
    """
    like = like or Similarity()
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    drawn = scratch.save(sketches(texts, like))
    named = drawn.where("id is not null and n_shingles > 0")
    classes = named.groupBy("set_a", "set_b").agg(F.min("id").alias("node"))
    classes = scratch.save(named.select("id", "set_a", "set_b", "n_shingles").distinct()
                           .join(classes, ["set_a", "set_b"]).select("id", "node", "set_a", "set_b", "n_shingles"))
    own = classes.where("id = node")
    sets = named.join(own.select("id", "set_a", "set_b"), ["id", "set_a", "set_b"]).dropDuplicates(
        ["id", "set_a", "set_b"]).select("id", "bytes", "bands")
    near = candidate_links(sets, like, scratch, most_rows)
    groups = connected_components(near, scratch)
    exact = _exact_links(texts, own, groups, like, scratch, most_rows, most_shingles)
    same = classes.where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    parts = connected_components(exact.union(same), scratch)
    return (drawn.join(parts.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _exact_links(texts: DataFrame, own: DataFrame, groups: DataFrame, like: Similarity, scratch: Scratch,
                 most_rows: int, most_shingles: int) -> DataFrame:
    sized = groups.join(own.select(F.col("id").alias("node"), "n_shingles"), "node")
    parts = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / most_rows), F.ceil(F.sum("n_shingles") / most_shingles)).alias("parts"))
    placed = sized.join(parts, "component").select(F.col("component").alias("group"), F.col("node").alias("id"), "parts")
    grouped = scratch.save(texts.where("id is not null").join(placed, "id")
                           .select("group", "parts", "id", "text", F.pmod(F.xxhash64("id"), "parts").alias("part")))
    links = confirmed_links(grouped.select("group", "part", "id", F.lit(None).cast("boolean").alias("seek"),
                                           F.lit(None).cast("bigint").alias("joined"), "text"), like, scratch)
    large = grouped.where("parts > 1")
    if large.isEmpty():
        return links
    # Texts outside the largest confirmed component of a divided group seek links in every part of it.
    joined = connected_components(links, scratch).withColumnRenamed("node", "id")
    large = scratch.save(large.join(joined, "id", "left").select(
        "group", "parts", "part", "id", "text", F.coalesce("component", "id").alias("joined")))
    main = (large.groupBy("group", "joined").count().groupBy("group")
            .agg(F.max(F.struct("count", "joined"))["joined"].alias("main"), F.sum("count").alias("all"),
                 F.max("count").alias("most")))
    main = main.select("group", "main", F.ceil((F.col("all") - F.col("most")) / most_rows).alias("blocks"))
    large = large.join(main, "group").where("blocks > 0")
    block = F.pmod(F.xxhash64(F.lit(1), "id"), F.col("blocks"))
    seeking = large.where("joined <> main").select(
        "group", "id", "text", "joined", F.lit(True).alias("seek"), block.alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    found = large.select("group", "id", "text", "joined", F.lit(False).alias("seek"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "part")
    pairs = seeking.union(found).select("group", F.xxhash64("block", "part").alias("part"), "id", "seek", "joined", "text")
    return links.union(confirmed_links(pairs, like, scratch))
