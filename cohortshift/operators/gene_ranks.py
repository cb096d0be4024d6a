"""Rank sums of every gene at once, from whole vectors instead of one row per value.

Each task turns its samples' vectors into one list of scores per gene and class, so a shuffled
value takes 8 bytes and no row of its own.  The lists of a gene then meet in one task, where they are folded
to distinct scores.  Genes with more values than one task should sort are first divided
into ranges of scores; equal scores are always in the same range, so the sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortshift.operators.moments import matrix_of, slices

#: Values of one gene that a task sorts at a time.
MOST_VALUES = 1 << 22

BY = ["domain", "task", "gene_pos"]


def score_ranges(samples: DataFrame, n: int, most_values: int = MOST_VALUES) -> dict[str, np.ndarray]:
    """Per domain the scores, a row per cut, that divide each gene's values into ranges of about ``most_values``.

    n: about how many samples there are.  The cuts come from some 64 samples for each range; they only decide
    how the work is divided.
    """
    parts = -(-n // most_values)
    if parts < 2:
        return {}
    some = samples.where(F.pmod(F.xxhash64("entity_id"), F.lit(n)) < 64 * parts)
    cuts = (some.select("domain", F.posexplode("features").alias("gene_pos", "score")).groupBy("domain", "gene_pos")
            .agg(F.percentile("score", [k / parts for k in range(1, parts)]).alias("cuts")).orderBy("gene_pos").collect())
    # a gene without a value in these samples stays whole
    return {d: np.array([r["cuts"] or [np.inf] * (parts - 1) for r in cuts if r["domain"] == d]).T for d in {r["domain"] for r in cuts}}


def _lists(values: np.ndarray, chosen: np.ndarray) -> pa.Array:
    """The chosen values of each row as a list."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(chosen.sum(1))), pa.int32()), pa.array(values[chosen]))


def _scores_by_gene(samples: DataFrame, ranges: dict[str, np.ndarray]) -> DataFrame:
    """The scores of responders (pos) and of others (neg), in a row for each gene, range and some of the samples."""

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            domains = batch.column("domain").to_numpy(zero_copy_only=False)
            known = [{x["task"]: x["label"] for x in own} for own in batch.column("labels").to_pylist()]
            every = matrix_of(batch.column("features"))
            for domain in sorted(set(domains)):
                cuts = ranges.get(domain, ())
                for task in sorted(set().union(*known)):
                    label = np.array([own.get(task, -1) if d == domain else -1 for own, d in zip(known, domains, strict=True)])
                    own = label >= 0
                    values, label = np.ascontiguousarray(every[own].T), label[own]
                    part = sum((values > cut[:, None] for cut in cuts), np.zeros(values.shape, np.int32))
                    for k in range(len(cuts) + 1):
                        there = ~np.isnan(values) & (part == k)
                        genes = np.flatnonzero(there.any(1))
                        n, found, there = len(genes), values[genes], there[genes]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([domain] * n, pa.string()), pa.array([task] * n, pa.string()), pa.array(genes, pa.int32()),
                             pa.array([k] * n, pa.int32()), _lists(found, there & (label == 1)), _lists(found, there & (label == 0))],
                            names=[*BY, "part", "pos", "neg"])

    return samples.select("domain", "labels", "features").mapInArrow(
        turn, "domain string, task string, gene_pos int, part int, pos array<double>, neg array<double>")


class _Scores:
    """One range of a gene's scores, folded to distinct ones as they come."""

    def __init__(self) -> None:
        self.scores, self.counts = np.zeros(0), np.zeros((2, 0))
        self.waiting: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
        self.size = 0

    def add(self, *found: np.ndarray) -> None:
        for own, new in zip(self.waiting, found, strict=True):
            own.append(new)
            self.size += len(new)
        if self.size > max(len(self.scores), 1 << 20):
            self.fold()

    def fold(self) -> None:
        pos, neg = (np.concatenate(own) for own in self.waiting)
        scores, place = np.unique(np.concatenate((self.scores, pos, neg)), return_inverse=True)
        old, ends = len(self.scores), len(self.scores) + len(pos)
        counts = np.stack((np.bincount(place[old:ends], minlength=len(scores)), np.bincount(place[ends:], minlength=len(scores)))).astype(float)
        counts[:, place[:old]] += self.counts
        self.scores, self.counts, self.waiting, self.size = scores, counts, ([], []), 0

    def sums(self) -> tuple[float, ...]:
        self.fold()
        pos, neg = self.counts
        above, same = pos.sum() - np.cumsum(pos), pos + neg
        return tuple(map(float, ((neg * (above + pos / 2)).sum(), len(same), pos.sum(), neg.sum(), (same**3 - same).sum())))


def _rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank sums of each range of a gene's scores, whose lists come one after the other."""
    names = [*BY, "part", "ranked", "scores", "P", "N", "ties"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int32()] + [pa.float64()] * 5
    key, held = None, _Scores()

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=names)

    for batch in batches:
        done = []
        lists = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in (batch.column("pos"), batch.column("neg"))]
        for row, own in enumerate(zip(*(batch.column(c).to_pylist() for c in names[:4]), strict=True)):
            if own != key:
                if key:
                    done.append((*key, *held.sums()))
                key, held = own, _Scores()
            held.add(*(values[ends[row]:ends[row + 1]] for ends, values in lists))
        if done:
            yield rows(done)
    if key:
        yield rows([(*key, *held.sums())])


def gene_rank_sums(samples: DataFrame, n: int, most_values: int = MOST_VALUES) -> DataFrame:
    """What ``metrics.rank_sums`` gives for every domain, task and gene, from (domain, entity_id, labels, features).

    labels: an array of (task, label), each task once.  n: about how many samples there are.
    """
    lists = _scores_by_gene(samples, score_ranges(samples, n, most_values))
    ranked = lists.repartition(*BY, "part").sortWithinPartitions(*BY, "part").mapInArrow(
        _rank, "domain string, task string, gene_pos int, part int, ranked double, scores double, P double, N double, ties double")
    higher = Window.partitionBy(*BY).orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    whole = ranked.withColumn("ranked", F.col("ranked") + F.col("N") * F.coalesce(F.sum("P").over(higher), F.lit(0.0)))
    return whole.groupBy(*BY).agg(*[F.sum(c).alias(c) for c in ("ranked", "scores", "P", "N", "ties")])
