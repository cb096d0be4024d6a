"""How far the sources of each language differ in the words they use."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortshift.llm.scratch import Scratch, small_broadcast

#: Bytes of terms: letters, and everything that isn't ASCII.
_IN_TERM = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_FIRST_BYTES = np.array([(2**64 - 1) ^ (2 ** (64 - 8 * k) - 1) for k in range(9)], np.uint64)
COUNTS = "lang string, source string, term string, n bigint, docs bigint"
#: Cells of the largest matrix of sources and terms that is compared at once.
_CELLS = 4_000_000


def term_pointers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in lower case, and where each term begins, how long it is and which text it is in."""
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], offset_type)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.r_[False, _IN_TERM[raw], False]
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True  # a term ends with its text
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return np.r_[_LOWER[raw], np.zeros(8, np.uint8)], starts, ends - starts, np.searchsorted(bounds, starts, "right") - 1


def sorted_terms(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the pointers in which equal terms are neighbours, and where each run of equal terms begins.

    Multikey sorting with eight bytes as one character: all pointers are sorted by their
    terms' first eight bytes, then those of each run that is still open by the next eight.
    Equal terms stay in their given order.
    """
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))

    def characters(at: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[at] - depth, 0, 8)
        return words[np.minimum(starts[at] + depth, len(words) - 1)].astype(np.uint64) & _FIRST_BYTES[left]

    keys = characters(np.arange(len(starts)), 0)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(order), bool)
    new[1:] = keys[1:] != keys[:-1]
    open_ = np.arange(len(order))
    depth = 8
    while len(open_):
        begins = np.flatnonzero(new[open_])
        sizes = np.diff(np.r_[begins, len(open_)])
        longer = np.logical_or.reduceat(lengths[order[open_]] > depth, begins)
        goes_on = longer & (sizes > 1)
        open_ = open_[np.repeat(goes_on, sizes)]
        run = np.repeat(np.arange(goes_on.sum()), sizes[goes_on])
        keys = characters(order[open_], depth)
        inner = np.lexsort((keys, run))
        order[open_] = order[open_][inner]
        keys = keys[inner]
        new[open_[1:]] |= keys[1:] != keys[:-1]
        depth += 8
    return order, np.flatnonzero(new)


def _shard_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of (lang, source, text): how often each group has each term, and in how many texts."""
    for batch in batches:
        lang, source, text = batch.columns
        groups = pc.binary_join_element_wise(pc.binary_length(lang).cast("string"), lang, source, ":").dictionary_encode()
        group_of = np.asarray(groups.indices)
        first = pa.array(np.unique(group_of, return_index=True)[1])
        names = pa.StructArray.from_arrays([lang, source], ["lang", "source"]).take(first)
        data, starts, lengths, doc = term_pointers(text)
        by_group = np.argsort(group_of[doc], kind="stable")
        starts, lengths, doc = starts[by_group], lengths[by_group], doc[by_group]
        if not len(starts):
            continue
        order, runs = sorted_terms(data, starts, lengths)
        doc = doc[order]
        group = group_of[doc]
        new = np.r_[True, group[1:] != group[:-1]]
        new[runs] = True
        heads = np.flatnonzero(new)
        new_doc = new | np.r_[True, doc[1:] != doc[:-1]]
        docs = np.add.reduceat(new_doc, heads, dtype=np.int64)
        at, size = starts[order[heads]], lengths[order[heads]]
        ends = np.cumsum(size)
        letters = data[np.repeat(at - ends + size, size) + np.arange(ends[-1])]
        terms = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(np.r_[0, ends]), pa.py_buffer(letters)).cast(pa.string())
        named = names.take(pa.array(group[heads]))
        yield pa.RecordBatch.from_arrays([*named.flatten(), terms, pa.array(np.diff(np.r_[heads, len(new)])), pa.array(docs)],
                                         names=["lang", "source", "term", "n", "docs"])


def _share(count: Column, total: Column, terms: Column, scale: int, prior: int) -> Column:
    """1 + floor(scale * (count + prior) / (total + prior * terms)), exact also for very large counts."""
    top = (count + prior).cast("decimal(20,0)") * F.lit(scale).cast("decimal(10,0)")
    return F.call_function("div", top, (total + terms * prior).cast("decimal(20,0)")) + 1


def _distances(key: tuple, cells: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language over one part of its terms."""
    names = groups["source"]
    absent = groups["absent"].to_numpy()
    n = len(absent)
    total = np.zeros((n, n), np.int64)
    if cells.num_rows:
        source = pc.index_in(cells["source"], names.combine_chunks()).to_numpy()
        term = np.asarray(cells["term"].combine_chunks().dictionary_encode().indices)
        share = cells["p"].to_numpy()
        by_term = np.argsort(term, kind="stable")
        source, term, share = source[by_term], term[by_term], share[by_term]
        width = max(1, _CELLS // n)
        for low in range(0, term[-1] + 1, width):
            begin, end = np.searchsorted(term, [low, low + width])
            table = np.repeat(absent[:, None], min(width, term[-1] + 1 - low), 1)
            table[source[begin:end], term[begin:end] - low] = share[begin:end]
            for k in range(n - 1):
                far = np.abs(table[k + 1:] - table[k]).sum(1)
                total[k, k + 1:] += far
                total[k + 1:, k] += far
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    lang = pa.array([key[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(a).cast("string"), "item": names.take(b).cast("string"), "value": total[a, b]})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = 30, top: int = 50, scale: int = 1_000_000_000, prior: int = 5) -> DataFrame:
    """Distances between the sources of each language, and the terms each source favours.

    Terms are runs of letters, and of anything beyond ASCII, with A to Z in lower case.
    Every task sorts pointers to the terms of its texts, and runs of equal terms give
    the counts that are added up over all tasks.  A language keeps the terms that
    at least ``min_docs`` of its texts have.  A term's share in a source is
    1 + floor(scale * (count + prior) / (all counts + prior * kept terms)).

    Returns (lang, source, part, item, value, rank).  Part ``pair`` lists each other source of the
    language with the summed difference of all shares, the farthest first.  Part ``term`` lists the ``top``
    terms whose share in the source exceeds that in the language by most.  Equal values go by item.

    Null texts, languages and sources count as empty ones.  Repeated rows count each, and
    sources without terms have their pairs, too.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    text = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n)
            for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))]
    docs = docs.select(*text)
    by_source = scratch.save(docs.mapInArrow(_shard_counts, COUNTS).groupBy("lang", "source", "term")
                             .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = scratch.save(by_source.groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"))
                        .where(F.col("docs") >= min_docs).drop("docs"))
    cells = scratch.save(by_source.drop("docs").join(kept, ["lang", "term"]))
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(of_lang, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)), scale, prior)).otherwise(0)
    groups = scratch.save(groups.withColumn("absent", absent.cast("bigint")))
    shares = cells.join(small_broadcast(groups), ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms"), scale, prior).alias("p"),
        _share(F.col("all_n"), F.col("lang_total"), F.col("terms"), scale, prior).alias("q"))
    shares = scratch.save(shares)

    parts = shares.count() // 200_000 + 1
    spread = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part"))
    far = (dealt.groupBy("lang", "part").cogroup(spread.groupBy("lang", "part"))
           .applyInArrow(_distances, "lang string, source string, item string, value bigint")
           .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = far.select("*", F.lit("pair").alias("part"), F.row_number().over(order).alias("rank")).select(columns)
    favoured = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return pairs.union(favoured.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(columns))


# Reference SQL (DuckDB, documents as a view).
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
w AS (SELECT row, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM d),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM w GROUP BY ALL HAVING count(DISTINCT row) >= 30),
v AS (SELECT lang, count(*) AS terms, sum(n) AS total FROM kept GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n, k.n AS lang_n
          FROM g JOIN kept k ON g.lang = k.lang LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
p AS (SELECT lang, source, term, n, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * terms) AS p,
             1 + 1000000000 * (lang_n + 5) // (total + 5 * terms) AS q FROM cells JOIN v USING (lang)),
pairs AS (SELECT a.lang, a.source, b.source AS item,
                 coalesce((SELECT sum(abs(x.p - y.p)) FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term
                           WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
          FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source),
terms AS (SELECT lang, source, term AS item, (p - q)::BIGINT AS value FROM p WHERE n > 0 AND p > q),
both_ AS (SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL SELECT lang, source, 'term', item, value FROM terms),
r AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank FROM both_)
SELECT * FROM r WHERE part = 'pair' OR rank <= 50"""
