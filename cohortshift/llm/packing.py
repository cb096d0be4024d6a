"""Packing of token sequences with a controlled mixture of sources."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortshift.llm.bpe import BpeTokenizer, encoder
from cohortshift.llm.scratch import Scratch

#: Rounds whose running totals are taken in one window.
ROUNDS = 4096
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"


def token_table(docs: DataFrame, tokenizer: BpeTokenizer, end_id: int, scratch: Scratch) -> DataFrame:
    """A row for each of (id, queue, text): the row's number, how many tokens, and the tokens in two or four bytes each."""
    spec = tokenizer.spec

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = encoder(spec.value)
            small = np.uint16 if len(code.tokens) <= 2**16 else np.uint32
            ids, bounds = code.encode(batch.column(2))
            counts = np.diff(bounds) + 1
            ends = np.cumsum(counts)
            out = np.full(ends[-1] if len(ends) else 0, end_id, small)
            inner = np.ones(len(out), bool)
            inner[ends - 1] = False
            out[inner] = ids
            width = out.itemsize
            offsets = pa.py_buffer((np.r_[0, ends] * width).astype(np.int32))
            tokens = pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(out)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()), tokens],
                                             names=["id", "queue", "n", "tokens"])

    table = docs.mapInArrow(encode, "id bigint, queue bigint, n bigint, tokens binary")
    return scratch.save(table.withColumn("row", F.monotonically_increasing_id()))


def _layout(rows: DataFrame, window: int, weights: dict[str | None, float] | None) -> DataFrame:
    """Where each segment of (row, queue, n) goes: (row, start, length, position in the packed stream)."""
    spark = rows.sparkSession
    totals = rows.groupBy("queue", F.shiftright("row", 33).alias("part")).agg(F.sum("n").alias("n"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
    shares = totals.groupBy("queue").agg(F.sum("n").alias("share"))
    if weights is not None:
        given = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        given = given.select(F.xxhash64("source").alias("queue"), "weight")
        shares = shares.join(given, "queue", "left").select("queue", F.coalesce("weight", F.lit(1e-6)).alias("share"))
    all_shares = shares.agg(F.sum("share").alias("all"))
    quanta = shares.crossJoin(F.broadcast(all_shares)).select(
        "queue", (F.lit(float(window)) * F.col("share") / F.col("all")).alias("quantum"))
    offsets = offsets.join(quanta, "queue").select("queue", "part", "base", "quantum")

    segments = (rows.select("row", "queue", F.shiftright("row", 33).alias("part"), "n",
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(n - 1) div {window}"))).alias("k"))
                .withColumn("start", F.col("k") * window)
                .withColumn("length", F.least(F.lit(window), F.col("n") - F.col("start")))
                .join(offsets, ["queue", "part"]))
    in_queue = Window.partitionBy("queue", "part").orderBy("row", "k").rowsBetween(Window.unboundedPreceding, 0)
    served = (segments.withColumn("upto", F.col("base") + F.sum("length").over(in_queue))
              .withColumn("round", F.ceil(F.col("upto") / F.col("quantum")))
              .withColumn("span", F.expr(f"round div {ROUNDS}"))
              .select("row", "start", "length", "queue", "upto", "round", "span"))
    spans = served.groupBy("span").agg(F.sum("length").alias("n"))
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    in_span = Window.partitionBy("span").orderBy("round", "queue", "upto").rowsBetween(Window.unboundedPreceding, 0)
    return served.join(spans, "span").select(
        "row", "start", "length", (F.col("first") + F.sum("length").over(in_span) - F.col("length")).alias("position"))


def pack(docs: DataFrame, tokenizer: BpeTokenizer, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", window: int = 4096, end_id: int = 2,
         weights: dict[str | None, float] | None = None) -> DataFrame:
    """Fill sequences of ``window`` tokens so that sources stay at their target proportions.

    Deficit round-robin: each source is a queue of documents, long ones in segments of
    one window.  A round gives every queue its share of a window; a queue sends what its
    savings cover and carries the rest to the next round.  So a segment's round follows
    from the running total of its queue, which is a sum over the partitions before
    plus one within its own: deficits carry over windows and partitions without any task
    seeing a whole queue.  What the rounds send is laid end to end and cut at every window.

    weights: target proportions by source; default: each source's own share of the
    tokens, with which all queues run out together.  Sources without a weight come last.

    Returns a row per piece: doc_id, start (tokens of the document before it), length,
    doc_tokens, sequence_id, offset, and tokens (little-endian unsigned 32-bit ids).
    Each document ends with ``end_id``; null text counts as empty, so it is that id alone.
    Every row is packed, also repeated ones and those without id or source.  Only the last
    sequence can be shorter than a window.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    source = F.col(source_col).cast("string")
    table = token_table(docs.select(F.col(id_col).cast("bigint"), F.xxhash64(source), F.col(text_col).cast("string")),
                        tokenizer, end_id, scratch)
    placed = _layout(table.select("row", "queue", "n"), window, weights)
    sequence, offset = F.expr(f"position div {window}"), F.expr(f"position % {window}")
    fits = F.least(F.col("length"), F.lit(window) - offset)
    piece = F.struct("start", fits.alias("length"), sequence.alias("sequence_id"), offset.alias("offset"))
    rest = F.struct((F.col("start") + fits).alias("start"), (F.col("length") - fits).alias("length"),
                    (sequence + 1).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    cuts = placed.select("row", F.explode(F.when(fits < F.col("length"), F.array(piece, rest)).otherwise(F.array(piece))).alias("cut"))
    cuts = cuts.groupBy("row").agg(F.collect_list("cut").alias("cuts"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column(batch.schema.get_field_index("cuts"))
            per_row = np.diff(cuts.offsets.to_numpy())
            of = pa.array(np.repeat(np.arange(batch.num_rows), per_row))
            start, length, sequence_id, at = cuts.flatten().flatten()
            counts = batch.column(batch.schema.get_field_index("n"))
            tokens = batch.column(batch.schema.get_field_index("tokens")).to_pylist()
            rows = [np.frombuffer(t, np.uint16 if len(t) == 2 * n else np.uint32)
                    for t, n in zip(tokens, counts.to_pylist(), strict=True)]
            pieces = [rows[r][s:s + k].astype("<u4").tobytes()
                      for r, s, k in zip(of.to_pylist(), start.to_pylist(), length.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("id")).take(of), start, length, counts.take(of),
                 sequence_id, at, pa.array(pieces, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

    return table.join(cuts, "row").select("id", "n", "tokens", "cuts").mapInArrow(cut, PIECES).withColumnRenamed("doc_id", id_col)
