"""Packing of whole documents into as few token sequences as possible."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortshift.llm.bpe import BpeTokenizer, encoder
from cohortshift.llm.scratch import Scratch, small_broadcast

PIECES = "doc_id bigint, piece int, start bigint, length bigint, tokens binary, deal int, nth bigint"
PLACED = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, tokens binary"


def _best_fills(price: np.ndarray) -> np.ndarray:
    """For every room, the length to put in first for the highest total price; 0: leave one token empty.

    The knapsack's dynamic program; price[k] is what a piece of k tokens is worth, below 0 if there is none.
    """
    worth = np.zeros(len(price))
    first = np.zeros(len(price), int)
    for room in range(1, len(price)):
        value = price[1:room + 1] + worth[room - 1::-1]
        best = int(value.argmax())
        worth[room] = worth[room - 1]
        if value[best] > worth[room]:
            worth[room], first[room] = value[best], best + 1
    return first


def fill_plan(counts: np.ndarray, rounds: int = 64, columns: int = 256, rate: float = 0.05,
              lead: float = 4.0) -> list[tuple[int, dict[int, int]]]:
    """Fills of a sequence, (how many sequences, {length: pieces in each}), that use up all pieces.

    counts[k] pieces have k tokens, and the window is len(counts) - 1 tokens.  This solves the
    configuration program (as few fills as possible that cover the histogram) by multiplicative
    weights: every length has a price, a knapsack finds the most valuable fills, the lengths that
    are behind schedule get theirs, and prices rise for lengths behind schedule and fall for those
    ahead of it.  Long pieces are due earlier, ``lead`` tells how much, as short ones fill any gap.
    Fills are used whole numbers of times; what this leaves over goes to the fullest
    sequences with room for it, longest first.

    The plan's size depends on the window, rounds and columns, and not on the number of pieces.
    """
    window = len(counts) - 1
    lengths = np.arange(window + 1)
    left = counts.copy()
    price = lengths / window
    free: dict[int, list[tuple[int, dict[int, int]]]] = {}
    for turn in range(1, rounds + 1):
        if not left.any():
            break
        first = _best_fills(np.where(left > 0, price, -1.0)).tolist()
        due = counts * np.clip(1 - turn / rounds * (1 + lead * lengths / window), 0, 1)
        behind = left - due
        most = np.argsort(-behind * lengths, kind="stable")[:columns]
        for length in sorted(most[behind[most] > 0].tolist(), reverse=True):
            fill, room = {length: 1}, window - length
            while room:
                next_ = first[room]
                if next_:
                    fill[next_] = fill.get(next_, 0) + 1
                room -= next_ or 1
            times = min(max(1, int(behind[length]) // fill[length]), *(int(left[k]) // n for k, n in fill.items()))
            if times:
                for k, n in fill.items():
                    left[k] -= times * n
                free.setdefault(window - sum(k * n for k, n in fill.items()), []).append((times, fill))
        price *= np.exp(rate * (left - due) / np.maximum(counts, 1))

    rooms = sorted(free)

    def put(room: int, times: int, fill: dict[int, int]) -> None:
        if room not in free:
            free[room] = []
            insort(rooms, room)
        free[room].append((times, fill))

    for length in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[length])
        while pieces:
            at = bisect_left(rooms, length)
            room, times, fill = window, max(1, pieces // (window // length)), {}
            if at < len(rooms):
                room = rooms[at]
                times, fill = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            used = min(times, pieces)
            if times > used and fill:
                put(room, times - used, fill)
            each = min(room // length, pieces // used)
            put(room - each * length, used, fill | {length: fill.get(length, 0) + each})
            pieces -= used * each
    return [fill for fills in free.values() for fill in fills]


def _slots(plan: list[tuple[int, dict[int, int]]], window: int) -> list[np.ndarray]:
    """For each length the rows (first place, places in a sequence, first sequence, offset) of the fills that have it."""
    slots: list[list[tuple[int, int, int, int]]] = [[] for _ in range(window + 1)]
    places = [0] * (window + 1)
    sequence = 0
    for times, fill in plan:
        offset = 0
        for length, each in fill.items():
            slots[length].append((places[length], each, sequence, offset))
            places[length] += times * each
            offset += length * each
        sequence += times
    return [np.array(rows, np.int64).reshape(-1, 4) for rows in slots]


def pack_whole(docs: DataFrame, tokenizer: BpeTokenizer, id_col: str = "doc_id", text_col: str = "text",
               window: int = 2048, end_id: int = 0) -> DataFrame:
    """Put every document, with ``end_id`` after it, into one of as few sequences of ``window`` tokens as possible.

    Only documents longer than a window are cut, into pieces of a window and a rest.
    The fills are planned on the histogram of lengths alone (``fill_plan``).  The plan numbers the places
    of each length, and so does every task its pieces, so each piece finds its place by itself.

    Returns a row per piece: the id, piece (from 0), start (tokens of the document before it),
    length, sequence_id, offset in the sequence, and tokens (little-endian unsigned 32-bit ids).
    Null text counts as empty and is the end id alone.  Every row is packed, also repeated ones and those without id.
    """
    scratch = Scratch(docs.sparkSession, "bestfit")
    spec = tokenizer.spec

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(spec.value)
        small = np.uint16 if len(code.tokens) <= 2**16 else np.uint32
        deal = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)  # pieces of each length that this task has had
        for batch in batches:
            ids, bounds = code.encode(batch.column(1))
            counts = np.diff(bounds) + 1
            ends = np.cumsum(counts)
            out = np.full(ends[-1] if len(ends) else 0, end_id, small)
            inner = np.ones(len(out), bool)
            inner[ends - 1] = False
            out[inner] = ids
            pieces = -(-counts // window)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * window
            length = np.minimum(counts[doc] - start, window)
            by_length = np.argsort(length, kind="stable")
            of = length[by_length]
            nth = np.empty(len(of), np.int64)
            nth[by_length] = np.arange(len(of)) - np.searchsorted(of, of) + seen[of]
            seen += np.bincount(of, minlength=window + 1)
            places = pa.py_buffer((np.r_[0, np.cumsum(length)] * out.itemsize).astype(np.int32))
            tokens = pa.Array.from_buffers(pa.binary(), len(doc), [None, places, pa.py_buffer(out)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), tokens,
                 pa.array(np.full(len(doc), deal), pa.int32()), pa.array(nth)],
                names=["doc_id", "piece", "start", "length", "tokens", "deal", "nth"])

    pieces = scratch.save(docs.select(F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`").cast("string")).mapInArrow(encode, PIECES))
    dealt = scratch.save(pieces.groupBy("length", "deal").agg(F.count("*").alias("n")))
    counts = np.zeros(window + 1, np.int64)
    for row in dealt.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    slots = _slots(fill_plan(counts), window)
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    bases = scratch.save(dealt.select("length", "deal", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, piece, start, lengths, tokens, number = batch.columns
            length, nth = lengths.to_numpy(), number.to_numpy()
            sequence, offset = np.empty(len(nth), np.int64), np.empty(len(nth), np.int64)
            for k in np.unique(length).tolist():
                own = np.flatnonzero(length == k)
                first, each, first_sequence, first_offset = slots[k][np.searchsorted(slots[k][:, 0], nth[own], "right") - 1].T
                further, place_ = np.divmod(nth[own] - first, each)
                sequence[own], offset[own] = first_sequence + further, first_offset + place_ * k
            bounds = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset:tokens.offset + len(tokens) + 1]
            data = np.frombuffer(tokens.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]] if len(tokens) else np.zeros(0, np.uint8)
            width = len(data) // max(length.sum(), 1)
            wide = pa.py_buffer(data.view(np.uint16 if width == 2 else np.uint32).astype("<u4"))
            places = pa.py_buffer((np.r_[0, np.cumsum(length)] * 4).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [doc, piece, start, lengths, pa.array(sequence), pa.array(offset), pa.Array.from_buffers(pa.binary(), len(length), [None, places, wide])],
                names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "tokens"])

    numbered = pieces.join(small_broadcast(bases), ["length", "deal"]).select(
        "doc_id", "piece", "start", "length", "tokens", F.col("base") + F.col("nth"))
    return numbered.mapInArrow(place, PLACED).withColumnRenamed("doc_id", id_col)
