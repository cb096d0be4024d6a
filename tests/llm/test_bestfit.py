"""Whole documents in few sequences: every id once, no gaps, and hardly more sequences than tokens need."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortshift.llm.bestfit import fill_plan, pack_whole
from cohortshift.llm.bpe import BpeTokenizer
from cohortshift.llm.jobs import tokenizer_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document_is_packed_whole(spark, data_root, folder):
    # made-up rows: repeated ids, no id, no text, one text over several windows
    odd = [(1, "a"), (1, "a"), (None, None), (2, ""), (3, "word " * 5000)]
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(odd, "doc_id long, text string")).selectExpr("*", "1 as piece", "2 as length")
    rows = pack_whole(docs, BpeTokenizer(spark, tokenizer_path())).collect()
    library = Tokenizer.from_file(tokenizer_path())
    want = sorted((r["doc_id"] or 0, tuple(library.encode(r["text"] or "", add_special_tokens=False).ids + [0])) for r in docs.collect())
    firsts = [r for r in rows if r["piece"] == 0]
    assert len(firsts) == len(want)
    ids = {}
    for r in rows:
        ids.setdefault((r["doc_id"] or 0, r["start"]), []).append(tuple(np.frombuffer(r["tokens"], "<u4").tolist()))
        assert r["start"] == 2048 * r["piece"] and r["length"] == len(r["tokens"]) // 4
    assert sorted(t for v in ids.values() for t in v) == sorted(t[k:k + 2048] for _, t in want for k in range(0, len(t), 2048))
    for (doc, start), found in ids.items():
        assert sorted(found) == sorted(t[start:start + 2048] for d, t in want if d == doc and len(t) > start)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(ends.values()) // 2048) + 2


def best_fit(counts):
    """Sequences that best fit needs when it takes the longest pieces first."""
    window = len(counts) - 1
    rooms = []
    for length in range(window, 0, -1):
        for _ in range(counts[length]):
            fits = [r for r in rooms if r >= length]
            room = min(fits, default=window)
            if fits:
                rooms.remove(room)
            rooms.append(room - length)
    return len(rooms)


@pytest.mark.parametrize("low, high, n", [(1, 200, 1500), (60, 200, 1500), (65, 75, 1000), (100, 101, 50), (1, 2, 700)])
def test_plan_uses_all_pieces_in_few_fills(low, high, n):
    counts = np.bincount(np.random.default_rng(5).integers(low, high, n), minlength=201)
    plan = fill_plan(counts)
    used = np.zeros(201, int)
    for times, fill in plan:
        assert times > 0 and sum(length * each for length, each in fill.items()) <= 200
        for length, each in fill.items():
            used[length] += times * each
    assert (used == counts).all()
    assert sum(times for times, _ in plan) <= 1.02 * best_fit(counts) + 1


def test_no_rows(spark):
    assert fill_plan(np.zeros(100, int)) == []
    assert pack_whole(spark.createDataFrame([], "doc_id long, text string"), BpeTokenizer(spark, tokenizer_path())).count() == 0
