"""Probability of texts under a subword model, over all ways to segment them."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortshift.llm.bpe import byte_letters
from cohortshift.llm.scratch import Scratch
from cohortshift.llm.words import lower_words_of

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of words whose lattices are built at a time.
_TOGETHER = 1_000_000


def pieces_of(path: str) -> list[bytes]:
    """The subwords of a word-end BPE file in order of their ids; one that ends a word ends with a space."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {letter: b for b, letter in byte_letters().items()}
    special = {t["content"] for t in spec["added_tokens"]}
    out = []
    for piece, _ in sorted(spec["model"]["vocab"].items(), key=lambda x: x[1]):
        if piece not in special:
            inner = piece.removesuffix("</w>")
            out.append(bytes(byte_of[c] for c in inner) + b" " * (inner != piece))
    return out


class Lattice:
    """All segmentations of words into weighted subwords."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray) -> None:
        """scores: natural logarithm of each piece's probability."""
        self.scores = scores
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.array([len(p) for p in pieces])
        for size in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == size)
            data = np.frombuffer(b"".join(pieces[k] for k in own), np.uint8).reshape(-1, size)
            keys = np.zeros(len(own), np.uint64)
            for k in range(size):
                keys = keys * _STEP + data[:, k] + np.uint64(1)
            order = np.argsort(keys)
            self.by_length[size] = keys[order], own[order]

    def _edges(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where pieces begin and end, and which; left: bytes from each place to its word's end."""
        begins, ends, which = [], [], []
        keys = np.zeros(len(data), np.uint64)
        at = np.arange(len(data))
        for size in range(1, max(self.by_length) + 1):
            open_ = left[at] >= size
            at, keys = at[open_], keys[open_]
            if not len(at):
                break
            keys = keys * _STEP + data[at + size - 1] + np.uint64(1)
            if size in self.by_length:
                known, own = self.by_length[size]
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                found = known[place] == keys
                begins.append(at[found])
                ends.append(at[found] + size)
                which.append(own[place[found]])
        return np.concatenate(begins), np.concatenate(ends), np.concatenate(which)

    @staticmethod
    def _sweep(reach: np.ndarray, source: np.ndarray, target: np.ndarray, weight: np.ndarray, turn: np.ndarray) -> None:
        """Sum paths in log space, turn by turn; all edges into a place have the turn of that place."""
        order = np.lexsort((target, turn))
        source, target, weight, turn = source[order], target[order], weight[order], turn[order]
        cuts = np.flatnonzero(np.r_[True, turn[1:] != turn[:-1]])
        for begin, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(turn)], strict=True):
            goal = target[begin:end]
            value = reach[source[begin:end]] + weight[begin:end]
            first = np.flatnonzero(np.r_[True, goal[1:] != goal[:-1]])
            top = np.maximum.reduceat(value, first)
            safe = np.where(np.isfinite(top), top, 0)
            share = np.exp(value - np.repeat(safe, np.diff(np.r_[first, len(goal)])))
            with np.errstate(divide="ignore"):
                reach[goal[first]] = safe + np.log(np.add.reduceat(share, first))

    def run(self, words: list[bytes], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word; with counts, also how often each piece is expected in them."""
        if not words:
            return np.zeros(0), None if counts is None else np.zeros(len(self.scores))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
        # Each word has one place more than bytes: where it ends.
        last = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        left = last[word] - np.arange(len(data))
        begin, end, which = self._edges(data, left)
        depth = sizes[word] - left  # bytes before each place in its word
        source, target = begin + word[begin], end + word[begin]
        weight = self.scores[which]
        starts, ends = last - sizes + np.arange(len(words)), last + np.arange(len(words))
        forward = np.full(len(data) + len(words), -np.inf)
        forward[starts] = 0
        self._sweep(forward, source, target, weight, depth[begin] + end - begin)
        total = forward[ends]
        if counts is None:
            return total, None
        backward = np.full(len(forward), -np.inf)
        backward[ends] = 0
        self._sweep(backward, target, source, weight, left[begin])
        share = np.exp(forward[source] + weight + backward[target] - total[word[begin]])
        return total, np.bincount(which, share * counts[word[begin]], len(self.scores))


def _portions(words: list[bytes]) -> Iterator[slice]:
    begin, size = 0, 0
    for k, word in enumerate(words):
        size += len(word) + 1
        if size > _TOGETHER:
            yield slice(begin, k + 1)
            begin, size = k + 1, 0
    if begin < len(words):
        yield slice(begin, len(words))


def fit_scores(words: DataFrame, pieces: list[bytes], turns: int = 2) -> np.ndarray:
    """Log probabilities of the pieces, by expectation-maximisation.

    words: (word, n), all distinct words with their counts.  The first scores follow the vocabulary's
    order, in which frequent pieces come first.  Every turn sums the expected counts on the
    cluster, one number for each piece.
    """
    spark = words.sparkSession
    order = 1 / (np.arange(len(pieces)) + 100.0)
    scores = np.log(order / order.sum())
    for _ in range(turns):
        given = spark.sparkContext.broadcast((pieces, scores))

        def expect(batches: Iterable[pa.RecordBatch], given=given) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(*given.value)
            total = np.zeros(len(lattice.scores))
            for batch in batches:
                own, n = batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(float)
                for part in _portions(own):
                    total += lattice.run(own[part], n[part])[1]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["piece", "n"])

        sums = words.mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        expected = np.full(len(pieces), 0.01)
        expected[sums["piece"].to_numpy()] += sums["n"].to_numpy()
        scores = np.log(expected / expected.sum())
    return scores


def with_whole_words(counts: np.ndarray, spelled: np.ndarray, words: int, kinds: int, once: int, twice: int) -> np.ndarray:
    """Log probability of words when those seen in training are segments of their own.

    counts, spelled: each word's count and the log probability of its segmentations into pieces;
    words, kinds, once, twice: all training words, distinct ones, and those seen once and twice.
    A share is taken off each count (absolute discounting) and given to the pieces, so the sum over
    all words, seen or not, stays one.
    """
    if not words:
        return spelled
    discount = (once + 0.5) / (once + 2 * twice + 1)
    with np.errstate(divide="ignore"):
        seen = np.log(np.maximum(counts - discount, 0) / words)
    return np.logaddexp(seen, np.log(discount * kinds / words) + spelled)


def score_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 12 << 20) -> DataFrame:
    """Log10 probability of each text under a subword model learnt from nine tenths of the corpus.

    Texts whose crc32 of the id (as text) is divisible by 10 are held out; those without id are learnt from.
    Words are runs without ASCII white space, with A to Z in lower case; each text has one end after its last word.

    ``score`` sums, for every word, the probability of all its segmentations into the pieces of ``vocabulary`` (a
    word-end BPE file) and, if training texts have it, the word as a whole; then comes the end.  ``base_score`` is a smoothed count model: the log10 of
    (c + 0.1) / (N + 0.1 * (V + 1)) over words and end.  n_tokens and n_known count them; train_tokens is N.
    Null text counts as empty: an end alone.  Every row of ``docs`` has a row.

    Distinct words are counted for each block of texts and summed over blocks, so a frequent word is
    one row a block, not one for each time it occurs.  What is known of the words then goes back to their blocks.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "likelihood")
    held = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0, F.lit(False))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"), held.alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text")), F.sum(F.when(~F.col("held_out"), 1))).first()
    blocks = max(1, -(-(size[0] or 0) // block_bytes))
    texts = size[1] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("bigint"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(block: int, learnt: Counter, others: set) -> Iterator[pa.RecordBatch]:
            words = [*learnt, *(others - learnt.keys())]
            n = np.zeros(len(words), np.int64)
            n[:len(learnt)] = list(learnt.values())
            for k in range(0, len(words), 50_000):
                part = pa.array(words[k:k + 50_000], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), block)), part, pa.array(n[k:k + 50_000])], names=["block", "word", "n"])

        now, learnt, others = None, Counter(), set()
        for batch in batches:
            for block, text, out_of in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if block != now:
                    if now is not None:
                        yield from out(now, learnt, others)
                    now, learnt, others = block, Counter(), set()
                (others if out_of else learnt).update(lower_words_of(text))
        if now is not None:
            yield from out(now, learnt, others)

    own = scratch.save(rows.select("block", "text", "held_out").repartition(blocks, "block").sortWithinPartitions("block")
                       .mapInArrow(count, "block bigint, word binary, n bigint"))
    words = scratch.save(own.groupBy("word").agg(F.sum("n").alias("n")))
    n_words, distinct, once, twice = words.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens, kinds = n_words + texts, distinct + (texts > 0)
    pieces = pieces_of(vocabulary)
    scores = fit_scores(words.where("n > 0"), pieces)
    given = spark.sparkContext.broadcast((pieces, scores))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*given.value)
        for batch in batches:
            own = batch.column(0).to_pylist()
            p = np.concatenate([np.zeros(0), *(lattice.run(own[part])[0] for part in _portions(own))])
            p = with_whole_words(batch.column(1).to_numpy(), p, n_words, distinct, once, twice)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], names=["word", "n", "p"])

    known = words.mapInArrow(weigh, "word binary, n bigint, p double")
    back = own.select("block", "word").join(known, "word")
    total = tokens + 0.1 * (kinds + 1)
    end_base = float(np.log10((texts + 0.1) / total)) if total else 0.0
    # A token is a word or an end; neither is impossible.
    end, word = np.log10((texts + 1) / (tokens + 2)), np.log10((n_words + 1) / (tokens + 2))

    def score(texts_of: pa.Table, words_of: pa.Table) -> pa.Table:
        place = dict(zip(words_of["word"].to_pylist(), range(words_of.num_rows), strict=True))
        n = words_of["n"].to_numpy()
        values = np.stack([np.log10((n + 0.1) / total), words_of["p"].to_numpy() / np.log(10), n > 0])
        out = []
        for text in texts_of["text"].to_pylist():
            own = lower_words_of(text)
            at = np.fromiter(map(place.__getitem__, own), np.int64, len(own))
            out.append((len(own), *values[:, at].sum(axis=1)))
        size, base, p, seen = np.array(out, float).reshape(-1, 4).T
        return pa.table({
            "id": texts_of["id"], "held_out": texts_of["held_out"], "n_tokens": size.astype(np.int64) + 1,
            "n_known": seen.astype(np.int64) + int(texts > 0), "train_tokens": np.full(len(size), tokens),
            "base_score": base + end_base, "score": p + size * word + end})

    schema = ("id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return (rows.repartition(blocks, "block").groupBy("block").cogroup(back.repartition(blocks, "block").groupBy("block"))
            .applyInArrow(score, schema).withColumnRenamed("id", id_col))
