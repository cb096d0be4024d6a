"""Alignment of two tokenizers' tokens over the same texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortshift.llm.batches import text_slices
from cohortshift.llm.bpe import byte_letters
from cohortshift.llm.scratch import Scratch

_SPACE = "▁"
#: White space beyond ASCII, as the last bytes of its UTF-8 form.
_WIDE_SPACES = [int.from_bytes(c.encode()) for c in "     　" + "".join(map(chr, range(0x2000, 0x200B)))]
_LATIN_SPACES = [int.from_bytes(c.encode()) for c in "\x85\xa0"]
_ASCII_SPACE = np.array([b in b"\t\n\v\f\r " for b in range(256)])
#: Bytes of text whose words are numbered together.
_BLOCK = 6_000_000
#: A row for each text, with its words as numbers of the batch's own list; and one for each batch, with that list.
ROWS = ("doc_id bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, words array<int>, "
        "pairs array<bigint>, times array<bigint>, links array<int>, word_links array<int>")
RESULT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def joined_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For all tokens of a text, first those of A, then those of B: which group of overlapping tokens each is in.

    Every token points to the overlapping one that reaches farthest to the right, B's if both do.
    Following two pointers at once doubles the way each time, until all
    tokens point to the last one of their group.
    """
    to_b = len(a_ends) + np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(a_ends), len(a_ends) + len(b_ends))
    next_ = np.r_[to_b, np.where(a_ends[to_a] > b_ends, to_a, own)] if len(a_ends) else own
    while True:
        beyond = next_[next_]
        if (beyond == next_).all():
            return np.unique(next_, return_inverse=True)[1]
        next_ = beyond


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, each with the white space before it, and where each text's words begin and end.

    A word begins at each space or line end that follows something else than white
    space; every text gets a space in front.
    """
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.cast(pa.large_string()), pa.scalar(" ", pa.large_string()))
    bounds = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)
    begins = (data == 32) | (data == 10)
    begins[1:] &= ~_ASCII_SPACE[data[:-1]]
    at = np.flatnonzero(begins)
    wide = at[(at > 2) & (data[at - 1] > 127)]
    two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
    begins[wide[np.isin(two, _LATIN_SPACES) | np.isin(data[wide - 3].astype(np.int64) << 16 | two, _WIDE_SPACES)]] = False
    begins[bounds[:-1]] = True
    starts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, bounds[-1]]), spaced.buffers()[2])
    return words, np.searchsorted(starts, bounds)


class WordAligner:
    """Aligns words that it hasn't seen before and remembers the rest.

    No token of either tokenizer reaches over a word's beginning, so what a word is
    split into, and which tokens overlap, is the same in every text.
    """

    def __init__(self, byte_spec: str, piece_model: bytes, most_known: int = 150_000) -> None:
        self.a = Tokenizer.from_str(byte_spec)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        of_letter = {letter: b for b, letter in byte_letters().items()}
        self.a_bytes = [bytes(of_letter.get(c, 0) for c in self.a.id_to_token(k) or "") for k in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(k) for k in range(len(self.b))]
        if any(c in "\n" + _SPACE and p[k - 1] != _SPACE for p in pieces for k, c in enumerate(p) if k):
            raise ValueError("a piece of this model reaches over the beginning of a word")
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(k) else p.replace(_SPACE, " ").encode() for k, p in enumerate(pieces)]
        self.decimal = list(map(str, range(max(len(self.a_bytes), len(pieces)))))
        self.most_known = most_known
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), np.int64)  # tokens of A and of B, groups, links, 1 if a tokenizer changes the word
        self.link_ends = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)

    def number(self, words: list[str]) -> np.ndarray:
        """The number of each of the distinct words; earlier numbers may be void afterwards."""
        if len(self.numbers) > self.most_known:
            self._forget()
        seen = len(self.numbers)
        for word in words:
            self.numbers.setdefault(word, len(self.numbers))
        new = list(islice(self.numbers, seen, None))
        for low in range(0, len(new), 32_768):
            self._learn(new[low:low + 32_768])
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def _learn(self, words: list[str]) -> None:
        # White space at a text's end isn't followed by a word, so such words are encoded alone.
        alone = [k for k, w in enumerate(words) if w[-1].isspace()]
        found: list = [None] * len(words)
        lonely = set(alone)
        together = [k for k in range(len(words)) if k not in lonely]
        for low in range(0, len(together), 4096):
            self._align(words, together[low:low + 4096], found)
        for k in alone:
            self._align(words, [k], found)
        self.groups += [f[0] for f in found]
        self.counts = np.concatenate((self.counts, np.array([f[1] for f in found], np.int64)))
        links = [f[2] for f in found]
        self.link_ends = np.concatenate((self.link_ends, self.link_ends[-1] + np.cumsum([len(x) for x in links])))
        self.links = np.concatenate((self.links, *links))

    def _align(self, words: list[str], which: list[int], found: list) -> None:
        """Align some words as one text; if a tokenizer changes it, halve it until only the changed words are left out."""
        text = " ." + "".join([words[k] for k in which])
        data = text.encode()
        a, b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        a_parts, b_parts = [self.a_bytes[k] for k in a], [self.b_bytes[k] for k in b]
        if b"".join(a_parts) != data or b"".join(b_parts) != data:
            if len(which) == 1:
                found[which[0]] = "", (0, 0, 0, 0, 1), np.zeros(0, np.int64)
                return
            half = len(which) // 2
            self._align(words, which[:half], found)
            self._align(words, which[half:], found)
            return
        a_ends, b_ends = (np.cumsum([len(p) for p in parts]) for parts in (a_parts, b_parts))
        n = len(a)
        group = joined_tokens(a_ends, b_ends)
        first = np.searchsorted(b_ends, np.r_[0, a_ends[:-1]], "right")
        overlaps = np.searchsorted(b_ends, a_ends) - first + 1
        of_a = np.repeat(np.arange(n), overlaps)
        of_b = np.arange(len(of_a)) - np.repeat(np.cumsum(overlaps) - overlaps - first, overlaps)
        links = np.array(a, np.int64)[of_a] << 32 | np.array(b, np.int64)[of_b]

        # written group by group, A's tokens before B's
        ends = np.r_[2, 2 + np.cumsum([len(words[k].encode()) for k in which])]
        order = np.argsort(group * 2 + (np.arange(len(group)) >= n), kind="stable")
        kind = group[order] * 2 + (order >= n)
        same = np.r_[kind[1:] == kind[:-1], False]
        signs = np.where(same, 0, 1 + kind % 2).tolist()
        tokens = a + b
        parts = [self.decimal[tokens[k]] + ",|;"[sign] for k, sign in zip(order.tolist(), signs, strict=True)]
        word_of = np.searchsorted(ends, np.r_[a_ends, b_ends])
        cuts = np.searchsorted(word_of[order], np.arange(1, len(ends) + 1)).tolist()
        link_cuts = np.searchsorted(word_of[of_a], np.arange(1, len(ends) + 1))
        n_a, n_b = (np.bincount(x, minlength=len(ends))[1:] for x in (word_of[:n], word_of[n:]))
        n_groups = np.bincount(word_of[order][kind % 2 == 1][~same[kind % 2 == 1]], minlength=len(ends))[1:]
        counts = np.stack((n_a, n_b, n_groups, np.diff(link_cuts), 0 * n_a), 1).tolist()
        for k, word in enumerate(which):
            found[word] = "".join(parts[cuts[k]:cuts[k + 1]])[:-1], counts[k], links[link_cuts[k]:link_cuts[k + 1]]


@lru_cache(maxsize=2)
def _aligner(byte_spec: str, piece_model: bytes) -> WordAligner:
    return WordAligner(byte_spec, piece_model)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the values between each two ends."""
    return np.diff(np.r_[0, np.cumsum(values)][ends])


def align_tokens(spark: SparkSession, docs: DataFrame, byte_bpe: str, piece_bpe: str, id_col: str = "doc_id", text_col: str = "text",
                 digest: bool = False) -> DataFrame:
    """Which tokens of a byte-level BPE file (A) and of a piece model (B) cover the same bytes of each text.

    Both encode a space and the text, and special tokens' strings are plain text.  Offsets at which tokens of
    both end cut the text into groups.  A link is a pair of tokens of A and B that overlap; how often each pair of
    ids is linked is counted over all texts.

    Returns a row per text: the id, n_a, n_b, n_groups, n_links, n_best (links whose pair is the commonest of its
    B id, ties included), count_sum (those counts added up over the links), and groups, such as ``5,6|9;7|2,3``:
    ids of A, then of B, group by group; with ``digest`` its SHA-256 instead.

    Texts that are null or empty, or that a tokenizer doesn't give back, have no tokens: all is 0 and groups is ''.
    """
    with open(byte_bpe, encoding="utf-8") as spec, open(piece_bpe, "rb") as model:
        files = spark.sparkContext.broadcast((spec.read(), model.read()))
    scratch = Scratch(spark, "alignment")

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _aligner(*files.value)
        names = [c.split()[0] for c in ROWS.split(", ")]
        types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
        parts = (batch.slice(*part) for batch in batches for part in text_slices(batch.column(1), _BLOCK))
        for turn, batch in enumerate(parts):
            block = TaskContext.get().partitionId() << 32 | turn
            texts = pc.fill_null(batch.column(1), "")
            words, ends = split_words(texts)
            coded = words.dictionary_encode()
            number = known.number(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
            index = np.asarray(coded.indices)
            counts = known.counts[number]
            void = (_sums(counts[index, 4], ends) > 0) | (np.asarray(pc.binary_length(texts)) == 0)
            index = index[~np.repeat(void, np.diff(ends))]
            ends = np.r_[0, np.cumsum(np.where(void, 0, np.diff(ends)))]
            totals = [_sums(counts[index, k], ends) for k in range(4)]
            strings = [known.groups[k] for k in number.tolist()]
            groups = []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                listed = ";".join([strings[k] for k in index[a:b].tolist()])
                groups.append(sha256(listed.encode()).hexdigest() if digest and listed else listed)
            n = batch.num_rows
            texts_rows = [batch.column(0), pa.array(np.full(n, block)), *map(pa.array, totals), pa.array(groups, pa.string()),
                          pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(index, pa.int32()))]
            yield pa.RecordBatch.from_arrays(texts_rows + [pa.nulls(n, t) for t in types[8:]], names=names)

            n_links = counts[:, 3]
            begin = known.link_ends[number]
            link_ends = np.cumsum(n_links)
            links = known.links[np.repeat(begin - link_ends + n_links, n_links) + np.arange(link_ends[-1])]
            pairs, link = np.unique(links, return_inverse=True)
            uses = np.bincount(index, minlength=len(number))
            order = np.argsort(link, kind="stable")
            times = _sums(np.repeat(uses, n_links)[order], np.r_[0, np.cumsum(np.bincount(link, minlength=len(pairs)))])
            lists = [pa.array([x], t) for x, t in zip((pairs, times, link, n_links), types[8:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([block]), *[pa.nulls(1, t) for t in types[2:8]], *lists], names=names)

    rows = scratch.save(docs.select(F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`").cast("string")).mapInArrow(align, ROWS))
    lists = rows.where("pairs is not null")
    linked = lists.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "x")).select(F.col("block").alias("of_block"), "place", "x.pairs", "x.times")
    totals = scratch.save(linked.groupBy("pairs").agg(F.sum("times").alias("n")).where("n > 0"))
    of_b = F.col("pairs").bitwiseAND(F.lit(2**32 - 1))
    most = totals.groupBy(of_b.alias("b")).agg(F.max("n").alias("most"))
    judged = totals.withColumn("b", of_b).join(most, "b").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    counted = linked.where("times > 0").join(judged, "pairs").select("of_block", "place", "n", "best")

    def sum_up(key: tuple, texts: pa.Table, pairs: pa.Table) -> pa.Table:
        is_list = pc.is_valid(texts["pairs"])
        own, texts = texts.filter(is_list), texts.filter(pc.invert(is_list))
        links = own["links"].combine_chunks().flatten().to_numpy()
        ends = np.r_[0, np.cumsum(own["word_links"].combine_chunks().flatten().to_numpy())]
        n, best = np.zeros((2, len(own["pairs"].combine_chunks().flatten())), np.int64)
        place = pairs["place"].to_numpy()
        n[place], best[place] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
        words = texts["words"].combine_chunks()
        index = words.flatten().to_numpy()
        text_ends = np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy())]
        n_best, count_sum = (pa.array(_sums(_sums(x[links], ends)[index], text_ends)) for x in (best, n))
        return pa.table([*[texts[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")], n_best, count_sum, texts["groups"]],
                        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    inputs = rows.select("doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups", "words", "pairs", "links", "word_links")
    result = inputs.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(sum_up, RESULT)
    return result.withColumnRenamed("doc_id", id_col)
