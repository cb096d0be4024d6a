"""Byte-pair encoding with an index of where each pair of symbols occurs."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortshift.llm.batches import text_slices

_WORD_END = "</w>"
#: Letters whose class and lower case need no Unicode tables of the library's own version.
_LETTERS = "".join(c for c in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x130), *range(0x131, 0x17F)])
                   if unicodedata.category(c)[0] == "L")
_NOT_PLAIN = re.compile(rf"[^\t-\r -~{_LETTERS}]|<\|")
_PIECES = re.compile(rf"[{_LETTERS}]+|[0-9]|'(?:[stmd]|re|ve|ll)|\n|[^\s0-9{_LETTERS}]+")
#: Bytes of text whose words are looked up, and encoded if new, at a time.
_TOGETHER = 6_000_000
#: Stands before special tokens among the pieces; white space is in no other piece.
_MARK = " "
#: The split pattern that ``_PIECES`` follows.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class PairIndexEncoder:
    """Encodes as the tokenizers library does with a word-end BPE file in its format.

    Text is taken apart at white space.  What a run between spaces is encoded to is
    remembered, and so is each piece that the file's pattern splits runs into, so a
    word is known with any punctuation.  The new pieces of a batch are encoded
    together: an index maps every pair of neighbouring symbols to all positions where
    it stands.  The lowest rank with positions is applied at all of them at once, and
    the pairs that this makes join the lists of their own ranks.
    """

    def __init__(self, spec: str, most_known: int = 100_000, most_pieces: int = 250_000) -> None:
        parts = json.loads(spec)
        model = parts["model"]
        if model.get("end_of_word_suffix") != _WORD_END or _SPLIT not in json.dumps(parts, ensure_ascii=False).replace("\\\\", "\\"):
            raise ValueError("not a BPE file with word ends and the split pattern known here")
        self.library = Tokenizer.from_str(spec)
        letters = byte_letters()
        self.byte_of = {letter: b for b, letter in letters.items()}
        vocab = model["vocab"]
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[letters[b] + _WORD_END] for b in range(256)], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = (self.left << 32) | self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]
        self.runs = _Known(most_known)
        self.pieces = _Known(most_pieces)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 for those that are never merged."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        symbol = self.inner[data]
        symbol[ends - 1] = self.last[data[ends - 1]]
        after = np.arange(1, n + 1)
        before = np.arange(-1, n - 1)
        after[ends - 1] = n
        before[np.r_[0, ends[:-1]]] = -1
        symbol = np.r_[symbol, -1]
        before = np.r_[before, -1]  # what stands after the end may be written to
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enlist(at: np.ndarray) -> None:
            ranks = self._ranks(symbol[at], symbol[after[at]])
            real = ranks >= 0
            at, ranks = at[real], ranks[real]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]])
            for begin, end, rank in zip(cuts.tolist(), [*cuts[1:].tolist(), len(at)], ranks[cuts].tolist(), strict=True):
                if rank not in where:
                    where[rank] = []
                    heappush(active, rank)
                where[rank].append(at[begin:end])

        enlist(np.flatnonzero(after[:n] < n))
        while active:
            rank = heappop(active)
            lists = where.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            at = at[symbol[at] == left]
            next_ = after[at]
            good = symbol[next_] == right
            at, next_ = at[good], next_[good]
            if not len(at):
                continue
            if left == right:  # of a run of equal symbols, every other pair is merged, from the left
                at = np.unique(at)
                next_ = after[at]
                chained = np.r_[False, next_[:-1] == at[1:]]
                place = np.arange(len(at))
                begin = np.maximum.accumulate(np.where(chained, 0, place))
                at = at[(place - begin) % 2 == 0]
                next_ = after[at]
            symbol[at] = self.merged[rank]
            symbol[next_] = -1
            beyond = after[next_]
            after[at] = beyond
            before[beyond] = at
            previous = before[at]
            enlist(np.concatenate((previous[previous >= 0], at[beyond < n])))
        alive = symbol[:n] >= 0
        total = np.r_[0, np.cumsum(alive)]
        return symbol[:n][alive].astype(np.int32), np.diff(total[np.r_[0, ends]])

    def _odd_pieces(self, run: str) -> list[str]:
        """What the library's own rules split a run into; special tokens stay whole."""
        out: list[str] = []
        for part in self.split_special.split(run) if self.split_special else [run]:
            if part in self.special:
                out.append(_MARK + part)
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                out += [bytes(map(self.byte_of.__getitem__, piece)).decode("utf-8", "surrogatepass")
                        for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return out

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that weren't seen before, and how many each has."""
        special = np.array([p[0] == _MARK for p in pieces], bool)
        plain = [p.encode("utf-8", "surrogatepass") for p, other in zip(pieces, special.tolist(), strict=True) if not other]
        lengths = np.ones(len(pieces), np.int64)
        ids = np.zeros(0, np.int32)
        if plain:
            ids, lengths[~special] = self.merge(plain)
        of_special = np.repeat(special, lengths)
        all_ids = np.zeros(len(of_special), np.int32)
        all_ids[of_special] = [self.special[p[1:]] for p, other in zip(pieces, special.tolist(), strict=True) if other]
        all_ids[~of_special] = ids
        return all_ids, lengths

    def _encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of runs that weren't seen before, and how many each has."""
        text = "\n".join(runs)
        if _NOT_PLAIN.search(text):
            parts = []
            for run in runs:
                parts += self._odd_pieces(run) if _NOT_PLAIN.search(run) else _PIECES.findall(run.lower())
                parts.append("\n")
        else:
            parts = _PIECES.findall(text.lower())
            parts.append("\n")
        index = np.fromiter(map(self.pieces.numbers.__getitem__, parts), np.int64, len(parts))
        self.pieces.learn(self._encode_pieces)
        line_end = self.pieces.numbers["\n"]
        ids, lengths = self.pieces.ids_of(index[index != line_end])
        counts = np.zeros(len(index), np.int64)
        counts[index != line_end] = lengths
        return ids, np.diff(np.r_[0, np.cumsum(counts)[index == line_end]])

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins and ends; null is encoded as empty."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for first, n in text_slices(texts, _TOGETHER):
            own, lengths = self._encode_texts(texts.slice(first, n))
            ids.append(own)
            counts.append(lengths)
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts in a row, and how many each has."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        bounds = np.asarray(split.offsets)
        runs = split.flatten().dictionary_encode()
        self.pieces.make_room()
        self.runs.make_room()
        distinct = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.runs.numbers.__getitem__, distinct), np.int64, len(distinct))
        self.runs.learn(self._encode_runs)
        ids, lengths = self.runs.ids_of(numbers[np.asarray(runs.indices)])
        return ids, np.diff(np.r_[0, np.cumsum(lengths)][bounds - bounds[0]])

    def decode(self, ids: list[int]) -> str:
        """The tokens as the vocabulary writes them, with spaces between."""
        return " ".join(map(self.tokens.__getitem__, ids))


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        value = self[key] = len(self)
        return value


class _Known:
    """Remembers the ids of strings; when full, all are forgotten at once."""

    def __init__(self, most: int) -> None:
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def make_room(self) -> None:
        """Forget everything if it is too much; numbers given before are void then."""
        if len(self.numbers) > self.most:
            self._forget()

    def learn(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        """Add the ids of all strings that got a number since the last time."""
        new = list(islice(self.numbers, len(self.starts), None))
        if new:
            ids, lengths = encode(new)
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, ids))

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered strings in a row, and how many each has."""
        lengths = self.lengths[numbers]
        return _gather(self.ids, self.starts[numbers], lengths), lengths


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] for each start, in a row."""
    ends = np.cumsum(lengths)
    at = np.repeat(starts - ends + lengths, lengths)
    at += np.arange(len(at))
    return values[at]


@lru_cache(maxsize=2)
def encoder(spec: str) -> PairIndexEncoder:
    """One encoder for each worker process, with what it has learnt from earlier tasks."""
    return PairIndexEncoder(spec)


class BpeTokenizer:
    """Column functions of one tokenizer file, which is read here and sent to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.spec = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """array<int> of token ids; null text has none, as the empty text."""
        spec = self.spec

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            ids, bounds = encoder(spec.value).encode(texts)
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

        return encode_texts(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of token ids with special tokens, as the library gives it for a file without a decoder."""
        spec = self.spec

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            decode = encoder(spec.value).decode
            # one text's ids at a time become Python numbers
            return pa.array((decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in ids), pa.string())

        return decode_ids(ids)
