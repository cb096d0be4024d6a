"""Aligned tokens against a walk over both tokenizations, text by text."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortshift.llm.alignment import WordAligner, align_tokens, joined_tokens, split_words
from cohortshift.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
# made-up texts with odd white space, special tokens' strings and a mark that the piece model changes
ODD = [None, "", " ", "\n", "  lead", "tail  ", "tail\n", "a  b\n\n c\r\n d\t\te", ".\r\nA );\r\n  }", "x y　 z", "▁ no",
       "<|endoftext|> <s> </s>", "\x00 a\x1c b", "don't we'll  'S", "“q” — é ﬁ 漢字 \U0001f600   w"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(BYTES)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=PIECES)


def walk(tokenizers, text):
    """Token ids of both, links and groups of one text; nothing if a tokenizer changes it."""
    a, b = tokenizers
    letters = {c: n for n, c in byte_letters().items()}
    if not text:
        return [], [], [], ""
    x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    xb = [bytes(letters[c] for c in a.id_to_token(i)) for i in x]
    yb = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
    if {b"".join(xb), b"".join(yb)} != {(" " + text).encode()}:
        return [], [], [], ""
    of_x, of_y = ([k for k, token in enumerate(tokens) for _ in token] for tokens in (xb, yb))
    links = [(x[i], y[j]) for i, j in dict.fromkeys(zip(of_x, of_y, strict=True))]
    groups, own = [], ([], [])
    for at, (i, j) in enumerate(zip(of_x, of_y, strict=True)):
        ends = [of[at + 1:at + 2] != [k] for of, k in ((of_x, i), (of_y, j))]
        for ids, k, kept, end in ((x, i, own[0], ends[0]), (y, j, own[1], ends[1])):
            if end:
                kept.append(ids[k])
        if all(ends):
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            own = ([], [])
    return x, y, links, ";".join(groups)


def expected(tokenizers, texts):
    walked = [walk(tokenizers, t) for t in texts]
    count = Counter(link for _, _, links, _ in walked for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(len(x), len(y), groups.count("|"), len(links), sum(count[k] == most[k[1]] for k in links), sum(count[k] for k in links), groups)
            for x, y, links, groups in walked]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alignment_matches_a_walk(spark, data_root, tokenizers, folder):
    texts = [r["text"] for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("text").collect()][:300] + ODD
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(spark, docs, BYTES, PIECES).collect()}
    assert [got[k] for k in range(len(texts))] == expected(tokenizers, texts)


def test_no_rows(spark):
    assert align_tokens(spark, spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("abé. \n\t\r 　\x1c'1;}"), max_size=14), min_size=1, max_size=6))
def test_words_have_the_same_tokens_in_any_text(tokenizers, texts):
    known = test_words_have_the_same_tokens_in_any_text.known
    words, ends = split_words(pa.array(texts, pa.string()))
    words = words.to_pylist()
    distinct = list(dict.fromkeys(words))
    of = dict(zip(distinct, known.number(distinct).tolist(), strict=True))
    for k, text in enumerate(texts):
        own = [known.groups[of[w]] for w in words[ends[k]:ends[k + 1]]]
        if text:
            assert ";".join(own) == walk(tokenizers, text)[3]


test_words_have_the_same_tokens_in_any_text.known = WordAligner(open(BYTES, encoding="utf-8").read(), open(PIECES, "rb").read())


def test_long_chains_are_one_group():
    a, b = np.arange(2, 20_001, 2), np.r_[np.arange(1, 20_000, 2), 20_000]
    assert joined_tokens(a, b).max() == 0
