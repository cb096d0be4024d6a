"""Corpus operators against brute force and round trips, on small made-up rows with odd ones among them."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortshift.llm.bpe import BpeTokenizer
from cohortshift.llm.embeddings import linked_vectors
from cohortshift.llm.html import blocks_of, main_text
from cohortshift.llm.jobs import tokenizer_path
from cohortshift.llm.likelihood import Lattice, score_texts, with_whole_words
from cohortshift.llm.lines import remove_repeated_lines
from cohortshift.llm.minhash import Similarity, near_duplicates
from cohortshift.llm.packing import pack
from cohortshift.llm.quality import RULES, SIGNALS, judge_quality, signals, votes
from cohortshift.llm.secrets import find_secrets, masked
from cohortshift.llm.warc import arrow_uri, index_archives, read_records, write_archives
from corpus_pipeline import near_dedup
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, bands string"


def made_up_texts() -> list[str | None]:
    """Invented words: originals, edited copies, exact copies, and odd texts."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice(["ka", "lo", "mi", "Re", "tu", "é"]) for _ in range(rnd.randint(1, 4)))
    texts: list[str | None] = []
    for _ in range(12):
        words = [word() for _ in range(rnd.randint(60, 200))]
        for edits in (0, 0, 2, 4, 15):
            own = list(words)
            for _ in range(edits):
                own[rnd.randrange(len(own))] = word()
            texts.append("\n".join(" ".join(own[k:k + 12]) for k in range(0, len(own), 12)))
    return texts + [None, "", " \n\t", "one", "one", "two words", "x" * 30000, "a b " * 3000, "<|endoftext|> İ Σ ½ 日本 it's"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", ["s0", "s0", "s1", None][k % 4], None, "clash") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id at all", None, None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}


def grouped(nodes, links):
    """Smallest member of each node's component."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            if (n := todo.pop()) not in out:
                out[n] = start
                todo += near[n]
    return out


@pytest.mark.parametrize(("words", "percent", "rows"), [(5, 80, 4096), (3, 85, 4096), (3, 60, 2)])
def test_near_duplicates(docs, texts, words, percent, rows):
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = near_duplicates(docs, like=Similarity(words, percent), most_rows=rows).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == grouped(sets, links)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in got if r["doc_id"] is not None)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got if r["doc_id"] is not None)


def test_one_document_of_each_group_stays(spark):
    words = [f"w{k}" for k in range(200)]
    text, edited, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(words[::-1])
    rows = [(7, text), (7, text), (3, text), (3, edited), (None, text), (None, other), (None, other), (9, "alone"), (9, "apart"), (5, None), (6, "")]
    left = near_dedup(spark, spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), "").collect()
    by = Counter(r["doc_id"] for r in left)
    assert by == {3: 1, None: 1, 9: 2, 5: 1, 6: 1} and {r["text"] for r in left if r["doc_id"] is None} == {other}


@pytest.mark.parametrize("block", [1024, 7])
def test_linked_vectors(spark, block):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((30, 16))
    rows = [(10 * k + j, (base[k] + 0.15 * rng.standard_normal(16) * (j > 0)).tolist(), k % 3) for k in range(30) for j in range(6)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [math.nan] * 16, 1), (904, rows[0][1], None), (905, [], 1),
           (906, rows[0][1], 0), (907, [1.0, 2.0], 0), (None, rows[0][1], 0), (908, [1e-200 * x for x in rows[0][1]], 0)]
    got = linked_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int"), block=block).collect()
    real = [*rows, odd[6], odd[9]]
    unit = {i: np.array(v) / np.abs(v).max() for i, v, _ in real}
    cos = lambda a, b: unit[a] @ unit[b] / math.sqrt((unit[a] @ unit[a]) * (unit[b] @ unit[b]))
    links = [(a, b) for a, _, x in real for b, _, y in real if a < b and x == y and cos(a, b) >= 0.93]
    n = Counter(x for pair in links for x in pair)
    ids = [i for i, *_ in rows + odd if i is not None]
    assert len(links) > 100
    assert {r["vec_id"]: r["n_links"] for r in got if r["vec_id"] is not None} == {i: n[i] for i in ids}
    assert {r["vec_id"]: r["component_id"] for r in got if r["vec_id"] is not None} == grouped(ids, links)


def test_tokens_equal_the_librarys(spark, docs):
    library = Tokenizer.from_file(tokenizer_path())
    own = BpeTokenizer(spark, tokenizer_path())
    for r in docs.select("text", own.encode("text").alias("ids")).withColumn("back", own.decode("ids")).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["back"] == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_in_proportion(spark, docs, texts):
    library = Tokenizer.from_file(tokenizer_path())
    pieces = pack(docs, BpeTokenizer(spark, tokenizer_path()), window=64).orderBy("sequence_id", "offset").collect()
    stream = Counter()
    by_doc = defaultdict(dict)
    for p in pieces:
        assert p["offset"] == stream[p["sequence_id"]]
        stream[p["sequence_id"]] += p["length"]
        ids = np.frombuffer(p["tokens"], "<u4").tolist()
        assert len(ids) == p["length"]
        by_doc[p["doc_id"]].setdefault(p["start"], ids)
    assert set(list(stream.values())[:-1]) == {64}
    assert sum(stream.values()) == sum(len(library.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    for k, text in texts.items():
        if k == 3:  # the repeated row: its two copies are cut at different places
            continue
        assert [i for s in sorted(by_doc[k]) for i in by_doc[k][s]] == library.encode(text or "", add_special_tokens=False).ids + [2]


def test_repeated_lines(spark):
    a, b = "one line\ntwo line\nthree line\nfour line", "new\none line\ntwo line\nthree line\nfour line\nend"
    rows = [(1, a), (2, b), (3, "one line\ntwo line"), (4, "one line\ntwo line"), (5, None), (6, ""), (7, "\n\n\n\n"), (8, "\n\n\n\n"), (1, a), (None, a)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = {r["doc_id"]: r["text"] for r in got}
    assert left == {1: a, 2: "new\nend", 3: "one line\ntwo line", 4: "", 5: None, 6: "", 7: "\n\n\n\n", 8: "\n\n\n\n", None: a}
    assert len(got) == len(rows)


def test_repeated_long_lines(spark):
    long, first, second = (" ".join(f"{w}{k}" for k in range(n)) for w, n in (("a", 51), ("b", 26), ("c", 25)))
    short = " ".join(f"d{k}" for k in range(50))
    rows = [(1, f"one\n{long}\ntwo\n{first}\n{second}\nthree\n{short}\nfour"), (2, f"five\n{long}\nsix\n{short}\nseven"),
            (3, f"eight\n{first}\n{second}\nnine"), (4, long), (5, f"ten\n{first}\neleven"), (6, f"{long}\n\n{long}\ntwelve")]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"five\nsix\n{short}\nseven", 1), 3: ("eight\nnine", 2), 4: ("", 1), 5: (rows[4][1], 0), 6: ("\ntwelve", 2)}


def test_secrets_and_masks(spark):
    # all credentials here are made up for the test
    own, shared = "Zx9Kq2Lm8Vb4Nc7Ty1Ws5Rd3Q", "Ab3Cd5Ef7Gh9Ij1Kl3Mn5Op7Qr"
    rows = [(1, f"é token = 'abcdef1' and {own} end", "a"), (2, "AKIA" + "Q7" * 9 + " " + "0f" * 13, "a"), (3, "token: token: abcdefgh", "b"),
            (None, None, None), (5, "", "a"), (1, f"é token = 'abcdef1' and {own} end", "a"), *[(k, f"see {shared}", f"o{k}") for k in (6, 7, 8)]]
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    got = found.withColumn("text", masked(F.col("text"), F.col("secrets"))).collect()
    assert len(got) == len(rows)
    by = {r["doc_id"]: [(s["name"], s["start"], s["end"]) for s in r["secrets"]] for r in got}
    assert by == {1: [("assign", 2, 18), ("opaque", 24, 24 + len(own))], 2: [("access", 0, 22), ("hex", 23, 49)], 3: [], None: [], 5: [], 6: [], 7: [], 8: []}
    assert {r["doc_id"]: r["text"] for r in got}[1] == "é [SECRET]' and [SECRET] end"


def test_quality_counts_and_verdicts(spark, docs, texts):
    good = [f"The quiet river number {k} runs past old houses and under {k + 3} stone bridges before it meets the wide grey sea at dawn" for k in range(60)]
    junk = [" ".join(f"w{k}{j}###" for j in range(40)) for k in range(8)]
    rows = [(k, t) for k, t in enumerate([*good, *junk, None, "", "a few words", "same eight words said again and again here " * 9])]
    measured = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("signals", signals("text"))
    kept = {r["doc_id"] for r in judge_quality(measured).where("kept").collect()}
    assert kept == set(range(60))
    for r in docs.select("text", signals("text").alias("s")).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for j in range(8)}
        assert (r["s"]["n_words"], r["s"]["word_chars"], r["s"]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))


@pytest.mark.parametrize("n", [4999, 5001, 200_000])
def test_few_different_words_are_bad_at_every_length(spark, n):
    rule = [r.name for r in RULES].index("variety")
    rows = [(n, 300), (n, int(n**0.5 * 15))]
    counts = F.struct(*[(F.col(s) if s in ("n_words", "n_distinct_words") else F.lit(0)).alias(s) for s in SIGNALS])
    got = spark.createDataFrame(rows, "n_words bigint, n_distinct_words bigint").withColumn("s", counts).select(votes("s")[rule]).collect()
    assert [r[0] for r in got] == [-1, 0]


def test_archive_paths_in_spelling_of_arrow():
    spelled = {"s3a://bucket/a:b": "s3://bucket/a:b", "s3n://bucket/a": "s3://bucket/a", "file:/a/b": "file:///a/b"}
    unchanged = ["file:///a/b", "s3://bucket/a", "hdfs://name:8020/a", "/a/b"]
    assert {p: arrow_uri(p) for p in [*spelled, *unchanged]} == spelled | {p: p for p in unchanged}


def test_archives_of_no_pages_and_of_repeated_rows(spark, tmp_path):
    pages = "page_id bigint, url string, html string"
    for name, rows, types in [("none", [], []), ("repeated", [(1, "u", "x"), (1, "u", "x"), (2, "u", "x")], ["response", "response", "revisit"])]:
        write_archives(spark.createDataFrame(rows, pages), f"file://{tmp_path}/{name}")
        assert sorted(r["record_type"] for r in read_records(index_archives(spark, f"file://{tmp_path}/{name}")).collect()) == types


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/1", "<p>é</p>\r\n\r\n"), (1, "http://a/2", "<p>é</p>\r\n\r\n"), (2, None, None), (4, "u\r\nX: y", ""), (None, "http://b", "<p>é</p>\r\n\r\n"), (5, "v", "z" * 100_000)]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2), f"file://{tmp_path}/warc")
    got = {(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], None if r["payload"] is None else bytes(r["payload"]).decode())
           for r in read_records(index_archives(spark, f"file://{tmp_path}/warc"), most_bytes=5000).collect()}
    first = "urn:page:1"
    assert got == {("urn:page:1", "response", None, 13, pages[0][2]), ("urn:page:3", "revisit", first, 13, None), ("urn:page:", "revisit", first, 13, None),
                   ("urn:page:2", "response", None, 0, ""),
                   ("urn:page:4", "revisit", "urn:page:2", 0, None), ("urn:page:5", "response", None, 100_000, "z" * 100_000)}


def test_main_text(spark):
    page = ('<html><head><title>t</title></head><body><header>Site</header><nav><a>Menu</a></nav><article><h1>Head &amp; tail</h1><p>One <b>b</b>old\n line.'
            '<p>Two<script>x("</p>")</script> &#233;.<div class="comments"><p>Nice!</p></div></article><aside>More</aside><footer>Foot</footer></body></html>')
    plain = [(k, "http://h/", f"<div class=x>Same words on each page</div><div class=y><p>Own text {k}</p></div>") for k in range(10, 20)]
    rows = [(1, "http://h/", page), (2, None, None), (3, "bad", ""), (4, "http://i/", "no markup < at all"), *plain]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "Head & tail\nOne bold line.\nTwo é.", 2: "", 3: "", 4: "no markup < at all", **{k: f"Own text {k}" for k in range(10, 20)}}


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><article><p>Text</p></article></body>",
    "<body class='sidebar'><div class='sidebar'>Side</div><p>Text</p></body>",
    "<div id='page' class='has-header'><div class='site-header'>Name</div><p>Text</p></div>",
    "<div id='page' class='header'><article>Text</article></div>",
    "<body><form action='/'><nav>Menu</nav><p>Text</p></form></body>",
    "<body><div><form><article>Text</article></form></div></body>",
    "<div class='menu'><main>Text<div class='comments'><article>Nice!</article></div></main></div>",
    "<html><head><title>Name</title><meta charset=utf-8><body><p>Text</p>",
    "<head><title>Name</title><p>Text</p>",
    "<article>Text<form>Your mail<article>Offer</article></form></article><div class='related'><article>Other</article></div>",
])
def test_text_below_wrappers(page):
    blocks = list(blocks_of(page))
    best = max(role for _, role, *_ in blocks)
    assert best >= 0 and [text for _, role, *_, text in blocks if role == best] == ["Text"]


def test_style_tree_inside_articles(spark):
    notice = "<div class=x7><p>Write to us</p><p>each day</p></div><p class=y>Read more</p>"
    cells = ["".join(f"<td>{'yes' if (k + j) % 3 else 'no'}</td>" for j in range(k)) for k in range(2, 12)]
    rows = [(k, "http://h/", f"<article id=post-{k}><p>Own text {k}</p>{notice}<table><tr>{c}</tr></table></article>") for k, c in enumerate(cells)]
    # Copies of one article, with adverts that differ, are no template.
    rows += [(k, "http://i/", f"<div class=ad>{k}</div><p>Side {k}</p><article><p>One article</p></article>") for k in range(20, 30)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {k: "\n".join([f"Own text {k}", *re.findall("yes|no", c)]) for k, c in enumerate(cells)} | dict.fromkeys(range(20, 30), "One article")


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"a ", b"b ", b"ab ", b"bab "]
    p = np.arange(1, 9) / 40
    lattice = Lattice(pieces, np.log(p))

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(q * total(word[len(x):]) for x, q in zip(pieces, p, strict=True) if word.startswith(x))

    words = [b"a", b"abab", b"bbabba", b"ab" * 9]
    assert np.exp(lattice.run(words)[0]) == pytest.approx([total(w + b" ") for w in words])


def test_words_seen_in_training_leave_room_for_others():
    counts = np.array([7, 2, 1, 1, 0, 0])
    spelled = np.log([0.1, 0.2, 0.05, 0.05, 0.2, 0.4])
    p = np.exp(with_whole_words(counts, spelled, 11, 4, 2, 1))
    assert p.sum() == pytest.approx(1) and p[0] > 0.5 and p.min() > 0
    assert with_whole_words(counts * 0, spelled, 0, 0, 0, 0) == pytest.approx(spelled)


def test_scores_of_held_out_texts(spark, docs, texts):
    got = score_texts(docs, tokenizer_path(), block_bytes=20_000).collect()
    assert len(got) == docs.count() and all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)
    real = {r["doc_id"]: r["score"] for r in got}
    shuffled = [(k, "".join(random.Random(k).sample(t, len(t)))) for k, t in texts.items() if t and k < 60]
    noise = {r["doc_id"]: r["score"] / r["n_tokens"] for r in score_texts(docs.select("doc_id", "text").union(spark.createDataFrame(
        [(10_000 + k, t) for k, t in shuffled], "doc_id bigint, text string")), tokenizer_path()).collect() if r["doc_id"] and r["doc_id"] >= 10_000 and r["held_out"]}
    assert noise and all(real[k - 10_000] / len(texts[k - 10_000].split()) > s for k, s in noise.items())


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    own = BpeTokenizer(spark, tokenizer_path())
    for df in (near_duplicates(docs), remove_repeated_lines(docs), find_secrets(docs), pack(docs, own), score_texts(docs, tokenizer_path()),
               judge_quality(docs.withColumn("signals", signals("text"))), main_text(docs.selectExpr("doc_id page_id", "text url", "text html")),
               linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))):
        assert df.count() == 0
