"""Stages of the pipeline with odd columns, and what the operators must leave alone."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from cohortshift.llm.html import main_text
from cohortshift.llm.lines import remove_repeated_lines
from cohortshift.llm.quality import judge_quality, signals
from cohortshift.llm.secrets import find_secrets
from cohortshift.session import checkpoint_dir

CLASHING = ["votes", "p_good", "kept", "base_failed", "n_removed_lines", "secrets", "component_id", "signals", "n_chars"]


def prose(seed, syllables, length, words=80):
    """Made-up prose of words of about ``length`` syllables."""
    rng = random.Random(seed)
    known = ["".join(rng.choices(syllables, k=max(1, length + rng.randint(-1, 1)))) for _ in range(300)]
    return " ".join(rng.choice(known) for _ in range(words)) + "."


def test_clashing_columns_pass_through_every_stage(spark):
    # made-up documents and one made-up credential
    rows = [(k, prose(k, ["ri", "ver", "sto", "ne", "la"], 2) + "\npassword=abc123xyz", "en", "s") for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) if c != "n_chars" else F.length("text").cast("bigint").alias(c) for c in CLASHING])
    for name, stage in P.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        got = after.collect()
        assert len(got) == 30
        assert all(r[c] == f"{c}{r['doc_id']}" for r in got for c in CLASHING[:-1])
        assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert all("[SECRET]" in r["text"] for r in got)
    assert P.packing(spark, docs, "").agg(F.count_distinct("doc_id")).first()[0] == 30


def test_run_leaves_only_its_result(spark, tmp_path):
    # made-up documents, two of them equal
    texts = [prose(k, ["ri", "ver", "sto", "ne", "la"], 2) for k in range(20)]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate([*texts, texts[0]])], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    work = Path(checkpoint_dir(spark).removeprefix("file:")) / "cohortshift"
    before = set(work.glob("*/*"))
    packed = P.run(spark, str(tmp_path))
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == set(range(20))
    assert len(set(work.glob("*/*")) - before) == 1


def test_prose_of_every_language_stays_and_its_junk_goes(spark):
    # made-up syllables of languages with short and with long words
    languages = {"ko": (["강", "물", "이", "흐", "른", "다", "집"], 2), "fi": (["tal", "vi", "kau", "pun", "ki", "ssa"], 5), "en": (["ri", "ver", "sto", "ne", "la"], 2)}
    rows = [(f"{lang}{k}", lang, prose(k, *how)) for lang, how in languages.items() for k in range(200 if lang == "en" else 20)]
    junk = [(f"junk {lang}{k}", lang, " ".join(f"{random.Random(j * 9 + k).randint(0, 10**9)}###" for j in range(60))) for lang in languages for k in range(4)]
    measured = spark.createDataFrame(rows + junk, "doc_id string, lang string, text string").withColumn("signals", signals("text"))
    assert {r["doc_id"] for r in judge_quality(measured, lang_col="lang").where("kept").collect()} == {r[0] for r in rows}


def test_only_random_strings_are_opaque_secrets(spark):
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # made-up keys, beside names that people write
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(200)]
    names = ["https://example.org/The-Best-Places-to-Visit-in-2024", "TestHttpServerConnection2Handler", "Annual_Report_Final_Version_2023.pdf", "getUserNameFromDatabase2Async"]
    docs = spark.createDataFrame(list(enumerate(keys + names)), "doc_id long, text string").withColumn("source", F.lit("a"))
    found = {r["doc_id"] for r in find_secrets(docs).where(F.size("secrets") > 0).collect()}
    assert not found & set(range(200, 204)) and len(found) >= 196


def test_articles_stay_whatever_their_categories(spark):
    # made-up pages
    page = "<body><div class='sidebar'>Menu</div><article class='{}'><p>The river rose.</p></article>{}</body>"
    pages = [page.format(c, "") for c in ("post category-social", "tag-share post-12", "type-ad-hoc")]
    pages += [page.format("post", "<article class='comment' id='comment-7'><p>First!</p></article>"), page.format("post", "<article id='comment-7'><p>First!</p></article>")]
    got = main_text(spark.createDataFrame([(k, "http://a.b/", p) for k, p in enumerate(pages)], "page_id long, url string, html string")).collect()
    assert {r["text"] for r in got} == {"The river rose."}


def expected_lines(texts, size=3):
    """Texts of short lines without their later runs; where a text repeats its own run, the first stays whole."""
    lines = [t.split("\n") for t in texts]
    runs = [(tuple(own[k:k + size]), doc, k, min(k + size, len(own))) for doc, own in enumerate(lines) for k in range(max(len(own) - size, 0) + 1) if any(own[k:k + size])]
    first = {}
    for run, doc, begin, end in runs:
        first.setdefault(run, (doc, begin, end))
    gone, stays = Counter(), Counter()
    for run, doc, begin, end in runs:
        if first[run] != (doc, begin, end):
            gone.update((doc, k) for k in range(begin, end))
            if first[run][0] == doc:
                stays.update((doc, k) for k in range(*first[run][1:]))
    return ["\n".join(line for k, line in enumerate(own) if not gone[doc, k] or stays[doc, k]) for doc, own in enumerate(lines)]


@pytest.mark.parametrize("seed", range(3))
def test_repeated_lines_match_a_plain_version(spark, seed):
    rng = random.Random(seed)
    texts = ["x\nx\nx\nx"] + ["\n".join(rng.choices(["a", "b", "c", ""], k=rng.randint(1, 9))) + f"\nend {k % 25}" for k in range(60)]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).sort("doc_id").collect()
    assert [r["text"] for r in got] == expected_lines(texts)
    assert got[0]["text"] == "x\nx\nx"
