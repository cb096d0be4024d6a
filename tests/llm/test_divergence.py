"""Distances between sources against reference SQL, and the sorting of terms against Python's."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortshift.llm.divergence import SOURCE_DIVERGENCE_SQL, sorted_terms, source_divergence, term_pointers
from cohortshift.llm.jobs import diverging_sources
from tests.oracle import assert_matches, duck

KEY = ["lang", "source", "part", "rank"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_divergence_matches_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_matches(diverging_sources(spark, tables), duck(tables), SOURCE_DIVERGENCE_SQL, KEY)


def test_sources_without_terms_nulls_and_ties(spark):
    # made-up rows: "b" has no terms, some values are missing, and all favoured terms tie
    rows = [("en", "a", "x y z", 1)] * 40 + [("en", "b", "12", 1), ("en", None, "x", 1), (None, None, None, 1), ("fr", "a", "Y" * 100_000, 1), ("fr", "a", "Y" * 100_000, 1)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, rank int")
    con = duck("")
    con.register("documents", docs.toPandas())
    assert_matches(source_divergence(docs), con, SOURCE_DIVERGENCE_SQL, KEY)
    assert source_divergence(docs.limit(0)).count() == 0


@given(st.lists(st.text(st.sampled_from("aAbé1 "), max_size=40), max_size=8), st.integers(0, 3))
def test_equal_terms_are_neighbours(texts, skipped):
    data, starts, lengths, text = term_pointers(pa.array(texts, pa.string())[skipped:])
    terms = [data[s:s + n].tobytes() for s, n in zip(starts, lengths, strict=True)]
    split = "".join
    want = [(k, w) for k, t in enumerate(texts[skipped:])
            for w in split(c.lower() if c.isascii() and c.isalpha() else c if not c.isascii() else " " for c in t).split()]
    assert list(zip(text.tolist(), [t.decode() for t in terms], strict=True)) == want
    order, runs = sorted_terms(data, starts, lengths)
    assert [terms[k] for k in order] == sorted(terms)
    assert len(runs) == len(set(terms))
