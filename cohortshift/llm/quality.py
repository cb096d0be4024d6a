"""Text quality by weak supervision: rules vote or abstain, and their accuracies are estimated."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortshift.llm.scratch import Scratch, small_broadcast
from cohortshift.llm.words import WordHashes, window_hashes, words_of

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_WINDOW = 8
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_upper", "n_letter_words", "n_distinct_words"]


def _repeated_words(hashes: np.ndarray) -> int:
    """Words in runs of eight that the text has twice or more, the first time included."""
    runs = window_hashes(hashes, _WINDOW)
    if len(runs) < 2:
        return 0
    order = np.sort(runs)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + _WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def _measure(text: str, hashes: WordHashes) -> tuple[int, ...]:
    words = words_of(text)
    data = text.encode("utf-8", "surrogatepass")
    joined = b"".join(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    without_symbols = len(joined.translate(None, _SYMBOLS))
    return (len(words), len(text) - len(data) + len(joined), len(joined) - without_symbols,
            len(lines) - len(set(lines)), _repeated_words(hashes.array(words)),
            len(joined) - len(joined.translate(None, _UPPER)),
            sum(1 for w in words if w[0] in _LETTERS), len(set(words)))


def signals(text: Column | str) -> Column:
    """Counts over the whole text, a struct of ``SIGNALS``; null text counts as empty.

    Words are runs without ASCII white space.  word_chars: code points in them;
    n_symbols: characters of #*$%&|<>; n_dup_lines: lines with a word that equal an
    earlier line; n_repeat_words: words in runs of eight words found twice or more;
    n_upper: A to Z; n_letter_words: words that begin with a letter.
    """

    @F.arrow_udf("struct<" + ",".join(f"{s}:bigint" for s in SIGNALS) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        hashes = WordHashes(300_000)
        rows = np.array([_measure(t.as_py() or "", hashes) for t in texts], np.int64).reshape(-1, len(SIGNALS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=SIGNALS)

    return measure(text)


class Rule(NamedTuple):
    """Votes bad (-1) where ``bad`` holds, else good (1) where ``good`` holds, else abstains (0)."""

    name: str
    bad: str
    good: str


#: Conditions on the counts of one text, named s, and the length of words that is typical of its language.  Most rules know one kind of junk and say nothing
#: about texts without it; only ``prose`` looks at everything and can speak for a text.
RULES = [
    Rule("symbols", "s.n_symbols > 0.1 * s.n_words", "false"),
    Rule("repeats", "s.n_repeat_words >= 40 and s.n_repeat_words > 0.2 * s.n_words", "false"),
    Rule("lines", "s.n_dup_lines >= 3 and 20 * s.n_dup_lines > s.n_words", "false"),
    Rule("capitals", "s.n_upper > 0.3 * s.word_chars", "false"),
    Rule("word length", "s.word_chars not between 0.55 * typical * s.n_words and 1.75 * typical * s.n_words", "false"),
    Rule("words", "s.n_letter_words < 0.7 * s.n_words", "false"),
    # New words get rarer as a text goes on: from 5,000 words on, the least number grows with the square root.
    Rule("variety", "s.n_words >= 50 and s.n_distinct_words < least(0.2 * s.n_words, sqrt(200 * s.n_words))", "false"),
    Rule("prose", "false", "s.n_symbols <= 0.05 * s.n_words and s.n_upper < 0.15 * s.word_chars"
         " and s.n_repeat_words <= 0.3 * s.n_words and s.n_letter_words > 0.85 * s.n_words"
         " and s.word_chars between 0.65 * typical * s.n_words and 1.45 * typical * s.n_words"),
]


#: Characters in a word of English prose, on average.
_TYPICAL = "5.2D"


def votes(counts: Column | str, rules: Sequence[Rule] = RULES, typical: str = _TYPICAL) -> Column:
    """The rules' votes on a struct of ``SIGNALS``, as array<tinyint> in their order.

    ``typical`` is an SQL expression of how long a word is in the text's language.
    """
    name = counts if isinstance(counts, str) else "s"

    def vote(rule: Rule) -> Column:
        bad, good = (F.expr(x.replace("s.n_", f"{name}.n_").replace("s.word_", f"{name}.word_").replace("typical", typical)) for x in (rule.bad, rule.good))
        return F.when(bad, -1).when(good, 1).otherwise(0).cast("tinyint")

    return F.array(*map(vote, rules))


def estimate(patterns: np.ndarray, counts: np.ndarray, prior: float = 0.85, accuracy: float = 0.8,
             weight: float = 0.02, turns: int = 200) -> tuple[np.ndarray, float]:
    """Posterior probability of good for each pattern of votes, by expectation-maximisation.

    Given its class, each rule votes independently; a table of P(vote | class) for each rule
    and the share of good texts are estimated together.  They start from ``accuracy`` and
    ``prior``, which also count as a share ``weight`` of all texts throughout, so that the
    classes keep their meaning when votes are few or all alike.
    Returns the posteriors and the estimated share.
    """
    total = counts.sum()
    shown = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, rule, vote
    share = (counts[:, None, None] * shown).sum(0) / max(total, 1)
    cast = 1 - share[:, 1]
    start = np.stack([np.stack([cast * p, share[:, 1], cast * (1 - p)], 1) for p in (accuracy, 1 - accuracy)])  # class, rule, vote
    start = (start + 1e-3) / (start + 1e-3).sum(2, keepdims=True)
    table, good = start.copy(), prior
    posterior = np.zeros(len(patterns))
    for _ in range(turns):
        scores = np.einsum("prv,crv->pc", shown, np.log(table)) + np.log([1 - good, good])
        new = 1 / (1 + np.exp(np.clip(scores[:, 0] - scores[:, 1], -700, 700)))
        done = np.abs(new - posterior).max(initial=0) < 1e-9
        posterior = new
        if done:
            break
        mass = np.stack([counts * (1 - posterior), counts * posterior])
        held = weight * total * np.array([1 - prior, prior]) + 1e-9
        table = np.einsum("cp,prv->crv", mass, shown) + held[:, None, None] * start
        table /= table.sum(2, keepdims=True)
        good = float(np.clip((mass[1].sum() + held[1]) / (mass.sum() + held.sum()), 1e-6, 1 - 1e-6))
    return posterior, good


def judge_quality(measured: DataFrame, counts_col: str = "signals", rules: Sequence[Rule] = RULES,
                  least: float = 0.5, lang_col: str | None = None) -> DataFrame:
    """Add p_good, base_failed and kept to rows that have a struct of ``signals``.

    The corpus's votes are counted by pattern, of which there are at most three to the power of
    the number of rules; the estimate runs on these counts.  base_failed: under 20 words, or over
    30 % of the words in repeated runs of eight.  kept: p_good of ``least`` or more, and not base_failed.
    With ``lang_col`` the length of words is judged by the median of the texts in the same language (null is one, too),
    as words are short in some languages and long in others; without it, by English.
    The three new columns must not be there yet.
    """
    spark = measured.sparkSession
    typical, columns = _TYPICAL, measured.columns
    if lang_col:
        lengths = (measured.where(f"{counts_col}.n_words >= 20").groupBy(F.col(f"`{lang_col}`").alias("__lang"))
                   .agg(F.expr(f"percentile_approx({counts_col}.word_chars / {counts_col}.n_words, 0.5)").alias("__typical")))
        lengths = small_broadcast(Scratch(spark, "word-lengths").save(lengths))
        measured = measured.join(lengths, F.col(f"`{lang_col}`").eqNullSafe(F.col("__lang")), "left")
        typical = f"coalesce(__typical, {_TYPICAL})"
    voted = measured.withColumn("__votes", votes(counts_col, rules, typical)).select(*[f"`{c}`" for c in columns], "__votes")
    patterns = voted.where(f"{counts_col}.n_words >= 20").groupBy("__votes").count().collect()
    patterns.sort(key=lambda r: tuple(r["__votes"]))
    cast = np.array([list(r["__votes"]) for r in patterns], np.int64).reshape(-1, len(rules))
    posterior, _ = estimate(cast, np.array([r["count"] for r in patterns], float))
    table = spark.createDataFrame([(list(r["__votes"]), float(p)) for r, p in zip(patterns, posterior, strict=True)],
                                  "__votes array<tinyint>, p_good double")
    failed = F.expr(f"{counts_col}.n_words < 20 or 100 * {counts_col}.n_repeat_words > 30 * {counts_col}.n_words")
    return (voted.join(F.broadcast(table), "__votes", "left").drop("__votes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("p_good", F.lit(0.0)) >= least)))
