"""Removal of passages of lines that repeat across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortshift.llm.scratch import Scratch

_ID, _TEXT, _KEY, _GONE, _OWN, _LINES, _KEPT = "__id", "__text", "__key", "__gone", "__own", "__lines", "__kept"
_BLANK = " \t\n\x0b\x0c\r"


def _hashed(text: Column) -> Column:
    """A hash of each line and its number of words, both 0 for those without a word."""

    def line_of(line: Column) -> Column:
        worded = F.btrim(line, F.lit(_BLANK)) != ""
        return F.struct(F.when(worded, F.xxhash64(line)).otherwise(0).alias("hash"),
                        F.when(worded, F.size(F.split(F.btrim(line, F.lit(_BLANK)), "[ \\t-\\r]+"))).otherwise(0).alias("words"))

    return F.transform(F.split(text, "\n", -1), line_of)


def _run(lines: Column, place: Column, size: int, named: Column) -> Column:
    """The place of a run's first and last line and its 128-bit name, null unless ``named``."""
    run = F.slice(lines, place + 1, size)["hash"]
    return F.when(named, F.struct(place.alias("place"), (place + F.size(run) - 1).alias("upto"),
                                  F.xxhash64(run).alias("a"), F.xxhash64(F.lit(1), run, F.size(run)).alias("b")))


def _windows(lines: Column, size: int) -> Column:
    """Each run of ``size`` lines, null where none of them has a word."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(lines) - size, F.lit(0))), lambda k: _run(
        lines, k, size, F.exists(F.slice(lines, k + 1, size), lambda line: line["words"] > 0)))


def _long_runs(lines: Column, size: int, most_words: int) -> Column:
    """Each run of ``size`` lines, all with words, that has over ``most_words``; null for the others."""

    def run(line: Column, k: Column) -> Column:
        # A text of no more lines is one window already.
        own = F.slice(lines, k + 1, size)
        words = F.aggregate(own, F.lit(0), lambda n, x: n + x["words"])
        return _run(lines, k, size, (F.size(lines) > size) & (F.size(own) == size) & (words > most_words)
                    & F.forall(own, lambda x: x["words"] > 0))

    return F.transform(lines, run)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                          most_words: int = 50) -> DataFrame:
    """Drop lines that lie in a run of ``size`` lines, or of over ``most_words`` words, seen earlier in the corpus.

    Runs are of whole lines and overlap: one starts at every line.  The first occurrence, by id and then by place,
    stays; the lines that any later occurrence covers go.  Where a text repeats a run of its own, the first
    one stays whole, even if later ones overlap it: of four equal lines three stay.  A text of fewer lines is one
    run, so a later copy of it loses all its lines.  Lines without a word are alike, and
    runs of nothing else are left alone.

    Returns the columns of ``docs`` with the new text, and n_removed_lines.  Null text stays
    null, an empty one stays empty.  Rows without id keep their text and set no example.  Repeats
    of a row (same id and text) count as that row, so they lose nothing to each other.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    rows = (docs.select(F.col(id_col).alias(_ID), F.col(text_col).alias(_TEXT)).where(f"{_ID} is not null and {_TEXT} <> ''")
            .select(_ID, F.xxhash64(_TEXT).alias(_KEY), _hashed(F.col(_TEXT)).alias(_LINES)))
    lines = F.col(_LINES)
    named = F.concat(_windows(lines, size), *[_long_runs(lines, n, most_words) for n in range(1, size)])
    runs = scratch.save(rows.select(_ID, _KEY, F.inline(F.filter(named, lambda run: run.isNotNull()))))
    place = F.struct(_ID, _KEY, "place", "upto")
    first = (runs.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
             .select("a", "b", "first"))
    own = (F.col(f"first.{_ID}") == F.col(_ID)) & (F.col(f"first.{_KEY}") == F.col(_KEY))
    later = (runs.join(first, ["a", "b"]).where(place != F.col("first"))
             .groupBy(_ID, F.col(_KEY).alias(_KEY + "2")).agg(F.collect_set(F.struct("place", "upto")).alias(_GONE),
                                                                   F.collect_set(F.when(own, F.struct("first.place", "first.upto"))).alias(_OWN)))

    def lines_of(runs: str) -> Column:
        return F.flatten(F.transform(runs, lambda run: F.sequence(run["place"], run["upto"])))

    covered = F.array_except(lines_of(_GONE), lines_of(_OWN))
    changed = F.col(_GONE).isNotNull()
    # Each step is a column of its own, so that a text is split once and not for every line.
    joined = (docs.withColumn(_KEY, F.xxhash64(text_col))
              .join(later, (F.col(id_col) == F.col(_ID)) & (F.col(_KEY) == F.col(_KEY + "2")), "left")
              .withColumn(_LINES, F.when(changed, F.split(F.col(text_col), "\n", -1)))
              .withColumn(_KEPT, F.when(changed, F.array_except(F.sequence(F.lit(0), F.size(_LINES) - 1), covered))))
    text = F.when(changed, F.array_join(F.transform(_KEPT, lambda k: F.get(F.col(_LINES), k)), "\n")).otherwise(F.col(text_col))
    removed = F.when(changed, F.size(_LINES) - F.size(_KEPT)).otherwise(0)
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
                         removed.cast("bigint").alias("n_removed_lines"))
