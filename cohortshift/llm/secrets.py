"""Credentials in texts, told apart by how many owners have the same one."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortshift.llm.scratch import Scratch, small_broadcast


class Kind(NamedTuple):
    """A pattern for Java's regular expressions; ``group`` is the secret itself, of ``least`` characters or more."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = [
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Random-looking strings: only a secret if few owners have them.
OPAQUE = Kind("opaque", r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}", 0, 24)
#: Words and numbers; a random string falls into many of them, a name made of words into few.
_PARTS = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
#: The least number of such parts in ten characters of a random string.
_RANDOM = 3
_KINDS = [*KINDS, OPAQUE]
_ID, _TEXT, _OWNER, _REPO, _KEY, _FOUND = "__id", "__text", "__owner", "__repo", "__key", "__found"


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """Every match in text order, with the text before it: (kind, k, gap, size, secret)."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    # The text has one part more than matches; zipped, so that nothing is searched again for each match.
    parts = F.filter(F.arrays_zip(F.split(text, kind.pattern, -1), found, secrets), lambda x: x["1"].isNotNull())
    return F.when(text.rlike(kind.pattern), F.transform(parts, lambda x, k: F.struct(
        F.lit(number).alias("kind"), k.alias("k"), F.length(x["0"]).alias("gap"), F.length(x["1"]).alias("size"),
        x["2"].alias("secret"))))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repo_col: str | None = None, example_owners: int = 3) -> DataFrame:
    """Add what looks like a credential to each row, as an array ordered by start.

    Items of ``secrets`` are (start, kind, end, name, owners, repos, example): code points, end
    exclusive.  Over the whole corpus, the hash of each candidate is counted by distinct owners and
    their repositories (by default each document is one).  One that ``example_owners`` or more
    have is an example copied from documentation; one that few have looks live.  The patterns in
    ``KINDS`` are reported either way; opaque strings only if they look live, change between words and
    numbers as often as random ones do, and no other item covers a part of them.

    Null text has no secrets.  A null owner counts as one owner, and repeats of a row count once.
    Columns of ``docs`` stay, so one named ``secrets`` must not be there.
    """
    text = F.col(_TEXT)
    rows = docs.select(F.col(id_col).alias(_ID), F.col(text_col).alias(_TEXT), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias(_OWNER),
                       F.xxhash64(repo_col or id_col).alias(_REPO))
    found = (rows.where(text.rlike("|".join(f"(?:{k.pattern})" for k in _KINDS)))
             .select(_ID, F.xxhash64(_TEXT).alias(_KEY), _OWNER, _REPO,
                     F.flatten(F.filter(F.array(*[_matches(text, n, k) for n, k in enumerate(_KINDS)]), lambda x: x.isNotNull())).alias(_FOUND))
             .dropDuplicates([_ID, _KEY])
             .select(_ID, _KEY, _OWNER, _REPO, F.inline(_FOUND)))
    upto = Window.partitionBy(_ID, _KEY, "kind").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(k.least) for k in _KINDS]), F.col("kind") + 1)
    opaque = F.col("kind") == len(KINDS)
    random = 10 * F.size(F.regexp_extract_all("secret", F.lit(_PARTS), F.lit(0))) >= _RANDOM * F.length("secret")
    spans = (found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto))
             .where((F.length("secret") >= least) & (~opaque | random))
             .select(_ID, _KEY, _OWNER, _REPO, "kind", (F.col("end") - F.col("size")).alias("start"), "end",
                     F.sha2("secret", 256).alias("hash")))
    scratch = Scratch(docs.sparkSession, "secrets")
    spans = scratch.save(spans)  # read for the counts and again for the result
    counts = (spans.groupBy("hash", _OWNER, _REPO).agg(F.lit(1).alias("one")).groupBy("hash", _OWNER).agg(F.count("*").alias("repos"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repos").alias("repos")))
    spans = spans.join(counts, "hash").withColumn("example", F.col("owners") >= example_owners)
    # An opaque string goes if it is an example or touches an item of another kind.
    here = Window.partitionBy(_ID, _KEY)
    before = F.max(F.when(~opaque, F.col("end"))).over(here.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(~opaque, F.col("start"))).over(here.orderBy("start").rangeBetween(0, Window.unboundedFollowing))
    clear = ~F.col("example") & (F.coalesce(F.col("before"), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.col("after"), F.col("end")) >= F.col("end"))
    spans = spans.withColumn("before", before).withColumn("after", after).where(~opaque | clear)
    name = F.element_at(F.array(*[F.lit(k.name) for k in _KINDS]), F.col("kind") + 1)
    item = F.struct("start", "kind", "end", name.alias("name"), "owners", "repos", "example")
    items = spans.groupBy(F.col(_ID).alias(_ID + "2"), F.col(_KEY).alias(_KEY + "2")).agg(F.sort_array(F.collect_list(item)).alias("secrets"))
    items = small_broadcast(scratch.save(items), F.size("secrets"))  # few texts have any, so the others needn't be shuffled
    return (docs.withColumn(_KEY, F.xxhash64(text_col))
            .join(items, F.col(id_col).eqNullSafe(F.col(_ID + "2")) & (F.col(_KEY) == F.col(_KEY + "2")), "left")
            .select(*[F.col(f"`{c}`") for c in docs.columns],
                    F.coalesce("secrets", F.array().cast(items.schema["secrets"].dataType)).alias("secrets")))


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with ``mask`` in place of every secret; those that touch are masked as one."""
    none = F.struct(F.lit(0).cast("bigint").alias("upto"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, item: Column) -> Column:
        apart = (item["start"] > done["upto"]) | (F.size(done["parts"]) == 0)
        gap = F.substring(text, (done["upto"] + 1).cast("int"), (item["start"] - done["upto"]).cast("int"))
        return F.struct(F.greatest(done["upto"], item["end"]).alias("upto"),
                        F.when(apart, F.array_append(done["parts"], gap)).otherwise(done["parts"]).alias("parts"))

    def joined(done: Column) -> Column:
        tail = F.substring(text, (done["upto"] + 1).cast("int"), F.length(text))
        return F.array_join(F.array_append(done["parts"], tail), mask)

    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(secrets, none, step, joined))
