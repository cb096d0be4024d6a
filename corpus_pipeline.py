"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written
before the next one reads it.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.llm.bpe import BpeTokenizer
from cohortshift.llm.jobs import tokenizer_path
from cohortshift.llm.lines import remove_repeated_lines
from cohortshift.llm.minhash import near_duplicates
from cohortshift.llm.packing import pack
from cohortshift.llm.quality import judge_quality, signals
from cohortshift.llm.scratch import Scratch, removed_after
from cohortshift.llm.secrets import find_secrets, masked


#: Columns that the operators read; they see all others under names that clash with nothing they add.
READ = ("doc_id", "text", "lang", "source")


def _apart(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({c: f"__column_{c}" for c in docs.columns if c not in READ})


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of a table set ``_apart``, with n_chars brought up to date if it is one of them."""
    return docs.select(*[F.length("text").cast("bigint").alias(c) if c == "n_chars" else
                         F.col(c) if c in READ else F.col(f"`__column_{c}`").alias(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; null and empty texts are among them."""
    measured = Scratch(spark, "quality-stage").save(_apart(docs).withColumn("__signals", signals("text")))
    return _restored(judge_quality(measured, "__signals", lang_col="lang").where("kept"), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop repeated passages of lines, and documents of which nothing is left."""
    left = remove_repeated_lines(_apart(docs)).where("n_removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return _restored(left, docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that of the smallest id; texts without words stay.

    Rows count by themselves, so of those that share an id or have none, one of each group stays, too.
    """
    scratch = Scratch(spark, "near-stage")
    rows = scratch.save(_apart(docs).withColumn("__row", F.monotonically_increasing_id()))
    with removed_after():  # signatures and links aren't read again
        groups = scratch.save(near_duplicates(rows, "__row").select("__row", "component_id"))
    first = (groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row"))["__row"].alias("__row")))
    gone = groups.select("__row").join(first, "__row", "left_anti")
    return _restored(rows.join(gone, "__row", "left_anti"), docs.columns)


def secret_scan(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials; every document stays."""
    found = find_secrets(_apart(docs))
    return _restored(found.withColumn("text", masked(F.col("text"), F.col("secrets"))), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 4,096 with all sources in proportion."""
    return pack(docs, BpeTokenizer(spark, tokenizer_path()))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each stage keeps is written in the shared folder.

    The tables that a stage works with are removed when its result is written, and so is that result
    once the next stage has read it.
    """
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        with removed_after():
            result = scratch.save(stage(spark, docs, tables_dir))
        scratch.drop(docs)
        docs = result
    return docs
