"""Jobs over a folder of corpus tables: documents, pages and embeddings.

Each is a function of (spark, tables_dir) and covers every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.llm.alignment import align_tokens
from cohortshift.llm.bestfit import pack_whole
from cohortshift.llm.bpe import BpeTokenizer
from cohortshift.llm.divergence import source_divergence
from cohortshift.llm.embeddings import linked_vectors
from cohortshift.llm.html import main_text
from cohortshift.llm.likelihood import score_texts
from cohortshift.llm.lines import remove_repeated_lines
from cohortshift.llm.minhash import Similarity, near_duplicates
from cohortshift.llm.packing import pack
from cohortshift.llm.quality import judge_quality, signals
from cohortshift.llm.scratch import Scratch
from cohortshift.llm.secrets import find_secrets
from cohortshift.llm.warc import index_archives, read_records, write_archives


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A file, by default the word-end BPE one, in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether to keep it."""
    docs = _table(spark, tables_dir, "documents")
    measured = Scratch(spark, "quality").save(docs.select("doc_id", "lang", signals("text").alias("signals")))
    return judge_quality(measured, lang_col="lang").select(
        "doc_id", *[f"signals.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "p_good")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and the spans of all."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda x: x["name"] != "opaque")

    def listed(items):
        return F.array_join(F.transform(items, lambda x: F.concat_ws(":", x["name"], x["start"], x["end"])), ",")

    def count(name):
        return F.size(F.filter("secrets", lambda x: x["name"] == name)).cast("bigint").alias(f"n_{name}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda x: ~x["example"])).cast("bigint").alias("n_live"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = BpeTokenizer(spark, tokenizer_path())
    encoded = _table(spark, tables_dir, "documents").select("doc_id", tokenizer.encode("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = pack(_table(spark, tables_dir, "documents"), BpeTokenizer(spark, tokenizer_path()))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one has."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), like=Similarity(shingle_words=3, percent=85))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of equal label with a cosine of 0.93 or more, by group."""
    return linked_vectors(_table(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, then read every record back through the index."""
    scratch = Scratch(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), f"{scratch.root}/warc")
    index = scratch.save(index_archives(spark, f"{scratch.root}/warc"))
    number = F.regexp_extract(F.col("record_id"), r"(-?\d+)$", 1).try_cast("bigint")
    return read_records(index).select(
        number.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", r"(-?\d+)$", 1).try_cast("bigint").alias("refers_to"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a subword model and a word model."""
    return score_texts(_table(spark, tables_dir, "documents"), tokenizer_path())


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common the overlapping pairs are."""
    aligned = align_tokens(spark, _table(spark, tables_dir, "documents"), tokenizer_path(name="byte_bpe_50k.json"),
                           tokenizer_path(name="piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def whole_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in as few sequences of 2,048 tokens as possible, with a checksum of its ids."""
    pieces = pack_whole(_table(spark, tables_dir, "documents"), BpeTokenizer(spark, tokenizer_path()))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words that each favours."""
    return source_divergence(_table(spark, tables_dir, "documents"))
