"""Readers for the study tables.

Every fixed-shape table is read with an explicit schema so that a drifted file
fails at the scan instead of deep inside a job.  The xenograft response sheet is
wide and its treatment columns vary from study to study, so its header is read
verbatim from the file and only the id column is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GENES_SCHEMA = T.StructType([
    T.StructField("gene_pos", T.IntegerType()),
    T.StructField("gene_symbol", T.StringType()),
    T.StructField("curated", T.BooleanType()),
    T.StructField("chromosome", T.StringType()),
])

TASK_SETTINGS_SCHEMA = T.StructType([
    T.StructField("task", T.StringType()),
    T.StructField("pretrain_num_epochs", T.IntegerType()),
    T.StructField("latent_dim", T.IntegerType()),
    T.StructField("trade_off", T.DoubleType()),
])

EXPRESSION_PROFILES_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

PATIENT_RESPONSE_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("drug_name", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("assessed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

RAW_EXPRESSION_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("tpm", T.ArrayType(T.FloatType())),
])

TRAINING_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_key", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("auroc", T.DoubleType()),
    T.StructField("auprc", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCHEMAS = {
    "genes": GENES_SCHEMA,
    "task_settings": TASK_SETTINGS_SCHEMA,
    "expression_profiles": EXPRESSION_PROFILES_SCHEMA,
    "patient_response": PATIENT_RESPONSE_SCHEMA,
    "raw_expression": RAW_EXPRESSION_SCHEMA,
    "training_log": TRAINING_LOG_SCHEMA,
}

LABEL_SHEET_ID = "model"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one study table; fixed-shape tables get their explicit schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_genes(spark, tables_dir):
    return read_table(spark, tables_dir, "genes")


def read_task_settings(spark, tables_dir):
    return read_table(spark, tables_dir, "task_settings")


def read_expression_profiles(spark, tables_dir):
    return read_table(spark, tables_dir, "expression_profiles")


def read_patient_response(spark, tables_dir):
    return read_table(spark, tables_dir, "patient_response")


def read_raw_expression(spark, tables_dir):
    return read_table(spark, tables_dir, "raw_expression")


def read_training_log(spark, tables_dir):
    return read_table(spark, tables_dir, "training_log")


def read_pdx_response(spark, tables_dir):
    """The wide xenograft response sheet, header names kept exactly as stored."""
    df = read_table(spark, tables_dir, "pdx_response")
    if LABEL_SHEET_ID not in df.columns:
        raise ValueError(f"label sheet has no '{LABEL_SHEET_ID}' column: {df.columns}")
    return df


def read_label_matrix(spark: SparkSession, path: str, id_col: str | None = None,
                      sep: str = "\t", null_value: str = "NA") -> DataFrame:
    """Read a delimited label sheet (one id column, one column per treatment).

    Every cell is read as text and cast with ``try_cast`` so that an all-missing
    column (inferred as text elsewhere) and odd header names survive.  The id
    column is renamed ``model``.
    """
    raw = (spark.read.option("header", True).option("sep", sep)
           .option("nullValue", null_value).option("inferSchema", False).csv(path))
    cols = raw.columns
    id_col = id_col or cols[0]
    out = [F.col(f"`{id_col}`").alias(LABEL_SHEET_ID)]
    for c in cols:
        if c != id_col:
            out.append(F.expr(f"try_cast(`{c.replace('`', '``')}` AS INT)").alias(c))
    return raw.select(*out)


def read_feature_sheet(spark: SparkSession, path: str, sep: str = "\t",
                       keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Read a delimited sample-by-feature sheet: ``sample_id string, features array<float>`` in header order.

    The first cell of a line is the id.  Cells that aren't numbers are missing.  Lines are split into
    one array, so thousands of features never become columns.  ``keep`` gets the lines with their ``sample_id``
    and returns those that are needed; the cells of others are never read, and columns that it adds stay.
    """
    lines = spark.read.text(path)
    header = lines.first()
    if header is None:
        raise ValueError(f"no header in {path}")
    width = len(header["value"].split(sep)) - 1
    rows = lines.where((F.col("value") != header["value"]) & (F.col("value") != "")).select(
        F.substring_index("value", sep, 1).alias("sample_id"), F.col("value").alias("line"))
    cells = F.slice(F.split("line", re.escape(sep), -1), 2, width)
    return (keep(rows) if keep else rows).withColumn("features", cells.try_cast("array<float>")).drop("line")


def read_feature_matrix(spark: SparkSession, path: str, id_col: str = "sample_id",
                        feature_cols: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a wide sample-by-feature table and pack the feature columns into one vector.

    Returns ``sample_id string, features array<float>`` with features in the
    order of ``feature_cols`` (default: file order after the id column).
    """
    df = spark.read.format(fmt).option("header", True).load(path)
    feature_cols = feature_cols or [c for c in df.columns if c != id_col]
    vec = F.array(*[F.col(f"`{c}`").cast("float") for c in feature_cols])
    return df.select(F.col(id_col).cast("string").alias("sample_id"), vec.alias("features"))
