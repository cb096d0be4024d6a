"""Feature preparation jobs over raw and normalized expression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortshift.functions.columns import SOURCE_PREFIX, TARGET_PREFIX, add_noise
from cohortshift.operators import features, profiles
from cohortshift.plans.tables import CLEAN_SAMPLES_CTE, StudyTables
from cohortshift.session import work_path
from cohortshift.sources.sinks import write_table


def log_transform(spark: SparkSession, tables_dir: str, base: float = 2.0, offset: float = 1.0) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return features.log_values(t.raw, base, offset)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gene pooled mean and sd of log expression (the scaling the model input uses)."""
    t = StudyTables(spark, tables_dir)
    return features.gene_stats(t.raw, t.genes)


def prepare_feature_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log-transform and standardize raw expression, and write the normalized sample table."""
    t = StudyTables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "feature_matrix")
    write_table(features.prepare_feature_matrix(t.raw, t.genes), out_dir)
    return spark.read.parquet(out_dir).select("sample_id", "cohort", "features")


def top_variable_features(spark: SparkSession, tables_dir: str, n: int = 1426) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return features.top_variable_features(t.raw, t.genes, n)


def feature_panel(spark: SparkSession, tables_dir: str, n_variable: int = 1426) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return features.feature_panel(t.raw, t.genes, n_variable)


def approx_gene_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of every gene over the clean samples of both domains."""
    t = StudyTables(spark, tables_dir)
    samples = profiles.latest_valid(t.profiles, t.n_features, (SOURCE_PREFIX, TARGET_PREFIX))
    return features.approx_gene_quantiles(samples, t.genes)


def gene_domain_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return features.gene_domain_shift(profiles.clean_samples(t.profiles, t.n_features), t.genes)


def add_noise_job(spark: SparkSession, tables_dir: str, sd: float = 0.1, seed: int = 2025) -> DataFrame:
    """Training-time input noise for each clean sample, one independent draw per encoder."""
    t = StudyTables(spark, tables_dir)
    s = profiles.clean_samples(t.profiles, t.n_features)
    return s.select("sample_id", "domain",
                    add_noise("features", "sample_id", sd, seed, "shared").alias("shared_input"),
                    add_noise("features", "sample_id", sd, seed, "private").alias("private_input"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, study tables as views under their names).

_LOG_CELLS_CTE = """
lc AS (
  SELECT sample_id, cohort, unnest(range(len(tpm))) AS pos, unnest(tpm) AS v FROM raw_expression
),
ly AS (SELECT sample_id, cohort, pos, log2(v::DOUBLE + 1) AS y FROM lc)"""

LOG_VALUES_SQL = f"""WITH {_LOG_CELLS_CTE}
SELECT sample_id, list(y ORDER BY pos) AS "values" FROM ly GROUP BY sample_id"""

GENE_SCALING_SQL = f"""WITH {_LOG_CELLS_CTE},
st AS (SELECT pos, avg(y) AS mean, stddev_pop(y) AS sd, count(y) AS n FROM ly WHERE y IS NOT NULL GROUP BY pos)
SELECT g.gene_pos, g.gene_symbol, st.mean, st.sd, coalesce(st.n, 0)::BIGINT AS n
FROM genes g LEFT JOIN st ON g.gene_pos = st.pos"""

NORMALIZED_MATRIX_SQL = f"""WITH {_LOG_CELLS_CTE},
st AS (SELECT pos, avg(y) AS mean, stddev_pop(y) AS sd FROM ly WHERE y IS NOT NULL GROUP BY pos)
SELECT sample_id, any_value(cohort) AS cohort,
       list((CASE WHEN y IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (y - mean) / sd END)::FLOAT ORDER BY ly.pos)
         AS features
FROM ly JOIN st ON ly.pos = st.pos GROUP BY sample_id"""

_VARIANCE_CTE = f"""{_LOG_CELLS_CTE},
va AS (SELECT pos, var_samp(y) AS variance FROM ly WHERE y IS NOT NULL GROUP BY pos HAVING count(y) >= 2),
ranked AS (
  SELECT g.gene_pos, g.gene_symbol, va.variance,
         row_number() OVER (ORDER BY va.variance DESC, g.gene_symbol) AS rank
  FROM genes g JOIN va ON g.gene_pos = va.pos
)"""

VARIABLE_GENES_SQL = f"""WITH {_VARIANCE_CTE}
SELECT gene_pos, gene_symbol, variance, rank::INT AS rank FROM ranked WHERE rank <= 1426"""

GENE_PANEL_SQL = f"""WITH {_VARIANCE_CTE}
SELECT g.gene_pos, g.gene_symbol, (r.gene_pos IS NOT NULL) AS variable, g.curated
FROM genes g LEFT JOIN (SELECT gene_pos FROM ranked WHERE rank <= 1426) r ON g.gene_pos = r.gene_pos
WHERE r.gene_pos IS NOT NULL OR g.curated"""

DOMAIN_SHIFT_SQL = f"""WITH {CLEAN_SAMPLES_CTE},
cc AS (SELECT domain, unnest(range(len(features))) AS pos, unnest(features)::DOUBLE AS v FROM clean),
ag AS (SELECT pos, avg(v) FILTER (WHERE domain = 'source') AS ms, avg(v) FILTER (WHERE domain = 'target') AS mt,
              stddev_pop(v) AS sd
       FROM cc WHERE v IS NOT NULL GROUP BY pos)
SELECT g.gene_pos, g.gene_symbol, ag.ms AS mean_source, ag.mt AS mean_target, ag.mt - ag.ms AS shift, ag.sd
FROM genes g LEFT JOIN ag ON g.gene_pos = ag.pos"""
