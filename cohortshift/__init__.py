"""cohortshift: transfer a drug-response predictor from one labeled population to another on Spark.

Subpackages:

- ``sources``   readers with explicit schemas and partitioned sinks
- ``functions`` column expressions (no Python in the hot path)
- ``operators`` DataFrame-in, DataFrame-out building blocks: cleaning, labels,
  cohorts, features, splits, metrics, losses and training-log reports
- ``streaming`` Structured Streaming ingestion and monitoring
- ``plans``     whole jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
