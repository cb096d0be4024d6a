"""Averages of many samples, and batches of vectors cut to slices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortshift.operators import profiles
from cohortshift.operators.moments import SLICE, slices


def test_replicates_of_a_large_patient(spark):
    """A patient whose samples fill several slices, beside others; one position is never measured."""
    n = 3 * SLICE
    rows = spark.range(n + 20).select(F.when(F.col("id") < n, "many").otherwise(F.concat(F.lit("p"), F.col("id") % 10)).alias("entity_id"),
                                      F.array(F.col("id").cast("float"), F.when(F.col("id") % 2 == 0, F.lit(1.5)), F.lit(None)).cast("array<float>").alias("features"))
    averaged = profiles.collapse_replicates(rows)
    plan = averaged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Generate" not in plan
    got = {r["entity_id"]: (r["n_samples"], r["features"]) for r in averaged.collect()}
    assert len(got) == 11 and got["many"] == (n, [(n - 1) / 2, 1.5, None])
    own = [i for i in range(n, n + 20) if i % 10 == 3]
    assert got["p3"] == (2, [np.mean(own), None if all(i % 2 for i in own) else 1.5, None])


def test_slices_hold_few_rows():
    batch = pa.RecordBatch.from_pydict({"x": list(range(2 * SLICE + 5))})
    parts = list(slices([batch, batch.slice(0, 0)]))
    assert [p.num_rows for p in parts] == [SLICE, SLICE, 5] and pa.Table.from_batches(parts).to_batches()[2].column(0)[4].as_py() == 2 * SLICE + 4
