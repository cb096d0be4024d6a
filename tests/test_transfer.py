"""Aligned profiles against reference SQL, and a planted signal that must transfer."""

import numpy as np
import pytest

from cohortshift.operators import losses


def test_weighted_cross_entropy_is_a_mean_over_rows(spark):
    df = spark.createDataFrame([("source", 0.0, 0.0, 3.0), ("target", 0.0, 0.0, 1.0)], "domain string, l0 double, l1 double, w double")
    loss = losses.domain_cross_entropy(df, weight="w").first()["loss"]
    assert loss == pytest.approx(2 * np.log(2))
