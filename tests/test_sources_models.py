"""Readers of the study's wide sheets."""

import pandas as pd
import pytest

from cohortshift.operators import labels
from cohortshift.sources.tables import read_feature_matrix, read_label_matrix


def test_label_sheet_with_awkward_headers(spark, tmp_path):
    # a made-up response sheet: dotted, quoted and digit-led names, and an all-missing column
    text = 'model\tcetuximab\tbinimetinib-3.5mpk\tfigitumumab""\t5fu\tGemcitabine_50mpk\tempty\n' \
           'X-001\t1\tNA\t0\t1\tNA\tNA\n' \
           'X-002\tNA\t1\tNA\t0\t1\tNA\n'
    path = tmp_path / "sheet.tsv"
    path.write_text(text)
    sheet = read_label_matrix(spark, str(path))
    assert sheet.columns == ["model", "cetuximab", "binimetinib-3.5mpk", 'figitumumab""', "5fu",
                             "Gemcitabine_50mpk", "empty"]
    long = {(r["entity_id"], r["task"]): r["label"] for r in labels.source_labels(sheet).collect()}
    assert long == {("X-001", "cetuximab"): 1, ("X-001", 'figitumumab""'): 0, ("X-001", "5fu"): 1,
                    ("X-002", "binimetinib-3.5mpk"): 1, ("X-002", "5fu"): 0, ("X-002", "gemcitabine"): 1}
    with pytest.raises(ValueError):
        labels.select_tasks(sheet, ["binimetinib"])


def test_wide_feature_matrix(spark, tmp_path):
    pdf = pd.DataFrame({"sample_id": ["X-1", "TCGA-AA-0001-01"], "g2": [1.0, 2.0], "g1": [3.0, 4.0]})
    path = str(tmp_path / "wide.parquet")
    spark.createDataFrame(pdf).write.parquet(path)
    got = {r["sample_id"]: r["features"] for r in read_feature_matrix(spark, path, feature_cols=["g1", "g2"]).collect()}
    assert got == {"X-1": [3.0, 1.0], "TCGA-AA-0001-01": [4.0, 2.0]}
