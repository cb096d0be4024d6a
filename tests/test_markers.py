"""Rank tests, adjusted p-values, score tables and rankings against plain calculations."""

from math import sqrt

import pytest
from pyspark.sql import functions as F
from cohortshift.sources.tables import read_feature_sheet


def test_feature_sheet(spark, tmp_path):
    (tmp_path / "sheet.tsv").write_text("id\tg.1\tg2\nX-1\t0.1\tNA\nX-2\t-2\t1e-3\n")
    got = {r["sample_id"]: r["features"] for r in read_feature_sheet(spark, str(tmp_path / "sheet.tsv")).collect()}
    assert got == {"X-1": [pytest.approx(0.1), None], "X-2": [-2.0, pytest.approx(1e-3)]}


def test_cells_are_read_of_needed_lines_only(spark, tmp_path):
    (tmp_path / "sheet.tsv").write_text("id\tg1\tg2\nX-1\t0.5\tNA\nX-2\t-2\t1\nX-3\t4\n")
    seen = []

    def keep(lines):
        seen.append(lines.columns)
        return lines.where("sample_id <> 'X-2'").withColumn("entity_id", F.lower("sample_id"))

    got = read_feature_sheet(spark, str(tmp_path / "sheet.tsv"), keep=keep)
    assert seen == [["sample_id", "line"]]
    assert {tuple(r[:2]): r["features"] for r in got.collect()} == {("X-1", "x-1"): [0.5, None], ("X-3", "x-3"): [4.0]}
