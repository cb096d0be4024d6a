import pytest

from cohortshift.plans import screening as SC
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gene_marker_auroc(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_matches(SC.gene_response_auroc(spark, tables), duck(tables), SC.GENE_MARKER_AUROC_SQL,
                   ["domain", "task", "gene_pos"], rel=1e-9, abs_=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_macro_auroc(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_matches(SC.macro_auroc(spark, tables), duck(tables), SC.FIRST_GENE_MACRO_AUROC_SQL, [],
                   rel=1e-9, abs_=1e-12)
