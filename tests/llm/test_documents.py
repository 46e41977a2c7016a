"""Tests for joining findings back to documents when the findings are too large to broadcast."""

import pytest
from pyspark.sql.functions import col, lit

from cohortspark.llm import documents
from cohortspark.llm.documents import document_key, split_by_findings, with_findings
from cohortspark.operators.joins import Lookup
from tests.llm.corpus import forbid_python_workers, create_documents
from tests.support import assert_rows_equal, collect_sorted_rows

ROWS = [
    *((doc_id, "clean" if doc_id % 20 else "found") for doc_id in range(2_000)),
    *[(20, "found")] * 2,
    (20, "clean"),
    (None, "found"),
    (None, None),
]


@pytest.fixture
def docs(spark):
    return create_documents(spark, ROWS)


@pytest.fixture
def findings(docs):
    findings_df = (
        docs.filter("text = 'found'")
        .select(document_key(), lit(1).alias("mark"))
        .distinct()
    )
    return Lookup(findings_df.checkpoint(), is_small=False, is_empty=False)


@pytest.mark.parametrize("n_cells", [1, documents.KEY_FILTER_CELLS])
def test_joins_findings_regardless_of_filter_saturation(
    docs, findings, monkeypatch, n_cells
):
    monkeypatch.setattr(documents, "KEY_FILTER_CELLS", n_cells)
    forbid_python_workers(monkeypatch)
    joined_df = with_findings(docs, findings, {"mark": col("mark")})
    assert_rows_equal(
        collect_sorted_rows(joined_df),
        [(*row, 1 if row[1] == "found" else None) for row in ROWS],
    )


def test_documents_without_findings_bypass_join(docs, findings):
    candidates_df, unmatched_df = split_by_findings(
        docs.select(document_key(), "text"), findings
    )
    assert set(collect_sorted_rows(candidates_df, "text")) == {("found",)}
    assert candidates_df.count() + unmatched_df.count() == len(ROWS)
