"""Contract tests for all document operators: edge-case rows, extra columns and empty tables."""

import random

import pytest
from pyspark.sql.functions import create_map, lit

from cohortspark.llm.decontamination import with_benchmark_overlaps
from cohortspark.llm.language import LanguageModel, with_language
from cohortspark.llm.line_dedup import remove_similar_lines
from cohortspark.llm.quality import with_quality_metrics, with_verdict
from cohortspark.llm.repeated_passages import remove_repeated_passages
from cohortspark.llm.secret_scan import with_secrets
from cohortspark.llm.segmentation import with_segmentations
from cohortspark.llm.simhash import group_near_duplicates
from cohortspark.llm.token_counts import with_token_count
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, create_documents

INTERNAL_COLUMN_NAMES = (
    "row document owner place words seed digest rank start first count slices".split()
)


def against_itself(docs, _):
    return with_benchmark_overlaps(
        docs, docs.filter("doc_id = 50").withColumn("item_id", lit(1))
    )


def learn_and_predict(docs, _):
    return with_language(
        docs, LanguageModel.fit(docs.withColumn("lang", lit("xx")), n_steps=1)
    )


# Each case is (operator, output column, expected value of that column for a null text).
CASES = {
    "overlaps": (against_itself, "contaminated", False),
    "segmentations": (with_segmentations, "ids", []),
    "similar lines": (lambda docs, _: remove_similar_lines(docs), "removed", []),
    "passages": (lambda docs, _: remove_repeated_passages(docs), "removed", []),
    "language": (learn_and_predict, "lang_pred", "und"),
    "token count": (with_token_count, "n_tokens", 0),
    "quality": (
        lambda docs, _: with_verdict(with_quality_metrics(docs)),
        "kept",
        False,
    ),
    "secrets": (lambda docs, _: with_secrets(docs), "secrets", []),
    "near copies": (lambda docs, _: group_near_duplicates(docs), "fingerprint", 0),
}


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(18)
    line = random_text(rng, 60)
    long_text = "\n".join(random_text(rng, 10) for _ in range(8_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, line)] * 3,
        (50, "other"),
        (None, line),
        (None, None),
    ]
    # The last row deliberately contains invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT -1L, CAST(X'6F6B20FFC3' AS STRING)")
    docs = create_documents(spark, [*rows, (2**62, long_text)]).union(invalid_utf8_df)
    extra_columns = {name: lit(name) for name in INTERNAL_COLUMN_NAMES}
    return docs.withColumns(extra_columns | {"a.b": create_map(lit(1), lit(2))})


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_case_rows_extra_columns_and_empty_tables(odd, vocabulary, name):
    operator, output_col, expected_for_null = CASES[name]
    docs = odd.withColumn(output_col, lit("stale"))
    result_df = operator(docs, vocabulary)
    rows = result_df.collect()
    assert len(rows) == docs.count() and result_df.columns.count(output_col) == 1
    assert [row[output_col] for row in rows if row.doc_id in (0, 1)] == [
        expected_for_null
    ] * 2
    assert len({repr(row) for row in rows if row.doc_id == 50}) == 2
    if "text" in result_df.columns:
        assert all(
            row[column] == column for row in rows for column in INTERNAL_COLUMN_NAMES
        )
        assert [(row.text, row["a.b"]) for row in rows if row.doc_id == 0] == [
            (None, {1: 2})
        ]
    empty_df = operator(docs.limit(0), vocabulary)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
