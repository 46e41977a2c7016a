"""Tests for deduplicating lines, paragraphs and word sequences. All texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, inline

from cohortspark.llm import jobs
from cohortspark.llm.repeated_passages import remove_repeated_passages
from cohortspark.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    run_reference_sql,
    create_documents,
)
from tests.support import assert_tables_equal, collect_sorted_rows

PASSAGE = "All rights are reserved here"


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "salted"])
def test_removed_passages_match_reference_sql(spark, medium, monkeypatch, large):
    if large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    removed_df = jobs.deduplicated_passages(spark, medium).select(
        "doc_id", inline("removed")
    )
    assert_tables_equal(removed_df, run_reference_sql(medium, "repeated_passages"))


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "salted"])
def test_line_level_dedup_matches_reference_sql(spark, medium, monkeypatch, large):
    if large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    deduped_df = jobs.deduplicated_passages(spark, medium, unit="line")
    removed_df = deduped_df.select("doc_id", inline("removed"))
    assert_tables_equal(removed_df, run_reference_sql(medium, "repeated_lines"))


def test_removes_long_passages_at_any_offset_and_keeps_shorter_ones(spark):
    passage = random_text(random.Random(3), 50)
    wrapped = passage.upper().replace(" ", ",\n", 7)
    shorter = passage.rpartition(" ")[0]
    texts = [
        f"{PASSAGE}\nFirst {passage} one",
        f"🦜 Second {wrapped}. Two\n{PASSAGE}",
        f"{PASSAGE}\n{shorter}\nthree",
        f"{passage}. {passage}.",
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, passage)]
    deduped_df = remove_repeated_passages(
        create_documents(spark, rows), unit="word", min_words=50
    )
    end = 10 + len(wrapped)
    assert deduped_df.orderBy("doc_id").collect() == [
        (None, "", 1, len(passage), [(0, len(passage), 0, 0, 35)]),
        *[(0, texts[0], 0, 0, [])] * 2,
        (1, f"🦜 Second  Two\n{PASSAGE}", 1, end - 9, [(9, end, 1, 0, 35)]),
        (2, texts[2], 0, 0, []),
        (3, "", 1, len(texts[3]), [(0, len(texts[3]), 0, 0, 35)]),
        *[(doc_id, text, 0, 0, []) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 4)],
    ]


def test_removes_later_occurrences_and_reports_original_offsets(spark):
    texts = [
        f"Yes.\n{PASSAGE}\nOne two\nthree four five\n{PASSAGE}",
        "🦜 new\n  ALL rights, are reserved here!\r\nown line\nYes.",
        "one two\n\nThree four five\nend",
        PASSAGE,
    ]
    assert sorted(remove_repeated_passages(documents(spark, texts)).collect()) == [
        (0, f"Yes.\n{PASSAGE}\nOne two\nthree four five", 1, 28, [(58, 86, 4, 0, 5)]),
        (1, "🦜 new\nown line\nYes.", 1, 33, [(6, 39, 1, 0, 5)]),
        (2, "\nend", 2, 22, [(0, 7, 0, 0, 34), (9, 24, 2, 0, 42)]),
        (3, "", 1, 28, [(0, 28, 0, 0, 5)]),
    ]


def test_paragraphs_match_regardless_of_line_wrapping(spark):
    texts = [
        "All rights\nare reserved here\n\nOne",
        "Two\r\n \r\nAll rights are\nreserved here",
    ]
    deduped_df = remove_repeated_passages(documents(spark, texts), unit="paragraph")
    assert collect_by_doc_id(deduped_df, "text") == [texts[0], "Two\r\n \r"]


def test_orders_by_rank_then_id_with_nulls_last(spark):
    docs = create_documents(
        spark, [(doc_id, PASSAGE) for doc_id in (1, 2, 3, 3, 4, None)]
    )
    ranked_df = docs.selectExpr(
        "*", "CASE doc_id WHEN 1 THEN NULL WHEN 2 THEN 9 ELSE 5 END AS crawl"
    )
    deduped_df = remove_repeated_passages(ranked_df, rank=col("crawl"))
    assert collect_sorted_rows(deduped_df.filter("text <> ''"), "doc_id") == [
        (3,),
        (3,),
    ]
