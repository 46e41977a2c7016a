"""End-to-end tests for the five-stage corpus pipeline."""

import random

import corpus_pipeline
from cohortspark.llm.segmentation import decode
from cohortspark.operators.rows import create_literal_df
from cohortspark.scratch import written
from tests.llm.corpus import replace_random_words, random_text, create_documents
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = ("kept", "given", "removed", "contaminated", "row")


def write_tables(spark, folder, texts, items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    docs = create_literal_df(spark, rows, SCHEMA).selectExpr(
        "*", *(f"7 AS {name}" for name in CONFLICTING_COLUMNS)
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_documents(spark, items).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_produces_expected_output(spark, vocabulary, tmp_path):
    rng = random.Random(19)
    footer, item, first, second, third = (
        random_text(rng, n) for n in (8, 30, 90, 90, 90)
    )
    rewrapped = "\n".join(" ".join(third.split()[i : i + 10]) for i in range(0, 90, 10))
    texts = [
        (1, f"{first}\n{footer}"),
        (2, f"{second}\n{footer} more"),
        *[(3, third)] * 2,
        (4, rewrapped),
        (5, first),
        (6, f"{random_text(rng, 60)} {replace_random_words(rng, item, 3)}"),
        (7, "too short"),
        (8, None),
        (9, second),
        (None, ""),
    ]
    write_tables(spark, tmp_path, texts, [(0, item)])
    docs = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = written(stage(spark, docs, str(tmp_path)))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        *[[1, 2, 3, 3, 4, 5, 6, 9]] * 2,
        [1, 2, 3, 5, 6],
        *[[1, 2, 3, 5]] * 2,
    ]
    assert collect_sorted_rows(
        docs.select(
            "doc_id", decode("ids", vocabulary), "n_chars", *CONFLICTING_COLUMNS
        )
    ) == [
        (doc_id, text, len(text), *[7] * len(CONFLICTING_COLUMNS))
        for doc_id, text in [texts[0], (2, second), (3, third), (5, "")]
    ]


def test_quality_stage_drops_unlabelled_documents_with_learned_toxic_words(
    spark, tmp_path
):
    rng = random.Random(20)
    # The toxic words are made up for this test.
    texts = [
        (n, random_text(rng, 60) + " grôk zarf" * (n % 12 == 0)) for n in range(120)
    ]
    labels_df = spark.range(96).selectExpr("id AS doc_id", "int(id % 12 = 0) AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, create_documents(spark, texts), str(tmp_path)
    )
    assert collect_sorted_rows(filtered_df) == [
        (n, text) for n, text in texts if n % 12
    ]


def test_empty_input_returns_empty_result(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and {"doc_id", "ids"} <= set(result.columns)
