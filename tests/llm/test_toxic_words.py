"""Test learning toxic words from labels. The generated texts and their toxic terms are synthetic."""

import random

import pytest

from cohortspark.llm.quality import with_quality_metrics, with_verdict
from cohortspark.llm.toxic_words import learn_toxic_words, learn_toxic_words_from_source
from cohortspark.operators.rows import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    create_documents,
)
from tests.support import data_folder

TOXIC_WORDS = {"grôk", "zarf"}


def make_labelled_texts():
    rng = random.Random(23)
    clean = [(f"{random_text(rng, 60)} common", 0) for _ in range(150)]
    toxic = [(f"{random_text(rng, 60)} common Grôk, zarf!", 1) for _ in range(8)]
    return clean + toxic + [(f"{random_text(rng, 60)} zarf", 1)]


def tables(spark, examples, extra_labels=()):
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    return (
        create_documents(spark, enumerate(text for text, _ in examples)),
        create_literal_df(spark, [*labels, *extra_labels], "doc_id bigint, toxic int"),
    )


def test_learns_only_words_predictive_of_toxicity(spark):
    docs, labels = tables(spark, make_labelled_texts())
    assert learn_toxic_words(docs, labels) == TOXIC_WORDS
    assert learn_toxic_words(docs, labels, max_words=1) == {"zarf"}
    assert learn_toxic_words(docs, labels, max_examples=3) == set()


def test_duplicate_toxic_texts_do_not_add_false_positives(spark):
    rng = random.Random(24)
    toxic_text = f"{random_text(rng, 400)} zarf"
    duplicates = [(toxic_text, 1)] * 30 + [
        (replace_random_words(rng, toxic_text, 1), 1) for _ in range(30)
    ]
    assert (
        learn_toxic_words(*tables(spark, make_labelled_texts() + duplicates))
        == TOXIC_WORDS
    )


def test_edge_case_rows_and_column_name_collisions_do_not_affect_result(spark):
    examples = (
        make_labelled_texts()
        + [(text, 0) for text in EDGE_CASE_TEXTS]
        + [(None, 1), ("", 1)]
    )
    docs, labels = tables(spark, examples, [(None, 1), (0, None), (150, 0), (10**9, 1)])
    docs = docs.union(docs).union(create_documents(spark, [(None, "zarf")]))
    assert (
        learn_toxic_words(docs.selectExpr("*", "7 AS toxic", "7 AS words"), labels)
        == TOXIC_WORDS
    )


@pytest.mark.parametrize("known", ["toxic = 0", "toxic = 1", "false"])
def test_learns_no_words_without_both_classes(spark, known):
    docs, labels = tables(spark, make_labelled_texts())
    assert learn_toxic_words(docs, labels.filter(known)) == set()


def test_source_without_labels_returns_no_words(spark, tmp_path):
    docs, _ = tables(spark, make_labelled_texts())
    assert learn_toxic_words_from_source(spark, tmp_path, docs) == set()


def test_rejects_held_out_non_english_toxic_documents(spark):
    folder = data_folder("sf0.1")
    docs, labels = (
        spark.read.parquet(f"{folder}/{table}.parquet")
        for table in ("documents", "labels")
    )
    learned_words = learn_toxic_words(docs, labels.filter("doc_id % 5 <> 1"))
    holdout_df = docs.join(labels.filter("doc_id % 5 = 1 AND quality = 1"), "doc_id")
    verdicts_df = with_verdict(
        with_quality_metrics(holdout_df, toxic_words=learned_words)
    ).filter("n_words >= 50")
    clean_pass_rate, toxic_pass_rate = verdicts_df.selectExpr(
        "avg(int(kept)) FILTER (WHERE toxic = 0)",
        "avg(int(kept)) FILTER (WHERE toxic = 1 AND lang <> 'en')",
    ).first()
    assert clean_pass_rate > 0.98 and toxic_pass_rate < 0.25
