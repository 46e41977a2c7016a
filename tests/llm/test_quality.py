"""Tests for quality metrics, rules, policies and ablations."""

import random

import pytest

from cohortspark.llm import jobs
from cohortspark.llm.quality import (
    rule_ablations,
    rule_mask,
    with_quality_metrics,
    with_verdict,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    run_reference_sql,
    words,
)
from tests.support import assert_tables_equal


def make_low_quality_samples():
    """Return (text, expected failed rules) pairs for degraded texts and passing controls."""
    rng = random.Random(11)
    lines = [random_text(rng, 12) for _ in range(8)]
    return [
        (random_text(rng, 50), []),
        (random_text(rng, 49), ["too_short"]),
        (None, ["too_short"]),
        (f"{lines[0]} " * 6, ["repeated_windows"]),
        (" ".join(word * 3 for word in words(rng, 60)), ["word_length"]),
        ("## ".join(words(rng, 60)), ["symbols"]),
        (" | ".join(words(rng, 60)), ["symbols", "few_letters"]),
        (random_text(rng, 60).upper(), ["shouting"]),
        (" buy ".join(words(rng, 40)), ["dominant_word"]),
        (random_text(rng, 60) + " Stupid idiot!", ["abusive"]),
        (random_text(rng, 60) + " Take out the trash.", []),
        ("\nok\n".join(lines), ["repeated_lines"]),
        ("\n".join(f"- {line}..." for line in lines), ["bullets", "ellipses"]),
        (random_text(rng, 100_001), ["too_long"]),
        (random_text(rng, 198) + " Grôk, zarf!", ["toxic_vocabulary"]),
        (random_text(rng, 199) + " Grôk, zarf!", []),
        (random_text(rng, 60) + " zarf zarf", []),
    ]


@pytest.fixture(scope="module")
def ledger(spark):
    """Return checkpointed quality metrics without the text, so later steps cannot depend on it."""
    docs = documents(spark, [text for text, _ in make_low_quality_samples()])
    return (
        with_quality_metrics(docs, toxic_words=["grôk", "zarf"])
        .drop("text")
        .checkpoint()
    )


def test_metrics_match_reference_sql(spark, medium, tmp_path):
    repetitive_texts = [
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx\r\n",
        "a b\nc a b c a b",
    ]
    documents(spark, EDGE_CASE_TEXTS + repetitive_texts).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    for data_dir in (medium, str(tmp_path)):
        actual = jobs.quality_verdicts(spark, data_dir)
        expected = run_reference_sql(data_dir, "base_measurements")
        assert_tables_equal(actual.select(actual.columns[:7]), expected)
        assert (
            actual.columns[7] == "kept"
            and actual.where("base_failed AND kept").isEmpty()
        )


def test_each_rule_flags_expected_samples(ledger):
    assert collect_by_doc_id(with_verdict(ledger), "failed_rules") == [
        rules for _, rules in make_low_quality_samples()
    ]


@pytest.mark.parametrize(
    ("version", "kept"),
    [
        ("v1", [0, *range(4, 17)]),
        ("v2", [0, 9, 10, 11, 13, 14, 15, 16]),
        ("v3", [0, 10, 11, 13, 14, 15, 16]),
        ("v4", [0, 10, 11, 13, 15, 16]),
    ],
)
def test_policies_filter_on_rule_bitmask(ledger, version, kept):
    assert (
        collect_by_doc_id(with_verdict(ledger, version).where("kept"), "doc_id") == kept
    )


def test_ablation_recovers_documents_rejected_only_by_ablated_rule(ledger):
    ablations = {
        (row.policy, row.rule): row[2:] for row in rule_ablations(ledger).collect()
    }
    assert ablations["v3", "too_short"] == (7, 2, 2, 49)
    assert ablations["v3", "symbols"] == (7, 2, 1, 60)
    assert ablations["v3", "bullets"] == (7, 1, 1, 104)
    assert ablations["v3", "repeated_lines"] == (7, 1, 0, 0)
    assert ablations["v1", "symbols"] == (14, 2, 0, 0)
    assert ablations["v4", "toxic_vocabulary"] == (6, 1, 1, 200)
    assert rule_ablations(ledger.limit(0)).isEmpty()


def test_verdicts_agree_with_labels(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    labels_df = spark.read.parquet(f"{medium}/labels.parquet").join(docs, "doc_id")
    verdicts_df = (
        jobs.quality_verdicts(spark, medium)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    good_keep_rate, poor_keep_rate, toxic_keep_rate = verdicts_df.selectExpr(
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
        "avg(int(kept)) FILTER (WHERE quality = 0)",
        # The default list of abusive words is English only.
        "avg(int(kept)) FILTER (WHERE toxic = 1 AND lang = 'en')",
    ).first()
    assert good_keep_rate > 0.98 and poor_keep_rate < 0.05 and toxic_keep_rate < 0.1


def test_rejects_unknown_rule():
    with pytest.raises(ValueError, match="no rule typo"):
        rule_mask(["symbols", "typo"])
