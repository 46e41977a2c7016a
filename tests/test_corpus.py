"""Tests for the annotated corpus, training batches and span model. All texts are synthetic."""

import itertools
import random
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from cohortspark.functions.spans import SPANS_TYPE
from cohortspark.models.external import external_extractor
from cohortspark.models.tagger import SpanTagger
from cohortspark.operators.corpus import tag_tokens
from cohortspark.operators.rows import create_literal_df
from cohortspark.plans import corpus, span_model, sql
from cohortspark.sources.store import list_published_versions, read_published
from tests.support import (
    assert_tables_equal,
    make_records,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)

# Several of these annotation lines are corrupted on purpose.
STANDOFF_FILES = {
    "train/a.txt": "Rien 🩺.\n\nUn lymphome\n\n\nB.\r\n\r\nFin",
    "train/a.ann": "\n".join(
        [
            "T1\tcancer 12 20\tlymphome\r",
            "T2\tcancer 12 20\tlymphome",
            "T3\tstage 16 24\thome   B",
            "T4\tcancer 0 4;29 99999999999999999999\tRien Fin",
            "T5\tcancer 4 ?\tRien",
            "T6\tbridge 5 6\tother",
            "A1\tChecked T1",
        ]
    ),
    "train/no annotations+%20é.txt": "Seul",
    "train/no text.ann": "T1\tcancer 0 4\tSeul",
    "test/empty.txt": "",
    "test/empty.ann": "",
    "test/deep/b.txt": "lymphome et aphérèse",
    "test/deep/b.ann": "T1\tcancer 0 8\tlymphome\nT2\tapherese 12 20\taphérèse\n",
    "training/other.txt": "Ailleurs",
    "training/other.ann": "T1\tplace 0 8\tAilleurs",
    "notes.md": "T1\tcancer 0 1\tT",
}


def write_corpus(folder, files):
    return write_tables(
        folder, standoff_files=make_records("file_path file_text", *files.items())
    )


@pytest.fixture(scope="module")
def annotated(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("annotated"), STANDOFF_FILES)


@pytest.fixture(scope="module")
def trained(spark, medium, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("trained"))
    documents = collect_sorted_rows(
        span_model.span_model_training(spark, medium, output=output)
    )
    return f"{output}/span_model", documents


@pytest.mark.parametrize(
    "name", ["standoff_spans", "annotation_audit", "training_fragments", "token_tags"]
)
def test_standoff_folder_edge_cases_match_reference_sql(
    spark, annotated, tmp_path, name
):
    folder = tmp_path / "my corpus"
    for path, text in STANDOFF_FILES.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    result_df = getattr(corpus, name)(spark, {"standoff_folder": str(folder)})
    assert_tables_equal(result_df, run_sql(annotated, sql.statement(name)))


def test_audit_reports_invalid_annotations(spark, annotated):
    assert collect_sorted_rows(corpus.annotation_audit(spark, annotated)) == [
        ("train/a.ann", 2, "repeated"),
        ("train/a.ann", 4, "bad_offsets"),
        ("train/a.ann", 5, "malformed"),
        ("train/a.ann", 6, "quote_differs"),
        ("train/no annotations+%20é.txt", 0, "no_annotations"),
        ("train/no text.ann", 0, "no_text"),
    ]


def test_spans_are_clipped_to_paragraph_boundaries(spark, annotated):
    assert collect_sorted_rows(
        corpus.training_fragments(spark, annotated), "fragment_start", "spans"
    ) == [
        (0, [(0, 4, "cancer"), (5, 6, "bridge")]),
        (9, [(3, 11, "cancer"), (7, 11, "stage")]),
        (22, [(0, 2, "stage")]),
    ]


def test_span_scoring_accepts_external_extractor(spark, annotated):
    def model(texts):
        predictions = [(0, 8, "cancer"), (12, 19, "apherese"), (9, 11, "bridge")]
        return [predictions if text else [] for text in texts]

    extractor = external_extractor(lambda: model)
    overall, *_ = collect_sorted_rows(
        corpus.rule_span_scores(spark, annotated, extractor=extractor)
    )
    assert overall == (None, 1, 2, 1, 1 / 3, 1 / 2, 0.4)


@pytest.mark.parametrize("budget", [4096, 100])
def test_batches_are_shuffled_per_epoch_and_sized_by_token_budget(
    spark, medium, tmp_path, budget
):
    fragments = collect_sorted_rows(corpus.training_fragments(spark, medium))
    batches_df = corpus.training_batches(
        spark, medium, token_budget=budget, output=str(tmp_path)
    )
    orders = set()
    for _, epoch in (
        batches_df.toPandas().sort_values(["batch_id", "position"]).groupby("epoch")
    ):
        order = tuple(zip(epoch.doc_id, epoch.fragment_index))
        assert list(order) != sorted(order) == [fragment[:2] for fragment in fragments]
        assert epoch.batch_id.nunique() <= 1 + epoch.n_tokens.sum() / budget
        for _, batch in epoch.groupby("batch_id"):
            assert list(batch.position) == list(range(len(batch)))
            assert batch.n_tokens[:-1].sum() <= budget
        orders.add(order)
    assert len(orders) == 3
    published_df = read_published(spark, f"{tmp_path}/training_batches").where(
        "epoch = 2"
    )
    assert collect_sorted_rows(published_df.select(inline("fragments"))) == fragments


def test_batches_are_deterministic_for_given_seed(spark, small):
    batches = collect_sorted_rows(corpus.training_batches(spark, small))
    with settings(spark, {"shuffle.partitions": 7, "autoBroadcastJoinThreshold": -1}):
        assert collect_sorted_rows(corpus.training_batches(spark, small)) == batches
    assert collect_sorted_rows(corpus.training_batches(spark, small, seed=1)) != batches


def test_model_predicts_held_out_spans_and_saves_metrics(spark, trained):
    path, documents = trained
    _, gold, predicted, correct = zip(*documents)
    f1 = 2 * sum(correct) / (sum(gold) + sum(map(len, predicted)))
    assert f1 >= 0.7
    saved_metrics = [
        version.details for version in list_published_versions(spark, path).values()
    ]
    assert [metrics["epoch"] for metrics in saved_metrics] == [1, 2]
    assert saved_metrics[-1]["f1"] == pytest.approx(f1)


def test_held_out_annotations_do_not_leak_into_predictions(
    spark, medium, trained, tmp_path
):
    files = dict(pd.read_parquet(f"{medium}/standoff_files.parquet").to_numpy()[::-1])
    masked_files = {
        path: "" for path in files if path.startswith("test/") and path.endswith(".ann")
    }
    with settings(spark, {"shuffle.partitions": 7}):
        retrained_df = span_model.span_model_training(
            spark, write_corpus(tmp_path, files | masked_files)
        )
    assert collect_sorted_rows(retrained_df) == [
        (doc_id, 0, predicted, 0) for doc_id, _, predicted, _ in trained[1]
    ]


def test_model_handles_empty_unicode_and_long_texts(spark, trained):
    sentence = "Suivi pour lymphome depuis 2015."
    texts = [
        None,
        "",
        " \n",
        sentence,
        "🩺 İ.\n\n" + sentence,
        "Rien de neuf.\n" * 9000 + sentence,
    ]
    extract = SpanTagger.load(spark, trained[0]).extractor(spark)
    df = create_literal_df(spark, zip(texts * 2), "text string").coalesce(1)
    for text, spans in df.select("text", extract(col("text"))).collect():
        expected = [("lymphome", "cancer")] if text and text.strip() else []
        assert [(text[start:end], label) for start, end, label in spans] == expected


def test_tagging_peak_memory_does_not_grow_with_batch_size(spark, trained, monkeypatch):
    captured_udfs = []
    monkeypatch.setattr(F, "arrow_udf", lambda _: captured_udfs.append)
    SpanTagger.load(spark, trained[0]).extractor(spark)
    tokens = ["suivi", " pour", " lymphome", " depuis", " 2015", "."] + [" rien"] * 94

    def profile_tagging(n_rows):
        batch = pa.array([tokens, None] * n_rows)
        tracemalloc.start()
        try:
            (spans,) = captured_udfs[0]([batch])
            return tracemalloc.get_traced_memory()[1], spans
        finally:
            tracemalloc.stop()

    (_, baseline_spans), (small_peak, _), (large_peak, spans) = map(
        profile_tagging, (1, 500, 5_000)
    )
    assert (
        baseline_spans[0].as_py()
        and spans.to_pylist() == baseline_spans.to_pylist() * 5_000
    )
    assert large_peak < 1.1 * small_peak


def test_model_agrees_with_rule_based_mentions(spark, medium, trained, tmp_path):
    notes = span_model.span_model_note_mentions(
        spark, medium, saved_model=trained[0], output=str(tmp_path)
    ).collect()
    texts = pd.read_parquet(f"{medium}/note.parquet").set_index("note_id").note_text
    n_rule_mentions = len(run_sql(medium, sql.statement("resolve_overlaps")))
    assert len(notes) == len(texts)
    assert sum(note.n_rule_mentions for note in notes) == n_rule_mentions
    assert sum(note.n_agreed for note in notes) >= 0.6 * n_rule_mentions
    for note in notes:
        assert all(
            prev.end <= curr.start for prev, curr in itertools.pairwise(note.predicted)
        )
    assert collect_sorted_rows(
        read_published(spark, f"{tmp_path}/model_mentions")
    ) == sorted(
        (
            note.note_id,
            note.person_id,
            *span,
            texts[note.note_id][span.start : span.end],
        )
        for note in notes
        for span in note.predicted
    )


@pytest.mark.parametrize(
    ("n_texts", "n_words", "n_spans"), [(150, 9, 5), (1, 30_000, 10_000)]
)
def test_tokens_are_tagged_with_longest_overlapping_span(
    spark, n_texts, n_words, n_spans
):
    rng = random.Random(3)
    text, rows, expected = "abc " * n_words, [], []
    for text_id in range(n_texts):
        starts = rng.choices(range(len(text)), k=n_spans - text_id % (n_spans + 1))
        spans = {
            (start, start + rng.randint(1, 14), rng.choice("xy")) for start in starts
        }
        span_by_token = {}
        for span in sorted(spans, key=lambda span: (span[0] - span[1], span)):
            for offset in range(span[0], min(span[1], len(text))):
                if text[offset] != " ":
                    span_by_token.setdefault(offset // 4, span)
        tags = ["O"] * n_words
        for index, span in span_by_token.items():
            tags[index] = (
                "I-" if span_by_token.get(index - 1) == span else "B-"
            ) + span[2]
        rows.append((text_id, text, sorted(spans)))
        expected.append((text_id, tags))
    fragments_df = create_literal_df(
        spark, rows, f"number int, text string, spans {SPANS_TYPE}"
    )
    tagged_tokens = tag_tokens(col("text"), col("spans"))
    assert (
        collect_sorted_rows(fragments_df.select("number", tagged_tokens["tag"]))
        == expected
    )
