"""Tests for segmentations and token counts, checked against brute force and SentencePiece."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, left, lit, struct, transform
from sentencepiece import SentencePieceProcessor

from cohortspark.llm import jobs
from cohortspark.llm.lattice import Trie
from cohortspark.llm.pieces import SCORE_SCALE, UNKNOWN, Vocabulary
from cohortspark.llm.segmentation import apply_edits, decode, with_segmentations
from cohortspark.llm.token_counts import token_totals, with_token_count
from cohortspark.operators.rows import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text
from tests.support import collect_sorted_rows


def collect_segmentations(spark, texts, vocabulary, n_best):
    """Return the score and token ids of the n-best segmentations of each text."""
    alternatives = transform(
        "alternatives",
        lambda alt: struct(
            alt["score"], apply_edits(col("ids"), alt["edits"]).alias("ids")
        ),
    )
    segmentations = concat(array(struct("score", "ids")), alternatives)
    encoded_df = with_segmentations(documents(spark, texts), vocabulary, n_best)
    return collect_by_doc_id(encoded_df.withColumn("every", segmentations), "every")


def enumerate_segmentations(text, model, vocabulary):
    if not text:
        return [(0, [])]
    edges = []
    for end in range(1, len(text) + 1):
        piece_id = model.piece_to_id(text[:end].replace(" ", "▁"))
        if not model.is_unknown(piece_id):
            edges.append((end, vocabulary.scores[piece_id], [piece_id]))
        elif end == 1:
            byte_fallback_ids = [
                model.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ]
            edges.append((1, vocabulary.scores[UNKNOWN], byte_fallback_ids))
    return [
        (score / SCORE_SCALE + suffix_score, ids + suffix_ids)
        for end, score, ids in edges
        for suffix_score, suffix_ids in enumerate_segmentations(
            text[end:], model, vocabulary
        )
    ]


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_segmentations_match_brute_force(spark, vocabulary, model_path, n_best):
    rng = random.Random(3)
    model = SentencePieceProcessor(model_file=model_path)
    parts = [*"the in a é 7 , aa er".split(), " ", " ", " ", "\n", "🦜"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(120)]
    texts += ["a to be of it in", "aaaaaaaaa", "       "]
    for text, actual in zip(
        texts, collect_segmentations(spark, texts, vocabulary, n_best)
    ):
        candidates = enumerate_segmentations(" " + text, model, vocabulary)
        assert [score for score, _ in actual] == [
            score for score, _ in sorted(candidates)[::-1][:n_best]
        ]
        assert all(tuple(segmentation) in candidates for segmentation in actual)
        assert len({tuple(ids) for _, ids in actual}) == len(actual)


def test_unigram_ranking_matches_sentencepiece(spark, model_path, tmp_path):
    # Appended protobuf fields override earlier ones. These bytes set the model type to unigram.
    proto = SentencePieceProcessor(model_file=model_path).serialized_model_proto()
    (path := tmp_path / "unigram.model").write_bytes(proto + b"\x12\x02\x18\x01")
    model = SentencePieceProcessor(model_file=str(path))
    texts = [
        "the international standing order",
        "another interesting question",
        "there in time",
    ]
    for text, actual in zip(
        texts, collect_segmentations(spark, texts, Vocabulary.load(str(path)), 5)
    ):
        expected = [
            sum(model.get_score(ids)) for ids in model.nbest_encode(text, nbest_size=5)
        ]
        assert [score for score, _ in actual] == expected


def test_segmentations_round_trip_to_original_text(spark, vocabulary, model_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(4), 30_000),
        "a" * 20_000,
        " " * 5_000,
    ]
    results = collect_segmentations(spark, texts, vocabulary, 3)
    assert results[:2] == [[(0, [])]] * 2
    rows = [
        (text or "", ids)
        for text, segmentations in zip(texts, results)
        for _, ids in segmentations
    ]
    model = SentencePieceProcessor(model_file=model_path)
    assert all(model.decode(ids) == text for text, ids in rows if ids)
    encoded_df = create_literal_df(spark, rows, "text string, ids array<int>")
    assert encoded_df.filter(decode("ids", vocabulary) == col("text")).count() == len(
        rows
    )
    counts = collect_by_doc_id(
        with_token_count(documents(spark, texts, 5), vocabulary), "n_tokens"
    )
    assert counts == [len(segmentations[0].ids) for segmentations in results]


def test_decode_skips_control_and_invalid_ids(spark, vocabulary):
    letter_id, lead_byte_id = (int(vocabulary.byte_ids[byte]) for byte in (0x41, 0xC3))
    rows = enumerate([None, [], [1, letter_id, None, -5, 99_999, 2], [lead_byte_id]])
    df = create_literal_df(spark, rows, "doc_id int, ids array<int>")
    texts = collect_by_doc_id(df.withColumn("text", decode("ids", vocabulary)), "text")
    assert texts == ["", "", "A", "�"]


def test_token_counts_match_brute_force_best_path_length(spark, vocabulary, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    texts = ["inter", "intern", "internal", "internet", "in 🦜 é\n", "inter inter"]
    expected = [
        len(max(enumerate_segmentations(" " + text, model, vocabulary))[1])
        for text in texts
    ]
    counts_df = with_token_count(documents(spark, [*texts, None]), vocabulary)
    assert collect_by_doc_id(counts_df, "n_tokens") == [*expected, 0]
    n_bytes = len("".join(texts).encode())
    totals_df = token_totals(
        counts_df.withColumn("initial", left("text", lit(1))), "initial"
    )
    assert collect_sorted_rows(totals_df) == [
        (None, 1, 0, 0, None),
        ("i", 6, sum(expected), max(expected), n_bytes / sum(expected)),
    ]


@settings(deadline=None)
@given(st.lists(st.text("abé🦜", min_size=1, max_size=6), unique=True, max_size=12))
def test_trie_has_one_node_per_distinct_prefix(strings):
    trie = Trie.of(pa.array(strings, pa.string()))
    prefixes = [""]
    for parent, code_point in zip(trie.parents[1:], trie.characters[1:]):
        prefixes.append(prefixes[parent] + chr(code_point))
    expected = {string[:end] for string in strings for end in range(1, len(string) + 1)}
    assert sorted(prefixes[1:]) == sorted(expected)
    assert [prefixes[node] for node in trie.terminals] == strings


def test_tokenization_jobs_agree_on_sample_dataset(spark, small):
    encoded_rows = collect_sorted_rows(
        jobs.piece_segmentations(spark, small), "doc_id", "n_tokens", "round_trip"
    )
    assert encoded_rows == [
        (*row, True) for row in collect_sorted_rows(jobs.token_counts(spark, small))
    ]
    total_tokens = jobs.token_budget(spark, small).agg(F.sum("n_tokens")).first()[0]
    assert total_tokens == sum(n_tokens for _, n_tokens, _ in encoded_rows)
