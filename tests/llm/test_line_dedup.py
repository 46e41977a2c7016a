"""Tests for near-duplicate line removal, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm import line_dedup
from cohortspark.llm.line_dedup import remove_similar_lines
from cohortspark.llm.line_filters import INITIAL_BLOCK_SIZE, Postings, PostingsBySize
from cohortspark.operators import joins
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    plain_words,
    random_text,
    create_documents,
)
from tests.support import collect_sorted_rows


def make_line_variants():
    """Generate texts whose lines have similarities near the threshold.

    Each line is either an edit of one of a few originals or a sample from a tiny vocabulary.
    """
    rng = random.Random(6)
    originals = [random_text(rng, n) for n in (1, 4, 5, 9, 10, 20, 45, 400)]

    def make_line():
        if rng.random() < 0.3:
            return ", ".join(rng.choices("ABCDEFGHIJKLabcd", k=rng.randint(0, 9)))
        original = rng.choice(originals)
        variant = replace_random_words(
            rng, original, rng.randint(0, 1 + len(original.split()) // 7)
        )
        return variant + rng.choice(["", "", " more"])

    return [
        "\n".join(make_line() for _ in range(rng.randint(1, 8))) for _ in range(160)
    ]


@pytest.mark.parametrize(
    ("threshold", "large"), [(0.8, False), (0.8, True), (0.55, False), (1.0, False)]
)
def test_removed_lines_match_brute_force(spark, monkeypatch, threshold, large):
    if large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 30)
        monkeypatch.setattr(line_dedup, "POSTINGS_PER_SLICE", 8)
    texts = make_line_variants()
    word_sets = {
        (doc_id, line_number): set(plain_words(line))
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
        if line
    }

    def jaccard(left, right):
        return len(word_sets[left] & word_sets[right]) / len(
            word_sets[left] | word_sets[right]
        )

    expected = {
        a
        for a in word_sets
        if any(b < a and jaccard(a, b) >= threshold for b in word_sets)
    }
    rows = sorted(remove_similar_lines(documents(spark, texts), threshold).collect())
    assert {
        (row.doc_id, removal.line) for row in rows for removal in row.removed
    } == expected
    assert sum(row.n_removed for row in rows) == len(expected)
    for row, text in zip(rows, texts, strict=True):
        lines = enumerate(text.split("\n"))
        assert row.text == "\n".join(
            line for n, line in lines if (row.doc_id, n) not in expected
        )
        for line_number, *match, similarity in row.removed:
            assert tuple(match) < (row.doc_id, line_number)
            assert (
                similarity
                == jaccard((row.doc_id, line_number), tuple(match))
                >= threshold
            )


def test_ordering_with_null_ids_shared_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b\nc d"),
        (5, "A, b!\n\ne f"),
        (5, "A, b!\n\ne f"),
        (5, "g h"),
        (9, "h g"),
    ]
    assert collect_sorted_rows(
        remove_similar_lines(create_documents(spark, rows)), "doc_id", "text"
    ) == [
        (None, "c d"),
        (5, "A, b!\n\ne f"),
        (5, "A, b!\n\ne f"),
        (5, "g h"),
        (9, ""),
    ]


def test_keeps_lines_below_min_words_and_compares_long_lines_in_full(spark):
    rng = random.Random(7)
    long_line = random_text(rng, 30_000)
    same_prefix_line = long_line[: len(long_line) // 2] + random_text(
        rng, 15_000
    ).replace(" ", "z ")
    texts = [
        f"Yes.\n{long_line}",
        f"Yes.\n{replace_random_words(rng, long_line, 300)}",
        same_prefix_line,
    ]
    deduped_df = remove_similar_lines(documents(spark, texts), min_words=2)
    assert collect_by_doc_id(deduped_df, "text") == [texts[0], "Yes.", same_prefix_line]


def test_group_of_similar_lines_avoids_all_pairs_comparison():
    n, comparison_counts = 5_000, []
    zero_columns = ("group", "version", "line", "position", "parity_low", "parity_high")
    batch = pa.record_batch(
        {"id": range(n), "size": [20] * n} | dict.fromkeys(zero_columns, [0] * n)
    )

    def accept(later, earlier):
        comparison_counts.append(len(later))
        return later > earlier

    indices = np.arange(n)
    later, earlier = Postings(batch, Fraction(4, 5)).first_partners(
        indices, indices, 1, accept
    )
    assert later.tolist() == list(range(1, n)) and not earlier.any()
    assert sum(comparison_counts) <= INITIAL_BLOCK_SIZE * n


def test_word_sets_are_not_fetched_for_lines_sharing_only_frequent_words(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "POSTINGS_PER_SLICE", 8)
    monkeypatch.setattr(line_dedup, "POSTINGS_PER_BUCKET", 32)
    original_word_sets = line_dedup._SimilarityJoin._word_sets
    fetched_counts = []

    def spy_word_sets(join, places):
        word_sets_df = original_word_sets(join, places)
        fetched_counts.append(word_sets_df.count())
        return word_sets_df

    monkeypatch.setattr(line_dedup._SimilarityJoin, "_word_sets", spy_word_sets)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(100)]
    texts = [" ".join(rng.sample(vocabulary, 20)) for _ in range(500)]
    deduped_df = remove_similar_lines(documents(spark, [*texts, f"{texts[0]} more"]))
    assert collect_by_doc_id(deduped_df, "text") == [*texts, ""]
    assert sum(fetched_counts) == 2


def test_multi_pass_sliced_join_preserves_all_matches(spark, monkeypatch):
    docs = documents(spark, make_line_variants())
    expected = collect_by_doc_id(remove_similar_lines(docs), "text")
    monkeypatch.setattr(line_dedup, "POSTINGS_PER_SLICE", 4)
    monkeypatch.setattr(line_dedup, "POSTINGS_PER_BUCKET", 8)
    original_in_passes = line_dedup._SimilarityJoin._in_passes

    def run_in_two_passes(join, _, step):
        return original_in_passes(join, 2 * line_dedup.MIN_PASS_BYTES, step)

    monkeypatch.setattr(line_dedup._SimilarityJoin, "_in_passes", run_in_two_passes)
    assert collect_by_doc_id(remove_similar_lines(docs), "text") == expected


def test_sorting_by_size_finds_all_postings_in_candidate_pairs():
    n, rng = 1_500, np.random.default_rng(9)
    sizes = rng.integers(1, 40, n)
    columns = {"group": rng.integers(0, 3, n), "size": sizes}
    columns["position"] = rng.integers(0, sizes // 5 + 1)
    columns |= {
        name: rng.integers(0, 1 << 10, n) for name in ("parity_low", "parity_high")
    }
    postings = PostingsBySize(pa.record_batch(columns), Fraction(4, 5))
    expected = np.unique(
        postings._filtered(*_pairs_within_groups(postings.column("group")))
    )
    assert 0 < len(expected) < n and postings.paired().tolist() == expected.tolist()


def _pairs_within_groups(groups):
    return np.nonzero(np.triu(groups[:, None] == groups, 1))


def test_unique_lines_are_not_materialized_again(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    original_written = line_dedup.written
    written_counts = []

    def spy_written(df):
        materialized_df = original_written(df)
        written_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "written", spy_written)
    lines_df = spark.range(1_000).selectExpr("id AS place", "id % 998 AS digest")
    duplicates_df, distinct_df = line_dedup._split_exact_duplicates(lines_df)
    assert collect_sorted_rows(duplicates_df) == [(998, 0, 1.0), (999, 1, 1.0)]
    assert sorted(place for (place,) in distinct_df.collect()) == list(range(998))
    assert sum(written_counts) == 2
