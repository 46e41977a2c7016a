"""Tests for benchmark overlap detection, checked against a brute-force search of all offsets."""

import random
import re

import pytest

from cohortspark.llm import decontamination
from cohortspark.llm.decontamination import SeedFamily, with_benchmark_overlaps
from cohortspark.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    plain_words,
    random_text,
    create_documents,
)


def benchmark(spark, items):
    return create_documents(spark, items).toDF("item_id", "text")


def brute_force_overlaps(text, items):
    word_spans = [match.span() for match in re.finditer(r"[^\W_]+", text or "")]
    overlaps = []
    doc_words = dict(enumerate(plain_words(text)))
    for item_id, item in enumerate(map(plain_words, items)):
        spans = set()
        for shift in range(-len(item), len(doc_words)) if len(item) >= 7 else ():
            match_positions = [
                i for i, word in enumerate(item, shift) if doc_words.get(i) == word
            ]
            for window_start in match_positions:
                window = [
                    i for i in match_positions if window_start <= i < window_start + 16
                ]
                if len(window) >= min(12, len(item)):
                    spans.add((word_spans[window_start][0], word_spans[window[-1]][1]))
        merged = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end, item_id])
        overlaps += map(tuple, merged)
    return sorted(overlaps)


@pytest.mark.parametrize(
    "large", [False, True], ids=["broadcast", "shuffled with a full filter"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 4)
        monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    rng = random.Random(1)
    items = [random_text(rng, n) for n in (3, 7, 11, 12, 14, 16, 30, 55)] + [
        "la " * 20,
        "",
        None,
    ]
    texts = [*EDGE_CASE_TEXTS, "La, " * 300]
    for _ in range(150):
        item = rng.choice(items[:8])
        variant = replace_random_words(
            rng, item, rng.randint(0, len(item.split()) * 2 // 5)
        )
        prefix, suffix = (random_text(rng, rng.choice([0, 2, 30])) for _ in range(2))
        texts.append(" ".join([prefix, variant, suffix] * rng.choice([1, 1, 2])))

    result = with_benchmark_overlaps(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    expected = [brute_force_overlaps(text, items) for text in texts]
    assert collect_by_doc_id(result, "overlaps") == expected
    assert 40 < sum(map(bool, expected)) < 120


def test_detects_passage_with_every_fourth_word_replaced_at_end_of_long_text(spark):
    rng = random.Random(2)
    item = random_text(rng, 19)
    filler = random_text(rng, 100_000)
    variant = ",\n".join(
        "x" if i % 4 == 3 else word.upper() for i, word in enumerate(item.split())
    )
    docs = documents(spark, [f"🦜 {filler} {variant}", filler])
    result = with_benchmark_overlaps(
        docs, benchmark(spark, [(7, item), (7, item), (None, item)])
    )
    start = len(filler) + 3
    assert [row[2:] for row in sorted(result.collect())] == [
        (
            True,
            [None, 7],
            [(start, start + len(variant), None), (start, start + len(variant), 7)],
        ),
        (False, [], []),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result = with_benchmark_overlaps(
        documents(spark, ["one " * 20]), benchmark(spark, [])
    )
    assert collect_by_doc_id(result, "contaminated") == [False]


def test_rejects_seed_family_that_can_miss_overlaps():
    SeedFamily(("111111", "11001010011"), window=13, substitutions=2)
    with pytest.raises(ValueError, match="No mask avoids"):
        SeedFamily(("111111",), window=13, substitutions=2)
