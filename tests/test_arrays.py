"""Test the array helpers against plain Python, covering all lengths around powers of two."""

import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, raise_error, when

from cohortspark.functions.arrays import count_leading, running_totals
from cohortspark.functions.concepts import term_occurrences
from cohortspark.functions.spans import (
    SPANS_TYPE,
    find_matches,
    locate_matches,
    split_at_matches,
    resolve_overlaps,
)
from cohortspark.operators.rows import create_literal_df


def test_running_totals_and_maxima(spark):
    rng = random.Random(0)
    arrays = [[rng.randrange(50) for _ in range(length)] for length in range(70)]
    df = create_literal_df(spark, zip([*arrays, None]), "numbers array<int>")
    numbers = col("numbers")
    actual = df.select(
        running_totals(numbers), running_totals(numbers, greatest)
    ).collect()
    expected = [
        ([0, *itertools.accumulate(array)], [0, *itertools.accumulate(array, max)])
        for array in arrays
    ]
    assert actual == [*expected, (None, None)]


def test_count_leading(spark):
    cases = [
        (list(range(length)), limit)
        for length in range(35)
        for limit in range(length + 2)
    ]
    df = create_literal_df(spark, cases, "numbers array<int>, bound int")
    counts = df.select(
        count_leading(col("numbers"), lambda n: n < col("bound"))
    ).collect()
    assert counts == [(min(len(numbers), limit),) for numbers, limit in cases]


def test_dropped_span_does_not_suppress_other_spans(spark):
    spans = [(14, 18, "a"), (8, 16, "a"), (0, 10, "a"), (18, 20, "b"), (18, 20, "a")]
    df = create_literal_df(spark, [(spans,), ([],)], f"spans {SPANS_TYPE}")
    actual = df.select(resolve_overlaps(col("spans"))).collect()
    assert actual == [([(0, 10, "a"), (14, 18, "a"), (18, 20, "a")],), ([],)]


def test_non_overlapping_spans_skip_clustering(spark, monkeypatch):
    def fail_on_clustering(_):
        return raise_error("clustered").cast(f"array<{SPANS_TYPE}>")

    monkeypatch.setattr("cohortspark.functions.spans._clusters", fail_on_clustering)
    df = create_literal_df(
        spark, [([(4, 6, "a"), (0, 4, "b")],), ([],)], f"spans {SPANS_TYPE}"
    )
    actual = df.select(resolve_overlaps(col("spans"))).collect()
    assert actual == [([(0, 4, "b"), (4, 6, "a")],), ([],)]


def test_skips_length_computation_after_last_match(spark):
    def guarded_length(segment):
        return when(segment == " rest", raise_error("measured")).otherwise(
            F.length(segment)
        )

    df = create_literal_df(spark, zip(["é 12 à 3 rest", " rest"]), "text string")
    result_df = df.select(
        locate_matches(split_at_matches(col("text"), "[0-9]+"), guarded_length)
    )
    assert result_df.collect() == [([(2, 4, "12"), (7, 8, "3")],), ([],)]


def test_offsets_in_null_empty_and_fully_matched_texts(spark):
    df = create_literal_df(spark, zip([None, "", "b", "a", "aa…a"]), "text string")
    text = col("text")
    result_df = df.select(
        find_matches(text, "a?"), term_occurrences(text, {"x": ["a"]})
    )
    assert result_df.collect() == [
        (None, None),
        ([], []),
        ([], []),
        ([(0, 1, "a")], [(0, 1, "x")]),
        ([(0, 1, "a"), (1, 2, "a"), (3, 4, "a")], [(3, 4, "x")]),
    ]
