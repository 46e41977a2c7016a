"""Tests that optimised regex patterns return the same matches as a plain alternation."""

import re

from hypothesis import given
from hypothesis import strategies as st

from cohortspark.functions.patterns import (
    build_terms_pattern,
    prefilter_lookahead,
    required_words,
)

ALPHABET = "ab .+(]^-\\é"


@given(
    st.lists(st.text(ALPHABET, min_size=1, max_size=6), min_size=1), st.text(ALPHABET)
)
def test_terms_pattern_matches_longest_term(terms, separator):
    reference_pattern = "|".join(map(re.escape, sorted(terms, key=len, reverse=True)))
    text = separator.join(terms) + separator
    assert re.findall(build_terms_pattern(terms), text) == re.findall(
        reference_pattern, text
    )


@given(
    st.lists(st.from_regex(r"(\\s)?[abs]{1,5}(\\s)?", fullmatch=True), min_size=1),
    st.text("abs \n"),
)
def test_word_list_prefilters_preserve_all_matches(words, text):
    pattern = "|".join(words)
    matches = re.findall(pattern, text)
    assert re.findall(f"{prefilter_lookahead(pattern)}(?:{pattern})", text) == matches
    assert not matches or any(word in text for word in required_words(pattern))


def test_unsupported_patterns_have_no_prefilter():
    for pattern in ("ab?", "a(b|c)d", "a|", r"\d", "(?i)a"):
        assert (required_words(pattern), prefilter_lookahead(pattern)) == ([], "")


def test_empty_terms_match_nothing():
    assert re.search(build_terms_pattern([""]), "anything") is None
