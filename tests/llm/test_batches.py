"""Tests for the word tokenization and batching utilities that the operators build on."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.llm.batches import map_groups
from cohortspark.llm.documents import BATCH_BYTES, BATCH_BYTES_SETTING, prepare_scan
from cohortspark.llm.words import Words
from tests import support
from tests.llm.corpus import create_documents

WORD_PATTERN = regex.compile(r"[日本]|[[\p{L}\p{M}\p{N}]--[日本]]+", regex.V1)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("abAÉé7 \n.’́日本𝔘", max_size=20), min_size=1, max_size=5
    )
)
def test_word_offsets_hashes_and_line_counts_match_regex(texts):
    words = Words.of(pa.array(texts, pa.string()))
    matches = [match for text in texts for match in WORD_PATTERN.finditer(text or "")]
    starts, ends = map(words.character_offsets, (words.starts, words.ends))
    assert list(zip(starts, ends)) == [match.span() for match in matches]
    lowercased = [match[0].lower() for match in matches]
    assert (
        len(set(lowercased))
        == len(set(words.hashes))
        == len(set(zip(lowercased, words.hashes)))
    )
    assert list(zip(*words.lines())) == [
        (text_index, line_number, len(WORD_PATTERN.findall(line)))
        for text_index, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
        if WORD_PATTERN.search(line)
    ]


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_key(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        return {"key": keys, "n": counts}

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    with support.settings(spark, {"execution.arrow.maxRecordsPerBatch": 7}):
        actual = support.collect_sorted_rows(
            map_groups(df, "key", count_by_key, "key bigint, n bigint")
        )
    assert actual == [(key, 2 * key + 1) for key in range(20)]


def test_prepare_scan_preserves_configured_batch_size(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_BYTES_SETTING, 1000)
    for session, expected in ((default_session, BATCH_BYTES), (tuned_session, 1000)):
        prepare_scan(create_documents(session, []))
        assert session.conf.get(BATCH_BYTES_SETTING) == str(expected)
