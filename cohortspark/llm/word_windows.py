"""Fixed-width sliding word windows, grouped into stretches by winnowing.

A window's anchor is the minimum hash over its half-width n-grams (Schleimer, Wilkerson and Aiken,
2003). Identical windows have the same anchor regardless of position, and adjacent windows usually
share one. A stretch is a run of consecutive windows with the same anchor, so there are far fewer
stretches than windows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortspark.llm.batches import (
    Columns,
    map_texts,
    offsets,
    concat_ranges,
    segment_sums,
)
from cohortspark.llm.documents import DOCUMENT_TYPE
from cohortspark.llm.words import Words, splitmix64, position_weights


def stretches(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per stretch of ``texts``, which has ``document``, ``rank`` and ``text``.

    ``ordinal`` is the index of the stretch's first word, ``n_words`` is its length, and ``digest``
    is a hash of its words.
    """

    def process_batch(batch: pa.RecordBatch) -> Columns:
        windows = _WindowBatch(batch, width)
        anchors = windows.anchors()
        # End a stretch at the window that starts with its anchor, so it has no duplicate windows.
        is_last = (windows.halves[windows.first_words] == anchors) | (
            anchors != np.roll(anchors, -1)
        )
        starts = np.flatnonzero((windows.ordinals == 0) | np.roll(is_last, 1))
        bounds = np.append(starts, len(anchors))
        counts = np.diff(bounds)
        digests = segment_sums(
            splitmix64(windows.digests + concat_ranges(0, counts)), bounds
        )
        return {
            **windows.located(starts, counts),
            "digest": digests,
            "anchor": anchors[starts],
        }

    return map_texts(texts, process_batch, f"{_window_schema(texts)}, anchor bigint")


def extract_windows(texts: DataFrame, width: int) -> DataFrame:
    """Expand the ``stretches`` column into one row per window, like :func:`stretches` minus ``anchor``."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        windows = _WindowBatch(batch, width)
        stretch_lists = batch["stretches"]
        ordinals, n_words = (
            field.to_numpy() for field in stretch_lists.flatten().flatten()
        )
        starts = (
            np.repeat(
                windows.text_bounds[:-1], stretch_lists.value_lengths().to_numpy()
            )
            + ordinals
        )
        indices = concat_ranges(starts, n_words - width + 1)
        return {
            **windows.located(indices, np.ones_like(indices)),
            "digest": windows.digests[indices],
        }

    return map_texts(texts, process_batch, _window_schema(texts))


def _window_schema(texts: DataFrame) -> str:
    return (
        f"document {DOCUMENT_TYPE}, rank {dict(texts.dtypes)['rank']}, ordinal int, n_words int, "
        "start int, end int, digest bigint"
    )


class _WindowBatch:
    """The sliding windows of a batch of texts, stored in flat arrays."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self.batch = batch
        self.width = width
        self.words = Words.of(batch["text"])
        word_bounds = self.words.text_bounds()
        windows_per_text = (np.diff(word_bounds) - width + 1).clip(0)
        self.text_bounds = offsets(windows_per_text)
        self.ordinals = concat_ranges(0, windows_per_text)
        self.first_words = concat_ranges(word_bounds[:-1], windows_per_text)
        self.halves = _sliding_reduce(
            self.words.hashes, width - width // 2, _combine_hashes
        )
        self.digests = _combine_hashes(
            *(self.halves[self.first_words + shift] for shift in (0, width // 2))
        )

    def anchors(self) -> np.ndarray:
        return _sliding_reduce(self.halves, self.width // 2 + 1, np.minimum)[
            self.first_words
        ]

    def located(self, first_windows: np.ndarray, counts: np.ndarray) -> Columns:
        """Return position columns for runs of windows. Each span includes trailing punctuation."""
        words = self.words
        n_words = counts + self.width - 1
        text_indices = np.searchsorted(self.text_bounds, first_windows, "right") - 1
        next_word_indices = self.first_words[first_windows] + n_words
        whitespace = np.flatnonzero(words.content <= ord(" "))
        next_whitespace = whitespace[
            np.searchsorted(whitespace, words.ends[next_word_indices - 1])
        ]
        next_word_starts = np.append(words.starts, len(words.content))[
            next_word_indices
        ]
        return {
            "document": self.batch["document"].take(text_indices),
            "rank": self.batch["rank"].take(text_indices),
            "ordinal": self.ordinals[first_windows],
            "n_words": n_words,
            "start": words.character_offsets(
                words.starts[self.first_words[first_windows]]
            ),
            "end": words.character_offsets(
                np.minimum(next_whitespace, next_word_starts)
            ),
        }


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(left * position_weights(1) + right)


def _sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeatedly combining the results of two shorter windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values
