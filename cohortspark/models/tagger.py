"""A linear token tagger that finds labelled spans in text.

Every token is scored from hashed features of its context window (Weinberger et al., 2009), so
the model size is bounded regardless of the corpus and the model can be broadcast. Spark normalises
and tokenises the text; scoring is vectorised over slices of an Arrow batch.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cohortspark.functions.spans import SPANS_TYPE
from cohortspark.functions.text import normalize, tokenize_with_whitespace
from cohortspark.operators.corpus import OUTSIDE_TAG, PARAGRAPH_BREAK
from cohortspark.sources.store import get_current_version, publish

# With these two limits the weights take at most 130 MB.
HASH_BITS = 19
MAX_LABELS = 32

_WORD, _STEM, _GAP = range(3)
_CONTEXT_RADIUS = 4

# Each template is a tuple of (token attribute, offset from the token being tagged) pairs.
_FEATURE_TEMPLATES = (
    *[((_WORD, offset),) for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)],
    *[((_WORD, offset), (_WORD, offset + 1)) for offset in range(-2, 2)],
    ((_STEM, 0),),
    ((_STEM, 0), (_STEM, 2)),
    ((_STEM, 0), (_STEM, 3)),
    ((_STEM, -2), (_STEM, 0)),
    ((_GAP, 0), (_GAP, 1)),
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_STEP = 16_384


def model_input(text: Column) -> Column:
    """Normalise and tokenise a text column for the tagger."""
    return tokenize_with_whitespace(normalize(text))


def tag_names(labels: Sequence[str]) -> list[str]:
    """Return the BIO tags in the order of the weight columns."""
    return [OUTSIDE_TAG, *[f"{prefix}-{label}" for label in labels for prefix in "BI"]]


class TokenBatch:
    """The flattened tokens of a batch of :func:`model_input` rows."""

    def __init__(self, rows: pa.ListArray):
        encoded = rows.flatten().dictionary_encode()
        vocab_attributes = [
            _token_attributes(token) for token in encoded.dictionary.to_pylist()
        ]
        lookup = np.array(vocab_attributes, dtype=np.int64).reshape(-1, 6)
        *properties, length, raw_length, after_break = lookup[
            encoded.indices.to_numpy()
        ].T

        tokens_per_row = rows.value_lengths().fill_null(0).to_numpy()
        self.row_starts = np.concatenate([[0], np.cumsum(tokens_per_row)])
        row_start = np.repeat(self.row_starts[:-1], tokens_per_row)
        char_offsets = np.concatenate([[0], np.cumsum(raw_length)])
        self.end = char_offsets[1:] - char_offsets[row_start]
        self.start = self.end - length

        # Pad before each paragraph so context windows do not cross paragraphs, as in training.
        index = np.arange(len(length))
        self.opens_paragraph = (index == row_start) | (after_break == 1)
        self._place = index + _CONTEXT_RADIUS * np.cumsum(self.opens_paragraph)
        self._properties = np.zeros(
            (3, self._place.max(initial=0) + _CONTEXT_RADIUS + 1), np.uint64
        )
        self._properties[:, self._place] = properties

    def __len__(self) -> int:
        return len(self._place)

    def features(self, token_slice: slice = slice(None)) -> np.ndarray:
        """Return the hashed features of a slice of tokens, one row per template."""
        positions = self._place[token_slice]
        features = np.empty((len(_FEATURE_TEMPLATES), len(positions)), np.int64)
        for i, template in enumerate(_FEATURE_TEMPLATES):
            hashes = np.full(len(positions), (i + 1) << 32, np.uint64)
            for attr, offset in template:
                hashes = (
                    hashes ^ self._properties[attr, positions + offset]
                ) * _HASH_MULTIPLIER
            features[i] = hashes >> np.uint64(64 - HASH_BITS)
        return features


def _token_attributes(raw_token: str) -> tuple[int, ...]:
    token = raw_token.lstrip(" \t\n\x0b\f")
    word = "9" * min(len(token), 5) if token.isdigit() and token != "0" else token
    gap = 3 if "\n" in raw_token else 1 if token == raw_token else 2
    hashes = (zlib.crc32(word.encode()), zlib.crc32(word[:4].encode()))
    return (*hashes, gap, len(token), len(raw_token), PARAGRAPH_BREAK in raw_token)


def dense_weights(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expand the sparse ``weights`` of ``features`` to a matrix with one row per hash bucket."""
    dense = np.zeros((1 << HASH_BITS, weights.shape[1]), np.float32)
    dense[features] = weights
    return dense


def tag_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the score of every tag for every token."""
    scores = weights.take(features[0], axis=0)
    for template_features in features[1:]:
        scores += weights.take(template_features, axis=0)
    return scores


@dataclass(frozen=True)
class SpanTagger:
    """A sparse model holding per-tag ``weights`` for the hashed ``features`` training updated."""

    labels: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, labels: Sequence[str]) -> "SpanTagger":
        """Create an empty model that predicts no spans."""
        if len(labels) > MAX_LABELS:
            raise ValueError(f"A tagger can learn at most {MAX_LABELS} labels")
        n_tags = len(tag_names(labels))
        return cls(
            tuple(labels), np.zeros(0, np.int64), np.zeros((0, n_tags), np.float32)
        )

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the arguments of :func:`dense_weights` to the executors."""
        return spark.sparkContext.broadcast((self.features, self.weights))

    def extractor(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Return a function mapping a text column to its predicted spans, sorted and never null."""
        broadcast_model = self.broadcast(spark)
        labels = self.labels

        @arrow_udf(SPANS_TYPE)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = dense_weights(*broadcast_model.value)
            for rows in batches:
                spans = [
                    _predict(TokenBatch(chunk), weights, labels)
                    for chunk in _slices(rows)
                ]
                yield pa.concat_arrays(spans)

        return lambda text: predict(model_input(text))

    def save(self, spark: SparkSession, path: str, **details: object) -> None:
        """Publish the weights as a table, with the labels and ``details`` as version metadata."""
        offsets = (
            np.arange(len(self.features) + 1, dtype=np.int32) * self.weights.shape[1]
        )
        rows = pa.ListArray.from_arrays(offsets, self.weights.ravel())
        weights_df = spark.createDataFrame(
            pa.table({"feature": self.features, "weights": rows})
        )
        publish(weights_df, path, labels=self.labels, **details)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpanTagger":
        """Load the latest saved model."""
        version = get_current_version(spark, path)
        labels = version.details["labels"]
        table = version.read().toArrow().sort_by("feature")
        weights = table["weights"].combine_chunks().flatten().to_numpy()
        shape = (len(table), len(tag_names(labels)))
        return cls(tuple(labels), table["feature"].to_numpy(), weights.reshape(shape))


def _slices(rows: pa.ListArray) -> Iterator[pa.ListArray]:
    """Split a batch into chunks of whole rows, each less than one row over ``_TOKENS_PER_STEP``.

    Intermediate arrays are many times larger than the tokens, so a whole batch would use too much
    memory.
    """
    sizes = rows.value_lengths().fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // _TOKENS_PER_STEP
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(rows)]
    return (rows[start:end] for start, end in zip(bounds, bounds[1:]))


def _predict(
    tokens: TokenBatch, weights: np.ndarray, labels: Sequence[str]
) -> pa.Array:
    tags = np.zeros(len(tokens), np.int64)
    for start in range(0, len(tokens), _TOKENS_PER_STEP):
        chunk = slice(start, start + _TOKENS_PER_STEP)
        tags[chunk] = tag_scores(weights, tokens.features(chunk)).argmax(axis=1)

    # BIO encoding: tag 0 is O, followed by a B tag and an I tag for each label.
    label_ids = (tags - 1) // 2
    continues_span = (tags > 0) & (tags % 2 == 0) & (label_ids == np.roll(label_ids, 1))
    continues_span &= ~tokens.opens_paragraph
    first_tokens = np.flatnonzero((tags > 0) & ~continues_span)
    last_tokens = np.flatnonzero((tags > 0) & ~np.roll(continues_span, -1))
    # Drop runs of I tags without a leading B tag, as most of them are false positives.
    has_begin_tag = tags[first_tokens] % 2 == 1
    first_tokens = first_tokens[has_begin_tag]
    last_tokens = last_tokens[has_begin_tag]
    spans = pa.StructArray.from_arrays(
        [
            pa.array(tokens.start[first_tokens], pa.int32()),
            pa.array(tokens.end[last_tokens], pa.int32()),
            pa.array(labels, pa.string()).take(label_ids[first_tokens]),
        ],
        names=["start", "end", "label"],
    )
    offsets = np.searchsorted(first_tokens, tokens.row_starts).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, spans)
