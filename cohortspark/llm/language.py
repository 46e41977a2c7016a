"""Language identification with a byte-level recurrent network.

Each text is processed in full as consecutive fixed-size windows, so that texts of any length can
share one dense batch. The network is trained on windows of the same size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_position,
    col,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from cohortspark.functions.arrays import constant
from cohortspark.llm.batches import apply_batched, encode_texts, to_list_array, offsets
from cohortspark.llm.gru import N_BYTES, PADDING, ByteGru, train

UNDETERMINED = "und"

WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 512
TEXT_BYTES_PER_CALL = 1 << 20
EXCERPT_CHARS = 256

# Together with the excerpt size, this bounds the training data collected to the driver. Exceeding
# it raises an error.
MAX_LANGUAGES = 256

# Bytes that can be part of a letter. Digits, spaces and punctuation say little about the language.
IS_LETTER_BYTE = np.array(
    [byte >= 0x80 or chr(byte).isalpha() for byte in range(N_BYTES)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the sorted language labels and the network that predicts them."""

    languages: tuple[str, ...]
    network: ByteGru

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        excerpts_per_language: int = 500,
        n_units: int = 8,
        n_steps: int = 150,
        windows_per_step: int = 48,
        learning_rate: float = 0.05,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        Training uses one excerpt from each of at most ``excerpts_per_language`` distinct texts
        per language. Texts are sampled by hash, so a rerun produces the same model. If no row
        qualifies, the model has no languages.
        """
        excerpts: dict[str, list[bytes]] = {}
        for lang, excerpt in sorted(
            _sample_excerpts(labelled_df, excerpts_per_language, seed)
        ):
            excerpts.setdefault(lang, []).append(bytes(excerpt))
        rng = np.random.default_rng(seed)
        network = ByteGru.random(max(len(excerpts), 1), n_units, rng)
        if excerpts:
            corpora = [
                b" ".join(parts).ljust(WINDOW_BYTES) for parts in excerpts.values()
            ]
            batches = _training_batches(corpora, windows_per_step, rng)
            network = train(network, batches, n_steps, learning_rate)
        return cls(tuple(excerpts), network)

    def label_bytes(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's probabilities with shape (language, byte)."""
        padded = [text + PADDING * (-len(text) % WINDOW_BYTES) for text in texts]
        windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)
        n_labels = len(self.network.bias)
        window_probs = np.empty((n_labels, *windows.shape), np.float32)
        for batch_start in range(0, len(windows), WINDOWS_PER_BATCH):
            chunk = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            window_probs[:, chunk] = self.network.probabilities(
                windows[chunk]
            ).transpose(1, 2, 0)
        byte_probs = window_probs.reshape(n_labels, windows.size)
        for text, start in zip(texts, offsets([len(text) for text in padded])):
            yield byte_probs[:, start : start + len(text)]


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and the map ``lang_probabilities``.

    Probabilities are averaged over a text's letter bytes, and ties go to the first language in
    sorted order. A text that is null or has no letters gets ``und``, score 0 and a null map, as
    does every text if the model has no languages. Only the ``text`` column is read.
    """

    def mean_pool(batch: pa.Array) -> pa.ListArray:
        texts, means = encode_texts(batch), []
        for text, byte_probs in zip(texts, model.label_bytes(texts)):
            weights = IS_LETTER_BYTE.take(np.frombuffer(text, np.uint8)).astype(
                np.float64
            )
            means.append(byte_probs @ weights / max(weights.sum(), 1))
        return to_list_array(
            np.concatenate(means).clip(0, 1), np.full(len(texts), len(means[0]))
        )

    languages = lit(list(model.languages or [UNDETERMINED]))
    probs = apply_batched(mean_pool, "text", "array<double>", TEXT_BYTES_PER_CALL)
    top_language = get(languages, array_position(probs, array_max(probs)) - 1)
    can_predict = _has_letter() & lit(bool(model.languages))
    return docs.withColumns(
        {
            "lang_pred": when(can_predict, top_language).otherwise(UNDETERMINED),
            "score": when(can_predict, array_max(probs)).otherwise(0.0),
            "lang_probabilities": when(can_predict, map_from_arrays(languages, probs)),
        }
    )


def language_spans(text: Column | str, model: LanguageModel) -> Column:
    """Return the character spans (``start``, ``end``, ``lang``) that share a predicted language.

    The spans show where a text switches language and cover all of it. A null or empty text has none.
    """
    languages = model.languages or (UNDETERMINED,)

    def to_spans(text: bytes, byte_probs: np.ndarray) -> list[tuple[int, int, str]]:
        is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
        labels = byte_probs[:, is_char_start].argmax(axis=0)
        bounds = [*np.flatnonzero(np.diff(labels, prepend=-1)).tolist(), len(labels)]
        return [
            (start, end, languages[labels[start]])
            for start, end in zip(bounds, bounds[1:])
        ]

    def predict_spans(batch: pa.Array) -> list[list[tuple]]:
        texts = encode_texts(batch)
        return list(map(to_spans, texts, model.label_bytes(texts)))

    return apply_batched(
        predict_spans,
        text,
        "array<struct<start:int,end:int,lang:string>>",
        TEXT_BYTES_PER_CALL,
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_excerpts(
    labelled_df: DataFrame, per_language: int, seed: int
) -> list[tuple[str, bytes]]:
    """Collect an excerpt at a pseudo-random offset from each language's lowest-hash texts.

    Approximate counts set a hash threshold for each language, so only about twice the requested
    number of rows are ranked, regardless of how many the language has.
    """
    eligible_df = labelled_df.filter(isnotnull("lang") & _has_letter())
    text_hash = xxhash64("text", lit(seed))
    counts = (
        eligible_df.groupBy("lang")
        .agg(approx_count_distinct(text_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    fractions = {lang: (2 * per_language + 50) / count for lang, count in counts}
    fraction = try_element_at(constant(fractions, "map<string,double>"), "lang")
    start = pmod(text_hash, greatest(length("text") - EXCERPT_CHARS + 1, lit(1))).cast(
        "int"
    )
    excerpt = substring("text", start + 1, lit(EXCERPT_CHARS)).cast("binary")
    return (
        eligible_df.filter(text_hash / 2.0**64 + 0.5 < fraction)
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= per_language)
        .select("lang", "excerpt")
        .collect()
    )


def _training_batches(
    corpora: list[bytes], batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, sampling languages uniformly."""
    data = np.frombuffer(b"".join(corpora), np.uint8)
    bounds = offsets([len(corpus) for corpus in corpora])
    while True:
        labels = rng.integers(len(corpora), size=batch_size)
        starts = rng.integers(
            bounds[labels], bounds[labels + 1] - WINDOW_BYTES, endpoint=True
        )
        yield data[starts[:, None] + np.arange(WINDOW_BYTES)], labels
