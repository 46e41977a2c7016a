"""Learn a toxic vocabulary from labelled documents, in any language.

A manually curated list covers only the languages its maintainer knows. The learned words are used
by the ``toxic_vocabulary`` rule of :mod:`cohortspark.llm.quality`.
"""

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    split,
    sqrt,
    xxhash64,
)

from cohortspark.llm.batches import apply_batched, decode_texts
from cohortspark.llm.quality import normalize_words
from cohortspark.scratch import written
from cohortspark.sources.tables import Source, has_table, read_raw_table

MAX_EXAMPLES = 20_000
MAX_WORDS = 10_000
MAX_WORD_BYTES = 100

# Minimum factor by which a word must increase the odds that a document is toxic.
MIN_ODDS_RATIO = 8

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def learn_toxic_words_from_source(
    spark: SparkSession, source: Source, docs: DataFrame
) -> frozenset[str]:
    """Learn toxic words using the source's ``labels`` table, or return an empty set if it is missing."""
    if not has_table(spark, source, "labels"):
        return frozenset()
    return learn_toxic_words(docs, read_raw_table(spark, source, "labels"))


def learn_toxic_words(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_words: int = MAX_WORDS,
) -> frozenset[str]:
    """Return words whose toxic document rate is significantly above 50% and far above the base rate.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labelled ids are
    sampled by hash, and the ``max_words`` highest-scoring words are returned. Labels with a null
    in either column are ignored, and an id with several labels is toxic if any of them is. Null
    and empty texts contribute no words. The result is empty unless both classes have examples.
    """
    examples = written(_deduplicated_examples(docs, labels, max_examples))
    toxic = col("toxic")
    n_toxic, n_clean = examples.agg(count_if(toxic), count_if(~toxic)).first()
    if not n_toxic or not n_clean:
        return frozenset()
    min_odds = max(MIN_ODDS_RATIO * n_toxic / n_clean, 1)
    ranked_words = (
        examples.select(toxic, explode(split("words", " ")).alias("word"))
        .groupBy("word")
        .agg(_wilson_lower_bound(count_if(toxic), count("*")).alias("share"))
        .filter(col("share") > min_odds / (1 + min_odds))
        .orderBy(desc("share"), "word")
    )
    return frozenset(row.word for row in ranked_words.take(max_words))


def _deduplicated_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``toxic`` and the distinct ``words`` of one text per label and near-duplicate group.

    Without deduplication, a heavily duplicated toxic text would make all its words look toxic.
    """
    sketch = apply_batched(
        lambda texts: list(map(_minhash_and_words, decode_texts(texts))),
        "text",
        "family binary, words string",
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(_sample_labels(labels, max_examples)), "doc_id")
        .select("toxic", sketch.alias("sketch"))
        .groupBy("toxic", "sketch.family")
        .agg(F.max("sketch.words").alias("words"))
        .filter("words <> ''")
        .drop("family")
    )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample the labelled ids with the lowest hashes, sorting only about twice the sample size."""
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    (n_ids,) = valid_labels.agg(approx_count_distinct("doc_id")).first()
    id_hash = xxhash64("doc_id")
    return (
        valid_labels.filter((id_hash / 2.0**64 + 0.5) * n_ids < 2 * sample_size + 50)
        .groupBy("doc_id")
        .agg(bool_or("toxic").alias("toxic"))
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )


def _minhash_and_words(text: str) -> tuple[bytes, str]:
    """Return the word-trigram MinHash, which near-duplicates usually share, and the distinct words."""
    words = normalize_words(text)
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(min(3, len(words)))))
    )
    distinct_words = sorted(word for word in set(words) if len(word) <= MAX_WORD_BYTES)
    return (
        min(map(xxhash.xxh64_digest, shingles), default=b""),
        b" ".join(distinct_words).decode(),
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson (1927) score interval, which penalises small samples."""
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * sqrt(successes * (1 - successes / trials) + z_squared / 4)
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
