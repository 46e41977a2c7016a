"""Corpus processing jobs. Each takes a SparkSession and a table location and returns a DataFrame.

The jobs read ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and, if it
exists, ``labels`` (doc_id, toxic).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cohortspark.llm import quality
from cohortspark.llm.decontamination import with_benchmark_overlaps
from cohortspark.llm.documents import prepare_scan
from cohortspark.llm.language import LanguageModel, with_language
from cohortspark.llm.line_dedup import remove_similar_lines
from cohortspark.llm.pieces import Vocabulary
from cohortspark.llm.repeated_passages import remove_repeated_passages
from cohortspark.llm.secret_scan import (
    SECRET_KINDS,
    RANDOM_KIND,
    SECRET_PATTERNS,
    with_secrets,
)
from cohortspark.llm.segmentation import decode, with_segmentations
from cohortspark.llm.simhash import group_near_duplicates
from cohortspark.llm.token_counts import token_totals, with_token_count
from cohortspark.llm.toxic_words import learn_toxic_words_from_source
from cohortspark.sources.tables import Source, read_raw_table

N_FOLDS = 5

# Shorter word sequences, such as stock phrases and licence lines, recur in unrelated documents.
PASSAGE_WORDS = 50


def benchmark_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    benchmark = read_raw_table(spark, source, "benchmark")
    return with_benchmark_overlaps(_load_documents(spark, source), benchmark).drop(
        "text"
    )


def piece_segmentations(
    spark: SparkSession, source: Source, model_path: str | None = None, n_best: int = 4
) -> DataFrame:
    """Compute each document's n-best segmentations and check that the best one round-trips."""
    vocabulary = Vocabulary.load(model_path)
    encoded = with_segmentations(_load_documents(spark, source), vocabulary, n_best)
    round_trips = decode("ids", vocabulary) == coalesce("text", lit(""))
    return encoded.withColumn("round_trip", round_trips).drop("text")


def deduplicated_lines(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line from each document."""
    return remove_similar_lines(_load_documents(spark, source), threshold)


def deduplicated_passages(
    spark: SparkSession, source: Source, unit: str = "word"
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document.

    A passage is any run of 50 or more words, unless ``unit`` selects whole lines or paragraphs.
    """
    options = {"min_words": PASSAGE_WORDS} if unit == "word" else {}
    return remove_repeated_passages(_load_documents(spark, source), unit, **options)


def predicted_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of all."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    held_out = fold.eqNullSafe(0)
    model = LanguageModel.fit(
        read_raw_table(spark, source, "documents").filter(fold != 0)
    )
    return with_language(
        _load_documents(spark, source).withColumn("held_out", held_out), model
    ).drop("text")


def token_counts(
    spark: SparkSession, source: Source, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens."""
    return with_token_count(
        _load_documents(spark, source), Vocabulary.load(model_path)
    ).drop("text")


def token_budget(
    spark: SparkSession, source: Source, model_path: str | None = None
) -> DataFrame:
    """Aggregate token counts by source and language, for planning a training mix."""
    docs = _load_documents(spark, source, "source", "lang")
    return token_totals(
        with_token_count(docs, Vocabulary.load(model_path)), "source", "lang"
    )


def quality_verdicts(
    spark: SparkSession, source: Source, policy: str = quality.CURRENT_POLICY
) -> DataFrame:
    """Report each document's quality metrics, the rules it fails and whether it is kept."""
    verdicts = quality.with_verdict(_load_quality_metrics(spark, source), policy)
    base_failed = col("failed_bits").bitwiseAND(quality.BASE_RULES) != 0
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = verdicts.drop(*leading_cols, "kept", "text").columns
    return verdicts.select(
        *leading_cols, base_failed.alias("base_failed"), "kept", *other_cols
    )


def quality_rule_ablations(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many more documents and words each policy would keep without each rule."""
    return quality.rule_ablations(_load_quality_metrics(spark, source))


def secret_findings(
    spark: SparkSession, source: Source, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Count and list each document's secrets, with a checksum of the pattern-matched spans."""
    docs = read_raw_table(spark, source, "documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        fields = ("kind", "start", "end")
        spans = transform(
            secrets, lambda secret: concat_ws(":", *(secret[name] for name in fields))
        )
        return array_join(spans, ",")

    return with_secrets(docs, false_discovery_rate).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(filter_by_kind(*SECRET_KINDS)).alias("spans"),
        size(filter_by_kind(RANDOM_KIND)).cast("bigint").alias("n_random"),
    )


def near_copies(
    spark: SparkSession, source: Source, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = group_near_duplicates(
        _load_documents(spark, source), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _load_quality_metrics(spark: SparkSession, source: Source) -> DataFrame:
    docs = _load_documents(spark, source)
    return quality.with_quality_metrics(
        docs, toxic_words=learn_toxic_words_from_source(spark, source, docs)
    )


def _load_documents(spark: SparkSession, source: Source, *extra_cols: str) -> DataFrame:
    return prepare_scan(
        read_raw_table(spark, source, "documents").select("doc_id", "text", *extra_cols)
    )
