"""Jobs that validate the annotated corpus, prepare training data and evaluate extractors.

Files are read from the ``standoff_files`` table, or from a directory of ``.txt`` and ``.ann``
files if the source has a ``standoff_folder`` entry.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, posexplode

from cohortspark.functions.concepts import rule_extractor
from cohortspark.functions.text import text_between
from cohortspark.operators.corpus import (
    drop_unannotated,
    build_shuffled_batches,
    split_paragraphs,
    tag_tokens,
)
from cohortspark.operators.rows import explode_structs
from cohortspark.operators.scores import exact_span_scores
from cohortspark.scratch import materialize, resolve_output_dir
from cohortspark.sources.standoff import (
    find_annotation_errors,
    read_corpus,
    read_standoff_files,
)
from cohortspark.sources.store import publish
from cohortspark.sources.tables import Source
from cohortspark.sources.vocabulary import read_drugs

TOKEN_BUDGET = 4096


def standoff_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per gold span; a document without spans gets a row with null span columns."""
    spans = read_corpus(spark, source).select(
        "doc_id", "corpus", "text", inline_outer("spans")
    )
    span_text = text_between(col("text"), col("start"), col("end"))
    return spans.withColumn("lexical_variant", span_text).drop("text")


def annotation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the missing files and invalid annotation lines that must be fixed before training."""
    return find_annotation_errors(read_standoff_files(spark, source))


def training_fragments(
    spark: SparkSession, source: Source, *, corpus: str = "train"
) -> DataFrame:
    """Split the documents of a corpus into paragraphs and keep those containing a gold span."""
    return drop_unannotated(split_paragraphs(read_corpus(spark, source, corpus)))


def token_tags(
    spark: SparkSession, source: Source, *, corpus: str = "train"
) -> DataFrame:
    """Convert the fragments' spans to one tag per token, as training labels for a span model."""
    tagged_tokens = tag_tokens(col("fragment_text"), col("spans"))
    tokens = explode_structs(
        training_fragments(spark, source, corpus=corpus), tagged_tokens, "token_index"
    )
    return tokens.select(
        "doc_id", "fragment_index", "token_index", "start", "end", "token", "tag"
    )


def training_batches(
    spark: SparkSession,
    source: Source,
    *,
    corpus: str = "train",
    token_budget: int = TOKEN_BUDGET,
    epochs: int = 3,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Reshuffle the fragments for each epoch and pack them into batches of roughly equal size.

    Writes one row per batch, with its fragments' texts and spans, to ``<output>/training_batches``.
    Returns the batch and position of each fragment in each epoch.
    """
    fragments = materialize(training_fragments(spark, source, corpus=corpus))
    batches = build_shuffled_batches(fragments, token_budget, epochs, seed)
    published = publish(
        batches, resolve_output_dir(spark, output, "training_batches"), ["epoch"]
    )
    assignments = published.select(
        "epoch", "batch_id", posexplode("fragments").alias("position", "it")
    )
    return assignments.select(
        "epoch", "it.doc_id", "it.fragment_index", "it.n_tokens", "batch_id", "position"
    )


def rule_span_scores(
    spark: SparkSession,
    source: Source,
    *,
    corpus: str = "test",
    extractor: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Score a span extractor against held-out gold spans by exact match, per label and overall.

    ``extractor`` receives only the text column and returns ``array<struct<start, end, label>>``.
    Use ``models.external`` to wrap any Python model as one. Defaults to the concept rules.
    """
    extract = extractor or rule_extractor(read_drugs(spark, source))
    documents = read_corpus(spark, source, corpus)
    return exact_span_scores(documents.withColumn("predicted", extract(col("text"))))
