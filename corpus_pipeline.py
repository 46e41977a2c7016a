"""A five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output, and the location of the source
tables. All but the last preserve their input columns, whatever their names, and every stage
accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cohortspark.llm.decontamination import with_benchmark_overlaps
from cohortspark.llm.documents import prepare_scan
from cohortspark.llm.line_dedup import remove_similar_lines
from cohortspark.llm.pieces import Vocabulary
from cohortspark.llm.quality import with_quality_metrics, with_verdict
from cohortspark.llm.segmentation import with_segmentations
from cohortspark.llm.simhash import drop_near_duplicates
from cohortspark.llm.toxic_words import learn_toxic_words_from_source
from cohortspark.scratch import written
from cohortspark.sources.tables import Source, read_raw_table

Stage = Callable[[SparkSession, DataFrame, Source], DataFrame]


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty ones.

    If the source has a ``labels`` table, the toxic word list is learned from it.
    """
    packed_df = _pack_input_row(docs)
    metrics_df = with_quality_metrics(
        packed_df, toxic_words=learn_toxic_words_from_source(spark, sf_dir, packed_df)
    )
    return with_verdict(metrics_df).filter("kept").select("given.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Remove near-duplicates of earlier lines. All documents are retained, including null ones.

    ``n_chars`` is recomputed when lines are removed. Duplicate documents end up blank, so the next
    stage deduplicates them as one group.
    """
    has_removed_lines = col("n_removed") > 0
    updated_row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            when(has_removed_lines, text_length).otherwise(updated_row["n_chars"]),
        )
    return (
        remove_similar_lines(_pack_input_row(docs))
        .select(updated_row.alias("given"))
        .select("given.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Keep one row per group of near-duplicates. Null and blank texts form a single group."""
    return drop_near_duplicates(prepare_scan(docs), shingle_words=3, max_distance=3)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are retained."""
    overlaps_df = with_benchmark_overlaps(
        _pack_input_row(docs), read_raw_table(spark, sf_dir, "benchmark")
    )
    return overlaps_df.filter("NOT contaminated").select("given.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Replace each text with token ids for its best and alternative segmentations; none if null."""
    return with_segmentations(prepare_scan(docs), Vocabulary.load()).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_raw_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _pack_input_row(docs: DataFrame) -> DataFrame:
    """Select id and text, plus the input row as struct ``given`` to avoid column collisions."""
    return prepare_scan(docs).select("doc_id", "text", struct("*").alias("given"))
