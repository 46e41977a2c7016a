"""Reports on extracted mentions, for validating the text rules and assessing feasibility."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    split,
    struct,
    when,
)

from cohortspark.functions.concepts import product_pattern
from cohortspark.functions.spans import MARKER
from cohortspark.functions.text import normalize, strip
from cohortspark.operators.mentions import find_concepts
from cohortspark.plans.mentions import dated_mentions
from cohortspark.scratch import materialize
from cohortspark.sources.tables import Source, read_notes
from cohortspark.sources.vocabulary import read_drugs


def mention_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count mentions per concept and section, broken down by qualifier and date status."""
    count_conditions = {
        "n_negated": col("negation"),
        "n_hypothetical": col("hypothesis"),
        "n_family": col("family"),
        "n_dated": col("date_status") == "ok",
        "n_date_errors": col("date_status") == "error",
    }
    return (
        dated_mentions(spark, source)
        .groupBy("label", "ent_section", "person_id", "note_id")
        .agg(
            count("*").alias("n"),
            *[count_if(c).alias(name) for name, c in count_conditions.items()],
        )
        .groupBy("label", "ent_section")
        .agg(
            F.sum("n").alias("n_mentions"),
            count("*").alias("n_notes"),
            count_distinct("person_id").alias("n_patients"),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
    )


def top_mention_variants(
    spark: SparkSession, source: Source, *, top: int = 20
) -> DataFrame:
    """List the most frequent lexical variants of each concept, to help detect false positives."""
    mentions = find_concepts(
        read_notes(spark, source, "person_id"), read_drugs(spark, source)
    )
    variant = strip(regexp_replace(normalize(col("lexical_variant")), r"\s+", " "))
    variant_counts = materialize(
        mentions.groupBy("label", variant.alias("wording")).agg(
            count("*").alias("n_mentions"),
            count_distinct("person_id").alias("n_patients"),
        )
    )
    totals = variant_counts.groupBy("label").agg(F.sum("n_mentions").alias("total"))
    # Spark applies the rank limit per task before the shuffle, so no label is shuffled in full.
    rank_window = Window.partitionBy("label").orderBy(desc("n_mentions"), "wording")
    share = (col("n_mentions") / col("total")).alias("share")
    return (
        variant_counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top)
        .join(totals, "label")
        .select("label", "rank", "wording", "n_mentions", "n_patients", share)
    )


def product_context_terms(
    spark: SparkSession, source: Source, *, top: int = 200, min_letters: int = 4
) -> DataFrame:
    """Count the words that most often co-occur with a product in a sentence, for a word cloud."""
    product_lookahead = f"(?={product_pattern(read_drugs(spark, source))})"
    marked_text = regexp_replace(normalize(col("note_text")), product_lookahead, MARKER)
    sentences = read_notes(spark, source, "person_id").select(
        "person_id", explode(split(marked_text, r"[.!?]\s|\n")).alias("sentence")
    )
    unmarked_sentence = replace("sentence", lit(MARKER))
    words = regexp_extract_all(unmarked_sentence, lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    # Sentences without a product get a null patient, so each task shuffles one row per word for them.
    patient = when(col("sentence").contains(MARKER), col("person_id")).alias("patient")
    counts = (
        sentences.select(patient, explode(array_distinct(words)).alias("word"))
        .groupBy("word", "patient")
        .agg(count("*").alias("n"))
        .groupBy("word")
        .agg(
            F.sum(when(isnotnull("patient"), col("n"))).alias("n_sentences"),
            count("patient").alias("n_patients"),
            F.sum("n").alias("n_all_sentences"),
        )
    )
    sort_keys = (desc("n_sentences"), "word")
    top_terms = counts.filter(col("n_patients") > 0).orderBy(*sort_keys).limit(top)
    return top_terms.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("rank"), "*"
    )


def approx_patient_counts(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct patients per concept by hospital and year, by each alone, and overall.

    One HyperLogLog sketch of ``2 ** precision`` registers is built per concept, hospital and year.
    Coarser grouping levels merge those sketches without rescanning the mentions.
    """
    notes = read_notes(spark, source, "person_id", "care_site_id", "note_datetime")
    sketches = (
        find_concepts(notes, read_drugs(spark, source))
        .groupBy("label", "care_site_id", F.year("note_datetime").alias("note_year"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("person_id", precision).alias("patients"),
        )
    )
    site = col("care_site_id")
    year = col("note_year")
    null_key = lit(None)

    def grouping_set(name: str, site_key: Column, year_key: Column) -> Column:
        return struct(
            lit(name).alias("level"),
            site_key.alias("care_site_id"),
            year_key.alias("note_year"),
        )

    grouping_sets = array(
        grouping_set("site_year", site, year),
        grouping_set("site", site, null_key),
        grouping_set("year", null_key, year),
        grouping_set("all", null_key, null_key),
    )
    return (
        sketches.select("label", inline(grouping_sets), "n", "patients")
        .groupBy("label", "level", site, year)
        .agg(
            F.sum("n").alias("n_mentions"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )
