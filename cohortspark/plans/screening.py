"""Jobs that build screening features from notes and compare text evidence with procedure codes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    getbit,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from cohortspark.functions.concepts import concept_mentions, product_spans
from cohortspark.functions.scalars import is_true
from cohortspark.operators.context import (
    date_flag_context,
    excluding_qualifier_context,
    is_affirmed,
    nearest_date_context,
)
from cohortspark.operators.features import (
    FEATURES,
    NOTE_ATTRIBUTES,
    build_feature_rules,
    aggregate_note_features,
    aggregate_stay_features,
    aggregate_by_stay,
    stay_person_id,
    with_feature_bitmask,
    with_training_labels,
)
from cohortspark.operators.joins import null_safe_left_join, with_exists_flag
from cohortspark.operators.mentions import (
    explode_mentions,
    find_all_matches,
    find_concepts,
    filter_notes_with_mentions,
)
from cohortspark.operators.rows import nulls_last, quoted, aggregate_to_rows
from cohortspark.operators.scores import agreement_table
from cohortspark.plans.inputs import (
    STAY_ID,
    Screening,
    read_dated_evidence,
    read_infusion_codes,
)
from cohortspark.scratch import materialize
from cohortspark.sources.tables import Source, read_notes, read_table
from cohortspark.sources.vocabulary import read_drugs, read_lexicon
from cohortspark.study import CONCEPTS, INFUSION_CODE, Concepts, Features

# Levels of text evidence that a patient was treated, from least to most strict.
FUNNEL_STAGES = ("has_note", "names_product", "injection", "affirmed", "dated")


def note_features(
    spark: SparkSession,
    source: Source,
    *,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
) -> DataFrame:
    """Compute the 18 features per note with a mention, to trace stay features back to notes."""
    screening = Screening(spark, source, concepts, features, saved_mentions)
    return aggregate_note_features(screening.evidence(), rules=screening.rules)


def stay_screening_matrix(
    spark: SparkSession,
    source: Source,
    *,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
) -> DataFrame:
    """Compute the 18 boolean features from raw notes for each hospital stay with a mention.

    ``saved_mentions`` is the directory of a published ``dated_mentions`` table. If given, its
    mentions are reused and no note text is read.
    """
    screening = Screening(spark, source, concepts, features, saved_mentions)
    return aggregate_stay_features(screening.evidence(), rules=screening.rules)


def procedure_labels(
    spark: SparkSession,
    source: Source,
    *,
    concepts: Concepts = CONCEPTS,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Build the training set by labelling the screened stays of patients with the infusion code."""
    notes = read_notes(spark, source, STAY_ID, "person_id")
    stays = aggregate_by_stay(
        filter_notes_with_mentions(notes, read_drugs(spark, source), concepts),
        stay_person_id(),
    )
    return with_training_labels(
        stays, read_infusion_codes(spark, source, infusion_code)
    )


def screening_funnel(
    spark: SparkSession, source: Source, *, infusion_code: str = INFUSION_CODE
) -> DataFrame:
    """Count the patients who reach each funnel stage and how many of them have an infusion code."""
    drugs = read_drugs(spark, source)
    norm_text = col("norm_text")
    spans = concat(
        F.slice(product_spans(norm_text, drugs), 1, 1),
        concept_mentions(norm_text, drugs, only=["injection"]),
    )
    notes = read_notes(spark, source, "person_id", "note_date")
    context = [
        excluding_qualifier_context(read_lexicon(spark, source)),
        nearest_date_context(),
    ]
    evidence = explode_mentions(notes, spans, context=context)
    stage = (
        when(col("label") != "injection", 2)
        .when(~is_affirmed(), 3)
        .when(isnull("ent_date"), 4)
        .otherwise(5)
    )
    patients = (
        read_table(spark, source, "note", "person_id")
        .withColumn("stage", lit(1))
        .unionByName(evidence.select("person_id", stage.alias("stage")))
        .groupBy("person_id")
        .agg(F.max("stage").alias("reached"))
    )

    def stage_counts(stage_number: int, stage_name: str) -> Column:
        reached_stage = col("reached") >= stage_number
        return struct(
            lit(stage_number).alias("stage"),
            lit(stage_name).alias("stage_name"),
            count_if(reached_stage).alias("n_patients"),
            count_if(reached_stage & col("coded")).alias("n_coded"),
        )

    codes = read_infusion_codes(spark, source, infusion_code)
    aggregations = [
        stage_counts(number, name) for number, name in enumerate(FUNNEL_STAGES, 1)
    ]
    report = aggregate_to_rows(
        with_exists_flag(patients, codes, "person_id", "coded"), aggregations
    )
    return report.withColumn("coded_share", try_divide("n_coded", "n_patients"))


def feature_label_association(
    spark: SparkSession,
    source: Source,
    *,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Evaluate each feature as a standalone predictor of infusion stays among coded patients."""
    label = col("label")

    def confusion_counts(feature: str) -> Column:
        return struct(
            lit(feature).alias("feature"),
            count_if(col(quoted(feature)) & label).alias("tp"),
            count_if(col(quoted(feature)) & ~label).alias("fp"),
            count_if(label).alias("positives"),
            count_if(~label).alias("negatives"),
        )

    tp, fp = col("tp"), col("fp")
    fn = col("positives") - tp
    tn = col("negatives") - fp
    screening = Screening(spark, source, concepts, features, saved_mentions)
    training_stays = screening.training_stays(infusion_code)
    return aggregate_to_rows(
        training_stays, [confusion_counts(feature) for feature in screening.rules]
    ).select(
        "feature",
        tp,
        fp,
        fn.alias("fn"),
        tn.alias("tn"),
        try_divide(tp, "positives").alias("sensitivity"),
        try_divide(tn, "negatives").alias("specificity"),
        try_divide(tp, tp + fp).alias("ppv"),
        ((tp + 0.5) * (tn + 0.5) / ((fp + 0.5) * (fn + 0.5))).alias("odds_ratio"),
    )


def screening_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how stay features change when keeping overlaps or using only affirmed mentions.

    All three feature sets are computed in one pass over the notes, each as an integer bitmask.
    """
    lexicon = read_lexicon(spark, source)
    notes = read_notes(spark, source, *NOTE_ATTRIBUTES)
    drugs = read_drugs(spark, source)
    context = [date_flag_context(), excluding_qualifier_context(lexicon)]
    matches = find_all_matches(notes, drugs, headings=lexicon.headings, context=context)
    variants = {
        "keep_overlaps": lit(True),
        "affirmed_only": col("survives") & is_affirmed(),
    }
    stays = aggregate_by_stay(
        with_feature_bitmask(matches, build_feature_rules()),
        *[
            bit_or(when(condition, col("bits")).otherwise(0)).alias(name)
            for name, condition in {"standard": col("survives"), **variants}.items()
        ],
    )

    def variant_counts(variant: str, bit_index: int, feature: str) -> Column:
        def count_flagged(bitmask: Column) -> Column:
            return count_if(getbit(bitmask, lit(bit_index)) == 1)

        standard_mask = col("standard")
        variant_mask = col(variant)
        n_both = count_flagged(standard_mask.bitwiseAND(variant_mask))
        return struct(
            lit(variant).alias("variant"),
            lit(feature).alias("feature"),
            count_flagged(standard_mask).alias("n_standard"),
            count_flagged(variant_mask).alias("n_variant"),
            (count_flagged(variant_mask) - n_both).alias("n_gained"),
            (count_flagged(standard_mask) - n_both).alias("n_lost"),
        )

    aggregations = [
        variant_counts(variant, *feature)
        for variant in variants
        for feature in enumerate(FEATURES)
    ]
    return aggregate_to_rows(stays, aggregations)


def text_code_agreement(
    spark: SparkSession, source: Source, *, infusion_code: str = INFUSION_CODE
) -> DataFrame:
    """Compute stay-level agreement between note-reported and coded infusions, per hospital."""
    notes = read_notes(spark, source, STAY_ID, "note_date")
    injections = read_dated_evidence(spark, source, notes, "injection")
    # The collected set's size is bounded by the date range, not by the number of notes per stay.
    reported_dates = aggregate_by_stay(
        injections, collect_set("ent_date").alias("reported")
    )
    start_date = to_date("visit_start_datetime")
    end_date = to_date("visit_end_datetime")
    during_stay = exists(
        "reported", lambda day: day.between(start_date, coalesce(end_date, day))
    )
    stays = read_table(spark, source, "visit").join(reported_dates, STAY_ID, "left")
    codes = read_infusion_codes(spark, source, infusion_code)
    flagged_stays = with_exists_flag(
        stays.withColumn("text", is_true(during_stay)), codes, STAY_ID, "code"
    )
    return agreement_table(flagged_stays.groupBy("care_site_id"), "text", "code")


def uncoded_recipient_candidates(
    spark: SparkSession,
    source: Source,
    *,
    infusion_code: str = INFUSION_CODE,
    section: str = "J0 CART",
) -> DataFrame:
    """List patients with a documented infusion day but no infusion code, for manual review."""
    lexicon = read_lexicon(spark, source)
    notes = read_notes(
        spark, source, "person_id", STAY_ID, "note_date", "note_datetime"
    )
    drugs = read_drugs(spark, source)
    context = [excluding_qualifier_context(lexicon), nearest_date_context()]
    patients = (
        find_concepts(
            notes, drugs, headings=lexicon.headings, only=["injection"], context=context
        )
        .filter((col("ent_section") == section) & is_affirmed())
        .groupBy("person_id", STAY_ID, "note_id", "note_datetime")
        .agg(F.min("ent_date").alias("ent_date"))
        .groupBy("person_id")
        .agg(
            count("*").alias("n_notes"),
            count_distinct(STAY_ID).alias("n_stays"),
            min_by("note_id", struct(nulls_last("note_datetime"), "note_id")).alias(
                "first_note_id"
            ),
            F.min("note_datetime").alias("first_note_datetime"),
            F.min("ent_date").alias("first_ent_date"),
        )
    )
    coded_patients = (
        read_infusion_codes(spark, source, infusion_code).select("person_id").distinct()
    )
    return patients.join(coded_patients, "person_id", "left_anti")


def chart_review_sample(
    spark: SparkSession,
    source: Source,
    *,
    per_stratum: int = 20,
    seed: int = 0,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Draw a reproducible stratified sample of screened stays for manual chart review.

    Stays are stratified by hospital, injection mention and infusion code. ``weight`` is the inverse
    sampling probability, used to extrapolate findings to the full stratum.
    """
    strata_columns = ["care_site_id", "injection", "coded"]
    mentions = find_concepts(
        read_notes(spark, source, STAY_ID), read_drugs(spark, source)
    )
    screened = aggregate_by_stay(
        mentions, bool_or(col("label") == "injection").alias("injection")
    )
    stays_with_site = screened.join(
        read_table(spark, source, "visit", STAY_ID, "care_site_id"), STAY_ID, "left"
    )
    codes = read_infusion_codes(spark, source, infusion_code)
    stays = materialize(with_exists_flag(stays_with_site, codes, STAY_ID, "coded"))

    # Spark applies the row limit in each task before the shuffle, so full strata are not shuffled.
    sample_window = Window.partitionBy(*strata_columns).orderBy(
        xxhash64(lit(seed), STAY_ID), STAY_ID
    )
    ranked = stays.withColumn("draw", row_number().over(sample_window))
    stratum_sizes = stays.groupBy(*strata_columns).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return null_safe_left_join(
        ranked.filter(col("draw") <= per_stratum), stratum_sizes, strata_columns
    ).select(*strata_columns, "draw", STAY_ID, "stratum_size", weight.alias("weight"))
