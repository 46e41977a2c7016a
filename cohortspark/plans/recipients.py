"""Jobs that summarize recipients with a coded infusion and compare their care across hospitals.

Medians and quartiles are computed over whole days. Spark's exact ``percentile`` keeps one counter
per distinct value, so memory use is bounded by the date range rather than the number of patients.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    lit,
    median,
    percentile,
    stddev_samp,
    to_date,
    try_divide,
    year,
)

from cohortspark.functions.scalars import DateLike
from cohortspark.operators.context import excluding_qualifier_context, is_affirmed
from cohortspark.operators.episodes import INTENSIVE_CARE, merge_stays
from cohortspark.operators.followup import with_last_contact
from cohortspark.operators.joins import Lookup, null_safe_left_join, with_exists_flag
from cohortspark.operators.mentions import find_terms
from cohortspark.operators.recipients import (
    PATHWAY_STEPS,
    count_date_votes,
    most_voted_date,
    survival_after_infusion,
    with_demographics,
    with_pathway,
    with_readmission,
)
from cohortspark.operators.rows import group_with_grand_total
from cohortspark.operators.survival import kaplan_meier, overall_survival_table
from cohortspark.plans.inputs import (
    read_contact_tables,
    read_dated_evidence,
    read_infusion_codes,
    read_recipients,
)
from cohortspark.scratch import resolve_output_dir
from cohortspark.sources.store import publish_as_table
from cohortspark.sources.tables import Source, read_notes, read_table
from cohortspark.sources.vocabulary import read_lexicon
from cohortspark.study import CUTOFF, INFUSION_CODE

SITE_COLUMN = "care_site_id"


def coded_recipients(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    table: str = "coded_recipients",
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Build the cohort of patients with a coded infusion and save it as catalog table ``table``."""
    cohort = _read_cohort(spark, source, infusion_code, cutoff)
    return publish_as_table(
        cohort, resolve_output_dir(spark, output, "coded_recipients"), table
    )


def cohort_summary(
    spark: SparkSession,
    source: Source,
    *,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Summarize recipients per hospital and overall: sex, age, length of stay and deaths."""
    quartiles = percentile("stay_days", [0.25, 0.5, 0.75])
    return group_with_grand_total(
        _read_cohort(spark, source, infusion_code, cutoff), SITE_COLUMN
    ).agg(
        count("person_id").alias("n_patients"),
        count_if(col("gender_source_value") == "M").alias("n_male"),
        count("death_datetime").alias("n_deaths"),
        (count("person_id") - count("age")).alias("n_age_missing"),
        avg("age").alias("age_mean"),
        stddev_samp("age").alias("age_sd"),
        get(quartiles, 0).alias("stay_q1"),
        get(quartiles, 1).alias("stay_median"),
        get(quartiles, 2).alias("stay_q3"),
    )


def infusion_dates_from_text(
    spark: SparkSession, source: Source, *, infusion_code: str = INFUSION_CODE
) -> DataFrame:
    """Compare each patient's most frequently reported infusion date in notes to the coded date."""
    notes = read_notes(spark, source, "person_id", "note_date")
    text_dates = (
        count_date_votes(
            read_dated_evidence(spark, source, notes, "injection"), "person_id"
        )
        .groupBy("person_id")
        .agg(
            most_voted_date().alias("text_date"),
            F.max("n_votes").alias("n_votes"),
            count("*").alias("n_dates"),
        )
    )
    coded_dates = (
        read_infusion_codes(spark, source, infusion_code)
        .groupBy("person_id")
        .agg(to_date(F.min("procedure_datetime")).alias("coded_date"))
    )
    return text_dates.join(coded_dates, "person_id", "left").withColumn(
        "gap_days", datediff("text_date", "coded_date")
    )


def treatment_pathways(
    spark: SparkSession,
    source: Source,
    *,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Reconstruct each recipient's cell collection-to-infusion pathway from dates in notes."""
    recipients = Lookup.of(read_recipients(spark, source, infusion_code, cutoff))
    return _build_pathways(spark, source, recipients).select(
        "person_id",
        SITE_COLUMN,
        *PATHWAY_STEPS.values(),
        "infusion_date",
        "wait_days",
        "in_order",
    )


def site_practice_comparison(
    spark: SparkSession,
    source: Source,
    *,
    within_days: int = 30,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Compare hospitals by year: volume, bridging and ICU rates, wait time and length of stay."""
    recipients = Lookup.of(read_recipients(spark, source, infusion_code, cutoff))
    visits = read_table(
        spark,
        source,
        "visit",
        "person_id",
        "visit_source_value",
        "visit_start_datetime",
    )
    icu_visits = recipients.within_days(
        visits.filter(col("visit_source_value") == INTENSIVE_CARE),
        "visit_start_datetime",
        "infusion_datetime",
        0,
        within_days,
    )
    return (
        with_exists_flag(
            _build_pathways(spark, source, recipients), icu_visits, "person_id", "icu"
        )
        .groupBy(SITE_COLUMN, year("infusion_datetime").alias("infusion_year"))
        .agg(
            count("*").alias("n_patients"),
            (count("bridge_date") / count("*")).alias("bridge_share"),
            (count_if("icu") / count("*")).alias("icu_share"),
            median("wait_days").alias("median_wait_days"),
            median("stay_days").alias("median_stay_days"),
        )
    )


def care_episodes(
    spark: SparkSession, source: Source, *, max_gap_hours: int = 24
) -> DataFrame:
    """Merge each patient's overlapping stays and transfers into continuous care episodes."""
    return merge_stays(read_table(spark, source, "visit"), max_gap_hours)


def readmission_rates(
    spark: SparkSession,
    source: Source,
    *,
    within_days: int = 30,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Compute each hospital's rate of readmission within ``within_days`` days of discharge."""
    cohort = _read_cohort(spark, source, infusion_code, cutoff)
    recipients = Lookup.of(
        cohort.select("person_id", SITE_COLUMN, "infusion_datetime", "death_datetime")
    )
    visits = recipients.restrict(read_table(spark, source, "visit"), "person_id")
    return (
        with_readmission(recipients.rows, merge_stays(visits), within_days)
        .groupBy(SITE_COLUMN)
        .agg(
            count("*").alias("n_recipients"),
            count_if("discharged").alias("n_discharged"),
            count_if("readmitted").alias("n_readmitted"),
        )
        .withColumn("readmission_rate", try_divide("n_readmitted", "n_discharged"))
    )


def side_effects_by_site(
    spark: SparkSession,
    source: Source,
    *,
    within_days: int = 30,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Compute the share of recipients with an affirmed mention, per hospital and lexicon concept.

    Only notes within ``within_days`` days after the infusion are included.
    """
    lexicon = read_lexicon(spark, source)
    recipients = Lookup.of(read_recipients(spark, source, infusion_code, cutoff))
    notes = recipients.within_days(
        read_notes(spark, source, "person_id", "note_datetime"),
        "note_datetime",
        "infusion_datetime",
        0,
        within_days,
    )
    affected_counts = (
        find_terms(
            notes, lexicon.concepts, context=[excluding_qualifier_context(lexicon)]
        )
        .filter(is_affirmed())
        .groupBy(SITE_COLUMN, "label", "person_id")
        .agg(F.min("days_after").alias("days"))
        .groupBy(SITE_COLUMN, "label")
        .agg(count("*").alias("n_affected"), median("days").alias("median_days"))
    )
    labels = lit(list(lexicon.concepts)).cast("array<string>")
    recipient_counts = (
        recipients.rows.groupBy(SITE_COLUMN)
        .agg(count("*").alias("n_recipients"))
        .withColumn("label", explode(labels))
    )
    share = (col("n_affected") / col("n_recipients")).alias("share")
    return (
        null_safe_left_join(recipient_counts, affected_counts, [SITE_COLUMN, "label"])
        .fillna({"n_affected": 0})
        .select(
            SITE_COLUMN, "label", "n_recipients", "n_affected", share, "median_days"
        )
    )


def recipient_overall_survival(
    spark: SparkSession,
    source: Source,
    *,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Estimate survival after infusion per hospital, censoring survivors at their last contact."""
    contacts = with_last_contact(*read_contact_tables(spark, source), cutoff)
    recipients = read_recipients(spark, source, infusion_code, cutoff)
    subjects = survival_after_infusion(recipients, contacts)
    return overall_survival_table(kaplan_meier(subjects, SITE_COLUMN), SITE_COLUMN)


def _read_cohort(
    spark: SparkSession, source: Source, infusion_code: str, cutoff: DateLike
) -> DataFrame:
    recipients = read_recipients(spark, source, infusion_code, cutoff)
    return with_demographics(recipients, read_table(spark, source, "person"))


def _build_pathways(
    spark: SparkSession, source: Source, recipients: Lookup
) -> DataFrame:
    notes = recipients.restrict(
        read_notes(spark, source, "person_id", "note_date"), "person_id"
    )
    return with_pathway(
        recipients.rows, read_dated_evidence(spark, source, notes, *PATHWAY_STEPS)
    )
