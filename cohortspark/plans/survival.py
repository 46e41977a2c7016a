"""Jobs that compare palliative-care-free survival across hospitals, using their outcome sheets."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from cohortspark.models.cox import fit_cox
from cohortspark.operators.comparison import (
    SMALLEST_P_VALUE,
    bootstrap_survival_ranking,
    get_distinct_strata,
    logrank_tests,
)
from cohortspark.operators.joins import salted_left_join
from cohortspark.operators.rows import create_literal_df
from cohortspark.operators.scores import agreement_table
from cohortspark.operators.survival import (
    at_risk_counts,
    cumulative_incidence,
    kaplan_meier,
    median_survival_time,
    restricted_mean_survival,
    survival_at,
    with_first_event,
)
from cohortspark.scratch import materialize, resolve_output_dir
from cohortspark.sources.store import publish
from cohortspark.sources.tables import Source, read_table
from cohortspark.study import DAYS_PER_YEAR, DEATH, PALLIATIVE_CARE

SITE_COLUMN = "lib_hop"

# The Cox model's age covariate is measured in decades relative to this birth year.
BASELINE_BIRTH_YEAR = 1960

Sites = Sequence[str] | None


def first_event(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each patient's composite endpoint, the earlier of death and palliative care."""
    return with_first_event(read_table(spark, source, "outcomes")).select(
        "person_id",
        SITE_COLUMN,
        "first_event_time",
        "first_event_name",
        "time",
        "event",
    )


def site_survival_curves(
    spark: SparkSession,
    source: Source,
    *,
    sites: Sites = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate a Kaplan-Meier curve per site, with confidence intervals and censoring marks.

    ``sites`` defaults to all. The plot data is published as ``<output>/site_survival_curves``.
    """
    curves = kaplan_meier(_read_subjects(spark, source, sites), SITE_COLUMN).drop(
        "survival_before"
    )
    return publish(curves, resolve_output_dir(spark, output, "site_survival_curves"))


def pooled_survival_curve(
    spark: SparkSession, source: Source, *, sites: Sites = None
) -> DataFrame:
    """Estimate a pooled Kaplan-Meier curve as a benchmark for the per-hospital curves.

    Patients are deduplicated by keeping their earliest event, or their longest follow-up if they
    have no event.
    """
    time = coalesce(F.min(when(col("event"), col("time"))), F.max("time"))
    patients = (
        _read_subjects(spark, source, sites)
        .groupBy("person_id")
        .agg(
            lit("all").alias(SITE_COLUMN),
            time.alias("time"),
            bool_or("event").alias("event"),
        )
    )
    return kaplan_meier(patients, SITE_COLUMN).drop(SITE_COLUMN, "survival_before")


def outcome_sheet_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the deaths on each hospital's outcome sheets with those in the warehouse.

    Deaths missing from a hospital's sheets bias its survival curve upwards.
    """
    sheet_df = (
        with_first_event(read_table(spark, source, "outcomes"), [DEATH])
        .groupBy(SITE_COLUMN, "person_id")
        .agg(bool_or("event").alias("sheet"))
    )
    persons = read_table(spark, source, "person", "person_id", "death_datetime")
    warehouse_df = persons.select(
        "person_id", isnotnull("death_datetime").alias("warehouse")
    )
    grouped_by_site = sheet_df.join(warehouse_df, "person_id", "left").groupBy(
        SITE_COLUMN
    )
    unmatched_count = count_if(isnull("warehouse")).alias("n_unknown_patients")
    return agreement_table(grouped_by_site, "sheet", "warehouse", unmatched_count)


def at_risk_table(
    spark: SparkSession,
    source: Source,
    *,
    sites: Sites = None,
    step_years: Sequence[float] = (0, 1, 2, 3, 4, 5),
) -> DataFrame:
    """Build the number-at-risk table: patients still at risk per hospital and time step."""
    counts = at_risk_counts(
        _read_subjects(spark, source, sites), SITE_COLUMN, step_years, DAYS_PER_YEAR
    )
    return counts.withColumnRenamed("step", "step_year")


def site_survival_summary(
    spark: SparkSession, source: Source, *, sites: Sites = None
) -> DataFrame:
    """Summarise each site's median, one- and two-year survival and two-year restricted mean."""
    return (
        kaplan_meier(_read_subjects(spark, source, sites), SITE_COLUMN)
        .groupBy(SITE_COLUMN)
        .agg(
            F.max("n_at_risk").alias("n_subjects"),
            F.sum("n_events").alias("n_events"),
            median_survival_time().alias("median_days"),
            median_survival_time("ci_lower").alias("median_lower"),
            median_survival_time("ci_upper").alias("median_upper"),
            survival_at(DAYS_PER_YEAR).alias("survival_1y"),
            survival_at(2 * DAYS_PER_YEAR).alias("survival_2y"),
            restricted_mean_survival(2 * DAYS_PER_YEAR).alias("restricted_mean_days"),
        )
    )


def site_logrank_pairs(
    spark: SparkSession, source: Source, *, sites: Sites = None
) -> DataFrame:
    """Run pairwise log-rank tests between hospitals, without multiple-testing correction."""
    p_value = col("p_value")
    return (
        logrank_tests(_read_subjects(spark, source, sites), SITE_COLUMN)
        .withColumnsRenamed({"a": "site_a", "b": "site_b"})
        .withColumn("p_value", when(p_value < SMALLEST_P_VALUE, 0.0).otherwise(p_value))
    )


def competing_event_incidence(
    spark: SparkSession, source: Source, *, sites: Sites = None
) -> DataFrame:
    """Estimate the cumulative incidence of death and palliative care as competing risks."""
    event_name = col("first_event_name")
    causes = {"death": event_name == DEATH, "palliative": event_name == PALLIATIVE_CARE}
    incidence = cumulative_incidence(
        _read_subjects(spark, source, sites), SITE_COLUMN, causes
    )
    return incidence.withColumnRenamed("n_death", "n_deaths")


def site_hazard_ratios(
    spark: SparkSession,
    source: Source,
    *,
    sites: Sites = None,
    max_iterations: int = 50,
) -> DataFrame:
    """Estimate hospital hazard ratios with a Cox model adjusted for age and sex.

    Hospitals are one-hot encoded with no reference level; the ridge penalty keeps the fit unique.
    """
    persons = read_table(
        spark, source, "person", "person_id", "year_of_birth", "gender_source_value"
    ).filter(isnotnull("year_of_birth") & col("gender_source_value").isin("M", "F"))
    outcomes = _read_subjects(spark, source, sites).select(
        "person_id", SITE_COLUMN, "time", "event"
    )
    demographics = persons.withColumnRenamed("person_id", "known")
    subjects = materialize(
        salted_left_join(outcomes, "person_id", demographics, "known").dropna()
    )
    covariates = {
        "age_decades": (BASELINE_BIRTH_YEAR - col("year_of_birth")) / 10,
        "male": (col("gender_source_value") == "M").cast("int"),
    }
    for site in get_distinct_strata(subjects, SITE_COLUMN):
        covariates[f"site:{site}"] = (col(SITE_COLUMN) == site).cast("int")
    fit = fit_cox(subjects, covariates, max_iterations=max_iterations)
    rows = [
        (term, math.exp(coefficient), fit.n_subjects, fit.n_events)
        for term, coefficient in fit.coefficients.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "term string, hazard_ratio double, n_subjects bigint, n_events bigint",
    )


def site_ranking_bootstrap(
    spark: SparkSession,
    source: Source,
    *,
    sites: Sites = None,
    resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap patients to estimate the uncertainty of hospital rankings by one-year survival."""
    subjects = _read_subjects(spark, source, sites)
    ranking = bootstrap_survival_ranking(
        subjects, SITE_COLUMN, DAYS_PER_YEAR, resamples, seed
    )
    return ranking.withColumnRenamed("survival", "survival_1y")


def _read_subjects(spark: SparkSession, source: Source, sites: Sites) -> DataFrame:
    subjects = first_event(spark, source).filter(
        isnotnull(SITE_COLUMN) & isnotnull("time")
    )
    return subjects if sites is None else subjects.filter(col(SITE_COLUMN).isin(*sites))
