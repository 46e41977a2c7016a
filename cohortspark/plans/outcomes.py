"""Jobs that derive recipient outcomes directly from warehouse data."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, struct, to_date

from cohortspark.functions.scalars import DateLike
from cohortspark.models.propensity import COVARIATE_COLUMNS, Propensity
from cohortspark.operators.context import excluding_qualifier_context, is_affirmed
from cohortspark.operators.followup import filter_to_cutoff, with_last_contact
from cohortspark.operators.joins import Lookup
from cohortspark.operators.mentions import find_terms
from cohortspark.operators.recipients import (
    survival_after_infusion,
    with_demographics,
    with_pathway,
    with_stay_details,
)
from cohortspark.operators.rows import prefix_conflicting_columns
from cohortspark.operators.survival import (
    kaplan_meier,
    weighted_kaplan_meier,
    with_first_event,
)
from cohortspark.plans.inputs import (
    read_contact_tables,
    read_dated_evidence,
    read_recipients,
)
from cohortspark.scratch import materialize, resolve_output_dir
from cohortspark.sources.store import publish
from cohortspark.sources.tables import (
    Source,
    read_notes,
    read_table,
    read_table_with_extra_columns,
)
from cohortspark.sources.vocabulary import read_lexicon
from cohortspark.study import CUTOFF, DEATH, ENDPOINTS, INFUSION_CODE, PALLIATIVE_CARE

logger = logging.getLogger(__name__)

SITE_COLUMN = "care_site_id"


def warehouse_outcomes(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    palliative_label: str = "palliative_care",
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Build the patient outcomes table from structured records and notes.

    Each row includes the site's Kaplan-Meier estimate at the patient's event or censoring time.
    Times are in days since discharge from the infusion stay. Palliative care starts at the first
    note on or after the infusion with an affirmed mention of the lexicon's ``palliative_label``.
    All ``person`` columns are preserved. Publishes ``warehouse_outcomes`` and
    ``warehouse_site_curves`` under ``output``.
    """
    visits = read_table(
        spark, source, "visit", "visit_occurrence_id", "visit_end_datetime"
    )
    discharges = filter_to_cutoff(visits, "visit_end_datetime", cutoff).select(
        "visit_occurrence_id", to_date("visit_end_datetime").alias("discharge_date")
    )
    recipients = read_recipients(spark, source, infusion_code, cutoff)
    discharged = Lookup.of(
        with_stay_details(recipients, discharges).dropna(subset="discharge_date")
    )
    palliative_starts = _get_first_affirmed_mentions(
        spark, source, discharged, palliative_label, cutoff
    )

    def days_since_discharge(timestamp_col: str) -> Column:
        return datediff(timestamp_col, "discharge_date").cast("double")

    time_columns = {
        DEATH: "death_datetime",
        PALLIATIVE_CARE: "first_affirmed",
        "followup": "latest_news",
    }
    contacts = with_last_contact(*read_contact_tables(spark, source), cutoff)
    first_events = with_first_event(
        discharged.rows.join(contacts, "person_id")
        .join(palliative_starts, "person_id", "left")
        .withColumns(
            {
                name: days_since_discharge(timestamp_col)
                for name, timestamp_col in time_columns.items()
            }
        )
        .fillna(0, ENDPOINTS)
    )
    outcomes = materialize(
        first_events.select(
            "person_id", SITE_COLUMN, "discharge_date", *time_columns, "time", "event"
        )
    )
    curves = kaplan_meier(outcomes.filter(isnotnull(SITE_COLUMN)), SITE_COLUMN).drop(
        "survival_before"
    )
    curves = publish(curves, resolve_output_dir(spark, output, "warehouse_site_curves"))

    join_key = struct(SITE_COLUMN, "time").alias("point")
    survival_lookup = Lookup.of(
        curves.select(join_key, "survival", "ci_lower", "ci_upper")
    )
    enriched = survival_lookup.attach(outcomes.select("*", join_key), "point").drop(
        "point"
    )
    persons = read_table_with_extra_columns(spark, source, "person")
    result = prefix_conflicting_columns(persons, enriched.columns[1:], "person_").join(
        enriched, "person_id"
    )
    return publish(result, resolve_output_dir(spark, output, "warehouse_outcomes"))


def bridging_adjusted_survival(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    max_iterations: int = 50,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Compare survival with and without bridging, before and after propensity score weighting.

    Weights adjust for age, sex and hospital. The covariate balance (each term's mean per group,
    before and after weighting) is logged and published as ``<output>/bridging_balance``. Raises an
    error if the propensity model does not converge.
    """
    recipients = read_recipients(spark, source, infusion_code, cutoff)
    covariates = Lookup.of(
        with_demographics(recipients, read_table(spark, source, "person"))
        .filter(isnotnull("age") & col("gender_source_value").isin("M", "F"))
        .withColumn("male", col("gender_source_value") == "M")
        .select("person_id", "infusion_datetime", *COVARIATE_COLUMNS)
    )
    notes = covariates.restrict(
        read_notes(spark, source, "person_id", "note_date"), "person_id"
    )
    evidence = read_dated_evidence(spark, source, notes, "bridge")
    pathways = with_pathway(covariates.rows, evidence, steps={"bridge": "bridge_date"})
    contacts = with_last_contact(*read_contact_tables(spark, source), cutoff)
    subjects = materialize(
        survival_after_infusion(pathways, contacts).select(
            *COVARIATE_COLUMNS,
            "time",
            "event",
            isnotnull("bridge_date").alias("bridged"),
        )
    )
    model = Propensity.fit(subjects, "bridged", max_iterations)
    path = resolve_output_dir(spark, output, "bridging_balance")
    for row in publish(model.balance.coalesce(1), path).collect():
        logger.info("Balance: %s", row.asDict())
    column_mapping = {
        "time": "time_days",
        "n_events": "n_deaths",
        "weight_events": "weight_deaths",
    }
    curves = weighted_kaplan_meier(model.weigh(subjects, "bridged"), "bridged")
    return curves.withColumnsRenamed(column_mapping)


def _get_first_affirmed_mentions(
    spark: SparkSession,
    source: Source,
    recipients: Lookup,
    label: str,
    cutoff: DateLike,
) -> DataFrame:
    """Return each recipient's earliest note time affirming ``label``, from infusion to cutoff."""
    lexicon = read_lexicon(spark, source)
    notes = read_notes(spark, source, "person_id", "note_datetime")
    notes_to_cutoff = filter_to_cutoff(notes, "note_datetime", cutoff)
    followup_notes = recipients.attach(notes_to_cutoff, "person_id").filter(
        "note_datetime >= infusion_datetime"
    )
    terms = {label: lexicon.concepts.get(label, ())}
    return (
        find_terms(
            followup_notes, terms, context=[excluding_qualifier_context(lexicon)]
        )
        .filter(is_affirmed())
        .groupBy("person_id")
        .agg(F.min("note_datetime").alias("first_affirmed"))
    )
