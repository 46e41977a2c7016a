"""Jobs on the national insurance claims and the registry of insured people."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_replace,
    sequence,
    trunc,
    upper,
)
from pyspark.sql.types import StructType

from cohortspark.functions.scalars import is_true
from cohortspark.operators.claims import (
    PATIENT_COLUMN,
    CancerCodes,
    cancer_category,
    cancer_history,
    count_patients,
    earliest_claims,
    parse_claims,
    source_agreement,
    union_extracts,
)
from cohortspark.operators.registry import (
    REGISTRY_ID,
    get_current_status,
    build_identity_groups,
    link_patients,
    get_status_upserts,
    join_registry,
)
from cohortspark.operators.survival import kaplan_meier, overall_survival_table
from cohortspark.scratch import resolve_output_dir
from cohortspark.sources.extracts import read_extracts
from cohortspark.sources.store import KeyedTable, publish_as_table
from cohortspark.sources.tables import Source, read_raw_table, read_table
from cohortspark.study import CANCER_CODES, CUTOFF

UNCATEGORIZED = "other"


def claims_cohort(
    spark: SparkSession,
    source: Source,
    *,
    ccam_patient: str = "ben_nir_psa",
    ucd_patient: str = PATIENT_COLUMN,
    cancer_codes: CancerCodes = CANCER_CODES,
) -> DataFrame:
    """Build the national cohort: each patient's first claim, with its date and cancer type.

    ``source`` may give separate locations for ``ccam_claims`` and ``ucd_claims``. ``ccam_patient``
    and ``ucd_patient`` name their patient id columns. All claim columns are kept.
    """
    return earliest_claims(
        _claims(spark, source, cancer_codes, ccam_patient, ucd_patient)
    )


def claims_patient_counts(
    spark: SparkSession,
    source: Source,
    *,
    ccam_patient: str = "ben_nir_psa",
    ucd_patient: str = PATIENT_COLUMN,
    cancer_codes: CancerCodes = CANCER_CODES,
) -> DataFrame:
    """Count the patients in each extract, in either, and with a recognised cancer type."""
    return count_patients(
        _claims(spark, source, cancer_codes, ccam_patient, ucd_patient)
    )


def patient_union(spark: SparkSession, source: Source) -> DataFrame:
    """List all patients, with the extracts they appear in and which has their earliest claim."""
    return source_agreement(_claims(spark, source))


def diagnosis_category(
    spark: SparkSession, source: Source, *, cancer_codes: CancerCodes = CANCER_CODES
) -> DataFrame:
    """List every raw diagnosis code with its cancer type and claim counts.

    ``cancer_if_cleaned`` is the type after uppercasing the code and removing dots and whitespace,
    which shows the codes that exact matching misses because of formatting.
    """
    claims = (
        _read_combined_extracts(spark, source)
        .select("source", "claim_id", "dgn_pal", "dgn_rel")
        .distinct()
    )
    is_principal = col("position") == "dgn_pal"
    code_counts = (
        claims.unpivot([], ["dgn_pal", "dgn_rel"], "position", "code")
        .filter(isnotnull("code"))
        .groupBy("code")
        .agg(
            count_if(is_principal).alias("n_principal"),
            count_if(~is_principal).alias("n_related"),
        )
    )
    normalized_code = upper(regexp_replace("code", r"[\s.]", ""))
    return code_counts.withColumns(
        {
            "cancer": cancer_category(col("code"), cancer_codes),
            "cancer_if_cleaned": cancer_category(normalized_code, cancer_codes),
        }
    )


def claims_source_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise patient overlap and date agreement between the two extracts by year."""
    return (
        source_agreement(_claims(spark, source))
        .groupBy("first_year", "agreement")
        .agg(count("*").alias("n_patients"), avg("gap_days").alias("mean_gap_days"))
    )


def claims_cancer_history(
    spark: SparkSession, source: Source, *, cancer_codes: CancerCodes = CANCER_CODES
) -> DataFrame:
    """Check each patient's cancer type against all their claims, not just the first."""
    return cancer_history(_claims(spark, source, cancer_codes), list(cancer_codes))


def claims_monthly_uptake(
    spark: SparkSession, source: Source, *, cancer_codes: CancerCodes = CANCER_CODES
) -> DataFrame:
    """Compute national uptake: new and cumulative patient counts per month and cancer type."""
    monthly_counts = (
        claims_cohort(spark, source, cancer_codes=cancer_codes)
        .filter(isnotnull("exe_soi_dtd"))
        .fillna({"cancer": UNCATEGORIZED})
        .groupBy("cancer", trunc("exe_soi_dtd", "month").alias("month_start"))
        .agg(count("*").alias("n_new"))
    )
    # From here on there is one row per cancer type and month, regardless of cohort size.
    months = sequence(
        F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH")
    )
    calendar = (
        monthly_counts.agg(
            collect_set("cancer").alias("cancer"), months.alias("month_start")
        )
        .withColumn("cancer", explode("cancer"))
        .withColumn("month_start", explode("month_start"))
    )
    cancer_window = Window.partitionBy("cancer").orderBy("month_start")
    return (
        calendar.join(monthly_counts, ["cancer", "month_start"], "left")
        .fillna({"n_new": 0})
        .withColumns(
            {
                "n_last_12_months": F.sum("n_new").over(
                    cancer_window.rowsBetween(-11, 0)
                ),
                "n_cumulative": F.sum("n_new").over(cancer_window),
            }
        )
    )


def claims_vital_status(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    table: str = "claims_vital_status",
    ccam_patient: str = "ben_nir_psa",
    ucd_patient: str = PATIENT_COLUMN,
    registry_key: str = REGISTRY_ID,
) -> DataFrame:
    """Left join every claim to the registry and save the result as the catalog ``table``."""
    claims = _read_combined_extracts(spark, source, ccam_patient, ucd_patient)
    joined = join_registry(claims, read_raw_table(spark, source, "vital"), registry_key)
    return publish_as_table(
        joined, resolve_output_dir(spark, output, "claims_vital_status"), table
    )


def delivered_claims_linkage(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    table: str = "cohort_with_registry",
    ccam_patient: str = "ben_nir_psa",
    ucd_patient: str = PATIENT_COLUMN,
    registry_key: str = REGISTRY_ID,
    cancer_codes: CancerCodes = CANCER_CODES,
) -> DataFrame:
    """Link each patient's first claim in the raw extracts to the registry.

    All claim and registry columns are kept, and a patient gets one row per registry row that
    matches on ``registry_key``. The result is saved as the catalog ``table``.
    """
    cohort = earliest_claims(
        _claims(spark, source, cancer_codes, ccam_patient, ucd_patient)
    )
    if isinstance(cohort.schema["claim_id"].dataType, StructType):
        # The extracts had no claim ids, so this is only a surrogate key of file and row.
        cohort = cohort.drop("claim_id")
    linked = join_registry(cohort, read_raw_table(spark, source, "vital"), registry_key)
    return publish_as_table(
        linked, resolve_output_dir(spark, output, "delivered_claims_linkage"), table
    )


def claims_survival_by_cancer(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    cancer_codes: CancerCodes = CANCER_CODES,
) -> DataFrame:
    """Estimate overall survival from the first claim per cancer type, using registry death dates.

    Patients missing from the registry are excluded; those alive at the cutoff are censored there.
    """
    deaths = (
        read_table(spark, source, "vital", REGISTRY_ID, "ben_dcd_dte")
        .groupBy(col(REGISTRY_ID).alias(PATIENT_COLUMN))
        .agg(F.min("ben_dcd_dte").alias("death_date"))
    )
    cutoff_date = lit(cutoff).cast("date")
    subjects = (
        claims_cohort(spark, source, cancer_codes=cancer_codes)
        .fillna({"cancer": UNCATEGORIZED})
        .join(deaths, PATIENT_COLUMN)
        .select(
            "cancer",
            datediff(least("death_date", cutoff_date), "exe_soi_dtd").alias("time"),
            is_true(col("death_date") <= cutoff_date).alias("event"),
        )
        .filter(col("time") >= 0)
    )
    return overall_survival_table(kaplan_meier(subjects, "cancer"), "cancer")


def registry_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the registry ids and pseudonyms of each person, following links transitively."""
    return build_identity_groups(read_table(spark, source, "vital"))


def linked_claims_cohort(
    spark: SparkSession, source: Source, *, cancer_codes: CancerCodes = CANCER_CODES
) -> DataFrame:
    """Build the cohort deduplicated by person instead of by pseudonym, to avoid double counting."""
    identity_groups = registry_identity_groups(spark, source)
    return link_patients(_claims(spark, source, cancer_codes), identity_groups)


def vital_registry_merge(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    updates_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Maintain one current vital status per registry id in ``<output>/vital_status``.

    If the table does not exist yet, it is initialised from the registry rows that are undated or
    precede ``updates_from``. The remaining rows are upserted, which writes only the affected ids.
    """
    registry = read_table(
        spark, source, "vital", REGISTRY_ID, "ben_dcd_dte", "ben_dte_maj"
    )
    is_update = col("ben_dte_maj") >= updates_from
    status_table = KeyedTable(
        spark, resolve_output_dir(spark, output, "vital_status"), [REGISTRY_ID]
    )
    if status_table.next_batch() == 0:
        initial_load = get_current_status(
            registry.filter(isnull("ben_dte_maj") | ~is_update)
        )
        status_table.upsert(initial_load.withColumn("merge_action", lit("kept")), 0)
    upserts = get_status_upserts(status_table.read(), registry.filter(is_update))
    status_table.upsert(upserts, status_table.next_batch())
    return status_table.read()


def _read_combined_extracts(
    spark: SparkSession, source: Source, *patient_cols: str
) -> DataFrame:
    return union_extracts(*read_extracts(spark, source, *patient_cols))


def _claims(
    spark: SparkSession,
    source: Source,
    cancer_codes: CancerCodes = CANCER_CODES,
    *patient_cols: str,
) -> DataFrame:
    return parse_claims(
        _read_combined_extracts(spark, source, *patient_cols), cancer_codes
    )
