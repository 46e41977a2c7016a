"""Build the national cohort from procedure (CCAM) and drug (UCD) claims."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    least,
    lit,
    min_by,
    nullif,
    size,
    struct,
    when,
    year,
)

from cohortspark.functions.dates import parse_claim_date
from cohortspark.operators.rows import min_row_per_key, nulls_last, quoted
from cohortspark.study import CANCER_CODES

PATIENT_COLUMN = "nir_ano_17"

CancerCodes = Mapping[str, Sequence[str]]


def union_extracts(ccam: DataFrame, ucd: DataFrame) -> DataFrame:
    """Union both extracts, adding ``source`` and aligning the patient id column.

    Columns missing from one extract are filled with nulls.
    """
    procedures = ccam.withColumnRenamed("ben_nir_psa", PATIENT_COLUMN)
    unioned = procedures.withColumn("source", lit("ccam")).unionByName(
        ucd.withColumn("source", lit("ucd")), allowMissingColumns=True
    )
    leading = ["source"]
    trailing = [name for name in unioned.columns if name == "delivery_date"]
    other_cols = [name for name in unioned.columns if name not in leading + trailing]
    return unioned.select(*leading, *map(quoted, other_cols), *trailing)


def cancer_category(diagnosis: Column, codes: CancerCodes = CANCER_CODES) -> Column:
    """Map an ICD-10 code to its cancer category by exact match, or to null if there is none."""
    return coalesce(
        *[when(diagnosis.isin(*values), name) for name, values in codes.items()]
    )


def parse_claims(claims: DataFrame, codes: CancerCodes = CANCER_CODES) -> DataFrame:
    """Parse the care date and derive ``cancer`` from the principal, else the related, diagnosis."""
    categories = [
        cancer_category(col(column), codes) for column in ("dgn_pal", "dgn_rel")
    ]
    return claims.withColumns(
        {
            "exe_soi_dtd": parse_claim_date(col("exe_soi_dtd")),
            "cancer": coalesce(*categories),
        }
    )


def claim_sort_key() -> Column:
    """Return the sort key of parsed claims: date (nulls last), then procedures first, then id."""
    return struct(nulls_last("exe_soi_dtd"), col("source") != "ccam", "claim_id")


def earliest_claims(claims: DataFrame, patient_col: str = PATIENT_COLUMN) -> DataFrame:
    """Return each patient's earliest parsed claim. All null ids count as one patient."""
    return min_row_per_key(claims, [patient_col], claim_sort_key())


def count_patients(claims: DataFrame) -> DataFrame:
    """Return one row of patient counts: per source, overall, and with a cancer on first claim."""
    patients = claims.groupBy(PATIENT_COLUMN).agg(
        bool_or(col("source") == "ccam").alias("in_ccam"),
        bool_or(col("source") == "ucd").alias("in_ucd"),
        min_by(isnotnull("cancer"), claim_sort_key()).alias("categorized"),
    )
    return patients.agg(
        count_if("in_ccam").alias("ccam_patients"),
        count_if("in_ucd").alias("ucd_patients"),
        count("*").alias("all_patients"),
        count_if("categorized").alias("categorized_patients"),
    )


def source_agreement(claims: DataFrame) -> DataFrame:
    """Return each patient's source coverage and order, with ``first_year`` and ``gap_days``."""
    is_ccam = col("source") == "ccam"
    patients = claims.groupBy(PATIENT_COLUMN).agg(
        bool_and(is_ccam).alias("ccam_only"),
        bool_and(~is_ccam).alias("ucd_only"),
        F.min(when(is_ccam, col("exe_soi_dtd"))).alias("ccam_date"),
        F.min(when(~is_ccam, col("exe_soi_dtd"))).alias("ucd_date"),
    )
    ccam_lead_days = datediff("ucd_date", "ccam_date")
    agreement = (
        when(col("ccam_only"), "ccam_only")
        .when(col("ucd_only"), "ucd_only")
        .when(ccam_lead_days.isNull(), "undated")
        .when(ccam_lead_days == 0, "same_day")
        .when(ccam_lead_days > 0, "ccam_first")
        .otherwise("ucd_first")
    )
    return patients.select(
        PATIENT_COLUMN,
        year(least("ccam_date", "ucd_date")).alias("first_year"),
        agreement.alias("agreement"),
        F.abs(ccam_lead_days).alias("gap_days"),
    )


def cancer_history(
    claims: DataFrame, categories: Sequence[str] = tuple(CANCER_CODES)
) -> DataFrame:
    """Count each patient's distinct claims by category; add the first and most frequent one."""
    deduped = claims.select(
        PATIENT_COLUMN, "source", "claim_id", "exe_soi_dtd", "cancer"
    ).distinct()
    patients = deduped.groupBy(PATIENT_COLUMN).agg(
        count("*").alias("n_claims"),
        *[count_if(col("cancer") == name).alias(f"n_{name}") for name in categories],
        min_by("cancer", claim_sort_key()).alias("first_cancer"),
    )
    counts = array(*[f"n_{name}" for name in categories])
    max_count = nullif(array_max(counts), lit(0))
    modes = [when(col(f"n_{name}") == max_count, name) for name in categories]
    return patients.withColumns(
        {
            "main_cancer": coalesce(*modes),
            "conflicting": size(array_remove(counts, 0)) > 1,
        }
    )
