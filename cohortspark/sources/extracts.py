"""Reader for typed claim extracts that may have extra columns and custom key columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cohortspark.operators.claims import PATIENT_COLUMN
from cohortspark.operators.rows import prefix_conflicting_columns
from cohortspark.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from cohortspark.sources.tables import Source, read_raw_table

_REQUIRED_COLUMNS = ("exe_soi_dtd", "dgn_pal", "dgn_rel")


def read_extracts(
    spark: SparkSession,
    source: Source,
    ccam_patient_col: str = "ben_nir_psa",
    ucd_patient_col: str = PATIENT_COLUMN,
) -> tuple[DataFrame, DataFrame]:
    """Read the CCAM and UCD extracts with all their columns.

    Only a patient id, a care date (string, date or timestamp) and two diagnoses are required.
    Patient columns are renamed to their canonical names, and columns that conflict with those or
    with output columns are prefixed with ``extract_``. Unless both extracts have a ``claim_id``,
    a surrogate key is generated that sorts by file path and then row index.
    """
    ccam, ucd = (
        read_raw_table(spark, source, table) for table in ("ccam_claims", "ucd_claims")
    )
    has_claim_ids = all(
        "claim_id" in map(str.lower, extract.columns) for extract in (ccam, ucd)
    )
    return (
        _harmonize_extract(
            ccam, "ccam_claims", ccam_patient_col, "ben_nir_psa", has_claim_ids
        ),
        _harmonize_extract(
            ucd, "ucd_claims", ucd_patient_col, PATIENT_COLUMN, has_claim_ids
        ),
    )


def _harmonize_extract(
    df: DataFrame, table: str, patient_col: str, canonical_col: str, has_claim_ids: bool
) -> DataFrame:
    if patient_col.lower() not in map(str.lower, df.columns):
        raise SchemaError(f"Table {table} is unusable: column {patient_col} is missing")
    reserved_cols = {canonical_col, PATIENT_COLUMN, "source", "cancer"} - {
        patient_col.lower()
    }
    if not has_claim_ids:
        df = df.withColumn(
            "_position", struct("_metadata.file_path", "_metadata.row_index")
        )
        reserved_cols.add("claim_id")
    df = prefix_conflicting_columns(df, reserved_cols, "extract_").withColumnRenamed(
        patient_col, canonical_col
    )
    expected_cols = {*map(str.lower, df.columns), *_REQUIRED_COLUMNS}
    cols_to_validate = [name for name in SCHEMAS[table] if name in expected_cols]
    conformed_df = conform_to_schema(df, table, cols_to_validate, keep_others=True)
    return conformed_df.withColumnRenamed("_position", "claim_id")
