"""Schema definitions and validation for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cohortspark.operators.rows import quoted

SCHEMAS = {
    "person": {
        "person_id": "bigint",
        "year_of_birth": "int",
        "gender_source_value": "string",
        "death_datetime": "timestamp_ntz",
    },
    "visit": {
        "visit_occurrence_id": "bigint",
        "person_id": "bigint",
        "care_site_id": "bigint",
        "visit_source_value": "string",
        "visit_start_datetime": "timestamp_ntz",
        "visit_end_datetime": "timestamp_ntz",
    },
    "note": {
        "note_id": "bigint",
        "person_id": "bigint",
        "visit_occurrence_id": "bigint",
        "note_text": "string",
        "note_title": "string",
        "note_class_source_value": "string",
        "note_date": "date",
        "note_datetime": "timestamp_ntz",
        "care_site_id": "bigint",
        "care_site_name": "string",
        "visit_start_date": "date",
        "insert_datetime": "timestamp_ntz",
        "replaces_note_id": "bigint",
    },
    "measurement": {
        "measurement_id": "bigint",
        "person_id": "bigint",
        "visit_occurrence_id": "bigint",
        "measurement_datetime": "timestamp_ntz",
        "measurement_source_value": "string",
        "value_as_number": "double",
        "unit_source_value": "string",
        "insert_datetime": "timestamp_ntz",
    },
    "procedure_occurrence": {
        "procedure_occurrence_id": "bigint",
        "person_id": "bigint",
        "visit_occurrence_id": "bigint",
        "procedure_source_value": "string",
        "procedure_datetime": "timestamp_ntz",
        "insert_datetime": "timestamp_ntz",
    },
    "outcomes": {
        "person_id": "bigint",
        "lib_hop": "string",
        "fail_death_dtsort": "double",
        "fail_soin_palliatif_dtsort": "double",
        "followup": "double",
    },
    "ccam_claims": {
        "claim_id": "bigint",
        "ben_nir_psa": "string",
        "exe_soi_dtd": "string",
        "dgn_pal": "string",
        "dgn_rel": "string",
        "procedure_code": "string",
        "delivery_date": "date",
    },
    "ucd_claims": {
        "claim_id": "bigint",
        "nir_ano_17": "string",
        "exe_soi_dtd": "string",
        "dgn_pal": "string",
        "dgn_rel": "string",
        "drug_code": "string",
        "delivery_date": "date",
    },
    "vital": {
        "ben_idt_ano": "string",
        "ben_nir_psa": "string",
        "ben_sex_cod": "int",
        "ben_nai_ann": "int",
        "ben_dcd_dte": "date",
        "ben_dte_maj": "date",
    },
    "standoff_files": {"file_path": "string", "file_text": "string"},
    "drugs": {"drug": "string"},
    "lexicon": {"term": "string", "term_kind": "string", "term_label": "string"},
}

# Source types that can be cast losslessly to each declared type. A timezone-aware timestamp is
# read as wall-clock time in the session time zone.
_CASTABLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float", "int", "smallint", "tinyint"},
    "timestamp_ntz": {"timestamp"},
    "string": {"date", "timestamp_ntz", "timestamp"},
}

# These ids are only compared and sorted, so they stay strings if stored as strings.
_STRING_ID_COLUMNS = {"note_id", "replaces_note_id"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def schema_ddl(table: str, columns: Iterable[str] | None = None) -> str:
    """Return the declared schema of ``table``, or a subset of its columns, as a DDL string."""
    schema = SCHEMAS[table]
    return ", ".join(f"{name} {schema[name]}" for name in columns or schema)


def conform_to_schema(
    df: DataFrame,
    table: str,
    columns: Iterable[str] | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Validate the ``columns`` of ``table`` (all by default) and cast them to their declared types.

    Names are matched case-insensitively. All mismatches are reported in one :class:`SchemaError`.
    With ``keep_others``, the remaining columns of ``df`` are appended unchanged.
    """
    columns = list(columns or SCHEMAS[table])
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    cast_exprs, errors = [], []
    for name in columns:
        is_string_id = name in _STRING_ID_COLUMNS and actual_types.get(name) == "string"
        expected_type = "string" if is_string_id else SCHEMAS[table][name]
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif actual_types[name] != expected_type and actual_types[
            name
        ] not in _CASTABLE_TYPES.get(expected_type, ()):
            errors.append(f"column {name} is {actual_types[name]}, not {expected_type}")
        cast_exprs.append(f"CAST({name} AS {expected_type}) AS {name}")
    if errors:
        raise SchemaError(f"Table {table} is unusable: {'; '.join(errors)}")
    extra_cols = [
        quoted(name)
        for name in df.columns
        if keep_others and name.lower() not in columns
    ]
    return df.selectExpr(*cast_exprs, *extra_cols)
