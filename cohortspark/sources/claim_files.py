"""Reader for raw claim extracts, delivered as delimited text files with a header."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.schemas import schema_ddl

# Holds the raw text of a record that does not match the schema; null for valid records.
MALFORMED_RECORD_COLUMN = "malformed_record"

# RFC 4180 quoting. Leading and trailing whitespace is preserved; quoted values may span lines.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_claim_files(
    spark: SparkSession,
    path: str,
    table: str,
    delimiter: str = ",",
    line_end: str = "\n",
) -> DataFrame:
    """Read the files of one extract using the declared schema of ``table``.

    The job fails if a header does not match the schema (case-insensitive). Malformed records are
    kept, with their raw text in :data:`MALFORMED_RECORD_COLUMN`.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema=f"{schema_ddl(table)}, {MALFORMED_RECORD_COLUMN} string",
        sep=delimiter,
        lineSep=line_end,
        enforceSchema=False,
        columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN,
    )
