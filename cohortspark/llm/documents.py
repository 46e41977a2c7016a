"""Document keys and helpers for joining per-document results back to the input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortspark.functions.arrays import let
from cohortspark.operators.joins import Lookup
from cohortspark.operators.rows import repartition_scan, union_by_name
from cohortspark.scratch import written

DOCUMENT_TYPE = "struct<id:bigint,version:bigint>"

# Replaces a null id, so that documents without an id sort last.
NULL_ID_SENTINEL = 2**63 - 1

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Maximum number of 64-bit cells in the broadcast Bloom filter of document keys. At ten million
# keys the false positive rate is about 1 in 12; a higher rate does not affect the result.
KEY_FILTER_CELLS = 1_000_000
KEY_BIT_SHIFTS = (52, 58)


def prepare_scan(df: DataFrame) -> DataFrame:
    """Repartition a document scan to use every core, and limit the session's Arrow batch size.

    A batch of Spark's default 64 MB grows several times over in a Python worker, outside the
    executor's heap. A batch size that is already set on the session is left unchanged.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return repartition_scan(df, "doc_id")


def document_key() -> Column:
    """Build the ``document`` key from the id and a text hash. It is never null and sorts by id."""
    non_null_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    return struct(non_null_id.alias("id"), xxhash64("text").alias("version")).alias(
        "document"
    )


def doc_id_from_key(document: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return when(document["id"] != NULL_ID_SENTINEL, document["id"])


def with_findings(
    docs: DataFrame, findings: Lookup, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Return every row of ``docs`` with ``result_cols`` added.

    ``findings`` has at most one row per ``document``. The result expressions may reference its
    columns, which are null for unmatched documents, and the input columns as fields of ``row``.
    """
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    keyed_df = docs.select(struct("*").alias("row"), document_key())
    return attach_findings(keyed_df, findings).select(row.alias("row")).select("row.*")


def attach_findings(keyed_df: DataFrame, findings: Lookup) -> DataFrame:
    """Left join ``findings`` on ``document``. Rows known to have no match skip the shuffle."""
    candidates, *unmatched = split_by_findings(keyed_df, findings)
    return union_by_name([findings.attach(candidates, "document"), *unmatched])


def split_by_findings(keyed_df: DataFrame, findings: Lookup) -> list[DataFrame]:
    """Split rows into those whose ``document`` may have a finding, followed by the rest.

    Findings small enough to broadcast need no shuffle, so the rows are then returned unsplit.
    """
    return (
        [keyed_df]
        if findings.is_small
        else split_by_key(keyed_df, findings.rows, "document")
    )


def split_by_key(keyed_df: DataFrame, keys_df: DataFrame, key: str) -> list[DataFrame]:
    """Split rows, without shuffling, into those whose ``key`` may be in ``keys_df`` and the rest."""
    cell = pmod(xxhash64(key), lit(KEY_FILTER_CELLS))
    bit_positions = (
        f"int((xxhash64({key}) >> {shift}) & 63)" for shift in KEY_BIT_SHIFTS
    )
    bits = expr(" | ".join(f"shiftleft(1L, {pos})" for pos in bit_positions))
    bloom_filter = written(
        keys_df.groupBy(cell.alias("_cell")).agg(bit_or(bits).alias("_bits"))
    )
    joined_df = keyed_df.join(broadcast(bloom_filter), cell == col("_cell"), "left")
    may_match = col("_bits").bitwiseAND(bits).eqNullSafe(bits)
    return [
        joined_df.filter(condition).drop("_cell", "_bits")
        for condition in (may_match, ~may_match)
    ]


def remove_units(units: Column, removed: Column) -> Column:
    """Rejoin a text's lines or paragraphs, omitting those at the ``removed`` indices."""

    def drop_removed(all_units: Column) -> Column:
        indices = array_except(sequence(lit(0), size(all_units) - 1), removed)
        return transform(indices, lambda index: get(all_units, index))

    return array_join(let(units, drop_removed), "\n")
