"""Identity resolution and vital status from the registry of insured people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    unix_date,
)

from cohortspark.operators.claims import PATIENT_COLUMN, claim_sort_key, earliest_claims
from cohortspark.operators.components import find_component_roots
from cohortspark.operators.joins import salted_left_join, with_group_aggregates
from cohortspark.operators.rows import max_row_per_key, prefix_conflicting_columns
from cohortspark.scratch import materialize

REGISTRY_ID = "ben_idt_ano"


def join_registry(
    claims: DataFrame, registry: DataFrame, join_key: str = REGISTRY_ID
) -> DataFrame:
    """Left join each claim to every registry row whose ``join_key`` matches its patient id.

    Registry columns whose names conflict with claim columns get the prefix ``registry_``.
    """
    keyed = registry.withColumn("_patient", col(join_key))
    renamed = prefix_conflicting_columns(keyed, claims.columns, "registry_")
    return salted_left_join(claims, PATIENT_COLUMN, renamed, "_patient").drop(
        "_patient"
    )


def get_current_status(registry: DataFrame) -> DataFrame:
    """Return the latest update per registry id, breaking ties by the earliest death date.

    An undated update is treated as the oldest. A later update can correct or retract a death.
    """
    updates = registry.filter(isnotnull(REGISTRY_ID)).select(
        REGISTRY_ID, "ben_dcd_dte", "ben_dte_maj"
    )
    return max_row_per_key(
        updates, [REGISTRY_ID], struct("ben_dte_maj", -unix_date("ben_dcd_dte"))
    )


def get_status_upserts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into the ``stored`` statuses to apply ``updates``.

    ``merge_action`` is ``inserted`` or ``updated``. Stored and incoming rows are deduplicated
    together, so a replayed or stale update does not change any date.
    """
    incoming = get_current_status(updates)
    existing = stored.join(incoming, REGISTRY_ID, "left_semi").select(*incoming.columns)
    actions = existing.select(REGISTRY_ID, lit("updated").alias("merge_action"))
    merged = get_current_status(incoming.unionByName(existing))
    return merged.join(actions, REGISTRY_ID, "left").fillna(
        {"merge_action": "inserted"}
    )


def build_identity_groups(registry: DataFrame) -> DataFrame:
    """Group linked registry ids and pseudonyms into connected components.

    Returns one row per ``identifier``, with its group's smallest identifier, size and earliest
    death date.
    """
    id_cols = (REGISTRY_ID, "ben_nir_psa")
    edges = registry.withColumns({name: nullif(name, lit("")) for name in id_cols})
    identifiers = (
        edges.select(explode(array(*id_cols)).alias("identifier"), "ben_dcd_dte")
        .filter(isnotnull("identifier"))
        .groupBy("identifier")
        .agg(F.min("ben_dcd_dte").alias("ben_dcd_dte"))
    )
    roots = find_component_roots(edges, *id_cols).withColumnRenamed(
        "node", "identifier"
    )
    members = identifiers.join(roots, "identifier", "left").select(
        "identifier", coalesce("root", "identifier").alias("group_id"), "ben_dcd_dte"
    )
    aggregates = (
        count("*").alias("group_size"),
        F.min("ben_dcd_dte").alias("death_date"),
    )
    grouped = with_group_aggregates(
        materialize(members), "group_id", "identifier", *aggregates
    )
    return grouped.select("identifier", "group_id", "group_size", "death_date")


def link_patients(claims: DataFrame, identity_groups: DataFrame) -> DataFrame:
    """Return one row per person with their earliest parsed claim across all pseudonyms."""
    claim_cols = ("source", "claim_id", "exe_soi_dtd", "cancer")
    first_claims = earliest_claims(
        claims.filter(col(PATIENT_COLUMN) != "").select(PATIENT_COLUMN, *claim_cols)
    )
    linked = first_claims.join(
        identity_groups, col(PATIENT_COLUMN) == col("identifier"), "left"
    )
    return (
        linked.groupBy(coalesce("group_id", PATIENT_COLUMN).alias("patient_id"))
        .agg(
            bool_or(isnotnull("group_id")).alias("in_registry"),
            count("*").alias("n_pseudonyms"),
            min_by(struct(*claim_cols), claim_sort_key()).alias("claim"),
            F.min("death_date").alias("death_date"),
        )
        .select("patient_id", "in_registry", "n_pseudonyms", "claim.*", "death_date")
    )
