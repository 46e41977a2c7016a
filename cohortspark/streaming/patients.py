"""Streaming tables with one row per patient."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, lit, struct

from cohortspark.operators.claims import (
    PATIENT_COLUMN,
    earliest_claims,
    parse_claims,
    union_extracts,
)
from cohortspark.operators.followup import CONTACT_TIME_COLUMNS
from cohortspark.operators.rows import max_row_per_key, union_by_name
from cohortspark.sources.tables import read_table
from cohortspark.streaming.live_table import UpsertTable


class StreamingLastContact(UpsertTable):
    """Track each patient's last contact across the visit, note and lab result feeds."""

    name = "stream_last_contact"
    keys = ("person_id",)

    def aggregate(self) -> DataFrame:
        contacts_df = union_by_name(
            self.feed(table, "person_id", time_col)
            .filter(isnotnull(time_col))
            .select(
                "person_id",
                col(time_col).alias("last_contact"),
                lit(table).alias("last_source"),
                lit(-source_rank).alias("preference"),
            )
            for source_rank, (table, time_col) in enumerate(
                CONTACT_TIME_COLUMNS.items()
            )
        )
        latest_df = max_row_per_key(
            contacts_df, self.keys, struct("last_contact", "preference")
        )
        return latest_df.drop("preference")

    def read(self) -> DataFrame:
        """Read contacts with ``latest_news``: the later of last contact and any known death."""
        contacts_df = super().read()
        deaths_df = read_table(
            self.spark, self.source, "person", "person_id", "death_datetime"
        )
        return contacts_df.join(deaths_df, "person_id", "left").select(
            *contacts_df.columns,
            greatest("last_contact", "death_datetime").alias("latest_news")
        )


class StreamingClaimsCohort(UpsertTable):
    """Track each patient's earliest claim, replacing it if an earlier one arrives late."""

    name = "stream_claims_cohort"
    keys = (PATIENT_COLUMN,)

    def aggregate(self) -> DataFrame:
        claims_df = parse_claims(
            union_extracts(self.feed("ccam_claims"), self.feed("ucd_claims"))
        )
        return earliest_claims(
            claims_df.select(
                PATIENT_COLUMN,
                "source",
                "claim_id",
                "exe_soi_dtd",
                "delivery_date",
                "cancer",
            )
        )
