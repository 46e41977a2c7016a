"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortspark.operators import joins
from cohortspark.operators.context import nearest_date_context, qualifier_context
from cohortspark.operators.mentions import find_concepts
from cohortspark.operators.recipients import get_first_infusions, with_stay_details
from cohortspark.plans import (
    claims,
    followup,
    labs,
    mention_reports,
    recipients,
    screening,
)
from cohortspark.sources.tables import read_table
from cohortspark.sources.vocabulary import read_drugs, read_lexicon
from tests.support import settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(
            spark, {"maxMetadataStringLength": 1000, "debug.maxToStringFields": 1000}
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_mention_extraction_has_no_shuffle_or_python_udf(spark, small, plan_of):
    notes_df = read_table(spark, small, "note")
    lexicon = read_lexicon(spark, small)
    drugs = read_drugs(spark, small)
    context = [qualifier_context(lexicon), nearest_date_context()]
    mentions_df = find_concepts(
        notes_df, drugs, headings=lexicon.headings, context=context
    )
    plan = plan_of(
        mentions_df.filter(
            "NOT negation AND ent_date IS NOT NULL AND ent_section = 'a'"
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "job",
    [
        screening.stay_screening_matrix,
        screening.screening_funnel,
        screening.screening_sensitivity,
        screening.uncoded_recipient_candidates,
        recipients.infusion_dates_from_text,
        mention_reports.mention_profile,
    ],
)
def test_concept_regex_is_evaluated_once(spark, small, plan_of, job):
    assert plan_of(job(spark, small)).count("lymphome|ldgcb") == 1


def test_followup_prunes_columns_and_pushes_down_cutoff_filter(spark, small, plan_of):
    plan = plan_of(followup.patient_followup(spark, small))
    for time_column in ("note_datetime", "measurement_datetime"):
        assert f"LessThanOrEqual({time_column},2024-12-31" in plan
        assert (
            f"ReadSchema: struct<person_id:bigint,{time_column}:timestamp_ntz>" in plan
        )


def test_lab_results_of_unskewed_stays_are_shuffled_once(spark, small, plan_of):
    assert plan_of(labs.stay_lab_profiles(spark, small)).count("Exchange") == 1


@pytest.mark.parametrize("job", [followup.last_records, claims.claims_cohort])
def test_patient_deduplication_uses_partial_aggregation(spark, small, plan_of, job):
    plan = plan_of(job(spark, small))
    assert re.search("partial_m(in|ax)_by", plan)
    assert "Window" not in plan


@pytest.mark.parametrize(
    "job", [screening.chart_review_sample, mention_reports.top_mention_variants]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small, plan_of, job):
    assert re.search("WindowGroupLimit .* Partial", plan_of(job(spark, small)))


@pytest.mark.parametrize("shared_stay", ["0", "NULL"])
def test_skewed_stay_key_triggers_aqe_skew_join(spark, plan_of, shared_stay):
    codes_df = spark.range(60_000).selectExpr(
        "id AS procedure_occurrence_id",
        "id AS person_id",
        f"if(id % 2 = 0, {shared_stay}, id) AS visit_occurrence_id",
        "TIMESTAMP_NTZ '2020-01-01' AS procedure_datetime",
    )
    stays_df = spark.range(60_000).selectExpr(
        "id AS visit_occurrence_id", "id % 7 AS care_site_id"
    )
    skew_join_conf = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        sites_df = (
            with_stay_details(get_first_infusions(codes_df), stays_df)
            .groupBy("care_site_id")
            .max()
        )
        sites_df.collect()
    assert "skew=true" in plan_of(sites_df)


def test_skewed_person_day_is_spread_across_partitions_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    day = "TIMESTAMP_NTZ '2020-01-01'"
    ids_df = spark.range(30_000)
    events_df = ids_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS person_id", f"{day} AS seen"
    )
    anchors_df = ids_df.selectExpr("id AS person_id", f"{day} AS infused")
    with settings(spark, {"autoBroadcastJoinThreshold": -1, "shuffle.partitions": 16}):
        with settings(spark, {"adaptive.enabled": False}):
            joined_df = joins.Lookup.of(anchors_df).within_days(
                events_df, "seen", "infused", -7, 30
            )
            partition_sizes = [
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.6 * 30_000 / 16
