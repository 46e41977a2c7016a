"""Test follow-up, episodes and claims against hand-computed cases. All patients are synthetic."""

from datetime import date, datetime

import pytest

from cohortspark.operators import running
from cohortspark.plans import claims, followup, labs, recipients, sql
from tests.support import (
    assert_tables_equal,
    make_records,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

at = datetime.fromisoformat

VISIT_COLUMNS = "visit_occurrence_id person_id visit_source_value visit_start_datetime visit_end_datetime"


def test_patient_followup(spark, tmp_path):
    source = write_tables(
        tmp_path,
        person=make_records(
            "person_id death_datetime",
            (1, None),
            (2, at("2022-05-10")),
            (3, at("2025-02-01")),
            (4, None),
        ),
        visit=make_records(
            VISIT_COLUMNS,
            (11, 1, "day", at("2023-01-10 23:00"), at("2023-01-20")),
            (10, 1, "day", at("2023-01-10 23:00"), None),
            (20, 2, "day", at("2022-03-01"), None),
            (30, 3, "day", at("2024-12-01"), at("2025-01-05")),
            (90, 9, "day", at("2020-01-01"), None),
        ),
        note=make_records(
            "person_id note_datetime",
            (1, at("2023-06-01 01:00")),
            (1, at("2024-12-31 08:00")),
            (2, at("2022-05-20")),
        ),
    )
    columns = (
        "person_id",
        "first_visit_occurrence_id",
        "latest_news",
        "followup_time_in_days",
    )
    assert collect_sorted_rows(followup.patient_followup(spark, source), *columns) == [
        (1, 10, at("2023-06-01 01:00"), 142),
        (2, 20, at("2022-05-20"), 80),
        (3, 30, at("2025-02-01"), 62),
        (4, None, None, None),
    ]
    early_cutoff_df = followup.patient_followup(spark, source, cutoff=date(2022, 5, 15))
    assert collect_sorted_rows(early_cutoff_df.dropna(subset="t0"), *columns) == [
        (2, 20, at("2022-05-10"), 70)
    ]


def test_stays_nested_in_long_stay_merge_into_one_episode(spark, tmp_path):
    visits = make_records(
        VISIT_COLUMNS,
        (1, 1, "inpatient", at("2021-01-01"), at("2021-03-27 12:00")),
        (2, 1, "icu", at("2021-01-20"), at("2021-01-21")),
        (3, 1, "inpatient", at("2021-02-25"), None),
        (4, 1, "inpatient", at("2021-03-28 12:00"), at("2021-03-01")),
        (5, 1, "inpatient", at("2021-03-29 12:00:01"), at("2021-03-30")),
        (6, 1, "outpatient", at("2021-03-29"), at("2021-03-30")),
    )
    episodes = recipients.care_episodes(spark, write_tables(tmp_path, visit=visits))
    assert collect_sorted_rows(
        episodes, "episode_index", "episode_end", "n_stays", "any_icu"
    ) == [
        (0, at("2021-03-28 12:00"), 4, True),
        (1, at("2021-03-30"), 1, False),
    ]


def test_consecutive_low_neutrophil_counts_form_one_episode_regardless_of_gap(
    spark, tmp_path
):
    values = [0.4, float("nan"), 0.1, 0.5, 2.0, 0.2]
    measurements = make_records(
        "measurement_id person_id measurement_source_value measurement_datetime value_as_number",
        *[
            (n, 1, "NEUT", datetime(2021, n, 1), value)
            for n, value in enumerate(values, 1)
        ],
    )
    episodes = labs.neutropenia_episodes(
        spark, write_tables(tmp_path, measurement=measurements * 2)
    )
    assert collect_sorted_rows(
        episodes, "episode_index", "n_results", "nadir", "days_to_recovery"
    ) == [
        (0, 2, 0.1, 90),
        (1, 1, 0.2, None),
    ]


@pytest.mark.parametrize("job", [recipients.care_episodes, labs.neutropenia_episodes])
@pytest.mark.parametrize("tables", ["medium", "rough"])
def test_splitting_skewed_partitions_preserves_episodes(
    spark, request, monkeypatch, job, tables
):
    monkeypatch.setattr(running, "MAX_UNSPLIT_ROWS", 2)
    folder = request.getfixturevalue(tables)
    assert_tables_equal(
        job(spark, folder), run_sql(folder, sql.statement(job.__name__))
    )


def test_claims_cohort(spark, tmp_path):
    source = write_tables(
        tmp_path,
        ccam_claims=make_records(
            "claim_id ben_nir_psa exe_soi_dtd dgn_pal dgn_rel",
            (1, "a", "2021-10-01", "C833", None),
            (2, "b", "2021-05-05T08:30", "C910", "C833"),
            (3, "c", "2021-02-30", "C833", None),
        ),
        ucd_claims=make_records(
            "claim_id nir_ano_17 exe_soi_dtd dgn_pal dgn_rel",
            (1, "b", "2021-05-05", "C900", None),
            (2, "a", "2021-2-1", "Z511", "C900"),
            (3, "c", "2022-01-01", "Z511", None),
            (4, "d", "01/06/2022", "C826", "c833"),
        ),
    )
    extracts = {
        name: f"{source}/{name}.parquet" for name in ("ccam_claims", "ucd_claims")
    }
    cohort = claims.claims_cohort(spark, extracts)
    assert collect_sorted_rows(
        cohort, "nir_ano_17", "source", "exe_soi_dtd", "cancer"
    ) == [
        ("a", "ucd", date(2021, 2, 1), "myelome"),
        ("b", "ccam", date(2021, 5, 5), "lal"),
        ("c", "ucd", date(2022, 1, 1), None),
        ("d", "ucd", None, None),
    ]
    assert collect_sorted_rows(claims.claims_patient_counts(spark, extracts)) == [
        (3, 4, 4, 2)
    ]


def test_rerun_overwrites_catalog_tables(spark, small, rough, tmp_path):
    for job in (claims.claims_vital_status, recipients.coded_recipients):
        table_name = f"{job.__name__}_rerun"
        job(spark, rough, output=str(tmp_path), table=table_name)
        job(spark, small, output=str(tmp_path), table=table_name)
        assert collect_sorted_rows(
            spark.sql(f"SELECT * FROM {table_name}")
        ) == collect_sorted_rows(job(spark, small))


def test_registry_upsert_corrects_and_clears_death_dates(spark, tmp_path):
    registry = make_records(
        "ben_idt_ano ben_dcd_dte ben_dte_maj",
        ("kept", date(2020, 1, 1), None),
        ("withdrawn", date(2020, 1, 1), date(2020, 2, 1)),
        ("withdrawn", None, date(2024, 1, 1)),
        ("new", None, date(2024, 6, 1)),
        ("new", date(2024, 5, 2), date(2024, 6, 1)),
        ("new", date(2024, 5, 1), date(2024, 6, 1)),
        (None, date(2020, 1, 1), None),
    )
    source = write_tables(tmp_path, vital=registry)
    output = str(tmp_path / "output")
    expected = [
        ("kept", date(2020, 1, 1), None, "kept"),
        ("new", date(2024, 5, 1), date(2024, 6, 1), "inserted"),
        ("withdrawn", None, date(2024, 1, 1), "updated"),
    ]
    assert (
        collect_sorted_rows(claims.vital_registry_merge(spark, source, output=output))
        == expected
    )
    rerun_df = claims.vital_registry_merge(spark, source, output=output)
    assert collect_sorted_rows(rerun_df.drop("merge_action")) == [
        row[:3] for row in expected
    ]
