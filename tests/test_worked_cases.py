"""Test reports against hand-calculated results, covering boundary cases. All data is synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from cohortspark.plans import claims, labs, outcomes, recipients, screening, survival
from tests.support import (
    assert_rows_equal,
    make_records,
    collect_sorted_rows,
    write_tables,
)

INFUSION_DATETIME = datetime(2021, 7, 1, 12)


def at(days, hours=0):
    return INFUSION_DATETIME + timedelta(days, hours=hours)


def date_at(days):
    return at(days).date()


def written(days):
    return f"{date_at(days):%d/%m/%Y}"


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    """Write source tables for four recipients with the same infusion time, three at care site 7."""
    notes = [
        (1, None, at(0), f"Aphérèse le {written(-180)}. Bridge le {written(-181)}."),
        (1, None, at(30), f"Endoxan le {written(0)}. Choc."),
        (
            2,
            None,
            at(-1),
            f"Choc. Aphérèse le {written(-40)}. Aphérèse le {written(-40)}.",
        ),
        (
            2,
            None,
            at(31),
            f"Choc. Aphérèse le {written(-20)}. Bridge le {written(-25)}.",
        ),
        (
            2,
            None,
            at(2),
            f"Pas de choc. Aphérèse le {written(-20)}. Bridge le {written(-30)}.",
        ),
        (
            3,
            30,
            at(4),
            f"Choc. Pas de bridge le {written(-9)}. J0 CAR-T cells le {written(6)}.",
        ),
        (3, 30, at(1), "Choc."),
        (1, 10, at(50), f"J0 CAR-T cells le {written(10)}. Pas de soins palliatifs."),
        (1, 12, at(60), f"J0 CAR-T cells le {written(44)}. Soins palliatifs."),
        (2, None, at(0, -1), "Soins palliatifs."),
    ]
    return write_tables(
        tmp_path_factory.mktemp("ward"),
        person=make_records(
            "person_id year_of_birth gender_source_value death_datetime",
            (1, 1961, "M", at(100)),
            (2, 1981, "F", None),
            (3, None, "m", at(5, 3)),
        ),
        visit=make_records(
            "visit_occurrence_id person_id care_site_id visit_source_value "
            "visit_start_datetime visit_end_datetime",
            (10, 1, 7, "inpatient", at(-2), at(10)),
            (11, 1, 8, "icu", at(11), at(14)),
            (12, 1, 8, "inpatient", at(44), at(45)),
            (20, 2, 7, "inpatient", at(0), at(0)),
            (21, 2, 7, "icu", at(31), at(33)),
            (30, 3, 7, "inpatient", at(-1), at(5)),
        ),
        procedure_occurrence=make_records(
            "procedure_occurrence_id person_id visit_occurrence_id procedure_source_value "
            "procedure_datetime",
            *[
                (person_id, person_id, 10 * person_id, "ZCTF901", INFUSION_DATETIME)
                for person_id in (1, 2, 3, 4)
            ],
        ),
        measurement=make_records(
            "measurement_id person_id measurement_source_value measurement_datetime "
            "value_as_number",
            (1, 1, "HB", at(-30), 9.0),
            (2, 2, "HB", at(-30, -1), 8.0),
            (4, 1, "CRP", at(0), 10.0),
            *[(3, 1, "CRP", at(0), 20.0)] * 2,
            (5, 1, "CRP", at(0, 1), 60.0),
            (6, 2, "CRP", at(0, -1), 50.0),
            (7, 2, "CRP", at(0), math.nan),
            *[(8, 3, "PLT", at(-7), 1.0), (9, 3, "PLT", at(-8), 2.0)],
            *[(10, 4, "PLT", at(30, 11), 3.0), (11, 4, "PLT", at(30, 12), 4.0)],
        ),
        note=make_records(
            "note_id person_id visit_occurrence_id note_datetime note_text",
            *[(note_id, *note) for note_id, note in enumerate(notes)],
        ),
        lexicon=make_records(
            "term term_kind term_label",
            ("pas de", "cue_before", "negation"),
            ("choc", "concept", "crs"),
            ("soins palliatifs", "concept", "palliative_care"),
        ),
    )


@pytest.fixture(scope="module")
def sheets(tmp_path_factory):
    """Write an outcomes table with events on days 1, 2 and 4 at site A, day 2 at B, none at C."""
    rows = make_records(
        "person_id lib_hop fail_death_dtsort fail_soin_palliatif_dtsort followup",
        (1, "A", 1.0, 1.0, 9.0),
        (2, "A", 5.0, 2.0, 9.0),
        (3, "A", 0.0, 0.0, 2.0),
        (4, "A", 4.0, 0.0, 9.0),
        (5, "B", 2.0, 0.0, 9.0),
        (3, "B", 0.0, 0.0, 3.0),
        (6, "C", 0.0, 0.0, 0.5),
    )
    return write_tables(tmp_path_factory.mktemp("sheets"), outcomes=rows)


EXPECTED_RECIPIENT_RESULTS = {
    recipients.readmission_rates: [(None, 1, 0, 0, None), (7, 3, 2, 1, 0.5)],
    recipients.treatment_pathways: [
        (1, 7, date_at(-180), None, date_at(0), date_at(0), 180, True),
        (2, 7, date_at(-20), date_at(-30), None, date_at(0), 20, False),
        (3, 7, None, None, None, date_at(0), None, True),
        (4, None, None, None, None, date_at(0), None, True),
    ],
    recipients.site_practice_comparison: [
        (None, 2021, 1, 0.0, 0.0, None, None),
        (7, 2021, 3, 1 / 3, 1 / 3, 100.0, 6.0),
    ],
    recipients.side_effects_by_site: [
        (None, "crs", 1, 0, 0.0, None),
        (None, "palliative_care", 1, 0, 0.0, None),
        (7, "crs", 3, 2, 2 / 3, 15.5),
        (7, "palliative_care", 3, 1, 1 / 3, 0.0),
    ],
    recipients.cohort_summary: [
        (False, None, 1, 0, 0, 1, None, None, None, None, None),
        (False, 7, 3, 1, 2, 1, 50.0, 200**0.5, 3.0, 6.0, 9.0),
        (True, None, 4, 1, 2, 2, 50.0, 200**0.5, 3.0, 6.0, 9.0),
    ],
    labs.baseline_labs: [
        (1, "CRP", 3, at(0), 20.0, None, 0),
        (1, "HB", 1, at(-30), 9.0, None, 30),
        (2, "CRP", 6, at(0, -1), 50.0, None, 0),
        (3, "PLT", 8, at(-7), 1.0, None, 7),
    ],
    labs.lab_trajectories: [
        ("CRP", None, 0, 2, 4, 35.0, 40.0, 45.0),
        ("PLT", None, -7, 1, 1, 1.0, 1.0, 1.0),
        ("PLT", None, 30, 1, 1, 3.0, 3.0, 3.0),
    ],
    screening.text_code_agreement: [(7, 1, 0, 2, 1, 0.2), (8, 0, 1, 0, 1, 0.0)],
}

# Log-rank test, A vs. B: A has 4 of 6 at risk on day 1, 3 of 5 on day 2 (two events), 1 of 1 on day 4.
EXPECTED_A = 4 / 6 + 6 / 5 + 1
VARIANCE = 2 / 9 + 9 / 25
EXPECTED_CHI_SQUARE = (3 - EXPECTED_A) ** 2 / VARIANCE

EXPECTED_SURVIVAL_RESULTS = {
    survival.site_logrank_pairs: [
        (
            "A",
            "B",
            3,
            1,
            EXPECTED_A,
            VARIANCE,
            EXPECTED_CHI_SQUARE,
            math.erfc((EXPECTED_CHI_SQUARE / 2) ** 0.5),
        ),
        ("A", "C", 3, 0, 3.0, 0.0, None, None),
        ("B", "C", 1, 0, 1.0, 0.0, None, None),
    ],
    survival.competing_event_incidence: [
        ("A", 1.0, 4, 1, 0, 0.25, 0.0),
        ("A", 2.0, 3, 0, 1, 0.25, 0.25),
        ("A", 4.0, 1, 1, 0, 0.75, 0.25),
        ("B", 2.0, 2, 1, 0, 0.5, 0.0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_RECIPIENT_RESULTS)
def test_recipient_report_matches_expected(spark, ward, job):
    assert_rows_equal(
        collect_sorted_rows(job(spark, ward)), EXPECTED_RECIPIENT_RESULTS[job]
    )


@pytest.mark.parametrize("job", EXPECTED_SURVIVAL_RESULTS)
def test_survival_report_matches_expected(spark, sheets, job):
    assert_rows_equal(
        collect_sorted_rows(job(spark, sheets)), EXPECTED_SURVIVAL_RESULTS[job]
    )


def test_derives_outcomes_from_warehouse_tables(spark, ward):
    outcomes_df = outcomes.warehouse_outcomes(spark, ward)
    assert collect_sorted_rows(
        outcomes_df, "person_id", *outcomes_df.columns[5:12]
    ) == [
        (1, date_at(10), 90.0, 50.0, 90.0, 50.0, True, 0.0),
        (2, date_at(0), 0.0, 0.0, 33.0, 33.0, False, 1.0),
        (3, date_at(5), 0.0, 0.0, 0.0, 0.0, False, 1.0),
    ]


def test_survival_summary(spark, sheets):
    summary_df = survival.site_survival_summary(spark, sheets).drop(
        "median_lower", "median_upper"
    )
    assert_rows_equal(
        collect_sorted_rows(summary_df),
        [
            ("A", 4, 3, 2.0, 0.0, 0.0, 1 + 0.75 + 2 * 0.5),
            ("B", 2, 1, 2.0, 0.5, 0.5, 2 + 728.5 * 0.5),
            ("C", 1, 0, None, 1.0, 1.0, 730.5),
        ],
    )


def test_pooled_curve_deduplicates_patients_across_sites(spark, sheets):
    curve_rows = collect_sorted_rows(
        survival.pooled_survival_curve(spark, sheets), "time", "n_at_risk", "survival"
    )
    assert_rows_equal(
        curve_rows,
        zip([0.5, 1.0, 2.0, 3.0, 4.0], [6, 5, 4, 2, 1], [1, 0.8, 0.4, 0.4, 0]),
    )


def test_claims_with_linked_pseudonyms_resolve_to_one_patient(spark, tmp_path):
    source = write_tables(
        tmp_path,
        ccam_claims=make_records(
            "claim_id ben_nir_psa exe_soi_dtd", (9, "c", "2021-1-2"), (8, "", "")
        ),
        ucd_claims=make_records(
            "claim_id nir_ano_17 exe_soi_dtd", (1, "a", "2021-01-02"), (2, "z", "")
        ),
        vital=make_records(
            "ben_idt_ano ben_nir_psa ben_dcd_dte",
            ("b", "a", None),
            ("b", "c", date_at(0)),
        ),
    )
    assert collect_sorted_rows(claims.linked_claims_cohort(spark, source)) == [
        ("a", True, 2, "ccam", 9, date(2021, 1, 2), None, date_at(0)),
        ("z", False, 1, "ucd", 2, None, None, None),
    ]
