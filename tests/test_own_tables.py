"""Tests for custom schemas and rules that differ from the study defaults. All records are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, replace

from cohortspark.operators.context import QUALIFIERS
from cohortspark.plans import (
    claims,
    classification,
    followup,
    intake,
    mention_upkeep,
    mentions,
    screening,
    span_model,
)
from cohortspark.sources.schemas import SchemaError
from cohortspark.sources.standoff import read_standoff_folder
from cohortspark.sources.store import publish
from cohortspark.streaming.notes import StreamingMentions
from cohortspark.study import Concept, Feature
from tests.support import make_records, collect_sorted_rows, write_tables

MARCH_DATE = date(2021, 3, 5)


def write(path, columns, *rows):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(make_records(columns, *rows)), path)


def test_links_extracts_with_typed_dates_and_custom_join_keys(spark, tmp_path):
    columns = "WHO EXE_SOI_DTD dgn_pal dgn_rel ward.name source"
    for name, wards in (("a", ["first", "second"]), ("b", ["third"])):
        rows = [("p", MARCH_DATE, "C900", "", ward, "paper") for ward in wards]
        write(tmp_path / "ccam_claims.parquet" / f"{name}.parquet", columns, *rows)
    rows = [(patient, "2021-3-5", "", "C910", 2) for patient in "pq"]
    write(tmp_path / "ucd_claims.parquet", "id exe_soi_dtd dgn_pal dgn_rel dose", *rows)
    write(tmp_path / "vital.parquet", "insured dose", ("p", 7), ("p", 8))
    join_keys = {"ccam_patient": "who", "ucd_patient": "id", "registry_key": "insured"}
    linked_df = claims.delivered_claims_linkage(
        spark, tmp_path, table="own_keys", **join_keys
    )
    extra_columns = ("`ward.name`", "extract_source", "registry_dose", "dose")
    assert collect_sorted_rows(
        linked_df, "nir_ano_17", "exe_soi_dtd", "cancer", *extra_columns
    ) == [
        ("p", MARCH_DATE, "myelome", "first", "paper", 7, None),
        ("p", MARCH_DATE, "myelome", "first", "paper", 8, None),
        ("q", MARCH_DATE, "lal", None, None, None, 2),
    ]
    with pytest.raises(SchemaError, match="column ben_nir_psa is missing"):
        claims.claims_cohort(spark, tmp_path)


def test_preserves_extra_note_and_person_columns(spark, small, tmp_path):
    source = {"folder": small}
    for table in ("note", "person"):
        source[table] = str(tmp_path / table)
        original_df = spark.read.parquet(f"{small}/{table}.parquet")
        extended_df = original_df.selectExpr(
            "*", "'east' AS wing", "1 AS status", "2 AS t0"
        )
        extended_df.write.parquet(source[table])
    intake.note_intake(spark, source, output=str(tmp_path))
    notes_df = spark.read.parquet(f"{tmp_path}/checked_notes")
    assert set(collect_sorted_rows(notes_df, "wing", "source_status")) == {("east", 1)}
    patients_df = followup.patient_followup(spark, source)
    assert set(collect_sorted_rows(patients_df, "wing", "person_t0")) == {("east", 2)}


def test_reads_standoff_files_with_underscore_or_dot_prefix(spark, tmp_path):
    files = {
        "train/_b.txt": "b",
        "train/_b.ann": "x",
        "train/.c.txt": "",
        "_old/deep/d.txt": "é",
    }
    for path, text in {**files, "train/other.conf": "no"}.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(text.encode())
    assert collect_sorted_rows(read_standoff_folder(spark, str(tmp_path))) == sorted(
        files.items()
    )


def test_text_table_requires_only_id_and_text_columns(spark, small, tmp_path):
    text = "Conclusion :\nPas de lymphome mais un myélome chez sa mère."
    rows = [("a", text, 1), ("b", text.upper(), None), ("c", None, 3)]
    write(tmp_path / "letters", "key body label", *rows)
    source = {"letters": str(tmp_path / "letters"), "drugs": f"{small}/drugs.parquet"}
    mentions_df = mentions.text_table_mentions(
        spark, source, text_table="letters", id_column="key", text_column="body"
    )
    assert collect_sorted_rows(
        mentions_df, "key", "source_label", "start", "ent_section", "negation", "family"
    ) == [
        (key, label, start, "conclusion", start == 20, start == 37)
        for key, _, label in rows[:2]
        for start in (20, 37)
    ]


def test_default_cues_approximate_curated_lexicon(spark, medium):
    source_without_lexicon = {
        table: f"{medium}/{table}.parquet" for table in ("note", "drugs")
    }
    default_mentions, curated_mentions = (
        mentions.text_table_mentions(spark, source)
        .orderBy("note_id", "start")
        .toPandas()
        for source in (source_without_lexicon, medium)
    )
    for qualifier in QUALIFIERS:
        predicted = default_mentions[qualifier]
        expected = curated_mentions[qualifier]
        assert (
            2 * (predicted & expected).sum() / (predicted.sum() + expected.sum()) >= 0.6
        )


@pytest.fixture(scope="module")
def grafts(tmp_path_factory):
    """Write patients 1 to 9, each with one graft and one non-graft stay. Only patient 9 is uncoded."""
    stays = [
        (person, 10 * person + graft) for person in range(1, 10) for graft in (0, 1)
    ]
    texts = ["Lymphome.", "Lymphome.\nActe : Zorvex"]
    return write_tables(
        tmp_path_factory.mktemp("grafts"),
        note=make_records(
            "note_id person_id visit_occurrence_id note_text",
            *[(stay, person, stay, texts[stay % 2]) for person, stay in stays],
        ),
        procedure_occurrence=make_records(
            "procedure_occurrence_id person_id visit_occurrence_id procedure_source_value",
            *[(person, person, 10 * person + 1, "ZCTF901") for person in range(1, 9)],
        ),
    )


def test_custom_rules_change_predicted_recipients(spark, grafts, tmp_path):
    def predict_recipients(**rules):
        patients_df = classification.recipient_screening(spark, grafts, **rules)
        return patients_df.where("max_probability > 0.6")

    concepts = {"cancer": Concept("lymphome"), "graft": Concept("zorvex")}
    assert predict_recipients().count() == 0
    assert predict_recipients(concepts=concepts).count() == 9
    publish(
        mentions.dated_mentions(spark, grafts, concepts=concepts),
        saved_path := f"{tmp_path}/saved",
    )
    assert (
        predict_recipients(
            saved_mentions=saved_path, features={"any graft": Feature("graft")}
        ).count()
        == 9
    )


def test_custom_study_is_configured_through_parameters(spark, grafts):
    stays_df = classification.custom_study_screening(
        spark,
        grafts,
        drugs=["ZORVEX"],
        concepts={"cancer": Concept("lymphome"), "product": Concept("{product}")},
        headings={"acte": "act"},
        features={"in act": Feature("product", "act"), "cancer": Feature("cancer")},
        procedure_code="ZCTF901",
    )
    assert collect_sorted_rows(stays_df.where("person_id = 9").drop("probability")) == [
        (90, 9, False, None, ["cancer"], False, True),
        (91, 9, False, None, ["cancer", "in act"], True, True),
    ]


def test_span_model_screening_identifies_recipients(spark, medium):
    patients = span_model.span_model_screening(spark, medium).toPandas()
    note_person_ids = (
        pq.read_table(f"{medium}/note.parquet")["person_id"].unique().to_pylist()
    )
    assert sorted(patients.person_id) == sorted(
        note_person_ids
    ) and patients.notna().all(axis=None)
    assert (patients.recipient == (patients.recipient_stays.map(len) > 0)).all()
    assert (patients.recipient == (patients.max_probability >= 0.5)).all()
    assert patients.recipient[patients.coded].mean() >= 0.6
    assert 0 < patients.recipient[~patients.coded].mean() < 1 / 3


@pytest.fixture(scope="module")
def lettered(spark, small, tmp_path_factory):
    """Return the small dataset with order-preserving string note IDs, e.g. N0000000000000000042."""
    notes_df = spark.read.parquet(f"{small}/note.parquet")
    string_ids = {
        name: expr(f"'N' || lpad({name}, 19, 0)")
        for name in ("note_id", "replaces_note_id")
    }
    path = str(tmp_path_factory.mktemp("lettered") / "note")
    notes_df.withColumns(string_ids).write.parquet(path)
    return {"folder": small, "note": path}


@pytest.mark.parametrize(
    "job",
    [
        followup.last_records,
        intake.note_intake,
        intake.warehouse_quality_report,
        mention_upkeep.mention_table_upsert,
        screening.note_features,
    ],
)
def test_string_note_ids_give_same_results_as_numeric_ids(spark, small, lettered, job):
    result_df = job(spark, lettered)
    for name in {"note_id", "record_id"}.intersection(result_df.columns):
        assert (name, "string") in result_df.dtypes
        result_df = result_df.withColumn(name, replace(name, lit("N")).cast("bigint"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(job(spark, small))


def test_streaming_preserves_string_note_ids(spark, lettered, tmp_path):
    table = StreamingMentions(spark, lettered, str(tmp_path))
    table.catch_up()
    assert {
        note_id[0] for (note_id,) in collect_sorted_rows(table.read(), "note_id")
    } == {"N"}
