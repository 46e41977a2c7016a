"""Tests for note and claim file ingestion. Claims are synthetic, and some are deliberately corrupt."""

import csv
import itertools
from datetime import date

import pytest

from cohortspark.plans.intake import claims_extract_load, note_intake
from cohortspark.sources.claim_files import read_claim_files
from cohortspark.sources.schemas import SCHEMAS
from cohortspark.sources.store import PartitionedTable
from cohortspark.sources.tables import read_table
from tests.support import collect_sorted_rows


def write_extract_file(folder, extract, filename, *lines, header=None):
    header = header or ",".join(SCHEMAS[f"{extract}_claims"]).upper()
    (folder / extract).mkdir(exist_ok=True)
    (folder / extract / filename).write_bytes("\n".join([header, *lines, ""]).encode())


def load(spark, folder):
    source = {"ccam_files": str(folder / "ccam"), "ucd_files": str(folder / "ucd")}
    return collect_sorted_rows(claims_extract_load(spark, source, output=str(folder)))


def test_each_note_is_written_unchanged_to_exactly_one_destination(
    spark, rough, tmp_path
):
    for _ in range(2):
        note_intake(spark, rough, output=str(tmp_path))
    folder = f"{tmp_path}/checked_notes"
    accepted_df = spark.read.parquet(f"{folder}/destination=accepted")
    quarantine_df = spark.read.parquet(f"{folder}/destination=quarantine")
    assert "note_year" in accepted_df.columns
    assert ("accepted",) not in collect_sorted_rows(quarantine_df, "status")
    stored_df = spark.read.parquet(folder)
    assert stored_df.count() == accepted_df.count() + quarantine_df.count()
    assert collect_sorted_rows(stored_df, *SCHEMAS["note"]) == collect_sorted_rows(
        read_table(spark, rough, "note")
    )


def test_claims_load_is_idempotent_and_preserves_values(spark, tmp_path):
    april_lines = [
        '1,p1,"2021-3-5, ""vu""\r\nhier", C833 ,\\,007,2021-04-01',
        "2,,2021-03-06,,,007,2021-04-01",
        "2,,2021-03-06,,,007,2021-04-01",
        "3,p2,2021-02-30,,,007,2021-04-01",
        "four,p3,2021-03-07,,,007,2021-04-01",
    ]
    write_extract_file(tmp_path, "ccam", "none.csv")
    write_extract_file(tmp_path, "ucd", "april.csv", *april_lines)
    april_summary = (
        "ucd",
        date(2021, 4, 1),
        5,
        1,
        2,
        1,
        1,
        date(2021, 3, 5),
        date(2021, 3, 5),
    )
    assert load(spark, tmp_path) == [april_summary]
    table = PartitionedTable(spark, f"{tmp_path}/claims", "load")
    assert collect_sorted_rows(table.read(), "claim_id", "status", "destination") == [
        (None, "malformed", "quarantine"),
        (1, "accepted", "accepted"),
        (2, "no_patient", "quarantine"),
        (3, "bad_date", "quarantine"),
    ]
    accepted_df = table.read().filter("claim_id = 1")
    assert collect_sorted_rows(
        accepted_df, "exe_soi_dtd", "dgn_pal", "dgn_rel", "drug_code"
    ) == [('2021-3-5, "vu"\r\nhier', " C833 ", "\\", "007")]

    write_extract_file(tmp_path, "ucd", "april again.csv", *april_lines)
    assert load(spark, tmp_path) == [april_summary]
    assert list(table.parts()) == [1]

    write_extract_file(tmp_path, "ccam", "may.csv", "1,p1,2021-04-02,,,X,2021-05-01")
    may_summary = (
        "ccam",
        date(2021, 5, 1),
        1,
        0,
        0,
        0,
        1,
        date(2021, 4, 2),
        date(2021, 4, 2),
    )
    assert load(spark, tmp_path) == [may_summary, april_summary]


def test_records_without_valid_delivery_date_are_counted(spark, tmp_path):
    write_extract_file(tmp_path, "ccam", "none.csv")
    write_extract_file(tmp_path, "ucd", "april.csv", "cut short", "cut short", "7,p1")
    assert load(spark, tmp_path) == [("ucd", None, 3, 1, 2, 0, 0, None, None)]


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "#", "0", "é", "🩺"]
    values = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [(n, *[value] * 5, date(2021, 4, 1)) for n, value in enumerate(values)]
    with open(tmp_path / "claims.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([SCHEMAS["ucd_claims"], *rows])
    claims_df = read_claim_files(spark, str(tmp_path), "ucd_claims")
    assert collect_sorted_rows(claims_df) == [(*row, None) for row in rows]


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    write_extract_file(tmp_path, "ccam", "none.csv")
    swapped_header = (
        "CLAIM_ID,NIR_ANO_17,EXE_SOI_DTD,DGN_REL,DGN_PAL,DRUG_CODE,DELIVERY_DATE"
    )
    write_extract_file(
        tmp_path,
        "ucd",
        "april.csv",
        "1,p1,2021-03-05,,,007,2021-04-01",
        header=swapped_header,
    )
    with pytest.raises(Exception, match="april.csv"):
        load(spark, tmp_path)
