"""Shared Spark session and dataset fixtures."""

import random

import pyarrow.parquet as pq
import pytest

from cohortspark.session import build_session
from cohortspark.sources.schemas import SCHEMAS
from tests.support import data_folder, write_tables

_NON_NULL_COLUMNS = {
    "person_id",
    "insert_datetime",
    "delivery_date",
    "file_text",
    *SCHEMAS["lexicon"],
}
_UNIQUE_TABLES = {"person", "visit", "note", "procedure_occurrence", "standoff_files"}
_PATIENT_COLUMNS = {"person_id", "ben_nir_psa", "nir_ano_17"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cohortspark-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": 4,
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a zone with daylight saving time to expose dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Paris",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory):
    """The small dataset with nulls, duplicates and skew (one patient has a third of the rows)."""
    rng = random.Random(7)
    tables = {}
    for table, columns in SCHEMAS.items():
        rows = pq.read_table(f"{small}/{table}.parquet").to_pylist()
        key_col = None if table in ("vital", "drugs") else next(iter(columns))
        if key_col in ("measurement_id", "claim_id"):
            rows = list({row[key_col]: row for row in rows}.values())
        for column in sorted(columns.keys() - {key_col}):
            hot_key = (
                tables["person"][0]["person_id"] if column == "person_id" else "X" * 17
            )
            for row in rows:
                if column in _PATIENT_COLUMNS and rng.random() < 1 / 3:
                    row[column] = hot_key
                if column not in _NON_NULL_COLUMNS and rng.random() < 0.08:
                    row[column] = None
        if table not in _UNIQUE_TABLES:
            rows += rng.sample(rows, len(rows) // 8)
        tables[table] = rows
    return write_tables(tmp_path_factory.mktemp("rough"), **tables)
