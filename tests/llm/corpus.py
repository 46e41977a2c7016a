"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm import sql
from cohortspark.operators.rows import create_literal_df

SYLLABLES = "ba ke di mo nu ré sa ti vo lu fen gar".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "?!",
    "  two  spaces ",
    "tab\tand\r\nreturn\x0b\x0c",
    "İstanbul ÉTÉ ß ▁mark nbsp ",
    "日本語のテキスト 𝔘𝔫𝔦 🦜🦜 é",
    "<s> <0x41> </s> \x00",
]


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words from a vocabulary of about twenty thousand."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate one line of random words."""
    return " ".join(words(rng, n_words))


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), n_changes), words(rng, n_changes)
    ):
        tokens[index] = word + "x"
    return " ".join(tokens)


def plain_words(text: str | None) -> list[str]:
    """Split Latin-script text into normalised words."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return create_documents(spark, enumerate(texts)).repartition(partitions)


def create_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[1] for row in sorted(df.select("doc_id", column).collect())]


def run_reference_sql(data_dir: str, statement_name: str) -> pa.Table:
    """Run one of the package's SQL statements in DuckDB over the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql.statement(statement_name)))


def forbid_python_workers(monkeypatch) -> None:
    """Fail the test as soon as a Python function is serialised to run on executors."""

    def fail_on_python_function(*_):
        raise AssertionError("A Python function was sent to the executors")

    monkeypatch.setattr(
        "pyspark.core.rdd._prepare_for_python_RDD", fail_on_python_function
    )
