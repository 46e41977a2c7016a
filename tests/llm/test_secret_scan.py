"""Tests for secret patterns, randomness tests and their error rates. All credentials are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col

from cohortspark.llm import jobs
from cohortspark.llm.randomness import randomness_tests
from cohortspark.llm.secret_scan import compute_fdr_cutoffs, with_secrets
from cohortspark.operators.rows import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    forbid_python_workers,
)
from tests.support import collect_sorted_rows

HEX = digits + "abcdef"
BASE62 = digits + ascii_letters
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def key(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def run_randomness_tests(spark, tokens):
    docs = documents(spark, tokens)
    return collect_by_doc_id(
        docs.withColumn("results", randomness_tests(col("text"))), "results"
    )


def find_known_secret_formats(text):
    findings = [
        ("assign", m) for m in ASSIGNMENT_PATTERN.finditer(text) if len(m[2]) >= 6
    ]
    findings += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    findings += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    findings.sort(key=lambda finding: finding[1].start())
    return [f"{kind}:{match.start()}:{match.end()}" for kind, match in findings]


def test_known_secret_formats_match_reference_regex(spark, tmp_path, monkeypatch):
    forbid_python_workers(monkeypatch)
    rng = random.Random(12)
    parts = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "toKen",
        ":",
        "=",
        " ",
        '"',
        " ",
        "🦜",
        "\n",
    ]
    parts += [
        "token:",
        "apikey = '",
        "abc",
        "AKIA",
        "AKIA" + "Q7" * 8,
        "0a" * 6,
        HEX + "12345678",
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(400)] + EDGE_CASE_TEXTS
    texts += ["token:token:abcdefg", "é secret=abcdef " * 5_000, "ab" * 50_000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(jobs.secret_findings(spark, tmp_path).collect())
    for text, row in zip(texts, rows, strict=True):
        expected = find_known_secret_formats(text or "")
        counts = Counter(span.split(":")[0] for span in expected)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected


def test_p_values_match_reference_formulas(spark):
    token = "3f9a0c77e1b2d4086a5f9c1e"
    centered = [int(symbol, 16) - 7.5 for symbol in token]
    n = len(token)
    lag_products = [left * right for left, right in zip(centered, centered[1:])]
    n_runs = 1 + sum(product < 0 for product in lag_products)
    chi_squared = sum((token.count(symbol) - n / 16) ** 2 / (n / 16) for symbol in HEX)
    z = ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / (2 / 135) ** 0.5
    scale = (2 * (n - 1)) ** 0.5
    [result] = run_randomness_tests(spark, [token])
    assert result.encoding == "hex"
    assert (result.p_symbols, result.p_runs, result.p_serial) == pytest.approx(
        (
            math.erfc(z / 2**0.5) / 2,
            math.erfc(abs(2 * n_runs - n - 1) / scale),
            math.erfc(abs(sum(lag_products)) / (255 / 12) / scale),
        ),
        abs=1e-6,
    )


def test_each_randomness_test_rejects_its_target_pattern(spark):
    tokens = ["aA0" * 10, "internationalisationwork", "08192a3b4c5d6e7f" * 2, HEX * 3]
    skewed, word, alternating, sequential = run_randomness_tests(spark, tokens)
    assert (
        max(skewed.p_symbols, word.p_classes, alternating.p_runs, sequential.p_serial)
        < 1e-5
    )
    assert min(alternating.p_symbols, sequential.p_symbols) > 0.99


def test_p_values_of_random_keys_are_nearly_uniform(spark):
    rng = random.Random(13)
    alphabets = {
        "hex": HEX,
        "base32": ascii_uppercase + "234567",
        "base64": BASE62 + "-_",
    }
    results = run_randomness_tests(
        spark, [key(rng, a, 64) for a in alphabets.values() for _ in range(400)]
    )
    for index, encoding in enumerate(alphabets):
        encoding_results = results[400 * index : 400 * (index + 1)]
        assert Counter(result.encoding for result in encoding_results)[encoding] > 320
        for alpha in (0.05, 0.25, 0.5):
            rejection_rate = (
                sum(result.p_value < alpha for result in encoding_results) / 400
            )
            assert rejection_rate == pytest.approx(alpha, abs=0.08)


def test_detects_standalone_keys_among_identifiers(spark):
    rng = random.Random(14)
    parts = "get set user name list item value factory bean proxy manager config v2 utf8".split()
    keys = [key(rng, BASE62, rng.randint(20, 60)) for _ in range(200)]
    identifiers = [
        rng.choice(["", "_", "/"]).join(
            map(case_fn, rng.sample(parts, rng.randint(5, 9)))
        )
        for case_fn in (str.title, str.lower, str.upper) * 400
    ]
    docs = documents(
        spark, [f"é {token}." for token in keys + identifiers] + [f"token={keys[0]}"]
    )
    findings = collect_by_doc_id(with_secrets(docs), "secrets")
    true_positives = sum(
        spans == [("random", 2, 2 + len(token))] for token, spans in zip(keys, findings)
    )
    false_positives = sum(map(bool, findings[200:-1]))
    assert true_positives >= 180 and false_positives <= 0.1 * (
        true_positives + false_positives
    )
    assert findings[-1] == [("assign", 0, 6 + len(keys[0]))]


def test_fdr_cutoff_is_stricter_for_stratum_with_many_non_random_strings(spark):
    uniform_levels = [level for level in range(1, 9) for _ in range(512 >> level)]
    rows = [("long", level, i) for i, level in enumerate(uniform_levels)] + [
        ("long", 4, -1)
    ] * 900
    rows += [("short", level, i) for i, level in enumerate(uniform_levels + [5] * 900)]
    rows += [("words", 7, i) for i in range(3)]
    candidates_df = create_literal_df(
        spark, rows, "stratum string, level int, digest bigint"
    )
    assert collect_sorted_rows(compute_fdr_cutoffs(candidates_df, 0.05)) == [
        ("long", 8),
        ("short", 4),
    ]
