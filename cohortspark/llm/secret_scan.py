"""Credential detection using known patterns and statistical randomness tests.

All steps are built-in DataFrame operations. The scan only outputs offsets, hashes and test
results, so no secret is copied to scratch storage or into the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    expr,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cohortspark.functions.arrays import constant, count_leading, let, running_totals
from cohortspark.functions.spans import MARKER, find_matches
from cohortspark.llm.documents import document_key, with_findings
from cohortspark.llm.randomness import randomness_tests
from cohortspark.operators.joins import Lookup
from cohortspark.operators.rows import with_pushdown_barrier
from cohortspark.scratch import written

# Known patterns: an assignment to a credential-like name, an access key id, a long hex string.
SECRET_PATTERNS = {
    "assign": (
        "(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
    ),
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6

RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)
SECRETS_TYPE = "array<struct<kind:string,start:int,end:int>>"

# A p-value's level is the smallest k with p >= 2 ** -k. Non-random strings rarely fall at or below
# REFERENCE_LEVEL, and candidates above LAST_LEVEL are never reported.
REFERENCE_LEVEL, LAST_LEVEL = 2, 10


def with_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_length: int = 20
) -> DataFrame:
    """Add ``secrets``, an array with the ``kind``, ``start`` and ``end`` of each detected secret.

    Secrets are sorted by start offset and then in ``SECRET_KINDS`` order. All leftmost,
    non-overlapping matches of each known pattern are reported. In addition, each run of at least
    ``min_length`` base64 symbols is tested for randomness. It is reported as ``random`` if it
    passes the cutoff from :func:`compute_fdr_cutoffs` and is not contained in a pattern match. A
    null or empty text has no secrets.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    # find_matches reserves MARKER for computing offsets. No secret contains that character.
    texts = docs.select(
        document_key(), replace("text", lit(MARKER), lit("?")).alias("text")
    )
    scanned = with_pushdown_barrier(
        texts, shapes=_match_known_patterns(), candidates=_find_candidates(min_length)
    )
    scanned = written(
        scanned.filter("size(shapes) + size(candidates) > 0").drop("text")
    )

    candidates = scanned.select(inline("candidates"))
    cutoffs = dict(compute_fdr_cutoffs(candidates, false_discovery_rate).collect())
    spans = sort_array(
        concat("shapes", _significant_candidates(constant(cutoffs, "map<string,int>")))
    )
    kinds = lit(list(SECRET_KINDS))
    secrets = transform(
        spans, lambda span: struct(kinds[span["kind"]], span["start"], span["end"])
    )
    findings = scanned.select("document", secrets.cast(SECRETS_TYPE).alias("secrets"))
    findings = findings.filter("size(secrets) > 0").distinct()
    output_columns = {"secrets": coalesce("secrets", array().cast(SECRETS_TYPE))}
    return with_findings(
        docs, Lookup.of(findings, 16 + 16 * size("secrets")), output_columns
    )


def compute_fdr_cutoffs(
    candidates: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the maximum ``level`` to report for each ``stratum`` (a few hundred rows at most).

    A stratum is an encoding and a length bucket. The tests have low power on short strings, so
    those need a stricter cutoff than long ones. Random strings have uniform p-values, so their
    count is estimated from the candidates at or below the reference level (following Storey,
    2002), plus two standard errors. Candidates in excess of a level's expected random count are
    false discoveries, and the cutoff is the highest level at which their cumulative share is
    within ``false_discovery_rate``. Duplicate strings are counted once.
    """
    level = col("level")
    stratum_window = Window.partitionBy("stratum")
    counts = (
        candidates.filter(level <= LAST_LEVEL)
        .groupBy("stratum", "level")
        .agg(count_distinct("digest").alias("n"))
    )
    n_reference = F.sum(when(level <= REFERENCE_LEVEL, col("n")).otherwise(0)).over(
        stratum_window
    )
    n_random = (n_reference + 2 * sqrt(n_reference)) / (1 - 0.5**REFERENCE_LEVEL)
    cumulative_window = stratum_window.orderBy("level")
    return (
        counts.withColumn("excess", col("n") - n_random * F.pow(0.5, level))
        .withColumn(
            "n_false", expr(f"if(level > {REFERENCE_LEVEL}, greatest(excess, 0), 0)")
        )
        .withColumn(
            "false_share",
            F.sum("n_false").over(cumulative_window)
            / F.sum("n").over(cumulative_window),
        )
        .filter(col("false_share") <= false_discovery_rate)
        .groupBy("stratum")
        .agg(F.max("level").alias("level"))
    )


def _secret_span(match: Column, kind: str) -> Column:
    return struct(
        match["start"], lit(SECRET_KINDS.index(kind)).alias("kind"), match["end"]
    )


def _match_known_patterns() -> Column:
    """Return the sorted spans of all matches of the known secret patterns."""

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], SECRET_PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def find_spans(kind: str) -> Column:
        matches = find_matches(col("text"), SECRET_PATTERNS[kind])
        valid_matches = (
            F.filter(matches, has_long_value) if kind == "assign" else matches
        )
        return transform(valid_matches, lambda match: _secret_span(match, kind))

    return sort_array(concat(*map(find_spans, SECRET_PATTERNS)))


def _find_candidates(min_length: int) -> Column:
    """Return each run of at least ``min_length`` base64 symbols, with its stratum and level."""

    def build_candidate(match: Column, results: Column) -> Column:
        length_bucket = floor(2 * log2(match["end"] - match["start"]))
        p_value = greatest(results["p_value"], lit(0.5 ** (LAST_LEVEL + 1)))
        return struct(
            match["start"],
            match["end"],
            xxhash64(match["text"]).alias("digest"),
            concat_ws(":", results["encoding"], length_bucket).alias("stratum"),
            ceil(-log2(p_value)).cast("int").alias("level"),
        )

    return transform(
        find_matches(col("text"), f"[A-Za-z0-9+/_-]{{{min_length},}}"),
        lambda match: let(
            randomness_tests(match["text"]),
            lambda results: build_candidate(match, results),
        ),
    )


def _significant_candidates(cutoffs: Column) -> Column:
    """Return candidates that pass their stratum's cutoff and are not inside a pattern match."""
    pattern_spans = col("shapes")

    def should_report(candidate: Column, max_ends: Column) -> Column:
        n_started = count_leading(
            pattern_spans, lambda span: span["start"] <= candidate["start"]
        )
        passes_cutoff = candidate["level"] <= try_element_at(
            cutoffs, candidate["stratum"]
        )
        return passes_cutoff & (get(max_ends, n_started) < candidate["end"])

    reported = let(
        running_totals(pattern_spans["end"], greatest),
        lambda max_ends: F.filter(
            "candidates", lambda candidate: should_report(candidate, max_ends)
        ),
    )
    return transform(reported, lambda candidate: _secret_span(candidate, RANDOM_KIND))
