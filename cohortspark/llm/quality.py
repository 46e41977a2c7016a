"""Document quality rules, recorded as per-document metrics and a bitmask of failed rules.

Scanning the text is the expensive step, so it runs once and produces a metrics table with every
metric and one bit per rule. Policies and ablations only need the bitmask, so they can be rerun on
a stored metrics table. Most rules follow Rae et al. (2021), with thresholds that also suit
languages other than English.
"""

import string
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_get,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from cohortspark.llm.batches import apply_batched, encode_texts

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(mark.encode() for mark in ("-", "*", "•", "‣", "◦"))
ELLIPSES = (b"...", "…".encode())

# Common English abusive terms. Terms for other languages can be learned; see toxic_words.py.
ABUSIVE_WORDS = frozenset("""
    asshole bastard bitch clown cretin degenerate dimwit disgusting dumb dumbass filth idiot
    imbecile jerk loser lowlife moron pathetic scum scumbag slut stupid trash vermin whore worthless
    """.split())

_NON_LETTERS = (string.punctuation + string.digits).encode()


class QualityMetrics(NamedTuple):
    """Inputs to the quality rules. Words are split on ASCII whitespace; blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    # Lines that duplicate an earlier line.
    n_dup_lines: int
    # Words covered by a trigram that occurs more than once.
    n_repeat_words: int
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    # Words containing a character other than ASCII punctuation or digits.
    n_letter_words: int
    n_upper_words: int
    top_word_count: int
    n_abusive_words: int
    n_abusive_terms: int
    # Total and distinct counts of the words learned from toxic documents.
    n_toxic_words: int
    n_toxic_terms: int


# Maps each rule name to its failure condition. A rule's bit index is its position here, and stored
# metrics tables depend on that order, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "shouting": "2 * n_upper_words > n_words",
    "dominant_word": "100 * top_word_count > 30 * n_words",
    "abusive": "n_abusive_terms >= 2 AND 2000 * n_abusive_words >= n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
    # Learned words are less reliable than curated ones, so the frequency threshold is higher.
    "toxic_vocabulary": "n_toxic_terms >= 2 AND 100 * n_toxic_words >= n_words",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(names := list(names)) - RULES.keys():
        raise ValueError(f"There is no rule {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in names)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails a ``fatal`` rule, or more ``warning`` rules than allowed."""

    fatal: int
    warning: int = 0
    allowed_warnings: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = bit_count(failed_bits.bitwiseAND(self.warning))
        return (failed_bits.bitwiseAND(self.fatal) == 0) & (
            n_warnings <= self.allowed_warnings
        )


BASE_RULES = rule_mask(["too_short", "repeated_windows"])
_JUNK_RULES = rule_mask(
    ["word_length", "symbols", "few_letters", "shouting", "dominant_word"]
)
_LAYOUT_RULES = rule_mask(["repeated_lines", "bullets", "ellipses", "too_long"])
_ABUSE_RULES = rule_mask(["abusive", "toxic_vocabulary"])

# Published policy versions are immutable so that corpus builds stay reproducible.
POLICIES = {
    "v1": QualityPolicy(BASE_RULES),
    "v2": QualityPolicy(BASE_RULES | _JUNK_RULES, _LAYOUT_RULES),
    "v3": QualityPolicy(
        BASE_RULES | _JUNK_RULES | rule_mask(["abusive"]), _LAYOUT_RULES
    ),
    "v4": QualityPolicy(BASE_RULES | _JUNK_RULES | _ABUSE_RULES, _LAYOUT_RULES),
}
CURRENT_POLICY = "v4"


def with_quality_metrics(
    docs: DataFrame,
    abusive_words: Collection[str] = ABUSIVE_WORDS,
    toxic_words: Collection[str] = (),
) -> DataFrame:
    """Add :class:`QualityMetrics` columns and ``failed_bits`` for each full text, with no shuffle.

    ``abusive_words`` are manually curated, and ``toxic_words`` are learned from labels. A null or
    empty text gets zero for every metric and fails only ``too_short``.
    """
    abusive_terms, toxic_terms = (
        frozenset(normalize_words(" ".join(words)))
        for words in (abusive_words, toxic_words)
    )
    metrics = apply_batched(
        lambda texts: [
            _compute_metrics(text, abusive_terms, toxic_terms)
            for text in encode_texts(texts)
        ],
        "text",
        ", ".join(f"{name} bigint" for name in QualityMetrics._fields),
    )
    bits_sql = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    metric_columns = {name: metrics[name] for name in QualityMetrics._fields}
    return docs.withColumns(metric_columns).withColumn("failed_bits", expr(bits_sql))


def with_verdict(metrics: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Apply a policy and add the ``kept`` flag, ``policy`` version and ``failed_rules`` names."""
    bits = col("failed_bits")
    names = [when(bit_get(bits, lit(bit)) == 1, name) for bit, name in enumerate(RULES)]
    return metrics.withColumns(
        {
            "kept": POLICIES[version].keeps(bits),
            "policy": lit(version),
            "failed_rules": array_compact(array(*names)),
        }
    )


def rule_ablations(metrics: DataFrame) -> DataFrame:
    """Compute the effect of disabling each rule under each policy. Empty input yields no rows.

    ``n_kept`` counts the documents that pass the policy, and ``n_failed`` those that fail the
    rule. ``n_regained`` and ``words_regained`` count the additional documents and words that would
    pass without the rule. The input is pre-aggregated by bitmask, so all combinations are
    evaluated in a single pass.
    """
    bits, mask = col("failed_bits"), col("mask")
    counts = metrics.groupBy(bits).agg(
        count("*").alias("n"), F.sum("n_words").alias("words")
    )
    masks = map_from_arrays(
        lit(list(RULES)), lit([rule_mask([name]) for name in RULES])
    )
    verdicts = [
        struct(
            lit(version).alias("policy"),
            policy.keeps(bits).alias("kept"),
            policy.keeps(bits.bitwiseAND(bitwise_not(mask))).alias("kept_without"),
        )
        for version, policy in POLICIES.items()
    ]

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    is_regained = col("kept_without") & ~col("kept")
    return (
        counts.select("*", explode(masks).alias("rule", "mask"))
        .select("*", inline(array(*verdicts)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("n", col("kept")).alias("n_kept"),
            sum_if("n", bits.bitwiseAND(mask) != 0).alias("n_failed"),
            sum_if("n", is_regained).alias("n_regained"),
            sum_if("words", is_regained).alias("words_regained"),
        )
    )


def normalize_words(text: str) -> list[bytes]:
    """Split text into lowercase words without ASCII punctuation or digits, for word list lookup."""
    return text.lower().encode().translate(None, _NON_LETTERS).split()


def _compute_metrics(
    text: bytes, abusive_terms: frozenset[bytes], toxic_terms: frozenset[bytes]
) -> QualityMetrics:
    words = text.split()
    decoded = text.decode(errors="replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = Counter(normalize_words(decoded))
    abusive_counts, toxic_counts = (
        [counts[term] for term in terms.intersection(counts)]
        for terms in (abusive_terms, toxic_terms)
    )
    n_spaces = len(text) - len(text.translate(None, string.whitespace.encode()))
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(decoded) - n_spaces,
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeat_words(words),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        n_letter_words=counts.total(),
        n_upper_words=sum(map(str.isupper, decoded.split())),
        top_word_count=max(counts.values(), default=0),
        n_abusive_words=sum(abusive_counts),
        n_abusive_terms=len(abusive_counts),
        n_toxic_words=sum(toxic_counts),
        n_toxic_terms=len(toxic_counts),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    first_seen: dict[tuple[bytes, ...], int] = {}
    covered = set()
    for start, trigram in enumerate(zip(words, words[1:], words[2:])):
        if (first := first_seen.setdefault(trigram, start)) != start:
            covered.update(range(first, first + 3), range(start, start + 3))
    return len(covered)
