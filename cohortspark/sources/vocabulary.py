"""Loaders that turn the curated drug list and lexicon into normalised terms for the text rules."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from cohortspark.functions.text import normalize_term
from cohortspark.sources.default_lexicon import DEFAULT_TERMS
from cohortspark.sources.tables import Source, has_table, read_table

logger = logging.getLogger(__name__)

# Terms are compiled into regex patterns that are serialised with every task, so cap their number.
MAX_TERMS = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Normalised terms keyed by ``(kind, label)``.

    The kinds are ``heading``, ``concept``, ``clause_end``, and ``cue_before``, ``cue_after`` and
    ``cue_any`` for cues that qualify a mention from that side.
    """

    entries: Mapping[tuple[str, str], frozenset[str]]

    @classmethod
    def of(cls, rows: Iterable[tuple[str, str, str]]) -> "Lexicon":
        """Build a lexicon from ``(term, kind, label)`` rows."""
        entries = defaultdict(set)
        for term, kind, label in rows:
            entries[kind, label].add(normalize_term(term))
        return cls({key: frozenset(terms - {""}) for key, terms in entries.items()})

    @classmethod
    def default(cls) -> "Lexicon":
        """Return the built-in lexicon of French cues and headings."""
        default_entries = DEFAULT_TERMS.items()
        return cls.of(
            (term, *key) for key, terms in default_entries for term in terms.split(",")
        )

    def with_headings(self, headings: Mapping[str, str] | None) -> "Lexicon":
        """Return the lexicon with ``headings`` (heading -> section), if given, replacing its own."""
        if headings is None:
            return self
        overrides = Lexicon.of(
            (heading, "heading", section) for heading, section in headings.items()
        )
        other_entries = {
            key: terms for key, terms in self.entries.items() if key[0] != "heading"
        }
        return Lexicon(other_entries | overrides.entries)

    def by_label(self, kind: str) -> dict[str, frozenset[str]]:
        """Return the terms of one kind, keyed by label."""
        return {
            key[1]: self.entries[key] for key in sorted(self.entries) if key[0] == kind
        }

    @property
    def concepts(self) -> dict[str, frozenset[str]]:
        """The user-defined concept terms, keyed by label."""
        return self.by_label("concept")

    @property
    def clause_ends(self) -> frozenset[str]:
        """The terms that terminate the scope of a cue."""
        return frozenset().union(*self.by_label("clause_end").values())

    @property
    def headings(self) -> dict[str, str]:
        """The section name for each heading. Conflicts resolve to the name that sorts first."""
        section_by_heading: dict[str, str] = {}
        for section, terms in self.by_label("heading").items():
            for term in sorted(terms):
                section_by_heading.setdefault(term, section)
        return section_by_heading


def collect_drug_names(drugs: DataFrame) -> list[str]:
    """Collect the distinct normalised names in a drug table, excluding nulls and blanks."""
    rows = _collect_terms(drugs.select("drug"), "drug list")
    return sorted({normalize_term(name or "") for (name,) in rows} - {""})


def collect_lexicon(lexicon: DataFrame) -> Lexicon:
    """Collect a lexicon table to the driver as a :class:`Lexicon`."""
    terms_df = lexicon.select("term", "term_kind", "term_label")
    return Lexicon.of(_collect_terms(terms_df, "lexicon"))


def read_drugs(spark: SparkSession, source: Source) -> list[str]:
    """Read the normalised names from the source's ``drugs`` table."""
    return collect_drug_names(read_table(spark, source, "drugs"))


def read_lexicon(spark: SparkSession, source: Source) -> Lexicon:
    """Read the source's ``lexicon`` table, falling back to the default lexicon if it is missing."""
    if not has_table(spark, source, "lexicon"):
        logger.warning(
            "There is no lexicon table, so the default cues and headings are used"
        )
        return Lexicon.default()
    return collect_lexicon(read_table(spark, source, "lexicon"))


def _collect_terms(terms_df: DataFrame, name: str) -> list[Row]:
    rows = terms_df.take(MAX_TERMS + 1)
    if len(rows) > MAX_TERMS:
        raise ValueError(
            f"The {name} has more than {MAX_TERMS} rows, too many for a pattern"
        )
    return rows
