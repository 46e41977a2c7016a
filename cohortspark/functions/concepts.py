"""Extract labelled spans for concepts, dictionary terms and sections from normalised text."""

from collections.abc import Callable, Collection, Iterable, Mapping
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    contains,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from cohortspark.functions.arrays import (
    constant,
    count_leading,
    let,
    running_totals,
    sorted_by,
)
from cohortspark.functions.patterns import (
    build_terms_pattern,
    prefilter_lookahead,
    required_words,
    with_word_boundaries,
)
from cohortspark.functions.scalars import any_of, is_true
from cohortspark.functions.spans import (
    MARKER,
    find_matches,
    select_spans_greedily,
    labelled_span,
    locate_matches,
    extract_matched_pieces,
    empty_spans,
    overlap,
    split_at_matches,
    resolve_overlaps,
)
from cohortspark.functions.text import normalize, normalize_term, strip_left
from cohortspark.study import CONCEPTS, PRODUCT_PLACEHOLDER, THERAPY_PATTERN, Concept

_SPACE = r"[ \t\n\x0b\f]"
_HORIZONTAL_SPACE = r"[ \t\x0b\f]*+"


def drug_pattern(drugs: Iterable[str]) -> str:
    """Build a regex for the longest literal drug name, after case and accent folding."""
    return build_terms_pattern(map(normalize_term, drugs))


def product_pattern(drugs: Iterable[str]) -> str:
    """Build a regex for a generic spelling of the therapy, falling back to a drug name."""
    return f"(?:{THERAPY_PATTERN}|{drug_pattern(drugs)})"


def product_spans(norm_text: Column, drugs: Iterable[str]) -> Column:
    """Return a span labelled ``product`` for every product mention."""
    return transform(
        find_matches(norm_text, product_pattern(drugs)),
        lambda match: labelled_span(match["start"], match["end"], lit("product")),
    )


def concept_spans(
    norm_text: Column, drugs: Iterable[str], concepts: Mapping[str, Concept]
) -> Column:
    """Return all matches of every concept. Matches with different labels may overlap."""
    if not concepts:
        return empty_spans()
    product_regex = product_pattern(drugs)
    results = [
        struct(
            lit(label).alias("label"),
            _split_by_concept(norm_text, concept, product_regex).alias("pieces"),
        )
        for label, concept in concepts.items()
    ]

    def to_spans(result: Column) -> Column:
        return transform(
            locate_matches(result["pieces"]),
            lambda match: labelled_span(match["start"], match["end"], result["label"]),
        )

    matched_results = F.filter(
        array(*results), lambda result: size(result["pieces"]) > 1
    )
    return flatten(transform(matched_results, to_spans))


def concept_mentions(
    norm_text: Column,
    drugs: Iterable[str],
    concepts: Mapping[str, Concept] = CONCEPTS,
    only: Collection[str] | None = None,
) -> Column:
    """Return concept matches after overlap resolution, optionally filtered to the ``only`` labels.

    The other concepts still take part in overlap resolution, but are only evaluated for notes
    that may contain a requested concept.
    """
    mentions = resolve_overlaps(concept_spans(norm_text, drugs, concepts))
    if only is None:
        return mentions
    passes_prefilter = any_of(may_mention(norm_text, concepts[label]) for label in only)
    filtered_mentions = F.filter(mentions, lambda span: span["label"].isin(*only))
    return when(passes_prefilter, filtered_mentions).otherwise(empty_spans())


def has_mention(
    norm_text: Column, drugs: Iterable[str], concepts: Mapping[str, Concept]
) -> Column:
    """Check whether :func:`concept_mentions` is non-empty, short-circuiting on the first match.

    Overlap resolution always keeps the longest match, so offsets and overlaps are not computed.
    """
    product_regex = product_pattern(drugs)

    def has_match(concept: Concept) -> Column:
        pieces = _split_by_concept(norm_text, concept, product_regex)
        return is_true(
            size(F.filter(pieces, lambda piece, i: (i % 2 == 1) & (piece != ""))) > 0
        )

    concepts_by_cost = sorted(
        concepts.values(), key=lambda concept: concept.product_within_lines or 0
    )
    return any_of(map(has_match, concepts_by_cost))


def rule_extractor(
    drugs: Collection[str], concepts: Mapping[str, Concept] = CONCEPTS
) -> Callable[[Column], Column]:
    """Build a rule-based extractor that maps a raw text column to its concept mentions."""
    return lambda text: let(
        normalize(text), lambda norm_text: concept_mentions(norm_text, drugs, concepts)
    )


def _split_by_concept(
    norm_text: Column, concept: Concept, product_regex: str
) -> Column:
    lookahead = prefilter_lookahead(concept.trigger)
    trigger = f"(?d:{concept.trigger.replace(PRODUCT_PLACEHOLDER, product_regex)})"
    if concept.product_within_lines is None:
        pieces = split_at_matches(norm_text, lookahead + trigger)
    else:
        # Whole lines are matched possessively, and a trigger with no product in range consumes the
        # rest of its line. Both keep the search linear for a note that is one long line.
        line_window = rf"(?:[^\n]*+\n){{0,{concept.product_within_lines - 1}}}[^\n]*"
        pattern = rf"{lookahead}(?:(?<found>{trigger}{line_window}{product_regex})|(?<settled>{trigger}[^\n]*+))"
        marked_text = regexp_replace(
            norm_text, pattern, MARKER + "${found}" + MARKER + "${settled}"
        )
        pieces = split(marked_text, MARKER)
    return when(may_mention(norm_text, concept), pieces)


def may_mention(norm_text: Column, concept: Concept) -> Column:
    """Rule out most texts that lack the concept, using a byte search far cheaper than its regex."""
    words = required_words(concept.trigger)
    return (
        any_of(contains(norm_text, lit(word)) for word in words) if words else lit(True)
    )


def dictionary_spans(
    norm_text: Column, dictionary: Mapping[str, Collection[str]]
) -> Column:
    """Return whole-word matches for a ``dictionary`` that maps labels to normalised terms.

    Within a label, matches are selected left to right without overlap. The longest is preferred
    when several start at the same offset.
    """
    return select_spans_greedily(
        term_occurrences(norm_text, dictionary),
        lambda spans: sorted_by(spans, lambda span: array(span["start"], -span["end"])),
        lambda left, right: overlap(left, right) & (left["label"] == right["label"]),
    )


def term_occurrences(
    norm_text: Column, dictionary: Mapping[str, Collection[str]]
) -> Column:
    """Return a labelled span for every whole-word occurrence of every term, sorted by start.

    The text is scanned once regardless of the number of labels: the longest term at each position
    determines which shorter terms also occur there.
    """
    prefixes_by_term = _build_prefix_term_lookup(dictionary)
    lookup = constant(
        prefixes_by_term, "map<string,array<struct<label:string,length:int>>>"
    )
    term_lookahead = (
        f"(?=({with_word_boundaries(build_terms_pattern(prefixes_by_term))}))"
    )
    marked_text = regexp_replace(norm_text, term_lookahead, MARKER + "$1" + MARKER)

    def spans_for_term(term: Column, start: Column) -> Column:
        return transform(
            try_element_at(lookup, term),
            lambda prefix: labelled_span(
                start, start + prefix["length"], prefix["label"]
            ),
        )

    def build_spans(pieces: Column) -> Column:
        terms = extract_matched_pieces(pieces)
        gap_lengths = transform(terms, lambda _, i: length(get(pieces, 2 * i)))
        nested_spans = let(
            running_totals(gap_lengths),
            lambda starts: transform(
                terms, lambda term, i: spans_for_term(term, get(starts, i + 1))
            ),
        )
        return when(size(pieces) == 1, empty_spans()).otherwise(
            flatten(array_compact(nested_spans))
        )

    return let(split(marked_text, MARKER), build_spans)


def _build_prefix_term_lookup(
    dictionary: Mapping[str, Collection[str]],
) -> dict[str, list[dict]]:
    """Map each term to the labels and lengths of its whole-word prefix terms, including itself."""
    labels_by_term: dict[str, list[str]] = {}
    for label, terms in sorted(dictionary.items()):
        for term in terms:
            labels_by_term.setdefault(term, []).append(label)
    prefixes_by_term = {}
    for term in labels_by_term:
        word_ends = [
            i for i, char in enumerate(term) if not (char.isalpha() or char in digits)
        ]
        prefixes_by_term[term] = [
            {"label": label, "length": end}
            for end in (*word_ends, len(term))
            for label in labels_by_term.get(term[:end], ())
        ]
    return prefixes_by_term


def section_spans(norm_text: Column, headings: Mapping[str, str]) -> Column:
    """Return a text's sections, labelled using ``headings`` (normalised heading -> section name).

    A section starts at a line whose text before the first colon is a heading, and runs to the
    next such line.
    """

    def build_sections(heading_matches: Column) -> Column:
        return transform(
            heading_matches,
            lambda match, i: labelled_span(
                match["start"],
                coalesce(get(heading_matches, i + 1)["start"], length(norm_text)),
                _section_name(match, headings),
            ),
        )

    return let(
        find_matches(
            norm_text, f"(?md)^{_HORIZONTAL_SPACE}{_heading_pattern(headings)}"
        ),
        build_sections,
    )


def assign_sections(
    norm_text: Column, spans: Column, headings: Mapping[str, str]
) -> Column:
    """Add ``ent_section`` to each span: the section of its first non-whitespace character.

    Each heading match includes all preceding whitespace, so a span that starts in that whitespace
    is assigned to the heading. A newline is prepended so that the first line can match too.
    """
    whitespace_with_newline = (
        rf"{_SPACE}(?<!{_SPACE}{_SPACE})(?:(?<=\n)|{_HORIZONTAL_SPACE}\n){_SPACE}*+"
    )
    heading_matches = find_matches(
        concat(lit("\n"), norm_text),
        whitespace_with_newline + _heading_pattern(headings),
    )

    def add_sections(matches: Column) -> Column:
        def find_section(span: Column) -> Column:
            n_preceding = count_leading(
                matches, lambda match: match["start"] - 1 <= span["start"]
            )
            return _section_name(get(matches, n_preceding - 1), headings)

        return transform(
            spans, lambda span: span.withField("ent_section", find_section(span))
        )

    return let(when(size(spans) > 0, heading_matches), add_sections)


def _heading_pattern(headings: Collection[str]) -> str:
    valid_headings = [
        heading for heading in headings if ":" not in heading and "\n" not in heading
    ]
    return rf"{build_terms_pattern(valid_headings)}(?={_HORIZONTAL_SPACE}(?:[:\n]|\z))"


def _section_name(heading_match: Column, headings: Mapping[str, str]) -> Column:
    section_names = constant(dict(headings), "map<string,string>")
    return try_element_at(section_names, strip_left(heading_match["text"]))
