"""Extract the context of a mention: its sentence, qualifiers and date.

The contexts built here are passed to the operators in :mod:`cohortspark.operators.mentions`.
Each sentence is scanned once, regardless of how many mentions it has, and each mention is located
in the results by binary search.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from cohortspark.functions.arrays import count_leading, let, running_totals, sorted_by
from cohortspark.functions.concepts import term_occurrences
from cohortspark.functions.dates import DATE_PATTERN, date_status, resolve_date
from cohortspark.functions.scalars import any_of, is_true
from cohortspark.functions.spans import find_matches, sentence_passages
from cohortspark.functions.text import strip, strip_left, tokens
from cohortspark.sources.vocabulary import Lexicon

QUALIFIERS = ("negation", "history", "hypothesis", "family")

# Qualifiers meaning that the event did not happen to the patient. History only affects its timing.
EXCLUDING_QUALIFIERS = ("negation", "hypothesis", "family")

_CLAUSE_END = "clause_end"

# Gets a sentence field by name, either from a top-level column or from a struct in an array.
_FieldGetter = Callable[[str], Column]


@dataclass(frozen=True)
class MentionContext:
    """A per-sentence expression, and a function deriving the n-th mention's columns from it.

    ``per_sentence`` reads the fields of :func:`cohortspark.functions.spans.sentence_passages`.
    ``steps`` are intermediate columns added to each sentence first, in order. Both ``per_sentence``
    and ``per_mention`` may read them, and Spark prunes those that no selected column needs.
    """

    per_sentence: Column
    per_mention: Callable[[Column, Column], Mapping[str, Column]]
    steps: Sequence[tuple[str, Column]] = ()


def sentence() -> MentionContext:
    """Build a context that adds ``sentence_start`` and the ``sentence`` text."""
    text = left("passage", "own_length")
    start = col("passage_start") + col("own_length") - length(strip_left(text))
    fields = struct(start.alias("start"), strip(text).alias("text"))
    return MentionContext(
        fields, lambda s, _: {"sentence_start": s["start"], "sentence": s["text"]}
    )


def qualifier_context(
    lexicon: Lexicon, names: Sequence[str] = QUALIFIERS
) -> MentionContext:
    """Build a context that adds one flag per qualifier, true if one of its cues is in scope.

    This is the cue-and-scope method of NegEx (Chapman et al., 2001) and ConText (Harkema et al.,
    2009). The scope is the mention's sentence, bounded by the nearest clause ends on either side.
    """

    def build_flags(
        span_qualifiers: Column, mention_index: Column
    ) -> dict[str, Column]:
        qualifiers = coalesce(get(span_qualifiers, mention_index), F.array())
        return {name: array_contains(qualifiers, name) for name in names}

    return MentionContext(_qualifiers_per_span(lexicon, names), build_flags)


def excluding_qualifier_context(lexicon: Lexicon) -> MentionContext:
    """Build a context that adds the three qualifiers required by :func:`is_affirmed`."""
    return qualifier_context(lexicon, EXCLUDING_QUALIFIERS)


def is_affirmed() -> Column:
    """Return whether a qualified mention is not negated, hypothetical or about a relative."""
    return ~any_of(col(qualifier) for qualifier in EXCLUDING_QUALIFIERS)


def has_affirmed_span(text: Column, spans: Column, lexicon: Lexicon) -> Column:
    """Return whether :func:`is_affirmed` holds for any span of a text, without exploding rows."""

    def any_affirmed(passage: Column) -> Column:
        span_qualifiers = _qualifiers_per_span(
            lexicon, EXCLUDING_QUALIFIERS, passage.getField
        )
        return coalesce(
            exists(span_qualifiers, lambda names: size(names) == 0), lit(True)
        )

    return is_true(
        exists(let(spans, lambda bound: sentence_passages(text, bound)), any_affirmed)
    )


def date_flag_context() -> MentionContext:
    """Add ``has_date``, a cheap check of whether :func:`nearest_date_context` would link a date."""
    return MentionContext(
        _norm_sentence().rlike(DATE_PATTERN), lambda flag, _: {"has_date": flag}
    )


def date_candidates_context() -> MentionContext:
    """Build a context that adds ``candidates``, the date expressions in the mention's sentence.

    Each is a struct of ``token_distance``, ``date_start`` and the normalised ``expression``. The
    distance is measured in tokens from one span's end to the other's start, whichever is shorter.
    """

    def build_candidates(
        token_spans: Column, mention_index: Column
    ) -> dict[str, Column]:
        span = get(token_spans["spans"], mention_index)
        candidates = transform(
            token_spans["dates"], lambda date: _date_candidate(span, date)
        )
        return {"candidates": coalesce(candidates, F.array())}

    return MentionContext(_add_token_offsets(_sentence_dates()), build_candidates)


def nearest_date_context() -> MentionContext:
    """Build a context that links each mention to its sentence's nearest date, the earlier on ties.

    Adds ``n_candidates``, ``date_start``, ``token_distance``, ``ent_date`` (completed from
    ``note_date``) and ``date_status``: ``ok``, ``none``, or ``error`` if it does not resolve.

    A sentence with a single date needs no distance comparison, so it is tokenised only
    if ``token_distance`` is selected.
    """
    dates = col("_sentence_dates")

    def find_nearest(span: Column, date_spans: Column) -> Column:
        # The nearest date starts next to the mention's end, or ends next to its start.
        neighbours = _adjacent_elements(
            date_spans,
            count_leading(date_spans, lambda date: date["first"] < span["after"]),
            count_leading(date_spans, lambda date: date["after"] <= span["first"]),
        )
        return array_min(
            transform(neighbours, lambda date: _date_candidate(span, date))
        )

    def build_link(start: Column, expression: Column, distance: Column) -> Column:
        return struct(
            size(dates).alias("n_candidates"),
            start.alias("date_start"),
            distance.alias("token_distance"),
            resolve_date(expression, col("note_date")).alias("ent_date"),
        )

    def build_columns(links: Column, index: Column) -> dict[str, Column]:
        link = get(links, index)
        return {
            "n_candidates": coalesce(link["n_candidates"], lit(0)),
            "date_start": link["date_start"],
            "token_distance": coalesce(
                link["token_distance"], get("_lone_distances", index)
            ),
            "ent_date": link["ent_date"],
            "date_status": when(link.isNull(), "none").otherwise(
                date_status(link["ent_date"])
            ),
        }

    nearest_dates = let(
        _add_token_offsets(dates),
        lambda offsets: transform(
            offsets["spans"], lambda span: find_nearest(span, offsets["dates"])
        ),
    )
    nearest_links = transform(
        nearest_dates,
        lambda d: build_link(d["date_start"], d["expression"], d["token_distance"]),
    )
    has_one_date = size(dates) == 1
    first_date = get(dates, 0)
    single_link = build_link(
        first_date["start"] + col("passage_start"),
        first_date["text"],
        lit(None).cast("int"),
    )
    links = when(
        has_one_date, array_repeat(single_link, size("passage_spans"))
    ).otherwise(nearest_links)
    steps = [
        ("_sentence_dates", _sentence_dates()),
        ("_lone_distances", when(has_one_date, nearest_dates["token_distance"])),
    ]
    return MentionContext(links, build_columns, steps)


def _norm_sentence(get_field: _FieldGetter = col) -> Column:
    """Return the normalised sentence, keeping leading whitespace so offsets match the passage."""
    return left(get_field("norm_passage"), get_field("own_length"))


def _spans(get_field: _FieldGetter = col) -> Column:
    """Return the sentence's mentions, with offsets relative to the start of the passage."""

    def shift_offsets(span: Column) -> Column:
        offset = get_field("passage_start")
        return struct(*((span[name] - offset).alias(name) for name in ("start", "end")))

    return transform(get_field("passage_spans"), shift_offsets)


def _qualifiers_per_span(
    lexicon: Lexicon, names: Sequence[str], get_field: _FieldGetter = col
) -> Column:
    """Return the qualifiers that apply to each mention, or null if no term matches the sentence."""
    terms = {
        f"{kind}:{name}": lexicon.entries.get((kind, name), ())
        for kind in ("cue_before", "cue_after", "cue_any")
        for name in names
    }

    def qualify_spans(index: Column) -> Column:
        return transform(
            _spans(get_field), lambda span: _qualifiers_in_scope(span, index)
        )

    def resolve_qualifiers(matches: Column) -> Column:
        clause_ends = F.filter(matches, lambda term: term["label"] == _CLAUSE_END)
        labels = array_remove(array_distinct(matches["label"]), _CLAUSE_END)
        index = struct(
            clause_ends["start"].alias("cut_starts"),
            sort_array(clause_ends["end"]).alias("cut_ends"),
            transform(labels, lambda label: _build_cue_index(matches, label)).alias(
                "cues"
            ),
            get_field("own_length").alias("length"),
        )
        return when(size(matches) > 0, let(index, qualify_spans))

    matches = term_occurrences(
        _norm_sentence(get_field), terms | {_CLAUSE_END: lexicon.clause_ends}
    )
    return let(matches, resolve_qualifiers)


def _build_cue_index(matches: Column, label: Column) -> Column:
    """Index a label's cues by sorted end offset, with a running maximum of their start offsets."""
    sorted_cues = sorted_by(
        F.filter(matches, lambda term: term["label"] == label), lambda term: term["end"]
    )
    return let(
        sorted_cues,
        lambda cues: struct(
            substring_index(label, ":", 1).alias("kind"),
            substring_index(label, ":", -1).alias("qualifier"),
            cues["end"].alias("ends"),
            running_totals(cues["start"], greatest).alias("latest"),
        ),
    )


def _qualifiers_in_scope(span: Column, index: Column) -> Column:
    """Return the qualifiers with a cue fully inside the span's scope, on the side it requires."""
    starts = index["cut_starts"]
    ends = index["cut_ends"]
    left_bound = get(ends, count_leading(ends, lambda end: end <= span["start"]) - 1)
    right_bound = get(starts, count_leading(starts, lambda start: start < span["end"]))
    scope_start = coalesce(left_bound, lit(0))
    scope_end = coalesce(right_bound, index["length"])

    def has_cue_in_scope(cues: Column) -> Column:
        min_start = when(cues["kind"] == "cue_after", span["end"]).otherwise(
            scope_start
        )
        max_end = when(cues["kind"] == "cue_before", span["start"]).otherwise(scope_end)
        n_ended = let(
            max_end, lambda limit: count_leading(cues["ends"], lambda end: end <= limit)
        )
        return let(n_ended, lambda n: (n > 0) & (get(cues["latest"], n) >= min_start))

    return F.filter(index["cues"], has_cue_in_scope)["qualifier"]


def _sentence_dates() -> Column:
    """Return the sentence's date expressions, with offsets relative to the start of the passage."""
    return find_matches(_norm_sentence(), DATE_PATTERN)


def _add_token_offsets(date_matches: Column) -> Column:
    """Return ``dates`` and ``spans`` with token offsets ``first`` and ``after`` (exclusive).

    A sentence without a date returns null and is not tokenised.
    """

    def align_spans(spans: Column, all_tokens: Column) -> Column:
        def add_offsets(span: Column) -> Column:
            first = count_leading(
                all_tokens, lambda token: token["end"] <= span["start"]
            )
            after = count_leading(
                all_tokens, lambda token: token["start"] < span["end"]
            )
            return span.withField("first", first).withField("after", after)

        return transform(spans, add_offsets)

    def align_if_has_dates(dates: Column) -> Column:
        def align_dates_and_mentions(all_tokens: Column) -> Column:
            mentions = align_spans(_spans(), all_tokens)
            return struct(
                align_spans(dates, all_tokens).alias("dates"), mentions.alias("spans")
            )

        return when(
            size(dates) > 0, let(tokens(col("norm_passage")), align_dates_and_mentions)
        )

    return let(date_matches, align_if_has_dates)


def _adjacent_elements(array: Column, *insertion_points: Column) -> Column:
    """Return the elements on either side of each insertion point."""
    return concat(
        *(F.slice(array, greatest(point, lit(1)), 2) for point in insertion_points)
    )


def _date_candidate(span: Column, date: Column) -> Column:
    distance = least(
        F.abs(date["first"] - span["after"]), F.abs(span["first"] - date["after"])
    )
    return struct(
        distance.alias("token_distance"),
        (date["start"] + col("passage_start")).alias("date_start"),
        date["text"].alias("expression"),
    )
