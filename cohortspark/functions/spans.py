"""Offsets of regex matches in normalised text.

Spark's regex functions return matches but not their offsets. This module wraps every match in a
marker in one pass, then splits on the marker to get alternating gaps and matches. Their
cumulative lengths give the offsets.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    exists,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cohortspark.functions.arrays import count_leading, let, running_totals, sorted_by
from cohortspark.functions.text import (
    NO_BREAK_SPACE,
    normalize,
    sentence_chunks,
    split_sentences_with_whitespace,
)

SPANS_TYPE = "array<struct<start:int,end:int,label:string>>"

# Normalisation replaces every no-break space, so normalised text never contains the marker.
MARKER = NO_BREAK_SPACE

PASSAGE_LENGTH = 1000


def labelled_span(start: Column, end: Column, label: Column) -> Column:
    """Build a ``struct<start, end, label>`` element of a span array."""
    return struct(start.alias("start"), end.alias("end"), label.alias("label"))


def empty_spans() -> Column:
    """Return an empty span array."""
    return array().cast(SPANS_TYPE)


def split_at_matches(norm_text: Column, pattern: str) -> Column:
    """Split the text into ``[gap, match, gap, ..., gap]``."""
    return split(regexp_replace(norm_text, pattern, MARKER + "$0" + MARKER), MARKER)


def extract_matched_pieces(pieces: Column) -> Column:
    """Extract the matches from ``[gap, match, ..., gap]``. Piece 2 * i precedes match i."""
    return F.filter(pieces, lambda _, i: i % 2 == 1)


def locate_matches(
    pieces: Column, measure: Callable[[Column], Column] = F.length
) -> Column:
    """Return the non-empty matches in ``pieces`` as ``array<struct<start, end, text>>``.

    ``pieces`` comes from :func:`split_at_matches` and is read many times, so bind it with
    :func:`let` first. Offsets are in the unit that ``measure`` counts, code points by default.
    Text after the last match is not measured.
    """

    def length_with_gap(match: Column, i: Column) -> Column:
        return measure(get(pieces, 2 * i)) + measure(match)

    def to_span(match: Column, end: Column) -> Column:
        start = end - measure(match)
        return struct(start.alias("start"), end.alias("end"), match.alias("text"))

    matches = extract_matched_pieces(pieces)
    match_spans = let(
        running_totals(transform(matches, length_with_gap)),
        lambda ends: transform(
            matches, lambda match, i: to_span(match, get(ends, i + 1))
        ),
    )
    non_empty = F.filter(match_spans, lambda match: match["text"] != "")
    return when(size(pieces) == 1, array()).otherwise(non_empty)


def find_matches(norm_text: Column, pattern: str) -> Column:
    """Return non-overlapping matches, left to right, as ``array<struct<start, end, text>>``."""
    return let(split_at_matches(norm_text, pattern), locate_matches)


def overlap(one: Column, other: Column) -> Column:
    """Check whether two spans share a character. Adjacent spans do not overlap."""
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def longest_first(spans: Column) -> Column:
    """Sort labelled spans by descending length, then by start, then by label."""
    return sorted_by(spans, lambda span: span["start"] - span["end"])


def resolve_overlaps(spans: Column) -> Column:
    """Greedily select non-overlapping labelled spans, longest first, and sort them by start."""
    return select_spans_greedily(spans, longest_first, overlap)


def select_spans_greedily(
    spans: Column,
    sort_by_priority: Callable[[Column], Column],
    conflicts: Callable[[Column, Column], Column],
) -> Column:
    """Greedily select non-conflicting labelled spans in priority order, and sort them by start.

    ``conflicts`` may only be true for overlapping spans, so each cluster of them is resolved
    independently. Clusters are only computed if some span starts before the previous one ends.
    """

    def append_if_no_conflict(selected: Column, span: Column) -> Column:
        has_conflict = exists(selected, lambda other: conflicts(span, other))
        return when(has_conflict, selected).otherwise(array_append(selected, span))

    def resolve_cluster(cluster: Column) -> Column:
        selected = aggregate(
            sort_by_priority(cluster), empty_spans(), append_if_no_conflict
        )
        return when(size(cluster) > 1, sort_array(selected)).otherwise(cluster)

    def resolve_all(sorted_spans: Column) -> Column:
        def starts_after_previous(span: Column, i: Column) -> Column:
            return span["start"] >= greatest(get(sorted_spans, i - 1)["end"], lit(0))

        all_disjoint = size(F.filter(sorted_spans, starts_after_previous)) == size(
            sorted_spans
        )
        resolved_spans = flatten(transform(_clusters(sorted_spans), resolve_cluster))
        return when(all_disjoint, sorted_spans).otherwise(resolved_spans)

    return let(sort_array(spans), resolve_all)


def _clusters(sorted_spans: Column) -> Column:
    """Group spans sorted by start, beginning a new cluster once all previous spans have ended."""

    def index_if_cluster_start(max_end: Column, i: Column) -> Column:
        return when(get(sorted_spans, i)["start"] >= max_end, i)

    def build_clusters(start_indices: Column) -> Column:
        def slice_cluster(start_index: Column, i: Column) -> Column:
            end_index = coalesce(get(start_indices, i + 1), size(sorted_spans))
            return F.slice(sorted_spans, start_index + 1, end_index - start_index)

        return transform(start_indices, slice_cluster)

    running_max_ends = running_totals(sorted_spans["end"], greatest)
    return let(
        array_compact(transform(running_max_ends, index_if_cluster_start)),
        build_clusters,
    )


def flag_retained_spans(spans: Column) -> Column:
    """Add a ``survives`` flag to each labelled span, true if :func:`resolve_overlaps` keeps it."""

    def add_flags(all_spans: Column, retained: Column) -> Column:
        def is_retained(span: Column) -> Column:
            return get(
                retained, count_leading(retained, lambda other: other < span)
            ).eqNullSafe(span)

        return transform(
            all_spans, lambda span: span.withField("survives", is_retained(span))
        )

    return let(
        spans,
        lambda all_spans: let(
            resolve_overlaps(all_spans), lambda retained: add_flags(all_spans, retained)
        ),
    )


def passages(text: Column, norm_text: Column, spans: Column) -> Column:
    """Group spans into passages of whole sentences, with the schema of :func:`sentence_passages`.

    Spark scans a string from the start to reach an offset, so extracting each span from a long
    text would be quadratic. A short text, or one with few spans, is returned as a single passage.
    """
    single_passage = array(_passage(lit(0), text, norm_text, F.length(text), spans))
    should_split = (size(spans) > 8) & (octet_length(text) > 4 * PASSAGE_LENGTH)
    return when(
        should_split, _build_passages(sentence_chunks(text, PASSAGE_LENGTH), spans)
    ).otherwise(single_passage)


def sentence_passages(text: Column, spans: Column) -> Column:
    """Return one struct per sentence in which a span starts, or null if there are no spans.

    ``passage_spans`` holds those spans in order. ``passage`` and ``norm_passage`` run from
    ``passage_start`` to the end of the last sentence that the spans extend into. The first
    ``own_length`` characters are the sentence itself and its leading whitespace.
    """
    return when(
        size(spans) > 0, _build_passages(split_sentences_with_whitespace(text), spans)
    )


def _passage(
    start: Column,
    text: Column,
    norm_text: Column,
    length: Column,
    passage_spans: Column,
) -> Column:
    return struct(
        start.alias("passage_start"),
        text.alias("passage"),
        norm_text.alias("norm_passage"),
        length.alias("own_length"),
        passage_spans.alias("passage_spans"),
    )


def _build_passages(pieces: Column, spans: Column) -> Column:
    """Build a passage for each of a text's consecutive chunks in which a span starts."""

    def passages_from_chunks(
        chunks: Column, starts: Column, sorted_spans: Column
    ) -> Column:
        def chunk_index_at(offset: Column) -> Column:
            return count_leading(starts, lambda start: start <= offset) - 1

        def count_starts_before(offset: Column) -> Column:
            return count_leading(sorted_spans, lambda span: span["start"] < offset)

        def build_covering_passage(chunk_spans: Column, i: Column) -> Column:
            start = get(starts, i)
            end = get(starts, i + 1)
            max_end = array_max(chunk_spans["end"])
            last_index = let(max_end - 1, chunk_index_at)
            joined_text = array_join(
                F.slice(chunks, i + 1, greatest(last_index, i) - i + 1), ""
            )
            passage_text = coalesce(when(max_end <= end, get(chunks, i)), joined_text)
            return let(
                passage_text,
                lambda text: _passage(
                    start, text, normalize(text), end - start, chunk_spans
                ),
            )

        def passage_for_chunk(i: Column) -> Column:
            chunk_spans = let(
                count_starts_before(get(starts, i)),
                lambda n: F.slice(
                    sorted_spans, n + 1, count_starts_before(get(starts, i + 1)) - n
                ),
            )
            return let(chunk_spans, lambda bound: build_covering_passage(bound, i))

        return transform(
            array_distinct(transform(sorted_spans["start"], chunk_index_at)),
            passage_for_chunk,
        )

    def build_with_offsets(chunks: Column) -> Column:
        starts = running_totals(transform(chunks, lambda chunk: F.length(chunk)))
        bindings = struct(starts.alias("starts"), sort_array(spans).alias("ordered"))
        return let(
            bindings,
            lambda bound: passages_from_chunks(
                chunks, bound["starts"], bound["ordered"]
            ),
        )

    return let(pieces, build_with_offsets)
