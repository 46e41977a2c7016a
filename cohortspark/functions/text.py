"""Normalisation, tokenisation, sentence splitting and token windows for text columns.

All offsets are 0-based, half-open and counted in code points of the original text.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from cohortspark.functions.arrays import let, running_totals

NO_BREAK_SPACE = "\xa0"
WHITE_SPACE = " \t\n\x0b\f\r" + NO_BREAK_SPACE

# Characters replaced before lowercasing, keyed by their replacement. Lowercasing alone would turn
# the dotted capital I into two code points, and would map a capital sigma depending on context.
_FOLDING_MAP = {
    "a": "àâäÀÂÄ",
    "c": "çÇ",
    "e": "éèêëÉÈÊË",
    "i": "îïÎÏİ",
    "o": "ôöÔÖ",
    "u": "ùûüÙÛÜ",
    "y": "ÿŸ",
    "σ": "Σ",
    "'": "‘’",
    '"': "“”",
    " ": "\r" + NO_BREAK_SPACE,
}
_TRANSLATE_FROM = "".join(_FOLDING_MAP.values())
_TRANSLATE_TO = "".join(
    replacement * len(variants) for replacement, variants in _FOLDING_MAP.items()
)
_FIRST_NON_ASCII = "\x80"

# Java checks a class of explicit characters in one lookup, but a class containing \s part by part.
_SPACES = r" \t\n\x0b\f\r\xa0"
_SPACE = f"[{_SPACES}]"
_TOKEN = rf"(?:\p{{L}}++|[0-9]++|[^{_SPACES}])"
_SENTENCE = rf"(?!\z)(?:[^.!?\n]++|[.!?](?!{_SPACE}))*+[.!?]?"

# Java matches repeated groups recursively, so cap the tokens per match to avoid a stack overflow.
_MAX_TOKENS_PER_MATCH = 64


def normalize(text: Column) -> Column:
    """Lowercase the text and fold French accents and curly quotes.

    Code points are mapped one to one, so offsets in the result are valid for the original text.
    Spark's ``translate`` does a map lookup per character and ``lower`` is only fast on pure ASCII,
    so ASCII runs are processed separately. Only carriage returns need replacing in those runs.
    """

    def normalize_run(run: Column) -> Column:
        translated = translate(run, _TRANSLATE_FROM, _TRANSLATE_TO)
        return lower(when(run < _FIRST_NON_ASCII, run).otherwise(translated))

    runs = _contiguous_matches(
        replace(text, lit("\r"), lit(" ")), r"(?:\p{ASCII}+|\P{ASCII}+)"
    )
    return array_join(transform(runs, normalize_run), "")


def normalize_term(term: str) -> str:
    """Normalise a vocabulary term like :func:`normalize` and strip surrounding whitespace."""
    return (
        term.translate(str.maketrans(_TRANSLATE_FROM, _TRANSLATE_TO))
        .lower()
        .strip(WHITE_SPACE)
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return trim(text, lit(WHITE_SPACE))


def strip_left(text: Column) -> Column:
    """Remove leading whitespace."""
    return ltrim(text, lit(WHITE_SPACE))


def text_between(text: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)``."""
    return substr(text, start + 1, end - start)


def token_count(text: Column) -> Column:
    """Count tokens: runs of letters, runs of digits and single other non-whitespace characters."""
    return regexp_count(text, lit(_TOKEN))


def tokenize_with_whitespace(text: Column) -> Column:
    """Split into tokens that keep their leading whitespace, so cumulative lengths give offsets."""
    return _contiguous_matches(text, _SPACE + "*+" + _TOKEN)


def tokens(text: Column) -> Column:
    """Return the tokens as ``array<struct<start, end, text>>``."""
    return _matches_with_offsets(text, _TOKEN)


def sentences(text: Column) -> Column:
    """Return the trimmed sentences as ``array<struct<start, end, text>>``.

    A sentence ends at a newline, or after ``.``, ``!`` or ``?`` followed by whitespace.
    """

    def trim_sentence(sentence: Column) -> Column:
        content = rtrim(sentence["text"], lit(WHITE_SPACE))
        end = sentence["start"] + length(content)
        return struct(
            sentence["start"].alias("start"), end.alias("end"), content.alias("text")
        )

    return transform(_matches_with_offsets(text, _SENTENCE), trim_sentence)


def sentence_chunks(text: Column, min_length: int) -> Column:
    """Split into consecutive chunks that end at the first sentence end after ``min_length``."""
    return _contiguous_matches(
        text, rf"(?s).{{1,{min_length}}}+.*?(?:\n|[.!?]{_SPACE}|\z)"
    )


def split_sentences_with_whitespace(text: Column) -> Column:
    """Split into sentences that keep their leading whitespace, so they concatenate to the text."""
    inline_whitespace = r"[ \t\x0b\f\r\xa0]++(?!\n)"
    # Match many words per iteration, because entering a repeated group is slow.
    words = rf"[^.!?\n]*[^{_SPACES}.!?]"
    return _contiguous_matches(
        text, f"{_SPACE}*+(?:{words}|{inline_whitespace}|[.!?](?!{_SPACE}))*+[.!?]?"
    )


def token_windows(text: Column, size: int, stride: int) -> Column:
    """Return sliding windows of ``size`` tokens, ``stride`` apart, that cover every token.

    The result is ``array<struct<first_token, n_tokens, start, end, text>>``. The text is split into
    chunks whose token count divides both parameters, so individual tokens are never materialised.
    """
    if not 0 < stride <= size:
        raise ValueError(
            f"The stride must be from 1 to the window size {size}, not {stride}"
        )
    gcd = math.gcd(size, stride)
    chunk_size = max(n for n in range(1, _MAX_TOKENS_PER_MATCH + 1) if gcd % n == 0)
    chunks_per_window = size // chunk_size
    chunks_per_stride = stride // chunk_size

    def build_windows(chunks: Column, offsets: Column) -> Column:
        n_chunks = F.size(chunks)

        def build_window(start_index: Column) -> Column:
            end_index = least(start_index + chunks_per_window, n_chunks)
            n_tokens = (end_index - start_index - 1) * chunk_size + token_count(
                element_at(chunks, end_index)
            )
            return let(
                strip_left(
                    array_join(F.slice(chunks, start_index + 1, chunks_per_window), "")
                ),
                lambda content: struct(
                    (start_index * chunk_size).alias("first_token"),
                    n_tokens.alias("n_tokens"),
                    (get(offsets, end_index) - length(content)).alias("start"),
                    get(offsets, end_index).alias("end"),
                    content.alias("text"),
                ),
            )

        max_start_index = greatest(
            n_chunks - (chunks_per_window - chunks_per_stride + 1), lit(0)
        )
        start_indices = sequence(lit(0), max_start_index, lit(chunks_per_stride))
        return transform(
            F.filter(start_indices, lambda start_index: start_index < n_chunks),
            build_window,
        )

    return let(
        _contiguous_matches(text, f"(?:{_SPACE}*+{_TOKEN}){{1,{chunk_size}}}"),
        lambda chunks: let(
            _offsets(chunks), lambda offsets: build_windows(chunks, offsets)
        ),
    )


def _contiguous_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract consecutive matches from the start of the text, stopping at the first gap."""
    return regexp_extract_all(text, lit(r"\G" + pattern), group)


def _offsets(chunks: Column) -> Column:
    return running_totals(transform(chunks, lambda chunk: length(chunk)))


def _matches_with_offsets(text: Column, unit: str) -> Column:
    """Return matches of ``unit`` with their offsets. Only whitespace may separate the matches."""

    def to_span(content: Column, end: Column) -> Column:
        start = end - length(content)
        return struct(start.alias("start"), end.alias("end"), content.alias("text"))

    pattern = f"{_SPACE}*+({unit})"
    ends = F.slice(_offsets(_contiguous_matches(text, pattern)), 2, octet_length(text))
    return zip_with(_contiguous_matches(text, pattern, 1), ends, to_span)
