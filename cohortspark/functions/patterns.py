"""Java regular expressions built from literal terms."""

import itertools
import os
import re
from collections.abc import Iterable

# The mathematical alpha is already a letter. It is listed explicitly because Java lookbehind only
# steps by whole code points if the pattern contains a supplementary (non-BMP) character.
WORD_CHARACTER = "[\\p{L}0-9\U0001d6fc]"
NON_WORD_CHARACTER = r"[^\p{L}0-9]"
NEVER_MATCH = "(?!)"

_LOOKAHEAD_LENGTH = 4

# A word list is an alternation of literal words, each with an optional \s on either side.
_WORD = r"(?:\\s)?\w+(?:\\s)?"
_WORD_LIST = re.compile(rf"{_WORD}(?:\|{_WORD})*")


def build_terms_pattern(terms: Iterable[str]) -> str:
    """Build a regex matching the longest of the literal ``terms``, or nothing if there are none.

    Common prefixes are factored into a trie, so the cost per character of text depends on the
    size of the alphabet rather than the number of terms.
    """
    sorted_terms = sorted(set(terms) - {""})
    if not sorted_terms:
        return NEVER_MATCH
    return _prefix_lookahead(
        [list(map(re.escape, term)) for term in sorted_terms]
    ) + _build_trie_pattern(sorted_terms)


def with_word_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that a match cannot be preceded or followed by a letter or digit."""
    # The first lookbehind is implied by the second, but rejects most positions far more cheaply.
    return f"(?<![a-z])(?<!{WORD_CHARACTER})(?:{pattern})(?!{WORD_CHARACTER})"


def required_words(pattern: str) -> list[str]:
    """Return a word list's words, one of which is in every match; empty for other patterns."""
    if not _WORD_LIST.fullmatch(pattern):
        return []
    return pattern.replace(r"\s", "").split("|")


def prefilter_lookahead(pattern: str) -> str:
    """Build a lookahead that succeeds wherever a word list can match; empty for other patterns."""
    if not _WORD_LIST.fullmatch(pattern):
        return ""
    lookahead = _prefix_lookahead(
        [re.findall(r"\\s|.", word) for word in pattern.split("|")]
    )
    return lookahead.replace(r"\s", r" \t\n\x0b\f\r")


def _prefix_lookahead(words: list[list[str]]) -> str:
    """Build a lookahead that checks the leading characters of all words at once.

    Java tries the branches of an alternation one by one at every position. The lookahead rejects
    nearly all positions before that happens.
    """
    chars_by_position = itertools.islice(zip(*words), _LOOKAHEAD_LENGTH)
    char_classes = "".join(
        f"[{''.join(sorted(set(chars)))}]" for chars in chars_by_position
    )
    return f"(?={char_classes})"


def _build_trie_pattern(sorted_terms: list[str]) -> str:
    branches = []
    for _, group in itertools.groupby(
        filter(None, sorted_terms), key=lambda term: term[0]
    ):
        terms = list(group)
        prefix = os.path.commonprefix(terms)
        suffix_pattern = (
            _build_trie_pattern([term[len(prefix) :] for term in terms])
            if len(terms) > 1
            else ""
        )
        branches.append(re.escape(prefix) + suffix_pattern)
    quantifier = "?" if sorted_terms[0] == "" else ""
    return f"(?:{'|'.join(branches)}){quantifier}"
