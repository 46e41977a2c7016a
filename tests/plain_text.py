"""Pure-Python reference implementation of the text rules, used to verify the Spark expressions."""

import calendar
import re
from datetime import date, timedelta

WHITESPACE = " \t\n\x0b\f\r\xa0"
MONTHS = "janvier fevrier mars avril mai juin juillet aout septembre octobre novembre decembre"

_CHAR_FOLDING_TABLE = str.maketrans(
    "àâäçéèêëîïôöùûüÿ‘’“”\xa0\r", "aaaceeeeiioouuuy''\"\"  "
)


def normalize(text):
    return "".join("i" if char == "İ" else char.lower() for char in text).translate(
        _CHAR_FOLDING_TABLE
    )


def is_word_char(char):
    return char.isalpha() or "0" <= char <= "9"


def has_word_boundaries(text, start, end):
    return not is_word_char(text[start - 1 : start]) and not is_word_char(
        text[end : end + 1]
    )


def tokens(text):
    def classify_char(char):
        return (
            "a"
            if char.isalpha()
            else "0" if is_word_char(char) else " " if char in WHITESPACE else "!"
        )

    return [
        match.span()
        for match in re.finditer("a+|0+|!", "".join(map(classify_char, text)))
    ]


def sentences(text):
    boundaries = [
        i + 1
        for i, char in enumerate(text[:-1])
        if char == "\n" or (char in ".!?" and text[i + 1] in WHITESPACE)
    ]
    spans = []
    for start, end in zip([0, *boundaries], [*boundaries, len(text)]):
        if segment := text[start:end].lstrip(WHITESPACE):
            spans.append(
                (
                    end - len(segment),
                    end - len(segment) + len(segment.rstrip(WHITESPACE)),
                )
            )
    return spans


def find_heading_lines(norm_text, headings):
    heading_lines, start = [], 0
    for line in norm_text.split("\n"):
        if name := headings.get(line.partition(":")[0].strip(WHITESPACE)):
            heading_lines.append((start, name))
        start += len(line) + 1
    return heading_lines


def matches(norm_text, drugs):
    escaped_names = map(re.escape, sorted(drugs, key=len, reverse=True))
    product_pattern = "(" + "|".join([r"car[-\s]?t[-\s]?[c\s]", *escaped_names]) + ")"
    # The study's seven concept patterns, with the gaps between terms written as explicit regexes.
    patterns = {
        "hospitalisation": r"hospit.*(\n.*)?\n?.*" + product_pattern,
        "injection": "(inject|administr|infusion|j0).*" + product_pattern,
        "cancer": r"lymphome|ldgcb|dlbcl|lcm|mcl|myelome|leucemie|\slal\s",
        "apherese": "apherese",
        "lymphodepletion": "lymphodepletion|conditionnement|fludarabine|endoxan|cyclophosphamide",
        "bridge": "bridg",
        "bilan": "(suivi|bilan|dosage|expansion|persistance|absence|phenotypage|population"
        "|detection|recherche).*" + product_pattern,
    }
    return [
        (*match.span(), label)
        for label, pattern in patterns.items()
        for match in re.finditer(pattern, norm_text, re.ASCII)
    ]


def find_mentions(norm_text, drugs):
    mentions = []
    for start, end, label in sorted(
        matches(norm_text, drugs), key=lambda m: (m[0] - m[1], m)
    ):
        if all(end <= other[0] or other[1] <= start for other in mentions):
            mentions.append((start, end, label))
    return mentions


def find_occurrences(norm_text, terms):
    return [
        (match.start(), match.start() + len(term))
        for term in terms
        for match in re.finditer(f"(?={re.escape(term)})", norm_text)
        if has_word_boundaries(norm_text, match.start(), match.start() + len(term))
    ]


def drop_overlapping_spans(spans):
    disjoint_spans = []
    for span in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not disjoint_spans or span[0] >= disjoint_spans[-1][1]:
            disjoint_spans.append(span)
    return disjoint_spans


def anchor(norm_text, start, end):
    return end - len(norm_text[start:end].lstrip(WHITESPACE))


def qualifier_applies(cues, qualifier, sentence, start, end):
    """Return whether a qualifier cue is in scope; ``cues`` maps (kind, label) to a text's spans."""
    boundaries = cues.get(("clause_end", "clause"), [])
    clause_start = max(
        [sentence[0], *(span[1] for span in boundaries if span[1] <= start)]
    )
    clause_end = min([sentence[1], *(span[0] for span in boundaries if span[0] >= end)])
    scopes = {
        "cue_before": (clause_start, start),
        "cue_after": (end, clause_end),
        "cue_any": (clause_start, clause_end),
    }
    return any(
        scope_start <= cue[0] and cue[1] <= scope_end
        for kind, (scope_start, scope_end) in scopes.items()
        for cue in cues.get((kind, qualifier), [])
    )


def dates(norm_text, note_date):
    """Return ``(start, end, date or None)`` for every date expression."""
    year = r"(?P<y>(19|20)\d\d)"
    month = f"(?P<name>{MONTHS.replace(' ', '|')})"
    patterns = [
        rf"(?P<d>\d\d?)[/.-](?P<m>\d\d?)[/.-]{year}",
        rf"{year}-(?P<m>\d\d?)-(?P<d>\d\d?)",
        rf"(?P<d>1er|\d\d?) {month} {year}",
        rf"(?P<d>1er|\d\d?) {month}",
        f"{month} {year}",
        rf"(?P<m>\d\d?)/{year}",
        "(?P<word>hier|aujourd'hui|demain)",
        r"(?P<way>il y a|dans) (?P<n>\d{1,3}) (?P<unit>jours?|semaines?|mois|ans?)",
    ]
    return drop_overlapping_spans(
        (*match.span(1), _resolve_date(match.groupdict(), note_date))
        for pattern in patterns
        for match in re.finditer(f"(?=({pattern}))", norm_text, re.ASCII)
        if has_word_boundaries(norm_text, *match.span(1))
    )


def _resolve_date(parts, note_date):
    if "y" not in parts and note_date is None:
        return None
    if "word" in parts:
        return note_date + timedelta(
            ["hier", "aujourd'hui", "demain"].index(parts["word"]) - 1
        )
    if "way" in parts:
        offset = int(parts["n"]) * (1 if parts["way"] == "dans" else -1)
        unit = parts["unit"][0]
        if unit in "js":
            return note_date + timedelta(offset * (7 if unit == "s" else 1))
        total_months = (
            note_date.year * 12
            + note_date.month
            - 1
            + offset * (12 if unit == "a" else 1)
        )
        year = total_months // 12
        month = total_months % 12 + 1
        return date(
            year, month, min(note_date.day, calendar.monthrange(year, month)[1])
        )
    month = int(parts["m"]) if "m" in parts else MONTHS.split().index(parts["name"]) + 1
    day = int(parts.get("d", "15").removesuffix("er"))
    try:
        return date(int(parts.get("y") or note_date.year), month, day)
    except ValueError:
        return None


def token_range(token_spans, start, end):
    overlapping = [
        i for i, token in enumerate(token_spans) if token[0] < end and start < token[1]
    ]
    return overlapping[0], overlapping[-1] + 1
