"""Verify text operators against a pure-Python reference implementation on adversarial input."""

import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, translate, when

from cohortspark.functions import text as text_functions
from cohortspark.functions.concepts import section_spans
from cohortspark.operators.context import (
    QUALIFIERS,
    date_flag_context,
    nearest_date_context,
    qualifier_context,
    sentence,
)
from cohortspark.operators.mentions import (
    find_all_matches,
    find_concepts,
    find_dates,
    find_terms,
    filter_notes_with_mentions,
    with_norm_text,
)
from cohortspark.operators.rows import create_literal_df, explode_structs
from cohortspark.sources.vocabulary import Lexicon
from tests import plain_text
from tests.support import assert_rows_equal, collect_sorted_rows

# All texts, drug names and cues in this file are synthetic test data.
DRUGS = ["velmarta", "velmarta lp", "nvq.22", "qx (auto)+", "cartex"]
LEXICON = Lexicon.of(
    (term, kind, label)
    for (kind, label), terms in {
        ("clause_end", "clause"): "mais|par|mis a part que|a part|;",
        ("cue_before", "negation"): "pas de|pas d|ni",
        ("cue_after", "negation"): "exclu|que exclu",
        ("cue_before", "hypothesis"): "si|que",
        ("cue_after", "hypothesis"): "?",
        ("cue_any", "history"): "atcd|hier",
        ("cue_any", "family"): "mere|sœur",
        ("heading", "motif"): "motif|dr. x",
        ("heading", "J0 CART"): "j0 cart|a:b",
        ("concept", "fever"): "fievre|fievre forte|forte fievre",
        ("concept", "severity"): "forte|fievre forte fievre|+|𝛼",
    }.items()
    for term in terms.split("|")
)
NOTE_TOKENS = """
Hospitalisation|injection|J0|Suivi|absence|CAR-T|car t|CART|cells|écart|Velmarta|LP|nvq.22
|nvqx22|QX (auto)+|cartex|lymphome|LAL|lcm|mcl|Myélome|aphérèse|bridge|endoxan|mais|par|;|?|ni|si
|mis à part que|Pas de|pas d’|exclu|ATCD|mère|SŒUR|fièvre|forte|Motif|J0 CART|Dr. X|a:b|hier|demain
|aujourd’hui|12/03/2021|31.02.2021|1-2-1999|2021-3-5|1er mars|29 février|août 2020|13/2021|2100|7
|il y a 3 jours|dans 1 mois|il y a 12 ans|dans 2 semaines|İ|𝛼|🩺|é|ΟΔΟΣ|38.5|٣| |$1\\"""
SEPARATORS = [" "] * 12 + [
    "",
    "",
    "\n",
    "\n",
    "\r\n",
    "\n\n",
    ". ",
    ".",
    "! ",
    " : ",
    "\xa0",
    "\t",
    "-",
]


def generate_synthetic_notes():
    rng = random.Random(1)
    words = NOTE_TOKENS.replace("\n", "").split("|")

    def generate_text(n_words, separators=SEPARATORS):
        return "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(n_words)
        )

    texts = [
        generate_text(rng.randint(1, 25)) + rng.choice(SEPARATORS) for _ in range(1500)
    ]
    texts += [
        "",
        " \n\xa0",
        generate_text(1500),
        generate_text(900, [sep for sep in SEPARATORS if sep != " "]),
    ]
    texts.append("Pas de LAL le 1er mars. lal mère, 2021-3-5 endoxan exclu? " * 150)
    note_dates = [date(2020, 1, 31), date(2021, 6, 10), None]
    return [
        (note_id, text, note_dates[note_id % 3]) for note_id, text in enumerate(texts)
    ]


NOTES = generate_synthetic_notes()


@pytest.fixture(scope="module")
def notes(spark):
    rows = [*NOTES, (-1, None, None)]
    return create_literal_df(
        spark, rows, "note_id int, note_text string, note_date date"
    ).repartition(4)


def test_normalize_preserves_length_and_is_idempotent(notes):
    normalized_df = with_norm_text(notes.dropna(subset="note_text"))
    renormalized_df = normalized_df.select(
        "note_text", "norm_text", text_functions.normalize(col("norm_text"))
    )
    for text, norm_text, renormalized_text in renormalized_df.collect():
        assert norm_text == renormalized_text == plain_text.normalize(text)
        assert len(norm_text) == len(text)


def test_normalize_term_matches_normalize_for_assigned_characters(spark):
    assigned_chars = (
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    )
    text = "".join(assigned_chars)
    df = create_literal_df(spark, [(text,)], "text string")
    (norm_text,) = df.select(text_functions.normalize(col("text"))).first()
    assert norm_text == text_functions.normalize_term(text)
    assert len(norm_text) == len(text)


def test_normalize_translates_only_non_ascii_characters(spark, monkeypatch):
    original_translate = translate

    def guarded_translate(text, *args):
        ascii_guard = when(text.rlike("[a-z]"), raise_error(text))
        return ascii_guard.otherwise(original_translate(text, *args))

    monkeypatch.setattr(F, "translate", guarded_translate)
    df = create_literal_df(spark, [("Fièvre À\xa0L’entrée\r\n",)], "text string")
    (norm_text,) = df.select(text_functions.normalize(col("text"))).first()
    assert norm_text == "fievre a l'entree \n"


def test_normalize_handles_null_empty_and_invalid_utf8(spark):
    # The invalid UTF-8 is synthetic test data.
    cases = {
        None: None,
        b"": "",
        b"\r\0": " \0",
        b"A\xffB\xc3\r\xc3\x89": "a\ufffdb\ufffd e",
    }
    df = create_literal_df(spark, zip(cases), "text binary")
    actual = df.select(text_functions.normalize(col("text").cast("string"))).collect()
    assert actual == list(zip(cases.values()))


def test_whitespace_before_newline_belongs_to_next_sentence(spark):
    df = create_literal_df(spark, [("a b \t\n c 1.5 . d 🩺 \r\ne  ",)], "text string")
    (actual,) = df.select(
        text_functions.split_sentences_with_whitespace(col("text"))
    ).first()
    assert actual == ["a b", " \t\n c 1.5 .", " d 🩺", " \r\ne  ", ""]


@pytest.mark.parametrize("unit", ["tokens", "sentences"])
def test_segmentation(notes, unit):
    result_df = explode_structs(
        notes, getattr(text_functions, unit)(col("note_text")), "index"
    )
    expected = [
        (note_id, index, start, end, text[start:end])
        for note_id, text, _ in NOTES
        for index, (start, end) in enumerate(getattr(plain_text, unit)(text))
    ]
    assert_rows_equal(
        collect_sorted_rows(result_df, "note_id", "index", "start", "end", "text"),
        expected,
    )


@pytest.mark.parametrize(
    ("size", "stride"), [(128, 96), (5, 3), (6, 4), (4, 4), (1000, 1000)]
)
def test_token_windows(notes, size, stride):
    result_df = explode_structs(
        notes, text_functions.token_windows(col("note_text"), size, stride)
    )
    expected = []
    for note_id, text, _ in NOTES:
        tokens = plain_text.tokens(text)
        for offset in range(0, len(tokens), stride):
            window = tokens[offset : offset + size]
            start, end = window[0][0], window[-1][1]
            expected.append((note_id, offset, len(window), start, end, text[start:end]))
            if offset + size >= len(tokens):
                break
    assert_rows_equal(
        collect_sorted_rows(result_df.drop("note_text", "note_date")), expected
    )


def test_section_spans(notes):
    result_df = explode_structs(
        with_norm_text(notes), section_spans(col("norm_text"), LEXICON.headings)
    )
    expected = []
    for note_id, text, _ in NOTES:
        headings = plain_text.find_heading_lines(
            plain_text.normalize(text), LEXICON.headings
        )
        ends = [start for start, _ in headings[1:]] + [len(text)]
        expected += [(note_id, *heading, end) for heading, end in zip(headings, ends)]
    assert_rows_equal(
        collect_sorted_rows(result_df, "note_id", "start", "label", "end"), expected
    )


def test_find_dates(notes):
    expected = [
        (note_id, *match)
        for note_id, text, note_date in NOTES
        for match in plain_text.dates(plain_text.normalize(text), note_date)
    ]
    actual = collect_sorted_rows(
        find_dates(notes), "note_id", "start", "end", "resolved_date"
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("drugs", [DRUGS, []])
def test_find_all_matches_flags_overlap_resolution(notes, drugs):
    expected = []
    for note_id, text, _ in NOTES:
        norm_text = plain_text.normalize(text)
        mentions = plain_text.find_mentions(norm_text, drugs)
        expected += [
            (note_id, *match, text[match[0] : match[1]], match in mentions)
            for match in plain_text.matches(norm_text, drugs)
        ]
    columns = ("note_id", "start", "end", "label", "lexical_variant", "survives")
    assert_rows_equal(
        collect_sorted_rows(find_all_matches(notes, drugs), *columns), expected
    )


def test_label_selection_matches_post_filtering(notes):
    labels = ["injection", "apherese"]
    columns = ("note_id", "start", "end", "label")
    filtered_df = find_concepts(notes, DRUGS).filter(col("label").isin(labels))
    selected_df = find_concepts(notes, DRUGS, only=labels)
    assert collect_sorted_rows(selected_df, *columns) == collect_sorted_rows(
        filtered_df, *columns
    )


def test_filter_notes_with_mentions(notes):
    norm_texts = {note_id: plain_text.normalize(text) for note_id, text, _ in NOTES}
    expected = [
        (note_id,)
        for note_id, norm_text in norm_texts.items()
        if plain_text.find_mentions(norm_text, DRUGS)
    ]
    assert (
        collect_sorted_rows(filter_notes_with_mentions(notes, DRUGS), "note_id")
        == expected
    )


def test_find_dictionary_terms(notes):
    expected = [
        (note_id, label, *span)
        for note_id, text, _ in NOTES
        for label, terms in LEXICON.concepts.items()
        for span in plain_text.drop_overlapping_spans(
            plain_text.find_occurrences(plain_text.normalize(text), terms)
        )
    ]
    result_df = find_terms(notes, LEXICON.concepts)
    assert_rows_equal(
        collect_sorted_rows(result_df, "note_id", "label", "start", "end"), expected
    )


def expected_context(text, note_date):
    norm_text = plain_text.normalize(text)
    tokens = plain_text.tokens(text)
    sentences = plain_text.sentences(text)
    dates = plain_text.dates(norm_text, note_date)
    headings = plain_text.find_heading_lines(norm_text, LEXICON.headings)
    cues = {
        key: plain_text.find_occurrences(norm_text, terms)
        for key, terms in LEXICON.entries.items()
    }
    for index, (start, end, _) in enumerate(
        sorted(plain_text.find_mentions(norm_text, DRUGS))
    ):
        anchor = plain_text.anchor(norm_text, start, end)
        (sentence_span,) = (span for span in sentences if span[0] <= anchor < span[1])
        token_start, token_end = plain_text.token_range(tokens, start, end)
        candidates = []
        for date_start, date_end, resolved_date in dates:
            if sentence_span[0] <= date_start < sentence_span[1]:
                date_token_start, date_token_end = plain_text.token_range(
                    tokens, date_start, date_end
                )
                distance = min(
                    abs(date_token_start - token_end), abs(token_start - date_token_end)
                )
                candidates.append(
                    (
                        distance,
                        date_start,
                        resolved_date,
                        "ok" if resolved_date else "error",
                    )
                )
        yield (
            start,
            index == 0,
            text[sentence_span[0] : sentence_span[1]],
            max(
                (heading for heading in headings if heading[0] <= anchor),
                default=(0, None),
            )[1],
            *(
                plain_text.qualifier_applies(cues, name, sentence_span, start, end)
                for name in QUALIFIERS
            ),
            bool(candidates),
            len(candidates),
            *min(candidates, default=(None, None, None, "none")),
        )


def test_mention_context(notes):
    context = [
        sentence(),
        qualifier_context(LEXICON),
        date_flag_context(),
        nearest_date_context(),
    ]
    result_df = find_concepts(
        notes, DRUGS, headings=LEXICON.headings, context=context
    ).select(
        *("note_id", "start", "first_of_note", "sentence", "ent_section", *QUALIFIERS),
        *(
            "has_date",
            "n_candidates",
            "token_distance",
            "date_start",
            "ent_date",
            "date_status",
        ),
    )
    expected = [
        (note_id, *row)
        for note_id, text, note_date in NOTES
        for row in expected_context(text, note_date)
    ]
    assert_rows_equal(collect_sorted_rows(result_df), expected)
    assert all(len(set(column)) > 1 for column in zip(*expected))
