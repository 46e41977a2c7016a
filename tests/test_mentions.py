"""Example-based tests for mention extraction and screening. All notes are synthetic."""

import re
import time
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error

from cohortspark.functions.text import tokens
from cohortspark.models.external import external_extractor
from cohortspark.operators.context import (
    nearest_date_context,
    qualifier_context,
    sentence,
)
from cohortspark.operators.features import (
    FEATURES,
    build_evidence_from_notes,
    build_feature_rules,
    aggregate_note_features,
)
from cohortspark.operators.mentions import explode_mentions
from cohortspark.plans.mentions import (
    dated_mentions,
    drug_mentions,
    mention_dates,
    qualified_mentions,
)
from cohortspark.plans.screening import stay_screening_matrix
from cohortspark.sources import vocabulary
from cohortspark.sources.store import publish
from cohortspark.sources.tables import read_table
from cohortspark.study import Concept, Feature
from tests.support import make_records, collect_sorted_rows, write_tables

VOCABULARY_TABLES = {
    "drugs": [
        {"drug": name} for name in (" Vélmarta ", "velmarta LP", "nvq.22", "", None)
    ],
    "lexicon": [
        {"term": term, "term_kind": kind, "term_label": label}
        for term, kind, label in [
            ("Pas de", "cue_before", "negation"),
            ("mais", "clause_end", "clause"),
            ("J0 CART", "heading", "J0 CART"),
            ("HDM", "heading", "histoire de la maladie"),
            ("hdm", "heading", "motif"),
            (" ", "heading", "blank"),
        ]
    ],
}


def write_note_source(folder, *texts):
    notes = [
        {
            "note_id": note_id,
            "person_id": 1,
            "note_text": text,
            "note_date": date(2021, 6, 10),
        }
        for note_id, text in enumerate(texts)
    ]
    return write_tables(folder, note=notes, **VOCABULARY_TABLES)


def test_extracts_mentions_with_dates_and_negation(spark, tmp_path):
    cases = {
        "Myélome. Myélome.": [("Myélome", None, "none", False)] * 2,
        "Injection de Velmarta le 12/03/2021, contrôle le 20/03/2021.": [
            ("Injection de Velmarta", date(2021, 3, 12), "ok", False)
        ],
        "Lymphome en mars 2020.": [("Lymphome", date(2020, 3, 15), "ok", False)],
        "Aphérèse hier.": [("Aphérèse", date(2021, 6, 9), "ok", False)],
        "01/02/2021 lymphome 03/02/2021": [("lymphome", date(2021, 2, 1), "ok", False)],
        "Lymphome. Vu le 01/02/2021.": [("Lymphome", None, "none", False)],
        "Lymphome le 31/02/2021, vu hier.": [("Lymphome", None, "error", False)],
        "Pas de lymphome mais un myélome.": [
            ("lymphome", None, "none", True),
            ("myélome", None, "none", False),
        ],
        "Hospitalisé pour injection de Velmarta LP": [
            ("Hospitalisé pour injection de Velmarta LP", None, "none", False)
        ],
        "Hospitalisé\n\n\npour Velmarta": [],
        "Injection de CAR-T.": [],
        "Injection sans écart notable": [
            ("Injection sans écart ", None, "none", False)
        ],
    }
    mentions_df = dated_mentions(spark, write_note_source(tmp_path, *cases)).orderBy(
        "note_id", "start"
    )
    columns = ("note_id", "lexical_variant", "ent_date", "date_status", "negation")
    assert mentions_df.select(*columns).collect() == [
        (note_id, *mention)
        for note_id, mentions in enumerate(cases.values())
        for mention in mentions
    ]


def test_single_candidate_date_is_linked_without_tokenising(
    spark, tmp_path, monkeypatch
):
    def failing_tokens(text):
        return tokens(raise_error(text).cast("string"))

    monkeypatch.setattr("cohortspark.operators.context.tokens", failing_tokens)
    mentions_df = dated_mentions(
        spark, write_note_source(tmp_path, "Lymphome, aphérèse hier. Bridge.")
    )
    assert collect_sorted_rows(mentions_df, "label", "ent_date") == [
        ("apherese", date(2021, 6, 9)),
        ("bridge", None),
        ("cancer", date(2021, 6, 9)),
    ]


def test_date_token_distances_with_duplicate_null_and_empty_notes(spark, tmp_path):
    duplicate_note = (
        1,
        "Vu. Lymphome puis aphérèse hier. Demain, ou bridge 1/2/2021",
        None,
    )
    notes = make_records(
        "note_id note_text note_date",
        duplicate_note,
        duplicate_note,
        (2, None, None),
        (3, "", None),
    )
    mentions_df = mention_dates(
        spark, write_tables(tmp_path, note=notes, **VOCABULARY_TABLES)
    )
    columns = (
        "label",
        "n_candidates",
        "date_start",
        "token_distance",
        "ent_date",
        "date_status",
    )
    expected_per_note = [
        ("cancer", 1, 27, 2, None, "error"),
        ("apherese", 1, 27, 0, None, "error"),
        ("bridge", 2, 51, 0, date(2021, 2, 1), "ok"),
    ]
    assert collect_sorted_rows(mentions_df, *columns) == sorted(expected_per_note * 2)


def test_extraction_rules_are_configurable(spark, tmp_path):
    mentions_df = dated_mentions(
        spark,
        write_note_source(
            tmp_path, "Plan :\nCollecte\npour Zorvex. Stade IV, lymphome."
        ),
        drugs=["ZORVÉX "],
        concepts={
            "collection": Concept("collecte", 2),
            "stage": Concept(r"stade (i+|iv)\b"),
        },
        headings={"PLAN": "plan"},
    )
    assert collect_sorted_rows(
        mentions_df, "label", "lexical_variant", "ent_section"
    ) == [
        ("collection", "Collecte\npour Zorvex", "plan"),
        ("stage", "Stade IV", "plan"),
    ]


def test_external_model_spans_are_enriched_with_context(spark, tmp_path):
    def model(texts):
        return [
            [(*match.span(), "fever") for match in re.finditer("fièvre", t)]
            for t in texts
        ]

    source = write_note_source(tmp_path, "🩺 Vu. Pas de fièvre hier.", None)
    spans = external_extractor(lambda: model)(col("note_text"))
    context = [
        sentence(),
        qualifier_context(vocabulary.read_lexicon(spark, source)),
        nearest_date_context(),
    ]
    mentions_df = explode_mentions(
        read_table(spark, source, "note"), spans, context=context
    )
    assert collect_sorted_rows(
        mentions_df, "lexical_variant", "sentence", "negation", "ent_date"
    ) == [("fièvre", "Pas de fièvre hier.", True, date(2021, 6, 9))]


def test_drug_names_match_literally_and_longest_first(spark, tmp_path):
    mentions_df = drug_mentions(
        spark, write_note_source(tmp_path, "nvq-22, xNVQ.22 puis VELMARTA lp")
    )
    assert collect_sorted_rows(mentions_df, "start", "drug") == [
        (9, "nvq.22"),
        (21, "velmarta lp"),
    ]


def test_extracts_mention_after_very_long_line(spark, tmp_path):
    text = "Hospitalisation puis suivi simple. " * 20_000 + "\n\n\nPas de lymphome hier"
    mentions_df = dated_mentions(spark, write_note_source(tmp_path, text))
    (mention,) = collect_sorted_rows(mentions_df, "end", "negation", "ent_date")
    assert mention == (len(text) - len(" hier"), True, date(2021, 6, 9))


def test_extracts_all_mentions_from_large_note(spark, tmp_path):
    text = "HDM\nPas de myélome hier.\nJ0 CART:\nBridge.\n" * 5000
    mentions_df = dated_mentions(spark, write_note_source(tmp_path, text))
    assert collect_sorted_rows(
        mentions_df.groupBy("lexical_variant", "ent_section", "date_status").count()
    ) == [
        ("Bridg", "J0 CART", "none", 5000),
        ("myélome", "histoire de la maladie", "ok", 5000),
    ]


def test_sentence_with_many_mentions_and_dates_finishes_within_time_limit(
    spark, tmp_path
):
    days = [date.fromordinal(730_000 + offset) for offset in range(5000)]
    phrases = [f"lymphome {day:%d/%m/%Y} revu, " for day in days]
    source = write_note_source(
        tmp_path, "".join(["Pas de ", *phrases[:3000], "mais ", *phrases[3000:]])
    )
    start_time = time.monotonic()
    actual = collect_sorted_rows(dated_mentions(spark, source), "ent_date", "negation")
    assert actual == [(day, index < 3000) for index, day in enumerate(days)]
    assert time.monotonic() - start_time < 60


def test_mention_with_leading_newline_uses_section_of_next_line(spark, tmp_path):
    source = write_note_source(tmp_path, "HDM \n\nLAL : suivie", " LAL \n")
    mentions_df = dated_mentions(
        spark, source, headings={"HDM": "history", "LAL": "leukaemia"}
    )
    assert collect_sorted_rows(mentions_df, "lexical_variant", "ent_section") == [
        ("\nLAL ", "leukaemia"),
        (" LAL ", "leukaemia"),
    ]


def test_rerun_overwrites_export(spark, tmp_path):
    output = str(tmp_path / "output")
    qualified_mentions(
        spark, write_note_source(tmp_path / "a", "Lymphome et bridge"), output=output
    )
    qualified_mentions(
        spark, write_note_source(tmp_path / "b", "Vu. Un myélome. Fin"), output=output
    )
    stored_df = spark.read.parquet(f"{output}/qualified_mentions")
    assert collect_sorted_rows(stored_df, "lexical_variant", "sentence") == [
        ("myélome", "Un myélome.")
    ]


def test_rejects_oversized_vocabulary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_TERMS", 3)
    with pytest.raises(ValueError, match="drug list has more than 3 rows"):
        vocabulary.read_drugs(spark, write_note_source(tmp_path))


def test_features_exclude_notes_without_mention_or_stay(spark, tmp_path):
    notes = make_records(
        "note_id visit_occurrence_id note_title note_class_source_value note_text",
        (
            1,
            10,
            "CRH Hématologie",
            "CRH-J",
            "J0 CART:\nInjection de Velmarta le 31/02/2021",
        ),
        (2, 10, None, None, "HDM\nPas de lymphome"),
        (3, 10, "Hospitalisation", "LETTRE", "Rien"),
        (4, 20, "CRH", "CRH-S", "Rien"),
        (5, None, "CRH", "CRH-S", "Bridge"),
    )
    source = write_tables(tmp_path, note=notes, **VOCABULARY_TABLES)
    (stay,) = stay_screening_matrix(spark, source).collect()
    assert stay.visit_occurrence_id == 10
    assert [feature for feature in FEATURES if stay[feature]] == [
        "cancer",
        "injection",
        "crh_title",
        "crh_class",
        "inject_in_j0",
        "cancer_in_hist",
        "injection_date",
    ]


def test_saved_mentions_produce_same_features(spark, rough, tmp_path):
    publish(dated_mentions(spark, rough), str(tmp_path))
    features_df = stay_screening_matrix(spark, rough, saved_mentions=str(tmp_path))
    assert collect_sorted_rows(features_df) == collect_sorted_rows(
        stay_screening_matrix(spark, rough)
    )


def test_feature_rules_are_configurable(spark, tmp_path):
    notes_df = read_table(
        spark,
        write_note_source(tmp_path, "Bridge hier", "Bridge. Myélome hier"),
        "note",
    )
    rules = build_feature_rules(
        {
            "dated bridge": Feature("bridge", dated=True),
            "letter": Feature(title="Lettre"),
        }
    )
    features_df = aggregate_note_features(
        build_evidence_from_notes(notes_df, [], {}), rules
    )
    assert collect_sorted_rows(features_df, "note_id", *rules) == [
        (0, True, False),
        (1, False, False),
    ]
