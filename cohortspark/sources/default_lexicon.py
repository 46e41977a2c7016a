"""Default French cues and section headings, used when a study provides no lexicon."""

# Comma-separated terms keyed by (kind, label). Matching is case- and accent-insensitive.
DEFAULT_TERMS = {
    ("cue_before", "negation"): (
        "pas de, pas d, sans, aucun, aucune, absence de, absence d, ni, jamais, n'a pas, n'est pas"
    ),
    ("cue_after", "negation"): (
        "exclu, exclue, écarté, écartée, éliminé, éliminée, annulé, annulée, refusé, refusée, "
        "récusé, récusée, non réalisé, non réalisée, non retenu, non retenue"
    ),
    ("cue_before", "hypothesis"): (
        "si, en cas de, en cas d, suspicion, risque de, risque d, éventuel, éventuelle, projet de, "
        "projet d, en vue de, en vue d, hypothèse"
    ),
    ("cue_after", "hypothesis"): "?, à discuter, à confirmer, à prévoir, à envisager",
    (
        "cue_any",
        "hypothesis",
    ): "possible, probable, peut-être, envisagé, envisagée, prévu, prévue",
    ("cue_any", "history"): (
        "antécédent, antécédents, ATCD, ancien, ancienne, autrefois, par le passé, dans l'enfance"
    ),
    ("cue_any", "family"): (
        "père, mère, frère, sœur, soeur, fils, fille, oncle, tante, cousin, cousine, parents, "
        "familial, familiale, familiaux"
    ),
    (
        "clause_end",
        "clause",
    ): "mais, cependant, toutefois, néanmoins, en revanche, par contre, ;",
    ("heading", "motif"): (
        "motif, motif d'hospitalisation, motif d'admission, motif de consultation"
    ),
    ("heading", "introduction"): "introduction, contexte, présentation",
    (
        "heading",
        "antecedents",
    ): "antécédents, ATCD, antécédents médicaux, antécédents familiaux",
    (
        "heading",
        "histoire de la maladie",
    ): "histoire de la maladie, HDM, anamnèse, rappel clinique",
    (
        "heading",
        "examen",
    ): "examen, examen clinique, examens complémentaires, biologie, imagerie",
    (
        "heading",
        "J0 CART",
    ): "J0, J0 CART, J0 CAR-T, J0 CAR T, injection des CAR-T, réinjection",
    (
        "heading",
        "evolution",
    ): "évolution, évolution dans le service, évolution clinique, suites",
    (
        "heading",
        "traitement",
    ): "traitement, traitements, traitement de sortie, ordonnance",
    ("heading", "conclusion"): "conclusion, conclusions, au total, synthèse, en résumé",
}
