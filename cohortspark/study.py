"""Definitions for the CAR-T cell study, used by jobs as overridable defaults."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

# Records timestamped after 00:00 on this date are excluded from the study.
CUTOFF = date(2024, 12, 31)

# Procedure code for the CAR-T infusion.
INFUSION_CODE = "ZCTF901"

DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class Concept:
    """A rule for matching a concept in normalised text.

    ``trigger`` is a regular expression in which ``{product}`` matches any product. If
    ``product_within_lines`` is set, a trigger matches only when a product follows within that many
    lines, including the trigger's own, and the match extends to the last such product.
    """

    trigger: str
    product_within_lines: int | None = None

    def __post_init__(self) -> None:
        if self.product_within_lines is not None and self.product_within_lines < 1:
            raise ValueError(
                "product_within_lines counts the trigger's line and starts at 1"
            )


# Generic spellings of the therapy. A product is one of these or a name from the drug list.
THERAPY_PATTERN = r"car[-\s]?t[-\s]?[c\s]"
PRODUCT_PLACEHOLDER = "{product}"

# The seven screening concepts, keyed by label.
CONCEPTS = {
    "hospitalisation": Concept("hospit", product_within_lines=3),
    "injection": Concept("inject|administr|infusion|j0", product_within_lines=1),
    "cancer": Concept(r"lymphome|ldgcb|dlbcl|lcm|mcl|myelome|leucemie|\slal\s"),
    "apherese": Concept("apherese"),
    "lymphodepletion": Concept(
        "lymphodepletion|conditionnement|fludarabine|endoxan|cyclophosphamide"
    ),
    "bridge": Concept("bridg"),
    "bilan": Concept(
        "suivi|bilan|dosage|expansion|persistance|absence|phenotypage|population|detection"
        "|recherche",
        product_within_lines=1,
    ),
}


@dataclass(frozen=True)
class Feature:
    """A boolean feature of a stay, true if any of its mentions meets all the given conditions.

    Conditions can test the mention's ``label`` and ``section``, whether its sentence contains a
    date, a regular expression against the raw note ``title``, and the exact note class.
    """

    label: str | None = None
    section: str | None = None
    dated: bool = False
    title: str | None = None
    classes: Collection[str] | None = None


Concepts = Mapping[str, Concept]
Features = Mapping[str, Feature]

# Screening features that depend on the context of a mention.
CONTEXT_FEATURES = {
    "hospit_title": Feature(title="(?i)hospit"),
    "hemato_title": Feature(title="(?i)hemato"),
    "crh_title": Feature(title="(?i)crh"),
    "crh_class": Feature(classes=("CRH-HOSPI", "CRH-HEMATO", "CRH-S", "CRH-J")),
    "hospit_in_motif": Feature("hospitalisation", "motif"),
    "hospit_in_intro": Feature("hospitalisation", "introduction"),
    "hospit_in_ccl": Feature("hospitalisation", "conclusion"),
    "inject_in_j0": Feature("injection", "J0 CART"),
    "inject_in_evol": Feature("injection", "evolution"),
    "cancer_in_hist": Feature("cancer", "histoire de la maladie"),
    "injection_date": Feature("injection", dated=True),
}


def default_features(concepts: Concepts = CONCEPTS) -> Features:
    """Return one feature per concept, followed by the study's :data:`CONTEXT_FEATURES`."""
    return {label: Feature(label) for label in sorted(concepts)} | CONTEXT_FEATURES


# A second study on the same notes: the stays in which a patient's cells were collected.
COLLECTION_CODE = "ZCTF210"
COLLECTION_CONCEPTS = {
    "collection": Concept("apherese|recueil de lymphocytes"),
    "product": Concept(PRODUCT_PLACEHOLDER),
}
COLLECTION_FEATURES = {
    "collection": Feature("collection"),
    "product": Feature("product"),
    "in_motif": Feature("collection", "motif"),
    "in_evolution": Feature("collection", "evolution"),
    "dated": Feature("collection", dated=True),
    "day_title": Feature(title="(?i)hdj|jour"),
    "day_class": Feature(classes=("CRH-J", "CR-HDJ")),
}

# ICD-10 codes (without the dot) for the cancers that the therapy treats.
CANCER_CODES = {
    "lymphome": """
        C810 C811 C819 C820 C821 C822 C823 C824 C825 C827 C829 C830 C831 C833 C835 C837 C838
        C839 C840 C841 C842 C843 C844 C845 C846 C847 C848 C849 C851 C852 C857 C859 C880 C884
    """.split(),
    "lal": ["C910", "C911", "C920"],
    "myelome": ["C900", "C901", "C902"],
}

# Outcome sheet columns holding the days to each endpoint. Ties resolve to the first one listed.
DEATH = "fail_death_dtsort"
PALLIATIVE_CARE = "fail_soin_palliatif_dtsort"
ENDPOINTS = (DEATH, PALLIATIVE_CARE)
