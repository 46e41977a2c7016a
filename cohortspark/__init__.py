"""Clinical cohort studies on Spark: from notes, claims and lab results to survival tables."""

__version__ = "0.1.0"
