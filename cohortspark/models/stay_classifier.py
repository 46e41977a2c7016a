"""Logistic regression that predicts whether the therapy was given during a stay.

With k binary features there are at most 2^k feature patterns. Spark counts the labels of each
pattern in one aggregation, and those counts are sufficient statistics for the likelihood. The fit
is therefore exact after a single pass, for the full model and for every validation fold at once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    exp,
    get,
    isnotnull,
    lit,
    pmod,
    shiftleft,
    sort_array,
    when,
    xxhash64,
    zip_with,
)

from cohortspark.functions.arrays import constant
from cohortspark.models.newton import binomial_likelihood, maximise
from cohortspark.operators.features import FEATURES
from cohortspark.operators.rows import create_literal_df, quoted
from cohortspark.sources.store import publish, read_published

INTERCEPT = "intercept"
THRESHOLD = 0.5

# Maximum rows collected to the driver (distinct patterns times folds). Exceeding it is an error.
MAX_FEATURE_PATTERNS = 2_000_000


@dataclass(frozen=True)
class StayClassifier:
    """Log-odds model of a therapy stay. The intercept is infinite if training lacked a class."""

    intercept: float
    weights: dict[str, float]

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data had both classes. If not, predictions are constant."""
        return math.isfinite(self.intercept)

    def probability(self) -> Column:
        """Return the predicted probability for a row of features."""
        return _probability([self], lit(0))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``coefficient``."""
        rows = [*self.weights.items(), (INTERCEPT, self.intercept)]
        return create_literal_df(spark, rows, "term string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a table of coefficients."""
        publish(self.coefficients(spark).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StayClassifier":
        """Load a saved model."""
        weights = dict(read_published(spark, path).collect())
        return cls(weights.pop(INTERCEPT), weights)


def fit_classifier(
    stays: DataFrame, features: Sequence[str] = FEATURES, ridge: float = 1.0
) -> StayClassifier:
    """Fit on the stays with a non-null ``label``. The intercept is not penalised."""
    return _fit(_label_counts(stays, features, lit(0)), features, ridge)


def with_predictions(stays: DataFrame, probability: Column) -> DataFrame:
    """Add ``probability`` and the thresholded ``predicted`` label."""
    scored = stays.withColumn("probability", probability)
    return scored.withColumn("predicted", col("probability") >= THRESHOLD)


def aggregate_by_patient(predictions: DataFrame) -> DataFrame:
    """Aggregate stay predictions by patient. A ``recipient`` has at least one positive stay."""
    positive_stay_id = when(col("predicted"), col("visit_occurrence_id"))
    return predictions.groupBy("person_id").agg(
        count("*").alias("n_stays"),
        bool_or("in_training").alias("coded"),
        F.max("probability").alias("max_probability"),
        count_if("predicted").alias("n_recipient_stays"),
        sort_array(collect_list(positive_stay_id)).alias("recipient_stays"),
        bool_or("predicted").alias("recipient"),
    )


def cross_validate(
    stays: DataFrame,
    folds: int,
    seed: int,
    features: Sequence[str] = FEATURES,
    ridge: float = 1.0,
) -> DataFrame:
    """Add ``fold`` and out-of-fold predictions to labelled stays, with folds grouped by patient."""
    fold = pmod(xxhash64(lit(seed), "person_id"), lit(folds)).cast("int")
    labelled = stays.where(isnotnull("label")).withColumn("fold", fold)
    counts = _label_counts(labelled, features, col("fold"))
    models = [_fit(counts[counts["fold"] != k], features, ridge) for k in range(folds)]
    return with_predictions(labelled, _probability(models, col("fold")))


def _probability(models: Sequence[StayClassifier], model_index: Column) -> Column:
    """Return the probability from the model at ``model_index``. Models must share features."""
    names = sorted(models[0].weights)
    coefficients = [
        [model.intercept, *map(model.weights.get, names)] for model in models
    ]
    terms = zip_with(
        array(lit(True), *map(quoted, names)),
        get(constant(coefficients, "array<array<double>>"), model_index),
        lambda present, coefficient: present.cast("int") * coefficient,
    )
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def _label_counts(
    stays: DataFrame, features: Sequence[str], fold: Column
) -> pd.DataFrame:
    indexed_features = enumerate(map(quoted, features))
    bitmask = sum(
        shiftleft(col(name).cast("bigint"), bit) for bit, name in indexed_features
    )
    counts = (
        stays.where(isnotnull("label"))
        .groupBy(fold.alias("fold"), bitmask.alias("kind"))
        .agg(count("*").alias("n"), count_if("label").alias("positives"))
        .limit(MAX_FEATURE_PATTERNS + 1)
        .toPandas()
    )
    if len(counts) > MAX_FEATURE_PATTERNS:
        raise ValueError(
            f"The features tell more than {MAX_FEATURE_PATTERNS} kinds of stay apart; use fewer"
        )
    return counts.sort_values(["fold", "kind"])


def _fit(counts: pd.DataFrame, features: Sequence[str], ridge: float) -> StayClassifier:
    n = counts["n"].to_numpy()
    positives = counts["positives"].to_numpy()
    if not 0 < positives.sum() < n.sum():
        infinite_intercept = math.inf if positives.any() else -math.inf
        return StayClassifier(infinite_intercept, dict.fromkeys(features, 0.0))
    bits = (counts["kind"].to_numpy()[:, None] >> np.arange(len(features))) & 1
    x = np.column_stack([np.ones(len(counts)), bits])
    likelihood = binomial_likelihood(x, n, positives)
    penalties = np.array([0.0] + [ridge] * len(features))
    intercept, *weights = maximise(likelihood, penalties).coefficients.tolist()
    return StayClassifier(intercept, dict(zip(features, weights)))
