"""Evaluation metrics that compare predictions with ground truth."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    count_if,
    explode,
    lit,
    struct,
    transform,
    try_divide,
)

from cohortspark.functions.statistics import cohens_kappa, retrieval_scores
from cohortspark.operators.rows import explode_structs, group_with_grand_total
from cohortspark.operators.running import (
    magnitude_bucket,
    running_sum,
    with_running_aggregates,
)


def exact_span_scores(documents: DataFrame) -> DataFrame:
    """Score each document's ``predicted`` spans against its gold ``spans`` by exact match.

    Returns one row per label, plus a micro-averaged row with a null label.
    """
    span_matches = transform(
        array_union("spans", "predicted"),
        lambda span: struct(
            span["label"].alias("label"),
            array_contains("spans", span).alias("gold"),
            array_contains("predicted", span).alias("found"),
        ),
    )
    is_gold = col("gold")
    is_predicted = col("found")
    spans = explode_structs(
        documents.select("spans", "predicted"), span_matches
    ).select("label", is_gold, is_predicted)
    counts = group_with_grand_total(spans, "label").agg(
        count_if(is_gold & is_predicted).alias("tp"),
        count_if(~is_gold).alias("fp"),
        count_if(~is_predicted).alias("fn"),
    )
    scores = retrieval_scores(col("tp"), col("fp"), col("fn"))
    return counts.drop("is_total").withColumns(scores)


def agreement_table(
    grouped: GroupedData, col_a: str, col_b: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``extra_aggs``, the 2x2 table of two boolean columns and Cohen's kappa per group."""
    rating_a, rating_b = col(col_a), col(col_b)
    cells = {
        "n_both": rating_a & rating_b,
        f"n_{col_a}_only": rating_a & ~rating_b,
        f"n_{col_b}_only": ~rating_a & rating_b,
        "n_neither": ~rating_a & ~rating_b,
    }
    counts = grouped.agg(
        *extra_aggs, *[count_if(cell).alias(name) for name, cell in cells.items()]
    )
    return counts.withColumn("kappa", cohens_kappa(*map(col, cells)))


def classification_scores(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute precision, recall, F1 and ROC AUC per ``group_col`` and overall (null group).

    ``predictions`` has a boolean ``label``, a ``probability`` and a boolean ``predicted``.
    """
    label = col("label")
    predicted = col("predicted")
    counts_by_probability = (
        predictions.withColumn(group_col, explode(array(group_col, lit(None))))
        .groupBy(group_col, "probability")
        .agg(
            count_if(label).alias("positives"),
            count_if(~label).alias("negatives"),
            count_if(label & predicted).alias("tp"),
            count_if(~label & predicted).alias("fp"),
        )
    )
    ranked = with_running_aggregates(
        counts_by_probability,
        [group_col],
        ["probability"],
        magnitude_bucket(col("probability")),
        negatives_so_far=running_sum(col("negatives")),
    )
    # Mann-Whitney U: for each positive, count the lower-scored negatives plus half of the ties.
    u_statistic = F.sum(
        col("positives") * (col("negatives_so_far") - col("negatives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    scores = retrieval_scores(F.sum("tp"), F.sum("fp"), positives - F.sum("tp"))
    return ranked.groupBy(group_col).agg(
        (positives + negatives).alias("n_stays"),
        *[score.alias(name) for name, score in scores.items()],
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )
