"""Jobs that cluster recipients into profiles using measures from their infusion stay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    get,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
)

from cohortspark.functions.scalars import DateLike
from cohortspark.models.kmeans import fit_centres, nearest_centre
from cohortspark.models.profiles import ProfileModel, Scaling, materialize_points
from cohortspark.operators.comparison import association_table
from cohortspark.operators.followup import with_last_contact
from cohortspark.operators.joins import Lookup
from cohortspark.operators.labs import LAB_EXTREMES, compute_stay_extremes
from cohortspark.operators.quantiles import exact_quantiles
from cohortspark.operators.recipients import survival_after_infusion, with_stay_details
from cohortspark.operators.survival import kaplan_meier, survival_at
from cohortspark.plans.inputs import (
    read_contact_tables,
    read_recipients,
    read_lab_results,
)
from cohortspark.scratch import materialize, resolve_output_dir
from cohortspark.sources.store import publish
from cohortspark.sources.tables import Source
from cohortspark.study import CUTOFF, INFUSION_CODE

MEASURES = (*LAB_EXTREMES, "stay_days")


def phenotype_clusters(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 4,
    seed: int = 0,
    output: str | None = None,
    saved_model: str | None = None,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Cluster recipients into ``k`` profiles by the lab extremes and length of their infusion stay.

    The scaling parameters and cluster centres are saved to ``<output>/profile_model``. Pass that
    directory as ``saved_model`` to assign new recipients to the same profiles.
    """
    recipients = _read_recipients_with_measures(spark, source, infusion_code, cutoff)
    model = _load_or_fit_profile_model(recipients, k, seed, output, saved_model)
    return model.assign(recipients).select("person_id", *MEASURES, "cluster")


def phenotype_cluster_count(
    spark: SparkSession,
    source: Source,
    *,
    candidates: Sequence[int] = (2, 3, 4, 5, 6, 7, 8),
    seed: int = 0,
    output: str | None = None,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Compare candidate cluster counts by Calinski-Harabasz score and flag the best one.

    Cluster assignments for each candidate are published as ``<output>/profile_candidates``.
    """
    recipients = _read_recipients_with_measures(spark, source, infusion_code, cutoff)
    points = materialize_points(recipients, Scaling.fit(recipients, MEASURES))
    n_distinct, total_ss = points.agg(
        count_distinct("point"), _sum_of_squares()
    ).first()
    centres_by_k = fit_centres(points, [k for k in candidates if k < n_distinct], seed)
    assignments = [
        struct(lit(k), nearest_centre(centres)) for k, centres in centres_by_k.items()
    ]
    assignment_array = array(*assignments).cast("array<struct<k:int,cluster:int>>")
    path = resolve_output_dir(spark, output, "profile_candidates")

    k, within_ss = col("k"), col("within_ss")
    score = try_divide(
        (col("total_ss") - within_ss) / (k - 1), within_ss / (col("n_patients") - k)
    )
    # An unpartitioned window is safe here: it ranks only one row per candidate.
    rank_window = Window.orderBy(desc_nulls_first("score"), "k")
    return (
        publish(points.select("*", inline(assignment_array)), path)
        .groupBy("k", "cluster")
        .agg(count("*").alias("n"), _sum_of_squares().alias("squares"))
        .groupBy("k")
        .agg(
            F.sum("n").alias("n_patients"),
            lit(total_ss).cast("double").alias("total_ss"),
            F.sum("squares").alias("within_ss"),
            F.min("n").alias("smallest_cluster"),
        )
        .withColumn("score", score)
        .withColumn("chosen", row_number().over(rank_window) == 1)
    )


def phenotype_survival(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 4,
    seed: int = 0,
    output: str | None = None,
    saved_model: str | None = None,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Summarize each cluster: size, median of each measure, deaths and one-year survival."""
    recipients = _read_recipients_with_measures(spark, source, infusion_code, cutoff)
    clustered = _load_or_fit_profile_model(
        recipients, k, seed, output, saved_model
    ).assign(recipients)
    measure_values = clustered.unpivot("cluster", list(MEASURES), "measure", "value")
    medians = (
        exact_quantiles(
            measure_values, ["cluster", "measure"], "value", {"median": 0.5}
        )
        .groupBy("cluster")
        .agg(*[_median_of(measure) for measure in MEASURES])
    )
    contacts = with_last_contact(*read_contact_tables(spark, source), cutoff)
    outcomes = (
        kaplan_meier(survival_after_infusion(clustered, contacts), "cluster")
        .groupBy("cluster")
        .agg(
            F.max("n_at_risk").alias("n_subjects"),
            F.sum("n_events").alias("n_deaths"),
            survival_at(365).alias("survival_1y"),
        )
    )
    return (
        clustered.groupBy("cluster")
        .agg(count("*").alias("n_patients"))
        .join(medians, "cluster", "left")
        .join(outcomes, "cluster", "left")
        .fillna(0, ["n_subjects", "n_deaths"])
    )


def phenotype_site_association(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 4,
    seed: int = 0,
    output: str | None = None,
    saved_model: str | None = None,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Test for hospital-cluster association and report over- and under-represented clusters."""
    recipients = _read_recipients_with_measures(spark, source, infusion_code, cutoff)
    clustered = _load_or_fit_profile_model(
        recipients, k, seed, output, saved_model
    ).assign(recipients)
    association = association_table(clustered, "care_site_id", "cluster", k)
    return association.withColumnsRenamed({"n_group": "n_site", "n": "n_patients"})


def _read_recipients_with_measures(
    spark: SparkSession, source: Source, infusion_code: str, cutoff: DateLike
) -> DataFrame:
    recipients = materialize(read_recipients(spark, source, infusion_code, cutoff))
    stays = Lookup.of(recipients.select("visit_occurrence_id").dropna().distinct())
    lab_extremes = materialize(
        compute_stay_extremes(read_lab_results(spark, source), stays)
    )
    return materialize(with_stay_details(recipients, lab_extremes))


def _load_or_fit_profile_model(
    recipients: DataFrame,
    k: int,
    seed: int,
    output: str | None,
    saved_model: str | None,
) -> ProfileModel:
    spark = recipients.sparkSession
    if saved_model:
        return ProfileModel.load(spark, saved_model)
    scaling = Scaling.fit(recipients, MEASURES)
    model = ProfileModel(
        scaling, fit_centres(materialize_points(recipients, scaling), [k], seed)[k]
    )
    model.save(spark, resolve_output_dir(spark, output, "profile_model"))
    return model


def _sum_of_squares() -> Column:
    """Return an aggregate expression for the sum of squared distances to the centroid."""
    return count("*") * sum(var_pop(get("point", i)) for i in range(len(MEASURES)))


def _median_of(measure: str) -> Column:
    column_name = "median_" + measure.removeprefix("max_").removeprefix("min_")
    return F.max(when(col("measure") == measure, col("median"))).alias(column_name)
