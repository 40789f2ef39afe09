"""Statistical models of how smells depend on project size, creator skill and per-creator effects."""

from collections.abc import Mapping
from math import log

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, expr, log1p, var_pop

from blockgauge.corpus import Corpus, load_corpus
from blockgauge.functions.names import quote_name
from blockgauge.operators.kmeans import fit_kmeans
from blockgauge.operators.measures import (
    fill_missing_measures,
    unpivot_measures,
    compute_prevalence,
)
from blockgauge.operators.random_effects import (
    CountModel,
    fit_count_models,
    compute_group_effects,
    rows_by_group,
)
from blockgauge.operators.regression import (
    fit_least_squares,
    fit_ridge_logistic,
    join_model_parameters,
)
from blockgauge.sources.tables import publish
from blockgauge.storage import materialize

PREDICTORS = ("size", "mastery")


def fit_growth_models(corpus: Corpus) -> DataFrame:
    """Regress ``ln(1 + count)`` on ``ln(blocks)`` and mastery score per smell, by least squares."""
    counts_df = _unpivot_valid_counts(_select_predictors(corpus), corpus.smells)
    fits_df = fit_least_squares(
        counts_df.withColumn("growth", log1p("instances")), "growth", *PREDICTORS
    )
    return fill_missing_measures(fits_df, corpus.smells).fillna(0, ["measured"])


def fit_odds_models(corpus: Corpus) -> DataFrame:
    """Estimate each smell's base odds and odds ratios per size doubling and per mastery point.

    Originals are pre-aggregated by size and score, so each iteration scans a table that barely
    grows with the input. A unit ridge penalty keeps the slopes finite.
    """
    aggregated_df = materialize(
        compute_prevalence(
            corpus.originals, corpus.smells, by=["bloc", "mastery_total"]
        ).selectExpr(
            "smell",
            "log2(bloc) AS size",
            "double(mastery_total) AS mastery",
            "projects AS trials",
            "projects_with AS successes",
        )
    )
    totals_df = aggregated_df.groupBy("smell").agg(
        F.sum("successes").alias("projects_with")
    )
    models = fit_ridge_logistic(aggregated_df, PREDICTORS)
    return join_model_parameters(
        fill_missing_measures(totals_df, corpus.smells), models, "left"
    ).selectExpr(
        "smell",
        "zeroifnull(projects_with) AS projects_with",
        "exp(model[0]) AS base_odds",
        "exp(model[1]) AS size_odds_ratio",
        "exp(model[2]) AS mastery_odds_ratio",
    )


def fit_creator_effects(
    corpus: Corpus, output_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Fit a count model per smell with a random effect per creator; return the fits and effects.

    The first DataFrame has the coefficients of ``ln(mean count)`` on ``ln(blocks)`` and mastery
    score, with standard errors. ``creator_variance`` is the variance between creators of equal
    skill, ``project_variance`` is the variance within a creator's projects, and ``habit_share`` is
    ``creator_variance`` divided by their sum. The second DataFrame is published as
    ``creator_habits``; a ``habit`` of 2 means twice the instances predicted by size and skill.
    No model is fitted for a smell that never occurs.
    """
    projects_df = materialize(_select_predictors(corpus))
    moments_df = materialize(_compute_count_moments(projects_df, corpus.smells))
    initial_coefs = {
        row.smell: _estimate_initial_coefficients(row)
        for row in moments_df.filter("rate > 0").collect()
    }
    with rows_by_group(
        projects_df, corpus.smells, "creator", "project_id"
    ) as grouped_counts:
        models = fit_count_models(grouped_counts, "creator", PREDICTORS, initial_coefs)
        effects_df = compute_group_effects(
            grouped_counts, "creator", PREDICTORS, models
        )
        habits_df = effects_df.selectExpr(
            "creator", "smell", "rows AS projects", "effect AS habit"
        )
        published_df = publish(habits_df, output_dir, "creator_habits")
    return (
        _build_model_table(fill_missing_measures(moments_df, corpus.smells), models),
        published_df,
    )


def cluster_smell_profiles(
    corpus: Corpus, num_clusters: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return each original's k-means cluster assignment, and each cluster's size and centroid.

    A profile is the vector of ``ln(1 + count)`` for every smell, with null or negative counts
    treated as 0. Identical profiles are aggregated into one weighted point before clustering.
    """
    smell_cols = [quote_name(smell) for smell in corpus.smells]
    feature_exprs = [f"log1p(greatest({smell}, 0)) AS {smell}" for smell in smell_cols]
    profiles_df = materialize(corpus.originals.selectExpr("project_id", *feature_exprs))
    points_df = materialize(
        profiles_df.groupBy(*smell_cols).agg(count("*").alias("weight"))
    )
    model = fit_kmeans(points_df, corpus.smells, num_clusters)
    weighted_means = [
        expr(f"sum(weight * {s}) / sum(weight) AS {s.lower()}") for s in smell_cols
    ]
    return (
        model.assign(profiles_df).select("project_id", "cluster", "squared_distance"),
        model.assign(points_df)
        .groupBy("cluster")
        .agg(F.sum("weight").alias("projects"), *weighted_means),
    )


def _compute_count_moments(projects_df: DataFrame, smells: list[str]) -> DataFrame:
    """Compute per-smell moments and distinct ``creators`` over projects with a valid count."""
    valid_count_exprs = [
        expr("count_if({0} >= 0) AS {0}".format(quote_name(smell))) for smell in smells
    ]
    creator_counts_df = compute_prevalence(
        projects_df.groupBy("creator").agg(*valid_count_exprs), smells
    )
    counts_df = _unpivot_valid_counts(projects_df, smells)
    moments_df = counts_df.groupBy("smell").agg(
        count("*").alias("measured"),
        avg("instances").alias("rate"),
        avg("size").alias("size"),
        var_pop("size").alias("size_variance"),
        covar_pop("instances", "size").alias("covariance"),
    )
    return moments_df.join(
        creator_counts_df.selectExpr("smell", "projects_with AS creators"), "smell"
    )


def _build_model_table(
    moments_df: DataFrame, models: Mapping[str, CountModel]
) -> DataFrame:
    param_names = (
        "intercept",
        "size_slope",
        "mastery_slope",
        "size_error",
        "mastery_error",
    )
    param_names += ("creator_variance", "project_variance")
    params_by_smell = {
        smell: [
            *m.beta,
            *m.errors[1:],
            m.group_variance,
            m.row_variance,
            float(m.converged),
        ]
        for smell, m in models.items()
    }
    return join_model_parameters(moments_df, params_by_smell, "left").selectExpr(
        "smell",
        "zeroifnull(measured) AS measured",
        "zeroifnull(creators) AS creators",
        *(f"model[{i}] AS {name}" for i, name in enumerate(param_names)),
        "try_divide(creator_variance, creator_variance + project_variance) AS habit_share",
        f"model[{len(param_names)}] = 1 AS converged",
    )


def _estimate_initial_coefficients(moments: Row) -> tuple[float, float, float]:
    """Estimate starting coefficients, assuming log-normal sizes and no skill effect."""
    slope = moments.covariance / moments.rate / max(moments.size_variance, 1e-6)
    slope = min(max(slope, -2.0), 2.0)
    return (
        log(moments.rate) - slope * (moments.size + slope * moments.size_variance / 2),
        slope,
        0,
    )


def _select_predictors(corpus: Corpus) -> DataFrame:
    return corpus.originals.selectExpr(
        "project_id",
        "creator",
        "ln(bloc) AS size",
        "double(mastery_total) AS mastery",
        *map(quote_name, corpus.smells),
    )


def _unpivot_valid_counts(projects_df: DataFrame, smells: list[str]) -> DataFrame:
    """Unpivot to one row per project and smell, keeping only non-negative ``instances``."""
    return unpivot_measures(projects_df, smells, "instances").filter("instances >= 0")


def smell_growth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of project size and creator skill on each smell's count."""
    return fit_growth_models(load_corpus(spark, data_dir))


def smell_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how project size and creator skill affect the odds of each smell."""
    return fit_odds_models(load_corpus(spark, data_dir))


def creator_effect_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate and publish per-creator random effects for each smell, controlling for skill."""
    fits_df, _ = fit_creator_effects(load_corpus(spark, data_dir), output_dir)
    return fits_df


def smell_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the originals into five clusters by smell profile and publish the centroids."""
    assignments_df, centroids_df = cluster_smell_profiles(load_corpus(spark, data_dir))
    publish(centroids_df, output_dir, "cluster_profiles")
    return assignments_df
