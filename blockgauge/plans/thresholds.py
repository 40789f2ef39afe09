"""Benchmark thresholds for each smell, derived from proficient creators' projects.

A smell's thresholds are percentiles of its value in the cohort, with every project weighted by its
number of blocks. So 90% of proficient creators' *code* is at or below the 90th percentile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from blockgauge.corpus import IS_PROFICIENT, Corpus, load_corpus
from blockgauge.operators.measures import fill_missing_measures
from blockgauge.operators.ordered import add_running_totals
from blockgauge.operators.percentiles import (
    approx_weighted_percentiles,
    unpivot_percentiles,
    build_value_histogram,
    weighted_percentiles,
)
from blockgauge.sources.tables import publish
from blockgauge.storage import materialize

PERCENTILES = (70, 80, 90)


def build_cohort_histogram(corpus: Corpus, weight: str = "bloc") -> DataFrame:
    """Count the cohort's ``projects`` and sum their ``weight`` per smell and value."""
    values_df = corpus.cohort.select(
        expr(f"{weight} AS weight"), *corpus.catalog.values()
    )
    return build_value_histogram(
        values_df, corpus.smells, projects=count("*"), weight=F.sum("weight")
    )


def build_benchmark_histogram(
    originals_df: DataFrame, smells: Sequence[str]
) -> DataFrame:
    """Count all original ``projects`` and sum the cohort's ``weight`` per smell and value.

    This single histogram is enough both to derive the thresholds and to apply them.
    """
    values_df = originals_df.select(
        expr(f"if({IS_PROFICIENT}, bloc, 0) AS weight"), *smells
    )
    return build_value_histogram(
        values_df, smells, projects=count("*"), weight=F.sum("weight")
    )


def compute_thresholds(histogram_df: DataFrame, resolution: int | None) -> DataFrame:
    """Compute ``p70``, ``p80`` and ``p90`` per smell with weight in a materialized histogram."""
    return weighted_percentiles(histogram_df, PERCENTILES, resolution).drop("entries")


def threshold_report(corpus: Corpus) -> DataFrame:
    """Return the thresholds of every smell, with nulls for smells without values in the cohort."""
    thresholds_df = compute_thresholds(
        materialize(build_cohort_histogram(corpus)), corpus.rules.resolution
    )
    return fill_missing_measures(thresholds_df, corpus.smells)


def compute_exact_thresholds(corpus: Corpus) -> DataFrame:
    """Compute thresholds weighted by exact block counts, along with the number of ``blocks``.

    The study truncates weights to millionths, so the larger the cohort, the more of its rare
    values are dropped. Exact weights preserve all of them.
    """
    histogram_df = build_cohort_histogram(corpus, weight="floor(bloc)")
    thresholds_df = weighted_percentiles(histogram_df, PERCENTILES, resolution=None)
    all_smells_df = fill_missing_measures(thresholds_df, corpus.smells)
    return all_smells_df.fillna(0, ["entries"]).withColumnRenamed("entries", "blocks")


def estimated_thresholds(corpus: Corpus, rank_error: float = 0.005) -> DataFrame:
    """Estimate the ``threshold`` per smell and ``pct``, to within ``rank_error`` in rank."""
    estimates_df = approx_weighted_percentiles(
        build_cohort_histogram(corpus), PERCENTILES, rank_error
    )
    unpivoted_df = unpivot_percentiles(
        fill_missing_measures(estimates_df, corpus.smells), PERCENTILES, "threshold"
    )
    return unpivoted_df.select(
        "smell", "pct", zeroifnull("weight").alias("blocks"), "threshold"
    )


def thresholds_per_level(corpus: Corpus) -> DataFrame:
    """Compute thresholds separately for each mastery level, treating that level as the cohort."""
    group_keys = ["mastery_level"]
    values_df = corpus.normalized(*group_keys, "bloc")
    histogram_df = materialize(
        build_value_histogram(
            values_df, corpus.smells, group_keys, weight=F.sum("bloc")
        )
    )
    thresholds_df = weighted_percentiles(
        histogram_df, PERCENTILES, corpus.rules.resolution, group_keys
    )
    groups_df = histogram_df.select(*group_keys, "smell").distinct()
    return groups_df.join(thresholds_df, groups_df.columns, "left").drop("entries")


def compute_cohort_distribution(corpus: Corpus) -> DataFrame:
    """Rank each smell's values in the cohort and compute their share of the cohort's blocks.

    Projects with a null value count toward the total, so ``cumulative_share`` can end below 1.
    """
    histogram_df = build_cohort_histogram(corpus).selectExpr(
        "*", "value IS NULL AS unknown", "1 AS step"
    )
    return (
        add_running_totals(
            histogram_df, ["smell"], ["unknown", "value"], ["weight", "step"]
        )
        .filter("NOT unknown")
        .selectExpr(
            "smell",
            "step_before + 1 AS value_rank",
            "value",
            "projects",
            "weight / weight_total AS share",
            "(weight_before + weight) / weight_total AS cumulative_share",
        )
    )


def weighted_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each smell's size-weighted 70th, 80th and 90th percentiles in the cohort."""
    report_df = threshold_report(load_corpus(spark, data_dir))
    return publish(report_df, output_dir, "weighted_thresholds")


def exact_weight_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thresholds with exact block weights, as needed for very large cohorts."""
    return compute_exact_thresholds(load_corpus(spark, data_dir))


def approx_weighted_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds in one pass, with a rank error of at most 0.5% of the blocks."""
    return estimated_thresholds(load_corpus(spark, data_dir))


def thresholds_by_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the thresholds obtained by using each mastery level as the benchmark."""
    return thresholds_per_level(load_corpus(spark, data_dir))


def weighted_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size-weighted distributions that the thresholds are derived from."""
    return compute_cohort_distribution(load_corpus(spark, data_dir))
