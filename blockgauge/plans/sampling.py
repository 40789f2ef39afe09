"""Stratified samples for manual review and bootstrap estimates of sampling error.

All randomness comes from hashing a seed and an id, so results are deterministic regardless of row
order. Projects by the same creator are correlated, so the bootstraps are clustered by creator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    stddev,
    xxhash64,
)

from blockgauge.corpus import Corpus, load_corpus
from blockgauge.functions.names import quote_name
from blockgauge.operators.measures import fill_missing_measures, unpivot_measures
from blockgauge.operators.percentiles import build_value_histogram
from blockgauge.operators.resampling import (
    draw_vector,
    resampled_percentiles,
    resampled_sum,
    explode_replicates,
)
from blockgauge.operators.selection import get_top_k_per_group
from blockgauge.plans.thresholds import PERCENTILES
from blockgauge.session import get_shuffle_partitions
from blockgauge.storage import materialize


def review_sample(corpus: Corpus, per_stratum: int = 30, seed: int = 0) -> DataFrame:
    """Draw a random sample of the originals with a smell, stratified by smell and size level."""
    stratum_keys = ["smell", "size_level"]
    projects = materialize(
        corpus.originals.select(
            "project_id", "size_level", corpus.catalog.mask().alias("mask")
        )
    )
    flagged = projects.withColumn(
        "smell", explode(corpus.catalog.smells_in(col("mask")))
    )
    # Safe to broadcast: at most three rows per smell.
    sizes = broadcast(
        flagged.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    )
    hashed = flagged.withColumn("ticket", xxhash64(lit(seed), "smell", "project_id"))
    sampled = get_top_k_per_group(
        hashed, stratum_keys, ["ticket", "project_id"], per_stratum, "draw"
    )
    return sampled.join(sizes, stratum_keys).select(
        *stratum_keys, "draw", "project_id", "stratum_size"
    )


def prevalence_errors(
    corpus: Corpus, replicates: int = 500, seed: int = 0
) -> DataFrame:
    """Return each smell's exact prevalence and bootstrap standard error in percentage points."""
    smells = [quote_name(smell) for smell in corpus.smells]
    creator_counts = corpus.originals.groupBy("creator").agg(
        count("*").alias("projects"),
        *(expr(f"count_if({s} > 0) AS {s}") for s in smells),
    )
    resampled = (
        explode_replicates(creator_counts, "creator", replicates, seed)
        .groupBy("replicate")
        .agg(
            *(
                expr(f"100 * sum(draws * {s}) / sum(draws * projects) AS {s}")
                for s in smells
            )
        )
    )
    errors = (
        unpivot_measures(resampled, corpus.smells)
        .groupBy("smell")
        .agg(
            expr("max(if(replicate = 0, value, null)) AS freq_pct"),
            expr("stddev(if(replicate > 0, value, null)) AS standard_error"),
        )
    )
    return fill_missing_measures(errors, corpus.smells)


def compute_threshold_intervals(
    corpus: Corpus, confidence: float = 0.95, replicates: int = 200, seed: int = 0
) -> DataFrame:
    """Return the ``threshold`` and its bootstrap confidence interval per smell and ``pct``.

    Every replicate computes its thresholds with the same method as the study. ``lower`` and
    ``upper`` are percentiles of those thresholds, and the ``replicates`` column counts the
    replicates in which the smell had a threshold.
    """
    cohort = corpus.cohort.select("creator", "bloc", *corpus.catalog.values())
    # Each row is processed once per replicate, so even a small input is worth repartitioning.
    repartitioned = cohort.repartition(get_shuffle_partitions(cohort.sparkSession))
    with_draws = repartitioned.select("*", draw_vector("creator", replicates, seed))
    histogram = build_value_histogram(
        with_draws, corpus.smells, weights=resampled_sum("bloc", replicates)
    )
    thresholds = resampled_percentiles(histogram, PERCENTILES, corpus.rules.resolution)
    key_grid = cohort.sparkSession.range(1).select(
        explode(lit(corpus.smells)).alias("smell")
    )
    key_grid = key_grid.withColumn("pct", explode(lit(list(PERCENTILES))))
    tail_prob = (1 - confidence) / 2
    return (
        thresholds.unionByName(key_grid, allowMissingColumns=True)
        .withColumn("resampled", expr("if(replicate > 0, value, null)"))
        .groupBy("smell", "pct")
        .agg(
            expr("max(if(replicate = 0, value, null)) AS threshold"),
            expr(
                f"percentile_disc({tail_prob}) WITHIN GROUP (ORDER BY resampled) AS lower"
            ),
            expr(
                f"percentile_disc({tail_prob}) WITHIN GROUP (ORDER BY resampled DESC) AS upper"
            ),
            stddev("resampled").alias("standard_error"),
            count("resampled").alias("replicates"),
        )
    )


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30 flagged originals per smell and size level to manually validate the analyzer."""
    return review_sample(load_corpus(spark, data_dir))


def prevalence_bootstrap_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of each smell's prevalence."""
    return prevalence_errors(load_corpus(spark, data_dir))


def threshold_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for the size-weighted thresholds."""
    return compute_threshold_intervals(load_corpus(spark, data_dir))
