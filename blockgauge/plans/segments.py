"""Smell statistics by segment, i.e. original projects grouped by size level and mastery level.

Means are unweighted averages over projects and ignore null smell values.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, try_divide, var_pop

from blockgauge.catalog import SMELL_FAMILIES
from blockgauge.corpus import SEGMENT_COLUMNS, Corpus, load_corpus
from blockgauge.functions.numbers import density, finite
from blockgauge.operators.measures import (
    unpivot_measures,
    compute_segment_means,
    add_subtotal_rows,
)
from blockgauge.plans.scripts import count_low_purity


def build_family_report(corpus: Corpus, family: str) -> DataFrame:
    """Compute the mean value per segment of each smell in a family."""
    corpus.catalog.require(family)
    return compute_segment_means(
        corpus.normalized(*SEGMENT_COLUMNS), SEGMENT_COLUMNS, SMELL_FAMILIES[family]
    )


def build_clone_scope_report(corpus: Corpus) -> DataFrame:
    """Compute the mean densities of duplicate code and inter-sprite clones per segment."""
    values_df = corpus.normalized(
        *SEGMENT_COLUMNS, density("dc_inter").alias("dc_inter")
    )
    return compute_segment_means(values_df, SEGMENT_COLUMNS, ["DC", "dc_inter"])


def build_purity_report(corpus: Corpus) -> DataFrame:
    """Average the projects' precomputed mean script purity per segment."""
    values_df = corpus.originals.select(
        *SEGMENT_COLUMNS, finite("SO.avg").alias("purity")
    )
    return compute_segment_means(values_df, SEGMENT_COLUMNS, ["purity"])


def build_segment_overview(corpus: Corpus) -> DataFrame:
    """Compute all smell, clone and purity means and the ``low_purity`` count in one aggregation."""
    extra_measures = {"dc_inter": density("dc_inter"), "purity": finite("SO.avg")}
    values_df = corpus.normalized(
        *SEGMENT_COLUMNS,
        "SO",
        *(extra_measures[name].alias(name) for name in extra_measures),
    )
    return compute_segment_means(
        values_df,
        SEGMENT_COLUMNS,
        [*corpus.smells, *extra_measures],
        count_low_purity(),
    )


def cube_report(corpus: Corpus) -> DataFrame:
    """Compute each smell's prevalence, mean and stddev per segment, with ``all`` subtotals.

    Projects are aggregated only at the finest grain. Subtotals are merged from those partial
    aggregates, with the variance computed as within-group plus between-group variance.
    """
    group_keys = ["smell", *SEGMENT_COLUMNS]
    stats_df = (
        unpivot_measures(corpus.normalized(*SEGMENT_COLUMNS), corpus.smells)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("projects"),
            count("value").alias("measured"),
            count_if(col("value") > 0).alias("projects_with"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    for dimension in SEGMENT_COLUMNS:
        stats_df = add_subtotal_rows(stats_df, dimension)
    window = Window.partitionBy(*group_keys)
    measured, mean = col("measured"), col("mean")
    pooled_mean = try_divide(
        F.sum(measured * mean).over(window), F.sum(measured).over(window)
    )
    sum_of_squares = F.sum(
        measured * (col("variance") + (mean - col("mean_value")) ** 2)
    )
    return (
        stats_df.withColumn("mean_value", pooled_mean)
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("projects", "measured", "projects_with")
            ),
            F.max("mean_value").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, F.sum(measured) - 1)).alias("stddev_value"),
        )
    )


def dead_code_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unreachable scripts, unused variables and unused custom blocks across segments."""
    return build_family_report(load_corpus(spark, data_dir), "dead_code")


def duplication_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare duplicate code, duplicate values and hard-coded media sequences across segments."""
    return build_family_report(load_corpus(spark, data_dir), "duplication")


def readability_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare long scripts, poor names and overly fine-grained scripts across segments."""
    return build_family_report(load_corpus(spark, data_dir), "readability")


def complexity_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare broadcast workarounds, unnecessary broadcasts and broad scopes across segments."""
    return build_family_report(load_corpus(spark, data_dir), "complexity")


def clone_scope_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overall clone density with inter-sprite clone density across segments."""
    return build_clone_scope_report(load_corpus(spark, data_dir))


def purity_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare script purity across segments."""
    return build_purity_report(load_corpus(spark, data_dir))


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every smell by size and mastery, with all subtotals."""
    return cube_report(load_corpus(spark, data_dir))
