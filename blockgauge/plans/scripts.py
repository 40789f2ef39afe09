"""Script-level metrics, which are stored as one array per project.

A script's *length* is its number of blocks. *Purity*, from 0 to 1, measures how well the scripts of
a project are organized. All statistics are unweighted: every array element counts once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    zeroifnull,
)

from blockgauge.corpus import IS_PROFICIENT, Corpus, load_corpus
from blockgauge.functions.numbers import finite, is_finite, percent
from blockgauge.operators.measures import explode_finite_values
from blockgauge.operators.ordered import add_running_totals
from blockgauge.operators.percentiles import array_percentiles
from blockgauge.storage import materialize

LENGTHS = "PS.blocPerScript"
PURITIES = "SO.purity_vals"
ARRAY_COLUMNS = (LENGTHS, "PS.blocPerSprite", PURITIES, "SCI.impurity_vals")

# A project whose mean purity is below this threshold is considered poorly organized.
LOW_PURITY_THRESHOLD = 0.5


def length_cutoffs(corpus: Corpus) -> DataFrame:
    """Compute the 70th, 80th and 90th percentiles of script length in the cohort."""
    return array_percentiles(corpus.cohort, LENGTHS, (70, 80, 90))


def purity_cutoffs(corpus: Corpus) -> DataFrame:
    """Compute the 10th, 20th and 30th percentiles of purity in the cohort."""
    return array_percentiles(corpus.cohort, PURITIES, (10, 20, 30))


def count_low_purity() -> Column:
    """Count the projects with low mean purity, excluding null and non-finite values."""
    return count_if(finite("SO.avg") < LOW_PURITY_THRESHOLD).alias("low_purity")


def aggregate_low_purity(counts_df: DataFrame) -> DataFrame:
    """Sum ``projects`` and ``low_purity``, and add the percentage of low-purity projects."""
    totals_df = counts_df.agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in ("projects", "low_purity"))
    )
    return totals_df.withColumn("low_purity_pct", percent("low_purity", "projects"))


def build_low_purity_report(corpus: Corpus) -> DataFrame:
    """Count the original projects and report how many have low mean purity."""
    counts_df = corpus.originals.agg(count("*").alias("projects"), count_low_purity())
    return aggregate_low_purity(counts_df)


def compute_length_distribution(corpus: Corpus) -> DataFrame:
    """Compute script and project counts and cumulative share per mastery level and script length.

    Projects are counted from each array's distinct lengths, which avoids shuffling project IDs.
    """
    arrays_df = corpus.originals.select(
        "mastery_level",
        col(LENGTHS).alias("each"),
        array_distinct(LENGTHS).alias("once"),
    ).selectExpr(
        "mastery_level",
        "stack(2, each, 1, 0, once, 0, 1) AS (lengths, script, project)",
    )
    histogram_df = (
        explode_finite_values(
            arrays_df, "lengths", "mastery_level", "script", "project"
        )
        .groupBy("mastery_level", col("value").alias("blocks"))
        .agg(F.sum("script").alias("scripts"), F.sum("project").alias("projects"))
    )
    return add_running_totals(
        histogram_df, ["mastery_level"], ["blocks"], ["scripts"]
    ).selectExpr(
        *histogram_df.columns,
        "(scripts_before + scripts) / scripts_total AS cumulative_share",
    )


def estimated_deciles(corpus: Corpus, rank_error: float = 0.001) -> DataFrame:
    """Estimate each array column's deciles per mastery level with bounded, mergeable sketches."""
    deciles = range(10, 100, 10)
    stack_args = ", ".join(
        f"'{name}', cast({name} AS array<double>)" for name in ARRAY_COLUMNS
    )
    arrays_df = corpus.originals.selectExpr(
        "mastery_level", f"stack({len(ARRAY_COLUMNS)}, {stack_args}) AS (measure, list)"
    )
    estimates = percentile_approx(
        "value", [pct / 100 for pct in deciles], round(1 / rank_error)
    )
    return (
        explode_finite_values(arrays_df, "list", "mastery_level", "measure")
        .groupBy("mastery_level", "measure")
        .agg(count("*").alias("elements"), estimates.alias("estimates"))
        .select("*", explode(map_from_arrays(lit(list(deciles)), "estimates")))
        .selectExpr(
            "mastery_level", "measure", "key AS pct", "elements", "value AS estimate"
        )
    )


def projects_with_long_scripts(corpus: Corpus, percentile: int = 90) -> DataFrame:
    """Return the original projects with a script strictly longer than the cohort's percentile."""
    return (
        _with_cutoff(corpus, LENGTHS, percentile)
        .filter("array_max(list) > cutoff")
        .selectExpr("*", "filter(list, length -> length > cutoff) AS beyond")
        .selectExpr(
            "project_id",
            "bigint(size(list)) AS scripts",
            "bigint(size(beyond)) AS long_scripts",
            "aggregate(beyond, 0L, (total, length) -> total + length) AS long_blocks",
            "array_max(beyond) AS longest",
            "cutoff",
        )
    )


def find_projects_with_impure_scripts(
    corpus: Corpus, percentile: int = 20
) -> DataFrame:
    """Return the original projects with a purity value strictly below the cohort's percentile."""
    return (
        _with_cutoff(corpus, PURITIES, percentile)
        .filter("array_min(list) < cutoff")
        .selectExpr(
            "project_id",
            "bigint(size(list)) AS purities",
            "bigint(size(filter(list, purity -> purity < cutoff))) AS low_purities",
            "array_min(list) AS lowest",
            "cutoff",
        )
    )


def _with_cutoff(corpus: Corpus, array_column: str, percentile: int) -> DataFrame:
    """Return each original project's finite elements as ``list``, with the cohort's ``cutoff``."""
    finite_elements = F.filter(
        array_column, lambda element: is_finite(element.cast("double"))
    )
    projects_df = materialize(
        corpus.originals.select(
            "project_id", "mastery_level", finite_elements.alias("list")
        )
    )
    cutoffs_df = array_percentiles(
        projects_df.filter(IS_PROFICIENT), "list", [percentile]
    )
    return projects_df.withColumn(
        "cutoff", lit(cutoffs_df.first()[f"p{percentile}"]).cast("double")
    )


def script_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cutoffs for long scripts from proficient creators' projects."""
    return length_cutoffs(load_corpus(spark, data_dir))


def purity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cutoffs for poorly organized scripts from proficient creators' projects."""
    return purity_cutoffs(load_corpus(spark, data_dir))


def low_purity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of original projects whose mean script purity is below 0.5."""
    return build_low_purity_report(load_corpus(spark, data_dir))


def script_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full distribution of script lengths at each mastery level."""
    return compute_length_distribution(load_corpus(spark, data_dir))


def approx_array_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of script length, sprite size, purity and impurity by mastery."""
    return estimated_deciles(load_corpus(spark, data_dir))


def long_script_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each original project's code is in scripts above the length cutoff."""
    return projects_with_long_scripts(load_corpus(spark, data_dir))


def impure_script_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the original projects with poorly organized scripts."""
    return find_projects_with_impure_scripts(load_corpus(spark, data_dir))
