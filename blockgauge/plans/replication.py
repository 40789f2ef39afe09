"""Replication of one crawl's findings on a second crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, zeroifnull

from blockgauge.corpus import IS_PROFICIENT, Corpus, load_corpus
from blockgauge.functions.numbers import percent
from blockgauge.operators.measures import fill_missing_measures
from blockgauge.operators.percentiles import compute_ks_distance, build_value_histogram
from blockgauge.plans.study import build_intake_corpus, get_pruned_schemas
from blockgauge.plans.thresholds import PERCENTILES, compute_thresholds
from blockgauge.sources.json_lines import read_export
from blockgauge.sources.samples import unpack_samples
from blockgauge.sources.tables import publish_all, read_table
from blockgauge.storage import materialize

CRAWLS = ("first", "second")
MEASURED_COLUMNS = [f"{crawl}_measured" for crawl in CRAWLS]


def compare_crawls(first: Corpus, second: Corpus) -> DataFrame:
    """Compare both crawls' originals against the first crawl's thresholds for each of its smells.

    ``<crawl>_measured`` counts a crawl's originals with a non-null value, and ``<crawl>_pct_<P>``
    is the percentage of them strictly above the first crawl's threshold P. ``max_gap`` is the
    Kolmogorov-Smirnov distance between the two distributions, from 0 to 1. A statistic is null when
    its values or threshold are missing. A project that is an original in both crawls counts in both.
    """
    histogram = materialize(_build_joint_histogram(first, second))
    thresholds = compute_thresholds(histogram, first.rules.resolution)
    pct_exprs = [
        percent(f"sum({column} * int(value > p{p}))", f"sum({column})").alias(
            f"{crawl}_pct_{p}"
        )
        for crawl, column in zip(CRAWLS, MEASURED_COLUMNS)
        for p in PERCENTILES
    ]
    comparison = (
        histogram.filter("value IS NOT NULL")
        # Safe to broadcast: the thresholds have one row per smell.
        .join(broadcast(thresholds), "smell", "left")
        .groupBy("smell")
        .agg(*(F.sum(column).alias(column) for column in MEASURED_COLUMNS), *pct_exprs)
        .join(compute_ks_distance(histogram, *MEASURED_COLUMNS), "smell")
    )
    return fill_missing_measures(comparison, first.smells).fillna(0, MEASURED_COLUMNS)


def run_replication(
    first: Corpus, export: DataFrame, sample_dir: str, output_dir: str | None
) -> dict[str, DataFrame]:
    """Publish the comparison with a JSON-exported crawl and quarantine its rejected lines."""
    intake = read_export(export, get_pruned_schemas(export.sparkSession, sample_dir))
    with intake.staged() as decoded:
        report = compare_crawls(first, build_intake_corpus(decoded, first.rules))
        tables = {"study_replication": report, "quarantine": decoded.rejected()}
        return publish_all(tables, output_dir)


def study_replication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the stored crawl's thresholds to the JSON export and measure distribution drift."""
    sample_dir = unpack_samples(read_table(spark, data_dir, "format_samples"))
    first = load_corpus(spark, data_dir)
    export = read_table(spark, data_dir, "json_export")
    return run_replication(first, export, sample_dir, output_dir)["study_replication"]


def _build_joint_histogram(first: Corpus, second: Corpus) -> DataFrame:
    """Count each crawl's originals per smell and value, with the first crawl's cohort weight."""
    weight = expr(f"if({IS_PROFICIENT}, bloc, 0) AS weight")
    values = first.normalized(lit("first").alias("crawl"), weight).unionByName(
        second.normalized(lit("second").alias("crawl")), allowMissingColumns=True
    )
    counts = {
        name: count_if(col("crawl") == crawl)
        for crawl, name in zip(CRAWLS, MEASURED_COLUMNS)
    }
    return build_value_histogram(
        values, first.smells, weight=zeroifnull(F.sum("weight")), **counts
    )
