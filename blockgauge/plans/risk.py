"""Risk reports that apply the cohort's thresholds to all original projects.

A value is at risk when it is strictly above a threshold. Its *band*, 0 to 3, is the number of its
smell's thresholds that it exceeds.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, zeroifnull

from blockgauge.corpus import CLONE_FIELDS, SEGMENT_COLUMNS, Corpus, load_corpus
from blockgauge.functions.names import quote_name, quote_text
from blockgauge.functions.numbers import density, percent, round_percent, format_percent
from blockgauge.operators.joins import join_broadcast_hot_keys
from blockgauge.operators.measures import (
    fill_missing_measures,
    unpivot_non_null_measures,
    unpivot_measures,
)
from blockgauge.operators.ordered import add_running_totals
from blockgauge.operators.percentiles import count_above_thresholds
from blockgauge.operators.selection import get_top_k_per_group
from blockgauge.plans.thresholds import (
    PERCENTILES,
    build_benchmark_histogram,
    compute_thresholds,
)
from blockgauge.sources.tables import publish
from blockgauge.storage import materialize

RISK_COLUMNS = [
    "measured",
    *(f"{prefix}_{p}" for prefix in ("pct", "text") for p in PERCENTILES),
]


def findings(corpus: Corpus) -> DataFrame:
    """Return each smell's prevalence, thresholds and share of originals above each threshold.

    ``measured`` counts the originals with a non-null value. ``pct_<P>`` is the percentage of them
    above threshold P, and ``text_<P>`` is that percentage formatted as a string.
    """
    values = corpus.normalized("bloc", "mastery_level")
    return _compute_benchmark(values, corpus.smells, corpus.rules.resolution).select(
        "*",
        round_percent("projects_with", "projects").alias("freq_pct"),
        *(percent(f"above_{p}", "measured").alias(f"pct_{p}") for p in PERCENTILES),
        *(
            format_percent(f"above_{p}", "measured").alias(f"text_{p}")
            for p in PERCENTILES
        ),
    )


def compare_clone_scopes(corpus: Corpus) -> DataFrame:
    """Compute the duplicate-code findings for each clone scope."""
    scopes = list(CLONE_FIELDS)
    densities = [
        density(f"report.DC.{CLONE_FIELDS[scope]}").alias(scope) for scope in scopes
    ]
    values = corpus.originals.select("bloc", "mastery_level", *densities)
    return _compute_benchmark(values, scopes, corpus.rules.resolution).select(
        col("smell").alias("scope"),
        "projects_with",
        "mean_value",
        *(f"p{p}" for p in PERCENTILES),
        percent("above_90", "measured").alias("pct_90"),
    )


def compute_values_and_thresholds(
    corpus: Corpus, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the normalized originals, materialized so the join runs once, and the thresholds."""
    values = materialize(corpus.normalized("bloc", "mastery_level", *columns))
    histogram = materialize(build_benchmark_histogram(values, corpus.smells))
    return values, compute_thresholds(histogram, corpus.rules.resolution)


def risk_profiles(corpus: Corpus) -> DataFrame:
    """Count each original's smells above each threshold and list those above the highest.

    The thresholds are attached as a single scalar subquery to avoid shuffling the projects.
    """
    values, thresholds = compute_values_and_thresholds(corpus, "project_id")
    pivot_exprs = [
        f"max(if(smell = {quote_text(smell)}, p{p}, null)) AS {quote_name(f'{smell}_{p}')}"
        for smell in corpus.smells
        for p in PERCENTILES
    ]
    with_thresholds = values.withColumn(
        "cuts", thresholds.selectExpr(f"struct({', '.join(pivot_exprs)})").scalar()
    )

    def build_smells_above_sql(p: int) -> str:
        smell_exprs = (
            f"if({quote_name(smell)} > {quote_name('cuts', f'{smell}_{p}')}, "
            f"{quote_text(smell)}, null)"
            for smell in corpus.smells
        )
        return f"array_compact(array({', '.join(smell_exprs)}))"

    return with_thresholds.selectExpr(
        "project_id",
        *(f"size({build_smells_above_sql(p)}) AS above_{p}" for p in PERCENTILES),
        f"array_join({build_smells_above_sql(max(PERCENTILES))}, ',') AS worst_smells",
    )


def count_bands_by_segment(corpus: Corpus) -> DataFrame:
    """Count the projects and blocks in each smell's risk bands, by size and mastery level."""
    values, thresholds = compute_values_and_thresholds(corpus, "size_level")
    bands = (
        _assign_risk_bands(values, corpus.smells, thresholds)
        .groupBy("smell", *SEGMENT_COLUMNS, "band")
        .agg(F.count("*").alias("projects"), F.sum("bloc").alias("bloc"))
    )
    # Each window partition has only one row per band.
    segment_blocks = F.sum("bloc").over(Window.partitionBy("smell", *SEGMENT_COLUMNS))
    return bands.withColumn("bloc_share", col("bloc") / segment_blocks)


def count_remixes_by_band(corpus: Corpus) -> DataFrame:
    """Count originals, remixed originals and direct remixes per smell and risk band."""
    values, thresholds = compute_values_and_thresholds(corpus, "project_id")
    direct_remixes = (
        corpus.collected.filter("original <> _id")
        .groupBy(col("original").alias("project_id"))
        .agg(F.count("*").alias("remixes"))
    )
    return (
        _assign_risk_bands(
            values.join(direct_remixes, "project_id", "left"), corpus.smells, thresholds
        )
        .groupBy("smell", "band")
        .agg(
            F.count("*").alias("projects"),
            F.count("remixes").alias("remixed"),
            zeroifnull(F.sum("remixes")).alias("remixes"),
        )
        .withColumn("remixed_pct", percent("remixed", "projects"))
    )


def percentile_ranks(corpus: Corpus) -> DataFrame:
    """Return the percentage of cohort blocks with a lower value, for each original and smell."""
    values = materialize(corpus.normalized("project_id", "bloc", "mastery_level"))
    histogram = build_benchmark_histogram(values, corpus.smells).filter(
        "value IS NOT NULL"
    )
    ranks = add_running_totals(histogram, ["smell"], ["value"], ["weight"]).select(
        "smell",
        "value",
        "projects",
        percent("weight_before", "weight_total").alias("rank_pct"),
    )
    unpivoted = unpivot_non_null_measures(values, corpus.smells)
    ranked = join_broadcast_hot_keys(
        unpivoted, ranks, ["smell", "value"], frequency="projects"
    )
    return ranked.select("project_id", "smell", "value", "rank_pct")


def worst_projects(corpus: Corpus, count: int = 20) -> DataFrame:
    """Return the highest-valued originals per smell and size level, breaking ties by project id."""
    columns = ("project_id", "creator", "bloc")
    values = unpivot_measures(corpus.normalized("size_level", *columns), corpus.smells)
    order = [desc("value"), "project_id"]
    worst = get_top_k_per_group(
        values.filter("value > 0"), ["smell", "size_level"], order, count, "place"
    )
    return worst.select("smell", "size_level", "place", *columns, "value")


def _compute_benchmark(
    values: DataFrame, smells: list[str], resolution: int | None
) -> DataFrame:
    """Compute and apply the thresholds in a single pass over the originals."""
    histogram = materialize(build_benchmark_histogram(values, smells))
    counts = count_above_thresholds(
        histogram, compute_thresholds(histogram, resolution), PERCENTILES
    )
    return fill_missing_measures(counts, smells).fillna(
        0, ["projects", "projects_with", "measured"]
    )


def _assign_risk_bands(
    values: DataFrame, smells: list[str], thresholds: DataFrame
) -> DataFrame:
    """Return one row per non-null value with its ``band``. ``thresholds`` has one row per smell."""
    band = expr(" + ".join(f"int(value > p{p})" for p in PERCENTILES))
    with_thresholds = unpivot_non_null_measures(values, smells).join(
        broadcast(thresholds), "smell"
    )
    return with_thresholds.withColumn("band", band)


def risk_exceedance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the share of all originals above each of the proficient creators' thresholds."""
    report = findings(load_corpus(spark, data_dir)).select("smell", *RISK_COLUMNS)
    return publish(report, output_dir, "risk_exceedance")


def same_sprite_clone_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the duplicate-code findings for clones within a sprite and between sprites."""
    return compare_clone_scopes(load_corpus(spark, data_dir))


def project_risk_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every original's risk profile, including its worst smells."""
    return publish(
        risk_profiles(load_corpus(spark, data_dir)), output_dir, "project_risk_profile"
    )


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of projects and blocks across risk bands, by size and mastery."""
    return count_bands_by_segment(load_corpus(spark, data_dir))


def remix_rate_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the remix rate of originals across each smell's risk bands."""
    return count_remixes_by_band(load_corpus(spark, data_dir))


def project_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every original's size-weighted percentile rank against the cohort for each smell."""
    return percentile_ranks(load_corpus(spark, data_dir))


def worst_projects_per_smell(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 worst originals per smell and size level for manual review."""
    return worst_projects(load_corpus(spark, data_dir))
