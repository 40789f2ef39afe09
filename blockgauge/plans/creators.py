"""Creator-level smell statistics.

The creator key is skewed: one shared account can own a large fraction of all projects. A creator's
rows are therefore only aggregated or ranked in slices, never collected into a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from blockgauge.corpus import IS_ORIGINAL, IS_REMIX, Corpus, load_corpus
from blockgauge.functions.names import quote_name
from blockgauge.functions.numbers import percent
from blockgauge.operators.measures import (
    fill_missing_measures,
    unpivot_measures,
    compute_prevalence,
    add_subtotal_rows,
)
from blockgauge.operators.ordered import add_row_numbers

# 2 ** 14 HyperLogLog registers keep the standard error of distinct counts below 1%.
SKETCH_BITS = 14


def build_creator_scorecards(corpus: Corpus) -> DataFrame:
    """Aggregate each creator's analyzed projects into totals, smell density and most common smell.

    ``top_smell`` is the smell found in the most projects, with ties broken alphabetically.
    """
    smell_cols = [quote_name(smell) for smell in corpus.smells]
    instances_sql = " + ".join(f"greatest({smell}, 0)" for smell in smell_cols)
    project_counts_sql = ", ".join(f"count_if({smell} > 0)" for smell in smell_cols)
    max_count = array_max("found")
    top_smell = element_at(
        lit(corpus.smells), array_position("found", max_count).cast("int")
    )
    return (
        corpus.analyzed.groupBy("creator", "mastery_level")
        .agg(
            count("*").alias("projects"),
            expr(f"count_if({IS_ORIGINAL}) AS originals"),
            expr(f"count_if({IS_REMIX}) AS remixes"),
            F.sum("bloc").alias("bloc"),
            expr(f"sum({instances_sql}) AS instances"),
            expr(f"array({project_counts_sql}) AS found"),
        )
        .withColumn("per_100_blocks", percent("instances", "bloc"))
        .withColumn("top_smell", when(max_count > 0, top_smell))
        .drop("found")
    )


def compute_balanced_prevalence(corpus: Corpus) -> DataFrame:
    """Return each smell's mean per-creator prevalence and its prevalence over all originals."""
    totals_df = (
        compute_prevalence(corpus.originals, corpus.smells, by=["creator"])
        .groupBy("smell")
        .agg(
            count("*").alias("creators"),
            count_if(col("projects_with") > 0).alias("creators_with"),
            avg(percent("projects_with", "projects")).alias("balanced_pct"),
            percent("sum(projects_with)", "sum(projects)").alias("project_pct"),
        )
    )
    return fill_missing_measures(totals_df, corpus.smells).fillna(
        0, ["creators", "creators_with"]
    )


def compute_learning_curve(corpus: Corpus) -> DataFrame:
    """Average size and smell type count by ``stage`` (a creator's original 1, 2-3, 4-7, ...)."""
    dated_df = corpus.originals.filter("shared_at IS NOT NULL").select(
        "creator",
        "shared_at",
        "project_id",
        "bloc",
        corpus.catalog.kinds().alias("kinds"),
    )
    return (
        add_row_numbers(dated_df, ["creator"], ["shared_at", "project_id"], "number")
        .withColumn("stage", expr("shiftleft(1L, length(bin(number)) - 1)"))
        .groupBy("stage")
        .agg(
            count("*").alias("projects"),
            # Each creator in a stage has exactly one row with number = stage, so count those.
            expr("count_if(number = stage) AS creators"),
            avg("bloc").alias("mean_bloc"),
            avg("kinds").alias("mean_kinds"),
        )
    )


def estimate_affected_creators(corpus: Corpus) -> DataFrame:
    """Count projects and estimate distinct creators per smell and size level, including ``all``."""
    # The HLL sketch ignores empty strings, so hash the creator name first.
    creator_hash = xxhash64("creator").alias("who")
    counts_df = corpus.analyzed.select("size_level", creator_hash, *corpus.smells)
    sketches_df = (
        unpivot_measures(counts_df, corpus.smells)
        .filter("value > 0")
        .groupBy("smell", "size_level")
        .agg(
            count("*").alias("projects"),
            hll_sketch_agg("who", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        add_subtotal_rows(sketches_df, "size_level")
        .groupBy("smell", "size_level")
        .agg(
            F.sum("projects").alias("projects"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("creators"),
        )
    )


def creator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each creator's projects, remixes, code volume and smell density."""
    return build_creator_scorecards(load_corpus(spark, data_dir))


def creator_balanced_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report smell prevalence with creators weighted equally, regardless of project count."""
    return compute_balanced_prevalence(load_corpus(spark, data_dir))


def creator_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how project size and smells change as creators share more originals."""
    return compute_learning_curve(load_corpus(spark, data_dir))


def approx_distinct_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct creators each smell affects, by project size and overall."""
    return estimate_affected_creators(load_corpus(spark, data_dir))
