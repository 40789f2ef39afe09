"""Dataset summary counts, and a funnel showing where collected projects drop out of the study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from blockgauge.corpus import (
    HAS_BLOCKS,
    HAS_MASTERY,
    HAS_SCRIPTS,
    IS_ANALYZED,
    IS_ORIGINAL,
    IS_PROFICIENT,
    IS_REMIX,
    Corpus,
    extract_creator_scores,
    load_corpus,
)
from blockgauge.functions.levels import mastery_level, origin
from blockgauge.functions.numbers import percent
from blockgauge.operators.joins import join_many_to_one
from blockgauge.sources.tables import read_collections

# Subsets of the analyzed projects. A null variable or custom block count is not treated as zero.
ANALYZED_SUBSETS = {
    "originals": IS_ORIGINAL,
    "remixes": IS_REMIX,
    "cohort": f"{IS_ORIGINAL} AND {IS_PROFICIENT}",
    "with_variables": "PE.varCount IS DISTINCT FROM 0",
    "with_custom_blocks": "PE.customBlockCount IS DISTINCT FROM 0",
}

# Funnel stages in order, each mapped to the predicate a project must satisfy to pass it.
FUNNEL_STAGES = {
    "no_report": "has_report",
    "no_metrics": "has_metrics",
    "unknown_creator": "has_creator",
    "no_scripts": HAS_SCRIPTS,
    "no_blocks": HAS_BLOCKS,
    "no_mastery": HAS_MASTERY,
    "unknown_origin": "original IS NOT NULL",
    "remix": IS_ORIGINAL,
    "not_proficient": IS_PROFICIENT,
    "cohort": "false",
}


def summarize(corpus: Corpus) -> DataFrame:
    """Return one row with the population counts and their percentages of the analyzed projects.

    Projects without scripts are not analyzed, so their percentage can exceed 100.
    """
    subset_counts = [
        expr(f"count_if(analyzed AND {condition}) AS {name}")
        for name, condition in ANALYZED_SUBSETS.items()
    ]
    counts_df = corpus.joined.withColumn("analyzed", expr(IS_ANALYZED)).agg(
        expr("count_if(script = 0) AS zero_script"),
        expr("count_if(analyzed) AS analyzed"),
        expr("count(DISTINCT if(analyzed, creator, null)) AS creators"),
        *subset_counts,
    )
    pct_columns = (
        "zero_script",
        "originals",
        "remixes",
        "with_variables",
        "with_custom_blocks",
    )
    return counts_df.select(
        corpus.collected.select(count("*")).scalar().alias("collected"),
        "*",
        *(percent(name, "analyzed").alias(f"{name}_pct") for name in pct_columns),
    )


def build_funnel(
    metadata: DataFrame, reports: DataFrame, metrics: DataFrame, creators: DataFrame
) -> DataFrame:
    """Count the ``projects`` that end at each funnel stage and those that ``reached`` it."""
    creator_scores_df = extract_creator_scores(creators).withColumn(
        "has_creator", lit(True)
    )
    projects_df = (
        join_many_to_one(metadata, creator_scores_df, ["creator"], ["_id"], "left")
        .join(reports.selectExpr("_id", "true AS has_report"), "_id", "left")
        .join(
            metrics.selectExpr("_id", "PS", "PS.script", "true AS has_metrics"),
            "_id",
            "left",
        )
        .withColumn("mastery_level", mastery_level(col("mastery_total")))
        .withColumn("origin", origin(col("_id"), col("original")))
    )
    stages = list(enumerate(FUNNEL_STAGES, start=1))
    when_clauses = " ".join(
        f"WHEN ({FUNNEL_STAGES[name]}) IS NOT TRUE THEN {number}"
        for number, name in stages
    )
    stage_structs = ", ".join(
        f"struct({number} AS stage_number, '{name}' AS stage, "
        f"count_if(stop = {number}) AS projects, count_if(stop >= {number}) AS reached)"
        for number, name in stages
    )
    return projects_df.selectExpr(f"CASE {when_clauses} END AS stop").selectExpr(
        f"inline(array({stage_structs}))"
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected and analyzed projects, their creators, originals and remixes."""
    return summarize(load_corpus(spark, data_dir))


def population_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many collected projects each join or filter excludes from the cohort."""
    return build_funnel(**read_collections(spark, data_dir))
