"""Associations between smells, and between each smell and project size or creator skill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, bit_count, col, count, expr, lit

from blockgauge.corpus import Corpus, load_corpus
from blockgauge.functions.levels import BASIC, PROFICIENT
from blockgauge.operators.itemsets import compute_pair_supports, compute_subset_supports
from blockgauge.operators.measures import (
    fill_missing_measures,
    unpivot_non_null_measures,
)
from blockgauge.operators.ranks import cliffs_delta, compute_rank_correlations
from blockgauge.storage import materialize


def count_smell_patterns(corpus: Corpus) -> DataFrame:
    """Count original projects per exact smell set, giving at most 8,192 rows for 13 smells."""
    mask = corpus.catalog.mask().alias("mask")
    return corpus.originals.groupBy(mask).agg(count("*").alias("projects"))


def compute_cooccurrence(corpus: Corpus) -> DataFrame:
    """Compute original project counts, lift and the Jaccard index for each pair of smells."""
    smell_codes = lit(corpus.smells)
    return compute_pair_supports(
        count_smell_patterns(corpus), len(corpus.smells)
    ).select(
        smell_codes[col("a")].alias("smell_a"),
        smell_codes[col("b")].alias("smell_b"),
        "with_a",
        "with_b",
        "with_both",
        expr(
            "try_divide(double(with_both) * projects, double(with_a) * with_b) AS lift"
        ),
        expr("try_divide(with_both, with_a + with_b - with_both) AS jaccard"),
    )


def find_frequent_itemsets(corpus: Corpus, min_support_pct: float = 1) -> DataFrame:
    """Find all non-empty smell sets present in at least ``min_support_pct``% of original projects."""
    patterns_df = materialize(count_smell_patterns(corpus))
    total_projects = patterns_df.select(F.sum("projects")).scalar()
    projects, mask = col("projects"), col("mask")
    return (
        compute_subset_supports(patterns_df, len(corpus.smells))
        .filter((mask != 0) & (projects * 100 >= total_projects * min_support_pct))
        .select(
            array_join(corpus.catalog.smells_in(mask), ",").alias("smells"),
            bit_count(mask).alias("set_size"),
            projects,
            (projects / total_projects).alias("support"),
        )
    )


def compute_size_and_skill_correlation(corpus: Corpus) -> DataFrame:
    """Compute Spearman's correlation of each smell's value with project size and mastery score."""
    normalized_df = corpus.normalized(
        expr("bloc AS size"), expr("mastery_total AS mastery")
    )
    correlations_df = compute_rank_correlations(
        unpivot_non_null_measures(normalized_df, corpus.smells),
        ["smell"],
        "value",
        ["size", "mastery"],
    )
    return fill_missing_measures(correlations_df, corpus.smells).fillna(0, ["measured"])


def compute_proficiency_effect(corpus: Corpus) -> DataFrame:
    """Compute Cliff's delta of proficient versus basic creators' projects per smell and size level."""
    mastery_level = col("mastery_level")
    normalized_df = corpus.normalized("size_level", mastery_level).filter(
        mastery_level.isin(BASIC, PROFICIENT)
    )
    effects_df = cliffs_delta(
        unpivot_non_null_measures(normalized_df, corpus.smells),
        ["smell", "size_level"],
        "value",
        mastery_level == PROFICIENT,
    )
    return effects_df.withColumnsRenamed({"controls": "basic", "treated": "proficient"})


def smell_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which pairs of smells co-occur more often than expected by chance."""
    return compute_cooccurrence(load_corpus(spark, data_dir))


def frequent_smell_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all combinations of smells present in at least 1% of original projects."""
    return find_frequent_itemsets(load_corpus(spark, data_dir))


def smell_size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each smell correlates with project size and creator skill."""
    return compute_size_and_skill_correlation(load_corpus(spark, data_dir))


def mastery_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify how proficient creators' projects differ from beginners' projects of similar size."""
    return compute_proficiency_effect(load_corpus(spark, data_dir))
