"""Itemset support counts over a small, fixed vocabulary.

Both operators take *patterns*: one row per distinct bit ``mask``, with the number of ``projects``
that have exactly those items. Their cost depends on the vocabulary size, not the data volume.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, shiftleft

# Items processed per aggregation pass; each row fans out to at most 2 ** ITEMS_PER_PASS rows.
ITEMS_PER_PASS = 7


def compute_pair_supports(patterns: DataFrame, n_items: int) -> DataFrame:
    """For each bit pair ``a < b``, count all ``projects`` and those with ``a``, with ``b`` and with both."""
    pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(n_items), 2)
    )
    # A zero-count pattern ensures that every pair gets a row even when the input is empty.
    empty_pattern = patterns.sparkSession.sql("SELECT 0L AS mask, 0L AS projects")
    return (
        patterns.unionByName(empty_pattern)
        .selectExpr("mask", "projects", f"inline(array({pairs}))")
        .groupBy("a", "b")
        .agg(
            expr("sum(projects) AS projects"),
            expr("sum(projects * getbit(mask, a)) AS with_a"),
            expr("sum(projects * getbit(mask, b)) AS with_b"),
            expr("sum(projects * getbit(mask, a) * getbit(mask, b)) AS with_both"),
        )
    )


def compute_subset_supports(patterns: DataFrame, n_items: int) -> DataFrame:
    """For each ``mask``, count the ``projects`` whose items are a superset of it.

    Each pattern's count is propagated to its subsets a few items at a time, with an aggregation
    after each pass.
    """
    for start_bit in range(0, n_items, ITEMS_PER_PASS):
        n_subsets = 1 << min(ITEMS_PER_PASS, n_items - start_bit)
        patterns = (
            patterns.withColumn("choice", explode(sequence(lit(0), lit(n_subsets - 1))))
            .withColumn("dropped", shiftleft(col("choice").cast("long"), start_bit))
            .filter("mask & dropped = dropped")
            .groupBy(expr("mask ^ dropped AS mask"))
            .agg(F.sum("projects").alias("projects"))
        )
    return patterns
