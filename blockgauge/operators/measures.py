"""Reshaping and summarizing tables that have one column per smell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    try_divide,
)

from blockgauge.functions.names import quote_name, quote_text, sql_array
from blockgauge.functions.numbers import is_finite


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Unpivot to one row per measure, named in ``smell``, keeping nulls and all other columns."""
    id_cols = [quote_name(name) for name in df.columns if name not in measures]
    return df.unpivot(
        id_cols, [quote_name(name) for name in measures], "smell", value_col
    )


def unpivot_non_null_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null measure. A null in one measure does not drop the others."""
    return unpivot_measures(df, measures).filter("value IS NOT NULL")


def unpivot_measure_pairs(
    df: DataFrame, measures: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Unpivot two structs of the same measures into one row per ``smell`` with both values."""
    id_cols = [
        quote_name(name) for name in df.columns if name not in (left_col, right_col)
    ]
    stack_args = ", ".join(
        f"{quote_text(name)}, {quote_name(left_col, name)}, {quote_name(right_col, name)}"
        for name in measures
    )
    return df.selectExpr(
        *id_cols,
        f"stack({len(measures)}, {stack_args}) AS (smell, {left_col}, {right_col})",
    )


def fill_missing_measures(summary_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each smell missing from a summary with a fixed row count per smell."""
    single_row_df = summary_df.sparkSession.range(1, numPartitions=1)
    smells_df = single_row_df.selectExpr(
        f"explode({sql_array(map(quote_text, measures))}) AS smell"
    )
    return smells_df.join(broadcast(summary_df), "smell", "left")


def explode_finite_values(df: DataFrame, array_col: str, *id_cols: str) -> DataFrame:
    """Explode an array to one ``value`` row per finite element, skipping null and empty arrays."""
    exploded_df = df.select(*id_cols, explode(array_col).alias("value"))
    return exploded_df.filter(is_finite(col("value").cast("double")))


def compute_prevalence(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count all ``projects`` and those with a positive value (``projects_with``) per group and smell.

    All smells are counted in a single aggregation, and only its result is unpivoted.
    """
    positive_counts = [
        expr("count_if({0} > 0) AS {0}".format(quote_name(name))) for name in measures
    ]
    totals_df = df.groupBy(*by).agg(count("*").alias("projects"), *positive_counts)
    unpivoted_df = unpivot_measures(totals_df, measures, "projects_with")
    return unpivoted_df.select("smell", *by, "projects", "projects_with")


def compute_segment_means(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``projects``, each measure's mean (named in lower case) and ``extra_aggs`` per group."""
    means = [avg(quote_name(name)).alias(name.lower()) for name in measures]
    return df.groupBy(*by).agg(count("*").alias("projects"), *means, *extra_aggs)


def add_subtotal_rows(aggregated_df: DataFrame, level_col: str) -> DataFrame:
    """Duplicate each row with ``level_col`` set to ``all``, for re-aggregation into subtotals."""
    return aggregated_df.withColumn(
        level_col, explode(array(col(level_col).cast("string"), lit("all")))
    )


def add_share_of_total(df: DataFrame, weight_col: str, output_col: str) -> DataFrame:
    """Add each row's share of the ``weight_col`` total, which is computed as a scalar subquery."""
    return df.withColumn(
        output_col, try_divide(weight_col, df.select(F.sum(weight_col)).scalar())
    )
