"""Percentiles computed from histograms.

A histogram is a DataFrame with one row per ``smell`` and distinct ``value``, holding that value's
``weight``. It is built with an ordinary aggregation, so even a very frequent value takes one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from blockgauge.functions.numbers import scaled_floor
from blockgauge.operators.joins import broadcast_if_small
from blockgauge.operators.measures import explode_finite_values, unpivot_measures
from blockgauge.operators.ordered import add_running_totals
from blockgauge.session import get_shuffle_partitions


def build_value_histogram(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = (), **named_aggs: Column
) -> DataFrame:
    """Compute the named aggregates per group, smell and distinct value, including null."""
    agg_exprs = [agg.alias(name) for name, agg in named_aggs.items()]
    return unpivot_measures(df, measures).groupBy(*by, "smell", "value").agg(*agg_exprs)


def weighted_percentiles(
    histogram: DataFrame,
    percentiles: Sequence[int],
    resolution: int | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute weighted percentiles, returned in the columns ``entries`` and ``p<percentile>``.

    Each value is treated as repeated an integer number of times. Among those ``entries``, sorted
    ascending, percentile P is at the 0-based index ``ceil(P * (entries - 1) / 100)``. The repeated
    rows are never generated: running totals give each value's start index.

    With a ``resolution``, a value's frequency is ``floor(resolution * its share of the weight)``,
    where the total weight includes null values; the histogram is then scanned twice, so materialize
    it first. With ``None``, the weights are used as frequencies. Groups with no entries are
    omitted.
    """
    keys = [*by, "smell"]
    if resolution is None:
        frequencies_df = histogram.select(
            *keys, "value", floor("weight").alias("repeats")
        )
        frequencies_df = frequencies_df.filter("repeats > 0 AND value IS NOT NULL")
        cumulative_df = add_running_totals(frequencies_df, keys, ["value"], ["repeats"])
    else:
        totals_df = histogram.groupBy(*keys).agg(F.sum("weight").alias("whole"))
        # Without extra grouping columns there is one row per smell, so it is safe to broadcast.
        totals_df = broadcast_if_small(totals_df) if by else broadcast(totals_df)
        frequency = when(
            col("value").isNotNull(), scaled_floor("weight", "whole", resolution)
        )
        frequencies_df = histogram.join(totals_df, keys).select(
            *keys, "value", frequency.alias("repeats")
        )
        # At most ``resolution`` values remain per group, so a plain window is safe.
        cumulative_df = _add_small_group_running_total(
            frequencies_df.filter("repeats > 0"), keys, "repeats"
        )

    percentile_exprs = [
        _value_at(f"({p} * (repeats_total - 1) + 99) div 100", f"p{p}")
        for p in percentiles
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum("repeats").alias("entries"), *percentile_exprs
    )


def approx_weighted_percentiles(
    histogram: DataFrame,
    percentiles: Sequence[int],
    rank_error: float,
    shards: int | None = None,
) -> DataFrame:
    """Approximate weighted percentiles within ``rank_error``, as ``weight`` and ``p<percentile>``.

    No global sort or checkpoint is needed. Values are hashed into shards, by default one per shuffle
    partition. Each shard merges adjacent values into buckets represented by their maximum, shifting
    any rank by less than ``rank_error`` of the shard's weight. The error bound is deterministic, and
    the summary holds ``shards / rank_error`` values per smell.
    """
    shard = pmod(
        xxhash64("value"), shards or get_shuffle_partitions(histogram.sparkSession)
    )
    sharded_df = histogram.filter("value IS NOT NULL").withColumn("shard", shard)
    bucket = floor(try_divide("weight_before", "weight_total") / rank_error)
    summary_df = (
        _add_small_group_running_total(sharded_df, ["smell", "shard"], "weight")
        .groupBy("smell", "shard", bucket)
        .agg(F.max("value").alias("value"), F.sum("weight").alias("weight"))
    )
    percentile_exprs = [
        expr(
            f"double(max(if(100 * weight_before <= {p} * weight_total, value, null))) AS p{p}"
        )
        for p in percentiles
    ]
    cumulative_df = _add_small_group_running_total(summary_df, ["smell"], "weight")
    return cumulative_df.groupBy("smell").agg(
        F.sum("weight").alias("weight"), *percentile_exprs
    )


def array_percentiles(
    df: DataFrame, array_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of all finite array elements as one row of ``elements`` and ``p<P>``.

    Percentile P lies at position ``P * (elements - 1) / 100`` and is interpolated linearly. Unlike
    the built-in ``percentile``, this never holds all distinct values in one task.
    """
    histogram = (
        explode_finite_values(df, array_col)
        .groupBy(lit(array_col).alias("measure"), "value")
        .agg(count("*").alias("repeats"))
    )
    bound_exprs, interpolation_exprs = [], []
    for p in percentiles:
        bound_exprs.append(_value_at(f"{p} * (repeats_total - 1) div 100", f"low{p}"))
        bound_exprs.append(
            _value_at(f"({p} * (repeats_total - 1) + 99) div 100", f"high{p}")
        )
        remainder_sql = f"mod({p} * (elements - 1), 100)"
        interpolation_exprs.append(
            f"low{p} + (high{p} - low{p}) * {remainder_sql} / 100 AS p{p}"
        )
    return (
        add_running_totals(histogram, ["measure"], ["value"], ["repeats"])
        .agg(zeroifnull(F.sum("repeats")).alias("elements"), *bound_exprs)
        .selectExpr("elements", *interpolation_exprs)
    )


def count_above_thresholds(
    histogram: DataFrame, thresholds: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return each smell's thresholds and the project count strictly above each (``above_<P>``).

    The histogram must count ``projects``, and ``thresholds`` must have at most one row per smell;
    smells without one get null ``above_<P>`` counts. The same pass computes the total ``projects``,
    the non-null count (``measured``), ``mean_value`` and the positive count (``projects_with``).
    """
    non_null_count_sql = "sum(if(value IS NULL, 0, projects))"
    return (
        histogram.join(broadcast(thresholds), "smell", "left")
        .groupBy(*thresholds.columns)
        .agg(
            expr("sum(projects) AS projects"),
            expr("sum(if(value > 0, projects, 0)) AS projects_with"),
            expr(f"{non_null_count_sql} AS measured"),
            expr(
                f"try_divide(sum(value * projects), {non_null_count_sql}) AS mean_value"
            ),
            *(
                expr(f"sum(projects * int(value > p{p})) AS above_{p}")
                for p in percentiles
            ),
        )
    )


def compute_ks_distance(
    histogram: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance (``max_gap``) between two count columns per smell.

    This is the largest absolute difference between their empirical CDFs. Null values are excluded,
    and the distance is null if either column has no counts for non-null values.
    """
    non_null_df = histogram.filter("value IS NOT NULL").select(
        "smell", "value", left_col, right_col
    )
    cdf_exprs = [
        f"try_divide({name}_before + {name}, {name}_total)"
        for name in (left_col, right_col)
    ]
    cumulative_df = add_running_totals(
        non_null_df, ["smell"], ["value"], [left_col, right_col]
    )
    return cumulative_df.groupBy("smell").agg(
        expr(f"max(abs({' - '.join(cdf_exprs)})) AS max_gap")
    )


def unpivot_percentiles(
    df: DataFrame, percentiles: Sequence[int], value_col: str
) -> DataFrame:
    """Unpivot the ``p<percentile>`` columns into rows of ``pct`` and ``value_col``."""
    stack_args = ", ".join(f"{p}, p{p}" for p in percentiles)
    stacked_df = df.selectExpr(
        "*", f"stack({len(percentiles)}, {stack_args}) AS (pct, {value_col})"
    )
    return stacked_df.drop(*(f"p{p}" for p in percentiles))


def _value_at(index_sql: str, output_col: str) -> Column:
    """Build an aggregate for the value at an index: the largest one starting at or before it."""
    return expr(
        f"double(max(if(repeats_before <= {index_sql}, value, null))) AS {output_col}"
    )


def _add_small_group_running_total(
    df: DataFrame, keys: Sequence[str], sum_col: str
) -> DataFrame:
    """Add the same columns as ``add_running_totals`` with a plain window, for small groups only."""
    group_window = Window.partitionBy(*keys).orderBy("value")
    preceding_rows = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            f"{sum_col}_before": zeroifnull(F.sum(sum_col).over(preceding_rows)),
            f"{sum_col}_total": F.sum(sum_col).over(all_rows),
        }
    )
