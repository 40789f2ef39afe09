"""Skew-resistant running totals and previous-row lookups.

A plain window processes each group in a single task. These operators first range-partition the rows
by sort order into roughly equal parts, so that a large group spans many partitions. Each partition
is windowed independently, and per-partition summary rows carry state across the boundaries.

Group keys must not be null, and the sort key must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from blockgauge.storage import materialize

PARTITION_ID_COLUMN = "_slice"


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add the exclusive running total and the group total for each of ``sum_cols``.

    The new columns are ``<column>_before`` and ``<column>_total``.
    """
    partitioned_df = _assign_range_partitions(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys).orderBy(PARTITION_ID_COLUMN)
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = (
        Window.partitionBy(*keys, PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs, running_totals = [], {}
    for column in sum_cols:
        sum_expr = F.sum(column)
        before_col = f"{column}_before"
        offset_exprs.append(
            zeroifnull(sum_expr.over(preceding_partitions)).alias(before_col)
        )
        offset_exprs.append(sum_expr.over(all_partitions).alias(f"{column}_total"))
        running_totals[before_col] = col(before_col) + zeroifnull(
            sum_expr.over(preceding_rows)
        )

    subtotals_df = partitioned_df.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    offsets_df = subtotals_df.select(*keys, PARTITION_ID_COLUMN, *offset_exprs)
    return (
        partitioned_df.join(offsets_df, [*keys, PARTITION_ID_COLUMN])
        .withColumns(running_totals)
        .drop(PARTITION_ID_COLUMN)
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = add_running_totals(
        df.withColumn(output_col, lit(1)), keys, order_by, [output_col]
    )
    numbered_df = counted_df.withColumn(output_col, col(f"{output_col}_before") + 1)
    return numbered_df.drop(f"{output_col}_before", f"{output_col}_total")


def add_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``; null for a group's first row."""
    partitioned_df = _assign_range_partitions(df, [*keys, *order_by])
    current_row = struct(*columns)
    group_key = struct(*keys)
    sort_key = struct(*keys, *order_by)
    # Emit two boundary rows per partition: its first group key (head) and its last row (tail).
    head = struct(F.min(group_key).alias("key"), lit(None).alias("last"))
    tail = max_by(struct(group_key.alias("key"), current_row.alias("last")), sort_key)
    boundaries_df = partitioned_df.groupBy(PARTITION_ID_COLUMN).agg(
        inline(array(head, tail))
    )
    # Within a group, a partition's head sorts directly after the previous partition's tail.
    previous_tail = lag("last").over(
        Window.partitionBy("key").orderBy(PARTITION_ID_COLUMN, isnotnull("last"))
    )
    heads_df = boundaries_df.withColumn("_carried", previous_tail).filter(
        "last IS NULL"
    )
    partition_lag = lag(current_row).over(
        Window.partitionBy(*keys, PARTITION_ID_COLUMN).orderBy(*order_by)
    )
    return (
        partitioned_df.withColumn("previous", partition_lag)
        # Safe to broadcast: one row per partition.
        .join(
            broadcast(heads_df.select("key.*", PARTITION_ID_COLUMN, "_carried")),
            [*keys, PARTITION_ID_COLUMN],
            "left",
        )
        .withColumn("previous", coalesce("previous", "_carried"))
        .drop(PARTITION_ID_COLUMN, "_carried")
    )


def _assign_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's range partition ID, checkpointed so all readers see the same boundaries."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            PARTITION_ID_COLUMN, spark_partition_id()
        )
    )
