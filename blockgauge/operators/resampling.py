"""Poisson bootstrap: resampling that needs neither a count nor a shuffle of the sampling units.

Each unit is drawn a Poisson(1) number of times, the limit of sampling ``n`` of ``n`` units with
replacement. The draw count is derived from a hash of the unit and replicate, so it is deterministic
across runs, row orders and task retries. Replicate 0 is the original sample.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import exp, factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from blockgauge.functions.names import sql_array
from blockgauge.functions.numbers import scaled_floor_sql
from blockgauge.session import get_shuffle_partitions
from blockgauge.storage import materialize

# A Poisson(1) variate exceeds this with probability below 1e-13.
MAX_DRAWS = 15


def explode_replicates(
    df: DataFrame, unit: str, num_replicates: int, seed: int
) -> DataFrame:
    """Repeat each row for every ``replicate`` that samples its unit, with the number of ``draws``.

    Aggregate the result by replicate so that the exploded rows are combined map-side.
    """
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession))
        .selectExpr("*", f"explode(sequence(0, {num_replicates})) AS replicate")
        .selectExpr("*", f"{_draw_count_sql(unit, seed)} AS draws")
        .filter("draws > 0")
    )


def draw_vector(unit: str, num_replicates: int, seed: int) -> Column:
    """Build the array column ``draws``, holding the unit's draw count in each replicate."""
    draws_sql = _draw_count_sql(unit, seed)
    return expr(
        f"transform(sequence(0, {num_replicates}), replicate -> {draws_sql}) AS draws"
    )


def resampled_sum(value_sql: str, num_replicates: int) -> Column:
    """Build an aggregate that sums ``value_sql`` per replicate over rows with a ``draw_vector``."""
    return expr(
        sql_array(f"sum({value_sql} * draws[{n}])" for n in range(num_replicates + 1))
    )


def resampled_percentiles(
    histogram: DataFrame, percentiles: Sequence[int], resolution: int | None
) -> DataFrame:
    """Compute ``weighted_percentiles`` for each ``replicate``, as rows of ``pct`` and ``value``.

    The histogram holds each value's per-replicate ``weights`` as an array, and all smells must have
    the same total. Each smell's values are streamed in order, with one running total per replicate.
    """
    histogram = materialize(histogram)
    total_weights = next(
        iter(_collect_replicate_totals(histogram, "weights").values()), []
    )
    frequency_sql = (
        scaled_floor_sql("weight", "whole", resolution)
        if resolution
        else "floor(weight)"
    )
    repeats_sql = f"zip_with(weights, wholes, (weight, whole) -> zeroifnull({frequency_sql})) AS repeats"
    frequencies_df = materialize(
        histogram.filter("value IS NOT NULL")
        .withColumn("wholes", lit(total_weights).cast("array<double>"))
        .selectExpr("smell", "double(value) AS value", repeats_sql)
    ).filter("array_max(repeats) > 0")
    target_ranks = {
        smell: (np.outer(percentiles, np.array(entries) - 1) + 99) // 100
        for smell, entries in _collect_replicate_totals(
            frequencies_df, "repeats"
        ).items()
    }

    def select_percentiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offsets = dict.fromkeys(target_ranks, 0)
        for batch in batches:
            for smell in batch["smell"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["smell"], smell))
                ranks = target_ranks[smell]
                counts = rows["repeats"].flatten().to_numpy().reshape(len(rows), -1)
                cumulative = offsets[smell] + counts.cumsum(axis=0)
                pct_idx, replicate_idx = np.nonzero(
                    (offsets[smell] <= ranks) & (ranks < cumulative[-1])
                )
                row_idx = (
                    cumulative[:, replicate_idx] <= ranks[pct_idx, replicate_idx]
                ).sum(axis=0)
                result = rows.drop_columns("repeats").take(row_idx)
                result = result.append_column("replicate", pa.array(replicate_idx))
                yield result.append_column(
                    "pct", pa.array(np.take(percentiles, pct_idx), pa.int32())
                )
                offsets[smell] = cumulative[-1]

    sorted_df = frequencies_df.repartition("smell").sortWithinPartitions(
        "smell", "value"
    )
    return sorted_df.mapInArrow(
        select_percentiles, "smell string, value double, replicate long, pct int"
    )


def _draw_count_sql(unit: str, seed: int) -> str:
    """Build the SQL for the unit's draw count in ``replicate``, by inverting the Poisson(1) CDF."""
    uniform_sql = f"xxhash64({seed}, {unit}, replicate) / {2.0**64}D + 0.5D"
    cdf = accumulate(exp(-1) / factorial(draws) for draws in range(MAX_DRAWS))
    cases = " ".join(
        f"WHEN {uniform_sql} < {probability}D THEN {n}"
        for n, probability in enumerate(cdf)
    )
    return f"CASE WHEN replicate = 0 THEN 1 {cases} ELSE {MAX_DRAWS} END"


def _collect_replicate_totals(df: DataFrame, array_col: str) -> dict[str, list]:
    """Collect the element-wise sum of an array column per smell, with one total per replicate."""
    sums_df = (
        df.select("smell", posexplode(array_col)).groupBy("smell", "pos").sum("col")
    )
    totals: dict[str, list] = {}
    for smell, _, total in sorted(sums_df.collect()):
        totals.setdefault(smell, []).append(total)
    return totals
