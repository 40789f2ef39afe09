"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from blockgauge.operators.forest import find_roots
from blockgauge.operators.itemsets import compute_subset_supports
from blockgauge.operators.joins import broadcast_if_small, join_broadcast_hot_keys
from blockgauge.operators.ordered import (
    add_row_numbers,
    add_running_totals,
    add_previous_row,
)
from blockgauge.operators.percentiles import (
    approx_weighted_percentiles,
    array_percentiles,
    weighted_percentiles,
)
from blockgauge.operators.selection import get_latest_per_key, get_top_k_per_group
from blockgauge.session import using_settings
from tests.support import assert_same_rows

PERCENTILES = [0, 1, 33, 50, 70, 99, 100]


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = {"hot": 700, "single": 1, "a": 40, "z": 150}
    return {
        key: [(key, n, rng.randint(-3, 9)) for n in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    rows = [row for group in groups.values() for row in group]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "key string, step long, amount long")


@pytest.fixture(scope="module")
def histograms():
    rng = random.Random(3)
    return {
        f"smell{n}": {
            float(value): rng.choice([1, 1, 2, 7, 500])
            for value in rng.sample(range(-50, 5000), rng.choice([1, 2, 3, 10, 400]))
        }
        for n in range(60)
    }


@pytest.fixture(scope="module")
def histogram(spark, histograms):
    rows = [
        (s, v, float(w))
        for s, weights in histograms.items()
        for v, w in weights.items()
    ]
    return spark.createDataFrame(rows, "smell string, value double, weight double")


def test_add_running_totals(grouped, groups):
    expected = []
    for rows in groups.values():
        prefix_sums = [0, *accumulate(amount for _, _, amount in rows)]
        expected += [
            (*row, total, prefix_sums[-1]) for row, total in zip(rows, prefix_sums)
        ]
    assert_same_rows(
        add_running_totals(grouped, ["key"], ["step"], ["amount"]), expected
    )


def test_add_row_numbers(grouped, groups):
    expected = [(*row, row[1] + 1) for rows in groups.values() for row in rows]
    assert_same_rows(add_row_numbers(grouped, ["key"], ["step"], "number"), expected)


def test_add_previous_row(grouped, groups):
    result = add_previous_row(grouped, ["key"], ["step"], ["step", "amount"])
    expected = [
        (*row, *previous_row[1:])
        for rows in groups.values()
        for row, previous_row in zip(rows, [(None,) * 3, *rows])
    ]
    assert_same_rows(result.select(*grouped.columns, "previous.*"), expected)


@pytest.mark.parametrize("group_limit_threshold", ["1000", "2"])
def test_top_k_per_group(spark, grouped, groups, group_limit_threshold):
    expected = [
        (*row, rank)
        for rows in groups.values()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[2], r[1]))[:5], start=1
        )
    ]
    settings = {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit_threshold}
    with using_settings(spark, settings):
        result = get_top_k_per_group(
            grouped, ["key"], [desc("amount"), "step"], 5, "place"
        )
        assert_same_rows(result, expected)


def test_latest_per_key_treats_null_as_oldest(spark):
    rows = [(1, None, 9, "a"), (1, 5, 1, None), (1, 5, 0, "c")]
    rows += [(2, None, 1, "d"), (2, None, 2, "e")]
    updates = spark.createDataFrame(rows, "key int, at int, id int, text string")
    assert_same_rows(
        get_latest_per_key(updates, ["key"], ["at", "id"]), [rows[1], rows[4]]
    )


@pytest.mark.parametrize("resolution", [None, 1_000_000, 1000])
def test_weighted_percentiles_match_numpy_on_repeated_values(
    histogram, histograms, resolution
):
    expected = []
    for smell, weights in histograms.items():
        total_weight = sum(weights.values())
        repeats = [
            resolution * w // total_weight if resolution else w
            for w in weights.values()
        ]
        values = np.repeat(list(weights), repeats)
        cutoffs = np.percentile(
            values, np.maximum(np.array(PERCENTILES) - 1e-9, 0), method="higher"
        )
        expected.append((smell, len(values), *cutoffs.tolist()))
    assert_same_rows(weighted_percentiles(histogram, PERCENTILES, resolution), expected)


def test_approx_percentiles_stay_within_coarse_error_bound(histogram, histograms):
    max_error = 0.1
    estimates = approx_weighted_percentiles(
        histogram, PERCENTILES, max_error, shards=3
    ).collect()
    assert len(estimates) == len(histograms)
    for row in estimates:
        weights = histograms[row.smell]
        assert row.weight == sum(weights.values())
        for p in PERCENTILES:
            weight_below = sum(
                weight for value, weight in weights.items() if value < row[f"p{p}"]
            )
            assert weight_below <= (p / 100 + max_error) * row.weight
            assert 100 * (weight_below + weights[row[f"p{p}"]]) >= p * row.weight


def test_array_percentiles_interpolate(spark):
    rng = random.Random(4)
    arrays = [
        [rng.choice([0.1, rng.random()]) for _ in range(rng.randrange(9))]
        for _ in range(99)
    ]
    rows = [
        (values,) for values in [*arrays, None, [None, float("nan"), float("-inf")]]
    ]
    elements = np.concatenate(arrays)
    result = array_percentiles(
        spark.createDataFrame(rows, "list array<double>"), "list", PERCENTILES
    )
    assert_same_rows(
        result, [(len(elements), *np.percentile(elements, PERCENTILES).tolist())]
    )


@pytest.mark.parametrize("max_rows", [100, 3])
def test_join_broadcast_hot_keys_matches_inner_join(grouped, max_rows):
    lookup = (
        grouped.filter("key <> 'a'")
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.max("step"))
    )
    lookup = lookup.union(lookup.selectExpr("key || '!'", "0", "0"))
    expected = grouped.join(lookup.drop("n"), "key").collect()
    assert_same_rows(
        join_broadcast_hot_keys(grouped, lookup, ["key"], "n", max_rows), expected
    )


def test_only_small_tables_are_broadcast(spark, capsys):
    for row_count, is_broadcast in [(10, True), (11, False)]:
        with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            spark.range(99).join(
                broadcast_if_small(spark.range(row_count), 10), "id"
            ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_find_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(5)
    chain = {n: n - 1 for n in range(1, 700)}
    star = {n: 3 for n in range(1000, 1400)}
    cycles = {2000 + n: 2000 + (n + 1) % 8 for n in range(8)} | {3000: 3001, 3001: 3000}
    path_to_cycle = {n: n + 1 for n in range(1950, 2000)}
    random_graph = {n: rng.randrange(220) for n in range(200)}
    graphs = {"a": chain | star | cycles | path_to_cycle, "b": random_graph}
    expected = []
    for key, parents in graphs.items():
        for node, parent in parents.items():
            ancestor, visited = node, set()
            while ancestor in parents and ancestor not in visited:
                visited.add(ancestor)
                ancestor = parents[ancestor]
            root_and_depth = (
                (None, None) if ancestor in visited else (ancestor, len(visited))
            )
            expected.append((key, node, parent, *root_and_depth))
    edges = spark.createDataFrame(
        [row[:3] for row in expected], ["key", "node", "parent"]
    )
    result = find_roots(edges, ["key"]).select("key", "node", "parent", "top", "depth")
    assert_same_rows(result, expected)


def test_compute_subset_supports(spark):
    rng = random.Random(6)
    mask_counts = Counter(rng.getrandbits(9) for _ in range(60))
    expected = defaultdict(int)
    for mask, count in mask_counts.items():
        for subset in range(2**9):
            if subset & mask == subset:
                expected[subset] += count
    df = spark.createDataFrame(mask_counts.items(), "mask long, projects long")
    assert_same_rows(compute_subset_supports(df, 9), expected.items())
