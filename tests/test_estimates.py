"""Test that approximate and sampled results stay within their documented error bounds."""

import numpy as np
import pytest

from blockgauge import Corpus
from blockgauge.operators.percentiles import unpivot_percentiles, weighted_percentiles
from blockgauge.operators.resampling import resampled_percentiles
from blockgauge.plans import creators, sampling, scripts, thresholds
from blockgauge.session import using_settings
from blockgauge.sources.tables import read_collections
from tests.support import SMELLS, assert_same_rows, query_populations


def assert_within_rank_error(values, weights, estimate, pct):
    assert estimate in values
    assert weights[values < estimate].sum() <= (pct + 1) / 100 * weights.sum()
    assert weights[values <= estimate].sum() >= (pct - 1) / 100 * weights.sum()


def test_approx_thresholds_are_within_rank_error(spark, data_dir):
    cohort_pdf = query_populations(
        data_dir, "FROM cohort_values WHERE value IS NOT NULL"
    )
    rows = sorted(thresholds.approx_weighted_thresholds(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (smell, pct) for smell in SMELLS for pct in (70, 80, 90)
    ]
    for row in rows:
        smell_pdf = cohort_pdf[cohort_pdf.smell == row.smell]
        assert row.blocks == smell_pdf.bloc.sum()
        if smell_pdf.empty:
            assert row.threshold is None
        else:
            assert_within_rank_error(
                smell_pdf.value.values, smell_pdf.bloc.values, row.threshold, row.pct
            )


def test_approx_deciles_are_within_rank_error(spark, data_dir):
    unnest_sql = " UNION ALL ".join(
        f"SELECT mastery_level, '{name}' AS measure, unnest({name})::DOUBLE AS value FROM originals"
        for name in scripts.ARRAY_COLUMNS
    )
    elements_pdf = query_populations(
        data_dir, f"FROM ({unnest_sql}) WHERE isfinite(value)"
    )
    groups = dict(list(elements_pdf.groupby(["mastery_level", "measure"]).value))
    rows = scripts.approx_array_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (*g, p) for g in groups for p in range(10, 100, 10)
    ]
    for row in rows:
        values = groups[row.mastery_level, row.measure].values
        assert row.elements == len(values)
        assert_within_rank_error(values, np.ones(len(values)), row.estimate, row.pct)


def test_approx_distinct_creators_are_within_relative_error(spark, data_dir):
    exact = query_populations(
        data_dir,
        "SELECT smell, coalesce(size_level, 'all'), count(*), count(DISTINCT creator) "
        "FROM analyzed_values WHERE found GROUP BY smell, ROLLUP (size_level) ORDER BY ALL",
    ).values.tolist()
    rows = sorted(creators.approx_distinct_creators(spark, data_dir).collect())
    assert [list(row[:3]) for row in rows] == [row[:3] for row in exact]
    assert [row.creators for row in rows] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_review_sample_is_uniform_within_strata(spark, data_dir):
    population_pdf = query_populations(
        data_dir, "FROM original_values WHERE found ORDER BY _id"
    )
    sample = sampling.stratified_review_sample(spark, data_dir).collect()
    percent_ranks = []
    for stratum, ids in population_pdf.groupby(["smell", "size_level"])["_id"]:
        stratum_sample = [
            row for row in sample if (row.smell, row.size_level) == stratum
        ]
        assert sorted(row.draw for row in stratum_sample) == list(
            range(1, min(30, len(ids)) + 1)
        )
        assert len({row.project_id for row in stratum_sample}) == len(stratum_sample)
        assert {row.stratum_size for row in stratum_sample} == {len(ids)}
        percent_ranks += [
            (list(ids).index(row.project_id) + 0.5) / len(ids) for row in stratum_sample
        ]
    assert len(percent_ranks) == len(sample)
    assert (
        abs(sum(percent_ranks) - len(percent_ranks) / 2)
        <= 1.2 * len(percent_ranks) ** 0.5
    )


def draw_bootstrap_counts(num_units: int, num_replicates: int) -> np.ndarray:
    return np.random.default_rng(0).multinomial(
        num_units, np.full(num_units, 1 / num_units), num_replicates
    )


def test_prevalence_errors_match_cluster_bootstrap_by_creator(spark, data_dir):
    values_pdf = query_populations(data_dir, "FROM original_values")
    rows = sorted(sampling.prevalence_bootstrap_error(spark, data_dir).collect())
    if values_pdf.empty:
        assert rows == [(smell, None, None) for smell in SMELLS]
        return
    found_counts = values_pdf.pivot_table("found", "creator", "smell", "sum")[
        SMELLS
    ].values
    total_counts = values_pdf.pivot_table("found", "creator", "smell", "count")[
        SMELLS
    ].values
    draws = draw_bootstrap_counts(len(found_counts), 5000)
    standard_errors = (100 * (draws @ found_counts) / (draws @ total_counts)).std(
        axis=0
    )
    assert [row.freq_pct for row in rows] == pytest.approx(
        100 * found_counts.sum(0) / total_counts.sum(0)
    )
    assert [row.standard_error for row in rows] == pytest.approx(
        standard_errors, rel=0.15
    )


def test_confidence_intervals_contain_exact_thresholds(spark, data_dir):
    exact = {
        row.smell: row
        for row in thresholds.weighted_thresholds(spark, data_dir).collect()
    }
    rows = sampling.threshold_bootstrap_intervals(spark, data_dir).collect()
    assert len(rows) == 39
    for row in rows:
        assert row.threshold == exact[row.smell][f"p{row.pct}"]
        if row.threshold is None:
            assert (row.lower, row.upper, row.replicates) == (None, None, 0)
        else:
            assert row.lower <= row.threshold <= row.upper


@pytest.mark.parametrize("resolution", [None, 50])
def test_resampled_percentiles_match_weighted_percentiles_per_replicate(
    spark, resolution
):
    weights = np.random.default_rng(0).poisson(1, (30, 6)) * 1.0
    percents = [10, 70, 100]
    rows = [
        (s, n or None, w)
        for s in "ab"
        for n, w in enumerate(weights.tolist(), -(s == "b"))
    ]
    histogram_df = spark.createDataFrame(
        rows, "smell string, value long, weights array<double>"
    )
    exploded_df = histogram_df.selectExpr(
        "smell", "value", "posexplode(weights) AS (replicate, weight)"
    )
    expected_df = weighted_percentiles(exploded_df, percents, resolution, ["replicate"])
    actual_df = resampled_percentiles(histogram_df, percents, resolution)
    expected_df = unpivot_percentiles(expected_df, percents, "value").select(
        actual_df.columns
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(actual_df, expected_df.collect())


def test_threshold_intervals_match_cluster_bootstrap_by_creator(spark, typical_dir):
    cohort_pdf = query_populations(typical_dir, "FROM cohort_values")
    intervals = sampling.threshold_bootstrap_intervals(spark, typical_dir).collect()
    for smell, smell_pdf in cohort_pdf.groupby("smell"):
        weights = smell_pdf.pivot_table("bloc", "creator", "value", "sum", fill_value=0)
        cum_weights = (
            draw_bootstrap_counts(len(weights), 2000) @ weights.values
        ).cumsum(axis=1)
        for row in (row for row in intervals if row.smell == smell):
            resampled = weights.columns[
                (cum_weights > row.pct / 100 * cum_weights[:, -1:]).argmax(axis=1)
            ]
            assert ((row.lower <= resampled) & (resampled <= row.upper)).mean() > 0.88
            assert ((row.lower < resampled) & (resampled < row.upper)).mean() < 0.99


@pytest.mark.parametrize(
    "analysis", [sampling.review_sample, sampling.prevalence_errors]
)
def test_sampling_is_independent_of_row_order(spark, odd_dir, analysis):
    tables = read_collections(spark, odd_dir)
    shuffled = {name: df.repartition(7) for name, df in tables.items()}
    assert_same_rows(
        analysis(Corpus.of(**shuffled)), analysis(Corpus.of(**tables)).collect()
    )
