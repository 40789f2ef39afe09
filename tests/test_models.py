"""Test the models against reference computations, known parameters and held-out creators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from blockgauge.operators import joins, kmeans
from blockgauge.operators.random_effects import (
    fit_count_models,
    compute_group_effects,
    rows_by_group,
)
from blockgauge.operators.regression import (
    ConvergenceError,
    fit_least_squares,
    fit_ridge_logistic,
)
from blockgauge.plans import classifier, models
from blockgauge.sources.tables import read_collections
from tests.support import SMELLS, assert_same_rows, query_populations


def build_design_matrix(*predictors) -> np.ndarray:
    return np.column_stack([np.ones(len(predictors[0])), *predictors]).astype(float)


def logistic_gradient(x, trials, successes, beta) -> np.ndarray:
    return x.T @ (trials / (1 + np.exp(-x @ beta)) - successes) + beta * [0, 1, 1]


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    ranks = scores.rank()[is_positive]
    num_positive = is_positive.sum()
    return (
        (ranks.sum() - num_positive * (num_positive + 1) / 2)
        / num_positive
        / (~is_positive).sum()
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_growth_regression_matches_numpy_least_squares(spark, data_dir):
    counts = query_populations(data_dir, "FROM original_values WHERE instances >= 0")
    expected = []
    for smell in SMELLS:
        rows = counts[counts.smell == smell]
        fit = [None] * 4
        if rows.instances.nunique() > 1:
            y = np.log1p(rows.instances.to_numpy(float))
            x = build_design_matrix(np.log(rows.bloc), rows.mastery_total)
            beta, (rss,), *_ = np.linalg.lstsq(x, y)
            fit = [*beta.tolist(), float(1 - rss / y.var() / len(y))]
        expected.append((smell, len(rows), *fit))
    assert_same_rows(models.smell_growth_regression(spark, data_dir), expected)


def test_least_squares_returns_nulls_for_rank_deficient_data(spark):
    rows = [("collinear", float(n % 3), 0.1 * n, 0.3 * n + 1) for n in range(50)]
    rows += [("constant", float(n % 3), 0.1 * n, 0.7) for n in range(50)]
    rows += [("two points", 1.0, 0.3, 5.0), ("two points", 2.0, 0.9, 3.0)]
    fits = fit_least_squares(
        spark.createDataFrame(rows, ["smell", "y", "a", "b"]), "y", "a", "b"
    )
    assert [row[2:] for row in fits.collect()] == [(None,) * 4] * 3


def test_odds_model_converges_to_zero_gradient(spark, data_dir):
    values = query_populations(data_dir, "FROM original_values")
    fits = sorted(models.smell_odds_model(spark, data_dir).collect())
    assert [fit.smell for fit in fits] == SMELLS
    for smell, projects_with_smell, *odds in fits:
        rows = values[values.smell == smell]
        assert projects_with_smell == rows.found.sum()
        if rows.found.nunique() < 2:
            assert odds == [None] * 3
        else:
            x = build_design_matrix(np.log2(rows.bloc), rows.mastery_total)
            assert (
                np.abs(logistic_gradient(x, 1, rows.found.values, np.log(odds))).max()
                < 1e-6
            )


def test_ridge_logistic_converges_on_separable_data(spark):
    counts = pd.DataFrame(
        {"smell": "s", "a": range(12), "b": 7, "trials": [10**7] * 11 + [3]}
    )
    counts["successes"] = counts.trials * (counts.a == 11)
    beta = fit_ridge_logistic(spark.createDataFrame(counts), ["a", "b"])["s"]
    x = build_design_matrix(counts.a, counts.b)
    gradient = logistic_gradient(x, counts.trials.values, counts.successes.values, beta)
    assert np.abs(gradient).max() < 1e-6


def test_classifier_beats_size_baseline_and_is_saved(spark, typical_dir, tmp_path):
    result = classifier.mastery_classifier(spark, typical_dir, str(tmp_path))
    sizes = query_populations(
        typical_dir,
        "SELECT creator, avg(ln(bloc)) AS size FROM joined "
        "WHERE origin = 'original' AND PS.script > 0 AND bloc > 0 GROUP BY creator",
    )
    test_set = result.where("role = 'test'").toPandas().merge(sizes)
    auc = area_under_roc(test_set.probability, test_set.proficient)
    assert auc > area_under_roc(test_set["size"], test_set.proficient)
    assert pd.read_parquet(tmp_path / "model_quality").area_under_roc[
        0
    ] == pytest.approx(auc)

    features = classifier.build_creator_features(**read_collections(spark, typical_dir))
    saved_model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(classifier.score_creators(saved_model, features), result.collect())


def test_classifier_scores_every_creator(spark, data_dir):
    expected = query_populations(
        data_dir,
        """SELECT creator, CASE WHEN a.mastery.total IS NULL THEN 'unscored'
                                WHEN mod(min(m._id), 5) = 0 THEN 'test' ELSE 'train' END,
                  (a.mastery.total BETWEEN 15 AND 21)::VARCHAR
           FROM metadata m JOIN reports USING (_id) JOIN metrics USING (_id)
           LEFT JOIN accounts a ON a._id = creator
           WHERE original = m._id AND creator IS NOT NULL
             AND PS.script > 0 AND PS.bloc > 0 AND isfinite(PS.bloc)
           GROUP BY creator, a.mastery.total""",
    )
    scores = classifier.mastery_classifier(spark, data_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    roles = scores.selectExpr("creator", "role", "string(proficient)")
    assert_same_rows(roles, expected.values.tolist())


@pytest.mark.parametrize("proficient", [True, False])
def test_classifier_handles_single_class_training_data(spark, odd_dir, proficient):
    features = classifier.build_creator_features(**read_collections(spark, odd_dir))
    model = classifier.fit_classifier(features.where(f"proficient = {proficient}"))
    scores = classifier.score_creators(model, features).collect()
    assert {row.probability for row in scores} == {float(proficient)}


def test_profile_clusters_converge_near_reference_kmeans_cost(
    spark, data_dir, tmp_path
):
    assignments = models.smell_profile_clusters(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assignments = assignments.sort_values("project_id")
    values = query_populations(
        data_dir,
        "SELECT _id, smell, ln(1 + greatest(instances, 0)) AS x FROM original_values",
    )
    assert list(assignments.project_id) == sorted(set(values["_id"]))
    if values.empty:
        return
    points = values.pivot(index="_id", columns="smell", values="x").values
    means = np.array(
        [points[assignments.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = squared_distances(points, means)
    assigned_distances = distances[np.arange(len(points)), assignments.cluster]
    assert assignments.squared_distance.values == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99

    rng = np.random.default_rng(0)
    reference_costs = []
    for _ in range(10):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(60):
            nearest = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[nearest == n].mean(axis=0) for n in set(nearest)]
            )
        reference_costs.append(squared_distances(points, centroids).min(axis=1).sum())
    assert assigned_distances.sum() <= 1.03 * min(reference_costs)

    profiles = pd.read_parquet(tmp_path / "cluster_profiles").sort_values("cluster")
    assert list(profiles.projects) == list(np.bincount(assignments.cluster))
    assert profiles[[smell.lower() for smell in SMELLS]].values == pytest.approx(means)


def test_kmeans_handles_fewer_points_than_clusters(spark):
    points = spark.createDataFrame([(0.0, 9), (1.0, 1), (5.0, 2)], ["x", "weight"])
    assignments = kmeans.fit_kmeans(points, ["x"], 5).assign(points).collect()
    assert {row.cluster: row.squared_distance for row in assignments} == {
        0: 0,
        1: 0,
        2: 0,
    }


def test_kmeans_reinitializes_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_best_start", lambda *_: np.array([[0.0], [99.0], [98.0]])
    )
    points = spark.createDataFrame(
        [(float(x), 1) for x in (0, 1, 5, 6, 20)], ["x", "weight"]
    )
    assert sorted(kmeans.fit_kmeans(points, ["x"], 3).means.ravel()) == [0.5, 5.5, 20]


@pytest.mark.parametrize("hot_rows", [5_000, 50_000])
def test_count_model_recovers_known_parameters(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(joins, "HOT_ROWS", hot_rows)
    rng = np.random.default_rng(0)
    creator = np.concatenate([np.zeros(10_000, int), rng.integers(1, 4000, 20_000)])
    true_effects = rng.gamma(2, 0.5, 4000)
    skill = rng.integers(1, 22, 4000)[creator]
    size = rng.normal(4, 1, len(creator))
    mean = np.exp(-3 + 0.9 * size - 0.04 * skill)
    rows = pd.DataFrame({"creator": creator, "size": size, "skill": skill})
    rows["habitual"] = rng.poisson(mean * rng.gamma(true_effects[creator] / 0.3, 0.3))
    rows["accidental"] = rng.poisson(mean * rng.gamma(1, 1, len(creator)))
    initial_betas = dict.fromkeys(["habitual", "accidental"], (-4, 1, 0))
    projects = spark.createDataFrame(rows.reset_index())
    with rows_by_group(projects, list(initial_betas), "creator", "index") as counts:
        with pytest.raises(ConvergenceError):
            fit_count_models(
                counts, "creator", ["size", "skill"], initial_betas, max_passes=1
            )
        fits = fit_count_models(counts, "creator", ["size", "skill"], initial_betas)
        effects = compute_group_effects(counts, "creator", ["size", "skill"], fits)
        effects = effects.where("smell = 'habitual'").toPandas()
    for smell, variances in {"habitual": (0.5, 0.3), "accidental": (0, 1)}.items():
        fit = fits[smell]
        assert fit.converged
        assert np.all(np.abs(fit.beta - [-3, 0.9, -0.04]) < 3 * fit.errors)
        assert np.all(fit.errors < [0.1, 0.02, 0.01])
        assert (fit.group_variance, fit.row_variance) == pytest.approx(
            variances, abs=0.06
        )
    assert sorted(effects.rows) == sorted(rows.creator.value_counts())
    assert np.corrcoef(effects.effect, true_effects[effects.creator])[0, 1] > 0.8


def test_creator_effect_model_covers_every_smell_and_creator(spark, data_dir, tmp_path):
    counts = query_populations(data_dir, "FROM original_values WHERE instances >= 0")
    fits = sorted(models.creator_effect_model(spark, data_dir, str(tmp_path)).collect())
    effects = pd.read_parquet(tmp_path / "creator_habits")
    assert [fit.smell for fit in fits] == SMELLS
    assert (effects.habit > 0).all()
    for fit in fits:
        rows = counts[counts.smell == fit.smell]
        assert (fit.measured, fit.creators) == (len(rows), rows.creator.nunique())
        if rows.instances.sum() == 0:
            assert fit.intercept is None
        else:
            assert fit.converged
            assert set(effects.creator[effects.smell == fit.smell]) == set(rows.creator)
