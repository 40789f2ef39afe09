"""Weighted k-means with restarts.

Clustering quality depends on initialization, so several k-means|| runs are fitted concurrently on
all points, and the best one is refined until its cluster assignments converge.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr

from blockgauge.functions.names import quote_name, sql_array
from blockgauge.operators.regression import ConvergenceError
from blockgauge.sources.tables import run_concurrently

RESTARTS, RESTART_STEPS = 12, 15


@dataclass(frozen=True)
class KMeansResult:
    """A fitted clustering: ``centres`` determine assignments; ``means`` are the cluster means."""

    axes: Sequence[str]
    centres: np.ndarray
    means: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster``, the ``squared_distance`` to its mean, and the ``nearest`` mean."""
        centroids = {"_to_centres": self.centres, "_to_means": self.means}
        distances_df = points.selectExpr(
            "*", *(f"{self._distances(centroids[n])} AS {n}" for n in centroids)
        )
        return distances_df.selectExpr(
            "*",
            "int(array_position(_to_centres, array_min(_to_centres)) - 1) AS cluster",
            "_to_means[cluster] AS squared_distance",
            "int(array_position(_to_means, array_min(_to_means)) - 1) AS nearest",
        ).drop(*centroids)

    def _distances(self, centroids: np.ndarray) -> str:
        """Build the SQL array of squared distances from a point to each centroid."""
        axes = [quote_name(axis) for axis in self.axes]
        diffs = (
            [f"({axis} - {x!r}D)" for axis, x in zip(axes, centroid)]
            for centroid in centroids.tolist()
        )
        distances_sql = sql_array(
            " + ".join(f"{d} * {d}" for d in axis_diffs) for axis_diffs in diffs
        )
        return f"cast({distances_sql} AS array<double>)"


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    tolerance: float = 0.005,
    seed: int = 0,
    max_passes: int = 200,
) -> KMeansResult:
    """Fit weighted k-means to distinct, materialized points with a ``weight`` column.

    The fit converges when the fraction of total weight closer to another cluster's mean than to its
    own is at most ``tolerance``. Returns ``k`` clusters, or one per point if there are fewer points.
    """
    initial_centres = _best_start(points, feature_cols, k, seed)
    model = KMeansResult(feature_cols, initial_centres, initial_centres)
    has_valid_means = False
    mean_sql = sql_array(
        f"sum(weight * {quote_name(name)}) / sum(weight)" for name in feature_cols
    )
    reassigned_weight_sql = "sum(if(nearest = cluster, 0, weight))"
    agg_exprs = [
        "sum(weight) AS weight",
        f"{reassigned_weight_sql} AS moved",
        f"{mean_sql} AS mean",
    ]
    for _ in range(max_passes):
        grouped = model.assign(points).groupBy("nearest")
        clusters = sorted(grouped.agg(*map(expr, agg_exprs)).collect())
        if (
            has_valid_means
            and sum(c.moved - tolerance * c.weight for c in clusters) <= 0
        ):
            return model
        means = [c.mean for c in clusters]
        has_valid_means = len(clusters) == len(initial_centres)
        if not has_valid_means:
            # Reseed empty clusters with the points farthest from their cluster mean.
            farthest_df = model.assign(points).orderBy(desc("squared_distance"))
            means += farthest_df.select(*map(quote_name, feature_cols)).take(
                len(initial_centres) - len(means)
            )
        model = KMeansResult(feature_cols, model.means, np.array(means))
    raise ConvergenceError("the clusters did not settle")


def _best_start(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Return the centres of the restart with the lowest weighted sum of squared distances."""
    coordinates = array(*map(quote_name, feature_cols))
    if len(first_rows := points.select(coordinates).take(k + 1)) <= k or k == 1:
        return np.array(sorted(row[0] for row in first_rows)[:k]).reshape(
            -1, len(feature_cols)
        )
    features_df = points.select(
        array_to_vector(coordinates).alias("features"), "weight"
    )

    def fit_restart(restart: int) -> tuple[float, list]:
        options = dict(k=k, weightCol="weight", maxIter=RESTART_STEPS, tol=0.01)
        model = KMeans(seed=seed * RESTARTS + restart, **options).fit(features_df)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    results = run_concurrently(
        points.sparkSession, {n: partial(fit_restart, n) for n in range(RESTARTS)}
    )
    _, centres = min(results.values())
    # A run may return fewer than k centres. Pad with duplicates, which get no points and are reseeded.
    return np.array(sorted(centres) + centres[:1] * (k - len(centres)))
