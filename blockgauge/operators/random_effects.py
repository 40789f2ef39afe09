"""A count model with a random effect per group, fitted for all smells at once.

A row's count has mean ``effect * mu``, where ``mu = exp(beta . x)``. The effect is shared within a
group; across groups it has mean 1 and variance ``group_variance``. Conditional on the effect, counts
are overdispersed by ``row_variance``, as in a negative binomial model. The two variances must be
estimated separately, or noise in single-row groups would be mistaken for a group effect.

The coefficients solve the generalized estimating equations for that covariance (Liang and Zeger,
1986), and the variances are method-of-moments estimates. The covariance is diagonal plus rank one,
so each iteration needs only per-group sums, regardless of group size.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, when, xxhash64

from blockgauge.functions.names import quote_name, quote_text, sql_array
from blockgauge.operators.joins import find_hot_keys
from blockgauge.operators.regression import (
    ConvergenceError,
    solve_symmetric,
    join_model_parameters,
)
from blockgauge.session import get_shuffle_partitions

# Per-group sums used to estimate the variances. ``y`` and ``m`` are the count and its mean, both
# divided by ``1 + mu`` so that rows with large counts do not dominate.
MOMENT_SUMS = (
    "sum(y - m) AS residual",
    "sum((y - m) * (y - m)) AS residual_squares",
    "sum(m) AS mean",
    "sum(m * m) AS mean_squares",
    "sum(y / (1 + mu)) AS poisson_noise",
    "sum(y * m) AS noise_scale",
)

# Sums over pairs of rows within a group, derived from squared sums to avoid generating the pairs.
PAIR_SUMS = (
    "residual * residual - residual_squares AS residual_pairs",
    "mean * mean - mean_squares AS mean_pairs",
)

# The within-group covariance of residuals estimates the group variance. The row variance is the
# part of the squared residuals not explained by the group effect or Poisson noise.
VARIANCES = (
    "try_divide(sum(residual_pairs / pow(1 + mean, 2)), sum(mean_pairs / pow(1 + mean, 2))) "
    "AS group_variance",
    "try_divide(sum(try_divide(mean_pairs * (residual_squares - poisson_noise) "
    "- mean_squares * residual_pairs, mean * mean)), "
    "sum(try_divide(mean_pairs * noise_scale, mean * mean))) AS row_variance",
)


@dataclass(frozen=True)
class CountModel:
    """Fit state. ``errors`` are standard errors of ``beta``, robust to a misspecified covariance."""

    beta: np.ndarray
    group_variance: float = 0.1
    row_variance: float = 1.0
    errors: np.ndarray | None = None
    last_move: np.ndarray | None = None
    pace: float = 1.0
    converged: bool = False


@contextmanager
def rows_by_group(
    counts: DataFrame, smells: Sequence[str], group: str, row_id: str
) -> Iterator[DataFrame]:
    """Unpivot materialized ``counts`` to one row per smell with non-negative ``instances``.

    The rows are partitioned by group and cached, so that iterations do not have to shuffle them.
    Hot keys are salted with a ``piece`` number, which is null for all other groups. The column is
    omitted if there are no hot keys.
    """
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    if hot_keys := find_hot_keys(counts, [group]):
        salt = when(
            xxhash64(group).isin(hot_keys), pmod(F.hash(row_id), 16 * num_partitions)
        )
        cached_df = (
            counts.withColumn("piece", salt)
            .repartition(num_partitions, group, "piece")
            .persist()
        )
    else:
        cached_df = counts.repartition(num_partitions, group).persist()
    # Unlike ``unpivot``, ``stack`` preserves the partitioning.
    stack_args = ", ".join(
        f"{quote_text(smell)}, {quote_name(smell)}" for smell in smells
    )
    stacked_df = cached_df.selectExpr(
        "*", f"stack({len(smells)}, {stack_args}) AS (smell, instances)"
    )
    try:
        yield stacked_df.drop(*smells).filter("instances >= 0")
    finally:
        cached_df.unpersist()


def fit_count_models(
    df: DataFrame,
    group: str,
    predictors: Sequence[str],
    initial_betas: Mapping[str, Sequence[float]],
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> dict[str, CountModel]:
    """Fit ``instances`` for each ``smell`` in ``initial_betas``, starting from those coefficients.

    ``df`` must come from ``rows_by_group``. A model has ``converged`` when the update to every
    coefficient, and to every variance relative to ``1 + variance``, is below ``tolerance``. Raises
    ``ConvergenceError`` unless all models converge.
    """
    models = {
        smell: CountModel(np.array(beta, dtype=float))
        for smell, beta in initial_betas.items()
    }
    term_indices = range(len(predictors) + 1)
    scores = [f"(observed{i} - effect * expected{i})" for i in term_indices]
    information = (
        f"sum(moment{min(i, j)}{max(i, j)} - variance * trust * expected{i} * expected{j})"
        for i, j in product(term_indices, term_indices)
    )
    agg_exprs = [
        sql_array(f"sum({score})" for score in scores) + " AS score",
        sql_array(f"sum({a} * {b})" for a, b in product(scores, scores))
        + " AS score_products",
        sql_array(information) + " AS information",
        *VARIANCES,
    ]
    for _ in range(max_passes):
        unconverged = {
            smell: model for smell, model in models.items() if not model.converged
        }
        if not unconverged:
            return models
        effects_df = compute_group_effects(df, group, predictors, unconverged)
        for stats in effects_df.groupBy("smell").agg(*map(expr, agg_exprs)).collect():
            models[stats.smell] = _apply_scoring_step(
                models[stats.smell], stats, tolerance
            )
    raise ConvergenceError(f"no count model for {', '.join(unconverged)}")


def compute_group_effects(
    df: DataFrame,
    group: str,
    predictors: Sequence[str],
    models: Mapping[str, CountModel],
) -> DataFrame:
    """Compute the ``rows`` count, predicted ``effect`` and underlying sums per smell and group.

    The effect is the group's ratio of observed to expected instances, shrunk towards 1. Groups with
    less data are shrunk more.
    """
    keys = ["smell", "variance", group]
    terms = dict(enumerate(["1", *predictors]))
    parameters = {
        s: [m.group_variance, m.row_variance, *m.beta] for s, m in models.items()
    }
    eta = " + ".join(f"model[{i + 2}] * {term}" for i, term in terms.items())
    agg_exprs = [
        "count(*) AS rows",
        *MOMENT_SUMS,
        *(
            f"sum(weight * instances * {term}) AS observed{i}"
            for i, term in terms.items()
        ),
        *(f"sum(weight * mu * {term}) AS expected{i}" for i, term in terms.items()),
        *(
            f"sum(weight * mu * {terms[i]} * {terms[j]}) AS moment{i}{j}"
            for i, j in combinations_with_replacement(terms, 2)
        ),
    ]
    is_salted = "piece" in df.columns
    sums_df = (
        join_model_parameters(df, parameters)
        .selectExpr(
            "*",
            "model[0] AS variance",
            f"exp({eta}) AS mu",
            "1 / (1 + model[1] * mu) AS weight",
            "instances / (1 + mu) AS y",
            "mu / (1 + mu) AS m",
        )
        .groupBy([*keys, "piece"] if is_salted else keys)
        .agg(*map(expr, agg_exprs))
    )
    if is_salted:
        unsalted_df, salted_df = (
            sums_df.filter(f"piece IS {check}").drop("piece")
            for check in ("NULL", "NOT NULL")
        )
        sums_df = unsalted_df.union(
            salted_df.groupBy(*keys).agg(*map(F.sum, salted_df.drop(*keys).columns))
        )
    return sums_df.selectExpr(
        "*",
        *PAIR_SUMS,
        "1 / (1 + variance * expected0) AS trust",
        "trust * (1 + variance * observed0) AS effect",
    )


def _apply_scoring_step(model: CountModel, stats: Row, tolerance: float) -> CountModel:
    """Apply a Fisher scoring step of at most 1 per coefficient, halving the step size on reversal."""
    shape = (len(model.beta),) * 2
    inverse_information = solve_symmetric(
        np.reshape(stats.information, shape), np.eye(shape[0])
    )
    beta_step = inverse_information @ stats.score
    covariance = (
        inverse_information
        @ np.reshape(stats.score_products, shape)
        @ inverse_information
    )
    variances = np.array([model.group_variance, model.row_variance])
    variance_step = (
        np.maximum([stats.group_variance or 0, stats.row_variance or 0], 0) - variances
    )
    update = np.concatenate([beta_step, variance_step / (1 + variances)])
    is_oscillating = model.last_move is not None and update @ model.last_move < 0
    step_size = model.pace / 2 if is_oscillating else min(1.5 * model.pace, 1.0)
    return CountModel(
        model.beta + step_size * beta_step / max(1.0, *np.abs(beta_step)),
        *(variances + step_size * variance_step),
        errors=np.sqrt(np.maximum(np.diag(covariance), 0)),
        last_move=update,
        pace=step_size,
        converged=bool(np.abs(update).max() < tolerance),
    )
