"""Regressions on two predictors, fitted for all smells at once.

All aggregation runs in Spark. Only a few summary statistics per smell are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, count, covar_pop, expr

from blockgauge.functions.names import sql_array

# Predictors are collinear if one leaves less than this fraction of the other's variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12

# Newton's method converges quadratically, so it can stop after a step smaller than LAST_STEP.
# A relative loss increase within SUMMING_NOISE is summation rounding error, not a worse fit.
LAST_STEP, SUMMING_NOISE = 1e-6, 1e-10


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of iterations."""


def join_model_parameters(
    df: DataFrame, models: Mapping[str, Sequence[float]], how: str = "inner"
) -> DataFrame:
    """Broadcast-join each smell's parameters to its rows as the array column ``model``."""
    parameters = pa.array(
        [list(model) for model in models.values()], pa.list_(pa.float64())
    )
    table = pa.table(
        {"smell": pa.array(list(models), pa.string()), "model": parameters}
    )
    return df.join(broadcast(df.sparkSession.createDataFrame(table)), "smell", how)


def fit_least_squares(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Fit OLS per smell, returning ``measured``, ``intercept``, each ``<x>_slope`` and ``r_squared``.

    ``measured`` is the row count. The fit is solved in closed form from one pass of centred moments,
    and is null if the solution is not unique or ``y`` is constant.
    """
    non_constant_sql = " AND ".join(
        f"min({name}) < max({name})" for name in (y, x1, x2)
    )
    columns = {"1": x1, "2": x2, "y": y}
    covariances = [
        covar_pop(columns[a], columns[b]).alias(f"s{a}{b}")
        for a, b in combinations_with_replacement(columns, 2)
    ]
    determinant = "s11 * s22 - s12 * s12"
    return (
        df.groupBy("smell")
        .agg(
            count("*").alias("measured"),
            expr(f"{non_constant_sql} AS varies"),
            *(avg(name).alias(name) for name in (y, x1, x2)),
            *covariances,
        )
        .selectExpr(
            "*",
            f"if(varies AND {determinant} > {COLLINEARITY_TOLERANCE} * s11 * s22, {determinant}, null) AS det",
            "(s1y * s22 - s2y * s12) / det AS b1",
            "(s2y * s11 - s1y * s12) / det AS b2",
        )
        .selectExpr(
            "smell",
            "measured",
            f"{y} - b1 * {x1} - b2 * {x2} AS intercept",
            f"b1 AS {x1}_slope",
            f"b2 AS {x2}_slope",
            "try_divide(b1 * s1y + b2 * s2y, syy) AS r_squared",
        )
    )


def fit_ridge_logistic(
    counts_df: DataFrame,
    predictors: Sequence[str],
    penalty: float = 1.0,
    max_passes: int = 200,
) -> dict[str, np.ndarray]:
    """Fit a logistic regression to ``successes`` of ``trials``; return each smell's coefficients.

    The intercept and slopes minimize the negative log likelihood plus ``penalty / 2`` times the
    squared slopes. Each Newton step is one aggregation over ``counts_df``, which should be
    materialized; a step that increases the loss is halved. Smells with only one class are omitted.
    """
    ridge = penalty * np.diag([0.0] + [1.0] * len(predictors))
    candidates = {
        smell: np.array(
            [np.log(successes / (trials - successes))] + [0.0] * len(predictors)
        )
        for smell, successes, trials in counts_df.groupBy("smell")
        .sum("successes", "trials")
        .collect()
        if 0 < successes < trials
    }
    accepted, converged = {}, {}
    for _ in range(max_passes):
        if not candidates:
            return converged
        for smell, loss, gradient, hessian in _aggregate_logistic_terms(
            counts_df, predictors, candidates
        ).collect():
            beta = candidates.pop(smell)
            loss += beta @ ridge @ beta / 2
            previous_beta, previous_loss = accepted.get(smell, (beta, loss))
            if loss > previous_loss * (1 + SUMMING_NOISE):
                candidates[smell] = (beta + previous_beta) / 2
                continue
            accepted[smell] = beta, loss
            step = solve_symmetric(
                np.reshape(hessian, ridge.shape) + ridge, gradient + ridge @ beta
            )
            if np.abs(step).max() < LAST_STEP:
                converged[smell] = beta - step
            else:
                candidates[smell] = beta - step
    raise ConvergenceError(f"no logistic fit for {', '.join(candidates)}")


def solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a symmetric system by diagonally scaled pseudoinverse, ignoring singular directions."""
    scale = np.sqrt(np.maximum(np.diag(matrix), 1e-300))
    scale_matrix = np.outer(scale, scale)
    return (
        np.linalg.pinv(
            matrix / scale_matrix, rcond=COLLINEARITY_TOLERANCE, hermitian=True
        )
        / scale_matrix
        @ rhs
    )


def _aggregate_logistic_terms(
    counts_df: DataFrame, predictors: Sequence[str], models: Mapping[str, np.ndarray]
) -> DataFrame:
    """Compute the negative log likelihood, gradient and Hessian of each smell's model."""
    terms = ["1", *predictors]
    eta = " + ".join(f"model[{i}] * {term}" for i, term in enumerate(terms))
    agg_exprs = [
        "sum(trials * (greatest(eta, 0) + log1p(exp(-abs(eta)))) - successes * eta)",
        sql_array(f"sum((trials * chance - successes) * {a})" for a in terms),
        sql_array(
            f"sum(trials * chance * (1 - chance) * {a} * {b})"
            for a in terms
            for b in terms
        ),
    ]
    return (
        join_model_parameters(counts_df, models)
        .selectExpr("*", f"{eta} AS eta", "1 / (1 + exp(-eta)) AS chance")
        .groupBy("smell")
        .agg(*map(expr, agg_exprs))
    )
