"""Exact rank statistics, computed on distinct values rather than on rows or pairs of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, sqrt, try_divide

from blockgauge.operators.joins import join_many_to_one
from blockgauge.operators.ordered import add_running_totals
from blockgauge.storage import materialize


def compute_rank_correlations(
    df: DataFrame, keys: Sequence[str], outcome: str, covariates: Sequence[str]
) -> DataFrame:
    """Compute the row count (``measured``) and Spearman's ``rho_<covariate>`` per group.

    Each covariate is correlated with ``outcome``, and ties get their average rank. A correlation is
    null if either column is constant. The input columns must not contain nulls.
    """
    variables = [outcome, *covariates]
    joint_counts_df = materialize(
        df.groupBy(
            *keys, *(col(variable).cast("double") for variable in variables)
        ).agg(count("*").alias("n"))
    )
    marginal_counts_df = (
        joint_counts_df.unpivot([*keys, "n"], variables, "axis", "point")
        .groupBy(*keys, "axis", "point")
        .agg(F.sum("n").alias("n"))
    )
    # The count of lower rows minus higher rows equals the average rank, centred on 0 and doubled.
    ranks_df = materialize(
        add_running_totals(
            marginal_counts_df, [*keys, "axis"], ["point"], ["n"]
        ).selectExpr(
            *keys, "axis", "point", "double(2 * n_before + n - n_total) AS rank"
        )
    )
    ranked_df = joint_counts_df
    num_ranks = ranks_df.count()
    for variable in variables:
        variable_ranks_df = ranks_df.filter(col("axis") == variable)
        lookup_df = variable_ranks_df.selectExpr(
            *keys, f"point AS {variable}", f"rank AS {variable}_rank"
        )
        ranked_df = join_many_to_one(
            ranked_df, lookup_df, [*keys, variable], variables, table_rows=num_ranks
        )

    def sum_rank_products(left: str, right: str) -> Column:
        return expr(f"sum(n * {left}_rank * {right}_rank)")

    def compute_rho(covariate: str) -> Column:
        denominator = sqrt(
            sum_rank_products(outcome, outcome)
            * sum_rank_products(covariate, covariate)
        )
        return try_divide(sum_rank_products(outcome, covariate), denominator).alias(
            f"rho_{covariate}"
        )

    return ranked_df.groupBy(*keys).agg(
        F.sum("n").alias("measured"), *map(compute_rho, covariates)
    )


def cliffs_delta(
    df: DataFrame, keys: Sequence[str], value_col: str, is_treated: Column
) -> DataFrame:
    """Compute the ``controls`` and ``treated`` counts and ``cliffs_delta`` per group.

    Cliff's delta is the fraction of treated-control pairs in which the treated value is higher minus
    the fraction in which it is lower. Groups lacking treated or control rows are omitted.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        count_if(~is_treated).alias("controls"), count_if(is_treated).alias("treated")
    )
    below_minus_above = expr("double(2 * controls_before + controls - controls_total)")
    return (
        add_running_totals(histogram, keys, [value_col], ["controls"])
        .groupBy(*keys)
        .agg(
            F.sum("controls").alias("controls"),
            F.sum("treated").alias("treated"),
            F.sum(col("treated") * below_minus_above).alias("balance"),
        )
        .filter("controls > 0 AND treated > 0")
        .selectExpr(
            *keys, "controls", "treated", "balance / controls / treated AS cliffs_delta"
        )
    )
