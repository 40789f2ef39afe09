"""Latest-row and top-k selection without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, pmod, struct

from blockgauge.functions.names import quote_name
from blockgauge.functions.numbers import ColumnOrName
from blockgauge.session import get_shuffle_partitions


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order_by`` (nulls sort first).

    This uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    payload = struct(*(quote_name(name) for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*map(quote_name, df.columns))


def get_top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Up to the window group limit threshold, Spark keeps only each task's top ``k`` rows per group
    before the shuffle. Above it, an initial pass over salted groups serves the same purpose.
    """

    def filter_top_k(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.withColumn(
            "_salt", pmod(F.hash("*"), get_shuffle_partitions(df.sparkSession))
        )
        df = filter_top_k(salted_df, [*keys, "_salt"]).drop("_salt")
    return filter_top_k(df, keys)
