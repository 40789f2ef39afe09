"""Joins that handle skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from blockgauge.session import get_shuffle_partitions
from blockgauge.storage import materialize

# Maximum row count at which a narrow table is broadcast.
BROADCAST_ROWS = 500_000

# A key is hot if it has at least ``HOT_ROWS`` rows, estimated by sampling a ``HOT_SAMPLE`` fraction.
# No key outside the top ``HOT_KEYS`` can account for more than 0.1% of the rows.
HOT_ROWS = 20_000
HOT_SAMPLE = 0.01
HOT_KEYS = 1_000


def join_many_to_one(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table with unique keys, distributing hot keys across tasks.

    The lookup is broadcast if its row count, ``table_rows``, is given and small enough. A regular
    join is used if either side is below Spark's broadcast threshold or no key is hot. Otherwise,
    facts with hot keys are salted by their ``spread`` columns, and the matching lookup rows are
    replicated for every salt. Hot keys are detected by sampling, which affects only partitioning,
    never the result. Pass ``like`` to sample a cheaper DataFrame with a similar key distribution.
    """
    keys = list(keys)
    if table_rows is not None and table_rows <= BROADCAST_ROWS:
        return facts.join(broadcast(lookup), keys, how)
    sample_source = facts if like is None else like
    hot_keys = (
        []
        if _is_broadcastable(lookup) or _is_broadcastable(sample_source)
        else find_hot_keys(sample_source, keys)
    )
    if not hot_keys:
        return facts.join(lookup, keys, how)
    is_hot = xxhash64(*(col(k).try_cast(facts.schema[k].dataType) for k in keys)).isin(
        hot_keys
    )
    # Salts hash to arbitrary partitions, so balancing the load takes many more salts than partitions.
    n_salts = when(
        is_hot, max(4 * get_shuffle_partitions(facts.sparkSession), 256)
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*spread), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_broadcast_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency: str,
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join facts to a lookup table with unique keys and per-key fact counts in ``frequency``.

    A small lookup is broadcast in full. For a large one, only the most frequent keys are broadcast,
    so that most facts avoid a shuffle. The rest are shuffled, and none of their keys accounts for
    more than ``1 / max_rows`` of the facts.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    if lookup.count() <= max_rows:
        return facts.join(broadcast(lookup.drop(frequency)), keys)
    is_hot = col(frequency) > lookup.select(F.sum(frequency) / max_rows).scalar()
    hot_lookup = broadcast(lookup.filter(is_hot).drop(frequency))
    cold_joined = facts.join(hot_lookup, keys, "left_anti").join(
        lookup.drop(frequency), keys
    )
    return facts.join(hot_lookup, keys).unionByName(cold_joined)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it has at most ``max_rows`` rows."""
    materialized = materialize(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``updates`` plus the rows of ``target`` that have no matching key in ``updates``."""
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return updates.unionByName(unchanged, allowMissingColumns=True)


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, estimated from a sample. Null is treated as a regular key."""
    counts = facts.sample(HOT_SAMPLE, seed=0).groupBy(xxhash64(*keys)).count()
    hot_counts = counts.filter(col("count") >= HOT_ROWS * HOT_SAMPLE).orderBy(
        desc("count")
    )
    return [key_hash for key_hash, _ in hot_counts.take(HOT_KEYS)]


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    spark = df.sparkSession
    plan = spark.sql("EXPLAIN COST SELECT * FROM {df}", df=df).collect()[0][0]
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return size_match is not None and _parse_byte_size(
        size_match[1]
    ) <= _parse_byte_size(threshold)


def _parse_byte_size(size: str) -> float:
    """Convert a size from a Spark plan or config, such as ``1.5 MiB``, ``10m`` or ``-1``, to bytes."""
    number, unit = re.fullmatch(
        r"(.*?) *([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit or " ")
