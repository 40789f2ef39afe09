"""Helpers for processing narrow projections of documents and joining the results back."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from blockgauge.operators.joins import BROADCAST_ROWS, HOT_KEYS, broadcast_if_small
from blockgauge.session import get_shuffle_partitions
from blockgauge.storage import materialize

# Columns produced by ``row_key``. Sorting by them orders documents by id, nulls last.
ROW_KEY_COLUMNS = ["_id", "_variant"]

NULL_ID_SENTINEL = 2**63 - 1

# A join key with more rows than this is considered a hot key.
KEY_ROWS = 500

# Duplicates are collapsed for ids with more than ID_ROWS rows, and expanded in chunks of RUN_ROWS.
ID_ROWS, RUN_ROWS = 4, 100_000

# Maximum number of groups per task, regardless of the session's shuffle partition count.
TASK_GROUPS = 256


def drop_conflicting_columns(
    df: DataFrame, input_cols: Sequence[str], output_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop columns that are ambiguous with ``input_cols`` or will be replaced by ``output_cols``.

    Spark is case-insensitive, so ``TEXT`` conflicts with ``text``. If an input column name appears
    more than once, the first occurrence is kept.
    """
    names = df.columns
    reserved_names = {name.lower() for name in (*input_cols, *output_cols)}
    input_indices = {names.index(name) for name in input_cols if name in names}
    keep_indices = [
        i
        for i, name in enumerate(names)
        if i in input_indices or name.lower() not in reserved_names
    ]
    if len(keep_indices) == len(names):
        return df
    renamed = df.toDF(*(f"c{i}" for i in range(len(names))))
    return renamed.select(*(col(f"c{i}").alias(names[i]) for i in keep_indices))


def only(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns, ignoring any others with conflicting names."""
    return drop_conflicting_columns(df, names).select(*names)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def group_by_partition_id(df: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group by a zero-based id column, assigning groups to partitions round-robin for even load."""
    n_partitions = max(
        min(n_groups, get_shuffle_partitions(df.sparkSession)),
        math.ceil(n_groups / TASK_GROUPS),
    )
    return df.repartitionById(n_partitions, number).groupBy(number)


def collapse_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Collapse heavily duplicated rows, adding ``rows``, the number of input rows each represents.

    Hash partitioning cannot spread identical rows across tasks, so they are counted map-side. Only
    the ids are shuffled to detect them, and null is treated like any other id.
    """
    id_counts = docs.groupBy(col("doc_id").alias("crowded_id")).count()
    hot_ids = broadcast_if_small(id_counts.filter(col("count") > ID_ROWS).drop("count"))
    uncollapsed = docs.withColumn("rows", lit(1).cast("long"))
    if hot_ids.isEmpty():
        return uncollapsed
    join_condition = expr("doc_id <=> crowded_id")
    collapsed = (
        docs.join(hot_ids, join_condition, "left_semi").groupBy(docs.columns).count()
    )
    return uncollapsed.join(hot_ids, join_condition, "left_anti").union(
        materialize(collapsed)
    )


def expand_duplicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``rows`` times, spreading heavily duplicated rows across tasks."""
    chunks = df.filter("rows > 1").selectExpr(
        "*", f"explode(sequence(1, rows, {RUN_ROWS})) AS _first"
    )
    expanded = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    ).selectExpr(
        "*", f"explode(sequence(_first, least(_first + {RUN_ROWS - 1}, rows)))"
    )
    return df.filter("rows = 1").union(expanded.select(df.columns)).drop("rows")


def join_salted_by_count(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], count: str, spread: str
) -> DataFrame:
    """Inner-join facts to a lookup table with unique keys and a ``count`` of fact rows per key.

    The hottest keys are salted using the ``spread`` column. No other key can hold more than 0.1% of
    the facts, and since both sides are plain shuffles, adaptive query execution can split those.
    """
    lookup = materialize(lookup)
    key_hash = xxhash64(*keys)
    hot_keys = (
        lookup.filter(col(count) > KEY_ROWS)
        .select(count, key_hash)
        .orderBy(desc(count))
    )
    if not (top_keys := hot_keys.take(HOT_KEYS)):
        return facts.join(lookup.drop(count), list(keys))
    max_salts = min(
        4 * top_keys[0][count] // KEY_ROWS,
        4 * get_shuffle_partitions(facts.sparkSession),
    )
    n_salts = when(
        key_hash.isin([digest for _, digest in top_keys]), max_salts
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(spread), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup.drop(count), [*keys, "_salt"]).drop(
        "_salt"
    )


def row_key(content: Sequence[str] = ("text",)) -> list[Column]:
    """Build a composite row key that handles null or duplicate ids. Identical rows share a key."""
    return [
        part.alias(name)
        for part, name in zip(_build_key_columns(col, content), ROW_KEY_COLUMNS)
    ]


def join_on_row_key(
    docs: DataFrame,
    findings: DataFrame,
    how: str = "left",
    content: Sequence[str] = ("text",),
    entries: Column | None = None,
) -> DataFrame:
    """Join documents to ``findings``, which must have one row per ``row_key``.

    ``findings`` is broadcast when small enough, to avoid shuffling the texts. If its rows hold an
    array, pass the array length as ``entries`` so the size check counts elements instead of rows.
    """
    findings = materialize(findings)
    size_expr = F.count("*") if entries is None else zeroifnull(F.sum(entries))
    strategy = (
        "broadcast"
        if findings.select(size_expr).first()[0] <= BROADCAST_ROWS
        else "merge"
    )
    keys = [findings[name] for name in ROW_KEY_COLUMNS]
    join_condition = [
        part == key
        for part, key in zip(_build_key_columns(docs.__getitem__, content), keys)
    ]
    return docs.join(findings.hint(strategy), join_condition, how).drop(*keys)


def _build_key_columns(get_column, content: Sequence[str]) -> list[Column]:
    return [
        coalesce(get_column("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        F.hash(*map(get_column, content)),
    ]
