"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from blockgauge.operators.forest import find_roots
from blockgauge.operators.joins import join_many_to_one
from blockgauge.storage import materialize, staged

# Maximum number of edges that a single task processes in memory, at about 100 bytes each.
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges between IDs ``a`` and ``b``, label each ``node`` with its smallest reachable ID.

    That ``component`` ID is not itself listed as a node. Each iteration hooks every node to its
    smallest neighbour and contracts the resulting trees, which at least halves the node count every
    two iterations. Once at most ``task_links`` edges remain, a single task finishes in memory.
    """
    canonical_edges = links.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    # Unlike a checkpoint, a staged table resets Spark's size estimate, which each iteration squares.
    with staged(canonical_edges.distinct()) as links:
        if links.count() <= task_links:
            return materialize(
                links.coalesce(1).mapInArrow(
                    _contract_edges, "node long, component long"
                )
            )
        parents = materialize(
            links.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        )
        roots = materialize(find_roots(parents).selectExpr("node", "top AS component"))
        contracted = _relabel_nodes(
            materialize(_relabel_nodes(links, "a", "b", roots)), "b", "a", roots
        )
    root_labels = connected_components(contracted, task_links)
    return materialize(
        _relabel_nodes(roots, "component", "node", root_labels).unionByName(root_labels)
    )


def _relabel_nodes(
    df: DataFrame, id_col: str, salt_col: str, labels: DataFrame
) -> DataFrame:
    """Replace the IDs in ``id_col`` with their labels, leaving unlabelled IDs unchanged."""
    joined = join_many_to_one(
        df, labels.toDF(id_col, "label"), [id_col], [salt_col], "left"
    )
    return joined.withColumn(id_col, coalesce("label", id_col)).select(df.columns)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not endpoints:
        return
    nodes, edges = np.unique(np.concatenate(endpoints).ravel(), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = nodes[parent] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[parent[is_non_root]]}
    )
