"""Find the roots of a forest of any depth by pointer jumping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from blockgauge.operators.joins import join_many_to_one
from blockgauge.storage import materialize


def find_roots(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add each node's root (``top``) and its distance from that root (``depth``).

    ``edges`` has at most one row per ``node``, with a non-null ``parent``; with ``keys`` it holds
    one forest per key. A root is a parent that has no row of its own. Both new columns are null
    if the path leads into a cycle. ``edges`` is read several times, so pass it materialized.

    Only internal nodes take part in the loop, and each iteration doubles the distance covered, so
    depth ``d`` takes about ``log2(d)`` iterations. If an iteration resolves no new node, all
    remaining paths lead into cycles. No tree is ever collected into a single task.
    """
    node_keys = [*keys, "node"]
    parents = edges.select(*keys, col("parent").alias("node")).distinct()
    paths = edges.withColumns({"top": col("parent"), "depth": lit(1).cast("long")})
    internal_paths = paths.join(parents, node_keys, "left_semi")
    internal_paths = materialize(
        internal_paths.selectExpr(*node_keys, "top", "depth", "true AS walking")
    )
    n_unresolved = n_internal = internal_paths.count()

    def extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
        """Extend each path with the known path that starts at its current endpoint, if any."""
        next_hops = known_paths.selectExpr(
            *keys, "node AS top", "struct(top, depth, walking) AS onward"
        )
        joined = join_many_to_one(
            paths, next_hops, [*keys, "top"], ["node"], "left", n_internal
        )
        updated_columns = {
            "top": expr("coalesce(onward.top, top)"),
            "depth": expr("depth + zeroifnull(onward.depth)"),
            "walking": expr("onward.walking IS TRUE"),
        }
        return joined.withColumns(updated_columns).drop("onward")

    while n_unresolved:
        internal_paths = materialize(extend_paths(internal_paths, internal_paths))
        n_unresolved, prev_unresolved = (
            internal_paths.filter("walking").count(),
            n_unresolved,
        )
        if n_unresolved == prev_unresolved:
            break

    result_columns = {
        name: expr(f"if(walking, null, {name})") for name in ("top", "depth")
    }
    return (
        extend_paths(paths, internal_paths).withColumns(result_columns).drop("walking")
    )
