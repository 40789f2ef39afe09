"""Remix trees: project lineage and smell inheritance.

A project's ``original`` is either its own id or that of its parent, which may itself be a remix.
These analyses cover every collected project, not only those that the study analyzes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, explode, expr, struct

from blockgauge.catalog import Catalog
from blockgauge.functions.names import quote_name
from blockgauge.operators.forest import find_roots
from blockgauge.operators.joins import join_many_to_one
from blockgauge.operators.measures import fill_missing_measures, unpivot_measure_pairs
from blockgauge.sources.tables import read_table
from blockgauge.storage import materialize


def build_remix_edges(metadata: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one edge per remix, with its id as ``node`` and its direct source as ``parent``."""
    return metadata.filter("original <> _id").selectExpr(
        "_id AS node", "original AS parent", *extra_columns
    )


def compute_lineage(metadata: DataFrame) -> DataFrame:
    """Return each project's topmost collected ancestor (``root_id``) and its depth below it.

    ``status`` describes the root: it is its own original (``rooted``), has a null original
    (``unknown``) or references one that was never collected (``lost``). A project whose ancestry
    contains a cycle has the status ``cycle`` and no root.
    """
    collected_ids = metadata.selectExpr("_id AS parent")
    edges = materialize(_join_parent(build_remix_edges(metadata), collected_ids))
    statuses = metadata.selectExpr(
        "_id AS top",
        "CASE WHEN original = _id THEN 'rooted' WHEN original IS NULL THEN 'unknown' "
        "ELSE 'lost' END AS status",
    )
    roots = statuses.join(edges.selectExpr("node AS top"), "top", "left_anti")
    remixes = join_many_to_one(find_roots(edges), statuses, ["top"], ["node"], "left")
    return roots.selectExpr(
        "top AS project_id", "status", "top AS root_id", "0L AS depth"
    ).union(remixes.selectExpr("node", "coalesce(status, 'cycle')", "top", "depth"))


def summarize_remix_families(metadata: DataFrame, reports: DataFrame) -> DataFrame:
    """Summarize the size, depth and distinct smell counts of each remixed original's tree.

    ``smellier`` counts the descendants with more distinct smells than the root. It is precomputed
    for every possible smell count so that each tree can be aggregated before the join to its root.
    """
    catalog = Catalog.from_schema(reports.schema)
    smell_counts = reports.select("_id", *catalog.counts()).select(
        "_id", catalog.kinds()
    )
    count_above_sql = ", ".join(
        f"count_if(kinds > {n})" for n in range(len(catalog.codes) + 1)
    )
    trees = (
        find_roots(materialize(build_remix_edges(metadata, "creator")))
        .join(smell_counts.toDF("node", "kinds"), "node", "left")
        .groupBy(col("top").alias("root_id"))
        .agg(
            count("*").alias("descendants"),
            count_distinct("creator").alias("creators"),
            F.max("depth").alias("max_depth"),
            avg("kinds").alias("mean_kinds"),
            expr(f"array({count_above_sql}) AS above"),
        )
    )
    roots = metadata.filter("original = _id").selectExpr("_id AS root_id")
    return (
        trees.join(roots, "root_id")
        .join(smell_counts.toDF("root_id", "root_kinds"), "root_id", "left")
        .selectExpr(
            "root_id",
            "descendants",
            "creators",
            "max_depth",
            "root_kinds",
            "mean_kinds",
            "if(root_kinds IS NULL, 0, above[root_kinds]) AS smellier",
        )
    )


def trace_smell_origins(metadata: DataFrame, reports: DataFrame) -> DataFrame:
    """Count inheriting descendants (``heirs``) and their max depth per smell and source project.

    A remix inherits a smell when its parent also has it. A remix without the smell ends the
    inheritance chain, and the next descendant that has it counts as a new source.
    """
    catalog = Catalog.from_schema(reports.schema)
    masks = reports.select("_id", *catalog.counts()).select(
        "_id", catalog.mask().alias("mask")
    )
    flagged = materialize(
        metadata.select("_id", "original").join(masks.filter("mask <> 0"), "_id")
    )
    parents = flagged.selectExpr("_id AS parent", "mask AS parent_mask")
    inherited = catalog.smells_in(expr("mask & parent_mask"))
    pairs = _join_parent(build_remix_edges(flagged, "mask"), parents, flagged.count())
    edges = pairs.select(explode(inherited).alias("smell"), "node", "parent")
    return (
        find_roots(materialize(edges), ["smell"])
        .filter("top IS NOT NULL")
        .groupBy("smell", col("top").alias("source_id"))
        .agg(
            count("*").alias("heirs"),
            expr("count_if(depth = 1) AS direct_heirs"),
            F.max("depth").alias("max_depth"),
        )
    )


def compare_remixes_to_parents(metadata: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare each smell's count between remixes and their parents, where both are non-null."""
    catalog = Catalog.from_schema(reports.schema)
    counts = reports.select("_id", struct(*catalog.counts()))
    with_parent_counts = _join_parent(
        build_remix_edges(metadata), counts.toDF("parent", "old")
    )
    pairs = with_parent_counts.join(counts.toDF("node", "new"), "node")
    conditions = {
        "pairs": "true",
        "grew": "new > old",
        "shrank": "new < old",
        "unchanged": "new = old",
        "introduced": "new > 0 AND old <= 0",
        "removed": "new <= 0 AND old > 0",
    }
    changes = (
        unpivot_measure_pairs(pairs.select("old", "new"), catalog.codes, "old", "new")
        .dropna()
        .groupBy("smell")
        .agg(
            *(
                expr(f"count_if({cond}) AS {quote_name(name)}")
                for name, cond in conditions.items()
            ),
            expr("avg(double(new) - old) AS mean_change"),
        )
    )
    return fill_missing_measures(changes, catalog.codes).fillna(0, list(conditions))


def _join_parent(
    edges: DataFrame, parents: DataFrame, parent_rows: int | None = None
) -> DataFrame:
    """Join each remix to its ``parent``. Popular starter projects can heavily skew the join key."""
    return join_many_to_one(
        edges, parents, ["parent"], ["node"], table_rows=parent_rows
    )


def _read_metadata_and_reports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table)
        for table in ("project_metadata", "smell_reports")
    ]


def remix_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every project's remix lineage back to its root."""
    return compute_lineage(read_table(spark, data_dir, "project_metadata"))


def remix_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each original's remix tree and compare its distinct smell counts to the root's."""
    return summarize_remix_families(*_read_metadata_and_reports(spark, data_dir))


def smell_origin_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the projects that introduced a smell and count the descendants that inherited it."""
    return trace_smell_origins(*_read_metadata_and_reports(spark, data_dir))


def remix_smell_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each remix with its parent to measure whether remixing adds or removes smells."""
    return compare_remixes_to_parents(*_read_metadata_and_reports(spark, data_dir))
