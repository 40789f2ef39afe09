"""Select which fields of schemaless documents become columns.

An object that has too many fields or is nested too deeply is stored intact in a single column
instead of a struct, so these limits affect the schema but never drop data.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, expr, size
from pyspark.sql.types import StructField, StructType

from blockgauge.functions.names import SOURCE_NAME
from blockgauge.operators.joins import join_many_to_one

# Maximum fields per struct, fields per table, and column nesting depth.
STRUCT_FIELDS = 1_000
TABLE_FIELDS = 10_000
COLUMN_DEPTH = 40


@dataclass
class FieldNode:
    """A field's statistics (``facts``) and the child fields that can be columns (``members``)."""

    facts: Row
    members: dict[str | None, "FieldNode"] = field(default_factory=dict)

    @property
    def is_complete(self) -> bool:
        return len(self.members) == self.facts["width"]


def build_field_tree(fields: DataFrame) -> FieldNode | None:
    """Build a tree of the shallowest fields in a materialized DataFrame with one row per ``path``.

    The root document has the empty path; returns None if that row is missing. At most
    ``TABLE_FIELDS`` rows are collected to the driver, regardless of the input size.
    """
    fields = fields.withColumn("depth", size("path")).filter(
        col("depth") <= COLUMN_DEPTH + 1
    )
    with_parent = fields.withColumn(
        "parent", expr("if(depth > 0, slice(path, 1, depth - 1), null)")
    )
    widths = (
        with_parent.filter("depth > 0").groupBy("parent").agg(count("*").alias("width"))
    )
    oversized_parents = widths.filter(col("width") > STRUCT_FIELDS)
    rows = (
        join_many_to_one(
            with_parent, oversized_parents, ["parent"], ["path"], "left_anti"
        )
        .filter(col("depth") <= COLUMN_DEPTH)
        .join(widths.toDF("path", "width"), "path", "left")
        .fillna(0, ["width"])
        .orderBy("depth", "path")
        .take(TABLE_FIELDS)
    )
    nodes = {tuple(row.path): FieldNode(row) for row in rows}
    for path, node in nodes.items():
        if path and path[:-1] in nodes:
            nodes[path[:-1]].members[path[-1]] = node
    return nodes.get(())


def build_deduplicated_struct(fields: Iterable[StructField]) -> StructType:
    """Build a struct sorted by field name, dropping empty structs because tables cannot store them.

    Spark and Parquet treat names that differ only in case as duplicates. On a collision, the first
    name (lowercase sorts first) is kept. The others get underscore suffixes, and their original
    names are stored in the field metadata.
    """
    schema, used_names = StructType(), set()
    for struct_field in sorted(
        fields, key=lambda f: (f.name.lower(), f.name.swapcase())
    ):
        if struct_field.dataType == StructType():
            continue
        column_name = struct_field.name
        while not column_name or column_name.lower() in used_names:
            column_name += "_"
        used_names.add(column_name.lower())
        rename_metadata = (
            {} if column_name == struct_field.name else {SOURCE_NAME: struct_field.name}
        )
        schema.add(
            column_name,
            struct_field.dataType,
            metadata=struct_field.metadata | rename_metadata,
        )
    return schema
