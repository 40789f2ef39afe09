"""Naming and quoting helpers for expressions generated from a schema.

Per-field expressions are built as SQL strings, which takes a single JVM call instead of one per
operation.
"""

import re
from collections.abc import Container, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Metadata key for a field's name in the source documents, when it differs from the column name.
SOURCE_NAME = "source_name"

# Metadata keys marking a column that holds the whole document, and one whose string fields accept
# any JSON type.
WHOLE_DOCUMENT = "whole_document"
ANY_KIND = "any_kind"


def source_name(field: StructField) -> str:
    return field.metadata.get(SOURCE_NAME, field.name)


def is_whole_document(field: StructField) -> bool:
    return field.metadata.get(WHOLE_DOCUMENT, False)


def accepts_any_type(field: StructField) -> bool:
    return field.metadata.get(ANY_KIND, False)


def quote_name(*path: str) -> str:
    """Quote a column name or nested field path as a SQL identifier."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def quote_text(text: str) -> str:
    """Quote a SQL string literal, escaping the brace to prevent ``${...}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def iter_leaf_fields(schema: StructType) -> Iterator[tuple[StructField, ...]]:
    """Yield each non-struct field, at any depth, as a tuple of its parent structs and itself."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field, *subpath) for subpath in iter_leaf_fields(field.dataType)
            )
        else:
            yield (field,)


def prune_schema(schema: StructType, names: Container[str]) -> StructType:
    """Prune the schema to the leaf fields with the given names, at any depth."""
    pruned = StructType()
    for field in schema:
        if not isinstance(field.dataType, StructType):
            if field.name in names:
                pruned.add(field)
        elif nested_schema := prune_schema(field.dataType, names):
            pruned.add(field.name, nested_schema)
    return pruned


def strip_metadata(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, strip_metadata(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(strip_metadata(data_type.elementType))
    return data_type


def flatten_column(*path: str) -> Column:
    """A nested field as a top-level column in snake case: ``DC.groupSize`` as ``dc_group_size``."""
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", "_".join(path)).lower()
    return expr(f"{quote_name(*path)} AS {quote_name(name)}")


def flatten_columns(schema: StructType, named: str | None = None) -> list[Column]:
    """Flatten all nested leaf fields of a schema, or only those with the given name."""
    paths = (
        [field.name for field in fields]
        for fields in iter_leaf_fields(schema)
        if len(fields) > 1
    )
    return [flatten_column(*path) for path in paths if named in (None, path[-1])]
