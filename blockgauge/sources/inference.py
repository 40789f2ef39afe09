"""Field profiling and schema inference for JSON documents.

A field is traversed recursively if all its values are objects, and is an array if all are lists.
Otherwise it is a bigint if all values are integers, a double if all are numbers, a boolean if all
are booleans, and a string in any other case. Nulls do not affect the inferred type.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, bit_or, col, expr, min_by, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    StructField,
    StructType,
)

from blockgauge.functions.names import ANY_KIND, WHOLE_DOCUMENT
from blockgauge.operators.batches import flat_map_rows
from blockgauge.operators.joins import join_many_to_one
from blockgauge.schemas import DOUBLE, LONG, TEXT, struct
from blockgauge.sources.columns import (
    COLUMN_DEPTH,
    FieldNode,
    build_deduplicated_struct,
    build_field_tree,
)
from blockgauge.sources.json_text import WideInteger, load_object
from blockgauge.storage import materialize

# JSON value types as bit flags, so a set of types can be stored as a bitmask.
INTEGER, FRACTION, BOOLEAN, STRING, LIST, OBJECT = (1 << bit for bit in range(6))
TYPE_FLAGS = {
    int: INTEGER,
    float: FRACTION,
    bool: BOOLEAN,
    str: STRING,
    list: LIST,
    dict: OBJECT,
}

SCALAR_TYPES = {
    INTEGER: LONG,
    FRACTION: DOUBLE,
    INTEGER | FRACTION: DOUBLE,
    BOOLEAN: BooleanType(),
}

# Fallback type for objects that cannot be structs: maps member names to JSON strings.
MEMBER_MAP_TYPE = MapType(TEXT, TEXT)

# ``kinds`` is the type bitmask of a field's values at array depth ``level``; ``id`` hashes its path.
FIELD_OCCURRENCE_SCHEMA = struct(
    collection=TEXT,
    id=BinaryType(),
    level=LONG,
    kinds=LONG,
    documents=LONG,
    path=ArrayType(TEXT),
    enclosing=ArrayType(BinaryType()),
)


def profile_fields(examples_df: DataFrame, wide_integers: int = FRACTION) -> DataFrame:
    """Profile every field, at any depth, in each collection's ``example`` JSON strings.

    Each example is weighted by its ``documents`` count. The result has each field's ``path``, type
    bitmask (``kinds``), non-null document count (``filled``), array depth (``lists``) and innermost
    type bitmask (``inside``). ``wide_integers`` is the type flag for integers beyond 64 bits.
    """
    path_aggs = [any_value(name, True).alias(name) for name in ("path", "enclosing")]
    level_stats_df = (
        flat_map_rows(
            examples_df,
            partial(_iter_field_occurrences, wide_integers),
            FIELD_OCCURRENCE_SCHEMA,
        )
        .groupBy("collection", "id", "level")
        .agg(
            bit_or("kinds").alias("kinds"),
            expr("sum(if(kinds > 0, documents, 0)) n"),
            *path_aggs,
        )
    )
    innermost = F.min(when(col("kinds") != LIST, F.struct("level", "kinds")))
    return materialize(
        level_stats_df.groupBy("collection", "id").agg(
            min_by("kinds", "level").alias("kinds"),
            min_by("n", "level").alias("filled"),
            innermost["level"].cast("int").alias("lists"),
            innermost["kinds"].alias("inside"),
            *path_aggs,
        )
    )


def list_leaf_fields(fields_df: DataFrame) -> DataFrame:
    """Return the dotted ``path``, ``data_type`` and ``filled`` count of each profiled leaf field.

    A field that mixes objects with other types counts as a leaf, and its descendants are excluded.
    """
    leaves_df = fields_df.filter(col("kinds") != OBJECT)
    mixed_type_df = leaves_df.filter(f"kinds & {OBJECT} > 0").selectExpr("id AS outer")
    ancestors_df = leaves_df.selectExpr("id", "explode(enclosing) AS outer")
    excluded_df = join_many_to_one(
        ancestors_df, mixed_type_df, ["outer"], ["id"], "left_semi"
    )
    cases = " ".join(
        f"WHEN {k} THEN '{t.simpleString()}'" for k, t in SCALAR_TYPES.items()
    )
    return leaves_df.join(excluded_df, "id", "left_anti").selectExpr(
        "collection",
        "array_join(path, '.') AS path",
        f"repeat('array<', lists) || CASE inside {cases} ELSE 'string' END || repeat('>', lists)"
        " AS data_type",
        "filled",
    )


def build_table_schema(fields_df: DataFrame) -> StructType:
    """Build a schema that can hold every value of one collection's profiled fields."""
    root = build_field_tree(fields_df.select("path", "kinds", "lists", "inside"))
    data_type = _infer_column_type(root) if root else StructType()
    if data_type == MEMBER_MAP_TYPE:
        return StructType().add(
            "document", MEMBER_MAP_TYPE, metadata={WHOLE_DOCUMENT: True}
        )
    return data_type


def infer_schema_from_examples(examples: list[dict], depth: int = 1) -> StructType:
    """Infer a schema from parsed example objects. Lists of objects become arrays of structs."""
    names = {name for example in examples for name in example}
    return build_deduplicated_struct(
        _infer_field(n, [e.get(n) for e in examples], depth) for n in names
    )


def _infer_field(name: str, values: list, depth: int) -> StructField:
    type_mask, values = _get_type_flags(values, INTEGER), [
        value for value in values if value is not None
    ]
    if type_mask == OBJECT:
        object_type = (
            infer_schema_from_examples(values, depth + 1)
            if depth < COLUMN_DEPTH
            else MEMBER_MAP_TYPE
        )
        return StructField(name, object_type)
    if type_mask == LIST and depth < COLUMN_DEPTH:
        element = _infer_field(
            name, [item for value in values for item in value], depth + 1
        )
        return StructField(
            name,
            ArrayType(element.dataType or MEMBER_MAP_TYPE),
            metadata=element.metadata,
        )
    metadata = {ANY_KIND: True} if type_mask & (LIST | OBJECT) else {}
    return StructField(name, SCALAR_TYPES.get(type_mask, TEXT), metadata=metadata)


def _get_type_flags(values: list, wide_integers: int) -> int:
    flags_by_type = TYPE_FLAGS | {WideInteger: wide_integers, type(None): 0}
    return sum({flags_by_type[value_type] for value_type in set(map(type, values))})


def _iter_field_occurrences(wide_integers: int, row: dict) -> Iterator[dict]:
    document = load_object(row.pop("example"))
    stack = [] if document is None else [(0, row["collection"], document)]
    # Field names and IDs from the root down to and including the current field.
    path, ids = [], []
    while stack:
        depth, name, value = stack.pop()
        field_id = blake2b(
            b"".join(ids[depth - 1 : depth]) + name.encode(), digest_size=16
        ).digest()
        path[depth:], ids[depth:] = [name], [field_id]
        is_object = isinstance(value, dict)
        if is_object:
            stack.extend((depth + 1, *member) for member in value.items())
        # Emit the full path only for leaves and columns, to keep deep nesting cheap.
        field_info = (
            {"id": field_id} if is_object else {"id": field_id, "enclosing": ids[1:-1]}
        )
        if not is_object or depth <= COLUMN_DEPTH + 1:
            field_info["path"] = path[1:]
        values, level, type_mask = [value], 0, LIST
        while type_mask == LIST:
            type_mask = _get_type_flags(values, wide_integers)
            yield row | field_info | {"level": level, "kinds": type_mask}
            values = [
                item for items in values if isinstance(items, list) for item in items
            ]
            level += 1


def _infer_column_type(node: FieldNode) -> DataType:
    profile = node.facts
    if profile.kinds == OBJECT:
        fields = (
            StructField(name, _infer_column_type(child))
            for name, child in node.members.items()
        )
        return (
            build_deduplicated_struct(fields) if node.is_complete else MEMBER_MAP_TYPE
        )
    array_depth = min(profile.lists, COLUMN_DEPTH - len(profile.path))
    data_type = (
        SCALAR_TYPES.get(profile.inside, TEXT) if array_depth == profile.lists else TEXT
    )
    for _ in range(array_depth):
        data_type = ArrayType(data_type)
    return data_type
