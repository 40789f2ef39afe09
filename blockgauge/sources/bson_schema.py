"""Finding out what a BSON dump holds, so that it can be read without a declared schema."""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, map_from_entries
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from blockgauge.functions.names import WHOLE_DOCUMENT
from blockgauge.operators.batches import iter_rows
from blockgauge.schemas import DOUBLE, LONG, TEXT, struct
from blockgauge.sources import bson_format as bson
from blockgauge.sources.bson_chunks import iter_document_batches
from blockgauge.sources.bson_decode import DocumentBatch
from blockgauge.sources.columns import (
    FieldNode,
    build_deduplicated_struct,
    build_field_tree,
)
from blockgauge.storage import materialize

# The names of the BSON types that have a column type, and of null.
TYPE_NAMES = {
    bson.DOUBLE: "double",
    bson.STRING: "string",
    bson.DOCUMENT: "document",
    bson.ARRAY: "array",
    bson.BINARY: "binary",
    bson.OBJECT_ID: "object_id",
    bson.BOOLEAN: "boolean",
    bson.DATETIME: "datetime",
    bson.NULL: "null",
    bson.INT32: "integer",
    bson.INT64: "integer",
}

COLUMN_TYPES = {
    "double": DOUBLE,
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "datetime": TimestampNTZType(),
    "integer": LONG,
}


def profile_value_types(chunks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The number of ``values`` of each ``bson_type`` at each ``field`` of the sound documents.

    A field is the list of names that lead to it, with null for "an element of".
    """
    tallied = struct(field=ArrayType(TEXT), bson_type=TEXT, values=LONG)
    schema = StructType([*chunks.select(*by).schema, *tallied])
    arrow_schema = to_arrow_schema(schema)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, members in groupby(
            iter_rows(batches), lambda chunk: [chunk[name] for name in by]
        ):
            for _, documents in iter_document_batches(members):
                if rows := [(*group, *counted) for counted in _count_values(documents)]:
                    yield pa.record_batch(list(zip(*rows)), arrow_schema)

    tallies = chunks.mapInArrow(tally, schema)
    return tallies.groupBy(*by, "field", "bson_type").agg(
        F.sum("values").alias("values")
    )


def infer_bson_schema(chunks: DataFrame) -> StructType:
    """A schema in which every field has its commonest type; integers among doubles are doubles.

    A document or array that is too wide or too deep for columns is kept as its bytes.
    """
    counts = map_from_entries(collect_list(F.struct("bson_type", "values")))
    fields = (
        profile_value_types(chunks)
        .groupBy(col("field").alias("path"))
        .agg(counts.alias("counts"))
    )
    document = chunks.sparkSession.range(1).selectExpr("array()", "map()")
    root = build_field_tree(materialize(fields.union(document)))
    if root.is_complete:
        return _to_struct_type(root)
    whole = bson.encoded_field("document", bson.DOCUMENT)
    whole.metadata[WHOLE_DOCUMENT] = True
    return StructType([whole])


def _count_values(documents: DocumentBatch) -> Iterator[tuple[tuple, str, int]]:
    """Level by level, number the distinct fields and count their values by type."""
    rows = documents.sound_rows()
    values = documents.values
    fields, numbers = [()], np.zeros(len(rows), int)
    while len(rows):
        rows, counts = documents.children(rows)
        is_named = values.kind[values.parent[rows]] != bson.ARRAY
        names = documents.slices(values.name[rows], values.start[rows] - 1, is_named)
        names = names.cast(pa.string()).dictionary_encode(null_encoding="encode")
        words = names.dictionary.to_pylist()
        steps = numbers.repeat(counts) * len(words) + names.indices.to_numpy()
        steps, numbers = np.unique(steps, return_inverse=True)
        fields = [
            (*fields[step // len(words)], words[step % len(words)]) for step in steps
        ]
        codes = numbers * 256 + values.kind[rows]
        for code, count in zip(*np.unique(codes, return_counts=True)):
            yield fields[code // 256], TYPE_NAMES.get(code % 256, "other"), count


def _to_struct_type(node: FieldNode) -> StructType:
    return build_deduplicated_struct(
        _to_struct_field(*m) for m in node.members.items() if m[0] is not None
    )


def _to_struct_field(name: str, node: FieldNode | None) -> StructField:
    counts = node.facts.counts if node else {}
    commonest = max(
        sorted(counts.keys() - {"null", "other"}), key=counts.get, default=None
    )
    if commonest in ("document", "array") and not node.is_complete:
        return bson.encoded_field(
            name, bson.ARRAY if commonest == "array" else bson.DOCUMENT
        )
    if commonest == "document":
        return StructField(name, _to_struct_type(node))
    if commonest == "array":
        element = _to_struct_field(name, node.members.get(None))
        return StructField(
            name, ArrayType(element.dataType or TEXT), metadata=element.metadata
        )
    if commonest == "object_id":
        return bson.object_id_field(name)
    if commonest == "integer" and "double" in counts:
        commonest = "double"
    return StructField(name, COLUMN_TYPES.get(commonest, TEXT))
