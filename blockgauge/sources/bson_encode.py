"""Vectorized encoding of Arrow batches as BSON."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from blockgauge.functions.names import source_name
from blockgauge.sources import bson_format as bson


def encode_batch(batch: pa.RecordBatch, schema: StructType) -> bytes:
    """Encode rows as concatenated documents. Nulls are written, but a null ``_id`` is omitted."""
    encoded_fields = []
    for field, column in zip(schema, batch.columns):
        encoded = _encode_field(field, column)
        if field.name == "_id":
            encoded = pc.if_else(column.is_valid(), encoded, b"")
        encoded_fields.append(encoded)
    return b"".join(_frame_document(_concat(*encoded_fields)).to_pylist())


def _encode_field(field: StructField, column: pa.Array) -> pa.Array:
    typed_value = _encode_value(
        field.dataType, column, bson.get_declared_bson_type(field)
    )
    return _encode_element(source_name(field).encode(), column, *typed_value)


def _encode_element(
    name: bytes | pa.Array, column: pa.Array, bson_type: int, value: pa.Array
) -> pa.Array:
    is_valid = column.is_valid()
    type_bytes = pc.if_else(is_valid, bytes([bson_type]), bytes([bson.NULL]))
    return _concat(type_bytes, name, b"\0", pc.if_else(is_valid, value, b""))


def _encode_value(
    data_type: DataType, column: pa.Array, declared_type: int | None
) -> tuple[int, pa.Array]:
    """Return the column's BSON type and the encoded bytes of each value."""
    if isinstance(data_type, StructType):
        return bson.DOCUMENT, _frame_document(
            _concat(*map(_encode_field, data_type, column.flatten()))
        )
    if isinstance(data_type, ArrayType):
        items = column.flatten()
        sizes = column.value_lengths().fill_null(0).to_numpy()
        indices = pa.array(
            np.arange(len(items)) - (sizes.cumsum() - sizes).repeat(sizes)
        )
        typed_value = _encode_value(data_type.elementType, items, declared_type)
        return bson.ARRAY, _group_into_documents(
            _encode_element(_encode_utf8(indices), items, *typed_value), sizes
        )
    if isinstance(data_type, MapType):
        entries = column.cast(pa.list_(column.type.field(0)))
        (keys, items), sizes = (
            entries.flatten().flatten(),
            entries.value_lengths().fill_null(0),
        )
        typed_value = _encode_value(data_type.valueType, items, declared_type)
        return bson.DOCUMENT, _group_into_documents(
            _encode_element(_encode_utf8(keys), items, *typed_value), sizes.to_numpy()
        )
    if declared_type in (bson.DOCUMENT, bson.ARRAY):
        return declared_type, column.cast(pa.binary())
    if declared_type == bson.OBJECT_ID:
        ids = [
            None if text is None else bytes.fromhex(text) for text in column.to_pylist()
        ]
        return bson.OBJECT_ID, pa.array(ids, pa.binary(12)).cast(pa.binary())
    if isinstance(data_type, IntegralType):
        return declared_type or bson.INT64, _pack_numbers(column, "<i8")
    if isinstance(data_type, (DoubleType, FloatType)):
        return bson.DOUBLE, _pack_numbers(column, "<f8")
    if isinstance(data_type, BooleanType):
        return bson.BOOLEAN, _pack_numbers(column.cast(pa.int8()), "u1")
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        microseconds = (
            column.cast(pa.timestamp("us")).cast(pa.int64()).fill_null(0).to_numpy()
        )
        return bson.DATETIME, _pack_numbers(pa.array(microseconds // 1000), "<i8")
    if isinstance(data_type, StringType):
        text = _encode_utf8(column)
        return bson.STRING, _concat(_encode_length(text, plus=1), text, b"\0")
    if isinstance(data_type, BinaryType):
        content = column.cast(pa.binary())
        return bson.BINARY, _concat(_encode_length(content), b"\0", content)
    raise TypeError(f"cannot write {data_type.simpleString()} values as BSON")


def _group_into_documents(elements: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Group consecutive elements into documents, with element counts given by ``sizes``."""
    groups = pa.ListArray.from_arrays(np.concatenate([[0], sizes.cumsum()]), elements)
    return _frame_document(pc.binary_join(groups, b""))


def _encode_utf8(values: pa.Array) -> pa.Array:
    return values.cast(pa.string()).cast(pa.binary())


def _frame_document(body: pa.Array) -> pa.Array:
    return _concat(_encode_length(body, plus=5), body, b"\0")


def _encode_length(values: pa.Array, plus: int = 0) -> pa.Array:
    return _pack_numbers(pc.add(pc.binary_length(values), plus), "<i4")


def _pack_numbers(numbers: pa.Array, dtype: str) -> pa.Array:
    raw = numbers.fill_null(0).to_numpy().astype(dtype)
    fixed_width = pa.Array.from_buffers(
        pa.binary(raw.itemsize), len(raw), [None, pa.py_buffer(raw)]
    )
    return fixed_width.cast(pa.binary())


def _concat(*parts: bytes | pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
