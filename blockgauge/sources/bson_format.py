"""Constants and helpers for the BSON format, as specified at bsonspec.org.

A document consists of a 32-bit length, a sequence of elements and a null terminator. An element
consists of a type byte, a null-terminated name and a value. Numbers are little-endian.
"""

from collections.abc import Iterator
from struct import unpack_from

from pyspark.sql.types import BinaryType, LongType, StringType, StructField

# BSON type bytes.
DOUBLE, STRING, DOCUMENT, ARRAY, BINARY, UNDEFINED, OBJECT_ID, BOOLEAN, DATETIME = (
    range(1, 10)
)
NULL, REGEX, POINTER, CODE, SYMBOL, SCOPED_CODE, INT32, TIMESTAMP, INT64, DECIMAL = (
    range(10, 20)
)
MAX_KEY, MIN_KEY = 0x7F, 0xFF

# Byte sizes of fixed-size types, and the bytes length-prefixed types use beyond their declared length.
FIXED_SIZES = {DOUBLE: 8, UNDEFINED: 0, OBJECT_ID: 12, BOOLEAN: 1, DATETIME: 8, NULL: 0}
FIXED_SIZES |= {INT32: 4, TIMESTAMP: 8, INT64: 8, DECIMAL: 16, MAX_KEY: 0, MIN_KEY: 0}
LENGTH_OVERHEADS = {STRING: 4, DOCUMENT: 0, ARRAY: 0, BINARY: 5, POINTER: 16}
LENGTH_OVERHEADS |= {CODE: 4, SYMBOL: 4, SCOPED_CODE: 0}


def iter_frames(data: bytes, start: int, total_size: int) -> Iterator[tuple[int, int]]:
    """Yield each document's start and stop offsets, following the length prefixes in ``data``.

    ``data`` is a prefix of an input of ``total_size`` bytes. Iteration stops at a length that is
    less than 5 or extends past the end of that input.
    """
    while start + 4 <= len(data):
        stop = start + unpack_from("<i", data, start)[0]
        if stop < start + 5 or stop > total_size:
            return
        yield start, stop
        start = stop


def object_id_field(name: str) -> StructField:
    """Return a hex string field that is read and written as a BSON ObjectId."""
    return StructField(name, StringType(), metadata={"bson_type": OBJECT_ID})


def millis_field(name: str) -> StructField:
    """Return a datetime field in epoch milliseconds, which have a wider range than timestamps."""
    return StructField(name, LongType(), metadata={"bson_type": DATETIME})


def encoded_field(name: str, bson_type: int) -> StructField:
    """Return a binary field that holds documents or arrays as raw BSON."""
    return StructField(name, BinaryType(), metadata={"bson_type": bson_type})


def get_declared_bson_type(field: StructField) -> int | None:
    """Return the BSON type that the helpers above store in a field's metadata, if any."""
    return field.metadata.get("bson_type")
