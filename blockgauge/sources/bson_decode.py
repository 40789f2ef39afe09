"""Decoding a batch of BSON documents into Arrow, a whole column at a time."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from blockgauge.functions.names import is_whole_document, source_name
from blockgauge.sources import bson_format as bson
from blockgauge.sources.bson_values import DocumentBuffer, parse_values

# The BSON types that fit each column type, and how their values are stored.
NUMPY_DTYPES = {
    "bigint": {bson.INT32: "<i4", bson.INT64: "<i8"},
    "double": {bson.INT32: "<i4", bson.INT64: "<i8", bson.DOUBLE: "<f8"},
    "boolean": {bson.BOOLEAN: "?"},
    "timestamp": {bson.DATETIME: "<i8"},
    "timestamp_ntz": {bson.DATETIME: "<i8"},
}

# Stands in place of a row for a value that is not there.
MISSING = -1


class DocumentBatch:
    """Framed documents. Their values are addressed by their rows in the table ``values``."""

    def __init__(self, encoded: Sequence[bytes]):
        self.encoded = encoded
        self.buffer = DocumentBuffer(encoded)
        self.values, self.well_formed = parse_values(self.buffer)

    def sound_rows(self) -> np.ndarray:
        """Each document's row, or ``MISSING`` if it is malformed."""
        return np.where(self.well_formed, np.arange(len(self.encoded)), MISSING)

    def children(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the values inside the given ones, in order, and how many each has."""
        first, end = (
            self.values.parent.searchsorted(rows, side) for side in ("left", "right")
        )
        counts = np.where(rows == MISSING, 0, end - first)
        return _concat_ranges(first, counts), counts

    def fields(self, rows: np.ndarray, names: Sequence[str]) -> np.ndarray:
        """For each name, that field's row in each of the given documents. The last one counts."""
        members, counts = self.children(rows)
        owners = np.arange(len(rows)).repeat(counts)
        offsets = self.values.name[members]
        lengths = self.values.start[members] - offsets - 1
        found = np.full((len(names), len(rows)), MISSING)
        for name, field_rows in zip(map(str.encode, names), found):
            matches = np.flatnonzero(lengths == len(name))
            for place, byte in enumerate(name):
                matches = matches[self.buffer.bytes[offsets[matches] + place] == byte]
            np.maximum.at(field_rows, owners[matches], members[matches])
        return found

    def column(
        self, rows: np.ndarray, data_type: DataType, held: int | None = None
    ) -> pa.Array:
        """The given values as a column. A value of a kind that does not fit the type is null."""
        kind = np.where(rows == MISSING, bson.NULL, self.values.kind[rows])
        start = self.values.start[rows]
        stop = self.values.stop[rows]
        if isinstance(data_type, StructType):
            return self._structs(
                np.where(kind == bson.DOCUMENT, rows, MISSING), data_type
            )
        if isinstance(data_type, ArrayType):
            items, counts = self.children(np.where(kind == bson.ARRAY, rows, MISSING))
            elements = self.column(items, data_type.elementType, held)
            nulls = pa.array(kind != bson.ARRAY)
            return pa.ListArray.from_arrays(
                np.r_[0, counts.cumsum()], elements, mask=nulls
            )
        if held == bson.DATETIME:
            return pa.array(self.buffer.read(start, "<i8"), mask=kind != held)
        if held in (bson.DOCUMENT, bson.ARRAY):
            return self.slices(start, stop, kind == held)
        if held == bson.OBJECT_ID:
            ids = self.slices(start, stop, kind == bson.OBJECT_ID).to_pylist()
            return pa.array([raw and raw.hex() for raw in ids], pa.string())
        if isinstance(data_type, StringType):
            return self.slices(start + 4, stop - 1, kind == bson.STRING).cast(
                pa.string()
            )
        if isinstance(data_type, BinaryType):
            return self.slices(start + 5, stop, kind == bson.BINARY)
        return self._scalars(kind, start, data_type)

    def slices(
        self, start: np.ndarray, stop: np.ndarray, present: np.ndarray
    ) -> pa.Array:
        """The bytes between the offsets where ``present``, and null elsewhere."""
        sizes = np.where(present, stop - start, 0)
        parts = [
            np.packbits(present, bitorder="little"),
            np.r_[0, sizes.cumsum()].astype("i4"),
            self.buffer.bytes[_concat_ranges(start, sizes)],
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(sizes), list(map(pa.py_buffer, parts))
        )

    def _structs(self, rows: np.ndarray, schema: StructType) -> pa.Array:
        fields = self.fields(rows, [source_name(field) for field in schema])
        columns = [
            self.column(
                rows if is_whole_document(f) else own,
                f.dataType,
                bson.get_declared_bson_type(f),
            )
            for own, f in zip(fields, schema)
        ]
        return pa.StructArray.from_arrays(
            columns, schema.names, mask=pa.array(rows == MISSING)
        )

    def _scalars(
        self, kind: np.ndarray, start: np.ndarray, data_type: DataType
    ) -> pa.Array:
        forms = NUMPY_DTYPES.get(data_type.simpleString())
        if forms is None:
            raise TypeError(f"cannot read BSON values as {data_type.simpleString()}")
        numbers = np.zeros(len(kind), np.result_type(*forms.values()))
        fits = np.zeros(len(kind), bool)
        for fitting, form in forms.items():
            chosen = kind == fitting
            numbers[chosen], fits[chosen] = self.buffer.read(start[chosen], form), True
        if bson.DATETIME in forms:
            # Milliseconds become microseconds, where those fit 64 bits.
            fits &= np.abs(numbers * 1000.0) < 2.0**63
            numbers *= 1000
        return pa.array(numbers, mask=~fits).cast(to_arrow_type(data_type))


def _concat_ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` numbers from each ``first``, end to end."""
    return np.arange(counts.sum()) + (first - counts.cumsum() + counts).repeat(counts)
