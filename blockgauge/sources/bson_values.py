"""Vectorized parsing and validation of the values in a batch of BSON documents.

All documents are traversed together, one nesting level at a time, so the number of Python
operations scales with document depth and width rather than with the number of documents.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from blockgauge.sources import bson_format as bson

# Lookup tables indexed by type byte. ``SIZE_LOOKUP`` is -1 for unknown types.
_SIZE_BY_TYPE = bson.FIXED_SIZES | bson.LENGTH_OVERHEADS | {bson.REGEX: 0}
SIZE_LOOKUP = np.array([_SIZE_BY_TYPE.get(byte, -1) for byte in range(256)], np.int8)
HAS_LENGTH_PREFIX = np.isin(range(256), list(bson.LENGTH_OVERHEADS))
CONTAINS_DOCUMENT = np.isin(range(256), [bson.DOCUMENT, bson.ARRAY, bson.SCOPED_CODE])
CONTAINS_STRING = HAS_LENGTH_PREFIX & ~np.isin(
    range(256), [bson.DOCUMENT, bson.ARRAY, bson.BINARY]
)


class ValueTable(NamedTuple):
    """A columnar table of values, sorted by parent and position, with top-level documents first.

    ``kind`` is the type byte. ``parent`` and ``document`` are the row indices of the enclosing
    value and the top-level document. ``name`` is the byte offset of the element name, and
    ``start`` and ``stop`` delimit the value.
    """

    kind: np.ndarray
    parent: np.ndarray
    document: np.ndarray
    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray


class DocumentBuffer:
    """Concatenated documents, zero-padded so that reads near the end need no bounds check."""

    def __init__(self, documents: Sequence[bytes]):
        self.edges = np.cumsum([0, *map(len, documents)])
        self.bytes = np.frombuffer(b"".join([*documents, bytes(16)]), np.uint8)
        is_zero = self.bytes == 0
        self._zero_runs = np.flatnonzero(is_zero[1:] & ~is_zero[:-1]) + 1
        self._beyond_ascii = np.append(
            np.flatnonzero(self.bytes > 127), len(self.bytes)
        )

    def read(self, offsets: np.ndarray, dtype: str = "<i4") -> np.ndarray:
        """Read one ``dtype`` value at each byte offset."""
        strided_view = np.ndarray(len(self.bytes) - 8, dtype, self.bytes, strides=1)
        return strided_view[offsets]

    def past_zero(self, offsets: np.ndarray) -> np.ndarray:
        """Return the position just past the first null byte at or after each offset."""
        next_zero = self._zero_runs.take(
            self._zero_runs.searchsorted(offsets), mode="clip"
        )
        return np.where(self.bytes[offsets] == 0, offsets, next_zero) + 1

    def is_utf8(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return whether each span is valid UTF-8. Only non-ASCII spans need to be decoded."""
        is_valid = self._beyond_ascii[self._beyond_ascii.searchsorted(start)] >= stop
        for i in np.flatnonzero(~is_valid):
            raw = self.bytes[start[i] : stop[i]].tobytes()
            is_valid[i] = raw.decode(errors="ignore").encode() == raw
        return is_valid


def parse_values(buffer: DocumentBuffer) -> tuple[ValueTable, np.ndarray]:
    """Return a table of all values in the buffer and a mask of the well-formed documents."""
    documents = np.arange(len(buffer.edges) - 1)
    well_formed = np.ones(len(documents), bool)
    spans = _compute_value_spans(buffer)
    root_columns = bson.DOCUMENT, -1, documents, 0, buffer.edges[:-1], buffer.edges[1:]
    level = ValueTable(*np.broadcast_arrays(*root_columns))
    levels = []
    first_row = 0
    while len(level.kind):
        levels.append(level)
        is_valid, nested_start = _validate_values(buffer, level)
        containers = np.flatnonzero(is_valid & CONTAINS_DOCUMENT.take(level.kind))
        offsets, counts = _find_element_offsets(
            nested_start[containers], level.stop[containers], spans[1]
        )
        parents = containers.repeat(counts)
        start, stop = (bounds[offsets].astype(int) for bounds in spans)
        is_valid_child = stop < level.stop[parents]
        is_valid_child[is_valid_child] = buffer.is_utf8(
            offsets[is_valid_child] + 1, start[is_valid_child]
        )
        is_valid[parents[~is_valid_child]] = False
        well_formed[level.document[~is_valid]] = False
        child_columns = (
            buffer.bytes[offsets],
            first_row + parents,
            level.document[parents],
            offsets + 1,
            start,
            stop,
        )
        level = ValueTable(*(column[is_valid_child] for column in child_columns))
        first_row = first_row + len(is_valid)
    return ValueTable(*map(np.concatenate, zip(*levels))), well_formed


def _compute_value_spans(buffer: DocumentBuffer) -> tuple[np.ndarray, np.ndarray]:
    """For each byte offset, compute the value's start and stop assuming an element begins there.

    Where no element can begin, the stop is past the end of the buffer. Advancing to the next
    element then takes a single lookup.
    """
    size = len(buffer.bytes)
    offsets = np.flatnonzero(SIZE_LOOKUP.take(buffer.bytes) >= 0)
    bson_types = buffer.bytes[offsets]
    start = buffer.past_zero(offsets)
    # Read lengths as unsigned so that a negative length ends up out of bounds.
    stop = (
        start
        + SIZE_LOOKUP.take(bson_types)
        + buffer.read(start, "<u4") * HAS_LENGTH_PREFIX.take(bson_types)
    )
    regex_indices = np.flatnonzero(bson_types == bson.REGEX)
    stop[regex_indices] = buffer.past_zero(buffer.past_zero(start[regex_indices]))
    starts, stops = np.full((2, size), size, np.int32)
    starts[offsets], stops[offsets] = start, np.minimum(stop, size)
    return starts, stops


def _find_element_offsets(
    start: np.ndarray, stop: np.ndarray, next_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted element offsets of the given documents and the element count of each."""
    cursors = start + 4
    terminators = stop - 1
    offset_batches = [start[:0]]
    while len(cursors):
        in_bounds = cursors < terminators
        offset_batches.append(cursors[in_bounds])
        cursors = next_offsets.take(offset_batches[-1])
        terminators = terminators[in_bounds]
    offsets = np.sort(np.concatenate(offset_batches))
    return offsets, np.diff(offsets.searchsorted(start), append=len(offsets))


def _validate_values(
    buffer: DocumentBuffer, level: ValueTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's validity, ignoring its children, and the offset of any nested document."""
    bson_types = level.kind
    start = level.start
    stop = level.stop
    is_valid = (bson_types != bson.BOOLEAN) | (buffer.bytes[start] <= 1)
    nested_start = start.copy()
    is_regex = bson_types == bson.REGEX
    is_valid[is_regex] = buffer.is_utf8(start[is_regex], stop[is_regex])

    string_rows = np.flatnonzero(CONTAINS_STRING.take(bson_types))
    begin = start[string_rows] + np.where(
        bson_types[string_rows] == bson.SCOPED_CODE, 8, 4
    )
    declared_end = begin + buffer.read(begin - 4)
    end = np.clip(declared_end, begin + 1, stop[string_rows])
    is_terminated = (end == declared_end) & (end > begin) & (buffer.bytes[end - 1] == 0)
    is_valid[string_rows], nested_start[string_rows] = (
        is_terminated & buffer.is_utf8(begin, end),
        end,
    )

    containers = np.flatnonzero(CONTAINS_DOCUMENT.take(bson_types))
    begin = nested_start[containers]
    end = stop[containers]
    has_valid_length = (end - begin >= 5) & (buffer.read(begin) == end - begin)
    is_valid[containers] &= has_valid_length & (buffer.bytes[end - 1] == 0)
    return is_valid, nested_start
