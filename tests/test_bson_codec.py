"""Test the BSON codec against handwritten bytes. All corrupt data is synthetic."""

import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    MapType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from blockgauge.schemas import DOUBLE, LONG, TEXT, TIME, struct
from blockgauge.sources import bson_format as bson
from blockgauge.sources.bson_decode import DocumentBatch
from blockgauge.sources.bson_encode import encode_batch
from tests.plain_bson import Int32, Millis, ObjectId, dump, frame_document, records

# The first example in the BSON specification.
HELLO_DOCUMENT = b"\x16\0\0\0\x02hello\0\x06\0\0\0world\0\0"

WELL_FORMED = {
    "no elements": b"",
    "undefined": b"\x06a\0",
    "regular expression": b"\x0ba\0^x\0i\0",
    "pointer": b"\x0ca\0\2\0\0\0b\0" + bytes(12),
    "code": b"\x0da\0\1\0\0\0\0",
    "symbol": b"\x0ea\0\2\0\0\0b\0",
    "code with scope": b"\x0fa\0\x0e\0\0\0\1\0\0\0\0\5\0\0\0\0",
    "timestamp": b"\x11a\0" + bytes(8),
    "decimal": b"\x13a\0" + bytes(16),
    "lowest and highest key": b"\xffa\0\x7fb\0",
    "zero inside a string": b"\x02a\0\3\0\0\0\0b\0",
    "name beyond ASCII": "\x10é\0".encode() + bytes(4),
}

MALFORMED = {
    "undefined type": b"\x14a\0",
    "early end": b"\0\x0aa\0",
    "unterminated name": b"\x0aa",
    "name that is not UTF-8": b"\x10\xff\0" + bytes(4),
    "short number": b"\x12a\0" + bytes(7),
    "boolean of 2": b"\x08a\0\2",
    "string of length 0": b"\x02a\0\0\0\0\0",
    "string of negative length": b"\x02a\0\xff\xff\xff\xff",
    "unterminated string": b"\x02a\0\1\0\0\0b",
    "string that is not UTF-8": b"\x02a\0\2\0\0\0\xe9\0",
    "cut-off length": b"\x05a\0\1",
    "inner document of length 0": b"\x03a\0\0\0\0\0",
    "inner document that is too long": b"\x03a\0\6\0\0\0\0",
    "wrong last byte two levels down": b"\x04a\0"
    + frame_document(b"\x030\0\5\0\0\0\1"),
    "scope of the wrong length": b"\x0fa\0\x0e\0\0\0\1\0\0\0\0\6\0\0\0\0",
}


def is_well_formed(data: bytes) -> bool:
    return (
        DocumentBatch([HELLO_DOCUMENT, data, HELLO_DOCUMENT]).well_formed.tolist()
        == [True] * 3
    )


def decode(data: bytes, schema: StructType) -> dict:
    batch = DocumentBatch([data])
    return batch.column(batch.sound_rows(), schema)[0].as_py()


def make_batch(rows: list[dict], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))


def test_spec_example_round_trips():
    schema = struct(hello=TEXT)
    assert decode(HELLO_DOCUMENT, schema) == {"hello": "world"}
    assert (
        encode_batch(make_batch([{"hello": "world"}], schema), schema) == HELLO_DOCUMENT
    )


@pytest.mark.parametrize("case", WELL_FORMED)
def test_decoder_skips_unselected_fields_of_any_type(case):
    data = frame_document(WELL_FORMED[case] + b"\x10n\0\7\0\0\0")
    assert is_well_formed(data)
    assert decode(data, struct(n=LONG)) == {"n": 7}


@pytest.mark.parametrize("case", MALFORMED)
def test_detects_malformed_documents(case):
    assert not is_well_formed(frame_document(MALFORMED[case]))


def test_nesting_depth_is_unlimited():
    data = frame_document(b"")
    for _ in range(5000):
        data = frame_document(b"\x03a\0" + data)
    assert is_well_formed(data)


@pytest.mark.parametrize(
    "ending",
    [b"", b"\5\0\0", b"\4\0\0\0" + HELLO_DOCUMENT, b"\xff" * 9, HELLO_DOCUMENT[:-1]],
)
def test_framing_stops_at_invalid_length_prefix(ending):
    data = HELLO_DOCUMENT * 2 + ending
    assert list(bson.iter_frames(data, 0, len(data))) == [(0, 22), (22, 44)]


def test_type_mismatches_decode_as_null():
    values = [
        Int32(1),
        2**40,
        1.5,
        "1",
        True,
        Millis(3),
        b"x",
        ObjectId(bytes(12)),
        {},
        None,
    ]
    expected_by_type = {
        LONG: {0: 1, 1: 2**40},
        DOUBLE: {0: 1.0, 1: 2.0**40, 2: 1.5},
        TEXT: {3: "1"},
        BooleanType(): {4: True},
        TIME: {5: datetime(1970, 1, 1, microsecond=3000)},
        BinaryType(): {6: b"x"},
    }
    for data_type, expected in expected_by_type.items():
        actual = decode(dump({"a": values}), struct(a=ArrayType(data_type)))["a"]
        assert actual == [expected.get(index) for index in range(len(values))]


def test_decoder_matches_reference_reader_on_random_corruption():
    rng = random.Random(0)
    valid = dump(
        {"a": ["x", 1.5, Int32(2), "é"], "b": {"c": "y", "d": b"xy"}, "e": True}
    )
    originals = [
        frame_document(body + valid[4:-1])
        for body in (WELL_FORMED | MALFORMED).values()
    ]
    documents = []
    for _ in range(40_000):
        data = bytearray(rng.choice(originals))
        for _ in range(rng.randrange(3)):
            data[rng.randrange(4, len(data))] = rng.choice(
                [0, 255, 97, *range(20), *range(20)]
            )
        documents.append(bytes(data))

    def extract_strings(document):
        values = (document or {}).get("a")
        return (
            [v if type(v) is str else None for v in values]
            if type(values) is list
            else None
        )

    expected = [next(records(data))[2] for data in documents]
    batch = DocumentBatch(documents)
    assert batch.well_formed.tolist() == [document is not None for document in expected]
    column = batch.column(batch.sound_rows(), struct(a=ArrayType(TEXT)))
    assert column.flatten()[0].to_pylist() == list(map(extract_strings, expected))
    for data, document in zip(documents[:2000], expected):
        assert DocumentBatch([data]).well_formed[0] == (document is not None)


def optional(strategy):
    return st.none() | strategy


INTEGERS = optional(st.integers(-(2**63), 2**63 - 1))
INNER_STRUCTS = optional(
    st.builds(lambda x, y: {"x": x, "y": y}, optional(st.floats()), INTEGERS)
)
ROWS = st.tuples(
    optional(st.text()),
    optional(st.lists(INNER_STRUCTS)),
    optional(st.lists(optional(st.lists(INTEGERS, max_size=12)), max_size=3)),
    INNER_STRUCTS,
    optional(st.booleans()),
    optional(st.binary()),
)


@settings(database=None, deadline=None)
@given(st.lists(ROWS, min_size=1, max_size=5))
def test_batch_encoding_matches_per_document_encoding(rows):
    inner_schema = struct(x=DOUBLE, y=LONG)
    schema = struct(
        text=TEXT,
        structs=ArrayType(inner_schema),
        lists=ArrayType(ArrayType(LONG)),
        inner=inner_schema,
        flag=BooleanType(),
        raw=BinaryType(),
    )
    documents = [dict(zip(schema.names, row)) for row in rows]
    encoded = encode_batch(make_batch(documents, schema).slice(1), schema)
    assert encoded == b"".join(map(dump, documents[1:]))


def test_encodes_timestamps_dates_maps_and_ids():
    schema = struct(_id=LONG, at=TIME, day=DateType(), scores=MapType(TEXT, LONG))
    schema.add(bson.object_id_field("fetch"))
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    day = date(1970, 1, 2)
    row = {
        "_id": 1,
        "at": timestamp,
        "day": day,
        "scores": {"total": 3},
        "fetch": "ab" * 12,
    }
    expected = row | {
        "at": Millis(-1),
        "day": Millis(86_400_000),
        "fetch": ObjectId(b"\xab" * 12),
    }
    nulls = dict.fromkeys(schema.names[1:])
    assert encode_batch(make_batch([{}, row], schema), schema) == dump(nulls) + dump(
        expected
    )
