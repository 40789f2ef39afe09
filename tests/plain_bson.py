"""Independent reference BSON encoder and decoder for verifying the library's implementation."""

import io
import struct
from collections.abc import Iterator


class Int32(int):
    pass


class Millis(int):
    """A datetime represented as milliseconds since the Unix epoch."""


class ObjectId(bytes):
    pass


FIXED_WIDTH_FORMATS = {
    float: (1, "<d"),
    bool: (8, "?"),
    Millis: (9, "<q"),
    Int32: (16, "<i"),
    int: (18, "<q"),
}


def dump(document: dict) -> bytes:
    body = b""
    for name, value in document.items():
        type_code, payload = _dump_value(value)
        body += bytes([type_code]) + str(name).encode() + b"\0" + payload
    return frame_document(body)


def frame_document(body: bytes) -> bytes:
    return struct.pack("<i", len(body) + 5) + body + b"\0"


def records(content: bytes | None) -> Iterator[tuple[int, int, dict | None]]:
    """Yield (offset, length, document) for each frame. The document is None if it is malformed."""
    content, offset = content or b"", 0
    while len(content) - offset >= 4:
        length = int.from_bytes(content[offset : offset + 4], "little", signed=True)
        if not 5 <= length <= len(content) - offset:
            break
        try:
            yield offset, length, dict(
                _load(io.BytesIO(content[offset : offset + length]))
            )
        except (ValueError, LookupError):
            yield offset, length, None
        offset += length


def _dump_value(value) -> tuple[int, bytes]:
    if type(value) in FIXED_WIDTH_FORMATS:
        type_code, fmt = FIXED_WIDTH_FORMATS[type(value)]
        return type_code, struct.pack(fmt, value)
    if isinstance(value, str):
        return 2, struct.pack("<i", len(value.encode()) + 1) + value.encode() + b"\0"
    if isinstance(value, dict):
        return 3, dump(value)
    if isinstance(value, list):
        return 4, dump(dict(enumerate(value)))
    if isinstance(value, ObjectId):
        return 7, value
    if isinstance(value, bytes):
        return 5, struct.pack("<i", len(value)) + b"\0" + value
    return 10, b""


def _load(stream: io.BytesIO) -> list[tuple]:
    end = stream.tell() + _read(stream, "<i")
    elements = []
    while type_code := _read(stream, "B"):
        elements.append((_read_cstring(stream), _load_value(type_code, stream)))
    if stream.tell() != end:
        raise ValueError("wrong length")
    return elements


def _load_value(type_code: int, stream: io.BytesIO):
    for python_type, (fixed_type_code, fmt) in FIXED_WIDTH_FORMATS.items():
        if type_code == fixed_type_code and python_type is not bool:
            return python_type(_read(stream, fmt))
    loaders = {
        2: lambda: _read_string(stream),
        3: lambda: dict(_load(stream)),
        4: lambda: [value for _, value in _load(stream)],
        5: lambda: _read_exactly(stream, _read(stream, "<I") + 1)[1:],
        7: lambda: ObjectId(_read_exactly(stream, 12)),
        8: lambda: [False, True][_read(stream, "B")],
        10: lambda: None,
    }
    skip_handlers = {
        11: lambda: (_read_cstring(stream), _read_cstring(stream)),
        12: lambda: (_read_string(stream), _read_exactly(stream, 12)),
        15: lambda: _read_code_with_scope(stream),
        17: lambda: _read_exactly(stream, 8),
        19: lambda: _read_exactly(stream, 16),
        **dict.fromkeys([13, 14], lambda: _read_string(stream)),
        **dict.fromkeys([6, 127, 255], lambda: None),
    }
    if type_code in loaders:
        return loaders[type_code]()
    skip_handlers[type_code]()
    return NotImplemented


def _read_code_with_scope(stream: io.BytesIO) -> None:
    end = stream.tell() + _read(stream, "<i")
    _read_string(stream)
    _load(stream)
    if stream.tell() != end:
        raise ValueError("wrong length")


def _read_cstring(stream: io.BytesIO) -> str:
    return bytes(iter(lambda: _read(stream, "B"), 0)).decode()


def _read_string(stream: io.BytesIO) -> str:
    raw = _read_exactly(stream, _read(stream, "<I"))
    if raw[-1]:
        raise ValueError("unterminated")
    return raw[:-1].decode()


def _read_exactly(stream: io.BytesIO, size: int) -> bytes:
    raw = stream.read(size)
    if len(raw) < size:
        raise ValueError("cut off")
    return raw


def _read(stream: io.BytesIO, fmt: str):
    return struct.unpack(fmt, _read_exactly(stream, struct.calcsize(fmt)))[0]
