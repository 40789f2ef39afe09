"""Python fallback for JSON that Spark's parser rejects, with no size or nesting limits."""

import json
import re
from datetime import datetime, timezone

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from blockgauge.functions.names import is_whole_document, source_name, accepts_any_type

# Python's JSON parser is recursive, so deeply nested input is parsed in layers of this depth.
MAX_LAYER_DEPTH = 200

STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[][{}]')

SCALAR_PYTHON_TYPES = {LongType(): int, BooleanType(): bool, StringType(): str}


class WideInteger(str):
    """An integer that overflows 64 bits, stored as a string of digits."""


def load(text: str) -> object:
    """Parse a single JSON value. Raises ``ValueError`` if the text is not strictly valid JSON."""
    try:
        return _load_layer(text, [])
    except RecursionError:
        return _load_in_layers(text)


def load_object(text: str | None) -> dict | None:
    """Parse a JSON object, returning ``None`` for any other input."""
    try:
        value = load(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def dump(value: object) -> str:
    """Serialize a parsed value as compact JSON."""
    parts, stack = [], [("", value)]
    while stack:
        prefix, *values = stack.pop()
        parts.append(prefix)
        for value in values:
            if isinstance(value, dict | list):
                is_object = isinstance(value, dict)
                members = [
                    (f"{dump(k)}:", value[k]) if is_object else ("", k) for k in value
                ]
                members[1:] = [(f",{name}", member) for name, member in members[1:]]
                stack += [("}" if is_object else "]",), *reversed(members)]
                parts.append("{" if is_object else "[")
            else:
                is_wide_int = isinstance(value, WideInteger)
                parts.append(
                    value if is_wide_int else json.dumps(value, ensure_ascii=False)
                )
    return "".join(parts)


def coerce_value(
    value: object, data_type: DataType, allow_stringify: bool = False
) -> object:
    """Coerce a parsed value to ``data_type``, using the same rules as ``JsonValue.read``."""
    value_type = type(value)
    if value_type is dict and isinstance(data_type, StructType):
        return {
            field.name: coerce_value(
                value if is_whole_document(field) else value.get(source_name(field)),
                field.dataType,
                allow_stringify or accepts_any_type(field),
            )
            for field in data_type
        }
    if value_type is dict and isinstance(data_type, MapType):
        return [
            (name, _replace_lone_surrogates(dump(member)))
            for name, member in value.items()
        ]
    if value_type is list and isinstance(data_type, ArrayType):
        return [
            coerce_value(item, data_type.elementType, allow_stringify) for item in value
        ]
    if (
        data_type == StringType()
        and value is not None
        and (value_type is str or allow_stringify)
    ):
        return _replace_lone_surrogates(value if value_type is str else dump(value))
    if data_type == DoubleType() and value_type in (int, float, WideInteger):
        return float(value)
    if data_type == TimestampNTZType() and value_type is str:
        return _parse_utc_timestamp(value)
    return value if SCALAR_PYTHON_TYPES.get(data_type) is value_type else None


def _load_layer(text: str, nested_values: list) -> object:
    """Parse text that uses ``NaN`` (invalid in JSON) as a placeholder for each nested value."""

    def resolve_placeholder(name: str) -> object:
        if not nested_values:
            raise ValueError(f"{name} is not JSON")
        return nested_values.pop()

    def parse_integer(digits: str) -> int | WideInteger:
        fits_int64 = len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        return int(digits) if fits_int64 else WideInteger(digits)

    def build_object(pairs: list[tuple[str, object]]) -> dict:
        return {_replace_lone_surrogates(name): value for name, value in pairs}

    nested_values.reverse()
    return json.loads(
        text,
        parse_int=parse_integer,
        parse_constant=resolve_placeholder,
        object_pairs_hook=build_object,
    )


def _load_in_layers(text: str) -> object:
    layers, depth, start = [([], [])], 0, 0
    for token in STRING_OR_BRACKET.finditer(text):
        is_opening = token[0] in "[{"
        is_closing = token[0] in "]}"
        depth += is_opening
        if is_opening and depth > 0 and depth % MAX_LAYER_DEPTH == 0:
            layers[-1][0].append(text[start : token.start()])
            layers.append(([], []))
            start = token.start()
        elif is_closing and depth > 0 and depth % MAX_LAYER_DEPTH == 0:
            fragments, nested_values = layers.pop()
            value = _load_layer(
                " NaN ".join([*fragments, text[start : token.end()]]), nested_values
            )
            layers[-1][1].append(value)
            start = token.end()
        depth -= is_closing
    if depth:
        raise ValueError("the brackets do not match")
    fragments, nested_values = layers.pop()
    return _load_layer(" NaN ".join([*fragments, text[start:]]), nested_values)


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with ``?``, as Spark does, since UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()


def _parse_utc_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text.removesuffix("Z"))
        return (
            timestamp.astimezone(timezone.utc).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
    except (ValueError, OverflowError):
        return None
