"""Strictly typed JSON access, built on Spark's variant type.

Spark's JSON reader coerces numbers to strings and drops a whole array if one element has the wrong
type. Here a type mismatch nulls only that value. Strings are never parsed as numbers. An integer
has no decimal point or exponent, must fit in 64 bits, and is also accepted as a double. Field names
are case-sensitive.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from blockgauge.functions.names import (
    is_whole_document,
    quote_text,
    source_name,
    accepts_any_type,
)

# The variant types that each column type accepts.
ACCEPTED_JSON_TYPES = {
    LongType(): "'BIGINT'",
    DoubleType(): "'BIGINT', 'DECIMAL', 'DOUBLE'",
    BooleanType(): "'BOOLEAN'",
    StringType(): "'STRING'",
    TimestampNTZType(): "'STRING'",
}


@dataclass(frozen=True)
class JsonValue:
    """The value at a JSON path in a variant expression. Its methods build SQL expression strings."""

    root: str
    path: str = "$"

    def field(self, name: str) -> "JsonValue":
        if name.isidentifier():
            return JsonValue(self.root, f"{self.path}.{name}")
        return JsonValue(f"{self.cast('map<string,variant>')}[{quote_text(name)}]")

    def cast(self, sql_type: str) -> str:
        return f"try_variant_get({self.root}, '{self.path}', '{sql_type}')"

    def fits(self, data_type: DataType) -> str:
        """Return a predicate that checks the value's type, ignoring object and array contents."""
        if isinstance(data_type, StructType):
            return f"({self.cast('struct<>')} IS NOT NULL)"
        if isinstance(data_type, ArrayType):
            return f"({self.cast('array<struct<>>')} IS NOT NULL)"
        value = self.root if self.path == "$" else self.cast("variant")
        return f"(substring_index(schema_of_variant({value}), '(', 1) IN ({ACCEPTED_JSON_TYPES[data_type]}))"

    def read(self, data_type: DataType, coerce_to_string: bool = False) -> str:
        """Read the value as the given type. ``coerce_to_string`` lets string columns accept any type.

        A map holds each member of an object as a JSON string.
        """
        if isinstance(data_type, MapType):
            members = self.cast("map<string,variant>")
            return f"transform_values({members}, (name, member) -> to_json(member))"
        if isinstance(data_type, ArrayType):
            element = JsonValue("item").read(data_type.elementType, coerce_to_string)
            return f"transform({self.cast('array<variant>')}, item -> {element})"
        if coerce_to_string and data_type == StringType():
            return self.cast("string")
        if isinstance(data_type, StructType):
            members = (self._member(field, coerce_to_string) for field in data_type)
            value = f"named_struct({', '.join(members)})"
        elif data_type == TimestampNTZType():
            value = _parse_utc_timestamp(self.cast("string"))
        else:
            value = self.cast(data_type.simpleString())
        return f"if({self.fits(data_type)}, {value}, null)"

    def _member(self, field: StructField, coerce_to_string: bool) -> str:
        source = self if is_whole_document(field) else self.field(source_name(field))
        value = source.read(field.dataType, coerce_to_string or accepts_any_type(field))
        return f"{quote_text(field.name)}, {value}"


def _parse_utc_timestamp(expr: str) -> str:
    """Parse an ISO 8601 string as a UTC timestamp, assuming UTC if it has no offset."""
    offset = f"nullif(regexp_extract({expr}, '[+-][0-9][0-9]:[0-9][0-9]$', 0), '')"
    return f"convert_timezone(coalesce({offset}, 'UTC'), 'UTC', try_cast({expr} AS timestamp_ntz))"
