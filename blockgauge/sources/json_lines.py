"""Parse batch or streaming JSON exports of ``line_id``, ``collection`` and a document ``body``.

Spark's parsers stop after the first JSON value and ignore trailing content. To detect this, each
body is wrapped in an array and followed by a sentinel object containing the body's hash. The body
is exactly one value if the sentinel is the array's second element.

The parsers also reject valid JSON that exceeds certain size limits and, unless the session allows
them, duplicate keys. Only those lines are reparsed in Python.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from blockgauge.functions.json_values import JsonValue
from blockgauge.functions.names import (
    quote_name,
    quote_text,
    source_name,
    strip_metadata,
)
from blockgauge.schemas import DOUBLE, LONG, TEXT, struct
from blockgauge.sources.inference import profile_fields, build_table_schema
from blockgauge.sources.intake import Intake
from blockgauge.sources.json_text import coerce_value, load
from blockgauge.storage import materialize, staged

PARSE_EXPR = """try_parse_json(concat('[', body, ',{"blockgauge_seal":', xxhash64(body), '}]'))"""

# Expressions over ``parsed``: the document, and whether it is a single JSON value or object.
DOCUMENT = JsonValue("parsed", "$[0]")
IS_JSON = (
    f"({JsonValue('parsed', '$[1].blockgauge_seal').cast('bigint')} <=> xxhash64(body))"
)
IS_OBJECT = f"({IS_JSON} AND {DOCUMENT.fits(StructType())})"

# Whether a line that fails ``IS_JSON`` might still be valid. The parser's limits are 50,000
# characters per key (far more for string values), 1,000 nesting levels and 1,000 digits per number.
MAY_BE_JSON = """(octet_length(body) > 50000 OR regexp_count(body, '[{\\\\[]') > 900
    OR body RLIKE '[0-9]{300}' OR json_object_keys(body) IS NOT NULL)"""
NEEDS_REPARSE = f"(reason <=> 'invalid_json' AND {MAY_BE_JSON})"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


@dataclass(frozen=True)
class _ExportIntake(Intake):
    """An intake that, when staged, runs the Python UDF only if some lines need reparsing."""

    first_pass: DataFrame
    parse_again: Callable[[DataFrame], DataFrame]

    @contextmanager
    def staged(self) -> Iterator[Intake]:
        with staged(self.first_pass) as records:
            to_reparse_df = records.where(NEEDS_REPARSE)
            if not to_reparse_df.isEmpty():
                reparsed_df = materialize(self.parse_again(to_reparse_df))
                records = records.where(f"NOT {NEEDS_REPARSE}").union(reparsed_df)
            yield Intake(records, self.position, self.collections)


def read_export(
    lines_df: DataFrame, schemas: Mapping[str, StructType], inferred: bool = False
) -> Intake:
    """Apply each collection's schema to its lines in one pass, ignoring other collections.

    A line is valid if it is a single JSON object with an ``_id`` of the schema's type. If the
    schemas were ``inferred`` from the lines, parsing must be lossless: every object is valid, and
    string columns accept values of any type.

    Type-checking every value is several times slower than Spark's typed parser. Where that parser
    is strict enough it serves as a fast path, and only nonconforming lines are type-checked.
    """
    fast_path_cols = {
        name: _parse_if_conforming(name, schema)
        for name, schema in schemas.items()
        if not inferred and _is_numeric_only(schema)
    }
    conforms_sql = " OR ".join(f"{quote_name(name)} IS NOT NULL" for name in schemas)
    document_exprs = [
        f"if(collection = {quote_text(name)} AND NOT fits, {DOCUMENT.read(schema, inferred)}, "
        f"{quote_name(name)}) AS {quote_name(name)}"
        for name, schema in schemas.items()
    ]
    reason_sql = f"if(fits, null, {_rejection_reason_sql({} if inferred else schemas)}) AS reason"
    records = (
        _filter_collections(lines_df, list(schemas))
        .withColumns(dict.fromkeys(schemas, lit(None)) | fast_path_cols)
        .selectExpr(
            "*", f"{conforms_sql} AS fits", f"if(fits, null, {PARSE_EXPR}) AS parsed"
        )
        .selectExpr("line_id", "collection", reason_sql, "body", *document_exprs)
        .withColumn("body", _rejected_body())
    )
    reparse = partial(_reparse_with_python, schemas=schemas, inferred=inferred)
    return _ExportIntake(
        reparse(records), ("line_id",), tuple(schemas), records, reparse
    )


def group_by_document_shape(
    lines_df: DataFrame, collections: Sequence[str]
) -> DataFrame:
    """Group the lines that are JSON objects into one row per collection and document shape.

    Documents of the same shape share field names and value types, so anything that depends only on
    those can be computed from one ``example``. ``documents`` is the group's size and
    ``first_line_id`` its lowest line ID. A line that needs the Python parser is treated as its own
    shape, and may turn out not to be an object.
    """
    # Spark infers very long integers as fractional. Truncating them reveals that they are integers.
    truncated_sql = "try_parse_json(regexp_replace(body, '([0-9]{9})[0-9]{10,}', '$1'))"
    int_schema_sql = f"if(body RLIKE '[0-9]{{19}}', coalesce(schema_of_variant({truncated_sql}), body), '')"
    decimal_regex = r"'(?<=: |<)DECIMAL\\([0-9,]+\\)(?=[,>])'"
    schema_sql = f"regexp_replace(schema_of_variant(parsed) || {int_schema_sql}, {decimal_regex}, 'DOUBLE')"
    unparsed_sql = f"if(NOT {IS_JSON} AND {MAY_BE_JSON}, body, null)"
    shape_hash_sql = f"sha2(if({IS_OBJECT}, {schema_sql}, {unparsed_sql}), 256)"
    return (
        _filter_collections(lines_df, collections)
        .selectExpr("*", f"{PARSE_EXPR} AS parsed", f"{shape_hash_sql} AS shape")
        .groupBy("shape", "collection")
        .agg(
            any_value("body").alias("example"),
            count("shape").alias("documents"),
            F.min("line_id").alias("first_line_id"),
        )
        .where("documents > 0")
    )


def profile_export_fields(lines_df: DataFrame, collections: Sequence[str]) -> DataFrame:
    """Profile the fields of every JSON object in the given collections. See ``profile_fields``."""
    shapes_df = group_by_document_shape(lines_df, collections)
    return profile_fields(shapes_df.select("collection", "example", "documents"))


def infer_schemas(
    fields_df: DataFrame, collections: Sequence[str]
) -> dict[str, StructType]:
    """Infer each collection's schema from the output of ``profile_export_fields``."""
    return {
        name: build_table_schema(fields_df.where(col("collection") == name))
        for name in collections
    }


def _filter_collections(lines_df: DataFrame, collections: Sequence[str]) -> DataFrame:
    return lines_df.where(col("collection").isin(*collections))


def _reparse_with_python(
    records: DataFrame, schemas: Mapping[str, StructType], inferred: bool
) -> DataFrame:
    """Reparse in Python only the lines that Spark rejected but that may be valid JSON."""
    result_schema = strip_metadata(struct(reason=TEXT, documents=struct(**schemas)))

    def parse_line(collection: str, body: str) -> dict:
        try:
            value = load(body)
        except ValueError:
            return {"reason": "invalid_json"}
        if not isinstance(value, dict):
            return {"reason": "not_an_object"}
        document = coerce_value(value, schemas[collection], inferred)
        if not inferred and document["_id"] is None:
            return {"reason": "bad_id"}
        return {"documents": {collection: document}}

    @arrow_udf(result_schema)
    def reparse_udf(lines: pa.Array) -> pa.Array:
        results = [line and parse_line(**line) for line in lines.to_pylist()]
        return pa.array(results, to_arrow_type(result_schema))

    udf_input = when(expr(NEEDS_REPARSE), F.struct("collection", "body"))
    reparsed = col("_again")
    updated_cols = {
        name: coalesce(quote_name(name), reparsed["documents"][name])
        for name in schemas
    }
    updated_cols["reason"] = when(reparsed.isNull(), col("reason")).otherwise(
        reparsed["reason"]
    )
    records = records.withColumn("_again", reparse_udf(udf_input)).withColumns(
        updated_cols
    )
    return records.drop("_again").withColumn("body", _rejected_body())


def _rejected_body() -> Column:
    return expr("if(reason IS NULL, null, body)")


def _rejection_reason_sql(keyed_schemas: Mapping[str, StructType]) -> str:
    """Build the SQL for a parsed line's rejection reason. ``keyed_schemas`` require an ``_id``."""
    reasons = {
        "trim(coalesce(body, '')) = ''": "empty",
        f"NOT {IS_JSON}": "invalid_json",
        f"NOT {IS_OBJECT}": "not_an_object",
    }
    for name, schema in keyed_schemas.items():
        has_valid_id = DOCUMENT.field("_id").fits(schema["_id"].dataType)
        reasons[f"collection = {quote_text(name)} AND {has_valid_id} IS NOT TRUE"] = (
            "bad_id"
        )
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in reasons.items()
    )
    return f"CASE {cases} END"


def _parse_if_conforming(collection: str, schema: StructType) -> Column:
    """Return the document if the line is in the collection, valid and matches the schema."""
    wrapped_body = expr(
        """concat('{"list":[', body, ',{"_id":', xxhash64(body), '}]}')"""
    )
    parsed = from_json(
        wrapped_body, struct(list=ArrayType(schema), misfit=TEXT), STRICT_JSON_OPTIONS
    )

    def extract_document(wrapper: Column) -> Column:
        document = get(wrapper["list"], 0)
        sentinel = get(wrapper["list"], 1)
        is_fully_parsed = wrapper["misfit"].isNull() & (
            sentinel["_id"] == xxhash64("body")
        )
        return when(is_fully_parsed & document["_id"].isNotNull(), document)

    # Bind the result to a lambda variable so Spark does not reparse the JSON for each reference.
    return when(
        col("collection") == collection, transform(array(parsed), extract_document)[0]
    )


def _is_numeric_only(data_type: DataType) -> bool:
    """Check that all leaf types are numeric and no field has been renamed.

    Spark's typed parser is strict about numbers, but accepts any value for a string column.
    """
    if isinstance(data_type, StructType):
        return all(
            f.name == source_name(f) and _is_numeric_only(f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return _is_numeric_only(data_type.elementType)
    return data_type in (LONG, DOUBLE)
