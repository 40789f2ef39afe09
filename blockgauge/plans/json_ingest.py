"""Load a raw JSON export into typed tables and audit it for schema drift."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blockgauge.functions.names import flatten_columns
from blockgauge.operators.batches import flat_map_rows
from blockgauge.schemas import LONG, TEXT, struct
from blockgauge.sources.inference import INTEGER, profile_fields, list_leaf_fields
from blockgauge.sources.json_lines import (
    group_by_document_shape,
    profile_export_fields,
    infer_schemas,
    read_export,
)
from blockgauge.sources.json_text import WideInteger, load_object
from blockgauge.sources.samples import (
    build_load_schemas,
    read_samples,
    get_sample_texts,
    unpack_samples,
)
from blockgauge.sources.tables import publish_all, read_table


def list_sample_fields(samples_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``data_type`` of every leaf field in each collection's sample."""
    examples_df = samples_df.selectExpr(
        "collection", "body AS example", "1L AS documents"
    )
    return list_leaf_fields(profile_fields(examples_df, wide_integers=INTEGER)).drop(
        "filled"
    )


def load_with_sample_schema(
    lines_df: DataFrame, samples_df: DataFrame, collection: str, output_dir: str | None
) -> DataFrame:
    """Publish a collection's latest documents using its sample schema and quarantine invalid lines."""
    with read_export(
        lines_df, build_load_schemas(samples_df, [collection])
    ).staged() as parsed_export:
        tables = {
            collection: parsed_export.latest(collection),
            f"{collection}_quarantine": parsed_export.rejected(),
        }
        return publish_all(tables, output_dir)[collection]


def load_with_inferred_schemas(
    lines_df: DataFrame, collections: Sequence[str], output_dir: str | None
) -> DataFrame:
    """Publish all documents in the collections using inferred schemas and return a field profile.

    The result has one row per leaf field; ``filled`` counts the documents that populate it.
    """
    fields_df = profile_export_fields(lines_df, collections)
    schemas = infer_schemas(fields_df, collections)
    # A table needs at least one column, so an empty schema falls back to a null ``_id`` column.
    table_schemas = {
        name: schema or struct(_id=TEXT) for name, schema in schemas.items()
    }
    with read_export(lines_df, table_schemas, inferred=True).staged() as parsed_export:
        tables = {
            name: parsed_export.usable(name).select("document.*")
            for name in collections
        }
        publish_all(tables | {"quarantine": parsed_export.rejected()}, output_dir)
    return list_leaf_fields(fields_df)


def detect_schema_drift(lines_df: DataFrame, samples: Mapping[str, dict]) -> DataFrame:
    """Count the documents that deviate from the sample, per collection, ``path`` and ``problem``.

    ``problem`` is ``missing`` (absent or null), ``unexpected`` or ``mistyped``. Fields nested
    under a mismatched field are not reported.
    """

    def iter_drift_rows(row: dict) -> Iterator[dict]:
        document = load_object(row.pop("example"))
        if document is not None:
            for path, problem in set(
                _iter_schema_mismatches(document, samples[row["collection"]])
            ):
                yield dict(row, path=path, problem=problem)

    drift_schema = struct(
        collection=TEXT, path=TEXT, problem=TEXT, documents=LONG, first_line_id=LONG
    )
    return (
        flat_map_rows(
            group_by_document_shape(lines_df, list(samples)),
            iter_drift_rows,
            drift_schema,
        )
        .groupBy("collection", "path", "problem")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_line_id").alias("first_line_id"),
        )
    )


def _iter_schema_mismatches(
    document: dict, sample: dict, prefix: str = ""
) -> Iterator[tuple[str, str]]:
    for name in document.keys() | sample.keys():
        value, path = document.get(name), prefix + name
        if name not in sample:
            yield path, "unexpected"
        elif value is None:
            yield path, "missing"
        elif not _matches_sample_type(value, sample[name]):
            yield path, "mistyped"
        elif isinstance(value, dict):
            yield from _iter_schema_mismatches(value, sample[name], f"{path}.")


def _matches_sample_type(value: object, sample: object) -> bool:
    """Check type compatibility: ints match floats, and list elements must match a sample element."""
    if isinstance(value, list) and isinstance(sample, list):
        elements = (element for element in value if element is not None)
        return all(
            any(_matches_sample_type(element, e) for e in sample or [""])
            for element in elements
        )
    actual_type, expected_type = (
        int if type(v) is WideInteger else type(v) for v in (value, sample)
    )
    return actual_type is (str if sample is None else expected_type) or (
        actual_type,
        expected_type,
    ) == (int, float)


def _load_flattened(
    spark: SparkSession, data_dir: str, collection: str, output_dir: str | None
) -> DataFrame:
    read = partial(read_table, spark, data_dir)
    nested_df = load_with_sample_schema(
        read("json_export"), read("format_samples"), collection, output_dir
    )
    return nested_df.select(
        col("_id").alias("project_id"), "line_id", *flatten_columns(nested_df.schema)
    )


def schema_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema fields inferred from the sample documents."""
    sample_dir = unpack_samples(read_table(spark, data_dir, "format_samples"))
    return list_sample_fields(read_samples(spark, sample_dir))


def conform_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export's smell reports into a nested table and return it flattened."""
    return _load_flattened(spark, data_dir, "reports", output_dir)


def conform_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export's project metrics into a nested table and return it flattened."""
    return _load_flattened(spark, data_dir, "metrics", output_dir)


def scan_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export's metadata and creators, which have no sample, using inferred schemas."""
    lines_df = read_table(spark, data_dir, "json_export")
    return load_with_inferred_schemas(lines_df, ["metadata", "creators"], output_dir)


def schema_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export fields that are missing, unexpected or mistyped relative to the samples."""
    sample_texts = get_sample_texts(read_table(spark, data_dir, "format_samples"))
    samples = {
        collection: load_object(text) for collection, text in sample_texts.items()
    }
    return detect_schema_drift(read_table(spark, data_dir, "json_export"), samples)
