"""Jobs that restore, audit and write BSON dumps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, transform, when
from pyspark.sql.types import BinaryType, StructType, TimestampType

from blockgauge.functions.numbers import finite
from blockgauge.schemas import FINDING_SCHEMAS, LONG, METRICS_SCHEMA, TEXT, struct
from blockgauge.sources.bson_chunks import get_file_columns, split_table_into_chunks
from blockgauge.sources.bson_files import (
    decode_chunks,
    read_dump_records,
    read_bson_pairs,
    unpacked_dump,
    write_bson,
    write_dump,
)
from blockgauge.sources.bson_format import millis_field, object_id_field
from blockgauge.sources.bson_schema import profile_value_types
from blockgauge.sources.tables import publish_all, read_collections, read_table
from blockgauge.storage import materialize, resolve_output_folder, staged

# Metadata in a dump also includes the crawler's fetch id and the project's icon.
DUMP_METADATA_SCHEMA = (
    struct(_id=LONG, creator=TEXT, original=LONG, title=TEXT, icon=BinaryType())
    .add(millis_field("shared_at"))
    .add(object_id_field("fetch"))
)


def build_corruption_report(chunks_df: DataFrame) -> DataFrame:
    """Return each file's valid and malformed document counts, unread bytes and ``status``."""
    status = (
        when(col("file_bytes") == 0, "empty")
        .when(expr("malformed > 0 OR unread_bytes > 0"), "damaged")
        .otherwise("ok")
    )
    records_df = decode_chunks(chunks_df)
    file_stats_df = records_df.groupBy(*get_file_columns(chunks_df)).agg(
        expr("sum(byte_length) AS file_bytes"),
        expr("count_if(reason IS NULL) AS documents"),
        expr("count_if(reason = 'malformed') AS malformed"),
        expr("sum(if(reason = 'unread', byte_length, 0)) AS unread_bytes"),
    )
    return file_stats_df.withColumn("status", status)


def restore_collection(
    spark: SparkSession,
    dump_dir: str,
    collection: str,
    schema: StructType,
    output_dir: str | None,
) -> DataFrame:
    """Publish a dumped collection's well-formed documents and quarantine its corrupt records."""
    with staged(read_dump_records(spark, dump_dir, collection, schema)) as records_df:
        valid_df = records_df.filter("reason IS NULL").select(
            "file_id", "byte_offset", "document.*"
        )
        corrupt_df = records_df.filter("reason IS NOT NULL").drop("has_id", "document")
        tables = {collection: valid_df, f"{collection}_quarantine": corrupt_df}
        return publish_all(tables, output_dir)[collection]


def bson_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the dumped project metrics into a typed table, tolerating corrupt files."""
    with unpacked_dump(
        read_table(spark, data_dir, "bson_dumps"), ["metrics"]
    ) as dump_dir:
        metrics_df = restore_collection(
            spark, dump_dir, "metrics", METRICS_SCHEMA, output_dir
        )
    return metrics_df.select(
        "file_id",
        "byte_offset",
        col("_id").alias("project_id"),
        "PS.script",
        finite("PS.bloc").alias("bloc"),
        col("PS.blocPerScript").alias("bloc_per_script"),
        col("PE.varCount").alias("var_count"),
        finite("SO.avg").alias("purity_avg"),
        transform("SO.purity_vals", finite).alias("purity_vals"),
    )


def bson_scan_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dumped project metadata as key-value pairs, preserving dates, ObjectIds and binary data."""
    columns = [
        "file_id",
        "byte_offset",
        "key AS doc_key",
        "value.creator",
        "value.title",
        "value.original",
        "value.shared_at AS shared_ms",
        "value.`fetch` AS fetch_hex",
        "lower(hex(value.icon)) AS icon_hex",
    ]
    with unpacked_dump(
        read_table(spark, data_dir, "bson_dumps"), ["metadata"]
    ) as dump_dir:
        pairs_df = read_bson_pairs(
            spark, f"{dump_dir}/metadata", DUMP_METADATA_SCHEMA, whole=True
        )
        return materialize(pairs_df.selectExpr(*columns))


def bson_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every archived dump file for corruption before it is restored or analyzed."""
    return build_corruption_report(
        split_table_into_chunks(read_table(spark, data_dir, "bson_dumps"))
    )


def bson_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values by dumped collection, field and BSON type to help choose schemas."""
    chunks_df = split_table_into_chunks(read_table(spark, data_dir, "bson_dumps"))
    path_segments = "transform(field, name -> coalesce('.' || name, '[]'))"
    return (
        profile_value_types(chunks_df, by=["collection"])
        .groupBy(
            "collection",
            expr(f"substr(array_join({path_segments}, ''), 2) AS path"),
            "bson_type",
        )
        .agg(F.sum("values").alias("occurrences"))
    )


def bson_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four collections as a BSON dump and list the documents in the written files."""
    dump_dir = f"{resolve_output_folder(spark, output_dir)}/dump"
    collections = read_collections(spark, data_dir)
    write_dump(spark, collections, dump_dir)
    listing_dfs = (
        read_bson_pairs(
            spark, f"{dump_dir}/{name}", df.select("_id").schema
        ).selectExpr(
            f"'{name}' AS collection",
            "string(key) AS doc_key",
            "byte_length AS doc_bytes",
        )
        for name, df in collections.items()
    )
    return reduce(DataFrame.union, listing_dfs)


def bson_sink_keyed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every report write with its ``project_id`` as ``_id``, then read the files back."""
    export_dir = f"{resolve_output_folder(spark, output_dir)}/report_writes"
    write_bson(
        read_table(spark, data_dir, "report_writes"), export_dir, key="project_id"
    )
    schema = struct(
        _id=LONG, write_id=LONG, analyzed_at=TimestampType(), DC=FINDING_SCHEMAS["DC"]
    )
    return read_bson_pairs(spark, export_dir, schema).selectExpr(
        "has_id AS has_key",
        "key AS doc_key",
        "value.write_id",
        "unix_millis(value.analyzed_at) AS analyzed_ms",
        "value.DC.count AS dc_count",
        "value.DC.groupSize AS dc_group_size",
    )
