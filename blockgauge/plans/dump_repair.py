"""Rewrite a corrupt BSON dump so that any BSON reader can restore it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract, substring_index, when
from pyspark.sql.types import StructType

from blockgauge.functions.names import SOURCE_NAME
from blockgauge.operators.selection import get_latest_per_key
from blockgauge.schemas import COLLECTION_TABLES, LONG, TEXT
from blockgauge.sources.bson_files import (
    POSITION_COLUMNS,
    Options,
    copy_to_dump,
    read_records,
    unpacked_dump,
)
from blockgauge.sources.tables import publish, read_table
from blockgauge.storage import resolve_output_folder, staged

# Glob matching the files of the study's collections within a dump.
COLLECTION_FILES_GLOB = "{" + ",".join(COLLECTION_TABLES) + "}/*.bson"

# Regex matching a file named after one of those collections, regardless of its directory.
COLLECTION_FILE_PATTERN = "^(" + "|".join(COLLECTION_TABLES) + r")(\.bson)?$"

# Decode only ``_id``, once for each supported key type.
KEY_SCHEMA = (
    StructType()
    .add("number", LONG, metadata={SOURCE_NAME: "_id"})
    .add("name", TEXT, metadata={SOURCE_NAME: "_id"})
)


def repair_dump(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    read_options: Options = None,
    write_options: Options = None,
) -> DataFrame:
    """Copy the last valid document for each key, byte for byte, to a new dump at ``output_dir/dump``.

    A file's collection comes from its name, falling back to its parent directory. A valid document
    is well-formed and has an int32 or int64 ``_id`` (a string for creators). Invalid records are
    listed in ``output_dir/quarantine``, and the source files are not modified. The new dump is
    published atomically and never overwrites an existing one.

    Returns the written documents: ``collection``, ``doc_key``, ``doc_bytes`` and ``doc_sha256``.
    """
    dump_dir = f"{output_dir}/dump"
    key_cols = ["collection", "doc_key"]
    with staged(
        _add_document_keys(read_records(spark, [pattern], KEY_SCHEMA, read_options))
    ) as records_df:
        publish(
            records_df.filter("reason IS NOT NULL").drop("doc_key"),
            output_dir,
            "quarantine",
        )
        valid_df = records_df.filter("reason IS NULL").drop("reason")
        with staged(
            get_latest_per_key(valid_df, key_cols, POSITION_COLUMNS)
        ) as latest_df:
            copy_to_dump(latest_df, dump_dir, COLLECTION_TABLES, write_options)
    written_df = _add_document_keys(
        read_records(
            spark, [f"{dump_dir}/*/*.bson"], KEY_SCHEMA, read_options, whole=True
        )
    )
    return written_df.selectExpr(
        *key_cols, "byte_length AS doc_bytes", "sha2(bson, 256) AS doc_sha256"
    )


def repair_bson_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the archived dump without corrupt or duplicate records and list its documents."""
    with unpacked_dump(
        read_table(spark, data_dir, "bson_dumps"), COLLECTION_TABLES
    ) as dump_dir:
        return repair_dump(
            spark,
            f"{dump_dir}/{COLLECTION_FILES_GLOB}",
            resolve_output_folder(spark, output_dir),
        )


def _add_document_keys(records_df: DataFrame) -> DataFrame:
    """Add ``collection`` and ``doc_key``, defaulting ``reason`` to ``bad_id`` for null keys."""
    # Split paths from the right: searching a full path costs more than decoding its record.
    parent_dir = substring_index(substring_index("path", "/", -2), "/", 1)
    file_collection = regexp_extract(
        substring_index("path", "/", -1), COLLECTION_FILE_PATTERN, 1
    )
    collection = when(file_collection != "", file_collection).otherwise(parent_dir)
    doc_key = expr(
        "if(collection = 'creators', document.name, string(document.number))"
    )
    return (
        records_df.withColumn("collection", collection)
        .withColumn("doc_key", doc_key)
        .withColumn(
            "reason", expr("coalesce(reason, if(doc_key IS NULL, 'bad_id', null))")
        )
        .drop("has_id", "document")
    )
