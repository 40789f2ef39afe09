"""Jobs that read and write document database collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from blockgauge.functions.names import flatten_columns
from blockgauge.plans.reanalysis import get_null_key_writes, get_latest_writes
from blockgauge.schemas import METADATA_SCHEMA, METRICS_SCHEMA, REPORTS_SCHEMA
from blockgauge.sources.database import (
    Address,
    Options,
    append_documents,
    collection_exists,
    read_collection,
    read_collection_pairs,
    upsert_documents,
)
from blockgauge.sources.tables import publish, read_table
from blockgauge.storage import resolve_output_folder

# Name of the database that the sink jobs write to in their output folder.
DATABASE = "analysis"


def save_reports(
    writes_df: DataFrame, address: Address, output_dir: str, options: Options = None
) -> None:
    """Upsert each project's latest write into a collection and quarantine writes with a null key."""
    publish(get_null_key_writes(writes_df), output_dir, "quarantine")
    upsert_documents(get_latest_writes(writes_df), address, "project_id", options)


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents from the metadata collection by its address."""
    metadata_df = read_collection(
        spark, Address.in_folder(data_dir, "metadata"), METADATA_SCHEMA
    )
    return metadata_df.withColumnRenamed("_id", "project_id")


def collection_scan_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metrics as key-value pairs, overriding the address's collection with an option."""
    address = Address.in_folder(data_dir, "reports")
    pairs_df = read_collection_pairs(
        spark, address, METRICS_SCHEMA, options={"collection": "metrics"}
    )
    return pairs_df.selectExpr(
        "key AS doc_key",
        "value._id AS doc_id",
        "value.PS.script",
        "value.PS.bloc",
        "value.PS.blocPerScript AS bloc_per_script",
        "value.PE.varCount AS var_count",
    )


def collection_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Append every report write to a log collection and count its documents per ``write_id``."""
    log_address = Address(
        resolve_output_folder(spark, output_dir), DATABASE, "deliveries"
    )
    append_documents(read_table(spark, data_dir, "report_writes"), log_address, options)
    return (
        read_collection(spark, log_address, options=options)
        .groupBy("write_id")
        .agg(
            count("*").alias("documents"),
            count_distinct("_id").alias("distinct_ids"),
            F.max("project_id").alias("project_id"),
            F.max("DC.count").alias("dc_count"),
            F.max("DC.groupSize").alias("dc_group_size"),
        )
    )


def collection_sink_keyed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Upsert newer reports into a copy of the existing ones and return each project's outcome."""
    output_dir = resolve_output_folder(spark, output_dir)
    address = Address(output_dir, DATABASE, "reports")
    existing_df = read_table(spark, data_dir, "smell_reports")
    if not collection_exists(spark, address, options):
        upsert_documents(existing_df, address, "_id", options)
    save_reports(
        read_table(spark, data_dir, "report_writes"), address, output_dir, options
    )

    outcome = (
        when(col("write_id").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        read_collection(spark, address, options=options)
        .join(existing_df.selectExpr("_id", "true AS was_stored"), "_id", "left")
        .select(
            col("_id").alias("project_id"),
            "write_id",
            outcome.alias("outcome"),
            *flatten_columns(REPORTS_SCHEMA, named="count"),
        )
    )
