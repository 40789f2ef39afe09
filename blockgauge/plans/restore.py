"""Restore a raw export into a data folder that every analysis can read.

Decoding is the expensive part of working with JSON or BSON, so it is worth doing only once.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from blockgauge.schemas import COLLECTION_TABLES
from blockgauge.sources.bson_files import read_dump, unpacked_dump
from blockgauge.sources.intake import Intake
from blockgauge.sources.json_lines import read_export
from blockgauge.sources.samples import build_export_schemas
from blockgauge.sources.tables import publish_all, read_table
from blockgauge.storage import materialize


def restore_tables(
    intake: Intake, samples: DataFrame, output_dir: str | None
) -> DataFrame:
    """Publish the latest documents and samples as a data folder and return reconciliation counts.

    Each of a collection's ``records`` is either ``quarantined``, ``superseded`` by a later version
    of the same document, or restored and counted in ``documents``.
    """
    with intake.staged() as decoded:
        documents = decoded.latest_collections()
        tables = {
            f"{COLLECTION_TABLES[name]}.parquet": df for name, df in documents.items()
        }
        extra_tables = {
            "format_samples.parquet": samples,
            "quarantine": decoded.rejected(),
        }
        published = publish_all(tables | extra_tables, output_dir)
        audit_dfs = [
            decoded.records.selectExpr("collection", "reason", "false AS restored"),
            *(
                published[table].selectExpr(f"'{name}'", "null", "true")
                for name, table in zip(documents, tables)
            ),
        ]
        return materialize(
            reduce(DataFrame.union, audit_dfs)
            .groupBy("collection")
            .agg(
                expr("count_if(NOT restored) AS records"),
                expr("count(reason) AS quarantined"),
                expr("count_if(restored) AS documents"),
            )
            .withColumn("superseded", expr("records - quarantined - documents"))
        )


def restore_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the JSON export as a data folder and return line counts by outcome."""
    samples = read_table(spark, data_dir, "format_samples")
    intake = read_export(
        read_table(spark, data_dir, "json_export"), build_export_schemas(samples)
    )
    return restore_tables(intake, samples, output_dir)


def restore_bson_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived BSON dump as a data folder and return record counts by outcome."""
    samples = read_table(spark, data_dir, "format_samples")
    with unpacked_dump(
        read_table(spark, data_dir, "bson_dumps"), COLLECTION_TABLES
    ) as dump_dir:
        intake = read_dump(spark, dump_dir, build_export_schemas(samples))
        return restore_tables(intake, samples, output_dir)
