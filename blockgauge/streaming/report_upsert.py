"""Maintain a table of the latest report per project from the stream of analyzer writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blockgauge.functions.names import flatten_columns
from blockgauge.plans.reanalysis import WRITE_ORDER
from blockgauge.schemas import LONG, TABLE_SCHEMAS, struct
from blockgauge.sources.keyed_table import KeyedTable
from blockgauge.storage import resolve_output_folder
from blockgauge.streaming.runner import (
    deduplicate_writes,
    start_foreach_batch,
    stream_table,
)

LATEST_REPORTS_SCHEMA = StructType(
    [*TABLE_SCHEMAS["report_writes"], *struct(writes=LONG)]
)


def start_report_upsert(
    writes_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the full row of each project's latest write, with its write count in ``writes``.

    Each write with a null ``project_id`` is grouped separately and sent to the quarantine table.
    """
    spark = writes_df.sparkSession
    reports_table = _reports_table(spark, output_dir)
    quarantine_table = KeyedTable(spark, f"{output_dir}/quarantine", ["write_id"])
    latest_df = (
        deduplicate_writes(writes_df)
        .groupBy("project_id", expr("if(project_id IS NULL, write_id, null)"))
        .agg(
            max_by(F.struct(*writes_df.columns), F.struct(*WRITE_ORDER)).alias(
                "winner"
            ),
            count("*").alias("writes"),
        )
        .select("winner.*", "writes")
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        quarantine_table.upsert(
            batch_df.filter("project_id IS NULL").drop("writes"), version
        )
        reports_table.upsert(batch_df.filter("project_id IS NOT NULL"), version)

    return start_foreach_batch(latest_df, output_dir, write_batch, interval)


def read_latest_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    return _reports_table(spark, output_dir).read()


def _reports_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/reports", ["project_id"], LATEST_REPORTS_SCHEMA
    )


def stream_report_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available analyzer writes and return each project's latest smell counts."""
    output_dir = resolve_output_folder(spark, output_dir)
    writes_df = stream_table(spark, data_dir, "report_writes")
    start_report_upsert(writes_df, output_dir).awaitTermination()
    return read_latest_reports(spark, output_dir).select(
        "project_id",
        "write_id",
        "writes",
        *flatten_columns(LATEST_REPORTS_SCHEMA, named="count"),
    )
