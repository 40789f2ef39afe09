"""Daily monitoring metrics for the analyzer's output, grouped by analysis date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from blockgauge.catalog import Catalog
from blockgauge.schemas import LONG, struct
from blockgauge.sources.keyed_table import KeyedTable
from blockgauge.storage import resolve_output_folder
from blockgauge.streaming.runner import start_foreach_batch, stream_table

DAILY_INTAKE_SCHEMA = struct(
    analyzed_day=DateType(),
    writes=LONG,
    projects=LONG,
    keyless=LONG,
    late=LONG,
    smelly=LONG,
)

IS_LATE = "received_at > analyzed_at + INTERVAL 1 HOUR"


def start_daily_intake(
    writes_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count distinct writes and projects per day, and writes with a null key, a delay or smells.

    Streaming queries do not support distinct aggregations, so each write is expanded into two rows,
    one for its write ID and one for its project ID, which are deduplicated per day and then counted.
    There is no watermark, so late data is never dropped.
    """
    catalog = Catalog.from_schema(writes_df.schema)
    daily_df = (
        writes_df.filter("analyzed_at IS NOT NULL")
        .select(
            "write_id", "project_id", "analyzed_at", "received_at", *catalog.counts()
        )
        .select(
            expr("date(analyzed_at) AS analyzed_day"),
            expr("stack(2, true, write_id, false, project_id) AS (is_write, id)"),
            expr("project_id IS NULL AS keyless"),
            expr(f"{IS_LATE} AS late"),
            (catalog.kinds() > 0).alias("smelly"),
        )
        .filter("id IS NOT NULL")
        .dropDuplicates(["analyzed_day", "is_write", "id"])
        .groupBy("analyzed_day")
        .agg(
            expr("count_if(is_write) AS writes"),
            expr("count_if(NOT is_write) AS projects"),
            expr("count_if(is_write AND keyless) AS keyless"),
            expr("count_if(is_write AND late) AS late"),
            expr("count_if(is_write AND smelly) AS smelly"),
        )
    )
    return start_foreach_batch(
        daily_df,
        output_dir,
        _daily_intake_table(writes_df.sparkSession, output_dir).upsert,
        interval,
    )


def read_daily_intake(spark: SparkSession, output_dir: str) -> DataFrame:
    return _daily_intake_table(spark, output_dir).read()


def _daily_intake_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/days", ["analyzed_day"], DAILY_INTAKE_SCHEMA
    )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available analyzer writes and return the counts per analysis date."""
    output_dir = resolve_output_folder(spark, output_dir)
    writes_df = stream_table(spark, data_dir, "report_writes")
    start_daily_intake(writes_df, output_dir).awaitTermination()
    return read_daily_intake(spark, output_dir)
