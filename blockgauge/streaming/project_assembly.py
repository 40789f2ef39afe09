"""Build project records from metadata, report and metrics documents that arrive independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType

from blockgauge.schemas import DOUBLE, FINDING_SCHEMAS, LONG, TEXT, struct
from blockgauge.sources.json_lines import read_export
from blockgauge.sources.keyed_table import KeyedTable
from blockgauge.storage import resolve_output_folder
from blockgauge.streaming.runner import start_foreach_batch, stream_table

# The fields read from each source collection.
COLLECTION_SCHEMAS = {
    "metadata": struct(_id=LONG, creator=TEXT, original=LONG),
    "reports": struct(_id=LONG, **dict.fromkeys(FINDING_SCHEMAS, struct(count=LONG))),
    "metrics": struct(_id=LONG, PS=struct(bloc=DOUBLE)),
}

PROJECTS_SCHEMA = struct(
    project_id=LONG,
    has_metadata=BooleanType(),
    has_report=BooleanType(),
    has_metrics=BooleanType(),
    creator=TEXT,
    original=LONG,
    bloc=DOUBLE,
    distinct_smells=IntegerType(),
)


def start_project_assembly(
    lines_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a project whenever one of its documents arrives in a stream of JSON lines.

    A single aggregation keeps the latest document per project and collection. This avoids a
    stream-stream join and any limit on the delay between documents. Each invalid line is grouped
    separately and written to the quarantine table.
    """
    spark = lines_df.sparkSession
    projects_table = _projects_table(spark, output_dir)
    quarantine_table = KeyedTable(spark, f"{output_dir}/quarantine", ["line_id"])
    latest_doc_exprs = [
        expr(f"max_by({name}, if(collection = '{name}', line_id, null)) AS {name}")
        for name in COLLECTION_SCHEMAS
    ]
    assembled_df = (
        read_export(lines_df, COLLECTION_SCHEMAS)
        .records.groupBy(
            expr("coalesce(metadata._id, reports._id, metrics._id) AS project_id"),
            expr("if(reason IS NULL, null, line_id) AS rejected_line"),
            "reason",
        )
        .agg(*latest_doc_exprs)
    )
    distinct_smells_sql = " + ".join(
        f"if(reports.{name}.count > 0, 1, 0)" for name in FINDING_SCHEMAS
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        rejected_df = batch_df.filter("reason IS NOT NULL")
        quarantine_table.upsert(
            rejected_df.selectExpr("rejected_line AS line_id", "reason"), version
        )
        valid_df = batch_df.filter("reason IS NULL").selectExpr(
            "project_id",
            "metadata IS NOT NULL AS has_metadata",
            "reports IS NOT NULL AS has_report",
            "metrics IS NOT NULL AS has_metrics",
            "metadata.creator",
            "metadata.original",
            "metrics.PS.bloc",
            f"if(reports IS NULL, null, {distinct_smells_sql}) AS distinct_smells",
        )
        projects_table.upsert(valid_df, version)

    return start_foreach_batch(assembled_df, output_dir, write_batch, interval)


def read_projects(spark: SparkSession, output_dir: str) -> DataFrame:
    return _projects_table(spark, output_dir).read()


def _projects_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/projects", ["project_id"], PROJECTS_SCHEMA)


def stream_project_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the JSON export and return every project with at least one of its three documents."""
    output_dir = resolve_output_folder(spark, output_dir)
    lines_df = stream_table(spark, data_dir, "json_export")
    start_project_assembly(lines_df, output_dir).awaitTermination()
    return read_projects(spark, output_dir)
