"""Change tracking and incremental merging of reports from later analyzer runs.

A *write* is one such report. Writes can arrive late, duplicated and out of order, so a project's
versions are ordered by analysis time (nulls first), then by write id.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, lit, max_by, when
from pyspark.sql.types import DateType

from blockgauge.catalog import Catalog
from blockgauge.corpus import select_candidate_originals
from blockgauge.operators.measures import (
    unpivot_measure_pairs,
    unpivot_measures,
    compute_prevalence,
)
from blockgauge.operators.ordered import add_previous_row
from blockgauge.operators.selection import get_latest_per_key
from blockgauge.schemas import LONG, TEXT, struct
from blockgauge.sources.keyed_table import KeyedTable, compute_bucket_bits
from blockgauge.sources.tables import read_collections, read_table
from blockgauge.storage import resolve_output_folder, staged

WRITE_ORDER = ("analyzed_at", "write_id")

HISTORY_SCHEMA = struct(
    received_day=DateType(), smell=TEXT, projects=LONG, projects_with=LONG
)


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each project."""
    return get_latest_per_key(
        writes.filter("project_id IS NOT NULL"), ["project_id"], WRITE_ORDER
    )


def get_null_key_writes(writes: DataFrame) -> DataFrame:
    """Return the writes with a null ``project_id``, deduplicated by ``write_id``."""
    return writes.filter("project_id IS NULL").dropDuplicates(["write_id"])


def reports_to_writes(reports: DataFrame, writes: DataFrame) -> DataFrame:
    """Conform stored reports to the writes schema. Their null write id and time sort first."""
    return reports.withColumnRenamed("_id", "project_id").to(writes.schema.toNullable())


def compute_count_changes(reports: DataFrame, writes: DataFrame) -> DataFrame:
    """Return one row per write and smell whose count differs from the previous version."""
    catalog = Catalog.from_schema(reports.schema)
    columns = ["project_id", *WRITE_ORDER, *catalog.counts()]
    updates = (
        writes.filter("project_id IS NOT NULL")
        .select(*columns)
        .dropDuplicates(["write_id"])
    )
    versions = (
        reports_to_writes(reports, writes)
        .select(*columns)
        .join(writes.select("project_id").distinct(), "project_id", "left_semi")
        .union(updates)
        .select("project_id", *WRITE_ORDER, F.struct(*catalog.codes).alias("new_count"))
    )
    version_pairs = (
        add_previous_row(
            versions, ["project_id"], WRITE_ORDER, ["write_id", "new_count"]
        )
        .filter("previous IS NOT NULL")
        .withColumn("previous_write_id", col("previous.write_id"))
        .withColumn("old_count", col("previous.new_count"))
    )
    return (
        unpivot_measure_pairs(version_pairs, catalog.codes, "old_count", "new_count")
        .filter("old_count IS DISTINCT FROM new_count")
        .select(
            "write_id",
            "smell",
            "project_id",
            "previous_write_id",
            "old_count",
            "new_count",
        )
    )


def refresh_history(
    metadata: DataFrame,
    reports: DataFrame,
    metrics: DataFrame,
    creators: DataFrame,
    writes: DataFrame,
    output_dir: str,
    through: date | None = None,
) -> DataFrame:
    """Upsert unprocessed days into the ``reports`` and ``history`` tables and return the history.

    For each day on which writes were received, the history records how many originals had each
    smell at the end of that day. A day's rows are immutable, so while writes are still arriving,
    pass the last complete day as ``through``. Otherwise the rest of that day's writes are only
    counted from the next day onward.

    The merged table's version is the last processed day and acts as the watermark. That table is
    written last, so retries are idempotent: a run that fails earlier has merged nothing, and the
    next run upserts the same rows under the same keys.

    The first run stores which projects count as originals. Later runs continue from the last
    day's totals and read only the buckets of the updated projects.
    """
    spark = writes.sparkSession
    key_options = dict(
        keys=["project_id"], bucket_bits=compute_bucket_bits(metadata.count())
    )
    candidates = select_candidate_originals(metadata, metrics, creators).select(
        "project_id"
    )
    originals = KeyedTable(
        spark, f"{output_dir}/originals", schema=candidates.schema, **key_options
    )
    merged = KeyedTable(
        spark, f"{output_dir}/reports", schema=writes.schema, **key_options
    )
    history = KeyedTable(
        spark, f"{output_dir}/history", ["received_day", "smell"], HISTORY_SCHEMA
    )
    quarantine = KeyedTable(
        spark, f"{output_dir}/quarantine", ["write_id"], writes.schema
    )
    originals.upsert(candidates, version=0)
    merged.upsert(reports_to_writes(reports, writes), version=0)

    day = col("received_at").cast("date")
    if through:
        writes = writes.filter(day <= through)
    if watermark := merged.last_version():
        # Writes from the last merged day get a null ``received_day``, like the merged reports.
        writes = writes.filter(col("received_at") >= date.fromordinal(watermark))
        day = when(day > date.fromordinal(watermark), day)
    # Only the latest write per project and day is needed. This also bounds the per-project window.
    dated = writes.withColumn("received_day", day)
    with staged(
        get_latest_per_key(dated, ["project_id", "received_day"], WRITE_ORDER)
    ) as daily:
        if last_day := daily.select(F.max("received_day")).first()[0]:
            current = merged.look_up(daily).join(daily, "project_id", "left_semi")
            if watermark:
                baseline = history.read().filter(
                    col("received_day") == date.fromordinal(watermark)
                )
            else:
                baseline = _compute_prevalence(
                    merged.read().join(originals.read(), "project_id", "left_semi")
                )
            history.upsert(
                _compute_daily_prevalence(
                    baseline, originals.look_up(daily), current, daily
                )
            )
            quarantine.upsert(get_null_key_writes(writes))
            versions = daily.drop("received_day").unionByName(current)
            merged.upsert(get_latest_writes(versions), version=last_day.toordinal())
    return history.read()


def _compute_prevalence(reports: DataFrame) -> DataFrame:
    catalog = Catalog.from_schema(reports.schema)
    return compute_prevalence(reports.select(*catalog.counts()), catalog.codes)


def _compute_daily_prevalence(
    baseline: DataFrame, originals: DataFrame, current: DataFrame, daily: DataFrame
) -> DataFrame:
    """Compute prevalence for all new days in one pass by adding daily deltas to ``baseline``.

    Deltas come from changes to each project's latest report. ``current`` holds the merged reports
    of the updated projects, which are already counted in the baseline.
    """
    catalog = Catalog.from_schema(current.schema)
    columns = ["project_id", "counted", "received_day", *WRITE_ORDER]
    project_window = Window.partitionBy("project_id").orderBy(
        isnull("counted"), "received_day"
    )
    states = (
        current.withColumn("counted", lit(True))
        .unionByName(daily, allowMissingColumns=True)
        .select(*columns, *catalog.counts())
        .select(*columns, catalog.mask().alias("mask"))
        .join(originals, "project_id", "left_semi")
        .withColumn("mask", max_by("mask", F.struct(*WRITE_ORDER)).over(project_window))
        .withColumn("before", lag("mask").over(project_window))
        .filter("counted IS NULL")
        .select("received_day", "mask", "before")
    )
    date_spine = daily.selectExpr("received_day", "0L AS mask", "0L AS before")
    delta_exprs = [
        expr(f"sum(getbit(mask, {bit}) - getbit(zeroifnull(before), {bit}))").alias(
            code
        )
        for bit, code in enumerate(catalog.codes)
    ]
    daily_deltas = (
        states.union(date_spine)
        .groupBy("received_day")
        .agg(expr("count_if(before IS NULL) AS projects"), *delta_exprs)
    )
    running_window = Window.partitionBy("smell").orderBy("received_day")
    return (
        unpivot_measures(daily_deltas, catalog.codes, "projects_with")
        .unionByName(baseline.drop("received_day"), allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("projects", "projects_with")
            }
        )
        .filter("received_day IS NOT NULL")
        .select(*HISTORY_SCHEMA.names)
    )


def reanalysis_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in a project's smell counts from one analyzer run to the next."""
    return compute_count_changes(
        read_table(spark, data_dir, "smell_reports"),
        read_table(spark, data_dir, "report_writes"),
    )


def incremental_prevalence_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Upsert new reports into the stored reports and maintain a daily prevalence history."""
    return refresh_history(
        **read_collections(spark, data_dir),
        writes=read_table(spark, data_dir, "report_writes"),
        output_dir=resolve_output_folder(spark, output_dir),
        through=through,
    )
