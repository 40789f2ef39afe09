"""Incrementally maintain each smell's mean by size and mastery as reports are superseded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from blockgauge.catalog import Catalog
from blockgauge.corpus import SEGMENT_COLUMNS, select_candidate_originals
from blockgauge.operators.measures import unpivot_non_null_measures
from blockgauge.plans.reanalysis import (
    WRITE_ORDER,
    reports_to_writes,
    get_latest_writes,
)
from blockgauge.sources.keyed_table import KeyedTable, compute_bucket_bits
from blockgauge.sources.tables import read_collections
from blockgauge.storage import resolve_output_folder, staged
from blockgauge.streaming.runner import SEED_VERSION, start_foreach_batch, stream_table

GROUP_KEYS = ("smell", *SEGMENT_COLUMNS)

# Totals are decimals, so repeatedly adding and retracting values accumulates no rounding error.
# Integer and fractional parts are summed separately, as no decimal type has enough range and scale.
SUM_COMPONENTS = {
    "whole": "cast(sign * (value - value % 1) AS decimal(38,0))",
    "fraction": "cast(sign * (value % 1) AS decimal(38,18))",
}


def start_segment_means(
    metadata: DataFrame,
    reports: DataFrame,
    metrics: DataFrame,
    creators: DataFrame,
    writes: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Seed the ``means`` table from the stored collections and update it incrementally.

    The ``projects`` table holds the report currently counted for each original project. When a
    newer report arrives, the old values are retracted from the segment totals and the new ones are
    added, so only the projects in the batch are read and aggregated. Stale and duplicate writes
    are ignored.
    """
    spark = writes.sparkSession
    catalog = Catalog.from_schema(reports.schema)

    def select_report_struct(df: DataFrame) -> DataFrame:
        return df.select(
            "project_id", struct(*WRITE_ORDER, *catalog.counts()).alias("report")
        )

    originals_df = select_candidate_originals(metadata, metrics, creators)
    seed_df = originals_df.select("project_id", *SEGMENT_COLUMNS, "bloc").join(
        select_report_struct(reports_to_writes(reports, writes)), "project_id", "left"
    )
    path = f"{output_dir}/projects"
    bucket_bits = compute_bucket_bits(metadata.count())
    projects_table = KeyedTable(
        spark, path, ["project_id"], seed_df.schema, bucket_bits=bucket_bits
    )
    projects_table.upsert(seed_df, SEED_VERSION)
    means_table = _means(spark, output_dir)
    initial_df = projects_table.read(before=SEED_VERSION + 1).withColumn("sign", lit(1))
    means_table.upsert(
        _sum_contributions(_compute_contributions(initial_df, catalog)), SEED_VERSION
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        incoming_df = select_report_struct(
            get_latest_writes(batch_df)
        ).withColumnRenamed("report", "arrived")
        # Report structs start with the WRITE_ORDER fields, so the newer report compares greater.
        updates_df = (
            projects_table.look_up(batch_df, before=version)
            .join(incoming_df, "project_id")
            .filter("report IS NULL OR arrived > report")
        )
        with staged(updates_df) as staged_df:
            deltas_df = staged_df.selectExpr(
                *SEGMENT_COLUMNS,
                "bloc",
                "stack(2, -1, report, 1, arrived) AS (sign, report)",
            )
            previous_df = means_table.read(before=version).drop("mean_value")
            means_table.upsert(
                _sum_contributions(
                    previous_df.unionByName(_compute_contributions(deltas_df, catalog))
                ),
                version,
            )
            projects_table.upsert(
                staged_df.drop("report").withColumnRenamed("arrived", "report"), version
            )

    return start_foreach_batch(writes, output_dir, write_batch, interval)


def read_segment_means(spark: SparkSession, output_dir: str) -> DataFrame:
    return _means(spark, output_dir).read().filter("measured > 0").drop(*SUM_COMPONENTS)


def _means(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/means", GROUP_KEYS)


def _compute_contributions(projects_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each ``report``'s contribution to the totals. A ``sign`` of -1 retracts it."""
    counts_df = projects_df.filter("report IS NOT NULL").select(
        *SEGMENT_COLUMNS, "bloc", "sign", "report.*"
    )
    values_df = unpivot_non_null_measures(
        counts_df.select(*SEGMENT_COLUMNS, "sign", *catalog.values()), catalog.codes
    )
    return values_df.selectExpr(
        *GROUP_KEYS,
        "sign AS measured",
        *(f"{SUM_COMPONENTS[c]} AS {c}" for c in SUM_COMPONENTS),
    )


def _sum_contributions(contributions_df: DataFrame) -> DataFrame:
    totals_df = contributions_df.groupBy(*GROUP_KEYS).agg(
        *(F.sum(c).alias(c) for c in ("measured", *SUM_COMPONENTS))
    )
    mean_expr = expr("try_divide(double(whole) + double(fraction), measured)")
    return totals_df.withColumn("mean_value", mean_expr)


def stream_segment_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available analyzer writes and return the current mean per smell and segment."""
    output_dir = resolve_output_folder(spark, output_dir)
    writes_df = stream_table(spark, data_dir, "report_writes")
    collections = read_collections(spark, data_dir)
    start_segment_means(
        **collections, writes=writes_df, output_dir=output_dir
    ).awaitTermination()
    return read_segment_means(spark, output_dir)
