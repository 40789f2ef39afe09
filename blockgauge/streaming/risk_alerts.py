"""Alert on incoming reports in which an original project exceeds a smell's highest threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from blockgauge.corpus import Corpus, load_corpus
from blockgauge.operators.joins import join_many_to_one
from blockgauge.operators.measures import unpivot_measures
from blockgauge.plans.thresholds import build_benchmark_histogram, compute_thresholds
from blockgauge.schemas import DOUBLE, LONG, TEXT, struct
from blockgauge.sources.keyed_table import KeyedTable, compute_bucket_bits
from blockgauge.storage import materialize, resolve_output_folder
from blockgauge.streaming.runner import (
    SEED_VERSION,
    deduplicate_writes,
    start_foreach_batch,
    stream_table,
)

ALERTS_SCHEMA = struct(
    write_id=LONG, smell=TEXT, project_id=LONG, value=DOUBLE, threshold=DOUBLE
)


def start_risk_alerts(
    corpus: Corpus, writes_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append one alert per write and smell whose value is above the 90th-percentile threshold.

    The original projects and their thresholds are stored on the first run, so a restarted query
    uses the same benchmark. Late and superseded writes also raise alerts; duplicates do not.
    """
    spark = writes_df.sparkSession
    normalized_df = corpus.normalized("project_id", "bloc", "mastery_level")
    path = f"{output_dir}/originals"
    bucket_bits = compute_bucket_bits(corpus.collected.count())
    originals_table = KeyedTable(
        spark, path, ["project_id"], normalized_df.schema, bucket_bits=bucket_bits
    )
    originals_table.upsert(normalized_df, SEED_VERSION)
    thresholds_table = KeyedTable(spark, f"{output_dir}/thresholds", ["smell"])
    if thresholds_table.last_version() is None:
        histogram_df = materialize(
            build_benchmark_histogram(originals_table.read(), corpus.smells)
        )
        percentiles_df = compute_thresholds(histogram_df, corpus.rules.resolution)
        thresholds_table.upsert(
            percentiles_df.selectExpr("smell", "p90 AS threshold"), SEED_VERSION
        )
    # The thresholds table has one row per smell, so it is small enough to broadcast.
    thresholds_df = broadcast(thresholds_table.read())
    alerts_table = _alerts_table(spark, output_dir)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        sizes_df = originals_table.look_up(batch_df).select("project_id", "bloc")
        enriched_df = join_many_to_one(
            batch_df, sizes_df, ["project_id"], spread=["write_id"]
        )
        values_df = enriched_df.select(
            "write_id", "project_id", *corpus.catalog.values()
        )
        measures_df = unpivot_measures(values_df, corpus.smells).join(
            thresholds_df, "smell"
        )
        alerts_table.upsert(
            measures_df.filter("value > threshold").select(*ALERTS_SCHEMA.names),
            version,
        )

    counts_df = writes_df.select("write_id", "project_id", *corpus.catalog.counts())
    deduplicated_df = deduplicate_writes(counts_df.filter("project_id IS NOT NULL"))
    return start_foreach_batch(deduplicated_df, output_dir, write_batch, interval)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    return _alerts_table(spark, output_dir).read()


def _alerts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/alerts",
        ALERTS_SCHEMA.names[:2],
        ALERTS_SCHEMA,
        append_only=True,
    )


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available analyzer writes and return every alert raised so far."""
    output_dir = resolve_output_folder(spark, output_dir)
    writes_df = stream_table(spark, data_dir, "report_writes")
    start_risk_alerts(
        load_corpus(spark, data_dir), writes_df, output_dir
    ).awaitTermination()
    return read_alerts(spark, output_dir)
