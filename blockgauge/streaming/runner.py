"""Helpers for running streaming queries that write micro-batches to keyed tables."""

import posixpath
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockgauge.schemas import TABLE_SCHEMAS
from blockgauge.session import using_settings
from blockgauge.sources.tables import table_path

# Table version of the initial load. Micro-batches use the subsequent versions.
SEED_VERSION = 0

# Coalesce small batches into few tasks to avoid writing one tiny file per state partition.
ROWS_PER_TASK = 50_000

# Cap the micro-batch size when processing a backlog, so an interruption loses only one batch of work.
BATCH_BYTES_PER_CORE = 128 << 20

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in ``data_dir`` as a Parquet file stream, using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    # Use a glob pattern so that the path can be either a single file or a directory.
    parent_dir, name = posixpath.split(table_path(data_dir, table))
    return reader.parquet(
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", parent_dir) + "/{" + name + "}"
    )


def start_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's updated rows and version.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops after
    processing all available data. A batch replayed after a restart has the same table version,
    which makes writes to a keyed table idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates the whole batch, so its state is committed even if the write is skipped.
        row_count = batch_df.persist().count()
        try:
            write_batch(
                batch_df.coalesce(row_count // ROWS_PER_TASK + 1),
                SEED_VERSION + 1 + batch_id,
            )
        finally:
            batch_df.unpersist()

    # State grows with the data, so keep it off-heap in RocksDB unless the session sets a provider.
    spark = stream_df.sparkSession
    state_store_conf = {
        STATE_STORE_PROVIDER_KEY: spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
        or ROCKSDB_PROVIDER
    }
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with using_settings(spark, state_store_conf):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )


def deduplicate_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate by ``write_id``, with no watermark since duplicates can be arbitrarily late."""
    return writes.dropDuplicates(["write_id"])
