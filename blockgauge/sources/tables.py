"""Read input tables from a data directory and publish result tables."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from blockgauge.schemas import COLLECTION_TABLES, TABLE_SCHEMAS
from blockgauge.storage import SharedPath, materialize, resolve_output_folder

T = TypeVar("T")

# Subdirectory of the output directory that holds backups of replaced tables.
BACKUP_SUFFIX = "_replaced"

# Options that let each format round-trip its data, including nulls and line breaks.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_collections(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read ``metadata``, ``reports``, ``metrics`` and ``creators`` from a data directory."""
    return {
        name: read_table(spark, data_dir, table)
        for name, table in COLLECTION_TABLES.items()
    }


def publish(
    result: DataFrame, output_dir: str | None, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``result`` to ``output_dir/name`` and return the table read back from storage.

    An existing table stays in place until the new one is fully written, so a failed run loses no
    data and a rerun never duplicates rows. It is then backed up under ``output_dir/_replaced``.
    """
    spark = result.sparkSession
    folder = resolve_output_folder(spark, output_dir)
    path = f"{folder}/{name}"
    options = FORMAT_OPTIONS[file_format]
    writer = result.write.format(file_format).options(**options)
    target = SharedPath(spark, path)
    if target.exists():
        with SharedPath(spark, folder).temporary_child("_unfinished") as staging_dir:
            writer.save(f"{staging_dir}/table")
            SharedPath(spark, f"{folder}/{BACKUP_SUFFIX}").make_folder()
            target.rename(f"{folder}/{BACKUP_SUFFIX}/{name}-{uuid.uuid4().hex}")
            SharedPath(spark, f"{staging_dir}/table").rename(path)
    else:
        writer.save(path)
    # CSV writes null as an empty field and an empty string as "". The default nullValue matches both.
    return spark.read.load(path, file_format, result.schema, nullValue="\0", **options)


def publish_all(
    results: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Publish several tables concurrently to the same output directory."""
    spark = next(iter(results.values())).sparkSession
    folder = resolve_output_folder(spark, output_dir)
    actions = {
        name: partial(publish, result, folder, name) for name, result in results.items()
    }
    return run_concurrently(spark, actions)


def publish_all_formats(result: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish a table to one directory per format and return the union, tagged by ``file_format``."""
    spark = result.sparkSession
    materialized_df = materialize(result)
    folder = resolve_output_folder(spark, output_dir)
    actions = {
        name: partial(publish, materialized_df, folder, name, name)
        for name in FORMAT_OPTIONS
    }
    dfs_by_format = run_concurrently(spark, actions)
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS file_format", "*")
        for name, df in dfs_by_format.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions in a thread pool so that their short stages overlap."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
