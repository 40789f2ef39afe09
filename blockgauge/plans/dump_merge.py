"""Merge a BSON dump from another crawl into a database's collections."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from blockgauge.functions.names import iter_leaf_fields, quote_name
from blockgauge.operators.selection import get_latest_per_key
from blockgauge.plans.database import DATABASE
from blockgauge.schemas import COLLECTION_TABLES, TABLE_SCHEMAS
from blockgauge.sources import bson_files
from blockgauge.sources.bson_files import POSITION_COLUMNS, read_records, unpacked_dump
from blockgauge.sources.database import (
    Address,
    Options,
    collection_exists,
    read_collection,
    upsert_documents,
)
from blockgauge.sources.tables import (
    run_concurrently,
    publish,
    read_collections,
    read_table,
)
from blockgauge.storage import materialize, resolve_output_folder, staged


def merge_dump(
    spark: SparkSession,
    patterns: Mapping[str, str],
    host: str,
    database: str,
    output_dir: str,
    read_options: bson_files.Options = None,
    save_options: Options = None,
) -> DataFrame:
    """Upsert the well-formed documents from the files matching each collection's glob pattern.

    The last document for each key fully replaces the existing one, or is inserted. Documents whose
    ``_id`` is missing or has the wrong type are inserted under a new id without deduplication, so
    rerunning the merge inserts them again. Corrupt records are listed in
    ``output_dir/<collection>_quarantine``.

    Returns post-merge counts per ``collection``: ``kept``, ``replaced``, ``inserted`` and
    ``keyless`` documents, ``distinct_ids``, and ``filled`` fields. ``filled`` is the number of
    non-null values, including ``_id`` and counting an array as one value.
    """

    def merge_collection(collection: str) -> DataFrame:
        address = Address(host, database, collection)
        schema = TABLE_SCHEMAS[COLLECTION_TABLES[collection]]
        with staged(
            read_records(spark, [patterns[collection]], schema, read_options)
        ) as records_df:
            corrupt_df = records_df.filter("reason IS NOT NULL").drop(
                "has_id", "document"
            )
            publish(corrupt_df, output_dir, f"{collection}_quarantine")
            valid_df = records_df.filter("reason IS NULL")
            pairs_df = valid_df.selectExpr(
                "document._id AS key", "document AS value", *POSITION_COLUMNS
            )
            id_sources_df = pairs_df.filter("key IS NOT NULL").selectExpr(
                "key AS _id", "'dump' AS seen_in"
            )
            if collection_exists(spark, address, save_options):
                existing_df = read_collection(spark, address, schema, save_options)
                id_sources_df = id_sources_df.union(
                    materialize(existing_df.selectExpr("_id", "'database'"))
                )
            upsert_documents(
                _deduplicate_by_key(pairs_df), address, "key", save_options
            )
            outcomes_df = _count_merge_outcomes(
                read_collection(spark, address, schema, save_options), id_sources_df
            )
            return materialize(
                outcomes_df.select(lit(collection).alias("collection"), "*")
            )

    results = run_concurrently(
        spark, {name: partial(merge_collection, name) for name in patterns}
    )
    return reduce(DataFrame.union, results.values())


def merge_dump_into_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the archived dump into a copy of the four collections and count the changes."""
    host = resolve_output_folder(spark, output_dir)

    def seed_collection(collection: str, df: DataFrame) -> None:
        if not collection_exists(spark, address := Address(host, DATABASE, collection)):
            upsert_documents(df, address, "_id")

    collections = read_collections(spark, data_dir)
    run_concurrently(
        spark,
        {
            name: partial(seed_collection, name, collections[name])
            for name in collections
        },
    )
    with unpacked_dump(
        read_table(spark, data_dir, "bson_dumps"), collections
    ) as dump_dir:
        patterns = {name: f"{dump_dir}/{name}/*.bson" for name in collections}
        return merge_dump(spark, patterns, host, DATABASE, host)


def _deduplicate_by_key(pairs_df: DataFrame) -> DataFrame:
    """Return the last pair for each key by file position, plus all pairs with a null key."""
    latest_df = get_latest_per_key(
        pairs_df.filter("key IS NOT NULL"), ["key"], POSITION_COLUMNS
    )
    return latest_df.union(pairs_df.filter("key IS NULL")).select("key", "value")


def _count_merge_outcomes(merged_df: DataFrame, id_sources_df: DataFrame) -> DataFrame:
    """Count documents by which sources (``seen_in``) contained their id before the merge."""
    leaf_cols = (
        quote_name(*(field.name for field in path))
        for path in iter_leaf_fields(merged_df.schema)
    )
    non_null_count_sql = " + ".join(
        f"int({column} IS NOT NULL)" for column in leaf_cols
    )
    return (
        merged_df.selectExpr("_id", f"{non_null_count_sql} AS filled")
        .unionByName(id_sources_df, allowMissingColumns=True)
        .groupBy("_id")
        .agg(
            expr("any(seen_in <=> 'database') AS was_stored"),
            expr("any(seen_in <=> 'dump') AS was_dumped"),
            F.sum("filled").alias("filled"),
        )
        .filter("filled IS NOT NULL")
        .selectExpr(
            "count_if(was_stored AND NOT was_dumped) AS kept",
            "count_if(was_stored AND was_dumped) AS replaced",
            "count_if(NOT was_stored AND was_dumped) AS inserted",
            "count_if(NOT was_stored AND NOT was_dumped) AS keyless",
            "count(_id) AS distinct_ids",
            "zeroifnull(sum(filled)) AS filled",
        )
    )
