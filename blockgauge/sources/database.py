"""Read and write document database collections, addressed by host, database and collection.

A ``mongodb://`` host is accessed through the open-source MongoDB Spark connector, which must be on
the classpath. Any other host is treated as a directory that emulates a server: each database is a
subdirectory, and each collection is a Parquet table, ``<collection>.parquet``, with upserted
documents stored alongside it in ``<collection>.upserts``.

Every function accepts ``options``, which override the default settings, including the address.
"""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright, uuid
from pyspark.sql.types import IntegralType, StructType

from blockgauge.operators.joins import upsert_rows
from blockgauge.operators.selection import get_latest_per_key
from blockgauge.schemas import COLLECTION_TABLES
from blockgauge.sources.keyed_table import KeyedTable
from blockgauge.sources.pairs import to_key_value_pairs, to_keyed_documents
from blockgauge.storage import SharedPath, materialize

Options = Mapping[str, str] | None

CONNECTOR = "mongodb"
CONNECTOR_UPSERT_OPTIONS = {
    "operationType": "replace",
    "idFieldList": "_id",
    "upsertDocument": "true",
}

# The int64 range has 4,096 blocks of 2**52 ids. New ids are allocated downward into an unused block.
ID_BLOCK_BITS = 52


class MissingCollectionError(LookupError):
    """Raised when the requested collection does not exist in the database."""


@dataclass(frozen=True)
class Address:
    host: str
    database: str
    collection: str

    @classmethod
    def in_folder(cls, database_dir: str, collection: str) -> "Address":
        """Return the address of a collection in a directory-backed database."""
        host, database = posixpath.split(database_dir.rstrip("/"))
        return cls(host or ".", database, collection)


def read_collection(
    spark: SparkSession,
    address: Address,
    schema: StructType | None = None,
    options: Options = None,
) -> DataFrame:
    """Read all documents in a collection, inferring the schema if none is given."""
    collection = _open_collection(spark, address, options)
    if not collection.exists():
        raise MissingCollectionError(f"there is no collection {collection.name}")
    return collection.read(schema)


def read_collection_pairs(
    spark: SparkSession,
    address: Address,
    schema: StructType | None = None,
    options: Options = None,
) -> DataFrame:
    """Read each full document as ``value``, with its ``_id`` as ``key``."""
    return to_key_value_pairs(read_collection(spark, address, schema, options))


def collection_exists(
    spark: SparkSession, address: Address, options: Options = None
) -> bool:
    return _open_collection(spark, address, options).exists()


def append_documents(
    documents: DataFrame, address: Address, options: Options = None
) -> None:
    """Insert each row as a document with a generated ``_id``, leaving existing ones unchanged."""
    if "_id" in documents.columns:
        raise ValueError("these documents have an _id; save them with upsert_documents")
    with_ids = documents.select(uuid().alias("_id"), "*")
    _open_collection(documents.sparkSession, address, options).append(with_ids)


def upsert_documents(
    df: DataFrame,
    address: Address,
    key: str,
    options: Options = None,
    order: Sequence[str] = (),
) -> None:
    """Upsert rows or key-value pairs by ``key``, fully replacing any matching document.

    Duplicate keys are resolved by keeping the last document when sorted by ``order``. Without
    ``order``, duplicates raise before anything is written. Documents with a null key get a
    generated ``_id``: a UUID for string keys, or for integer keys a value below the ids in use,
    negative if there is room.
    """
    collection = _open_collection(df.sparkSession, address, options)
    documents = to_keyed_documents(df, key)
    key_counts = documents.groupBy("_id").count()
    has_null_keys, duplicate_key_count = key_counts.selectExpr(
        "count_if(_id IS NULL)", "count_if(_id IS NOT NULL AND count > 1)"
    ).first()
    if duplicate_key_count and not order:
        raise ValueError(
            f"{duplicate_key_count} of the keys are repeated; give an order to choose by"
        )
    deduplicated = documents.filter("_id IS NOT NULL")
    if duplicate_key_count:
        deduplicated = get_latest_per_key(deduplicated, ["_id"], order)
    if has_null_keys:
        with_new_ids = documents.filter("_id IS NULL").withColumn(
            "_id", _generate_id(collection, deduplicated)
        )
        deduplicated = deduplicated.union(materialize(with_new_ids))
    collection.upsert(deduplicated)


def _generate_id(
    collection: "_ServerCollection | _FolderCollection", keyed_df: DataFrame
) -> Column:
    ids = keyed_df.select("_id")
    if not isinstance(ids.schema[0].dataType, IntegralType):
        return uuid()
    used_ids = ids.union(collection.read(ids.schema)) if collection.exists() else ids
    block = shiftright(col("_id").cast("long"), ID_BLOCK_BITS)
    min_id_by_block = dict(
        used_ids.dropna().groupBy(block).agg(F.min("_id")).collect()
    ) | {0: 0}
    first_block = -(2**63) >> ID_BLOCK_BITS
    upper_bounds = [
        min_id
        for n, min_id in min_id_by_block.items()
        if n > first_block and n - 1 not in min_id_by_block
    ]
    if not upper_bounds:
        raise ValueError(
            "the keys leave no run of unused integers for documents without one"
        )
    return min(upper_bounds) - 1 - monotonically_increasing_id()


class _ServerCollection:
    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark, self.settings = spark, settings
        self.name = f"{settings['database']}.{settings['collection']}"

    def exists(self) -> bool:
        """Check for columns, since the connector gives a missing collection an empty schema."""
        return bool(self.read(None).columns)

    def read(self, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(format=CONNECTOR, schema=schema, **self.settings)

    def append(self, documents: DataFrame) -> None:
        """Materialize the ids before upserting so that task retries do not insert duplicates."""
        self.upsert(materialize(documents))

    def upsert(self, documents: DataFrame) -> None:
        documents.write.save(
            format=CONNECTOR, mode="append", **CONNECTOR_UPSERT_OPTIONS | self.settings
        )


class _FolderCollection:
    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark, self.settings = spark, settings
        table_name = COLLECTION_TABLES.get(
            settings["collection"], settings["collection"]
        )
        self.name = posixpath.join(
            settings["connection.uri"], settings["database"], table_name
        )
        self.table = f"{self.name}.parquet"

    def exists(self) -> bool:
        return self._has_table() or self._upserts().last_version() is not None

    def read(self, schema: StructType | None) -> DataFrame:
        upserts = self._upserts(schema)
        if not self._has_table():
            return upserts.read()
        base_df = self.spark.read.load(self.table, "parquet", schema, **self.settings)
        has_upserts = upserts.last_version() is not None
        return upsert_rows(base_df, upserts.read(), ["_id"]) if has_upserts else base_df

    def append(self, documents: DataFrame) -> None:
        documents.write.save(self.table, "parquet", "append", **self.settings)

    def upsert(self, documents: DataFrame) -> None:
        self._upserts().upsert(documents)

    def _has_table(self) -> bool:
        return SharedPath(self.spark, self.table).exists()

    def _upserts(self, schema: StructType | None = None) -> KeyedTable:
        path = f"{self.name}.upserts"
        return KeyedTable(self.spark, path, ["_id"], schema, options=self.settings)


def _open_collection(
    spark: SparkSession, address: Address, options: Options
) -> _ServerCollection | _FolderCollection:
    settings = {
        "connection.uri": address.host,
        "database": address.database,
        "collection": address.collection,
        **(options or {}),
    }
    is_server_uri = settings["connection.uri"].startswith(
        (f"{CONNECTOR}://", f"{CONNECTOR}+srv://")
    )
    return (_ServerCollection if is_server_uri else _FolderCollection)(spark, settings)
