"""Read and write BSON dump files, which contain concatenated length-prefixed documents.

A *dump* is a directory that stores each collection as ``<collection>.bson`` or as a directory
``<collection>/`` of such files. Numeric file names indicate the order the files were dumped in.

Readers and writers accept ``options``: ``split_bytes`` is the input split size per task, and
``file_bytes`` is the size at which a task rolls over to a new output file.
"""

import posixpath
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, StructType

from blockgauge.functions.names import quote_name, quote_text
from blockgauge.operators.batches import iter_rows
from blockgauge.schemas import LONG, TEXT, struct
from blockgauge.sources.bson_chunks import (
    CHUNK_BYTES,
    plan_file_chunks,
    get_file_columns,
    iter_document_batches,
)
from blockgauge.sources.bson_decode import MISSING
from blockgauge.sources.bson_encode import encode_batch
from blockgauge.sources.bson_schema import infer_bson_schema
from blockgauge.sources.files import (
    NamedBytes,
    read_range,
    write_files,
    write_partitions,
)
from blockgauge.sources.intake import Intake
from blockgauge.sources.pairs import to_keyed_documents
from blockgauge.sources.tables import run_concurrently
from blockgauge.storage import SharedPath, scratch_folder

POSITION_COLUMNS = ("file_id", "path", "byte_offset")
RECORD_SCHEMA = struct(byte_offset=LONG, byte_length=LONG, reason=TEXT)

Options = Mapping[str, int | str] | None

DEFAULT_OPTIONS = {"split_bytes": CHUNK_BYTES, "file_bytes": 2**40}


def read_bson(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    options: Options = None,
) -> DataFrame:
    """Read well-formed documents from a file, directory or glob such as ``dumps/*/reports.bson``.

    If no schema is given, it is inferred in an extra pass over the data.
    """
    return read_bson_pairs(spark, path, schema, options=options).select("value.*")


def read_bson_pairs(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    whole: bool = False,
    options: Options = None,
) -> DataFrame:
    """Read each well-formed document as ``value``, with its ``_id`` as ``key`` and its location.

    The value has the fields of ``schema``. ``whole`` adds the raw document bytes as ``bson``,
    which preserves any data that the schema does not cover.
    """
    chunks = plan_file_chunks(
        spark, path, chunk_bytes=_get_option(options, "split_bytes")
    )
    schema = schema or infer_bson_schema(chunks) or struct(_id=TEXT)
    return (
        decode_chunks(chunks, schema, whole)
        .where("reason IS NULL")
        .withColumn("key", col("document._id") if "_id" in schema.names else lit(None))
        .withColumnRenamed("document", "value")
        .drop("reason")
    )


def decode_chunks(
    chunks: DataFrame, schema: StructType | None = None, whole: bool = False
) -> DataFrame:
    """Decode file chunks into one row per record, accounting for every input byte.

    The output has the file columns plus ``byte_offset``, ``byte_length`` and ``reason``. The reason
    is null for a well-formed document, ``malformed`` for an invalid one (reading continues after
    it), ``unread`` for trailing bytes that cannot be framed, and ``empty`` for a zero-byte file.
    Passing a schema adds ``document`` and ``has_id``; missing fields and type mismatches decode
    to null. ``whole`` adds the raw document bytes as ``bson``.
    """
    file_columns = get_file_columns(chunks)
    output_schema = StructType([*chunks.select(*file_columns).schema, *RECORD_SCHEMA])
    if schema is not None:
        output_schema.add("has_id", BooleanType()).add("document", schema)
    if whole:
        output_schema.add("bson", BinaryType())
    arrow_schema = to_arrow_schema(output_schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, documents in iter_document_batches(iter_rows(batches)):
            files, offsets, lengths, reasons = zip(*records)
            columns = [[file[name] for file in files] for name in file_columns]
            columns += [offsets, lengths, pa.array(reasons, mask=documents.well_formed)]
            if schema is not None:
                rows = documents.sound_rows()
                columns.append(documents.fields(rows, ["_id"])[0] != MISSING)
                columns.append(documents.column(rows, schema))
            if whole:
                columns.append(documents.encoded)
            yield pa.record_batch(columns, arrow_schema)

    return chunks.mapInArrow(decode_partition, output_schema)


def read_records(
    spark: SparkSession,
    patterns: Collection[str],
    schema: StructType,
    options: Options = None,
    whole: bool = False,
) -> DataFrame:
    """Read all records, including malformed ones, from the given paths or glob patterns."""
    chunks = plan_file_chunks(
        spark, *patterns, chunk_bytes=_get_option(options, "split_bytes")
    )
    return decode_chunks(chunks, schema, whole).where("byte_length > 0")


def read_dump_records(
    spark: SparkSession, dump_dir: str, collection: str, schema: StructType
) -> DataFrame:
    """Read the records of one collection in a dump. Raises if the collection is missing."""
    folder = f"{dump_dir}/{collection}"
    return read_records(spark, [folder, f"{folder}.bson"], schema)


def read_dump(
    spark: SparkSession, dump_dir: str, schemas: Mapping[str, StructType]
) -> Intake:
    """Read the named collections of a dump.

    A document is valid if it is well-formed and has an ``_id`` of the expected type.
    """
    collection_dfs = (
        read_dump_records(spark, dump_dir, name, schema).selectExpr(
            *POSITION_COLUMNS,
            "byte_length",
            f"{quote_text(name)} AS collection",
            "coalesce(reason, if(document._id IS NULL, 'bad_id', null)) AS reason",
            f"document AS {quote_name(name)}",
        )
        for name, schema in schemas.items()
    )
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), collection_dfs
    )
    return Intake(records, POSITION_COLUMNS, tuple(schemas))


def write_bson(
    documents: DataFrame, folder: str, key: str | None = None, options: Options = None
) -> None:
    """Write each row as a document to a new directory, using the ``key`` column as its ``_id``.

    Rows with a null key get no ``_id``. The directory appears only once all files are complete.
    """
    if key is not None:
        documents = to_keyed_documents(documents, key)
    with _atomic_output_folder(documents.sparkSession, folder) as staging_dir:
        _write_documents(documents, staging_dir, options)


def write_dump(
    spark: SparkSession, collections: Mapping[str, DataFrame], dump_dir: str
) -> None:
    """Atomically write a new dump with one directory per collection."""
    with _atomic_output_folder(spark, dump_dir) as staging_dir:
        write_jobs = {
            name: partial(_write_documents, documents, f"{staging_dir}/{name}")
            for name, documents in collections.items()
        }
        run_concurrently(spark, write_jobs)


def copy_to_dump(
    locations: DataFrame,
    dump_dir: str,
    collections: Collection[str] = (),
    options: Options = None,
) -> None:
    """Copy documents byte for byte into a new dump, which is committed atomically.

    ``locations`` has each document's ``collection``, ``path``, ``byte_offset`` and ``byte_length``,
    and is read twice. Only these rows are shuffled; tasks fetch the document bytes with range
    reads. Each name in ``collections`` gets a directory even if it has no documents.
    """
    spark = locations.sparkSession
    split_bytes = _get_option(options, "split_bytes")
    file_bytes = _get_option(options, "file_bytes")
    total_bytes = locations.select(F.sum("byte_length")).first()[0] or 0
    num_partitions = max(
        total_bytes // split_bytes + 1, spark.sparkContext.defaultParallelism
    )
    ranges = locations.selectExpr(
        "collection",
        "path",
        f"byte_offset div {split_bytes} AS part",
        "byte_offset",
        "byte_length",
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> NamedBytes:
        for collection, rows in groupby(iter_rows(batches), itemgetter("collection")):
            for name, document in _assign_file_names(
                _fetch_documents(rows), file_bytes
            ):
                yield f"{collection}/{name}", document

    with _atomic_output_folder(spark, dump_dir) as staging_dir:
        for collection in collections:
            SharedPath(spark, f"{staging_dir}/{collection}").make_folder()
        partitioned = ranges.repartition(
            num_partitions, "path", "part"
        ).sortWithinPartitions(*ranges.columns)
        write_partitions(partitioned, staging_dir, copy_partition)


@contextmanager
def unpacked_dump(archive: DataFrame, collections: Collection[str]) -> Iterator[str]:
    """Unpack a table of ``file_id``, ``collection`` and ``content`` into a temporary dump."""
    spark = archive.sparkSession
    with scratch_folder(spark, "dump") as dump_dir:
        for name in collections:
            SharedPath(spark, f"{dump_dir}/{name}").make_folder()
        files = archive.where(col("collection").isin(*collections))
        name = format_string("%s/%d.bson", "collection", "file_id")
        write_files(files.withColumn("name", name), dump_dir)
        yield dump_dir


def _get_option(options: Options, name: str) -> int:
    merged = DEFAULT_OPTIONS | dict(options or {})
    if merged.keys() != DEFAULT_OPTIONS.keys() or int(merged[name]) < 1:
        raise ValueError(
            f"the options are positive numbers named {' and '.join(DEFAULT_OPTIONS)}"
        )
    return int(merged[name])


def _write_documents(
    documents: DataFrame, folder: str, options: Options = None
) -> None:
    schema = documents.schema
    file_bytes = _get_option(options, "file_bytes")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> NamedBytes:
        return _assign_file_names(
            (encode_batch(batch, schema) for batch in batches), file_bytes
        )

    write_partitions(documents, folder, encode_partition)


def _assign_file_names(payloads: Iterable[bytes], file_bytes: int) -> NamedBytes:
    """Pair each of a task's payloads with an output file name, rolling over at ``file_bytes``."""
    partition_id = TaskContext.get().partitionId()
    file_index = 0
    size = 0
    for payload in payloads:
        yield f"part-{partition_id:05d}-{file_index:05d}.bson", payload
        size += len(payload)
        if size >= file_bytes:
            file_index, size = file_index + 1, 0


def _fetch_documents(locations: Iterable[dict]) -> Iterator[bytes]:
    """Yield the documents at the sorted locations, using one range read per file split."""
    for (path, _), rows in groupby(locations, itemgetter("path", "part")):
        spans = [
            (row["byte_offset"], row["byte_offset"] + row["byte_length"])
            for row in rows
        ]
        base_offset = spans[0][0]
        data = read_range(path, base_offset, spans[-1][1])
        yield from (
            data[start - base_offset : stop - base_offset] for start, stop in spans
        )


@contextmanager
def _atomic_output_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``folder`` on success."""
    target = SharedPath(spark, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists; a dump is never written over another")
    parent = SharedPath(spark, posixpath.dirname(target.qualified()))
    with parent.temporary_child("_unfinished") as staging_dir:
        yield staging_dir
        SharedPath(spark, staging_dir).rename(target.qualified())
