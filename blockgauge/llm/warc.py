"""Read and write indexed web archives.

An archive is a folder of ``.warc.gz`` files and a Parquet table ``index`` with the file, offset,
length, URL and digest of every record. Filtering the index limits reads to the matching byte ranges.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from blockgauge.llm.rows import only
from blockgauge.llm.tables import read_pages
from blockgauge.llm.warc_records import (
    compress_record,
    format_record,
    iter_gzip_members,
    parse_record,
)
from blockgauge.llm.words import sanitize_text, rebatch_by_size
from blockgauge.operators.batches import flat_map_rows, iter_rows
from blockgauge.operators.joins import join_many_to_one
from blockgauge.session import get_shuffle_partitions
from blockgauge.sources.files import read_range, write_file
from blockgauge.storage import SharedPath, materialize, resolve_output_folder

# Roll over to a new file after this many bytes or records.
FILE_BYTES, FILE_RECORDS = 1 << 30, 100_000

# Records up to GAP_BYTES apart are coalesced into one read of up to READ_BYTES. Records that start
# in the same TASK_BYTES range of a file go to the same task.
GAP_BYTES = 64 << 10
READ_BYTES = 4 << 20
TASK_BYTES = 16 << 20

# Compressed bytes passed to the decompressor at a time during a full file scan.
DECOMPRESS_CHUNK_BYTES = 16 << 10

INDEX_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("url", pa.string()),
        ("digest", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("page_id", pa.int64()),
    ]
)
RECORD_SCHEMA = INDEX_SCHEMA.append(pa.field("payload", pa.binary()))


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    response, and the others are revisits that refer to it and have no payload. The index is written
    last and lists only complete files, so partial files from failed tasks are never read. Raises if
    the folder already has an index.

    Null html becomes an empty payload, and long html is not truncated. A null or empty URL is written
    as ``about:blank``, and invalid URI characters are percent-encoded. Null ids sort lowest.
    Duplicate rows each get a record, and all rows that tie for the largest id are responses.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    root = SharedPath(spark, folder).qualified()
    pages = only(pages, "page_id", "url", "html").select(
        struct(
            col("page_id").cast("long").alias("page_id"),
            sanitize_text("url").alias("url"),
        ),
        sanitize_text("html").cast("binary"),
    )
    pages = pages.toDF("page", "payload").withColumn(
        "content", unhex(sha2("payload", 256))
    )
    # Partial aggregation reduces a heavily duplicated payload to one row per task before the shuffle.
    by_content = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    content_stats = by_content.agg(
        F.max("page").alias("response"), count("*").alias("pages")
    )
    responses = materialize(content_stats.where("pages > 1").drop("pages"))
    # Count a long URL as several rows so that the row limit also bounds the broadcast size.
    weighted_rows = responses.selectExpr(
        "zeroifnull(sum(1 + length(response.url) div 64))"
    ).first()[0]
    records = join_many_to_one(
        pages, responses, ["content"], ["page"], "left", weighted_rows
    ).selectExpr(
        "page",
        "payload",
        "if(page.page_id <=> response.page_id, null, response) AS response",
    )
    index = records.mapInArrow(
        partial(_write_warc_files, root, date, file_bytes),
        from_arrow_schema(INDEX_SCHEMA),
    )
    index.write.parquet(f"{root}/index")
    return read_index(spark, root)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index for a folder of unindexed ``.warc.gz`` files by streaming each file."""
    root = SharedPath(spark, folder).qualified()
    files = spark.read.format("binaryFile").load(root, pathGlobFilter="*.warc.gz")

    def iter_index_entries(file: dict) -> Iterator[dict]:
        offset = 0
        for length, record in iter_gzip_members(
            _iter_file_chunks(f"{root}/{file['name']}", file["length"])
        ):
            yield _build_index_entry(record, file["name"], offset, length)
            offset += length

    file_listing = files.selectExpr("substring_index(path, '/', -1) AS name", "length")
    return flat_map_rows(
        file_listing, iter_index_entries, from_arrow_schema(INDEX_SCHEMA)
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the record at the ``file``, ``offset`` and ``length`` of each row in ``index_df``.

    The result has the index columns, with metadata parsed from the record itself, plus ``payload``,
    which is null for revisits. Raises on a corrupt record. Duplicate input rows produce duplicate
    output rows, and rows with a null file, offset or length are skipped.
    """
    spark = index_df.sparkSession
    root = SharedPath(spark, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in coalesce_ranges(iter_rows(batches)):
            start, end = group[0]["offset"], max(map(_get_end_offset, group))
            data = read_range(f"{root}/{group[0]['file']}", start, end)
            members = (
                data[entry["offset"] - start : _get_end_offset(entry) - start]
                for entry in group
            )
            records = map(parse_record, map(gzip.decompress, members))
            yield pa.RecordBatch.from_pylist(
                [a | b for a, b in zip(group, records)], RECORD_SCHEMA
            )

    return (
        only(index_df, "file", "offset", "length")
        .dropna()
        .repartition(
            get_shuffle_partitions(spark), "file", expr(f"offset div {TASK_BYTES}")
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def coalesce_ranges(
    entries: Iterable[dict], gap_bytes: int = GAP_BYTES, read_bytes: int = READ_BYTES
) -> Iterator[list[dict]]:
    """Group index entries, sorted by file and offset, so that each group takes one range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _get_end_offset(group[-1]) > gap_bytes
            or _get_end_offset(entry) - group[0]["offset"] > read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def resolve_page_payloads(records: DataFrame) -> DataFrame:
    """Return each page's payload size and digest, resolving revisits to their responses."""
    records = materialize(
        records.withColumn("bytes", F.length("payload")).drop("payload", "url")
    )
    payload_columns = ["bigint(bytes) AS payload_bytes", "digest AS payload_digest"]
    responses = records.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS target", *payload_columns, "page_id AS refers_to"
    )
    revisits = records.where("record_type = 'revisit'")
    revisits = revisits.selectExpr("page_id", "record_type", "refers_to AS target")
    resolved = join_many_to_one(
        revisits, targets.distinct(), ["target"], ["page_id"], "left"
    )
    response_payloads = responses.selectExpr(
        "page_id", *payload_columns, "record_type", "bigint(null) AS refers_to"
    )
    return response_payloads.unionByName(resolved.drop("target"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ``output_dir/archive``, read them back and return their payload metadata."""
    folder = f"{resolve_output_folder(spark, output_dir)}/archive"
    return resolve_page_payloads(
        read_records(write_archive(read_pages(spark, data_dir), folder), folder)
    )


def _build_index_entry(record: bytes, file_name: str, offset: int, length: int) -> dict:
    return parse_record(record) | dict(
        file=file_name, offset=offset, length=length, payload=None
    )


def _get_end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _iter_file_chunks(path: str, size: int) -> Iterator[bytes]:
    for start in range(0, size, READ_BYTES):
        data = read_range(path, start, min(start + READ_BYTES, size))
        yield from (
            data[i : i + DECOMPRESS_CHUNK_BYTES]
            for i in range(0, len(data), DECOMPRESS_CHUNK_BYTES)
        )


def _write_warc_files(
    root: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = iter_rows(rebatch_by_size(batches, "payload"))

    def iter_compressed_records(
        first_row: dict, file_name: str, entries: list[dict]
    ) -> Iterator[bytes]:
        offset = 0
        for row in islice(chain([first_row], pages), FILE_RECORDS):
            record = format_record(row["page"], row["payload"], date, row["response"])
            member = compress_record(record)
            entries.append(_build_index_entry(record, file_name, offset, len(member)))
            yield member
            offset += len(member)
            if offset >= file_bytes:
                return

    for first_row in pages:
        file_name, entries = f"{uuid.uuid4().hex}.warc.gz", []
        write_file(
            f"{root}/{file_name}",
            iter_compressed_records(first_row, file_name, entries),
        )
        yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)
