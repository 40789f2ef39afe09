"""Split BSON files into chunks at document boundaries so large files can be read in parallel.

A chunk is the byte range from ``start`` to ``stop`` of a file. A file's last chunk also records in
``unread`` the number of trailing bytes that cannot be framed as documents.

BSON has no sync markers: document boundaries can only be found by following the chain of length
prefixes from byte 0. Doing so sequentially would read the whole file in one task. Instead, each
byte range guesses its first document boundary and scans speculatively from there. A scan is used
only if the chain from byte 0 lands exactly on its start. If a scan ends where no other begins, a
repair pass continues from that offset until it reaches the start of a known scan. Wrong guesses
therefore cost time, but never change the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    length,
    lit,
    regexp_extract,
)
from pyspark.sql.types import BooleanType

from blockgauge.operators.batches import flat_map_rows
from blockgauge.schemas import LONG, TEXT, struct
from blockgauge.sources.bson_decode import DocumentBatch
from blockgauge.sources.bson_format import iter_frames
from blockgauge.sources.bson_values import SIZE_LOOKUP
from blockgauge.sources.files import find_files, read_range
from blockgauge.storage import materialize

# Bytes of a file assigned to each task, and bytes decoded or searched per batch.
CHUNK_BYTES, BATCH_BYTES = 64 * 2**20, 2**20

# Consecutive documents required to accept a guessed boundary, and the maximum document size.
# The lookahead grows until that many maximum-size documents would fit.
GUESS_DOCUMENTS, LARGEST_DOCUMENT = 3, 17 * 2**20

# A contiguous run of documents in a file of ``size`` bytes. ``last`` is true if framing ends there.
SCAN_SCHEMA = struct(path=TEXT, size=LONG, start=LONG, stop=LONG, last=BooleanType())


class Record(NamedTuple):
    """A byte range of a file, with the ``reason`` to report if it is not a well-formed document."""

    chunk: dict
    byte_offset: int
    byte_length: int
    reason: str


def plan_file_chunks(
    spark: SparkSession, *paths: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Plan chunks for the given files, directories of BSON files, or glob patterns.

    Each chunk has its file's ``path`` and a ``file_id``, parsed from the file name if numeric.
    """
    file_sizes = find_files(spark, paths, ".bson")
    listing = {"path": list(file_sizes), "size": list(file_sizes.values())}
    files_df = spark.createDataFrame(
        pa.table(listing, pa.schema({"path": pa.string(), "size": pa.int64()}))
    )
    is_large = col("size") > chunk_bytes
    small_files_df = files_df.filter(~is_large)
    chunks_df = small_files_df.selectExpr(
        "path", "0L AS start", "size AS stop", "0L AS unread"
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        sum(file_sizes.values()) // chunk_bytes + 1, min(len(file_sizes), parallelism)
    )
    if any(size > chunk_bytes for size in file_sizes.values()):
        chunks_df = chunks_df.union(
            _split_files(files_df.filter(is_large), chunk_bytes, num_partitions)
        )
    file_id = regexp_extract("path", r"/(-?\d+)\.bson$", 1).try_cast("long")
    return chunks_df.repartition(num_partitions).select(file_id.alias("file_id"), "*")


def split_table_into_chunks(
    files: DataFrame, chunk_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Split files stored in a ``content`` column into chunks, each with its own ``content``.

    Only large files are split and rebalanced across partitions.
    """

    def split_file(file: dict) -> Iterator[dict]:
        data, start, stop = file.pop("content"), 0, 0
        for _, stop in iter_frames(data, 0, len(data)):
            if stop - start >= chunk_bytes:
                yield file | {"start": start, "unread": 0, "content": data[start:stop]}
                start = stop
        yield file | {
            "start": start,
            "unread": len(data) - stop,
            "content": data[start:stop],
        }

    files = files.withColumn("content", coalesce("content", lit(b"")))
    is_large = length("content") > chunk_bytes
    small_files_df = files.filter(~is_large).selectExpr(
        "*", "0L AS start", "0L AS unread"
    )
    split_files_df = flat_map_rows(
        files.filter(is_large),
        split_file,
        small_files_df.schema.toNullable(),
        batch_rows=64,
    )
    return small_files_df.union(split_files_df.hint("rebalance"))


def get_file_columns(chunks_df: DataFrame) -> list[str]:
    """Return the columns that identify a chunk's source file."""
    return [
        name
        for name in chunks_df.columns
        if name not in ("start", "stop", "unread", "content")
    ]


def iter_document_batches(
    chunks: Iterable[dict],
) -> Iterator[tuple[list[Record], DocumentBatch]]:
    """Yield the records and documents of a task's chunks in batches of about ``BATCH_BYTES``.

    A byte range that contains no document is represented by an empty, malformed placeholder.
    """
    records, documents, buffered_bytes = [], [], 0
    for chunk in chunks:
        for record, document in _iter_records(chunk):
            records.append(record)
            documents.append(document)
            buffered_bytes += len(document)
            if buffered_bytes >= BATCH_BYTES:
                yield records, DocumentBatch(documents)
                records, documents, buffered_bytes = [], [], 0
    if records:
        yield records, DocumentBatch(documents)


def _iter_records(chunk: dict) -> Iterator[tuple[Record, bytes]]:
    data = chunk.pop("content", None)
    base_offset = chunk["start"]
    stop = 0
    if data is None:
        data = read_range(chunk["path"], base_offset, chunk["stop"])
    for start, stop in iter_frames(data, 0, len(data)):
        yield Record(chunk, base_offset + start, stop - start, "malformed"), data[
            start:stop
        ]
    unread_bytes = len(data) - stop + chunk["unread"]
    if unread_bytes or base_offset + stop == 0:
        yield Record(
            chunk,
            base_offset + stop,
            unread_bytes,
            "unread" if unread_bytes else "empty",
        ), b""


def _split_files(files: DataFrame, chunk_bytes: int, num_partitions: int) -> DataFrame:
    ranges_df = files.selectExpr(
        "*", f"explode(sequence(0, size - 1, {chunk_bytes}L)) AS start"
    )
    speculative_df = flat_map_rows(
        ranges_df.repartition(num_partitions),
        partial(_scan_speculatively, chunk_bytes),
        SCAN_SCHEMA,
    )
    scans_df = materialize(speculative_df)
    next_starts_df = (
        scans_df.filter("NOT last")
        .selectExpr("path", "size", "stop AS start")
        .distinct()
    )
    known_starts_df = scans_df.groupBy("path").agg(collect_set("start").alias("known"))
    unmatched_df = next_starts_df.join(scans_df, ["path", "start"], "left_anti").join(
        known_starts_df, "path"
    )
    repairs_df = flat_map_rows(
        unmatched_df.repartition(num_partitions),
        partial(_repair, chunk_bytes),
        SCAN_SCHEMA,
    )
    scans_df = materialize(scans_df.union(repairs_df))
    # Groups stay small: a file has one row per byte range, not per document.
    chained_df = scans_df.groupBy("path").applyInArrow(_chain_scans, scans_df.schema)
    return chained_df.selectExpr(
        "path", "start", "stop", "if(last, size - stop, 0) AS unread"
    )


def _scan_speculatively(chunk_bytes: int, place: dict) -> Iterator[dict]:
    """Scan a range from its guessed first document, growing the lookahead for large documents."""
    path = place["path"]
    size = place["size"]
    start = place["start"]
    lookahead = chunk_bytes + 3
    max_lookahead = min(size - start, (GUESS_DOCUMENTS + 1) * LARGEST_DOCUMENT)
    while True:
        data = read_range(path, start, min(size, start + lookahead))
        first_offset = (
            _guess_document_start(data, chunk_bytes, size - start) if start else 0
        )
        if first_offset is not None:
            yield _scan_range(
                chunk_bytes,
                path,
                size,
                start + first_offset,
                memoryview(data)[first_offset:],
            )
        if first_offset is not None or lookahead >= max_lookahead:
            return
        lookahead = min(4 * lookahead, max_lookahead)


def _repair(chunk_bytes: int, place: dict) -> Iterator[dict]:
    """Scan from an offset where no speculative scan began until reaching a known scan's start."""
    path = place["path"]
    size = place["size"]
    start = place["start"]
    known_starts = set(place["known"])
    while start not in known_starts:
        data = read_range(path, start, min(size, start + chunk_bytes + 3))
        yield (scan := _scan_range(chunk_bytes, path, size, start, data))
        if scan["last"]:
            return
        start = scan["stop"]


def _scan_range(
    chunk_bytes: int, path: str, size: int, start: int, data: bytes
) -> dict:
    """Follow the length prefixes from ``start``, the file offset of ``data``, to the range end."""
    range_end = min(size, (start // chunk_bytes + 1) * chunk_bytes)
    frames = iter_frames(data[: range_end - start + 3], 0, size - start)
    stop = start + max((stop for _, stop in frames), default=0)
    return dict(
        path=path,
        size=size,
        start=start,
        stop=stop,
        last=stop < range_end or stop == size,
    )


def _guess_document_start(data: bytes, before: int, file_end: int) -> int | None:
    """Return the first offset whose length prefixes lead to more documents or to the end of file.

    A document is preceded by a zero byte and has a type byte after its length. The check is
    vectorized over all candidate offsets and skips document bodies, so its cost does not depend on
    document size.
    """
    raw_bytes = np.frombuffer(data, np.uint8)
    num_offsets = max(len(data) - 4, 0)
    lengths = np.ndarray(num_offsets, "<i4", data, strides=1)
    for batch_start in range(0, min(before, num_offsets), BATCH_BYTES):
        candidates = offsets = np.arange(
            batch_start, min(batch_start + BATCH_BYTES, before, num_offsets)
        )
        eof_candidates = []
        for _ in range(GUESS_DOCUMENTS):
            is_valid = ((raw_bytes[offsets - 1] == 0) | (offsets == 0)) & (
                lengths[offsets] >= 5
            )
            is_valid &= (SIZE_LOOKUP[raw_bytes[offsets + 4]] >= 0) | (
                lengths[offsets] == 5
            )
            candidates = candidates[is_valid]
            offsets = offsets[is_valid] + lengths[offsets[is_valid]]
            eof_candidates += candidates[offsets == file_end].tolist()
            candidates = candidates[offsets < num_offsets]
            offsets = offsets[offsets < num_offsets]
        if (
            matches := eof_candidates
            + candidates[raw_bytes[offsets - 1] == 0][:1].tolist()
        ):
            return min(matches)
    return None


def _chain_scans(walks: pa.Table) -> pa.Table:
    scans_by_start = {scan["start"]: scan for scan in walks.to_pylist()}
    chain = [scans_by_start[0]]
    while not chain[-1]["last"]:
        chain.append(scans_by_start[chain[-1]["stop"]])
    return pa.Table.from_pylist(chain, walks.schema)
