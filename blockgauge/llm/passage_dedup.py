"""Deduplicate passages by hashing their lines or paragraphs."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    isnull,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from blockgauge.llm.rows import (
    ROW_KEY_COLUMNS,
    join_on_row_key,
    row_key,
    get_unused_column_name,
    drop_conflicting_columns,
)
from blockgauge.llm.tables import read_documents
from blockgauge.llm.text_units import LINE_BREAKS_BY_UNIT, TextUnits, split_units
from blockgauge.llm.words import sanitize_text, rebatch_by_size

SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(SPAN_TYPE)), ("words", pa.int64())]
)

Splitter = Callable[[pa.Array], TextUnits]


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    max_words: int | None = 12,
    min_words: int = 25,
    rank: str | None = None,
) -> DataFrame:
    """Keep the first occurrence of each ``line`` or ``paragraph`` and remove runs of duplicates.

    Units are compared by a 64-bit digest of their normalised words. Long units are split into
    chunks of at most ``max_words``, unless it is ``None``. Occurrences are ordered by the ``rank``
    column if given, then by ``doc_id`` (both nulls last), then by position. A run of consecutive
    duplicates is removed, along with its trailing whitespace, if it has at least ``min_words``
    words. Common short phrases are therefore preserved, while every duplicate passage of at least
    ``min_words + 2 * max_words`` words is detected.

    Returns ``docs`` with the remaining ``text``, ``n_removed_words`` and ``removed``, which lists
    the ``[start, end)`` code point ranges removed from the original text.

    Null and empty texts are unchanged, and long texts are processed in full. Rows with the same id,
    text and rank count as one occurrence and get the same result; ties between different texts are
    broken by hash. Other columns pass through unless they conflict with an output column. Empty
    input produces empty output.
    """
    if unit not in LINE_BREAKS_BY_UNIT:
        raise ValueError(f"the unit is one of {', '.join(LINE_BREAKS_BY_UNIT)}")
    content_cols = ["text", *filter(None, [rank])]
    docs = drop_conflicting_columns(
        docs, ["doc_id", *content_cols], ["removed", "n_removed_words"]
    )
    splitter = partial(split_units, unit=unit, max_words=max_words)
    positions_col = get_unused_column_name(docs, "firsts")
    result_col = get_unused_column_name(docs, "cut")
    rank_cols = (
        [isnull(rank).alias("unranked"), col(rank).alias("rank")] if rank else []
    )
    texts = docs.select(
        *rank_cols, *row_key(content_cols), sanitize_text("text").alias("text")
    )
    first_positions = (
        _find_first_occurrences(texts, splitter)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(collect_list("place"))
    )

    @arrow_udf(from_arrow_type(REMOVAL_RESULT_TYPE))
    def deduplicate_texts(texts: pa.Array, kept_positions: pa.Array) -> pa.Array:
        batches = rebatch_by_size(
            [pa.record_batch({"text": texts, "kept": kept_positions})]
        )
        return pa.array(
            [
                row
                for batch in batches
                for row in _remove_duplicate_runs(batch, splitter, min_words)
            ],
            REMOVAL_RESULT_TYPE,
        )

    output_cols = {
        "text": coalesce(col(result_col)["text"], "text"),
        "n_removed_words": col(result_col)["words"],
        "removed": col(result_col)["removed"],
    }
    return (
        join_on_row_key(
            docs,
            first_positions.toDF(*ROW_KEY_COLUMNS, positions_col),
            content=content_cols,
            entries=size(positions_col),
        )
        .withColumn(result_col, deduplicate_texts(sanitize_text("text"), positions_col))
        .withColumns(output_cols)
        .drop(positions_col, result_col)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate passages removed, along with the removed ranges."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def _find_first_occurrences(texts: DataFrame, splitter: Splitter) -> DataFrame:
    """Find the position (``place``) of each digest's first unit, ordered by the non-text columns.

    The text is not shuffled. A frequent unit is pre-aggregated to one row per task and is never
    used as a join key.
    """
    sort_schema = texts.drop("text").schema

    def emit_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            units = splitter(batch["text"])
            positions = np.arange(len(units.digests)) - units.bounds[units.owners]
            rows = batch.drop_columns("text").take(units.owners)
            rows = rows.append_column("place", pa.array(positions, pa.int32()))
            yield rows.append_column("digest", pa.array(units.digests))

    schema = StructType([*sort_schema]).add("place", "integer").add("digest", "long")
    first_occurrence = F.min(struct(*sort_schema.names, "place")).alias("first")
    return (
        texts.mapInArrow(emit_digests, schema)
        .groupBy("digest")
        .agg(first_occurrence)
        .select("first.*")
    )


def _remove_duplicate_runs(
    batch: pa.RecordBatch, splitter: Splitter, min_words: int
) -> list[dict]:
    """Remove long runs of units not listed in ``kept``. Unchanged texts are returned as null."""
    units = splitter(batch["text"])
    kept_positions = batch["kept"]
    doc_indices = units.owners
    is_duplicate = np.ones(len(units.starts), bool)
    doc_offsets = np.repeat(
        units.bounds[:-1], kept_positions.value_lengths().fill_null(0)
    )
    is_duplicate[doc_offsets + kept_positions.flatten().to_numpy()] = False
    run_starts = np.flatnonzero(np.diff(2 * doc_indices + is_duplicate, prepend=-1))
    run_ends = np.append(run_starts, len(doc_indices))[1:]
    run_words = np.add.reduceat(units.words, run_starts)

    results = [{"removed": [], "words": 0} for _ in range(len(batch))]
    for run in np.flatnonzero(is_duplicate[run_starts] & (run_words >= min_words)):
        doc_idx = doc_indices[run_starts[run]]
        end = run_ends[run]
        end_byte = units.starts[end] if end < units.bounds[doc_idx + 1] else None
        results[doc_idx]["removed"].append((units.starts[run_starts[run]], end_byte))
        results[doc_idx]["words"] += run_words[run]
    for text, result in zip(batch["text"], results):
        if result["removed"]:
            result["text"], result["removed"] = _remove_byte_ranges(
                text.as_py().encode(), result["removed"]
            )
    return results


def _remove_byte_ranges(
    text: bytes, ranges: list[tuple]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with the byte ranges removed, and those ranges as code point offsets."""
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in ranges:
        segments.append(text[byte_offset:start].decode())
        span_start = char_offset + len(segments[-1])
        char_offset = span_start + len(text[start:end].decode())
        byte_offset = end or len(text)
        spans.append((span_start, char_offset))
    return "".join([*segments, text[byte_offset:].decode()]), spans
