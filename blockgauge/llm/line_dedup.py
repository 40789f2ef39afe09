"""Corpus-wide deduplication of consecutive lines, using only built-in Spark functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from blockgauge.llm.rows import (
    ROW_KEY_COLUMNS,
    join_on_row_key,
    row_key,
    get_unused_column_name,
    drop_conflicting_columns,
)
from blockgauge.llm.tables import read_documents
from blockgauge.llm.words import WHITESPACE_CHARS
from blockgauge.operators.joins import join_many_to_one
from blockgauge.storage import staged

OUTPUT_COLUMNS = ["n_lines", "n_removed_lines", "removed"]


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every line covered by a repeat occurrence of ``window_size`` consecutive lines.

    Lines are split on ``\\n`` and trimmed before comparison. Blank lines are not compared: they are
    kept or removed with the preceding line, or with the following line at the start of a text. A
    window's first occurrence is determined by ``doc_id`` (nulls last), then by position.

    Returns ``docs`` with the deduplicated ``text``, the original ``n_lines``, ``n_removed_lines``
    and ``removed``, the merged ``[start, end)`` ranges of zero-based original line numbers.

    Null or empty text has no lines and is left unchanged, as is any text shorter than a window.
    Long texts are not truncated. Rows with the same id and text count as one occurrence and get the
    same result; different texts with the same id are ordered by hash. Other columns pass through
    unless they conflict with an output column. Empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one line")
    docs = drop_conflicting_columns(docs, ["doc_id", "text"], OUTPUT_COLUMNS)
    with staged(_hash_line_windows(docs, window_size)) as windows:
        duplicate_ranges = _merge_overlapping_windows(_find_duplicate_windows(windows))
        return _remove_line_ranges(
            join_on_row_key(docs, duplicate_ranges, entries=size("removed"))
        )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from all documents and report the removed ranges."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each window's 128-bit hash (``high``, ``low``) and line range ``[start, end)``."""

    def hash_line(line, line_number):
        line_hash = when(line != "", xxhash64(line))
        return struct(line_number.alias("number"), line_hash.alias("hash"))

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    hashed_lines = docs.select(
        *row_key(), transform(trimmed_lines, hash_line).alias("lines")
    )
    non_blank_lines = hashed_lines.selectExpr(
        *ROW_KEY_COLUMNS,
        "size(lines) AS n_lines",
        "filter(lines, line -> line.hash IS NOT NULL) AS lines",
    )
    # Build sliding windows by zipping shifted copies of the line array.
    slice_exprs = (
        f"slice(lines, {offset + 1}, size(lines)) AS l{offset}"
        for offset in range(window_size + 1)
    )
    slice_columns = ", ".join(f"l{offset}" for offset in range(window_size + 1))
    hash_columns = ", ".join(f"l{offset}.hash" for offset in range(window_size))
    return (
        non_blank_lines.selectExpr(
            *ROW_KEY_COLUMNS, "n_lines", "get(lines, 0).number AS first", *slice_exprs
        )
        .selectExpr(
            *ROW_KEY_COLUMNS, "n_lines", "first", f"inline(arrays_zip({slice_columns}))"
        )
        .filter(f"l{window_size - 1} IS NOT NULL")
        .selectExpr(
            *ROW_KEY_COLUMNS,
            f"xxhash64({hash_columns}) AS high",
            f"xxhash64(1, {hash_columns}) AS low",
            "if(l0.number = first, 0, l0.number) AS start",
            f"coalesce(l{window_size}.number, n_lines) AS end",
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of a window except the first.

    Skew from frequent windows is handled by partial aggregation before the shuffle and a salted join.
    """
    position = struct(*ROW_KEY_COLUMNS, "start")
    hash_columns = ["high", "low"]
    first_occurrences = windows.groupBy(hash_columns).agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    occurrences = join_many_to_one(
        windows,
        first_occurrences.filter("n > 1"),
        hash_columns,
        [*ROW_KEY_COLUMNS, "start"],
    )
    return occurrences.filter(position != col("first"))


def _merge_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows.

    Window ends increase with their starts, so the two can be sorted independently.
    """
    bounds = windows.groupBy(*ROW_KEY_COLUMNS).agg(
        sort_array(collect_set("start")).alias("starts"),
        sort_array(collect_set("end")).alias("ends"),
    )
    ranges = bounds.selectExpr(
        *ROW_KEY_COLUMNS,
        "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]) AS start",
        "filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < starts[i + 1]) AS end",
    )
    return ranges.select(*ROW_KEY_COLUMNS, arrays_zip("start", "end").alias("removed"))


def _remove_line_ranges(docs: DataFrame) -> DataFrame:
    """Rebuild each text without its ``removed`` ranges. Texts with no removals are not split."""
    lines_column_name = get_unused_column_name(docs, "lines")
    removed = col("removed")
    lines = col(lines_column_name)
    retained_slices = zip_with(
        array_prepend(removed["end"], 0),
        array_append(removed["start"], size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    n_lines = when(col("text") != "", regexp_count("text", lit("\n")) + 1)
    n_removed = aggregate(
        removed, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    output_exprs = {
        "text": when(removed.isNull(), col("text")).otherwise(
            array_join(flatten(retained_slices), "\n")
        ),
        "removed": coalesce(removed, array()),
        "n_lines": zeroifnull(n_lines).cast("long"),
        "n_removed_lines": zeroifnull(n_removed).cast("long"),
    }
    docs_with_lines = docs.withColumn(
        lines_column_name, when(removed.isNotNull(), split("text", "\n"))
    )
    return docs_with_lines.withColumns(output_exprs).drop(lines_column_name)
