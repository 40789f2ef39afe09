"""Word counting and splitting, as Spark expressions and as array operations on batches of texts.

A word is a run of characters other than ASCII whitespace.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    zeroifnull,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target bytes of text per batch in a Python task. Working arrays use about twenty times as much memory.
BATCH_BYTES = 2 << 20

# Spark's default batches are 32 times larger, and both the JVM and Python buffer several off-heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}

# Estimated per-row overhead, so that empty texts also count towards batch and group sizes.
ROW_BYTES = 100

# An odd number near 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def word_count(text_col: str) -> Column:
    return zeroifnull(regexp_count(text_col, lit(WORD_PATTERN))).cast("long")


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to pass to Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def groups_needed(docs: DataFrame, group_bytes: int) -> int:
    """Return the number of groups needed for each to hold about ``group_bytes`` of text."""
    row_size = zeroifnull(octet_length("text")).cast("long") + ROW_BYTES
    return max(
        1, math.ceil((docs.select(F.sum(row_size)).first()[0] or 0) / group_bytes)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``BATCH_BYTES`` each, without splitting any text."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy() + ROW_BYTES
        )
        n_slices = round(offsets[-1] / BATCH_BYTES)
        _, slice_starts = np.unique(
            offsets[:-1] * n_slices // offsets[-1], return_index=True
        )
        for start, end in pairwise([*slice_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes bijectively, so that they can be summed without losing order information."""
    mixed = hashes * np.uint64(HASH_MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(29))


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch: text ``i`` is ``distinct[ids[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def totals(self, word_values) -> np.ndarray:
        """Sum ``word_values``, one integer per distinct word, over the words of each text."""
        return np.diff(
            lengths_to_offsets(np.asarray(word_values)[self.ids])[self.bounds]
        )


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words. The texts must not be null."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.greater(pc.binary_length(encoded.dictionary), 0).to_numpy(False)[ids]
    return WordBatch(
        encoded.dictionary,
        ids[is_word],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )
