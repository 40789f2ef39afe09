"""Paragraph-level text fingerprints based on a homomorphic multiset hash.

Each paragraph is hashed to a vector of 256 lanes, and a fingerprint is the hex-encoded sum of these
vectors modulo 2^16 (Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997).
Fingerprints are therefore independent of paragraph order and can be updated incrementally, without
rehashing the rest of the text. A quarter of the lanes hold uniformly distributed values, which
distinguish unequal multisets. The rest hold 1 or -1, so their dot product estimates the overlap of
two multisets. The hash is wide enough to avoid accidental collisions, but not adversarial ones.

A paragraph is a line with surrounding whitespace stripped; blank lines are ignored. Fingerprints
are computed per row, so they are unaffected by ties, duplicate rows and other columns.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    collect_list,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from blockgauge.llm.rows import only, drop_conflicting_columns
from blockgauge.llm.words import sanitize_text

UNIFORM_LANES, SIGN_LANES = 64, 192
NUM_LANES = UNIFORM_LANES + SIGN_LANES
HASH_BYTES = 2 * UNIFORM_LANES + SIGN_LANES // 8

# Fingerprint of a text with no paragraphs.
EMPTY_FINGERPRINT = "0000" * NUM_LANES

# Maximum number of paragraph vectors held in memory at once.
PARAGRAPH_BATCH_SIZE = 4_096


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Fingerprint a text without truncation. Null or empty text yields ``EMPTY_FINGERPRINT``."""

    @arrow_udf("string")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return _encode_fingerprints(
            _sum_paragraph_vectors(text.as_py(), separator.encode()) for text in texts
        )

    return fingerprint_texts(sanitize_text(text).cast("binary"))


def update_fingerprint(
    current: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint incrementally, given fingerprints of inserted and deleted paragraphs.

    Null fingerprints are treated as ``EMPTY_FINGERPRINT``.
    """

    @arrow_udf("string")
    def update_fingerprints(
        current: pa.Array, inserted: pa.Array, deleted: pa.Array
    ) -> pa.Array:
        return _encode_fingerprints(
            _decode_fingerprints(current)
            + _decode_fingerprints(inserted)
            - _decode_fingerprints(deleted)
        )

    return update_fingerprints(current, inserted, deleted)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs that two texts share from their fingerprints.

    Returns 1 if and only if the fingerprints are equal. Otherwise the result is between 0 and
    0.999, typically within 0.05 of the Tanimoto coefficient of the paragraph counts. Nulls are
    treated as ``EMPTY_FINGERPRINT``.
    """

    @arrow_udf("double")
    def compare_fingerprints(left: pa.Array, right: pa.Array) -> pa.Array:
        vectors = _decode_fingerprints(left), _decode_fingerprints(right)
        a, b = (
            side[:, UNIFORM_LANES:].astype(np.int16).astype(np.int64)
            for side in vectors
        )
        dot_product = (a * b).sum(axis=1)
        squared_distance = ((a - b) ** 2).sum(axis=1)
        estimate = np.clip(
            dot_product / np.maximum(dot_product + squared_distance, 1), 0, 0.999
        )
        return pa.array(np.where((vectors[0] == vectors[1]).all(axis=1), 1.0, estimate))

    return compare_fingerprints(left, right)


def fingerprint_documents(
    docs: DataFrame, version_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with each of ``version_columns``.

    Each version column adds ``<column>_fingerprint`` and a similarity score ``near_<column>``. No
    shuffle is required. Null text is treated as empty, and two empty texts have similarity 1. Long
    texts are not truncated, and duplicate rows get the same result. Other columns pass through
    unless they conflict with an output column. Empty input produces empty output.
    """
    fingerprints = {"fingerprint": fingerprint("text")}
    fingerprints |= {
        f"{name}_fingerprint": fingerprint(name) for name in version_columns
    }
    similarities = {
        f"near_{name}": estimate_similarity("fingerprint", f"{name}_fingerprint")
        for name in version_columns
    }
    docs = drop_conflicting_columns(
        docs, ["text", *version_columns], [*fingerprints, *similarities]
    )
    return docs.withColumns(fingerprints).withColumns(similarities)


def fingerprint_groups(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each document's ``fingerprint`` into one fingerprint per group.

    This allows two copies of a source to be compared regardless of how they are ordered or split.
    Null is a valid grouping key. Map-side partial aggregation supports groups of any size.
    """
    lanes = regexp_extract_all(
        coalesce("fingerprint", lit(EMPTY_FINGERPRINT)), lit("...."), 0
    )
    key = struct(*keys).alias("key")
    exploded_lanes = only(docs, *keys, "fingerprint").select(key, posexplode(lanes))
    lane_sum = expr(
        "format_string('%04x', sum(bigint(conv(col, 16, 10))) % 65536) AS lane"
    )
    sorted_lanes = sort_array(collect_list(struct("pos", "lane")))["lane"]
    groups = exploded_lanes.groupBy("key", "pos").agg(lane_sum).groupBy("key")
    return groups.agg(array_join(sorted_lanes, "").alias("fingerprint")).select(
        "key.*", "fingerprint"
    )


def _sum_paragraph_vectors(text: bytes, separator: bytes) -> np.ndarray:
    total = np.zeros(NUM_LANES, np.uint16)
    paragraphs = filter(None, map(bytes.strip, text.split(separator)))
    while batch := list(islice(paragraphs, PARAGRAPH_BATCH_SIZE)):
        hashes = b"".join(
            hashlib.shake_128(paragraph).digest(HASH_BYTES) for paragraph in batch
        )
        hash_matrix = np.frombuffer(hashes, "<u2").reshape(len(batch), -1)
        sign_bits = np.unpackbits(hash_matrix[:, UNIFORM_LANES:].view(np.uint8), axis=1)
        total[:UNIFORM_LANES] += hash_matrix[:, :UNIFORM_LANES].sum(
            axis=0, dtype=np.uint16
        )
        total[UNIFORM_LANES:] += 2 * sign_bits.sum(axis=0, dtype=np.uint16) - np.uint16(
            len(batch)
        )
    return total


def _encode_fingerprints(vectors: Iterator[np.ndarray] | np.ndarray) -> pa.Array:
    return pa.array(
        [vector.astype(">u2").tobytes().hex() for vector in vectors], pa.string()
    )


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    data = bytes.fromhex(
        "".join(fingerprints.cast(pa.string()).fill_null(EMPTY_FINGERPRINT).to_pylist())
    )
    return (
        np.frombuffer(data, ">u2")
        .astype(np.uint16)
        .reshape(len(fingerprints), NUM_LANES)
    )
