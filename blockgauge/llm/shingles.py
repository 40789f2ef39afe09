"""Build sets of word shingles, ordered by ascending document frequency.

A corpus has about as many shingles as words, too many to shuffle as rows. Documents are therefore
hash-partitioned into blocks of bounded size. Each block counts its own shingles and sends the
counts, batched by hash range, to be aggregated; the totals are returned in the order sent. A
shingle takes one entry per message regardless of its frequency.

If every block wrote to every range, messages would shrink as the corpus grows. With many blocks,
the counts are instead merged and forwarded in two or three hops, as in a butterfly network. No
group sends or receives more than a few hundred messages, and each holds about one block of data.

Shingles are identified by 64-bit hashes but counted in coarser hash buckets (cells). A collision
can only overestimate a shingle's frequency, and affects the ordering equally for all documents.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from blockgauge.llm.rows import collapse_duplicate_rows, group_by_partition_id
from blockgauge.llm.words import (
    groups_needed,
    hash_words,
    lengths_to_offsets,
    sanitize_text,
    mix_hashes,
    split_words,
)

# Bytes of text per block (about 600,000 shingles), and the maximum messages sent per group.
BLOCK_BYTES, MOST_MESSAGES = 4 << 20, 512

# With 2**CELL_BITS cells per block, about 1% of unique shingles collide with another.
CELL_BITS = 26

ROUTING_FIELDS = [("sender", pa.int32()), ("receiver", pa.int32())]
COUNTS_SCHEMA = pa.schema(
    [*ROUTING_FIELDS, ("gaps", pa.binary()), ("counts", pa.binary())]
)
TOTALS_SCHEMA = pa.schema([*ROUTING_FIELDS, ("totals", pa.binary())])
SHINGLE_SET_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("size", pa.int64()),
        ("digest", pa.binary()),
        ("shared", pa.list_(pa.int64())),
        ("holders", pa.list_(pa.int32())),
        ("rows", pa.int64()),
    ]
)


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, min_shared: Fraction, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``size`` and ``digest`` of its shingle set.

    ``shared`` lists the shingles that may also occur in other rows, rarest first, and ``holders``
    gives their approximate document frequencies. Both are null if those shingles make up less than
    ``min_shared`` of the set, if the id is null, or if a smaller id in the same block has the same
    set. Heavily duplicated rows are collapsed into one, with their count in ``rows``.
    """
    docs = collapse_duplicate_rows(docs)
    min_blocks = groups_needed(docs, block_bytes)
    n_hops = next(hops for hops in count(1) if MOST_MESSAGES**hops >= min_blocks)
    fan_out = math.ceil(min_blocks ** (1 / n_hops))
    n_blocks = fan_out**n_hops
    block_id = pmod(F.hash("doc_id", "text"), lit(n_blocks)).alias("block")
    with_blocks = docs.select(
        block_id, "doc_id", "rows", sanitize_text("text").alias("text")
    )
    group_by_block = _group_with_shared_shuffle(with_blocks, "block", n_blocks)

    def emit_counts(texts: pa.Table) -> pa.Table:
        cells = _hash_to_cells(
            compute_shingle_sets(texts["text"].combine_chunks(), width), n_blocks
        )
        return _build_count_messages(
            texts["block"][0],
            n_blocks // fan_out,
            *np.unique(cells, return_counts=True)
        )

    def order_shingles(texts: pa.Table, totals: pa.Table) -> pa.Table:
        return _order_block_shingles(texts, totals, width, n_blocks, min_shared)

    count_messages = group_by_block().applyInArrow(
        emit_counts, from_arrow_schema(COUNTS_SCHEMA)
    )
    totals = _aggregate_cell_counts(
        count_messages, n_blocks // fan_out, fan_out, n_blocks
    )
    return (
        group_by_block()
        .cogroup(totals)
        .applyInArrow(order_shingles, from_arrow_schema(SHINGLE_SET_SCHEMA))
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle hashes. A text under ``width`` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.distinct)[words.ids]
    # ngram_hashes[k][i] is the hash of the k + 1 words starting at word i.
    ngram_hashes = [word_hashes]
    for step in range(1, width):
        ngram_hashes.append(mix_hashes(ngram_hashes[-1][:-1]) + word_hashes[step:])
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        step = max(min(width, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[step][start : end - step])
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def _hash_to_cells(shingle_sets: list[np.ndarray], n_blocks: int) -> np.ndarray:
    return (np.concatenate(shingle_sets) % np.uint64(n_blocks << CELL_BITS)).view(
        np.int64
    )


def _group_with_shared_shuffle(
    df: DataFrame, number: str, n_groups: int
) -> Callable[[], GroupedData]:
    """Return a factory for identical groupings, so that multiple consumers reuse one shuffle."""
    return lambda: group_by_partition_id(df.toDF(*df.columns), number, n_groups)


def _aggregate_cell_counts(
    count_messages: DataFrame, stride: int, fan_out: int, n_groups: int
) -> GroupedData:
    """Return totals grouped by sender, given each cell's counts spread over ``stride`` receivers."""
    group_by_receiver = _group_with_shared_shuffle(count_messages, "receiver", n_groups)

    def sum_counts(messages: pa.Table) -> pa.Table:
        _, totals, cell_indices = _merge_count_messages(messages)
        return _build_responses(messages, totals, cell_indices)

    def forward_counts(messages: pa.Table) -> pa.Table:
        cells, counts, _ = _merge_count_messages(messages)
        return _build_count_messages(
            messages["receiver"][0], stride // fan_out, cells, counts
        )

    def relay_totals(messages: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_responses(
            messages,
            _concat_response_totals(totals),
            _merge_count_messages(messages)[2],
        )

    if stride == 1:
        responses = group_by_receiver().applyInArrow(
            sum_counts, from_arrow_schema(TOTALS_SCHEMA)
        )
    else:
        forwarded = group_by_receiver().applyInArrow(
            forward_counts, from_arrow_schema(COUNTS_SCHEMA)
        )
        totals = _aggregate_cell_counts(forwarded, stride // fan_out, fan_out, n_groups)
        responses = (
            group_by_receiver()
            .cogroup(totals)
            .applyInArrow(relay_totals, from_arrow_schema(TOTALS_SCHEMA))
        )
    return group_by_partition_id(responses, "sender", n_groups)


def _build_count_messages(
    sender: pa.Scalar, stride: int, cells: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Route sorted cells to the group id formed from their high digits and the sender's low digits."""
    destinations = (cells >> CELL_BITS) // stride * stride + sender.as_py() % stride
    receivers, run_starts = np.unique(destinations, return_index=True)
    runs = [slice(start, end) for start, end in pairwise([*run_starts, len(cells)])]
    deltas = [_compress_integers(np.diff(cells[run], prepend=0)) for run in runs]
    columns = [
        [sender] * len(runs),
        receivers,
        deltas,
        [_compress_integers(counts[run]) for run in runs],
    ]
    return pa.table(columns, schema=COUNTS_SCHEMA)


def _merge_count_messages(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct cells, their summed counts, and each message's indices into them."""
    message_cells = [
        np.cumsum(_decompress_integers(deltas))
        for deltas in messages["gaps"].to_pylist()
    ]
    counts = np.concatenate(
        [_decompress_integers(counts) for counts in messages["counts"].to_pylist()]
    )
    cells, cell_indices = np.unique(np.concatenate(message_cells), return_inverse=True)
    split_points = lengths_to_offsets(list(map(len, message_cells)))[1:-1]
    return (
        cells,
        np.bincount(cell_indices, counts),
        np.split(cell_indices, split_points),
    )


def _build_responses(
    messages: pa.Table, totals: np.ndarray, cell_indices: list[np.ndarray]
) -> pa.Table:
    payloads = [_compress_integers(totals[indices]) for indices in cell_indices]
    return pa.table(
        [messages["sender"], messages["receiver"], payloads], schema=TOTALS_SCHEMA
    )


def _concat_response_totals(responses: pa.Table) -> np.ndarray:
    """Concatenate the totals for all cells sent by one group, in the order they were sent."""
    totals = map(
        _decompress_integers, responses.sort_by("receiver")["totals"].to_pylist()
    )
    return np.concatenate([np.zeros(0, np.int64), *totals])


def _order_block_shingles(
    texts: pa.Table, totals: pa.Table, width: int, n_blocks: int, min_shared: Fraction
) -> pa.Table:
    texts = texts.sort_by("doc_id")
    shingle_sets = compute_shingle_sets(texts["text"].combine_chunks(), width)
    _, cell_indices = np.unique(
        _hash_to_cells(shingle_sets, n_blocks), return_inverse=True
    )
    all_doc_freqs = np.minimum(_concat_response_totals(totals), 2**31 - 1).astype(
        np.int32
    )[cell_indices]
    doc_freqs_by_set = np.split(
        all_doc_freqs, lengths_to_offsets(list(map(len, shingle_sets)))[1:-1]
    )

    rows, seen_digests = [], set()
    for doc_id, shingles, doc_freqs in zip(
        texts["doc_id"].to_pylist(), shingle_sets, doc_freqs_by_set
    ):
        digest = xxhash.xxh3_128_digest(shingles)
        n_unique = np.count_nonzero(doc_freqs == 1)
        is_candidate = len(shingles) > 0 and len(
            shingles
        ) - n_unique >= min_shared * len(shingles)
        shared_and_freqs = None, None
        if is_candidate and doc_id is not None and digest not in seen_digests:
            seen_digests.add(digest)
            order = np.argsort(doc_freqs, kind="stable")[n_unique:]
            shared_and_freqs = shingles[order].view(np.int64), doc_freqs[order]
        rows.append((doc_id, len(shingles), digest, *shared_and_freqs))
    return pa.table([*map(list, zip(*rows)), texts["rows"]], schema=SHINGLE_SET_SCHEMA)


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes so small values compress well."""
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_integers(data: bytes) -> np.ndarray:
    byte_planes = pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd")
    return np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.flatten().view("<i8")
