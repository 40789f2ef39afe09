"""Pack documents into token sequences with roughly equal training cost.

Attention does not cross document boundaries, so a sequence of a few long documents costs more than
one of many short documents. Pieces are hash-partitioned into groups of bounded size. Within each
group they are assigned, longest first, to the lowest-cost sequence with enough free space.
"""

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, inline
from pyspark.sql.pandas.types import from_arrow_schema

from blockgauge.llm.rows import group_by_partition_id, only
from blockgauge.llm.tables import read_documents
from blockgauge.llm.tokenizing import TextEncoder
from blockgauge.llm.vocabularies import (
    make_worker_cached_loader,
    resolve_vocabulary_path,
)
from blockgauge.llm.words import groups_needed, sanitize_text, rebatch_by_size

# Bytes of text per packing group. Rounding up adds at most one sequence per group.
GROUP_BYTES = 4 << 20

PIECE_POSITION_FIELDS = [
    (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")
]
PIECE_SCHEMA = pa.schema(
    [("group", pa.int32()), *PIECE_POSITION_FIELDS, ("ids", pa.binary())]
)
SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("cost", pa.float64()),
        ("input_ids", pa.binary()),
        (
            "pieces",
            pa.list_(pa.struct([*PIECE_POSITION_FIELDS, ("offset", pa.int64())])),
        ),
    ]
)


class PackingConfig(NamedTuple):
    """Sequence layout settings and the model size used to estimate training cost."""

    capacity: int = 4096
    end_id: int = 2
    pad_id: int = 0
    hidden_size: int = 2048
    # A piece that fits in no sequence is split to fill a gap of at least this many tokens.
    min_gap: int = 32

    def cost(self, length: int) -> float:
        """Estimate cost in tokens, given 24 d^2 ops per token and 4 d per token pair in a layer."""
        return length + length * length / (6 * self.hidden_size)


class PieceSlice(NamedTuple):
    """A slice of ``length`` tokens at offset ``skip`` in the piece with index ``piece``."""

    piece: int
    skip: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    rules: PackingConfig = PackingConfig(),
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack every token exactly once.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, the estimated ``cost``,
    ``input_ids`` as little-endian 32-bit integers, and its ``pieces`` in order, each with
    ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the
    sequence. ``input_ids`` is padded to the capacity, unless its length is a power of two.

    A null text is treated as empty and produces only the end id. Long texts are split at multiples
    of the capacity. A null ``doc_id`` stays null, and duplicate rows are each packed. Ties are
    broken by ``doc_id``, ``start`` and tokens, so the result is deterministic. Other columns are
    ignored, and empty input produces no sequences.
    """
    if rules.capacity < 1 or rules.min_gap < 1:
        raise ValueError("capacity and min_gap must be positive")
    docs = only(docs, "doc_id", "text")
    groups = groups_needed(docs, group_bytes)
    path = resolve_vocabulary_path(tokenizer_path, "word_bpe_49k.json")
    encoder = make_worker_cached_loader(docs.sparkSession, path, TextEncoder)

    def pack(pieces: pa.Table) -> pa.Table:
        return _pack_group(pieces, groups, rules)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    pieces = texts.mapInArrow(
        partial(_split_into_pieces, encoder, groups, rules),
        from_arrow_schema(PIECE_SCHEMA),
    )
    return group_by_partition_id(pieces, "group", groups).applyInArrow(
        pack, from_arrow_schema(SEQUENCE_SCHEMA)
    )


def build_piece_manifest(sequences: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each piece's location, the CRC-32 of its tokens, and optionally the token ``ids``."""
    ids = expr("substring(input_ids, int(4 * offset + 1), int(4 * length))")
    pieces = sequences.select("sequence_id", "input_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )
    return pieces if with_ids else pieces.drop("ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return the piece manifest."""
    return build_piece_manifest(pack_documents(read_documents(spark, data_dir)))


def balance(lengths: list[int], rules: PackingConfig) -> list[list[PieceSlice]]:
    """Assign pieces, longest first, to the lowest-cost sequence with enough free space.

    Starts with the minimum number of sequences that can hold the tokens, and adds another only
    when all gaps are smaller than ``min_gap``.
    """
    sequences: list[list[PieceSlice]] = [
        [] for _ in range(math.ceil(sum(lengths) / rules.capacity))
    ]
    pending = sorted(
        (-length, piece_idx, 0) for piece_idx, length in enumerate(lengths)
    )
    cost_heap = [(0.0, seq_idx, rules.capacity) for seq_idx in range(len(sequences))]
    # Max-heap by free space. Sequences move back to cost_heap once the current piece fits in them.
    space_heap: list[tuple[int, int, float]] = []
    while pending:
        neg_length, piece_idx, skip = heapq.heappop(pending)
        length = -neg_length
        while space_heap and -space_heap[0][0] >= length:
            neg_free_space, seq_idx, cost = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, seq_idx, -neg_free_space))
        if cost_heap:
            cost, seq_idx, free_space = heapq.heappop(cost_heap)
        elif space_heap and -space_heap[0][0] >= rules.min_gap:
            neg_free_space, seq_idx, cost = heapq.heappop(space_heap)
            free_space = -neg_free_space
            heapq.heappush(pending, (free_space - length, piece_idx, skip + free_space))
            length = free_space
        else:
            cost, seq_idx, free_space = 0.0, len(sequences), rules.capacity
            sequences.append([])
        sequences[seq_idx].append(PieceSlice(piece_idx, skip, length))
        heapq.heappush(
            space_heap, (length - free_space, seq_idx, cost + rules.cost(length))
        )
    return sequences


def _split_into_pieces(
    encoder: Callable,
    groups: int,
    rules: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split documents at the capacity. Duplicate pieces go round-robin to avoid skew."""
    hash_counts: Counter[int] = Counter()
    for batch in rebatch_by_size(batches):
        ids, bounds = encoder().encode(batch["text"])
        end_token = np.array([rules.end_id], np.min_scalar_type(rules.end_id))
        rows = []
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), pairwise(bounds.tolist())
        ):
            tokens = np.concatenate([ids[doc_start:doc_end], end_token])
            for start in range(0, len(tokens), rules.capacity):
                piece = tokens[start : start + rules.capacity]
                piece_hash = xxhash.xxh3_64_intdigest(piece, (doc_id or 0) % 2**64)
                hash_counts[piece_hash] += 1
                group = (piece_hash + hash_counts[piece_hash]) % groups
                rows.append(
                    (group, doc_id, start, len(piece), len(tokens), piece.tobytes())
                )
        yield pa.record_batch(list(zip(*rows)), schema=PIECE_SCHEMA)


def _pack_group(table: pa.Table, groups: int, rules: PackingConfig) -> pa.Table:
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = table.sort_by(sort_keys).to_pylist()
    rows = []
    for seq_idx, slices in enumerate(
        balance([piece["length"] for piece in pieces], rules)
    ):
        input_ids = np.full(rules.capacity, rules.pad_id, "<u4")
        placements = []
        offset = 0
        for piece_idx, skip, length in slices:
            piece = pieces[piece_idx]
            ids = np.frombuffer(
                piece["ids"], f"<u{len(piece['ids']) // piece['length']}"
            )
            input_ids[offset : offset + length] = ids[skip : skip + length]
            placements.append(
                piece | dict(start=piece["start"] + skip, length=length, offset=offset)
            )
            offset += length
        rows.append(
            {
                "sequence_id": seq_idx * groups + pieces[0]["group"],
                "n_tokens": offset,
                "cost": sum(rules.cost(piece_slice.length) for piece_slice in slices),
                "input_ids": input_ids[
                    : offset if offset.bit_count() == 1 else None
                ].tobytes(),
                "pieces": placements,
            }
        )
    return pa.Table.from_pylist(rows, SEQUENCE_SCHEMA)
