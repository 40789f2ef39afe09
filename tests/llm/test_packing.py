import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blockgauge.llm.packing import PackingConfig, balance, pack_documents, packed_pieces
from blockgauge.llm.tokenizing import TextEncoder
from blockgauge.llm.vocabularies import resolve_vocabulary_path
from tests.llm.texts import generate_prose, make_texts_df, with_conflicting_columns
from tests.support import read_rows


def make_encoder(vocabulary="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(None, vocabulary))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def unpack_sequences(sequences):
    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id].append(
                (piece.start, ids[piece.offset :][: piece.length])
            )
    return {
        doc_id: [i for _, ids in sorted(pieces) for i in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }


def test_balance_prefers_lower_cost_over_fewer_tokens():
    config = PackingConfig(capacity=20, hidden_size=1)
    # Sequence [10] costs 26.7 and [6, 5] costs 21.2, so the 4-token piece is assigned to [6, 5].
    assert [
        [cut.length for cut in cuts] for cuts in balance([4, 10, 5, 6], config)
    ] == [
        [10],
        [6, 5, 4],
    ]


@given(st.lists(st.integers(1, 64), max_size=60), st.integers(1, 8))
def test_packs_every_token_once_with_bounded_padding(lengths, min_gap):
    sequences = balance(lengths, PackingConfig(capacity=64, min_gap=min_gap))
    packed = [
        (c.piece, c.skip + n)
        for cuts in sequences
        for c in cuts
        for n in range(c.length)
    ]
    assert sorted(packed) == [
        (piece, n) for piece, size in enumerate(lengths) for n in range(size)
    ]
    assert all(0 < sum(cut.length for cut in cuts) <= 64 for cuts in sequences)
    assert len(sequences) <= sum(lengths) / (65 - min_gap) + 1


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_is_lossless_and_deterministic(spark, vocabulary):
    edge_cases = [
        None,
        "",
        " \n",
        "It'S ΟΔΟΣ İ e\u0301 \u0301x\u00a0y \u2003 12<|endoftext|>😀",
        "z" * 999,
    ]
    rows = list(
        enumerate(
            [
                *edge_cases,
                generate_prose(0, 5_000),
                *(generate_prose(n, n) for n in range(80)),
            ],
            -3,
        )
    )
    config = PackingConfig(capacity=96)
    path = resolve_vocabulary_path(None, vocabulary)
    sequences = pack_documents(
        make_texts_df(spark, rows), path, config, 20_000
    ).collect()
    encode = make_encoder(vocabulary)
    assert unpack_sequences(sequences) == {
        doc_id: encode(text) for doc_id, text in rows
    }
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    repacked = pack_documents(
        make_texts_df(spark, rows[::-1]), path, config, 20_000
    ).collect()
    assert sorted(repacked) == sorted(sequences)


def test_per_word_encoding_matches_reference_tokenizer():
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x320)), *"aeInSt.,' " * 60, "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(5_000)]
    content = Path(resolve_vocabulary_path(None, "word_bpe_49k.json")).read_bytes()
    ids, offsets = TextEncoder(content).encode(pa.array(texts))
    assert [[*token_ids, 2] for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(make_encoder(), texts)
    )


def test_stored_documents_are_packed_with_high_utilization(spark, typical_dir):
    encode = make_encoder()
    ids_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_rows(typical_dir, "documents")
    }
    pieces = packed_pieces(spark, typical_dir).collect()
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids)
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(seq_lengths.values()) <= 4096 and sum(
        seq_lengths.values()
    ) > 0.98 * 4096 * len(seq_lengths)


@pytest.mark.parametrize(("rows", "stored_tokens"), [(3, 4096), (4, 4)])
def test_duplicate_null_rows_are_each_packed_and_padded(spark, rows, stored_tokens):
    (sequence,) = pack_documents(
        with_conflicting_columns(make_texts_df(spark, [(None, None)] * rows))
    ).collect()
    assert [piece.doc_id for piece in sequence.pieces] == [None] * rows
    ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
    assert ids == [2] * rows + [0] * (stored_tokens - rows)


def test_handles_empty_input(spark):
    assert pack_documents(make_texts_df(spark, [])).collect() == []
