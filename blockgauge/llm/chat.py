"""Format conversations as training examples with rendered text, token IDs and a loss mask.

Each conversation is rendered in full and tokenized once, so its tokens match what a model will see.
The loss mask is computed by intersecting the sorted byte ranges of the turns and the tokens.
"""

import base64
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, isnull, lit, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from blockgauge.llm.chat_template import ChatTemplate
from blockgauge.llm.rows import only
from blockgauge.llm.vocabularies import (
    make_worker_cached_loader,
    resolve_vocabulary_path,
)
from blockgauge.llm.words import lengths_to_offsets, sanitize_text
from blockgauge.operators.batches import flat_map_rows
from blockgauge.operators.joins import broadcast_if_small
from blockgauge.operators.ordered import add_running_totals

# Pre-tokenization regex for byte-level BPE. Whitespace runs are bounded to avoid a stack overflow
# in the regex engine.
PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"""

# Longer conversations are split into consecutive parts of at most this many turns.
TURNS_PER_PART = 2_048

EXAMPLE_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("parts", pa.int64()),
        ("text", pa.string()),
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        (
            "turn_tokens",
            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
        ),
    ]
)


class ChatEncoder:
    """A byte-level BPE tokenizer that adds a template's control strings as special tokens."""

    def __init__(self, template: ChatTemplate, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {
            c: max(ranks.values()) + 1 + i for i, c in enumerate(template.controls)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        vocab = ranks | {token.encode(): rank for token, rank in special_tokens.items()}
        self._lengths = np.zeros(self._encoding.n_vocab, np.int64)
        self._lengths[list(vocab.values())] = list(map(len, vocab))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and the byte offsets of each token's start and the last token's end."""
        ids = np.array(self._encoding.encode(text, allowed_special="all"), np.int32)
        return ids, lengths_to_offsets(self._lengths[ids])

    def decode(self, ids: Sequence[int]) -> str:
        return self._encoding.decode(ids, errors="strict")


def make_chat_encoder_loader(
    spark: SparkSession, template: ChatTemplate, rank_path: str | None = None
) -> Callable[[], ChatEncoder]:
    """Return a function that tasks call to load the encoder used by ``format_conversations``."""
    path = resolve_vocabulary_path(rank_path, "byte_bpe_50k.tiktoken")
    return make_worker_cached_loader(spark, path, partial(ChatEncoder, template))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    rank_path: str | None = None,
    loss_roles: Collection[str] = ("assistant",),
    learn_closing: bool = False,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one example per conversation.

    An example has the rendered ``text``, its ``input_ids``, the token range of each turn's text as
    ``turn_tokens``, and a ``loss_mask`` that is true for the text of turns by ``loss_roles``. With
    ``learn_closing``, the mask also covers their closing delimiters. A conversation with more than
    ``part_turns`` turns is split across tasks into ``parts`` rows, which reproduce the full example
    exactly when concatenated in ``part`` order.

    A null text or role is treated as empty, and long text is not truncated. Turns are sorted by
    ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept as repeated
    turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces no examples.
    """
    get_encoder = make_chat_encoder_loader(turns.sparkSession, template, rank_path)

    def build_example(row: dict) -> Iterator[dict]:
        messages = [(turn["role"], turn["text"]) for turn in row.pop("turns")]
        text, spans = template.render(messages, begins=row["part"] == 0)
        ids, offsets = get_encoder().encode(text)
        token_ranges = spans_to_token_ranges(offsets, np.array(spans))
        mask = np.zeros(len(ids), bool)
        for (role, _), (start, end) in zip(messages, token_ranges):
            mask[start : end + learn_closing] = role in loss_roles
        yield row | {
            "text": text,
            "input_ids": ids,
            "loss_mask": mask,
            "turn_tokens": token_ranges,
        }

    conversations = (
        _assign_turn_parts(turns, part_turns)
        .groupBy("conversation.conv_id", "part", "parts")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    return flat_map_rows(
        conversations, build_example, from_arrow_schema(EXAMPLE_SCHEMA), batch_rows=128
    )


def spans_to_token_ranges(
    offsets: np.ndarray, spans: np.ndarray
) -> list[tuple[int, int]]:
    """Map each byte span to the range of tokens that overlap it, using binary search."""
    starts = np.searchsorted(offsets[1:], spans[:, 0], side="right")
    ends = np.searchsorted(offsets[:-1], spans[:, 1], side="left")
    return list(zip(starts.tolist(), ends.tolist()))


def _assign_turn_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return each turn as a struct that sorts in turn order, with its conversation key and part."""
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    conversation_key = struct(col("conv_id").cast("long").alias("conv_id"))
    df = only(turns, "conv_id", "turn", "role", "text").select(conversation_key, turn)
    df = df.toDF("conversation", "turn")
    oversized_df = broadcast_if_small(
        df.groupBy("conversation").count().where(f"count > {part_turns}")
    )
    single_part_exprs = ["conversation", "turn", "0L AS part", "1L AS parts"]
    if oversized_df.isEmpty():
        return df.selectExpr(*single_part_exprs)
    oversized_turns = df.join(oversized_df, "conversation", "left_semi").withColumn(
        "n", lit(1)
    )
    split_df = add_running_totals(
        oversized_turns, ["conversation"], ["turn"], ["n"]
    ).selectExpr(
        "conversation",
        "turn",
        f"n_before div {part_turns}",
        f"ceil(n_total / {part_turns})",
    )
    return (
        df.join(oversized_df, "conversation", "left_anti")
        .selectExpr(*single_part_exprs)
        .union(split_df)
    )
