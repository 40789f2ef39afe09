"""Load published tokenizer vocabularies and cache them for use in Spark tasks."""

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from blockgauge.llm.words import WordBatch, hash_words, lengths_to_offsets

T = TypeVar("T")

# Memory budget of each worker's word-to-token cache, and the number of slots in its hash table.
REMEMBERED_BYTES, SLOTS = 24 << 20, 1 << 22

# Maximum number of words passed to the tokenizer per call.
WORDS_PER_CALL = 2_000


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path``, falling back to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def make_worker_cached_loader(
    spark: SparkSession, path: str, load: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a function that loads it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_load() -> T:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = load(cache["content"])
        return cache["loaded"]

    return get_or_load


class WordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    The cache is a hash table backed by flat arrays; a dict would use five times the memory. Entries
    are never evicted on collision, since the words seen first tend to be the most common.
    """

    def __init__(self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode_words = encode_words
        # Empty slots point to entry 0, the empty string.
        self._slots = np.zeros(SLOTS, np.int32)
        self._words = pa.array([""])
        self._tokens = pa.array([[]], pa.list_(pa.uint32()))

    def encode(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        distinct = words.distinct.cast(pa.string())
        slots = (hash_words(distinct) % np.uint64(SLOTS)).view(np.int64)
        entries = self._slots[slots]
        is_cached = pc.equal(self._words.take(entries), distinct).to_numpy(False)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        new_tokens = self._learn(distinct.take(misses), slots[misses])
        positions = np.empty(len(distinct), np.int32)
        positions[np.concatenate([hits, misses])] = np.arange(len(distinct))
        tokens = pa.concat_arrays([self._tokens.take(entries[hits]), new_tokens])
        ordered_tokens = tokens.take(positions[words.ids])
        return ordered_tokens.flatten().to_numpy(), ordered_tokens.offsets.to_numpy()[
            words.bounds
        ].astype(int)

    def _learn(self, words: pa.Array, slots: np.ndarray) -> pa.Array:
        token_chunks = [self._tokens[:0]]
        for start in range(0, len(words), WORDS_PER_CALL):
            word_chunk = words.slice(start, WORDS_PER_CALL).to_numpy(False)
            encoded = self._encode_words(word_chunk.tolist())
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            token_chunks.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, encoded))), ids
                )
            )
        tokens = pa.concat_arrays(token_chunks)
        if (
            sum(a.nbytes for a in (self._words, self._tokens, words, tokens))
            <= REMEMBERED_BYTES
        ):
            insert_indices = np.flatnonzero(self._slots[slots] == 0)
            self._slots[slots[insert_indices]] = len(self._words) + np.arange(
                len(insert_indices)
            )
            self._words = pa.concat_arrays([self._words, words.take(insert_indices)])
            self._tokens = pa.concat_arrays([self._tokens, tokens.take(insert_indices)])
        return tokens
