"""Word counts and tokenizer statistics for a batch of texts."""

import unicodedata
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from blockgauge.llm.vocabularies import WordEncoder
from blockgauge.llm.words import WordBatch, lengths_to_offsets, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"

TEXT_METRICS_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("script", pa.string()),
        ("n_tokens", pa.int64()),
        ("chars_per_token", pa.float64()),
        ("byte_fallback_share", pa.float64()),
        ("token_entropy", pa.float64()),
    ]
)


class TextMetricsCalculator:
    """Computes text metrics using a SentencePiece model that encodes each word independently."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._encoder = WordEncoder(partial(processor.encode, num_threads=1))
        token_ids = range(processor.get_piece_size())
        self._is_fallback = np.array(
            [processor.is_byte(i) or processor.is_unknown(i) for i in token_ids]
        )

    def measure(self, texts: pa.Array) -> list[pa.Array]:
        """Return the ``TEXT_METRICS_SCHEMA`` columns. Ratios and entropy are null for texts with no tokens."""
        words = split_words(texts)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        word_chars = words.totals(word_lengths)
        tokens, offsets = self._encoder.encode(words)
        n_tokens = np.diff(offsets)
        inv_n_tokens = 1 / np.maximum(n_tokens, 1)
        has_no_tokens = n_tokens == 0
        n_fallbacks = np.diff(lengths_to_offsets(self._is_fallback[tokens])[offsets])
        entropies = [
            _collision_entropy(tokens[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        raw_texts = texts.cast(pa.large_binary()).to_numpy(False)
        return [
            pa.array(np.diff(words.bounds)),
            pa.array(word_chars),
            pa.array(
                words.totals(pc.count_substring_regex(words.distinct, SYMBOL_PATTERN))
            ),
            pa.array(map(_count_duplicate_lines, raw_texts), pa.int64()),
            pa.array(_count_repeated_trigram_words(words)),
            _detect_dominant_scripts(words, word_lengths),
            pa.array(n_tokens),
            pa.array(word_chars * inv_n_tokens, mask=has_no_tokens),
            pa.array(n_fallbacks * inv_n_tokens, mask=has_no_tokens),
            pa.array(np.array(entropies), mask=has_no_tokens),
        ]


def _collision_entropy(tokens: np.ndarray) -> float:
    """Return the collision entropy in bits: ``-log2`` of the probability that two tokens match.

    Unlike the Shannon entropy of the observed frequencies, this barely grows with text length.
    """
    counts = np.unique(tokens, return_counts=True)[1]
    total_pairs = len(tokens) * (len(tokens) - 1)
    equal_pairs = int(counts @ (counts - 1))
    return float(np.log2((total_pairs + 1) / (equal_pairs + 1)))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_trigram_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    word_ids = words.ids.astype(np.int64)
    vocab_size = len(words.distinct)
    bigrams = word_ids[:-2] * vocab_size + word_ids[1:-1]
    if vocab_size**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocab_size + word_ids[2:]
    covered_counts = np.zeros(len(words.bounds) - 1, np.int64)
    for text_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        text_trigrams = trigrams[start : max(start, end - 2)]
        sorted_trigrams = np.sort(text_trigrams)
        repeated = sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
        if len(repeated):
            nearest = repeated.take(
                np.searchsorted(repeated, text_trigrams), mode="clip"
            )
            covered_counts[text_idx] = (
                3
                + np.minimum(np.diff(np.flatnonzero(nearest == text_trigrams)), 3).sum()
            )
    return covered_counts


def _detect_dominant_scripts(words: WordBatch, word_lengths: np.ndarray) -> pa.Array:
    """Return each text's dominant script by character count, classifying words by their first character."""
    first_chars = pc.utf8_slice_codeunits(words.distinct, 0, 1).dictionary_encode()
    char_scripts = ["", *map(_get_unicode_script, first_chars.dictionary.to_pylist())]
    scripts, script_ids = np.unique(char_scripts, return_inverse=True)
    n_texts = len(words.bounds) - 1
    row_offsets = np.repeat(np.arange(n_texts) * len(scripts), np.diff(words.bounds))
    bin_indices = (
        row_offsets + script_ids[1:][first_chars.indices.to_numpy()][words.ids]
    )
    char_counts = np.bincount(
        bin_indices, word_lengths[words.ids], n_texts * len(scripts)
    ).reshape(n_texts, -1)
    char_counts[:, 0] = 0
    dominant_ids = char_counts.argmax(axis=1)
    return pa.array(scripts[dominant_ids], pa.string(), mask=dominant_ids == 0)


def _get_unicode_script(character: str) -> str:
    """Return the first word of a letter's Unicode name, such as ``latin`` or ``cjk``."""
    return (
        unicodedata.name(character, "").partition(" ")[0].lower()
        if character.isalpha()
        else ""
    )
