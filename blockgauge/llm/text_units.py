"""Split a batch of texts into normalised, hashed lines or paragraphs.

Whole-line matching misses passages that start mid-line, so long units are split further at
content-defined boundaries that depend only on nearby words (winnowing: Schleimer, Wilkerson and
Aiken, 2003). Two occurrences of a passage then split identically, except for a few words at each end.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockgauge.llm.words import (
    WHITESPACE_CHARS,
    hash_words,
    lengths_to_offsets,
    mix_hashes,
    split_words,
)

# Minimum number of line breaks between two words that ends a unit of each type.
LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}

IS_SPACE = np.isin(range(256), list(WHITESPACE_CHARS.encode()))


class TextUnits(NamedTuple):
    """The units of a batch of texts. Text ``i`` has units ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` holds each unit's byte offset in its text. A unit ends at the next unit or the end of the text.
    """

    bounds: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    digests: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each unit belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_units(texts: pa.Array, unit: str, max_words: int | None) -> TextUnits:
    """Split texts into units. Those whose words match after NFKC normalisation and lower-casing share a digest."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.distinct, "NFKC"))
    hashes = hash_words(normalized)[words.ids]
    word_starts, line_breaks = _compute_word_layout(texts)
    is_unit_start = line_breaks >= LINE_BREAKS_BY_UNIT[unit]
    is_unit_start[words.bounds[words.bounds < len(is_unit_start)]] = True
    if max_words:
        # Set the top bit on mid-clause words so that splits prefer clause boundaries.
        is_mid_clause = ~pc.match_substring_regex(normalized, "[.,;:!?]$").to_numpy(
            False
        )[words.ids]
        split_costs = (hashes >> np.uint64(33)).astype(
            np.uint32
        ) | is_mid_clause.astype(np.uint32) << 31
        is_unit_start[1:] |= _find_window_minima(
            split_costs | 1, np.cumsum(is_unit_start), max_words
        )[:-1]
    start_indices = np.flatnonzero(is_unit_start)
    lengths = np.diff(start_indices, append=len(is_unit_start))
    positions = (
        np.arange(len(is_unit_start)) - np.repeat(start_indices, lengths)
    ).astype(np.uint64)
    digests = np.add.reduceat(
        mix_hashes(mix_hashes(hashes + positions)), start_indices
    ).view(np.int64)
    return TextUnits(
        np.searchsorted(start_indices, words.bounds),
        word_starts[start_indices],
        lengths,
        digests,
    )


def _compute_word_layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's byte offset in its text and the number of line breaks directly before it."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    data = np.frombuffer(
        b" ".join([b"", *texts.cast(pa.large_binary()).to_numpy(False)]), np.uint8
    )
    is_space = IS_SPACE[data]
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    next_word_indices = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
    line_breaks = np.bincount(next_word_indices, minlength=len(starts) + 1)[:-1]
    return (
        starts
        - np.repeat(text_offsets[:-1], np.diff(np.searchsorted(starts, text_offsets))),
        line_breaks,
    )


def _find_window_minima(
    values: np.ndarray, unit_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the values that are the minimum of a sliding window within one unit. Values must be positive."""
    n_windows = max(len(values) - window_size + 1, 0)
    minima = np.minimum.reduce(
        [values[shift : shift + n_windows] for shift in range(window_size)]
    )
    minima[unit_ids[:n_windows] != unit_ids[window_size - 1 :]] = 0
    is_minimum = np.zeros(len(values), bool)
    for shift in range(window_size):
        is_minimum[shift : shift + n_windows] |= (
            values[shift : shift + n_windows] == minima
        )
    return is_minimum
