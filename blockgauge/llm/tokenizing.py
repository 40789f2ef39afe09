"""Encode batches of texts with a ``tokenizer.json`` vocabulary."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from blockgauge.llm.vocabularies import WordEncoder
from blockgauge.llm.words import WHITESPACE_CHARS, lengths_to_offsets, split_words

LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]

# The most common trailing punctuation on a word, including none.
WORD_ENDINGS = ["", *".,;:!?"]


class TextEncoder:
    """Produces the same ids as the tokenizer, without special tokens, but several times faster.

    A tokenizer that drops whitespace gives the same ids word by word, so words are cached. Most of
    the cost of a cache miss is normalisation and pre-tokenization. If probing shows that these work
    per character, plain words bypass them and go directly to the tokenizer's model.
    """

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = (
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        probe_words = ["It's", "1", "2", "a", "b.", ","]
        drops_whitespace = all(
            self._splits(probe_words, sep)
            for sep in (*WHITESPACE_CHARS, WHITESPACE_CHARS)
        )
        self._by_word = WordEncoder(self._encode_words) if drops_whitespace else None
        self._spelling = self._letter_spellings()
        self._endings = {
            e: self._ids(e) for e in WORD_ENDINGS if self._splits(["word", e], "")
        }
        self._letters = re.compile(f"[{''.join(map(chr, self._spelling)) or ' '}]*")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, in the narrowest dtype, and the offsets of each text."""
        if self._by_word:
            ids, offsets = self._by_word.encode(split_words(texts))
            return ids.astype(self._id_type), offsets
        ids_per_text = list(map(self._ids, texts.to_pylist()))
        ids = np.fromiter(chain.from_iterable(ids_per_text), self._id_type)
        return ids, lengths_to_offsets(list(map(len, ids_per_text)))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        encoded = []
        for word in words:
            letters = self._letters.match(word)[0]
            suffix_ids = self._endings.get(word[len(letters) :])
            if letters and suffix_ids is not None:
                encoded.append(
                    [t.id for t in tokenize(letters.translate(self._spelling))]
                    + suffix_ids
                )
            else:
                encoded.append(self._ids(word))
        return encoded

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _splits(self, parts: list[str], separator: str) -> bool:
        """Return whether encoding the joined parts gives the same ids as encoding them separately."""
        return self._ids(separator.join(parts)) == list(
            chain.from_iterable(map(self._ids, parts))
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Map letters to their normalised forms, omitting any that split words or are position-dependent."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            not normalizer
            or not pre_tokenizer
            or any(token.content[0].isalpha() for token in added_tokens)
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        normalized = {letter: "".join(pre_tokenize(letter)) for letter in LATIN_LETTERS}
        return {
            ord(c): s
            for c, s in normalized.items()
            if pre_tokenize(f"{c}a{c}{c}") == [f"{s}a{s}{s}"]
        }
