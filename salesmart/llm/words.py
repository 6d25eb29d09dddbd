"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from enum import IntEnum
from functools import cache, cached_property

import numpy as np

from salesmart.llm.arrays import counts_to_offsets, offsets_to_row_indices, mix_hash64

# Code points at or above this are ideographs or unassigned, and are treated as caseless letters.
_MAX_TABLE_CODE_POINT = 0x20000
_HASH_BASE = 0x9E3779B97F4A7C15


class CharClass(IntEnum):
    """Character classes. ``DIGIT``, ``LETTER`` and ``CAPITAL`` are word characters."""

    SPACE = 0
    SENTENCE_END = 1
    PUNCTUATION = 2
    SYMBOL = 3
    DIGIT = 4
    LETTER = 5
    CAPITAL = 6


def _classify_character(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CharClass.CAPITAL if character.isupper() else CharClass.LETTER
    if category[0] == "N":
        return CharClass.DIGIT
    if character.isspace():
        return CharClass.SPACE
    if character in ".!?…。！？।؟":
        return CharClass.SENTENCE_END
    is_prose_punctuation = category[0] == "P" and character not in "#%&*@\\/_{}"
    return CharClass.PUNCTUATION if is_prose_punctuation else CharClass.SYMBOL


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of character classes and lowercase offsets, indexed by code point."""
    characters = [chr(code_point) for code_point in range(_MAX_TABLE_CODE_POINT + 1)]
    char_classes = np.array(
        [_classify_character(character) for character in characters], np.uint8
    )
    lowercase_offsets = [
        ord(character.lower()[0]) - ord(character) for character in characters
    ]
    return char_classes, np.array(lowercase_offsets, np.int32)


class Words:
    """A batch of texts tokenized into words (runs of letters and digits).

    The texts are concatenated with a newline after each. ``starts``, ``ends`` and ``text_starts``
    are code point offsets into the concatenated text. The words of text ``i`` have indices from
    ``bounds[i]`` to ``bounds[i + 1]`` (exclusive). A null text has no words.
    """

    def __init__(self, texts: Iterable[str | None]):
        lines = [f"{text or ''}\n" for text in texts]
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.int32)
        char_classes, lowercase_offsets = _character_tables()
        self.kinds = char_classes.take(code_points, mode="clip")
        boundaries = np.flatnonzero(
            np.diff(self.kinds >= CharClass.DIGIT.value, prepend=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = counts_to_offsets([len(line) for line in lines])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

        self._powers = np.cumprod(np.full(len(code_points) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        self._sums[1:] = (
            code_points + lowercase_offsets.take(code_points, mode="clip") + 1
        )
        self._sums *= self._powers
        np.cumsum(self._sums, out=self._sums)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_between(self.starts, self.ends)

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute 64-bit polynomial hashes of lowercased text spans using prefix sums."""
        aligned_sums = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][
            starts
        ]
        return mix_hash64(
            aligned_sums * np.uint64(pow(_HASH_BASE, -len(self._powers), 1 << 64))
        )

    def earlier(self, values: np.ndarray, lag: int = 1) -> np.ndarray:
        """Return the value ``lag`` words before each word in the same text, or 0 if none exists."""
        shifted = np.roll(values, lag)
        shifted[np.arange(len(self)) - self.bounds[self.text_numbers] < lag] = 0
        return shifted

    def phrases(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram of up to ``ngram_size`` words ending at each word."""
        hashes = self.hashes
        for lag in range(1, ngram_size):
            hashes = mix_hash64(hashes) + self.earlier(self.hashes, lag)
        return hashes

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_numbers, values, len(self.bounds) - 1)


def hash_features(feature_groups: Iterable[np.ndarray], bits: int) -> np.ndarray:
    """Hash feature keys into ``2 ** bits`` shared weight indices, returning one row per group."""
    indices = [
        mix_hash64(keys.astype(np.uint64) + np.uint64(seed * _HASH_BASE % (1 << 64)))
        >> (64 - bits)
        for seed, keys in enumerate(feature_groups, 1)
    ]
    return np.stack(indices).view(np.int64)
