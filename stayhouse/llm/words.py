"""Split a batch of texts into word hashes without allocating a Python object per word."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np

from stayhouse.llm.batches import sizes_to_offsets, split_at_boundaries

_SPACE, _LETTER, _PUNCTUATION, _IDEOGRAPH = range(4)
_PUNCTUATION_MODE_TO_CLASS = {
    "attach": _LETTER,
    "separate": _PUNCTUATION,
    "drop": _SPACE,
}
_BMP_SIZE = 2**16
_SLICE_CHARACTERS = 2**16
_BEFORE_SPACE = re.compile(r"(?=\s)")
_HASH_BASE = 0x9E3779B97F4A7C15


class WordHashes(NamedTuple):
    """The concatenated word hashes of several texts; text i has `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if "\u3040" <= character <= "\u30ff" or "\u3400" <= character <= "\u9fff":
        return _IDEOGRAPH
    return _PUNCTUATION if unicodedata.category(character)[0] in "PS" else _LETTER


class WordSplitter:
    """Split texts on whitespace and hash the words. Each Han or kana character is a separate word.

    `punctuation` is one of `attach` (part of its word), `separate` (forms its own words) or `drop` (treated
    as whitespace). Characters outside the Basic Multilingual Plane count as letters.
    """

    def __init__(
        self, *, fold_case: bool, punctuation: Literal["attach", "separate", "drop"]
    ):
        char_classes = np.array(
            [_classify_character(chr(code_point)) for code_point in range(_BMP_SIZE)],
            np.uint8,
        )
        self._kinds = np.where(
            char_classes == _PUNCTUATION,
            _PUNCTUATION_MODE_TO_CLASS[punctuation],
            char_classes,
        )
        self._fold_case = fold_case
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, texts: Sequence[str]) -> WordHashes:
        if self._fold_case:
            texts = [text.casefold() for text in texts]
        hashes, word_starts, offset = [], [], 0
        for chunk in split_at_boundaries(
            "\n".join(texts), _BEFORE_SPACE, _SLICE_CHARACTERS
        ):
            chunk_hashes, chunk_word_starts = self._words_of(chunk)
            hashes.append(chunk_hashes)
            word_starts.append(chunk_word_starts + offset)
            offset += len(chunk)
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        return WordHashes(
            np.concatenate(hashes),
            np.searchsorted(np.concatenate(word_starts), text_starts),
        )

    def _words_of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the polynomial hash and start offset of each word."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        char_classes = self._kinds.take(code_points, mode="clip")
        in_word = char_classes != _SPACE
        class_changed = np.diff(char_classes, prepend=np.uint8(_SPACE)) != 0
        word_starts = np.flatnonzero(
            in_word & class_changed | (char_classes == _IDEOGRAPH)
        )

        if len(self._powers) < len(code_points):
            self._powers = np.full(len(code_points), _HASH_BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                len(code_points), pow(_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        terms = ((code_points + 1) * in_word).view(np.uint64) * self._powers[
            : len(code_points)
        ]
        return (
            mix64(
                np.add.reduceat(terms, word_starts) * self._inverse_powers[word_starts]
            ),
            word_starts,
        )
