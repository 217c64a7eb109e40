"""Vectorized 64-bit hashing of words and word n-grams (shingles) for batches of texts."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from loadcrest.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, ranges

_HASH_BASE = 0xD1342543DE82EF95
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_CJK_CODE_POINTS = range(0x2E80, 0xA000)
_SEPARATOR, _JOINING, _ALONE = range(3)


def _classify_code_point(code_point: int) -> int:
    if unicodedata.category(chr(code_point))[0] not in "LMN":
        return _SEPARATOR
    return _ALONE if code_point in _CJK_CODE_POINTS else _JOINING


def encode_characters(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by a newline, then hash and classify every character.

    :returns: the hash of each lowercased character, its class (0 unless it is part of a word), and the text offsets.
    """
    code_points = np.frombuffer(
        "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    distinct = np.flatnonzero(np.bincount(code_points)).tolist()
    char_hashes = np.zeros(max(distinct, default=0) + 1, np.uint64)
    char_classes = np.zeros(len(char_hashes), np.int8)
    char_hashes[distinct] = mix64(
        np.array([ord(chr(code).lower()[0]) for code in distinct], np.uint64)
        + GOLDEN_GAMMA
    )
    char_classes[distinct] = [_classify_code_point(code) for code in distinct]
    return (
        char_hashes[code_points],
        char_classes[code_points],
        lengths_to_offsets([len(text) + 1 for text in texts]),
    )


class Words:
    """Word boundaries and case-insensitive hashes for a batch of texts. A word is a run of letters, marks and digits.

    ``starts`` and ``ends`` are character offsets into the concatenated texts, where text n starts at ``text_starts[n]``
    and contains the words with indices ``offsets[n]`` to ``offsets[n + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[str]):
        char_hashes, char_classes, self.text_starts = encode_characters(texts)
        continues_word = np.zeros(len(char_classes) + 1, bool)
        continues_word[1:-1] = (char_classes[1:] == _JOINING) & (
            char_classes[:-1] == _JOINING
        )
        self.starts = np.flatnonzero(
            (char_classes != _SEPARATOR) & ~continues_word[:-1]
        )
        self.ends = (
            np.flatnonzero((char_classes != _SEPARATOR) & ~continues_word[1:]) + 1
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)

        # Polynomial rolling hash: prefix sums give any substring's hash with one subtraction and one multiplication.
        char_hashes *= np.cumprod(
            np.broadcast_to(np.uint64(_HASH_BASE), len(char_hashes))
        )
        self._sums = np.cumulative_sum(char_hashes, include_initial=True)
        self._rewind = np.cumprod(
            np.broadcast_to(np.uint64(_INVERSE_HASH_BASE), len(char_hashes))
        )
        self.hashes = self.stretches(self.starts, self.ends)

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent hashes of the substrings from ``starts`` to ``ends``."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._rewind[starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's shingles of ``size`` consecutive words, in order, and the text offsets.

        A text with fewer words has one shingle, made of all its words or, if there are none, of its characters.
        """
        word_counts = np.diff(self.offsets)
        shingle_counts = np.maximum(word_counts - size + 1, 1)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        rolling_hash = np.zeros(len(self.hashes) + 1, np.uint64)
        first_shingles = self.stretches(self.text_starts[:-1], self.text_starts[1:])
        for position in range(size):
            rolling_hash = (
                rolling_hash * np.uint64(_HASH_BASE)
                + padded[position : position + len(rolling_hash)]
            )
            first_shingles = np.where(
                word_counts > position, rolling_hash[self.offsets[:-1]], first_shingles
            )
        shingles = rolling_hash[ranges(self.offsets[:-1], shingle_counts)]
        offsets = lengths_to_offsets(shingle_counts)
        shingles[offsets[:-1]] = first_shingles
        return mix64(shingles), offsets
