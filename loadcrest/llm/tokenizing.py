"""Batch tokenization, with a cache so that each distinct word is encoded only once."""

import array
import itertools
import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loadcrest.llm.arrays import mix64, lengths_to_offsets, ranges
from loadcrest.llm.tasks import cache_per_worker, slice_text_batches

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Larger slices contain more duplicate words, which saves cache lookups.
ENCODING_SLICE_BYTES = 1 << 21
# The cache is cleared once it exceeds this size.
_CACHE_BYTES = 1 << 26
_SLOT_BITS = 23

# A tokenizer pipeline that ignores case and whitespace and splits between letters, digits and punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek and Cyrillic, whose letters never combine with each other.
_ALPHABETIC_CODE_POINTS = range(0x500)
_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\r".encode(), f"{string.ascii_lowercase}   ".encode()
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column without nulls to a ragged byte array."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_ragged_bytes(content, offsets) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _StringPool:
    """Byte strings stored in one buffer and addressed by index. Index 0 is the empty string."""

    def __init__(self):
        self.content = bytearray()
        self._offsets = array.array("q", [0, 0])

    def extend(self, strings: list[bytes]) -> np.ndarray:
        """Append strings and return their indices."""
        first_index = len(self._offsets) - 1
        self._offsets.frombytes(
            (
                len(self.content) + lengths_to_offsets(list(map(len, strings)))[1:]
            ).tobytes()
        )
        self.content += b"".join(strings)
        return np.arange(first_index, first_index + len(strings))

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the strings at the given indices."""
        return _from_ragged_bytes(self.content, self._offsets).take(indices)


class SegmentCache:
    """Splits texts at boundaries that no token can span, and encodes only the segments that are not cached.

    :param split_table: a 256 by 256 lookup table of whether a text may be split between two adjacent bytes.
    :param encode_segment: a function that returns the token ids of one segment.
    """

    def __init__(
        self, split_table: np.ndarray, encode_segment: Callable[[bytes], list[int]]
    ):
        self._cuts = split_table.ravel()
        self._encode_segment = encode_segment
        self._forget()

    def _forget(self) -> None:
        self._segments, self._ids, self._slots = (
            _StringPool(),
            _StringPool(),
            np.zeros(1 << _SLOT_BITS, np.int32),
        )

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as bytes. Cached segments are compared in full to detect hash collisions."""
        if len(self._segments.content) + len(self._ids.content) > _CACHE_BYTES:
            self._forget()
        content, offsets = to_ragged_bytes(unique_segments)
        indexed_bytes = (
            ranges(np.zeros(len(unique_segments), np.int64), np.diff(offsets)) << 8
            | content
        )
        slots = np.add.reduceat(
            mix64(indexed_bytes.view(np.uint64)), offsets[:-1]
        ) >> np.uint64(64 - _SLOT_BITS)
        pool_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._segments.take(pool_indices), unique_segments)
        )
        new_segments = (
            unique_segments.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        self._ids.extend(
            [
                array.array("I", self._encode_segment(segment)).tobytes()
                for segment in new_segments
            ]
        )
        self._slots[slots[misses]] = pool_indices[misses] = self._segments.extend(
            new_segments
        )
        return self._ids.take(pool_indices)

    def encode(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of text bytes into a ragged array of token ids."""
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(_from_ragged_bytes(content, boundaries))
        ids, id_offsets = to_ragged_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        text_offsets = (
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        )
        return ids.view(np.uint32).astype(ID_TYPE, copy=False), text_offsets


class LibraryTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` for any tokenizer definition.

    Texts are split into words only if the definition is known to encode each word independently; otherwise they are
    passed to the ``tokenizers`` library unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and not any(
                token["single_word"] or token["normalized"]
                for token in config["added_tokens"]
            )
        )
        self._spellings = self._letter_spellings() if self._by_word else {}
        self._letters = frozenset(map(chr, self._spellings))
        split_table = np.zeros((256, 256), bool)
        if self._by_word:
            split_table[:, ord(" ")] = True
            split_table[
                np.ix_(
                    list(string.ascii_letters.encode()),
                    list(string.punctuation.encode()),
                )
            ] = True
            for token in self._added:
                split_table[list(token[:-1]), list(token[1:])] = False
        self._segments = SegmentCache(split_table, self._encode_segment)

    def _letter_spellings(self) -> dict[int, str]:
        """Map letters to their normalized, pre-tokenized form, where it does not depend on position in the word."""
        normalize = self._tokenizer.normalizer.normalize_str
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        words = {
            code: split(normalize(f"a{chr(code)}a"))
            for code in _ALPHABETIC_CODE_POINTS
            if chr(code).isalpha()
        }
        return {
            code: parts[0][0][1:-1] for code, parts in words.items() if len(parts) == 1
        }

    def _encode_segment(self, segment: bytes) -> list[int]:
        text = segment.decode()
        word = text.lstrip(" ")
        if word and self._letters.issuperset(word):
            # Fast path: skip the library's normalization and pre-tokenization, which dominate its runtime.
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        content, offsets = to_ragged_bytes(texts)
        if self._by_word:
            raw = content.tobytes()
            normalized = raw.translate(_ASCII_NORMALIZATION_TABLE)
            # Added tokens are matched before lowercasing, so normalization must not create or remove a match.
            if all(
                normalized.count(token) == raw.count(token)
                for token in self._added
                if token[:1] in raw
            ):
                content = np.frombuffer(normalized, np.uint8)
        return self._segments.encode(content, offsets)


def load_tokenizer(spark: SparkSession, path: str) -> Callable[[], LibraryTokenizer]:
    """Ship a tokenizer's JSON file to the executors and return a function that tasks call to get the tokenizer."""
    return cache_per_worker(
        spark, LibraryTokenizer, Path(path).read_text(encoding="utf-8")
    )


def iter_token_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer: LibraryTokenizer,
    end_id: int,
    batch_tokens: int,
) -> Iterator[tuple[int, list[int | None], list[np.ndarray]]]:
    """Tokenize (part, doc_id, text) rows, which must be sorted by part, and yield them in batches of bounded size.

    Each batch is (part, doc_ids, token_ids), with ``end_id`` appended to every document. It holds the documents that
    start within the same window of ``batch_tokens`` tokens in their partition, regardless of input batch boundaries.
    """

    def iter_documents() -> Iterator[tuple]:
        current_part, token_offset = None, 0
        for rows in slice_text_batches(batches, ENCODING_SLICE_BYTES):
            ids, offsets = tokenizer.encode(rows["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = (offsets + np.arange(len(offsets))).tolist()
            keys = zip(rows["part"].to_pylist(), rows["doc_id"].to_pylist())
            for (part, doc_id), start, stop in zip(keys, offsets, offsets[1:]):
                if part != current_part:
                    current_part, token_offset = part, 0
                yield part, token_offset // batch_tokens, doc_id, ids[start:stop]
                token_offset += stop - start

    for (part, _), group in itertools.groupby(iter_documents(), itemgetter(0, 1)):
        _, _, doc_ids, token_ids = map(list, zip(*group))
        yield part, doc_ids, token_ids
