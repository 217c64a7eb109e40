"""SentencePiece encoding and decoding for BPE models. Encoding uses dynamic programming over text prefixes.

Any contiguous slice of a BPE encoding is itself the encoding of its text. A token sequence is therefore a valid
encoding if and only if every adjacent pair is, and each prefix of a text has exactly one final token that is
compatible with the last token of the prefix preceding it. A single Aho-Corasick pass fills the table of final tokens,
and the token ids are recovered by backtracking.
"""

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loadcrest.functions.columns import identifier
from loadcrest.llm.arrays import to_list_array
from loadcrest.llm.tasks import select_id_and_text, cache_per_worker, slice_text_batches
from loadcrest.llm.tokenizing import ENCODING_SLICE_BYTES, SegmentCache, to_ragged_bytes

_PAIR_CACHE_SIZE = 1 << 18
_SPACE_MARK = "▁"
# Covers padding, double spaces, a ligature and a rare character, which unsupported models encode differently.
_PROBE_TEXT = "  The  unbelievable ﬁrst proof\tof 1234 translations, \U00010437\U00010437 naïvely. "


class SentencePieceModel:
    """A BPE model with byte fallback and no normalisation other than prepending a space."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = (
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in reserved_checks)
        )
        self._ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in normal_ids
        }
        self._scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]

        # Two bytes that are never adjacent in any piece always have a token boundary between them.
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
                for byte_pair in itertools.pairwise(piece.encode()):
                    is_boundary[byte_pair] = False
        self._automaton.make_automaton()
        self._segments = SegmentCache(is_boundary, self._encode_segment)
        self._history = lru_cache(_PAIR_CACHE_SIZE)(self._merge_history)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def check_supported(self) -> None:
        """Raise ValueError for an unsupported model, detected by comparing a probe encoding with the library's."""
        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != self._library.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                "Only BPE models with byte fallback, a leading space and no normalisation are supported."
            )

    def _merge_history(self, token: str) -> list[tuple[str, str, float]]:
        """Return the BPE merge steps that build a token, as (first symbol, last symbol, next merge score) tuples.

        The list is empty if the merges cannot produce the token, in which case it never appears in an encoding.
        """
        symbols, steps = list(token), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in itertools.pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return [*steps, (token, token, -math.inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE builds both tokens from their concatenated text without merging across the boundary."""
        if not left or not self._history(right):
            return bool(self._history(right))
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            # The highest-scoring pair merges first; ties go to the leftmost pair.
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_symbol, left_score = next(left_steps)
            else:
                right_symbol, _, right_score = next(right_steps)

    def _encode_segment(self, segment: bytes) -> list[int]:
        text = segment.decode()
        # The last token of each prefix. Defaults to its last character unless a longer piece is compatible.
        last_tokens = ["", *text]
        for end, piece in self._automaton.iter(text):
            if len(last_tokens[end + 1]) == 1 and self._compatible(
                last_tokens[end + 1 - len(piece)], piece
            ):
                last_tokens[end + 1] = piece
        reversed_ids, end = [], len(text)
        while token := last_tokens[end]:
            if token in self._ids:
                reversed_ids.append(self._ids[token])
            else:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(token.encode())
                )
            end -= len(token)
        return reversed_ids[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
        token_ids, offsets = self._segments.encode(*to_ragged_bytes(prefixed_texts))
        return to_list_array(token_ids.view(np.int32), offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, returning null if it is null or contains a null or out-of-vocabulary id."""

        def decode_row(row: pa.ListScalar) -> str | None:
            if not row.is_valid or row.values.null_count:
                return None
            values = row.values.to_numpy()
            all_in_vocab = 0 <= values.min(initial=0) and values.max(initial=0) < len(
                self._library
            )
            return self._library.decode(values.tolist()) if all_in_vocab else None

        return pa.array(map(decode_row, token_ids), pa.string())


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text to the same token ids as the sentencepiece library, without BOS or EOS ids. Does not shuffle.

    A null or empty text produces no token ids. Time and memory are linear in text length. Each input row produces one
    output row, even with a null or duplicate id. Empty input produces empty output. Other columns are ignored.

    :param round_trip: also decode the token ids and return the text as ``decoded``.
    :returns: ``doc_id`` and ``ids``.
    :raises ValueError: if the model is not a BPE model with byte fallback and no normalisation.
    """
    model_proto = Path(model_path).read_bytes()
    SentencePieceModel(model_proto).check_supported()
    get_model = cache_per_worker(docs.sparkSession, SentencePieceModel, model_proto)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, ENCODING_SLICE_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": get_model().encode(batch["text"]),
            }
            if round_trip:
                columns["decoded"] = get_model().decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        encode_batches, schema
    )


def decode_pieces(
    encoded_docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids with the sentencepiece library, returning ``doc_id`` and ``text``.

    An empty list decodes to ''. The text is null if the list is null or contains a null or out-of-vocabulary id.
    Each input row produces one output row. Other columns are ignored.
    """
    get_model = cache_per_worker(
        encoded_docs.sparkSession, SentencePieceModel, Path(model_path).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_model().decode(batch["ids"])}
            )

    doc_id = F.col(identifier(id_column))
    token_ids = F.col(identifier(ids_column))
    rows = encoded_docs.select(
        doc_id.cast("long").alias("doc_id"), token_ids.cast("array<long>").alias("ids")
    )
    return rows.mapInArrow(decode_batches, "doc_id long, text string")
