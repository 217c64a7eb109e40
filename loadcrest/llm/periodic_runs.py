"""Detect and collapse periodic runs in texts: spans in which a sequence of words repeats consecutively.

A *run* is a span of words with smallest period q that cannot be extended in either direction. Runs are found by
``suffix_automaton``. A prefilter skips words that cannot belong to any run, which in prose is nearly all of them.
Each text is processed within its partition, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import identifier
from loadcrest.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from loadcrest.llm.suffix_automaton import find_runs
from loadcrest.llm.tasks import (
    select_id_and_text,
    apply_text_kernel,
    slice_text_batches,
)

MIN_RUN_LENGTH = 24
MIN_EXPONENT = 3

_WORD_PATTERN = re.compile(r"([^\x20\x09-\x0D]+)")
_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offset."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_repetitive_spans(
    word_ids: np.ndarray, offsets: np.ndarray, least_length: int, least_exponent: int
) -> np.ndarray:
    """Return candidate (start, end) word spans, each within one text, such that every run is contained in a span.

    Each word of a run falls in a window of ``least_length // least_exponent`` words that occurs in the run at least
    ``least_exponent`` times. Windows are compared by hash; a collision can only widen a span.
    """
    window_size = max(least_length // least_exponent, 1)
    text_indices = offsets_to_row_indices(offsets)
    num_windows = max(len(word_ids) - window_size + 1, 0)
    word_hashes = mix64(word_ids.astype(np.uint64) + GOLDEN_GAMMA)
    window_hashes = mix64(text_indices[:num_windows].astype(np.uint64))
    for position in range(window_size):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA
            + word_hashes[position : position + num_windows]
        )
    order = np.argsort(window_hashes)
    counts = np.diff(run_offsets(window_hashes[order]))
    frequent_starts = order[np.repeat(counts >= least_exponent, counts)]
    is_covered = _build_coverage_mask(
        frequent_starts, frequent_starts + window_size, len(word_ids)
    )
    bounds = run_offsets(is_covered, text_indices)
    return np.column_stack([bounds[:-1], bounds[1:]])[
        is_covered[bounds[:-1]] & (np.diff(bounds) >= least_length)
    ]


def _find_batch_runs(
    words: pa.Array, offsets: np.ndarray, least_length: int, least_exponent: int
) -> np.ndarray:
    """Return the starts (as indices into ``words``), lengths and periods of all runs in a batch of texts."""
    word_ids = words.dictionary_encode().indices.to_numpy()
    runs = [
        (span_start + start, length, period)
        for span_start, span_end in find_repetitive_spans(
            word_ids, offsets, least_length, least_exponent
        ).tolist()
        for start, length, period in find_runs(
            word_ids[span_start:span_end].tolist(), least_length, least_exponent
        )
    ]
    return np.array(runs, np.int64).reshape(-1, 3).T


def _validate_min_exponent(least_exponent: int) -> None:
    if least_exponent < 2:
        raise ValueError("A run holds its period at least twice.")


def _collapse_batches(
    least_length: int, least_exponent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, offsets = _split_words(batch["text"])
        starts, lengths, periods = _find_batch_runs(
            words, offsets, least_length, least_exponent
        )
        keep_mask = ~_build_coverage_mask(
            starts + periods, starts + lengths, len(words)
        )
        retained_words = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
        )
        text_run_offsets = np.searchsorted(starts, offsets)
        runs = pa.StructArray.from_arrays(
            [
                starts - offsets[offsets_to_row_indices(text_run_offsets)],
                lengths,
                periods,
            ],
            _RUN_FIELDS,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "runs": pa.ListArray.from_arrays(text_run_offsets, runs),
                "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
            }
        )


def collapse_runs(
    docs: DataFrame,
    least_length: int = MIN_RUN_LENGTH,
    least_exponent: int = MIN_EXPONENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find and collapse each text's runs of at least ``least_length`` words and ``least_exponent`` periods.

    Words are split on ASCII whitespace and compared exactly. A word is dropped if it falls after the first period of
    any run containing it; runs may overlap or nest. Each input row produces one output row, including duplicates and
    rows with null ids. A null or empty text has no words and collapses to ''. Texts are never truncated, and a text's
    longest repetitive span needs about 500 bytes of memory per word. Other columns are ignored. Empty input produces
    empty output.

    :returns: ``doc_id``, ``n_words``, ``runs`` of (zero-based start word, length, period) sorted by start then period,
        and ``collapsed``, the remaining words joined by single spaces.
    """
    _validate_min_exponent(least_exponent)
    collapse = partial(_collapse_batches, least_length, least_exponent)
    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        collapse, _SCHEMA
    )


def _remove_repeats_from_texts(
    least_length: int, least_exponent: int, texts: pa.Array
) -> pa.Array:
    """Remove repeats from each text. Return null for texts without runs to avoid sending them back to the JVM."""
    words, offsets = _split_words(texts)
    starts, lengths, periods = _find_batch_runs(
        words, offsets, least_length, least_exponent
    )
    drop_mask = _build_coverage_mask(starts + periods, starts + lengths, len(words))
    cleaned_texts = [None] * len(texts)
    for row in np.unique(offsets_to_row_indices(offsets)[starts]).tolist():
        *tokens, trailing_whitespace = _WORD_PATTERN.split(texts[row].as_py())
        retained_indices = np.flatnonzero(
            ~drop_mask[offsets[row] : offsets[row + 1]]
        ).tolist()
        cleaned_texts[row] = (
            "".join(tokens[2 * i] + tokens[2 * i + 1] for i in retained_indices)
            + trailing_whitespace
        )
    return pa.array(cleaned_texts, pa.string())


def remove_repeats(
    docs: DataFrame,
    least_length: int = MIN_RUN_LENGTH,
    least_exponent: int = MIN_EXPONENT,
    text_column: str = "text",
) -> DataFrame:
    """Remove the words that ``collapse_runs`` would drop, preserving all rows, columns and remaining whitespace.

    Each word is removed with its preceding whitespace. Texts without runs, including null and empty texts, are
    unchanged. Texts are never truncated, duplicate rows are kept, and empty input produces empty output.
    """
    _validate_min_exponent(least_exponent)
    text = F.col(identifier(text_column))
    cleaned_text = apply_text_kernel(
        text,
        "string",
        partial(_remove_repeats_from_texts, least_length, least_exponent),
    )
    return docs.withColumn(text_column, F.coalesce(cleaned_text, text))
