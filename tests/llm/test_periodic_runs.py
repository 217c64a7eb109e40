"""Tests for periodic run detection against a brute-force search over all periods."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcrest.llm.periodic_runs import collapse_runs, find_repetitive_spans
from loadcrest.llm.queries import collapsed_documents
from loadcrest.llm.suffix_automaton import find_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_words,
    with_clashing_columns,
)
from tests.support import read_rows

PERIODIC_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=10), st.integers(1, 7)),
    max_size=6,
).map(lambda parts: [word for unit, repeats in parts for word in unit * repeats])


def brute_force_runs(
    words: list, min_length: int = 24, min_exponent: int = 3
) -> list[tuple]:
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(ids) // min_exponent + 1):
        bounds = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        lengths = bounds[:, 1] - bounds[:, 0] + period
        for start, end in bounds[
            lengths >= max(min_length, min_exponent * period)
        ].tolist():
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force(text: str | None, *limits: int) -> tuple[int, list[tuple], str]:
    words = [word.decode() for word in (text or "").encode().split()]
    runs = brute_force_runs(words, *limits)
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(
            word for index, word in enumerate(words) if index not in dropped_indices
        ),
    )


def results(rows) -> dict[int, tuple]:
    return {
        row.doc_id: (row.n_words, list(map(tuple, row.runs)), row.collapsed)
        for row in rows.collect()
    }


@settings(max_examples=400, deadline=None)
@given(
    PERIODIC_SEQUENCES | st.lists(st.integers(0, 1), max_size=80),
    st.integers(1, 30),
    st.integers(2, 4),
)
def test_automaton_finds_all_runs_and_prefilter_spans_cover_them(
    words, min_length, min_exponent
):
    expected = brute_force_runs(words, min_length, min_exponent)
    assert find_runs(words, min_length, min_exponent) == expected
    spans = find_repetitive_spans(
        np.array(words, int), np.array([0, len(words)]), min_length, min_exponent
    )
    assert all(
        any(
            span_start <= start and start + n <= span_end
            for span_start, span_end in spans
        )
        for start, n, _ in expected
    )


def test_finds_all_runs_in_fibonacci_word():
    previous, words = [0], [0, 1]
    while len(words) < 4000:
        previous, words = words, words + previous
    assert find_runs(words, 2, 2) == brute_force_runs(words, 2, 2)


def test_handles_thresholds_nested_runs_and_document_boundaries(spark):
    unit = " ".join(generate_words(1, 9)) + " "
    texts = [
        "a " * 23,
        "a " * 24,
        "a",
        unit * 3,
        (unit * 3).rsplit(" ", 2)[0],
        ("x " * 24 + "y\n") * 3 + "end",
    ]
    actual = results(collapse_runs(documents(spark, texts).coalesce(1)))
    assert [actual[n][1] for n in range(5)] == [[], [(0, 24, 1)], [], [(0, 27, 9)], []]
    assert actual[5][1:] == (
        [(0, 24, 1), (0, 75, 25), (25, 24, 1), (50, 24, 1)],
        "x y end",
    )


@pytest.mark.parametrize("limits", [(24, 3), (4, 2)])
def test_edge_case_and_random_texts_match_brute_force(spark, limits):
    rng = random.Random(4)
    units = (
        " ".join(rng.choices("abc", k=rng.randint(1, 12))) + "\t" for _ in range(600)
    )
    repeated_units = [unit * rng.randint(1, 9) for unit in units]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(repeated_units[n : n + 4]) for n in range(0, 600, 4)),
    ]
    actual = results(
        collapse_runs(with_clashing_columns(documents(spark, texts)), *limits)
    )
    assert actual == {n: brute_force(text, *limits) for n, text in enumerate(texts)}


def test_sample_documents_match_brute_force(spark, small_data):
    expected = {
        row["doc_id"]: brute_force(row["text"])
        for row in read_rows(small_data, "documents")
    }
    assert results(collapsed_documents(spark, small_data)) == expected and any(
        runs for _, runs, _ in expected.values()
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = make_dataframe(
        spark, [(None, "a " * 30), (1, None), (1, None)], "key long, body string"
    )
    collapsed_df = collapse_runs(docs, id_column="key", text_column="body").select(
        "doc_id", "collapsed"
    )
    assert sorted(map(tuple, collapsed_df.collect()), key=str) == [
        (1, ""),
        (1, ""),
        (None, "a"),
    ]
    assert collapse_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="twice"):
        collapse_runs(docs, least_exponent=1)
