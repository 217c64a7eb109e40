"""Tests for the winnowing guarantee, banded versus full alignment, and license scanning on synthetic notices."""

import random
import re

import numpy as np
import pytest

from loadcrest.llm.license_templates import TEMPLATES, Template
from loadcrest.llm.licenses import align, scan_licenses, winnow
from loadcrest.llm.queries import license_notices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows


def full_alignment_score(template: list[int], words: list[int]) -> int:
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            diagonal_score = scores[i, j] + (2 if word == template_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def test_winnow_selects_minimum_hash_in_every_window():
    hashes = np.random.default_rng(1).integers(0, 50, 300)
    positions = winnow(hashes, 4)
    assert len(positions) < 150
    for start in range(297):
        window_positions = positions[(positions >= start) & (positions < start + 4)]
        assert hashes[window_positions].min() == hashes[start : start + 4].min()


def test_wide_band_finds_optimal_local_alignment():
    rng = random.Random(2)
    for _ in range(200):
        template, words = (
            rng.choices(range(4), k=rng.randint(1, 15)) for _ in range(2)
        )
        assert align(template, words, 0, 30).score == full_alignment_score(
            template, words
        )


def test_alignment_does_not_span_gap_wider_than_band():
    template = [1, 2, 3, 4, 5, 6, 7]
    words = [1, 2, 3, 4, 0, 0, 0, 5, 6, 7]
    assert align(template, words, 0, 3) == (11, 7, 0, 10)
    assert align(template, words, 0, 2) == (8, 4, 0, 4)


def test_each_template_matches_only_its_own_license(spark):
    matches_df = scan_licenses(
        documents(
            spark,
            [f"Intro here.\n{template.text}\nMore follows." for template in TEMPLATES],
        )
    )
    assert_rows(
        matches_df.select("doc_id", "license", "coverage"),
        [(n, t.license, 1.0) for n, t in enumerate(TEMPLATES)],
    )


def test_edits_reduce_coverage_and_spans_use_character_offsets(spark):
    words = generate_words(3, 50)
    edited = " ".join(
        [
            *words[:10],
            "changed",
            *words[11:20],
            "two",
            "more",
            *words[20:35],
            *words[38:],
        ]
    ).upper()
    texts = [f"🙂é {edited}. End", " ".join(words[:30]), " ".join(reversed(words))]
    assert_rows(
        scan_licenses(documents(spark, texts), [Template("Own", " ".join(words))]),
        [
            (0, "Own", 46 / 50, 3, 3 + len(edited), edited),
            (1, *[None] * 5),
            (2, *[None] * 5),
        ],
    )


def test_restrictions_in_license_names_are_not_ignored(spark):
    notices = {
        "Licensed under Creative Commons Attribution-NoDerivs 3.0": "CC-BY-ND-3.0",
        "This work is licensed under a Creative Commons Attribution Non-Commercial 4.0 License": "CC-BY-NC-4.0",
        "Creative Commons Attribution-Share Alike 3.0": "CC-BY-SA-3.0",
        "Released under Creative Commons Attribution-NonCommercial-NoDerivs 3.0": "CC-BY-NC-ND-3.0",
        "Licensed under the GNU Library General Public License, version 2": "LGPL-2.0",
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n": "CC0-1.0",
        "  GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n": "LGPL-3.0",
        # These two restrictions are fictitious, so they match no template.
        "Licensed under Creative Commons Attribution-NoTraining 4.0": None,
        "SPDX-License-Identifier: BSD-3-Clause-No-Training": None,
    }
    assert_rows(
        scan_licenses(documents(spark, notices)).select("doc_id", "license"),
        enumerate(notices.values()),
    )


def test_scan_of_edited_notices_matches_exhaustive_alignment(spark):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    rng, texts, expected = random.Random(5), [], []
    for doc_id, template in enumerate(
        t for t in TEMPLATES if len(tokenize(t.text)) > 25
    ):
        words, name_words = tokenize(template.text), tokenize(" ".join(template.names))
        replace_index, insert_index = rng.sample(
            [
                n
                for n, word in enumerate(words[:-3])
                if n > 2 and word not in name_words
            ],
            2,
        )
        words[replace_index], words[insert_index] = (
            "changed",
            f"{words[insert_index]} inserted",
        )
        texts.append(
            text := " ".join(
                [*generate_words(doc_id, 9), *words, *generate_words(-doc_id, 9)]
            )
        )
        candidates = [
            t
            for t in TEMPLATES
            if all(f" {' '.join(tokenize(name))} " in text for name in t.names)
        ]
        best_match = max(
            candidates,
            key=lambda t: (
                full_alignment_score(tokenize(t.text), text.split()),
                -len(t.text),
            ),
        )
        expected.append(
            (doc_id, best_match.license, (len(words) - 1) / (len(words) + 1))
        )
    assert_rows(
        scan_licenses(documents(spark, texts)).select("doc_id", "license", "coverage"),
        expected,
    )


def test_detects_adjacent_notices_and_ignores_unknown_licenses(spark):
    texts = [
        "All rights reserved. " * 3 + "// released under\n// the MIT license",
        "Released under the Foo License.",
    ]
    assert_rows(
        scan_licenses(documents(spark, texts)).select("doc_id", "license", "start"),
        [
            *((0, "All-Rights-Reserved", start) for start in (0, 21, 42)),
            (0, "MIT", 66),
            (1, None, None),
        ],
    )


def test_sample_notices_match_regex_search(spark, sample_data, sample_texts):
    patterns = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": r"Licensed under the Apache License, Version 2\.0",
        "CC-BY-NC-4.0": r"Licensed under CC BY-NC 4\.0",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
    }
    expected = []
    for doc_id, text in sample_texts.items():
        matches = [
            (doc_id, name, 1.0, *m.span(), m[0])
            for name, p in patterns.items()
            for m in re.finditer(p, text)
        ]
        expected += matches or [(doc_id, *[None] * 5)]
    assert {row[1] for row in expected} == {None, *patterns}
    assert_rows(license_notices(spark, sample_data), expected)


def test_scan_handles_edge_cases(spark):
    long_text = EDGE_CASE_TEXTS[-1] + "All rights reserved"
    docs = make_dataframe(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)],
        "doc_id long, text string",
    )
    assert_rows(
        scan_licenses(with_clashing_columns(docs)).select("doc_id", "end"),
        [
            *((n, None) for n in range(len(EDGE_CASE_TEXTS))),
            (None, len(long_text)),
            (None, len(long_text)),
        ],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(docs, [Template("Short", "two words")])


def test_scan_tolerates_invalid_utf8(spark):
    # Synthetic input whose first byte is deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT 1 AS doc_id, concat(cast(X'FF' AS string), ' All rights reserved') AS text"
    )
    assert_rows(scan_licenses(docs).select("start", "end"), [(2, 21)])
