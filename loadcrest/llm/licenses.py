"""Licence notice detection: find candidate templates by winnowing, then verify each with a banded alignment."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from loadcrest.llm.arrays import HashIndex
from loadcrest.llm.license_templates import TEMPLATES, Template
from loadcrest.llm.tasks import select_id_and_text, cache_per_worker, slice_text_batches
from loadcrest.llm.words import Words

# A template is always a candidate if it shares NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1 consecutive words with the text.
NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 3
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Detects that a matched name is only the prefix of a longer one, such as BSD-3-Clause-No-Nuclear-License.
_NAME_CONTINUATION_PATTERN = re.compile(r"-\w")
_MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "license": pa.string(), "coverage": pa.float64()}
    | {"start": pa.int64(), "end": pa.int64(), "notice": pa.string()}
)


class Alignment(NamedTuple):
    """An alignment of text words ``start`` to ``stop`` (exclusive), of which ``matched`` match the template."""

    score: int
    matched: int
    start: int
    stop: int

    def coverage(self, template_length: int) -> float:
        """Return the matched fraction of the template, or of the aligned span if insertions make it longer."""
        return self.matched / max(template_length, self.stop - self.start)


def winnow(hashes: np.ndarray, window_size: int = WINNOW_WINDOW_SIZE) -> np.ndarray:
    """Return fingerprint positions: the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: Sequence[int], words: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment with template word i within ``band`` positions of text word ``diagonal`` + i."""
    best = empty = Alignment(0, 0, 0, 0)
    prev_row: dict[int, Alignment] = {}
    for centre, template_word in enumerate(template, diagonal):
        row: dict[int, Alignment] = {}
        for pos in range(max(centre - band, 0), min(centre + band + 1, len(words))):
            diag_cell = prev_row.get(pos - 1, empty)
            gap_cell = max(prev_row.get(pos, empty), row.get(pos - 1, empty))
            if words[pos] == template_word:
                start = diag_cell.start if diag_cell.score else pos
                row[pos] = Alignment(
                    diag_cell.score + _MATCH, diag_cell.matched + 1, start, pos + 1
                )
                best = max(best, row[pos])
            elif (score := max(diag_cell.score + _MISMATCH, gap_cell.score + _GAP)) > 0:
                row[pos] = Alignment(
                    score,
                    *(diag_cell if score == diag_cell.score + _MISMATCH else gap_cell)[
                        1:
                    ],
                )
        prev_row = row
    return best


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[pos : pos + len(phrase)] == phrase
        for pos, word in enumerate(words)
        if word == phrase[0]
    )


class _LicenseScanner:
    """Matches texts against tokenised templates, using an inverted index from fingerprint to (template, position)."""

    def __init__(self, templates: Sequence[tuple], min_coverage: float, band: int):
        self._templates = [Template(*template) for template in templates]
        self._least_coverage = min_coverage
        self._band = band
        self._names = [
            [Words([name]).hashes.tolist() for name in template.names]
            for template in self._templates
        ]
        self._words: list[list[int]] = []
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for template_idx, template in enumerate(self._templates):
            words = Words([template.text])
            self._words.append(words.hashes.tolist())
            ngrams, _ = words.shingles(NGRAM_SIZE)
            for pos in winnow(ngrams).tolist():
                self._postings.setdefault(int(ngrams[pos]), []).append(
                    (template_idx, pos)
                )
        self._index = HashIndex(np.array(list(self._postings), np.uint64))

    def _confirmed(
        self, words: np.ndarray, template_idx: int, diagonal: int
    ) -> Alignment | None:
        template = self._words[template_idx]
        names = self._names[template_idx]
        # Cap the band at half the template length so it cannot reach an adjacent copy of the same notice.
        band = min(self._band, len(template) // 2)
        offset = max(diagonal - band, 0)
        window = words[offset : diagonal + len(template) + band].tolist()
        vocab = set(window)
        min_matches = self._least_coverage * len(template)
        if sum(word in vocab for word in template) < min_matches or not all(
            _contains_phrase(window, name) for name in names
        ):
            return None
        alignment = align(template, window, diagonal - offset, band)
        has_all_names = all(
            _contains_phrase(window[alignment.start : alignment.stop], name)
            for name in names
        )
        if (
            not has_all_names
            or alignment.coverage(len(template)) < self._least_coverage
        ):
            return None
        return alignment._replace(
            start=offset + alignment.start, stop=offset + alignment.stop
        )

    def _notices(
        self, words: np.ndarray, candidates: set[tuple[int, int]]
    ) -> Iterator[tuple[int, Alignment]]:
        """Yield one text's verified matches, keeping the highest-scoring alignment where they overlap."""
        alignments = (
            (idx, self._confirmed(words, idx, diagonal))
            for idx, diagonal in sorted(candidates)
        )
        verified = [(idx, alignment) for idx, alignment in alignments if alignment]
        is_covered = np.zeros(len(words), bool)
        for idx, alignment in sorted(
            verified, key=lambda item: (-item[1].score, len(self._words[item[0]]))
        ):
            if not is_covered[alignment.start : alignment.stop].any():
                is_covered[alignment.start : alignment.stop] = True
                yield idx, alignment

    def scan(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return the licence matches for a batch of ``doc_id`` and ``text`` rows."""
        texts = rows["text"].to_pylist()
        words = Words(texts)
        ngrams, ngram_offsets = words.shingles(NGRAM_SIZE)
        hits, _ = self._index.find(ngrams)
        hit_rows = np.searchsorted(ngram_offsets, hits, "right") - 1
        candidates: list[set] = [set() for _ in texts]
        for row, pos, ngram in zip(
            hit_rows.tolist(),
            (hits - ngram_offsets[hit_rows]).tolist(),
            ngrams[hits].tolist(),
        ):
            candidates[row].update(
                (template_idx, pos - offset)
                for template_idx, offset in self._postings[ngram]
            )

        results = []
        for row, doc_id in enumerate(rows["doc_id"].to_pylist()):
            doc_slice = slice(words.offsets[row], words.offsets[row + 1])
            notices = []
            for template_idx, alignment in self._notices(
                words.hashes[doc_slice], candidates[row]
            ):
                start = (
                    words.starts[doc_slice][alignment.start] - words.text_starts[row]
                )
                end = words.ends[doc_slice][alignment.stop - 1] - words.text_starts[row]
                code = self._templates[template_idx].license
                coverage = alignment.coverage(len(self._words[template_idx]))
                if not (
                    self._names[template_idx]
                    and _NAME_CONTINUATION_PATTERN.match(texts[row], end)
                ):
                    notices.append(
                        (doc_id, code, coverage, start, end, texts[row][start:end])
                    )
            results += notices or [(doc_id, None, None, None, None, None)]
        return pa.record_batch(
            [list(column) for column in zip(*results)], _MATCH_SCHEMA
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    band: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find all licence notices in each text in one pass, without a shuffle. Case, punctuation and layout are ignored.

    A document with no notice, such as a null or empty text, produces one row with its id and nulls elsewhere. Texts
    are never truncated. Among overlapping matches the highest-scoring one is kept; ties go to the shorter, then the
    earlier template. Rows with a null or duplicate id are scanned as usual. Empty input gives empty output. Other
    columns are ignored.

    :param min_coverage: minimum fraction of words that must match in order, in both the template and the notice.
        Licence names must match word for word.
    :param band: maximum offset, in words, that insertions and deletions may cause between a notice and its template.
    :returns: ``doc_id``, ``license``, ``coverage``, and the ``notice`` with its 0-based character offsets,
        ``start`` (inclusive) and ``end`` (exclusive).
    """
    if any(len(Words([template.text]).hashes) < NGRAM_SIZE for template in templates):
        raise ValueError(f"A template needs at least {NGRAM_SIZE} words.")
    get_scanner = cache_per_worker(
        docs.sparkSession,
        _LicenseScanner,
        list(map(tuple, templates)),
        min_coverage,
        band,
    )
    texts = select_id_and_text(docs, id_column, text_column)
    return texts.mapInArrow(
        lambda batches: map(get_scanner().scan, slice_text_batches(batches)),
        from_arrow_schema(_MATCH_SCHEMA),
    )
