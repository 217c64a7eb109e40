"""Two-stage language identification: predict the family, then classify one-vs-one within that family.

Related languages share most of their character n-grams. A classifier that only has to separate two of them can
concentrate its weights on the few n-grams that differ.
"""

import itertools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.functions.columns import identifier
from loadcrest.llm.arrays import concat_offsets, run_offsets
from loadcrest.llm.linear import SparseRows, fit_linear, sigmoid, squared_hinge
from loadcrest.llm.sampling import balanced_sample, join_sample_texts
from loadcrest.llm.tasks import (
    select_id_and_text,
    cache_per_worker,
    apply_text_kernel,
    slice_text_batches,
    with_struct_fields,
)
from loadcrest.llm.words import encode_characters
from loadcrest.runtime.shared import checkpoint

UNDETERMINED = "und"
SAMPLE_ROWS = 4000
MIN_ROWS_PER_LANGUAGE = 20
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SVM_COST = 5.0
# Maps a margin of 1, the SVM training target, to 98% confidence.
_SCORE_SCALE = 4.0


def _extract_char_ngram_features(texts: pa.Array) -> SparseRows:
    """Return each text's hashed character 1- to 3-grams, weighted by the square root of their relative frequency."""
    codes, char_types, offsets = encode_characters(texts.to_pylist())
    codes = codes.astype(np.uint32) * (char_types != 0)
    positions = np.flatnonzero(char_types)
    unigrams = codes[positions] * _HASH_MULTIPLIER
    bigrams = (unigrams + codes[positions - 1]) * _HASH_MULTIPLIER
    trigrams = (bigrams + codes[positions + 1]) * _HASH_MULTIPLIER
    row_keys = np.arange(len(offsets), dtype=np.uint32) << _FEATURE_BITS
    char_row_keys = np.repeat(
        row_keys[:-1], np.diff(np.searchsorted(positions, offsets))
    )
    feature_keys = np.sort(
        np.stack([unigrams, bigrams, trigrams]) >> (32 - _FEATURE_BITS) | char_row_keys,
        axis=None,
    )

    runs = run_offsets(feature_keys)
    row_offsets = np.searchsorted(feature_keys[runs[:-1]], row_keys)
    frequencies = np.diff(runs) / np.repeat(
        np.diff(runs[row_offsets]), np.diff(row_offsets)
    )
    columns = feature_keys[runs[:-1]] % (1 << _FEATURE_BITS)
    return SparseRows(
        row_offsets, columns.astype(np.int64), np.sqrt(frequencies, dtype=np.float32)
    )


def _extract_distinct_letters(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct letters in both lowercase and uppercase."""
    distinct_chars = ("".join(sorted(set(text))) for text in texts.to_pylist())
    letters = [
        list(filter(str.isalpha, {*chars, *chars.lower(), *chars.upper()}))
        for chars in distinct_chars
    ]
    return pa.array(letters, pa.list_(pa.string()))


class LanguageModel(NamedTuple):
    """A trained language classifier: its languages by family, SVM weights and the letters seen in training.

    In ``machines``, key ``(family,)`` is a one-vs-rest family classifier and ``(first, second)`` is a one-vs-one
    classifier for two languages of the same family.
    """

    families: dict[str, list[str]]
    machines: dict[tuple[str, ...], np.ndarray]
    alphabet: str

    def _familiar_share(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's letters found in ``alphabet``. SVM margins do not reflect the rest."""
        unseen_counts = pc.count_substring_regex(
            texts, rf"[^\PL{self.alphabet}]"
        ).to_numpy()
        coverage = np.ones(len(texts))
        indices = np.flatnonzero(unseen_counts)
        if len(indices):
            coverage[indices] -= (
                unseen_counts[indices]
                / pc.count_substring_regex(texts.take(indices), r"\pL").to_numpy()
            )
        return coverage

    def _family(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted family, as an index into ``families``, and its confidence."""
        if len(self.families) == 1:
            return np.zeros(len(rows.offsets) - 1, int), np.ones(len(rows.offsets) - 1)
        margins = np.array(
            [rows.scores(self.machines[family,]) for family in self.families]
        )
        runner_up, best = np.sort(margins, axis=0)[-2:]
        return margins.argmax(axis=0), sigmoid(_SCORE_SCALE * (best - runner_up) / 2)

    def _language(
        self, rows: SparseRows, languages: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language by one-vs-one voting and its minimum pairwise confidence, which breaks ties."""
        votes = np.zeros((len(languages), len(rows.offsets) - 1))
        min_confidence = np.ones_like(votes)
        for first, second in itertools.combinations(range(len(languages)), 2):
            first_prob = sigmoid(
                _SCORE_SCALE
                * rows.scores(self.machines[languages[first], languages[second]])
            )
            for language_idx, prob in ((first, first_prob), (second, 1 - first_prob)):
                votes[language_idx] += prob >= 0.5
                min_confidence[language_idx] = np.minimum(
                    min_confidence[language_idx], prob
                )
        winners = (votes + min_confidence / 2).argmax(axis=0)
        return (
            np.array(languages, object)[winners],
            min_confidence[winners, np.arange(len(winners))],
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        language = np.full(len(texts), UNDETERMINED, object)
        family = np.full(len(texts), None)
        score, coverage = np.zeros((2, len(texts)))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.families:
            valid_texts = texts.take(valid_idx)
            features, coverage[valid_idx] = _extract_char_ngram_features(
                valid_texts
            ), self._familiar_share(valid_texts)
            family_preds, family_scores = self._family(features)
            for family_idx, (name, languages) in enumerate(self.families.items()):
                members = np.flatnonzero(family_preds == family_idx)
                language[valid_idx[members]], language_scores = self._language(
                    features.take(members), languages
                )
                family[valid_idx[members]], score[valid_idx[members]] = (
                    name,
                    family_scores[members] * language_scores,
                )
        columns = [
            pa.array(language, pa.string()),
            pa.array(score),
            pa.array(family, pa.string()),
            pa.array(coverage),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "family", "familiar_share"]
        )

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred``, ``score``, ``family`` and ``familiar_share`` for the full text."""
        get_model = cache_per_worker(spark, LanguageModel, *self)
        schema = "lang_pred string, score double, family string, familiar_share double"
        return apply_text_kernel(
            text, schema, lambda texts: get_model()._predict(texts)
        )


def _fit_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    chunks = [
        _extract_char_ngram_features(batch["text"])
        for batch in slice_text_batches(examples.to_batches())
    ]
    offsets, columns, values = zip(*chunks)
    is_positive = examples["is_positive"].to_numpy()
    # Balance the class weights so both classes contribute equally, regardless of their size.
    costs = (
        _SVM_COST
        * len(examples)
        / (2 * np.where(is_positive, is_positive.sum(), (~is_positive).sum()))
    )
    features = SparseRows(
        concat_offsets(offsets), np.concatenate(columns), np.concatenate(values)
    )
    weights = fit_linear(
        features, 1 << _FEATURE_BITS, is_positive, costs, squared_hinge, tolerance=1e-3
    )
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )


def train_language_model(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    min_rows: int = MIN_ROWS_PER_LANGUAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train all SVMs in parallel, one per task, on a language-balanced sample of at most ``sample_rows`` texts.

    Allow a few hundred rows per language. Rows with a null id or language and texts without letters are ignored, and
    duplicate rows count once. If no rows remain, the model has no languages. Any number of spurious codes is tolerated:
    a language with fewer than ``min_rows`` rows is skipped if another has ``min_rows`` times as many.
    """
    language = F.col(identifier(language_column)).cast("string")
    labelled = select_id_and_text(docs, id_column, text_column, label=language)
    sample = join_sample_texts(
        balanced_sample(labelled, sample_rows, min_rows), labelled, ["doc_id", "label"]
    )
    sample = checkpoint(sample.filter(F.col("text").rlike(r"\p{L}")))

    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes = sorted(code for (code,) in sample.select("label").distinct().collect())
    by_family: dict[str, list[str]] = {}
    for code in codes:
        by_family.setdefault(family_by_code.get(code, code), []).append(code)
    # Map each classifier to its training languages and whether each is in the positive class.
    targets = {
        (family,): {code: code in langs for code in codes}
        for family, langs in by_family.items()
        if langs != codes
    }
    for langs in by_family.values():
        targets |= {
            (first, second): {first: True, second: False}
            for first, second in itertools.combinations(langs, 2)
        }

    assignments = [
        (svm_id, *target)
        for svm_id, labels in enumerate(targets.values())
        for target in labels.items()
    ]
    assignments = docs.sparkSession.createDataFrame(
        assignments, "machine int, label string, is_positive boolean"
    )
    examples = sample.join(F.broadcast(assignments), "label").repartitionById(
        max(len(targets), 1), "machine"
    )
    weights_by_id = dict(
        examples.groupBy("machine")
        .applyInArrow(_fit_svm, "machine int, weights binary")
        .collect()
    )
    classifiers = {
        key: np.frombuffer(weights_by_id[svm_id], np.float32)
        for svm_id, key in enumerate(targets)
    }
    # Safe to collect: the number of distinct letters is bounded by Unicode.
    letters = sample.select(
        F.explode(
            apply_text_kernel(F.col("text"), "array<string>", _extract_distinct_letters)
        )
    ).distinct()
    return LanguageModel(
        by_family,
        classifiers,
        "".join(sorted(letter for (letter,) in letters.collect())),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``family`` and ``familiar_share`` columns without a shuffle.

    The score only compares the trained languages. To detect other languages, use ``familiar_share``: the fraction of
    a text's letters seen in training, which is 0 for an unseen script and for 'und'.

    Null texts and texts without letters get 'und', score 0 and a null family, as do all texts if the model has no
    languages. Texts are never truncated. Ties go to the first language by code. Duplicate rows are preserved, empty
    input gives empty output, and existing columns with these four names are overwritten.
    """
    return with_struct_fields(
        docs, model.prediction(docs.sparkSession, F.col(identifier(text_column)))
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    least_score: float = 0.0,
    least_familiar_share: float = 0.0,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: all trained ones) and that meet both thresholds.

    Rows are returned unchanged. Null texts and texts without letters are always dropped, as are all texts if the
    model has no languages.
    """
    allowed = [
        code
        for codes in model.families.values()
        for code in codes
        if languages is None or code in languages
    ]
    prediction = model.prediction(docs.sparkSession, F.col(identifier(text_column)))
    meets_thresholds = (prediction["score"] >= least_score) & (
        prediction["familiar_share"] >= least_familiar_share
    )
    return docs.filter(prediction["lang_pred"].isin(allowed) & meets_thresholds)
