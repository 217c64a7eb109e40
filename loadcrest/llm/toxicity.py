"""Toxicity scoring with a classifier chain: one logistic model per category, with earlier probabilities as features.

Training on in-sample predictions from earlier classifiers would leak labels and overweight those predictions. Each
classifier is therefore also fitted once per fold, and later classifiers train on its out-of-fold predictions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.functions.columns import identifier
from loadcrest.llm.arrays import (
    HashIndex,
    concat_offsets,
    from_list_array,
    offsets_to_row_indices,
    run_offsets,
    to_list_array,
)
from loadcrest.llm.linear import SparseRows, fit_linear, logistic, sigmoid
from loadcrest.llm.sampling import balanced_sample, join_sample_texts
from loadcrest.llm.tasks import (
    select_id_and_text,
    cache_per_worker,
    apply_text_kernel,
    slice_text_batches,
    with_struct_fields,
)
from loadcrest.llm.words import Words
from loadcrest.runtime.shared import checkpoint

SAMPLE_ROWS = 4500

_STEM_LENGTHS = (4, 5, 6, 7)
_PUNCTUATION_LENGTH = 3
# A feature that occurs more than once, and at least this often per character, also emits a repetition feature.
_INSISTENCE = 1 / 1000
# A feature ("cue") is the upper bits of a hash. The lowest of these bits flags a repetition feature.
_FEATURE_BITS = 48
_UNLABELLED = -1
# Feature selection thresholds: the minimum lift in the category, and the minimum G statistic for significance.
_MIN_LIFT = 5.0
_MIN_EVIDENCE = 15.0
# Scale earlier probabilities to match a strong feature, so that regularization treats both alike.
_PROBABILITY_STRENGTH = 4.0
_CLASSIFIER_SCHEMA = (
    "left_out int, cues array<long>, strengths array<double>, weights array<double>"
)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed features as a ragged array: words, stems and trailing punctuation.

    Features record presence rather than frequency, so that a long harmless text does not dilute an insult within it.
    """
    words = Words(texts.to_pylist())
    text_indices = offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts
    hashes, rows = [~words.hashes], [text_indices]
    for length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= length)
        hashes.append(
            words.stretches(
                words.starts[long_enough], words.starts[long_enough] + length
            )
        )
        rows.append(text_indices[long_enough])
    gap_ends = np.minimum(
        np.append(words.starts, words.text_starts[-1])[1:],
        words.text_starts[text_indices + 1],
    )
    punctuated = np.flatnonzero(gap_ends - words.ends > 1)
    gap_starts = words.ends[punctuated]
    hashes.append(
        words.stretches(
            gap_starts,
            np.minimum(gap_ends[punctuated], gap_starts + _PUNCTUATION_LENGTH),
        )
    )
    rows.append(text_indices[punctuated])

    # Pack the row index into the high bits, so that one sort is enough to group features by text and count them.
    keys = np.sort(
        np.concatenate(rows) << _FEATURE_BITS
        | (np.concatenate(hashes) >> 65 - _FEATURE_BITS << 1).view(np.int64)
    )
    runs = run_offsets(keys)
    keys, counts = keys[runs[:-1]], np.diff(runs)
    repeated = np.flatnonzero(
        (counts > 1)
        & (counts >= _INSISTENCE * np.diff(words.text_starts)[keys >> _FEATURE_BITS])
    )
    keys = np.insert(keys, repeated + 1, keys[repeated] | 1)
    return keys.view(np.uint64) << 64 - _FEATURE_BITS, np.searchsorted(
        keys, np.arange(len(texts) + 1) << _FEATURE_BITS
    )


class _CategoryClassifier:
    """One category's model: sorted feature hashes (``cues``), their log lifts (``strengths``) and fitted weights."""

    def __init__(
        self, cues: np.ndarray, strengths: np.ndarray, weights: np.ndarray | None = None
    ):
        self._index = HashIndex(cues)
        self._strengths = strengths
        self._weights = weights

    def inputs(
        self, cues: np.ndarray, offsets: np.ndarray, prev_probs: np.ndarray
    ) -> SparseRows:
        """Build a sparse row per text: its column of ``prev_probs``, then the log lifts of its matching features."""
        positions, entries = self._index.find(cues)
        match_offsets = np.searchsorted(positions, offsets)
        starts = np.repeat(match_offsets[:-1], len(prev_probs))
        columns = np.insert(
            entries + len(prev_probs),
            starts,
            np.tile(np.arange(len(prev_probs)), len(offsets) - 1),
        )
        values = np.insert(
            self._strengths[entries],
            starts,
            _PROBABILITY_STRENGTH * prev_probs.T.ravel(),
        )
        return SparseRows(
            match_offsets + len(prev_probs) * np.arange(len(offsets)), columns, values
        )

    def probabilities(
        self, cues: np.ndarray, offsets: np.ndarray, prev_probs: np.ndarray
    ) -> np.ndarray:
        """Predict the probability that each text belongs to the category."""
        return sigmoid(self.inputs(cues, offsets, prev_probs).scores(self._weights))


def _select_predictive_features(
    cues: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are significantly more frequent in class 1 than in class 0, and their log lifts."""
    feature_targets = np.repeat(targets.astype(np.int8), np.diff(offsets))
    candidates, pos_counts = np.unique(cues[feature_targets == 1], return_counts=True)
    neg_features = np.sort(cues[feature_targets == 0])
    neg_counts = np.searchsorted(neg_features, candidates, "right") - np.searchsorted(
        neg_features, candidates
    )
    num_pos = np.sum(targets == 1)
    num_neg = np.sum(targets == 0)

    def log_likelihood(hits: np.ndarray, trials: int) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / max(trials, 1))
            for count in (hits, trials - hits)
        )

    alt_log_likelihood = log_likelihood(pos_counts, num_pos) + log_likelihood(
        neg_counts, num_neg
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(pos_counts + neg_counts, num_pos + num_neg)
    )
    lift = (pos_counts + 0.5) / (num_pos + 1) / ((neg_counts + 0.5) / (num_neg + 1))
    selected = np.flatnonzero((lift >= _MIN_LIFT) & (g_statistic >= _MIN_EVIDENCE))
    return candidates[selected], np.log(lift[selected])


def _fit_chain_classifier(
    prev_models: list[dict[int, tuple]], examples: pa.Table
) -> pa.Table:
    """Fit the next classifier with fold ``left_out`` held out, given the per-fold models of all earlier categories."""
    examples = examples.sort_by("doc_id")
    features, offsets = zip(
        *(
            _extract_features(rows["text"])
            for rows in slice_text_batches(examples.to_batches())
        )
    )
    features = np.concatenate(features)
    offsets = concat_offsets(offsets)
    folds = examples["fold"].to_numpy()
    prev_probs = np.zeros((len(prev_models), len(examples)))
    for step, models_by_fold in enumerate(prev_models):
        for fold in np.unique(folds):
            probs = _CategoryClassifier(*models_by_fold[fold]).probabilities(
                features, offsets, prev_probs[:step]
            )
            prev_probs[step, folds == fold] = probs[folds == fold]

    labels = from_list_array(examples["label"])[0].reshape(len(examples), -1)
    targets = np.where(
        folds == examples["left_out"][0].as_py(),
        _UNLABELLED,
        labels[:, len(prev_probs)],
    )
    selected, strengths = _select_predictive_features(features, offsets, targets)
    train_idx = np.flatnonzero(targets != _UNLABELLED)
    sample_weights = examples["weight"].to_numpy()
    inputs = (
        _CategoryClassifier(selected, strengths)
        .inputs(features, offsets, prev_probs)
        .take(train_idx)
    )
    costs = sample_weights[train_idx] / sample_weights.min()
    weights = fit_linear(
        inputs,
        len(prev_probs) + len(selected),
        targets[train_idx] == 1,
        costs,
        logistic,
        tolerance=1e-6,
    )
    model_columns = {
        "cues": [selected.view(np.int64)],
        "strengths": [strengths],
        "weights": [weights],
    }
    return pa.table({"left_out": examples["left_out"][:1], **model_columns})


class ToxicityModel(NamedTuple):
    """The categories in chain order and each one's classifier parameters. The last category is overall toxicity."""

    categories: tuple[str, ...]
    links: list[tuple]

    def probabilities(self, spark: SparkSession, text: Column) -> Column:
        """Return an array column with the probability of each category, computed from the full text."""
        get_chain = cache_per_worker(
            spark,
            lambda *links: [_CategoryClassifier(*link) for link in links],
            *self.links,
        )

        def predict(texts: pa.Array) -> pa.ListArray:
            features, offsets = _extract_features(texts)
            probs = np.zeros((len(get_chain()), len(texts)))
            for step, classifier in enumerate(get_chain()):
                probs[step] = classifier.probabilities(
                    features, offsets, probs[:step]
                ) * (np.diff(offsets) > 0)
            return to_list_array(
                probs.T.ravel(), len(probs) * np.arange(len(texts) + 1)
            )

        return apply_text_kernel(text, "array<double>", predict)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
    folds: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a classifier chain on at most ``sample_rows`` labelled documents, balanced across label combinations.

    ``labels`` has the id column and a 0/1 column for each of the ``categories``; put overall toxicity last. A null
    label excludes a document from that category's classifier only. Duplicate labels resolve to their maximum, and
    labels with a null or unmatched id are ignored. A category with no labels predicts 0.5 for every text.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs at least one category and two folds.")
    max_labels = (
        F.max((F.col(identifier(name)).cast("int") > 0).cast("int"))
        for name in categories
    )
    label = F.array(
        *(F.coalesce(max_label, F.lit(_UNLABELLED)) for max_label in max_labels)
    )
    labelled = labels.groupBy(
        F.col(identifier(id_column)).cast("long").alias("doc_id")
    ).agg(label.alias("label"))
    sample = join_sample_texts(
        balanced_sample(labelled, sample_rows),
        select_id_and_text(docs, id_column, text_column),
        ["doc_id"],
    )
    examples = checkpoint(sample).withColumn(
        "fold", F.pmod(F.hash("doc_id"), F.lit(folds))
    )

    # Each category's models by held-out fold, fitted in parallel. Fold ``folds`` is empty, so its model sees all rows.
    chain_models: list[dict[int, tuple]] = []

    def fit_next_classifier(fold_examples: pa.Table) -> pa.Table:
        return _fit_chain_classifier(chain_models, fold_examples)

    for step in range(len(categories)):
        held_out_fold = F.explode(
            F.sequence(F.lit(folds if step == len(categories) - 1 else 0), F.lit(folds))
        )
        replicated_df = examples.withColumn("left_out", held_out_fold).repartitionById(
            folds + 1, "left_out"
        )
        models_df = replicated_df.groupBy("left_out").applyInArrow(
            fit_next_classifier, _CLASSIFIER_SCHEMA
        )
        models_by_fold = {
            folds: (np.empty(0, np.uint64), np.empty(0), np.zeros(step + 1))
        }
        for fold, features, strengths, weights in models_df.collect():
            models_by_fold[fold] = (
                np.array(features, np.int64).view(np.uint64),
                np.array(strengths),
                np.array(weights),
            )
        chain_models.append(models_by_fold)
    return ToxicityModel(
        tuple(categories), [models_by_fold[folds] for models_by_fold in chain_models]
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``CATEGORY_score`` for each category and ``is_toxic`` (last score above ``threshold``), without a shuffle.

    A text that is null or has no words scores 0 in every category. Texts are never truncated. A score equal to the
    threshold is not toxic. Duplicate rows are preserved, empty input produces empty output, and existing columns with
    the output names are replaced.
    """
    probs = model.probabilities(docs.sparkSession, F.col(identifier(text_column)))
    scores = [
        probs[step].alias(f"{category}_score")
        for step, category in enumerate(model.categories)
    ]
    return with_struct_fields(
        docs, F.struct(*scores, (probs[len(scores) - 1] > threshold).alias("is_toxic"))
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, leaving the rest unchanged."""
    probs = model.probabilities(docs.sparkSession, F.col(identifier(text_column)))
    return docs.filter(probs[len(model.categories) - 1] <= threshold)
