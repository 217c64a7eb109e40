"""Tests for the language and toxicity classifiers on held-out data."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadcrest.llm import languages as language_id
from loadcrest.llm import toxicity
from loadcrest.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from loadcrest.llm.linear import SparseRows, fit_linear, logistic, sigmoid
from loadcrest.llm.queries import document_languages, document_toxicity
from loadcrest.llm.sampling import balanced_sample
from loadcrest.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from loadcrest.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows, read_rows

# Synthetic languages. The first three belong to one family and differ by a single letter.
LETTERS = {
    "da": "aeinrstø",
    "nb": "aeinrstå",
    "sv": "aeinrstö",
    "ru": "аеинрст",
    "xx": "bcdfghu",
}


def test_sample_is_bounded_balanced_and_reproducible(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 9 THEN 'hot' END label"
    )
    sample = balanced_sample(df, 100)
    assert_rows(
        sample.groupBy("label", "weight").count(),
        [("rare", 1.0, 7), ("hot", 4990 / 93, 93)],
    )
    assert_rows(balanced_sample(df.union(df).repartition(5), 100), sample.collect())


def test_logistic_regression_recovers_positive_rates():
    has_feature = np.repeat([0, 1], 100)
    is_positive = np.concatenate([np.arange(100) < 20, np.arange(100) < 90])
    features = SparseRows(
        np.cumulative_sum(has_feature, include_initial=True),
        np.zeros(100, int),
        np.ones(100),
    )
    weights = fit_linear(
        features, 1, is_positive, np.full(200, 1000.0), logistic, tolerance=1e-10
    )
    assert sigmoid(features.scores(weights))[[0, -1]] == pytest.approx(
        [0.2, 0.9], abs=1e-3
    )


@pytest.fixture(scope="module")
def languages(spark):
    codes = list(LETTERS)
    rows = [
        (n, " ".join(generate_words(n, 20, LETTERS[codes[n % 5]])), codes[n % 5])
        for n in range(400)
    ]
    edge_cases = [
        (1000, None, "zz"),
        (1001, "123", "zz"),
        (1002, "words", None),
        (None, "words", "zz"),
        *rows[:3],
    ]
    schema = "doc_id long, text string, lang string"
    model = train_language_model(
        with_clashing_columns(make_dataframe(spark, rows[:200] + edge_cases, schema))
    )
    return model, make_dataframe(spark, rows[200:], schema)


def test_pairwise_classifiers_are_trained_only_within_a_family(languages):
    model, held_out = languages
    assert model.families == {
        "germanic": ["da", "nb", "sv"],
        "slavic": ["ru"],
        "xx": ["xx"],
    }
    assert model.machines.keys() == {
        ("germanic",),
        ("slavic",),
        ("xx",),
        ("da", "nb"),
        ("da", "sv"),
        ("nb", "sv"),
    }
    assert all(
        row.lang_pred == row.lang and row.score > 0.5
        for row in identify_languages(held_out, model).collect()
    )


def test_language_predictions_match_reference_implementation(languages):
    model, held_out = languages
    for row in identify_languages(held_out.limit(40), model).collect():
        _, columns, values = language_id._extract_char_ngram_features(
            pa.array([row.text])
        )
        margins = {
            name: w[-1] + sum(w[c] * v for c, v in zip(columns, values))
            for name, w in model.machines.items()
        }
        family = max(model.families, key=lambda name: margins[name,])
        votes = [pair[int(margins[pair] < 0)] for pair in margins if len(pair) == 2]
        assert (row.family, row.lang_pred) == (
            family,
            max(model.families[family], key=votes.count),
        )


def test_noisy_language_labels_do_not_reduce_accuracy(spark, languages):
    _, labeled = languages
    noisy_rows = [
        (5000 + n, " ".join(generate_words(n, 9, LETTERS["da"])), f"stray{n}")
        for n in range(1500)
    ]
    train_df = labeled.filter("doc_id < 350").union(
        make_dataframe(spark, noisy_rows, "doc_id long, text string, lang string")
    )
    model = train_language_model(train_df)
    assert sorted(
        code for codes in model.families.values() for code in codes
    ) == sorted(LETTERS)
    assert (
        identify_languages(labeled.filter("doc_id >= 350"), model)
        .filter("lang_pred != lang")
        .isEmpty()
    )


def test_rejects_unknown_script_but_allows_short_quotations(spark, languages):
    model, _ = languages
    docs = documents(
        spark,
        ["sten søren", "STEN SØREN!", "sten søren 12 α", "sø αβγδεζ", "αβγ δεζ", None],
    )
    identified = identify_languages(docs, model).select("doc_id", "familiar_share")
    assert_rows(identified, enumerate([1, 1, 0.9, 0.25, 0, 0]))
    assert_rows(
        filter_by_language(docs, model, least_familiar_share=0.5).select("doc_id"),
        zip(range(3)),
    )


def test_language_accuracy_on_held_out_sample(spark, sample_data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_data, "documents")}
    rows = document_languages(spark, sample_data).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_language_identification_handles_edge_cases(spark, languages):
    model, _ = languages
    mixed_text = " ".join(
        generate_words(1, 2000, LETTERS["da"])
        + generate_words(2, 50_000, LETTERS["ru"])
    )
    docs = with_clashing_columns(documents(spark, [*EDGE_CASE_TEXTS, mixed_text]))
    rows = identify_languages(docs, model).collect()
    assert [(row.lang_pred, row.score, row.family) for row in rows[:6]] == [
        ("und", 0, None)
    ] * 6
    assert all(
        row.lang_pred in LETTERS and 0 < row.score <= 1 and row.label == "extra"
        for row in rows[6:]
    )
    assert rows[-1].lang_pred == "ru" and rows[11].score == rows[12].score
    assert filter_by_language(docs, model).collect() == docs.collect()[6:]
    assert [
        row.text
        for row in filter_by_language(docs, model, ["ru"], least_score=0.9).collect()
    ] == [mixed_text]
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert identify_languages(documents(spark, ["1"]), model).first().lang_pred == "und"


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "only one", "en")], ("en", 1.0))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    model = train_language_model(
        make_dataframe(spark, rows, "doc_id long, text string, lang string")
    )
    assert_rows(
        identify_languages(documents(spark, ["text"]), model).select(
            "lang_pred", "score"
        ),
        [expected],
    )


def rated_text(doc_id: int) -> tuple:
    """Generate a synthetic labeled document; 'grump...' represents an insult and 'zonk...' a threat."""
    rng = random.Random(doc_id)
    words = rng.choices(generate_words(0, 300), k=30)
    insult = rng.random() < 0.2
    threat = rng.random() < 0.2
    words += [f"grump{rng.choice('aeiou')}"] * insult + [
        f"ZONK{rng.choice('aeiou')}!"
    ] * threat
    return (
        doc_id,
        " ".join(rng.sample(words, len(words))),
        int(insult),
        int(threat),
        int(insult or threat),
    )


LABELED_SCHEMA = "doc_id long, text string, insult long, threat long, toxic long"


@pytest.fixture(scope="module")
def chain(spark):
    rows = list(map(rated_text, range(400)))
    edge_cases = [
        (900, None, 0, 0, 0),
        (901, "words", None, None, None),
        (None, "words", 1, 1, 1),
        *rows[:3],
    ]
    labeled = with_clashing_columns(
        make_dataframe(spark, rows + edge_cases, LABELED_SCHEMA)
    )
    return train_toxicity_model(labeled, labeled, ("insult", "threat", "toxic"))


def test_every_category_is_predicted_for_held_out_texts(spark, chain):
    for row in score_toxicity(
        make_dataframe(spark, list(map(rated_text, range(400, 700))), LABELED_SCHEMA),
        chain,
    ).collect():
        assert (row.insult_score > 0.5, row.threat_score > 0.5, row.is_toxic) == (
            row.insult,
            row.threat,
            row.toxic,
        )
    *_, weights = chain.links[-1]
    assert (
        weights[0] > 0.1 and weights[1] > 0.1
    ), "the verdict leans on both earlier probabilities"


def test_toxicity_scores_match_reference_implementation(spark, chain):
    for row in score_toxicity(
        make_dataframe(spark, list(map(rated_text, range(400, 440))), LABELED_SCHEMA),
        chain,
    ).collect():
        doc_features, probabilities = (
            set(toxicity._extract_features(pa.array([row.text]))[0].tolist()),
            [],
        )
        for features, scales, weights in chain.links:
            inputs = [
                toxicity._PROBABILITY_STRENGTH * probability
                for probability in probabilities
            ]
            inputs += [
                scale * (feature in doc_features)
                for feature, scale in zip(features.tolist(), scales)
            ]
            probabilities.append(1 / (1 + np.exp(-np.dot([*inputs, 1], weights))))
        assert [row.insult_score, row.threat_score, row.toxic_score] == pytest.approx(
            probabilities
        )


def test_chain_classifier_trains_on_out_of_fold_predictions():
    # Only the model trained without fold 0 predicts positive, and only rows in fold 0 are toxic.
    no_features = np.empty(0, np.uint64)
    folds = [0, 1] * 50
    fold_models = {
        fold: (no_features, np.empty(0), np.array([intercept]))
        for fold, intercept in enumerate((9.0, -9.0, 0.0))
    }
    examples = {
        "doc_id": range(100),
        "fold": folds,
        "label": [[0, 1 - fold] for fold in folds],
        "text": ["a"] * 100,
    }
    fitted = toxicity._fit_chain_classifier(
        [fold_models],
        pa.table(examples | {"weight": [1.0] * 100, "left_out": [2] * 100}),
    )
    coefficient, intercept = fitted["weights"][0].as_py()
    assert coefficient > 1 and intercept < -2


def test_toxicity_recall_and_false_positive_rate_on_held_out_sample(spark, sample_data):
    docs = read_table(spark, sample_data, "documents")
    labels = read_table(spark, sample_data, "labels")
    model = train_toxicity_model(docs, labels.filter("doc_id % 4 != 0"), ["toxic"])
    rows = score_toxicity(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), model
    ).collect()
    assert np.mean([row.is_toxic for row in rows if row.toxic]) >= 0.5
    assert np.mean([row.is_toxic for row in rows if not row.toxic]) <= 0.02


def test_production_chain_reaches_90_percent_held_out_recall(
    spark, sample_data, tmp_path
):
    large_dataset = Path(sample_data).with_name("sf0.1")
    labels = read_table(spark, str(large_dataset), "labels")
    labels.filter("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(large_dataset / "documents.parquet")
    rows = (
        document_toxicity(spark, str(tmp_path))
        .join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.is_toxic for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.is_toxic for row in rows if not row.toxic]) <= 0.01


def test_predicts_toxicity_for_every_sample_document(spark, sample_data, sample_texts):
    predictions = {
        row.doc_id: row.is_toxic
        for row in document_toxicity(spark, sample_data).collect()
    }
    assert predictions.keys() == sample_texts.keys()
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["toxic"]
                for row in read_rows(sample_data, "labels")
            ]
        )
        > 0.97
    )


def test_toxicity_scoring_handles_edge_cases(spark, chain):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "Grumpy"])
    )
    rows = score_toxicity(docs, chain).collect()
    assert [row.is_toxic for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [True]
    assert [row.toxic_score for row in rows[:4]] == [0] * 4
    assert drop_toxic(docs, chain).collect() == docs.collect()[:-1]
    assert drop_toxic(docs, chain, threshold=rows[-1].toxic_score).count() == len(rows)
    assert score_toxicity(documents(spark, []), chain).isEmpty()


@pytest.mark.parametrize("kept", ["false", "toxic = 0"])
def test_predicts_non_toxic_when_trained_without_positive_examples(spark, kept):
    labeled = make_dataframe(spark, list(map(rated_text, range(30))), LABELED_SCHEMA)
    model = train_toxicity_model(labeled, labeled.filter(kept), ("insult", "toxic"))
    assert score_toxicity(labeled, model).filter(F.col("is_toxic")).isEmpty()
