"""Tests for the quality rules against a pure-Python reference implementation and held-out labels."""

import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from loadcrest.llm.quality import (
    COMMON_WORDS,
    QualityRules,
    evaluate_quality,
    build_language_references,
)
from loadcrest.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_words,
    with_clashing_columns,
)
from tests.support import read_rows, settings

SCHEMA = "doc_id long, text string, lang string"
RULES = QualityRules()


def split(text: str) -> list[str]:
    return [word.decode() for word in text.encode().split()]


def classify_character(character: str) -> int:
    category = unicodedata.category(character)
    checks = [
        category == "Ll",
        character in " \t\n\v\f\r",
        category == "Lu",
        category[0] in "LM",
        category[0] == "N",
    ]
    return [*checks, character in "#*$%&|<>", category[0] == "P", True].index(True)


def count_character_classes(text: str) -> list[int]:
    counts = Counter(text)
    return [
        sum(
            count
            for character, count in counts.items()
            if classify_character(character) == n
        )
        for n in range(8)
    ]


def jensen_shannon_distance(counts: list[int], reference: list[int]) -> float:
    def entropy(probabilities) -> float:
        return -sum(
            probability * math.log2(probability)
            for probability in probabilities
            if probability
        )

    p, q = (
        [count / sum(histogram) for count in histogram]
        for histogram in (counts, reference)
    )
    return math.sqrt(
        abs(entropy((x + y) / 2 for x, y in zip(p, q)) - (entropy(p) + entropy(q)) / 2)
    )


def base_counts(text: str) -> tuple:
    words = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def reference_quality(rows: list[tuple]):
    texts_by_language = defaultdict(list)
    for _, text, lang in rows:
        texts_by_language[lang].append(text or "")
    vocabularies = {
        lang: Counter(split(" ".join(texts)))
        for lang, texts in texts_by_language.items()
    }
    reference_vocabs = {
        lang: words
        for lang, words in vocabularies.items()
        if words.total() >= RULES.least_reference_words
    }
    top_words = {
        lang: sorted(words, key=lambda w: (-words[w], w))[:COMMON_WORDS]
        for lang, words in reference_vocabs.items()
    }
    class_counts = {
        lang: count_character_classes("".join(texts_by_language[lang]))
        for lang in reference_vocabs
    }
    pooled_counts = count_character_classes("".join(text or "" for _, text, _ in rows))

    def build_histogram(words: Counter, lang: str) -> list[int]:
        return [
            *(words[word] for word in top_words[lang]),
            words.total() - sum(words[word] for word in top_words[lang]),
        ]

    def check_distance(
        counts: list[int], reference: list[int], min_count: int, max_distance: float
    ) -> tuple[float | None, bool]:
        if sum(counts) < min_count:
            return None, True
        distance = jensen_shannon_distance(counts, reference)
        return distance, distance**2 <= max_distance**2 + (len(counts) - 1) / (
            8 * math.log(2) * sum(counts)
        )

    for doc_id, text, lang in rows:
        metrics = base_counts(text or "")
        limits = (RULES.least_judged_characters, RULES.greatest_class_distance)
        class_result = check_distance(
            count_character_classes(text or ""),
            class_counts.get(lang, pooled_counts),
            *limits,
        )
        word_result = (None, True)
        if lang in reference_vocabs:
            histograms = build_histogram(
                Counter(split(text or "")), lang
            ), build_histogram(reference_vocabs[lang], lang)
            word_result = check_distance(
                *histograms, RULES.least_judged_words, RULES.greatest_word_distance
            )
        yield doc_id, *metrics, not metrics[-1] and class_result[1] and word_result[
            1
        ], class_result[0], word_result[0]


def assert_matches_reference(quality_df, rows: list[tuple]) -> None:
    actual, expected = (
        sorted(records, key=lambda row: str(row[0]))
        for records in (quality_df.collect(), reference_quality(rows))
    )
    assert [row[:-1] for row in actual] == [
        pytest.approx(row, abs=1e-7) for row in expected
    ]


def generate_prose(seed: int, num_words: int, language: int = 0) -> str:
    """Generate synthetic prose by sampling a per-language vocabulary with a Zipf distribution."""
    vocabulary = generate_words(language, 3000)
    words = random.Random(seed).choices(
        vocabulary, [1 / rank for rank in range(1, 3001)], k=num_words
    )
    return " ".join(
        f"{word.title()}." if index % 12 == 0 else word
        for index, word in enumerate(words)
    )


def judge(spark, rows: list[tuple]):
    docs = with_clashing_columns(make_dataframe(spark, rows, SCHEMA)).selectExpr(
        "*", "1 AS words", "1 AS kept", "1 AS classes"
    )
    return evaluate_quality(docs, build_language_references(docs))


def test_reports_rejection_reasons_and_skips_common_words_rule_for_short_texts(spark):
    cases = {
        generate_prose(100, 50): None,
        generate_prose(101, 49): "too_short",
        generate_prose(102, 40) + "\n" + generate_prose(102, 40): "repetitive",
        generate_prose(103, 300).upper(): "character_classes",
        generate_prose(104, 300).replace(" ", "*** "): "character_classes",
        generate_prose(105, 300, language=1): "common_words",
        generate_prose(106, 99, language=1): None,
    }
    rows = [
        (n, text, "a")
        for n, text in enumerate([*cases, *(generate_prose(n, 400) for n in range(60))])
    ]
    reasons = dict(judge(spark, rows).select("doc_id", "reason").collect())
    assert [reasons[n] for n in range(len(rows))] == [*cases.values(), *[None] * 60]


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "salted"])
def test_edge_case_rows_and_rare_languages_match_reference(spark, threshold):
    rows = [
        (n, generate_prose(n, 30 + 9 * n, n % 3), ("a", "b", None)[n % 3])
        for n in range(45)
    ]
    rows += [
        (100 + n, text, "odd")
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, "a a a", "a a a a", "x\n \n \nx\nx\r\n"]
        )
    ]
    rows += [
        (200, generate_prose(1, 150), "rare"),
        (201, None, "silent"),
        (None, generate_prose(2, 120), "a"),
        rows[20],
    ]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            "spark.loadcrest.hotKeyRows": "5",
        },
    ):
        assert_matches_reference(judge(spark, rows), rows)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide in 32 bits of their hash.
    (row,) = (
        judge(spark, [(1, " ".join(map(str, range(300_000))), "a")])
        .filter("kept")
        .collect()
    )
    assert (row.n_words, row.n_repeat_words) == (300_000, 0)


def test_sample_quality_uses_native_plan_and_agrees_with_labels(spark, sample_data):
    quality_df = document_quality(spark, sample_data)
    docs = read_rows(sample_data, "documents")
    assert_matches_reference(
        quality_df, [(row["doc_id"], row["text"], row["lang"]) for row in docs]
    )
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "hashpartitioning")
    )
    predictions = dict(
        quality_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row for row in read_rows(sample_data, "labels") if row["doc_id"] in predictions
    ]
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]]) for row in labels
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )


def test_handles_empty_input_and_corpus_too_small_for_references(spark):
    assert judge(spark, []).isEmpty()
    (row,) = judge(spark, [(1, generate_prose(1, 200), "a")]).collect()
    assert (row.kept, row.class_distance, row.word_distance) == (True, None, None)
