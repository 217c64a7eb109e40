"""Quality filtering based on distribution divergence, implemented with native Spark expressions.

Prose in a given language has a stable distribution of character classes and common words. All-caps text, markup,
tables and keyword lists deviate from it. Each document's two histograms are compared with its language's reference
using the Jensen-Shannon distance, which is 0 for identical distributions and 1 for disjoint ones. Texts are processed
in their input partitions; only counts are shuffled.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.functions.columns import identifier
from loadcrest.llm import text_counts
from loadcrest.llm.tasks import select_id_and_text
from loadcrest.llm.text_counts import CHARACTER_CLASSES, get_class_count, let, total
from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime.shared import checkpoint

COMMON_WORDS = 24


class QualityRules(NamedTuple):
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than ``least_words`` words, or more than ``most_repeated_percent``
    of them are in repeated phrases. A histogram is evaluated only if the document meets the corresponding minimum
    character or word count, and a language needs ``least_reference_words`` words to use its own reference. The maximum
    distances are asymptotic limits; shorter texts get an additional allowance for sampling noise.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    greatest_class_distance: float = 0.3
    greatest_word_distance: float = 0.3
    least_judged_characters: int = 200
    least_judged_words: int = 100
    least_reference_words: int = 2000


def _select_text_and_language(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    language_column: str,
    **extra_columns: Column
) -> DataFrame:
    return select_id_and_text(
        docs,
        id_column,
        text_column,
        lang=F.col(identifier(language_column)).cast("string"),
        **extra_columns,
    )


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that Spark does not recompute them in downstream filters or projections."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _sum_class_counts(counts_column: str) -> Column:
    return F.array(
        *(
            F.coalesce(F.sum(F.col(counts_column)[i]), F.lit(0))
            for i in range(len(CHARACTER_CLASSES))
        )
    )


def build_language_references(
    docs: DataFrame,
    num_common_words: int = COMMON_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Build character class and word histograms per language from all rows. A null language forms its own group.

    Words are not normalized, so neither 'THE' nor 'the***' matches 'the'. Frequency ties are broken by ascending
    word order. Duplicate rows are each counted, and languages with no words are omitted.

    :returns: ``lang``, ``reference_classes`` in the order of ``CHARACTER_CLASSES``, ``common_words``, and
        ``reference_words``, which holds the count of each common word followed by the total of all other words.
    """
    texts = _select_text_and_language(docs, id_column, text_column, language_column)
    class_counts = _with_columns_evaluated_once(
        texts, classes=text_counts.count_character_classes(F.col("text"))
    )
    class_counts = class_counts.groupBy("lang").agg(
        _sum_class_counts("classes").alias("reference_classes")
    )

    words = texts.select(
        "lang", F.explode(text_counts.split_words(F.col("text"))).alias("word")
    )
    # The subtotal row (null word) holds the language's total word count and ranks first, avoiding a second pass.
    word_counts = words.groupingSets(
        [["lang", "word"], ["lang"]], "lang", "word"
    ).count()
    # Spark applies the rank limit per task before the shuffle, so no partition receives a language's full vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = word_counts.withColumn("rank", rank).filter(
        F.col("rank") <= num_common_words + 1
    )
    partial_stats = top_words.selectExpr(
        "lang",
        "nvl2(word, struct(rank, word, count), NULL) AS common",
        "nvl2(word, NULL, count) AS words",
    ).unionByName(class_counts, allowMissingColumns=True)
    language_stats = partial_stats.groupBy("lang").agg(
        F.sort_array(F.collect_list("common")).alias("common"),
        F.max("words").alias("words"),
        F.max("reference_classes").alias("reference_classes"),
    )
    other_word_count = F.col("words") - total(F.col("common.count"))
    return language_stats.filter("words > 0").select(
        "lang",
        "reference_classes",
        F.col("common.word").alias("common_words"),
        F.concat("common.count", F.array(other_word_count)).alias("reference_words"),
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two count arrays, or null if either sums to zero."""

    def normalize(histogram: Column) -> Column:
        return let(
            total(histogram),
            lambda n: F.transform(histogram, lambda count: F.try_divide(count, n)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0 * q).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(counts),
        normalize(reference),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)))


def _exceeds_max_distance(
    distance: Column, max_distance: float, counts: Column
) -> Column:
    """Check the limit, allowing for the mean divergence of n samples over b bins: (b - 1) / (8 n ln 2) bits."""
    sampling_bias = F.try_divide(F.size(counts) - 1, 8 * math.log(2) * total(counts))
    return distance * distance > max_distance**2 + sampling_bias


def _join_references(
    texts: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Join each text to its language's reference, falling back to pooled class counts if that has too few words."""
    references = checkpoint(references)
    has_enough_words = total(F.col("reference_words")) >= rules.least_reference_words
    total_words, pooled_counts = references.agg(
        F.sum(total(F.col("reference_words"))), _sum_class_counts("reference_classes")
    ).first()
    fallback = F.lit(
        pooled_counts if (total_words or 0) >= rules.least_reference_words else None
    ).cast("array<long>")
    joined = skew_aware_join(
        texts, references.filter(has_enough_words), ["lang"], "left"
    )
    return joined.withColumn(
        "reference_classes", F.coalesce("reference_classes", fallback)
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Apply the base rules to each full text and compare it with its reference from ``build_language_references``.

    Each input row produces one output row, including duplicates and null ids. Null or empty texts have no words and
    fail the base rules. If a language (including null) has no sufficiently large reference, its texts are compared
    only on character classes, against the pooled counts of all languages. A distance skipped by a minimum-size check
    is null and never causes a rejection, and values equal to a threshold pass. Other columns are ignored, and empty
    input produces empty output.

    :returns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
        ``base_failed``, ``kept``, ``class_distance``, ``word_distance`` and the rejection ``reason``: 'too_short',
        'repetitive', 'character_classes' or 'common_words'.
    """
    return _apply_quality_rules(
        _select_text_and_language(docs, id_column, text_column, language_column),
        references,
        rules,
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns regardless of their names.

    Rows are filtered directly, without a join on ids, so null or duplicate ids are safe. Null and empty texts are
    dropped, texts are never truncated, rows are not deduplicated, and empty input produces empty output.
    """
    texts = _select_text_and_language(
        docs, id_column, text_column, language_column, original=F.struct("*")
    )
    return (
        _apply_quality_rules(texts, references, rules, "original")
        .filter("kept")
        .select("original.*")
    )


def _apply_quality_rules(
    texts: DataFrame,
    references: DataFrame,
    rules: QualityRules,
    *passthrough_columns: str
) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    class_counts = F.col("classes")
    tokenized = _with_columns_evaluated_once(
        _join_references(texts, references, rules),
        words=text_counts.split_words(text),
        classes=text_counts.count_character_classes(text),
        n_dup_lines=text_counts.count_repeated_lines(text),
    )
    with_counts = _with_columns_evaluated_once(
        tokenized,
        n_words=F.size(words).cast("long"),
        n_repeat_words=text_counts.count_repeated_phrase_words(words),
        histogram=text_counts.count_listed_words(words, F.col("common_words")),
    )
    n_words = F.col("n_words")
    histogram = F.col("histogram")
    has_enough_chars = total(class_counts) >= rules.least_judged_characters
    has_enough_words = n_words >= rules.least_judged_words
    with_distances = _with_columns_evaluated_once(
        with_counts,
        class_distance=F.when(
            has_enough_chars,
            jensen_shannon_distance(class_counts, F.col("reference_classes")),
        ),
        word_distance=F.when(
            has_enough_words,
            jensen_shannon_distance(histogram, F.col("reference_words")),
        ),
    )
    base_reason = F.when(n_words < rules.least_words, "too_short").when(
        100 * F.col("n_repeat_words") > rules.most_repeated_percent * n_words,
        "repetitive",
    )
    is_class_outlier = _exceeds_max_distance(
        F.col("class_distance"), rules.greatest_class_distance, class_counts
    )
    is_word_outlier = _exceeds_max_distance(
        F.col("word_distance"), rules.greatest_word_distance, histogram
    )
    reason = base_reason.when(is_class_outlier, "character_classes").when(
        is_word_outlier, "common_words"
    )
    return with_distances.select(
        "doc_id",
        "n_words",
        (total(class_counts) - get_class_count(class_counts, "white_space")).alias(
            "word_chars"
        ),
        get_class_count(class_counts, "symbols").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        base_reason.isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        "class_distance",
        "word_distance",
        reason.alias("reason"),
        *passthrough_columns,
    )
