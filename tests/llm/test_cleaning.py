"""Tests for the quality filtering and repeat removal steps, which preserve all input columns."""

from loadcrest.llm.periodic_runs import collapse_runs, remove_repeats
from loadcrest.llm.quality import drop_low_quality, build_language_references
from tests.llm.corpus import (
    documents,
    make_dataframe,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows


def test_removes_repeats_and_preserves_formatting(spark):
    # Synthetic texts with periodic repeats.
    prose = "\n\n ".join(generate_words(1, 40_000))
    cases = [
        (
            "Title\n\n" + "read  more here\n" * 9 + "\tThe end.\n",
            "Title\n\nread  more here\n\tThe end.\n",
        ),
        (" да да" * 24, " да да"),
        (prose + " la" * 30_000 + " over", prose + " la over"),
        *((text, text) for text in (None, "", " \n ", "no " * 23, prose, prose)),
    ]
    docs = with_clashing_columns(documents(spark, [text for text, _ in cases]))
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.columns == docs.columns
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(n, expected) for n, (_, expected) in enumerate(cases)],
    )
    assert_rows(
        collapse_runs(cleaned_df).select("collapsed"),
        collapse_runs(docs).select("collapsed").collect(),
    )
    assert remove_repeats(docs.filter("false")).isEmpty()


def test_quality_filter_evaluates_rows_with_duplicate_ids_independently(spark):
    texts = [" ".join(generate_words(n, 80)) for n in range(40)]
    valid_rows = [(n % 3 or None, text, "en") for n, text in enumerate(texts)] + [
        (7, texts[0], None)
    ] * 2
    # Synthetic low-quality rows that share IDs with valid rows.
    low_quality_rows = [
        (1, None, "en"),
        (2, "", None),
        (None, "buy now " * 50, "en"),
        (1, texts[1].upper(), "en"),
    ]
    docs = with_clashing_columns(
        make_dataframe(
            spark,
            valid_rows + low_quality_rows,
            "doc_id long, text string, tongue string",
        )
    )
    docs = docs.selectExpr("*", "text AS original")
    references = build_language_references(docs, language_column="tongue")
    filtered_df = drop_low_quality(docs, references, language_column="tongue")
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "original", "tongue"), valid_rows)
    assert drop_low_quality(
        docs.filter("false"), references, language_column="tongue"
    ).isEmpty()
