"""Column expressions for per-text counts of words, character classes, duplicate lines and repeated phrases."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTROL_SPACE = r"\x09-\x0D"
_WHITE_SPACE = rf"\x20{_CONTROL_SPACE}"
_SYMBOLS = "#*$%&|<>"
# Each character counts toward its first matching class. Frequent classes come first so later passes scan less text.
CHARACTER_CLASSES = {
    "lower_case": r"\p{Ll}",
    "white_space": _WHITE_SPACE,
    "upper_case": r"\p{Lu}",
    "other_letters": r"\p{L}\p{M}",
    "digits": r"\p{N}",
    "symbols": _SYMBOLS,
    "punctuation": r"\p{P}",
    "others": r"\s\S",
}
PHRASE_WORDS = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    # Splitting on a single literal character avoids the regex engine, and most whitespace is already a plain space.
    return F.array_remove(
        F.split(F.regexp_replace(text, f"[{_CONTROL_SPACE}]", " "), " "), ""
    )


def count_character_classes(text: Column) -> Column:
    """Return an array with the number of code points in each of the ``CHARACTER_CLASSES``."""

    def count_classes(chars: Column, pattern: str, *remaining_patterns: str) -> Column:
        if not remaining_patterns:
            return F.array(F.length(chars).cast("long"))
        return let(
            F.regexp_replace(chars, f"[{pattern}]+", ""),
            lambda rest: F.concat(
                F.array((F.length(chars) - F.length(rest)).cast("long")),
                count_classes(rest, *remaining_patterns),
            ),
        )

    return count_classes(text, *CHARACTER_CLASSES.values())


def get_class_count(counts: Column, class_name: str) -> Column:
    """Return the count for ``class_name`` from the output of ``count_character_classes``."""
    return counts[list(CHARACTER_CLASSES).index(class_name)]


def total(counts: Column) -> Column:
    """Sum an array of counts."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def count_listed_words(words: Column, vocab: Column) -> Column:
    """Return the count of each word in ``vocab``, followed by the out-of-vocabulary count."""

    def lookup_word_ids(max_bytes: Column) -> Column:
        return F.transform(
            words,
            lambda word: F.when(F.octet_length(word) > max_bytes, 0).otherwise(
                F.array_position(vocab, word)
            ),
        )

    word_ids = F.array_remove(
        let(F.array_max(F.transform(vocab, F.octet_length)), lookup_word_ids), 0
    )

    def build_histogram(ids: Column) -> Column:
        counts = F.transform(
            vocab,
            lambda _, i: F.size(ids)
            - F.size(F.array_remove(ids, (i + 1).cast("long"))),
        )
        return F.concat(counts, F.array(F.size(words) - F.size(ids)))

    return let(word_ids, build_histogram).cast("array<long>")


def count_repeated_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")


def _filter_duplicate_high_bits(ordered: Column) -> Column:
    """Return values that share their upper 32 bits with another. Requires a sorted array of two or more values."""
    indices = F.sequence(F.lit(1), F.size(ordered) - 1)
    matches = F.filter(
        indices,
        lambda i: F.shiftright(
            F.get(ordered, i).bitwiseXOR(F.element_at(ordered, i)), 32
        )
        == 0,
    )
    return F.array_distinct(
        F.flatten(F.transform(matches, lambda i: F.array(ordered[i - 1], ordered[i])))
    )


def _filter_duplicate_phrases(ordered: Column) -> Column:
    """Return entries whose ``phrase`` occurs more than once. Requires an array sorted by ``phrase``."""
    return F.filter(
        ordered,
        lambda entry, i: entry["phrase"].isin(
            *(F.get(ordered, i + offset)["phrase"] for offset in (-1, 1))
        ),
    )


def count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by any n-gram of ``PHRASE_WORDS`` words that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so each n-gram's hash and start index are packed into a long.
    Only n-grams with matching hashes are compared exactly. ``words`` should be a column, not an expensive expression.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(PHRASE_WORDS)]

    def decode_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)
    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = F.transform(
        let(F.sort_array(packed_keys), _filter_duplicate_high_bits), decode_ngram
    )
    duplicates = let(F.sort_array(candidates), _filter_duplicate_phrases)
    positions = F.flatten(
        F.transform(
            duplicates["start"],
            lambda start: F.array(*(start + i for i in range(PHRASE_WORDS))),
        )
    )
    return (
        F.when(F.size(words) > PHRASE_WORDS, F.size(F.array_distinct(positions)))
        .otherwise(0)
        .cast("long")
    )
