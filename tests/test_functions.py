"""Tests for column expressions, using explicit examples and Python reference implementations on generated strings."""

import csv
import io
import itertools
import random
import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from loadcrest.functions import delimited, names, numbers, text
from loadcrest.sources.sqlite import fifteen_digits
from tests.awkward import NUMBER_TEXTS
from tests.models import scalars


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize(
    ("function", "model"),
    [
        (numbers.strict_number, scalars.number),
        (numbers.whole_number, scalars.whole),
        (numbers.lenient_number, scalars.lenient),
        (numbers.truncated_number, scalars.truncated),
        (numbers.leading_integer, scalars.leading_integer),
        (numbers.field_type, scalars.type_of),
    ],
)
def test_number_parsing_matches_python_on_all_short_strings(spark, function, model):
    inputs = (
        all_texts("07.,-+e d", 4)
        + NUMBER_TEXTS
        + ["7\n", "\0007", "1e999", "9007199254740993.0"]
    )
    assert dict(zip(inputs, apply_column_function(spark, function, inputs))) == {
        value: model(value) for value in inputs
    }


def test_lenient_number_matches_sqlite_cast(spark):
    inputs = [
        "48,5",
        " 7e1x",
        "1e",
        ".5*",
        "NaN",
        "-",
        ">40",
        "+52?",
        "35.5d",
        "-2 err",
        "",
        "0x1A",
        None,
    ]
    with closing(sqlite3.connect(":memory:")) as connection:
        expected = [
            connection.execute("SELECT ifnull(CAST(? AS REAL), 0)", [value]).fetchone()[
                0
            ]
            for value in inputs
        ]
    assert apply_column_function(spark, numbers.lenient_number, inputs) == expected


def test_extreme_exponents_do_not_raise_or_hang(spark):
    assert (
        apply_column_function(
            spark, numbers.whole_number, ["1e999999999", "9" * 5000, "1e99999999999"]
        )
        == [None] * 3
    )
    assert apply_column_function(
        spark, numbers.truncated_number, ["1e-999999999", "1e999999999"]
    ) == [0, None]


def test_comparison_keys_are_equal_iff_values_are_equal(spark):
    keys = apply_column_function(spark, numbers.comparison_key, NUMBER_TEXTS)
    pairs = set(zip(keys, map(scalars.key_of, NUMBER_TEXTS)))
    assert len(pairs) == len(set(keys)) == len(set(map(scalars.key_of, NUMBER_TEXTS)))


def test_infers_type_from_single_field(spark):
    examples = {
        "": "TEXT",
        "-": "INTEGER",
        "-5": "INTEGER",
        "1,5": "REAL",
        ".": "REAL",
        "1e5": "TEXT",
        "+5": "TEXT",
    }
    assert apply_column_function(spark, numbers.field_type, examples) == list(
        examples.values()
    )


def test_field_splitting_matches_python_on_all_short_lines(spark):
    lines = all_texts('я;\r"', 5)
    assert apply_column_function(spark, delimited.split_fields, lines) == [
        scalars.split_fields(line) for line in lines
    ]
    assert apply_column_function(spark, delimited.field_count, lines) == [
        len(scalars.split_fields(line)) for line in lines
    ]


def test_split_fields_can_keep_trailing_empty_field(spark):
    fields = apply_column_function(
        spark,
        lambda line: delimited.split_fields(line, keep_empty_last=True),
        ["1;2;", "1;2;\r", ""],
    )
    assert fields == [["1", "2", ""], ["1", "2", ""], [""]]


def test_quoting_matches_csv_module(spark):
    cells = [None, "", "a", " a ", "a;b", 'a"b', "a\nb", "a\r", "я"]
    records = [[cell] for cell in cells] + [
        list(pair) for pair in itertools.product(cells, repeat=2)
    ]
    expected = io.StringIO()
    csv.writer(expected, delimiter=";").writerows(records)
    actual = apply_column_function(
        spark, delimited.quoted_record, records, "array<string>"
    )
    assert "".join(f"{record}\r\n" for record in actual) == expected.getvalue()


def test_splits_file_names_at_last_underscore(spark):
    file_names = [
        "a_My_Table.csv",
        "_X.csv",
        "a_.csv",
        "выпуск_Enveloped Reinforcement.csv",
    ]
    assert apply_column_function(spark, names.database_part, file_names) == [
        "a_My",
        "",
        "a",
        "выпуск",
    ]
    assert apply_column_function(spark, names.table_part, file_names) == [
        "Table",
        "X",
        "",
        "Enveloped Reinforcement",
    ]


def test_sanitizes_file_names_and_headers(spark):
    assert apply_column_function(
        spark, names.safe_file_name, ['Deck <A|B>? 1/2\\:"*']
    ) == ["Deck_AB_12.csv"]
    assert apply_column_function(spark, names.safe_header, ["Usage, pct"]) == [
        "Usage_pct"
    ]


def test_decoding_matches_python_on_arbitrary_bytes(spark):
    def decode(content: bytes) -> str | None:
        try:
            return content.decode()
        except UnicodeDecodeError:
            return None if 0x98 in content else content.decode("cp1251")

    # Generate random byte strings from UTF-8 boundary values.
    rng = random.Random(5)
    boundary_bytes = (
        b"\x00a\x80\x8f\x90\x98\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5"
    )
    contents = [bytes([n]) for n in range(256)] + [
        bytes(rng.choices(boundary_bytes, k=n % 5)) for n in range(20000)
    ]
    decoded = apply_column_function(
        spark,
        lambda content: text.decode_text(content, text.detect_encoding(content)),
        contents,
        "binary",
    )
    assert decoded == [decode(content) for content in contents]


def test_fits_cp1251_matches_python_codec(spark):
    inputs = [f"a{chr(code_point)}" for code_point in [*range(0x2200), 0x1F600]]
    assert apply_column_function(spark, text.fits_cp1251, inputs) == [
        len(value.encode("cp1251", "ignore")) == 2 for value in inputs
    ]


def test_inserts_after_last_marker_line(spark):
    examples = {
        "aa\nb\n": "aa\n+\nb\n",
        "aa\nя aaa я\n\U0001f600": "aa\nя aaa я\n+\n\U0001f600",
        "b\naa": "b\naa+\n",
    }
    assert apply_column_function(
        spark, lambda script: text.insert_after_last(script, "aa", "+\n"), examples
    ) == list(examples.values())
    assert apply_column_function(
        spark, lambda script: text.find_last_marker_line(script, "aa"), examples
    ) == [1, 2, 2]


@pytest.mark.parametrize(
    ("value", "spelt"),
    [
        (300.0, "300.0"),
        (0.1 + 0.2, "0.3"),
        (1e20, "1.0e+20"),
        (2.5e-7, "2.5e-07"),
        (1e-4, "0.0001"),
        (1e15, "1.0e+15"),
        (999999999999999.0, "999999999999999.0"),
        (-0.0, "0.0"),
        (float("-inf"), "-Inf"),
    ],
)
def test_float_formatting_matches_sqlite(value, spelt):
    assert fifteen_digits(value) == spelt
