"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

# Synthetic edge cases: no words, unusual whitespace, combining marks, special tokens and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "12345 67",
    "?!... ---",
    "It's, they'RE; (we'll) don't'",
    "Cafe\u0301 CAFÉ İstanbul ΟΔΟΣ Straße ǅ a\u00a0b\u2003c\x0bd\x1ce \u0301f",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "日本語のテキスト 한국어 🙂🙂 \x00 \U0010ffff",
    "a▁b ▁▁ c" + " " * 37 + "d\r\n\r\n;\r",
    "twice told",
    "twice told",
    "a" * 30_000,
    "long text, long. " * 20_000,
]


def make_dataframe(spark, rows, schema: str):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    names = [column.split()[0].strip("`") for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.table([[row[n] for row in rows] for n in range(len(names))], names), schema
    )


def documents(spark, texts, first_id: int = 0):
    return make_dataframe(
        spark, list(enumerate(texts, first_id)), "doc_id long, text string"
    )


def with_clashing_columns(rows):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        "part shard slot row_number position task number size first start end length offset ids score family lang_pred "
        "label weight fold cues is_toxic toxic_score node bucket component class_id document digest count license "
        "vector pack block rank query_id dimension column_0"
    ).split()
    return rows.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*names, "dotted.name"])
    )


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]
