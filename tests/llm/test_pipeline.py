"""Tests for the end-to-end pipeline on sample and synthetic data, and for each stage on edge-case rows."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from loadcrest.runtime.session import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    with_clashing_columns,
)
from tests.support import read_rows


def test_pipeline_applies_every_stage(
    spark, sample_data, sample_texts, library_ids, tmp_path, empty_shared_folder
):
    labels = read_rows(sample_data, "labels")
    clean_ids = [row["doc_id"] for row in labels if row["quality"] and not row["toxic"]]
    words = max((sample_texts[doc_id] for doc_id in clean_ids), key=len).split()[::-1]
    # Synthetic cases: new clean text, its exact and near duplicates, text without letters, toxic text and Georgian.
    synthetic_texts = {
        5000: " ".join(words),
        5001: " ".join(words),
        5002: " ".join(words[:-3]),
        5003: "12345 ???",
        5004: "You idiot, you stupid pathetic loser, you worthless clown, you moron, scum and trash.",
        5005: "დღეს კარგი ამინდია და ბავშვები ეზოში თამაშობენ.",
    }
    table = pq.read_table(f"{sample_data}/documents.parquet")
    synthetic_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic_texts.items()],
        table.schema,
    )
    pq.write_table(
        pa.concat_tables([table, synthetic_table]), tmp_path / "documents.parquet"
    )
    shutil.copy(f"{sample_data}/labels.parquet", tmp_path)

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(list(empty_shared_folder.iterdir())) == 1
    texts = {
        piece.doc_id: (sample_texts | synthetic_texts)[piece.doc_id] for piece in pieces
    }
    assert texts.keys() & synthetic_texts.keys() == {5000}
    assert len(set(texts.values())) == len(texts)
    assert sum(doc_id in texts for doc_id in clean_ids) > 0.8 * len(clean_ids)
    assert sum(piece.length for piece in pieces) == sum(
        len(library_ids(text)) + 1 for text in texts.values()
    )


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, small_data):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "said again"),
        (20, "said again"),
    ]
    docs = with_clashing_columns(
        make_dataframe(spark, rows, "doc_id long, text string")
    )

    def run_stage(stage) -> tuple[list[str], set]:
        assert stage(spark, documents(spark, []), small_data).isEmpty()
        result_df = stage(spark, docs, small_data)
        return result_df.columns, {doc_id for doc_id, _ in rows} - {
            row.doc_id for row in result_df.collect()
        }

    stages = (
        lambda stage=stage: run_stage(stage) for _, stage in corpus_pipeline.STAGES
    )
    columns, dropped_ids = zip(*run_concurrently(spark, *stages))
    assert columns[:3] == (docs.columns,) * 3
    assert dropped_ids == (set(), {0, 1, 2, 3, 4, 5, 9}, {1, 12}, set())
