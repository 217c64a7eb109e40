"""Pipeline from raw documents to training sequences: toxicity and language filtering, deduplication and packing.

Each stage takes the SparkSession, the previous stage's output and the dataset directory, whose labelled documents
are used to train the two classifiers. Filtering stages return the retained rows unchanged, with all columns.
Every stage returns an empty DataFrame for empty input, processes text of any length without truncation, and ignores
extra columns regardless of their names. Duplicate rows are treated identically until deduplication keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from loadcrest.llm.languages import filter_by_language, train_language_model
from loadcrest.llm.near_duplicates import drop_near_duplicates
from loadcrest.llm.queries import train_dataset_toxicity_model, training_pieces
from loadcrest.llm.toxicity import drop_toxic
from loadcrest.runtime.shared import materialize_with_cleanup
from loadcrest.sources.tables import read_table

# Minimum fraction of a text's letters that must occur in the dataset's languages. Allows quotes in other scripts.
MIN_KNOWN_CHAR_RATIO = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic, based on text alone. Null and empty texts are kept."""
    return drop_toxic(docs, train_dataset_toxicity_model(spark, sf_dir))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no dataset language: the text is null, has no letters or uses an unknown script."""
    model = train_language_model(read_table(spark, sf_dir, "documents"))
    return filter_by_language(docs, model, least_familiar_share=MIN_KNOWN_CHAR_RATIO)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest doc_id (nulls first) in each cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences and return the pieces. Null or empty text yields only the end token."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output in the shared folder.

    Each output is deleted once the next one is written, so at most two copies of the corpus are stored at a time.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialize_with_cleanup(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
