"""Command-line interface for the corpus jobs: ``python -m loadcrest.llm JOB DATASET OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from loadcrest.llm import queries
from loadcrest.runtime.paths import as_pattern
from loadcrest.runtime.session import build_session

JOBS = (
    queries.document_toxicity,
    queries.document_languages,
    queries.document_quality,
    queries.collapsed_documents,
    queries.license_notices,
    queries.near_duplicate_documents,
    queries.document_shards,
    queries.packed_piece_digests,
    queries.stored_token_digests,
    queries.sentencepiece_digests,
    queries.approximate_neighbours,
    queries.exact_neighbours,
    queries.training_triplets,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result as Parquet and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="loadcrest.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("``", "")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "dataset",
            help="a folder with documents, labels and embeddings as NAME.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = build_session()
    options.job(spark, options.dataset).write.parquet(options.output)
    spark.read.parquet(as_pattern(options.output)).show(10, truncate=40)


if __name__ == "__main__":
    main()
