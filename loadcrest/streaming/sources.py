"""Streaming sources over folders of Parquet files, either live or replayed from a static table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadcrest.runtime import paths
from loadcrest.runtime.session import get_conf_bytes, get_shuffle_partitions
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.store import Store
from loadcrest.sources.tables import SCHEMAS, read_table, table_path

_MAX_ROWS_PER_FILE = 200_000


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the batch size limit: one input split per shuffle partition, which bounds reprocessing on restart."""
    return get_shuffle_partitions(spark) * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )


def watch_parquet(
    spark: SparkSession, folder: str, schema: str, batch_bytes: float
) -> DataFrame:
    """Stream Parquet files from ``folder``, limiting each batch by ``batch_bytes`` and ``get_max_batch_bytes``."""
    max_bytes = max(math.ceil(min(batch_bytes, get_max_batch_bytes(spark))), 1)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(paths.as_pattern(folder))
    )


def watch_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: float = math.inf
) -> DataFrame:
    """Call ``watch_parquet`` with the declared schema of the table ``name``."""
    return watch_parquet(spark, folder, SCHEMAS[name], batch_bytes)


def _append_replay_files(rows: DataFrame, folder: str, min_batches: int) -> None:
    rows_per_file = min(math.ceil(rows.count() / min_batches), _MAX_ROWS_PER_FILE)
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(folder, mode="append")


def replay_table(
    spark: SparkSession,
    source: str,
    name: str,
    store: Store,
    min_batches: int,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream ``columns`` of a dataset's table in at least ``min_batches`` micro-batches, for a backfill.

    A table stored as a folder is read in place. The file source reads each file whole and only once, so a single-file
    table is staged in the store's ``arrivals`` folder, to which each call appends only the new rows.
    """
    folder = table_path(source, name)
    schema = SCHEMAS[name]
    staging_dir = f"{store.root}/arrivals/{name}"
    staged = (
        spark.read.schema(schema).parquet(paths.as_pattern(staging_dir))
        if paths.exists(spark, staging_dir)
        else None
    )
    if version := paths.get_file_version(spark, folder):
        if not store.done(step := f"{name} {version}"):
            table = read_table(spark, source, name).select(*columns)
            new_rows = (
                table
                if staged is None
                else checkpoint(table.exceptAll(staged.select(*columns)))
            )
            _append_replay_files(new_rows, staging_dir, min_batches)
            store.publish(step)
        folder = staging_dir
    return watch_parquet(
        spark, folder, schema, paths.get_total_bytes(spark, folder) / min_batches
    ).select(*columns)
