"""Compare blocks of queries against all candidates without shuffling the candidates.

Candidates are written once to shared storage. Each task holds one query block and streams one split of the candidate
files, retaining only the best matches. There are just enough splits to use the whole cluster and keep tasks short,
so the downstream shuffle scales with the number of queries.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.runtime import paths
from loadcrest.runtime.session import get_shuffle_partitions
from loadcrest.runtime.shared import new_shared_path

SweepKernel = Callable[[pa.Table, Iterator[pa.RecordBatch]], pa.Table]

# Approximate limit on candidate bytes read per task, since a failed task is retried from the start.
_BYTES_PER_TASK = 1 << 30


def _read_batches(
    folder: str, share: int, shares: int, rows: int
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = paths.open_in_task(folder)
    entries = filesystem.get_file_info(arrow_fs.FileSelector(base_path))
    for path in sorted(entry.path for entry in entries if entry.extension == "parquet")[
        share::shares
    ]:
        with filesystem.open_input_file(path) as stream:
            yield from pq.ParquetFile(stream, buffer_size=1 << 20).iter_batches(
                rows, use_threads=False
            )


class CandidateStore:
    """Candidate rows persisted to shared storage for repeated scans in batches of ``batch_rows``."""

    def __init__(self, rows: DataFrame, batch_rows: int):
        spark = rows.sparkSession
        folder = paths.qualify_path(spark, new_shared_path(spark, "candidates"))
        rows.write.parquet(folder)
        self.rows = spark.read.schema(rows.schema).parquet(paths.as_pattern(folder))
        self._read = partial(_read_batches, folder, rows=batch_rows)
        self._least_shares = math.ceil(
            paths.get_total_bytes(spark, folder) / _BYTES_PER_TASK
        )

    def sweep(
        self, queries: DataFrame, num_blocks: int, kernel: SweepKernel, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each query ``block`` (0 to ``num_blocks`` - 1) and each candidate split's batches."""
        target_splits = max(
            math.ceil(get_shuffle_partitions(queries.sparkSession) / num_blocks),
            self._least_shares,
        )
        num_splits = max(min(target_splits, len(self.rows.inputFiles())), 1)
        read_split = self._read

        def process_block(block: pa.Table) -> pa.Table:
            return kernel(
                block, read_split(block["task"][0].as_py() % num_splits, num_splits)
            )

        task_ids = F.expr(
            f"explode(sequence(block * {num_splits}, (block + 1) * {num_splits} - 1))"
        )
        partitioned = queries.withColumn("task", task_ids).repartitionById(
            num_blocks * num_splits, "task"
        )
        return partitioned.groupBy("task").applyInArrow(process_block, schema)
