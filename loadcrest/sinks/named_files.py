"""Write files whose names come from the data, which Spark's built-in writers do not support.

Each file has a single writer. To keep a very large file from becoming a straggler, its rows are sorted and packed
into blocks in parallel, and its writer only appends those blocks.

Each file is written to a temporary path next to the output directory and then moved into place, so a failed,
retried or speculative task never leaves a partial file in the output. The writers are lazy: they return a
DataFrame listing the written files, and write those files when it is evaluated.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.layouts import FILE_KEY
from loadcrest.operators.skew import find_hot_keys, split_by_hot_keys
from loadcrest.runtime import paths
from loadcrest.runtime.session import get_shuffle_partitions

LISTING_DDL = "folder string, file_name string, path string, size_bytes bigint"
LISTING_SCHEMA = pa.schema(
    {"folder": "string", "file_name": "string", "path": "string", "size_bytes": "int64"}
)
_BUFFER_BYTES = 8 << 20
_MAX_NAME_BYTES = 255


def _sanitize_name(name: str, kind: str) -> str:
    if (
        name in ("", ".", "..")
        or re.search("[/\0]", name)
        or len(name.encode()) > _MAX_NAME_BYTES
    ):
        return (
            re.sub("[/.\0]", "_", name)[:50]
            + f"~{kind}-"
            + hashlib.sha256(name.encode()).hexdigest()[:16]
        )
    return name


def relative_path(folder: str, file_name: str) -> str:
    """Return a file's relative output path, sanitizing names that are invalid or would allow path traversal."""
    folders = (
        [_sanitize_name(name, "folder") for name in folder.split("/")] if folder else []
    )
    return "/".join([*folders, _sanitize_name(file_name, "file")])


def iter_file_bytes(filesystem: arrow_fs.FileSystem, path: str) -> Iterator[bytes]:
    """Yield a file's bytes in chunks of a few megabytes."""
    with filesystem.open_input_file(path) as stream:
        for offset in range(0, stream.size(), _BUFFER_BYTES):
            yield stream.read(min(_BUFFER_BYTES, stream.size() - offset))


class OutputFolder:
    """A per-task handle on the output directory that tracks the files the task has written."""

    def __init__(self, root: str):
        self.filesystem, self._top = paths.open_in_task(root)
        self._draft = f"{self._top}.{uuid.uuid4().hex}.partial"
        self._last_parent = None
        self._written = []

    @contextmanager
    def new_file(self, folder: str, file_name: str) -> Iterator[str]:
        """Yield a temporary path to write to, then move the completed file to its final path."""
        path = relative_path(folder, file_name)
        target = f"{self._top}/{path}"
        parent = target.rpartition("/")[0]
        if parent != self._last_parent:
            self.filesystem.create_dir(parent)
            self._last_parent = parent
        yield self._draft
        size = self.filesystem.get_file_info(self._draft).size
        self.filesystem.move(self._draft, target)
        self._written.append(
            dict(zip(LISTING_SCHEMA.names, (folder, file_name, path, size)))
        )

    def fill(self, temp_path: str, chunks: Iterable[bytes]) -> None:
        """Write byte chunks to a temporary path."""
        with self.filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def listing(self) -> pa.RecordBatch:
        """Return a listing of the files written so far."""
        return pa.RecordBatch.from_pylist(self._written, schema=LISTING_SCHEMA)


def _pack_runs(
    keys: Sequence[str],
    payload: str,
    pack: Callable[[pa.Array], str | bytes],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_changed = np.any(
            [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys], axis=0
        )
        for start, end in pairwise([0, *(np.flatnonzero(key_changed) + 1), len(batch)]):
            block = pa.array([pack(batch[payload][start:end])])
            yield batch.slice(start, 1).set_column(
                batch.schema.get_field_index(payload), payload, block
            )


def pack_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: str,
    pack: Callable[[pa.Array], str | bytes],
    packed_type: str,
) -> DataFrame:
    """Sort rows globally and pack consecutive rows with the same key into blocks of at most one Arrow batch.

    Each block is emitted as its first row, with ``payload`` replaced by ``pack`` applied to all payloads in the block.
    """
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    schema = rows.withColumn(payload, F.lit(None).cast(packed_type)).schema
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        partial(_pack_runs, keys, payload, pack), schema
    )


def repartition_and_sort_by_file(rows: DataFrame, *order: str) -> DataFrame:
    """Repartition by file and sort within partitions. The sort spills to disk, so a file need not fit in memory."""
    partitioned_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *FILE_KEY
    )
    return partitioned_df.sortWithinPartitions(*FILE_KEY, *order)


def _write_text(
    root: str, encoding: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    output = OutputFolder(root)
    rows = (row for batch in batches for row in zip(*map(np.asarray, batch.columns)))
    for (folder, file_name), file_rows in groupby(rows, itemgetter(0, 1)):
        with output.new_file(folder, file_name) as temp_path:
            output.fill(temp_path, (text.encode(encoding) for _, _, text in file_rows))
    yield output.listing()


def write_text_files(
    pieces: DataFrame, root: str, encoding: str = "utf-8", order: Sequence[str] = ()
) -> DataFrame:
    """Write ``text`` to ``root/folder/file_name``, and return the listing.

    Without ``order``, each row is a whole file and there is no shuffle. With it, rows are large chunks of files,
    which are sorted by those columns and concatenated.
    """
    chunks_df = repartition_and_sort_by_file(pieces, *order) if order else pieces
    write_partition = partial(
        _write_text, paths.qualify_path(pieces.sparkSession, root), encoding
    )
    return chunks_df.select(*FILE_KEY, "text").mapInArrow(write_partition, LISTING_DDL)


def write_sorted_lines(
    lines_df: DataFrame, root: str, order: Sequence[str]
) -> DataFrame:
    """Like ``write_text_files``, for UTF-8 files of any length with one input row per line."""
    hot_keys = find_hot_keys(lines_df.groupBy(*FILE_KEY).count(), FILE_KEY)
    if hot_keys is not None:
        regular_df, skewed_df = split_by_hot_keys(lines_df, hot_keys, FILE_KEY)
        lines_df = regular_df.union(
            pack_into_blocks(
                skewed_df,
                FILE_KEY,
                order,
                "text",
                lambda text: "".join(np.asarray(text)),
                "string",
            )
        )
    return write_text_files(lines_df, root, order=order)
