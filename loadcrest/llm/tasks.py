"""Helpers for passing text to Python tasks in size-limited slices and caching models per worker."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.functions.columns import identifier
from loadcrest.llm.arrays import run_offsets

Built = TypeVar("Built")

# Array kernels use tens of bytes of memory per byte of text and are fastest when that working set fits in CPU cache.
SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 64


def text_or_empty(text: Column) -> Column:
    """Cast to string and replace null with an empty string, as all operators expect."""
    return F.coalesce(text.cast("string"), F.lit(""))


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, **extra_columns: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` (via ``text_or_empty``) and ``extra_columns`` to avoid name collisions."""
    doc_id = F.col(identifier(id_column))
    text = F.col(identifier(text_column))
    columns = {
        "doc_id": doc_id.cast("long"),
        "text": text_or_empty(text),
        **extra_columns,
    }
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def make_temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    name = make_temp_column_name()
    rows = rows.withColumn(name, struct)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD, since Spark strings can contain arbitrary bytes."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ],
            texts.type,
        )
    return texts


def _slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    bounds = run_offsets(np.cumsum(sizes) // slice_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. Each slice has at most ``slice_bytes`` of ``text``, excluding its first row."""
    for batch in batches:
        batch = batch.set_column(
            batch.schema.get_field_index("text"), "text", _sanitize_utf8(batch["text"])
        )
        yield from (batch[rows] for rows in _slice_bounds(batch["text"], slice_bytes))


def apply_text_kernel(
    text: Column, return_type: str, kernel: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply ``kernel`` to slices of ``text_or_empty(text)`` in an Arrow UDF, producing one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(_sanitize_utf8, batches):
            yield from (
                kernel(texts[rows]) for rows in _slice_bounds(texts, SLICE_BYTES)
            )

    return F.arrow_udf(apply, return_type)(text_or_empty(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast plain-data ``args`` and return a function that tasks call to get the cached ``factory(*args)``.

    Python workers retain broadcasts across tasks, so each builds the object once and its internal caches persist.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
