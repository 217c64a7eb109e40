"""Pack documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections.abc import Iterator, Sequence
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadcrest.llm.tasks import select_id_and_text
from loadcrest.llm.tokenizing import load_tokenizer, iter_token_batches
from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime.session import get_shuffle_partitions
from loadcrest.runtime.shared import checkpoint

DOCUMENTS_PER_PARTITION = 1024
MAX_PADDING_RATIO = 0.03
# Maximum number of windows balanced at once, which bounds memory use per task.
_WINDOWS_PER_BATCH = 1024
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"ids": pa.binary()}
)


class _Piece(NamedTuple):
    doc: int
    start: int
    length: int


def partition_by_differencing(
    sizes: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance items across at most ``num_windows`` windows and return (load, item indices) pairs by ascending load.

    Each item starts as its own partial partition, which stores only non-empty windows. The two partitions with the
    largest load spread are repeatedly merged, pairing the fullest windows with the emptiest, until one remains.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        num_pairs = max(len(left) + len(right) - num_windows, 0)
        pairs = zip(left[:num_pairs], reversed(right[:num_pairs]))
        merged = (
            left[num_pairs:]
            + right[num_pairs:]
            + [
                (load_a + load_b, items_a + items_b)
                for (load_a, items_a), (load_b, items_b) in pairs
            ]
        )
        merged.sort(key=itemgetter(0))
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], partition_id, merged))
    return heap[0][2] if heap else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each window's item indices, increasing the window count from its lower bound until none overflows."""
    num_windows = max(
        math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    while True:
        windows = partition_by_differencing(sizes, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [items for _, items in windows]
        num_windows += math.ceil(overflow / capacity)


def _split_piece(piece: _Piece, max_length: int) -> list[_Piece]:
    end = piece.start + piece.length
    return [
        _Piece(piece.doc, start, min(max_length, end - start))
        for start in range(piece.start, end, max_length)
    ]


def _split_to_fill_gaps(
    windows: list[list[_Piece]], target_count: int, min_gap: int
) -> list[_Piece]:
    """Return all pieces, splitting those in excess windows to fit the gaps in the last (fullest) ``target_count``."""
    loads = [sum(piece.length for piece in window) for window in windows]
    gap = max(
        math.ceil(sum(loads) / target_count) - loads[-1 - target_count // 2], min_gap
    )
    excess, retained = (
        [piece for window in group for piece in window]
        for group in (windows[:-target_count], windows[-target_count:])
    )
    if all(piece.length <= gap for piece in excess):
        *others, longest = sorted(excess + retained, key=attrgetter("length"))
        return others + _split_piece(longest, math.ceil(longest.length / 2))
    return retained + [
        fragment for piece in excess for fragment in _split_piece(piece, gap)
    ]


def pack_lengths(
    lengths: Sequence[int], capacity: int, max_padding_ratio: float = MAX_PADDING_RATIO
) -> list[list[_Piece]]:
    """Pack documents of the given lengths and return each window's pieces. A full-length piece gets its own window.

    If padding would exceed ``max_padding_ratio``, some pieces are split further and differencing is run again.
    """
    pieces = [
        piece
        for doc_index, length in enumerate(lengths)
        for piece in _split_piece(_Piece(doc_index, 0, length), capacity)
    ]
    full_windows, remainders = [[p] for p in pieces if p.length == capacity], [
        p for p in pieces if p.length < capacity
    ]

    def get_window_budget(padding_ratio: float) -> int:
        return math.ceil(sum(lengths) / capacity / (1 - padding_ratio)) - len(
            full_windows
        )

    while True:
        packed_windows = [
            [remainders[item] for item in sorted(items)]
            for items in pack_windows([p.length for p in remainders], capacity)
        ]
        if len(packed_windows) <= get_window_budget(max_padding_ratio):
            return full_windows + packed_windows
        remainders = sorted(
            _split_to_fill_gaps(
                packed_windows,
                get_window_budget(max_padding_ratio / 2),
                math.ceil(capacity * max_padding_ratio / 2),
            )
        )


def partition_documents(texts: DataFrame, part_documents: int) -> tuple[DataFrame, int]:
    """Return the rows repartitioned by a hash-based ``part`` column, and the number of logical partitions.

    Duplicate rows hash to the same partition. If they exceed the partition size, they are aggregated to a count and
    salted across adjacent partitions, shuffling one row per chunk of copies. Detecting this skew reads only the ids.
    """
    id_counts = texts.groupBy("doc_id").count()
    num_rows, max_rows_per_id = id_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    num_partitions = max(math.ceil(num_rows / part_documents), 1)
    num_tasks = min(num_partitions, get_shuffle_partitions(texts.sparkSession))
    base_partition = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_partitions))
    if max_rows_per_id <= part_documents:
        return (
            texts.withColumn("part", base_partition.cast("int")).repartitionById(
                num_tasks, "part"
            ),
            num_partitions,
        )

    skewed_ids = checkpoint(
        id_counts.where(F.col("count") > part_documents).select("doc_id")
    )
    skewed_counts = (
        skew_aware_join(texts, skewed_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id", "text")
        .count()
    )
    non_skewed_rows = skew_aware_join(
        texts, skewed_ids, ["doc_id"], "left_anti"
    ).withColumn("count", F.lit(1))
    chunks = skewed_counts.union(non_skewed_rows).selectExpr(
        "*", f"posexplode(sequence(count, 1, -{part_documents})) AS (n, rest)"
    )
    partitioned_chunks = chunks.withColumn(
        "part", ((base_partition + F.col("n")) % num_partitions).cast("int")
    ).repartitionById(num_tasks, "part")
    copies_expr = f"explode(sequence(1, least(rest, {part_documents}))) AS copy"
    return (
        partitioned_chunks.selectExpr("doc_id", "text", "part", copies_expr).drop(
            "copy"
        ),
        num_partitions,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    part_documents: int = DOCUMENTS_PER_PARTITION,
    max_padding_ratio: float = MAX_PADDING_RATIO,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the token ids into sequences of at most ``capacity`` tokens.

    Documents longer than a sequence are split at multiples of ``capacity``. Others are split only as needed to keep
    a partition's padding within ``max_padding_ratio``, rounded up to whole sequences. Documents are hashed into
    partitions of about ``part_documents`` rows, which are packed independently after one shuffle. This mixes sources
    and duplicates, and makes the result independent of the input partitioning.

    A null or empty text encodes to just ``end_id``. Every row is packed, including those with null or duplicate ids,
    and heavily duplicated rows are spread across partitions. Ties in length are broken by the lower id. Empty input
    produces no pieces. Other columns are ignored.

    :returns: one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
        ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, and ``ids`` as 32-bit little-endian binary.
    """
    if capacity < 1 or not 0 < max_padding_ratio < 1:
        raise ValueError(
            "capacity must be at least 1, and most_padding between 0 and 1"
        )
    get_tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    partitioned_docs, num_partitions = partition_documents(
        select_id_and_text(docs, id_column, text_column), part_documents
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_partition_id, sequence_id = None, 0
        for partition_id, doc_ids, token_ids in iter_token_batches(
            batches, get_tokenizer(), end_id, _WINDOWS_PER_BATCH * capacity
        ):
            if partition_id != current_partition_id:
                current_partition_id = sequence_id = partition_id
            rows = []
            for window in pack_lengths(
                list(map(len, token_ids)), capacity, max_padding_ratio
            ):
                offset = 0
                for doc_index, start, length in window:
                    doc_tokens = token_ids[doc_index]
                    piece = token_ids[doc_index][start : start + length]
                    rows.append(
                        (
                            doc_ids[doc_index],
                            start,
                            len(piece),
                            len(doc_tokens),
                            sequence_id,
                            offset,
                            piece.tobytes(),
                        )
                    )
                    offset += len(piece)
                sequence_id += num_partitions
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], _PIECE_SCHEMA
            )

    return partitioned_docs.sortWithinPartitions("part", "doc_id", "text").mapInArrow(
        pack_batches, from_arrow_schema(_PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Assemble ``pack_documents`` output into sequences with ``sequence_id``, ``piece_lengths`` and padded ``ids``.

    Each sequence aggregates at most ``capacity`` token ids, regardless of document length or duplication. Empty input
    produces no sequences. Other columns are ignored.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        padded_ids.alias("ids"),
    )
