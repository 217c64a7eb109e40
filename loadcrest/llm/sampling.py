"""Size-limited training samples that are independent of input partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def allocate_quotas(totals: Sequence[int], budget: int) -> list[int]:
    """Split a budget evenly across descending ``totals``, redistributing unused quota to the larger groups."""
    quotas = []
    for remaining_groups, total in zip(range(len(totals), 0, -1), reversed(totals)):
        quotas.append(min(total, budget // remaining_groups))
        budget -= quotas[-1]
    return quotas[::-1]


def balanced_sample(rows: DataFrame, sample_size: int, min_rows: int = 1) -> DataFrame:
    """Sample up to ``sample_size`` distinct (doc_id, label) rows, filling each label's quota by lowest hash.

    Quotas come from ``allocate_quotas``. Each row's ``weight`` is the number of rows it represents within its label.
    Rows with a null id or label are dropped, as are rare labels: those with fewer than ``min_rows`` rows that the most
    frequent label outnumbers by a factor of more than ``min_rows``. If the sample cannot fit ``min_rows`` rows for
    every remaining label, only the most frequent labels are included.
    """
    rows = rows.select("doc_id", "label").dropna()
    counts = rows.groupBy("label").agg(F.count_distinct("doc_id").alias("total"))
    top_labels = counts.orderBy(F.desc("total"), "label").take(
        math.ceil(sample_size / min_rows)
    )
    totals = [
        row
        for row in top_labels
        if row.total >= min(min_rows, top_labels[0].total / min_rows)
    ]
    quotas = [
        (*row, quota)
        for row, quota in zip(
            totals, allocate_quotas([row.total for row in totals], sample_size)
        )
    ]
    quotas = rows.sparkSession.createDataFrame(
        quotas, counts.withColumn("share", F.lit(0)).schema
    )

    # Prefilter with an oversampling margin so that the exact selection sorts few rows, even for frequent labels.
    hashed = rows.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    )
    candidates = hashed.join(F.broadcast(quotas), "label").filter(
        "draw * total < 1.5 * share + 100"
    )
    lowest_hashes = F.slice(
        F.sort_array(F.collect_set(F.struct("draw", "doc_id"))), 1, F.col("share")
    )
    sampled = candidates.groupBy("label", "total", "share").agg(
        lowest_hashes.alias("lowest")
    )
    return sampled.selectExpr(
        "explode(lowest.doc_id) AS doc_id", "label", "total / size(lowest) AS weight"
    )


def join_sample_texts(
    sample: DataFrame, texts: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join ``text`` onto a ``balanced_sample`` in one scan of ``texts``, taking the maximum if several match."""
    joined = texts.join(F.broadcast(sample), join_keys)
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))
