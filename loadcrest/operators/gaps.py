"""Find load sets that are missing for an element but present for other elements in the same table.

Missing (element, load set) pairs are never materialized, as there may be billions. Instead, load sets are packed
into *words*, bitmaps of 32 consecutive set numbers. An element's first gap is either a bit missing from one of
its words or the lowest set in an entirely missing word. The first missing word is either the table's first word
or directly follows one of the element's words.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.operators.maxima import has_keys
from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime.shared import checkpoint

_TABLE_KEY = ("source_db", "source_table")
_SLOTS_PER_WINDOW = 1 << 14


def _lowest_set_sql(bitmap: str) -> str:
    """Build SQL for the lowest load set in a bitmap of ``word``, or null if empty. ``x & -x`` is the lowest set bit."""
    return f"if({bitmap} = 0, NULL, shiftleft(word, 5) + bit_count((({bitmap}) & -({bitmap})) - 1))"


def _with_table_stats(slots: DataFrame, max_slot: int) -> DataFrame:
    """Add each table's ``expected_sets`` and ``first_set``, and the ``next_set`` following each row's sets.

    Each row represents ``size`` sets starting at ``lowest`` and is ordered by a zero-based ``slot``. Windows are
    limited to fixed-size buckets of slots. Larger ranges are handled recursively, with each bucket as one slot.
    """
    bucket_window = Window.partitionBy(*_TABLE_KEY, "run").orderBy("slot")
    bucketed = slots.withColumn("run", F.expr(f"slot DIV {_SLOTS_PER_WINDOW}"))
    with_next_set = bucketed.withColumn(
        "next_set", F.lead("lowest").over(bucket_window)
    )
    if max_slot < _SLOTS_PER_WINDOW:
        unbounded_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        stats_exprs = {
            "expected_sets": F.sum("size").over(unbounded_window),
            "first_set": F.min("lowest").over(unbounded_window),
        }
        return with_next_set.withColumns(stats_exprs)
    bucket_totals = bucketed.groupBy(*_TABLE_KEY, F.col("run").alias("slot")).agg(
        F.sum("size").alias("size"), F.min("lowest").alias("lowest")
    )
    bucket_stats = _with_table_stats(
        bucket_totals, max_slot // _SLOTS_PER_WINDOW
    ).selectExpr(
        *_TABLE_KEY,
        "slot AS run",
        "expected_sets",
        "first_set",
        "next_set AS after_run",
    )
    return with_next_set.join(bucket_stats, [*_TABLE_KEY, "run"]).withColumn(
        "next_set", F.coalesce("next_set", "after_run")
    )


def load_set_gaps(results: DataFrame) -> DataFrame:
    """Return the expected and missing set counts and the first missing set, per table and element with gaps."""
    element_bitmaps = checkpoint(
        results.filter(has_keys())
        .groupBy(*_TABLE_KEY, "elem_id", F.expr("shiftright(set_n, 5) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(set_n & 31))) AS present"))
    )
    first_word, last_word = element_bitmaps.selectExpr(
        "nvl(min(word), 0)", "nvl(max(word), 0)"
    ).first()
    table_bitmaps = (
        element_bitmaps.groupBy(*_TABLE_KEY, "word")
        .agg(F.bit_or("present").alias("expected"))
        .selectExpr(
            "*",
            f"word - ({first_word}L) AS slot",
            "bit_count(expected) AS size",
            f"{_lowest_set_sql('expected')} AS lowest",
        )
    )
    expected_bitmaps = _with_table_stats(table_bitmaps, last_word - first_word).select(
        *_TABLE_KEY, "word", "expected", "expected_sets", "first_set", "next_set"
    )
    group_keys = [*_TABLE_KEY, "elem_id", "expected_sets"]
    candidate_gaps_sql = f"""stack(3,
        word, present, {_lowest_set_sql("expected - present")},
        shiftright(first_set, 5), 0L, first_set,
        shiftright(next_set, 5), 0L, next_set
    ) AS (word, present, gap)"""
    # If the element has a bitmap for a candidate word, the gap computed from that bitmap takes precedence.
    word_gaps = (
        skew_aware_join(element_bitmaps, expected_bitmaps, [*_TABLE_KEY, "word"])
        .selectExpr(*group_keys, candidate_gaps_sql)
        .groupBy(*group_keys, "word")
        .agg(F.max("present").alias("present"), F.max_by("gap", "present").alias("gap"))
    )
    return (
        word_gaps.groupBy(*group_keys)
        .agg(
            F.expr("expected_sets - sum(bit_count(present)) AS missing_sets"),
            F.min("gap").alias("first_missing_set"),
        )
        .filter("missing_sets > 0")
    )
