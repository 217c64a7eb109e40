"""Tests that the Bloom prefilter has no false negatives and that joins do not reshuffle bucketed tables."""

import pytest
from pyspark.sql import functions as F

from loadcrest.llm.joins import (
    write_bucketed,
    repartition_for_bucketing,
    bloom_prefilter,
)
from tests.support import assert_rows, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    "threshold, most_others",
    [("10mb", 5), ("6kb", 1000), ("24", 18_000), ("-1", 18_000)],
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, threshold, most_others
):
    df = spark.range(20_000).selectExpr(
        "struct(nullif(id, 0) AS number, 7 AS kind) AS key", "id % 10 = 0 AS wanted"
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        filtered_df = bloom_prefilter(df, df.filter("wanted"), "key")
        true_positives, false_positives = filtered_df.selectExpr(
            "count_if(wanted)", "count_if(NOT wanted)"
        ).first()
    assert (
        filtered_df.columns == df.columns
        and true_positives == 2000
        and false_positives <= most_others
    )


def test_bucketed_table_avoids_shuffle_and_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    bucketed_df = write_bucketed(
        repartition_for_bucketing(
            spark.range(100).withColumn("twice", 2 * F.col("id")), "id"
        ),
        "id",
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        joined_df = spark.range(0, 200, 50).join(bucketed_df, "id")
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert_rows(joined_df, [(0, 0), (50, 100)])
    assert spark.catalog.listTables() == tables_before
