"""Tests that force the large-data code paths to run on small datasets."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from loadcrest.operators import beams, contraction, folder_envelopes, governing
from loadcrest.operators.skew import HOT_KEY_SETTING, skew_aware_join
from loadcrest.plans import envelopes, imports, insights, reports
from loadcrest.sources.semicolon import LARGE_FILE_BYTES
from loadcrest.sources.tables import read_beam_links, read_database_files, read_results
from tests.expectations import check_result, running_checks
from tests.models import structures
from tests.support import assert_rows, make_dataset, settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_SETTING: "3",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third hot key, one third null keys) and a lookup table."""
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    return skewed_df, spark.range(0, 9000, 2).selectExpr(
        "nullif(id, 0) AS key", "string(id) AS label"
    )


def test_database_results_are_hash_aggregated_before_any_sort(
    spark, small_data, capsys
):
    folder_envelopes.summarize_elements(
        read_database_files(spark, small_data)
    ).explain()
    plan_nodes = re.findall(
        r"HashAggregate|SortAggregate|Sort |MapInArrow", capsys.readouterr().out
    )
    assert plan_nodes[-3:] == ["HashAggregate", "HashAggregate", "MapInArrow"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_broadcast_joins_match_plain_join(spark, skewed, how):
    skewed_df, lookup_df = skewed
    expected = (
        skewed_df.join(lookup_df.toDF("other", "label"), F.expr("key <=> other"), how)
        .drop("other")
        .collect()
    )
    assert_rows(skew_aware_join(skewed_df, lookup_df, ["key"], how), expected)
    with settings(spark, LARGE_DATA_CONF):
        assert_rows(skew_aware_join(skewed_df, lookup_df, ["key"], how), expected)


def test_join_salts_hot_keys_above_broadcast_threshold(spark, skewed):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1kb"}
    ):
        partition_sizes = (
            skew_aware_join(*skewed, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert len(partition_sizes) == 8 and max(size for _, size in partition_sizes) < 2000


def test_job_results_are_unchanged_with_broadcast_disabled_and_many_hot_keys(
    spark, awkward_data
):
    jobs = [
        "build_summed_envelope_database",
        "analyze_envelope_sources",
        "discover_source_files",
        "export_quoted_cp1251_csv",
        "group_csv_files",
        "withdraw_source_databases",
        "merge_element_registry",
        "element_property_conflicts",
        "orphan_results",
        "element_type_mismatches",
        "metric_presence",
        "repeated_result_keys",
        "load_set_gaps",
        "database_contribution",
        "covering_load_sets",
        "beam_frames",
        "governing_load_sets",
    ]
    with settings(spark, LARGE_DATA_CONF), running_checks(
        spark, ((awkward_data, job) for job in jobs)
    ) as futures:
        assert all(future.result() > 0 for future in futures.values())


def test_rankings_handle_elements_spanning_arrow_batches(spark, awkward_data):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        check_result(
            insights.top_three_load_cases(spark, awkward_data),
            awkward_data,
            "top_three_load_cases",
        )


def test_large_file_is_parsed_across_multiple_partitions(spark, tmp_path):
    large_csv = "n;note\n" + "".join(
        f"{n};{'x' * 100}\n" for n in range(LARGE_FILE_BYTES // 100)
    )
    files = [
        {"file_name": "a_Large.csv", "content": large_csv},
        {"file_name": "a_Small.csv", "content": "n\n1"},
    ]
    source = make_dataset(tmp_path, csv_files=files)
    with settings(spark, LARGE_DATA_CONF):
        cells_df = imports.import_inferred_tables(spark, source)
        check_result(cells_df, source, "import_inferred_tables")
        assert (
            cells_df.filter("file_name = 'a_Large.csv'")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 3
        )


def test_beam_operators_handle_meshes_larger_than_one_slice(spark, awkward_data):
    links_df = read_beam_links(spark, awkward_data)
    results_df = read_results(spark, awkward_data)
    assert_rows(
        beams.assign_frames(links_df, slice_rows=24),
        structures.beam_frames(awkward_data),
    )
    assert_rows(
        beams.build_member_diagram(links_df, results_df, slice_rows=12),
        structures.beam_member_diagram(awkward_data),
    )


def test_connected_components_converges_quickly_on_long_path_with_random_ids(
    spark, monkeypatch
):
    checkpoint_calls = []
    original_checkpoint = contraction.checkpoint
    monkeypatch.setattr(
        contraction,
        "checkpoint",
        lambda df: checkpoint_calls.append(df) or original_checkpoint(df),
    )
    edges_df = spark.createDataFrame(
        pairwise(random.Random(1).sample(range(10**9), 20_000)), "a bigint, b bigint"
    )
    components_df = contraction.connected_components(
        edges_df, "a", "b", slice_rows=2000
    )
    assert_rows(components_df.groupBy("component").count().select("count"), [(20_000,)])
    assert len(checkpoint_calls) <= 8


@pytest.mark.parametrize("limits", [{"candidates": 3}, {"most_patterns": 20}])
def test_greedy_set_cover_is_independent_of_limits(spark, awkward_data, limits):
    selected_df = governing.covering_load_sets(
        read_results(spark, awkward_data), picks=6, **limits
    )
    assert_rows(selected_df, structures.covering_load_sets(awkward_data, picks=6))


def test_report_uses_partial_aggregation_single_shuffle_and_predicate_pushdown(
    spark, small_data, capsys
):
    reports.pivot_governing_sets(spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning") == 1 and "partial_min" in plan
    assert (
        "PushedFilters: [IsNotNull(elem_id), IsNotNull(set_n)]" in plan
        and "crack1i" not in plan
    )


def test_shear_jobs_read_only_shear_columns(spark, small_data, capsys):
    envelopes.shell_shear_overestimate(spark, small_data).explain("formatted")
    assert (
        "struct<elem_id:bigint,asw1i:double,asw1j:double,asw2i:double,asw2j:double>"
        in capsys.readouterr().out
    )
