"""Invariants that make envelopes safe to compute in any order, incrementally, and across file round trips."""

import random

from loadcrest.layouts import METRICS
from loadcrest.operators.envelopes import (
    combine_envelopes,
    compute_partial_envelopes,
    compute_shear_overestimate,
)
from loadcrest.operators.maxima import envelope
from loadcrest.operators.reports import merge_reports, build_source_report
from loadcrest.plans import exports, imports
from loadcrest.sinks.store import Store
from loadcrest.sources.tables import read_elements, read_results
from tests.support import (
    assert_rows,
    make_database,
    make_folder,
    open_database,
    published_files,
)


def test_envelope_is_idempotent(spark, awkward_data):
    envelope_df = envelope(read_results(spark, awkward_data), ["elem_id"], METRICS)
    assert_rows(envelope(envelope_df, ["elem_id"], METRICS), envelope_df.collect())


def test_duplicate_partial_envelopes_do_not_change_result(spark, awkward_data):
    partials_df = compute_partial_envelopes(
        read_results(spark, awkward_data), ["source_db"]
    )
    assert_rows(
        combine_envelopes(partials_df.union(partials_df.filter("source_db < 'b'"))),
        combine_envelopes(partials_df).collect(),
    )


def test_tie_breaking_is_independent_of_row_order_and_partitioning(spark, awkward_data):
    results_df = read_results(spark, awkward_data)
    reordered_df = results_df.repartition(7, "set_n").sortWithinPartitions(
        "source_db", "row_ord", ascending=False
    )
    assert_rows(
        build_source_report(reordered_df), build_source_report(results_df).collect()
    )


def test_merged_report_maxima_match_full_report(spark, awkward_data):
    results_df = read_results(spark, awkward_data)
    columns = ["element_id", "reinforcement_type", "max_value"]
    merged_df = merge_reports(
        build_source_report(results_df.filter("row_ord < 9")),
        build_source_report(results_df.filter("row_ord >= 9")),
    )
    assert_rows(
        merged_df.select(*columns),
        build_source_report(results_df).select(*columns).collect(),
    )


def test_max_of_sum_never_exceeds_sum_of_maxima(spark, awkward_data):
    rows = compute_shear_overestimate(
        read_results(spark, awkward_data), read_elements(spark, awkward_data)
    ).collect()
    assert (
        min(row.overestimate for row in rows)
        == 0
        < max(row.overestimate for row in rows)
    )


def test_csv_round_trip_is_lossless_without_nulls_or_delimiters(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (
            rng.randint(-(2**63), 2**63 - 1),
            rng.randint(-9999, 9999) / 64,
            rng.choice(['"C30"', " бетон ", "a,b"]),
        )
        for _ in range(30_000)
    ]
    source = make_folder(
        tmp_path / "in",
        {"run_2.db": make_database({"Плиты 1": [["id", "width", "note"], *rows]})},
    )
    store = Store(spark, tmp_path / "out")
    exports.export_databases_to_csv(spark, source, store.root)
    imports.import_csv_to_databases(
        spark, store.folder("csv") + "/csv_extracted", store.root
    )
    columns = [("id", "INTEGER"), ("width", "REAL"), ("note", "TEXT")]
    assert open_database(published_files(store, "databases")["run_2.db"]) == {
        "Плиты 1": [columns, *rows]
    }
