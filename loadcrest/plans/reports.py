"""Jobs that build and maintain the source report of one large model from its ingested result_rows table."""

import zlib
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.layouts import REPORT_COLUMNS, REPORT_KEYS
from loadcrest.operators import reports
from loadcrest.operators.maxima import NullRule, has_keys, written_before
from loadcrest.runtime.session import run_concurrently, get_shuffle_partitions
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.report_table import ReportTable
from loadcrest.sinks.solver_files import write_model_report
from loadcrest.sinks.store import Store, append, files, replace, upsert
from loadcrest.sources.tables import read_results, read_table

# Default cutoff date: rows written on or after it form the incremental batch.
CUTOFF = "2024-03-01"


def envelope_source_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    nulls: NullRule = "zero",
) -> DataFrame:
    """Report each element's maximum per area column, with its source database, table and load set.

    Nulls are treated as 0, or skipped if ``nulls`` is 'ignore'. Publishes and returns ``report``. Also publishes the
    same rows as semicolon-delimited text in ``report_csv`` (both sorted by element and type), and ``keyless_rows``.
    """
    store = Store(spark, output)
    results = read_results(spark, source)
    report, keyless_rows = run_concurrently(
        spark,
        lambda: checkpoint(
            reports.build_source_report(results, nulls=nulls).orderBy(*REPORT_KEYS)
        ),
        lambda: store.stage(
            "keyless_rows",
            results.filter(~has_keys()).select(*reports.REPORT_INPUT_COLUMNS),
        ),
    )
    csv_change = files(partial(write_model_report, report))
    store.publish(
        report=replace(report),
        report_csv=csv_change,
        keyless_rows=replace(keyless_rows),
    )
    return store.read("report")


def envelope_report_custom_columns(
    spark: SparkSession,
    source: str,
    *,
    table: str = "lineitem",
    element: str = "l_partkey",
    load_set: str = "l_linenumber",
    origin: str = "l_orderkey",
    measures: Sequence[str] = ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
) -> DataFrame:
    """Build the source report for a table with any schema, given its element, load set, origin and measure columns.

    The defaults target order line items: each part's maximum quantity, price, discount and tax, with the source order.
    """
    report = reports.build_custom_report(
        read_table(spark, source, table), element, load_set, origin, measures
    )
    narrow_int_columns = [
        name for name, dtype in report.dtypes if dtype in ("tinyint", "smallint", "int")
    ]
    return report.withColumns(
        {name: F.col(name).cast("bigint") for name in narrow_int_columns}
    )


def _is_withdrawn(store: Store) -> Column:
    """Return a predicate for rows whose database matches a suffix in ``withdrawn``, which holds one per withdrawal."""
    suffixes = store.read("withdrawn").collect() if "withdrawn" in store else []
    return reduce(
        or_,
        (F.col("source_db").endswith(suffix) for (suffix,) in suffixes),
        F.lit(False),
    )


def merge_report_upsert(
    spark: SparkSession, source: str, output: str | None = None, *, cutoff: str = CUTOFF
) -> DataFrame:
    """Upsert results written on or after ``cutoff`` into ``report``, updating only on strictly greater values.

    Older rows are read only if the report does not exist yet. Rows from withdrawn databases are always excluded.
    Returns every entry with its outcome.
    """
    store = Store(spark, output)
    results = read_results(spark, source).filter(~_is_withdrawn(store))
    if "report" not in store:
        store.publish(
            report=replace(
                reports.build_source_report(results.filter(written_before(cutoff)))
            )
        )
    batch = reports.build_source_report(results.filter(~written_before(cutoff)))
    merged = checkpoint(reports.merge_reports(store.read("report"), batch))
    store.publish(
        report=upsert(
            merged.filter("outcome != 'kept'").select(*REPORT_COLUMNS), REPORT_KEYS
        )
    )
    return merged


def merge_report_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "",
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Maintain the source report as a catalog ``table``, merging in the results written on or after ``cutoff``.

    Older rows are read only for a new report, whose bucket count is the session's shuffle partition count. A merge
    never shuffles the stored entries and writes only greater values. The default table name is derived from a checksum
    of the output path. Returns the report.
    """
    store = Store(spark, output)
    results = read_results(spark, source)
    if not store.done("buckets"):
        store.publish("buckets", get_shuffle_partitions(spark))
    table_name = table or f"source_report_{zlib.crc32(store.root.encode()):08x}"
    report = ReportTable(
        spark, table_name, f"{store.root}/entries", store.steps()["buckets"]
    )
    if not store.done("older rows"):
        report.merge(
            reports.build_source_report(results.filter(written_before(cutoff)))
        )
        store.publish("older rows")
    report.merge(reports.build_source_report(results.filter(~written_before(cutoff))))
    return report.read()


def append_report_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoffs: Sequence[str] = (CUTOFF,),
) -> DataFrame:
    """Append one report per cutoff to ``history``, covering the rows written before it, then one covering all rows.

    Run numbers continue from the last stored run. A run with the same input fingerprint as the latest run for its
    cutoff is treated as a retry and skipped. Returns ``history``.
    """
    store = Store(spark, output)
    results = read_results(spark, source)
    run_filters = {
        f"run before {cutoff}": written_before(cutoff) for cutoff in cutoffs
    } | {"run on all": F.lit(True)}
    fingerprints = results.agg(
        *map(reports.input_fingerprint, run_filters.values())
    ).first()
    for (name, condition), fingerprint in zip(run_filters.items(), fingerprints):
        runs = {
            step: run_no
            for step, run_no in store.steps().items()
            if step.startswith("run")
        }
        latest_step = max(
            (step for step in runs if step.startswith(f"{name}: ")),
            key=runs.get,
            default=None,
        )
        if latest_step != (step := f"{name}: {fingerprint}"):
            run_no = max(runs.values(), default=0) + 1
            report = reports.build_source_report(results.filter(condition)).selectExpr(
                f"{run_no}L AS run_no", "*"
            )
            store.publish(step, run_no, history=append(report))
    return store.read("history")


def withdraw_source_databases(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    suffix: str = "_draft.db",
) -> DataFrame:
    """Withdraw databases whose name ends with ``suffix`` from the stored ``report``, building it first if missing.

    Only maxima that came from a withdrawn database are recomputed. The suffix is recorded in ``withdrawn`` so that
    those databases remain excluded. Returns every entry with its outcome.
    """
    store = Store(spark, output)
    results = read_results(spark, source)
    if "report" not in store:
        store.publish(report=replace(reports.build_source_report(results)))
    existing = store.read("report")
    is_withdrawn = F.col("source_db").endswith(suffix) | _is_withdrawn(store)
    changes = checkpoint(
        reports.compute_withdrawal_changes(existing, results, is_withdrawn)
    )
    store.publish(
        report=upsert(
            changes.filter("outcome = 'replaced'").select(*REPORT_COLUMNS),
            REPORT_KEYS,
            changes,
        ),
        withdrawn=upsert(
            spark.range(1, numPartitions=1).select(F.lit(suffix).alias("suffix")),
            ["suffix"],
        ),
    )
    return (
        existing.filter(~is_withdrawn)
        .selectExpr("*", "max_value AS previous_value", "'kept' AS outcome")
        .union(changes)
    )


def unpivot_result_cells(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot wide result rows into a long table of reinforcement cells, preserving each cell's source."""
    return reports.unpivot_results(read_results(spark, source))


def pivot_governing_sets(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the source report to one row per element, with each maximum and its governing load set."""
    return reports.build_wide_report(read_results(spark, source))


def concurrent_values_at_maximum(spark: SparkSession, source: str) -> DataFrame:
    """Return the other values in each maximum's result row, since separate maxima do not occur together."""
    return reports.get_concurrent_values(read_results(spark, source))
