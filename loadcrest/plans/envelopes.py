"""Jobs that compute envelopes for one large model from its ingested result_rows and element_rows tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.layouts import PROPERTIES
from loadcrest.operators import elements, envelopes, result_audits
from loadcrest.runtime.session import run_concurrently
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.store import StagedRows, Store, replace, upsert
from loadcrest.sources.tables import read_elements, read_results


def _stage_elements(validation_results: DataFrame, store: Store) -> list[StagedRows]:
    return store.stage_split(
        validation_results,
        elements=(F.col("verified"), ["elem_id", *PROPERTIES]),
        conflicts=(~F.col("verified"), elements.CONFLICT_COLUMNS),
    )


def envelope_wide(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Build the wide envelope: the maximum of each of the 26 metrics for every element with consistent definitions.

    Publishes and returns ``envelope``. Also publishes the verified ``elements``, the ``conflicts`` and the orphaned
    results as ``orphans``. If ``strict`` is set, a conflict fails the job before anything is written.
    """
    store = Store(spark, output)
    results = read_results(spark, source)
    element_rows = read_elements(spark, source)
    validation_results = elements.verify_elements(element_rows)
    if strict:
        elements.require_verified(validation_results)
    (verified, conflicts), maxima = run_concurrently(
        spark,
        lambda: _stage_elements(validation_results, store),
        lambda: checkpoint(envelopes.compute_partial_envelopes(results)),
    )
    envelope, orphans = run_concurrently(
        spark,
        lambda: store.stage(
            "envelope", envelopes.build_model_envelope(maxima, store.read(verified))
        ),
        lambda: store.stage(
            "orphans", result_audits.orphans(results, element_rows, solved=maxima)
        ),
    )
    store.publish(
        elements=replace(verified),
        conflicts=replace(conflicts),
        envelope=replace(envelope),
        orphans=replace(orphans),
    )
    return store.read("envelope")


def envelope_shell_summed(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Build the wide envelope, summing each shell's two shear directions per row before taking the maximum.

    Publishes and returns ``envelope``. Also publishes ``elements`` and ``conflicts``.
    See ``envelope_wide`` for ``strict``.
    """
    store = Store(spark, output)
    validation_results = elements.verify_elements(read_elements(spark, source))
    if strict:
        elements.require_verified(validation_results)
    verified, conflicts = _stage_elements(validation_results, store)
    maxima = envelopes.compute_partial_envelopes(read_results(spark, source))
    envelope = envelopes.build_model_envelope(maxima, store.read(verified), summed=True)
    store.publish(
        elements=replace(verified),
        conflicts=replace(conflicts),
        envelope=replace(envelope),
    )
    return store.read("envelope")


def merge_partial_envelopes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store a partial envelope per database, then combine all stored partials without rescanning the results.

    Upserts ``partials``: databases present in ``source`` are overwritten, and others from earlier runs are retained.
    """
    store = Store(spark, output)
    results = read_results(spark, source)
    partials = envelopes.compute_partial_envelopes(results, ["source_db"])
    store.publish(
        partials=upsert(partials, ["source_db"], results.select("source_db").distinct())
    )
    return envelopes.combine_envelopes(store.read("partials"))


def shell_shear_overestimate(spark: SparkSession, source: str) -> DataFrame:
    """Compute how much enveloping a shell's two shear directions separately overestimates its required steel."""
    return envelopes.compute_shear_overestimate(
        read_results(spark, source), read_elements(spark, source)
    )


def shell_sum_sources(spark: SparkSession, source: str) -> DataFrame:
    """Return each shell's governing shear sum with its two components and its source database, table and load set."""
    return envelopes.find_shear_sum_sources(
        read_results(spark, source), read_elements(spark, source)
    )


def envelope_rollup_by_grade(spark: SparkSession, source: str) -> DataFrame:
    """Summarise longitudinal steel by element type and concrete grade, with subtotals and the governing element."""
    return envelopes.rollup_by_grade(
        read_results(spark, source), read_elements(spark, source)
    )
