"""Data quality checks on a dataset's result_rows and element_rows."""

from pyspark.sql import DataFrame, SparkSession

from loadcrest.operators import gaps, result_audits
from loadcrest.sinks.store import Store, replace
from loadcrest.sources.tables import read_elements, read_results


def orphan_results(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish and return ``quarantine``: the result rows whose element ID is null or has no definition."""
    store = Store(spark, output)
    store.publish(
        quarantine=replace(
            result_audits.orphans(
                read_results(spark, source), read_elements(spark, source)
            )
        )
    )
    return store.read("quarantine")


def elements_without_results(spark: SparkSession, source: str) -> DataFrame:
    """Find defined elements for which no reinforcement was computed, with the reason for each."""
    return result_audits.find_unsolved_elements(
        read_results(spark, source), read_elements(spark, source)
    )


def element_type_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find result rows whose element type differs from the definition. Only the definition controls shear summing."""
    return result_audits.find_type_mismatches(
        read_results(spark, source), read_elements(spark, source)
    )


def metric_presence(spark: SparkSession, source: str) -> DataFrame:
    """Report which of the 26 metrics each database populates, and which would become envelope columns."""
    return result_audits.metric_presence(
        read_results(spark, source), read_elements(spark, source)
    )


def repeated_result_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate (element, load set) keys within a table, and report whether their results differ."""
    return result_audits.find_duplicate_keys(read_results(spark, source))


def load_set_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find elements missing load sets that other elements in their table have, which may understate their envelope."""
    return gaps.load_set_gaps(read_results(spark, source))


def null_rule_differences(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the wide envelope, which ignores nulls, with the source report, which treats them as zero."""
    return result_audits.compare_null_rules(read_results(spark, source))
