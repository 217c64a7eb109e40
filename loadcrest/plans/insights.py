"""Jobs that explain, estimate and simplify the envelope of a dataset's result_rows."""

from pyspark.sql import DataFrame, SparkSession

from loadcrest.operators import estimates, governing, learning, load_cases
from loadcrest.sources.tables import read_elements, read_results


def governing_load_sets(spark: SparkSession, source: str) -> DataFrame:
    """Rank load sets by the number of elements whose reinforcement they govern."""
    return governing.rank_load_sets(read_results(spark, source))


def database_contribution(spark: SparkSession, source: str) -> DataFrame:
    """Report which databases govern the envelope, which only tie, and how much it would decrease without each."""
    return governing.database_contribution(read_results(spark, source))


def top_three_load_cases(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three load sets per element and column, to show whether a maximum is an outlier."""
    return load_cases.get_top_load_cases(read_results(spark, source), places=3)


def covering_load_sets(
    spark: SparkSession, source: str, *, picks: int = 20
) -> DataFrame:
    """Select up to ``picks`` load sets that cover as much of the envelope as possible, to shorten later solver runs."""
    return governing.covering_load_sets(read_results(spark, source), picks)


def approx_metric_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of envelope values across elements, to choose a base mesh and assess how rare extremes are."""
    return estimates.estimate_metric_quantiles(read_results(spark, source))


def approx_percentile_envelope(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each element's 95th-percentile envelope alongside its maximum, to highlight isolated peaks."""
    return estimates.estimate_percentile_envelope(read_results(spark, source))


def approx_distinct_elements(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct element, load case and database counts per month and overall, to size an envelope run."""
    return estimates.estimate_distinct_counts(read_results(spark, source))


def learn_reinforcement_groups(
    spark: SparkSession, source: str, *, groups: int = 8
) -> DataFrame:
    """Cluster elements with similar envelopes into a few standard layouts, each sufficient for all its elements."""
    return learning.cluster_reinforcement(read_results(spark, source), groups)


def learn_missing_element_type(spark: SparkSession, source: str) -> DataFrame:
    """Train a shell/bar classifier on the results and predict the type of elements whose definitions lack one."""
    return learning.suggest_element_types(
        read_results(spark, source), read_elements(spark, source)
    )


def learn_missing_crack_width(spark: SparkSession, source: str) -> DataFrame:
    """Fit a regression of crack width on required steel and predict it for results from runs with no crack check."""
    return learning.estimate_crack_widths(read_results(spark, source))
