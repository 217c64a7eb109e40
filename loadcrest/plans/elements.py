"""Jobs that process the element definitions in a dataset's element_rows table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.operators import elements
from loadcrest.operators.maxima import written_before
from loadcrest.plans.reports import CUTOFF
from loadcrest.sinks.store import Store, append, replace
from loadcrest.sources.tables import read_elements


def elements_keep_first(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate by element key, keeping each element's first row and counting the dropped duplicates."""
    return elements.deduplicate_elements(read_elements(spark, source))


def element_property_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return every element property that conflicts across databases, not just the first mismatch."""
    return elements.find_property_conflicts(read_elements(spark, source))


def merge_element_registry(
    spark: SparkSession, source: str, output: str | None = None, *, cutoff: str = CUTOFF
) -> DataFrame:
    """Merge definitions written on or after ``cutoff`` into ``registry``, inserting new elements and rejecting updates.

    If the registry does not exist, it is initialised from the older rows. Appends rejected rows to ``refused`` and
    returns every entry with its outcome. Each entry records the batch that inserted it, so the merge is idempotent.
    """
    store = Store(spark, output)
    element_rows = read_elements(spark, source)
    if "registry" not in store:
        initial_entries = elements.build_registry_entries(
            element_rows.filter(written_before(cutoff))
        )
        store.publish(registry=replace(initial_entries.withColumn("batch", F.lit(""))))
    batch = element_rows.filter(~written_before(cutoff))
    existing = store.read("registry")
    new_entries = elements.build_registry_entries(batch).join(
        existing, "elem_id", "left_anti"
    )
    inserted = store.stage("registry", new_entries.withColumn("batch", F.lit(cutoff)))
    registry = existing.union(store.read(inserted))
    rejected = store.stage("refused", elements.refused_rows(registry, batch))
    newly_rejected = (
        store.read(rejected).subtract(store.read("refused"))
        if "refused" in store
        else rejected
    )
    store.publish(registry=append(inserted), refused=append(newly_rejected))
    return elements.classify_merge_outcomes(
        registry, F.col("batch") == cutoff, batch, store.read(rejected)
    )
