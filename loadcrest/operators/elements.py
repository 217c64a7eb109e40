"""Validate, reconcile and register element definitions ingested from multiple databases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.errors import ElementMismatchError
from loadcrest.functions.columns import unpivot_columns
from loadcrest.layouts import PROPERTIES, PROPERTY_FIELDS, SHELL_ELEMENT_TYPE
from loadcrest.operators.maxima import get_first_rows, drop_null_element_ids
from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime.shared import checkpoint

# Element rows that match on these columns are duplicates. Ascending order determines an element's first row.
ELEMENT_ORDER = ("source_db", "row_ord")
CONFLICT_COLUMNS = ("elem_id", "source_db", "differing_db")

# Adding zero normalizes -0.0 to 0.0, so equal numbers have the same string representation.
_COMPARISON_TEMPLATES = {
    "INT": "{0}",
    "REAL": "nanvl({0}, NULL) + 0D",
    "TEXT": "nullif({0}, '')",
}


def definition() -> Column:
    """Return the 15 properties as a comparable struct, with NaN and empty grades normalized to null."""
    fields = (
        f"{_COMPARISON_TEMPLATES[field.type].format(field.name)} AS {field.name}"
        for field in PROPERTY_FIELDS
    )
    return F.expr(f"struct({', '.join(fields)})")


def verify_elements(element_rows: DataFrame) -> DataFrame:
    """Return one row per element with its properties and a ``verified`` flag, true if all its rows match.

    For a conflicting element, ``source_db`` and ``differing_db`` identify the sources of two differing rows.
    """
    # All definitions match if and only if min equals max, and both support map-side aggregation.
    definitions = drop_null_element_ids(element_rows).withColumn(
        "stated", F.struct(definition().alias("properties"), "source_db")
    )
    bounds = definitions.groupBy("elem_id").agg(
        F.min("stated").alias("low"), F.max("stated").alias("high")
    )
    return bounds.selectExpr(
        "elem_id",
        "low.properties.*",
        "low.properties <=> high.properties AS verified",
        "low.source_db",
        "high.source_db AS differing_db",
    )


def require_verified(validation_results: DataFrame) -> None:
    """Raise ``ElementMismatchError`` if ``verify_elements`` found conflicting definitions."""
    if (
        conflict := validation_results.filter("NOT verified")
        .select(*CONFLICT_COLUMNS)
        .orderBy("elem_id")
        .first()
    ):
        raise ElementMismatchError(
            f"Element {conflict.elem_id} differs between {conflict.source_db!r} and {conflict.differing_db!r}."
        )


def get_first_definitions(element_rows: DataFrame, *properties: str) -> DataFrame:
    """Return ``properties``, source_db and row_ord from each element's first row."""
    rows = drop_null_element_ids(element_rows).select(
        "elem_id", *properties, *ELEMENT_ORDER
    )
    return get_first_rows(rows, ["elem_id"], ELEMENT_ORDER)


def get_consistent_types(element_rows: DataFrame) -> DataFrame:
    """Return each element's ``elem_type`` if it is the same in all its rows, otherwise null."""
    consistent_type_sql = "if(count(elem_type) = count(*) AND min(elem_type) = max(elem_type), min(elem_type), NULL) AS elem_type"
    return (
        drop_null_element_ids(element_rows)
        .groupBy("elem_id")
        .agg(F.expr(consistent_type_sql))
    )


def get_shell_ids(element_rows: DataFrame) -> DataFrame:
    """Return the IDs of elements whose rows all have the shell type."""
    return (
        get_consistent_types(element_rows)
        .filter(F.col("elem_type") == SHELL_ELEMENT_TYPE)
        .select("elem_id")
    )


def deduplicate_elements(element_rows: DataFrame) -> DataFrame:
    """Deduplicate on elem_id like a SQL unique key, keeping the first row per ID and all rows with a null ID.

    ``later_rows`` counts the distinct rows dropped in favor of each retained row.
    """
    columns = ["elem_id", *PROPERTIES, *ELEMENT_ORDER]
    null_id_key = F.when(F.col("elem_id").isNull(), F.struct(*ELEMENT_ORDER))
    rows = element_rows.select(*columns).distinct().withColumn("alone", null_id_key)
    deduplicated = get_first_rows(
        rows, ["elem_id", "alone"], ELEMENT_ORDER, F.expr("count(*) - 1 AS later_rows")
    )
    return deduplicated.select(*columns, "later_rows")


def find_property_conflicts(element_rows: DataFrame) -> DataFrame:
    """Return each element's conflicting properties, using its first row as the baseline."""
    rows = drop_null_element_ids(element_rows).select(
        "elem_id", *ELEMENT_ORDER, definition().alias("definition")
    )
    # Most elements are consistent, so only unpivot those with conflicts.
    conflicting_ids = (
        verify_elements(element_rows).filter("NOT verified").select("elem_id")
    )
    unpivoted = (
        skew_aware_join(rows, conflicting_ids, ["elem_id"], "left_semi")
        .distinct()
        .select(
            "elem_id",
            F.struct(*ELEMENT_ORDER).alias("place"),
            unpivot_columns(
                PROPERTIES, "property_name", value="string(definition.{0})"
            ),
        )
    )
    property_keys = ["elem_id", "property_name"]
    value_counts = checkpoint(
        unpivoted.groupBy(*property_keys, "value").agg(
            F.min("place").alias("place"), F.count("*").alias("rows")
        )
    )
    totals = value_counts.groupBy(*property_keys).agg(
        F.count("*").alias("value_count"),
        F.min("place.source_db").alias("first_db"),
        (F.sum("rows") - F.min_by("rows", "place")).alias("differing_rows"),
    )
    ranked = value_counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*property_keys).orderBy("place"))
    )
    return totals.join(
        ranked.filter("rank = 2").selectExpr(
            *property_keys, "place.source_db AS differing_db"
        ),
        property_keys,
    )


def build_registry_entries(element_rows: DataFrame) -> DataFrame:
    """Build one registry entry per element from the ID, properties and source_db of its first row."""
    return get_first_definitions(element_rows, *PROPERTIES).select(
        "elem_id", *PROPERTIES, "source_db"
    )


def refused_rows(registry: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the distinct batch rows that conflict with an existing registry entry."""
    entries = registry.select("elem_id", definition().alias("definition")).select(
        "elem_id", "definition.*"
    )
    registered = entries.withColumnsRenamed(
        {name: f"registered_{name}" for name in PROPERTIES}
    )
    registered_definition = F.expr(
        f"struct({', '.join(f'registered_{name} AS {name}' for name in PROPERTIES)})"
    )
    columns = ["elem_id", *PROPERTIES, *ELEMENT_ORDER]
    joined = skew_aware_join(
        drop_null_element_ids(batch).select(*columns), registered, ["elem_id"]
    )
    return (
        joined.filter(~definition().eqNullSafe(registered_definition))
        .select(*columns)
        .distinct()
    )


def classify_merge_outcomes(
    registry: DataFrame, is_inserted: Column, batch: DataFrame, rejected_rows: DataFrame
) -> DataFrame:
    """Label each registry entry with its merge outcome: 'conflict', 'inserted', 'confirmed' or 'untouched'.

    ``is_inserted`` is true for the ``registry`` rows inserted by this batch.
    """
    rejection_flags = (
        drop_null_element_ids(batch)
        .selectExpr("elem_id", "0L AS refusal")
        .union(rejected_rows.selectExpr("elem_id", "1L"))
    )
    rejected_count = F.col("refusals")
    outcome = (
        F.when(rejected_count > 0, "conflict")
        .when(is_inserted, "inserted")
        .when(rejected_count == 0, "confirmed")
        .otherwise("untouched")
    )
    return registry.join(
        rejection_flags.groupBy("elem_id").agg(F.sum("refusal").alias("refusals")),
        "elem_id",
        "left",
    ).select(
        "elem_id",
        *PROPERTIES,
        "source_db",
        F.expr("nvl(refusals, 0) AS refused_rows"),
        outcome.alias("outcome"),
    )
