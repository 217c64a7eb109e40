"""Compute the envelope for each folder of solver databases.

A single scan aggregates definitions and results into one *summary* per element. Validation results, the Elements
table and both envelope variants are derived from these summaries, which avoids joining the raw result rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.errors import ElementMismatchError
from loadcrest.functions.columns import (
    bitmask,
    build_column_exprs,
    sql_literal,
    positions,
)
from loadcrest.functions.numbers import leading_integer
from loadcrest.layouts import (
    ELEMENT_FIELDS,
    METRICS,
    PROPERTIES,
    RESULT_KEY_FIELDS,
    DEFAULT_CONVENTIONS,
    Conventions,
)
from loadcrest.operators.database_rows import extract_keyed_rows, extract_standard_rows
from loadcrest.operators.envelopes import (
    has_any_metric,
    to_standard_layout,
    with_shear_sums,
    apply_shell_shear_sums,
)
from loadcrest.operators.skew import skew_aware_join
from loadcrest.operators.typed_fields import with_typed_fields
from loadcrest.sources.sqlite import fifteen_digits, scan_databases

_SUMMARY_KEY = ("elem_id", "folder", "skip")
VALIDATION_COLUMNS = (
    "folder",
    "status",
    "element_count",
    "conflicting_elements",
    "first_elem_id",
    "first_file",
)
# Canonical form of an Elements row: (column, text) pairs sorted by column, with null replaced by ''.
DEFINITION_SQL = "sort_array(zip_with(columns, texts, (n, t) -> named_struct('name', n, 'text', nvl(t, ''))))"


def _summarize(
    rows: DataFrame, measures: Sequence[str], names: Conventions
) -> DataFrame:
    """Aggregate rows into each element's first ``definition``, first ``mismatch`` and maxima (``results``)."""
    is_definition_sql = (
        f"table_name = {sql_literal(names.elements_table)} AND elem_id IS NOT NULL"
    )
    definition_columns = {
        "definition": f"if({is_definition_sql}, {DEFINITION_SQL}, NULL)",
        "file_name": f"if({is_definition_sql}, file_name, NULL)",
    }
    # Grouping by file keeps all aggregates numeric, so Spark uses hash aggregation instead of sorting the result rows.
    aggregated = (
        rows.withColumns(
            {name: F.expr(sql) for name, sql in definition_columns.items()}
        )
        .groupBy(*_SUMMARY_KEY, *definition_columns)
        .agg(
            F.min("row_ord").alias("row_ord"), *build_column_exprs("max({0})", measures)
        )
    )
    variants = aggregated.groupBy(*_SUMMARY_KEY, "definition").agg(
        F.expr("min(nvl2(definition, struct(file_name, row_ord), NULL)) AS place"),
        F.first(F.struct(*measures)).alias("results"),
    )
    # Only three rows are needed: the results row, whose null ``place`` sorts first, and the first two definitions.
    row_number = F.row_number().over(Window.partitionBy(*_SUMMARY_KEY).orderBy("place"))
    first_variants = (
        variants.withColumn("rank", row_number)
        .filter("rank <= 3")
        .groupBy(*_SUMMARY_KEY)
    )
    return first_variants.agg(
        F.expr("min_by(definition, place) AS definition"),
        F.expr("get(sort_array(collect_list(place)), 1) AS mismatch"),
        F.expr("max(if(place IS NULL, results, NULL)) AS results"),
    )


def summarize_definitions(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Build summaries from the Elements tables only, for jobs that do not need results."""
    output_databases = names.output_databases
    elements_table_name = names.elements_table
    blocks = scan_databases(
        files,
        outputs=output_databases,
        tables=[elements_table_name],
        real_format=fifteen_digits,
    )
    return _summarize(
        extract_keyed_rows(blocks, "columns", names=names), [], names
    ).drop("results")


def summarize_elements(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Build summaries whose ``results`` struct contains the 26 maxima, the shear sums and ``has_value``."""
    output_databases = names.output_databases
    elements_table_name = names.elements_table
    blocks = scan_databases(
        files,
        outputs=output_databases,
        real_format=fifteen_digits,
        formatted_table=elements_table_name,
    )
    numeric_key_count_sql = " + ".join(
        f"nvl2(get(numbers, places[{index}]), 1, 0)"
        for index in range(len(RESULT_KEY_FIELDS))
    )
    has_non_key_number = F.expr(
        f"array_size(array_compact(numbers)) > {numeric_key_count_sql}"
    )
    rows = with_shear_sums(
        extract_standard_rows(blocks, "columns", names=names), names.summed_metrics
    )
    measures = [
        *METRICS,
        *(f"shear_sum_{end}" for end in names.summed_metrics),
        "has_value",
    ]
    return _summarize(
        rows.withColumn("has_value", has_any_metric() | has_non_key_number),
        measures,
        names,
    )


def validate_folders(summaries: DataFrame) -> DataFrame:
    """Return ``VALIDATION_COLUMNS`` per folder: status ('ok' or 'mismatch'), element counts and the first mismatch.

    If the summaries include results, bit n of ``metrics_found`` is set when metric n has a value in the folder.
    """
    first_mismatch_sql = "min(if(mismatch IS NULL, NULL, struct(mismatch, elem_id)))"
    agg_sql = [
        "if(count(mismatch) = 0, 'ok', 'mismatch') AS status",
        "count(definition) AS element_count",
        "count(mismatch) AS conflicting_elements",
        f"{first_mismatch_sql}.elem_id AS first_elem_id",
        f"{first_mismatch_sql}.mismatch.file_name AS first_file",
    ]
    agg_exprs = [F.expr(sql) for sql in agg_sql]
    if "results" in summaries.columns:
        non_null_mask = bitmask(f"results.{name} IS NOT NULL" for name in METRICS)
        agg_exprs.append(
            F.bit_or(
                F.when(F.col("definition").isNull(), 0).otherwise(non_null_mask)
            ).alias("metrics_found")
        )
    return summaries.groupBy("folder").agg(*agg_exprs)


def raise_on_folder_mismatch(validation_results: DataFrame) -> None:
    """Raise ``ElementMismatchError`` with the element ID and file name if any folder has a mismatch."""
    if (
        mismatch := validation_results.filter("status = 'mismatch'")
        .orderBy("folder")
        .first()
    ):
        raise ElementMismatchError(
            f"Element {mismatch.first_elem_id} in {mismatch.first_file!r} of folder {mismatch.folder!r} differs from its first row."
        )


def get_validated_elements(
    summaries: DataFrame,
    validation_results: DataFrame,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the defined elements from valid folders, with their 16 standard values as strings in ``fields``."""
    valid_elements = skew_aware_join(
        summaries.filter("definition IS NOT NULL"), validation_results, ["folder"]
    ).filter("status = 'ok'")
    fields_sql = ", ".join(
        f"get(texts, places[{index}])" for index in range(len(ELEMENT_FIELDS))
    )
    return (
        valid_elements.selectExpr(
            "*", "definition.name AS names", "definition.text AS texts"
        )
        .withColumn(
            "places",
            positions("names", (field.header for field in names.spelt(ELEMENT_FIELDS))),
        )
        .withColumn("fields", F.expr(f"array({fields_sql})"))
        .drop(
            "definition",
            "names",
            "texts",
            "places",
            "skip",
            "mismatch",
            *VALIDATION_COLUMNS[1:],
        )
    )


def elements_table(valid_elements: DataFrame) -> DataFrame:
    """Cast validated elements to the standard schema. Missing columns and unparseable values become null."""
    typed = with_typed_fields(valid_elements.select("folder", "fields"), ELEMENT_FIELDS)
    return typed.select("folder", "elem_id", *PROPERTIES)


def envelope_table(
    valid_elements: DataFrame,
    summed: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build the envelope for elements with at least one value and shells with at least one result row.

    A metric that is null throughout the folder stays null, even where summing would populate it.
    """
    raw_type = F.col("fields")[1 + PROPERTIES.index("elem_type")]
    is_shell = raw_type == names.shell_type
    maxima = (
        valid_elements.filter("results IS NOT NULL")
        .select("*", "results.*", leading_integer(raw_type).alias("elem_type"))
        .filter(F.col("has_value") | is_shell)
    )
    if summed:
        shear_columns = [
            name for pair in names.summed_metrics.values() for name in pair
        ]
        masked_shear_exprs = {
            name: F.expr(
                f"if(bit_get(metrics_found, {METRICS.index(name)}) = 1, {name}, NULL)"
            )
            for name in shear_columns
        }
        maxima = apply_shell_shear_sums(
            maxima, is_shell, names.summed_metrics
        ).withColumns(masked_shear_exprs)
    return to_standard_layout(maxima, "folder")
