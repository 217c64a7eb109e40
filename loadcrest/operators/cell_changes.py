"""Cell-by-cell comparison of two versions of the same databases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import sql_literal
from loadcrest.layouts import DEFAULT_CONVENTIONS, Conventions
from loadcrest.sources.sqlite import block_rows, scan_databases

_TABLE_KEY = ("folder", "file_name", "table_name")
_ELEMENT_KEY = (*_TABLE_KEY, "elem_id")
# Rows without an integer id are keyed by their position in the table.
_ROW_KEY = (*_ELEMENT_KEY, "keyless_place")


def _build_cell_maps(
    files: DataFrame, output_column: str, element_column: str
) -> DataFrame:
    """Return each row's key and a map from column name to the cell's exact text and numeric value, if any."""
    rows = block_rows(
        scan_databases(files, with_outputs=True, real_format=repr),
        *_TABLE_KEY,
        "columns",
    )
    cells = "zip_with(texts, numbers, (text, number) -> named_struct('text', text, 'number', number))"
    elem_id = f"get(integers, int(array_position(columns, {sql_literal(element_column)})) - 1)"
    return rows.filter("row_ord IS NOT NULL").selectExpr(
        *_TABLE_KEY,
        f"{elem_id} AS elem_id",
        f"if({elem_id} IS NULL, row_ord, NULL) AS keyless_place",
        f"map_from_arrays(columns, {cells}) AS {output_column}",
    )


def find_changed_cells(
    before: DataFrame, after: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return the cells that differ between two sets of database files. Tables must have one row per elemId.

    Rows are matched by folder, file, table and elemId, cells by column name, numbers by value. ``change`` is
    'row_lost', 'row_added', 'null_became_empty', 'digits_lost' (equal to 14 digits) or 'value_changed'.
    """
    old_rows = _build_cell_maps(before, "old_cells", names.element_column).alias(
        "before"
    )
    new_rows = _build_cell_maps(after, "new_cells", names.element_column).alias("after")
    joined = old_rows.join(
        new_rows,
        F.expr(" AND ".join(f"before.{key} <=> after.{key}" for key in _ROW_KEY)),
        "full",
    )
    cell_pairs = "map_zip_with(nvl(old_cells, map()), nvl(new_cells, map()), (_, a, b) -> named_struct('old', a, 'new', b))"
    is_unchanged = (
        "nvl(cell.old.number = cell.new.number, cell.old.text <=> cell.new.text)"
    )
    changed_cells = joined.selectExpr(
        *(f"nvl(before.{key}, after.{key}) AS {key}" for key in _ELEMENT_KEY),
        "CASE WHEN new_cells IS NULL THEN 'row_lost' WHEN old_cells IS NULL THEN 'row_added' END AS row_change",
        f"map_filter({cell_pairs}, (_, cell) -> NOT {is_unchanged}) AS differing",
    ).selectExpr(
        *_ELEMENT_KEY, "row_change", "explode(differing) AS (column_name, cell)"
    )
    change_type = """CASE
        WHEN row_change IS NOT NULL THEN row_change
        WHEN cell.old.text IS NULL AND cell.new.text = '' THEN 'null_became_empty'
        WHEN abs(cell.old.number - cell.new.number) < 1e-14 * abs(cell.old.number) THEN 'digits_lost'
        ELSE 'value_changed'
    END AS change"""
    value_exprs = ["cell.old.text AS old_value", "cell.new.text AS new_value"]
    return changed_cells.selectExpr(
        *_ELEMENT_KEY, "column_name", change_type, *value_exprs
    )
