"""Check whether a previously issued or edited envelope still covers the results.

Both checks start from what the results require and also report anything they cannot compare, so an empty output
means the envelope is safe.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import (
    build_column_exprs,
    sql_literal,
    positions,
    unpivot_columns,
)
from loadcrest.functions.numbers import strict_number, whole_number
from loadcrest.layouts import (
    AREA_HEADERS,
    AREAS,
    FILE_KEY,
    METRICS,
    DEFAULT_CONVENTIONS,
    Conventions,
)
from loadcrest.operators import folder_envelopes, imports
from loadcrest.operators.database_rows import extract_standard_rows
from loadcrest.operators.envelopes import with_shear_sums
from loadcrest.operators.maxima import drop_null_element_ids, max_with_origin
from loadcrest.operators.skew import skew_aware_join
from loadcrest.operators.skips import list_skipped_items
from loadcrest.runtime.shared import checkpoint
from loadcrest.sources.semicolon import explode_lines, route_files, with_header
from loadcrest.sources.sqlite import scan_databases

# Relative tolerance: exported reals have 15 digits, so the sum of two may differ from the exported sum.
_EXPORT_TOLERANCE = 1e-13


def _union_findings(*findings: DataFrame) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    )


def find_changes_since_issue(
    issued_files: DataFrame,
    summaries: DataFrame,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Compare each issued envelope database, plain or summed, with one recomputed from its folder's summaries.

    Each differing cell yields a row with ``status`` 'changed'. ``is_raised`` is true if the value increased or was
    never issued, as for all cells of an empty issue. An element issued twice uses its lower values. The other
    statuses report what could not be compared: 'unreadable_issue', 'no_issue', 'mismatch' (with element and file)
    and 'unreadable_source'.
    """
    keys = [*FILE_KEY, "elem_id"]
    rows = extract_standard_rows(
        scan_databases(issued_files, with_outputs=True, tables=[names.envelope_table]),
        names=names,
    )
    issued = checkpoint(
        rows.groupBy(*keys).agg(
            *build_column_exprs("min({0})", METRICS), F.count("error").alias("errors")
        )
    )
    file_statuses = checkpoint(
        issued.groupBy(*FILE_KEY).agg(F.expr("sum(errors) = 0 AS is_readable"))
    )
    folder_statuses = checkpoint(folder_envelopes.validate_folders(summaries))
    valid_elements = folder_envelopes.get_validated_elements(
        summaries, folder_statuses, names
    )
    plain, summed = (
        folder_envelopes.envelope_table(valid_elements, is_summed, names).withColumn(
            "file_name", F.lit(name)
        )
        for name, is_summed in (
            (names.envelope_file, False),
            (names.summed_envelope_file, True),
        )
    )

    comparable = file_statuses.filter("is_readable").join(
        folder_statuses.filter("status = 'ok'"), "folder", "left_semi"
    )
    renamed = drop_null_element_ids(issued).withColumnsRenamed(
        {name: f"{name}_issued" for name in METRICS}
    )
    changed = (
        skew_aware_join(
            plain.union(summed).join(renamed, keys, "full"),
            comparable,
            FILE_KEY,
            "left_semi",
        )
        .select(
            *keys,
            unpivot_columns(
                METRICS, "metric", issued_value="{0}_issued", current_value="{0}"
            ),
        )
        .filter("NOT issued_value <=> current_value")
        .selectExpr(
            "*",
            "nvl(current_value > issued_value, issued_value IS NULL) AS is_raised",
            "'changed' AS status",
        )
    )
    mismatches = folder_statuses.filter("status = 'mismatch'")
    unissued_folders = folder_statuses.filter("element_count > 0").join(
        file_statuses, "folder", "left_anti"
    )
    unreadable_sources = list_skipped_items(summaries).filter(
        "reason IN ('unreadable_file', 'unreadable_table')"
    )
    return _union_findings(
        changed,
        file_statuses.filter("NOT is_readable").selectExpr(
            *FILE_KEY, "'unreadable_issue' AS status"
        ),
        unissued_folders.selectExpr("folder", "'no_issue' AS status"),
        mismatches.selectExpr(
            "folder", "first_file AS file_name", "first_elem_id AS elem_id", "status"
        ),
        unreadable_sources.selectExpr(
            *FILE_KEY, "'unreadable_source' AS status"
        ).distinct(),
    )


def _get_area_pairs(names: Conventions) -> dict[str, tuple[str, ...]]:
    """Return the shear pairs that are steel areas, the only metrics that can have a shortfall."""
    return {
        key: pair
        for key, pair in names.summed_metrics.items()
        if set(pair) <= set(AREAS)
    }


def _parse_result_lines(result_files: DataFrame, names: Conventions) -> DataFrame:
    """Split result files into lines, with key and area column positions in ``places``. Allows an empty last field."""
    header = F.transform("header", lambda name: F.regexp_replace(name, r"\A\ufeff", ""))
    files_with_header = with_header(result_files, keep_empty_last=True).withColumn(
        "header", header
    )
    files_with_positions = files_with_header.withColumn(
        "places",
        positions("header", [names.element_column, names.set_column, *AREA_HEADERS]),
    )
    return explode_lines(
        files_with_positions, *FILE_KEY, "places", keep_empty_last=True, spread=True
    )


def _compute_demands(lines: DataFrame, names: Conventions) -> DataFrame:
    """Compute the maximum ``value`` and its ``origin`` for each area column and shear sum, per folder and element.

    As when building an envelope, only strictly numeric fields are included.
    """
    fields = lines.withColumn("written", F.split("record", ";")).selectExpr(
        "folder",
        "file_name AS source_file",
        "line_no AS source_line",
        "transform(places, n -> get(written, n)) fields",
    )
    converted = fields.withColumns(
        {
            "keys": F.transform(F.slice("fields", 1, 2), whole_number),
            "areas": F.transform(F.slice("fields", 3, len(AREAS)), strict_number),
        }
    )
    area_exprs = (f"areas[{index}] AS {name}" for index, name in enumerate(AREAS))
    typed = converted.selectExpr(
        "*", "keys[0] AS elem_id", "keys[1] AS source_set_n", *area_exprs
    )
    origin_columns = ["source_file", "source_line", "source_set_n"]
    sum_columns = tuple(f"shear_sum_{key}" for key in _get_area_pairs(names))
    return drop_null_element_ids(
        max_with_origin(
            with_shear_sums(typed, _get_area_pairs(names)),
            ["folder", "elem_id"],
            AREAS + sum_columns,
            origin_columns,
        )
    )


def _parse_defined_elements(element_files: DataFrame, names: Conventions) -> DataFrame:
    """Return the elements listed in each folder's Elements files, flagging those that any file defines as a shell."""
    lines = explode_lines(with_header(element_files), "folder").filter("line_no > 1")
    fields = lines.select("folder", F.split("record", ";", 3).alias("fields"))
    grouped = fields.groupBy(
        "folder", whole_number(F.col("fields")[0]).alias("elem_id")
    )
    return drop_null_element_ids(
        grouped.agg(
            F.expr(
                f"bool_or(get(fields, 1) <=> {sql_literal(names.shell_type)}) AS is_shell"
            )
        )
    )


def _parse_edited_lines(envelope_files: DataFrame, names: Conventions) -> DataFrame:
    """Return the ``line`` an import would store per envelope file and element, or else the first rejected line."""
    lines = imports.parse_standard_table_lines(
        envelope_files, names.envelope_table, names
    )
    resolved_id = F.coalesce(
        "elem_id", whole_number(F.split_part("line_text", F.lit(";"), F.lit(2)))
    )
    line = F.struct(
        F.expr("reason IS NOT NULL AS is_lost"), "line_no", "elem_type", *AREAS
    )
    return drop_null_element_ids(
        lines.groupBy(*FILE_KEY, resolved_id.alias("elem_id")).agg(
            F.min(line).alias("line")
        )
    )


def _shortfall_cells(names: Conventions) -> Column:
    """Build an array of the area cells in the edited ``line`` that are below the row's required values."""
    required = {name: name for name in AREAS}
    for key, (first, second) in _get_area_pairs(names).items():
        required |= {
            first: f"if(is_summed, shear_sum_{key}, {first})",
            second: f"if(is_summed, NULL, {second})",
        }
    cells = (
        f"named_struct('required', {required[name]}, 'type', '{header}', 'given', line.{name})"
        for name, header in zip(AREAS, AREA_HEADERS)
    )
    is_shortfall = (
        f"greatest(cell.given, 0) < cell.required.value * (1 - {_EXPORT_TOLERANCE})"
    )
    return F.expr(f"filter(array({', '.join(cells)}), cell -> {is_shortfall})")


def find_shortfalls(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find where edited envelope files, once imported, would provide less steel than their folder's results require.

    ``finding`` is 'too_low' for a single cell; empty and non-numeric cells count as no steel. It is 'line_absent' or
    'line_lost' (rejected on import) for a whole element, reported with its maximum demand. Shells in a summed
    envelope file must cover the row-wise shear sum in direction 1. If the folder has Elements files, elements not
    listed in them are ignored. Inputs that cannot be compared are reported as 'unreadable_file', 'no_results' or
    'unreadable_line' (a result line whose fields do not match its header, so its demand is unknown).
    """
    routed_files = route_files(files, names).filter("db_name IS NOT NULL")
    table = F.col("table_name")
    is_empty = F.col("status").isin("unreadable", "empty")
    file_metadata = checkpoint(
        routed_files.select(
            *FILE_KEY, "db_name", table, is_empty.alias("is_empty")
        ).distinct()
    )
    envelopes = file_metadata.filter(
        (table == names.envelope_table) & ~F.col("is_empty")
    ).select(*FILE_KEY, "db_name")
    results = _parse_result_lines(
        routed_files.filter(~table.isin(*names.standard_tables)), names
    )
    demands = checkpoint(_compute_demands(results.filter("reason IS NULL"), names))
    defined_elements = checkpoint(
        _parse_defined_elements(
            routed_files.filter(table == names.elements_table), names
        )
    )

    folders_with_elements = defined_elements.selectExpr(
        "folder", "true AS has_elements"
    ).distinct()
    enriched_demands = skew_aware_join(
        demands.join(defined_elements, ["folder", "elem_id"], "left"),
        folders_with_elements,
        ["folder"],
        "left",
    )
    is_shell = F.expr(
        f"nvl(is_shell, string(line.elem_type) <=> {sql_literal(names.shell_type)})"
    )
    compared = (
        skew_aware_join(
            enriched_demands.filter("is_shell IS NOT NULL OR has_elements IS NULL"),
            envelopes,
            ["folder"],
        )
        .join(_parse_edited_lines(files, names), [*FILE_KEY, "elem_id"], "left")
        .withColumn(
            "is_summed",
            (F.col("db_name") == names.summed_envelope_file.removesuffix(".db"))
            & is_shell,
        )
        .withColumn("cells", _shortfall_cells(names))
    )
    shortfalls = compared.selectExpr(
        "*",
        "explode(if(NOT line.is_lost, cells, slice(sort_array(cells, false), 1, 1))) cell",
    )
    findings = shortfalls.selectExpr(
        *FILE_KEY,
        "CASE WHEN line IS NULL THEN 'line_absent' WHEN line.is_lost THEN 'line_lost' ELSE 'too_low' END AS finding",
        "elem_id AS element_id",
        "line.line_no",
        "cell.type AS reinforcement_type",
        "cell.given AS edited_value",
        "cell.required.value AS required_value",
        "cell.required.origin.*",
    )
    envelopes_without_results = skew_aware_join(
        envelopes, demands.select("folder").distinct(), ["folder"], "left_anti"
    )
    malformed_lines = results.filter("reason = 'field_count' AND places[0] >= 0")
    return _union_findings(
        findings,
        file_metadata.filter("is_empty").selectExpr(
            *FILE_KEY, "'unreadable_file' AS finding"
        ),
        envelopes_without_results.selectExpr(*FILE_KEY, "'no_results' AS finding"),
        malformed_lines.selectExpr(
            *FILE_KEY, "line_no", "'unreadable_line' AS finding"
        ),
    )
