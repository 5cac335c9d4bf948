"""Map fields to columns by header name instead of by position.

A positional load rejects files with an added column or a different delimiter, and silently loads
reordered fields into the wrong columns. This module rewrites such records into the declared layout
so that the standard validation rules apply. Each file uses one of three read modes:

    by name      Line 1 names every required column but differs from the declared header.
    no header    Line 1 is a valid record, and is loaded instead of being skipped.
    positional   All other files, including those with the declared header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadwright.functions import fields
from loadwright.functions.sqltext import array_literal, case_when, literal
from loadwright.operators.validation import (
    Layouts,
    column_attributes,
    is_valid_line,
    tokenize_line,
    case_by_layout,
)
from loadwright.sources.lines import filter_data_files, read_landed_lines
from loadwright.specs import COMMON_DELIMITERS, FileLayout


def resolve_headers(landed_files: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the landed data files with their read mode (`reading`) and column mapping (`binding`).

    `binding` is set only for files read by name. It holds the file's `delimiter`, the header's field
    count (`width`), and each table column's 1-based header position (`places`), or 0 if missing.
    """
    if any(layout.multiline or layout.header_lines != 1 for layout in layouts):
        raise ValueError(
            "reading by name needs one header line and one line per record"
        )
    declared_names = column_attributes(layouts, lambda column: column.name.lower())
    required_names = column_attributes(
        layouts, lambda column: column.name.lower() if column.required else ""
    )
    candidates = rf"""transform(
        array_prepend({array_literal(COMMON_DELIMITERS)}, {_delimiter_expr(layouts)}),
        mark -> struct(
            mark AS delimiter,
            transform(split(line, '\\Q' || mark), name -> lower(trim(BOTH ' "' FROM name))) AS names
        )
    )"""
    is_valid_header = f"""
        arrays_overlap(header.names, {declared_names})
        AND size(array_except(array_remove({required_names}, ''), header.names)) = 0
        AND array_distinct(header.names) = header.names
    """
    matches_layout = f"header.delimiter = {_delimiter_expr(layouts)} AND header.names = {declared_names}"
    read_mode = case_when(
        [
            (f"NOT ({matches_layout})", "'by name'"),
            (
                f"header IS NULL AND line != '' AND {is_valid_line(layouts)}",
                "'no header'",
            ),
        ],
        "'positional'",
    )
    column_mapping = f"""struct(
        header.delimiter AS delimiter,
        size(header.names) AS width,
        transform({declared_names}, name -> int(array_position(header.names, name))) AS places
    )"""
    return (
        filter_data_files(landed_files, layouts)
        .selectExpr("*", f"{fields.first_line('content')} AS line")
        .selectExpr(
            "*", f"get(filter({candidates}, header -> {is_valid_header}), 0) AS header"
        )
        .selectExpr("*", f"{read_mode} AS reading")
        .selectExpr("*", f"IF(reading = 'by name', {column_mapping}, NULL) AS binding")
        .drop("line", "header")
    )


def align_records_to_layout(files: DataFrame, layouts: Layouts) -> DataFrame:
    """Rewrite the records of files from `resolve_headers` to match the declared layout.

    Missing columns are filled with their default or null, and unknown columns are dropped.
    Records with malformed quoting or the wrong field count keep that error.
    """
    delimiter = _delimiter_expr(layouts)

    def swap_delimiters(text: str) -> str:
        """Return SQL that swaps the file's delimiter and the declared delimiter in `text`."""
        return f"translate({text}, binding.delimiter || {delimiter}, {delimiter} || binding.delimiter)"

    def build_defaults_expr(layout: FileLayout) -> str:
        tokens = (
            (
                "''"
                if column.default is None
                else fields.quoted(f"string({column.default})")
            )
            for column in layout.table.columns
        )
        return f"array({', '.join(tokens)})"

    fill_value = case_by_layout(
        layouts, lambda layout: "''" if layout.fill_missing else "NULL"
    )
    reordered_tokens = f"""zip_with(
        binding.places,
        {case_by_layout(layouts, build_defaults_expr)},
        (place, absent) -> IF(
            place = 0, absent, coalesce({swap_delimiters("get(tokens, place - 1)")}, {fill_value})
        )
    )"""
    needs_quotes = f"""contains(token, {delimiter}) AND NOT startswith(token, '"')"""
    escaped_tokens = f"transform({reordered_tokens}, token -> IF({needs_quotes}, {fields.quoted('token')}, token))"
    extra_tokens = "slice(tokens, binding.width + 1, size(tokens))"
    aligned_line = (
        f"nullif(array_join(concat({escaped_tokens}, {extra_tokens}), {delimiter}), '')"
    )
    record = case_when(
        [
            (
                "binding IS NOT NULL",
                f"coalesce({aligned_line}, {swap_delimiters('line')})",
            ),
            ("line_number = 1", fields.first_line("line")),
        ],
        "line",
    )
    tokens = (
        f"IF(binding IS NULL, NULL, {tokenize_line(layouts, swap_delimiters('line'))})"
    )
    return (
        read_landed_lines(files, layouts, "reading", "binding")
        .filter("line != '' AND (line_number > 1 OR reading = 'no header')")
        .selectExpr("*", f"{tokens} AS tokens")
        .selectExpr("file_id", "table_name", "line_number", f"{record} AS line")
    )


def _delimiter_expr(layouts: Layouts) -> str:
    return case_by_layout(layouts, lambda layout: literal(layout.delimiter))
