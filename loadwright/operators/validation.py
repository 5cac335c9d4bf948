"""Single-pass validation of delimited records across any number of layouts, and type casting.

The input has one row per line, with at least `table_name`, `line_number` and `line`. A valid record
needs only one regex match. Only rejected records are tokenized to diagnose the error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import fields
from loadwright.functions.sqltext import (
    Constant,
    array_literal,
    case_when,
    evaluate_once,
    literal,
    map_lookup,
    full_match,
)
from loadwright.functions.values import cast_to_column_type
from loadwright.specs import ColumnSpec, FileLayout

Layouts = Sequence[FileLayout]


class ErrorCode(IntEnum):
    """The reason a record is rejected, stored as `err_code` in the error log."""

    TOO_FEW_FIELDS = 1
    BAD_SHAPE = 2
    INVALID_VALUE = 3
    MISSING_REQUIRED = 4
    TOO_LONG = 5


# Error log message for each error code.
ERROR_REASONS = {
    ErrorCode.TOO_FEW_FIELDS: "too few fields",
    ErrorCode.BAD_SHAPE: "too many fields or unclosed quote",
    ErrorCode.INVALID_VALUE: "invalid value",
    ErrorCode.MISSING_REQUIRED: "null in required column",
    ErrorCode.TOO_LONG: "value too long",
}


def case_by_layout(layouts: Layouts, build_expr: Callable[[FileLayout], object]) -> str:
    """Build a SQL CASE expression that selects `build_expr(layout)` by each row's `table_name`."""
    tables_by_expr: dict[str, list[str]] = {}
    for layout in layouts:
        tables_by_expr.setdefault(str(build_expr(layout)), []).append(
            literal(layout.table.name)
        )
    *branches, (default, _) = tables_by_expr.items()
    return case_when(
        ((f"table_name IN ({', '.join(names)})", sql) for sql, names in branches),
        default,
    )


def column_attributes(
    layouts: Layouts, get_attribute: Callable[[ColumnSpec], Constant]
) -> str:
    """Build a SQL array of `get_attribute(column)` for the columns of each row's table."""
    return case_by_layout(
        layouts, lambda layout: array_literal(map(get_attribute, layout.table.columns))
    )


def column_attribute_at(
    layouts: Layouts, position: str, get_attribute: Callable[[ColumnSpec], Constant]
) -> str:
    """Return SQL for the element of `column_attributes` at a zero-based position."""
    return f"get({column_attributes(layouts, get_attribute)}, {position})"


def is_record(layouts: Layouts) -> Column:
    """Return a predicate matching non-empty lines after the header."""
    header_lines = case_by_layout(layouts, lambda layout: layout.header_lines)
    return F.expr(f"line_number > {header_lines} AND line != ''")


def tokenize_line(layouts: Layouts, line: str = "line") -> str:
    """Return SQL that splits a line into raw tokens, or yields null if its quoting is malformed."""
    return case_by_layout(layouts, lambda layout: fields.tokens(line, layout.delimiter))


def column_count(layouts: Layouts) -> str:
    """Return SQL for the number of columns in each row's table."""
    return case_by_layout(layouts, lambda layout: len(layout.table.columns))


def is_valid_line(layouts: Layouts) -> str:
    """Return a SQL predicate matching lines that parse as valid records."""
    return case_by_layout(
        layouts, lambda layout: fields.is_valid_record("line", layout)
    )


def flag_valid_records(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Add the `sound` flag: true for valid records, false for rejects, null for empty lines."""
    return lines_df.selectExpr(
        "*", f"IF(line = '', NULL, {is_valid_line(layouts)}) AS sound"
    )


def diagnose_rejects(flagged_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Add `err_code` and `colname` for the first error in each line `flag_valid_records` rejected.

    Errors take precedence in this order: BAD_SHAPE, TOO_FEW_FIELDS, the leftmost invalid column.
    """
    leading_valid_count = case_by_layout(
        layouts, lambda layout: fields.count_leading_valid_fields("line", layout)
    )
    is_strict = case_by_layout(layouts, lambda layout: not layout.fill_missing)
    num_columns = column_count(layouts)
    error_code = case_when(
        [
            ("sound IS NOT FALSE", "NULL"),
            (f"tokens IS NULL OR size(tokens) > {num_columns}", ErrorCode.BAD_SHAPE),
            (f"{is_strict} AND size(tokens) < {num_columns}", ErrorCode.TOO_FEW_FIELDS),
        ],
        _column_error_code(layouts, "get(tokens, accepted)", "accepted"),
    )
    error_position = case_when(
        [
            (f"err_code = {ErrorCode.TOO_FEW_FIELDS}", "size(tokens)"),
            (f"err_code > {ErrorCode.BAD_SHAPE}", "accepted"),
        ]
    )
    return (
        flagged_df.selectExpr(
            "*",
            f"IF(NOT sound, {tokenize_line(layouts)}, NULL) AS tokens",
            f"IF(NOT sound, {leading_valid_count}, NULL) AS accepted",
        )
        .selectExpr("*", f"{evaluate_once(error_code)} AS err_code")
        .selectExpr(
            "* EXCEPT (tokens, accepted)",
            f"{column_attribute_at(layouts, error_position, lambda column: column.name)} AS colname",
        )
    )


def classify_records(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Skip headers and empty lines, then apply `flag_valid_records` and `diagnose_rejects`."""
    return diagnose_rejects(
        flag_valid_records(lines_df.filter(is_record(layouts)), layouts), layouts
    )


def cast_records(
    valid_df: DataFrame, layout: FileLayout, *passthrough_cols: str
) -> DataFrame:
    """Parse already validated records into `passthrough_cols` followed by typed table columns."""
    cast_exprs = []
    for position, column in enumerate(layout.table.columns):
        text = fields.unquote_valid_token(f"token_{position}", column)
        cast_exprs.append(
            f"{cast_to_column_type(text, column, layout.time_formats)} AS `{column.name}`"
        )
    tokens = fields.tokens("line", layout.delimiter, check_quoting=False)
    return (
        valid_df.selectExpr(*passthrough_cols, f"{evaluate_once(tokens)} AS tokens")
        .selectExpr(
            *passthrough_cols,
            *(f"get(tokens, {i}) AS token_{i}" for i in range(len(cast_exprs))),
        )
        .selectExpr(*passthrough_cols, *cast_exprs)
    )


def parse_valid_records(
    lines_df: DataFrame, layout: FileLayout, *passthrough_cols: str
) -> DataFrame:
    """Apply `cast_records` to all valid records, even those in files that would fail to load."""
    return cast_records(
        lines_df.filter(is_record([layout])).filter(is_valid_line([layout])),
        layout,
        *passthrough_cols,
    )


def classify_fields(
    flagged_df: DataFrame, layouts: Layouts, *passthrough_cols: str
) -> DataFrame:
    """Explode flagged records into one row per column, each with a field-level error code.

    Records with malformed quoting or an invalid field count are skipped. The output columns are
    `passthrough_cols`, `table_name`, the zero-based `position`, the unquoted `text` and `err_code`.
    Missing trailing fields have null `text`.
    """

    def get_token_patterns(layout: FileLayout) -> list[str]:
        return [fields.token_pattern(column, layout) for column in layout.table.columns]

    # Columns of the same type share a pattern, so deduplicate patterns and look them up by index.
    patterns = list(
        dict.fromkeys(p for layout in layouts for p in get_token_patterns(layout))
    )
    pattern_indices = case_by_layout(
        layouts,
        lambda layout: array_literal(map(patterns.index, get_token_patterns(layout))),
    )
    is_valid_token = case_when(
        (f"pattern = {i}", full_match("token", p)) for i, p in enumerate(patterns)
    )
    error_code = _column_error_code(layouts, "token", "position")

    num_columns = column_count(layouts)
    fill_missing = case_by_layout(layouts, lambda layout: layout.fill_missing)
    padded_tokens = f"concat(tokens, array_repeat('', {num_columns} - size(tokens)))"
    record_cols = (*passthrough_cols, "table_name", "sound")
    return (
        flagged_df.selectExpr(
            *record_cols, f"{evaluate_once(tokenize_line(layouts))} AS tokens"
        )
        .filter(
            f"size(tokens) BETWEEN IF({fill_missing}, 1, {num_columns}) AND {num_columns}"
        )
        .selectExpr(*record_cols, f"posexplode({padded_tokens}) AS (position, token)")
        .selectExpr(
            "*", f"IF(sound, NULL, get({pattern_indices}, position)) AS pattern"
        )
        .selectExpr(
            *passthrough_cols,
            "table_name",
            "position",
            f"{fields.unquote('token')} AS text",
            f"IF(sound OR {is_valid_token}, NULL, {error_code}) AS err_code",
        )
    )


def get_error_reason(error_code_col: str) -> Column:
    """Map the error code in `error_code_col` to its error log message."""
    return map_lookup(error_code_col, ERROR_REASONS)


def is_over_error_budget(reject_count: Column, budget: Column) -> Column:
    """Return whether a file fails: it has at least one reject and has reached its error budget."""
    return reject_count >= F.greatest(budget, F.lit(1))


def _column_error_code(layouts: Layouts, token: str, position: str) -> str:
    """Return SQL for the error code of a token that is invalid for the column at `position`."""
    non_empty_error_code = column_attribute_at(
        layouts,
        position,
        lambda c: ErrorCode.TOO_LONG if c.is_text else ErrorCode.INVALID_VALUE,
    )
    return f"IF({token} != '', {non_empty_error_code}, {ErrorCode.MISSING_REQUIRED})"
