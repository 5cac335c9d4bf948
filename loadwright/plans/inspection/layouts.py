"""Infer layouts for files that have no declared layout or fail to load with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import fields
from loadwright.functions.sqltext import case_when, evaluate_once, literal, full_match
from loadwright.functions.values import time_pattern, value_pattern
from loadwright.operators.validation import Layouts
from loadwright.operators.versions import get_last_row_per_key
from loadwright.plans.inspection.files import dry_run
from loadwright.sources.lines import split_content_lines, filter_files
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.specs import COMMON_DELIMITERS, ISO_TIME, ColumnSpec
from loadwright.storage.scratch import materialize
from loadwright.tickets import LAYOUTS, MONTH_FIRST_TIME

# Timestamp formats that layout inference can detect.
TIME_FORMATS = (
    ISO_TIME,
    MONTH_FIRST_TIME,
    f"{ISO_TIME}.SSSSSS",
    "yyyy-MM-dd'T'HH:mm:ss",
    "d.M.yyyy H:mm:ss",
)

# Candidate (type, time format) pairs. Earlier entries take precedence when match counts are close.
_CANDIDATE_TYPES = (
    *((sql_type, None) for sql_type in ("BIGINT", "DECIMAL(18,2)", "BOOLEAN", "DATE")),
    *(("TIMESTAMP_NTZ", time_format) for time_format in TIME_FORMATS),
)
_NEAR_BEST_RATIO = 0.9


def infer_layouts(files: DataFrame) -> DataFrame:
    """Infer a layout for each non-empty file (`file_id`, `content`) using all of its lines.

    Failed files contain dirty data, so inference is frequency-based. The most common delimiter and
    column count are chosen, and `fitting_lines` counts the matching lines. Each column gets a type
    that matches a majority of its values, falling back to text. The first line is treated as a
    header if it mostly fails to match the inferred types.
    """
    lines = materialize(
        split_content_lines(files)
        .withColumn("line", F.expr(r"trim(LEADING '\uFEFF' FROM line)"))
        .selectExpr("file_id", "line_number = 1 AS is_first", "line")
        .filter("line != ''")
    )
    file_formats = materialize(_infer_delimiter_and_width(lines))
    column_struct = "struct(position, heading, column_type, time_format)"
    file_schemas = (
        _infer_column_types(lines.join(file_formats, "file_id"))
        .groupBy("file_id")
        .agg(
            F.expr(f"sort_array(collect_list({column_struct})) AS columns"),
            F.expr("count_if(NOT first_fits) > count_if(first_fits) AS has_header"),
        )
    )
    return file_formats.join(file_schemas, "file_id").selectExpr(
        "file_id",
        "delimiter",
        "has_header",
        "column_count",
        "fitting_lines",
        "transform(columns, c -> coalesce(IF(has_header, trim(c.heading), NULL),"
        " 'column_' || (c.position + 1))) AS column_names",
        "columns.column_type AS column_types",
        "get(array_compact(columns.time_format), 0) AS time_format",
    )


def infer_unloadable_file_layouts(landed: DataFrame, layouts: Layouts) -> DataFrame:
    """Return each 'undeclared' or 'failed' file with its inferred layout, or nulls if empty."""
    statuses = dry_run(landed, layouts).select("file_id", "status")
    unloadable = materialize(
        landed.join(statuses, "file_id", "left")
        .selectExpr("file_id", "file_name", "coalesce(status, 'undeclared') AS reason")
        .filter("reason != 'loaded'")
    )
    return unloadable.join(
        infer_layouts(filter_files(landed, unloadable)), "file_id", "left"
    )


def infer_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the delimiter, header, time format and column types of files that do not load."""
    return infer_unloadable_file_layouts(
        read_table(spark, data_dir, LANDED_FILES), LAYOUTS
    )


def _infer_delimiter_and_width(lines: DataFrame) -> DataFrame:
    """Pick each file's most common delimiter and column count, weighting "no delimiter" by half."""
    candidates = [
        f"{literal(delimiter)}, array_size({fields.tokens('line', delimiter)})"
        for delimiter in COMMON_DELIMITERS
    ]
    scores = (
        lines.selectExpr(
            "file_id",
            f"stack({len(candidates) + 1}, {', '.join(candidates)}, NULL, 1) AS (delimiter, column_count)",
        )
        .filter("column_count > 1 OR delimiter IS NULL")
        .groupBy("file_id", "delimiter", "column_count")
        .agg(F.count("*").alias("fitting_lines"))
        .withColumn("votes", F.expr("fitting_lines * IF(delimiter IS NULL, 1, 2)"))
    )
    return get_last_row_per_key(scores, ["file_id"], ["votes", "column_count"]).drop(
        "votes"
    )


def _infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the type for each file and column position.

    Also returns the first line's value (`heading`) and whether it matches that type.
    """
    split_cases = (
        (f"delimiter = {literal(delimiter)}", fields.tokens("line", delimiter))
        for delimiter in COMMON_DELIMITERS
    )
    tokens = evaluate_once(case_when(split_cases, "array(line)"))
    patterns = [
        (
            time_pattern(time_format)
            if time_format
            else value_pattern(ColumnSpec("c", sql_type), ())
        )
        for sql_type, time_format in _CANDIDATE_TYPES
    ]
    type_indices = range(len(_CANDIDATE_TYPES))
    counts = (
        lines.selectExpr("file_id", "is_first", "column_count", f"{tokens} AS tokens")
        .filter("size(tokens) = column_count")
        .selectExpr("file_id", "is_first", "posexplode(tokens) AS (position, token)")
        .selectExpr("*", f"{fields.unquote('token')} AS text")
        .selectExpr(
            "*", *(f"{full_match('text', patterns[i])} AS is_{i}" for i in type_indices)
        )
        .groupBy("file_id", "position")
        .agg(
            F.expr("max(IF(is_first, text, NULL)) AS heading"),
            F.expr("count(text) FILTER (WHERE NOT is_first) AS filled"),
            F.expr("max(length(text)) AS width"),
            F.array(
                *(F.expr(f"count_if(is_{i} AND NOT is_first)") for i in type_indices)
            ).alias("fits"),
            F.array(
                *(F.expr(f"count_if(is_{i} AND is_first) > 0") for i in type_indices)
            ).alias("first"),
        )
    )
    best_index = case_when(
        (
            f"2 * fits[{i}] > filled AND fits[{i}] >= {_NEAR_BEST_RATIO} * array_max(fits)",
            i,
        )
        for i in type_indices
    )
    types, formats = (
        f"array({', '.join(map(literal, values))})" for values in zip(*_CANDIDATE_TYPES)
    )
    return counts.selectExpr("*", f"{best_index} AS best").selectExpr(
        "file_id",
        "position",
        "heading",
        f"coalesce(get({types}, best), 'VARCHAR(' || greatest(width, 1) || ')') AS column_type",
        f"get({formats}, best) AS time_format",
        "get(first, best) AS first_fits",
    )
