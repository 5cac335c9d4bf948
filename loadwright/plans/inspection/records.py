"""Record- and field-level reports that show where each load rule applies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import fields
from loadwright.functions.sqltext import evaluate_once, full_match
from loadwright.functions.values import cast_to_column_type, time_pattern
from loadwright.operators.validation import (
    ErrorCode,
    Layouts,
    classify_fields,
    classify_records,
    column_count,
    is_record,
    is_valid_line,
    tokenize_line,
    flag_valid_records,
    column_attribute_at,
    parse_valid_records,
)
from loadwright.sources.lines import read_landed_lines
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.tickets import (
    CALENDAR,
    CALENDAR_FILE,
    LAYOUTS,
    LISTINGS_FILE,
    MONTH_FIRST_TIME,
    SALES,
    SALES_FILE,
)

_RECORD_KEY = ("file_id", "line_number")


def split_raw_fields(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Split each record into an array of unquoted `fields`, or null if its quoting is malformed."""
    fields_expr = f"transform({tokenize_line(layouts)}, token -> {fields.unquote('token')}) AS fields"
    records = lines.filter(is_record(layouts)).selectExpr(*_RECORD_KEY, fields_expr)
    return records.withColumn("field_count", F.array_size("fields"))


def count_column_errors(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Return error counts and the maximum value length for each table column.

    Malformed records are excluded because their fields cannot be mapped to columns.
    """
    return (
        classify_fields(
            flag_valid_records(lines.filter(is_record(layouts)), layouts), layouts
        )
        .groupBy("table_name", "position")
        .agg(
            F.expr("count(*) AS checked"),
            F.expr("count_if(text IS NULL) AS nulls"),
            F.expr(f"count_if(err_code = {ErrorCode.INVALID_VALUE}) AS invalid"),
            F.expr(
                f"count_if(err_code = {ErrorCode.MISSING_REQUIRED}) AS missing_required"
            ),
            F.expr(f"count_if(err_code = {ErrorCode.TOO_LONG}) AS too_long"),
            F.expr("max(length(rtrim(text))) AS max_length"),
        )
        .selectExpr(
            "table_name", _column_name_expr(layouts), "* EXCEPT (table_name, position)"
        )
    )


def find_fields_with_error(
    lines: DataFrame, layouts: Layouts, error_code: ErrorCode
) -> DataFrame:
    """Return every field with the given error, even if it is not the first error in its record."""
    rejects = flag_valid_records(lines.filter(is_record(layouts)), layouts).filter(
        "NOT sound"
    )
    return (
        classify_fields(rejects, layouts, *_RECORD_KEY)
        .filter(f"err_code = {error_code}")
        .selectExpr(
            *_RECORD_KEY,
            "table_name",
            _column_name_expr(layouts),
            f"{column_attribute_at(layouts, 'position', lambda column: column.sql_type)} AS declared_type",
            "text",
        )
    )


def summarize_value_patterns(field_errors: DataFrame) -> DataFrame:
    """Group `find_fields_with_error` output by column and value pattern, with one example each.

    In a pattern, 9 stands for a run of digits and A for a run of letters: 'USD 12.50' is 'A 9.9'.
    """
    pattern = F.regexp_replace(F.regexp_replace("text", r"\p{L}+", "A"), "[0-9]+", "9")
    return field_errors.groupBy(
        "table_name", "column_name", pattern.alias("shape")
    ).agg(
        F.count("*").alias("fields"),
        F.countDistinct("file_id").alias("files"),
        F.min("text").alias("example"),
    )


def scan_delimited_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all data files as raw, untyped fields with their line numbers.

    Nothing is trimmed, padded or cast. A record with malformed quoting has null `fields`.
    """
    return split_raw_fields(_read_landed_lines(spark, data_dir), LAYOUTS)


def sound_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records directly from the pipe-separated listing files as typed rows."""
    return parse_valid_records(
        _read_landed_lines(spark, data_dir, [LISTINGS_FILE]),
        LISTINGS_FILE,
        *_RECORD_KEY,
    )


def sound_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records directly from the tab-separated sales files as typed rows."""
    return parse_valid_records(
        _read_landed_lines(spark, data_dir, [SALES_FILE]), SALES_FILE, *_RECORD_KEY
    )


def validate_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all errors per column, not just the first in each record, without loading.

    Returns one row per column with its null count, error counts by type and maximum value length.
    """
    return count_column_errors(_read_landed_lines(spark, data_dir), LAYOUTS)


def invalid_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that cannot be cast to their column's type."""
    return find_fields_with_error(
        _read_landed_lines(spark, data_dir), LAYOUTS, ErrorCode.INVALID_VALUE
    )


def invalid_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values by how they are written, to show which fix would recover the most."""
    return summarize_value_patterns(invalid_fields(spark, data_dir))


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the empty and missing fields of required columns."""
    return find_fields_with_error(
        _read_landed_lines(spark, data_dir), LAYOUTS, ErrorCode.MISSING_REQUIRED
    ).drop("text")


def overlong_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that exceed their column's width, with the width that each would need."""
    too_long = find_fields_with_error(
        _read_landed_lines(spark, data_dir), LAYOUTS, ErrorCode.TOO_LONG
    )
    return too_long.withColumn("needed_width", F.length(F.rtrim("text")))


def quoted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every quoted field with its raw and unquoted values."""
    return (
        _read_landed_lines(spark, data_dir)
        .filter(is_record(LAYOUTS) & F.col("line").contains('"'))
        .selectExpr(
            *_RECORD_KEY, f"posexplode({tokenize_line(LAYOUTS)}) AS (position, written)"
        )
        .filter(F.col("written").startswith('"'))
        .selectExpr(
            *_RECORD_KEY,
            "position + 1 AS field",
            "written",
            f"{fields.unquote('written')} AS text",
        )
    )


def skipped_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's skipped header line and the number of records after it."""
    return (
        _read_landed_lines(spark, data_dir)
        .groupBy("file_id", "table_name")
        .agg(
            F.expr("max(IF(line_number = 1, line, NULL)) AS skipped_line"),
            F.count_if(is_record(LAYOUTS)).alias("records"),
        )
    )


def filled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid records that lack trailing fields, with the first column padded with null."""
    lenient_layouts = [layout for layout in LAYOUTS if layout.fill_missing]
    return (
        _read_landed_lines(spark, data_dir, lenient_layouts)
        .filter(is_record(lenient_layouts))
        .filter(is_valid_line(lenient_layouts))
        .selectExpr(
            *_RECORD_KEY,
            "table_name",
            f"size({tokenize_line(lenient_layouts)}) AS position",
        )
        .selectExpr(
            "*", f"{column_count(lenient_layouts)} - position AS filled_columns"
        )
        .filter("filled_columns > 0")
        .selectExpr(
            *_RECORD_KEY,
            "table_name",
            _column_name_expr(lenient_layouts),
            "filled_columns",
        )
    )


def misshapen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records rejected as malformed, with their actual and expected field counts."""
    return (
        classify_records(_read_landed_lines(spark, data_dir), LAYOUTS)
        .filter(f"err_code <= {ErrorCode.BAD_SHAPE}")
        .selectExpr(
            *_RECORD_KEY,
            "table_name",
            "err_code",
            f"array_size({tokenize_line(LAYOUTS)}) AS found_fields",
            f"{column_count(LAYOUTS)} AS expected_fields",
        )
    )


def sale_time_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sale time with its parsed month-first timestamp, or null if unparseable."""
    position = SALES.names.index("saletime")
    token = f"get({tokenize_line([SALES_FILE])}, {position})"
    unquoted = fields.unquote("token")
    parsed = cast_to_column_type("written", SALES.columns[position], [MONTH_FIRST_TIME])
    return (
        _read_landed_lines(spark, data_dir, [SALES_FILE])
        .filter(is_record([SALES_FILE]))
        .selectExpr(*_RECORD_KEY, f"{evaluate_once(token)} AS token")
        .filter("token != ''")
        .selectExpr(*_RECORD_KEY, f"{unquoted} AS written")
        .withColumn(
            "saletime",
            F.expr(
                f"IF({full_match('written', time_pattern(MONTH_FIRST_TIME))}, {parsed}, NULL)"
            ),
        )
    )


def holiday_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar file omits `holiday` and falls back to the column default."""
    has_holiday = (
        f"size({tokenize_line([CALENDAR_FILE])}) > {CALENDAR.names.index('holiday')}"
    )
    return (
        _read_landed_lines(spark, data_dir, [CALENDAR_FILE])
        .filter(is_record([CALENDAR_FILE]))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.expr(f"count_if({has_holiday}) AS with_holiday"),
        )
        .withColumn("takes_default", F.col("with_holiday") == 0)
    )


def _read_landed_lines(
    spark: SparkSession, data_dir: str, layouts: Layouts = LAYOUTS
) -> DataFrame:
    return read_landed_lines(read_table(spark, data_dir, LANDED_FILES), layouts)


def _column_name_expr(layouts: Layouts) -> str:
    return f"{column_attribute_at(layouts, 'position', lambda column: column.name)} AS column_name"
