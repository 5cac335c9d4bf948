"""Data quality reports at the file, table and sender level."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import fields
from loadwright.functions.sqltext import literal
from loadwright.operators.joins import skew_safe_lookup
from loadwright.operators.loader import summarize_files
from loadwright.operators.validation import (
    ErrorCode,
    Layouts,
    classify_records,
    column_count,
    column_attributes,
    diagnose_rejects,
    is_record,
    is_valid_line,
    tokenize_line,
    flag_valid_records,
    is_over_error_budget,
    case_by_layout,
    parse_valid_records,
)
from loadwright.sources.lines import (
    filter_data_files,
    get_file_metadata,
    read_landed_lines,
)
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.tickets import LAYOUTS, SALES, SALES_FILE


def dry_run(landed: DataFrame, layouts: Layouts) -> DataFrame:
    """Compute each data file's record counts and load status in one pass, without writing."""
    records = flag_valid_records(
        read_landed_lines(landed, layouts).filter(is_record(layouts)), layouts
    )
    return summarize_files(get_file_metadata(landed, layouts), records, layouts)


def count_lines_by_type(landed: DataFrame, layouts: Layouts) -> DataFrame:
    """Return each data file's total line count and its breakdown into six line types."""
    fill_missing = case_by_layout(layouts, lambda layout: layout.fill_missing)
    is_short = (
        f"{fill_missing} AND size({tokenize_line(layouts)}) < {column_count(layouts)}"
    )
    header_lines = case_by_layout(layouts, lambda layout: layout.header_lines)
    conditions = {
        "lines": "true",
        "header_lines": f"line_number <= {header_lines}",
        "empty_lines": f"line_number > {header_lines} AND NOT is_record",
        "complete_records": "is_record AND err_code IS NULL AND NOT is_short",
        "filled_records": "is_record AND err_code IS NULL AND is_short",
        "shape_rejects": f"is_record AND err_code <= {ErrorCode.BAD_SHAPE}",
        "value_rejects": f"is_record AND err_code > {ErrorCode.BAD_SHAPE}",
    }
    counts = (
        diagnose_rejects(
            flag_valid_records(read_landed_lines(landed, layouts), layouts), layouts
        )
        .withColumns({"is_record": is_record(layouts), "is_short": F.expr(is_short)})
        .groupBy("file_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return (
        filter_data_files(landed, layouts)
        .select("file_id")
        .join(counts, "file_id", "left")
        .fillna(0)
    )


def classify_headers(landed: DataFrame, layouts: Layouts) -> DataFrame:
    """Classify each data file's first line as empty, data, match, reordered, changed or unknown.

    Loads skip that line without parsing it and map fields by position, so 'data' means a lost
    record, and 'reordered' or 'changed' may mean values in the wrong columns.
    """
    header_tokens = case_by_layout(
        layouts, lambda layout: f"split(line, {literal(re.escape(layout.delimiter))})"
    )
    declared_names = column_attributes(layouts, lambda column: column.name)
    headers = (
        filter_data_files(landed, layouts)
        .selectExpr(
            "*",
            f"{fields.first_line('content')} AS line",
            f"{declared_names} AS declared",
        )
        .selectExpr(
            "*", f"transform({header_tokens}, name -> lower(trim(name))) AS names"
        )
    )
    header_status = (
        F.when(F.col("content") == "", "empty")
        .when(F.expr(f"line != '' AND {is_valid_line(layouts)}"), "data")
        .when(F.col("names") == F.col("declared"), "match")
        .when(F.sort_array("names") == F.sort_array("declared"), "reordered")
        .when(F.arrays_overlap("names", "declared"), "changed")
        .otherwise("unknown")
    )
    missing_columns = (
        "IF(verdict = 'changed', array_join(array_except(declared, names), ','), NULL)"
    )
    return headers.withColumn("verdict", header_status).selectExpr(
        "file_id", "table_name", "verdict", f"{missing_columns} AS missing_columns"
    )


def simulate_error_budgets(
    landed: DataFrame, layouts: Layouts, budgets: Sequence[int]
) -> DataFrame:
    """Count the files and rows that would be loaded or withheld per table and error budget."""
    scenarios = dry_run(landed, layouts).withColumn(
        "budget", F.explode(F.lit(list(budgets)))
    )
    return (
        scenarios.withColumn(
            "fails", is_over_error_budget(F.col("rejects"), F.col("budget"))
        )
        .groupBy("table_name", "budget")
        .agg(
            F.expr("count_if(NOT fails) AS files_loaded"),
            F.expr("count_if(fails) AS files_failed"),
            F.expr("sum(IF(fails, 0, sound_records)) AS rows_loaded"),
            F.expr("sum(IF(fails, sound_records, 0)) AS rows_withheld"),
            F.expr("sum(IF(fails, 0, rejects)) AS rejects_skipped"),
        )
    )


def score_senders(landed: DataFrame, layouts: Layouts) -> DataFrame:
    """Summarize failed files, rejects and the most frequent error code per sender and month."""
    code_count_exprs = [
        f"count_if(err_code = {code}) AS code_{code}" for code in ErrorCode
    ]
    code_counts = F.array(*(F.sum(f"code_{code}") for code in ErrorCode))
    top_code = F.array_position(code_counts, F.array_max(code_counts)).cast("int")
    reject_count = F.sum("rejects")
    record_count = F.expr("sum(sound_records + rejects)")
    classified = classify_records(read_landed_lines(landed, layouts), layouts)
    return (
        summarize_files(
            get_file_metadata(landed, layouts), classified, layouts, *code_count_exprs
        )
        .groupBy(
            "sender", F.trunc(F.col("landed_at").cast("date"), "month").alias("month")
        )
        .agg(
            F.count("*").alias("files"),
            F.expr("count_if(status = 'failed') AS failed_files"),
            record_count.alias("records"),
            reject_count.alias("rejects"),
            F.try_divide(reject_count, record_count).alias("reject_rate"),
            F.when(reject_count > 0, top_code).alias("top_code"),
        )
    )


def reconcile_sales(landed: DataFrame, sales: DataFrame) -> DataFrame:
    """Count each sales file's valid records that are identical, different or missing in `sales`."""
    row_struct = F.struct(*SALES.names).alias("row")
    source_rows = parse_valid_records(
        read_landed_lines(landed, [SALES_FILE]), SALES_FILE, "file_id"
    )
    target_ids = sales.select("salesid", F.lit(True).alias("same_id")).distinct()
    target_rows = sales.distinct().select(row_struct, F.lit(True).alias("same"))
    compared = skew_safe_lookup(
        source_rows.select("file_id", "salesid", row_struct), target_ids, "salesid"
    )
    compared = skew_safe_lookup(compared, target_rows, "row")
    counts = compared.groupBy("file_id").agg(
        F.expr("count(same) AS identical"),
        F.expr("count(same_id) - count(same) AS different"),
        F.expr("count(*) - count(same_id) AS absent"),
        F.expr("sum(IF(same_id, NULL, row.pricepaid)) AS absent_revenue"),
    )
    files = filter_data_files(landed, [SALES_FILE]).select("file_id")
    return files.join(counts, "file_id", "left").fillna(0)


def file_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every line of every data file to show that a load drops nothing silently.

    Returns per-file counts of header and empty lines, complete and padded records, and records
    rejected for structural or value errors.
    """
    return count_lines_by_type(read_table(spark, data_dir, LANDED_FILES), LAYOUTS)


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that lose a record when the header is skipped, or whose columns have moved.

    Returns each data file's header status (`verdict`) and, for changed headers, the missing columns.
    """
    return classify_headers(read_table(spark, data_dir, LANDED_FILES), LAYOUTS)


def file_budget_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each data file's reject count with its error budget and report its load status."""
    files = dry_run(read_table(spark, data_dir, LANDED_FILES), LAYOUTS)
    budget = f"{case_by_layout(LAYOUTS, lambda layout: layout.max_errors)} AS budget"
    return files.selectExpr(
        "file_id", "table_name", budget, "sound_records", "rejects", "status"
    )


def error_budget_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many files and rows each table would load under alternative error budgets.

    Returns one row per table and budget, for budgets of 0, 5, 100 and 1000.
    """
    return simulate_error_budgets(
        read_table(spark, data_dir, LANDED_FILES), LAYOUTS, (0, 5, 100, 1000)
    )


def sender_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly scorecard of failed files and rejected records for each sender."""
    return score_senders(read_table(spark, data_dir, LANDED_FILES), LAYOUTS)


def reconcile_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sales file with the table, counting identical, different and missing records.

    All valid records are included, whether or not their file would load. Returns one row per file,
    including the revenue of the records missing from the table.
    """
    return reconcile_sales(
        read_table(spark, data_dir, LANDED_FILES), read_table(spark, data_dir, SALES)
    )
