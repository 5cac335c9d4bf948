"""Detect issues that load validation misses: truncated files, overlapping files and late data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions import fields
from loadwright.functions.sqltext import evaluate_once
from loadwright.operators.joins import skew_safe_lookup, union_all
from loadwright.operators.validation import (
    Layouts,
    column_count,
    is_record,
    is_valid_line,
    tokenize_line,
    parse_valid_records,
)
from loadwright.operators.versions import get_first_row_per_key
from loadwright.sources.lines import filter_data_files, read_landed_lines
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.specs import FileLayout
from loadwright.storage.scratch import materialize
from loadwright.tickets import LAYOUTS, LISTINGS_FILE, SALES_FILE


def detect_truncated_files(landed: DataFrame, layouts: Layouts) -> DataFrame:
    """Return data files that appear to be truncated mid-record.

    Such a file has no trailing newline, and its last line has too few fields or an unclosed quote.
    `passes_as_sound` flags the dangerous case where padding short records hides the truncation.
    Only the end of each file is inspected, and no shuffle is needed.
    """
    return (
        filter_data_files(landed, layouts)
        .selectExpr(
            "*", f"{evaluate_once(fields.unterminated_line('content'))} AS line"
        )
        .filter("line != '' AND line != content")
        .selectExpr(
            "file_id",
            "table_name",
            "line AS last_line",
            f"array_size({tokenize_line(layouts)}) AS found_fields",
            f"{column_count(layouts)} AS expected_fields",
            f"{is_valid_line(layouts)} AS passes_as_sound",
        )
        .filter("coalesce(found_fields < expected_fields, true)")
    )


def find_record_overlaps(landed: DataFrame, layouts: Layouts) -> DataFrame:
    """Return data files with exact duplicates of records from an earlier file for the same table.

    Each row has the total `records`, the number `seen_before`, the earlier file that introduced the
    most duplicates (lowest ID on a tie), and the count from that file. Pairwise file comparison is
    avoided by mapping each distinct record to its first file, however many files repeat it.
    """
    record_keys = ["table_name", "line"]
    records = materialize(
        read_landed_lines(landed, layouts, "landed_at")
        .filter(is_record(layouts))
        .drop("line_number")
    )
    first_seen = get_first_row_per_key(records, record_keys, ["landed_at", "file_id"])
    source_counts = (
        skew_safe_lookup(
            records,
            first_seen.selectExpr(*record_keys, "file_id AS source"),
            record_keys,
        )
        .groupBy("file_id", "table_name", "source")
        .count()
    )
    is_from_earlier_file = F.col("source") != F.col("file_id")
    sort_key = F.struct((-F.col("count")).alias("rank"), "source", "count")
    main_source = F.min(F.when(is_from_earlier_file, sort_key))
    return (
        source_counts.groupBy("file_id", "table_name")
        .agg(
            F.sum("count").alias("records"),
            F.sum(F.when(is_from_earlier_file, F.col("count"))).alias("seen_before"),
            main_source["source"].alias("main_source_file_id"),
            main_source["count"].alias("from_main_source"),
        )
        .filter("seen_before > 0")
    )


def compute_arrival_lags(
    landed: DataFrame, time_columns: Mapping[FileLayout, str]
) -> DataFrame:
    """Count valid records per table by the lag in days between their timestamp and landing date.

    `share_arrived` is the cumulative share up to that lag, which shows how long to wait before a
    day's figures are final. Window partitions hold one row per distinct lag, so the date range
    bounds their size.
    """
    lags = union_all(
        parse_valid_records(
            read_landed_lines(landed, [layout], "landed_at"),
            layout,
            "table_name",
            "landed_at",
        )
        .groupBy(
            "table_name",
            F.expr(f"datediff(date(landed_at), date(`{time_col}`)) AS lag_days"),
        )
        .agg(F.count(time_col).alias("records"))
        for layout, time_col in time_columns.items()
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("records").over(table_window.orderBy("lag_days")) / F.sum(
        "records"
    ).over(table_window)
    return lags.filter("records > 0").withColumn("share_arrived", cumulative_share)


def find_cut_off_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that appear to have been truncated mid-record during transfer."""
    return detect_truncated_files(read_table(spark, data_dir, LANDED_FILES), LAYOUTS)


def find_overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that partially duplicate an earlier one, which file-level comparison misses."""
    return find_record_overlaps(read_table(spark, data_dir, LANDED_FILES), LAYOUTS)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of arrival lag in days for listings and sales."""
    time_columns = {LISTINGS_FILE: "listtime", SALES_FILE: "saletime"}
    return compute_arrival_lags(read_table(spark, data_dir, LANDED_FILES), time_columns)
