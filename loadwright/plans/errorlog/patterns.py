"""Patterns in rejected records: consecutive line ranges, retry outcomes and daily spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.joins import skew_safe_lookup
from loadwright.operators.running import (
    PreviousValue,
    RunningSum,
    with_running_aggregates,
)
from loadwright.plans.errorlog.causes import trimmed
from loadwright.sources.tables import LOAD_ERRORS, read_table
from loadwright.storage.scratch import materialize

SPIKE_MIN_ERRORS = 10
SPIKE_FACTOR = 3


def find_rejected_line_ranges(errors_df: DataFrame) -> DataFrame:
    """Return the maximal ranges of consecutive rejected lines for each load of a file."""
    load_keys = ["query", "input"]
    rejected_lines = trimmed(errors_df).groupBy(*load_keys, "line_number")
    rejected_lines = rejected_lines.agg(F.collect_set("err_code").alias("codes"))
    ranked_df = with_running_aggregates(
        rejected_lines, load_keys, ["line_number"], rank=RunningSum(F.lit(1))
    )
    error_codes = F.array_join(
        F.sort_array(F.collect_set("code")).cast("array<string>"), ","
    )
    # Gaps and islands: line_number - rank is constant within each range of consecutive lines.
    return (
        ranked_df.withColumn("code", F.explode("codes"))
        .groupBy(*load_keys, F.expr("line_number - rank AS run"))
        .agg(
            F.min("line_number").alias("first_line"),
            F.max("line_number").alias("last_line"),
            F.expr("max(line_number) - min(line_number) + 1 AS lines"),
            error_codes.alias("codes"),
        )
        .drop("run")
    )


def compare_retry_attempts(errors_df: DataFrame) -> DataFrame:
    """Count each file retry's recurring, fixed and new rejects relative to the previous attempt."""
    file_keys = ["tbl", "input"]
    rejected_lines = trimmed(errors_df).groupBy(*file_keys, "query", "line_number")
    rejected_lines = materialize(rejected_lines.agg(F.min("starttime").alias("start")))
    attempts_df = with_running_aggregates(
        rejected_lines.groupBy(*file_keys, "query").agg(
            F.min("start").alias("start"), F.count("*").alias("bad")
        ),
        file_keys,
        ["start", "query"],
        attempt=RunningSum(F.lit(1)),
        previous=PreviousValue(F.struct("query", "start", "bad")),
    )
    retries_df = attempts_df.filter("attempt > 1").withColumn(
        "previous_query", F.col("previous.query")
    )
    recurring_rejects_df = (
        skew_safe_lookup(
            rejected_lines,
            retries_df.select(*file_keys, "query", "previous_query"),
            [*file_keys, "query"],
            "inner",
        )
        .join(
            rejected_lines.withColumnRenamed("query", "previous_query"),
            [*file_keys, "previous_query", "line_number"],
            "semi",
        )
        .groupBy(*file_keys, "query")
        .agg(F.count("*").alias("still_bad"))
    )
    return (
        retries_df.join(recurring_rejects_df, [*file_keys, "query"], "left")
        .fillna({"still_bad": 0})
        .selectExpr(
            *file_keys,
            "query",
            "int(attempt) AS attempt",
            "previous_query",
            "bigint(start - previous.start) AS wait_seconds",
            "still_bad",
            "previous.bad - still_bad AS repaired",
            "bad - still_bad AS newly_bad",
        )
    )


def detect_error_spikes(errors_df: DataFrame) -> DataFrame:
    """Compare zero-filled daily reject counts per table id with the preceding seven days.

    The windows run over daily totals, so partition size is bounded by the number of days.
    """
    daily_window = Window.partitionBy("tbl").orderBy("day")
    daily_errors_df = (
        trimmed(errors_df)
        .groupBy("tbl", F.col("starttime").cast("date").alias("day"))
        .agg(F.countDistinct("query", "input", "line_number").alias("errors"))
        .withColumn(
            "until", F.coalesce(F.date_sub(F.lead("day").over(daily_window), 1), "day")
        )
    )
    is_spike = (
        f"errors >= {SPIKE_MIN_ERRORS} AND 7 * errors > {SPIKE_FACTOR} * previous_week"
    )
    return (
        daily_errors_df.selectExpr(
            "*", "explode(sequence(0, datediff(until, day))) AS n"
        )
        .selectExpr("tbl", "date_add(day, n) AS day", "IF(n = 0, errors, 0) AS errors")
        .withColumn(
            "previous_week",
            F.coalesce(
                F.sum("errors").over(daily_window.rowsBetween(-7, -1)), F.lit(0)
            ),
        )
        .withColumn("is_spike", F.expr(is_spike))
    )


def error_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive rejected lines to distinguish corrupt blocks from isolated errors.

    Returns each range's first and last line, and the error codes found in it.
    """
    return find_rejected_line_ranges(read_table(spark, data_dir, LOAD_ERRORS))


def load_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retry of a file with the previous attempt.

    Returns each retry's delay and its counts of recurring, fixed and new rejects.
    """
    return compare_retry_attempts(read_table(spark, data_dir, LOAD_ERRORS))


def daily_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per table and day, and flag spikes relative to the preceding week.

    A spike has at least SPIKE_MIN_ERRORS errors and exceeds SPIKE_FACTOR times that week's daily
    mean.
    """
    return detect_error_spikes(read_table(spark, data_dir, LOAD_ERRORS))
