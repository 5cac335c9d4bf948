"""Checks of landed files: reconciliation against expected files, and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import skew_safe_lookup, union_all
from loadwright.operators.versions import get_first_row_per_key
from loadwright.sources.tables import EXPECTED_FILES, LANDED_FILES, read_table
from loadwright.storage.scratch import materialize

# Files that match on these columns are duplicates. Comparing SHA-256 digests avoids shuffling content.
FILE_IDENTITY_COLUMNS = ("file_name", "size", "digest")


def reconcile_expected_files(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Classify each expected or landed path as missing, unexpected, late or present.

    The inputs are unioned and aggregated, so duplicates on either side cause no fan-out.
    """
    combined = union_all(
        [
            expected.selectExpr("folder", "file_name", "due_at", "true AS expected"),
            landed.select("folder", "file_name", "landed_at"),
        ]
    )
    paths = combined.groupBy("folder", "file_name").agg(
        F.max("due_at").alias("due_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.count("landed_at").alias("landings"),
        F.count("expected").alias("expectations"),
    )
    status = (
        F.when(F.col("landings") == 0, "missing")
        .when(F.col("expectations") == 0, "unexpected")
        .when(F.col("first_landed_at") > F.col("due_at"), "late")
        .otherwise("present")
    )
    return paths.withColumn("status", status).drop("expectations")


def compute_timeliness(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Aggregate due files and their delays, measured in whole seconds, by sender and month.

    A delivery is attributed to the sender of its first file. The sender is null if no file landed.
    """
    arrivals = landed.select("folder", "landed_at", "file_id", "sender")
    senders = get_first_row_per_key(
        arrivals, ["folder"], ["landed_at", "file_id"]
    ).select("folder", "sender")
    due_files = reconcile_expected_files(expected, landed).filter("due_at IS NOT NULL")
    seconds_late = F.expr("IF(status = 'late', bigint(first_landed_at - due_at), NULL)")
    return (
        skew_safe_lookup(due_files, senders, "folder")
        .groupBy(
            "sender", F.trunc(F.col("due_at").cast("date"), "month").alias("month")
        )
        .agg(
            F.count("*").alias("files_due"),
            F.expr("count_if(status = 'present') AS on_time"),
            F.expr("count_if(status = 'late') AS late"),
            F.expr("count_if(status = 'missing') AS missing"),
            F.avg(seconds_late).alias("mean_seconds_late"),
            F.max(seconds_late).alias("max_seconds_late"),
        )
    )


def compute_file_identities(landed: DataFrame) -> DataFrame:
    """Return each file's id, folder, landing time and FILE_IDENTITY_COLUMNS, reading content once."""
    return materialize(
        landed.selectExpr(
            "file_id",
            "folder",
            "landed_at",
            "file_name",
            "bigint(octet_length(content)) AS size",
            "unhex(sha2(content, 256)) AS digest",
        )
    )


def find_duplicate_files(landed: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's name and content, each with its original."""
    files = compute_file_identities(landed)
    originals = get_first_row_per_key(
        files, FILE_IDENTITY_COLUMNS, ["landed_at", "file_id"]
    ).selectExpr(
        *FILE_IDENTITY_COLUMNS,
        "file_id AS original_file_id",
        "folder AS original_folder",
    )
    duplicates = skew_safe_lookup(
        files, originals, FILE_IDENTITY_COLUMNS, "inner"
    ).filter("file_id != original_file_id")
    return duplicates.selectExpr(
        "file_id", "original_file_id", "folder = original_folder AS same_folder", "size"
    )


def check_files_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile expected files with landed files.

    Returns one row per path, with its due time, landing count and `status`.
    """
    return reconcile_expected_files(
        read_table(spark, data_dir, EXPECTED_FILES),
        read_table(spark, data_dir, LANDED_FILES),
    )


def delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time, late and missing files by sender and month."""
    return compute_timeliness(
        read_table(spark, data_dir, EXPECTED_FILES),
        read_table(spark, data_dir, LANDED_FILES),
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files resent unchanged, which would create duplicate rows in an append load.

    Returns one row per duplicate, with the first file that had the same name and content.
    """
    return find_duplicate_files(read_table(spark, data_dir, LANDED_FILES))
