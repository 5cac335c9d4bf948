"""Sales exported as text files partitioned by month, with a manifest of control totals.

<export_dir>/month=2008-01/   one month of sales; null sale times go to month=unknown
<export_dir>/_manifest/       written last; an export without it is incomplete
<export_dir>/_superseded/     partitions and manifests replaced by re-exporting a month
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.sources.tables import read_table
from loadwright.storage.exports import (
    export_rows,
    mark_complete,
    parse_records,
    read_export,
    serialize_record,
)
from loadwright.storage.folders import Folder
from loadwright.storage.scratch import scratch_folder
from loadwright.tickets import SALES

_MONTH_EXPR = "coalesce(left(string(date(saletime)), 7), 'unknown')"
_MANIFEST_SCHEMA = """
    month STRING, row_count BIGINT, min_salesid BIGINT, max_salesid BIGINT, tickets BIGINT,
    revenue DECIMAL(18,2), files BIGINT
"""


def export_months(sales_df: DataFrame, export_dir: str) -> DataFrame:
    """Export all months to a new folder, and return the manifest.

    Each task writes its own file per month, which avoids a shuffle and scales to any month size.
    """
    with Folder(sales_df.sparkSession, export_dir).published() as staging_folder:
        _write_month_partitions(sales_df, staging_folder)
        export_rows(
            _compute_control_totals(staging_folder),
            f"{staging_folder.path}/_manifest",
            header=True,
        )
    return read_manifest(sales_df.sparkSession, export_dir)


def overwrite_month(sales_df: DataFrame, export_dir: str, month: str) -> DataFrame:
    """Overwrite one month partition ('yyyy-MM' or 'unknown'), and return the updated manifest."""
    if not re.fullmatch(r"\d{4}-\d{2}|unknown", month):
        raise ValueError(f"{month!r} is neither yyyy-MM nor 'unknown'")
    spark = sales_df.sparkSession
    export_folder = Folder(spark, export_dir)
    partition_name = f"month={month}"
    archive_folder = (export_folder / "_superseded").new_child(month)
    with export_folder.temporary_child("_draft") as staging_folder:
        _write_month_partitions(
            sales_df.filter(F.expr(_MONTH_EXPR) == month), staging_folder
        )
        for subdir in ("_manifest", partition_name):
            if (export_folder / subdir).exists():
                (export_folder / subdir).move_to(archive_folder / subdir)
        if (staging_folder / partition_name).exists():
            (staging_folder / partition_name).move_to(export_folder / partition_name)
    if (archive_folder / "_manifest").exists():
        totals_df = read_manifest(spark, archive_folder.path).filter(
            F.col("month") != month
        )
        if (export_folder / partition_name).exists():
            totals_df = totals_df.unionByName(
                _compute_control_totals(export_folder / partition_name)
            )
    else:
        # An interrupted run leaves no manifest to reuse, so recompute the totals for all months.
        totals_df = _compute_control_totals(export_folder)
    export_rows(totals_df, f"{export_dir}/_manifest", header=True)
    return read_manifest(spark, export_dir)


def read_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_export(
        spark,
        f"{export_dir}/_manifest",
        StructType.fromDDL(_MANIFEST_SCHEMA),
        header=True,
    )


def export_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales partitioned by month, and return the manifest for downstream consumers.

    The manifest lists each month's row count, id range, tickets sold, revenue and file count.
    """
    export_dir = f"{scratch_folder(spark, 'outbox')}/export"
    return export_months(read_table(spark, data_dir, SALES), export_dir)


def _write_month_partitions(sales_df: DataFrame, target_folder: Folder) -> None:
    lines_df = sales_df.select(
        serialize_record(sales_df.schema), F.expr(_MONTH_EXPR).alias("month")
    )
    lines_df.write.partitionBy("month").text(target_folder.path)
    for name in target_folder.names():
        if name.startswith("month="):
            mark_complete(target_folder / name)


def _compute_control_totals(folder: Folder) -> DataFrame:
    """Compute monthly control totals from the files under `folder`, not from the source table."""
    lines_df = folder.spark.read.text(folder.path, recursiveFileLookup=True)
    lines_df = lines_df.selectExpr("value AS line", "_metadata.file_path AS file")
    file_totals_df = (
        parse_records(lines_df, StructType.fromDDL(SALES.schema), "file")
        .groupBy("file")
        .agg(
            F.count("*").alias("row_count"),
            F.min("salesid").alias("min_salesid"),
            F.max("salesid").alias("max_salesid"),
            F.sum("qtysold").alias("tickets"),
            F.sum("pricepaid").alias("revenue"),
        )
    )
    month = F.regexp_extract("file", "month=([^/]+)/[^/]+$", 1).alias("month")
    return file_totals_df.groupBy(month).agg(
        F.sum("row_count").alias("row_count"),
        F.min("min_salesid").alias("min_salesid"),
        F.max("max_salesid").alias("max_salesid"),
        F.sum("tickets").alias("tickets"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.count("*").alias("files"),
    )
