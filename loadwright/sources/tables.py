"""Specs and readers for the source Parquet tables, stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loadwright.specs import TableSpec, columns, required

# One row per delivered ZIP file.
ZIP_ARCHIVES = TableSpec(
    "zip_archives",
    required(
        archive_id="BIGINT",
        sender="STRING",
        archive_name="STRING",
        received_at="TIMESTAMP_NTZ",
        content="BINARY",
    ),
)

# One row per landed text file. Each folder is one delivery, and a path may be redelivered.
LANDED_FILES = TableSpec(
    "landed_files",
    required(
        file_id="BIGINT",
        sender="STRING",
        folder="STRING",
        file_name="STRING",
        landed_at="TIMESTAMP_NTZ",
        content="STRING",
    ),
)

# Files that loads expect to arrive.
EXPECTED_FILES = TableSpec(
    "expected_files",
    required(folder="STRING", file_name="STRING") + columns(due_at="TIMESTAMP_NTZ"),
)

# One row per rejected record: `tbl` is the table id and `query` is the load id.
LOAD_ERRORS = TableSpec(
    "load_errors",
    required(
        tbl="BIGINT",
        query="BIGINT",
        starttime="TIMESTAMP_NTZ",
        filename="STRING",
        line_number="BIGINT",
    )
    + columns(colname="STRING")
    + required(err_code="INT")
    + columns(err_reason="STRING"),
)

# Maps the table ids in the error log to table names.
TABLE_REGISTRY = TableSpec("table_registry", required(id="BIGINT", name="STRING"))


def table_path(data_dir: str, table: TableSpec) -> str:
    """Return the table's path, which is either a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_table_list(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Read multiple tables into a dict keyed by table spec."""
    return {table: read_table(spark, data_dir, table) for table in tables}
